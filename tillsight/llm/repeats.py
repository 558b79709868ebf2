"""Deduplicate text across a corpus by hashing units such as lines or paragraphs.

Each unit is normalized and hashed, the digests are grouped across the corpus, and all but the first
occurrence of each are removed. Passages that start or end inside a unit are matched at word level.
Removed spans are reported as offsets into the original text.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    first,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillsight.functions import alias_expressions
from tillsight.functions.literals import build_in_predicate
from tillsight.llm.batches import rebatch_by_text_size
from tillsight.llm.documents import join_results, document_key, unnest_rows, clean_text
from tillsight.llm.passages import normalize_text, extract_segments, extract_windows
from tillsight.operators.skew import find_skewed_keys, skew_aware_shuffle_join
from tillsight.sources.scratch import Materializer, materialize, workspace

# Each pattern matches one unit of text and its trailing separator.
PARAGRAPH_PATTERN = r"(?:[^\r\n]+\r?\n?)+[\r\n]*"
LINE_PATTERN = r"[^\n]+\n*"
SENTENCE_PATTERN = r"(?:[^.!?\n]+|[.!?](?! ))+(?:[.!?] +)?"

# text_start and text_end are null unless the unit is at that end of the text, ignoring whitespace.
_UNIT_FIELDS = (
    "level",
    "number",
    "start",
    "end",
    "text_start",
    "text_end",
    "n_words",
    "digest",
)
_OCCURRENCE_ORDER = ("rank", "id", "content", "start")
_SPAN_FIELDS = ("key", "start", "end", "first_id")

# Skewed digests are detected by counting rows per hash bucket, which shuffles very little data.
_BUCKETS_PER_PARTITION = 64


@dataclass(frozen=True)
class RepeatConfig:
    """Settings for detecting duplicate text.

    Each regex in ``patterns`` splits every text into units. By default, lines are also split into
    sentences, since a passage pasted into a line does not duplicate a whole line. Consecutive
    duplicate units are removed if they total at least ``min_words`` words, which preserves headings
    and common phrases; set it to 1 to remove every duplicate unit. A document consisting only of
    duplicate units is emptied regardless of its length.

    Any previously seen sequence of ``passage_words`` words is also removed, regardless of unit
    boundaries. Set it to None to remove only whole units.
    """

    patterns: tuple[str, ...] = (LINE_PATTERN, SENTENCE_PATTERN)
    min_words: int = 25
    passage_words: int | None = 25


def find_repeated_spans(
    docs: DataFrame, config: RepeatConfig = RepeatConfig(), rank: Column | None = None
) -> DataFrame:
    """Return the spans that ``remove_repeats`` removes, as key, start, end and first_id.

    Offsets are zero-based, end-exclusive code point positions in the original text. Spans are never
    overlapping or adjacent. first_id is the id of the earliest document containing the span's first
    duplicate.
    """
    rank = lit(0) if rank is None else rank
    rank = coalesce(rank.cast("double"), lit(float("inf"))).alias("rank")
    texts = docs.select(document_key(), rank, clean_text().alias("text"))
    texts = texts.select("key.*", "rank", "text")
    with workspace(docs.sparkSession) as store:
        spans = _find_repeated_runs(texts, config, store)
        if config.passage_words:
            spans = spans.unionByName(
                _find_repeated_passages(texts, config.passage_words, store)
            )
        first_id_sql = "min_by(first_id, struct(start, -end, first_id))"
        return materialize(_merge_spans(spans, first_id=first_id_sql))


def remove_repeats(
    docs: DataFrame, config: RepeatConfig = RepeatConfig(), rank: Column | None = None
) -> DataFrame:
    """Remove duplicate spans from ``text`` and list them in a ``removed`` column.

    Matching ignores differences in case, whitespace and Unicode compatibility forms. The occurrence
    with the lowest ``rank`` (numeric, nulls last) is kept, with ties broken by lowest doc_id and
    then earliest position in the text. A document may end up empty, but no rows are dropped. Null
    texts stay null. Duplicate rows count as one document and get the same output text.
    """
    spans = find_repeated_spans(docs, config, rank).groupBy("key")
    spans = spans.agg(
        *alias_expressions(
            spans="array_sort(collect_list(struct(start, end, first_id)))"
        )
    )

    @arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist())
        return pa.array(
            [text and _remove_spans(text, *offsets) for text, *offsets in rows],
            pa.string(),
        )

    affected_text = when(col("spans").isNotNull(), clean_text("row.text"))
    return unnest_rows(
        join_results(docs, spans, entries="size(spans)"),
        text=coalesce(
            remove_spans_udf(affected_text, "spans.start", "spans.end"), "row.text"
        ),
        removed=coalesce("spans", array()),
    )


def _remove_spans(text: str, starts: list[int], ends: list[int]) -> str:
    return "".join(text[end:start] for end, start in zip([0, *ends], [*starts, None]))


def _extract_occurrences(texts: DataFrame, config: RepeatConfig) -> DataFrame:
    patterns = [re.compile(pattern) for pattern in config.patterns]

    def iter_units(row_id: int, text: str) -> Iterator[tuple]:
        trimmed_start = len(text) - len(text.lstrip())
        trimmed_end = len(text.rstrip())
        for level, pattern in enumerate(patterns):
            unit_index = 0
            for unit in pattern.finditer(text):
                if words := normalize_text(unit[0]).split():
                    digest = xxhash.xxh3_128_digest(" ".join(words).encode(), level)
                    start, end = unit.span()
                    bounds = 0 if start <= trimmed_start else None, (
                        len(text) if end >= trimmed_end else None
                    )
                    yield row_id, level, unit_index, start, end, *bounds, len(
                        words
                    ), digest
                    unit_index += 1

    def hash_units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            if units := [
                u
                for row in enumerate(batch["text"].to_pylist())
                for u in iter_units(*row)
            ]:
                row_ids, *int_columns, digests = zip(*units)
                docs = batch.drop_columns("text").take(pa.array(row_ids, pa.int32()))
                fields = [
                    *(pa.array(column, pa.int32()) for column in int_columns),
                    pa.array(digests),
                ]
                names = [*docs.column_names, *_UNIT_FIELDS]
                yield pa.record_batch([*docs.columns, *fields], names=names)

    int_fields = ", ".join(f"{name} int" for name in _UNIT_FIELDS[:-1])
    return texts.mapInArrow(
        hash_units, f"id long, content long, rank double, {int_fields}, digest binary"
    )


def _find_duplicates(occurrences: DataFrame, store: Materializer) -> DataFrame:
    """Return all but the first occurrence of each digest, adding ``key`` and ``first_id``.

    Occurrences are ranked with one shuffle and one sort. Buckets with digests too frequent for a
    single task are instead aggregated and joined back, which distributes them across tasks.
    """
    n_partitions = int(
        occurrences.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = pmod(xxhash64("digest"), lit(_BUCKETS_PER_PARTITION * n_partitions))
    bucketed = occurrences.withColumn("bucket", bucket)
    skewed_buckets = find_skewed_keys(bucketed, "bucket")
    is_skewed = expr(build_in_predicate("bucket", skewed_buckets))
    duplicates = _find_duplicates_by_rank(bucketed.filter(~is_skewed))
    if skewed_buckets:
        duplicates = duplicates.unionByName(
            _find_duplicates_by_join(store(bucketed.filter(is_skewed)), store)
        )
    duplicates = duplicates.withColumn("key", struct("id", "content"))
    return duplicates.drop("id", "content", "rank", "digest", "bucket")


def _find_duplicates_by_rank(occurrences: DataFrame) -> DataFrame:
    window = Window.partitionBy("digest").orderBy(*_OCCURRENCE_ORDER)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = occurrences.withColumns(
        {"turn": F.rank().over(window), "first_id": first("id").over(window)}
    )
    return ranked.filter("turn > 1").drop("turn")


def _find_duplicates_by_join(occurrences: DataFrame, store: Materializer) -> DataFrame:
    sort_key = struct(*_OCCURRENCE_ORDER)
    earliest = occurrences.groupBy("digest").agg(
        F.min(sort_key).alias("first"), count("*").alias("n")
    )
    duplicates = skew_aware_shuffle_join(
        occurrences, store(earliest.filter("n > 1")), "digest", counted="n"
    )
    duplicates = duplicates.filter(sort_key > col("first")).withColumn(
        "first_id", col("first.id")
    )
    return duplicates.drop("first", "n")


def _find_repeated_runs(
    texts: DataFrame, config: RepeatConfig, store_result: Materializer
) -> DataFrame:
    """Find runs of consecutive duplicate units that reach ``min_words`` or span a whole document."""
    with workspace(texts.sparkSession) as store:
        duplicates = (
            _find_duplicates(store(_extract_occurrences(texts, config)), store)
            .repartition("key")
            .distinct()
        )
        run_id = "number - row_number() OVER (PARTITION BY key, level ORDER BY number)"
        covers_document = "count(text_start) > 0 AND count(text_end) > 0"
        aggs = alias_expressions(
            start=f"if({covers_document}, 0, min(start))",
            end=f"if({covers_document}, max(text_end), max(end))",
            first_id="min_by(first_id, start)",
            goes=f"{covers_document} OR sum(n_words) >= {config.min_words}",
        )
        runs = (
            duplicates.withColumn("run", expr(run_id))
            .groupBy("key", "level", "run")
            .agg(*aggs)
        )
        return store_result(runs.filter("goes").select(*_SPAN_FIELDS))


def _find_repeated_passages(
    texts: DataFrame, n_words: int, store_result: Materializer
) -> DataFrame:
    """Return spans that cover exactly the ``n_words`` windows duplicating an earlier window.

    Identical windows belong to segments with the same anchor. A segment that duplicates an earlier
    one is removed in full, so individual windows are compared only where distinct segments share an
    anchor.
    """
    with workspace(texts.sparkSession) as store:
        with workspace(texts.sparkSession) as store_temp:
            segments = store_temp(
                extract_segments(texts.withColumn("offset", lit(0)), n_words)
            )
            shared_segments = store(_filter_shared_anchors(segments, store_temp))
        duplicate_segments = store_result(
            _find_duplicates(shared_segments, store).select(*_SPAN_FIELDS)
        )

        first_occurrence = alias_expressions(
            first="min(struct(rank, id, content, start, end, anchor))"
        )
        unique_segments = store(
            shared_segments.groupBy("digest").agg(*first_occurrence).select("first.*")
        )
        key = struct("id", "content").alias("key")
        candidates = _merge_spans(
            _filter_shared_anchors(unique_segments, store).select(key, "start", "end")
        )
        candidates = candidates.groupBy("key").agg(
            *alias_expressions(spans="collect_list(struct(start, end))")
        )
        excerpts = join_results(texts, store(candidates), key, entries="size(spans)")
        excerpt_sql = "substr(row.text, span.start + 1, span.end - span.start) AS text"
        explode_sql = f"inline(transform(spans, span -> struct(span.start AS offset, {excerpt_sql})))"
        excerpts = excerpts.selectExpr("row.id", "row.content", "row.rank", explode_sql)
        duplicate_windows = _find_duplicates(
            store(extract_windows(excerpts, n_words)), store
        )
        return duplicate_segments.unionByName(
            store_result(duplicate_windows.select(*_SPAN_FIELDS))
        )


def _filter_shared_anchors(segments: DataFrame, store: Materializer) -> DataFrame:
    counts = segments.groupBy("anchor").agg(count("*").alias("n"))
    return skew_aware_shuffle_join(
        segments, store(counts.filter("n > 1")), "anchor", counted="n"
    ).drop("n")


def _merge_spans(spans: DataFrame, **extra_aggs: str) -> DataFrame:
    """Merge overlapping or adjacent spans per key, computing ``extra_aggs`` per merged span."""
    window_prefix = (
        "PARTITION BY key ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    spans = spans.withColumn(
        "is_apart", expr(f"start > max(end) OVER ({window_prefix} 1 PRECEDING)")
    )
    spans = spans.withColumn(
        "stretch", expr(f"count_if(is_apart) OVER ({window_prefix} CURRENT ROW)")
    )
    aggs = alias_expressions(start="min(start)", end="max(end)", **extra_aggs)
    return spans.groupBy("key", "stretch").agg(*aggs).drop("stretch")
