"""Redact personally identifiable information (PII) and the terms that could disclose it.

Masking an email address is not enough if a rare surname always co-occurs with it. Every identifier
is a protected entity with an information content of log(1 / p(entity)) bits. The number of bits a
term discloses is its pointwise mutual information (PMI) with the entity, estimated from the whole
corpus. A term above the disclosure thresholds is generalised to its prefix if that prefix is safe,
and redacted otherwise, in every document that contains it.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    length,
    lit,
    log2,
    lower,
    regexp_extract_all,
    when,
)

from tillsight.functions import alias_expressions
from tillsight.llm.batches import rebatch_by_text_size
from tillsight.llm.documents import (
    join_results,
    select_keyed_texts,
    unnest_rows,
    clean_text,
)
from tillsight.llm.identifiers import (
    PREFILTER_PATTERN,
    Span,
    extract_digits,
    find_identifiers,
)
from tillsight.operators import skew
from tillsight.operators.skew import is_small, join_by_key
from tillsight.sources.scratch import Materializer, materialize, workspace

_TERM_PATTERN = regex.compile(r"[\p{L}\p{N}\p{M}]+")
_REDACTION_PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class DisclosureConfig:
    """Thresholds for deciding whether a term reveals an entity.

    A term is revealing if its PMI is at least ``share`` of the entity's information content, and
    the probability that a text with the term contains the entity, at any position, exceeds
    ``confidence``. If k of the term's n texts do, the probability is Laplace-smoothed to
    (k + 1) / (n + 2). Exact duplicates add no evidence and count once in this estimate.
    ``protected`` lists additional entities as lowercase terms. A generalised term keeps its first
    ``stem_length`` characters.
    """

    share: float = 0.8
    confidence: float = 0.5
    stem_length: int = 3
    protected: frozenset[str] = frozenset()


def find_revealing_terms(
    docs: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return each revealing ``term`` with its maximum PMI in ``bits`` and its ``replacement``."""
    with workspace(docs.sparkSession) as store:
        texts = select_keyed_texts(docs)
        return materialize(
            _select_revealing_terms(
                texts, _compute_document_frequencies(texts, store), config, store
            )
        )


def sanitise(
    docs: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return ``docs`` with sanitised ``text`` and the ``spans`` that were replaced.

    Spans (kind, start, end) use code point offsets into the original text. They are sorted by kind
    (email, ip, card, phone, protected, term), then by start. Each entity is replaced by its kind in
    brackets, and overlapping entities share one placeholder. Null and empty texts are unchanged.
    Every row counts as a document, including duplicates and rows without an id, and identical
    texts produce identical results.
    """
    with workspace(docs.sparkSession) as store:
        texts = select_keyed_texts(docs)
        frequencies = _compute_document_frequencies(texts, store)
        revealing_terms = store(
            _select_revealing_terms(texts, frequencies, config, store).drop("bits")
        )
        replacement_maps = materialize(
            _build_replacement_maps(texts, revealing_terms, frequencies)
        )

    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    result_type = pa.struct({"text": pa.string(), "spans": pa.list_(span_type)})

    @arrow_udf("text string, spans array<struct<kind: string, start: int, end: int>>")
    def redact_udf(texts: pa.Array, replacements: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), replacements.to_pylist())
        return pa.array(
            [_redact_text(t, dict(entries or ()), config) for t, entries in rows],
            result_type,
        )

    text = clean_text("row.text")
    candidate_text = when(
        _may_contain_entity(text, config) | col("terms").isNotNull(), text
    )
    rows = join_results(docs, replacement_maps, entries="1 + size(terms)")
    rows = rows.select("row", redact_udf(candidate_text, "terms").alias("new"))
    return unnest_rows(
        rows,
        text=coalesce("new.text", "row.text"),
        spans=coalesce("new.spans", array()),
    )


def _may_contain_entity(text: Column, config: DisclosureConfig) -> Column:
    return lit(True) if config.protected else text.rlike(PREFILTER_PATTERN)


def _extract_terms() -> Column:
    return regexp_extract_all(lower("text"), lit(_TERM_PATTERN.pattern), 0)


def _compute_document_frequencies(texts: DataFrame, store: Materializer) -> DataFrame:
    """Count the documents (``with_term``) and distinct texts (``texts_with_term``) per term."""
    texts = texts.select("key.content", "text")
    duplicate_counts = store(
        texts.groupBy("content")
        .agg(*alias_expressions(copies="count(*)"))
        .filter("copies > 1")
    )
    texts = join_by_key(texts, duplicate_counts, "content", "left", counted="copies")
    mentions = texts.select(
        "copies", explode(array_distinct(_extract_terms())).alias("term")
    )
    count_aggs = alias_expressions(
        with_term="count(*)", texts_with_term="round(sum(1 / coalesce(copies, 1)))"
    )
    return store(mentions.groupBy("term").agg(*count_aggs))


def _select_revealing_terms(
    texts: DataFrame,
    frequencies: DataFrame,
    config: DisclosureConfig,
    store: Materializer,
) -> DataFrame:
    """Select the terms above the disclosure thresholds and choose their replacements.

    Stems are tested like terms, using the frequency of their most frequent term. This is
    conservative: it can only overestimate disclosure.
    """
    stem_sql = f"concat(left(term, {config.stem_length}), '*')"
    terms_and_stems = expr(f"array_union(terms, transform(terms, term -> {stem_sql}))")
    pairs = store(
        _count_cooccurrences(
            _extract_entity_contexts(texts, config).withColumn(
                "terms", terms_and_stems
            ),
            store,
        )
    )
    max_aggs = alias_expressions(
        with_term="max(with_term)", texts_with_term="max(texts_with_term)"
    )
    stem_frequencies = frequencies.groupBy(*alias_expressions(term=stem_sql)).agg(
        *max_aggs
    )
    pairs = pairs.join(frequencies.unionByName(stem_frequencies), "term")
    smoothed_prob = (col("n_texts") + 1) / (greatest("texts_with_term", "n_texts") + 2)
    conditional_prob = col("count") / greatest("with_term", "count")
    information_content = log2(texts.count() / col("with_entity"))
    pmi = information_content + log2(conditional_prob)
    has_high_pmi = (pmi > 0) & (pmi >= config.share * information_content)
    is_revealing = has_high_pmi & (smoothed_prob > config.confidence)
    revealing_terms = store(
        pairs.filter(is_revealing).groupBy("term").agg(F.max(pmi).alias("bits"))
    )

    is_stem = col("term").endswith("*")
    terms = revealing_terms.filter(~is_stem).withColumn("stem", expr(stem_sql))
    terms = join_by_key(
        terms, revealing_terms.filter(is_stem).toDF("stem", "stem_bits"), "stem", "left"
    )
    has_safe_stem = col("stem_bits").isNull() & (length("term") > config.stem_length)
    replacement = when(has_safe_stem, col("stem")).otherwise(_REDACTION_PLACEHOLDER)
    return terms.select("term", "bits", replacement.alias("replacement"))


def _count_cooccurrences(contexts: DataFrame, store: Materializer) -> DataFrame:
    """Count the documents (``count``) and distinct texts (``n_texts``) per term-entity pair.

    Only the entity's document frequency (``with_entity``) is kept, and rows are deduplicated.
    """
    dedup_aggs = alias_expressions(
        copies="count(*)", entities="first(entities)", terms="first(terms)"
    )
    contexts = store(contexts.groupBy("content").agg(*dedup_aggs))
    mentions = contexts.select("content", "copies", explode("entities").alias("entity"))
    # Entities that occur in the same texts have the same counts, so keep one representative.
    # Otherwise a long address list would produce the cross product of its addresses and terms.
    occurrence_aggs = alias_expressions(
        with_entity="sum(copies)", found_in="bit_xor(content)"
    )
    entities = (
        mentions.groupBy("entity")
        .agg(*occurrence_aggs)
        .groupBy("with_entity", "found_in")
    )
    entities = store(
        entities.agg(*alias_expressions(entity="min(entity)")).drop("found_in")
    )
    mentions = join_by_key(mentions, entities, "entity")
    pairs = mentions.join(contexts.select("content", "terms"), "content")
    pairs = pairs.select(
        "entity", "with_entity", "copies", explode("terms").alias("term")
    )
    count_aggs = alias_expressions(count="sum(copies)", n_texts="count(*)")
    return (
        pairs.groupBy("entity", "with_entity", "term")
        .agg(*count_aggs)
        .drop("entity")
        .distinct()
    )


def _build_replacement_maps(
    texts: DataFrame, revealing_terms: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Build a term-to-replacement map (``terms``) for each key that has revealing terms."""
    mentions = texts.select("key", explode(_extract_terms()).alias("term"))
    if not is_small(revealing_terms.count()):
        # A few frequent terms account for most mentions, so drop the safe ones before the shuffle.
        total = frequencies.agg(F.sum("with_term")).scalar()
        frequent_terms = frequencies.filter(
            col("with_term") / total * skew.BROADCAST_ROWS > 1
        )
        safe_terms = frequent_terms.select("term").join(
            revealing_terms, "term", "left_anti"
        )
        mentions = mentions.join(broadcast(safe_terms), "term", "left_anti")
    map_aggs = alias_expressions(
        terms="map_from_entries(collect_set(struct(term, replacement)))"
    )
    return join_by_key(mentions, revealing_terms, "term").groupBy("key").agg(*map_aggs)


def _extract_entity_contexts(texts: DataFrame, config: DisclosureConfig) -> DataFrame:
    """Return the hashed ``entities`` and other distinct ``terms`` of each document with entities."""
    list_fields = {"entities": pa.list_(pa.binary()), "terms": pa.list_(pa.string())}
    schema = pa.schema({"content": pa.int64(), **list_fields})

    def hash_entity(kind: str, match: str) -> bytes:
        value = extract_digits(match) if kind in ("card", "phone") else match.lower()
        return sha256(f"{kind}:{value}".encode()).digest()

    def extract_context(content: int, text: str) -> Iterator[dict]:
        if spans := _find_entities(text, config):
            entities = {
                hash_entity(kind, text[start:end]) for kind, start, end in spans
            }
            terms = {
                match[0].lower() for match in _iter_terms_outside_spans(text, spans)
            }
            yield {"content": content, "entities": list(entities), "terms": list(terms)}

    def extract_context_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            rows = [
                context
                for row in batch.to_pylist()
                for context in extract_context(**row)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    candidates = texts.filter(_may_contain_entity(col("text"), config))
    candidates = candidates.select("key.content", "text")
    return candidates.mapInArrow(
        extract_context_batches,
        "content long, entities array<binary>, terms array<string>",
    )


def _find_entities(text: str, config: DisclosureConfig) -> list[Span]:
    spans = find_identifiers(text)
    matches = list(_iter_terms_outside_spans(text, spans)) if config.protected else []
    protected_matches = (
        match for match in matches if match[0].lower() in config.protected
    )
    return spans + [Span("protected", *match.span()) for match in protected_matches]


def _iter_terms_outside_spans(text: str, spans: list[Span]) -> Iterator:
    position = 0
    for start, end in [*sorted(span[1:] for span in spans), (len(text), len(text))]:
        if position < start:
            yield from _TERM_PATTERN.finditer(text, position, start)
        position = max(position, end)


def _redact_text(
    text: str | None, replacements: dict[str, str], config: DisclosureConfig
) -> dict | None:
    spans = _find_entities(text or "", config)
    edits = [(start, end, f"[{kind.upper()}]") for kind, start, end in spans]
    for match in list(_iter_terms_outside_spans(text, spans)) if replacements else []:
        if replacement := replacements.get(match[0].lower()):
            spans.append(Span("term", *match.span()))
            edits.append((*match.span(), replacement))
    if not spans:
        return None

    parts, position = [], 0
    for start, end, replacement in sorted(edits):
        if start >= position:
            parts += [text[position:start], replacement]
        position = max(position, end)
    return {"text": "".join(parts) + text[position:], "spans": spans}
