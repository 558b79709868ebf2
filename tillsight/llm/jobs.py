"""Jobs that run each corpus operator on its full input table and return easily compared results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tillsight.functions import alias_expressions
from tillsight.llm.decontamination import flag_contamination
from tillsight.llm.documents import fingerprint
from tillsight.llm.embedding_duplicates import find_embedding_groups
from tillsight.llm.identifiers import IDENTIFIER_KINDS
from tillsight.llm.language_model import score_documents
from tillsight.llm.near_duplicates import find_near_duplicate_groups
from tillsight.llm.pieces import load_model, round_trip
from tillsight.llm.quality import score_quality
from tillsight.llm.repeats import remove_repeats
from tillsight.llm.sanitisation import sanitise
from tillsight.llm.sharding import assign_shards, build_group_edges
from tillsight.llm.shingles import SimilarityConfig
from tillsight.llm.site_templates import extract_main_text
from tillsight.llm.tables import read_table
from tillsight.sources.scratch import workspace


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark, with the matched items and longest overlap."""
    flagged = flag_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged.drop("text")


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove text seen earlier in the corpus and report the removed spans as start:end offsets."""
    return remove_repeats(_read_texts(spark, data_dir)).select(
        "doc_id",
        *alias_expressions(
            n_removed_spans="bigint(size(removed))",
            removed_chars="aggregate(removed, 0L, (sum, span) -> sum + span.end - span.start)",
            removed_spans="array_join(transform(removed, s -> concat(s.start, ':', s.end)), ',')",
        ),
        "text",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, co-locating identical texts.

    A document's size is its UTF-8 byte length plus 1. Null texts count as zero bytes and are not
    treated as duplicates.
    """
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    doc_metadata = _read_texts(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        fingerprint(col("text")).alias("digest"),
    )
    with workspace(spark) as store:
        doc_metadata = store(doc_metadata)
        sharded = assign_shards(
            doc_metadata.drop("digest"), build_group_edges(doc_metadata, "digest")
        )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity of their 4-word shingles."""
    return find_near_duplicate_groups(
        _read_texts(spark, data_dir), SimilarityConfig(words=4, threshold=0.85)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding one of seven folds out of training."""
    scores = score_documents(
        _read_texts(spark, data_dir), is_training=~_in_fold(2, of=7)
    )
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )
    return scores.selectExpr("doc_id", "NOT is_training AS held_out", *metric_cols)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a rule ensemble, holding out the labels of one of three folds."""
    held_out = _in_fold(1, of=3)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return score_quality(_read_texts(spark, data_dir), labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        *alias_expressions(predicted="int(score >= 0.5)"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and report how much site boilerplate was removed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "template_chars"
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return round_trip(_read_texts(spark, data_dir), load_model()).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings at 0.95 cosine similarity and flag the one to keep in each group."""
    return find_embedding_groups(read_table(spark, data_dir, "embeddings"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's identifiers by kind, hash their spans, and list all spans to redact."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return sanitise(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of doc_id modulo ``of`` equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
