"""Five-stage pipeline that turns raw documents into training token ids using ``tillsight.llm``.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Edge-case
rows are handled as documented by each operator, and extra columns pass through all stages.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size

from tillsight.llm.decontamination import drop_contaminated
from tillsight.llm.documents import unnest_rows, nest_rows
from tillsight.llm.near_duplicates import drop_near_duplicates
from tillsight.llm.pieces import load_model, round_trip
from tillsight.llm.quality import drop_low_quality
from tillsight.llm.sanitisation import sanitise
from tillsight.llm.tables import read_table
from tillsight.session import build_session
from tillsight.sources.scratch import materialize, workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a rule ensemble trained on the input documents' labels."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that overlap a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and the terms that reveal it, recomputing ``n_chars`` for modified texts."""
    redacted_df = sanitise(nest_rows(docs, col("doc_id"), col("text")))
    column_updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        column_updates["n_chars"] = expr(
            "if(size(spans) > 0, length(text), row.n_chars)"
        )
    return unnest_rows(redacted_df, **column_updates)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ``ids``, ``n_tokens`` and ``round_trips`` (whether decoding restores the text)."""
    tokenized_df = round_trip(nest_rows(docs, col("text")), load_model())
    return unnest_rows(
        tokenized_df,
        ids=col("ids"),
        n_tokens=size("ids").cast("long"),
        round_trips=expr("decoded = coalesce(text, '')"),
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", hide_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    with workspace(spark) as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("result_dir", help="a new folder for the result, as Parquet")
    given = parser.parse_args()
    run(build_session(), given.data_dir).write.parquet(given.result_dir)
