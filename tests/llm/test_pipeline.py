"""Tests that every corpus pipeline stage takes effect. The injected documents are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    make_edge_case_rows,
    read_sample_rows,
)
from tillsight.sources.scratch import materialize


def write_corpus_inputs(
    spark, source_dir: str, target_dir, rows: list[tuple], tables: int | None = None
) -> str:
    """Write the documents and copy the sample labels and benchmark, up to ``tables`` rows if set."""
    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs_df.write.parquet(f"{target_dir}/documents.parquet")
    for name in ("labels", "benchmark"):
        df = spark.read.parquet(f"{source_dir}/{name}.parquet")
        (df if tables is None else df.limit(tables)).write.parquet(
            f"{target_dir}/{name}.parquet"
        )
    return str(target_dir)


@pytest.fixture(scope="module")
def planted(medium_dir):
    """Return the sample documents plus variants, word-reversed to avoid matching the originals."""
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(medium_dir, "documents")
    ]
    first, second, third = (
        " ".join(reversed(rows[index][1].split(" "))) for index in (6, 7, 9)
    )
    return rows + [
        (5000, first),
        (5001, first.replace(" ", "$$$ ")),
        (5002, first),
        (5003, f"{first} and more"),
        (5004, f"{second}\n{read_sample_rows(medium_dir, 'benchmark')[0]['text']}"),
        (5005, f"{third} nobody@mail.example"),
    ]


def test_each_stage_handles_its_injected_documents(
    spark, medium_dir, tmp_path, planted
):
    rows = corpus_pipeline.run(
        spark, write_corpus_inputs(spark, medium_dir, tmp_path, planted)
    ).collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows) == len(rows_by_id) > 0.65 * len(planted)
    assert [doc_id for doc_id in sorted(rows_by_id) if doc_id >= 5000] == [5000, 5005]
    assert rows_by_id[5000].text == dict(planted)[5000] and rows_by_id[
        5005
    ].text.endswith(" [EMAIL]")
    for row in rows:
        assert (
            row.round_trips
            and row.n_tokens == len(row.ids)
            and row.n_chars == len(row.text)
        )
    assert_conflicting_columns_unchanged(rows)


def test_stages_preserve_edge_case_rows_and_columns(spark, small_dir, tmp_path):
    data_dir = write_corpus_inputs(
        spark, small_dir, tmp_path, make_edge_case_rows(), tables=0
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
    assert Counter((row.doc_id, row.text) for row in docs_df.collect()) == Counter(
        set(make_edge_case_rows())
    )


def test_empty_input_returns_no_rows(spark, small_dir, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus_inputs(spark, small_dir, tmp_path, [])
        ).collect()
        == []
    )
