"""Tests for the command-line interface of the corpus jobs."""

import pytest

from tillsight.llm.__main__ import main


def test_job_writes_output(spark, small_dir, tmp_path):
    main(["piece_round_trips", small_dir, str(tmp_path / "ids")])
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert spark.read.parquet(str(tmp_path / "ids")).count() == documents.count()


def test_reports_missing_table_or_column(spark, tmp_path, capsys):
    spark.range(1).toDF("doc_id").write.parquet(str(tmp_path / "documents.parquet"))
    for job, expected_error in {
        "page_texts": "no table pages",
        "personal_data": "columns text",
    }.items():
        with pytest.raises(SystemExit):
            main([job, str(tmp_path), str(tmp_path / "result")])
        assert expected_error in capsys.readouterr().err
