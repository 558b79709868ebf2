"""Tests for input validation, extra columns and schema normalization during cleaning."""

import pytest
from pyspark.sql.functions import array, col, explode, lit

from tests.building import make_line, make_lines_df
from tests.comparing import assert_same_rows, to_sorted_tuples
from tillsight.errors import MissingColumnsError, MissingInputError
from tillsight.plans.preparation import clean_transactions, split_cohorts
from tillsight.sources.ledger import normalize_columns
from tillsight.sources.schemas import EXPORT_HEADER


def test_missing_column_raises_with_column_name(spark, tmp_path):
    make_lines_df(spark, [make_line()]).drop("price").write.parquet(
        f"{tmp_path}/invoice_lines.parquet"
    )
    with pytest.raises(MissingColumnsError, match="price"):
        clean_transactions(spark, tmp_path)


def test_missing_input_table_raises(spark, tmp_path):
    with pytest.raises(MissingInputError, match="invoice_lines"):
        clean_transactions(spark, tmp_path)


@pytest.mark.parametrize("job", [clean_transactions, split_cohorts])
def test_extra_columns_are_preserved_and_used_in_deduplication(spark, tmp_path, job):
    till_col = explode(array(lit("north"), lit("north"), lit("south"), lit(None)))
    raw_df = make_lines_df(spark, [make_line()]).withColumn("Till no.", till_col)
    raw_df.write.parquet(f"{tmp_path}/invoice_lines.parquet")
    assert to_sorted_tuples(job(spark, tmp_path), "`Till no.`") == [
        (None,),
        ("north",),
        ("south",),
    ]


def test_normalizes_export_column_names_and_types(spark):
    expected_df = make_lines_df(
        spark, [make_line(12346, price="2.55"), make_line(None)]
    )
    raw_df = expected_df.withColumns(
        {n: col(n).cast("double") for n in ("customer_id", "price")}
    )
    assert_same_rows(normalize_columns(raw_df.toDF(*EXPORT_HEADER)), expected_df)
