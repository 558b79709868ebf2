"""Test skew handling and query plan properties that only matter at scale."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, spark_partition_id

from tests.comparing import assert_same_rows
from tillsight.operators import actions, skew
from tillsight.operators.cohorts import cohort_lines
from tillsight.operators.customer_base import aggregate_ledger_totals
from tillsight.plans.preparation import customer_return_rate
from tillsight.sources import exports
from tillsight.sources.ledger import read_ledger


def get_query_plan(df: DataFrame, capsys, mode: str = "simple") -> str:
    df.explain(mode)
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def skewed(spread_spark):
    """Return skewed data: customer 0 has a third of the rows, and about a tenth have a null customer_id."""
    customer_id_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 1000 + 1 END AS customer_id"
    return spread_spark.range(30_000, numPartitions=4).selectExpr(
        "id", customer_id_expr
    )


def test_only_dominant_customer_is_detected_as_hot_key(skewed):
    assert skew.heavy_customers(skewed) == [0]


def test_only_hot_keys_are_collected_regardless_of_partition_count(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "500")
    df = session.range(30_000, numPartitions=4).selectExpr(
        "id * sign(id % 3) AS customer_id"
    )
    collected_dfs = []
    original_collect = type(df).collect
    monkeypatch.setattr(
        type(df),
        "collect",
        lambda self: collected_dfs.append(self) or original_collect(self),
    )
    assert skew.heavy_customers(df) == [0]
    (hot_keys_df,) = collected_dfs
    assert hot_keys_df.count() == 1
    assert (
        "TakeOrdered" not in hot_keys_df._jdf.queryExecution().executedPlan().toString()
    )


def test_regular_keys_are_colocated_and_hot_keys_stay_distributed(skewed):
    partitioned_df = skew.apply_per_customer(
        skewed, lambda df: df.withColumn("task", spark_partition_id())
    )
    partition_counts = dict(
        partitioned_df.groupBy("customer_id").agg(count_distinct("task")).collect()
    )
    assert partition_counts.pop(0) == 4
    assert set(partition_counts.values()) == {1} and None not in partition_counts


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_above_broadcast_threshold_matches_regular_join(
    skewed, monkeypatch, how
):
    df = skewed.filter("customer_id IS NOT NULL")
    lookup_df = df.sparkSession.range(0, 2000, 2).selectExpr(
        "id AS customer_id", "-id AS label"
    )
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 999)
    assert_same_rows(
        skew.join_customers(df, lookup_df, how), df.join(lookup_df, "customer_id", how)
    )


def test_cleaning_and_aggregation_use_one_shuffle_without_skew(
    spark, small_dir, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "heavy_customers", lambda df: [])
    assert (
        get_query_plan(
            aggregate_ledger_totals(read_ledger(spark, small_dir)), capsys
        ).count("Exchange")
        == 1
    )


def test_cohort_join_reuses_cleaning_shuffle(spark, small_dir, monkeypatch, capsys):
    monkeypatch.setattr(skew, "heavy_customers", lambda df: [-1])
    lines_df = cohort_lines(read_ledger(spark, small_dir))
    lines_df.collect()
    final_plan = get_query_plan(lines_df, capsys).split("Initial Plan")[0]
    assert final_plan.count("- Exchange") == final_plan.count("- ReusedExchange") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    plan = get_query_plan(customer_return_rate(spark, small_dir), capsys, "formatted")
    assert "IsNotNull(customer_id)" in plan and "GreaterThan(price,0.000)" in plan
    assert "description" not in plan


def test_filtering_validated_records_parses_only_once(spark, small_dir, capsys):
    validated_df = exports.check_records(exports.read_records(spark, small_dir))
    assert (
        get_query_plan(exports.get_rejected_records(validated_df), capsys).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_call_list_applies_group_limit_before_shuffle(spark, capsys):
    df = spark.range(100).selectExpr(
        "id AS customer_id",
        "string(id % 3) AS segment",
        "id * 2 AS historical_clv",
        "0.5D AS churn_probability",
        "'High' AS risk_tier",
        "'Call' AS recommended_action",
    )
    pre_shuffle_plan = get_query_plan(actions.build_call_list(df, 5), capsys).split(
        "Exchange"
    )[1]
    assert "WindowGroupLimit" in pre_shuffle_plan
    full_list_df = actions.build_call_list(df, 5000)
    assert_same_rows(
        full_list_df.filter("call_rank <= 5"), actions.build_call_list(df, 5)
    )
