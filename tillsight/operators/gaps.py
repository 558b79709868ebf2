"""Repurchase gaps (days between a customer's orders), used to choose a churn threshold.

Gaps are whole days, so their cardinality is bounded by the date range. That makes Spark's
exact, weighted ``percentile`` safe here at any number of orders.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lag,
    lit,
    percentile,
    stack,
)

from tillsight.functions import sums
from tillsight.functions.numbers import ratio, total
from tillsight.functions.times import day, month_end, full_days_between
from tillsight.operators.rfm import ALL_SEGMENTS, with_overall_segment
from tillsight.operators.spines import fill_labels, fill_spine
from tillsight.operators.totals import get_first_seen
from tillsight.sources.tables import create_constant_table

GAP_PERCENTILES = (50, 75, 90)
CANDIDATE_THRESHOLDS = (30, 60, 90, 120, 150, 180)


def compute_repurchase_gaps(activity: DataFrame) -> DataFrame:
    """Return weighted gaps per customer: ``n_gaps`` gaps of ``gap_days`` ending on ``order_date``.

    An order is an invoice at its earliest timestamp. Same-day orders are less than a day apart, so
    only each date's first and last order matter, and a window holds at most one row per date.
    """
    orders = get_first_seen(activity, "invoice")
    daily_orders = orders.groupBy(
        "customer_id", day("invoice_ts").alias("order_date")
    ).agg(
        count("*").alias("orders"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    )
    previous_ts = lag("last_ts").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    gaps = stack(
        lit(2),
        *(col("wait"), lit(1).cast("long")),
        *(lit(0).cast("long"), col("orders") - 1),
    )
    return (
        daily_orders.withColumn("wait", full_days_between(previous_ts, "first_ts"))
        .select("customer_id", "order_date", gaps.alias("gap_days", "n_gaps"))
        .filter(col("gap_days").isNotNull() & (col("n_gaps") > 0))
    )


def build_gap_histogram(gaps: DataFrame) -> DataFrame:
    """Count gaps and customers per gap length, and add the cumulative share of gaps.

    The unpartitioned window has one row per gap length, so the date range bounds its size.
    """
    histogram = gaps.groupBy("gap_days").agg(
        *sums("n_gaps"), count_distinct("customer_id").alias("n_customers")
    )
    running_window = Window.orderBy("gap_days")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = ratio(
        F.sum("n_gaps").over(running_window), F.sum("n_gaps").over(full_window)
    )
    return histogram.withColumn("cumulative_share", share)


def summarize_gaps_by_segment(gaps: DataFrame, segmented: DataFrame) -> DataFrame:
    """Return gap count, mean and percentiles for segmented customers, overall and per segment."""
    segment_gaps = gaps.join(segmented.select("customer_id", "segment"), "customer_id")
    histogram = segment_gaps.groupBy("segment", "gap_days").agg(*sums("n_gaps"))
    mean = ratio(F.sum(col("gap_days") * col("n_gaps")), F.sum("n_gaps"))
    grouped = with_overall_segment(histogram).groupBy("segment")
    summary = grouped.agg(*sums("n_gaps"), mean.alias("mean_days"), *_percentiles())
    is_overall = col("segment") == ALL_SEGMENTS
    overall = fill_labels(
        summary.filter(is_overall), "segment", [ALL_SEGMENTS], ["n_gaps"]
    )
    return overall.unionByName(summary.filter(~is_overall))


def summarize_gaps_by_month(gaps: DataFrame) -> DataFrame:
    """Return the count and percentiles of the gaps that ended in each month."""
    grouped = gaps.groupBy(month_end("order_date").alias("month_end"), "gap_days")
    return (
        grouped.agg(*sums("n_gaps"))
        .groupBy("month_end")
        .agg(*sums("n_gaps"), *_percentiles())
    )


def compare_thresholds(
    metrics: DataFrame,
    gaps: DataFrame,
    thresholds: Sequence[int] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """For each churn threshold, summarize the churned customers and the gaps that exceed it."""
    recency_counts = metrics.groupBy(col("recency").alias("days")).agg(
        count("*").alias("customers"), *sums("monetary")
    )
    gap_counts = gaps.groupBy(col("gap_days").alias("days")).agg(*sums("n_gaps"))
    combined_counts = recency_counts.unionByName(gap_counts, allowMissingColumns=True)
    over_threshold = col("days") > col("threshold_days")
    report = (
        combined_counts.withColumn(
            "threshold_days", explode(lit(sorted(set(thresholds))))
        )
        .groupBy("threshold_days")
        .agg(
            total("customers", over_threshold).alias("churned"),
            ratio(total("customers", over_threshold), total("customers")).alias(
                "churn_rate"
            ),
            total("monetary", over_threshold).alias("churned_value"),
            total("n_gaps", over_threshold).alias("longer_gaps"),
            ratio(total("n_gaps", over_threshold), total("n_gaps")).alias(
                "longer_gap_share"
            ),
        )
    )
    spine = create_constant_table(
        gaps.sparkSession, "threshold_days int", threshold_days=thresholds
    )
    return fill_spine(spine, report, zeros=["churned", "churned_value", "longer_gaps"])


def _percentiles() -> list[Column]:
    return [
        percentile("gap_days", p / 100, col("n_gaps")).alias(f"p{p}")
        for p in GAP_PERCENTILES
    ]
