"""Monthly revenue series and summary KPIs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    stack,
    when,
)

from tillsight.functions import display, alias_expressions
from tillsight.functions.numbers import total
from tillsight.functions.times import (
    moment,
    month_end,
    month_number,
    numbered_month_end,
)
from tillsight.operators.customer_base import TradingHistory
from tillsight.operators.skew import join_customers
from tillsight.operators.spines import fill_spine, build_month_spine
from tillsight.sources.scratch import materialize


def monthly_revenue(history: TradingHistory) -> DataFrame:
    """Return net retail revenue for every month in the date range, with 0 for empty months."""
    by_month = history.retail_activity.groupBy(
        month_end("invoice_ts").alias("month_end")
    )
    return fill_spine(
        build_month_spine(history.members, "first_ts", "last_ts"),
        by_month.agg(F.sum("net_spend").alias("revenue")),
        zeros=["revenue"],
    )


def compute_kpi_summary(history: TradingHistory) -> DataFrame:
    """Summarize retail customers, invoices, revenue and date range. Shared invoices count once."""
    invoice_count = history.retail_activity.agg(count_distinct("invoice")).scalar()
    kpis = history.members.agg(
        count("*").alias("n_customers"),
        total("net_spend").alias("total_revenue"),
        display.date_range(F.min("first_ts"), F.max("last_ts")).alias("date_range"),
    )
    return kpis.select(
        "n_customers",
        invoice_count.alias("n_transactions"),
        "total_revenue",
        "date_range",
    )


def compute_segment_revenue(history: TradingHistory) -> DataFrame:
    """Compute revenue, active customers and invoices for every month and current segment."""
    segments = history.segmented.select("customer_id", "segment")
    segment_revenue = (
        join_customers(history.activity, segments)
        .groupBy(month_end("invoice_ts").alias("month_end"), "segment")
        .agg(
            F.sum("net_spend").alias("revenue"),
            count_distinct("customer_id").alias("active_customers"),
            count_distinct("invoice").alias("n_invoices"),
        )
    )
    segment_names = lit(
        [row.segment for row in segments.select("segment").distinct().collect()]
    )
    spine = build_month_spine(history.members, "first_ts", "last_ts")
    spine = spine.withColumn("segment", explode(segment_names.cast("array<string>")))
    return fill_spine(
        spine, segment_revenue, zeros=["revenue", "active_customers", "n_invoices"]
    )


def compute_cohort_retention(history: TradingHistory) -> DataFrame:
    """Compute retention and revenue by month for each monthly acquisition cohort.

    Each window partition holds at most one row per month.
    """
    month = month_number("invoice_ts").alias("month")
    customer_months = history.retail_activity.groupBy("customer_id", month)
    customer_months = customer_months.agg(F.sum("net_spend").alias("revenue"))
    customer_months = customer_months.withColumn(
        "acquired", F.min("month").over(Window.partitionBy("customer_id"))
    )
    aggs = alias_expressions(active_customers="count(*)", revenue="sum(revenue)")
    cohort_activity = materialize(
        customer_months.groupBy("acquired", "month").agg(*aggs)
    )

    spine = cohort_activity.filter("month = acquired").select(
        "acquired",
        col("active_customers").alias("acquired_customers"),
        explode(sequence("acquired", month_number(moment(history.latest)))).alias(
            "month"
        ),
    )
    running_window = Window.partitionBy("acquired").orderBy("month")
    return fill_spine(
        spine, cohort_activity, zeros=["active_customers", "revenue"]
    ).select(
        numbered_month_end("acquired").alias("acquired_month_end"),
        numbered_month_end("month").alias("month_end"),
        *alias_expressions(months_since="month - acquired"),
        "acquired_customers",
        "active_customers",
        *alias_expressions(retention_rate="active_customers / acquired_customers"),
        "revenue",
        F.sum("revenue").over(running_window).alias("cumulative_revenue"),
    )


def compare_monthly_revenue(old: DataFrame, new: DataFrame) -> DataFrame:
    """Join two revenue series and mark each month as inserted, deleted, updated or unchanged."""
    old_revenue = col("old_revenue")
    new_revenue = col("new_revenue")
    status = (
        when(old_revenue.isNull(), "inserted")
        .when(new_revenue.isNull(), "deleted")
        .when(old_revenue != new_revenue, "updated")
        .otherwise("unchanged")
    )
    return (
        old.withColumnRenamed("revenue", "old_revenue")
        .join(new.withColumnRenamed("revenue", "new_revenue"), "month_end", "full")
        .withColumn("status", status)
    )


def format_overview(summary: DataFrame, monthly: DataFrame) -> DataFrame:
    """Format the summary KPIs and the monthly revenue series for display."""
    stacked_kpis = stack(
        lit(4),
        *(lit("Customers"), display.format_thousands("n_customers")),
        *(lit("Transactions"), display.format_thousands("n_transactions")),
        *(lit("Total Revenue"), display.format_pounds("total_revenue")),
        *(lit("Date Range"), col("date_range")),
    )
    kpis = summary.select(
        lit("summary").alias("section"), stacked_kpis.alias("metric", "display")
    )
    trend = monthly.select(
        lit("monthly").alias("section"),
        col("month_end").cast("string").alias("metric"),
        display.format_pounds("revenue").alias("display"),
    )
    return kpis.unionByName(trend)
