"""Segments over time: month-end snapshots, SCD Type 2 history, migration and outcomes."""

from datetime import date, datetime
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, lag, lead

from tillsight.functions.numbers import ratio
from tillsight.functions.times import days, month_number, numbered_month_end
from tillsight.operators import rfm
from tillsight.operators.churn import LABEL
from tillsight.operators.ranking import BucketBoundaries, compute_grouped_boundaries
from tillsight.operators.totals import forward_fill_totals, compute_running_totals
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.schemas import MONEY
from tillsight.sources.scratch import materialize
from tillsight.sources.tables import create_constant_table

NOT_YET_SEEN = "Not Yet Seen"

_BOUNDARIES_SCHEMA = (
    "period int, recency_borders array<struct<value: bigint, customer_id: bigint>>, "
    "frequency_borders array<struct<value: bigint, customer_id: bigint>>, "
    f"monetary_borders array<struct<value: {MONEY}, customer_id: bigint>>"
)


def build_monthly_snapshots(
    activity: DataFrame,
    settings: Settings = DEFAULTS,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Return the RFM scores and segment of every customer seen as of each ``month_end``.

    All months come from one pass over the activity and share one sort for their quintiles. If
    given, the months containing ``first`` and ``last`` are inclusive limits on the months ranked.
    """
    metrics = _compute_monthly_metrics(activity, first or date.min, last or date.max)
    metrics, boundaries = _with_monthly_borders(metrics)
    scored = rfm.with_segments(metrics, settings, boundaries)
    return scored.select(
        numbered_month_end("period").alias("month_end"), *rfm.RFM_COLUMNS
    )


def build_segment_versions(snapshots: DataFrame) -> DataFrame:
    """Collapse a customer's consecutive snapshots with the same segment into SCD Type 2 rows."""
    customer_window = Window.partitionBy("customer_id").orderBy("month_end")
    segment_changed = ~lag("segment").over(customer_window).eqNullSafe(col("segment"))
    version_starts = snapshots.withColumn("changed", segment_changed).filter("changed")
    valid_to = lead("month_end").over(customer_window)
    return version_starts.select(
        "customer_id",
        col("month_end").alias("valid_from"),
        valid_to.alias("valid_to"),
        "segment",
        valid_to.isNull().alias("is_current"),
    )


def compute_segment_migration(before: DataFrame, now: DataFrame) -> DataFrame:
    """Aggregate customer count and current spend for each pair of previous and current segment."""
    previous_segments = before.select(
        "customer_id", col("segment").alias("from_segment")
    )
    transitions = (
        now.join(previous_segments, "customer_id", "left")
        .fillna({"from_segment": NOT_YET_SEEN})
        .groupBy("from_segment", col("segment").alias("to_segment"))
        .agg(count("*").alias("customers"), F.sum("monetary").alias("monetary"))
    )
    from_segment_total = F.sum("customers").over(Window.partitionBy("from_segment"))
    return transitions.withColumn(
        "share_of_from", ratio("customers", from_segment_total)
    )


def summarize_segment_outcomes(segmented_at_cutoff: DataFrame) -> DataFrame:
    """Summarize post-cutoff churn and revenue by the customers' segment at the cutoff."""
    return segmented_at_cutoff.groupBy("segment").agg(
        count("*").alias("customers"),
        F.sum(LABEL).alias("churned"),
        avg(LABEL).alias("churn_rate"),
        F.sum("outcome_spend").alias("outcome_revenue"),
    )


def _compute_monthly_metrics(activity: DataFrame, first: date, last: date) -> DataFrame:
    """Compute monthly metrics since acquisition, as of a day after each month's latest activity."""
    running_totals = compute_running_totals(activity, month_number)
    running_totals = materialize(
        running_totals.drop("first_ts", "n_cancelled", "n_lines", "net_quantity")
    )
    latest_by_month = dict(
        running_totals.groupBy("period").agg(F.max("last_ts")).collect()
    )
    months = range(
        min(latest_by_month, default=0), max(latest_by_month, default=-1) + 1
    )
    reference_times = create_constant_table(
        activity.sparkSession,
        "period int, latest timestamp_ntz",
        period=months,
        # Forward-fill the latest timestamp through months with no activity.
        latest=accumulate(
            (latest_by_month.get(month, datetime.min) for month in months), max
        ),
    )
    monthly_totals = forward_fill_totals(running_totals, last_period=months.stop - 1)
    min_period, max_period = (
        (day.year - 1970) * 12 + day.month - 1 for day in (first, last)
    )
    monthly_totals = monthly_totals.filter(
        col("period").between(min_period, max_period)
    )
    return rfm.with_metrics(
        monthly_totals.join(broadcast(reference_times), "period"),
        col("latest") + days(1),
    )


def _with_monthly_borders(metrics: DataFrame) -> tuple[DataFrame, BucketBoundaries]:
    """Return the metrics with monthly quintile boundary columns, and SQL references to them."""
    by_month = compute_grouped_boundaries(
        metrics, rfm.MEASURES, len(rfm.SCORES), within=["period"]
    )
    boundary_lookup = create_constant_table(
        metrics.sparkSession,
        _BOUNDARIES_SCHEMA,
        period=[month for (month,) in by_month],
        **{
            f"{name}_borders": [boundaries[name] for boundaries in by_month.values()]
            for name in rfm.MEASURES
        },
    )
    indices = range(len(rfm.SCORES) - 1)
    boundary_exprs = {
        name: [f"{name}_borders[{i}]" for i in indices] for name in rfm.MEASURES
    }
    return metrics.join(broadcast(boundary_lookup), "period"), boundary_exprs
