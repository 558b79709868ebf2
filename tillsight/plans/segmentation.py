"""Jobs that compute recency, frequency and monetary (RFM) scores and track customer segments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillsight.job import job
from tillsight.operators import affinity, rfm, segment_trends
from tillsight.operators.actions import TIERS, tier_name
from tillsight.operators.ranking import rank_bucket, with_rank
from tillsight.operators.sketches import estimate_quantile_boundaries
from tillsight.operators.statistics import compute_correlation_matrix
from tillsight.plans.inputs import load_customers, load_history, summarize_lines
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.outputs import OutputFolder
from tillsight.sources.tables import read_segment_grids

SEGMENTS = "rfm_segments"
SNAPSHOTS = "monthly_rfm_snapshots"


@job
def rfm_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute RFM scores and assign a segment to every retail customer.

    Rejects a segment grid that could leave a customer unclassified.
    """
    rfm.validate_segment_grid(settings.segment_grid)
    segments = load_customers(spark, data_dir, settings).segmented
    return OutputFolder(spark, output_dir).write(
        SEGMENTS, segments.select(*rfm.RFM_COLUMNS)
    )


@job
def approx_rfm_scores(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score and segment customers using approximate quintile boundaries to avoid a sort."""
    metrics = load_customers(spark, data_dir, settings).metrics
    boundaries = estimate_quantile_boundaries(metrics, rfm.MEASURES, len(rfm.SCORES))
    return rfm.with_segments(metrics, settings, boundaries).select(*rfm.RFM_COLUMNS)


@job
def customer_ranks(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each retail customer's exact frequency rank, monetary rank and value tier."""
    metrics = load_customers(spark, data_dir, settings).metrics
    columns = ["customer_id", "frequency", "monetary"]
    frequency_ranks = with_rank(metrics.select(*columns), ["frequency", "customer_id"])
    frequency_ranks = frequency_ranks.select(
        *columns, col("rank").alias("frequency_rank")
    )
    return with_rank(frequency_ranks, ["monetary", "customer_id"]).select(
        *frequency_ranks.columns,
        col("rank").alias("monetary_rank"),
        tier_name(rank_bucket(len(TIERS))).alias("value_tier"),
    )


@job
def rfm_correlation(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Correlate the RFM metrics to check that frequency and monetary value can share a score."""
    return compute_correlation_matrix(
        load_customers(spark, data_dir, settings).metrics, rfm.MEASURES
    )


@job
def custom_grid_segments(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each customer a segment under every custom grid in ``segment_grids``."""
    segments = load_customers(spark, data_dir, settings).segmented
    return rfm.apply_segment_grids(segments, read_segment_grids(spark, data_dir))


@job
def monthly_rfm_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    only_month: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill month-end snapshots of every customer's RFM scores and segment.

    The output is partitioned by month. Set ``only_month`` to any date in a month to overwrite
    only that month's partition.
    """
    activity = load_history(spark, data_dir, settings).retail_activity
    snapshots = segment_trends.build_monthly_snapshots(
        activity, settings, only_month, only_month
    )
    output = OutputFolder(spark, output_dir)
    write_fn = output.replace_partitions if only_month else output.write
    return write_fn(SNAPSHOTS, snapshots, partition_by=["month_end"])


@job
def segment_migration(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize customer and value migration between segments since the cutoff."""
    history = load_history(spark, data_dir, settings)
    return segment_trends.compute_segment_migration(
        history.segmented_at_cutoff, history.segmented
    )


@job
def segment_churn_backtest(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether the segments at the cutoff predicted subsequent churn."""
    history = load_history(spark, data_dir, settings)
    return segment_trends.summarize_segment_outcomes(history.segmented_at_cutoff)


@job
def segment_product_affinity(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute product affinity per segment to help choose products for its offers."""
    products = summarize_lines(spark, data_dir, settings, affinity.product_totals)
    return affinity.compute_product_affinity(
        products, load_customers(spark, data_dir, settings).segmented
    )
