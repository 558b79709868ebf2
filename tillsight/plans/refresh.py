"""Jobs that rebuild multiple output tables from the CSV exports or from stored lines."""

from collections.abc import Mapping
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from tillsight.functions.numbers import total
from tillsight.job import job
from tillsight.models.clustering import with_cluster
from tillsight.operators import revenue
from tillsight.operators.actions import ACTION_COLUMNS, validate_action_grid
from tillsight.operators.churn import label_by_inactivity
from tillsight.operators.cohorts import RETAIL, WHOLESALE
from tillsight.operators.customer_base import TradingHistory, build_retail_history
from tillsight.operators.lifetime_value import CLV_COLUMNS
from tillsight.operators.rfm import MEASURES, RFM_COLUMNS, validate_segment_grid
from tillsight.plans import churn_labels, ingestion, preparation, retention
from tillsight.plans.clusters import CLUSTERS
from tillsight.plans.inputs import stored_lines
from tillsight.plans.segmentation import SEGMENTS
from tillsight.plans.value import LIFETIME_VALUES
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources import exports, reports
from tillsight.sources.ledger import has_ledger, read_ledger
from tillsight.sources.outputs import OutputFolder
from tillsight.sources.schemas import MONEY
from tillsight.sources.stages import StageCache

_REVENUE_COLUMNS = ("line_total", "monetary", "revenue", "total_revenue")


@job
def full_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild every output table from the CSV exports, resuming where an earlier run stopped.

    Returns the row count, customer count and revenue of each stored output. Completed stages are
    reused only if the exports and the settings are unchanged.
    """
    validate_segment_grid(settings.segment_grid)
    validate_action_grid(settings.action_grid)
    output = OutputFolder(spark, output_dir)
    stages = StageCache(
        output, recipe=f"{exports.compute_exports_digest(spark, data_dir)}; {settings}"
    )

    records = stages.run(
        ingestion.EXPORT_RECORDS,
        lambda: ingestion.write_export_records(output, data_dir),
    )
    raw_df = exports.accepted_lines(records).drop("file_id")
    lines = stages.run(
        preparation.COHORT_LINES,
        lambda: preparation.write_cohort_lines(output, raw_df, settings),
    )
    return_rates = stages.run(
        preparation.RETURN_RATES,
        lambda: preparation.write_return_rates(output, raw_df, settings),
    )
    retail_lines = lines.filter(col("cohort") == RETAIL)
    return _summarize_tables(
        {
            "retail_lines": retail_lines,
            "wholesale_lines": lines.filter(col("cohort") == WHOLESALE),
            preparation.RETURN_RATES: return_rates,
            **_build_retail_tables(stages, retail_lines, settings),
        }
    )


@job
def analyse_stored_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the five customer analyses on stored retail lines and join the results by customer.

    ``data_dir`` is the output directory of ``split_cohorts``. If it contains a ledger instead,
    the job first writes the cohort lines as ``split_cohorts`` would, then reads only those.
    """
    validate_segment_grid(settings.segment_grid)
    validate_action_grid(settings.action_grid)
    output = OutputFolder(spark, output_dir)
    if has_ledger(spark, data_dir):
        preparation.write_cohort_lines(output, read_ledger(spark, data_dir), settings)
        data_dir = output.root
    history = build_retail_history(stored_lines(spark, data_dir), settings)

    segments = output.write(SEGMENTS, history.segmented.select(*RFM_COLUMNS))
    labels = output.write(
        churn_labels.INACTIVITY_LABELS, label_by_inactivity(segments, settings)
    )
    clv_df = output.write(LIFETIME_VALUES, history.valued.select(*CLV_COLUMNS))
    training_df = output.write(churn_labels.TRAINING_TABLE, history.training_rows)
    actions_df = retention.write_actions(
        output, retention.learned_actions(history, training_df)
    )
    projections = (
        (segments, *MEASURES, "segment"),
        (labels, "is_churned AS is_inactive"),
        (clv_df, "projected_annual_value"),
        (
            training_df,
            "n_unique_products AS training_products",
            "is_churned AS holdout_churned",
        ),
        (actions_df, *ACTION_COLUMNS),
    )
    tables = (df.selectExpr("customer_id", *columns) for df, *columns in projections)
    return reduce(
        lambda joined_df, df: joined_df.join(df, "customer_id", "left"), tables
    )


def _build_retail_tables(
    stages: StageCache, retail_lines: DataFrame, settings: Settings
) -> dict[str, DataFrame]:
    """Build the downstream retail tables, reading the stored lines only if a stage must run."""

    @cache
    def get_history() -> TradingHistory:
        return build_retail_history(retail_lines, settings)

    tables = {}
    builders = {
        SEGMENTS: lambda: get_history().segmented.select(*RFM_COLUMNS),
        CLUSTERS: lambda: with_cluster(tables[SEGMENTS], settings),
        churn_labels.INACTIVITY_LABELS: lambda: label_by_inactivity(
            tables[SEGMENTS], settings
        ),
        churn_labels.TRAINING_TABLE: lambda: get_history().training_rows,
        LIFETIME_VALUES: lambda: get_history().valued.select(*CLV_COLUMNS),
        retention.ACTION_TABLE: lambda: retention.learned_actions(
            get_history(), tables[churn_labels.TRAINING_TABLE]
        ),
    }
    for name, build in builders.items():
        tables[name] = stages.table(name, build)

    tables[reports.MONTHLY_REVENUE] = stages.run(
        reports.MONTHLY_REVENUE,
        lambda: reports.write_monthly_revenue(
            stages.output, revenue.monthly_revenue(get_history())
        ),
        "csv",
    )
    tables[reports.KPI_SUMMARY] = stages.run(
        reports.KPI_SUMMARY,
        lambda: reports.write_kpi_summary(
            stages.output, revenue.compute_kpi_summary(get_history())
        ),
        "json",
    )
    return tables


def _summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row count, distinct customers and revenue per table; null for missing columns."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        columns = df.columns
        customer_count = (
            count_distinct("customer_id") if "customer_id" in columns else lit(None)
        )
        total_revenue = next(
            (total(column) for column in _REVENUE_COLUMNS if column in columns),
            lit(None),
        )
        return df.agg(
            lit(name).alias("artifact"),
            count("*").alias("n_rows"),
            customer_count.cast("long").alias("n_customers"),
            total_revenue.cast(MONEY).alias("revenue"),
        )

    return reduce(
        DataFrame.union, (summarize_table(name, df) for name, df in tables.items())
    )
