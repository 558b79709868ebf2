"""Jobs that compute and analyse customer lifetime value (CLV)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.numbers import ratio
from tillsight.job import job
from tillsight.operators import lifetime_value
from tillsight.operators.churn import compute_totals_at_cutoff
from tillsight.operators.cohorts import WHOLESALE
from tillsight.operators.lifetime_value import CLV_COLUMNS
from tillsight.operators.sketches import estimate_value_percentiles
from tillsight.operators.totals import return_rate, units_per_invoice
from tillsight.plans.inputs import load_customers, load_history
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.outputs import OutputFolder

LIFETIME_VALUES = "customer_clv"


@job
def customer_clv(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute historical CLV per retail customer, and an annual projection if history allows."""
    clv_df = load_customers(spark, data_dir, settings).valued
    return OutputFolder(spark, output_dir).write(
        LIFETIME_VALUES, clv_df.select(*CLV_COLUMNS)
    )


@job
def clv_distribution(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize historical and projected CLV, including tail percentiles and customer coverage."""
    customers = load_customers(spark, data_dir, settings).members
    return lifetime_value.describe_value_distribution(
        lifetime_value.with_lifetime_value(customers, settings)
    )


@job
def approx_clv_percentiles(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate percentiles of lifetime value, overall and per segment."""
    return estimate_value_percentiles(load_customers(spark, data_dir, settings).valued)


@job
def clv_projection_backtest(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each customer's projected value at the cutoff with their actual holdout spend."""
    history = load_history(spark, data_dir, settings)
    cutoff_totals = compute_totals_at_cutoff(
        history.activity, history.members, history.cutoff
    )
    return lifetime_value.compare_projected_to_actual(cutoff_totals, settings)


@job
def wholesale_account_report(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each account's segment, CLV and revenue share within the wholesale cohort."""
    accounts = load_customers(spark, data_dir, settings, WHOLESALE)
    total_revenue = accounts.members.agg(F.sum("net_spend")).scalar()
    return accounts.valued.select(
        *CLV_COLUMNS,
        units_per_invoice().alias("units_per_invoice"),
        return_rate().alias("return_rate"),
        ratio("monetary", total_revenue).alias("revenue_share"),
    )
