"""Historical customer lifetime value (CLV) and annual value projected from average daily spend."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from tillsight.functions.numbers import ratio
from tillsight.functions.times import full_days_between
from tillsight.operators.rfm import RFM_COLUMNS
from tillsight.operators.statistics import describe
from tillsight.settings import DEFAULTS, Settings

DAYS_PER_YEAR = 365
VALUE_MEASURES = ("historical_clv", "projected_annual_value")
TAIL_PERCENTILES = (50, 75, 90, 95, 99)
CLV_COLUMNS = (
    *RFM_COLUMNS,
    "active_span_days",
    "historical_clv",
    "has_sufficient_history",
    "projected_annual_value",
)


def with_lifetime_value(totals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add historical CLV and projected annual value.

    The projection is null for short histories, as annualizing a few days of spend is unreliable.
    """
    totals_with_span = totals.withColumn(
        "active_span_days", full_days_between("first_ts", "last_ts")
    )
    has_sufficient_history = col("active_span_days") >= settings.min_projection_days
    return totals_with_span.withColumns(
        {
            "historical_clv": col("net_spend"),
            "has_sufficient_history": has_sufficient_history,
            "projected_annual_value": when(
                has_sufficient_history, _projected_spend(DAYS_PER_YEAR)
            ),
        }
    )


def describe_value_distribution(
    clv: DataFrame, percentiles: Sequence[int] = TAIL_PERCENTILES
) -> DataFrame:
    """Return exact statistics for both CLV measures, with the share of customers each covers."""
    summary = describe(clv, VALUE_MEASURES, percentiles)
    coverage = ratio("n", clv.agg(count("*")).scalar())
    return summary.select(
        "measure", "n", coverage.alias("coverage"), *summary.columns[2:]
    )


def compare_projected_to_actual(
    holdout: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare projected and actual holdout spend for customers with sufficient history."""
    clv = with_lifetime_value(holdout, settings).filter("has_sufficient_history")
    # Cross-multiply to keep the comparison in exact decimal arithmetic.
    is_over_projected = col("net_spend") * settings.holdout_days > col(
        "outcome_spend"
    ) * col("active_span_days")
    return clv.select(
        "customer_id",
        "active_span_days",
        _projected_spend(settings.holdout_days).alias("projected_value"),
        col("outcome_spend").alias("actual_value"),
        is_over_projected.alias("over_projected"),
    )


def _projected_spend(days: int) -> Column:
    return ratio("net_spend", "active_span_days") * days
