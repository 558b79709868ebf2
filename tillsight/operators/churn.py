"""Churn labels and the features that predict them.

Predicting an inactivity label from current recency would leak the target. Training rows are
therefore built at a cutoff: features use the lines up to it, and the label uses the lines after.
Cohorts are still assigned over the whole period.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, zeroifnull

from tillsight.functions.numbers import integer_divide, ratio, ratio_or_zero, total
from tillsight.functions.times import days, moment, full_days_between
from tillsight.operators.rfm import with_metrics
from tillsight.operators.spines import fill_labels
from tillsight.operators.totals import (
    forward_fill_totals,
    customer_totals,
    return_rate,
    compute_running_totals,
)
from tillsight.settings import DEFAULTS, Settings

# The inputs of the churn models, in the order of the feature vector.
FEATURES = (
    "recency",
    "frequency",
    "monetary",
    "tenure_days",
    "n_unique_products",
    "avg_order_value",
    "return_rate",
)
LABEL = "is_churned"


def with_features(totals: DataFrame, as_of: Column) -> DataFrame:
    """Add the features at ``as_of`` to totals that already have ``n_unique_products``."""
    return with_metrics(totals, as_of).withColumns(
        {
            "tenure_days": full_days_between("first_ts", as_of),
            "n_unique_products": zeroifnull("n_unique_products"),
            "avg_order_value": ratio_or_zero("net_spend", "n_invoices"),
            "return_rate": return_rate(),
        }
    )


def label_by_inactivity(metrics: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Label customers as churned if their recency exceeds the inactivity threshold."""
    is_inactive = col("recency") > settings.inactivity_days
    return metrics.select("customer_id", "recency", is_inactive.alias(LABEL))


def with_holdout_label(totals: DataFrame, cutoff: Column) -> DataFrame:
    """Return the customers seen by the cutoff, labelled 1 if they have no line after it."""
    existing_customers = totals.filter(col("first_ts") <= cutoff)
    return existing_customers.withColumn(LABEL, (col("last_ts") <= cutoff).cast("int"))


def compute_totals_at_cutoff(
    activity: DataFrame, totals: DataFrame, cutoff: Column
) -> DataFrame:
    """Recompute ``totals`` as of the cutoff, with the churn label and post-cutoff spend."""
    outcomes = with_holdout_label(totals, cutoff).select(
        "customer_id", LABEL, col("net_spend").alias("final_spend")
    )
    history = customer_totals(activity.filter(col("invoice_ts") <= cutoff))
    return (
        history.join(outcomes, "customer_id")
        .withColumn("outcome_spend", col("final_spend") - col("net_spend"))
        .drop("final_spend")
    )


def summarize_population_at_cutoff(
    activity: DataFrame, totals: DataFrame, cutoff: Column
) -> DataFrame:
    """Count returning, churned and new customers, and their lines on each side of the cutoff."""
    history = activity.filter(col("invoice_ts") <= cutoff).groupBy("customer_id")
    line_counts = history.agg(F.sum("n_lines").alias("history_lines"))
    status = (
        when(col("first_ts") > cutoff, "new")
        .when(col("last_ts") > cutoff, "returning")
        .otherwise("churned")
    )
    customers = totals.join(line_counts, "customer_id", "left").fillna(
        {"history_lines": 0}
    )
    counts = customers.groupBy(status.alias("status")).agg(
        count("*").alias("customers"),
        F.sum("history_lines").alias("history_lines"),
        F.sum(col("n_lines") - col("history_lines")).alias("outcome_lines"),
    )
    metric_columns = counts.columns[1:]
    report = fill_labels(
        counts, "status", ["returning", "churned", "new"], zeros=metric_columns
    )
    return report.select("status", cutoff.alias("cutoff_ts"), *metric_columns)


def find_returning_customers(activity: DataFrame, cutoff: Column) -> DataFrame:
    """Return customers active on both sides of the cutoff, with the inactivity gap spanning it."""
    invoice_ts = col("invoice_ts")
    customers = activity.groupBy("customer_id").agg(
        F.max(when(invoice_ts <= cutoff, invoice_ts)).alias("last_seen_ts"),
        F.min(when(invoice_ts > cutoff, invoice_ts)).alias("returned_ts"),
        total("net_spend", invoice_ts > cutoff).alias("outcome_spend"),
    )
    return customers.dropna().withColumn(
        "silent_days", full_days_between("last_seen_ts", "returned_ts")
    )


def compute_class_balance(labelled: DataFrame, group_column: str) -> DataFrame:
    """Compute customer, churned and retained counts and the churn rate per group."""
    churned = count_if(col(LABEL).cast("boolean"))
    return labelled.groupBy(group_column).agg(
        count("*").alias("customers"),
        churned.alias("churned"),
        (count("*") - churned).alias("retained"),
        ratio(churned, count("*")).alias("churn_rate"),
    )


def build_rolling_datasets(
    activity: DataFrame,
    products: DataFrame,
    latest_ts: datetime | None,
    holdout_days: int,
) -> DataFrame:
    """Build features and labels at cutoffs spaced every ``holdout_days`` before ``latest_ts``.

    Period 0 ends at ``latest_ts`` and period -1 at the most recent cutoff. A customer has churned at
    a cutoff unless they are active in the period immediately after it.
    """

    def get_period_index(ts_column: str) -> Column:
        return -integer_divide(
            full_days_between(ts_column, moment(latest_ts)), holdout_days
        ).cast("int")

    snapshots = forward_fill_totals(
        compute_running_totals(activity, get_period_index, products), last_period=-1
    )
    is_retained = col("next_period").eqNullSafe(col("period") + 1)
    labelled = snapshots.withColumns(
        {
            "cutoff_ts": moment(latest_ts) + days(col("period") * holdout_days),
            LABEL: (~is_retained).cast("int"),
        }
    )
    features = with_features(labelled, col("cutoff_ts"))
    return features.select("cutoff_ts", "customer_id", *FEATURES, LABEL)
