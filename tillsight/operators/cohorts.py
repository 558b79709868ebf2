"""Assignment of customers to the retail, wholesale and excluded cohorts.

Bulk buyers would distort scores that rank customers against each other, so they are analysed
separately. A negative net spend means that the purchases behind a refund predate the data; those
customers are excluded unless they buy in bulk.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, expr, when

from tillsight.functions import quote_identifiers
from tillsight.functions.literals import literal
from tillsight.functions.numbers import ratio
from tillsight.operators.cleaning import clean_lines, distinct_with_place
from tillsight.operators.skew import apply_per_customer
from tillsight.operators.spines import fill_labels
from tillsight.operators.statistics import describe
from tillsight.operators.totals import aggregate_line_totals, units_per_invoice
from tillsight.settings import DEFAULTS, Settings

RETAIL, WHOLESALE, EXCLUDED = COHORTS = ("retail", "wholesale", "excluded")
NO_COHORT = "none"


def is_wholesale(settings: Settings = DEFAULTS) -> Column:
    """Return whether net units exceed the threshold times the invoice count, given customer totals."""
    return expr(f"net_quantity > n_invoices * {literal(settings.wholesale_units)}")


def is_negative_spend() -> Column:
    """Return whether net spend is negative, given customer totals."""
    return expr("net_spend < 0")


def cohort(settings: Settings = DEFAULTS) -> Column:
    """Return the cohort name, given customer totals."""
    wholesale_case = when(is_wholesale(settings), WHOLESALE)
    return wholesale_case.when(is_negative_spend(), EXCLUDED).otherwise(RETAIL)


def compute_cohort_flags(totals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the metrics and flags that determine each customer's cohort."""
    return totals.select(
        "customer_id",
        "n_invoices",
        "net_quantity",
        "net_spend",
        units_per_invoice().alias("units_per_invoice"),
        is_wholesale(settings).alias("is_wholesale"),
        is_negative_spend().alias("is_negative_spend"),
        (cohort(settings) == RETAIL).alias("is_retail"),
    )


def find_non_retail_customers(
    totals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the customers flagged as wholesale or negative spend, with the reason."""
    reasons = (
        when(col(f"is_{flag}"), flag) for flag in ("wholesale", "negative_spend")
    )
    flagged = compute_cohort_flags(totals, settings).filter("NOT is_retail")
    reason = concat_ws(" and ", *reasons).alias("reason")
    return flagged.select("customer_id", reason, "units_per_invoice", "net_spend")


def cohort_lines(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return cleaned lines with their customer's ``cohort``.

    The lines are shuffled once: deduplication, aggregation and the join reuse that partitioning. Only
    the cohorts of skewed customers, whose number is bounded, are broadcast. The other customers'
    lines are clustered by customer and invoice, which makes them cheaper to aggregate, store and read.
    """

    def deduplicate_and_cluster(lines: DataFrame) -> DataFrame:
        return distinct_with_place(lines, ["invoice", "stock_code"]).drop("_place")

    def with_cohort(cleaned: DataFrame, join_hint: str) -> DataFrame:
        cohorts = aggregate_line_totals(cleaned).select(
            "customer_id", cohort(settings).alias("cohort")
        )
        labelled = cleaned.join(cohorts.hint(join_hint), "customer_id")
        return labelled.select(*quote_identifiers(cleaned.columns), "cohort")

    return apply_per_customer(
        raw,
        lambda lines: with_cohort(
            clean_lines(lines, settings, deduplicate_and_cluster), "shuffle_hash"
        ),
        lambda lines: with_cohort(clean_lines(lines, settings), "broadcast"),
    )


def compute_cohort_sizes(totals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate customers, lines and revenue for each of the three cohorts."""
    total_customers = totals.agg(count("*")).scalar()
    sizes = totals.groupBy(cohort(settings).alias("cohort")).agg(
        count("*").alias("n_customers"),
        count_if(is_negative_spend()).alias("negative_spend_customers"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("net_spend").alias("revenue"),
    )
    return fill_labels(sizes, "cohort", COHORTS, zeros=sizes.columns[1:]).select(
        "cohort",
        "n_customers",
        ratio("n_customers", total_customers).alias("customer_share"),
        "negative_spend_customers",
        "n_lines",
        "revenue",
    )


def profile_order_sizes(totals: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Profile the distribution of customers' units per invoice against the wholesale threshold."""
    sizes = totals.select(units_per_invoice().alias("units"))
    n_above_threshold = sizes.agg(
        count_if(col("units") > settings.wholesale_units)
    ).scalar()
    profile = describe(sizes, ["units"], percents=(50, 99)).select(
        col("n").alias("n_customers"),
        "p50",
        "p99",
        "max_value",
        n_above_threshold.alias("above_threshold"),
    )
    return profile.withColumn("share_above", ratio("above_threshold", "n_customers"))
