"""Audits of the rows, customers and revenue that cleaning and cohort rules exclude from the ledger."""

from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    stack,
    struct,
    when,
)

from tillsight.functions import quote_identifiers, sums
from tillsight.functions.numbers import ratio, total
from tillsight.functions.times import month_end
from tillsight.operators import cohorts
from tillsight.operators.cleaning import is_anonymous, is_priced, is_product, line_total
from tillsight.operators.skew import apply_per_customer
from tillsight.operators.spines import fill_labels, fill_spine, build_month_spine
from tillsight.operators.totals import ACTIVITY_KEY, AMOUNT_COLUMNS, customer_totals
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.schemas import MONEY
from tillsight.sources.scratch import materialize

# Standard product stock code format: five digits and an optional letter.
STANDARD_STOCK_CODE_PATTERN = r"[0-9]{5}[A-Za-z]?"


class CleaningOutcome(IntEnum):
    """Cleaning rules in evaluation order; a raw row gets the first match, or ``KEPT``."""

    ANONYMOUS = 1
    DUPLICATE = 2
    NULL_PRICE = 3
    NONPOSITIVE_PRICE = 4
    NON_PRODUCT = 5
    KEPT = 6


BAD_PRICE_OUTCOMES = (CleaningOutcome.NULL_PRICE, CleaningOutcome.NONPOSITIVE_PRICE)


def has_cleaning_outcome(*outcomes: CleaningOutcome) -> Column:
    """Return whether the row's ``fate`` column is one of ``outcomes``."""
    return col("fate").isin([outcome.value for outcome in outcomes])


def classify_first_occurrence(settings: Settings = DEFAULTS) -> Column:
    """Return the cleaning outcome of a row that has a customer and is not a duplicate."""
    return (
        when(col("price").isNull(), CleaningOutcome.NULL_PRICE.value)
        .when(~is_priced(), CleaningOutcome.NONPOSITIVE_PRICE.value)
        .when(~is_product(settings), CleaningOutcome.NON_PRODUCT.value)
        .otherwise(CleaningOutcome.KEPT.value)
    )


def build_audit_activity(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Materialize the audit input: all raw rows as activity, with the cleaning outcome in ``fate``."""

    def aggregate_by_outcome(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*ACTIVITY_KEY, "fate").agg(
            F.sum("copies").alias("n_lines"),
            total(col("copies") * col("quantity")).alias("net_quantity"),
            total(col("copies") * line_total()).cast(MONEY).alias("net_spend"),
        )

    def audit_customer_lines(lines: DataFrame) -> DataFrame:
        counted = lines.groupBy(*quote_identifiers(lines.columns)).agg(
            count("*").alias("_count")
        )
        outcome_counts = stack(
            lit(2),
            *(classify_first_occurrence(settings), lit(1).cast("long")),
            *(lit(CleaningOutcome.DUPLICATE.value), col("_count") - 1),
        )
        classified = counted.select(
            *ACTIVITY_KEY, "quantity", "price", outcome_counts.alias("fate", "copies")
        )
        return aggregate_by_outcome(classified.filter(col("copies") > 0))

    anonymous = raw.filter(is_anonymous()).withColumns(
        {"fate": lit(CleaningOutcome.ANONYMOUS.value), "copies": lit(1).cast("long")}
    )
    return materialize(
        apply_per_customer(raw, audit_customer_lines).unionByName(
            aggregate_by_outcome(anonymous)
        )
    )


def summarize_cleaning_steps(audit_activity: DataFrame) -> DataFrame:
    """Count the rows dropped by each rule, and the rows, customers and invoices left after it.

    A customer or invoice remains until its last row is dropped, so two max aggregations replace
    twelve distinct counts.
    """

    def get_final_outcomes(key_column: str, unit: str) -> DataFrame:
        final = (
            audit_activity.filter(col(key_column).isNotNull())
            .groupBy(key_column)
            .agg(F.max("fate").alias("fate"))
        )
        return final.select("fate", lit(1).alias(unit))

    counts = (
        audit_activity.select("fate", col("n_lines").alias("rows"))
        .unionByName(
            get_final_outcomes("customer_id", "customers"), allowMissingColumns=True
        )
        .unionByName(
            get_final_outcomes("invoice", "invoices"), allowMissingColumns=True
        )
    )
    rules = [
        "raw",
        *[
            outcome.name.lower()
            for outcome in CleaningOutcome
            if outcome is not CleaningOutcome.KEPT
        ],
    ]
    steps = [
        struct(
            lit(step).alias("step"),
            lit(rule).alias("rule"),
            total("rows", col("fate") == step).alias("rows_dropped"),
            *[
                total(unit, col("fate") > step).alias(f"{unit}_left")
                for unit in ("rows", "customers", "invoices")
            ],
        )
        for step, rule in enumerate(rules)
    ]
    return counts.agg(array(*steps).alias("steps")).select(inline("steps"))


def compute_exclusion_shares(
    audit_activity: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the lines, customers and revenue each exclusion affects, relative to its input."""
    flags = cohorts.compute_cohort_flags(
        _compute_valid_totals(audit_activity), settings
    )
    flags = flags.select("customer_id", "is_wholesale", "is_negative_spend")
    amounts = audit_activity.groupBy("customer_id", "fate").agg(*sums(*AMOUNT_COLUMNS))

    # Rule name -> (lowest outcome in the rule's input, exclusion predicate).
    rules = {
        "anonymous": (
            CleaningOutcome.ANONYMOUS,
            has_cleaning_outcome(CleaningOutcome.ANONYMOUS),
        ),
        "duplicate": (
            CleaningOutcome.DUPLICATE,
            has_cleaning_outcome(CleaningOutcome.DUPLICATE),
        ),
        "price": (
            CleaningOutcome.NULL_PRICE,
            has_cleaning_outcome(*BAD_PRICE_OUTCOMES),
        ),
        "non_product": (
            CleaningOutcome.NON_PRODUCT,
            has_cleaning_outcome(CleaningOutcome.NON_PRODUCT),
        ),
        "wholesale": (CleaningOutcome.KEPT, col("is_wholesale")),
        "negative_spend": (CleaningOutcome.KEPT, col("is_negative_spend")),
    }
    checks = [
        struct(
            lit(rule).alias("rule"),
            lit(min_outcome.value).alias("start"),
            predicate.alias("hit"),
        )
        for rule, (min_outcome, predicate) in rules.items()
    ]
    customer_impact = (
        amounts.join(flags, "customer_id", "left")
        .select("customer_id", "fate", "n_lines", "net_spend", inline(array(*checks)))
        .filter(col("fate") >= col("start"))
        .groupBy("customer_id", "rule")
        .agg(
            total("n_lines", col("hit")).alias("lines_hit"),
            total("net_spend", col("hit")).alias("revenue_hit"),
            F.sum("net_spend").alias("revenue"),
        )
    )
    affected_customers = count(when(col("lines_hit") > 0, col("customer_id")))
    report = customer_impact.groupBy("rule").agg(
        F.sum("lines_hit").alias("lines_hit"),
        affected_customers.alias("customers_hit"),
        F.sum("revenue_hit").alias("revenue_hit"),
        ratio(affected_customers, count("customer_id")).alias("customer_share"),
        ratio(F.sum("revenue_hit"), F.sum("revenue")).alias("revenue_share"),
    )
    return fill_labels(
        report, "rule", list(rules), ["lines_hit", "customers_hit", "revenue_hit"]
    )


def build_revenue_bridge(
    audit_activity: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down monthly raw revenue into each exclusion and the remaining retail revenue."""
    labels = _compute_valid_totals(audit_activity).select(
        "customer_id", cohorts.cohort(settings).alias("cohort")
    )
    amounts = audit_activity.groupBy(
        "customer_id", month_end("invoice_ts").alias("month_end"), "fate"
    )
    labelled = amounts.agg(*sums("net_spend")).join(labels, "customer_id", "left")
    is_valid = has_cleaning_outcome(CleaningOutcome.KEPT)
    components = {
        "raw_revenue": None,
        "anonymous": has_cleaning_outcome(CleaningOutcome.ANONYMOUS),
        "duplicates": has_cleaning_outcome(CleaningOutcome.DUPLICATE),
        "bad_price": has_cleaning_outcome(*BAD_PRICE_OUTCOMES),
        "non_product": has_cleaning_outcome(CleaningOutcome.NON_PRODUCT),
        "wholesale": is_valid & (col("cohort") == cohorts.WHOLESALE),
        "negative_spend": is_valid & (col("cohort") == cohorts.EXCLUDED),
        "retail": is_valid & (col("cohort") == cohorts.RETAIL),
    }
    monthly = labelled.groupBy("month_end").agg(
        *[
            total("net_spend", predicate).alias(name)
            for name, predicate in components.items()
        ]
    )
    return fill_spine(
        build_month_spine(audit_activity, "invoice_ts", "invoice_ts"),
        monthly,
        zeros=list(components),
    )


def summarize_anonymous_lines(raw: DataFrame) -> DataFrame:
    """Summarize the raw rows and revenue with no customer ID, and their shares of the total."""
    rows = count("*")
    anonymous_rows = count_if(is_anonymous())
    revenue = total(line_total())
    anonymous_revenue = total(line_total(), is_anonymous())
    return raw.agg(
        rows.alias("raw_rows"),
        anonymous_rows.alias("anonymous_rows"),
        ratio(anonymous_rows, rows).alias("row_share"),
        revenue.alias("raw_revenue"),
        anonymous_revenue.alias("anonymous_revenue"),
        ratio(anonymous_revenue, revenue).alias("revenue_share"),
    )


def find_nonstandard_stock_codes(
    raw: DataFrame,
    settings: Settings = DEFAULTS,
    pattern: str = STANDARD_STOCK_CODE_PATTERN,
) -> DataFrame:
    """Summarize raw stock codes that do not fully match ``pattern``, per code and description."""
    nonstandard = raw.filter(~col("stock_code").rlike(rf"\A(?:{pattern})\z"))
    return nonstandard.groupBy("stock_code", "description").agg(
        count("*").alias("n_lines"),
        count_distinct("customer_id").alias("n_customers"),
        total(line_total()).alias("revenue"),
        (~is_product(settings)).alias("is_non_product"),
    )


def _compute_valid_totals(audit_activity: DataFrame) -> DataFrame:
    return customer_totals(
        audit_activity.filter(has_cleaning_outcome(CleaningOutcome.KEPT))
    )
