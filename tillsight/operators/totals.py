"""Per-customer aggregates used to derive cohorts, scores, values and features.

There are two common schemas. *Activity* records a customer's amounts for an invoice and timestamp:
``customer_id``, ``invoice``, ``invoice_ts`` and the additive ``AMOUNT_COLUMNS``. *Totals* have one
row per customer: ``first_ts``, ``last_ts``, ``n_invoices``, ``n_cancelled`` and ``AMOUNT_COLUMNS``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tillsight.functions import alias_expressions, sums
from tillsight.functions.numbers import ratio, ratio_or_zero
from tillsight.operators.cleaning import is_cancellation
from tillsight.sources.schemas import MONEY

AMOUNT_COLUMNS = ("n_lines", "net_quantity", "net_spend")
ACTIVITY_KEY = ("customer_id", "invoice", "invoice_ts")
OPENS_INVOICE = "opens_invoice"


def lines_to_activity(cleaned_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Project cleaned lines to the activity schema, one row per line. Null amounts become 0."""
    return cleaned_lines.selectExpr(
        *ACTIVITY_KEY,
        "1 AS n_lines",
        "coalesce(quantity, 0) AS net_quantity",
        f"CAST(coalesce(line_total, 0) AS {MONEY}) AS net_spend",
        *extra_columns,
    )


def invoice_activity(cleaned_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Aggregate lines by customer, invoice and timestamp into far fewer, narrower activity rows."""
    return (
        lines_to_activity(cleaned_lines, *extra_columns)
        .groupBy(*ACTIVITY_KEY)
        .agg(*sums(*AMOUNT_COLUMNS, *extra_columns))
    )


def customer_totals(activity: DataFrame) -> DataFrame:
    """Aggregate activity per customer, grouping by invoice first to avoid distinct counts.

    That shuffle is skipped if an ``opens_invoice`` column flags the first row of each invoice.
    """
    if OPENS_INVOICE in activity.columns:
        invoice_ts = col("invoice_ts")
        first_row_invoice = when(col(OPENS_INVOICE), col("invoice"))
        invoices = activity.withColumns(
            {
                "first_ts": invoice_ts,
                "last_ts": invoice_ts,
                "invoice": first_row_invoice,
            }
        )
    else:
        invoices = activity.groupBy("customer_id", "invoice").agg(
            *alias_expressions(first_ts="min(invoice_ts)", last_ts="max(invoice_ts)"),
            *sums(*AMOUNT_COLUMNS),
        )
    return invoices.groupBy("customer_id").agg(
        *alias_expressions(
            first_ts="min(first_ts)",
            last_ts="max(last_ts)",
            n_invoices="count(invoice)",
        ),
        count_if(is_cancellation()).alias("n_cancelled"),
        *sums(*AMOUNT_COLUMNS),
    )


def aggregate_line_totals(cleaned_lines: DataFrame) -> DataFrame:
    """Compute per-customer totals directly from cleaned lines."""
    return customer_totals(lines_to_activity(cleaned_lines))


def get_first_seen(df: DataFrame, column: str) -> DataFrame:
    """Return the earliest ``invoice_ts`` for each customer and non-null value of ``column``."""
    non_null_df = df.filter(col(column).isNotNull())
    return non_null_df.groupBy("customer_id", column).agg(
        F.min("invoice_ts").alias("invoice_ts")
    )


def compute_return_rates(lines: DataFrame) -> DataFrame:
    """Compute each customer's share of cancelled invoices. Duplicate lines have no effect."""
    invoices = lines.select("customer_id", "invoice").distinct()
    counts = invoices.groupBy("customer_id").agg(
        count("invoice").alias("n_invoices"),
        count_if(is_cancellation()).alias("n_cancelled"),
    )
    return counts.withColumn("return_rate", return_rate())


def return_rate() -> Column:
    """Return the ratio of cancelled invoices to all invoices, or 0 if there are no invoices."""
    return ratio_or_zero("n_cancelled", "n_invoices")


def units_per_invoice() -> Column:
    """Return the average net units per invoice, or null if there are no invoices."""
    return ratio("net_quantity", "n_invoices")


def compute_running_totals(
    activity: DataFrame,
    period_fn: Callable[[str], Column],
    products: DataFrame | None = None,
) -> DataFrame:
    """Compute each customer's cumulative totals as of the end of each of their active periods.

    ``period_fn`` maps a timestamp column to consecutive period numbers, and ``next_period`` is the
    customer's next active period. An invoice or product counts in the period of its first line, so
    all periods are computed in one pass. Passing ``products``, from ``get_first_seen``, adds
    ``n_unique_products``. Window partitions hold one row per period, regardless of line count.
    """
    invoices = get_first_seen(activity, "invoice").withColumns(
        {"n_invoices": lit(1), "n_cancelled": is_cancellation().cast("int")}
    )
    increments = activity.unionByName(invoices, allowMissingColumns=True)
    count_columns = ["n_invoices", "n_cancelled"]
    if products is not None:
        product_increments = products.select(
            "customer_id", "invoice_ts", lit(1).alias("n_unique_products")
        )
        increments = increments.unionByName(
            product_increments, allowMissingColumns=True
        )
        count_columns.append("n_unique_products")

    period_totals = increments.groupBy(
        "customer_id", period_fn("invoice_ts").alias("period")
    ).agg(
        *alias_expressions(first_ts="min(invoice_ts)", last_ts="max(invoice_ts)"),
        *sums(*count_columns, *AMOUNT_COLUMNS),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("period")
    cumulative_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return period_totals.select(
        "customer_id",
        "period",
        lead("period").over(customer_window).alias("next_period"),
        F.min("first_ts").over(cumulative_window).alias("first_ts"),
        "last_ts",
        *[
            F.sum(zeroifnull(name)).over(cumulative_window).alias(name)
            for name in (*count_columns, *AMOUNT_COLUMNS)
        ],
    )


def forward_fill_totals(running_totals: DataFrame, last_period: int) -> DataFrame:
    """Forward-fill running totals over each customer's inactive periods, up to ``last_period``."""
    end_period = least(col("next_period") - 1, lit(last_period))
    in_range_df = running_totals.filter(col("period") <= last_period)
    return in_range_df.withColumn("period", explode(sequence("period", end_period)))
