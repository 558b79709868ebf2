"""Activity with additive distinct counts, so that point-in-time totals are plain sums.

*Bookings* are activity with two extra columns. ``opens_invoice`` flags the first row of a customer's
invoice, and ``new_products`` counts the products first seen for that customer in that row. Both are
computed while a customer's lines are colocated in one partition, which avoids another shuffle.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, expr, when

from tillsight.operators.cleaning import (
    clean_lines,
    distinct_with_place,
    filter_valid_lines,
    with_line_order,
)
from tillsight.operators.skew import apply_per_customer
from tillsight.operators.totals import OPENS_INVOICE, get_first_seen, invoice_activity
from tillsight.settings import DEFAULTS, Settings

NEW_PRODUCTS = "new_products"

_PRODUCT_KEY = ("stock_code",)


def aggregate_ledger_bookings(
    raw: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean raw lines and aggregate them into bookings with one shuffle."""
    deduplicate = partial(distinct_with_place, within=_PRODUCT_KEY)
    return apply_per_customer(
        raw,
        lambda lines: _aggregate_colocated_bookings(
            clean_lines(lines, settings, deduplicate)
        ),
        lambda lines: _aggregate_skewed_bookings(
            clean_lines(lines, settings), filter_valid_lines(lines, settings)
        ),
    )


def aggregate_line_bookings(cleaned: DataFrame) -> DataFrame:
    """Aggregate cleaned lines into bookings with one shuffle."""
    return apply_per_customer(
        cleaned,
        lambda lines: _aggregate_colocated_bookings(
            with_line_order(lines, _PRODUCT_KEY)
        ),
        lambda lines: _aggregate_skewed_bookings(lines, lines),
    )


def select_activity(bookings: DataFrame) -> DataFrame:
    """Return only the activity rows and columns, which are safe to filter arbitrarily."""
    return bookings.filter("n_lines IS NOT NULL").drop(OPENS_INVOICE, NEW_PRODUCTS)


def _aggregate_colocated_bookings(numbered_lines: DataFrame) -> DataFrame:
    """Aggregate bookings from lines colocated by customer and numbered per product in ``_place``."""
    flagged = numbered_lines.withColumn(
        NEW_PRODUCTS, expr("int(_place = 1 AND stock_code IS NOT NULL)")
    )
    return _with_invoice_start_flag(invoice_activity(flagged, NEW_PRODUCTS))


def _aggregate_skewed_bookings(
    cleaned: DataFrame, lines_with_duplicates: DataFrame
) -> DataFrame:
    """Aggregate bookings for skewed customers, where even one product may be too large for a task.

    New products are counted by aggregation instead of a sort, in separate rows with null amounts.
    """
    products = get_first_seen(lines_with_duplicates, "stock_code").groupBy(
        "customer_id", "invoice_ts"
    )
    return _with_invoice_start_flag(invoice_activity(cleaned)).unionByName(
        products.agg(count("*").alias(NEW_PRODUCTS)), allowMissingColumns=True
    )


def _with_invoice_start_flag(activity: DataFrame) -> DataFrame:
    # Rows with a null invoice are never flagged, so they need not share a window partition.
    null_invoice_salt = when(col("invoice").isNull(), col("invoice_ts"))
    invoice_window = Window.partitionBy("customer_id", "invoice", null_invoice_salt)
    row_number = F.row_number().over(
        invoice_window.orderBy(asc_nulls_last("invoice_ts"))
    )
    return activity.withColumn(
        OPENS_INVOICE, col("invoice").isNotNull() & (row_number == 1)
    )
