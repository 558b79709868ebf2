"""As-of join of each cancelled product to its latest preceding purchase.

Purchases and cancellations are unioned into one timeline per customer and product, and the latest
purchase is forward-filled, which avoids a pairwise join of lines.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillsight.functions.numbers import total
from tillsight.functions.times import full_days_between
from tillsight.operators.cleaning import (
    clean_lines,
    is_cancellation,
    filter_valid_lines,
)
from tillsight.operators.ranking import with_running_max
from tillsight.operators.skew import apply_per_customer
from tillsight.settings import DEFAULTS, Settings

_PARTITION_COLUMNS = ("customer_id", "stock_code")

# On equal timestamps, purchases sort before cancellations.
_ORDER_COLUMNS = ("invoice_ts", "is_cancellation", "invoice")


def match_cancellations(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per customer, cancellation invoice and product, with any matching purchase.

    Ties on purchase time resolve to the greatest invoice. Quantities need not match.
    """

    def forward_fill_colocated(lines: DataFrame) -> DataFrame:
        window = Window.partitionBy(*_PARTITION_COLUMNS).orderBy(*_ORDER_COLUMNS)
        latest_purchase = F.max("purchase").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return _build_events(lines, settings).withColumn(
            "running_purchase", latest_purchase
        )

    def forward_fill_skewed(lines: DataFrame) -> DataFrame:
        events = _build_events(lines, settings).distinct()
        return with_running_max(
            events, _ORDER_COLUMNS, "purchase", within=_PARTITION_COLUMNS
        )

    keyed_lines = raw.filter("invoice IS NOT NULL AND stock_code IS NOT NULL")
    filled_events = apply_per_customer(
        keyed_lines, forward_fill_colocated, heavy_work=forward_fill_skewed
    )
    return filled_events.filter("is_cancellation").select(
        "customer_id",
        "invoice",
        "stock_code",
        col("invoice_ts").alias("cancelled_ts"),
        "cancelled_value",
        col("running_purchase.invoice").alias("purchase_invoice"),
        col("running_purchase.invoice_ts").alias("purchase_ts"),
        full_days_between("running_purchase.invoice_ts", "invoice_ts").alias(
            "days_to_cancel"
        ),
    )


def _build_events(lines: DataFrame, settings: Settings) -> DataFrame:
    """Union purchase lines with one event per cancelled product and invoice, at its earliest time."""
    purchase_lines = (
        filter_valid_lines(lines, settings)
        .filter(~is_cancellation())
        .filter("quantity > 0")
    )
    purchase_events = purchase_lines.selectExpr(
        *_PARTITION_COLUMNS,
        "invoice",
        "invoice_ts",
        "false AS is_cancellation",
        "struct(invoice_ts, invoice) AS purchase",
    )
    cancellation_lines = clean_lines(lines.filter(is_cancellation()), settings)
    cancellation_events = cancellation_lines.groupBy(
        *_PARTITION_COLUMNS, "invoice", "is_cancellation"
    ).agg(
        F.min("invoice_ts").alias("invoice_ts"),
        total("line_total").alias("cancelled_value"),
    )
    return purchase_events.unionByName(cancellation_events, allowMissingColumns=True)
