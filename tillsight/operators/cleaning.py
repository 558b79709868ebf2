"""Filtering and deduplication of raw invoice lines.

String comparisons are exact throughout: ``m`` and ``POST `` are products, ``c123`` is a purchase.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr, rank, row_number

from tillsight.functions import quote_identifiers
from tillsight.functions.literals import build_in_predicate
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.ledger import require_columns
from tillsight.sources.schemas import LINE_COLUMNS


def is_anonymous() -> Column:
    """Return whether the line has no customer ID."""
    return expr("customer_id IS NULL")


def is_priced() -> Column:
    """Return whether the line has a positive price. Never null."""
    return expr("price IS NOT NULL AND price > 0")


def is_product(settings: Settings = DEFAULTS) -> Column:
    """Return whether the line is not a fee or adjustment. A null stock code counts as a product."""
    is_fee = build_in_predicate("stock_code", settings.non_product_codes)
    return expr(f"stock_code IS NULL OR NOT {is_fee}")


def is_cancellation() -> Column:
    """Return whether the invoice number starts with a capital C. Never null."""
    return expr("coalesce(startswith(invoice, 'C'), false)")


def line_total() -> Column:
    """Return the line's exact, signed value."""
    return expr("quantity * price")


def filter_valid_lines(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter to priced product lines of known customers, without deduplicating.

    This needs no shuffle and is sufficient for min, max and distinct count aggregations.
    """
    require_columns(raw, LINE_COLUMNS)
    return raw.filter(~is_anonymous() & is_priced() & is_product(settings))


def clean_lines(
    raw: DataFrame,
    settings: Settings = DEFAULTS,
    deduplicate: Callable[[DataFrame], DataFrame] = lambda lines: lines.distinct(),
) -> DataFrame:
    """Return valid, deduplicated lines with ``is_cancellation`` and ``line_total``.

    Cancellations are kept so that they net out of a customer's spend. Extra input columns pass
    through and are part of the deduplication key. A table that tracks earlier lines passes its own
    ``deduplicate``, so that one shuffle finds duplicates both among new lines and against old ones.
    """
    deduplicated = deduplicate(filter_valid_lines(raw, settings))
    return deduplicated.withColumns(
        {"is_cancellation": is_cancellation(), "line_total": line_total()}
    )


def with_line_order(
    lines: DataFrame, within: Sequence[str], tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Add ``_place``, the row number by time per customer and one or two ``within`` columns.

    Tied lines share a ``_rank``. The leading sort key packs the customer and those columns into one
    integer, which avoids most string comparisons and keeps each customer's lines contiguous.
    """
    sort_prefix = "bigint(customer_id)"
    for name in within:
        sort_prefix = f"shiftleft({sort_prefix}, 16) | (hash({name}) & 65535)"
    window = Window.partitionBy("_lead", "customer_id", *within)
    ordered_window = window.orderBy(
        asc_nulls_last("invoice_ts"), *quote_identifiers(tie_breakers)
    )
    rank_columns = {
        "_place": row_number().over(ordered_window),
        "_rank": rank().over(ordered_window),
    }
    return (
        lines.withColumn("_lead", expr(sort_prefix))
        .withColumns(rank_columns)
        .drop("_lead")
    )


def distinct_with_place(lines: DataFrame, within: Sequence[str]) -> DataFrame:
    """Apply ``with_line_order`` and deduplicate in one sort on all columns, where only duplicates tie."""
    tie_breakers = [
        name
        for name in lines.columns
        if name not in ("customer_id", "invoice_ts", *within)
    ]
    return (
        with_line_order(lines, within, tie_breakers)
        .filter("_place = _rank")
        .drop("_rank")
    )


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate a feed, keeping each line's earliest arrival time as ``first_arrived_at``."""
    return feed.groupBy(*LINE_COLUMNS).agg(
        F.min("arrived_at").alias("first_arrived_at")
    )
