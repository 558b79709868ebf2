"""Schemas for input tables and for outputs consumed by downstream jobs."""

from collections.abc import Mapping

MONEY = "decimal(38,3)"

LINE_TYPES = {
    "invoice": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_ts": "timestamp_ntz",
    "price": "decimal(12,3)",
    "customer_id": "bigint",
    "country": "string",
}
LINE_COLUMNS = tuple(LINE_TYPES)

# Maps the header fields of a point-of-sale CSV export, in file order, to column names.
EXPORT_HEADER = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_ts",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


LINES_SCHEMA = to_ddl(LINE_TYPES)
FEED_SCHEMA = f"feed_id bigint, arrived_at timestamp_ntz, {LINES_SCHEMA}"
EXPORT_ARCHIVE_SCHEMA = "file_id bigint, file_name string, content binary"
SCORE_LOG_SCHEMA = "score_id bigint, model string, scored_at timestamp_ntz, customer_id bigint, score double"
SEGMENT_GRIDS_SCHEMA = "grid string, r_score int, fm_score int, segment string"

CLEANED_LINES_SCHEMA = (
    f"{LINES_SCHEMA}, is_cancellation boolean, line_total decimal(23,3)"
)
SEGMENT_TABLE_SCHEMA = f"customer_id bigint, recency bigint, frequency bigint, monetary {MONEY}, segment string"
TRAINING_TABLE_SCHEMA = (
    f"customer_id bigint, recency bigint, frequency bigint, monetary {MONEY}, "
    "tenure_days bigint, n_unique_products bigint, avg_order_value double, return_rate double, "
    "is_churned int"
)
ACTION_TABLE_SCHEMA = (
    f"customer_id bigint, segment string, recency bigint, historical_clv {MONEY}, "
    "churn_probability double, risk_tier string, value_tier string, recommended_action string"
)
SEGMENT_RISKS_SCHEMA = f"{SEGMENT_TABLE_SCHEMA}, churn_probability double, risk_tier string, value_tier string"
MONTHLY_REVENUE_SCHEMA = f"month_end date, revenue {MONEY}"
KPI_SUMMARY_SCHEMA = f"n_customers bigint, n_transactions bigint, total_revenue {MONEY}, date_range string"
