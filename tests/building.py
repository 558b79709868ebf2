"""Builders for small test inputs. All rows are synthetic."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillsight.sources.schemas import LINES_SCHEMA

HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
BASE_TIMESTAMP = datetime(2023, 1, 1, 12)

_TIME = pa.timestamp("us")
_TEXT = pa.string()
_ID = pa.int64()
_LINE_SCHEMA = {
    "invoice": _TEXT,
    "stock_code": _TEXT,
    "description": _TEXT,
    "quantity": pa.int32(),
    "invoice_ts": _TIME,
    "price": pa.decimal128(12, 3),
    "customer_id": _ID,
    "country": _TEXT,
}
_TABLE_SCHEMAS = {
    "invoice_lines": _LINE_SCHEMA,
    "invoice_feed": {"feed_id": _ID, "arrived_at": _TIME, **_LINE_SCHEMA},
    "invoice_exports": {"file_id": _ID, "file_name": _TEXT, "content": pa.binary()},
    "score_log": {
        "score_id": _ID,
        "model": _TEXT,
        "scored_at": _TIME,
        "customer_id": _ID,
        "score": pa.float64(),
    },
    "segment_grids": {
        "grid": _TEXT,
        "r_score": pa.int32(),
        "fm_score": pa.int32(),
        "segment": _TEXT,
    },
}


def at(day: float) -> datetime:
    """Return the timestamp ``day`` days after ``BASE_TIMESTAMP``."""
    return BASE_TIMESTAMP + timedelta(days=day)


def make_line(
    customer_id=1, invoice="1", day=0, quantity=1, price="1", **overrides
) -> dict:
    """Build an invoice line, using defaults for unspecified fields."""
    return {
        "invoice": invoice,
        "stock_code": "10001",
        "description": "MUG",
        "quantity": quantity,
        "invoice_ts": at(day),
        "price": None if price is None else Decimal(price),
        "customer_id": customer_id,
        "country": "Aldermark",
        **overrides,
    }


def make_lines_df(spark: SparkSession, lines: Sequence[dict]) -> DataFrame:
    """Create a DataFrame of raw invoice lines."""
    return spark.createDataFrame(
        pa.Table.from_pylist(lines, pa.schema(_LINE_SCHEMA)), LINES_SCHEMA
    )


def make_export_row(file_id: int, text: str) -> dict:
    """Build an ``invoice_exports`` row with Latin-1 encoded content."""
    return {
        "file_id": file_id,
        "file_name": f"{file_id}.csv",
        "content": text.encode("latin-1"),
    }


def write_table(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Write rows to a single Parquet file using the named input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(_TABLE_SCHEMAS[table_name])), path
    )


def write_input_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables and return the data directory. Unspecified tables are empty."""
    for name in _TABLE_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
