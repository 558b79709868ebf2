"""Read input tables stored as ``<name>.parquet`` in a data directory."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.errors import MissingInputError
from tillsight.sources import schemas
from tillsight.sources.files import exists, join_path

EXPORT_ARCHIVE = "invoice_exports"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read invoice lines that arrived after the ledger closed. Delivery is at-least-once."""
    return _read(spark, data_dir, "invoice_feed", schemas.FEED_SCHEMA)


def read_export_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV exports, one row per file."""
    return _read(spark, data_dir, EXPORT_ARCHIVE, schemas.EXPORT_ARCHIVE_SCHEMA)


def read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read churn scores logged by external systems."""
    return _read(spark, data_dir, "score_log", schemas.SCORE_LOG_SCHEMA)


def read_segment_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the custom rule sets that map RFM grid cells to segment names."""
    return _read(spark, data_dir, "segment_grids", schemas.SEGMENT_GRIDS_SCHEMA)


def create_constant_table(
    spark: SparkSession, schema: str, **columns: Iterable
) -> DataFrame:
    """Create a small DataFrame from column values, using Arrow to avoid Python workers."""
    spark_schema = StructType.fromDDL(schema)
    values = {name: list(column) for name, column in columns.items()}
    return spark.createDataFrame(
        pa.table(values, to_arrow_schema(spark_schema)), spark_schema
    )


def _read(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    path = table_path(data_dir, name)
    if not exists(spark, path):
        raise MissingInputError(f"{data_dir} holds no table {name}.parquet")
    return spark.read.schema(schema).parquet(path)
