"""Read the raw invoice lines that most jobs use as input."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillsight.errors import MissingColumnsError, MissingInputError
from tillsight.sources import exports
from tillsight.sources.files import exists, compute_listing_digest
from tillsight.sources.schemas import EXPORT_HEADER, LINE_COLUMNS, LINE_TYPES
from tillsight.sources.scratch import materialize
from tillsight.sources.tables import table_path


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``invoice_lines`` table, falling back to CSV exports if it does not exist.

    The table's schema is inferred and then validated, because an explicit read schema would fill
    missing columns with nulls and drop extra ones.
    """
    if path := find_ledger_table_path(spark, data_dir):
        return normalize_columns(spark.read.parquet(path))
    validated_df = materialize(
        exports.check_records(exports.read_csv_records(spark, data_dir))
    )
    return exports.accepted_lines(exports.require_valid_records(validated_df)).drop(
        "file_id"
    )


def has_ledger(spark: SparkSession, data_dir: str) -> bool:
    """Return whether ``data_dir`` contains raw invoice lines, as a table or as CSV exports."""
    has_table = exists(spark, table_path(data_dir, "invoice_lines"))
    return has_table or exports.has_csv_files(spark, data_dir)


def compute_ledger_digest(spark: SparkSession, data_dir: str) -> str:
    """Compute a digest for detecting changes to the input files of ``read_ledger``."""
    if path := find_ledger_table_path(spark, data_dir):
        return compute_listing_digest(spark, path)
    return compute_listing_digest(spark, data_dir, exports.FILE_PATTERN)


def normalize_columns(
    lines: DataFrame, renames: Mapping[str, str] = EXPORT_HEADER
) -> DataFrame:
    """Rename and cast invoice line columns to the canonical schema, preserving extra columns."""
    lines = lines.withColumnsRenamed(
        {old: renames[old] for old in lines.columns if old in renames}
    )
    require_columns(lines, LINE_COLUMNS)
    actual_types = dict(lines.dtypes)
    casts = {
        name: dtype for name, dtype in LINE_TYPES.items() if actual_types[name] != dtype
    }
    return lines.withColumns(
        {name: col(name).cast(dtype) for name, dtype in casts.items()}
    )


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise if ``df`` is missing any required column."""
    actual_columns = df.columns
    missing = [name for name in required_columns if name not in actual_columns]
    if missing:
        raise MissingColumnsError(
            f"The input lacks the columns {missing}; it has {actual_columns}"
        )


def find_ledger_table_path(spark: SparkSession, data_dir: str) -> str | None:
    """Return the ledger table's path, or ``None`` if only CSV exports are available."""
    path = table_path(data_dir, "invoice_lines")
    if exists(spark, path):
        return path
    if not exports.has_csv_files(spark, data_dir):
        raise MissingInputError(
            f"{data_dir} holds neither invoice_lines.parquet nor CSV exports"
        )
    return None
