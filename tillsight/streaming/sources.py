"""File stream sources that read the input tables and CSV folders in place.

Spark's checkpoint tracks processed files, so a later run picks up only new files, regardless of
the event times of their rows. Files are processed in arrival order.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamReader

from tillsight.errors import MissingInputError
from tillsight.incremental.deliveries import split_by_range
from tillsight.sources import exports, schemas
from tillsight.sources.files import exists, is_file, join_path, compute_listing_digest
from tillsight.sources.ledger import find_ledger_table_path, normalize_columns
from tillsight.sources.tables import table_path

BATCH_BYTES_CONF_KEY = "spark.tillsight.stream.batchBytes"
_DEFAULT_BATCH_BYTES = 4 << 30


@dataclass(frozen=True)
class Source:
    """A stream, its identifier, and a function that splits a micro-batch into job input batches."""

    stream: DataFrame
    identity: str
    deliveries: Callable[[DataFrame], list[DataFrame]]

    def then(self, transform: Callable[[DataFrame], DataFrame]) -> "Source":
        """Return a copy of this source that applies ``transform`` to every batch."""
        return replace(
            self,
            deliveries=lambda df: [
                transform(batch_df) for batch_df in self.deliveries(df)
            ],
        )


def create_table_source(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    order_column: str,
    batches: int,
) -> Source:
    """Stream a Parquet table in about ``batches`` batches, or more if they would be too large.

    A file cannot span micro-batches, so a table with too few files is split into ranges of
    ``order_column``. A single-file table is treated as a new source whenever it changes.
    """
    path = table_path(data_dir, name)
    if not exists(spark, path):
        raise MissingInputError(f"{data_dir} holds no table {name}.parquet")
    reader, num_splits = _create_rate_limited_reader(spark, path, "*", batches)
    location = identity = path
    if is_file(spark, path):
        # File streams require a directory or a glob pattern.
        location = join_path(data_dir, f"{{{name}}}.parquet")
        identity = compute_listing_digest(spark, path)
    stream = reader.schema(schema).parquet(location)
    return Source(
        stream, identity, lambda df: split_by_range(df, order_column, num_splits)
    )


def create_feed_source(spark: SparkSession, data_dir: str, batches: int) -> Source:
    """Stream the invoice lines received after the ledger closed, in arrival order."""
    return create_table_source(
        spark, data_dir, "invoice_feed", schemas.FEED_SCHEMA, "arrived_at", batches
    )


def create_csv_folder_source(spark: SparkSession, folder: str, batches: int) -> Source:
    """Stream records from the CSV files in a folder, in batches of whole files."""
    exports.require_csv_files(spark, folder)
    reader, _ = _create_rate_limited_reader(
        spark, folder, exports.FILE_PATTERN, batches
    )
    lines = exports.read_file_lines(reader, folder)
    return Source(lines, folder, lambda df: [exports.extract_file_records(df)])


def create_ledger_source(spark: SparkSession, data_dir: str, batches: int) -> Source:
    """Stream the same raw invoice lines that ``read_ledger`` reads."""
    if path := find_ledger_table_path(spark, data_dir):
        schema = spark.read.parquet(path).schema.toDDL()
        source = create_table_source(
            spark, data_dir, "invoice_lines", schema, "invoice_ts", batches
        )
        return replace(source, stream=normalize_columns(source.stream))
    csv_source = create_csv_folder_source(spark, data_dir, batches)
    return csv_source.then(exports.check_records).then(exports.accepted_lines)


def _create_rate_limited_reader(
    spark: SparkSession, path: str, pattern: str, batches: int
) -> tuple[DataStreamReader, int]:
    """Return a reader that caps micro-batch size, and the number of splits per micro-batch."""
    if batches < 1:
        raise ValueError(f"batches must be at least 1, not {batches}")
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    file_count, total_bytes = files.agg(count("*"), F.sum("length")).first()
    max_bytes = int(spark.conf.get(BATCH_BYTES_CONF_KEY, str(_DEFAULT_BATCH_BYTES)))
    max_bytes = min(max_bytes, (total_bytes or 0) // batches + 1)
    # By default, Spark skips files whose timestamp is over a week older than the latest file's.
    reader = spark.readStream.options(maxBytesPerTrigger=max_bytes, maxFileAge="36500d")
    return reader, -(-batches // max(file_count, 1))
