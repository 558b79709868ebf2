"""Read and write tables in a job's output directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tillsight.errors import (
    MissingColumnsError,
    MissingOutputError,
    UnusableOutputError,
)
from tillsight.functions import quote_identifiers
from tillsight.sources.files import SUCCESS_MARKER, exists, join_path
from tillsight.sources.scratch import make_scratch_folder

FORMATS = ("parquet", "csv", "json")

_WILDCARDS = "*?[]{}"
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Options for a lossless round trip, preserving whitespace, line breaks, quotes, backslashes,
# microseconds, and the distinction between empty strings and nulls.
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": _TIME_FORMAT,
    },
    "json": {"ignoreNullFields": "false", "timestampNTZFormat": _TIME_FORMAT},
}
_READ_OPTIONS = {
    "parquet": {},
    "csv": _WRITE_OPTIONS["csv"]
    | {"multiLine": "true", "nullValue": "\0", "mode": "FAILFAST"},
    "json": _WRITE_OPTIONS["json"] | {"mode": "FAILFAST"},
}


def table_writer(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrameWriter:
    """Return a full-overwrite writer that emits a success marker, regardless of session config."""
    return (
        df.write.mode("overwrite")
        .partitionBy(*partition_by)
        .option("partitionOverwriteMode", "STATIC")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


class OutputFolder:
    """A directory of named tables. Overwriting one table does not affect the others.

    If ``path`` is omitted, tables go to a scratch directory that is deleted on application exit.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.root = str(path) if path else make_scratch_folder(spark)
        if any(character in self.root for character in _WILDCARDS):
            raise UnusableOutputError(
                f"Spark would read {self.root} back as a wildcard pattern"
            )

    def path(self, *parts: str) -> str:
        """Return the path of a table or file in the output directory."""
        return join_path(self.root, *parts)

    def has(self, name: str) -> bool:
        """Return whether the table has a success marker."""
        return exists(self.spark, self.path(name, SUCCESS_MARKER))

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df`` as Parquet, CSV or JSON and read it back."""
        writer = table_writer(df, partition_by).options(**_WRITE_OPTIONS[file_format])
        writer.format(file_format).save(self.path(name))
        return self.read(name, df.schema, file_format).select(
            *quote_identifiers(df.columns)
        )

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        """Overwrite only the partitions of a Parquet table that are present in ``df``."""
        if not self.has(name):
            return self.write(name, df, partition_by=partition_by)
        writer = table_writer(df, partition_by).option(
            "partitionOverwriteMode", "DYNAMIC"
        )
        writer.parquet(self.path(name))
        return self.read(name, df.schema).select(*quote_identifiers(df.columns))

    def read(
        self, name: str, schema: StructType | str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read a table with the given schema. Raise if it is missing or partially written."""
        if not self.has(name):
            raise MissingOutputError(
                f"The table {name} is missing or unfinished in {self.root}"
            )
        reader = self.spark.read.schema(schema).options(**_READ_OPTIONS[file_format])
        return reader.format(file_format).load(self.path(name))

    def read_checked(
        self, name: str, schema: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read another run's table, raising on missing columns instead of reading them as null."""
        df = self.read(name, schema, file_format)
        if df.inputFiles():
            reader = self.spark.read.options(**_READ_OPTIONS[file_format]).format(
                file_format
            )
            actual_columns = reader.load(self.path(name)).columns
            if missing := [
                column for column in df.columns if column not in actual_columns
            ]:
                raise MissingColumnsError(
                    f"The table {name} in {self.root} lacks {missing}"
                )
        return df
