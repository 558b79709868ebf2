"""Parquet tables written in numbered batches, for jobs that must be restartable.

Each batch is a ``batch=<number>`` directory, committed once Spark writes its success marker.
Committed batches are immutable and uncommitted ones are never read, so retrying an interrupted
step neither loses nor duplicates rows. Concurrent writers are not supported.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructField, StructType

from tillsight.functions import alias_expressions
from tillsight.sources.files import SUCCESS_MARKER, glob_paths
from tillsight.sources.outputs import OutputFolder, table_writer

# Batch ID reserved for the initial load, if any. Incremental batches start at 1.
INITIAL_BATCH_ID = 0


class BatchTable:
    """An append-only table."""

    def __init__(
        self,
        folder: OutputFolder,
        name: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.folder = folder
        self.name = name
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(batch_id for batch_id, _ in self._find(SUCCESS_MARKER))

    def next_batch(self) -> int:
        """Return the ID of the next incremental batch."""
        return max(self.batches(), default=INITIAL_BATCH_ID) + 1

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return self.folder.has(self._batch_name(batch_id))

    def lagging_behind(self, source: "BatchTable") -> list[int]:
        """Return the incremental batch IDs committed in ``source`` but not in this table."""
        return sorted(set(source.batches()) - {INITIAL_BATCH_ID, *self.batches()})

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as the given batch, unless that batch is already committed."""
        if not self.has(batch_id):
            typed_df = df.selectExpr(
                *[_cast_to_field(field.name, field) for field in self.schema]
            )
            path = self.folder.path(self._batch_name(batch_id))
            table_writer(typed_df, self.partition_by).parquet(path)

    def stored(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed), including the ``batch`` column."""
        batch_ids = self.batches() if batches is None else batches
        return self._read_folders(
            [self._batch_name(batch_id) for batch_id in batch_ids]
        )

    def stored_partitions(self, partitions: Sequence[str]) -> DataFrame:
        """Read the given ``column=value`` partitions of committed batches, listing no others."""
        matches = self._find("{" + ",".join(partitions) + "}") if partitions else []
        committed = set(self.batches())
        folders = [
            f"{self._batch_name(n)}/{partition}"
            for n, partition in matches
            if n in committed
        ]
        return self._read_folders(folders)

    def _find(self, pattern: str) -> list[tuple[int, str]]:
        """Return the batch ID and name of each batch directory entry matching a glob pattern."""
        paths = glob_paths(
            self.folder.spark, self.folder.path(self._batch_name("*"), pattern)
        )
        entries = (path.split("/")[-2:] for path in paths)
        return [
            (int(batch_dir.removeprefix("batch=")), name) for batch_dir, name in entries
        ]

    def _read_folders(self, names: Sequence[str]) -> DataFrame:
        spark = self.folder.spark
        schema = StructType(list(self.schema)).add("batch", "long")
        if not names:
            return spark.sql(
                f"SELECT {', '.join(_cast_to_field('NULL', f) for f in schema)} WHERE false"
            )
        reader = spark.read.schema(schema).option(
            "basePath", self.folder.path(self.name)
        )
        return reader.parquet(*map(self.folder.path, names))

    def _batch_name(self, batch_id: int | str) -> str:
        return f"{self.name}/batch={batch_id}"


class KeyedTable(BatchTable):
    """A merge-on-read table with upserts and deletes, resolving each key to its latest batch.

    A batch contains only changed keys. Every ``snapshot_every``-th batch is a full snapshot
    instead, so a read never scans more than that many batches.
    """

    snapshot_every = 16

    def __init__(
        self, folder: OutputFolder, name: str, schema: str, key: Sequence[str]
    ):
        super().__init__(folder, name, f"{schema}, is_deleted boolean")
        self.key = list(key)
        self.columns = self.schema.names[:-1]

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current state or the state before a batch, optionally filtered to ``keys``."""
        batch_ids = [n for n in self.batches() if before is None or n < before]
        snapshot_id = max(
            (n for n in batch_ids if n % self.snapshot_every == 0), default=0
        )
        batch_ids = [n for n in batch_ids if n >= snapshot_id]
        df = self.stored(batch_ids)
        if keys is not None:
            df = df.join(keys.distinct(), keys.columns, "left_semi")
        if len(batch_ids) > 1:
            newest_first = Window.partitionBy(*self.key).orderBy(desc("batch"))
            df = df.withColumn("_age", row_number().over(newest_first)).filter(
                "_age = 1"
            )
        return df.filter("NOT is_deleted").select(*self.columns)

    def upsert(self, batch_id: int, changes_df: DataFrame) -> None:
        """Upsert one row per changed key. Rows with ``is_deleted`` set to true are tombstones."""
        if "is_deleted" not in changes_df.columns:
            changes_df = changes_df.withColumn("is_deleted", lit(False))
        if batch_id != INITIAL_BATCH_ID and batch_id % self.snapshot_every == 0:
            unchanged_df = self.read(before=batch_id).join(
                changes_df, self.key, "left_anti"
            )
            unchanged_df = unchanged_df.withColumn("is_deleted", lit(False))
            changes_df = unchanged_df.unionByName(changes_df.select(*self.schema.names))
        self.append(batch_id, changes_df)

    def accumulate(
        self,
        batch_id: int,
        increments_df: DataFrame,
        keys: DataFrame | None = None,
        **aggs: str,
    ) -> None:
        """Aggregate ``increments_df`` with the existing rows by key and upsert the result.

        ``increments_df`` may have multiple rows per key. ``keys`` must cover all of its keys and
        avoids rewriting other rows; it can be omitted for small tables. Columns are summed unless
        ``aggs`` specifies another SQL aggregate function.
        """
        value_columns = [name for name in self.columns if name not in self.key]
        agg_exprs = alias_expressions(
            **{name: f"{aggs.get(name, 'sum')}({name})" for name in value_columns}
        )
        combined_df = self.read(before=batch_id, keys=keys).unionByName(
            increments_df.select(*self.columns)
        )
        self.upsert(batch_id, combined_df.groupBy(*self.key).agg(*agg_exprs))


def _cast_to_field(expression: str, field: StructField) -> str:
    return f"CAST({expression} AS {field.dataType.simpleString()}) AS {field.name}"
