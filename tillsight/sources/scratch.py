"""Materialize intermediate results so they survive executor loss.

Results are written under the shared directory configured by ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillsight.errors import MissingSharedFolderError
from tillsight.sources.files import folder_for_block, join_path, make_temp_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Evaluates a DataFrame once and returns the materialized result.
Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise MissingSharedFolderError(
            f"Set {SHARED_FOLDER_SETTING} to a shared folder"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillsight-"))
    return spark.sparkContext.getCheckpointDir()


def make_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch directory in shared storage, deleted on application exit."""
    return make_temp_folder(
        spark, get_shared_folder(spark), f"tillsight-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back.

    Unlike a checkpoint, Parquet allows downstream column pruning and gives the planner accurate
    size statistics.
    """
    return _materialize_to_path(
        rows, join_path(make_scratch_folder(rows.sparkSession), "rows")
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer whose tables are deleted on exit and must not be read afterwards."""
    with folder_for_block(
        spark, get_shared_folder(spark), f"tillsight-{uuid.uuid4().hex}"
    ) as temp_dir:
        yield lambda rows: _materialize_to_path(
            rows, join_path(temp_dir, uuid.uuid4().hex)
        )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` eagerly, preserving partitioning and ordering.

    Also sets the checkpoint directory if needed, which MLlib uses to truncate lineage between
    iterations.
    """
    spark = rows.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _materialize_to_path(rows: DataFrame, path: str) -> DataFrame:
    """Materialize ``rows`` at ``path``, letting Spark clean up shuffle files no longer needed."""
    spark = rows.sparkSession
    cleanup_was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true"
    if not cleanup_was_enabled:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        if not cleanup_was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")
    return spark.read.schema(rows.schema).parquet(path)
