"""SparkSession setup for the CLI. Jobs also run on any caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results. The jobs plan many short queries that share their first
# stages, so enlarge the codegen cache and skip capturing a call site for every expression.
_DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A task chains several aggregations, and each allocates a memory page (up to 64 MB by default).
_LOCAL_SPARK_CONFIG = {
    "spark.buffer.pageSize": "4m",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    local_cores: int | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    Without ``local_cores`` the master and resource settings are left to ``spark-submit``.
    """
    builder = SparkSession.builder.appName("tillsight").config(
        map=_DEFAULT_SPARK_CONFIG
    )
    if local_cores:
        builder = builder.master(f"local[{local_cores}]")
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
        builder = builder.config(map=_LOCAL_SPARK_CONFIG)
    return builder.config(map=dict(config or {})).getOrCreate()
