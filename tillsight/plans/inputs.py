"""Input loaders shared by most jobs.

Cleaning the ledger dominates a job's cost, and there are two ways to avoid repeating it. Jobs on
retail or wholesale customers can use the output folder of ``split_cohorts`` as their data folder.
Alternatively, set ``spark.tillsight.prepared.dir``: the first job caches its intermediate tables
there, and later jobs reuse them as long as the ledger files and cleaning rules are unchanged.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillsight.operators.cleaning import clean_lines, filter_valid_lines
from tillsight.operators.cohorts import RETAIL
from tillsight.operators.customer_base import (
    CustomerBase,
    TradingHistory,
    aggregate_ledger_activity,
    build_ledger_history,
    aggregate_ledger_totals,
    build_retail_history,
)
from tillsight.operators.skew import apply_per_customer
from tillsight.operators.totals import (
    customer_totals,
    get_first_seen,
    aggregate_line_totals,
)
from tillsight.settings import Settings
from tillsight.sources.files import glob_exists, exists, join_path
from tillsight.sources.ledger import has_ledger, compute_ledger_digest, read_ledger
from tillsight.sources.outputs import OutputFolder
from tillsight.sources.schemas import CLEANED_LINES_SCHEMA
from tillsight.sources.stages import StageCache, require_matching_fingerprint

PREPARED_FOLDER_SETTING = "spark.tillsight.prepared.dir"
COHORT_LINES = "cohort_lines"


def load_totals(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Load per-customer totals from the ledger, the only source that covers all cohorts."""
    if stage_cache := _get_prepared_stages(spark, data_dir, settings):
        activity = _load_prepared_activity(stage_cache, data_dir, settings)
        return stage_cache.table("prepared_totals", lambda: customer_totals(activity))
    return aggregate_ledger_totals(read_ledger(spark, data_dir), settings)


def load_customers(
    spark: SparkSession, data_dir: str, settings: Settings, cohort_name: str = RETAIL
) -> CustomerBase:
    """Load the current snapshot of a cohort's customers. Cheaper than ``load_history``."""
    if has_stored_lines(spark, data_dir):
        totals = aggregate_line_totals(stored_lines(spark, data_dir, cohort_name))
        return CustomerBase(
            totals.withColumn("cohort", lit(cohort_name)), settings, cohort_name
        )
    return CustomerBase(load_totals(spark, data_dir, settings), settings, cohort_name)


def load_history(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    product_first_seen: DataFrame | None = None,
) -> TradingHistory:
    """Load the retail customers and their activity history.

    Pass ``product_first_seen`` (earliest timestamp per customer and product) to skip a ledger scan.
    """
    if has_stored_lines(spark, data_dir):
        return build_retail_history(stored_lines(spark, data_dir), settings)
    if stage_cache := _get_prepared_stages(spark, data_dir, settings):

        def build_product_first_seen(raw_lines: DataFrame) -> DataFrame:
            return get_first_seen(filter_valid_lines(raw_lines, settings), "stock_code")

        activity = _load_prepared_activity(stage_cache, data_dir, settings)
        return TradingHistory(
            activity,
            _load_prepared_table(
                stage_cache, "products", data_dir, build_product_first_seen
            ),
            settings,
        )
    return build_ledger_history(
        read_ledger(spark, data_dir), settings, product_first_seen
    )


def summarize_lines(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    transform_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform_fn`` to cleaned lines that include at least the retail cohort.

    ``transform_fn`` must process each customer independently.
    """
    if has_stored_lines(spark, data_dir):
        return transform_fn(stored_lines(spark, data_dir))
    return apply_per_customer(
        read_ledger(spark, data_dir),
        lambda raw_lines: transform_fn(clean_lines(raw_lines, settings)),
    )


def has_stored_lines(spark: SparkSession, folder: str) -> bool:
    """Check whether a folder has ``split_cohorts`` output (possibly incomplete) and no ledger."""
    return exists(spark, join_path(folder, COHORT_LINES)) and not has_ledger(
        spark, folder
    )


def stored_lines(
    spark: SparkSession, folder: str, cohort_name: str = RETAIL
) -> DataFrame:
    """Read a cohort's lines written by ``split_cohorts`` or ``cohorts_from_exports``."""
    output = OutputFolder(spark, folder)
    file_format = (
        "csv"
        if glob_exists(spark, output.path(COHORT_LINES, "*", "*.csv"))
        else "parquet"
    )
    lines = output.read_checked(
        COHORT_LINES, f"{CLEANED_LINES_SCHEMA}, cohort string", file_format
    )
    return lines.filter(col("cohort") == cohort_name).drop("cohort")


def open_incremental_output(
    spark: SparkSession,
    output_dir: str | None,
    settings: Settings,
    ledger_dir: str | None = None,
) -> OutputFolder:
    """Open an incremental job's output folder, failing if its fingerprint does not match.

    The fingerprint covers the settings and, if the job treats a ledger as immutable, its files.
    """
    output = OutputFolder(spark, output_dir)
    if not output_dir:
        return output
    ledger_digest = (
        compute_ledger_digest(spark, ledger_dir) if ledger_dir else "no ledger"
    )
    return require_matching_fingerprint(output, f"{ledger_digest}; {settings}")


def _get_prepared_stages(
    spark: SparkSession, data_dir: str, settings: Settings
) -> StageCache | None:
    cache_dir = spark.conf.get(PREPARED_FOLDER_SETTING, None)
    if not cache_dir:
        return None
    fingerprint = f"{data_dir}; {compute_ledger_digest(spark, data_dir)}; {sorted(settings.non_product_codes)}"
    return StageCache(OutputFolder(spark, cache_dir), fingerprint)


def _load_prepared_activity(
    stage_cache: StageCache, data_dir: str, settings: Settings
) -> DataFrame:
    return _load_prepared_table(
        stage_cache,
        "activity",
        data_dir,
        lambda raw_lines: aggregate_ledger_activity(raw_lines, settings),
    )


def _load_prepared_table(
    stage_cache: StageCache,
    table_name: str,
    data_dir: str,
    build_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    spark = stage_cache.output.spark
    return stage_cache.table(
        f"prepared_{table_name}", lambda: build_fn(read_ledger(spark, data_dir))
    )
