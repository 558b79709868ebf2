"""Operations on skewed data, where one key, such as an account, may hold a large share of rows.

Shuffling lines by customer once lets deduplication and every per-customer aggregate run without
another exchange. That would put all of a reseller's lines in one task, so the few skewed customers
are split off first and use regular two-phase aggregation, which distributes them across tasks.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from tillsight.functions.literals import Constant, build_in_predicate

# Maximum row count for broadcasting a narrow table: a few tens of megabytes.
BROADCAST_ROWS = 1_000_000

# Target number of invoice lines for one task to sort or aggregate: about 100 MB of memory.
ROWS_PER_TASK = 500_000

# A key is skewed if its row count exceeds the average shuffle partition's divided by this value.
_PARTS_PER_PARTITION = 4


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count a narrow table's rows and add a broadcast hint if it is small enough."""
    return broadcast(rows) if is_small(rows.count()) else rows


def is_small(row_count: int) -> bool:
    """Return whether a narrow table with ``row_count`` rows is small enough to broadcast."""
    return row_count <= BROADCAST_ROWS


def get_partition_count(row_count: int) -> int:
    """Return the number of partitions needed for each task's rows to fit in memory."""
    return -(-row_count // ROWS_PER_TASK)


def repartition_by_row_count(
    rows: DataFrame, *key: str, in_ranges: bool = False
) -> DataFrame:
    """Repartition by ``key``, deriving the number of partitions from the row count.

    Uses hash partitioning, or range partitioning if ``in_ranges`` is set.
    """
    repartition = rows.repartitionByRange if in_ranges else rows.repartition
    num_partitions = get_partition_count(rows.count())
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        repartition(-(-num_partitions // num_cores) * num_cores, *key)
        if num_partitions > 1
        else repartition(*key)
    )


def find_skewed_keys(rows: DataFrame, key: str, weight: str = "1") -> list[Constant]:
    """Return values of ``key`` with too many rows for one task; each row counts ``weight`` times.

    There are at most four per shuffle partition, and only these are collected to the driver.
    """
    max_skewed_keys = _PARTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    counts = (
        rows.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(expr(f"sum({weight}) AS n_rows"))
    )
    total_rows = counts.agg(F.sum("n_rows")).scalar()
    return sorted(
        row[key]
        for row in counts.filter(col("n_rows") > total_rows / max_skewed_keys).collect()
    )


def heavy_customers(rows: DataFrame) -> list[int]:
    """Return the IDs of skewed customers, those with too many rows for one task."""
    return find_skewed_keys(rows, "customer_id")


def apply_per_customer(
    rows: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    heavy_work: Callable[[DataFrame], DataFrame] | None = None,
    in_ranges: bool = False,
) -> DataFrame:
    """Apply ``transform``, which must treat customers independently, with a single shuffle.

    Skewed customers are not co-located; they use ``heavy_work``, which defaults to ``transform``.
    Rows with a null customer ID are dropped. ``in_ranges`` range-partitions by customer ID.
    """
    skewed_ids = heavy_customers(rows)
    is_skewed = build_in_predicate("customer_id", skewed_ids)
    non_skewed = rows.filter(f"customer_id IS NOT NULL AND NOT {is_skewed}")
    result = transform(
        repartition_by_row_count(non_skewed, "customer_id", in_ranges=in_ranges)
    )
    if skewed_ids:
        result = result.unionByName((heavy_work or transform)(rows.filter(is_skewed)))
    return result


def join_by_key(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    counted: str | None = None,
) -> DataFrame:
    """Join rows with a non-null ``key`` to a narrow lookup table with one row per key.

    A small lookup table is broadcast; a larger one falls back to ``skew_aware_shuffle_join``.
    """
    if is_small(lookup.count()):
        return rows.join(broadcast(lookup), key, how)
    return skew_aware_shuffle_join(rows, lookup, key, how, counted)


def skew_aware_shuffle_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    counted: str | None = None,
) -> DataFrame:
    """Join rows with a non-null ``key`` to a lookup table of any size with one row per key.

    Skewed keys use a broadcast join, so their rows are not shuffled. ``counted`` can name a column
    of ``lookup`` that holds each key's row count, which avoids counting the rows again.
    """
    is_skewed = build_in_predicate(
        key,
        (
            find_skewed_keys(lookup, key, counted)
            if counted
            else find_skewed_keys(rows, key)
        ),
    )
    non_skewed = rows.filter(f"NOT {is_skewed}").join(lookup, key, how)
    skewed = rows.filter(is_skewed).join(broadcast(lookup.filter(is_skewed)), key, how)
    return non_skewed.unionByName(skewed)


def join_customers(
    rows: DataFrame, customers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join rows with a non-null customer ID to a narrow table with one row per customer."""
    return join_by_key(rows, customers, "customer_id", how)
