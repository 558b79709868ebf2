"""Exact ranks, running aggregates and quantile buckets without moving a group to one partition.

Rows are range-partitioned and materialized, which fixes the sampled partition boundaries. A row's
rank is then its position in its partition (``_slice``) plus the size of the preceding partitions.
Only the summary, with one row per partition and group, is ever processed on a single node.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from tillsight.functions import alias_expressions, sums
from tillsight.functions.literals import build_in_predicate, literal
from tillsight.sources.scratch import Materializer, materialize, workspace


class BucketBoundary(NamedTuple):
    """A bucket's inclusive upper bound: the measure value and ID of its last customer."""

    value: int | float | Decimal
    customer_id: int


# Bucket boundaries for each measure, in ascending order.
BucketBoundaries = Mapping[str, Sequence[BucketBoundary | str]]


def with_rank(
    df: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group, and the ``group_size``.

    ``order_by`` must be unique within a group.
    """
    sorted_df, summary = _build_sorted_partitions(df, order_by, within, materialize)
    preceding_sql, total_sql = _build_cross_partition_exprs("sum(_size)", within)
    offset_sql = f"coalesce({preceding_sql}, 0) + 1 - _first_row"
    offsets = summary.select(
        "_slice", *within, *alias_expressions(_offset=offset_sql, group_size=total_sql)
    )
    return _join_offsets(sorted_df, offsets, within).selectExpr(
        *df.columns, "_row + _offset AS rank", "group_size"
    )


def with_running_sums(
    df: DataFrame,
    order_by: Sequence[str],
    sum_cols: Sequence[str],
    within: Sequence[str],
) -> DataFrame:
    """Add a cumulative ``running_<name>`` and a group ``total_<name>`` for each of ``sum_cols``.

    ``order_by`` must be unique within a group.
    """
    partitioned_df, running_window = _prepare_partition_window(df, order_by, within)
    offset_exprs, result_exprs = [], []
    for name in sum_cols:
        preceding_sql, total_sql = _build_cross_partition_exprs(f"sum({name})", within)
        offset_exprs += [
            f"coalesce({preceding_sql}, 0) AS _before_{name}",
            f"{total_sql} AS total_{name}",
        ]
        result_exprs += [
            f"_before_{name} + sum({name}) {running_window} AS running_{name}",
            f"total_{name}",
        ]
    summary = partitioned_df.groupBy("_slice", *within).agg(*sums(*sum_cols))
    summary = summary.selectExpr("_slice", *within, *offset_exprs)
    return _join_offsets(partitioned_df, summary, within).selectExpr(
        *df.columns, *result_exprs
    )


def with_running_max(
    df: DataFrame, order_by: Sequence[str], col_name: str, within: Sequence[str]
) -> DataFrame:
    """Add ``running_<col_name>``, the cumulative maximum of a column within each group.

    ``order_by`` must be unique within a group.
    """
    partitioned_df, running_window = _prepare_partition_window(df, order_by, within)
    preceding_sql, _ = _build_cross_partition_exprs("max(_greatest)", within)
    summary = partitioned_df.groupBy("_slice", *within).agg(
        F.max(col_name).alias("_greatest")
    )
    summary = summary.selectExpr("_slice", *within, f"{preceding_sql} AS _before")
    return _join_offsets(partitioned_df, summary, within).selectExpr(
        *df.columns,
        f"greatest(_before, max({col_name}) {running_window}) AS running_{col_name}",
    )


def collect_rows_at_ranks(
    df: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str],
    select_ranks: Callable[[Mapping[tuple, int]], Mapping[tuple, Sequence[int]]],
) -> dict[tuple, list[Row]]:
    """Collect the rows at a few selected ranks per group. The number of groups must be bounded.

    ``select_ranks`` takes the size of every group and returns the 1-based ranks to collect.
    """
    row_id_ranges = defaultdict(list)

    def get_row_id(group: tuple, rank: int) -> int:
        for id_range in row_id_ranges[group]:
            if rank <= len(id_range):
                return id_range[rank - 1]
            rank -= len(id_range)
        raise IndexError(f"A rank lies beyond the end of the group {group}")

    with workspace(df.sparkSession) as materializer:
        sorted_df, summary = _build_sorted_partitions(
            df, order_by, within, materializer
        )
        for _, *group, size, first_row_id in sorted(summary.collect()):
            row_id_ranges[tuple(group)].append(range(first_row_id, first_row_id + size))
        ranks = select_ranks(
            {group: sum(map(len, ranges)) for group, ranges in row_id_ranges.items()}
        )
        target_ids = {
            group: [get_row_id(group, rank) for rank in ranks[group]] for group in ranks
        }
        rows = sorted_df.filter(
            build_in_predicate("_row", chain(*target_ids.values()))
        ).collect()
    rows_by_id = {row["_row"]: row for row in rows}
    return {
        group: [rows_by_id[row_id] for row_id in ids]
        for group, ids in target_ids.items()
    }


def rank_bucket(num_buckets: int) -> Column:
    """Return the bucket, from 1 to ``num_buckets``, of a row ranked by ``with_rank``.

    Buckets are right-closed and split at interpolated quantiles of the ranks. This differs from
    ``ntile``: seven rows in five buckets get 1 1 2 3 4 5 5, where ``ntile`` gives 1 1 2 2 3 4 5.
    """
    ceil_div_sql = f"((rank - 1) * {num_buckets} + group_size - 2) DIV (group_size - 1)"
    return expr(f"int(if(rank = 1, 1, {ceil_div_sql}))")


def bucket_by_boundaries(
    measure: str, boundaries: Sequence[BucketBoundary | str], split_ties: bool = True
) -> Column:
    """Return each customer's bucket for the column ``measure``, given the bucket boundaries.

    A boundary that varies by row is given as SQL for a struct with the ``BucketBoundary`` fields.
    With ``split_ties``, ties are broken by customer ID; otherwise they share their lowest bucket.
    """
    terms = ["1"]
    for boundary in boundaries:
        if isinstance(boundary, BucketBoundary):
            value, customer_id = map(literal, boundary)
        else:
            value, customer_id = (
                f"{boundary}.{field}" for field in BucketBoundary._fields
            )
        tie_break = (
            f" OR {measure} = {value} AND customer_id > {customer_id}"
            if split_ties
            else ""
        )
        terms.append(f"int({measure} > {value}{tie_break})")
    return expr(" + ".join(terms))


def compute_quantile_boundaries(
    customers: DataFrame, measures: Sequence[str], num_buckets: int
) -> BucketBoundaries:
    """Compute exact boundaries per measure so ``bucket_by_boundaries`` matches ``rank_bucket``.

    All measures share one sort over a few columns; the customer table itself is not shuffled.
    """
    empty_boundaries = {name: [] for name in measures}
    return compute_grouped_boundaries(customers, measures, num_buckets, within=()).get(
        (), empty_boundaries
    )


def compute_grouped_boundaries(
    customers: DataFrame,
    measures: Sequence[str],
    num_buckets: int,
    within: Sequence[str],
) -> dict[tuple, BucketBoundaries]:
    """Compute exact quantile boundaries for each of a bounded number of groups, such as months."""

    def select_boundary_ranks(sizes: Mapping[tuple, int]) -> dict[tuple, list[int]]:
        return {
            group: get_boundary_ranks(size, num_buckets)
            for group, size in sizes.items()
        }

    # One row per customer and measure. Each measure stays in its own column to preserve its type.
    stacked = customers.withColumn(
        "measure", expr(f"explode(sequence(0, {len(measures) - 1}))")
    )
    value_exprs = [
        f"if(measure = {i}, {name}, NULL) AS {name}" for i, name in enumerate(measures)
    ]
    stacked = stacked.selectExpr(*within, "measure", *value_exprs, "customer_id")
    boundary_rows = collect_rows_at_ranks(
        stacked, [*measures, "customer_id"], [*within, "measure"], select_boundary_ranks
    )

    boundaries = defaultdict(dict)
    for (*group, measure_index), rows in boundary_rows.items():
        name = measures[measure_index]
        boundaries[tuple(group)][name] = [
            BucketBoundary(row[name], row.customer_id) for row in rows
        ]
    return dict(boundaries)


def get_boundary_ranks(row_count: int, num_buckets: int) -> list[int]:
    """Return the last rank of every bucket except the highest, given ``row_count`` rows."""
    return [
        bucket * (row_count - 1) // num_buckets + 1 for bucket in range(1, num_buckets)
    ]


def _prepare_partition_window(
    df: DataFrame, order_by: Sequence[str], within: Sequence[str]
) -> tuple[DataFrame, str]:
    """Return materialized range partitions (``_slice``) and SQL for a running window in each."""
    repartitioned_df = df.repartitionByRange(*within, *order_by)
    materialized_df = materialize(
        repartitioned_df.withColumn("_slice", spark_partition_id())
    )
    window = (
        f"PARTITION BY {', '.join(['_slice', *within])} ORDER BY {', '.join(order_by)}"
    )
    return materialized_df, f"OVER ({window} ROWS UNBOUNDED PRECEDING)"


def _build_sorted_partitions(
    df: DataFrame,
    order_by: Sequence[str],
    within: Sequence[str],
    materializer: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return materialized rows with consecutive ``_row`` IDs per ``_slice``, and their summary."""
    sort_keys = [*within, *order_by]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    id_cols = alias_expressions(
        _slice="spark_partition_id()", _row="monotonically_increasing_id()"
    )
    sorted_df = materializer(sorted_df.select("*", *id_cols))
    summary_aggs = alias_expressions(_size="count(*)", _first_row="min(_row)")
    return sorted_df, sorted_df.groupBy("_slice", *within).agg(*summary_aggs)


def _build_cross_partition_exprs(
    aggregate: str, within: Sequence[str]
) -> tuple[str, str]:
    """Build SQL that aggregates a summary over a group's preceding partitions and all of them."""
    partition_clause = f"PARTITION BY {', '.join(within)}" if within else ""
    sql_prefix = f"{aggregate} OVER ({partition_clause} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return f"{sql_prefix} 1 PRECEDING)", f"{sql_prefix} UNBOUNDED FOLLOWING)"


def _join_offsets(
    partitioned_df: DataFrame, offsets: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Join offsets, broadcasting if ungrouped (one per partition); else Spark decides by size."""
    return partitioned_df.join(
        offsets if within else broadcast(offsets), ["_slice", *within], "left"
    )
