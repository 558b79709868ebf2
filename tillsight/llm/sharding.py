"""Co-locate linked documents in evenly sized shards using balanced label propagation.

Linked documents are initially distributed evenly. Each iteration proposes moving documents to the
shard that holds most of their neighbours, and quotas accept as many moves as spare capacity or
swaps allow. Unlinked documents then fill the remaining capacity. Everything runs as DataFrame
operations; only totals per shard and per shard pair are collected to the driver.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from tillsight.functions import alias_expressions
from tillsight.functions.literals import array_literal
from tillsight.llm.documents import document_key, unnest_rows, nest_rows
from tillsight.operators.ranking import with_rank, with_running_sums
from tillsight.operators.skew import join_by_key
from tillsight.sources.scratch import Materializer, materialize, workspace

# The (source, target) shards of a move.
Route = tuple[int, int]


@dataclass(frozen=True)
class ShardingConfig:
    """Shard count and iteration limit. Label propagation stops early once no document moves."""

    shards: int = 8
    max_passes: int = 8

    def __post_init__(self):
        if self.shards < 1:
            raise ValueError("There must be a shard at least")


def build_group_edges(docs: DataFrame, group_col: str) -> DataFrame:
    """Link each doc_id to the smallest doc_id with the same ``group_col`` value, ignoring nulls."""
    members = docs.select(col(group_col).alias("shared"), "doc_id").dropna()
    centres = members.groupBy("shared").agg(
        *alias_expressions(centre="min(doc_id)", last="max(doc_id)")
    )
    centres = materialize(centres.filter("centre < last").drop("last"))
    return (
        join_by_key(members, centres, "shared").filter("doc_id > centre").drop("shared")
    )


def assign_shards(
    docs: DataFrame, links: DataFrame, config: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return ``docs`` (doc_id, size) with a zero-based ``shard`` and position in it (``slot``).

    ``links`` has two doc_id columns; duplicate links, self-loops and links to unknown or null ids
    are ignored. Shards are balanced by total ``size``; with unit sizes they differ by at most one
    row. A group too large for any shard is split. Null and negative sizes count as 0. Rows with
    the same id share a shard but get separate slots, and rows without an id are unlinked. All
    columns pass through a sort, so drop the text first and join it back afterwards.
    """
    with workspace(docs.sparkSession) as store:
        numbered_rows = nest_rows(
            docs, col("doc_id"), monotonically_increasing_id().alias("number")
        )
        size = greatest(col("row.size").cast("long"), lit(0)).alias("size")
        rows = store(
            numbered_rows.select(
                "row", document_key("doc_id", "number").id.alias("id"), size
            )
        )
        nodes = store(rows.groupBy("id").agg(F.sum("size").alias("size")))
        total_size = nodes.agg(F.sum("size")).first()[0] or 0
        capacities = [
            (total_size + shard) // config.shards for shard in range(config.shards)
        ]

        edges = store(_symmetrize_edges(links, nodes))
        linked_ids = edges.select("id").distinct()
        assignments = store(
            _assign_by_capacity(nodes.join(linked_ids, "id", "left_semi"), capacities)
        )
        for iteration in range(config.max_passes):
            proposals = store(_propose_moves(edges, assignments, iteration, store))
            moves = _select_moves_within_quota(
                proposals, _get_remaining_capacity(assignments, capacities), store
            )
            if moves is None:
                break
            with_moves = assignments.join(moves, "id", "left")
            assignments = store(
                with_moves.selectExpr("id", "size", "coalesce(target, shard) AS shard")
            )

        # Assign small documents last to even out the imbalance left by large ones.
        isolated_nodes = store(nodes.join(linked_ids, "id", "left_anti"))
        is_large = col("size") > (isolated_nodes.agg(avg("size")).first()[0] or 0)
        for batch in (
            isolated_nodes.filter(is_large),
            isolated_nodes.filter(~is_large),
        ):
            assignments = assignments.unionByName(
                store(
                    _assign_by_capacity(
                        batch, _get_remaining_capacity(assignments, capacities)
                    )
                )
            )

        sharded_rows = store(
            join_by_key(rows.drop("size"), assignments.drop("size"), "id")
        )
        ranked_rows = with_rank(sharded_rows, ["id"], within=["shard"])
        return unnest_rows(ranked_rows, shard=col("shard"), slot=col("rank") - 1)


def compute_move_quotas(
    demand: dict[Route, int], remaining_capacity: list[int]
) -> dict[Route, int]:
    """Return how much of the ``demand`` may move between each source and target shard.

    Moves in opposite directions are swapped, which needs no spare capacity, but an overloaded shard
    receives less than it sends. Remaining demand is limited by the target's spare capacity,
    including capacity freed by other moves.
    """
    quotas = {
        (a, b): min(size, demand.get((b, a), 0)) for (a, b), size in demand.items()
    }
    remaining_capacity = list(remaining_capacity)
    for _ in remaining_capacity:
        for (source, target), size in sorted(demand.items()):
            max_reduction = min(
                quotas[source, target], max(0, remaining_capacity[source])
            )
            delta = max(
                -max_reduction,
                min(size - quotas[source, target], remaining_capacity[target]),
            )
            quotas[source, target] += delta
            remaining_capacity[source] += delta
            remaining_capacity[target] -= delta
    return quotas


def _symmetrize_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return distinct edges in both directions, keeping those whose source is a known document."""
    pairs = (
        links.toDF("a", "b")
        .selectExpr("bigint(a) AS a", "bigint(b) AS b")
        .filter("a != b")
    )
    edges = pairs.selectExpr("stack(2, a, b, b, a) AS (id, neighbour)")
    return join_by_key(edges, nodes.select("id"), "id", "left_semi").distinct()


def _get_remaining_capacity(assignments: DataFrame, capacities: list[int]) -> list[int]:
    loads = dict(assignments.groupBy("shard").agg(F.sum("size")).collect())
    return [capacity - loads.get(shard, 0) for shard, capacity in enumerate(capacities)]


def _assign_by_capacity(nodes: DataFrame, remaining_capacity: list[int]) -> DataFrame:
    """Order nodes by hash and split them by cumulative size, in proportion to spare capacity."""
    upper_bounds = list(accumulate(max(0, capacity) for capacity in remaining_capacity))
    hashed_nodes = nodes.withColumn("draw", xxhash64("id"))
    running_totals = with_running_sums(
        hashed_nodes, ["draw", "id"], ["size"], within=[]
    )
    midpoint_sql = (
        f"(running_size - size / 2) * ({upper_bounds[-1]} / greatest(total_size, 1))"
    )
    shard = F.size(
        F.filter(array_literal(upper_bounds), lambda bound: bound < expr(midpoint_sql))
    )
    return running_totals.select(
        "id", "size", least(shard, lit(len(remaining_capacity) - 1)).alias("shard")
    )


def _propose_moves(
    edges: DataFrame, assignments: DataFrame, iteration: int, store: Materializer
) -> DataFrame:
    """Return the documents whose move to shard ``target`` would reduce the edge cut by ``gain``.

    Of two neighbours, only the one with the higher gain may move, so they never swap shards and
    every move reduces the edge cut.
    """
    neighbour_shards = assignments.selectExpr("id AS neighbour", "shard AS target")
    neighbour_counts = (
        join_by_key(edges, neighbour_shards, "neighbour")
        .groupBy("id", "target")
        .count()
    )
    best_move_aggs = alias_expressions(
        target=f"max_by(target, struct(count, xxhash64(id, target, {iteration})))",
        gain="max(count) - sum(if(target = shard, count, 0))",
    )
    proposals = (
        neighbour_counts.join(assignments, "id")
        .groupBy("id", "size", "shard")
        .agg(*best_move_aggs)
        .filter("gain > 0")
    )
    proposals = store(proposals)

    priorities = proposals.selectExpr(
        "id", f"struct(gain, xxhash64(id, {iteration}) AS draw) AS claim"
    )
    conflicts = join_by_key(edges, priorities, "id")
    conflicts = join_by_key(
        conflicts, priorities.toDF("neighbour", "rival"), "neighbour"
    )
    return proposals.join(
        conflicts.filter("rival > claim").select("id").distinct(), "id", "left_anti"
    )


def _select_moves_within_quota(
    proposals: DataFrame, remaining_capacity: list[int], store: Materializer
) -> DataFrame | None:
    """Select moves within quota, prioritised by gain per unit size. Return None if none fit."""
    route_cols = ["shard", "target"]
    route_totals = proposals.groupBy(*route_cols).agg(F.sum("size")).collect()
    demand = {(source, target): size for source, target, size in route_totals}
    quotas = compute_move_quotas(demand, remaining_capacity)
    if quotas == demand:
        return proposals.select("id", "target") if demand else None

    costs = proposals.withColumn("cost", expr("size / gain"))
    running_totals = with_running_sums(costs, ["cost", "id"], ["size"], route_cols)
    flat_quotas = array_literal(
        quotas.get(divmod(index, len(remaining_capacity)), 0)
        for index in range(len(remaining_capacity) ** 2)
    )
    is_within_quota = (
        col("running_size")
        <= flat_quotas[col("shard") * len(remaining_capacity) + col("target")]
    )
    moves = store(running_totals.filter(is_within_quota).select("id", "target"))
    return None if moves.isEmpty() else moves
