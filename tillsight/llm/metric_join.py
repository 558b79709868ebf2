"""Exact set similarity self-join under Jaccard distance, using recursive Voronoi partitioning.

A region is split by sampling pivots and assigning each set to its nearest pivot's cell, its primary
cell. By the triangle inequality, a match can have a different primary cell only if that cell's
pivot is at most twice the radius further away, so sets within that window are replicated to it.
Replicas go only to lower-numbered cells and are never compared with each other, so each candidate
pair is compared exactly once.

Spark splits regions until each fits in a task, which keeps splitting locally until few sets remain
to compare. A region so dense that its windows cover it is tiled into task-sized blocks instead. The
triangle inequality also prunes work there: sets within half the radius of a pivot all match each
other, so such a core needs no internal comparisons, whatever its size. When only connected
components are needed, a core includes every set that matches its pivot.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillsight.functions import alias_expressions
from tillsight.llm.shingles import SimilarityConfig
from tillsight.operators.skew import join_by_key
from tillsight.sources.scratch import Materializer

# Core radius as a fraction of the join radius: no cores, cores whose sets all match each other,
# or cores whose sets all match the pivot.
NO_CORES = 0.0
LINKED_CORES = 0.5
CONNECTED_CORES = 1.0

_MEMBER_COLUMNS = ("region", "id", "copies", "marks", "shingles")

# Sets whose ``marks`` bitmasks overlap are not compared. Each split level has a bit for replicas,
# each Spark level has another for cores, and the two bits after the last level mark a tile's sides.
_MAX_SPARK_LEVELS = 16
_MAX_TOTAL_LEVELS = 60

# A split is ineffective for a cell that retains more than this fraction of its region.
_SPLIT_PROGRESS_RATIO = 0.8
_EPSILON = 1e-9
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class RegionConfig:
    """Tuning parameters for region partitioning. They do not affect results."""

    pivots: int = 16
    sets_per_task: int = 1024
    shingles_per_task: int = 2_000_000
    sets_to_compare: int = 16


class CellAssignments(NamedTuple):
    """Set-to-cell assignments: set index, cell, replica flag and distance to the cell's pivot."""

    places: np.ndarray
    cells: np.ndarray
    is_visit: np.ndarray
    distances: np.ndarray


def split_regions(
    members: DataFrame,
    similarity: SimilarityConfig,
    regions: RegionConfig,
    store: Materializer,
    core_radius_ratio: float,
) -> tuple[DataFrame, list[DataFrame]]:
    """Split the regions of ``members`` (region, id, copies, shingles) until each fits in a task.

    Also returns the cores for ``core_radius_ratio`` as (region, id, copies) DataFrames, one region
    per core. ``join_regions`` then finds all matching pairs except those within a core.
    """
    radius = 1 - similarity.threshold
    members = members.select(
        "*", *alias_expressions(marks="0L", parent_load="double('inf')")
    )
    task_dfs, cores = [], []
    for level in range(_MAX_SPARK_LEVELS + 1):
        oversized_regions = store(_find_oversized_regions(members, regions))
        if oversized_regions.isEmpty():
            task_dfs.append(members)
            break
        members = join_by_key(members, oversized_regions, "region", "left")
        can_split = expr(
            f"load <= {_SPLIT_PROGRESS_RATIO} * parent_load AND {level < _MAX_SPARK_LEVELS}"
        )
        task_dfs += [
            members.filter("load IS NULL"),
            _assign_join_tiles(members.filter(~can_split)),
        ]
        if not members.filter(can_split).count():
            break
        members = store(
            _split_oversized_regions(
                members.filter(can_split), level, radius, core_radius_ratio, regions
            )
        )
        if core_radius_ratio:
            core = members.filter(col("marks") == _get_core_bitmask(level))
            cores.append(core.select(*_MEMBER_COLUMNS[:3]).distinct())
    return (
        reduce(DataFrame.union, (df.select(*_MEMBER_COLUMNS) for df in task_dfs)),
        cores,
    )


def join_regions(
    tasks: DataFrame,
    similarity: SimilarityConfig,
    regions: RegionConfig,
    build_output: Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Find all matching pairs within the regions produced by ``split_regions``.

    Each task calls ``build_output`` with its sets, the left and right indices of its pairs and
    their similarities, and returns the result, so pairs need not be materialized as rows.
    """

    def join_region(table: pa.Table) -> pa.Table:
        table = table.take(np.unique(table["id"].to_numpy(), return_index=True)[1])
        sets = table["shingles"].combine_chunks()
        bitmasks = table["marks"].to_numpy()
        matches = _links(sets, bitmasks, 2 * _MAX_SPARK_LEVELS, similarity, regions)
        return build_output(table, *map(np.concatenate, zip(*matches)))

    return tasks.groupBy("region").applyInArrow(join_region, schema)


def assign_voronoi_cells(
    sets: pa.ListArray, candidates: pa.ListArray, radius: float
) -> CellAssignments:
    """Assign each set to its primary cell and to the cells it must be replicated to.

    Pivots are chosen greedily from ``candidates``, most central first, more than a cutoff distance
    apart. Cell 0 has no pivot and holds the outliers beyond the cutoff of every pivot, which keeps
    them out of the other cells' replication windows.
    """
    cutoff = max(1 - 2 * radius - 2 * _EPSILON, radius)
    sizes = candidates.value_lengths().to_numpy()
    intersection_sizes = _compute_intersection_sizes(candidates)
    candidate_distances = 1 - intersection_sizes / (
        sizes[:, None] + sizes - intersection_sizes
    )
    pivot_indices = []
    for candidate in np.argsort(candidate_distances.sum(axis=1), kind="stable"):
        if (candidate_distances[candidate, pivot_indices] > cutoff).all():
            pivot_indices.append(candidate)
    pivots = [candidates[candidate].values for candidate in pivot_indices]

    distances = np.column_stack(
        [
            np.full(len(sets), cutoff),
            *(_compute_jaccard_distances(sets, p) for p in pivots),
        ]
    )
    primary_cells = distances.argmin(axis=1)
    windows = np.array([radius, *[2 * radius] * len(pivots)]) + _EPSILON
    in_window = distances <= distances.min(axis=1, keepdims=True) + windows
    set_indices, cells = np.nonzero(
        in_window & (np.arange(len(windows)) <= primary_cells[:, None])
    )
    return CellAssignments(
        set_indices,
        cells,
        cells != primary_cells[set_indices],
        distances[set_indices, cells],
    )


def _find_oversized_regions(members: DataFrame, regions: RegionConfig) -> DataFrame:
    """Return the regions whose ``load`` exceeds one task.

    ``crowd`` describes each region's largest group of sets with the same nonzero bitmask.
    """
    shingle_load = f"least(size(shingles) / {regions.shingles_per_task}, 0.25D)"
    load = alias_expressions(
        load=f"sum(greatest(1 / {regions.sets_per_task}, {shingle_load}))"
    )
    loads = members.groupBy("region", "marks").agg(*load).groupBy("region")
    largest_group = (
        "max(struct(if(marks = 0, 0, load) AS load, if(marks = 0, -1, marks) AS marks))"
    )
    return loads.agg(*alias_expressions(load="sum(load)", crowd=largest_group)).filter(
        "load > 1"
    )


def _get_core_bitmask(level: int) -> int:
    return 1 << (_MAX_SPARK_LEVELS + level)


def _split_oversized_regions(
    members: DataFrame,
    level: int,
    radius: float,
    core_radius_ratio: float,
    regions: RegionConfig,
) -> DataFrame:
    """Partition oversized regions into Voronoi cells, processing members in task-sized chunks."""
    sample_hash = f"xxhash64(id, {level})"
    pivot_candidates = members.groupBy(
        "region", expr(f"pmod({sample_hash}, {regions.pivots})")
    ).agg(
        *alias_expressions(
            shingles=f"min_by(shingles, {sample_hash})", load="max(load)"
        )
    )
    pivot_candidates = pivot_candidates.selectExpr(
        "region", "explode(sequence(0, ceil(load) - 1)) AS part", "shingles"
    )
    salted_members = members.withColumn("part", expr("pmod(xxhash64(id), ceil(load))"))
    schema = members.selectExpr(*_MEMBER_COLUMNS, "load AS parent_load").schema

    def assign_cells(table: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = pa.array(
            sorted(candidates["pivot"].to_pylist()), pa.list_(pa.int64())
        )
        sets = table["shingles"].combine_chunks()
        set_indices, cells, is_replica, distances = assign_voronoi_cells(
            sets, candidates, radius
        )
        assigned = table.take(set_indices)
        cell_names = pa.array(cells).cast(assigned["region"].type)
        region = pc.binary_join_element_wise(assigned["region"], cell_names, "/")
        bitmasks = assigned["marks"].to_numpy() | is_replica.astype(np.int64) << level
        in_core_radius = (cells > 0) & (
            distances < core_radius_ratio * radius - _EPSILON
        )
        bitmasks[in_core_radius & (bitmasks == 0)] = _get_core_bitmask(level)
        values = [
            region,
            assigned["id"],
            assigned["copies"],
            bitmasks,
            assigned["shingles"],
            assigned["load"],
        ]
        return pa.table(values, names=schema.names)

    pivot_candidates = pivot_candidates.toDF(
        "pivot_region", "pivot_part", "pivot"
    ).groupBy("pivot_region", "pivot_part")
    return (
        salted_members.groupBy("region", "part")
        .cogroup(pivot_candidates)
        .applyInArrow(assign_cells, schema)
    )


def _assign_join_tiles(members: DataFrame) -> DataFrame:
    """Hash a region into half-task buckets and create a tile per bucket pair, including self-pairs.

    The largest group sharing a bitmask (``crowd``) gets its own buckets, which are paired only
    with buckets outside that group.
    """
    in_largest_group = "marks = crowd.marks"
    n_group_buckets = "ceil(2 * crowd.load)"
    n_other_buckets = "ceil(2 * (load - crowd.load))"
    bucketed = members.filter(f"{n_other_buckets} > 0").selectExpr(
        "*",
        f"if({in_largest_group}, {n_other_buckets} + pmod(xxhash64(id), {n_group_buckets}), pmod(xxhash64(id), {n_other_buckets})) AS own",
        f"explode(sequence(0, {n_other_buckets} + if({in_largest_group}, 0, {n_group_buckets}) - 1)) AS other",
    )
    side_bit = (
        f"if(own = other, 0L, shiftleft(1L, {_MAX_TOTAL_LEVELS} + int(own < other)))"
    )
    tile_key = "concat_ws('x', region, least(own, other), greatest(own, other))"
    return bucketed.withColumns(
        {"region": expr(tile_key), "marks": expr(f"marks | {side_bit}")}
    )


def _links(
    sets: pa.ListArray,
    bitmasks: np.ndarray,
    level: int,
    similarity: SimilarityConfig,
    regions: RegionConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a region's matches as (left indices, right indices, Jaccard), splitting it locally."""
    if len(sets) > regions.sets_to_compare and level < _MAX_TOTAL_LEVELS:
        permutation = np.random.default_rng(level).permutation(len(sets))
        candidates = sets.take(permutation[: regions.pivots])
        set_indices, cells, is_replica, _ = assign_voronoi_cells(
            sets, candidates, 1 - similarity.threshold
        )
        if (
            np.square(np.bincount(cells)).sum()
            <= (_SPLIT_PROGRESS_RATIO * len(sets)) ** 2
        ):
            bitmasks = bitmasks[set_indices] | is_replica.astype(np.int64) << level
            for cell in np.unique(cells):
                member_indices = set_indices[cells == cell]
                member_bitmasks = bitmasks[cells == cell]
                matches = _links(
                    sets.take(member_indices),
                    member_bitmasks,
                    level + 1,
                    similarity,
                    regions,
                )
                for left, right, jaccard in matches:
                    yield member_indices[left], member_indices[right], jaccard
            return

    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    intersection_sizes = _compute_intersection_sizes(sets)
    union_sizes = sizes[:, None] + sizes - intersection_sizes
    numerator, denominator = similarity.ratio
    is_match = (denominator * intersection_sizes >= numerator * union_sizes) & (
        bitmasks[:, None] & bitmasks == 0
    )
    left, right = np.nonzero(np.triu(is_match, 1))
    yield left, right, intersection_sizes[left, right] / union_sizes[left, right]


def _compute_jaccard_distances(sets: pa.ListArray, pivot: pa.Array) -> np.ndarray:
    sizes = sets.value_lengths().to_numpy()
    is_shared = pc.is_in(sets.flatten(), pivot).to_numpy(zero_copy_only=False)
    intersection_sizes = np.bincount(
        np.repeat(np.arange(len(sets)), sizes)[is_shared], minlength=len(sets)
    )
    return 1 - intersection_sizes / (sizes + len(pivot) - intersection_sizes)


def _compute_intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes as a product of incidence matrices."""
    codes = sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    rows = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())[
        is_shared[codes]
    ]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]

    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = is_shared.sum()
    chunk_size = max(1, _MAX_MATRIX_CELLS // len(sets))
    for start in range(0, n_columns, chunk_size):
        in_chunk = (start <= columns) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(sets), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection_sizes, sets.value_lengths().to_numpy())
    return intersection_sizes
