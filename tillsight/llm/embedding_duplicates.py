"""Find near-duplicate embeddings by cosine similarity, using one small-world graph per shard.

Identical vectors are deduplicated, and the rest are hash-partitioned into shards of bounded size,
which also splits up dense clusters. Every vector queries every shard: each task takes a pair of
shards, queries each one's graph with the other's vectors, and verifies the candidates in double
precision. It first measures recall against brute force and widens the beam to meet the target.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, size, when

from tillsight.functions import alias_expressions
from tillsight.llm.components import EDGE_SUMMARY_SCHEMA, EdgeSummary, with_components
from tillsight.llm.documents import document_key, fingerprint, restore_original_id
from tillsight.llm.small_world import QUERY_BATCH_SIZE, SmallWorld, compute_dot_products
from tillsight.sources.scratch import Materializer, materialize, workspace

# The graph search also traverses vectors up to this far below the similarity threshold.
_SIMILARITY_MARGIN = 0.01


@dataclass(frozen=True)
class GraphSearchConfig:
    """Configuration for sharding, graph construction and beam width tuning.

    A shard holds about ``shard_size`` vectors, or fewer if they would total more than
    ``shard_values`` elements. Recall is measured on ``audit_size`` synthetic queries and up to as
    many real ones. If ``max_beam`` still misses the target ``recall``, the task falls back to a
    brute-force comparison of its two shards.
    """

    shard_size: int = 32_768
    shard_values: int = 1 << 22
    degree: int = 16
    build_beam: int = 32
    first_beam: int = 16
    max_beam: int = 512
    recall: float = 0.95
    audit_size: int = 256


def find_embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.95,
    search: GraphSearchConfig = GraphSearchConfig(),
) -> DataFrame:
    """Group near-duplicate ``embeddings`` (vec_id, embedding) into connected components.

    Returns one row per vector: vec_id, n_links, component_id, kept. Vectors are linked when their
    cosine similarity is at least ``threshold``. A few links may be missed, but there are no false
    positives. component_id is the smallest vec_id in the component, and that vector is kept.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked,
    nor are vectors of different dimensions. Rows are deduplicated by id; if different vectors share
    an id, only one is used. Vectors with a null id are ordered last. Other columns are ignored.
    """
    vector_id = document_key("vec_id", "embedding").id.alias("id")
    rows = embeddings.select(
        vector_id, col("embedding").cast("array<double>").alias("vector")
    )
    is_finite = "forall(vector, x -> (abs(x) < double('inf')) <=> true)"
    is_valid = expr(f"{is_finite} AND exists(vector, x -> x != 0)")
    digest = when(is_valid, fingerprint(col("vector").cast("string"))).otherwise("")

    with workspace(embeddings.sparkSession) as store:
        vectors = rows.withColumn("digest", digest).groupBy("id")
        vectors = store(
            vectors.agg(
                *alias_expressions(
                    digest="max(digest)", vector="max_by(vector, digest)"
                )
            )
        )
        distinct_vectors = vectors.filter("digest != ''").groupBy("digest")
        aggregations = alias_expressions(
            id="min(id)", copies="count(*)", vector="first(vector)"
        )
        distinct_vectors = store(distinct_vectors.agg(*aggregations))
        edge_summaries = _search_all_shards(distinct_vectors, threshold, search, store)
        groups = with_components(
            vectors.drop("vector"),
            distinct_vectors.drop("vector"),
            edge_summaries,
            store,
        )
        groups = materialize(groups)
    return groups.select(
        restore_original_id().alias("vec_id"),
        "n_links",
        restore_original_id("component").alias("component_id"),
        *alias_expressions(kept="id = component"),
    )


def tune_beam_width(
    graph: SmallWorld, queries: np.ndarray, threshold: float, search: GraphSearchConfig
) -> int | None:
    """Double the beam width until it meets the target recall; return None if it never does.

    Real queries may have few matches, or matches in only one cluster. Recall is therefore also
    measured on synthetic queries: graph vectors rotated until their similarity to the original is
    just above the threshold. Both query sets must meet the target.
    """
    rng = np.random.default_rng(len(queries))
    samples = graph.vectors[rng.integers(len(graph.vectors), size=search.audit_size)]
    orthogonal = rng.standard_normal(samples.shape)
    orthogonal -= (orthogonal * samples).sum(axis=1, keepdims=True) * samples
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9)
    cosine = min(1.0, threshold + _SIMILARITY_MARGIN / 10)
    synthetic_queries = cosine * samples + sqrt(1 - cosine**2) * orthogonal
    query_sets = [
        synthetic_queries,
        queries[rng.permutation(len(queries))[: search.audit_size]],
    ]
    ground_truths = [
        query_set.astype(np.float32) @ graph.vectors.T >= threshold
        for query_set in query_sets
    ]

    beam_width = search.first_beam
    while beam_width <= search.max_beam:
        hits = (
            graph.within(query_set, threshold - _SIMILARITY_MARGIN, beam_width)
            for query_set in query_sets
        )
        counts = (
            (truth[pairs].sum(), truth.sum())
            for truth, pairs in zip(ground_truths, hits)
        )
        if all(n_found >= search.recall * n_expected for n_found, n_expected in counts):
            return beam_width
        beam_width *= 2
    return None


def _search_all_shards(
    distinct_vectors: DataFrame,
    threshold: float,
    search: GraphSearchConfig,
    store: Materializer,
) -> DataFrame:
    n_vectors, n_values = distinct_vectors.agg(
        count("*"), F.sum(size("vector"))
    ).first()
    n_shards = max(
        1,
        ceil(n_vectors / search.shard_size),
        ceil((n_values or 0) / search.shard_values),
    )

    def build_shard_graph(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("draw", "ascending"), ("id", "ascending")])
        graph = SmallWorld.build(
            _normalize_vectors(rows), search.degree, search.build_beam
        )
        bottom_up = graph.layers[::-1]
        links = [
            [layer[n] for layer in bottom_up if n < len(layer)]
            for n in range(len(rows))
        ]
        return rows.append_column(
            "links", pa.array(links, pa.list_(pa.list_(pa.int32())))
        )

    def search_shard_pair(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [("shard", "ascending"), ("draw", "ascending"), ("id", "ascending")]
        )
        summary = EdgeSummary(rows["id"].to_numpy(), rows["copies"].to_numpy())
        split_index = int((rows["shard"].to_numpy() < rows["high"].to_numpy()).sum())
        is_same_shard = rows["low"][0] == rows["high"][0]
        low, high = (
            (rows, rows) if is_same_shard else (rows[:split_index], rows[split_index:])
        )
        for left, right in (
            _links(low, high, threshold, search) if len(low) and len(high) else ()
        ):
            summary.add(left, right + split_index)
        return summary.table()

    sharded = distinct_vectors.selectExpr(
        "size(vector) AS length",
        f"pmod(xxhash64(id), {n_shards}) AS shard",
        "xxhash64(id, 1) AS draw",
        "id",
        "copies",
        "vector",
    )
    schema = sharded.selectExpr("*", "CAST(NULL AS array<array<int>>) AS links").schema
    graphs = sharded.repartition(2 * n_shards, "length", "shard").groupBy(
        "length", "shard"
    )
    graphs = store(graphs.applyInArrow(build_shard_graph, schema))

    # These tasks are slow for their input size, so set the partition count instead of using AQE.
    replicated = graphs.selectExpr(
        "*", f"explode(sequence(0, {n_shards - 1})) AS other"
    )
    replicated = replicated.selectExpr(
        "*", "least(shard, other) AS low", "greatest(shard, other) AS high"
    )
    pair_key = ("length", "low", "high")
    shard_pairs = replicated.repartition(
        min(2 * n_shards**2, 1 << 17), *pair_key
    ).groupBy(*pair_key)
    return shard_pairs.applyInArrow(search_shard_pair, EDGE_SUMMARY_SCHEMA)


def _links(
    low: pa.Table, high: pa.Table, threshold: float, search: GraphSearchConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search two shards in both directions and yield each edge once, as (low, high) row indices."""
    seen_bitmap = np.zeros((len(low), len(high) // 8 + 1), np.uint8)

    def deduplicate_edges(
        left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        bits = (1 << right % 8).astype(np.uint8)
        is_new = seen_bitmap[left, right // 8] & bits == 0
        np.bitwise_or.at(seen_bitmap, (left, right // 8), bits)
        return left[is_new], right[is_new]

    for left, right in _find_verified_matches(low, high, threshold, search):
        if low is high:
            yield deduplicate_edges(right[left > right], left[left > right])
            left, right = left[left < right], right[left < right]
        yield deduplicate_edges(left, right)
    if low is not high:
        for right, left in _find_verified_matches(high, low, threshold, search):
            yield deduplicate_edges(left, right)


def _find_verified_matches(
    query_shard: pa.Table,
    index_shard: pa.Table,
    threshold: float,
    search: GraphSearchConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    queries = _normalize_vectors(query_shard)
    vectors = _normalize_vectors(index_shard)
    graph = SmallWorld(vectors, _build_layers(index_shard["links"].combine_chunks()))
    beam_width = tune_beam_width(graph, queries, threshold, search)
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        batch = queries[start : start + QUERY_BATCH_SIZE]
        if beam_width:
            query_indices, nodes = graph.within(
                batch, threshold - _SIMILARITY_MARGIN, beam_width
            )
        else:
            query_indices, nodes = np.nonzero(
                batch @ vectors.T >= threshold - _SIMILARITY_MARGIN
            )
        is_match = (
            compute_dot_products(batch, query_indices, vectors, nodes) >= threshold
        )
        yield query_indices[is_match] + start, nodes[is_match].astype(np.int64)


def _build_layers(links: pa.ListArray) -> list[np.ndarray]:
    """Convert per-node adjacency lists (bottom layer first) to graph layers (top layer first)."""
    heights = links.value_lengths().to_numpy()
    adjacency_lists = links.flatten()
    neighbours = adjacency_lists.flatten().to_numpy().reshape(len(adjacency_lists), -1)
    offsets = np.cumsum(heights) - heights
    return [
        neighbours[offsets[heights > level] + level]
        for level in reversed(range(heights[0]))
    ]


def _normalize_vectors(rows: pa.Table) -> np.ndarray:
    """L2-normalize vectors, first scaling by the largest magnitude to avoid over- or underflow."""
    vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
