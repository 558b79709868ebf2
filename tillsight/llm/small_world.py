"""A hierarchical navigable small-world (HNSW) index over one shard of unit vectors.

Based on Malkov and Yashunin (2016). Queries traverse the graph in batches so that the search is
vectorised. The input vectors must be in random order: each layer is the graph over a prefix of
them, and is completed before the remaining vectors are inserted.
"""

from collections.abc import Iterator

import numpy as np

QUERY_BATCH_SIZE = 512

# Sentinel for an empty slot in an adjacency list.
_NO_NODE = -1
_VALUES_PER_BATCH = 1 << 19


class SmallWorld:
    """HNSW graph. ``layers`` is ordered top-down, and each layer has one adjacency row per node."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "SmallWorld":
        """Link each vector to ``degree`` earlier ones, capping adjacency lists at ``2 * degree``."""
        graph = cls(vectors, [np.full((len(vectors), 2 * degree), _NO_NODE, np.int32)])
        layer_sizes = [len(vectors)]
        while layer_sizes[0] > 2 * degree:
            layer_sizes.insert(0, layer_sizes[0] // degree)
        num_inserted = 1
        for size in layer_sizes:
            while num_inserted < size:
                end = min(
                    size,
                    num_inserted + min(max(num_inserted, degree), QUERY_BATCH_SIZE),
                )
                graph._insert(np.arange(num_inserted, end), degree, beam)
                num_inserted = end
            if size < len(vectors):
                graph.layers.insert(-1, graph.layers[-1][:size].copy())
        return graph

    def nearest(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam`` approximate nearest neighbours and cosines, nearest first."""
        nodes = np.zeros((len(queries), 1), np.int32)
        cosines = queries @ self.vectors[:1].T
        for layer in self.layers:
            beam_width = beam if layer is self.layers[-1] else 1
            nodes, cosines = self._walk(layer, queries, nodes, cosines, beam_width)
        return nodes, cosines

    def within(
        self, queries: np.ndarray, min_cosine: float, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find (query, node) index pairs with a cosine similarity of at least ``min_cosine``.

        This range search is approximate and may miss pairs. It expands every matching node, so
        ``beam`` does not limit the number of results.
        """
        queries = queries.astype(np.float32)
        base_layer = self.layers[-1]
        nodes, cosines = self.nearest(queries, beam)
        matches = [(np.nonzero(cosines >= min_cosine)[0], nodes[cosines >= min_cosine])]
        visited = _build_visited_mask(nodes, len(base_layer))
        batch_size = max(1, _VALUES_PER_BATCH // base_layer.shape[1])
        for rows, sources in matches:
            for start in range(0, len(rows), batch_size):
                batch = slice(start, start + batch_size)
                query_indices = rows[batch]
                neighbours = base_layer[sources[batch]]
                flat_indices = (
                    query_indices[:, None] * visited.shape[1]
                    + neighbours % visited.shape[1]
                )
                flat_indices = np.sort(flat_indices[~visited.ravel()[flat_indices]])
                flat_indices = flat_indices[np.diff(flat_indices, prepend=-1) > 0]
                visited.ravel()[flat_indices] = True
                query_indices, neighbours = np.divmod(flat_indices, visited.shape[1])
                is_match = (
                    compute_dot_products(
                        queries, query_indices, self.vectors, neighbours
                    )
                    >= min_cosine
                )
                matches.append((query_indices[is_match], neighbours[is_match]))
        return tuple(map(np.concatenate, zip(*matches)))

    def _walk(
        self, layer, queries, nodes, cosines, beam
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search one layer best-first until each query's top ``beam`` nodes are all expanded."""
        padding = ((0, 0), (0, beam - nodes.shape[1]))
        nodes = np.pad(nodes, padding, constant_values=_NO_NODE)
        cosines = np.pad(cosines, padding, constant_values=-np.inf)
        is_unexpanded = nodes != _NO_NODE
        visited = _build_visited_mask(nodes, len(layer))
        while len(active := np.flatnonzero(is_unexpanded.any(axis=1))):
            best_slots = is_unexpanded[active].argmax(axis=1)
            is_unexpanded[active, best_slots] = False
            neighbours = layer[nodes[active, best_slots]]
            is_unvisited = ~visited[active[:, None], neighbours]
            visited[active[:, None], neighbours] = True
            scores = np.full(neighbours.shape, -np.inf, np.float32)
            query_indices = active[np.nonzero(is_unvisited)[0]]
            scores[is_unvisited] = compute_dot_products(
                queries, query_indices, self.vectors, neighbours[is_unvisited]
            )
            cosines[active], nodes[active], is_unexpanded[active] = _select_top_k(
                beam,
                [cosines[active], scores],
                [nodes[active], neighbours],
                [is_unexpanded[active], is_unvisited],
            )
        return nodes, cosines

    def _insert(self, new_nodes: np.ndarray, degree: int, beam: int) -> None:
        """Insert a batch of nodes, also comparing them pairwise as they are not yet in the graph."""
        base_layer = self.layers[-1]
        queries = self.vectors[new_nodes]
        nodes, cosines = self.nearest(queries, beam)
        is_earlier = new_nodes < new_nodes[:, None]
        batch_cosines = np.where(is_earlier, queries @ queries.T, -np.inf)
        cosines, nodes = _select_top_k(
            beam,
            [cosines, batch_cosines],
            [nodes, np.where(is_earlier, new_nodes, _NO_NODE)],
        )
        base_layer[new_nodes, :degree] = neighbours = self._diverse(
            nodes, cosines, degree
        )

        for targets, sources in _iter_reverse_edges(new_nodes, neighbours, degree):
            nodes = np.hstack([base_layer[targets], sources])
            needs_pruning = (nodes != _NO_NODE).sum(axis=1) > 2 * degree
            base_layer[targets] = -np.sort(-nodes, axis=1)[:, : 2 * degree]
            targets = targets[needs_pruning]
            nodes = nodes[needs_pruning]
            repeated_targets = np.repeat(targets, nodes.shape[1])
            cosines = compute_dot_products(
                self.vectors, repeated_targets, self.vectors, nodes.ravel()
            )
            cosines = np.where(nodes == _NO_NODE, -np.inf, cosines.reshape(nodes.shape))
            cosines, nodes = _select_top_k(nodes.shape[1], [cosines], [nodes])
            base_layer[targets] = self._diverse(nodes, cosines, 2 * degree)

    def _diverse(
        self, candidates: np.ndarray, cosines: np.ndarray, k: int
    ) -> np.ndarray:
        """Select ``k`` neighbours per node using the HNSW diversity heuristic.

        Prefer candidates that are closer to the node than to any higher-ranked preferred candidate.
        """
        is_dominated = candidates == _NO_NODE
        batch_size = max(
            1, 4 * _VALUES_PER_BATCH // (candidates.shape[1] * self.vectors.shape[1])
        )
        for start in range(0, len(candidates), batch_size):
            batch = slice(start, start + batch_size)
            vectors = self.vectors[candidates[batch]]
            batch_dominated = is_dominated[batch]
            dominates = vectors @ vectors.transpose(0, 2, 1) > cosines[batch, None, :]
            for rank in range(candidates.shape[1]):
                batch_dominated[:, rank + 1 :] |= (
                    dominates[:, rank, rank + 1 :] & ~batch_dominated[:, rank, None]
                )
        return _select_top_k(k, [-is_dominated.astype(np.int8)], [candidates])[1]


def compute_dot_products(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute row-wise dot products of ``left[left_indices]`` and ``right[right_indices]``.

    Rows are processed in batches to bound memory use.
    """
    products = np.empty(len(left_indices), left.dtype)
    batch_size = max(1, _VALUES_PER_BATCH // 8 // left.shape[1])
    for start in range(0, len(left_indices), batch_size):
        batch = slice(start, start + batch_size)
        pairs = left.take(left_indices[batch], axis=0), right.take(
            right_indices[batch], axis=0
        )
        products[batch] = np.einsum("ij,ij->i", *pairs)
    return products


def _build_visited_mask(nodes: np.ndarray, num_nodes: int) -> np.ndarray:
    """Build a mask of visited nodes per query. The last column represents ``_NO_NODE``."""
    visited = np.zeros((len(nodes), num_nodes + 1), bool)
    visited[np.arange(len(nodes))[:, None], nodes] = visited[:, _NO_NODE] = True
    return visited


def _select_top_k(
    k: int, scores: list[np.ndarray], *payloads: list[np.ndarray]
) -> list[np.ndarray]:
    """Stack matrices horizontally and return each row's top ``k`` scores with their payloads."""
    matrices = [np.hstack(parts) for parts in (scores, *payloads)]
    order = np.argsort(-matrices[0], axis=1, kind="stable")[:, :k]
    order += np.arange(len(order))[:, None] * matrices[0].shape[1]
    return [matrix.take(order) for matrix in matrices]


def _iter_reverse_edges(
    new_nodes: np.ndarray, neighbours: np.ndarray, width: int
) -> Iterator[tuple]:
    """Yield target nodes with a padded row of source nodes each, up to ``width`` sources at a time."""
    rows, slots = np.nonzero(neighbours != _NO_NODE)
    order = np.argsort(neighbours[rows, slots], kind="stable")
    targets = neighbours[rows, slots][order]
    sources = new_nodes[rows][order]
    batch_ids, slots = np.divmod(
        np.arange(len(targets)) - np.searchsorted(targets, targets), width
    )
    for batch_id in np.unique(batch_ids):
        in_batch = batch_ids == batch_id
        unique_targets, rows = np.unique(targets[in_batch], return_inverse=True)
        source_matrix = np.full((len(unique_targets), width), _NO_NODE, np.int32)
        source_matrix[rows, slots[in_batch]] = sources[in_batch]
        yield unique_targets, source_matrix
