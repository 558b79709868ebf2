"""Connected components of an edge list."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    count,
    lit,
)

from tillsight.operators.skew import join_by_key
from tillsight.sources.scratch import Materializer

EDGE_SUMMARY_SCHEMA = "id long, root long, n_links long"


class EdgeSummary:
    """Summarises one task's edges between exact-duplicate groups, in at most one row per group."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray):
        self._ids, self._copies = ids, copies
        self._roots = np.arange(len(ids))
        self._links = np.zeros(len(ids), np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add edges given as index pairs. Each edge must be added only once across all tasks."""
        union_roots(self._roots, left, right)
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])

    def table(self) -> pa.Table:
        """Return the local root and the number of adjacent rows for each group that has edges."""
        columns = {
            "id": self._ids,
            "root": self._ids[self._roots],
            "n_links": self._links,
        }
        return pa.table(columns).filter(self._links > 0)


def with_components(
    members: DataFrame,
    duplicate_groups: DataFrame,
    edge_summaries: DataFrame,
    store: Materializer,
) -> DataFrame:
    """Add ``component`` and ``n_links`` to ``members`` (id, digest).

    ``duplicate_groups`` (digest, id, copies) holds the smallest id in each group of exact
    duplicates, and ``edge_summaries`` the edges between those ids. A member without a group forms
    a singleton component.
    """
    edge_summaries = store(edge_summaries)
    components = find_connected_components(
        edge_summaries.filter("id != root").select("id", "root"), store
    )
    degrees = edge_summaries.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    group_components = duplicate_groups.join(degrees, "id", "left").join(
        components, "id", "left"
    )
    group_components = group_components.selectExpr(
        "digest",
        "coalesce(component, id) AS component",
        "copies - 1 + coalesce(n_links, 0) AS n_links",
    )
    members = join_by_key(
        members, store(group_components.filter("n_links > 0")), "digest", "left"
    )
    defaults = {
        "component": coalesce("component", "id"),
        "n_links": coalesce("n_links", lit(0)),
    }
    return members.withColumns(defaults).drop("digest")


def find_connected_components(edges: DataFrame, store: Materializer) -> DataFrame:
    """Map each non-root ``id`` to its ``component``, the smallest id it is connected to.

    ``edges`` has two id columns. Each iteration contracts the edges within each task to stars and
    then applies one step of pointer jumping. A node has at most one pointer per batch of the
    previous iteration, so the centre of a large star does not become a hot key.
    """
    connected_ids = edges.select(array(*edges.columns).alias("ids"))
    while True:
        pointers = store(
            connected_ids.mapInArrow(_contract_to_stars, "id long, target long")
        )
        next_hops = pointers.groupBy(col("id").alias("source")).agg(
            F.min("target").alias("onward")
        )
        jumps = join_by_key(
            pointers, next_hops.toDF("target", "onward"), "target", "left"
        )
        updated_pointers = store(
            jumps.groupBy("id").agg(
                collect_set(coalesce("onward", "target")).alias("targets"),
                count("onward").alias("jumps"),
            )
        )
        if not updated_pointers.filter("jumps > 0 OR size(targets) > 1").count():
            return updated_pointers.selectExpr("id", "targets[0] AS component")
        connected_ids = updated_pointers.select(
            array_append("targets", col("id")).alias("ids")
        )


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union edges into ``roots`` in place, mapping each index to the smallest in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def _contract_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within each batch of connected id lists, point every id to the smallest in its component."""
    for batch in batches:
        lengths = batch["ids"].value_lengths().to_numpy()
        ids, indices = np.unique(batch["ids"].flatten().to_numpy(), return_inverse=True)
        roots = np.arange(len(ids))
        union_roots(
            roots, indices, np.repeat(indices[np.cumsum(lengths) - lengths], lengths)
        )
        targets = ids[roots]
        yield pa.record_batch({"id": ids, "target": targets}).filter(targets != ids)
