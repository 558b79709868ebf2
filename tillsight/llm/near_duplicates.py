"""Near-duplicate document detection using the exact Jaccard similarity of word shingles.

Documents with identical shingle sets are grouped and represented by the one with the smallest id.
``neighbourhoods`` separates sets that cannot match, and ``metric_join`` finds all matching pairs
among the remaining candidates.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillsight.functions import alias_expressions
from tillsight.llm.batches import build_list_array, rebatch_by_text_size
from tillsight.llm.components import EDGE_SUMMARY_SCHEMA, EdgeSummary, with_components
from tillsight.llm.documents import (
    document_key,
    restore_original_id,
    select_keyed_texts,
    unnest_rows,
    nest_rows,
)
from tillsight.llm.metric_join import (
    CONNECTED_CORES,
    LINKED_CORES,
    NO_CORES,
    RegionConfig,
    join_regions,
    split_regions,
)
from tillsight.llm.neighbourhoods import (
    count_exclusive_shingles,
    sample_shingle_sets,
    with_regions,
)
from tillsight.llm.shingles import SimilarityConfig, compute_shingle_sets
from tillsight.operators.skew import broadcast_if_small, join_by_key
from tillsight.sources.scratch import Materializer, materialize, workspace


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    regions: RegionConfig = RegionConfig(),
) -> DataFrame:
    """Return one row per document with doc_id, n_shingles, component_id and n_links.

    component_id is the smallest doc_id in the connected component, and n_links counts the other
    documents that match directly, including exact duplicates. The threshold is inclusive. Null
    texts and texts without words never match, even each other. Duplicate rows count as one
    document; if an id has several texts, one represents them all. Documents with a null id match
    normally, and a component of only such documents has a null id. Other columns are ignored.
    """
    groups = _compute_groups(docs, similarity, regions, LINKED_CORES)
    component = restore_original_id("component").alias("component_id")
    return groups.select(
        restore_original_id().alias("doc_id"), "n_shingles", component, "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    regions: RegionConfig = RegionConfig(),
) -> DataFrame:
    """Keep one unmodified row per ``find_near_duplicate_groups`` component: its first document."""
    groups = _compute_groups(docs, similarity, regions, CONNECTED_CORES)
    duplicates = groups.filter("component != id OR n_rows > 1")
    duplicates = duplicates.selectExpr("id", "component = id AS is_first")
    keyed_docs = nest_rows(docs, document_key()).withColumn("id", col("key.id"))
    keyed_docs = keyed_docs.join(broadcast_if_small(duplicates), "id", "left")
    deduplicated = keyed_docs.filter("is_first IS NULL")
    if duplicates.filter("is_first").count():
        deduplicated = deduplicated.unionByName(
            keyed_docs.filter("is_first").dropDuplicates(["key"])
        )
    return unnest_rows(deduplicated)


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    regions: RegionConfig = RegionConfig(),
) -> DataFrame:
    """Return each matching pair of distinct shingle sets once, as doc_id, other_id and jaccard.

    A set is identified by its smallest doc_id. Nulls and duplicates are handled as in
    ``find_near_duplicate_groups``; prefer that function when thousands of texts may all match each
    other.
    """

    def build_pairs(
        sets: pa.Table, left: np.ndarray, right: np.ndarray, jaccard: np.ndarray
    ) -> pa.Table:
        return pa.table(
            {
                "id": sets["id"].take(left),
                "other": sets["id"].take(right),
                "jaccard": jaccard,
            }
        )

    with workspace(docs.sparkSession) as store:
        *_, members = _group_identical_sets(docs, similarity, store)
        tasks, _ = split_regions(members, similarity, regions, store, NO_CORES)
        schema = "id long, other long, jaccard double"
        pairs = join_regions(tasks, similarity, regions, build_pairs, schema)
        id_columns = restore_original_id().alias("doc_id"), restore_original_id(
            "other"
        ).alias("other_id")
        return materialize(pairs.select(*id_columns, "jaccard"))


def _compute_groups(
    docs: DataFrame,
    similarity: SimilarityConfig,
    regions: RegionConfig,
    core_radius_ratio: float,
) -> DataFrame:
    """Compute each document's ``component`` and ``n_links``, treating each core as a clique."""

    def summarize_edges(
        sets: pa.Table, left: np.ndarray, right: np.ndarray, _: np.ndarray
    ) -> pa.Table:
        summary = EdgeSummary(sets["id"].to_numpy(), sets["copies"].to_numpy())
        summary.add(left, right)
        return summary.table()

    with workspace(docs.sparkSession) as store:
        documents, distinct_sets, members = _group_identical_sets(
            docs, similarity, store
        )
        tasks, cores = split_regions(
            members, similarity, regions, store, core_radius_ratio
        )
        edge_summaries = join_regions(
            tasks, similarity, regions, summarize_edges, EDGE_SUMMARY_SCHEMA
        )
        for core in cores:
            totals = core.groupBy("region").agg(
                *alias_expressions(root="min(id)", total="sum(copies)")
            )
            core = join_by_key(core, totals, "region", counted="total")
            edge_summaries = edge_summaries.union(
                core.selectExpr("id", "root", "total - copies")
            )
        return materialize(
            with_components(documents, distinct_sets, edge_summaries, store)
        )


def _group_identical_sets(
    docs: DataFrame, similarity: SimilarityConfig, store: Materializer
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the documents, their distinct shingle sets, and the candidate sets for the join."""
    texts = select_keyed_texts(docs)
    with workspace(docs.sparkSession) as temp_store:
        samples = temp_store(sample_shingle_sets(texts, similarity))
        aggregations = alias_expressions(
            text="min(struct(key, digest, n_shingles))", n_rows="count(*)"
        )
        documents = samples.groupBy("key.id").agg(*aggregations)
        documents = store(documents.select("id", "text.*", "n_rows"))
        distinct_sets = documents.filter("n_shingles > 0").groupBy(
            "digest", "n_shingles"
        )
        distinct_sets = store(
            distinct_sets.agg(
                *alias_expressions(id="min(id)", key="min(key)", copies="count(*)")
            )
        )

        representatives = samples.join(
            broadcast_if_small(distinct_sets.select("key")), "key", "left_semi"
        )
        is_candidate = f"n_shingles - coalesce(n_own, 0) >= {similarity.fewest_shared('n_shingles')}"
        candidates = distinct_sets.join(
            count_exclusive_shingles(representatives), "id", "left"
        ).filter(is_candidate)
        candidates = store(candidates.select("key", "id", "copies"))

    def compute_full_sets(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            hashes, sizes = compute_shingle_sets(batch["text"], similarity.words)
            shingles = build_list_array(hashes.view(np.int64), sizes)
            yield batch.select(["id", "copies"]).append_column("shingles", shingles)

    candidate_texts = texts.join(broadcast_if_small(candidates), "key").drop("key")
    sets = store(
        candidate_texts.mapInArrow(
            compute_full_sets, "id long, copies long, shingles array<long>"
        )
    )
    return documents, distinct_sets, with_regions(sets, similarity, store)
