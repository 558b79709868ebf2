"""Candidate filtering and blocking that build the initial regions for the metric join.

Unrelated texts are all at the maximum distance from each other and from every pivot, so pivots
cannot partition them. They are separated beforehand using shingle frequencies. This step neither
confirms nor loses matches: it only proves that a document has no match, or none outside its region.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillsight.functions import alias_expressions
from tillsight.llm.batches import (
    build_list_array,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from tillsight.llm.components import find_connected_components
from tillsight.llm.shingles import SimilarityConfig, compute_shingle_sets
from tillsight.operators.skew import (
    broadcast_if_small,
    join_by_key,
    skew_aware_shuffle_join,
)
from tillsight.sources.scratch import Materializer

# Sample size: this multiple of the number of shingles a matching set may lack, plus a fixed margin.
_SAMPLE_FACTOR = 1.4
_SAMPLE_EXTRA = 24


def sample_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each text's key, its shingle set's ``digest`` and size, and its lowest shingle hashes.

    If a matching set contains one of the first ``n_telling`` shingles of the ``sample``, that
    shingle is guaranteed to be in the matching set's sample too.
    """

    def compute_hash_cutoffs(sizes: np.ndarray) -> np.ndarray:
        fraction = _SAMPLE_FACTOR * (
            1 - similarity.threshold
        ) + _SAMPLE_EXTRA / np.maximum(sizes, 1)
        return fraction * 2.0**64

    def sample_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            hashes, sizes = compute_shingle_sets(batch["text"], similarity.words)
            offsets = lengths_to_offsets(sizes)
            in_prefix = hashes <= np.repeat(compute_hash_cutoffs(sizes), sizes)
            in_sample = hashes <= np.repeat(
                compute_hash_cutoffs(np.floor(sizes * similarity.threshold)), sizes
            )
            sample_sizes = np.diff(lengths_to_offsets(in_sample)[offsets])
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "digest": list(
                        map(xxhash.xxh3_128_digest, np.split(hashes, offsets[1:-1]))
                    ),
                    "n_shingles": sizes,
                    "n_telling": np.diff(lengths_to_offsets(in_prefix)[offsets]),
                    "sample": build_list_array(
                        hashes[in_sample].view(np.int64), sample_sizes
                    ),
                }
            )

    key_type = texts.schema["key"].dataType
    columns = "digest binary, n_shingles long, n_telling long, sample array<long>"
    return texts.mapInArrow(sample_batches, f"key {key_type.simpleString()}, {columns}")


def count_exclusive_shingles(samples: DataFrame) -> DataFrame:
    """Count the shingles of each ``id`` that provably occur in no matching set, as ``n_own``."""
    postings = samples.selectExpr(
        "key.id", "n_telling", "posexplode(sample) AS (place, shingle)"
    )
    shingle_counts = postings.groupBy("shingle").agg(
        *alias_expressions(
            id="max(if(place < n_telling, id, NULL))", holders="count(*)"
        )
    )
    exclusive_shingles = shingle_counts.filter("holders = 1 AND id IS NOT NULL")
    return exclusive_shingles.groupBy("id").agg(*alias_expressions(n_own="count(*)"))


def with_regions(
    sets: DataFrame, similarity: SimilarityConfig, store: Materializer
) -> DataFrame:
    """Filter ``sets`` (id, shingles) to candidates and add a ``region`` shared by all their matches.

    Uses prefix filtering: with shingles ordered from rare to common, two matching sets share a
    shingle in their prefixes. Regions are the connected components formed by those shingles.
    """
    min_overlap = similarity.fewest_shared("size(shingles)")
    postings = sets.selectExpr("id", f"{min_overlap} AS needed", "shingles")
    postings = postings.selectExpr("id", "needed", "explode(shingles) AS shingle")
    shared_shingles = store(postings.groupBy("shingle").count().filter("count > 1"))
    ranked = skew_aware_shuffle_join(
        postings, shared_shingles, "shingle", counted="count"
    ).withColumn(
        "from_last",
        expr("row_number() OVER (PARTITION BY id ORDER BY count DESC, shingle)"),
    )
    prefixes = store(ranked.filter("from_last >= needed").select("id", "shingle"))

    anchors = prefixes.groupBy("shingle").agg(
        *alias_expressions(anchor="min(id)", count="count(*)")
    )
    edges = join_by_key(
        prefixes, store(anchors.filter("count > 1")), "shingle", counted="count"
    )
    edges = edges.filter("id != anchor").select("id", "anchor").distinct()
    components = find_connected_components(edges, store)
    regions = components.selectExpr(
        "stack(2, id, component) AS id", "string(component) AS region"
    )
    return sets.join(broadcast_if_small(store(regions.distinct())), "id")
