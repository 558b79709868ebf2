"""Tests that sharding co-locates linked documents while keeping shards balanced."""

import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    make_edge_case_rows,
    read_sample_rows,
    make_df_with_conflicts,
)
from tillsight.llm import jobs
from tillsight.llm.sharding import ShardingConfig, assign_shards, compute_move_quotas

EDGE_SCHEMA = "a long, b long"


def make_sized_docs(spark, ids, sizes):
    return make_df_with_conflicts(
        spark, doc_id=pa.array(ids, pa.int64()), size=pa.array(sizes, pa.int64())
    )


def assert_contiguous_slots(rows) -> None:
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


def test_colocates_duplicate_texts_and_splits_oversized_groups(
    spark, small_dir, tmp_path
):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(small_dir, "documents")
    ]
    rows += [(doc_id, "é" * 500) for doc_id in range(1000, 1250)]
    rows += [row for row in make_edge_case_rows() if len(row[1] or "") < 1000]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = jobs.document_shards(spark, tmp_path).collect()

    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = Counter(
        (doc_id, len(payload) + 1, zlib.crc32(payload))
        for doc_id, payload in encoded_rows
    )
    assert Counter((row.doc_id, row.size, row.text_crc32) for row in actual) == expected
    assert_contiguous_slots(actual)
    shard_sizes = [
        sum(row.size for row in actual if row.shard == shard) for shard in range(8)
    ]
    assert max(shard_sizes) < 1.05 * min(shard_sizes)

    shards_by_text = defaultdict(list)
    texts = dict(rows)
    for row in actual:
        shards_by_text[texts[row.doc_id]] += (
            [row.shard] if row.doc_id is not None else []
        )
    oversized_group_counts = Counter(shards_by_text.pop("é" * 500))
    assert (
        1 < len(oversized_group_counts)
        and max(oversized_group_counts.values()) > 2 * 250 / 8
    )
    assert sum(len(set(shards)) > 1 for shards in shards_by_text.values()) <= 1


def test_swaps_reduce_edge_cut_without_spare_capacity(big_spark):
    edges = [(a, b) for a, b in combinations(range(121), 2) if a % 20 == b % 20]
    dirty_edges = [(1, 1), (1, None), (1, 999), edges[0]]
    docs_df = make_sized_docs(big_spark, range(121), [1] * 121)
    sharded_df = assign_shards(
        docs_df,
        big_spark.createDataFrame(edges + dirty_edges, EDGE_SCHEMA),
        ShardingConfig(3, 3),
    )
    rows = sharded_df.collect()
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    assert sorted(Counter(shard_by_doc.values()).values()) == [40, 40, 41]
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.45 * len(edges)
    assert_contiguous_slots(rows)
    assert_conflicting_columns_unchanged(rows)


def test_handles_null_or_nonpositive_sizes_and_empty_input(spark):
    empty_edges_df = spark.createDataFrame([], EDGE_SCHEMA)
    rows = assign_shards(
        make_sized_docs(spark, [1, 2, None], [None, -5, 0]), empty_edges_df
    ).collect()
    assert len(rows) == 3
    assert_contiguous_slots(rows)
    assert assign_shards(make_sized_docs(spark, [], []), empty_edges_df).collect() == []


@given(
    st.dictionaries(
        st.permutations(range(4)).map(lambda p: tuple(p[:2])), st.integers(0, 50)
    ),
    st.lists(st.integers(-10, 30), min_size=4, max_size=4),
)
def test_move_quotas_respect_shard_capacity(demand, spare_capacity):
    net_inflow = Counter()
    for (source, target), quota in compute_move_quotas(demand, spare_capacity).items():
        assert 0 <= quota <= demand[source, target]
        net_inflow.update({source: -quota, target: quota})
    assert all(
        net_inflow[shard] <= max(0, capacity)
        for shard, capacity in enumerate(spare_capacity)
    )
