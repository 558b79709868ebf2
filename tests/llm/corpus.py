"""Builders for small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "key row id count item words terms digest component rank number found new both page a.b".split()


def generate_text(rng: Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random text in which repeated n-grams are unlikely."""
    return " ".join(word(rng.randrange(vocabulary)) for _ in range(n_words))


def word(word_id: int) -> str:
    """Map an integer to a unique alphabetic word."""
    return "w" + "".join("abcdefghij"[int(digit)] for digit in str(word_id))


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering null, empty, blank and very long texts, a duplicate, and null ids."""
    rng = Random(99)
    duplicate_row = (9004, generate_text(rng, 40))
    blank_rows = [(9000, None), (9001, ""), (9002, " \t\n"), (None, None)]
    return [
        *blank_rows,
        (9003, generate_text(rng, 60_000)),
        duplicate_row,
        duplicate_row,
        (None, generate_text(rng, 30)),
    ]


def make_df_with_conflicts(spark: SparkSession, **columns: pa.Array) -> DataFrame:
    """Create a three-partition DataFrame, adding ``CONFLICTING_COLUMNS`` set to their own names."""
    n_rows = len(next(iter(columns.values())))
    extra_columns = {
        name: pa.array([name] * n_rows, pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs, adding ``CONFLICTING_COLUMNS``."""
    ids, texts = zip(*rows) if (rows := list(rows)) else ((), ())
    return make_df_with_conflicts(
        spark, doc_id=pa.array(ids, pa.int64()), text=pa.array(texts, pa.string())
    )


def assert_conflicting_columns_unchanged(rows: list) -> None:
    """Assert that ``rows`` is non-empty and ``CONFLICTING_COLUMNS`` are unchanged in every row."""
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a sample data table as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def brute_force_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node id to the smallest id in its connected component, by brute force."""
    components = {node_id: {node_id} for node_id in node_ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node_id: min(component) for node_id, component in components.items()}
