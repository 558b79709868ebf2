"""Shuffle hundreds of integers per document without creating a Spark row for each.

Records are packed into blocks (parcels): small Parquet files of integer columns, each stored as a
binary value. A block is about a tenth of the size of the same records shuffled as rows.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

Columns = dict[str, np.ndarray]

PACKED_BLOCK_SCHEMA = "cell long, size long, data binary"
_MERGE_BATCH_SIZE = 1 << 19


def pack_columns(**columns: np.ndarray) -> bytes:
    """Serialize equal-length integer columns into a packed block."""
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table(
            {
                name: values.astype(np.int64, copy=False)
                for name, values in columns.items()
            }
        ),
        sink,
        compression="zstd",
        use_dictionary=False,
        use_byte_stream_split=True,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def unpack(parcel: bytes) -> Columns:
    """Deserialize a packed block into its columns."""
    table = pq.ParquetFile(pa.BufferReader(parcel)).read(use_threads=False)
    return {name: table[name].to_numpy() for name in table.column_names}


def merged(blocks: Iterable[bytes]) -> Iterator[Columns]:
    """Unpack small blocks and merge their records into larger batches of bounded size."""
    buffer, n_rows = [], 0
    for columns in map(unpack, blocks):
        buffer.append(columns)
        n_rows += len(columns["word"])
        if n_rows >= _MERGE_BATCH_SIZE:
            yield concat_records(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield concat_records(buffer)


def concat_records(batches: list[Columns]) -> Columns:
    """Concatenate batches of records column by column."""
    return {
        name: np.concatenate([batch[name] for batch in batches]) for name in batches[0]
    }


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Convert and yield rows one at a time, since a single row can be several megabytes."""
    for batch in batches:
        for index in range(batch.num_rows):
            yield from batch.slice(index, 1).to_pylist()


@dataclass(frozen=True)
class BigramGrid:
    """Partitions bigrams of word ids into a grid of ``side`` by ``side`` cells.

    The vocabulary of ``n_words`` ids is split into ``side`` shards, and each cell holds the bigrams
    for one ``context`` shard and one ``word`` shard. This spreads even the most frequent context
    across a full row of cells, while each cell needs only two shards.
    """

    n_words: int
    side: int
    fan_out: int

    @property
    def shard_size(self) -> int:
        """The number of slots per shard. A word's index within its shard is ``id // side``."""
        return -(-self.n_words // self.side)

    def cell_sql(self, context_shard: str, word_shard: str) -> str:
        """Return SQL for the cell id. Its last digit uses both shards to avoid first-hop skew."""
        return f"{context_shard} * {self.side} + ({context_shard} + {word_shard}) % {self.side}"

    def shards_sql(self) -> tuple[str, str]:
        """Return SQL that derives the context shard and word shard from the ``cell`` column."""
        return (
            f"cell DIV {self.side}",
            f"pmod(cell - cell DIV {self.side}, {self.side})",
        )

    def send(self, bigrams: Columns, hop: int = 1) -> pa.RecordBatch:
        """Pack bigrams as ``PACKED_BLOCK_SCHEMA`` rows, keyed by cell modulo ``fan_out**hop``."""
        context_shard = bigrams["context"] % self.side
        word_shard = bigrams["word"] % self.side
        cells = (
            context_shard * self.side + (context_shard + word_shard) % self.side
        ) % self.fan_out**hop
        order = np.argsort(
            cells.astype(np.min_scalar_type(self.side**2)), kind="stable"
        )
        cell_ids, sizes = np.unique(cells, return_counts=True)
        groups = np.split(order, np.cumsum(sizes))[:-1]
        data = [
            pack_columns(**{name: values[group] for name, values in bigrams.items()})
            for group in groups
        ]
        return pa.record_batch(
            {"cell": cell_ids, "size": sizes, "data": pa.array(data, pa.binary())}
        )

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Shuffle and repack the output of ``send`` until each block belongs to a single cell.

        Each ``send`` call emits at most ``fan_out`` blocks to keep them large. If the grid has more
        cells than that, each additional hop merges blocks with the same key and splits them again.
        """
        hop = 1
        while self.fan_out**hop < self.side**2:
            salt = pmod(xxhash64("data"), lit(self.side**2 // self.fan_out**hop + 1))
            hop += 1

            def repack_blocks(
                batches: Iterable[pa.RecordBatch], hop: int = hop
            ) -> Iterator:
                for _, rows in groupby(iter_rows(batches), itemgetter("cell")):
                    for bigrams in merged(row["data"] for row in rows):
                        yield self.send(bigrams, hop)

            blocks = blocks.repartition("cell", salt).sortWithinPartitions("cell")
            blocks = blocks.mapInArrow(repack_blocks, PACKED_BLOCK_SCHEMA)
        return blocks
