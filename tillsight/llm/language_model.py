"""Document scoring with a hierarchical Pitman-Yor bigram model trained on the corpus.

The model uses the Chinese restaurant representation: each context word is a restaurant, the tokens
that follow it are its customers, and their distinct words are its dishes. Each table adds one
customer to a shared parent restaurant with a uniform base distribution. A Gibbs sweep resamples
the context table counts per grid cell, conditioned on the previous sweep's totals, then the parent
table counts, then the context strength parameter. Predictions are averaged over the last sweeps.

Counts stay on the executors as packed blocks; only a few aggregates per sweep reach the driver.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, explode, floor, inline, lit

from tillsight.functions import alias_expressions
from tillsight.llm import seating
from tillsight.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    Columns,
    BigramGrid,
    merged,
    pack_columns,
    iter_rows,
    unpack,
)
from tillsight.llm.token_blocks import Corpus, encode_corpus, iter_bigrams
from tillsight.operators.skew import broadcast_if_small
from tillsight.sources.scratch import Materializer, materialize, workspace


@dataclass(frozen=True)
class SamplerConfig:
    """Gibbs sampler settings: burn-in sweeps, sweeps to average and bigram partitioning."""

    burn_in: int = 3
    samples: int = 3
    seed: int = 7
    tokens_per_cell: int = 2_000_000
    min_side: int = 8
    fan_out: int = 256

    def __post_init__(self):
        if self.samples < 1 or self.fan_out < 2:
            raise ValueError(
                "A sampler needs a sample at least, and a fan-out of 2 or more"
            )


@dataclass(frozen=True)
class _SweepTotals:
    """Global counts and hyperparameters that every task needs for a sweep."""

    grid: BigramGrid
    seed: int
    discount: float
    parent_discount: float
    parent_tables: int
    parent_customers: int = 0
    parent_strength: float = 1.0
    strength: float = 1.0
    sweep: int = 0

    def random(self, *stream_ids: int) -> np.random.Generator:
        """Return a deterministically seeded generator, so task retries repeat the same draws."""
        return np.random.default_rng([self.seed, self.sweep, *stream_ids])

    def parent_probabilities(self, word_counts: Columns, rng=None) -> np.ndarray:
        """Return parent probabilities for a shard's words, or a posterior draw if given ``rng``."""
        discounted = (
            word_counts["customers"] - self.parent_discount * word_counts["tables"]
        )
        base_weight = (
            self.parent_strength + self.parent_discount * self.parent_tables
        ) / self.grid.n_words
        weights = base_weight + (rng.standard_gamma(discounted) if rng else discounted)
        return weights / (self.parent_strength + self.parent_customers)


class _SeatingSample(NamedTuple):
    """One Gibbs sample: bigram table counts per cell, and context and parent counts per shard."""

    totals: _SweepTotals
    cells: DataFrame
    shards: DataFrame


def score_documents(
    docs: DataFrame,
    is_training: Column | None = None,
    sampler: SamplerConfig = SamplerConfig(),
) -> DataFrame:
    """Train on the rows matching ``is_training`` (default: all) and score every row of ``docs``.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended.
    Out-of-vocabulary words map to a single unknown token. Output columns: doc_id, is_training,
    n_tokens, n_known, train_tokens, base_score (log10 probability under an add-one unigram model),
    score (under the bigram model) and perplexity; other columns are dropped. Null and empty texts
    yield only the end token. Duplicate rows and rows with a null id count in both training and
    scoring. With no training rows, every token is unknown and scores are 0.
    """
    with workspace(docs.sparkSession) as store:
        corpus = encode_corpus(
            docs, lit(True) if is_training is None else is_training, store
        )
        side = max(
            sampler.min_side, ceil(sqrt(corpus.n_tokens / sampler.tokens_per_cell))
        )
        grid = BigramGrid(corpus.n_words + 1, side, sampler.fan_out)
        bigram_counts = store(_count_bigrams(corpus.blocks, grid))
        samples = _run_sampler(corpus, bigram_counts, grid, sampler, store)
        scores = _compute_scores(corpus, bigram_counts, samples, sampler)

        fields = ("doc_id", "is_training", "n_tokens", "n_known", "base_score")
        scored_docs = corpus.blocks.select(inline(arrays_zip("row", *fields))).join(
            scores, "row"
        )
        derived_columns = alias_expressions(
            train_tokens=f"{corpus.n_tokens}L", perplexity="pow(10, -score / n_tokens)"
        )
        return materialize(scored_docs.select(*fields, "score", *derived_columns))


def _count_bigrams(blocks: DataFrame, grid: BigramGrid) -> DataFrame:
    """Count each training bigram (``customers``) per grid cell, with map-side pre-aggregation."""

    def sum_by_key(
        keys: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        codes, unique_keys = pd.factorize(keys)
        return unique_keys, np.bincount(codes, counts).astype(np.int64)

    def emit_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bigrams in iter_bigrams(batches, "is_training"):
            codes, words = pd.factorize(bigrams["word"])
            keys = (np.roll(codes, 1) * len(words) + codes)[bigrams["is_training"]]
            keys, counts = np.unique(keys, return_counts=True)
            context, word = np.divmod(keys, len(words))
            bigrams = {
                "context": words[context],
                "word": words[word],
                "customers": counts,
            }
            yield grid.send(bigrams)

    def merge_partial_counts(
        cell_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys = counts = np.zeros(0, np.int64)
        for bigrams in merged(row["data"] for row in iter_rows(batches)):
            keys = np.append(keys, _encode_bigram_keys(bigrams, grid))
            keys, counts = sum_by_key(keys, np.append(counts, bigrams["customers"]))
        order = np.argsort(keys)
        context, word = np.divmod(keys[order], grid.shard_size)
        row = {
            "cell": cell_key[0].as_py(),
            "dishes": pack_columns(context=context, word=word, customers=counts[order]),
            "size": counts.sum(),
            "once": (counts == 1).sum(),
            "twice": (counts == 2).sum(),
        }
        yield pa.RecordBatch.from_pylist([row])

    packed_blocks = blocks.select("tokens", "n_tokens", "is_training").mapInArrow(
        emit_partial_counts, PACKED_BLOCK_SCHEMA
    )
    schema = "cell long, dishes binary, size long, once long, twice long"
    return (
        grid.deliver(packed_blocks)
        .groupBy("cell")
        .applyInArrow(merge_partial_counts, schema)
    )


def _encode_bigram_keys(bigrams: Columns, grid: BigramGrid) -> np.ndarray:
    return (
        bigrams["context"] // grid.side * grid.shard_size + bigrams["word"] // grid.side
    )


def _run_sampler(
    corpus: Corpus,
    bigram_counts: DataFrame,
    grid: BigramGrid,
    sampler: SamplerConfig,
    store: Materializer,
) -> list[_SeatingSample]:
    """Run the Gibbs sampler from one table per bigram and return the samples after burn-in."""
    rare_counts = bigram_counts.selectExpr(
        "coalesce(sum(once), 0)", "coalesce(sum(twice), 0)"
    ).first()
    discounts = map(
        seating.estimate_discount,
        *zip(rare_counts, (corpus.seen_once, corpus.seen_twice)),
    )
    totals = _SweepTotals(grid, sampler.seed, *discounts, parent_tables=corpus.n_words)
    chain: list[_SeatingSample] = []
    for sweep in range(1 + sampler.burn_in + sampler.samples):
        totals = replace(totals, sweep=sweep)
        cells = store(
            _resample_contexts(
                _build_cell_state(bigram_counts, chain[-1:], grid), totals
            )
        )
        shards = store(_resample_parent(cells, totals))
        shard_totals = shards.select("customers", "tables", "evidence").collect()
        log_likelihoods = sum(
            (np.array(row.evidence) for row in sorted(shard_totals)),
            0 * seating.STRENGTH_GRID,
        )
        totals = replace(
            totals,
            parent_customers=sum(row.customers for row in shard_totals),
            parent_tables=sum(row.tables for row in shard_totals),
            strength=seating.STRENGTH_GRID[
                seating.draw_from_log_weights(log_likelihoods, totals.random(2))
            ],
        )
        chain.append(_SeatingSample(totals, cells, shards))
    return chain[-sampler.samples :]


def _build_cell_state(
    bigram_counts: DataFrame, samples: list[_SeatingSample], grid: BigramGrid
) -> DataFrame:
    """Build each cell's model state as (cell, name, data) rows for ``_CellState``."""
    state_dfs = [bigram_counts.selectExpr("cell", "'dishes' AS name", "dishes AS data")]
    for sample_index, sample in enumerate(samples):
        replicated_shards = sample.shards.selectExpr(
            "*", f"explode(sequence(0, {grid.side - 1})) AS other"
        )
        state_dfs += [
            sample.cells.selectExpr("cell", f"'tables {sample_index}'", "tables"),
            replicated_shards.selectExpr(
                grid.cell_sql("shard", "other"),
                f"'contexts {sample_index}'",
                "contexts",
            ),
            replicated_shards.selectExpr(
                grid.cell_sql("other", "shard"), f"'parent {sample_index}'", "parent"
            ),
        ]
    return reduce(DataFrame.union, state_dfs)


class _CellState:
    """Model state for one grid cell. Counts not seen in training default to zero."""

    def __init__(self, rows: pa.Table, grid: BigramGrid):
        self._parcels = dict(zip(rows["name"].to_pylist(), rows["data"].to_pylist()))
        self._size = grid.shard_size

    def dishes(self) -> Columns:
        """Return each bigram's shard-local context and word indices and its customer count."""
        return self._read("dishes", ("context", "word", "customers"), 0)

    def tables(self, sample_index: int) -> np.ndarray:
        """Return each bigram's table count in the given sample."""
        return self._read(f"tables {sample_index}", ("tables",), 0)["tables"]

    def sums(self, name: str, sample_index: int) -> Columns:
        """Return customer and table totals by shard-local index, for "contexts" or "parent"."""
        return self._read(f"{name} {sample_index}", ("customers", "tables"), self._size)

    def _read(self, name: str, columns: tuple[str, ...], size: int) -> Columns:
        if name in self._parcels:
            return unpack(self._parcels[name])
        return dict.fromkeys(columns, np.zeros(size, np.int64))


def _resample_contexts(model: DataFrame, totals: _SweepTotals) -> DataFrame:
    shard_size = totals.grid.shard_size

    def resample_cell(rows: pa.Table) -> pa.Table:
        cell_id = rows["cell"][0].as_py()
        state = _CellState(rows, totals.grid)
        context, word, customers = state.dishes().values()
        tables = np.ones_like(customers)
        if totals.sweep and len(customers):
            rng = totals.random(0, cell_id)
            other_tables = state.sums("contexts", 0)["tables"][context] - state.tables(
                0
            )
            parent_probs = totals.parent_probabilities(state.sums("parent", 0), rng)[
                word
            ]
            tables = seating.draw_tables(
                customers,
                other_tables,
                parent_probs,
                totals.discount,
                totals.strength,
                rng,
            )
        context_customers, context_tables = (
            np.bincount(context, counts, shard_size) for counts in (customers, tables)
        )
        row = {
            "cell": cell_id,
            "tables": pack_columns(tables=tables),
            "contexts": pack_columns(
                customers=context_customers, tables=context_tables
            ),
            "parent": pack_columns(
                parent_customers=np.bincount(word, tables, shard_size)
            ),
        }
        return pa.Table.from_pylist([row])

    schema = "cell long, tables binary, contexts binary, parent binary"
    return model.groupBy("cell").applyInArrow(resample_cell, schema)


def _resample_parent(cells: DataFrame, totals: _SweepTotals) -> DataFrame:
    """Aggregate cell counts by shard and resample each shard's parent table counts."""
    shard_size = totals.grid.shard_size

    def resample_shard(
        shard_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = {
            n: np.zeros(shard_size, np.int64)
            for n in ("customers", "tables", "parent_customers")
        }
        for row in iter_rows(batches):
            for name, counts in unpack(row["data"]).items():
                sums[name] += counts
        customers = sums.pop("parent_customers")
        tables = seating.draw_tables(
            customers,
            np.full(shard_size, max(0, totals.parent_tables - 1)),
            np.full(shard_size, 1 / totals.grid.n_words),
            totals.parent_discount,
            totals.parent_strength,
            totals.random(1, shard_key[0].as_py()),
        )
        row = {
            "shard": shard_key[0].as_py(),
            "contexts": pack_columns(**sums),
            "parent": pack_columns(customers=customers, tables=tables),
            "customers": customers.sum(),
            "tables": tables.sum(),
            "evidence": seating.compute_strength_log_likelihoods(
                **sums, discount=totals.discount
            ),
        }
        yield pa.RecordBatch.from_pylist([row])

    context_shard, word_shard = totals.grid.shards_sql()
    shard_counts = cells.selectExpr(
        f"stack(2, {context_shard}, contexts, {word_shard}, parent)"
    )
    schema = "shard long, contexts binary, parent binary, customers long, tables long"
    shard_counts = shard_counts.toDF("shard", "data").groupBy("shard")
    return shard_counts.applyInArrow(
        resample_shard, f"{schema}, evidence array<double>"
    )


def _compute_scores(
    corpus: Corpus,
    bigram_counts: DataFrame,
    samples: list[_SeatingSample],
    sampler: SamplerConfig,
) -> DataFrame:
    """Compute the ``score`` of each ``row``, salting cells skewed by very frequent bigrams."""
    chain = [sample.totals for sample in samples]
    grid = chain[0].grid

    def partition_bigrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(grid.send, iter_bigrams(batches, "row"))

    def score_cell(packed_blocks: pa.Table, model: pa.Table) -> pa.Table:
        predict = _make_predictor(_CellState(model, grid), chain)
        partial_scores = [
            pa.table({"row": np.zeros(0, np.int64), "score": np.zeros(0)})
        ]
        for bigrams in merged(data.as_py() for data in packed_blocks["data"]):
            codes, row_ids = pd.factorize(bigrams["row"])
            scores = np.bincount(codes, np.log10(predict(bigrams)))
            partial_scores.append(pa.table({"row": row_ids, "score": scores}))
        return pa.concat_tables(partial_scores)

    blocks = corpus.blocks.select("tokens", "n_tokens", "row")
    total_tokens = blocks.select(explode("n_tokens")).agg(F.sum("col")).first()[0] or 0
    expected_tokens = col("size") / max(corpus.n_tokens, 1) * total_tokens
    skewed_cells = bigram_counts.select(
        "cell", floor(expected_tokens / sampler.tokens_per_cell).alias("parts")
    )
    skewed_cells = broadcast_if_small(skewed_cells.where("parts > 1"))
    packed_blocks = grid.deliver(
        blocks.mapInArrow(partition_bigrams, PACKED_BLOCK_SCHEMA)
    )
    packed_blocks = packed_blocks.join(skewed_cells, "cell", "left")
    packed_blocks = packed_blocks.selectExpr(
        "cell", "pmod(xxhash64(data), nvl(parts, 1)) AS part", "data"
    )
    model = _build_cell_state(bigram_counts, samples, grid).join(
        skewed_cells, "cell", "left"
    )
    salt_expr = "explode(sequence(0, nvl(parts, 1) - 1)) AS model_part"
    model = model.selectExpr("cell AS model_cell", salt_expr, "name", "data")
    cogrouped = packed_blocks.groupBy("cell", "part").cogroup(
        model.groupBy("model_cell", "model_part")
    )
    partial_scores = cogrouped.applyInArrow(score_cell, "row long, score double")
    return partial_scores.groupBy("row").agg(F.sum("score").alias("score"))


def _make_predictor(state: _CellState, chain: list[_SweepTotals]):
    """Return a function that maps a cell's bigrams to probabilities averaged over the samples."""
    grid = chain[0].grid
    context, word, customers = state.dishes().values()
    bigram_index = pd.Index(context * grid.shard_size + word)
    # The last entry stays zero for unseen bigrams, for which get_indexer returns -1.
    discounted_probs = np.zeros(len(bigram_index) + 1)
    backoff_terms = []
    for sample_index, totals in enumerate(chain):
        context_counts = state.sums("contexts", sample_index)
        normalizer = totals.strength + context_counts["customers"]
        discounted_probs[:-1] += (
            customers - totals.discount * state.tables(sample_index)
        ) / normalizer[context]
        backoff_weights = (
            totals.strength + totals.discount * context_counts["tables"]
        ) / normalizer
        backoff_terms.append(
            (
                backoff_weights,
                totals.parent_probabilities(state.sums("parent", sample_index)),
            )
        )

    def predict(bigrams: Columns) -> np.ndarray:
        contexts = bigrams["context"] // grid.side
        words = bigrams["word"] // grid.side
        discounted = discounted_probs[
            bigram_index.get_indexer(_encode_bigram_keys(bigrams, grid))
        ]
        return sum(
            (
                weights[contexts] * parent_probs[words]
                for weights, parent_probs in backoff_terms
            ),
            discounted,
        ) / len(chain)

    return predict
