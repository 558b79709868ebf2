"""Tests for the Pitman-Yor model: table count sampling, normalization and held-out perplexity."""

from collections import Counter
from itertools import accumulate
from math import log10, prod
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import documents, make_edge_case_rows, word
from tillsight.llm import seating
from tillsight.llm.language_model import SamplerConfig, score_documents

WORDS = [word(word_id) for word_id in range(40)]
HELD_OUT, PROBES = 300, 1000


def generate_markov_text(rng: Random) -> str:
    """Generate text from a Markov chain in which each word has three possible successors."""
    steps = [rng.randrange(len(WORDS)), *rng.choices([1, 7, 20], k=rng.randint(5, 60))]
    return " ".join(WORDS[index % len(WORDS)] for index in accumulate(steps))


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), None]


@pytest.fixture(scope="module")
def rows():
    """Return training and held-out texts, edge cases, and unigram and bigram probes per word."""
    rng, vocabulary = Random(8), [*WORDS, "unseen"]
    texts = [
        (doc_id, generate_markov_text(rng).title()) for doc_id in range(HELD_OUT + 40)
    ]
    probes = [*vocabulary, *(f"{WORDS[0]} {token}" for token in vocabulary), ""]
    return [*texts, texts[0], *enumerate(probes, PROBES), *make_edge_case_rows()]


@pytest.fixture(scope="module")
def scored(spread_spark, rows):
    """Score the rows on a grid that needs a two-hop fan-out and has cells shared across tasks."""
    sampler = SamplerConfig(
        burn_in=2, samples=2, tokens_per_cell=1200, min_side=1, fan_out=4
    )
    docs = documents(spread_spark, rows)
    return score_documents(docs, col("doc_id") < HELD_OUT, sampler).collect()


def test_counts_and_base_scores_are_exact(rows, scored):
    counts = Counter(
        t
        for doc_id, text in rows
        if doc_id is not None and doc_id < HELD_OUT
        for t in tokens(text)
    )
    total = counts.total()

    def compute_expected_stats(doc_id, text) -> tuple:
        base_score = sum(
            log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens(text)
        )
        n_known = sum(t in counts for t in tokens(text))
        return doc_id, len(tokens(text)), n_known, total, round(base_score, 4)

    actual = [
        (
            row.doc_id,
            row.n_tokens,
            row.n_known,
            row.train_tokens,
            round(row.base_score, 4),
        )
        for row in scored
    ]
    assert Counter(actual) == Counter(compute_expected_stats(*row) for row in rows)
    assert all(-np.inf < row.score < 0 for row in scored)


def test_held_out_perplexity_is_close_to_source_perplexity(scored):
    held_out = [row for row in scored if HELD_OUT <= (row.doc_id or 0) < PROBES]
    n_tokens = sum(row.n_tokens for row in held_out)
    assert 3 < 10 ** (-sum(row.score for row in held_out) / n_tokens) < 4
    assert 10 ** (-sum(row.base_score for row in held_out) / n_tokens) > 35


def test_text_probabilities_sum_to_one(spark):
    """With a one-word vocabulary, all texts of non-negligible probability can be enumerated."""
    train_rows = [(doc_id, " ".join(["a"] * (doc_id % 3))) for doc_id in range(300)]
    texts = [""]
    for text in texts:
        texts += [f"{text} a", f"{text} z"] if len(text) < 20 else []
    docs = documents(spark, [*train_rows, *enumerate(texts, PROBES)])
    sampler = SamplerConfig(burn_in=1, samples=2, tokens_per_cell=90, min_side=1)
    scores_df = score_documents(docs, col("doc_id") < PROBES, sampler).filter(
        "NOT is_training"
    )
    assert sum(10**row.score for row in scores_df.collect()) == pytest.approx(
        1, abs=1e-3
    )


def test_no_training_data_scores_zero_and_empty_input_returns_no_rows(spark):
    fast_sampler = SamplerConfig(burn_in=0, samples=1, min_side=1)
    (row,) = score_documents(
        documents(spark, [(1, "a b")]), lit(None), fast_sampler
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert row.base_score == row.score == 0
    assert score_documents(documents(spark, []), sampler=fast_sampler).collect() == []


def enumerate_seatings(n_customers: int):
    """Yield the table sizes of every Chinese restaurant process seating of distinct customers."""
    if not n_customers:
        yield ()
    for sizes in enumerate_seatings(n_customers - 1) if n_customers else ():
        yield (*sizes, 1)
        for index, size in enumerate(sizes):
            yield (*sizes[:index], size + 1, *sizes[index + 1 :])


def draw_table_counts(
    n_customers: int, other_tables: int, parent_prob: float, n_samples: int = 20_000
) -> np.ndarray:
    input_arrays = (
        np.full(n_samples, value) for value in (n_customers, other_tables, parent_prob)
    )
    return seating.draw_tables(*input_arrays, 0.7, 2.0, np.random.default_rng(1))


def test_sampled_table_counts_match_exact_distribution():
    weights = np.zeros(7)
    for sizes in enumerate_seatings(6):
        new_tables_weight = prod(
            (2.0 + 0.7 * (3 + table)) * 0.3 for table in range(len(sizes))
        )
        weights[len(sizes)] += new_tables_weight * prod(
            n - 0.7 for size in sizes for n in range(1, size)
        )
    frequencies = np.bincount(draw_table_counts(6, 3, 0.3), minlength=7) / 20_000
    assert frequencies == pytest.approx(weights / weights.sum(), abs=0.012)


@pytest.mark.parametrize(
    ("other_tables", "parent"), [(10, 0.001), (500, 0.05), (10**5, 0.01)]
)
def test_large_count_approximation_is_close_to_exact_sampler(other_tables, parent):
    exact = draw_table_counts(seating.MAX_EXACT_CUSTOMERS, other_tables, parent, 3000)
    approximate = draw_table_counts(
        seating.MAX_EXACT_CUSTOMERS + 1, other_tables, parent, 3000
    )
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.05)
