"""Tests for the rule ensemble's holdout accuracy, sparsity and edge-case handling."""

from collections import Counter
from math import exp
from random import Random

import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tillsight.llm import jobs, quality
from tillsight.llm.quality import Condition, RuleEnsemble, RuleSearchConfig
from tillsight.llm.tables import read_table


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_classifies_holdout_documents_accurately(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(medium_dir, "labels")
    }
    rows = jobs.quality_scores(spark, medium_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    holdout_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted) for row in holdout_rows
    )
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
        > 0.92 * confusion_matrix.total()
    )
    assert confusion_matrix[0, 0] > confusion_matrix[0, 1]


def test_sparse_ensemble_from_capped_sample_detects_low_quality_text(spark):
    rng = Random(9)
    texts = [generate_text(rng, rng.randint(20, 90)) for _ in range(400)]
    # Deliberately corrupt every fourth text.
    rows = [
        (n, text if n % 4 else text.replace(" ", "$$$ "))
        for n, text in enumerate(texts)
    ]
    label_rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)]
    unmatched_labels = [(doc_id, 0) for doc_id in range(1000, 9000)]
    docs_df = documents(spark, rows)
    config = RuleSearchConfig(trees=5, max_examples=150)
    ensemble = quality.fit_rules(
        docs_df, labels(spark, label_rows + unmatched_labels), config
    )
    assert 0 < len(ensemble.weights) <= 10
    predictions_df = quality.compute_text_statistics(docs_df).select(
        "row.doc_id", ensemble.score() > 0.5
    )
    assert sorted(predictions_df.collect()) == label_rows


def test_filter_uses_single_scan_and_computes_each_statistic_once(
    spark, medium_dir, capsys
):
    docs_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    quality.drop_low_quality(docs_df, labels_df).explain()
    plan = capsys.readouterr().out
    assert (
        "Exchange" not in plan and plan.count("FileScan") == plan.count(r"\p{Lu}") == 1
    )


def test_score_is_sigmoid_of_weighted_rule_sum(spark):
    is_short = Condition("log_words", "<=", 2.0)
    is_mostly_upper = Condition("capital_share", ">", 0.5)
    ensemble = RuleEnsemble(1.0, {(is_short,): -0.5, (is_short, is_mostly_upper): -2.0})
    docs_df = documents(spark, [(1, "a b c d e f g h"), (2, "a b"), (3, "AB CD")])
    scores = sorted(
        quality.compute_text_statistics(docs_df)
        .select("row.doc_id", ensemble.score())
        .collect()
    )
    assert [s for _, s in scores] == pytest.approx(
        [1 / (1 + exp(-x)) for x in (1, 0.5, -1.5)]
    )


def test_edge_case_rows_with_single_class_labels_get_smoothed_prior(big_spark):
    labels_df = labels(
        big_spark, [(9004, 1), (9004, 1), (9003, 1), (9001, None), (None, 0), (9000, 7)]
    )
    actual = quality.score_quality(
        documents(big_spark, make_edge_case_rows()), labels_df
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        make_edge_case_rows()
    )
    assert [row.score for row in actual] == pytest.approx([3 / 4] * len(actual))
    assert_conflicting_columns_unchanged(actual)


def test_empty_input_returns_no_rows(spark):
    assert (
        quality.score_quality(documents(spark, []), labels(spark, [])).collect() == []
    )
