"""Tests for the train/test split and classifiers, using reference fits and holdout customers.

The main ``segment_risk_value`` run ("flagship") fits the full 200 trees. Tests that only check
how jobs use a model fit fewer.
"""

import math
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tests import brute_force
from tests.building import make_line, read_rows, write_input_tables
from tests.comparing import assert_same_rows, run_reference_sql, to_sorted_tuples
from tests.side_by_side import side_by_side
from tillsight.errors import UntrainableError
from tillsight.models import classifiers
from tillsight.models.split import with_train_test_split
from tillsight.operators.actions import TIERS
from tillsight.operators.churn import FEATURES
from tillsight.operators.lifetime_value import CLV_COLUMNS
from tillsight.plans import churn_models
from tillsight.plans.retention import segment_risk_value
from tillsight.plans.updates import rescore_with_saved_model
from tillsight.settings import ACTION_GRID, DEFAULTS, Settings
from tillsight.streaming.scores import stream_churn_scores

SMALL_MODEL_SETTINGS = Settings(trees=8, learning_rate=0.2)


def index_by_customer(table) -> pd.DataFrame:
    pandas_df = table.toPandas() if hasattr(table, "toPandas") else table.to_pandas()
    return pandas_df.set_index("customer_id").sort_index()


def matrix(customers: pd.DataFrame) -> np.ndarray:
    return customers[list(FEATURES)].to_numpy(float)


def write_merged_feed(data_dir: str, target_dir) -> str:
    lines = read_rows(data_dir, "invoice_lines") + read_rows(data_dir, "invoice_feed")
    return write_input_tables(target_dir, invoice_lines=lines)


@pytest.fixture(scope="module")
def training(medium_dir):
    return index_by_customer(run_reference_sql("churn_training_dataset", medium_dir))


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def result_of(spark, medium_dir, awkward_dir, out):
    def bind_job(data_dir, job, **options):
        return partial(
            job, spark, data_dir, **{"settings": SMALL_MODEL_SETTINGS} | options
        )

    runs = {
        "flagship": bind_job(
            medium_dir, segment_risk_value, settings=DEFAULTS, output_dir=out
        ),
        "rescoring": bind_job(
            awkward_dir, rescore_with_saved_model, output_dir=out / "rescoring"
        ),
        "split": bind_job(
            medium_dir, churn_models.stratified_split, output_dir=out / "split"
        ),
        "odds": bind_job(medium_dir, churn_models.logistic_odds_ratios),
        "logistic": bind_job(medium_dir, churn_models.logistic_holdout_scores),
        "boosted": bind_job(medium_dir, churn_models.boosted_holdout_scores),
        "comparison": bind_job(
            medium_dir, churn_models.compare_churn_models, output_dir=out
        ),
        "importance": bind_job(medium_dir, churn_models.feature_importance),
        "backtest": bind_job(
            medium_dir, churn_models.churn_model_backtest, output_dir=out
        ),
        "awkward flagship": bind_job(awkward_dir, segment_risk_value),
        "stream": bind_job(awkward_dir, stream_churn_scores, batches=3),
    }
    with side_by_side(runs) as futures:
        yield lambda name: futures[name].result()


@pytest.mark.parametrize(
    ("size", "churners"), [(0, 0), (1, 1), (7, 0), (11, 1), (1003, 437)]
)
def test_split_sizes_are_exact_regardless_of_partitioning(
    spark, spread_spark, size, churners
):
    def run_split(session, num_partitions):
        ids_df = session.range(size, numPartitions=num_partitions)
        labelled_df = ids_df.selectExpr(
            "id AS customer_id", f"int(id < {churners}) AS is_churned"
        )
        return to_sorted_tuples(with_train_test_split(labelled_df))

    rows = run_split(spark, 1)
    assert rows == run_split(spread_spark, 5) and len(rows) == size
    test_labels = [label for _, label, split in rows if split == "test"]
    assert len(test_labels) == math.ceil(size / 5)
    assert abs(sum(test_labels) * size - len(test_labels) * churners) < max(size, 1)


def test_split_is_uncorrelated_with_customer_id(result_of, training):
    splits = index_by_customer(result_of("split"))
    assert splits.is_churned.equals(training.is_churned)
    assert 0.44 < brute_force.pairwise_auc(splits.side == "test", splits.index) < 0.56


def test_odds_ratios_match_reference_model(result_of, training):
    reference_model = brute_force.ReferenceLogisticRegression(
        matrix(training), training.is_churned.to_numpy()
    )
    actual = result_of("odds").toPandas()
    assert list(actual.term) == [*FEATURES, "intercept"]
    np.testing.assert_allclose(
        actual.odds_ratio, np.exp(reference_model.weights), rtol=1e-10
    )
    np.testing.assert_allclose(actual.mean_value, [*reference_model.mean, np.nan])
    np.testing.assert_allclose(actual.std_value, [*reference_model.std, np.nan])


def test_constant_feature_has_no_effect(spark, training):
    train_df = spark.createDataFrame(
        training.head(60).assign(return_rate=0.1).reset_index()
    )
    odds_df = classifiers.compute_odds_ratios(
        classifiers.fit_logistic(train_df), train_df
    )
    assert to_sorted_tuples(
        odds_df.where("term = 'return_rate'"), "std_value", "odds_ratio"
    ) == [(0, 1)]


def test_logistic_model_is_fit_on_training_split_only(result_of, training):
    scores = index_by_customer(result_of("logistic"))
    splits = index_by_customer(result_of("split"))
    assert scores.side.equals(splits.side)
    train = training[splits.side == "train"]
    reference_model = brute_force.ReferenceLogisticRegression(
        matrix(train), train.is_churned.to_numpy()
    )
    expected = reference_model.predict(matrix(training))
    np.testing.assert_allclose(scores.churn_probability, expected, atol=1e-5)
    assert scores.predicted.eq(scores.churn_probability > 0.5).all()


def test_model_comparison_reports_holdout_metrics(result_of, training, out):
    scores = index_by_customer(result_of("boosted"))
    train = scores[scores.side == "train"]
    test = scores[scores.side == "test"]
    baseline_loss = brute_force.log_loss(train.is_churned, train.is_churned.mean())
    assert (
        brute_force.log_loss(train.is_churned, train.churn_probability) < baseline_loss
    )

    report = result_of("comparison").toPandas().set_index("model")
    boosted_metrics = report.loc["boosted_trees"]
    confusion_counts = (
        pd.crosstab(test.is_churned, test.predicted).to_numpy().ravel().tolist()
    )
    assert [
        boosted_metrics.tn,
        boosted_metrics.fp,
        boosted_metrics.fn,
        boosted_metrics.tp,
    ] == confusion_counts
    assert (boosted_metrics.n_train, boosted_metrics.n_test) == (len(train), len(test))
    assert boosted_metrics.churn_recall == pytest.approx(
        test[test.is_churned == 1].predicted.mean()
    )
    expected_auc = brute_force.pairwise_auc(test.is_churned, test.churn_probability)
    assert boosted_metrics.roc_auc == pytest.approx(expected_auc)
    recency_auc = brute_force.pairwise_auc(training.is_churned, training.recency)
    assert len(report) == 2 and report.roc_auc.min() > recency_auc - 0.08
    assert len(pd.read_parquet(out / "holdout_class_report")) == 8


def test_saved_summaries_match_returned_rows(result_of, out):
    labels_by_split = index_by_customer(result_of("split")).groupby("side").is_churned
    summary = pd.read_parquet(out / "split" / "split_summary").set_index("side")
    assert summary.customers.to_dict() == labels_by_split.size().to_dict()
    assert summary.churn_rate.to_dict() == pytest.approx(
        labels_by_split.mean().to_dict()
    )

    segments = index_by_customer(result_of("flagship"))
    risk_value_matrix = pd.read_parquet(out / "risk_value_matrix").set_index(
        "risk_tier"
    )
    for (risk, value), count in (
        segments.groupby(["risk_tier", "value_tier"]).size().items()
    ):
        assert risk_value_matrix.loc[risk, f"{value.lower()}_customers"] == count


def test_logs_when_min_leaf_size_prevents_all_splits(spark, caplog):
    features = (f"id AS {name}" for name in ("customer_id", *FEATURES))
    train_df = spark.range(12).selectExpr(*features, "int(id > 5) AS is_churned")
    classifiers.fit_boosted_trees(train_df, Settings(trees=2, min_leaf_customers=2))
    assert "No tree could split" not in caplog.text
    classifiers.fit_boosted_trees(train_df, Settings(trees=2))
    assert "No tree could split" in caplog.text


def test_recency_has_highest_feature_importance(result_of):
    actual = result_of("importance").toPandas()
    assert sorted(actual.feature) == sorted(FEATURES) and actual.feature[0] == "recency"
    assert (
        actual.importance.sum() == pytest.approx(1)
        and actual.importance.is_monotonic_decreasing
    )


def test_backtest_trains_on_previous_cutoff(result_of, medium_dir, training, out):
    scores = index_by_customer(result_of("backtest"))
    rolling = run_reference_sql("rolling_training_datasets", medium_dir).to_pandas()
    prior_snapshot = rolling[
        rolling.cutoff_ts == sorted(rolling.cutoff_ts.unique())[-2]
    ]
    reference_model = brute_force.ReferenceLogisticRegression(
        matrix(prior_snapshot), prior_snapshot.is_churned.to_numpy()
    )
    expected = reference_model.predict(matrix(training))
    np.testing.assert_allclose(scores.logistic_probability, expected, atol=1e-5)

    auc_by_model = pd.read_parquet(out / "backtest_auc").set_index("model").auc
    boosted_auc = brute_force.pairwise_auc(
        training.is_churned, scores.boosted_probability
    )
    assert auc_by_model["boosted_trees"] == pytest.approx(boosted_auc)
    assert (
        boosted_auc
        > brute_force.pairwise_auc(training.is_churned, training.recency) - 0.05
    )


def test_risk_value_segmentation_matches_reference_model(
    result_of, medium_dir, training
):
    result_df = result_of("flagship")
    assert_same_rows(
        result_df.select(*CLV_COLUMNS), run_reference_sql("customer_clv", medium_dir)
    )

    segments = index_by_customer(result_df)
    current_features = index_by_customer(
        run_reference_sql("current_features", medium_dir)
    )
    labels = training.is_churned.to_numpy()
    expected = brute_force.boosted_probabilities(
        matrix(training), labels, matrix(current_features)
    )
    assert np.abs(segments.churn_probability - expected).mean() < 0.08

    for tier_col, metric_col in {
        "risk_tier": "churn_probability",
        "value_tier": "historical_clv",
    }.items():
        ranks = segments[metric_col].rank(method="first").astype(int)
        assert list(segments[tier_col]) == [
            TIERS[brute_force.bucket(r, len(ranks), 3) - 1] for r in ranks
        ]
    for row in segments.itertuples():
        assert (
            row.recommended_action
            == ACTION_GRID[row.risk_tier][TIERS.index(row.value_tier)]
        )


def test_rescoring_applies_saved_model_to_merged_lines(
    spark, result_of, awkward_dir, out
):
    scores_df = result_of("rescoring")
    merged_dir = write_merged_feed(awkward_dir, out / "merged")
    features_df = scores_df.select("customer_id", *FEATURES)
    assert_same_rows(features_df, run_reference_sql("current_features", merged_dir))

    actual = index_by_customer(scores_df)
    previous_scores = index_by_customer(result_of("awkward flagship"))
    expected = previous_scores.churn_probability.reindex(actual.index)
    np.testing.assert_allclose(actual.previous_probability, expected)
    assert expected.isna().any()

    model_dir = str(out / "rescoring" / "churn_model")
    assert PipelineModel.load(model_dir).stages[0].getInputCols() == list(FEATURES)
    assert_same_rows(
        rescore_with_saved_model(spark, awkward_dir, model_dir=model_dir), scores_df
    )


def test_streaming_scores_cover_retail_customers_with_new_lines(result_of, awkward_dir):
    scores = index_by_customer(result_of("stream"))
    totals = index_by_customer(
        run_reference_sql("upsert_customer_totals", awkward_dir)
    ).query(
        "status != 'unchanged' and net_quantity <= 1000 * n_invoices and net_spend >= 0"
    )
    assert list(scores.index) == list(totals.index)
    assert list(scores.as_of_ts) == list(totals.last_ts + pd.Timedelta(days=1))
    assert list(scores.tenure_days) == list(
        (totals.last_ts - totals.first_ts).dt.days + 1
    )
    np.testing.assert_allclose(
        scores[["frequency", "monetary", "n_unique_products"]],
        totals[["n_invoices", "net_spend", "n_unique_products"]],
    )
    training = index_by_customer(
        run_reference_sql("churn_training_dataset", awkward_dir)
    )
    reference_model = brute_force.ReferenceLogisticRegression(
        matrix(training), training.is_churned.to_numpy()
    )
    expected = reference_model.predict(matrix(scores.assign(recency=1)))
    np.testing.assert_allclose(scores.churn_probability, expected, atol=1e-4)


@pytest.mark.parametrize("job", [segment_risk_value, churn_models.logistic_odds_ratios])
@pytest.mark.parametrize(
    ("last_day", "complaint"), [(89, "no training rows"), (91, "one class")]
)
def test_untrainable_data_raises(spark, tmp_path, job, last_day, complaint):
    data_dir = write_input_tables(
        tmp_path, invoice_lines=[make_line(1), make_line(2), make_line(3, day=last_day)]
    )
    with pytest.raises(UntrainableError, match=complaint):
        job(spark, data_dir)
