"""Tests that downstream jobs read stored upstream outputs and produce consistent model scores."""

from itertools import permutations
from math import log

import numpy as np
import pytest

from tests.building import make_line, read_rows, write_input_tables
from tests.comparing import assert_same_rows, run_reference_sql, to_sorted_tuples
from tests.failing import stopping_after
from tillsight.errors import MissingColumnsError, MissingOutputError
from tillsight.models.classifiers import load_model, with_probability
from tillsight.operators.actions import ACTION_COLUMNS
from tillsight.operators.churn import FEATURES
from tillsight.plans import dashboard, refresh, retention, segmentation, updates, value
from tillsight.plans.churn_labels import churn_training_dataset
from tillsight.plans.ingestion import cohorts_from_exports
from tillsight.plans.preparation import split_cohorts
from tillsight.settings import Settings

# A small model is enough: these tests check which rows reach the model, not its accuracy.
SMALL_MODEL_SETTINGS = Settings(trees=6)


@pytest.fixture(scope="module")
def lines_dir(spark, small_dir, tmp_path_factory):
    split_cohorts(
        spark, small_dir, output_dir=(folder := tmp_path_factory.mktemp("lines"))
    )
    return folder


@pytest.fixture(scope="module")
def actions_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("actions")


@pytest.fixture(scope="module")
def actions(spark, small_dir, actions_dir):
    return retention.segment_risk_value(
        spark, small_dir, output_dir=actions_dir, settings=SMALL_MODEL_SETTINGS
    )


@pytest.fixture(scope="module")
def refreshed_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("refreshed")


@pytest.fixture(scope="module")
def refreshed(spark, small_dir, refreshed_dir):
    options = {"output_dir": refreshed_dir, "settings": SMALL_MODEL_SETTINGS}
    with stopping_after("added_lines", 1):
        updates.refresh_actions_after_feed(spark, small_dir, **options)
    return updates.refresh_actions_after_feed(spark, small_dir, **options)


def test_segmentation_reads_stored_csv_lines_and_preserves_cohorts(
    spark, small_dir, tmp_path
):
    stored = cohorts_from_exports(spark, small_dir, output_dir=tmp_path).where(
        "cohort = 'retail'"
    )
    segments = segmentation.rfm_segments(
        spark, tmp_path, settings=Settings(wholesale_units=1)
    )
    expected = to_sorted_tuples(stored, "customer_id", "stored_revenue")
    assert to_sorted_tuples(segments, "customer_id", "monetary") == expected


def test_analyse_stored_lines_joins_all_five_analyses(
    spark, small_dir, lines_dir, actions
):
    joined = refresh.analyse_stored_lines(
        spark, lines_dir, settings=SMALL_MODEL_SETTINGS
    )
    common_columns = [name for name in joined.columns if name in actions.columns]
    assert_same_rows(joined.select(common_columns), actions.select(common_columns))
    assert joined.where("is_inactive != (recency > 90)").isEmpty()
    training_rows = run_reference_sql("churn_training_dataset", small_dir).to_pylist()
    labelled = joined.select(
        "customer_id", "training_products", "holdout_churned"
    ).dropna()
    expected = [
        (r["customer_id"], r["n_unique_products"], r["is_churned"])
        for r in training_rows
    ]
    assert to_sorted_tuples(labelled) == sorted(expected)


def test_missing_table_uncommitted_write_and_missing_columns_raise(spark, tmp_path):
    with pytest.raises(MissingOutputError):
        refresh.analyse_stored_lines(spark, tmp_path)
    partial_schema_df = spark.sql("SELECT 1L AS customer_id, 'retail' AS cohort")
    partial_schema_df.write.parquet(str(tmp_path / "cohort_lines" / "half"))
    with pytest.raises(MissingOutputError, match="unfinished"):
        segmentation.rfm_segments(spark, tmp_path)
    for name in ("cohort_lines", "segment_risk_value"):
        partial_schema_df.write.parquet(str(tmp_path / "narrow" / name))
    with pytest.raises(MissingColumnsError, match="line_total"):
        refresh.analyse_stored_lines(spark, tmp_path / "narrow")
    with pytest.raises(MissingColumnsError, match="risk_tier"):
        dashboard.segment_explorer(spark, "nowhere", stored_dir=tmp_path / "narrow")


def test_segment_queries_require_only_action_table(
    spark, small_dir, actions, actions_dir
):
    profile = dashboard.segment_profile(spark, "nowhere", stored_dir=actions_dir)
    assert_same_rows(profile, run_reference_sql("segment_profile", small_dir))
    explorer_df = dashboard.segment_explorer(spark, "nowhere", stored_dir=actions_dir)
    assert_same_rows(explorer_df.select(profile.columns), profile)
    by_segment = actions.toPandas().groupby("segment")
    for row in explorer_df.collect():
        segment_pdf = by_segment.get_group(row.segment)
        is_high_value = segment_pdf.value_tier == "High"
        is_high_risk = segment_pdf.risk_tier == "High"
        counts = (
            is_high_value.sum(),
            is_high_risk.sum(),
            (is_high_value & is_high_risk).sum(),
        )
        assert row[-4:] == pytest.approx(
            (*counts, segment_pdf.churn_probability.mean())
        )


def test_refresh_compares_old_and_new_actions_after_restart(
    spark, small_dir, actions, refreshed, refreshed_dir, tmp_path
):
    old_df = refreshed.where("status != 'entered'")
    old_df = old_df.select("customer_id", "old_probability", "old_action")
    assert to_sorted_tuples(old_df) == to_sorted_tuples(
        actions, "customer_id", "churn_probability", "recommended_action"
    )

    new_df = refreshed.where("status != 'left'")
    lines = read_rows(small_dir, "invoice_lines") + read_rows(small_dir, "invoice_feed")
    expected_clv = run_reference_sql(
        "customer_clv", write_input_tables(tmp_path, invoice_lines=lines)
    )
    columns = ["customer_id", "segment", "historical_clv"]
    assert_same_rows(new_df.select(columns), expected_clv.select(columns))
    stored = spark.read.parquet(f"{refreshed_dir}/segment_risk_value")
    assert stored.columns == actions.columns
    action_columns = ("customer_id", *ACTION_COLUMNS)
    assert to_sorted_tuples(stored, *action_columns) == to_sorted_tuples(
        new_df, *action_columns
    )

    changes = spark.read.parquet(f"{refreshed_dir}/action_changes")
    expected_changes = refreshed.where("NOT old_action <=> recommended_action")
    assert not changes.isEmpty()
    assert to_sorted_tuples(changes, "customer_id", "status") == to_sorted_tuples(
        expected_changes, "customer_id", "status"
    )


def test_empty_feed_leaves_actions_unchanged(spark, tmp_path):
    ledger = [make_line(n, day=n) for n in range(4)] + [make_line(1, "2", day=200)]
    data_dir = write_input_tables(tmp_path, invoice_lines=ledger)
    refreshed = updates.refresh_actions_after_feed(
        spark, data_dir, settings=Settings(trees=1)
    )
    assert to_sorted_tuples(refreshed, "status") == [("unchanged",)] * 4


def test_feature_contributions_match_exact_shapley_values(
    spark, lines_dir, actions, refreshed, refreshed_dir
):
    reasons = retention.churn_score_reasons(
        spark, lines_dir, settings=SMALL_MODEL_SETTINGS
    ).toPandas()
    assert (
        reasons.contribution[reasons.feature_value == reasons.typical_value] == 0
    ).all()
    totals = (
        reasons.groupby("customer_id").contribution.sum() + reasons.base_log_odds[0]
    )
    scores = dict(to_sorted_tuples(actions, "customer_id", "churn_probability"))
    expected = {
        customer_id: log(prob / (1 - prob)) for customer_id, prob in scores.items()
    }
    assert totals.to_dict() == pytest.approx(expected, abs=1e-9)

    customer_reasons = (
        reasons[reasons.customer_id == totals.idxmax()]
        .set_index("feature")
        .loc[list(FEATURES)]
    )
    coalition_masks = np.arange(128)[:, None] >> np.arange(7) & 1
    feature_rows = np.where(
        coalition_masks, customer_reasons.feature_value, customer_reasons.typical_value
    ).tolist()
    model = load_model(f"{refreshed_dir}/churn_model")
    predictions = with_probability(
        spark.createDataFrame(feature_rows, FEATURES), model
    ).toPandas()
    log_odds = np.log(
        predictions.churn_probability / (1 - predictions.churn_probability)
    ).to_numpy()
    feature_orderings = np.array(list(permutations(range(7))))
    coalitions = (1 << feature_orderings).cumsum(axis=1)
    marginal_contributions = (
        log_odds[coalitions] - log_odds[coalitions - (1 << feature_orderings)]
    )
    shapley_values = [
        marginal_contributions[feature_orderings == feature].mean()
        for feature in range(7)
    ]
    assert customer_reasons.contribution.tolist() == pytest.approx(
        shapley_values, abs=1e-9
    )
    assert customer_reasons.sort_values(
        "reason_rank"
    ).contribution.is_monotonic_decreasing
