"""Tests for segment and action grids, stored customer tables and dashboard queries."""

from datetime import date

import pytest

from tests.building import make_line, write_input_tables
from tests.comparing import to_sorted_tuples
from tillsight.errors import IncompleteGridError
from tillsight.plans import dashboard
from tillsight.plans.churn_labels import churn_training_dataset
from tillsight.plans.retention import logged_score_actions, segment_risk_value
from tillsight.plans.segmentation import monthly_rfm_snapshots, rfm_segments
from tillsight.settings import ACTION_GRID, SEGMENT_GRID, Settings


def test_rfm_scores_single_customer(spark, tmp_path):
    scored = rfm_segments(
        spark, write_input_tables(tmp_path, invoice_lines=[make_line()])
    )
    assert to_sorted_tuples(scored) == [(1, 1, 1, 1.0, 5, 1, 1, 1, "Promising")]


def test_incomplete_segment_grid_raises(spark, empty_dir):
    settings = Settings(segment_grid=SEGMENT_GRID | {2: SEGMENT_GRID[2][:4]})
    with pytest.raises(IncompleteGridError, match="recency score 2"):
        rfm_segments(spark, empty_dir, settings=settings)


def test_incomplete_action_grid_raises_before_reading_input(spark):
    settings = Settings(action_grid=ACTION_GRID | {"Low": ("Wait", None, "Thank")})
    with pytest.raises(IncompleteGridError, match="Low risk"):
        segment_risk_value(spark, "unused", settings=settings)


def test_lines_after_cutoff_change_labels_but_not_features(spark, tmp_path):
    lines = [
        make_line(1, day=0),
        make_line(1, "2", day=110),
        make_line(2, day=50),
        make_line(3, day=200),
    ]
    holdout_lines = [
        make_line(1, "C3", day=111, quantity=-1, stock_code="NEW"),
        make_line(2, "1", day=200),
    ]
    before, after = (
        to_sorted_tuples(
            churn_training_dataset(
                spark, write_input_tables(tmp_path / name, invoice_lines=rows)
            )
        )
        for name, rows in {"before": lines, "after": lines + holdout_lines}.items()
    )
    assert [row[:-1] for row in before] == [row[:-1] for row in after]
    assert [row[-1] for row in before + after] == [1, 1, 0, 0]


def test_snapshot_rerun_overwrites_only_selected_month(spark, tmp_path):
    def run_snapshots(price: str, **options):
        lines = [make_line(price=price), make_line(invoice="2", day=70)]
        data_dir = write_input_tables(tmp_path / price, invoice_lines=lines)
        return monthly_rfm_snapshots(
            spark, data_dir, output_dir=tmp_path / "out", **options
        )

    run_snapshots("10")
    snapshots = run_snapshots("20", only_month=date(2023, 2, 5))
    assert [
        spend for _, spend in to_sorted_tuples(snapshots, "month_end", "monetary")
    ] == [10, 20, 11]


def test_dashboard_queries_read_stored_action_table(spark, small_dir, tmp_path):
    actions_pdf = logged_score_actions(spark, small_dir, output_dir=tmp_path).toPandas()
    expected = actions_pdf.iloc[len(actions_pdf) // 2]

    def run_query(job, **options):
        return job(spark, "unused", stored_dir=tmp_path, **options)

    customer = run_query(
        dashboard.customer_lookup, customer_id=int(expected.customer_id)
    ).first()
    assert customer.clv_display == f"£{expected.historical_clv:,.0f}"
    assert customer.recommended_action == expected.recommended_action
    assert run_query(dashboard.customer_lookup, customer_id=-1).isEmpty()
    assert run_query(dashboard.action_preview, count=3).count() == 3
    num_high_risk_segments = actions_pdf[
        actions_pdf.risk_tier == "High"
    ].segment.nunique()
    assert (
        run_query(dashboard.retention_call_list, per_segment=1).count()
        == num_high_risk_segments
    )
