"""Test stage caching in the full refresh and the prepared ledger."""

import logging
from pathlib import Path

import pytest

from tests.building import make_line, write_input_tables
from tests.comparing import assert_same_rows, run_reference_sql
from tillsight.plans import retention
from tillsight.plans.dashboard import action_summary, dashboard_overview
from tillsight.plans.inputs import PREPARED_FOLDER_SETTING
from tillsight.plans.refresh import full_refresh
from tillsight.plans.reporting import kpi_summary
from tillsight.plans.segmentation import rfm_segments
from tillsight.settings import Settings
from tillsight.sources.exports import compute_exports_digest
from tillsight.sources.stages import StageCache

SMALL_MODEL_SETTINGS = Settings(trees=3, cluster_starts=2)


def test_interrupted_refresh_resumes_from_incomplete_stage(
    spark, awkward_dir, tmp_path, caplog
):
    def raise_interrupted(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(retention, "learned_actions", raise_interrupted)
        full_refresh(
            spark, awkward_dir, output_dir=tmp_path, settings=SMALL_MODEL_SETTINGS
        )

    caplog.clear()
    with caplog.at_level(logging.INFO, "tillsight"):
        inventory_df = full_refresh(
            spark, awkward_dir, output_dir=tmp_path, settings=SMALL_MODEL_SETTINGS
        )
    built_stages = [
        message.split()[1]
        for message in caplog.messages
        if message.startswith("Building")
    ]
    assert built_stages == ["segment_risk_value", "monthly_revenue", "kpi_summary"]
    assert_same_rows(inventory_df, run_reference_sql("full_refresh", awkward_dir))
    for dashboard_job in (dashboard_overview, action_summary):
        assert not dashboard_job(spark, "unused", stored_dir=tmp_path).isEmpty()


@pytest.mark.parametrize(
    ("recipe", "damage", "rows"),
    [
        ("first", lambda stage_dir: None, 1),
        ("second", lambda stage_dir: None, 2),
        ("first", lambda stage_dir: (stage_dir / "_SUCCESS").unlink(), 2),
        ("first", lambda stage_dir: next(stage_dir.glob("_RECEIPT*")).unlink(), 2),
        (
            "first",
            lambda stage_dir: next(stage_dir.glob("*.parquet")).write_bytes(b"PAR1"),
            2,
        ),
    ],
    ids=["finished", "other recipe", "no marker", "no receipt", "half a file"],
)
def test_stage_is_reused_only_if_intact_and_cache_key_matches(
    spark, output, recipe, damage, rows
):
    StageCache(output, "first").table("numbers", lambda: spark.range(1))
    damage(Path(output.path("numbers")))
    assert (
        StageCache(output, recipe).table("numbers", lambda: spark.range(2)).count()
        == rows
    )


def test_jobs_reuse_prepared_ledger_until_input_or_settings_change(
    spark, tmp_path, caplog
):
    session = spark.newSession()
    session.conf.set(PREPARED_FOLDER_SETTING, str(tmp_path / "prepared"))
    caplog.set_level(logging.INFO, "tillsight")

    def get_revenue_and_build_count(job, column: str, **options) -> tuple[float, int]:
        revenue = job(session, tmp_path / "data", **options).first()[column]
        return revenue, caplog.messages.count("Building prepared_activity")

    lines = [
        make_line(price="2"),
        make_line(price="2"),
        make_line(price="5", stock_code="POST"),
    ]
    write_input_tables(tmp_path / "data", invoice_lines=lines)
    assert get_revenue_and_build_count(kpi_summary, "total_revenue") == (2, 1)
    assert get_revenue_and_build_count(rfm_segments, "monetary") == (2, 1)
    write_input_tables(tmp_path / "data", invoice_lines=[*lines, make_line(price="1")])
    assert get_revenue_and_build_count(rfm_segments, "monetary") == (3, 2)
    no_exclusion_settings = Settings(non_product_codes=())
    assert get_revenue_and_build_count(
        kpi_summary, "total_revenue", settings=no_exclusion_settings
    ) == (8, 3)


def test_digest_depends_only_on_export_files(spark, tmp_path):
    digests = []
    for file_name in ("a.csv", "notes.txt", "b.csv"):
        (tmp_path / file_name).write_text("header\n")
        digests.append(compute_exports_digest(spark, str(tmp_path)))
    assert digests[0] == digests[1] != digests[2]
