"""Tests for output folders, scratch tables and incremental batch tables."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.building import make_line, make_lines_df, write_input_tables
from tests.comparing import assert_same_rows, to_sorted_tuples
from tillsight.errors import (
    MissingOutputError,
    MissingSharedFolderError,
    UnusableOutputError,
)
from tillsight.plans.dashboard import dashboard_overview
from tillsight.plans.preparation import split_cohorts
from tillsight.plans.reporting import build_report_artifacts
from tillsight.sources.batch_tables import BatchTable, KeyedTable
from tillsight.sources.ledger import read_ledger
from tillsight.sources.outputs import OutputFolder
from tillsight.sources.scratch import materialize, get_shared_folder
from tillsight.sources.tables import create_constant_table

KEY_VALUE_SCHEMA = "key int, value int"


def make_key_value_df(spark, values: dict[int, int | None]):
    """Build change rows for a keyed table; a None value marks its key as deleted."""
    df = create_constant_table(
        spark, KEY_VALUE_SCHEMA, key=values, value=values.values()
    )
    return df.withColumn("is_deleted", df.value.isNull())


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_round_trip_preserves_edge_case_lines(spark, awkward_dir, output, file_format):
    special_char_lines = make_lines_df(
        spark, [make_line(description="A\nB\r\n"), make_line(invoice="#1")]
    )
    lines = read_ledger(spark, awkward_dir).union(special_char_lines)
    assert_same_rows(output.write("lines", lines, file_format), lines)


def test_rerun_removes_stale_cohort_partition(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "notes.txt").write_text("not the job's")
    for quantity in (5000, 5):
        data_dir = write_input_tables(
            tmp_path / str(quantity), invoice_lines=[make_line(quantity=quantity)]
        )
        stored = split_cohorts(session, data_dir, output_dir=tmp_path / "out")
    assert to_sorted_tuples(stored, "quantity", "cohort") == [(5, "retail")]
    assert (tmp_path / "out" / "notes.txt").exists()


def test_dashboard_requires_only_report_artifacts(spark, tmp_path):
    with pytest.raises(MissingOutputError, match="kpi_summary"):
        dashboard_overview(spark, "unused", stored_dir=tmp_path / "out")

    data_dir = write_input_tables(
        tmp_path / "in", invoice_lines=[make_line(quantity=3, price="500.5")]
    )
    build_report_artifacts(spark, data_dir, output_dir=tmp_path / "out")
    (summary_path,) = tmp_path.glob("out/kpi_summary/*.json")
    assert json.loads(summary_path.read_text())["total_revenue"] == 1501.5
    (revenue_path,) = tmp_path.glob("out/monthly_revenue/*.csv")
    assert revenue_path.read_text() == "month_end,revenue\n2023-01-31,1501.500\n"
    overview = dashboard_overview(spark, "unused", stored_dir=tmp_path / "out")
    assert ("summary", "Total Revenue", "£1,502") in to_sorted_tuples(overview)


def test_output_path_with_wildcard_raises(spark, tmp_path):
    with pytest.raises(UnusableOutputError, match="wildcard"):
        OutputFolder(spark, tmp_path / "live [1]")


def test_materialize_writes_to_shared_folder(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    files = materialize(session.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingSharedFolderError):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_creates_shared_folder_if_unset():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        get_shared_folder(session) == get_shared_folder(session) == checkpoint_dirs[1]
    )
    assert Path(checkpoint_dirs[1]).is_dir()


def test_uncommitted_batch_is_ignored_and_committed_batch_is_not_overwritten(
    spark, output
):
    table = BatchTable(output, "table", KEY_VALUE_SCHEMA)
    table.append(1, make_key_value_df(spark, {1: 10}))
    uncommitted_dir = Path(output.path("table", "batch=2"))
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_bytes(b"PAR1 made-up half of a file")
    assert (table.batches(), table.next_batch()) == ([1], 2)

    table.append(1, make_key_value_df(spark, {1: 99}))
    table.append(2, make_key_value_df(spark, {2: 20}))
    assert to_sorted_tuples(table.stored()) == [(1, 10, 1), (2, 20, 2)]


def test_upserts_and_deletes_persist_across_snapshots(spark, output):
    table = KeyedTable(output, "table", KEY_VALUE_SCHEMA, key=["key"])
    table.snapshot_every = 3
    changes = [{1: 1, 2: 1}, {2: 2, 3: 2}, {1: None}, {3: None, 4: 4}, {1: 5}, {}]
    expected = {}
    for batch_id, change in enumerate(changes):
        table.upsert(batch_id, make_key_value_df(spark, change))
        assert dict(to_sorted_tuples(table.read(before=batch_id))) == expected
        expected = {key: value for key, value in (expected | change).items() if value}
    assert dict(to_sorted_tuples(table.read())) == expected == {1: 5, 2: 2, 4: 4}
    assert not any("batch=2" in file for file in table.read().inputFiles())
