"""Test that incremental loads produce the same tables regardless of replays, batching or restarts."""

from datetime import date

import pyarrow.compute as pc
import pytest

from tests.building import make_line, make_lines_df, read_rows, write_input_tables
from tests.comparing import assert_same_rows, run_reference_sql, to_sorted_tuples
from tests.failing import stopping_after
from tillsight.errors import UnusableOutputError
from tillsight.incremental.cohorts import CohortTables
from tillsight.incremental.deliveries import split_by_range
from tillsight.incremental.lines import LineTable, null_safe_anti_join
from tillsight.incremental.revenue import PublishedRevenue
from tillsight.incremental.segment_history import SegmentHistory
from tillsight.incremental.totals import CustomerTotals
from tillsight.job import cast_decimals_to_double
from tillsight.operators import segment_trends
from tillsight.plans import updates
from tillsight.plans.inputs import open_incremental_output
from tillsight.settings import Settings
from tillsight.sources import reports, schemas
from tillsight.sources.ledger import read_ledger
from tillsight.sources.tables import create_constant_table
from tillsight.streaming import customers, scores


def test_range_batches_are_ordered_and_complete(spark):
    ids = [-(2**63), -1, 0, 0, 5, 2**63 - 1]
    batches = split_by_range(
        create_constant_table(spark, "id long", id=ids), "id", batches=4
    )
    assert len(batches) == 4
    assert [
        value for batch_df in batches for (value,) in to_sorted_tuples(batch_df)
    ] == ids


def test_anti_join_treats_nulls_as_equal(spark):
    existing_df = spark.range(100_000).selectExpr(
        "id", "if(id % 2 = 0, NULL, 'text') AS other"
    )
    incoming_df = spark.range(90_000, 100_003).selectExpr(
        "id", "if(id % 2 = 0, NULL, 'text') AS other"
    )
    unmatched_df = null_safe_anti_join(incoming_df, existing_df, incoming_df.columns)
    assert to_sorted_tuples(unmatched_df) == [
        (100_000, None),
        (100_001, "text"),
        (100_002, None),
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (updates.merge_feed_into_cleaned, "cleaned_lines"),
        (updates.upsert_customer_totals, "added_lines"),
    ],
)
def test_interrupted_merge_resumes_with_different_batch_boundaries(
    spark, awkward_dir, tmp_path, job, table
):
    with stopping_after(table, 2):
        job(spark, awkward_dir, output_dir=tmp_path, batches=3)
    resumed_df = job(spark, awkward_dir, output_dir=tmp_path, batches=1)
    assert_same_rows(resumed_df, run_reference_sql(job.__name__, awkward_dir))


def test_only_customers_with_new_lines_are_upserted(spark, output):
    totals = CustomerTotals(
        output, make_lines_df(spark, [make_line(1), make_line(2), make_line(3)])
    )
    totals.start()
    totals.absorb(
        make_lines_df(spark, [make_line(1), make_line(2, day=1), make_line(4)])
    )
    upserted_rows = to_sorted_tuples(
        totals.table.stored([1]), "customer_id", "n_invoices", "n_lines"
    )
    assert upserted_rows == [(2, 1, 2), (4, 1, 1)]


def test_customer_lines_are_removed_and_restored_on_cohort_change(spark, output):
    tables = CohortTables(output, make_lines_df(spark, [make_line(1, "1", quantity=2)]))
    tables.start()
    tables.absorb(make_lines_df(spark, [make_line(1, "C2", quantity=-3)]))
    assert tables.lines("retail").isEmpty()
    tables.absorb(make_lines_df(spark, [make_line(1, "3", quantity=1)]))
    assert to_sorted_tuples(tables.lines("retail"), "invoice") == [
        ("1",),
        ("3",),
        ("C2",),
    ]
    assert tables.lines("excluded").isEmpty()


def test_restatement_covers_all_change_types_and_is_idempotent(spark, output):
    ledger_lines = [
        make_line(1, day=0),
        make_line(2, day=31),
        make_line(2, "2", day=60),
    ]
    feed_df = make_lines_df(
        spark,
        [
            make_line(1, quantity=5000),
            make_line(2, "3", day=61),
            make_line(2, "4", day=95),
        ],
    )
    published = PublishedRevenue(output, make_lines_df(spark, ledger_lines))
    published.start()
    for _ in range(2):
        statuses = [row[-1] for row in to_sorted_tuples(published.absorb(feed_df))]
        assert statuses == ["deleted", "unchanged", "updated", "inserted"]
    assert [
        revenue for _, revenue in to_sorted_tuples(reports.read_monthly_revenue(output))
    ] == [1, 2, 1]
    assert to_sorted_tuples(reports.read_kpi_summary(output)) == [
        (1, 4, 4, "2023-02-01 to 2023-04-06")
    ]


def test_restated_reports_match_full_recompute_after_interruption(
    spark, awkward_dir, output, tmp_path
):
    with stopping_after("retail_invoices", 1):
        updates.restate_monthly_revenue(spark, awkward_dir, output_dir=output.root)
    changes_df = updates.restate_monthly_revenue(
        spark, awkward_dir, output_dir=output.root
    )
    assert_same_rows(
        changes_df, run_reference_sql("restate_monthly_revenue", awkward_dir)
    )

    lines = read_rows(awkward_dir, "invoice_lines") + read_rows(
        awkward_dir, "invoice_feed"
    )
    expected = run_reference_sql(
        "kpi_summary", write_input_tables(tmp_path / "merged", invoice_lines=lines)
    )
    assert_same_rows(
        cast_decimals_to_double(reports.read_kpi_summary(output)), expected
    )


def test_shared_invoice_counts_once_when_customer_leaves_and_rejoins_cohort(
    spark, output
):
    ledger_lines = [
        make_line(1, "1", quantity=2),
        make_line(2, "1"),
        make_line(3, "2", day=40),
    ]
    published = PublishedRevenue(output, make_lines_df(spark, ledger_lines))
    published.start()
    published.absorb(make_lines_df(spark, [make_line(1, "C3", day=1, quantity=-3)]))
    assert to_sorted_tuples(reports.read_kpi_summary(output)) == [
        (2, 2, 2, "2023-01-01 to 2023-02-10")
    ]
    assert to_sorted_tuples(published.invoices.stored([1]), "invoice", "n_lines") == [
        ("1", -1)
    ]
    published.absorb(make_lines_df(spark, [make_line(1, "4", day=41, quantity=5)]))
    assert to_sorted_tuples(reports.read_kpi_summary(output)) == [
        (3, 4, 6, "2023-01-01 to 2023-02-11")
    ]


def test_segment_history_backfills_missing_months(spark, tmp_path):
    lines = [make_line(1 + month % 3, str(month), day=31 * month) for month in range(7)]
    for num_months in (2, 7):
        data_dir = write_input_tables(
            tmp_path / str(num_months), invoice_lines=lines[:num_months]
        )
        history_df = updates.merge_segment_history(
            spark, data_dir, output_dir=tmp_path / "out"
        )
    assert_same_rows(history_df, run_reference_sql("merge_segment_history", data_dir))


def test_repeated_month_merge_writes_no_new_versions(spark, output):
    january = date(2023, 1, 31)
    february = date(2023, 2, 28)

    def make_snapshot(month_end: date, segments: dict[int, str]):
        rows = [
            (customer_id, month_end, segment)
            for customer_id, segment in segments.items()
        ]
        return spark.createDataFrame(
            rows, "customer_id long, month_end date, segment string"
        )

    history = SegmentHistory(output)
    history.start(make_snapshot(january, {1: "Lost", 2: "Lost"}))
    for _ in range(2):
        history.merge(
            make_snapshot(february, {1: "Lost", 2: "Champions", 3: "Promising"}),
            february,
        )
    assert to_sorted_tuples(history.read()) == [
        (1, january, None, "Lost", True),
        (2, january, february, "Lost", False),
        (2, february, None, "Champions", True),
        (3, february, None, "Promising", True),
    ]
    assert [history.table.stored([batch_id]).count() for batch_id in (1, 2)] == [3, 0]


def test_segment_history_open_month_updates_match_full_recompute(
    spark, tmp_path, monkeypatch
):
    ranked_month_counts = []
    original_with_boundaries = segment_trends._with_monthly_borders

    def spy_with_boundaries(metrics_df):
        ranked_month_counts.append(metrics_df.select("period").distinct().count())
        return original_with_boundaries(metrics_df)

    monkeypatch.setattr(segment_trends, "_with_monthly_borders", spy_with_boundaries)
    lines = [
        make_line(customer_id, str(customer_id), customer_id, customer_id)
        for customer_id in range(1, 7)
    ]
    batches = [
        [make_line(1, "7", day=35)],
        # The other customers buy again in their original order, reverting the segments. One customer is new.
        [
            make_line(customer_id, f"1{customer_id}", day=40 + customer_id)
            for customer_id in range(2, 8)
        ],
        # A bulk order removes a customer from the retail cohort, and therefore from every monthly snapshot.
        [make_line(3, "20", day=50, quantity=9000)],
    ]
    for i, batch in enumerate(batches):
        data_dir = write_input_tables(
            tmp_path / str(i), invoice_lines=(lines := lines + batch)
        )
        history_df = updates.merge_segment_history(
            spark, data_dir, output_dir=tmp_path / "out"
        )
        assert_same_rows(
            history_df, run_reference_sql("merge_segment_history", data_dir)
        )
    assert ranked_month_counts == [2, 1, 2]


@pytest.mark.parametrize(
    "job",
    [
        updates.merge_feed_into_cleaned,
        updates.upsert_customer_totals,
        updates.cohort_changes_after_feed,
        updates.restate_monthly_revenue,
        updates.rescore_with_saved_model,
        updates.refresh_actions_after_feed,
        customers.stream_monthly_revenue,
        customers.stream_winbacks,
        scores.stream_churn_scores,
    ],
)
def test_rejects_output_initialized_with_different_ledger_or_settings(
    spark, tmp_path, job
):
    original_dir, changed_dir = (
        write_input_tables(tmp_path / str(n), invoice_lines=[make_line(n)] * n)
        for n in (1, 2)
    )
    open_incremental_output(spark, tmp_path / "out", Settings(), original_dir)
    for data_dir, settings in (
        (changed_dir, Settings()),
        (original_dir, Settings(wholesale_units=5)),
    ):
        with pytest.raises(
            UnusableOutputError, match="another ledger or with other settings"
        ):
            job(spark, data_dir, output_dir=tmp_path / "out", settings=settings)


def test_batch_lookups_push_down_customer_and_timestamp_filters(
    spark, small_dir, output, capsys
):
    totals = CustomerTotals(output, read_ledger(spark, small_dir), count_products=True)
    totals.start()
    batch_df = make_lines_df(spark, [make_line(77)])
    totals.values.touched_by(batch_df, before=1).explain("formatted")
    plan = capsys.readouterr().out
    assert "LessThanOrEqual(customer_id,77)" in plan and "invoice_lines" not in plan
    totals.added.contemporaries(batch_df).explain("formatted")
    assert "LessThanOrEqual(invoice_ts," in capsys.readouterr().out


def test_writes_one_file_per_month_regardless_of_input_partitions(spark, output):
    table = LineTable(output, "lines", schemas.LINES_SCHEMA)
    table.start(
        make_lines_df(spark, [make_line(day=day) for day in range(90)]).repartition(16)
    )
    assert len(table.stored().inputFiles()) == 3
