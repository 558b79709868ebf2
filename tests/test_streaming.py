"""Tests that streaming output is consistent across restarts, out-of-order data and live queries."""

from random import Random

import pytest

from tests.building import (
    HEADER,
    at,
    make_line,
    make_lines_df,
    read_rows,
    write_input_tables,
    write_table,
)
from tests.comparing import assert_same_rows, run_reference_sql, to_sorted_tuples
from tests.failing import stopping_after
from tillsight.job import cast_decimals_to_double
from tillsight.sources import schemas
from tillsight.sources.tables import read_feed, read_score_log
from tillsight.streaming import alerts, customers, intake, scores


def test_restarted_scoring_stream_matches_uninterrupted_run(spark, small_dir, tmp_path):
    with stopping_after("customer_totals", 1):
        scores.stream_churn_scores(spark, small_dir, output_dir=tmp_path)
    resumed = scores.stream_churn_scores(spark, small_dir, output_dir=tmp_path)
    assert_same_rows(resumed, scores.stream_churn_scores(spark, small_dir, batches=1))


def test_audit_resumes_on_rewritten_feed_with_earlier_duplicate(
    spark, output, tmp_path
):
    def run_audit(*arrival_days: int) -> list[tuple]:
        feed = [
            {"feed_id": day, "arrived_at": at(day), **make_line()}
            for day in arrival_days
        ]
        data_dir = write_input_tables(tmp_path / "data", invoice_feed=feed)
        counts = intake.stream_feed_audit(
            spark, data_dir, output_dir=output.root, batches=1
        )
        return [
            row[1:]
            for row in to_sorted_tuples(
                counts, "arrival_date", "received", "duplicates", "kept"
            )
        ]

    assert run_audit(2, 3) == [(1, 0, 1), (1, 1, 0)]
    assert run_audit(1, 2, 3) == [(1, 0, 1), (1, 1, 0), (1, 1, 0)]


def test_table_is_streamed_in_place_and_late_files_are_ingested_on_next_run(
    spark, output, tmp_path
):
    def write_input_file(file_id: int, day: int) -> None:
        path = tmp_path / "invoice_lines.parquet" / f"{file_id}.parquet"
        write_table(path, "invoice_lines", [make_line(1, str(file_id), day)])

    write_input_file(1, day=10)
    write_input_file(2, day=20)
    customers.stream_customer_rfm(spark, tmp_path, output_dir=output.root)
    write_input_file(3, day=0)
    totals = customers.stream_customer_rfm(spark, tmp_path, output_dir=output.root)
    assert to_sorted_tuples(totals, "last_ts", "frequency") == [(at(20), 3)]
    added_lines = customers.LiveCustomerTotals(output).totals.added.stored()
    assert to_sorted_tuples(added_lines, "batch", "invoice") == [
        (1, "1"),
        (2, "2"),
        (3, "3"),
    ]


def test_late_rows_are_written_to_side_output_exactly_once(spark, awkward_dir, output):
    with stopping_after("late_rows", 1):
        intake.stream_clean_lines(spark, awkward_dir, output_dir=output.root)
    lines = intake.stream_clean_lines(spark, awkward_dir, output_dir=output.root)
    assert_same_rows(lines, run_reference_sql("stream_clean_lines", awkward_dir))
    late_df = read_feed(spark, awkward_dir).filter(
        "arrived_at - invoice_ts > INTERVAL 7 DAYS"
    )
    assert_same_rows(intake.FeedCleaner(output).late.read(), late_df)


def test_keeps_latest_valid_score_and_quarantines_invalid_scores(
    spark, awkward_dir, output
):
    with stopping_after("latest_scores", 2):
        scores.stream_latest_scores(
            spark, awkward_dir, output_dir=output.root, batches=3
        )
    latest = scores.stream_latest_scores(
        spark, awkward_dir, output_dir=output.root, batches=3
    )
    assert_same_rows(latest, run_reference_sql("stream_latest_scores", awkward_dir))
    invalid = read_score_log(spark, awkward_dir).filter(
        "score IS NULL OR score NOT BETWEEN 0 AND 1"
    )
    quarantined = spark.read.parquet(output.path("invalid_scores"))
    assert to_sorted_tuples(quarantined, "score_id") == to_sorted_tuples(
        invalid, "score_id"
    )


@pytest.mark.parametrize(
    ("stream_job", "name"),
    [
        (customers.LiveCustomerTotals, "stream_customer_rfm"),
        (alerts.InactivityAlerts, "stream_inactivity_alerts"),
    ],
)
def test_running_stream_handles_out_of_order_lines(
    spark, awkward_dir, output, tmp_path, stream_job, name
):
    lines = read_rows(awkward_dir, "invoice_lines")
    Random(5).shuffle(lines)
    for file_id in range(3):
        write_table(
            tmp_path / "inbox" / f"{file_id}.parquet",
            "invoice_lines",
            lines[file_id::3],
        )
    reader = spark.readStream.schema(schemas.LINES_SCHEMA).option(
        "maxFilesPerTrigger", 1
    )

    job = stream_job(output)
    query = job.start(
        reader.parquet(str(tmp_path / "inbox")), processingTime="1 second"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        cast_decimals_to_double(job.result()), run_reference_sql(name, awkward_dir)
    )


def test_alert_fires_when_other_customers_advance_event_time_and_closes_on_repurchase(
    spark, output
):
    job = alerts.InactivityAlerts(output)
    job.process(make_lines_df(spark, [make_line(1, day=0), make_line(2, day=89)]))
    assert job.result().isEmpty()
    job.process(make_lines_df(spark, [make_line(2, day=90)]))
    assert to_sorted_tuples(job.result()) == [(1, at(0), at(90), None)]
    job.process(make_lines_df(spark, [make_line(1, day=100)]))
    assert to_sorted_tuples(job.result()) == [(1, at(0), at(90), at(100))]


def test_export_ingest_processes_new_files_on_each_run(spark, output, tmp_path):
    first, second = (f"{n},10001,ÉCRU,1,2023-01-01 12:00:00,1.00,7,X" for n in (1, 2))
    # The second file has a duplicate with a reformatted customer ID, and a synthetic malformed record.
    files = {
        "a.csv": [first],
        "b.csv": [first.replace(",7,", ",7.0,"), second, "end of page"],
    }
    (tmp_path / "in").mkdir()
    for name, records in files.items():
        (tmp_path / "in" / name).write_bytes(
            "\r\n".join([HEADER, *records]).encode("latin-1")
        )
        lines = intake.stream_export_ingest(
            spark, tmp_path / "in", output_dir=output.root
        )
    assert to_sorted_tuples(lines, "invoice", "description") == [
        ("1", "ÉCRU"),
        ("2", "ÉCRU"),
    ]
    rejects = intake.ExportIngest(output).rejects.stored()
    assert to_sorted_tuples(rejects, "file_name", "record") == [
        ("b.csv", "end of page")
    ]
