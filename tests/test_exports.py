"""Test ingestion of point-of-sale CSV exports. The malformed records are synthetic."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from tests.building import HEADER, make_export_row, read_rows, write_input_tables
from tests.comparing import assert_same_rows, run_reference_sql, to_sorted_tuples
from tillsight.errors import MissingInputError, UnreadableInputError
from tillsight.plans.ingestion import (
    cohorts_from_exports,
    export_rejects,
    ingest_invoice_exports,
    load_exports_by_header,
)
from tillsight.plans.segmentation import rfm_segments
from tillsight.sources import exports

VALID_RECORD = {
    "invoice": "1",
    "stock_code": "10001",
    "description": "MUG",
    "quantity": "2",
    "invoice_ts": "2023-03-12 02:30:00",
    "price": "1.25",
    "customer_id": "7",
    "country": "X",
}

ACCEPTED_CASES = [
    ("description", '"A, ""B"""', 'A, "B"'),
    ("description", " back\\slash\t", " back\\slash\t"),
    ("description", '"ends in \\"', "ends in \\"),
    ("description", '""', None),
    ("description", '""""', '"'),
    ("description", '"' + '""x' * 20_000 + '"', '"x' * 20_000),
    ("stock_code", "00417", "00417"),
    ("quantity", "-2147483648", -(2**31)),
    ("quantity", '"3"', 3),
    ("quantity", "", None),
    ("invoice_ts", "2024-02-29 23:59:59", datetime(2024, 2, 29, 23, 59, 59)),
    ("price", "-999999999.999", Decimal("-999999999.999")),
    ("price", "", None),
    ("customer_id", "9223372036854775807.0", 2**63 - 1),
    ("country", "Côte\x85", "Côte\x85"),
]

REJECTED_CASES = [
    ("description", '"OPEN', "field_count"),
    ("description", "A,B", "field_count"),
    ("country", "X,", "field_count"),
    ("country", '"X', "field_count"),
    *[
        ("quantity", text, "quantity")
        for text in ("2147483648", "2.5", " 2", "1e3", "two")
    ],
    *[
        ("invoice_ts", text, "invoice_ts")
        for text in (
            "",
            "2023-02-29 12:00:00",
            "2023-01-01 24:00:00",
            "2023-01-01 12:00:60",
            "2023-1-1 12:00:00",
            "2023-01-01T12:00:00",
            "2023-01-01 12:00:00 ",
            "0000-01-01 00:00:00",
        )
    ],
    *[
        ("price", text, "price")
        for text in ('"2,40"', "1.2345", "1.", ".5", "+1", "1234567890")
    ],
    *[
        ("customer_id", text, "customer_id")
        for text in ("7.5", "7.00", "9223372036854775808")
    ],
]


def record(**overrides: str) -> str:
    return ",".join((VALID_RECORD | overrides).values())


def validate_records(spark, records: list[str]) -> list:
    rows = [(file_id, "till.csv", text) for file_id, text in enumerate(records)]
    df = spark.createDataFrame(rows, "file_id long, file_name string, record string")
    return sorted(exports.check_records(df).collect())


def test_accepted_fields_preserve_exact_values(spread_spark):
    validated_rows = validate_records(
        spread_spark, [record(**{field: text}) for field, text, _ in ACCEPTED_CASES]
    )
    for row, (field, _, expected) in zip(validated_rows, ACCEPTED_CASES, strict=True):
        assert (row.status, row[field]) == ("accepted", expected)
    assert validated_rows[0].invoice_ts == datetime(2023, 3, 12, 2, 30)


def test_rejected_records_include_raw_text_and_reason(spark):
    records = [record(**{field: text}) for field, text, _ in REJECTED_CASES]
    actual = [(row.record, row.reason) for row in validate_records(spark, records)]
    assert actual == [(text, case[2]) for text, case in zip(records, REJECTED_CASES)]


def test_rejection_reason_is_first_failed_rule(spark):
    validated_rows = validate_records(
        spark, [HEADER, record(invoice_ts="", price="x"), " "]
    )
    assert [row.reason for row in validated_rows] == [
        "quantity",
        "invoice_ts",
        "field_count",
    ]


def test_csv_files_split_across_partitions_match_archive(spark, awkward_dir, tmp_path):
    for file in read_rows(awkward_dir, "invoice_exports"):
        (tmp_path / file["file_name"]).write_bytes(file["content"])
    (tmp_path / "notes.txt").write_text("not an export\nat all\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "50k")

    csv_df = exports.read_records(session, str(tmp_path))
    assert csv_df.rdd.getNumPartitions() > 5
    archive_df = exports.read_records(spark, awkward_dir)
    assert_same_rows(csv_df.drop("file_id"), archive_df.drop("file_id"))


def test_rerun_overwrites_lines_and_quarantine(spark, tmp_path):
    for run_id in ("1", "2"):
        text = "\n".join([HEADER, record(invoice=run_id), f"broken {run_id}"])
        data_dir = write_input_tables(
            tmp_path / run_id, invoice_exports=[make_export_row(5, text)]
        )
        lines_df = ingest_invoice_exports(spark, data_dir, output_dir=tmp_path / "out")
    assert to_sorted_tuples(lines_df, "file_id", "invoice") == [(5, "2")]
    rejected_df = spark.read.parquet(f"{tmp_path}/out/export_records/status=rejected")
    assert to_sorted_tuples(rejected_df, "file_name", "record") == [
        ("5.csv", "broken 2")
    ]
    export_rejects(spark, data_dir, output_dir=tmp_path / "out")
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert to_sorted_tuples(quarantine_df) == [(5, "5.csv", "broken 2", "field_count")]


def test_cohorts_are_written_as_utf8_csv_with_header(spark, tmp_path):
    wholesale_record = record(customer_id="8", quantity="5000")
    text = "\r\n".join([HEADER, record(description="ÉCRU"), wholesale_record])
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "till.csv").write_bytes(text.encode("latin-1"))
    cohorts_from_exports(spark, tmp_path / "in", output_dir=tmp_path / "out")

    def read_csv_output(subdir: str) -> str:
        return "".join(
            file.read_text("utf-8") for file in tmp_path.glob(f"out/{subdir}/*.csv")
        )

    header, retail_record = read_csv_output("cohort_lines/cohort=retail").splitlines()
    assert header.startswith("invoice,stock_code,") and retail_record.startswith(
        "1,10001,ÉCRU,2,"
    )
    assert ",5000," in read_csv_output("cohort_lines/cohort=wholesale")
    assert read_csv_output("customer_return_rate").startswith("customer_id,")


def test_directory_without_exports_raises(spark, tmp_path):
    with pytest.raises(MissingInputError):
        ingest_invoice_exports(spark, tmp_path)


def write_folder_and_archive(tmp_path, contents: dict[str, str]) -> tuple[str, str]:
    files = [
        make_export_row(i, contents[name]) | {"file_name": name}
        for i, name in enumerate(contents)
    ]
    (tmp_path / "files").mkdir()
    for file in files:
        (tmp_path / "files" / file["file_name"]).write_bytes(file["content"])
    return str(tmp_path / "files"), write_input_tables(
        tmp_path / "archive", invoice_exports=files
    )


def test_directory_and_archive_yield_same_records(spark, tmp_path):
    contents = {
        "a.csv": f"{HEADER}\n \n\t\r\n\x01\n\n{record()}\n{HEADER}\n{HEADER}",
        "b 1+1%.csv": f"\n{record()}\r\n{record()}\r\n",
        "C.CSV": f"{HEADER}\n{record(description='ÉCRU')}",
    }
    csv_records, archive_records = (
        to_sorted_tuples(exports.read_records(spark, data_dir), "file_name", "record")
        for data_dir in write_folder_and_archive(tmp_path, contents)
    )
    assert csv_records == archive_records and len(csv_records) == 9


@pytest.mark.parametrize(
    ("name", "text", "complaint"),
    [("_d.csv", record(), "_d.csv"), ("d.csv", "a,b", "All 1")],
)
def test_hidden_file_or_fully_malformed_input_raises(
    spark, tmp_path, name, text, complaint
):
    (tmp_path / name).write_text(f"{HEADER}\n{text}")
    with pytest.raises(UnreadableInputError, match=complaint):
        rfm_segments(spark, tmp_path)


def test_columns_are_mapped_by_header_per_file(spark, tmp_path):
    reordered_header = 'Till,Price,"Customer ID",InvoiceDate,Quantity,StockCode,Invoice'
    contents = {
        "a.csv": f"{HEADER}\n{record()}\n{record(country='Y')}\n \n{HEADER}",
        "b.csv": f"\n{reordered_header}\n4,0.5,8.0,2023-01-01 00:00:00,3,007,9\n{record()}",
        "c.csv": f"{HEADER},Price\n{record()},1",
        "d.csv": HEADER.replace("Price", "price"),
        "e.csv": f'"{HEADER}\n{record()}',
        "f.csv": "",
        "g.csv": "\r\n",
    }
    for data_dir in write_folder_and_archive(tmp_path, contents):
        audit_df = load_exports_by_header(spark, data_dir, output_dir=tmp_path / "out")
        assert to_sorted_tuples(audit_df.drop("file_id")) == [
            ("a.csv", "loaded", 2, 2, 1, 2, 5.0),
            ("b.csv", "loaded", 1, 1, 1, 0, 1.5),
            ("c.csv", "bad_header", 0, 1, 0, 0, 0.0),
            ("d.csv", "bad_header", 0, 0, 0, 0, 0.0),
            ("e.csv", "bad_header", 0, 1, 0, 0, 0.0),
            ("f.csv", "empty", 0, 0, 0, 0, 0.0),
            ("g.csv", "empty", 0, 0, 0, 0, 0.0),
        ]
    bad_headers_df = spark.read.parquet(f"{tmp_path}/out/export_headers").dropna(
        subset="fault"
    )
    assert to_sorted_tuples(bad_headers_df, "fault") == [
        ("lacks Price",),
        ("repeated name",),
        ("unclosed quote",),
    ]
    row = (
        spark.read.parquet(f"{tmp_path}/out/records_by_header")
        .filter("invoice = '9'")
        .first()
    )
    assert (row.stock_code, row.description, row.further) == (
        "007",
        None,
        {"Till": "4"},
    )


def test_header_based_load_counts_match_positional_load(spark, small_dir):
    audit_df = load_exports_by_header(spark, small_dir)
    for count_column, job_name in {
        "accepted": "ingest_invoice_exports",
        "rejected": "export_rejects",
    }.items():
        expected = Counter(
            run_reference_sql(job_name, small_dir)["file_id"].to_pylist()
        )
        assert (
            Counter(dict(to_sorted_tuples(audit_df, "file_id", count_column)))
            == expected
        )
