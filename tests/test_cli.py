"""Tests for the command-line interface."""

import pytest

from tests.building import make_line, write_input_tables
from tillsight.catalog import all_jobs
from tillsight.cli import build_parser, main, parse_settings
from tillsight.settings import Settings


def test_every_job_has_a_subcommand():
    parser = build_parser()
    for name, job in all_jobs().items():
        assert parser.parse_args([name, "data"]).job is job


def test_job_applies_setting_overrides_and_writes_output(spark, tmp_path, capsys):
    data_dir = write_input_tables(
        tmp_path / "in", invoice_lines=[make_line(1), make_line(2, day=10)]
    )
    options = ["--output-dir", f"{tmp_path}/out", "--set", "inactivity_days=5"]
    main(["inactivity_churn_labels", data_dir, *options])
    assert "|1|11|true|" in capsys.readouterr().out.replace(" ", "")
    assert spark.read.parquet(f"{tmp_path}/out/inactivity_churn_labels").count() == 2


def test_result_dir_option_writes_csv(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path / "in", invoice_lines=[make_line(5), make_line(5, "C2")]
    )
    main(["customer_return_rate", data_dir, "--result-dir", str(tmp_path)])
    (csv_path,) = tmp_path.glob("customer_return_rate.csv/*.csv")
    assert (
        csv_path.read_text()
        == "customer_id,n_invoices,n_cancelled,return_rate\n5,2,1,0.5\n"
    )


@pytest.mark.parametrize("job", ["kpi_summary", "full_refresh"])
def test_missing_input_exits_with_error_message(spark, tmp_path, capsys, job):
    with pytest.raises(SystemExit) as exc_info:
        main([job, str(tmp_path)])
    assert exc_info.value.code == 1
    assert capsys.readouterr().err.startswith(f"tillsight: {tmp_path} holds neither")


def test_parses_setting_values_as_json():
    settings = parse_settings(
        ['non_product_codes=["FEE"]', 'segment_grid={"1": ["Lost"]}']
    )
    assert settings == Settings(non_product_codes=["FEE"], segment_grid={1: ["Lost"]})


@pytest.mark.parametrize(
    "assignment",
    [
        "colour=1",
        "trees=many",
        "trees=0",
        "trees=1.5",
        "test_percent=100",
        'non_product_codes="M"',
    ],
)
def test_invalid_settings_raise(assignment):
    with pytest.raises(ValueError):
        parse_settings([assignment])
