"""Run a job from the command line: ``tillsight JOB DATA_DIR [options]``."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date

from tillsight.catalog import all_jobs
from tillsight.errors import TillsightError
from tillsight.plans.inputs import PREPARED_FOLDER_SETTING
from tillsight.session import build_session
from tillsight.settings import DEFAULTS, Settings
from tillsight.sources.outputs import FORMATS, OutputFolder

# Keyword arguments that jobs may accept in addition to ``settings``.
_OPTIONS = {
    "output_dir": {"help": "folder for the job's tables; without it they are not kept"},
    "stored_dir": {
        "help": "answer from the tables that an earlier run stored in this folder"
    },
    "model_dir": {"help": "score with the model stored here instead of fitting one"},
    "model": {"help": "the logged model whose scores to use"},
    "batches": {"type": int, "help": "number of deliveries to cut the input into"},
    "customer_id": {"type": int, "help": "the customer to look up"},
    "count": {"type": int, "help": "number of customers to show"},
    "per_segment": {"type": int, "help": "number of customers to pick in each segment"},
    "only_month": {
        "type": date.fromisoformat,
        "help": "replace only the month of this date",
    },
    "thresholds": {"type": int, "nargs": "+", "help": "days of silence to compare"},
    "ks": {"type": int, "nargs": "+", "help": "numbers of clusters to compare"},
    "usual": {"help": "regular expression that ordinary stock codes match"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(
        "tillsight", description="Customer analytics on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted(all_jobs().items()):
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.set_defaults(job=job)
        command.add_argument(
            "data_dir", help="folder with the input tables or CSV exports"
        )
        command.add_argument(
            "--rows", type=int, default=20, help="number of result rows to print"
        )
        command.add_argument(
            "--result-dir", help="store the whole result below this folder"
        )
        command.add_argument("--result-format", choices=FORMATS, default="csv")
        command.add_argument(
            "--prepared-dir", help="share the cleaned ledger with later jobs here"
        )
        command.add_argument(
            "--local-cores", type=int, help="run locally, on that many cores"
        )
        command.add_argument(
            "--spark-log-level", default="ERROR", help="such as WARN or INFO"
        )
        for option in inspect.unwrap(job).__kwdefaults__ or ():
            if option == "settings":
                command.add_argument(
                    "--set",
                    dest="settings",
                    action="append",
                    default=[],
                    metavar="NAME=JSON",
                    help="change a setting, as in --set inactivity_days=120",
                )
            else:
                flag = "--" + option.replace("_", "-")
                command.add_argument(
                    flag, default=argparse.SUPPRESS, **_OPTIONS[option]
                )
    return parser


def parse_settings(assignments: Sequence[str]) -> Settings:
    """Apply ``NAME=JSON`` overrides to the default settings."""
    valid_names = [field.name for field in dataclasses.fields(Settings)]
    overrides = {}
    for assignment in assignments:
        name, _, value = assignment.partition("=")
        if name not in valid_names:
            raise ValueError(
                f"Unknown setting {name}; choose from {', '.join(valid_names)}"
            )
        overrides[name] = json.loads(value)
    if isinstance(overrides.get("segment_grid"), dict):
        overrides["segment_grid"] = {
            int(r): row for r, row in overrides["segment_grid"].items()
        }
    return dataclasses.replace(DEFAULTS, **overrides)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print the first rows of its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    options = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    if "settings" in args:
        try:
            options["settings"] = parse_settings(args.settings)
        except ValueError as error:
            parser.error(f"--set: {error}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillsight").setLevel(logging.INFO)
    spark = build_session(args.local_cores)
    spark.sparkContext.setLogLevel(args.spark_log_level)
    if args.prepared_dir:
        spark.conf.set(PREPARED_FOLDER_SETTING, args.prepared_dir)
    try:
        result = args.job(spark, args.data_dir, **options)
    except TillsightError as error:
        parser.exit(1, f"tillsight: {error}\n")
    if args.result_dir:
        name = f"{args.job.__name__}.{args.result_format}"
        result = OutputFolder(spark, args.result_dir).write(
            name, result, args.result_format
        )
    result.show(args.rows, truncate=False)
