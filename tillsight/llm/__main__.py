"""Run a corpus job: ``python -m tillsight.llm JOB DATA_DIR RESULT_DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from tillsight.errors import TillsightError
from tillsight.llm import jobs
from tillsight.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and write its full result as Parquet."""
    job_functions = inspect.getmembers(
        jobs, lambda member: inspect.getmodule(member) is jobs
    )
    parser = argparse.ArgumentParser(
        "tillsight.llm", description="Prepare training data on Spark."
    )
    parser.add_argument(
        "job", choices=[name for name, _ in job_functions if name[0] != "_"]
    )
    parser.add_argument("data_dir", help="folder with the input tables")
    parser.add_argument("result_dir", help="a new folder for the result, as Parquet")
    parser.add_argument(
        "--local-cores", type=int, help="run locally, on that many cores"
    )
    args = parser.parse_args(argv)
    try:
        result = getattr(jobs, args.job)(build_session(args.local_cores), args.data_dir)
    except TillsightError as error:
        parser.exit(1, f"tillsight.llm: {error}\n")
    result.write.parquet(args.result_dir)


if __name__ == "__main__":
    main()
