"""Command-line interface: ``python -m offerlens JOB --input FOLDER --output FOLDER [options]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from offerlens.plans.registry import get_all_jobs
from offerlens.session import build_session, configure_session
from offerlens.sources.tables import replace_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result to ``<output>/results/<job>``, alongside the job's other output files."""
    jobs = get_all_jobs()
    parser = argparse.ArgumentParser(
        prog="offerlens", description="Competitor price monitoring on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )

    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    data_dir = options.pop("input")
    out_dir = options.pop("output")
    if "out_dir" in inspect.signature(jobs[name]).parameters:
        options["out_dir"] = out_dir
    spark = configure_session(SparkSession.getActiveSession() or build_session())
    path = f"{out_dir}/results/{name}"
    result = replace_table(jobs[name](spark, data_dir, **options), path)
    print(f"{result.count()} rows in {path}")


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add an option for each keyword-only job parameter. The run date is required to prevent misdated runs."""
    parser.add_argument(
        "--input", required=True, metavar="FOLDER", help="the folder of input tables"
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="the folder to write to"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        option = "--" + name.replace("_", "-")
        default = parameter.default
        if name in ("run_date", "run_id"):
            parser.add_argument(option, type=_get_option_type(default), required=True)
        else:
            nargs = "+" if isinstance(default, tuple) else None
            parser.add_argument(
                option,
                type=_get_option_type(default),
                nargs=nargs,
                default=default,
                help=f"default: {default}",
            )


def _get_option_type(default: object) -> Callable[[str], object]:
    if isinstance(default, tuple):
        return _get_option_type(default[0])
    if isinstance(default, date):
        return date.fromisoformat
    return str if default is None else type(default)
