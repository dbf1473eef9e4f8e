"""Command-line interface: ``python -m grainsight``."""

import argparse
import inspect
import json
import logging
from collections.abc import Collection, Sequence
from typing import Any, get_args, get_origin

from grainsight.catalog import Job, discover_jobs
from grainsight.datasets.indicators import UnknownSeriesError
from grainsight.operators.columns import MissingColumnsError
from grainsight.plans.ingest import ingest
from grainsight.plans.refresh import refresh_all_reports
from grainsight.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Invalid input data prints an error message and exits with status 1."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("grainsight").setLevel(logging.INFO)
    try:
        options.command(options)
    except argparse.ArgumentTypeError as error:
        parser.error(str(error))
    except (
        MissingColumnsError,
        UnknownSeriesError,
        FileNotFoundError,
        FileExistsError,
    ) as error:
        parser.exit(1, f"{error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="grainsight", description="Food security statistics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    refresh_parser = subparsers.add_parser(
        "refresh", help="rebuild the regular reports as CSV"
    )
    refresh_parser.add_argument("data_dir", help="folder of input tables")
    refresh_parser.add_argument("output_dir", help="folder for the reports")
    refresh_parser.set_defaults(command=_refresh)

    run_parser = subparsers.add_parser(
        "run", help="run one job and show or save its result"
    )
    run_parser.add_argument("job", help="a name from 'list'")
    run_parser.add_argument("data_dir", help="folder of input tables")
    run_parser.add_argument(
        "parameters",
        nargs="*",
        metavar="name=value",
        help="numbers and lists are written as JSON",
    )
    run_parser.add_argument(
        "--save", metavar="path", help="store the result as a new Parquet table"
    )
    run_parser.set_defaults(command=_run)

    ingest_parser = subparsers.add_parser(
        "ingest", help="load publishers' new and changed files into the input tables"
    )
    ingest_parser.add_argument(
        "landing_dir", help="folder with one subfolder of files per table"
    )
    ingest_parser.add_argument("data_dir", help="folder for the tables")
    ingest_parser.set_defaults(command=_ingest)

    subparsers.add_parser("list", help="name all jobs").set_defaults(command=_list)
    return parser


def _refresh(options: argparse.Namespace) -> None:
    refresh_all_reports(
        build_session(), options.data_dir, output_dir=options.output_dir
    ).show(truncate=False)


def _run(options: argparse.Namespace) -> None:
    job = discover_jobs().get(options.job)
    if job is None:
        raise argparse.ArgumentTypeError(
            f"there is no job {options.job}; 'list' names them all"
        )
    parameters = dict(
        _parse_job_parameter(job, argument) for argument in options.parameters
    )
    result = job(build_session(), options.data_dir, **parameters)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=40)


def _ingest(options: argparse.Namespace) -> None:
    for table, file_count in ingest(
        build_session(), options.landing_dir, options.data_dir
    ).items():
        print(f"{table:24}{file_count} file(s) loaded")


def _list(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:32}{job.__doc__.splitlines()[0].replace('``', '')}")


def _parse_job_parameter(job: Job, argument: str) -> tuple[str, Any]:
    name, _, value = argument.partition("=")
    job_params = {
        p.name: p
        for p in inspect.signature(job).parameters.values()
        if p.kind is p.KEYWORD_ONLY
    }
    if name not in job_params:
        raise argparse.ArgumentTypeError(
            f"{job.__name__} has no parameter {name}; it takes: {', '.join(job_params)}"
        )
    try:
        return name, _parse_typed_value(value, job_params[name].annotation)
    except json.JSONDecodeError:
        raise argparse.ArgumentTypeError(f"the value of {name} must be JSON") from None


def _parse_typed_value(value: str, annotation: Any) -> Any:
    """Parse a value according to its type annotation, wrapping a single item in a list where one is expected.

    Strings are returned unchanged, since codes such as ``007`` look like numbers.
    """
    for type_hint in (annotation, *get_args(annotation)):
        if get_origin(type_hint) in (Collection, Sequence):
            return (
                json.loads(value)
                if value.startswith("[")
                else [_parse_typed_value(value, *get_args(type_hint))]
            )
    return json.loads(value) if annotation in (int, float, bool) else value
