"""Command-line interface: ``python -m arpent JOB --data DIR [options]``.

A job's options are its keyword parameters. The exit status is 0 on success, 1 if the job ran but
failed its success condition, and 2 if it couldn't run.
"""

import argparse
import dataclasses
import inspect
import sys
import traceback
from collections.abc import Mapping, Sequence
from datetime import datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from arpent.catalogue import Job, get_all_jobs
from arpent.errors import ArpentError
from arpent.session import build_session
from arpent.sources.store import Store

# For pass/fail jobs: an aggregate expression over the result that is true on success.
_SUCCESS_CONDITIONS = {
    "sales_landing_check": "count_if(statut_global != 'ok') = 0",
    "collection_run": "count_if(statut_global != 'ok') = 0",
    "shop_census_snapshot": "count_if(published) > 0",
    "training_data_gate": "every(gate_open)",
    "price_model_delivery": "every(decision = 'accepted')",
    "sales_model_refresh": "every(decision = 'accepted')",
}


def _get_keyword_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_hint: Any, default: Any
) -> None:
    """Add the flag for a parameter. Omitted flags are left out of the parsed namespace."""
    if isinstance(type_hint, UnionType):
        (type_hint,) = (
            member for member in get_args(type_hint) if member is not NoneType
        )
    if type_hint is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(type_hint) is Sequence:
        kwargs = {"type": get_args(type_hint)[0], "nargs": "+"}
    else:
        kwargs = {
            "type": datetime.fromisoformat if type_hint is datetime else type_hint
        }
    help_text = None if default in (None, ()) else f"default: {default}"
    parser.add_argument(
        "--" + name.replace("_", "-"),
        default=argparse.SUPPRESS,
        help=help_text,
        **kwargs,
    )


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--output", help="new folder for the result, as Parquet")
    parser.add_argument(
        "--show", type=int, default=40, help="rows to print without --output"
    )
    for option in _get_keyword_parameters(job):
        if option.name == "store_dir":
            parser.add_argument(
                "--store",
                dest="store_dir",
                required=True,
                help="folder of the job's outputs",
            )
        elif dataclasses.is_dataclass(option.annotation):
            for field in dataclasses.fields(option.annotation):
                _add_option(
                    parser, field.name, field.type, getattr(option.default, field.name)
                )
        else:
            _add_option(parser, option.name, option.annotation, option.default)
        if option.name == "where":
            parser.epilog = "Any filter option replaces all of the default filter."
            parser.add_argument(
                "--no-filter",
                dest="where",
                action="store_const",
                const=option.annotation(),
                default=argparse.SUPPRESS,
                help="use the whole table",
            )


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="arpent", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        _add_job_arguments(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def build_job_options(job: Job, parsed_args: dict[str, Any]) -> dict[str, Any]:
    """Convert parsed command-line arguments to the job's keyword arguments."""
    options = {}
    for option in _get_keyword_parameters(job):
        if option.name in parsed_args:
            options[option.name] = parsed_args[option.name]
        if dataclasses.is_dataclass(option.annotation):
            field_names = [
                field.name for field in dataclasses.fields(option.annotation)
            ]
            if values := {
                name: parsed_args[name] for name in field_names if name in parsed_args
            }:
                options[option.name] = option.annotation(**values)
    return options


def _succeeded(job_name: str, result: DataFrame) -> bool:
    return (
        job_name not in _SUCCESS_CONDITIONS
        or result.selectExpr(_SUCCESS_CONDITIONS[job_name]).first()[0]
    )


def _list_outputs(spark: SparkSession, store_dir: str | None) -> set[tuple[str, str]]:
    """Return the ``(name, path)`` of each store output, excluding referenced input files."""
    if not store_dir:
        return set()
    store = Store(spark, store_dir)
    entries = (
        (name, path) for name, paths in store.locations().items() for path in paths
    )
    return {(name, path) for name, path in entries if path.startswith(f"{store.root}/")}


def _run_job(spark: SparkSession, job: Job, arguments: argparse.Namespace) -> bool:
    """Run the job, write or show its result, print new outputs, and return whether it passed."""
    options = build_job_options(job, vars(arguments))
    existing_outputs = _list_outputs(spark, options.get("store_dir"))
    result = job(spark, arguments.data, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.show, truncate=200)
    for name, path in sorted(
        _list_outputs(spark, options.get("store_dir")) - existing_outputs
    ):
        print(f"published {name}: {path}")
    return _succeeded(arguments.job, result)


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Job] | None = None,
) -> int:
    """Run one job, by default from the catalogue, and return the exit status."""
    jobs = jobs or get_all_jobs()
    arguments = build_parser(jobs).parse_args(argv)
    try:
        return (
            0
            if _run_job(spark or build_session(), jobs[arguments.job], arguments)
            else 1
        )
    except ArpentError as error:
        print(f"{arguments.job}: {error}", file=sys.stderr)
    except Exception:
        # An uncaught exception exits with 1, which a scheduler would mistake for a failed check.
        traceback.print_exc()
    return 2
