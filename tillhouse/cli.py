"""Command-line interface: one subcommand per job, with the job's parameters as its options."""

import argparse
import dataclasses
import inspect
import logging
import sys
import traceback
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from importlib import import_module
from pkgutil import iter_modules
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import plans, streaming
from tillhouse.errors import JobError
from tillhouse.functions.labels import SegmentThresholds
from tillhouse.operators.quality import PASS, ChecksFailedError, raise_on_failure
from tillhouse.plans.quality import quality_report, source_freshness
from tillhouse.session import build_session
from tillhouse.sources.database import Database
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.batches import Pace

Job = Callable[..., DataFrame]

CHECKS_FAILED, JOB_FAILED = 1, 2

# Data quality jobs, whose results determine whether downstream jobs should run.
_QUALITY_CHECK_JOBS = (quality_report, source_freshness)


def _not_empty(text: str) -> str:
    """Reject empty values, so an unset shell variable can't turn a real run into a dry run."""
    if not text:
        raise argparse.ArgumentTypeError("must not be empty")
    return text


# Keyword arguments for `add_argument`, keyed by the job parameter's type annotation.
_ARGPARSE_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    str: {"type": _not_empty},
    str | None: {"type": _not_empty},
    int: {"type": int},
    int | None: {"type": int},
    int | Decimal: {"type": Decimal, "metavar": "REVENUE"},
    date: {"type": date.fromisoformat, "metavar": "DATE"},
    datetime: {"type": datetime.fromisoformat, "metavar": "TIME"},
    timedelta: {
        "type": lambda hours: timedelta(hours=float(hours)),
        "metavar": "HOURS",
    },
    Sequence[str]: {"nargs": "*"},
    Sequence[datetime]: {
        "nargs": "+",
        "type": datetime.fromisoformat,
        "metavar": "TIME",
    },
    Database | None: {"metavar": "JDBC_URL"},
}

# A scheduled job must never silently fall back to the library's default dates.
_REQUIRED_OPTION_TYPES = (date, datetime, Sequence[datetime])

# Settings dataclasses, whose fields are exposed as individual options.
_SETTINGS_CLASSES = (SegmentThresholds, Pace)


def discover_jobs() -> dict[str, Job]:
    """Find public `plans` and `streaming` functions that take a session and return a DataFrame."""
    return {
        name: function
        for package in (plans, streaming)
        for module in iter_modules(package.__path__, f"{package.__name__}.")
        if not module.name.endswith("_sql")
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name
        and not name.startswith("_")
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:1] == ["spark"]
        and signature.return_annotation is DataFrame
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Retail analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            if parameter.annotation in _SETTINGS_CLASSES:
                for field in dataclasses.fields(parameter.annotation):
                    default = getattr(parameter.default, field.name)
                    _add_option(subparser, field.name, field.type, default)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        subparser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )
    return parser


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, param_type: Any, default: Any
) -> None:
    required = (
        default is inspect.Parameter.empty or param_type in _REQUIRED_OPTION_TYPES
    )
    display_default = (
        " ".join(map(str, default)) if isinstance(default, tuple) else default
    )
    parser.add_argument(
        "--" + name.removesuffix("_dir").replace("_", "-"),
        dest=name,
        required=required,
        default=default,
        help=(
            f"default: {display_default}" if display_default and not required else None
        ),
        **_ARGPARSE_KWARGS_BY_TYPE[param_type],
    )


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, options: dict[str, Any]
) -> Any:
    param_type = parameter.annotation
    if param_type in _SETTINGS_CLASSES:
        return param_type(
            **{
                field.name: options[field.name]
                for field in dataclasses.fields(param_type)
            }
        )
    value = options[parameter.name]
    return (
        Database.from_settings(spark, value)
        if param_type == Database | None and value
        else value
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = options.job
    result = job(
        spark,
        **{
            p.name: _resolve_argument(spark, p, vars(options))
            for p in _get_job_parameters(job)
        },
    )
    if job in _QUALITY_CHECK_JOBS:
        result = materialize(result).orderBy(
            F.col("status") == PASS, "status", "table_name"
        )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)
    if job in _QUALITY_CHECK_JOBS:
        raise_on_failure(result)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit status is 1 if data quality checks fail, and 2 if the job fails."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        _run_job(build_session(), options)
    except ChecksFailedError as error:
        print(f"{options.job.__name__}: {error}", file=sys.stderr)
        return CHECKS_FAILED
    except JobError as error:
        print(f"{options.job.__name__}: {error}", file=sys.stderr)
        return JOB_FAILED
    except Exception:
        traceback.print_exc()
        return JOB_FAILED
    return 0
