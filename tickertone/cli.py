"""Command-line interface: ``tickertone JOB SOURCE... [options]`` runs any report or job."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tickertone.plans import (
    activity,
    backtests,
    defaults,
    features,
    feeds,
    forecasts,
    loads,
    prices,
    scoring,
    sentiment,
    serving,
    streams,
    upkeep,
    words,
)
from tickertone.plans.common import saved_scorer
from tickertone.runtime import session_builder
from tickertone.sources.exports import Export

_MODULES = (
    loads,
    upkeep,
    serving,
    feeds,
    prices,
    sentiment,
    activity,
    words,
    scoring,
    features,
    forecasts,
    backtests,
    streams,
)
_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}
_PATH_OPTIONS = {
    "warehouse": "the warehouse to change; default: a trial copy under spark.checkpoint.dir",
    "output": "folder for the job's tables; default: a new one under spark.checkpoint.dir",
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _argparse_options(hint: Any) -> dict[str, Any] | None:
    """Return ``add_argument`` options for a type hint, or None if the CLI cannot parse the type."""
    if hint is bool:
        return {"action": "store_true"}
    if get_origin(hint) is Literal:
        return {"choices": get_args(hint)}
    if any(get_origin(arg_type) is Sequence for arg_type in (hint, *get_args(hint))):
        return {"nargs": "+"}
    supported_types = [
        arg_type for arg_type in (hint, *get_args(hint)) if arg_type in _PARSERS
    ]
    return {"type": _PARSERS[supported_types[0]]} if supported_types else None


def _add_job_parser(subparsers: Any, name: str, job: Callable[..., DataFrame]) -> None:
    help_text = inspect.getdoc(job).replace("``", "")
    parser = subparsers.add_parser(
        name, help=help_text.splitlines()[0], description=help_text
    )
    parser.add_argument("source", nargs="+", help="folders that hold the input tables")
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.add_argument("--save", metavar="FOLDER", help="export the whole result")
    parser.add_argument(
        "--csv", action="store_true", help="save as CSV instead of Parquet"
    )
    hints = get_type_hints(job)
    company_group = (
        parser.add_mutually_exclusive_group(required=True)
        if "company_id" in hints
        else None
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        if parameter.name == "scorer":
            parser.add_argument(
                flag, type=saved_scorer, help="folder of a phrase or ONNX model"
            )
        elif company_group and parameter.name in ("ticker", "company_id"):
            company_group.add_argument(flag, **_argparse_options(hints[parameter.name]))
        elif (
            parameter.default is parameter.empty
            or parameter.default in defaults.EXAMPLES
        ):
            parser.add_argument(
                flag, required=True, **_argparse_options(hints[parameter.name])
            )
        elif options := _argparse_options(hints[parameter.name]):
            help_text = _PATH_OPTIONS.get(
                parameter.name, f"default: {parameter.default}"
            )
            parser.add_argument(
                flag, default=parameter.default, help=help_text, **options
            )


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    offered: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run the job named in ``argv`` (default: ``sys.argv[1:]``) and show its result."""
    offered = offered or discover_jobs()
    parser = argparse.ArgumentParser(prog="tickertone")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in offered.items():
        _add_job_parser(subparsers, name, job)
    args = vars(parser.parse_args(argv))
    name, source, n_rows, save_path, as_csv = map(
        args.pop, ("job", "source", "show", "save", "csv")
    )

    spark = spark or session_builder(f"tickertone {name}").getOrCreate()
    try:
        result_df = offered[name](
            spark, source if len(source) > 1 else source[0], **args
        )
    except FileNotFoundError as error:
        parser.exit(2, f"tickertone {name}: {error}\n")
    if save_path:
        target = Export(spark, save_path, "csv" if as_csv else "parquet")
        target.replace(result_df)
        result_df = target.read()
    result_df.show(n_rows, truncate=60)
