"""Command-line interface. Each job is a subcommand, with its keyword arguments as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, timezone
from decimal import Decimal
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from tenderlake import plans, streaming
from tenderlake.operators.search import SearchRequest
from tenderlake.session import build_session
from tenderlake.sources.schemas import DOWNLOADS, OBSERVATIONS, PAGES, RAW_TENDERS
from tenderlake.streaming.runner import read_feed

# The names of a streaming job's leading parameters determine which feeds it reads.
_FEEDS = {
    "pages": PAGES,
    "records": RAW_TENDERS,
    "observations": OBSERVATIONS,
    "downloads": DOWNLOADS,
}

# How each parameter type is parsed. Parameters of other types can only be set from Python.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    Sequence[str]: {"nargs": "+"},
    Decimal | None: {"type": Decimal},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `plans` and `streaming` that accept `input_dir`."""
    return {
        name: function
        for package in (plans, streaming)
        for module in iter_modules(package.__path__, f"{package.__name__}.")
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if not name.startswith("_")
        and "input_dir" in inspect.signature(function).parameters
    }


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for index, (name, parameter) in enumerate(
        inspect.signature(target).parameters.items()
    ):
        if name in _FEEDS:
            option = f"--{name}-dir" if index else "--feed-dir"
            parser.add_argument(
                option, dest=name, required=True, help=f"where new {name} arrive"
            )
        elif parameter.annotation == SearchRequest | None:
            _add_options(parser, SearchRequest)
        elif parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE:
            required = parameter.default is parameter.empty
            default = "now" if name == "as_of" else parameter.default
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required=required,
                default=argparse.SUPPRESS,
                help=f"default: {default}" if default and not required else None,
                **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tenderlake")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in find_jobs().items():
        docstring = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.set_defaults(job=job)
        _add_options(command, job)
        command.add_argument(
            "--save", help="a new folder for the result; else its start is shown"
        )
    return parser


def run(spark: SparkSession, job: Callable[..., DataFrame], **options) -> DataFrame:
    """Call a job with parsed options."""
    parameters = list(inspect.signature(job).parameters)
    if "as_of" in parameters:
        options.setdefault("as_of", datetime.now(timezone.utc))
    search_options = {
        field.name: options.pop(field.name)
        for field in fields(SearchRequest)
        if field.name in options
    }
    if search_options:
        options["request"] = SearchRequest(**search_options)
    for feed in _FEEDS.keys() & options.keys():
        options[feed] = read_feed(spark, _FEEDS[feed], options[feed])
    return job(**options) if parameters[0] in _FEEDS else job(spark, **options)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig()
    logging.getLogger("tenderlake").setLevel(logging.INFO)
    output_dir = options.pop("save")
    result = run(build_session(f"tenderlake {options['job'].__name__}"), **options)
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(truncate=40)
