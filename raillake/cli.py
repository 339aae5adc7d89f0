"""Command-line interface: ``python -m raillake <job> <location> [options]``.

Each entry point in a ``jobs`` module becomes a subcommand, with arguments derived from its signature.
"""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from raillake.plans.feeds import jobs as feeds
from raillake.plans.learning import jobs as learning
from raillake.plans.monitoring import jobs as monitoring
from raillake.plans.network import jobs as network
from raillake.plans.quality import jobs as quality
from raillake.plans.serving import jobs as serving
from raillake.plans.warehouse import jobs as warehouse
from raillake.session import build_session
from raillake.streaming import jobs as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        feeds,
        quality,
        warehouse,
        serving,
        network,
        learning,
        monitoring,
        streaming,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__
    and name[0] != "_"
    and get_type_hints(job)["return"] is DataFrame
}


def json_file(path: str) -> dict[str, str]:
    """Load settings from a JSON file, so that passwords stay off the command line."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Mapping: json_file,
}


def _add_parameters(parser: ArgumentParser, job: Callable[..., DataFrame]) -> None:
    type_hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        param_type = (
            get_args(type_hints[name])[0]
            if isinstance(type_hints[name], UnionType)
            else type_hints[name]
        )
        option = f"--{name.replace('_', '-')}"
        if param_type is SparkSession or parameter.kind is parameter.KEYWORD_ONLY:
            continue
        if param_type is bool:
            parser.add_argument(option, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(name, type=param_type)
        else:
            converter = _PARSERS.get(get_origin(param_type) or param_type, param_type)
            parser.add_argument(
                option,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )


def build_parser() -> ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = ArgumentParser(
        prog="raillake", description="Build and query the rail warehouse."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: %(default)s)"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print or save its result."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    output_path = options.pop("save")
    num_rows = options.pop("show")
    result = job(SparkSession.getActiveSession() or build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        (result.orderBy("position") if "position" in result.columns else result).show(
            num_rows, truncate=40
        )
