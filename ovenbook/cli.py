"""Command-line interface. Each ``run_<job>`` function becomes a ``<job>`` subcommand with its parameters as options."""

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime
from importlib.resources import files
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

import ovenbook
from ovenbook.periods import Period
from ovenbook.plans.nightly import StageFailed
from ovenbook.session import session_builder
from ovenbook.sources.availability import SourceUnavailable
from ovenbook.sources.parquet import overwrite_dataset

log = logging.getLogger(__name__)

_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Period: Period.parse,
}


def main(argv: Sequence[str] | None = None, package: ModuleType = ovenbook) -> int:
    """Run one command. Return exit code 1 if a source is unavailable or a stage fails."""
    options = _build_parser(package).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(ovenbook.__name__).setLevel(logging.INFO)
    if SparkSession.getActiveSession():
        return _execute(SparkSession.getActiveSession(), options)
    with session_builder(f"ovenbook {options.command}").getOrCreate() as spark:
        return _execute(spark, options)


def _execute(spark: SparkSession, options: argparse.Namespace) -> int:
    try:
        result_df = options.job(spark, **_build_arguments(options.job, options))
    except (SourceUnavailable, StageFailed) as error:
        log.error("%s", error)
        return 1
    if options.save:
        result_df = overwrite_dataset(result_df, options.save).rows
    if options.show:
        result_df.show(options.show, truncate=False)
    return 0


def discover_jobs(
    package: ModuleType = ovenbook,
) -> dict[str, Callable[..., DataFrame]]:
    """Return a package's job entry points, keyed by command name."""
    jobs = {}
    for module in _iter_modules(package):
        for name, job in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_"):
                jobs[name.removeprefix("run_").replace("_", "-")] = job
    return dict(sorted(jobs.items()))


def _iter_modules(package: ModuleType) -> Iterator[ModuleType]:
    """Recursively import and yield a package's modules, skipping subpackages that have their own CLI."""
    for _, name, is_package in pkgutil.iter_modules(package.__path__):
        if not files(package).joinpath(name, "__main__.py").is_file():
            module = importlib.import_module(f"{package.__name__}.{name}")
            yield from _iter_modules(module) if is_package else [module]


def _build_parser(package: ModuleType) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=package.__name__, description=package.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in discover_jobs(package).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result there as Parquet"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows of the result to print",
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for parameter in _get_cli_parameters(target):
        annotation = parameter.annotation
        flag = f"--{parameter.name.replace('_', '-')}"
        if _is_option_group(annotation):
            _add_options(parser, annotation)
        elif annotation is bool:
            parser.add_argument(flag, action="store_true")
        else:
            value_type = (*typing.get_args(annotation), annotation)[0]
            is_required = parameter.default is parameter.empty
            parser.add_argument(
                flag,
                type=_PARSERS.get(value_type, value_type),
                nargs="+" if typing.get_origin(annotation) is tuple else None,
                required=is_required,
                default=parameter.default,
                help=(
                    None
                    if is_required or parameter.default is None
                    else "default: %(default)s"
                ),
            )


def _build_arguments(target: Callable, options: argparse.Namespace) -> dict[str, Any]:
    kwargs = {}
    for parameter in _get_cli_parameters(target):
        annotation = parameter.annotation
        value = (
            annotation(**_build_arguments(annotation, options))
            if _is_option_group(annotation)
            else getattr(options, parameter.name)
        )
        kwargs[parameter.name] = tuple(value) if isinstance(value, list) else value
    return kwargs


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(target).parameters.items()
        if name != "spark"
    ]


def _is_option_group(annotation: Any) -> bool:
    return dataclasses.is_dataclass(annotation) and annotation not in _PARSERS
