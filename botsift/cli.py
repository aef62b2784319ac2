"""Command-line interface: ``python -m botsift JOB --data FOLDER [settings]``.

Each job function is a subcommand, with options generated from its parameters and settings fields.
"""

import argparse
import dataclasses
import inspect
import json
import logging
import time
import typing
from collections.abc import Callable, Mapping, Sequence
from types import UnionType

from pyspark.sql import DataFrame, SparkSession

from botsift.errors import BotsiftError
from botsift.plans import (
    analysis,
    evaluation,
    ingest,
    preparation,
    registry,
    scoring,
    sweeps,
    tracking,
    traffic,
    training,
)
from botsift.session import build_session
from botsift.sources.tables import overwrite_parquet
from botsift.streaming import answers, bundles, conversations, statistics

logger = logging.getLogger(__name__)

_JOB_MODULES = (
    ingest,
    analysis,
    preparation,
    training,
    sweeps,
    evaluation,
    scoring,
    traffic,
    tracking,
    registry,
    answers,
    conversations,
    statistics,
    bundles,
)
_JOBS_WITHOUT_DATA_FOLDER = (
    analysis.analyze,
    ingest.dataset_roundtrip,
    ingest.snapshot_from_sql,
    ingest.snapshot_from_documents,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by command name, discovering public functions that take ``spark, data``."""
    discovered = [
        function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data"]
    ]
    return {
        job.__name__.replace("_", "-"): job
        for job in (*discovered, *_JOBS_WITHOUT_DATA_FOLDER)
    }


def _settings_of(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _number_range(text: str) -> tuple[int, int]:
    low, high = text.split("-")
    return int(low), int(high)


def _argparse_kwargs(annotation) -> dict:
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin is UnionType:
        return _argparse_kwargs(next(arg for arg in type_args if arg is not DataFrame))
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if annotation == tuple[int, int]:
        return {"type": _number_range, "metavar": "LOW-HIGH"}
    if origin is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if origin in (tuple, Sequence):
        return {**_argparse_kwargs(type_args[0]), "nargs": "+"}
    return {"type": annotation}


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation, default
) -> None:
    flag = f"--{name.replace('_', '-')}"
    if default is inspect.Parameter.empty:
        is_optional = type(None) in typing.get_args(annotation)
        parser.add_argument(
            flag, required=not is_optional, **_argparse_kwargs(annotation)
        )
    else:
        help_text = None if default is None else f"default: {default}"
        parser.add_argument(
            flag, default=default, help=help_text, **_argparse_kwargs(annotation)
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "botsift", description="Dialog analytics and bot detection."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs().items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for param in _settings_of(job):
            if dataclasses.is_dataclass(param.default):
                for field in dataclasses.fields(param.default):
                    default = getattr(param.default, field.name)
                    _add_option(subparser, field.name, field.type, default)
            else:
                _add_option(subparser, param.name, param.annotation, param.default)
        subparser.add_argument(
            "--save", help="write the result here as Parquet, not to the screen"
        )
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the job selected by the parsed command-line options."""
    job = jobs()[options.job]

    def resolve_argument(param: inspect.Parameter):
        if not dataclasses.is_dataclass(param.default):
            return getattr(options, param.name)
        field_names = [field.name for field in dataclasses.fields(param.default)]
        return type(param.default)(
            **{name: getattr(options, name) for name in field_names}
        )

    return job(
        spark, **{param.name: resolve_argument(param) for param in _settings_of(job)}
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and show or save its result."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("botsift").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    start_time = time.perf_counter()
    try:
        result = run(spark, options)
    except BotsiftError as error:
        raise SystemExit(f"{options.job}: {error}") from error
    if options.save:
        logger.info(
            "wrote %d rows to %s", overwrite_parquet(result, options.save), options.save
        )
    else:
        result.show(truncate=60)
    logger.info("%s took %.1f s", options.job, time.perf_counter() - start_time)
