"""Command-line interface: ``python -m riskloom COMMAND DATA_DIR [options]``.

Each job is exposed as a subcommand, with options generated from the parameters whose types the CLI can parse.
"""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import discover_jobs, get_job_summary
from riskloom.plans.catalog import CUSTOMER_VIEW, open_store
from riskloom.schema import create_summary_df
from riskloom.session import build_session
from riskloom.sources.database import Database


def duration(text: str) -> timedelta:
    """Parse a duration string such as ``5min``, ``24h`` or ``30d``."""
    return pd.Timedelta(text).to_pytimedelta()


_PARSERS = {
    str: str,
    int: int,
    float: float,
    datetime: datetime.fromisoformat,
    timedelta: duration,
    Database: Database,
}


def serve(
    spark: SparkSession,
    data_dir: str,
    service: str,
    requests: str,
    snapshots: str | None = None,
    time_column: str | None = None,
    built: str | None = None,
) -> DataFrame:
    """Enrich a Parquet table of requests with a service's features, either the latest or as of a timestamp column."""
    store = open_store(spark, data_dir, snapshots, built)
    return store.serve(service, spark.read.parquet(requests), time=time_column)


def advance_snapshot(
    spark: SparkSession,
    data_dir: str,
    snapshots: str,
    end: datetime,
    view: str = CUSTOMER_VIEW,
    lookback: timedelta | None = None,
) -> DataFrame:
    """Incrementally materialize a view's snapshot up to an end time, resuming from the previous run."""
    return open_store(spark, data_dir, snapshots).materialize_incremental(
        view, end, lookback
    )


def list_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feature views and services with the features each provides."""
    catalog = open_store(spark, data_dir).catalog
    views = [("view", view, [*view.features]) for view in catalog.views.values()]
    services = [
        (
            "service",
            service,
            [
                *service.features,
                *(
                    name
                    for transform in service.transforms
                    for name in transform.outputs
                ),
            ],
        )
        for service in catalog.services.values()
    ]
    schema = {
        "kind": "string",
        "name": "string",
        "features": "array<string>",
        "description": "string",
    }
    rows = [
        (kind, definition.name, features, definition.description)
        for kind, definition, features in views + services
    ]
    return create_summary_df(spark, [dict(zip(schema, row)) for row in rows], schema)


def _argparse_kwargs(annotation) -> dict | None:
    """Return the ``add_argument`` kwargs for a type annotation, or ``None`` if the CLI does not support the type."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin is types.UnionType:
        return _argparse_kwargs(type_args[0])
    if origin is typing.Literal:
        return {"choices": type_args}
    if origin is Sequence:
        return (element_kwargs := _argparse_kwargs(type_args[0])) and {
            **element_kwargs,
            "nargs": "+",
        }
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": _PARSERS[annotation]} if annotation in _PARSERS else None


def _add_command(subparsers, job: Callable) -> None:
    description = inspect.getdoc(job).replace("``", "")
    subparser = subparsers.add_parser(
        job.__name__,
        help=get_job_summary(job).replace("%", "%%"),
        description=description,
    )
    subparser.set_defaults(job=job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        kwargs = _argparse_kwargs(parameter.annotation)
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, **kwargs)
        elif kwargs:
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **kwargs
            )
    subparser.add_argument(
        "--save",
        help="write the whole result to this new Parquet folder instead of showing it",
    )


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = ()) -> None:
    """Parse the arguments and run the selected job from ``jobs``, which defaults to all insurance jobs."""
    parser = argparse.ArgumentParser(prog="riskloom", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in jobs or (
        serve,
        advance_snapshot,
        list_definitions,
        *discover_jobs().values(),
    ):
        _add_command(subparsers, job)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    result_df = job(SparkSession.getActiveSession() or build_session(), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(30, truncate=60)
