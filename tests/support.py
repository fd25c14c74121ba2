"""Helpers for building small tables and comparing results."""

import itertools
import json
import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from riskloom import plain_sql
from riskloom.schema import arrow_schema
from riskloom.sources.filesystem import AtomicFolder
from riskloom.sources.tables import (
    EVENT_TABLES,
    MESSAGES,
    QUOTES,
    REQUEST_LOGS,
    SERVICES,
    Table,
)

RAW_TABLES = (*EVENT_TABLES, QUOTES, MESSAGES, REQUEST_LOGS, SERVICES)

NOON = datetime(2025, 6, 28, 12)
_CORRUPT_BYTES = b"made up for the test"

# Spark settings that force tiny inputs through the code paths used for skewed keys on a cluster.
CLUSTER_LIKE_CONF = {
    "spark.riskloom.minSliceRows": "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the process running a job."""


_rename, _commits_left = AtomicFolder.rename, {}


def _rename_or_crash(folder: AtomicFolder, *arguments) -> None:
    for prefix, countdown in list(_commits_left.items()):
        if folder.path.startswith(prefix) and next(countdown) <= 1:
            raise SimulatedCrash("stopped on purpose")
    _rename(folder, *arguments)


@contextmanager
def stopped_at(commit: int, under: str = "") -> Iterator[None]:
    """Fail the n-th and all later commits under a path prefix, after rows are written but before they are visible."""
    AtomicFolder.rename, _commits_left[under] = _rename_or_crash, itertools.count(
        commit, -1
    )
    try:
        yield
    finally:
        del _commits_left[under]


def run_cases_concurrently(request, tasks: Mapping[str, Callable]) -> Iterator[dict]:
    """Yield a dict of futures, one per selected case of the tests named in ``tasks``, for use in a fixture.

    Each future calls the test's task with that case's parameters. On small data, query planning
    dominates a job's run time, so several run concurrently.
    """
    cases = [
        case
        for case in request.session.items
        if case.originalname in tasks and case.module is request.module
    ]
    parameters = {
        case: case.callspec.params if hasattr(case, "callspec") else {}
        for case in cases
    }
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        case: pool.submit(tasks[case.originalname], **parameters[case])
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def create_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a small DataFrame through Arrow, so that no Python workers are needed."""
    table = Table("", "", "", (), schema)
    return spark.createDataFrame(
        make_arrow_table(table, [dict(zip(table.columns, row)) for row in rows]), schema
    )


def make_arrow_table(table: Table, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of ``table``. Omitted columns are null, but ``row_id`` auto-increments."""

    def coerce_value(name: str, value):
        return (
            Decimal(str(value))
            if value is not None and table.columns[name].startswith("decimal")
            else value
        )

    records = [
        {
            "row_id": n,
            **{name: coerce_value(name, value) for name, value in row.items()},
        }
        for n, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(records, arrow_schema(table.columns))


def make_message(
    message_id: int, event_time=NOON, received_at=None, topic="transactions", **fields
) -> dict:
    """Build a synthetic message with a JSON payload."""
    payload = {
        "transaction_id": f"T{message_id}",
        "customer_id": "C1",
        "event_timestamp": str(event_time),
        **fields,
    }
    return {
        "message_id": message_id,
        "topic": topic,
        "payload": json.dumps(payload),
        "received_at": received_at or event_time,
    }


def add_extract_file(
    folder: Path, table: Table, rows: Sequence[Mapping] | pa.Table
) -> str:
    """Append a Parquet file to a table's extract in ``folder``, and return the folder path."""
    extract_dir = Path(table.path(str(folder)))
    extract_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(extract_dir.iterdir())):03}.parquet"
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(table, rows),
        extract_dir / file_name,
    )
    return str(folder)


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB against the extracts in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(plain_sql.load_query(query_name)).to_arrow_table()


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows as dicts indexed by ``key``, asserting that the key is unique."""
    records = df.toArrow().to_pylist()
    by_key = {row[key]: row for row in records}
    assert len(by_key) == len(records)
    return by_key


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_parquet_file_stats(folder: Path | str) -> dict[Path, tuple[int, int]]:
    """Return the row count and mtime of each Parquet file under ``folder``, skipping hidden and corrupted files."""
    files = [
        path
        for path in Path(folder).rglob("*.parquet")
        if "/_" not in f"/{path.relative_to(folder)}"
    ]
    valid_files = [
        path
        for path in files
        if path.is_file() and path.stat().st_size > len(_CORRUPT_BYTES)
    ]
    return {
        path: (pq.read_metadata(path).num_rows, path.stat().st_mtime_ns)
        for path in valid_files
    }


@contextmanager
def rows_added(folder: Path | str, expected: int) -> Iterator[None]:
    """Assert that the block appends exactly ``expected`` rows under ``folder`` and leaves existing files unchanged."""
    before = get_parquet_file_stats(folder)
    yield
    after = get_parquet_file_stats(folder)
    assert before.items() <= after.items()
    assert (
        sum(num_rows for path, (num_rows, _) in after.items() if path not in before)
        == expected
    )


def damage(folder: Path | str, spared: str) -> None:
    """Corrupt every Parquet file whose path does not match the ``spared`` regex, so that reading it fails."""
    for path in get_parquet_file_stats(folder):
        if not re.search(spared, str(path)):
            path.write_bytes(_CORRUPT_BYTES)


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan, after adaptive query execution."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    sort_column_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema.types[index]),
    )

    def sort_key(value) -> tuple:
        return (
            value is not None,
            repr(value) if isinstance(value, list | dict) else value,
        )

    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [sort_key(row[index]) for index in sort_column_indices]
    )


def _close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
