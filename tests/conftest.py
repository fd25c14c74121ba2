"""Shared Spark session and dataset fixtures."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from riskloom.session import build_session
from riskloom.sources.tables import MESSAGES, QUOTES, SERVICES
from tests.support import RAW_TABLES, add_extract_file, at


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time, since results must not depend on the time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # Disable checksum files: without its native library, Hadoop spawns a process per local file.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.hadoop.fs.AbstractFileSystem.file.impl": "org.apache.hadoop.fs.local.RawLocalFs",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def narrow(spark):
    """Create a session with one shuffle partition to keep small streaming tests fast."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


@pytest.fixture(scope="session")
def tiny() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def medium() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward(tiny, tmp_path_factory) -> str:
    """Write a copy of the tiny dataset with injected skew, nulls and duplicates, and return its path.

    A third of the rows get the same customer, provider, service and timestamp, a sixth of the optional
    values are null, one row is heavily duplicated, and the rows are shuffled across three files.
    """
    output_dir = tmp_path_factory.mktemp("awkward")
    rng = np.random.default_rng(7)
    hot_values = {
        "customer_id": "CUST00000077",
        "provider_id": "PROV000013",
        "feature_service": "quick_quote",
        "event_timestamp": at("2025-06-16"),
        "request_timestamp": at("2025-06-16 01:00"),
    }
    for table in RAW_TABLES:
        rows = pq.read_table(table.path(tiny))
        num_rows = rows.num_rows
        # Rows with the same key share their random values, so duplicates stay identical.
        key_indices = np.unique(rows[table.identity].to_numpy(), return_inverse=True)[1]
        for index, field in enumerate(rows.schema):
            column = rows[index]
            if field.name in hot_values and table is not SERVICES:
                skew_mask = rng.random(num_rows)[key_indices] < 1 / 3
                column = pc.if_else(
                    skew_mask, pa.scalar(hot_values[field.name], field.type), column
                )
            if field.name not in table.required:
                column = column.take(
                    pa.array(
                        np.arange(num_rows),
                        mask=rng.random(num_rows)[key_indices] < 1 / 6,
                    )
                )
            rows = rows.set_column(index, field, column)
        num_duplicates = 0 if table in (QUOTES, MESSAGES, SERVICES) else num_rows // 2
        for row_indices in np.array_split(
            rng.permutation([*range(num_rows), *[num_rows // 2] * num_duplicates]), 3
        ):
            add_extract_file(output_dir, table, rows.take(row_indices))
    return str(output_dir)
