"""Tables that only grow: plain partitioned Parquet, such as ``batch_no=7/event_day=2025-06-28/``.

A batch is written to a hidden folder and then given its name, so it shows whole or not at all, and a batch whose
folder exists is a replay. Any Parquet reader can open the table, and Spark prunes its partitions as usual.
"""

import logging
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull

from riskloom.functions.times import month_start
from riskloom.operators.lookup import filter_new_keys
from riskloom.schema import ColumnTypes, conform_to_schema, to_ddl, create_summary_df
from riskloom.sources.filesystem import AtomicFolder, escape_glob

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TimePartition:
    """A date partition column: the ``time`` column truncated to the day or, if ``monthly``, to the month."""

    name: str
    time: str
    monthly: bool = False

    def of_rows(self) -> Column:
        return (
            month_start(col(self.time)) if self.monthly else col(self.time).cast("date")
        )

    def touched_by(self, df: DataFrame) -> Column:
        """Build a partition filter matching the partitions that the rows of ``df`` belong to."""
        dates = [
            date
            for (date,) in df.select(self.of_rows().cast("string")).distinct().collect()
        ]
        date_filter = expr(
            f"{self.name} IN ({', '.join(f'DATE {date!r}' for date in dates if date) or 'NULL'})"
        )
        return date_filter | isnull(self.name) if None in dates else date_filter


EVENT_DAY = TimePartition("event_day", "event_timestamp")
EVENT_MONTH = TimePartition("event_month", "event_timestamp", monthly=True)


@dataclass(frozen=True)
class AppendOnlyTable:
    """A Parquet table partitioned by the batch column ``number``, the ``divided_by`` columns and ``period``.

    Rows are never updated or deleted. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    columns: ColumnTypes
    period: TimePartition | None = None
    divided_by: Sequence[str] = ()
    sorted_by: Sequence[str] = ()
    number: str = "batch_no"

    def has(self, batch_no: int) -> bool:
        return AtomicFolder(self.spark, self.path).has(f"{self.number}={batch_no}")

    def last(self) -> int:
        """Return the highest batch number, or 0 if there are no batches."""
        return get_last_batch_number(self.spark, self.path, self.number)

    def scan(self) -> DataFrame:
        """Read all rows, including the batch number and time partition columns."""
        return self._scan(
            [self.path] if AtomicFolder(self.spark, self.path).exists() else []
        )

    def batches(self, first: int, last: float = math.inf) -> DataFrame:
        """Scan batches ``first`` to ``last``, inclusive.

        Filtering on the batch number returns the same rows, but makes Spark list the files of every batch first.
        """
        batch_numbers = [
            batch_no
            for batch_no in list_batch_numbers(self.spark, self.path, self.number)
            if first <= batch_no <= last
        ]
        return self._scan(
            [f"{self.path}/{self.number}={batch_no}" for batch_no in batch_numbers]
        )

    def read(self) -> DataFrame:
        """Read all rows, selecting only the declared columns."""
        return self.scan().select(*self.columns)

    def during(self, df: DataFrame) -> DataFrame:
        """Scan only the time partitions that the rows of ``df`` belong to."""
        if not AtomicFolder(self.spark, self.path).exists():
            return self.scan()
        return self.scan().where(self.period.touched_by(df))

    def unseen(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose keys are not yet in the table, checking only the time partitions of ``df``."""
        return filter_new_keys(df, self.during(df), keys)

    def append(self, df: DataFrame, batch_no: int | None = None) -> None:
        """Append a batch unless ``batch_no`` is already committed. Defaults to the next batch number."""
        batch_no = self.last() + 1 if batch_no is None else batch_no
        if self.has(batch_no):
            return
        df = conform_to_schema(df, self.columns, self.path)
        partition_cols = [*self.divided_by]
        if self.period:
            df = df.withColumn(self.period.name, self.period.of_rows())
            partition_cols = [*partition_cols, self.period.name]
            # Rebalancing by time partition writes fewer files, but only AQE can split a skewed partition.
            if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
                df = df.hint("rebalance", self.period.name)
        temp_dir = f"_draft-{uuid.uuid4().hex}"
        output_df = (
            df.sortWithinPartitions(*partition_cols, *self.sorted_by)
            if self.sorted_by
            else df
        )
        output_df.write.partitionBy(*partition_cols).parquet(f"{self.path}/{temp_dir}")
        AtomicFolder(self.spark, self.path).rename(
            temp_dir, f"{self.number}={batch_no}"
        )
        log.info("appended %s %d to %s", self.number, batch_no, self.path)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        columns = {
            **self.columns,
            self.number: "bigint",
            **({self.period.name: "date"} if self.period else {}),
        }
        if not paths:
            return create_summary_df(self.spark, [], columns)
        return (
            self.spark.read.schema(to_ddl(columns))
            .option("basePath", self.path)
            .parquet(*map(escape_glob, paths))
        )


def list_batch_numbers(
    spark: SparkSession, path: str, batch_col: str = "batch_no"
) -> list[int]:
    """List the committed batch numbers of the table at ``path``."""
    return [
        int(name.partition("=")[2])
        for name in AtomicFolder(spark, path).names(f"{batch_col}=*")
    ]


def get_last_batch_number(
    spark: SparkSession, path: str, batch_col: str = "batch_no"
) -> int:
    """Return the highest batch number of the table at ``path``, or 0 if there are no batches."""
    return max(list_batch_numbers(spark, path, batch_col), default=0)
