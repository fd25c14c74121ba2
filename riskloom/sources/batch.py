"""Batch source definitions: where to read data from and which columns hold its timestamps."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field, fields

from pyspark.sql import Column, DataFrame, SparkSession

from riskloom.schema import conform_to_schema
from riskloom.sources.appends import AppendOnlyTable
from riskloom.sources.database import Database
from riskloom.sources.deliveries import read_parquet_stream
from riskloom.sources.snapshots import UpsertTable


@dataclass(frozen=True, kw_only=True)
class Source(ABC):
    """Base class for batch sources. Versions with the same event time are ordered by ``created_time``, then ``tie_break``.

    If ``has_history`` is false, the source holds only the latest rows and cannot serve point-in-time lookups.
    """

    event_time: str = "event_timestamp"
    created_time: str | None = "created_at"
    tie_break: str | None = None
    has_history: bool = True

    @property
    def recency(self) -> tuple[str, ...]:
        return tuple(
            name
            for name in (self.event_time, self.created_time, self.tie_break)
            if name
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the source, checking that its timestamp columns exist and casting them to ``timestamp_ntz``."""
        return self._timed(self._load(spark))

    def deliveries(self, spark: SparkSession) -> DataFrame | None:
        """Read the source as a file stream, or return ``None`` if it is not a file source."""
        return None

    def _timed(self, df: DataFrame) -> DataFrame:
        timestamp_types = {
            name: "timestamp_ntz"
            for name in (self.event_time, self.created_time)
            if name
        }
        return conform_to_schema(df, timestamp_types, "the source", keep=df.columns)

    def extended(self, push_table: AppendOnlyTable) -> "Source":
        """Return the union of this source and the rows in ``push_table``."""
        return PushSource(self, push_table, **self._options())

    def where(self, condition: Column) -> "Source":
        """Return this source filtered by ``condition``."""
        return FilteredSource(self, condition, **self._options())

    def _options(self) -> dict:
        return {option.name: getattr(self, option.name) for option in fields(Source)}

    @abstractmethod
    def _load(self, spark: SparkSession) -> DataFrame: ...


@dataclass(frozen=True)
class FileSource(Source):
    """A Parquet file or directory."""

    path: str

    def deliveries(self, spark: SparkSession) -> DataFrame:
        return self._timed(read_parquet_stream(spark, self.path))

    def _load(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)


@dataclass(frozen=True)
class TableSource(Source):
    """A table in the session catalog, referenced as ``namespace.table``."""

    table: str

    def _load(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.table)


@dataclass(frozen=True)
class QuerySource(Source):
    """A SQL query over catalog tables or ``{named}`` DataFrames. The timestamp columns refer to the query's output."""

    query: str
    frames: Mapping[str, DataFrame] = field(default_factory=dict)

    def _load(self, spark: SparkSession) -> DataFrame:
        return spark.sql(self.query, **self.frames)


@dataclass(frozen=True)
class DatabaseSource(Source):
    """A relational database table, read in parallel by range partitioning on the integer column ``split_by``."""

    database: Database
    table: str
    split_by: str

    def _load(self, spark: SparkSession) -> DataFrame:
        return self.database.read(spark, self.table, self.split_by)


@dataclass(frozen=True)
class ManagedSource(Source):
    """A table maintained by one of this library's ingestion or streaming jobs."""

    table: AppendOnlyTable | UpsertTable

    def _load(self, spark: SparkSession) -> DataFrame:
        return self.table.read()


@dataclass(frozen=True)
class PushSource(Source):
    """The union of a base source and the rows pushed to it."""

    base: Source
    pushed: AppendOnlyTable

    def _load(self, spark: SparkSession) -> DataFrame:
        return self.base.read(spark).unionByName(
            self.pushed.read(), allowMissingColumns=True
        )


@dataclass(frozen=True)
class FilteredSource(Source):
    """A base source filtered by a condition."""

    base: Source
    condition: Column

    def _load(self, spark: SparkSession) -> DataFrame:
        return self.base.read(spark).where(self.condition)
