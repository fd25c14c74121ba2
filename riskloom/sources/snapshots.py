"""Atomically replaced snapshots, and merge-on-read upsert tables built from a snapshot and a change log."""

import json
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.operators.lookup import null_safe_semi_join
from riskloom.operators.versions import newest, upsert_snapshot
from riskloom.schema import ColumnTypes
from riskloom.sources.appends import AppendOnlyTable
from riskloom.sources.filesystem import AtomicFolder, escape_glob

log = logging.getLogger(__name__)


class Snapshot:
    """A versioned Parquet table that is replaced atomically, so readers never see a partial write.

    Each version is written to its own directory and becomes visible once its commit marker is published.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._markers = AtomicFolder(spark, f"{path}/_commits")

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max(
            (
                int(name.removesuffix(".json"))
                for name in self._markers.names("[0-9]*.json")
            ),
            default=0,
        )

    def exists(self) -> bool:
        return self.version() > 0

    def stamp(self) -> str:
        """Return the ID of the current version, which is unique across tables and versions."""
        return self._marker()["stamp"]

    def notes(self) -> dict:
        """Return the metadata committed with the current version, such as job progress."""
        return self._marker()["notes"] if self.exists() else {}

    def read(self) -> DataFrame:
        marker = self._marker()
        reader = self.spark.read.schema(StructType.fromJson(marker["schema"]))
        return reader.parquet(f"{escape_glob(self.path)}/rows-{marker['stamp']}")

    def replace(self, df: DataFrame, **notes) -> DataFrame:
        """Commit ``df`` as the new version and read it back. It may safely be derived from the current version."""
        marker_name = f"{self.version() + 1:012}.json"
        version_id = uuid.uuid4().hex
        df.write.parquet(f"{self.path}/rows-{version_id}")
        if self._markers.has(marker_name):
            raise RuntimeError(f"another writer changed {self.path}")
        self._markers.publish(
            marker_name,
            json.dumps(
                {"stamp": version_id, "schema": df.schema.jsonValue(), "notes": notes}
            ),
        )
        log.info("replaced %s", self.path)
        return self.read()

    def _marker(self) -> dict:
        if not (version := self.version()):
            raise FileNotFoundError(f"no snapshot has been stored in {self.path}")
        return json.loads(self._markers.read(f"{version:012}.json"))


class UpsertTable:
    """A merge-on-read table with one row per key, where each batch writes only the changed rows.

    The current row for a key is the latest by the ``recency`` columns, with ties going to the latest batch. Reads
    merge the ``snapshot`` with subsequent ``changes``, and ``materialize`` compacts them into a new snapshot.
    A row that fails the ``present`` predicate is a tombstone and marks its key as deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: ColumnTypes,
        keys: Sequence[str],
        recency: Sequence[str] = (),
        present: str = "true",
    ):
        self.snapshot = Snapshot(spark, f"{path}/snapshot")
        self.changes = AppendOnlyTable(spark, f"{path}/changes", columns)
        self.keys = keys
        self.recency = [*recency, self.changes.number]
        self.present = present

    def has(self, batch_no: int) -> bool:
        return self.changes.has(batch_no)

    def append(self, df: DataFrame, batch_no: int | None = None) -> None:
        """Append a batch of changed rows to the change log. ``df`` must have at most one row per key."""
        self.changes.append(df, batch_no)

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key, optionally restricted to the keys in ``among``."""
        return self._settled(among).drop(self.changes.number)

    def materialize(self) -> DataFrame:
        """Compact pending changes into the snapshot so that reads are a plain scan, and return the current rows."""
        if (last_batch := self.changes.last()) > self.snapshot.notes().get(
            "through", 0
        ):
            self.snapshot.replace(self._settled(), through=last_batch)
        return self.read()

    def _settled(self, among: DataFrame | None = None) -> DataFrame:
        def filter_keys(df: DataFrame) -> DataFrame:
            return df if among is None else null_safe_semi_join(df, among, self.keys)

        last_compacted = self.snapshot.notes().get("through", 0)
        last_batch = self.changes.last()
        if last_compacted and last_compacted == last_batch:
            return filter_keys(self.snapshot.read())
        df = filter_keys(self.changes.batches(last_compacted + 1, last_batch))
        if last_compacted:
            df = upsert_snapshot(
                filter_keys(self.snapshot.read()), df, self.keys, self.recency
            )
        elif last_batch > 1:
            df = newest(df, self.keys, self.recency)
        return df.where(self.present)
