"""Incremental refresh and backfill of claim features, handling late-arriving and corrected claims."""

import uuid
from collections.abc import Sequence
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    datediff,
    greatest,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from riskloom.functions.numbers import coalesce_zero
from riskloom.functions.times import YEAR, timestamp_lit, interval, naive_utc
from riskloom.operators.versions import RECENCY_COLUMNS, newest
from riskloom.plans.catalog import BUSINESS_DATE
from riskloom.plans.loading import created_between
from riskloom.session import resolve_output_dir
from riskloom.sources.filesystem import escape_glob
from riskloom.sources.snapshots import UpsertTable, Snapshot
from riskloom.sources.tables import CLAIMS

_CLAIM_STATE_COLUMNS = (
    "claim_id",
    "customer_id",
    "claim_amount_requested",
    *RECENCY_COLUMNS,
)
_CHANGE_COLUMNS = {
    "customer_id": "string",
    "change_type": "string",
    "total_claims": "bigint",
    "total_amount": "decimal(25,2)",
}


class IncrementalClaimTotals:
    """Per-customer claim count and amount, maintained incrementally from new rows.

    A correction retracts the stored version of a claim from its customer's totals and adds the new version,
    possibly to a different customer. Unchanged claims are neither re-aggregated nor rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        state_schema = {name: CLAIMS.columns[name] for name in _CLAIM_STATE_COLUMNS}
        self.arrived = Snapshot(spark, f"{folder}/arrived")
        self.claims = UpsertTable(
            spark,
            f"{folder}/current_claims",
            state_schema,
            ["claim_id"],
            RECENCY_COLUMNS,
        )
        self._totals = UpsertTable(
            spark,
            f"{folder}/totals",
            _CHANGE_COLUMNS,
            ["customer_id"],
            (),
            "total_claims > 0",
        )

    def totals(self) -> DataFrame:
        """Return the stored totals for each customer with at least one claim."""
        return self._totals.read().drop("change_type")

    def changes(self) -> DataFrame:
        """Return the change log of inserts, updates and deletes for each run."""
        return self._totals.changes.scan().select(
            col("batch_no").cast("int").alias("run_no"), *_CHANGE_COLUMNS
        )

    def materialize(self) -> None:
        """Merge the changes from all runs so far into a single stored totals table."""
        self._totals.materialize()

    def refresh(self, history: DataFrame, until: datetime | None = None) -> None:
        """Ingest unprocessed rows created before ``until``, or all unprocessed rows if it is None.

        The checkpoint holds the cutoff and a listing of the input files of ``history``, so files added or rewritten
        later are ingested even if their rows are backdated. Input that is not file-based is reprocessed in full on
        every run, which is safe because ingestion is idempotent.
        """
        checkpoint = self.arrived.notes()
        until = until and naive_utc(until)
        files = self._listing(history)
        is_new = lit(True)
        if checkpoint:
            self._finish(checkpoint["run_no"])
            since = checkpoint["until"] and datetime.fromisoformat(checkpoint["until"])
            until = since and until and max(since, until)
            if files is not None and checkpoint["files"]:
                new_files = files.subtract(
                    self.spark.read.schema(files.schema).parquet(checkpoint["files"])
                )
                earliest_mtime = new_files.agg(
                    F.min(unix_micros("modificationTime"))
                ).first()[0]
                if earliest_mtime is None and until == since:
                    return
                # Filtering on file metadata lets Spark prune older files without reading them.
                file_mtime = history.metadataColumn("_metadata")[
                    "file_modification_time"
                ]
                is_new = (
                    lit(False)
                    if earliest_mtime is None
                    else file_mtime >= timestamp_micros(lit(earliest_mtime))
                )
                is_new = (
                    is_new if until == since else is_new | created_between(since, None)
                )

        run_no = checkpoint.get("run_no", 0) + 1
        listing_path = None
        if files is not None:
            files.write.parquet(
                listing_path := f"{self.folder}/listings/{uuid.uuid4().hex}"
            )
        batch = newest(
            history.where(is_new & created_between(None, until)).select(
                *_CLAIM_STATE_COLUMNS
            ),
            ["claim_id"],
        )
        self.arrived.replace(
            batch, run_no=run_no, until=until and until.isoformat(), files=listing_path
        )
        self._finish(run_no)

    def _listing(self, history: DataFrame) -> DataFrame | None:
        """Return each input file's path, size and modification time without reading it, or None if there are no files."""
        paths = [escape_glob(unquote(path)) for path in history.inputFiles()]
        return (
            self.spark.read.format("binaryFile").load(paths).drop("content")
            if paths
            else None
        )

    def _finish(self, run_no: int) -> None:
        """Apply a run's committed batch. Claim state is updated last because the changes are computed against it."""
        if not self._totals.has(run_no):
            self._totals.append(self._changes_by(self.arrived.read()), run_no)
        self.claims.append(self.arrived.read(), run_no)

    def _changes_by(self, batch: DataFrame) -> DataFrame:
        def to_signed_entries(claims: DataFrame, name: str, sign: int) -> DataFrame:
            amount = coalesce_zero("claim_amount_requested").alias("amount")
            entry = struct("customer_id", amount, lit(sign).alias("sign"))
            return claims.select(
                "claim_id",
                struct(*RECENCY_COLUMNS).alias(f"{name}_rank"),
                entry.alias(name),
            )

        stored_claims = self.claims.read(among=batch)
        deltas = (
            to_signed_entries(batch, "new", 1)
            .join(to_signed_entries(stored_claims, "old", -1), "claim_id", "left")
            .where("old IS NULL OR new_rank > old_rank")
            .select(inline(array_compact(array("new", "old"))))
            .groupBy("customer_id")
            .agg(
                F.sum("sign").alias("claims"),
                F.sum(col("sign") * col("amount")).alias("amount"),
            )
            .where("claims <> 0 OR amount <> 0")
        )
        total_claims = coalesce_zero("total_claims") + col("claims")
        change_type = (
            when(coalesce_zero("total_claims") == 0, "insert")
            .when(total_claims == 0, "delete")
            .otherwise("update")
        )
        stored_totals = self._totals.read(among=batch.unionByName(stored_claims))
        return deltas.join(stored_totals, "customer_id", "left").select(
            "customer_id",
            change_type.alias("change_type"),
            total_claims.alias("total_claims"),
            (coalesce_zero("total_amount") + col("amount")).alias("total_amount"),
        )


def claims_aggregations_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoffs: Sequence[datetime] = (datetime(2025, 6, 1), datetime(2025, 6, 16)),
) -> DataFrame:
    """Refresh the stored totals up to each cutoff, then with all remaining rows, and return the change log."""
    totals = IncrementalClaimTotals(
        spark, resolve_output_dir(spark, "claim-totals", output)
    )
    history = CLAIMS.read(spark, data_dir)
    for until in (*cutoffs, None):
        totals.refresh(history, until)
    totals.materialize()
    return totals.changes()


def compute_point_in_time_features(
    history: DataFrame, dates: Sequence[datetime]
) -> DataFrame:
    """Compute per-customer claim features as of each date, using only rows with event and creation times up to that date.

    The history is shuffled once for all dates. Rows are bucketed by the first date on which they are visible, and
    each claim's latest version per bucket is carried forward until a newer one supersedes it.
    """
    dates = sorted(set(map(naive_utc, dates)))
    available_at = greatest("event_timestamp", "created_at")
    filed_at = col("version.event_timestamp")
    first_visible_index = sum(
        (available_at > timestamp_lit(date)).cast("int") for date in dates
    )
    version = struct(*RECENCY_COLUMNS, "customer_id", "claim_amount_requested")
    latest_per_bucket = [
        F.max(when(col("shown_from") == index, version)).alias(f"v{index}")
        for index in range(len(dates))
    ]
    as_of_versions = [
        struct(
            timestamp_lit(date).alias("as_of"),
            greatest(lit(None), *(f"v{bucket}" for bucket in range(index + 1))).alias(
                "version"
            ),
        )
        for index, date in enumerate(dates)
    ]
    in_last_year = filed_at > col("as_of") - interval(YEAR)
    return (
        history.withColumn("shown_from", first_visible_index)
        .groupBy("claim_id")
        .agg(*latest_per_bucket)
        .select(inline(array(*as_of_versions)))
        .where(col("version").isNotNull())
        .groupBy("as_of", col("version.customer_id").alias("customer_id"))
        .agg(
            count("*").cast("int").alias("total_claims_lifetime"),
            count_if(in_last_year).cast("int").alias("claims_count_1y"),
            coalesce_zero(
                F.sum(when(in_last_year, col("version.claim_amount_requested")))
            ).alias("total_claims_amount_1y"),
            datediff(col("as_of").cast("date"), F.max(filed_at).cast("date")).alias(
                "days_since_last_claim"
            ),
        )
    )


def claims_feature_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    last: datetime = BUSINESS_DATE,
    months: int = 12,
) -> DataFrame:
    """Backfill point-in-time claim features for the first day of each of ``months`` months, through the month of ``last``.

    The output is partitioned by ``as_of``, and a run overwrites only its own partitions. Returns the full table.
    """
    end_month = last.year * 12 + last.month - 1
    dates = [
        datetime(month // 12, month % 12 + 1, 1)
        for month in range(end_month - months + 1, end_month + 1)
    ]
    features = compute_point_in_time_features(CLAIMS.read(spark, data_dir), dates)
    output_df = features.withColumn("as_of", col("as_of").cast("date"))
    path = (
        f"{resolve_output_dir(spark, 'claims', output)}/claim_feature_history.parquet"
    )
    output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("as_of").parquet(path)
    stored_df = spark.read.schema(output_df.schema).parquet(path)
    return stored_df.withColumn("as_of", col("as_of").cast("timestamp_ntz")).select(
        *features.columns
    )


JOBS = (claims_aggregations_refresh, claims_feature_backfill)
