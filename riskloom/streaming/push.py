"""Ingestion of pushed rows into a history table, a serving snapshot or both, or into a feature store."""

from collections.abc import Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from riskloom.functions import rating
from riskloom.operators.versions import newest
from riskloom.plans.catalog import CUSTOMER_VIEW, VIEW_NAMES, build_insurance_catalog
from riskloom.plans.loading import created_between
from riskloom.schema import SchemaError, require_columns
from riskloom.session import resolve_output_dir, run_concurrently
from riskloom.sources.batch import ManagedSource
from riskloom.sources.stages import Stages
from riskloom.sources.staging import validate_required_columns
from riskloom.sources.tables import CREDIT, PROFILES, QUOTES, RISK, TRANSACTIONS, Table
from riskloom.store import FeatureStore
from riskloom.streaming.inputs import MAX_BATCH_BYTES, read_file_stream
from riskloom.streaming.jobs import StreamJob

PushTarget = Literal["history", "snapshot", "both"]


def _validate_batch(batch_df: DataFrame, source: Table) -> DataFrame:
    """Select the source's declared columns, raising on a missing column, a type mismatch or a null required value."""
    actual_types = dict(batch_df.dtypes)
    require_columns(actual_types, source.columns, "the pushed batch")
    if type_errors := [
        f"{name} must be {dtype}"
        for name, dtype in source.columns.items()
        if actual_types[name] != dtype
    ]:
        raise SchemaError(f"in the pushed batch, {', '.join(type_errors)}")
    validate_required_columns(batch_df, source)
    return batch_df.select(*source.columns)


class StorePush(StreamJob):
    """Pushes streamed rows to a table's feature view, making them available to every service that uses the view."""

    def __init__(self, store: FeatureStore, source: Table, folder: str | None = None):
        super().__init__(store.spark, folder)
        self.store = store
        self.source = source

    def is_done(self, batch_id: int) -> bool:
        """Never skip a batch: pushes are idempotent because the store ignores rows it has already received."""
        return False

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.push(VIEW_NAMES[self.source], _validate_batch(batch_df, self.source))

    def result(self) -> DataFrame:
        return self.store.current(VIEW_NAMES[self.source])


class PushIngest(StreamJob):
    """Appends deduplicated pushed rows to a history table and upserts the latest row per key into a snapshot.

    Late, out-of-order and duplicate rows do not affect correctness. Each batch writes only its own rows, and
    ``snapshot.materialize()`` compacts them. To run without a stream, call ``process`` with batch IDs starting at 1.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Table,
        keys: Sequence[str],
        target: PushTarget = "both",
        folder: str | None = None,
    ):
        if target not in ("history", "snapshot", "both"):
            raise ValueError(
                f"unknown target {target!r}; choose history, snapshot or both"
            )
        super().__init__(spark, folder)
        self.source = source
        self.keys = list(keys)
        self.target = target
        self.history = self.table("history", source.columns, source.period)
        self.snapshot = self.keyed_table(
            "snapshot", source.columns, keys, recency=source.recency
        )
        self.output = self.history if target == "history" else self.snapshot

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = _validate_batch(batch_df, self.source)
        if self.target != "snapshot":
            self.history.append(
                self.history.unseen(validated_df, [self.source.identity]).distinct(),
                batch_id,
            )
        if self.target != "history":
            self.snapshot.append(
                newest(validated_df, self.keys, self.source.recency), batch_id
            )

    def as_source(self) -> ManagedSource:
        """Expose the pushed rows as a feature view source. A snapshot-only source rejects point-in-time reads."""
        table = self.snapshot if self.target == "snapshot" else self.history
        return ManagedSource(
            table, tie_break=self.source.identity, has_history=table is self.history
        )

    def result(self) -> DataFrame:
        """Return the latest row per key with ``history_rows``, the key's row count in the history table."""
        history_df = self.history.read()
        latest_df = (
            newest(history_df, self.keys, self.source.recency)
            if self.target == "history"
            else self.snapshot.read()
        )
        counts_df = history_df.groupBy(*self.keys).agg(count("*").alias("history_rows"))
        return latest_df.join(counts_df, self.keys, "left").fillna(0, ["history_rows"])


def _run_push_ingest(
    job: PushIngest, data_dir: str, batch_bytes: int, *value_columns: str
) -> DataFrame:
    latest_df = job.catch_up(
        read_file_stream(job.spark, job.source, data_dir, batch_bytes)
    )
    return latest_df.select(
        *job.keys,
        job.source.identity,
        *value_columns,
        "event_timestamp",
        "history_rows",
    )


def risk_push_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: PushTarget = "both",
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Ingest risk assessments as pushed batches and return each customer's latest scores."""
    job = PushIngest(spark, RISK, ["customer_id"], target, output)
    return _run_push_ingest(
        job,
        data_dir,
        batch_bytes,
        "overall_risk_score",
        "claims_risk_score",
        "fraud_risk_score",
    )


def transaction_push_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: PushTarget = "both",
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Ingest transactions as pushed batches and return each customer's latest transaction."""
    job = PushIngest(spark, TRANSACTIONS, ["customer_id"], target, output)
    return _run_push_ingest(job, data_dir, batch_bytes, "amount", "merchant_category")


def pushed_risk_quotes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pushed_from: datetime = datetime(2025, 6, 1),
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Serve every quote before and after pushing the risk rows created since ``pushed_from`` to the store.

    The customer view is materialized once from the earlier rows and then updated only by pushes. Each quote also
    gets the point-in-time risk score at its request time, with no TTL, from the history including the pushed rows.
    """
    output = resolve_output_dir(spark, "pushed-risk", output)
    stages = Stages(spark, output, "start")
    extracts = {
        table: table.read(spark, data_dir) for table in (PROFILES, CREDIT, RISK)
    }
    extracts[RISK] = extracts[RISK].where(created_between(None, pushed_from))
    run_concurrently(spark, lambda table: stages.load(table, extracts[table]), extracts)
    store = FeatureStore(
        spark, build_insurance_catalog(stages.history), f"{output}/snapshots"
    )
    if not store.snapshot_table(CUSTOMER_VIEW).exists():
        store.materialize(CUSTOMER_VIEW)

    requests_df = QUOTES.read(spark, data_dir)
    score_column = "overall_risk_score"
    risk_view = VIEW_NAMES[RISK]
    before_push_df = stages.table(
        "quotes_before",
        lambda: store.serve("quick_quote", requests_df).select(
            "request_id", score_column
        ),
    )
    push_stream_df = read_file_stream(spark, RISK, data_dir, batch_bytes).where(
        created_between(pushed_from, None)
    )
    StorePush(store, RISK, f"{output}/pushes").catch_up(push_stream_df)

    point_in_time_df = store.as_of(
        requests_df,
        "request_timestamp",
        [f"{risk_view}:{score_column}"],
        ttls={risk_view: None},
    )
    return (
        store.serve(
            "comprehensive_quote",
            point_in_time_df.withColumnRenamed(score_column, "risk_score_at_request"),
        )
        .join(
            before_push_df.withColumnRenamed(score_column, "risk_score_before"),
            "request_id",
            "left",
        )
        .select(
            "request_id",
            "risk_score_before",
            score_column,
            "underwriting_tier",
            rating.ANNUAL_PREMIUM_COLUMN,
            "risk_score_at_request",
        )
    )


JOBS = (risk_push_upsert, transaction_push_upsert, pushed_risk_quotes)
