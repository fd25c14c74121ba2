"""Jobs that materialize event history into serving snapshots and report feature freshness."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnull, lit, struct, when

from riskloom.functions.tiers import with_credit_tier, with_risk_tiers
from riskloom.functions.times import DAY, interval, within
from riskloom.operators.lookup import lookup, union_by_name
from riskloom.plans.catalog import (
    BUSINESS_DATE,
    CUSTOMER_FEATURES,
    CUSTOMER_VIEW,
    TTLS,
    VIEW_NAMES,
    file_source_factory,
    build_insurance_catalog,
    open_store,
)
from riskloom.session import resolve_output_dir, run_concurrently
from riskloom.sources.batch import QuerySource, Source
from riskloom.sources.stages import Stages
from riskloom.sources.tables import CREDIT, HISTORY_TABLES, LABS, PROFILES, RISK, Table
from riskloom.store import FeatureStore, is_fresh

DEFAULT_START = BUSINESS_DATE - 30 * DAY

# The representative feature for each view in the freshness report.
MONITORED_FEATURES = {
    PROFILES: "age",
    CREDIT: "credit_score",
    RISK: "overall_risk_score",
    LABS: "overall_health_score",
}


def build_consolidated_source(spark: SparkSession, data_dir: str) -> QuerySource:
    """Build the wide customer source as a query joining the latest profile, credit and risk records."""
    query = f"""
        SELECT customer_id, p.event_timestamp, p.created_at AS created_timestamp, {", ".join(CUSTOMER_FEATURES)}
        FROM {{profile}} AS p JOIN {{credit}} USING (customer_id) JOIN {{risk}} USING (customer_id)
    """
    input_dfs = {
        "profile": PROFILES.current(spark, data_dir),
        "credit": with_credit_tier(CREDIT.current(spark, data_dir)),
        "risk": with_risk_tiers(RISK.current(spark, data_dir)),
    }
    return QuerySource(
        query, input_dfs, event_time="event_timestamp", created_time="created_timestamp"
    )


def customer_consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 41 features, in their stored data types, for every customer with profile, credit and risk data."""
    return build_consolidated_source(spark, data_dir).read(spark)


def materialize_customer_view(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: datetime | None = DEFAULT_START,
    end: datetime | None = BUSINESS_DATE,
) -> DataFrame:
    """Materialize and read back the typed customer snapshot for profiles dated from ``start`` to ``end``."""
    store = open_store(spark, data_dir, resolve_output_dir(spark, "snapshots", output))
    return store.materialize(CUSTOMER_VIEW, start, end).drop("run_no")


def materialize_incremental(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    ends: Sequence[datetime] = (DEFAULT_START, BUSINESS_DATE - 15 * DAY, BUSINESS_DATE),
    lookback: timedelta | None = None,
) -> DataFrame:
    """Incrementally materialize the credit view up to each of ``ends``; return the scores and the run that wrote them."""
    store = open_store(spark, data_dir, resolve_output_dir(spark, "snapshots", output))
    for end in ends:
        store.materialize_incremental(VIEW_NAMES[CREDIT], end, lookback)
    snapshot_df = store.snapshot_table(VIEW_NAMES[CREDIT]).read()
    return snapshot_df.select(
        "customer_id",
        "row_id",
        "credit_score",
        "insurance_score",
        "event_timestamp",
        "run_no",
    )


def materialize_all_views(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: datetime | None = DEFAULT_START,
    end: datetime | None = BUSINESS_DATE,
) -> DataFrame:
    """Materialize each history table's view and return every materialized row with its expiration time.

    An interrupted run can be resumed with the same ``output``; only the missing views are materialized.
    """
    store = open_store(spark, data_dir, resolve_output_dir(spark, "snapshots", output))
    store.materialize_all(start, end, [VIEW_NAMES[table] for table in HISTORY_TABLES])
    bounded_store = store.within(start, end)
    return union_by_name(
        bounded_store.current(VIEW_NAMES[table]).select(
            lit(table.name).alias("source_table"),
            col(table.key).alias("entity_key"),
            "row_id",
            "event_timestamp",
            (col("event_timestamp") + interval(TTLS[table])).alias("expires_at"),
        )
        for table in HISTORY_TABLES
    )


def snapshot_repair(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    end: datetime = BUSINESS_DATE - 15 * DAY,
    lookback: timedelta = 7 * DAY,
    run: str = "first",
) -> DataFrame:
    """Audit each history table's snapshot, merge events within ``lookback`` of its end, and report missing or stale keys.

    A view with no snapshot in ``output`` is first bootstrapped from the rows known to have been created by ``end``.
    Audit results are persisted once per ``run``, so retrying an interrupted repair still reports the original
    mismatches. A key that is not ``repaired`` needs a longer lookback.
    """
    output = resolve_output_dir(spark, "snapshots", output)

    def build_bootstrap_source(table: Table) -> Source:
        return file_source_factory(data_dir)(table).where(
            within(col("created_at"), end=end)
        )

    bootstrap_store = FeatureStore(
        spark, build_insurance_catalog(build_bootstrap_source), output
    )
    store = open_store(spark, data_dir, output)
    audit_stages = Stages(spark, f"{output}/audits", run)

    def repair_snapshot(table: Table) -> DataFrame:
        view_name = VIEW_NAMES[table]
        if not store.snapshot_table(view_name).exists():
            bootstrap_store.materialize_incremental(view_name, end)
        mismatches_df = audit_stages.table(view_name, lambda: store.audit(view_name))
        return lookup(
            mismatches_df,
            store.repair(view_name, lookback).select(table.key, "row_id"),
            [table.key],
        ).select(
            lit(table.name).alias("source_table"),
            col(table.key).alias("entity_key"),
            when(isnull("stored"), "missing").otherwise("stale").alias("finding"),
            col("expected.row_id").alias("expected_row_id"),
            col("stored.row_id").alias("row_id_before"),
            col("row_id").alias("row_id_after"),
            col("row_id").eqNullSafe(col("expected.row_id")).alias("repaired"),
        )

    return union_by_name(run_concurrently(spark, repair_snapshot, HISTORY_TABLES))


def feature_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = BUSINESS_DATE,
    watched: Mapping[Table, str] = MONITORED_FEATURES,
) -> DataFrame:
    """Report features as fresh, expired or missing per customer and view. ``feature_value`` is null unless fresh."""

    def read_versions(table: Table) -> DataFrame:
        version = struct(*table.recency, col(watched[table]).alias("value"))
        has_occurred = within(col("event_timestamp"), end=as_of)
        return table.read(spark, data_dir).select(
            "customer_id", when(has_occurred, version).alias(table.name)
        )

    def build_status_struct(table: Table) -> Column:
        latest_version = col(table.name)
        fresh = is_fresh(latest_version["event_timestamp"], TTLS[table], as_of)
        return struct(
            lit(table.name).alias("source_table"),
            when(fresh, "fresh")
            .when(~fresh, "expired")
            .otherwise("missing")
            .alias("status"),
            latest_version["event_timestamp"].alias("event_timestamp"),
            when(fresh, latest_version["value"].cast("double")).alias("feature_value"),
        )

    return (
        union_by_name(map(read_versions, watched))
        .groupBy("customer_id")
        .agg(*(F.max(table.name).alias(table.name) for table in watched))
        .select("customer_id", inline(array(*map(build_status_struct, watched))))
    )


JOBS = (
    customer_consolidated,
    materialize_customer_view,
    materialize_incremental,
    materialize_all_views,
    snapshot_repair,
    feature_freshness,
)
