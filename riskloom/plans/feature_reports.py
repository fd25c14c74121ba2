"""Customer feature reports: definitions, completeness and distribution drift."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_set,
    explode,
    sort_array,
)

from riskloom.definitions import Catalog
from riskloom.functions.numbers import coalesce_zero
from riskloom.functions.times import YEAR
from riskloom.operators.distributions import distances, compute_completeness_counts
from riskloom.operators.lookup import lookup
from riskloom.plans.catalog import (
    BUSINESS_DATE,
    CUSTOMER_FEATURES,
    CUSTOMER_VIEW,
    VIEW_NAMES,
    open_store,
)
from riskloom.schema import create_summary_df
from riskloom.session import resolve_output_dir
from riskloom.sources.snapshots import Snapshot
from riskloom.sources.tables import REQUEST_LOGS, SERVICES

_DEFINITION_COLUMNS = {
    "kind": "string",
    "name": "string",
    "entity": "string",
    "feature_count": "int",
    "ttl_seconds": "bigint",
    "tags": "map<string,string>",
    "description": "string",
}


def list_definitions(spark: SparkSession, catalog: Catalog) -> DataFrame:
    """Return one row per feature view and feature service in the catalog."""
    views = [
        (
            view,
            dict(
                kind="view",
                entity=view.entity.name,
                ttl_seconds=view.ttl and int(view.ttl.total_seconds()),
            ),
        )
        for view in catalog.views.values()
    ]
    services = [
        (service, dict(kind="service")) for service in catalog.services.values()
    ]
    records = [
        dict(
            fields,
            name=item.name,
            feature_count=len(item.features),
            tags=[*item.tags.items()],
            description=item.description,
        )
        for item, fields in views + services
    ]
    return create_summary_df(spark, records, _DEFINITION_COLUMNS)


def compute_feature_usage(services_df: DataFrame, logs_df: DataFrame) -> DataFrame:
    """Return the ``services`` that use each ``feature_name`` and their total ``logged_calls``."""
    call_counts_df = (
        REQUEST_LOGS.without_copies(logs_df, "feature_service")
        .groupBy("feature_service")
        .count()
    )
    return (
        lookup(services_df, call_counts_df, ["feature_service"])
        .withColumn("feature_name", explode(array_distinct("features")))
        .groupBy("feature_name")
        .agg(
            sort_array(collect_set("feature_service")).alias("services"),
            F.sum("count").alias("logged_calls"),
        )
    )


def feature_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each customer feature's description, data type, completeness counts and service usage.

    The customer view is materialized first, and types and descriptions are read from its schema, so the catalog
    reflects what is actually served. Writes the catalog to ``feature_catalog`` and all view and service
    definitions to ``definitions``.
    """
    output = resolve_output_dir(spark, "catalog", output)
    store = open_store(spark, data_dir, f"{output}/snapshots")
    table_by_view = {v: t.name for t, v in VIEW_NAMES.items()}
    snapshot_df = store.materialize(CUSTOMER_VIEW)
    feature_metadata = [
        {
            "feature_name": name,
            "source_table": table_by_view[source_view.name],
            "data_type": snapshot_df.schema[name].dataType.simpleString(),
            "description": snapshot_df.schema[name].metadata["comment"],
        }
        for source_view in store.catalog.view(CUSTOMER_VIEW).parts
        for name in source_view.features
    ]
    catalog_df = (
        create_summary_df(
            spark, feature_metadata, dict.fromkeys(feature_metadata[0], "string")
        )
        .join(
            compute_completeness_counts(snapshot_df, [*CUSTOMER_FEATURES]),
            "feature_name",
        )
        .join(
            compute_feature_usage(
                SERVICES.read(spark, data_dir), REQUEST_LOGS.read(spark, data_dir)
            ),
            "feature_name",
            "left",
        )
        .withColumns(
            {
                "services": coalesce("services", array()),
                "logged_calls": coalesce_zero("logged_calls"),
            }
        )
    )
    Snapshot(spark, f"{output}/definitions").replace(
        list_definitions(spark, store.catalog).repartition(1)
    )
    return Snapshot(spark, f"{output}/feature_catalog").replace(
        catalog_df.repartition(1)
    )


def feature_drift_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    baseline: datetime = BUSINESS_DATE - YEAR,
    current: datetime = BUSINESS_DATE,
) -> DataFrame:
    """Measure each customer feature's distribution drift between ``baseline`` and ``current``, from 0 to 1.

    Each population is the customer view as of the corresponding event time. A large distance indicates that the
    models and rates that use the feature should be reviewed. The report is written to ``feature_drift``.
    """
    store = open_store(spark, data_dir)
    population_dfs = [
        store.within(None, as_of).current(CUSTOMER_VIEW)
        for as_of in (baseline, current)
    ]
    report_table = Snapshot(
        spark, f"{resolve_output_dir(spark, 'drift', output)}/feature_drift"
    )
    metadata = {"baseline": baseline.isoformat(), "current": current.isoformat()}
    return report_table.replace(
        distances(*population_dfs, [*CUSTOMER_FEATURES]).repartition(1), **metadata
    )


JOBS = (feature_catalog, feature_drift_report)
