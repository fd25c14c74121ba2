"""Read-only data quality checks: row counts, referential integrity and malformed keys."""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from riskloom.functions.keys import normalize_key
from riskloom.functions.numbers import is_true, coalesce_zero
from riskloom.operators.lookup import lookup, union_by_name
from riskloom.schema import SchemaError, create_summary_df
from riskloom.session import run_concurrently
from riskloom.sources.tables import (
    CLAIM_AGGREGATES,
    CLAIMS,
    CREDIT,
    EVENT_TABLES,
    POLICIES,
    PROFILES,
    PROVIDERS,
    QUOTES,
    RISK,
    TRANSACTIONS,
    Table,
)

# Relationships that the other jobs join on, as (child table, parent table, join key).
FOREIGN_KEYS = (
    (CLAIMS, PROFILES, "customer_id"),
    (POLICIES, PROFILES, "customer_id"),
    (TRANSACTIONS, PROFILES, "customer_id"),
    (QUOTES, PROFILES, "customer_id"),
    (PROFILES, CREDIT, "customer_id"),
    (PROFILES, RISK, "customer_id"),
    (CLAIMS, POLICIES, "policy_id"),
    (CLAIMS, PROVIDERS, "provider_id"),
)

_COUNT_COLUMNS = {
    "table_name": "string",
    "status": "string",
    "row_count": "bigint",
    "distinct_keys": "bigint",
    "repeated_keys": "bigint",
    "error_message": "string",
}


def verify_table_counts(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[Table] = (*EVENT_TABLES, CLAIM_AGGREGATES),
) -> DataFrame:
    """Count the rows, distinct keys and duplicate keys in each table without writing any output.

    Each table is counted in a separate Spark job, so a missing or corrupt table is reported
    without affecting the others.
    """

    def count_table(table: Table) -> dict:
        try:
            totals = (
                table.read(spark, data_dir)
                .groupBy(table.key)
                .count()
                .agg(
                    coalesce_zero(F.sum("count")).alias("row_count"),
                    count(table.key).alias("distinct_keys"),
                    count(when(col("count") > 1, col(table.key))).alias(
                        "repeated_keys"
                    ),
                )
            )
            return {"table_name": table.name, "status": "ok", **totals.first().asDict()}
        except (PySparkException, Py4JJavaError, SchemaError) as error:
            return {
                "table_name": table.name,
                "status": "error",
                "error_message": str(error).split("\n\tat ")[0],
            }

    return create_summary_df(
        spark, run_concurrently(spark, count_table, tables), _COUNT_COLUMNS
    )


def reference_integrity_audit(
    spark: SparkSession,
    data_dir: str,
    links: Sequence[tuple[Table, Table, str]] = FOREIGN_KEYS,
) -> DataFrame:
    """Count the child rows with a null or orphaned key for each foreign key relationship.

    Each table is read once and aggregated to row counts per key value. All relationships are then
    checked against those counts in a single aggregation, which avoids joining the child rows.
    """
    keys_by_table: dict[Table, set[str]] = {}
    for child, parent, key in links:
        keys_by_table.setdefault(child, set()).add(key)
        keys_by_table.setdefault(parent, set()).add(key)
    child_tables = {child for child, _, _ in links}

    def unpivot_keys(table: Table) -> DataFrame:
        keys = sorted(keys_by_table[table])
        df = table.read(spark, data_dir)
        df = table.without_copies(df, *keys) if table in child_tables else df
        return df.unpivot([], keys, "key", "value").withColumn("table", lit(table.name))

    def build_integrity_metrics(child: Table, parent: Table, key: str) -> Column:
        child_count = when(col("key") == key, col(child.name))
        orphan_count = when(
            col("value").isNotNull() & (col(parent.name) == 0), child_count
        )
        return struct(
            lit(child.name).alias("child_table"),
            lit(parent.name).alias("parent_table"),
            coalesce_zero(F.sum(child_count)).alias("child_rows"),
            coalesce_zero(F.sum(when(col("value").isNull(), child_count))).alias(
                "null_keys"
            ),
            coalesce_zero(F.sum(orphan_count)).alias("orphan_rows"),
            count_if(orphan_count > 0).alias("orphan_keys"),
        )

    return (
        union_by_name(run_concurrently(spark, unpivot_keys, keys_by_table))
        .groupBy("key", "value")
        .agg(
            *(
                count_if(col("table") == table.name).alias(table.name)
                for table in keys_by_table
            )
        )
        .agg(array(*(build_integrity_metrics(*link) for link in links)).alias("links"))
        .select(inline("links"))
    )


def entity_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each quote's raw customer ID to a canonical key and flag whether that customer exists."""
    known_customers = (
        PROFILES.read(spark, data_dir)
        .selectExpr("customer_id AS customer_key", "true AS is_known")
        .distinct()
    )
    quotes = QUOTES.read(spark, data_dir).withColumn(
        "customer_key", normalize_key(col("customer_id"), "CUST")
    )
    return lookup(quotes, known_customers, ["customer_key"]).select(
        "request_id",
        "customer_id",
        "customer_key",
        is_true(col("customer_key") != col("customer_id")).alias("repaired"),
        is_true("is_known").alias("is_known"),
    )


JOBS = (verify_table_counts, reference_integrity_audit, entity_key_repair)
