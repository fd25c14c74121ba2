"""Typed warehouse tables in Spark's catalog, bucketed by join key and sorted by event time."""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

from riskloom.schema import to_ddl
from riskloom.sources.batch import TableSource
from riskloom.sources.tables import Table


def get_bucket_key(table: Table) -> str:
    """Return ``customer_id`` if the table has it, so that customer joins avoid a shuffle, otherwise the entity key."""
    return "customer_id" if "customer_id" in table.columns else table.key


def first_invalid_column(table: Table) -> Column:
    """Return the name of the first column that violates a not-null or length constraint, or null for a valid row."""
    when_clauses = [f"WHEN `{name}` IS NULL THEN '{name}'" for name in table.required]
    when_clauses += [
        f"WHEN length(`{name}`) > {max_length} THEN '{name}'"
        for name, max_length in table.widths.items()
    ]
    return expr(f"CASE {' '.join(when_clauses)} END")


@dataclass(frozen=True)
class Warehouse:
    """Manages the tables in one namespace of the session catalog."""

    spark: SparkSession
    namespace: str

    def name(self, table: Table) -> str:
        return f"{self.namespace}.{table.name}"

    def source(self, table: Table) -> TableSource:
        return TableSource(self.name(table), tie_break=table.identity)

    def create_namespace(self, location: str) -> None:
        """Create the namespace at ``location`` if it does not exist."""
        statement = (
            "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) LOCATION {location}"
        )
        self.spark.sql(statement, {"name": self.namespace}, location=location)

    def recreate(self, table: Table, buckets: int | None = None) -> None:
        """Drop the table and recreate it empty. ``buckets`` defaults to the number of shuffle partitions."""
        buckets = buckets or self.spark.conf.get("spark.sql.shuffle.partitions")
        sql_args = {"name": self.name(table)}
        self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", sql_args)
        self.spark.sql(
            f"""
            CREATE TABLE IDENTIFIER(:name) ({to_ddl(table.declared)}) USING parquet
            CLUSTERED BY ({get_bucket_key(table)}) SORTED BY (event_timestamp) INTO {int(buckets)} BUCKETS
            """,
            sql_args,
        )

    def fill(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``.

        Rows are shuffled by bucket ID first so that each task writes few files. The rebalance hint
        lets Spark split a bucket skewed by a very large account across several tasks.
        """
        metadata_df = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": self.name(table)}
        )
        num_buckets = json.loads(metadata_df.first()[0])["num_buckets"]
        bucketed_df = df.withColumn(
            "_bucket", pmod(F.hash(get_bucket_key(table)), lit(num_buckets))
        )
        bucketed_df.hint("rebalance", "_bucket").select(
            *table.columns
        ).write.insertInto(self.name(table), overwrite=True)
