"""Idempotent bulk loads through staged Parquet files."""

import operator
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.schema import SchemaError, conform_to_schema, to_ddl
from riskloom.sources.appends import AppendOnlyTable
from riskloom.sources.tables import Table


def validate_required_columns(df: DataFrame, table: Table) -> None:
    """Raise ``SchemaError`` if any of the table's required columns contains a null."""
    if not df.where(
        reduce(operator.or_, (col(name).isNull() for name in table.required))
    ).isEmpty():
        raise SchemaError(
            f"{table.name} needs a value in each of {', '.join(table.required)}"
        )


class StagedLoader:
    """Appends numbered, deduplicated loads to ``<location>/<namespace>/<table>``, with one directory per load."""

    def __init__(
        self,
        spark: SparkSession,
        table: Table,
        namespace: str,
        location: str,
        staging_prefix: str,
    ):
        self.spark = spark
        self.table = table
        self.stage = f"{staging_prefix}/{namespace}_{table.name}.parquet"
        path = f"{location}/{namespace}/{table.name}"
        self.target = AppendOnlyTable(
            spark, path, table.columns, table.period, number="load_no"
        )

    def load(self, df: DataFrame, load_no: int) -> None:
        """Stage, validate, deduplicate and append a load. This is a no-op if ``load_no`` is already committed."""
        if self.target.has(load_no):
            return
        table = self.table
        staging_path = f"{self.stage}/load-{load_no}-{uuid.uuid4().hex}"
        conform_to_schema(df, table.columns, f"load {load_no}").write.parquet(
            staging_path
        )
        staged_df = self.spark.read.schema(to_ddl(table.columns)).parquet(staging_path)
        validate_required_columns(staged_df, table)
        self.target.append(
            self.target.unseen(staged_df, [table.identity]).distinct(), load_no
        )
