"""Request log analysis: error samples and hot entity keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    explode,
    expr,
    lit,
    pmod,
    spark_partition_id,
    substring,
)

from riskloom.functions.numbers import is_true
from riskloom.operators.versions import first_rows
from riskloom.sources.tables import REQUEST_LOGS

# A frequent-items sketch of this size has a per-key count error below 0.05% of total lookups.
_MAX_TRACKED_KEYS = 4096
_NUM_PARTIAL_SKETCHES = 256


def error_samples(
    spark: SparkSession, data_dir: str, count: int = 5, text_length: int = 100
) -> DataFrame:
    """Return the earliest ``count`` errors per service and batch size, with truncated error messages."""
    group_keys = ["feature_service", "batch_size"]
    failures = REQUEST_LOGS.read(spark, data_dir).where(
        ~is_true("success") & (col("error") != "")
    )
    failures = failures.withColumn("error_text", substring("error", 1, text_length))
    deduplicated = REQUEST_LOGS.without_copies(
        failures, *group_keys, "request_timestamp", "error_text"
    )
    samples = first_rows(
        deduplicated,
        group_keys,
        [asc_nulls_last("request_timestamp"), asc("log_id")],
        count,
        "sample_no",
    )
    return samples.select(
        "log_id", *group_keys, "request_timestamp", "sample_no", "error_text"
    )


def approx_hot_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for roughly 1% or more of all lookups, as candidates for caching.

    Each task counts its keys in a fixed-size sketch, and the sketches are merged in two stages, so
    the raw keys are never shuffled. The 0.75% threshold allows for sketch error: every key with at
    least 1% of lookups is included, and every key below 0.5% is excluded.
    """
    requests = REQUEST_LOGS.without_copies(
        REQUEST_LOGS.read(spark, data_dir), "entity_keys"
    )
    lookups = requests.select(explode("entity_keys").alias("key")).dropna()
    partial_sketches = lookups.groupBy(
        pmod(spark_partition_id(), lit(_NUM_PARTIAL_SKETCHES))
    ).agg(
        expr(f"approx_top_k_accumulate(key, {_MAX_TRACKED_KEYS})").alias("sketch"),
        F.count("*").alias("lookups"),
    )
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_KEYS})").alias("sketch"),
        F.sum("lookups").alias("total_lookups"),
    )
    return merged_sketch.selectExpr(
        "inline(approx_top_k_estimate(sketch, 200)) AS (entity_key, estimated_lookups)",
        "total_lookups",
    ).where("estimated_lookups >= 0.0075 * total_lookups")


JOBS = (error_samples, approx_hot_entities)
