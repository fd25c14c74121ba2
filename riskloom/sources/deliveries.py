"""Incremental Parquet ingestion. Spark's streaming file source tracks processed files in a checkpoint."""

from pyspark.sql import Column, DataFrame, SparkSession

from riskloom.sources.appends import AppendOnlyTable
from riskloom.sources.filesystem import AtomicFolder, escape_glob

# Maximum input size per micro-batch. A backlog is split into several batches, each of which commits its progress.
MAX_BATCH_BYTES = 16 << 30

# By default, the file source ignores files modified more than a week before the newest file.
_MAX_FILE_AGE = "365000d"


def read_parquet_stream(
    spark: SparkSession, path: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read a Parquet file, directory or glob pattern as a stream of existing and newly added files.

    Each micro-batch reads whole files up to ``max_batch_bytes``, and always at least one. Files are tracked
    by name and processed once.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    parent, separator, name = path.rpartition("/")
    # The file source requires a plain path to be a directory, so pass a single file as a glob pattern.
    pattern = (
        f"{escape_glob(parent)}{separator}{{{escape_glob(name)}}}"
        if AtomicFolder(spark, path).is_file()
        else path
    )
    return reader.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge=_MAX_FILE_AGE
    ).parquet(pattern)


def ingest_new_files(
    stream_df: DataFrame, output_dir: str, condition: Column | None
) -> AppendOnlyTable:
    """Process files added since the last call for ``output_dir``, appending rows that match ``condition`` to a table.

    If ``condition`` is ``None``, the files are marked as processed without being read.
    """
    target_table = AppendOnlyTable(
        stream_df.sparkSession, f"{output_dir}/rows", dict(stream_df.dtypes)
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if condition is not None:
            target_table.append(batch_df.where(condition), batch_id + 1)

    writer = stream_df.writeStream.foreachBatch(append_batch).option(
        "checkpointLocation", f"{output_dir}/_checkpoint"
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    return target_table
