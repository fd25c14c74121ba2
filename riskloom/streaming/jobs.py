"""Shared support for streaming jobs: output directories, checkpoints and exactly-once batch processing."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.schema import ColumnTypes
from riskloom.session import resolve_output_dir
from riskloom.sources.appends import AppendOnlyTable, TimePartition
from riskloom.sources.snapshots import UpsertTable


class StreamJob:
    """Base class for a job that stores its ``output`` table, auxiliary tables and checkpoints in one directory.

    Per-key state lives in Spark's state store, through the stateful operators in ``prepare``. A batch only ever adds
    a directory, named after its batch number, to a table. On restart, Spark replays the unfinished batch with the
    same number, and ``process`` writes ``output`` last, so a replay completes missing writes without duplicating any.
    """

    output: AppendOnlyTable | UpsertTable

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = resolve_output_dir(spark, "stream", folder)
        self._scratch = f"{self.folder}/_batches/{uuid.uuid4().hex}"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before ``process``. An aggregation here emits only the keys present in each batch."""
        return stream

    def output_mode(self) -> str:
        """Return the prepared stream's output mode: ``append`` for new rows or ``update`` for changed rows."""
        return "append"

    def side_outputs(self, stream: DataFrame) -> Mapping[str, DataFrame]:
        """Return streams to write directly to Spark's built-in file sink, keyed by table name."""
        return {}

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        """Apply one micro-batch to the job's tables. Batch numbers start at 1."""
        self.output.append(batch_df, batch_no)

    def is_done(self, batch_no: int) -> bool:
        """Return whether a batch has been fully committed."""
        return self.output.has(batch_no)

    def result(self) -> DataFrame:
        """Return the job's output so far."""
        return self.output.read()

    def table(
        self,
        name: str,
        columns: ColumnTypes,
        time_partition: TimePartition | None = None,
        **options,
    ) -> AppendOnlyTable:
        """Return an append-only table in the job's directory."""
        return AppendOnlyTable(
            self.spark, f"{self.folder}/{name}", columns, time_partition, **options
        )

    def keyed_table(
        self, name: str, columns: ColumnTypes, keys: Sequence[str], **options
    ) -> UpsertTable:
        """Return an upsert table, with one current row per key, in the job's directory."""
        return UpsertTable(
            self.spark, f"{self.folder}/{name}", columns, keys, **options
        )

    def staged(self, df: DataFrame, name: str = "batch") -> DataFrame:
        """Stage rows to Parquet for reuse within a batch, overwriting the previous batch's staged rows.

        They are read back in the job's own session, where adaptive query execution is on even for stateful streams.
        """
        df.write.mode("overwrite").parquet(f"{self._scratch}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self._scratch}/{name}")

    def start(self, stream: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start or resume the job's queries. ``trigger`` takes the arguments of ``DataStreamWriter.trigger``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.is_done(batch_id + 1):
                # The state store is only updated when the batch is evaluated, so run it through the noop sink.
                batch_df.write.format("noop").mode("append").save()
            else:
                self.process(batch_df, batch_id + 1)

        main_writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode())
            .foreachBatch(process_batch)
        )
        side_writers = [
            _build_file_sink(df, self.folder, name)
            for name, df in self.side_outputs(stream).items()
        ]
        writers = [
            main_writer.option(
                "checkpointLocation", f"{self.folder}/_checkpoints/output"
            ),
            *side_writers,
        ]
        return [
            (writer.trigger(**trigger) if trigger else writer).start()
            for writer in writers
        ]

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data in micro-batches, then stop and return the result."""
        await_all(self.start(stream, availableNow=True))
        return self.result()


def run_available_now(folder: str, **streams: DataFrame) -> list[DataFrame]:
    """Write all available data from append-only streams to Spark's exactly-once file sink and return the tables."""
    await_all(
        [
            _build_file_sink(df, folder, name).trigger(availableNow=True).start()
            for name, df in streams.items()
        ]
    )
    return [
        df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")
        for name, df in streams.items()
    ]


def _build_file_sink(stream: DataFrame, folder: str, name: str) -> DataStreamWriter:
    sink_options = {
        "path": f"{folder}/{name}",
        "checkpointLocation": f"{folder}/_checkpoints/{name}",
    }
    return stream.writeStream.format("parquet").options(**sink_options)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
