"""Streaming pricing of quote requests."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.catalog import CUSTOMER_VIEW, REQUEST_INPUTS, open_store
from riskloom.session import resolve_output_dir
from riskloom.sources.tables import QUOTES
from riskloom.streaming.inputs import MAX_BATCH_BYTES, read_file_stream
from riskloom.streaming.jobs import run_available_now


def stream_quote_pricing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    service: str = "quick_quote",
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Refresh the customer snapshot, price the requests received since the last run, and return all quotes.

    A feature service applies the same join and expressions in streaming and batch mode, so the prices match.
    """
    output = resolve_output_dir(spark, "stream", output)
    store = open_store(spark, data_dir, f"{output}/snapshots")
    store.materialize(CUSTOMER_VIEW)
    requests_df = read_file_stream(spark, QUOTES, data_dir, batch_bytes).select(
        "request_id", "customer_id", *REQUEST_INPUTS
    )
    return run_available_now(
        output, quotes=store.serve(service, requests_df).drop(*REQUEST_INPUTS)
    )[0]


JOBS = (stream_quote_pricing,)
