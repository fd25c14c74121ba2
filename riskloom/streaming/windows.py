"""Per-customer transaction aggregates over tumbling and sliding windows."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from riskloom.functions.numbers import coalesce_zero
from riskloom.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    floor_time,
    from_micros,
    interval,
    to_micros,
)
from riskloom.session import run_concurrently
from riskloom.sources.appends import TimePartition
from riskloom.sources.tables import MESSAGES
from riskloom.streaming.first_messages import (
    RETRACTION_COLUMN,
    StateExpiry,
    deduplicate_messages,
    drop_retracted,
)
from riskloom.streaming.inputs import MAX_BATCH_BYTES, read_file_stream
from riskloom.streaming.jobs import StreamJob, await_all
from riskloom.streaming.messages import (
    ALLOWED_LATENESS,
    ARRIVAL_ORDER,
    TRANSACTION_TOPIC,
)

_WINDOW_KEY_COLUMNS = {
    "customer_id": "string",
    "window_start": "timestamp_ntz",
    "window_end": "timestamp_ntz",
}
_VALUE_COLUMNS = {
    "transaction_count": "bigint",
    "amount_sum": "decimal(25,2)",
    "amount_avg": "double",
}
TILE_KEY_COLUMNS = {
    "customer_id": "string",
    "first_end": "timestamp_ntz",
    "last_end": "timestamp_ntz",
}
SUM_COLUMNS = {
    "transaction_count": "bigint",
    "amount_count": "bigint",
    "amount_sum": "decimal(38,2)",
}

# Columns needed to retract a transaction from its windows.
_CONTRIBUTION_COLUMNS = ("customer_id", "event_timestamp", "amount")


def deduplicate_transactions(stream_df: DataFrame) -> DataFrame:
    """Keep the first valid message per transaction, emitting a retraction when an earlier message supersedes it."""
    valid_df = TRANSACTION_TOPIC.valid(TRANSACTION_TOPIC.parse(stream_df))
    return deduplicate_messages(
        valid_df.select("transaction_id", *ARRIVAL_ORDER, *_CONTRIBUTION_COLUMNS),
        "transaction_id",
        _CONTRIBUTION_COLUMNS,
    )


def sum_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum each column in ``SUM_COLUMNS``."""
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in SUM_COLUMNS))


@dataclass(frozen=True)
class SlidingWindows:
    """Windows of a fixed ``length`` that start every ``slide`` and close ``lateness`` after their end.

    Whether a transaction is on time is determined by its arrival time. Spark's built-in watermark advances only
    between micro-batches, which would make results depend on batch boundaries.
    """

    length: timedelta
    slide: timedelta
    lateness: timedelta = ALLOWED_LATENESS

    def __post_init__(self):
        if self.length % self.slide:
            raise ValueError("the window's length must be a multiple of its slide")

    def last_end(self) -> Column:
        """Return the end of the last window that contains the row's event time."""
        return floor_time(col("event_timestamp"), self.slide) + interval(self.length)

    def with_contribution(self, changelog_df: DataFrame) -> DataFrame:
        """Add the ends of the first and last windows each row is on time for, and its signed count and amount deltas."""
        last_closed_end = floor_time(
            col("received_at") - interval(self.lateness + MICROSECOND), self.slide
        )
        first_slide_start = greatest(
            floor_time(col("event_timestamp"), self.slide), last_closed_end
        )
        decimal_amount = col("amount").try_cast("decimal(25,2)")
        sign = when(col(RETRACTION_COLUMN), -1).otherwise(1)
        return changelog_df.withColumns(
            {
                "first_end": first_slide_start + interval(self.slide),
                "last_end": self.last_end(),
                "transaction_count": sign,
                "amount_count": when(decimal_amount.isNotNull(), sign).otherwise(0),
                "amount_sum": sign * coalesce_zero(decimal_amount),
            }
        )

    def totals(self, contributions_df: DataFrame) -> DataFrame:
        """Compute each window's count, sum and mean. The sum and mean are null if no transaction has an amount."""
        first_end_micros = to_micros(col("first_end"))
        last_end_micros = to_micros(col("last_end"))
        window_ends = explode(
            sequence(
                first_end_micros,
                last_end_micros,
                lit(self.slide // MICROSECOND).cast("long"),
            )
        )
        sums_df = sum_by_key(
            contributions_df.where("first_end <= last_end").withColumn(
                "end", window_ends
            ),
            "customer_id",
            "end",
        )
        window_end = from_micros(col("end"))
        amount_sum = col("amount_sum")
        amount_count = col("amount_count")
        return sums_df.select(
            "customer_id",
            (window_end - interval(self.length)).alias("window_start"),
            window_end.alias("window_end"),
            "transaction_count",
            when(
                amount_count > 0, amount_sum.try_cast(_VALUE_COLUMNS["amount_sum"])
            ).alias("amount_sum"),
            try_divide(amount_sum.cast("double"), amount_count).alias("amount_avg"),
        )


class WindowedAmounts(StreamJob):
    """Maintains each customer's count, sum and mean per window, including open windows.

    Totals are kept in Spark's state store, and each batch writes only the windows it updates. Batches may arrive
    in any order, so state is never evicted. ``output.materialize()`` compacts the updates into one snapshot.
    """

    def __init__(
        self, spark: SparkSession, windows: SlidingWindows, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self.windows = windows
        self.output = self.keyed_table(
            "windows",
            {**_WINDOW_KEY_COLUMNS, **_VALUE_COLUMNS},
            [*_WINDOW_KEY_COLUMNS],
            present="transaction_count > 0",
        )

    def output_mode(self) -> str:
        return "update"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self.windows.totals(
            self.windows.with_contribution(deduplicate_transactions(stream_df))
        )


class ClosedWindows(StreamJob):
    """Appends each window once, after the watermark closes it, and then evicts its transactions from state.

    The watermark is the maximum event time minus the allowed lateness. Backlog files may be read in any order, so
    it advances only after the whole backlog is processed. Until then, each batch appends its partial sums per
    customer and slide to ``tiles``. Timers evict the transaction IDs of closed windows, which keeps state bounded.

    A transaction that misses a window, because it arrived too late or an earlier run closed the window, is written
    to ``late``. One whose event time exceeds its arrival time by more than the allowed lateness would advance the
    watermark past subsequent events, so it is quarantined in ``misdated`` instead of being counted.
    """

    def __init__(
        self, spark: SparkSession, windows: SlidingWindows, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self.windows = windows
        self.late = self.table(
            "late", {**TRANSACTION_TOPIC.columns, RETRACTION_COLUMN: "boolean"}
        )
        self.misdated = self.table("misdated", TRANSACTION_TOPIC.columns)
        self.output = self.table(
            "tiles",
            {**TILE_KEY_COLUMNS, "closes": "bigint", **SUM_COLUMNS},
            TimePartition("last_day", "last_end"),
        )
        self.closed = self.table(
            "windows", {**_WINDOW_KEY_COLUMNS, **_VALUE_COLUMNS}, number="watermark"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Deduplicate valid messages by transaction ID.

        Misdated and expired messages are keyed by message ID instead, so they cannot supersede a countable message.
        """
        watermark = self.closed.last()
        is_misdated = col("event_timestamp") > col("received_at") + interval(
            self.windows.lateness
        )
        dedup_key = when(
            col("expires") > watermark, concat(lit("id "), "transaction_id")
        )
        messages_df = (
            TRANSACTION_TOPIC.valid(TRANSACTION_TOPIC.parse(stream_df))
            .withColumn("is_misdated", is_misdated)
            .withColumn(
                "expires",
                when(is_misdated, watermark).otherwise(
                    to_micros(self.windows.last_end())
                ),
            )
            .withColumn("name", dedup_key.otherwise(col("message_id").cast("string")))
        )
        return deduplicate_messages(
            messages_df,
            "name",
            [*_CONTRIBUTION_COLUMNS, "is_misdated"],
            StateExpiry("expires", watermark),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        windows = self.windows
        changelog_df = self.staged(batch_df)
        first_open_end = from_micros(lit(self.closed.last())) + interval(windows.slide)
        candidate_watermark = floor_time(
            col("event_timestamp") - interval(windows.lateness), windows.slide
        )
        contributions_df = windows.with_contribution(
            changelog_df.where("NOT is_misdated")
        ).withColumns(
            {
                "first_end": greatest("first_end", first_open_end),
                "closes": to_micros(candidate_watermark),
            }
        )
        is_late = col("first_end") > col("last_end") - interval(
            windows.length - windows.slide
        )
        side_outputs = [
            (self.late, contributions_df.where(is_late)),
            (self.misdated, changelog_df.where("is_misdated")),
        ]
        run_concurrently(
            self.spark,
            lambda table_and_df: table_and_df[0].append(table_and_df[1], batch_id),
            side_outputs,
        )
        self.output.append(
            sum_by_key(contributions_df, *TILE_KEY_COLUMNS, "closes"), batch_id
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        await_all(self.start(stream_df, availableNow=True))
        self._close()
        return self.result()

    def _close(self) -> None:
        """Advance the watermark and append the windows it closes.

        The watermark value names the output directory of those windows, so both are committed atomically.
        """
        previous_watermark = self.closed.last()
        closed_until = from_micros(lit(previous_watermark))
        open_tiles_df = self.output.scan().where(
            (col("last_day") >= closed_until.cast("date"))
            & (col("last_end") > closed_until)
        )
        watermark = (
            sum_by_key(open_tiles_df, "closes")
            .where("transaction_count > 0")
            .agg(F.max("closes"))
            .first()[0]
        )
        if watermark is not None and watermark > previous_watermark:
            clamped_bounds = {
                "first_end": greatest(
                    "first_end", closed_until + interval(self.windows.slide)
                ),
                "last_end": least("last_end", from_micros(lit(watermark))),
            }
            self.closed.append(
                self.windows.totals(open_tiles_df.withColumns(clamped_bounds)),
                watermark,
            )

    def result(self) -> DataFrame:
        return self.closed.read()

    def late_transactions(self) -> DataFrame:
        """Return the transactions that were too late for at least one of their windows."""
        return drop_retracted(self.late.read())


def stream_hourly_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Count each customer's transactions per hour, excluding those received after the window closed."""
    job = WindowedAmounts(spark, SlidingWindows(HOUR, HOUR, lateness), output)
    return job.catch_up(
        read_file_stream(spark, MESSAGES, data_dir, batch_bytes)
    ).select(*_WINDOW_KEY_COLUMNS, "transaction_count")


def stream_sliding_amounts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Compute each customer's 24-hour count, sum and mean, sliding hourly. Late events count only in open windows."""
    job = WindowedAmounts(spark, SlidingWindows(DAY, HOUR, lateness), output)
    return job.catch_up(read_file_stream(spark, MESSAGES, data_dir, batch_bytes))


def stream_closed_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    length: timedelta = HOUR,
    slide: timedelta = HOUR,
    lateness: timedelta = ALLOWED_LATENESS,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Append each customer's window aggregates (hourly by default) to a table once the watermark closes the window.

    Results are independent of the backlog's file layout and of ``batch_bytes``. The watermark starts at the epoch.
    Transactions excluded from a window are written to the ``late`` and ``misdated`` tables.
    """
    job = ClosedWindows(spark, SlidingWindows(length, slide, lateness), output)
    return job.catch_up(read_file_stream(spark, MESSAGES, data_dir, batch_bytes))


JOBS = (stream_hourly_counts, stream_sliding_amounts, stream_closed_windows)
