"""Counts, sums and averages over a trailing time window ending at each row."""

import math
from collections.abc import Sequence
from datetime import timedelta
from functools import cache, partial
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from riskloom.functions.exact_sums import digit_sql, from_digit_sums, places_in_use
from riskloom.functions.numbers import coalesce_zero
from riskloom.functions.times import MICROSECOND, interval, to_micros
from riskloom.operators.timeline import (
    POSITION_COLUMNS,
    Slicing,
    with_running_sum,
    tiebreak_hash,
)


class TrailingAggregate(NamedTuple):
    """An aggregate over a trailing window, unbounded if ``window`` is ``None``. A count without a column counts rows."""

    name: str
    function: Literal["count", "sum", "avg"]
    window: timedelta | None
    column: str | None = None


class _WindowSum(NamedTuple):
    """The exact sum of a SQL expression over a window; the additive component that aggregates are derived from."""

    contribution: str
    window: timedelta | None


def _decompose_aggregates(
    df: DataFrame, aggregates: Sequence[TrailingAggregate]
) -> tuple[list[Column], dict[_WindowSum, str]]:
    """Rewrite aggregates in terms of window sums, returning the result expressions and each sum's column name."""
    window_sums: dict[_WindowSum, str] = {}
    get_digit_places = cache(partial(places_in_use, df))

    def build_expr(aggregate: TrailingAggregate) -> Column:
        def register_sum(sql_expr: str) -> Column:
            return col(
                window_sums.setdefault(
                    _WindowSum(sql_expr, aggregate.window), f"_total{len(window_sums)}"
                )
            )

        if aggregate.function not in ("count", "sum", "avg"):
            raise ValueError(f"unknown aggregate function {aggregate.function!r}")
        value_sql = f"`{aggregate.column}`"
        count = register_sum(
            f"int({value_sql} IS NOT NULL)" if aggregate.column else "1"
        )
        if aggregate.function == "count":
            return count
        sum_type = df.agg(F.sum(value_sql)).dtypes[0][1]
        if sum_type == "double":
            value_sql = f"double({value_sql})"
            # Spark orders NaN above all numbers, so it counts as both positive and negative infinity.
            has_pos_inf, has_neg_inf = (
                register_sum(f"int({sign}{value_sql} >= double('inf'))") > 0
                for sign in "+-"
            )
            finite_sum = from_digit_sums(
                {
                    place: register_sum(digit_sql(value_sql, place))
                    for place in get_digit_places(value_sql)
                }
            )
            total = (
                when(has_pos_inf & has_neg_inf, math.nan)
                .when(has_pos_inf, math.inf)
                .when(has_neg_inf, -math.inf)
                .otherwise(finite_sum)
            )
        else:
            total = register_sum(value_sql)
        if aggregate.function == "sum":
            return when(count > 0, total).cast(sum_type)
        return try_divide(total.cast("double"), count)

    return [
        build_expr(aggregate).alias(aggregate.name) for aggregate in aggregates
    ], window_sums


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Sequence[TrailingAggregate],
    include_now: bool = True,
    outline: DataFrame | None = None,
    slicing: Slicing | None = None,
) -> DataFrame:
    """Add per-key aggregates over the window ``(t - window, t]``, with microsecond precision.

    If ``include_now`` is false, the window is ``(t - window, t)``, which excludes the current row and all
    others with the same timestamp. Sums and averages ignore nulls and are null if no values remain.

    Spark recomputes a sliding frame for every row, which is quadratic for a hot key. Here each result is
    a difference of exact running totals, which takes linear time and ensures that no value affects a window it
    is not in. This also holds for doubles of any magnitude, at the cost of one extra scan to find the magnitudes present.

    ``outline`` is a cheaper DataFrame with roughly the same rows, scanned to detect hot keys. Several operations
    on the same key can instead share a ``slicing`` planned on their combined timelines.
    """
    result_cols, window_sums = _decompose_aggregates(df, aggregates)
    outline = df if outline is None else outline

    def to_events(source_df: DataFrame) -> DataFrame:
        return _to_delta_events(
            source_df,
            keys,
            time_col,
            window_sums,
            include_now,
            tiebreak_hash(df, outline),
        )

    slicing = slicing or Slicing.plan(to_events(outline), keys, POSITION_COLUMNS)
    if slicing.cuts is None:
        return _sum_with_range_frames(
            df, keys, time_col, window_sums, include_now
        ).select(*df.columns, *result_cols)

    skewed_df = (
        with_running_sum(
            to_events(slicing.hot(df)),
            slicing,
            {name: name for name in window_sums.values()},
        )
        .where(col("_row").isNotNull())
        .select(
            "_row.*",
            *(coalesce_zero(name).alias(name) for name in window_sums.values()),
        )
    )
    non_skewed_df = _sum_with_range_frames(
        slicing.ordinary(df), keys, time_col, window_sums, include_now
    )
    return non_skewed_df.unionByName(skewed_df).select(*df.columns, *result_cols)


def build_trailing_timeline(
    df: DataFrame,
    key: str,
    time_col: str,
    aggregates: Sequence[TrailingAggregate],
    include_now: bool = True,
) -> DataFrame:
    """Build the timeline entries of trailing aggregates, for planning a ``Slicing``."""
    window_sums = {
        _WindowSum("1", aggregate.window): aggregate.name for aggregate in aggregates
    }
    return _to_delta_events(
        df, [key], time_col, window_sums, include_now, tiebreak_hash(df, df)
    )


def _sum_with_range_frames(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window_sums: dict[_WindowSum, str],
    include_now: bool,
) -> DataFrame:
    """Compute window sums for keys that fit in one task, as the running total minus the total at the window start."""
    key_window = Window.partitionBy(*keys).orderBy("_at")

    def build_sum_expr(window_sum: _WindowSum, name: str) -> Column:
        def sum_up_to(offset: int) -> Column:
            return coalesce_zero(
                F.sum(name).over(
                    key_window.rangeBetween(Window.unboundedPreceding, offset)
                )
            )

        running_total = sum_up_to(0 if include_now else -1)
        return (
            running_total
            if window_sum.window is None
            else running_total - sum_up_to(-(window_sum.window // MICROSECOND))
        )

    return (
        df.withColumns(
            {
                name: expr(window_sum.contribution)
                for window_sum, name in window_sums.items()
            }
        )
        .withColumn("_at", to_micros(col(time_col)))
        .withColumns(
            {
                name: build_sum_expr(window_sum, name)
                for window_sum, name in window_sums.items()
            }
        )
        .drop("_at")
    )


def _to_delta_events(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window_sums: dict[_WindowSum, str],
    include_now: bool,
    tie_order: Column,
) -> DataFrame:
    """Explode rows into delta events whose running sum equals the window sum, so a timeline can be split anywhere.

    Each row emits an add event at its timestamp, an expire event for each window length, and one read
    event that picks up the sums. ``_step`` orders events with the same timestamp.
    """
    expire_step, add_step, read_step = (0, 1, 2) if include_now else (0, 2, 1)
    window_lengths = sorted(
        {
            window_sum.window // MICROSECOND
            for window_sum in window_sums
            if window_sum.window is not None
        }
    )
    event_specs = [
        (add_step, 0),
        (read_step, 0),
        *((expire_step, length) for length in window_lengths),
    ]
    step, delay = col("_step"), col("_delay")

    def build_delta(window_sum: _WindowSum) -> Column:
        delta = when(step == add_step, expr(window_sum.contribution))
        if window_sum.window is None:
            return delta
        return delta.when(
            (step == expire_step) & (delay == window_sum.window // MICROSECOND),
            -expr(window_sum.contribution),
        )

    event_array = array(
        *(
            struct(lit(s).alias("_step"), lit(d).cast("long").alias("_delay"))
            for s, d in event_specs
        )
    )
    exploded_df = df.withColumn("_spread", tie_order).select("*", inline(event_array))
    return exploded_df.select(
        *keys,
        (col(time_col) + interval(MICROSECOND) * delay).alias("_at"),
        step,
        "_spread",
        when(step == read_step, struct(*df.columns)).alias("_row"),
        *(
            build_delta(window_sum).alias(name)
            for window_sum, name in window_sums.items()
        ),
    )
