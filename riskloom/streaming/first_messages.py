"""Stateful stream deduplication that keeps the earliest message per id, even when batches are out of order."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_replace, timestamp_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riskloom.functions.times import from_micros, to_micros
from riskloom.operators.lookup import lookup
from riskloom.schema import to_ddl
from riskloom.streaming.messages import ARRIVAL_ORDER

RETRACTION_COLUMN = "withdrawn"

# Sequential ids that differ only in their last three digits share a state row, so a row holds at most 1,111 ids.
_NUMERIC_SUFFIX_PATTERN = r"[0-9]{1,3}\z"


@dataclass(frozen=True)
class StateExpiry:
    """Evicts an id from state once ``watermark`` reaches its message's ``column`` value, both in microseconds."""

    column: str
    watermark: int


def _deduplicate_batches(
    key: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sorted_batch = batch.sort_by([(name, "ascending") for name in ARRIVAL_ORDER])
        yield sorted_batch.take(
            np.unique(
                sorted_batch[key].dictionary_encode().indices.to_numpy(),
                return_index=True,
            )[1]
        )


def _deduplicate_with_state(
    held: Sequence[str],
    columns: Sequence[str],
    expiry: StateExpiry | None,
    _block: tuple,
    batches: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Deduplicate one id block against its state, which stores the ``held`` columns: id, arrival order and extras."""
    if state.hasTimedOut:
        state.remove()
        return

    def keep_earliest(*pdfs: pd.DataFrame | None) -> pd.DataFrame:
        return pd.concat(pdfs).sort_values([*ARRIVAL_ORDER]).drop_duplicates(held[0])

    def is_unexpired(entry: tuple) -> bool:
        return expiry is None or entry[-1] > expiry.watermark

    state_by_id = (
        {entry[0]: entry for entry in zip(*state.get) if is_unexpired(entry)}
        if state.exists
        else {}
    )
    incoming_pdf = reduce(keep_earliest, batches, None)[columns]
    entries = list(zip(*(incoming_pdf[name].tolist() for name in held)))
    is_earliest = [
        entry[0] not in state_by_id or entry[1:3] < state_by_id[entry[0]][1:3]
        for entry in entries
    ]
    superseded = [
        state_by_id[entry[0]]
        for entry in compress(entries, is_earliest)
        if entry[0] in state_by_id
    ]
    state_by_id |= {
        entry[0]: entry
        for entry in compress(entries, is_earliest)
        if is_unexpired(entry)
    }

    if not state_by_id:
        state.remove()
    elif any(is_earliest):
        state.update(tuple(map(list, zip(*state_by_id.values()))))
    if state_by_id and expiry:
        state.setTimeoutTimestamp(
            -(-max(entry[-1] for entry in state_by_id.values()) // 1000)
        )
    if any(is_earliest):
        yield incoming_pdf[is_earliest].assign(**{RETRACTION_COLUMN: False})
    if superseded:
        null_columns = {name: None for name in columns if name not in held}
        yield pd.DataFrame(superseded, columns=held).assign(
            **null_columns, **{RETRACTION_COLUMN: True}
        )


def deduplicate_messages(
    messages_df: DataFrame,
    key: str,
    retained_columns: Sequence[str],
    expiry: StateExpiry | None = None,
) -> DataFrame:
    """Return an append-mode stream of the first message per ``key`` in arrival order, with a ``withdrawn`` flag.

    The state stores each id's arrival order and ``retained_columns``, not its payload. Duplicates are dropped. If a
    batch contains an earlier message than the one already emitted, the emitted one is retracted: it is emitted again
    alongside its replacement, with ``withdrawn`` set and only the columns stored in state populated.

    Each task deduplicates locally before the shuffle, so a frequently repeated id does not cause skew. Adjacent
    sequential ids are then handled in one state function call; ids in any other format take one call each.
    """
    timestamp_columns = [
        name for name, dtype in messages_df.dtypes if dtype == "timestamp_ntz"
    ]
    micros_df = messages_df.withColumns(
        {name: to_micros(col(name)) for name in timestamp_columns}
    )
    columns = dict(micros_df.dtypes)
    state_columns = [
        key,
        *ARRIVAL_ORDER,
        *retained_columns,
        *([expiry.column] if expiry else []),
    ]
    locally_deduped_df = micros_df.mapInArrow(
        partial(_deduplicate_batches, key), to_ddl(columns)
    )
    if expiry:
        # Spark drops rows at or behind its watermark, so give every row an event time just ahead of it.
        synthetic_time = timestamp_micros(lit(expiry.watermark + 1_000_000))
        locally_deduped_df = locally_deduped_df.withColumn(
            "_clock", synthetic_time
        ).withWatermark("_clock", "1 second")
    deduped_df = (
        locally_deduped_df.withColumn(
            "_block", regexp_replace(key, _NUMERIC_SUFFIX_PATTERN, "")
        )
        .groupBy("_block")
        .applyInPandasWithState(
            partial(_deduplicate_with_state, state_columns, [*columns], expiry),
            outputStructType=to_ddl({**columns, RETRACTION_COLUMN: "boolean"}),
            stateStructType=to_ddl(
                {name: f"array<{columns[name]}>" for name in state_columns}
            ),
            outputMode="append",
            timeoutConf=(
                GroupStateTimeout.EventTimeTimeout
                if expiry
                else GroupStateTimeout.NoTimeout
            ),
        )
    )
    return deduped_df.withColumns(
        {name: from_micros(col(name)) for name in timestamp_columns}
    )


def drop_retracted(
    df: DataFrame, join_keys: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Drop retractions and the rows they retract. In-order input has no retractions, so the anti join is skipped."""
    emitted_df = df.where(~col(RETRACTION_COLUMN)).drop(RETRACTION_COLUMN)
    retractions_df = df.where(RETRACTION_COLUMN).select(*join_keys)
    return (
        emitted_df
        if retractions_df.isEmpty()
        else lookup(emitted_df, retractions_df, join_keys, "left_anti")
    )
