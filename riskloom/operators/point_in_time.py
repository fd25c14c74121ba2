"""Point-in-time (as-of) join for building training sets."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from riskloom.functions.times import interval
from riskloom.operators.lookup import union_by_name
from riskloom.operators.timeline import (
    POSITION_COLUMNS,
    Slicing,
    with_running_max,
    tiebreak_hash,
)
from riskloom.operators.versions import RECENCY_COLUMNS


@dataclass(frozen=True)
class HistorySpec:
    """An entity's version history and the feature columns to retrieve from it.

    The first ``recency`` column is the event time; the rest are tiebreakers. A version is valid
    for ``ttl`` after its event time (inclusive), or until it is superseded if there is no ``ttl``.
    """

    versions: DataFrame
    features: Sequence[str]
    ttl: timedelta | None = None
    renamed: Mapping[str, str] = field(default_factory=dict)
    recency: Sequence[str] = RECENCY_COLUMNS

    def entries(self, keys: Sequence[str], version_col: str) -> DataFrame:
        """Convert the versions to timeline entries, each packed in a struct that sorts by recency."""
        version = struct(*dict.fromkeys([*self.recency, *self.features]))
        position = _position(
            self.recency[0], is_spine=False, tie_order=F.hash(*self.recency)
        )
        return self.versions.dropna(subset=list(keys)).select(
            *keys, *position, version.alias(version_col)
        )

    def valid_features(self, version_col: str, time: str) -> list[Column]:
        """Extract the feature columns from a version struct, or nulls if it has expired by ``time``."""
        version = col(version_col)
        if self.ttl is not None:
            version = when(
                version[self.recency[0]] >= col(time) - interval(self.ttl), version
            )
        return [
            version[name].alias(self.renamed.get(name, name)) for name in self.features
        ]


def point_in_time_join(
    spine: DataFrame,
    keys: Sequence[str],
    time: str,
    histories: Sequence[HistorySpec],
    outline: DataFrame | None = None,
    slicing: Slicing | None = None,
) -> DataFrame:
    """Join each spine row to the features of each history's latest version that is valid at the row's timestamp.

    Every spine row is returned exactly once. Features are null if there is no valid version, and a null in
    the selected version is not filled from an older one.

    Spine rows and versions are unioned into one sorted timeline per key, and the latest version is
    forward-filled. This needs one shuffle for all histories and avoids the row explosion of a range join.
    Hot keys are detected by scanning the spine; if it is expensive to compute, pass its raw source
    table as ``outline`` to scan that instead. Several operations on the same key can share a ``slicing``
    planned on their combined timelines.
    """
    outline = spine if outline is None else outline
    histories_by_col = {
        f"_version{index}": history for index, history in enumerate(histories)
    }
    versions = union_by_name(
        history.entries(keys, name) for name, history in histories_by_col.items()
    )

    position = _position(time, is_spine=True, tie_order=tiebreak_hash(spine, outline))
    payload_cols = [name for name in spine.columns if name not in (*keys, time)]
    timeline = union_by_name(
        [spine.select(*keys, *position, struct(*payload_cols).alias("_row")), versions]
    )
    slicing = slicing or Slicing.plan(
        union_by_name([outline.select(*keys, *position), versions]),
        keys,
        POSITION_COLUMNS,
    )
    filled_df = with_running_max(
        timeline,
        slicing,
        {name: name for name in histories_by_col},
        contributors=versions,
    )

    features = [
        column
        for name, history in histories_by_col.items()
        for column in history.valid_features(name, time)
    ]
    unpacked_df = filled_df.where("_step = 1").select(
        *keys, col("_at").alias(time), "_row.*", *histories_by_col
    )
    return unpacked_df.select(*spine.columns, *features)


def point_in_time_timeline(
    spine: DataFrame, key: str, time: str, history: HistorySpec
) -> DataFrame:
    """Build the timeline entries of a point-in-time join, for planning a ``Slicing``."""
    position = _position(time, is_spine=True, tie_order=tiebreak_hash(spine, spine))
    return union_by_name(
        [spine.select(key, *position), history.entries([key], "_version")]
    )


def _position(time: str, is_spine: bool, tie_order: Column) -> list[Column]:
    """Build the timeline sort columns. At equal timestamps versions sort first, so they are visible to spine rows."""
    return [
        value.alias(name)
        for name, value in zip(
            POSITION_COLUMNS, (col(time), lit(int(is_spine)), tie_order)
        )
    ]
