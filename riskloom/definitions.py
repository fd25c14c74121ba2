"""Feature store definitions: entities, feature views and feature services."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom.functions.times import within
from riskloom.operators.transforms import Transform
from riskloom.operators.versions import newest
from riskloom.schema import ColumnTypes, conform_to_schema
from riskloom.sources.batch import Source


class DefinitionError(ValueError):
    """Raised when a view, feature, group or service is unknown, or when feature names are ambiguous."""


@dataclass(frozen=True)
class Entity:
    """A business object that features describe, identified by its join keys."""

    name: str
    keys: tuple[str, ...]
    description: str = ""


@dataclass(frozen=True)
class FeatureView:
    """A set of typed, timestamped features for an entity.

    ``derive`` computes features that are not stored in the source. ``ttl`` is how long a value stays
    valid after its event time. Only ``online`` views are included when all views are materialized.
    ``meanings`` holds the feature descriptions, which are stored as column comments in snapshots.
    """

    name: str
    entity: Entity
    source: Source
    features: ColumnTypes
    ttl: timedelta | None = None
    derive: Callable[[DataFrame], DataFrame] | None = None
    online: bool = True
    tags: Mapping[str, str] = field(default_factory=dict)
    description: str = ""
    meanings: Mapping[str, str] = field(default_factory=dict)

    @property
    def event_time(self) -> str:
        return self.source.event_time

    @property
    def parts(self) -> Sequence["FeatureView"]:
        """The underlying views that store this view's history."""
        return (self,)

    def typed(self, df: DataFrame) -> DataFrame:
        """Conform source rows to the view's schema of keys, timestamps and features. Raise if a feature is missing."""
        derived_df = self.derive(df) if self.derive else df
        return conform_to_schema(
            derived_df,
            self.features,
            f"the source of {self.name}",
            [*self.entity.keys, *self.source.recency],
        )

    def newest(self, df: DataFrame) -> DataFrame:
        """Return the latest record for each entity."""
        return newest(df, self.entity.keys, self.source.recency)

    def snapshot(
        self,
        spark: SparkSession,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Return each entity's latest features from events between ``start`` and ``end``, inclusive."""
        events_df = self.source.read(spark).where(
            within(col(self.event_time), start, end)
        )
        return self.typed(self.newest(events_df))


@dataclass(frozen=True)
class JoinedView:
    """Several views of one entity denormalized into a wide view, so that serving needs only one lookup.

    The parts are inner-joined on the entity keys, and timestamps come from the first part.
    """

    name: str
    parts: Sequence[FeatureView]
    ttl: timedelta | None = None
    online: bool = True
    tags: Mapping[str, str] = field(default_factory=dict)
    description: str = ""

    @property
    def entity(self) -> Entity:
        return self.parts[0].entity

    @property
    def event_time(self) -> str:
        return self.parts[0].event_time

    @property
    def features(self) -> ColumnTypes:
        return {
            name: dtype for part in self.parts for name, dtype in part.features.items()
        }

    @property
    def meanings(self) -> Mapping[str, str]:
        return {
            name: description
            for part in self.parts
            for name, description in part.meanings.items()
        }

    def snapshot(
        self,
        spark: SparkSession,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Return the latest features of entities whose first part has an event in range. Other parts are bounded only by ``end``."""
        first_part, *other_parts = self.parts
        return self.join(
            [
                first_part.snapshot(spark, start, end),
                *(part.snapshot(spark, end=end) for part in other_parts),
            ]
        )

    def join(
        self, snapshots: Sequence[DataFrame], greatest: str | None = None
    ) -> DataFrame:
        """Join one snapshot per part. ``greatest`` names a shared column whose maximum across the snapshots is kept."""
        first_part = self.parts[0]
        join_keys = list(self.entity.keys)
        shared_cols = [greatest] if greatest else []
        created_cols = (
            [col(first_part.source.created_time).alias("created_timestamp")]
            if first_part.source.created_time
            else []
        )
        joined_df = snapshots[0].select(
            *join_keys,
            self.event_time,
            *created_cols,
            *first_part.features,
            *shared_cols,
        )
        for part, snapshot_df in zip(self.parts[1:], snapshots[1:]):
            aliased_cols = [col(name).alias("_rival") for name in shared_cols]
            joined_df = joined_df.join(
                snapshot_df.select(*join_keys, *part.features, *aliased_cols), join_keys
            )
            if greatest:
                other_cols = [
                    name
                    for name in joined_df.columns
                    if name not in (greatest, "_rival")
                ]
                joined_df = joined_df.select(
                    *other_cols, F.greatest(greatest, "_rival").alias(greatest)
                )
        return joined_df


View = FeatureView | JoinedView


def feature_refs(view_name: str, features: Iterable[str]) -> tuple[str, ...]:
    """Build the ``view:feature`` references used by lookups and services."""
    return tuple(f"{view_name}:{feature}" for feature in features)


@dataclass(frozen=True)
class FeatureService:
    """A named set of ``view:feature`` references and request-time transforms."""

    name: str
    features: Sequence[str]
    transforms: Sequence[Transform] = ()
    tags: Mapping[str, str] = field(default_factory=dict)
    description: str = ""


def get_definition(definitions: Mapping, name: str, kind: str):
    """Look up a definition by name. If it is unknown, raise ``DefinitionError`` listing the valid names."""
    if name not in definitions:
        raise DefinitionError(
            f"unknown {kind} {name!r}; choose from {', '.join(definitions)}"
        )
    return definitions[name]


class Catalog:
    """Registry of feature views and services, keyed by name."""

    def __init__(self, views: Iterable[View], services: Iterable[FeatureService] = ()):
        self.views = {view.name: view for view in views}
        self.services = {service.name: service for service in services}
        for service in self.services.values():
            self.by_view(service.features)

    def view(self, name: str) -> View:
        return get_definition(self.views, name, "view")

    def service(self, name: str) -> FeatureService:
        return get_definition(self.services, name, "service")

    def by_view(self, features: Iterable[str]) -> list[tuple[View, list[str]]]:
        """Validate ``view:feature`` references and group them by view."""
        features_by_view: dict[str, list[str]] = {}
        for feature_ref in dict.fromkeys(features):
            view_name, _, feature = feature_ref.partition(":")
            get_definition(
                self.view(view_name).features, feature, f"feature of {view_name}"
            )
            features_by_view.setdefault(view_name, []).append(feature)
        return [
            (self.views[view_name], feature_names)
            for view_name, feature_names in features_by_view.items()
        ]
