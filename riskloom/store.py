"""Materialize feature views into snapshots and retrieve features for an entity DataFrame."""

import copy
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, when

from riskloom.definitions import (
    Catalog,
    DefinitionError,
    FeatureService,
    FeatureView,
    JoinedView,
    View,
)
from riskloom.functions.numbers import is_true
from riskloom.functions.times import subtract_or_none, timestamp_lit, naive_utc, within
from riskloom.operators.colocated import colocated_lookup
from riskloom.operators.lookup import (
    lookup,
    merge_by_key,
    null_safe_semi_join,
    shuffled,
    union_by_name,
    null_safe_anti_join,
)
from riskloom.operators.point_in_time import HistorySpec, point_in_time_join
from riskloom.operators.versions import upsert_snapshot, settled
from riskloom.schema import (
    SchemaError,
    conform_to_schema,
    require_columns,
    with_comments,
)
from riskloom.session import run_concurrently
from riskloom.sources.appends import (
    AppendOnlyTable,
    TimePartition,
    get_last_batch_number,
)
from riskloom.sources.deliveries import ingest_new_files
from riskloom.sources.snapshots import Snapshot


def is_fresh(event_time: Column, ttl: timedelta | None, now: datetime) -> Column:
    """Return whether a value is at most ``ttl`` old, or null if ``event_time`` is null."""
    return (
        when(event_time.isNotNull(), True)
        if ttl is None
        else event_time >= timestamp_lit(now - ttl)
    )


class FeatureStore:
    """Materializes a catalog's features and serves them in bulk.

    Snapshots (one row per entity) and pushed rows are stored under ``folder``. A view is served from its snapshot
    plus any rows pushed since, or from the latest rows of its full history if it has no snapshot. If ``namespace``
    names a namespace in the Spark catalog, each snapshot is also copied to a bucketed table there, so that lookups
    can join it without shuffling it.
    """

    def __init__(
        self,
        spark: SparkSession,
        catalog: Catalog,
        folder: str | None = None,
        namespace: str | None = None,
    ):
        self.spark = spark
        self.catalog = catalog
        self.folder = folder
        self.namespace = namespace
        self._range: tuple[datetime | None, datetime | None] = (None, None)
        self._only_keys: Mapping[str, Sequence] = {}

    def within(self, start: datetime | None, end: datetime | None) -> "FeatureStore":
        """Return a copy of the store whose current values use only the events from ``start`` to ``end``.

        Its snapshots are stored separately, so they are never served in place of full-history snapshots.
        """
        scoped_store = copy.copy(self)
        scoped_store._range = (start and naive_utc(start), end and naive_utc(end))
        return scoped_store

    def snapshot_table(self, name: str) -> Snapshot:
        """Return the table that stores a view's snapshot."""
        range_dirs = [
            f"{prefix}-{time:%Y%m%dT%H%M%S.%f}"
            for prefix, time in zip(("from", "until"), self._range)
            if time
        ]
        return Snapshot(
            self.spark, self._path(*range_dirs, self.catalog.view(name).name)
        )

    def current(self, name: str) -> DataFrame:
        """Return the current rows that a view is served from."""
        view = self._view(name)
        if self.folder is not None and (table := self.snapshot_table(name)).exists():
            pushes = [] if any(self._range) else self._pushes_since(view, table.notes())
            df = table.read()
            if pushes:
                unchanged_df = null_safe_anti_join(
                    df, _select_entity_keys(view, pushes), view.entity.keys
                )
                df = union_by_name([unchanged_df, self._after_pushes(view, df, pushes)])
        elif isinstance(view, FeatureView) or any(self._range):
            df = view.snapshot(self.spark, *self._range)
        else:
            df = view.join(
                run_concurrently(
                    self.spark, lambda part: self.current(part.name), view.parts
                )
            )
        for key in self._only_keys.keys() & view.entity.keys:
            df = df.where(col(key).isin(self._only_keys[key]))
        return df

    def materialize(
        self, name: str, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Atomically replace a view's snapshot with the latest events from ``start`` to ``end``; see ``within``.

        Without a time range, a joined view also materializes its parts, which are used to rejoin pushed entities.
        """
        if start or end:
            return self.within(start, end).materialize(name)
        last_pushes = self._last_pushes(name)
        view = self._view(name)
        if isinstance(view, FeatureView) or any(self._range):
            df = view.snapshot(self.spark, *self._range)
        else:
            df = view.join(
                run_concurrently(
                    self.spark, lambda part: self.materialize(part.name), view.parts
                )
            )
        time_range = [bound and bound.isoformat() for bound in self._range]
        return self._store(
            view,
            df.withColumn("run_no", lit(1)),
            range=time_range,
            run_no=1,
            pushed=last_pushes,
        )

    def materialize_all(
        self, start: datetime | None, end: datetime | None, names: Sequence[str] = ()
    ) -> None:
        """Materialize the named views, or all online views, skipping any already stored for this closed range."""
        store = self.within(start, end)
        views = [*map(self.catalog.view, names)] or [
            view for view in self.catalog.views.values() if view.online
        ]
        pending_names = {
            view.name
            for view in views
            if end is None or not store.snapshot_table(view.name).exists()
        }
        if not (start or end):
            pending_names -= {
                part.name
                for view in views
                if isinstance(view, JoinedView)
                for part in view.parts
            }
        run_concurrently(self.spark, store.materialize, sorted(pending_names))

    def materialize_incremental(
        self, name: str, end: datetime, lookback: timedelta | None = None
    ) -> DataFrame:
        """Upsert into a view's snapshot the rows known as of ``end`` that no earlier run processed.

        A row is known once both its event time and its created time have passed, but it may still arrive after the
        run covering that time. For file sources, a checkpoint tracks new files, so late rows are merged regardless
        of their timestamps. For other sources, or files rewritten in place, events within ``lookback`` of the
        previous end time are reprocessed. Pushed rows are merged as well.

        ``run_no`` records which run wrote each row. The end time never decreases and is committed together with
        the rows, so an interrupted or repeated run is safe.
        """
        view = self.catalog.view(name)
        table = self.snapshot_table(name)
        if isinstance(view, JoinedView):
            return self._join_again(
                view,
                lambda part: self.materialize_incremental(part.name, end, lookback),
            )
        metadata = table.notes()
        last_end = metadata.get("end") and datetime.fromisoformat(metadata["end"])
        end = max(naive_utc(end), last_end or datetime.min)
        progress = {"end": end.isoformat(), "pushed": self._last_pushes(name)}
        new_dfs = self._pushes_since(view, metadata)

        # Ingest files before reading the source, so a file that arrives in between is still new to the next run.
        is_before_last_end = _is_known_as_of(view, last_end) if last_end else None
        if (files := view.source.deliveries(self.spark)) is not None:
            late_rows_table = ingest_new_files(
                files, f"{table.path}/deliveries", is_before_last_end
            )
            progress["delivered"] = late_rows_table.last()
            new_dfs.append(late_rows_table.batches(metadata.get("delivered", 0) + 1))
        if progress.items() <= metadata.items() and lookback is None:
            return table.read()

        is_new = ~is_before_last_end if last_end else lit(True)
        if last_end and lookback is not None:
            is_new |= within(col(view.event_time), subtract_or_none(last_end, lookback))
        new_dfs.append(
            view.source.read(self.spark).where(is_new & _is_known_as_of(view, end))
        )
        return self._merge(view, union_by_name(new_dfs), **progress)

    def repair(self, name: str, lookback: timedelta) -> DataFrame:
        """Upsert all events within ``lookback`` of an incremental snapshot's end time, regardless of created time.

        This is idempotent and leaves the end time unchanged. Pass ``timedelta.max`` to cover the full history.
        """
        view = self._view(name)
        if isinstance(view, JoinedView):
            return self._join_again(view, lambda part: self.repair(part.name, lookback))
        end = self._end_of(name)
        is_recent = within(col(view.event_time), subtract_or_none(end, lookback), end)
        return self._merge(view, view.source.read(self.spark).where(is_recent))

    def audit(self, name: str) -> DataFrame:
        """Return the entities that are stale or missing in an incremental snapshot, given history up to its end time.

        ``expected`` and ``stored`` hold the timestamps and tie-breaker of the history row and the snapshot row.
        ``stored`` is null if the entity is missing from the snapshot.
        """
        view = self._single(self._view(name), "audit")
        keys = view.entity.keys
        version = struct(*view.source.recency)
        history_df = view.source.read(self.spark).where(
            within(col(view.event_time), end=self._end_of(name))
        )
        expected_df = view.newest(history_df).select(*keys, version.alias("expected"))
        stored_df = (
            self.snapshot_table(name).read().select(*keys, version.alias("stored"))
        )
        return lookup(expected_df, stored_df, keys, match_nulls=True).where(
            "stored IS NULL OR stored < expected"
        )

    def push(self, name: str, df: DataFrame) -> None:
        """Append source rows to a view's history without writing anything else.

        The rows are served immediately, including by views that join this one, are visible to ``as_of``, and are
        merged into the snapshot by the next materialization. An older row never replaces a newer one. Pushes are
        idempotent, so an interrupted push can be retried.
        """
        view = self._single(self.catalog.view(name), "push to")
        table = self.pushed_table(name)
        required_columns = [*view.entity.keys, view.event_time]
        df = conform_to_schema(df, table.columns, "the pushed batch")
        if not df.where(
            " OR ".join(f"`{column}` IS NULL" for column in required_columns)
        ).isEmpty():
            raise SchemaError(
                f"a pushed row needs a value in each of {', '.join(required_columns)}"
            )
        new_df = table.unseen(
            df, list(dict.fromkeys([*required_columns, *view.source.recency]))
        )
        if not new_df.isEmpty():
            table.append(new_df.distinct())

    def pushed_table(self, name: str) -> AppendOnlyTable:
        """Return the table that stores a view's pushed rows, one batch per push."""
        view = self._single(self.catalog.view(name), "push to")
        month_partition = TimePartition("pushed_month", view.event_time, monthly=True)
        columns = dict(view.source.read(self.spark).dtypes)
        return AppendOnlyTable(
            self.spark, self._path("pushed", name), columns, month_partition
        )

    def _last_pushes(self, name: str) -> dict[str, int]:
        """Return the batch number of the last push to each part of a view."""
        parts = self.catalog.view(name).parts
        return {
            part.name: get_last_batch_number(
                self.spark, self._path("pushed", part.name)
            )
            for part in parts
        }

    def _pushes_since(self, view: View, notes: Mapping) -> list[DataFrame]:
        """Return the unmerged pushed rows of each part that has any, according to the snapshot metadata ``notes``."""
        last_merged = defaultdict(int, notes.get("pushed", {}))
        pending_names = [
            name
            for name, last_batch in self._last_pushes(view.name).items()
            if last_batch > last_merged[name]
        ]
        return [
            self.pushed_table(name).batches(last_merged[name] + 1)
            for name in pending_names
        ]

    def _after_pushes(
        self, view: View, snapshot_df: DataFrame, pushes: Sequence[DataFrame]
    ) -> DataFrame:
        """Return the current rows of the pushed entities only. For a joined view, rejoin them from its parts."""
        keys = view.entity.keys
        if isinstance(view, FeatureView):
            return settled(
                snapshot_df, view.typed(pushes[0]), keys, view.source.recency
            )
        return view.join(
            [
                null_safe_semi_join(
                    self.current(part.name), _select_entity_keys(view, pushes), keys
                )
                for part in view.parts
            ]
        )

    def _merge(self, view: FeatureView, updates_df: DataFrame, **progress) -> DataFrame:
        """Upsert source rows into a view's snapshot and write the result as its next version."""
        table = self.snapshot_table(view.name)
        metadata = table.notes()
        run_no = metadata.get("run_no", 0) + 1
        updates_df = view.typed(updates_df).withColumn("run_no", lit(run_no))
        keys = view.entity.keys
        recency = view.source.recency
        merged_df = (
            upsert_snapshot(table.read(), updates_df, keys, recency)
            if table.exists()
            else view.newest(updates_df)
        )
        return self._store(view, merged_df, **metadata | progress | {"run_no": run_no})

    def _join_again(
        self, view: JoinedView, refresh_part: Callable[[FeatureView], DataFrame]
    ) -> DataFrame:
        """Refresh the snapshots of a view's parts, and rejoin them if any has changed since the last join."""
        table = self.snapshot_table(view.name)
        last_pushes = {}
        part_dfs = run_concurrently(self.spark, refresh_part, view.parts)
        part_tables = [self.snapshot_table(part.name) for part in view.parts]
        if (
            stamps := [part_table.stamp() for part_table in part_tables]
        ) == table.notes().get("parts"):
            return table.read()
        for part_table in part_tables:
            last_pushes |= part_table.notes()["pushed"]
        return self._store(
            view,
            view.join(part_dfs, greatest="run_no"),
            parts=stamps,
            pushed=last_pushes,
        )

    def _store(self, view: View, df: DataFrame, **notes) -> DataFrame:
        snapshot_df = self.snapshot_table(view.name).replace(
            with_comments(df, view.meanings), **notes
        )
        if bucketed_table := self._bucketed_name(view):
            num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            keys = view.entity.keys
            writer = (
                snapshot_df.repartition(num_buckets, *keys)
                .write.bucketBy(num_buckets, *keys)
                .sortBy(*keys)
            )
            writer.saveAsTable(bucketed_table, format="parquet")
        return snapshot_df

    def _end_of(self, name: str) -> datetime:
        if not (end := self.snapshot_table(name).notes().get("end")):
            raise ValueError(
                f"the snapshot of {name} has no end; materialize it incrementally first"
            )
        return datetime.fromisoformat(end)

    def _path(self, *segments: str) -> str:
        if self.folder is None:
            raise ValueError(
                "this store has no folder to keep snapshots and pushed rows in"
            )
        return "/".join([self.folder, *segments])

    @staticmethod
    def _single(view: View, action: str) -> FeatureView:
        if not isinstance(view, FeatureView):
            raise DefinitionError(f"{view.name} joins other views; {action} those")
        return view

    def _view(self, name: str) -> View:
        """Return a view with its sources extended to include pushed rows."""
        view = self.catalog.view(name)
        if isinstance(view, JoinedView):
            return replace(view, parts=[self._view(part.name) for part in view.parts])
        if self.folder is not None and self._last_pushes(name)[name]:
            return replace(view, source=view.source.extended(self.pushed_table(name)))
        return view

    def _bucketed_name(self, view: View) -> str | None:
        """Return the catalog table name for the bucketed copy of a view's current snapshot, if applicable."""
        if (
            self.namespace
            and self.folder
            and not any(self._range)
            and not self._only_keys
        ):
            table = self.snapshot_table(view.name)
            return (
                f"{self.namespace}.{view.name}_v{table.version()}_{table.stamp()}"
                if table.exists()
                else None
            )
        return None

    def _lookup_in_buckets(
        self, spine: DataFrame, view: View, project: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Join the bucketed snapshot without shuffling it, then override the values of entities pushed since."""
        keys = view.entity.keys
        pushes = self._pushes_since(view, self.snapshot_table(view.name).notes())
        snapshot_df = self.spark.table(self._bucketed_name(view))
        joined_df = colocated_lookup(spine, project(snapshot_df), keys)
        if not pushes:
            return joined_df
        updates_df = project(self._after_pushes(view, snapshot_df, pushes))
        pushed_struct = col("_pushed")
        value_columns = [name for name in updates_df.columns if name not in keys]
        joined_df = lookup(
            joined_df,
            updates_df.select(*keys, struct(*value_columns).alias("_pushed")),
            keys,
        )
        overrides = {
            name: when(pushed_struct.isNull(), col(name)).otherwise(pushed_struct[name])
            for name in value_columns
        }
        return joined_df.withColumns(overrides).drop("_pushed")

    def latest(
        self,
        spine: DataFrame,
        features: Sequence[str],
        full_names: bool = False,
        fresh_at: datetime | None = None,
        found: str | None = None,
    ) -> DataFrame:
        """Add current ``view:feature`` values to each row of a table or stream. Unmatched keys get nulls.

        ``full_names`` names the columns ``view__feature``. With ``fresh_at``, values that have expired by that
        time are returned as null. ``found`` names a boolean column that is true if every view had a matching row.
        A view's join key may be a feature of a view listed before it, such as a claim's provider.
        """
        output_names = self._column_names(spine, features, full_names)

        def select_features(
            view: View, feature_names: Sequence[str], df: DataFrame
        ) -> DataFrame:
            if fresh_at is not None:
                df = df.where(is_fresh(col(view.event_time), view.ttl, fresh_at))
            feature_exprs = [
                f"`{feature}` AS `{output_names[f'{view.name}:{feature}']}`"
                for feature in feature_names
            ]
            return df.selectExpr(
                *view.entity.keys, *feature_exprs, f"true AS `_in_{view.name}`"
            )

        projections_by_keys = defaultdict(list)
        match_flags = []
        for view, feature_names in self.catalog.by_view(features):
            projections_by_keys[view.entity.keys].append(
                (view, partial(select_features, view, feature_names))
            )
            match_flags.append(f"`_in_{view.name}`")

        result_df = spine
        for keys, projections in projections_by_keys.items():
            require_columns(result_df.columns, keys, "the entity table")
            bucketed_table = (
                len(projections) == 1
                and not spine.isStreaming
                and self._bucketed_name(projections[0][0])
            )
            if bucketed_table and self.spark.catalog.tableExists(bucketed_table):
                result_df = self._lookup_in_buckets(result_df, *projections[0])
            else:
                snapshot_df = merge_by_key(
                    [project(self.current(view.name)) for view, project in projections],
                    keys,
                )
                # Broadcasting only helps for small streaming micro-batches or a snapshot filtered to a few keys.
                may_broadcast = spine.isStreaming or self._only_keys.keys() >= set(keys)
                result_df = lookup(
                    result_df,
                    snapshot_df if may_broadcast else shuffled(snapshot_df),
                    keys,
                )
        found_flag = (
            [is_true(expr(" AND ".join(match_flags))).alias(found)] if found else []
        )
        return result_df.select(*spine.columns, *found_flag, *output_names.values())

    def as_of(
        self,
        spine: DataFrame,
        time: str,
        features: Sequence[str],
        full_names: bool = False,
        ttls: Mapping[str, timedelta | None] | None = None,
    ) -> DataFrame:
        """Add point-in-time correct ``view:feature`` values as of each row's ``time``, for training.

        ``ttls`` overrides the TTL per view. Each part of a joined view is joined against its own
        history, so that no value leaks from after the row's time.
        """
        output_names = self._column_names(spine, features, full_names)
        histories_by_keys = defaultdict(list)
        for view, feature_names in self.catalog.by_view(features):
            ttl = (ttls or {}).get(view.name, view.ttl)
            for part in self._view(view.name).parts:
                if aliases := {
                    name: output_names[f"{view.name}:{name}"]
                    for name in feature_names
                    if name in part.features
                }:
                    if not part.source.has_history:
                        raise DefinitionError(
                            f"the source of {part.name} keeps no history"
                        )
                    history_df = part.typed(part.source.read(self.spark))
                    histories_by_keys[view.entity.keys].append(
                        HistorySpec(
                            history_df, [*aliases], ttl, aliases, part.source.recency
                        )
                    )

        result_df = spine
        for keys, histories in histories_by_keys.items():
            require_columns(result_df.columns, keys, "the entity table")
            planning_df = spine if set(keys) <= set(spine.columns) else result_df
            result_df = point_in_time_join(
                result_df, keys, time, histories, planning_df
            )
        return result_df.select(*spine.columns, *output_names.values())

    def serve(
        self,
        service: str | FeatureService,
        requests: DataFrame,
        context: Mapping | None = None,
        time: str | None = None,
    ) -> DataFrame:
        """Add a service's stored and on-demand features to each request.

        Request inputs come from the columns of ``requests``, or from one ``context`` shared by all rows. If
        ``time`` names a column, stored features are retrieved as of that time instead of at their current values.
        """
        service = self.catalog.service(service) if isinstance(service, str) else service
        required_features = [
            *service.features,
            *(
                name
                for transform in service.transforms
                for name in transform.feature_inputs
            ),
        ]
        df = (
            self.as_of(requests, time, required_features)
            if time
            else self.latest(requests, required_features)
        )
        for transform in service.transforms:
            df = transform.apply(
                df if context is None else transform.with_context(df, context)
            )
        stored_columns = self._column_names(requests, service.features, False).values()
        return df.select(
            *requests.columns,
            *stored_columns,
            *(name for t in service.transforms for name in t.outputs),
        )

    def fetch(
        self, features: str | Sequence[str], entities: Sequence[Mapping]
    ) -> DataFrame:
        """Retrieve a named service or a ``view:feature`` list for a few entities, given as dicts of keys and inputs.

        The keys are pushed down as scan filters, so only these entities' rows are read and joined. A field that is
        missing from some entities is null for them.
        """
        fields = dict.fromkeys(field for entity in entities for field in entity)
        spine = pa.table(
            {field: [entity.get(field) for entity in entities] for field in fields}
        )
        scoped_store = copy.copy(self)
        scoped_store._only_keys = spine.to_pydict()
        service = (
            features
            if isinstance(features, str)
            else FeatureService("listed", features)
        )
        return scoped_store.serve(service, self.spark.createDataFrame(spine))

    def _column_names(
        self, spine: DataFrame, features: Sequence[str], full_names: bool
    ) -> dict[str, str]:
        output_names = {
            name: name.replace(":", "__") if full_names else name.partition(":")[2]
            for name in features
        }
        if duplicates := [
            name
            for name, count in Counter([*spine.columns, *output_names.values()]).items()
            if count > 1
        ]:
            raise DefinitionError(
                f"{', '.join(duplicates)} would name more than one column; ask for full names"
            )
        return output_names


def _select_entity_keys(view: View, pushes: Sequence[DataFrame]) -> DataFrame:
    return union_by_name(df.select(*view.entity.keys) for df in pushes)


def _is_known_as_of(view: FeatureView, cutoff: datetime) -> Column:
    has_occurred = col(view.event_time) <= timestamp_lit(cutoff)
    if view.source.created_time is None:
        return has_occurred
    created_time = col(view.source.created_time)
    return has_occurred & (
        created_time.isNull() | (created_time <= timestamp_lit(cutoff))
    )
