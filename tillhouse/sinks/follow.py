"""Incremental refresh of tables derived from another stored table.

Each refresh processes the rows added to and removed from the source since the last run, and commits
the processed source version together with its output. Refreshes are therefore idempotent: they can
run after every batch, repeatedly, or after a failure without double counting.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    collect_set,
    explode,
    lit,
    make_dt_interval,
    sequence,
    split,
    to_date,
    when,
)

from tillhouse.functions.aggregates import total
from tillhouse.functions.conditions import any_of
from tillhouse.operators.joins import lookup_join
from tillhouse.sinks.table import SIGN, Table, get_partition_label
from tillhouse.workspace import materialize_with_metrics, materialization_scope

SOURCE_VERSION = "source_version"

Transform = Callable[[DataFrame], DataFrame]


@materialization_scope()
def refresh_totals(
    totals: Table,
    source: Table,
    prepare_facts: Transform,
    keys: Sequence[str],
    count_column: str,
    sums: Mapping[str, Column],
) -> None:
    """Incrementally update ``count_column`` and ``sums`` per group to the current version of ``source``.

    ``prepare_facts`` filters source rows and adds the ``keys``. Rows removed from the source are subtracted,
    only groups whose measures change are updated, and empty groups are dropped.
    """
    applied_version = totals.bookmark(SOURCE_VERSION, 0)
    latest_version = source.version().number
    if applied_version == latest_version:
        return
    is_insert = col(SIGN) > 0
    signed_sums = [
        total(when(is_insert, value).otherwise(-value)).alias(name)
        for name, value in sums.items()
    ]
    deltas = (
        prepare_facts(source.changes(applied_version, latest_version))
        .groupBy(*keys)
        .agg(F.sum(SIGN).alias(count_column), *signed_sums)
    )
    if not applied_version:
        totals.replace(deltas, **{SOURCE_VERSION: latest_version})
        return
    measures = [count_column, *sums]
    deltas = deltas.filter(any_of(f"{name} != 0" for name in measures))
    deltas, metrics = materialize_with_metrics(
        deltas, "moves", partitions=collect_set(totals.partition_label())
    )
    updated_totals = (
        totals.read(partitions=metrics["partitions"])
        .unionByName(deltas)
        .groupBy(*keys)
        .agg(*[F.sum(name).alias(name) for name in measures])
        .filter(col(count_column) > 0)
    )
    totals.append(
        updated_totals,
        replacing=metrics["partitions"],
        **{SOURCE_VERSION: latest_version},
    )


@dataclass(frozen=True)
class IntervalSpec:
    """Maps each summary row to a time interval of one entity's source rows, such as a session of customer events.

    ``owner`` is the entity key column in both tables. ``moment`` is the source's event time column, and ``begins``
    and ``ends`` hold a summary row's first and last event times. A new row can extend an interval within
    ``reach_minutes`` of it; if that is None, all rows of an entity form one interval.
    """

    owner: str
    moment: str
    begins: str
    ends: str
    reach_minutes: int | None = None

    @property
    def partition(self) -> str:
        """SQL expression that partitions the summary by each interval's start and end dates."""
        return f"concat(date({self.begins}), '_', date({self.ends}))"


def refresh_daily_partitions(
    derived: Table, source: Table, transform: Transform, lookahead_days: int = 0
) -> None:
    """Recompute the ``derived`` partitions affected by changes to ``source``, reading only the days they need.

    Both tables are partitioned by day. Each derived partition depends on the same day in the source and
    the following ``lookahead_days`` days.
    """
    applied_version = derived.bookmark(SOURCE_VERSION, 0)
    latest_version = source.version()
    if applied_version == latest_version.number:
        return
    if not applied_version:
        derived.replace(
            transform(source.read(latest_version.number)),
            **{SOURCE_VERSION: latest_version.number},
        )
        return
    changed_days = set(
        map(
            get_partition_label,
            set(latest_version.folders) ^ set(source.version(applied_version).folders),
        )
    )
    affected_days = _expand_days(changed_days, range(-lookahead_days, 0))
    rows = transform(
        source.read(
            latest_version.number,
            _expand_days(affected_days, range(1, lookahead_days + 1)),
        )
    )
    rows = rows.filter(
        array_contains(
            split(lit(" ".join(affected_days)), " "), derived.partition_label()
        )
    )
    derived.append(
        rows, replacing=affected_days, **{SOURCE_VERSION: latest_version.number}
    )


@materialization_scope()
def refresh_summary(
    summary: Table, source: Table, summarise: Transform, spec: IntervalSpec
) -> None:
    """Incrementally refresh a summary of ``source`` whose rows can span any number of days.

    The source is partitioned by the date of ``spec.moment``, and the summary by ``spec.partition``.
    Only intervals that a change can affect are recomputed with ``summarise``, and only their days are read.
    """
    applied_version = summary.bookmark(SOURCE_VERSION, 0)
    latest_version = source.version()
    if applied_version == latest_version.number:
        return
    if not applied_version:
        summary.replace(
            summarise(source.read(latest_version.number)),
            **{SOURCE_VERSION: latest_version.number},
        )
        return
    key, event_time = spec.owner, col(spec.moment)
    max_gap = make_dt_interval(mins=lit(spec.reach_minutes or 0))
    affected_key_days = source.changes(applied_version, latest_version.number).select(
        key, _explode_date_range(event_time - max_gap, event_time + max_gap)
    )
    affected_key_days, change_metrics = materialize_with_metrics(
        affected_key_days.dropna().distinct(),
        "touched-days",
        days=collect_set(col("_day").cast("string")),
        least=F.min(key),
        greatest=F.max(key),
    )
    stale = _find_affected_intervals(
        summary,
        spec,
        affected_key_days,
        change_metrics["days"],
        col(key).between(change_metrics["least"], change_metrics["greatest"]),
    )
    stale, stale_metrics = materialize_with_metrics(
        stale, "stale-stretches", partitions=collect_set(summary.partition_label())
    )

    days = [
        day
        for day in map(get_partition_label, latest_version.folders)
        if any(
            _partition_covers_day(partition, day)
            for partition in stale_metrics["partitions"]
        )
    ]
    rows = source.read(
        latest_version.number, {*days, *change_metrics["days"]}
    ).withColumn("_day", to_date(event_time))
    rows = lookup_join(
        rows,
        _get_recompute_ranges(affected_key_days, stale, spec),
        [key, "_day"],
        "inner",
    )
    recomputed = summarise(
        rows.filter(
            col("_whole")
            | (event_time <= col("_until"))
            | (event_time >= col("_since"))
        )
    )
    unchanged = summary.read(partitions=stale_metrics["partitions"]).join(
        stale, [key, spec.begins], "left_anti"
    )
    summary.append(
        recomputed.unionByName(unchanged),
        replacing=stale_metrics["partitions"],
        **{SOURCE_VERSION: latest_version.number},
    )


def _find_affected_intervals(
    summary: Table,
    spec: IntervalSpec,
    affected_key_days: DataFrame,
    days: list[str],
    key_range_filter: Column,
) -> DataFrame:
    """Return the stored intervals that ``affected_key_days`` can change. ``key_range_filter`` enables file skipping."""
    columns = key, start, end = spec.owner, spec.begins, spec.ends
    if spec.reach_minutes is None:
        return (
            summary.read()
            .filter(key_range_filter)
            .select(*columns)
            .join(affected_key_days, key, "left_semi")
        )
    all_partitions = set(map(get_partition_label, summary.version().folders))
    partitions = {
        partition
        for partition in all_partitions
        if any(_partition_covers_day(partition, day) for day in days)
    }
    by_day = (
        summary.read(partitions=partitions)
        .filter(key_range_filter)
        .select(*columns, _explode_date_range(col(start), col(end)))
    )
    return (
        by_day.join(affected_key_days, [key, "_day"], "left_semi")
        .select(*columns)
        .distinct()
    )


def _get_recompute_ranges(
    affected_key_days: DataFrame, stale: DataFrame, spec: IntervalSpec
) -> DataFrame:
    """Return the ranges to reread per key and day: the ``_whole`` day, or up to ``_until`` and from ``_since`` on."""
    start = col(spec.begins)
    end = col(spec.ends)
    day = col("_day")
    stale_ranges = stale.select("*", _explode_date_range(start, end)).select(
        spec.owner,
        day,
        lit(spec.reach_minutes is None).alias("_whole"),
        when(to_date(start) < day, end).alias("_until"),
        when(to_date(end) > day, start).alias("_since"),
    )
    ranges = stale_ranges.unionByName(
        affected_key_days.withColumn("_whole", lit(True)), allowMissingColumns=True
    )
    return ranges.groupBy(spec.owner, "_day").agg(
        bool_or("_whole").alias("_whole"),
        F.max("_until").alias("_until"),
        F.min("_since").alias("_since"),
    )


def _explode_date_range(start: Column, end: Column) -> Column:
    return explode(sequence(to_date(start), to_date(end))).alias("_day")


def _partition_covers_day(partition: str, day: str) -> bool:
    start, _, end = partition.partition("_")
    return start <= day <= end


def _expand_days(days: set[str], offsets: range) -> set[str]:
    ordinals = (
        date.fromisoformat(day).toordinal() + offset
        for offset in offsets
        for day in days
    )
    return days | {
        str(date.fromordinal(ordinal))
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }
