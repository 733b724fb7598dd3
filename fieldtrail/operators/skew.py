"""Skew-resistant joins and running aggregates for data with hot keys.

Adaptive query execution (AQE) splits a skewed join only if both inputs are plain shuffles and the
skewed partition is large in bytes. This module also handles joins to a just-computed aggregate, hot
keys that compress well, exploding joins of modest inputs, and windows over one oversized partition.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtrail.functions.clock import DAY, MINUTE, time_bucket
from fieldtrail.functions.syntax import identifier
from fieldtrail.operators.relational import (
    add_columns,
    join_null_safe,
    aggregate_by,
    union_all,
)
from fieldtrail.runtime.scratch import (
    cache_partitions,
    materialize,
    materialize_with_count,
)
from fieldtrail.runtime.settings import PAIRS_PER_TASK, SHUFFLE_PARTITIONS

MAX_TASKS_PER_PARTITION = 16
"""Upper bound on a join's task count, as a multiple of the session's shuffle partitions."""

_CELLS_PER_TASK = 4

# Use twice the maximum number of cells, so a bucket without hot keys stays below the cell size.
_BUCKETS_PER_PARTITION = 2 * _CELLS_PER_TASK * MAX_TASKS_PER_PARTITION


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting by a hash of ``salt_columns``.

    A lookup row is replicated only for the salts that occur with its key, so small groups add no
    overhead. The join is null-safe.
    """
    salt = f"pmod(xxhash64({', '.join(salt_columns)}), {SHUFFLE_PARTITIONS.get(df.sparkSession)})"
    salted_df = add_columns(df, _salt=salt)
    replicated_df = join_null_safe(
        salted_df.select(*keys, "_salt").distinct(), lookup_df, keys
    )
    return join_null_safe(salted_df, replicated_df, [*keys, "_salt"], "left").drop(
        "_salt"
    )


@dataclass(frozen=True)
class SaltingPlan:
    """The salting and partitioning strategy for a join.

    ``hot_keys`` holds the join key and the number of salts per side, ``left_slices`` and
    ``right_slices``. Each row of a hot key is assigned one salt on its own side and replicated for
    every salt on the other side. A *cell* is one combination of key, left salt and right salt.
    """

    key: str
    hot_keys: DataFrame | None = None
    tasks: int | None = None

    def on(self, key: str) -> SaltingPlan:
        """Return the same plan with the join key renamed to ``key``."""
        hot_keys = self.hot_keys and self.hot_keys.withColumnRenamed(self.key, key)
        return SaltingPlan(key, hot_keys, self.tasks)

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Join both sides on the key. Only plans from `plan_lookup` support left joins."""
        join_keys = [self.key]
        if self.hot_keys is not None:
            left, right = self._cut(left, "left", "right"), self._cut(
                right, "right", "left"
            )
            join_keys += ["_left_slice", "_right_slice"]
        if self.tasks is not None:
            # Fix the partition count so AQE cannot coalesce small inputs that have a large output.
            left, right = (
                df.repartition(self.tasks, *join_keys) for df in (left, right)
            )
        return left.join(right, join_keys, how).drop(*join_keys[1:])

    def _cut(self, df: DataFrame, side: str, other_side: str) -> DataFrame:
        columns = [identifier(name) for name in df.columns]
        return df.join(F.broadcast(self.hot_keys), self.key, "left").selectExpr(
            *columns,
            f"pmod(hash({', '.join(columns)}), coalesce({side}_slices, 1)) AS _{side}_slice",
            f"explode(sequence(0, coalesce({other_side}_slices, 1) - 1)) AS _{other_side}_slice",
        )


class PartitionedTable:
    """A materialized table that is shuffled once and reused across joins on ``key``.

    ``count`` is the table's row count. ``key_counts`` holds the row count per key in ``rights``,
    and must cover every key with more than `PAIRS_PER_TASK` rows. Keys too large for one partition
    are excluded from the cache and salted separately in each join.
    """

    def __init__(
        self, df: DataFrame, key: str, key_counts: DataFrame, count: int
    ) -> None:
        spark = df.sparkSession
        num_tasks = estimate_task_count(spark, count)
        # At most one key per cell can exceed this threshold, which bounds the broadcast size.
        rows_per_cell = max(
            math.ceil(count / (_CELLS_PER_TASK * num_tasks)), PAIRS_PER_TASK.get(spark)
        )
        large_keys, num_large_keys = materialize_with_count(
            key_counts.filter(f"rights > {rows_per_cell}").select(key)
        )
        regular_df = (
            df.join(F.broadcast(large_keys), key, "left_anti") if num_large_keys else df
        )
        self._rows = df
        self._key = key
        self._large_keys = large_keys if num_large_keys else None
        self._others = cache_partitions(
            regular_df.repartition(num_tasks, key).sortWithinPartitions(key)
        )

    def join(self, left: DataFrame, plan: SaltingPlan) -> DataFrame:
        """Inner-join ``left`` using ``plan``, reshuffling only this table's large and hot keys."""
        key = self._key
        skewed_key_dfs = [
            keys for keys in (self._large_keys, plan.hot_keys) if keys is not None
        ]
        if not skewed_key_dfs:
            return left.join(self._others, key)
        skewed_keys = F.broadcast(
            union_all(keys.select(key) for keys in skewed_key_dfs)
        )
        skewed_df = plan.join(
            *(df.join(skewed_keys, key, "left_semi") for df in (left, self._rows))
        )
        return union_all(
            [
                left.join(skewed_keys, key, "left_anti").join(self._others, key),
                skewed_df,
            ]
        )


def plan_join(key_counts: DataFrame, key: str) -> tuple[SaltingPlan, int]:
    """Return a salting plan and the output row count from per-key ``lefts`` and ``rights``."""
    pairs_per_task = PAIRS_PER_TASK.get(key_counts.sparkSession)
    key_counts = add_columns(key_counts, pairs="double(lefts) * rights")
    total_pairs, max_pairs = key_counts.selectExpr(
        "coalesce(sum(pairs), 0)", "max(pairs)"
    ).first()
    if total_pairs <= pairs_per_task:
        return SaltingPlan(key), int(total_pairs)
    num_tasks = estimate_task_count(key_counts.sparkSession, total_pairs)
    # Fewer than total_pairs / pairs_per_cell keys can be hot, which bounds the broadcast size.
    pairs_per_cell = total_pairs / (_CELLS_PER_TASK * num_tasks)
    if max_pairs <= pairs_per_cell:
        return SaltingPlan(key, tasks=num_tasks), int(total_pairs)
    return SaltingPlan(
        key, _find_hot_keys(key_counts, key, pairs_per_cell), num_tasks
    ), int(total_pairs)


class JoinLoad:
    """Join size statistics, computed from each left row's ``key`` and match count (``rights``).

    Output rows are summed into a fixed number of hash buckets. A hot key always makes its bucket
    oversized, so only keys in oversized buckets need to be shuffled and counted to find all hot
    keys. ``key_hash`` optionally names a column with a precomputed hash of the key.
    """

    def __init__(self, lefts: DataFrame, key: str, key_hash: str | None = None) -> None:
        num_buckets = _BUCKETS_PER_PARTITION * SHUFFLE_PARTITIONS.get(
            lefts.sparkSession
        )
        key_hash = key_hash or f"xxhash64({key})"
        self._key = key
        self._lefts = add_columns(lefts, _bucket=f"pmod({key_hash}, {num_buckets})")
        bucket_sizes = aggregate_by(
            self._lefts, ["_bucket"], pairs="sum(double(rights))"
        )
        self._loads = dict(bucket_sizes.collect())
        self.pairs = int(sum(self._loads.values()))

    def slicing(self) -> SaltingPlan:
        """Build the salting plan for the join."""
        spark, key = self._lefts.sparkSession, self._key
        pairs_per_task = PAIRS_PER_TASK.get(spark)
        if self.pairs <= pairs_per_task:
            return SaltingPlan(key)
        num_tasks = estimate_task_count(spark, self.pairs)
        pairs_per_cell = self.pairs / (_CELLS_PER_TASK * num_tasks)
        hot_buckets = [
            str(bucket)
            for bucket, pairs in self._loads.items()
            if pairs > pairs_per_cell
        ]
        if not hot_buckets:
            return SaltingPlan(key, tasks=num_tasks)
        key_counts = aggregate_by(
            self._lefts.filter(f"_bucket IN ({', '.join(hot_buckets)})"),
            [key],
            lefts="count(*)",
            rights="max(rights)",
            pairs="sum(double(rights))",
        )
        return SaltingPlan(
            key, _find_hot_keys(key_counts, key, pairs_per_cell), num_tasks
        )


def plan_lookup(df: DataFrame, *keys: str) -> SaltingPlan:
    """Build a salting plan for joining any of ``keys`` to a lookup table with one row per key."""
    key_values = df.selectExpr(f"explode(array({', '.join(keys)})) AS {keys[0]}")
    plan = JoinLoad(add_columns(key_values, rights="1"), keys[0]).slicing()
    # Leave the task count unset so Spark can still broadcast a small lookup table.
    return SaltingPlan(plan.key, plan.hot_keys)


def skew_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup table with one row per key, salting hot keys. Reads ``df`` twice."""
    return plan_lookup(df, key).join(df, lookup_df, how)


def balanced_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many inner join with evenly partitioned output. Reads both sides twice."""
    tagged_keys = union_all(
        [
            left.selectExpr(key, "true AS is_left"),
            right.selectExpr(key, "false AS is_left"),
        ]
    )
    key_counts = aggregate_by(
        tagged_keys, [key], lefts="count_if(is_left)", rights="count_if(NOT is_left)"
    )
    plan, _ = plan_join(key_counts, key)
    return plan.join(left, right)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the rows strictly before or after the current row."""

    function: Literal["sum", "min", "max"]
    value: str
    over: Literal["earlier", "later"]


_SORT_DIRECTIONS = {"earlier": "ASC", "later": "DESC"}
_MERGE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Mapping[str, RunningAggregate],
    periods: Sequence[int] = (MINUTE, DAY),
) -> DataFrame:
    """Add running aggregates ordered by ``time_col``, which must be unique per key.

    Aggregates are computed within short periods, then merged with partial aggregates from the other
    periods. Each window partition covers one period, or holds one row per period at the top level,
    however many rows a key has. ``periods`` lists the period length in seconds for each level, in
    ascending order. An aggregate over an empty frame is null.
    """
    if not periods:
        return add_columns(df, **_build_window_expressions(keys, time_col, aggregates))
    period_col = f"_period_{len(periods)}"
    period_start = (
        f"timestamp_seconds({time_bucket(time_col, periods[0])} * {periods[0]})"
    )
    bucketed_df = add_columns(df, **{period_col: period_start})
    partial_aggs = {
        f"{period_col}_{name}": f"{agg.function}({agg.value})"
        for name, agg in aggregates.items()
    }
    cross_period_aggs = {
        f"_outside_{name}": RunningAggregate(
            agg.function, f"{period_col}_{name}", agg.over
        )
        for name, agg in aggregates.items()
    }
    partials_df = aggregate_by(bucketed_df, [*keys, period_col], **partial_aggs)
    cross_period_df = add_running_aggregates(
        partials_df, keys, period_col, cross_period_aggs, periods[1:]
    ).drop(*partial_aggs)
    within_period_df = add_columns(
        bucketed_df,
        **_build_window_expressions([*keys, period_col], time_col, aggregates),
    )
    merged_columns = {
        name: F.expr(_MERGE_TEMPLATES[agg.function].format(name, f"_outside_{name}"))
        for name, agg in aggregates.items()
    }
    return (
        within_period_df.join(cross_period_df, [*keys, period_col])
        .withColumns(merged_columns)
        .drop(period_col, *cross_period_aggs)
    )


def _find_hot_keys(key_counts: DataFrame, key: str, pairs_per_cell: float) -> DataFrame:
    hot_keys = add_columns(
        key_counts.filter(f"pairs > {pairs_per_cell!r}D"),
        cells=f"ceil(pairs / {pairs_per_cell!r}D)",
        # Balance each cell's left and right row counts as far as possible to minimize replication.
        left_slices="int(least(ceil(sqrt(cells * lefts / rights)), cells))",
        right_slices="int(ceil(cells / left_slices))",
    )
    return materialize(hot_keys.select(key, "left_slices", "right_slices"))


def estimate_task_count(spark: SparkSession, output_rows: float) -> int:
    """Return the number of tasks to use for an operation that produces ``output_rows`` rows."""
    min_tasks = SHUFFLE_PARTITIONS.get(spark)
    target_tasks = math.ceil(output_rows / PAIRS_PER_TASK.get(spark))
    return max(min_tasks, min(target_tasks, MAX_TASKS_PER_PARTITION * min_tasks))


def _build_window_expressions(
    keys: Sequence[str], time_col: str, aggregates: Mapping[str, RunningAggregate]
) -> dict[str, str]:
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return {
        name: f"""{agg.function}({agg.value}) OVER (
            {partition_clause} ORDER BY {time_col} {_SORT_DIRECTIONS[agg.over]}
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
        for name, agg in aggregates.items()
    }
