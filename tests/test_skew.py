"""Tests that skew handling distributes hot keys across tasks without changing results."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fieldtrail.functions.clock import DAY, MINUTE
from fieldtrail.operators.graph import Graph
from fieldtrail.operators.skew import (
    JoinLoad,
    RunningAggregate,
    balanced_join,
    add_running_aggregates,
    salted_lookup_join,
)
from fieldtrail.runtime.scratch import materialize
from fieldtrail.runtime.settings import PAIRS_PER_TASK
from tests.builders import timestamp_at, frame
from tests.comparison import assert_same_table, physical_plan, collect_sorted_tuples


def create_skewed_df(spark, num_rows, id_column):
    """Return a DataFrame with sequential IDs in which half of the rows have key 0."""
    return spark.range(num_rows).selectExpr(
        f"IF(id < {num_rows // 2}, 0, id) AS key", f"id AS {id_column}"
    )


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def configure_shuffle_joins(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 16)


def test_balanced_join_distributes_hot_key_across_partitions(spark, configure):
    configure(PAIRS_PER_TASK.key, 1_000)
    left = create_skewed_df(spark, 300, "a")
    right = create_skewed_df(spark, 200, "b")
    joined = balanced_join(left, right, "key")
    assert_same_table(joined, left.join(right, "key"))
    assert largest_task_share(joined) < 0.2


def test_salted_lookup_join_distributes_hot_key_and_is_null_safe(spark, configure):
    configure_shuffle_joins(configure)
    df = create_skewed_df(spark, 4_000, "id").selectExpr("nullif(key, 0) AS key", "id")
    counts = df.filter("id <> 3999").groupBy("key").agg(F.count("*").alias("size"))
    joined = salted_lookup_join(df, counts, ["key"], ["id"])
    assert collect_sorted_tuples(joined.groupBy("size").count()) == [
        (None, 1),
        (1, 1_999),
        (2_000, 2_000),
    ]
    assert largest_task_share(joined.filter("size IS NULL OR size > 0")) < 0.25


def test_edge_vertex_join_salts_hubs_and_dangling_endpoints(spark, configure):
    configure_shuffle_joins(configure)
    configure(PAIRS_PER_TASK.key, 1_000)
    edges = create_skewed_df(spark, 6_000, "id").selectExpr(
        "IF(id % 3 = 0, -1, id) AS src", "key AS dst"
    )
    graph = Graph(spark.range(6_000).toDF("guid"), edges)
    joined = graph.with_ends(edges, {"found": "guid"}, "left")
    assert collect_sorted_tuples(joined) == collect_sorted_tuples(
        edges.selectExpr("*", "nullif(src, -1)", "dst AS found")
    )
    assert largest_task_share(joined) < 0.25


def test_aqe_skew_join_splits_hub_below_salting_threshold(spark, configure):
    configure_shuffle_joins(configure)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    edges = create_skewed_df(spark, 8_000, "id").selectExpr(
        "md5(string(key)) AS src", "md5(string(id)) AS dst"
    )
    valid_edges = Graph(
        materialize(edges.selectExpr("dst AS guid")), materialize(edges)
    ).sound_edges()
    assert len(valid_edges.collect()) == 8_000
    assert "skew=true" in physical_plan(valid_edges)


def test_running_aggregates_bucketed_by_period_match_single_window(spark):
    rng = random.Random(2)
    seconds = {rng.randrange(span) for span in (200, 5_000, 400_000) for _ in range(60)}
    rows = [
        (key, timestamp_at(seconds=s), rng.choice([None, *range(50)]))
        for s in seconds
        for key in "ab"
    ]
    rows = frame(spark, "key STRING, time TIMESTAMP, n BIGINT", rows)
    aggregates = {
        f"{function}_{direction}": RunningAggregate(function, "n", direction)
        for function in ("sum", "min", "max")
        for direction in ("earlier", "later")
    }
    single_window_df = add_running_aggregates(
        rows, ["key"], "time", aggregates, periods=()
    )
    bucketed_df = add_running_aggregates(
        rows, ["key"], "time", aggregates, periods=(MINUTE, DAY)
    )
    assert_same_table(bucketed_df.select(*single_window_df.columns), single_window_df)


def test_join_load_reports_exact_join_size_and_only_hot_keys(spark, configure):
    configure(PAIRS_PER_TASK.key, 1_000)
    left = create_skewed_df(spark, 6_000, "id").selectExpr(
        "key", "IF(key = 5999, 2001, 1) AS rights"
    )
    join_load = JoinLoad(left, "key")
    assert join_load.pairs == 8_000
    assert collect_sorted_tuples(join_load.slicing().hot_keys, "key") == [
        (0,),
        (5_999,),
    ]
