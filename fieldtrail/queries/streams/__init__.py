"""Queries that replay the document topic through a streaming job and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtrail.functions.lists import size_or_zero
from fieldtrail.queries.data_folder import DataFolder, create_workspace
from fieldtrail.sources.archive import MessageArchive
from fieldtrail.sources.graph_store import GraphStore
from fieldtrail.sources.topics import FolderTopic
from fieldtrail.streaming import monitors, publishers
from fieldtrail.streaming.runner import await_all_streams

REPLAY_BATCHES = 2
"""Number of micro-batches to replay the topic in, for jobs that merge into a stored table."""


def stream_current_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest document for each map from a table maintained by upserts."""
    source = DataFolder(spark, data_dir).topic("mapping_messages", REPLAY_BATCHES)
    output_dir = create_workspace(spark)
    await_all_streams(
        monitors.start_current_mappings(
            spark, source, output_dir, f"{output_dir}/checkpoint"
        )
    )
    return (
        monitors.current_mappings_table(spark, output_dir)
        .read()
        .selectExpr(
            "map_id",
            "message_id",
            "update_time",
            "map_name",
            "project_name",
            "updated_by",
            f"{size_or_zero('transformations')} AS transformation_count",
            "messages",
        )
    )


def stream_drop_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate replayed messages and return the forwarded documents."""
    source = DataFolder(spark, data_dir).topic("mapping_messages")
    output_dir = create_workspace(spark)
    schema = (
        "document_md5 STRING, map_id STRING, update_time TIMESTAMP, message_id BIGINT"
    )
    sink = FolderTopic(f"{output_dir}/topic", schema)
    await_all_streams(
        publishers.start_replay_filter(spark, source, sink, f"{output_dir}/checkpoint")
    )
    return sink.read(spark)


def stream_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find physical columns whose declared type, precision or scale has changed over time."""
    source = DataFolder(spark, data_dir).topic("mapping_messages")
    output_dir = create_workspace(spark)
    await_all_streams(
        monitors.start_type_drift(spark, source, output_dir, f"{output_dir}/checkpoint")
    )
    return monitors.type_drift_table(spark, output_dir).read()


def stream_publish_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join listed mapping versions to their messages to detect late and missing versions."""
    data_folder = DataFolder(spark, data_dir)
    output_dir = create_workspace(spark)
    sources = data_folder.topic("asset_listings"), data_folder.topic("mapping_messages")
    await_all_streams(
        monitors.start_publish_lag(
            spark, *sources, f"{output_dir}/lag", f"{output_dir}/checkpoint"
        )
    )
    return monitors.publish_lag_table(spark, f"{output_dir}/lag").read()
