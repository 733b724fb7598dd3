"""Monitoring tables fed by the document topic: current mappings, type drift and publish lag.

Late documents are always processed, so these streams use no watermark. State grows with the
number of mappings, columns and versions, not with the number of messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldtrail.functions.clock import seconds_between
from fieldtrail.operators.documents import DOCUMENT_COLUMNS, parse_valid_documents
from fieldtrail.operators.graph import TYPE_COLUMNS
from fieldtrail.operators.inventory import aggregate_type_variants
from fieldtrail.operators.listings import IS_MAPPING_VERSION
from fieldtrail.operators.relational import (
    add_columns,
    matching,
    aggregate_by,
    union_all,
)
from fieldtrail.operators.skew import salted_lookup_join
from fieldtrail.runtime.scratch import materialize
from fieldtrail.sources.tables import BatchTable, SnapshotTable
from fieldtrail.sources.topics import FolderTopic, Topic
from fieldtrail.streaming.consumers import start_documents
from fieldtrail.streaming.runner import start_foreach_batch, start_upsert_stream

_VARIANT_KEY = ("guid", *TYPE_COLUMNS)


def current_mappings_table(spark: SparkSession, output_path: str) -> SnapshotTable:
    """Return the table of each mapping's full latest document and count of valid ``messages``."""
    return SnapshotTable(spark, f"{output_path}/current", ["map_id"])


def type_drift_table(spark: SparkSession, output_path: str) -> SnapshotTable:
    """Return the table of declared types for physical columns that have had more than one type."""
    return SnapshotTable(spark, f"{output_path}/drift", _VARIANT_KEY)


def publish_lag_table(spark: SparkSession, output_path: str) -> SnapshotTable:
    """Return the table of listed mapping versions and their topic arrival times, if any."""
    return SnapshotTable(spark, output_path, ["asset_id", "update_time"])


def start_current_mappings(
    spark: SparkSession,
    source: Topic,
    output_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest document per mapping. A late older version never overwrites a newer one."""
    table = current_mappings_table(spark, output_path)
    document_cols = ", ".join(name for name in DOCUMENT_COLUMNS if name != "map_id")

    def upsert_latest(documents_df: DataFrame, batch_name: str) -> None:
        candidate_dfs = [add_columns(documents_df, messages="1L")]
        if table.exists():
            candidate_dfs.append(
                matching(
                    table.read(), documents_df.select("map_id").distinct(), ["map_id"]
                )
            )
        latest_df = aggregate_by(
            union_all(candidate_dfs),
            ["map_id"],
            document=f"max_by(struct({document_cols}), struct(update_time, message_id))",
            messages="sum(messages)",
        )
        table.upsert(latest_df.select("map_id", "document.*", "messages"), batch_name)

    quarantine = BatchTable(spark, f"{output_path}/quarantine")
    return start_documents(
        spark, source, [upsert_latest], quarantine, checkpoint, interval
    )


def start_type_drift(
    spark: SparkSession,
    source: Topic,
    output_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Track the declared types of every physical column and record columns with multiple types."""
    variants_table = SnapshotTable(spark, f"{output_path}/variants", _VARIANT_KEY)
    drift_table = type_drift_table(spark, output_path)

    def upsert_drift(updates_df: DataFrame, batch_name: str) -> None:
        updates_df = materialize(updates_df)
        variants_table.upsert(updates_df, batch_name)
        affected_df = materialize(matching(variants_table.read(), updates_df, ["guid"]))
        stats_df = aggregate_by(
            affected_df, ["guid"], variants="count(*)", latest="max(last_seen)"
        )
        joined_df = salted_lookup_join(
            affected_df, stats_df.filter("variants > 1"), ["guid"], TYPE_COLUMNS
        )
        drift_df = add_columns(
            joined_df.filter("variants > 1"), is_latest="last_seen = latest"
        )
        drift_table.upsert(drift_df.drop("variants", "latest"), batch_name)

    variants_df = aggregate_type_variants(
        parse_valid_documents(source.read_stream(spark))
    )
    return start_foreach_batch(
        variants_df, upsert_drift, checkpoint, interval, output_mode="update"
    )


def start_publish_lag(
    spark: SparkSession,
    listings: FolderTopic,
    source: Topic,
    output_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Match listed versions to their messages, regardless of arrival order or delay.

    Both streams are unioned into one aggregation. Unlike a stream-stream join, this keeps only one
    small state row per version.
    """
    listed_df = listings.read_stream(spark).filter(IS_MAPPING_VERSION)
    published_df = parse_valid_documents(source.read_stream(spark))
    versions_df = aggregate_by(
        union_all(
            [
                listed_df.select("asset_id", "update_time", "listed_at"),
                published_df.selectExpr(
                    "map_id AS asset_id", "update_time", "received_at"
                ),
            ]
        ),
        ["asset_id", "update_time"],
        first_listed="min(listed_at)",
        messages="count(received_at)",
        first_received="min(received_at)",
    )
    lag_df = add_columns(
        versions_df.filter("first_listed IS NOT NULL"),
        lag_seconds=seconds_between("update_time", "first_received"),
        is_published="messages > 0",
    )
    return start_upsert_stream(
        lag_df, publish_lag_table(spark, output_path), checkpoint, interval
    )
