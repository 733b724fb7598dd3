"""Streaming jobs that process the system's own logs.

The indexer deduplicates redelivered messages once, and the window and session streams read from
its output table. None of the jobs keeps per-line state or drops late data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldtrail import schemas
from fieldtrail.operators import logs
from fieldtrail.operators.logs import SESSION_GAP_SECONDS, SESSION_GROUP_KEYS
from fieldtrail.operators.relational import (
    add_columns,
    join_null_safe,
    upsert_rows,
    spread,
    aggregate_by,
    union_all,
)
from fieldtrail.runtime.scratch import materialize, materialize_with_metric
from fieldtrail.sources.tables import BatchTable, TableLayout, SnapshotTable
from fieldtrail.sources.topics import Topic
from fieldtrail.streaming.runner import start_foreach_batch, start_upsert_stream

_MESSAGE_KEY = ("message_id", "received_at")
_SESSION_KEY = (*SESSION_GROUP_KEYS, "started_at")


class LogIndex:
    """A searchable, date-partitioned log table and a quarantine table for undecodable messages."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.lines = BatchTable(
            spark, f"{path}/lines", TableLayout(partition_by=("log_date",))
        )
        self.quarantine = BatchTable(spark, f"{path}/quarantine")

    def add(self, messages_df: DataFrame, batch_name: str | None = None) -> None:
        """Append messages, deduplicating them against those already stored.

        A redelivered message has the same arrival time, so only this batch's date partitions are
        scanned for duplicates.
        """
        decoded_df = logs.decode_messages(spread(messages_df)).distinct()
        decoded_df, (log_dates, min_received_micros) = materialize_with_metric(
            decoded_df, "struct(collect_set(log_date), unix_micros(min(received_at)))"
        )
        is_recent = F.col("received_at") >= F.timestamp_micros(
            F.lit(min_received_micros).cast("bigint")
        )
        in_batch_dates = is_recent & F.col("log_date").isin(list(log_dates))
        self.lines.append_unseen(
            logs.get_index_rows(decoded_df), _MESSAGE_KEY, batch_name, in_batch_dates
        )
        self.quarantine.append_unseen(
            logs.get_undecodable_messages(decoded_df),
            _MESSAGE_KEY,
            batch_name,
            is_recent,
        )


def log_windows_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table of line, unparsed-line and failed-request counts per source and window."""
    return SnapshotTable(
        spark, path, ["window_start", "source_name"], schemas.LOG_WINDOWS_SCHEMA
    )


def read_log_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read the current sessions, excluding those merged into another session by late data."""
    table = SnapshotTable(spark, path, _SESSION_KEY, schemas.LOG_SESSIONS_SCHEMA)
    return table.read().filter("NOT is_merged").drop("is_merged")


def start_log_indexer(
    spark: SparkSession,
    source: Topic,
    index_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Index each line of the log topic exactly once, with its arrival time and parsed fields."""
    index = LogIndex(spark, index_path)
    return start_foreach_batch(
        source.read_stream(spark), index.add, checkpoint, interval
    )


def start_log_windows(
    spark: SparkSession,
    index_path: str,
    output_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream the log index into a table of one-hour windows that slide every 15 minutes."""
    windows_df = logs.count_by_window(LogIndex(spark, index_path).lines.read_stream())
    return start_upsert_stream(
        windows_df, log_windows_table(spark, output_path), checkpoint, interval
    )


def start_log_sessions(
    spark: SparkSession,
    index_path: str,
    output_path: str,
    checkpoint: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionize the log index by host and source, and upsert the results into the sessions table.

    Spark's built-in session windows emit a session only after the watermark closes it to late data.
    This job instead merges each micro-batch with the stored sessions it could affect.
    """
    table = SnapshotTable(spark, output_path, _SESSION_KEY)

    def upsert_sessions(lines_df: DataFrame, batch_name: str) -> None:
        spans_df = logs.aggregate_activity_spans(lines_df, gap_seconds)
        if not table.exists():
            table.upsert(
                add_columns(logs.merge_spans(spans_df, gap_seconds), is_merged="false"),
                batch_name,
            )
            return
        spans_df = materialize(spans_df)
        starts_df = aggregate_by(
            spans_df, SESSION_GROUP_KEYS, batch_start="min(started_at)"
        )
        existing_df = join_null_safe(
            read_log_sessions(spark, output_path), starts_df, SESSION_GROUP_KEYS
        )
        is_within_gap = (
            f"unix_seconds(batch_start) - unix_seconds(ended_at) <= {gap_seconds:d}"
        )
        reopened_df = existing_df.filter(is_within_gap).drop("batch_start")
        merged_df = materialize(
            logs.merge_spans(union_all([reopened_df, spans_df]), gap_seconds)
        )
        tombstones_df = add_columns(reopened_df, is_merged="true")
        table.upsert(
            upsert_rows(
                tombstones_df, add_columns(merged_df, is_merged="false"), _SESSION_KEY
            ),
            batch_name,
        )

    return start_foreach_batch(
        LogIndex(spark, index_path).lines.read_stream(),
        upsert_sessions,
        checkpoint,
        interval,
    )
