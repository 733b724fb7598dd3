"""Queries on the system's own logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldtrail import schemas
from fieldtrail.functions.json_text import decode_json_string
from fieldtrail.operators import logs
from fieldtrail.queries.data_folder import DataFolder, create_workspace
from fieldtrail.sources.topics import FolderTopic
from fieldtrail.streaming import logs as streams
from fieldtrail.streaming.publishers import start_log_shipper
from fieldtrail.streaming.runner import await_all_streams

SEARCH_WORDS = ("export", "timeout")


def ship_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship every line of the rotated log files to the log topic and return its contents."""
    source = DataFolder(spark, data_dir).topic("log_lines")
    output_dir = create_workspace(spark)
    sink = FolderTopic(f"{output_dir}/topic", schemas.SHIPPED_LINES_SCHEMA)
    await_all_streams(
        start_log_shipper(spark, source, sink, f"{output_dir}/checkpoint")
    )
    return sink.read(spark).selectExpr(
        "line_id",
        "host_name",
        "log_file",
        "line_no",
        "payload",
        f"{decode_json_string('payload')} AS decoded",
    )


def index_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the log topic and return the searchable log table."""
    return streams.LogIndex(spark, _build_index(spark, data_dir)).lines.read()


def log_search(
    spark: SparkSession, data_dir: str, words: Sequence[str] = SEARCH_WORDS
) -> DataFrame:
    """Return the log lines that contain all of the given words."""
    return logs.search(
        logs.build_log_index(DataFolder(spark, data_dir).log_messages()), words
    )


def frequent_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent log message patterns for each component."""
    messages = DataFolder(spark, data_dir).log_messages()
    return logs.find_frequent_patterns(
        logs.build_log_index(messages, ["source_name", "data_text"])
    )


def stream_log_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log lines and failed requests per component over sliding windows."""
    index_path = _build_index(spark, data_dir)
    output_dir = create_workspace(spark)
    await_all_streams(
        streams.start_log_windows(
            spark, index_path, f"{output_dir}/windows", f"{output_dir}/checkpoint"
        )
    )
    return streams.log_windows_table(spark, f"{output_dir}/windows").read()


def stream_log_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize logs by host and component, with each session's length and failure count."""
    index_path = _build_index(spark, data_dir)
    output_dir = create_workspace(spark)
    await_all_streams(
        streams.start_log_sessions(
            spark, index_path, f"{output_dir}/sessions", f"{output_dir}/checkpoint"
        )
    )
    return streams.read_log_sessions(spark, f"{output_dir}/sessions")


def _build_index(spark: SparkSession, data_dir: str) -> str:
    source = DataFolder(spark, data_dir).topic("log_messages")
    output_dir = create_workspace(spark)
    await_all_streams(
        streams.start_log_indexer(
            spark, source, f"{output_dir}/index", f"{output_dir}/checkpoint"
        )
    )
    return f"{output_dir}/index"
