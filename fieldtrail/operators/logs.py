"""Encoding, indexing, search and basic reports for the system's own logs.

A log line is normally a JSON object with ``date`` (process start time), ``source`` and ``data``.
Functions that take ``index_df`` expect log index rows, deduplicated by message.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrail.functions.clock import time_bucket, utc_date
from fieldtrail.functions.json_text import (
    decode_json_string,
    encode_json_string,
    parse_json,
)
from fieldtrail.functions.syntax import named_struct
from fieldtrail.operators.relational import add_columns, add_columns_once, aggregate_by
from fieldtrail.operators.skew import salted_lookup_join
from fieldtrail.runtime.scratch import materialize

SESSION_GAP_SECONDS = 300
SESSION_GROUP_KEYS = ("host_name", "source_name")

INDEX_COLUMNS = (
    "host_name",
    "received_at",
    "log_date",
    "log_text",
    "is_record",
    "process_start",
    "source_name",
    "data_text",
)

_WORD_PATTERN = re.compile("[A-Za-z0-9]+")
_RECORD_SCHEMA = "STRUCT<date: STRING, source: STRING, data: STRING>"
_FAILURE_COUNT_SQL = r"count_if(data_text RLIKE '\\A[45][0-9][0-9]\\z')"


def encode_log_record(process_start: str, source_name: str, data: str) -> str:
    """Return a SQL expression that serializes the given values as a JSON log line."""
    return f"to_json({named_struct({'date': process_start, 'source': source_name, 'data': data})})"


def encode_lines_as_messages(lines_df: DataFrame) -> DataFrame:
    """Convert log file lines to messages, encoding each line and its newline as a JSON string."""
    payload = encode_json_string(r"concat(line_text, '\n')")
    return add_columns(lines_df, message_id="line_id", payload=payload).drop(
        "line_text"
    )


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Decode messages into `INDEX_COLUMNS`, keeping ``payload`` only if it is not a JSON string."""
    lines_df = add_columns_once(messages_df, log_text=decode_json_string("payload"))
    return add_columns(
        add_columns_once(lines_df, record=parse_json("log_text", _RECORD_SCHEMA)),
        log_date=utc_date("received_at"),
        is_record="record IS NOT NULL",
        process_start="record.date",
        source_name="record.source",
        data_text="record.data",
    ).selectExpr(
        "message_id", *INDEX_COLUMNS, "IF(log_text IS NULL, payload, NULL) AS payload"
    )


def get_index_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the messages that were successfully decoded into a log line."""
    return decoded_df.filter("log_text IS NOT NULL").drop("payload")


def get_undecodable_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the messages that could not be decoded, with their raw payload."""
    reason = "'the payload is not a JSON string' AS reason"
    rejected_df = decoded_df.filter("log_text IS NULL")
    return rejected_df.selectExpr(
        "message_id", "host_name", "received_at", reason, "payload"
    )


def build_log_index(
    messages_df: DataFrame, columns: Sequence[str] = INDEX_COLUMNS
) -> DataFrame:
    """Index a batch of messages, deduplicating redeliveries after projecting to ``columns``."""
    return (
        get_index_rows(decode_messages(messages_df))
        .select("message_id", *columns)
        .distinct()
    )


def search(index_df: DataFrame, words: Sequence[str]) -> DataFrame:
    """Return the log lines that contain all ``words``, with the match count as ``hits``.

    Matching is whole-word and ASCII case-insensitive.
    """
    if (
        isinstance(words, str)
        or not words
        or not all(map(_WORD_PATTERN.fullmatch, words))
    ):
        raise ValueError(
            f"Give a list of words made of ASCII letters and digits, not {words!r}"
        )
    unique_words = sorted({word.lower() for word in words})
    patterns = [f"'(?i)(?<![a-z0-9]){word}(?![a-z0-9])'" for word in unique_words]
    text_df = add_columns(index_df, matched_text="IF(is_record, data_text, log_text)")
    matched_df = text_df.filter(
        " AND ".join(f"matched_text RLIKE {pattern}" for pattern in patterns)
    )
    hits_sql = " + ".join(
        f"regexp_count(matched_text, {pattern})" for pattern in patterns
    )
    return matched_df.selectExpr(
        "message_id",
        "host_name",
        "received_at",
        "source_name",
        "matched_text",
        f"{hits_sql} AS hits",
    )


def find_frequent_patterns(index_df: DataFrame, min_percent: int = 2) -> DataFrame:
    """Return digit-masked patterns that cover at least ``min_percent`` of their source's lines."""
    text_df = index_df.filter("source_name IS NOT NULL AND data_text IS NOT NULL")
    masked_df = text_df.selectExpr(
        "source_name", "regexp_replace(data_text, '[0-9]+', '#') AS pattern"
    )
    counts_df = materialize(
        aggregate_by(masked_df, ["source_name", "pattern"], line_count="count(*)")
    )
    totals_df = aggregate_by(counts_df, ["source_name"], source_lines="sum(line_count)")
    patterns_df = salted_lookup_join(counts_df, totals_df, ["source_name"], ["pattern"])
    return patterns_df.filter(f"100 * line_count >= {min_percent:d} * source_lines")


def count_by_window(
    index_df: DataFrame,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Count lines and failed requests per source and sliding window. Supports streaming input."""
    windowed_df = index_df.withColumn(
        "window", F.window("received_at", window_duration, slide_duration)
    )
    return aggregate_by(
        add_columns(windowed_df, window_start="window.start"),
        ["window_start", "source_name"],
        line_count="count(*)",
        unparsed="count_if(NOT is_record)",
        failures=_FAILURE_COUNT_SQL,
        last_seen="max(received_at)",
    )


def aggregate_activity_spans(
    index_df: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate records per host, source and time bucket, using the session schema.

    The bucket width equals the session gap, so all records in a bucket belong to the same session.
    Each host and source produces at most one span per bucket, regardless of log volume.
    """
    records_df = add_columns(
        index_df.filter("is_record"), slot=time_bucket("received_at", gap_seconds)
    )
    return aggregate_by(
        records_df,
        [*SESSION_GROUP_KEYS, "slot"],
        started_at="min(received_at)",
        ended_at="max(received_at)",
        line_count="count(*)",
        failures=_FAILURE_COUNT_SQL,
    ).drop("slot")


def merge_spans(
    spans_df: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge spans or sessions that are at most ``gap_seconds`` apart, per host and source."""
    window_spec = f"PARTITION BY {', '.join(SESSION_GROUP_KEYS)} ORDER BY started_at"
    preceding_window = f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    previous_end = f"max(ended_at) OVER ({preceding_window})"
    gaps_df = add_columns(
        spans_df, pause=f"unix_micros(started_at) - unix_micros({previous_end})"
    )
    sessionized_df = add_columns(
        gaps_df,
        session=f"count_if(pause > {gap_seconds * 10**6}L) OVER ({window_spec})",
    )
    return aggregate_by(
        sessionized_df,
        [*SESSION_GROUP_KEYS, "session"],
        started_at="min(started_at)",
        ended_at="max(ended_at)",
        line_count="sum(line_count)",
        failures="sum(failures)",
    ).drop("session")
