"""Tests for decoding, searching and summarizing log lines."""

from __future__ import annotations

import pytest

from fieldtrail import schemas
from fieldtrail.operators import logs
from fieldtrail.queries import logs as queries
from tests.builders import BASE_TIME, frame, land, make_log_row
from tests.comparison import collect_sorted_tuples


def test_log_record_round_trips_through_encoding_and_indexing(spark):
    records = [
        (1, BASE_TIME, "host", "start", "loader", 'two\nlines, "é"'),
        (2, BASE_TIME, None, None, "", None),
    ]
    schema = """line_id BIGINT, received_at TIMESTAMP, host_name STRING,
        date STRING, source STRING, data STRING"""
    lines = frame(spark, schema, records).selectExpr(
        "*", f"{logs.encode_log_record('date', 'source', 'data')} AS line_text"
    )
    indexed = logs.build_log_index(
        logs.encode_lines_as_messages(lines),
        ["received_at", "host_name", "process_start", "source_name", "data_text"],
    )
    assert collect_sorted_tuples(indexed) == records


@pytest.mark.parametrize(
    "query", [queries.stream_log_windows, queries.stream_log_sessions]
)
def test_topic_without_valid_lines_produces_empty_tables(spark, tmp_path, query):
    null_payload_row = {**make_log_row(1, 0, "x"), "payload": None}
    land(
        tmp_path / "log_messages.parquet",
        schemas.LOG_MESSAGES_SCHEMA,
        [null_payload_row],
    )
    assert (
        collect_sorted_tuples(query(spark, str(tmp_path)), "source_name", "line_count")
        == []
    )


def test_frequent_patterns_mask_digits_and_require_two_percent_support_per_source(
    spark,
):
    texts = [f"row {n} of 1{n}" for n in range(97)] + [503, 200, "Row 1 of 2", None]
    rows = [make_log_row(message_id, 0, text) for message_id, text in enumerate(texts)]
    rows += [
        make_log_row(200, 0, "alone", source="other"),
        make_log_row(201, 0, "nameless", source=None),
    ]
    lines = logs.build_log_index(
        frame(spark, schemas.LOG_MESSAGES_SCHEMA, rows + rows[:9])
    )
    assert collect_sorted_tuples(logs.find_frequent_patterns(lines)) == [
        ("loader", "#", 2, 100),
        ("loader", "row # of #", 97, 100),
        ("other", "alone", 1, 1),
    ]


def test_search_matches_whole_words_ignoring_ascii_case(spark):
    texts = [
        "Export TIMEOUT, export_2",
        "éexport-timeout",
        "export timeouts",
        "ſxport timeout",
        None,
    ]
    rows = [make_log_row(message_id, 0, text) for message_id, text in enumerate(texts)]
    lines = logs.build_log_index(frame(spark, schemas.LOG_MESSAGES_SCHEMA, rows + rows))
    assert collect_sorted_tuples(
        logs.search(lines, ["timeout", "EXPORT"]), "message_id", "hits"
    ) == [
        (0, 3),
        (1, 2),
    ]
    with pytest.raises(ValueError, match="words"):
        logs.search(lines, ["time out"])
