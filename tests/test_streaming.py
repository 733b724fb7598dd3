"""Test that streaming results are consistent across micro-batch boundaries and restarts."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from fieldtrail import schemas
from fieldtrail.sources.topics import FolderTopic, RotatedLogSource
from fieldtrail.streaming import logs, monitors, publishers
from fieldtrail.streaming.runner import await_all_streams
from tests.builders import (
    BASE_TIME,
    timestamp_at,
    make_copy_mapping_document,
    land,
    make_listing_row,
    make_log_row,
    make_message_rows,
)
from tests.comparison import collect_sorted_tuples


class StreamHarness:
    """A file-based input topic with output and checkpoint directories under the same root."""

    def __init__(self, root: Path, schema: str) -> None:
        self.topic = FolderTopic(str(root / "topic"), schema)
        self.output = str(root / "output")
        self.checkpoint = str(root / "checkpoint")
        self.locations = (self.topic, self.output, self.checkpoint)
        self._sent = 0

    def land(self, *rows: dict) -> None:
        land(Path(self.topic.path), self.topic.schema, rows)

    def send(self, *payloads: dict | str | None) -> None:
        self.land(*make_message_rows(payloads, self._sent + 1))
        self._sent += len(payloads)


def delete_last_commit(checkpoint_dir: str) -> None:
    """Force a replay of the last micro-batch, simulating a crash just before Spark commits it."""
    last_commit = max(Path(checkpoint_dir, "commits").glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def stage(tmp_path):
    return StreamHarness(tmp_path, schemas.MAPPING_MESSAGES_SCHEMA)


def test_late_arriving_older_version_does_not_overwrite_current_mapping(spark, stage):
    stage.send(
        make_copy_mapping_document("a", "S", "T", hour=2),
        make_copy_mapping_document("b", "S", "T", updatedBy="kim"),
    )
    await_all_streams(monitors.start_current_mappings(spark, *stage.locations))
    stage.send(
        make_copy_mapping_document("a", "S", "T", hour=1),
        make_copy_mapping_document("b", "S", "T"),
        "junk",
    )
    for _ in range(2):
        await_all_streams(monitors.start_current_mappings(spark, *stage.locations))
        delete_last_commit(stage.checkpoint)
    current_df = monitors.current_mappings_table(spark, stage.output).read()
    assert collect_sorted_tuples(
        current_df, "map_id", "message_id", "updated_by", "messages"
    ) == [
        ("a", 1, None, 2),
        ("b", 4, None, 2),
    ]


def test_replay_filter_deduplicates_across_restarts_and_encodings(spark, stage):
    sink = FolderTopic(stage.output)
    original = make_copy_mapping_document("m", "S", "T")
    variant = make_copy_mapping_document("m", "S", "U")
    for payloads in ([original] * 200 + ["junk"], [json.dumps(original), variant]):
        stage.send(*payloads)
        await_all_streams(
            publishers.start_replay_filter(spark, stage.topic, sink, stage.checkpoint)
        )
    forwarded = collect_sorted_tuples(sink.read(spark), "message_id", "payload")
    assert [json.loads(json.loads(payload)) for _, payload in forwarded] == [
        original,
        variant,
    ]
    assert list(
        Path(stage.checkpoint).rglob("*.changelog")
    ), "the state is not in RocksDB"


def test_type_drift_is_reported_on_second_data_type_and_tracks_latest(spark, stage):
    def send_and_collect_drift(data_type, hour):
        stage.send(
            make_copy_mapping_document("m", "S", "T", (data_type, "int"), hour=hour)
        )
        await_all_streams(monitors.start_type_drift(spark, *stage.locations))
        drift_df = monitors.type_drift_table(spark, stage.output).read()
        return collect_sorted_tuples(drift_df, "data_type", "messages", "is_latest")

    assert send_and_collect_drift("int", 1) == []
    assert send_and_collect_drift(None, 2) == [(None, 1, True), ("int", 1, False)]
    delete_last_commit(stage.checkpoint)
    await_all_streams(monitors.start_type_drift(spark, *stage.locations))
    assert send_and_collect_drift("int", 3) == [(None, 1, False), ("int", 2, True)]


def test_publish_lag_matches_versions_regardless_of_arrival_order(
    spark, stage, tmp_path
):
    listings = StreamHarness(tmp_path / "listed", schemas.ASSET_LISTINGS_SCHEMA)

    def run_and_collect_lag():
        await_all_streams(
            monitors.start_publish_lag(spark, listings.topic, *stage.locations)
        )
        lag_df = monitors.publish_lag_table(spark, stage.output).read()
        return collect_sorted_tuples(
            lag_df, "asset_id", "messages", "lag_seconds", "is_published"
        )

    listings.land(make_listing_row(1, "a", 0), make_listing_row(2, "a", 0))
    stage.send(
        make_copy_mapping_document("b", "S", "T", hour=2),
        make_copy_mapping_document("unlisted", "S", "T"),
    )
    assert run_and_collect_lag() == [("a", 0, None, False)]
    delete_last_commit(stage.checkpoint)
    assert run_and_collect_lag() == [("a", 0, None, False)]
    listings.land(make_listing_row(3, "b", 2))
    stage.send(make_copy_mapping_document("a", "S", "T"))
    assert run_and_collect_lag() == [("a", 1, 10_800.0, True), ("b", 1, -3_600.0, True)]


def test_log_files_are_shipped_and_indexed_line_by_line(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 8)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    lines = [
        '{"source": "loader", "data": 503}',
        "",
        "  plain \\ text\r",
        '{"data": "cut',
        "",
        "é",
    ]
    lines.append('{"a":1}],"b":[2')
    host_dir = tmp_path / "files" / "web 1"
    host_dir.mkdir(parents=True)
    topic = FolderTopic(str(tmp_path / "topic"), schemas.SHIPPED_LINES_SCHEMA)
    for file_name, file_lines in (("a+1.log", lines[:2]), ("b.log", lines[2:])):
        (host_dir / file_name).write_bytes(
            "".join(f"{line}\n" for line in file_lines).encode()
        )
        source = RotatedLogSource(str(host_dir.parent))
        await_all_streams(
            publishers.start_log_shipper(
                spark, source, topic, str(tmp_path / "shipping")
            )
        )
    assert collect_sorted_tuples(topic.read(spark), "log_file", "line_no") == [
        *(("a+1.log", n) for n in (1, 2)),
        *(("b.log", n) for n in (1, 2, 3, 4, 5)),
    ]

    await_all_streams(
        logs.start_log_indexer(
            spark, topic, str(tmp_path / "index"), str(tmp_path / "indexing")
        )
    )
    indexed_df = logs.LogIndex(spark, str(tmp_path / "index")).lines.read()
    assert collect_sorted_tuples(indexed_df, "host_name", "log_text") == sorted(
        ("web 1", f"{line}\n") for line in lines
    )
    assert collect_sorted_tuples(
        indexed_df.filter("is_record"), "source_name", "data_text"
    ) == [("loader", "503")]


def test_late_lines_merge_sessions_and_redeliveries_are_deduplicated(spark, tmp_path):
    harness = StreamHarness(tmp_path, schemas.LOG_MESSAGES_SCHEMA)
    sessions_path = str(tmp_path / "sessions")
    windows_path = str(tmp_path / "windows")
    unwrapped_row = {**make_log_row(9, 0, "x"), "payload": '{"data": "not wrapped"}'}

    def ingest_and_collect_sessions(*rows):
        harness.land(*rows)
        await_all_streams(logs.start_log_indexer(spark, *harness.locations))
        await_all_streams(
            logs.start_log_sessions(
                spark, harness.output, sessions_path, f"{sessions_path}-checkpoint"
            ),
            logs.start_log_windows(
                spark, harness.output, windows_path, f"{windows_path}-checkpoint"
            ),
        )
        sessions_df = logs.read_log_sessions(spark, sessions_path)
        return collect_sorted_tuples(
            sessions_df, "source_name", "started_at", "line_count", "failures"
        )

    first_row = make_log_row(1, 0, "ok")
    second_row = make_log_row(2, 600, 404)
    after_gap_row = make_log_row(3, 900.000001, "4040")
    null_source_row = make_log_row(4, 0, "500\n", source=None)
    assert ingest_and_collect_sessions(
        first_row, first_row, second_row, after_gap_row, null_source_row, unwrapped_row
    ) == [
        (None, BASE_TIME, 1, 0),
        ("loader", BASE_TIME, 1, 0),
        ("loader", second_row["received_at"], 1, 1),
        ("loader", after_gap_row["received_at"], 1, 0),
    ]
    for checkpoint_dir in (
        harness.checkpoint,
        f"{sessions_path}-checkpoint",
        f"{windows_path}-checkpoint",
    ):
        delete_last_commit(checkpoint_dir)
    assert len(ingest_and_collect_sessions()) == 4
    assert ingest_and_collect_sessions(
        second_row, make_log_row(5, 300, 599), unwrapped_row
    ) == [
        (None, BASE_TIME, 1, 0),
        ("loader", BASE_TIME, 3, 2),
        ("loader", after_gap_row["received_at"], 1, 0),
    ]

    loader_windows_df = (
        logs.log_windows_table(spark, windows_path)
        .read()
        .filter("source_name = 'loader'")
    )
    assert collect_sorted_tuples(
        loader_windows_df, "window_start", "line_count", "failures"
    ) == [
        (timestamp_at(minutes=-45), 3, 2),
        *((timestamp_at(minutes=minutes), 4, 2) for minutes in (-30, -15, 0)),
        (timestamp_at(minutes=15), 1, 0),
    ]
    assert collect_sorted_tuples(
        logs.LogIndex(spark, harness.output).quarantine.read(), "payload"
    ) == [(unwrapped_row["payload"],)]
