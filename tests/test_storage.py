"""Tests for output tables, scratch storage and topics."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from fieldtrail import schemas
from fieldtrail.runtime import scratch
from fieldtrail.runtime.settings import REPLAY_BYTES_PER_FILE
from fieldtrail.sources import topics
from fieldtrail.sources.archive import MessageArchive
from fieldtrail.sources.tables import BatchTable, TableLayout, SnapshotTable
from fieldtrail.streaming.runner import await_all_streams, start_foreach_batch
from tests.builders import BASE_TIME, frame, land, make_message_rows, messages
from tests.comparison import physical_plan, collect_sorted_tuples

ROWS = "key STRING, n INT"


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), TableLayout(partition_by=("key",)))
    table.append(frame(spark, ROWS, []), "empty")
    assert table.read().dtypes == [("key", "string"), ("n", "int")]
    for batch_id in ("one", "one", "two"):
        table.append(frame(spark, ROWS, [("007", 1)]), batch_id)
    assert collect_sorted_tuples(table.read(with_batch=True)) == [
        ("007", 1, "one"),
        ("007", 1, "two"),
    ]


def test_stream_on_empty_table_reads_partitions_added_later(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path / "table"), TableLayout(partition_by=("key",))
    )
    table.append(frame(spark, ROWS, []))
    stream, received_rows = table.read_stream(), []
    table.append(frame(spark, ROWS, [("007", 1)]))
    await_all_streams(
        start_foreach_batch(
            stream,
            lambda batch_df, _: received_rows.extend(collect_sorted_tuples(batch_df)),
            str(tmp_path / "done"),
        )
    )
    assert received_rows == [("007", 1)]


def test_append_unseen_skips_existing_keys_including_null(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.append_unseen(frame(spark, ROWS, [(None, 1), ("a", 1)]), ["key"])
    table.append_unseen(frame(spark, ROWS, [(None, 2), ("b", 2)]), ["key"])
    assert collect_sorted_tuples(table.read()) == [(None, 1), ("a", 1), ("b", 2)]


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    table.append(spark.range(1), "good")
    with pytest.raises(PySparkException):
        table.append(spark.range(1, 9).filter("assert_true(id < 8) IS NULL"), "next")
    assert collect_sorted_tuples(table.read()) == [(0,)]
    table.append(spark.range(1, 3), "next")
    assert table.read().count() == 3


def test_upserts_replace_by_key_across_snapshots_and_keep_old_versions(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), ["key"])
    initial_snapshot = table.replace(frame(spark, ROWS, [("kept", 0), (None, 0)]))
    expected = {"kept": 0}
    for n in range(1, 6):
        changes = {None: n, f"new{n}": n}
        table.upsert(frame(spark, ROWS, changes.items()), f"batch{n}")
        expected |= changes
        assert sorted(collect_sorted_tuples(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
    table.upsert(frame(spark, ROWS, [("replayed", 9)]), "batch5")
    assert dict(collect_sorted_tuples(table.read())) == expected
    assert len(list(tmp_path.glob("*-snapshot*"))) > 1 and list(
        tmp_path.glob("*-changes-*")
    )
    assert collect_sorted_tuples(initial_snapshot) == [(None, 0), ("kept", 0)]


def test_scratch_tables_use_shared_root_and_are_deleted_on_scope_exit(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        file = Path(urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            urlparse(scratch.shared_root(spark)).path
        )
    assert not file.exists()
    assert outer_df.count() == 3


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_replay_delivers_all_rows_in_multiple_micro_batches(spark, tmp_path):
    path = land(
        tmp_path / "table",
        schemas.MAPPING_MESSAGES_SCHEMA,
        make_message_rows(["x"] * 20),
    )
    stream = topics.replay(
        spark, path, schemas.MAPPING_MESSAGES_SCHEMA, batches=3
    ).read_stream(spark)
    batch_sizes = []
    await_all_streams(
        start_foreach_batch(
            stream,
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
            str(tmp_path / "done"),
        )
    )
    assert len(batch_sizes) >= 3 and sum(batch_sizes) == 20


def test_messages_round_trip_through_kafka_records(spark):
    messages_df = frame(
        spark,
        "host_name STRING, message_key STRING, payload STRING",
        [("h", None, '"é"')],
    )
    kafka_records = topics.to_kafka_records(messages_df).selectExpr(
        "*",
        "5L AS offset",
        "2 AS partition",
        f"timestamp'{BASE_TIME.isoformat()}' AS timestamp",
    )
    assert collect_sorted_tuples(topics.from_kafka_records(kafka_records)) == [
        (5 * 2**16 + 2, None, "h", BASE_TIME, '"é"')
    ]
    assert topics.open_topic("kafka://a:1,b:2/maps") == topics.KafkaTopic(
        "a:1,b:2", "maps"
    )


def test_archive_writes_from_staged_parquet_files_instead_of_cache(
    spark, tmp_path, monkeypatch
):
    plans, original_append = [], BatchTable.append

    def capture_plan_and_append(table, df, batch):
        plans.append(physical_plan(df))
        return original_append(table, df, batch)

    monkeypatch.setattr(BatchTable, "append", capture_plan_and_append)
    archive = MessageArchive(spark, str(tmp_path))
    archive.add(messages(spark, ['{"mapName": "m"}', "junk"]))
    assert len(plans) == 2
    assert all(
        "FileScan parquet" in plan and "InMemoryTableScan" not in plan for plan in plans
    )
    assert collect_sorted_tuples(archive.documents.read(), "document") == [
        ('{"mapName": "m"}',)
    ]
    assert collect_sorted_tuples(archive.quarantine.read(), "payload") == [("junk",)]


def test_replay_splits_large_file_by_size_without_adding_batches(
    spark, tmp_path, configure
):
    spark.range(3_000, numPartitions=1).write.parquet(
        path := str(tmp_path / "saved topic")
    )
    (file,) = Path(path).glob("*.parquet")
    configure(REPLAY_BYTES_PER_FILE.key, file.stat().st_size // 10 + 1)
    topic = topics.replay(spark, path, "id BIGINT", batches=2)
    assert (len(topic.read(spark).inputFiles()), topic.files_per_batch) == (10, 5)
    assert collect_sorted_tuples(topic.read(spark)) == collect_sorted_tuples(
        spark.range(3_000)
    )
