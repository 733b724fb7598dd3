"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from fieldtrail import cli, schemas
from fieldtrail.sources.archive import MessageArchive
from fieldtrail.sources.tables import SnapshotTable
from tests.builders import land, make_message_rows, make_staging_documents
from tests.comparison import collect_sorted_tuples


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a directory containing two sample messages."""
    rows = make_message_rows(make_staging_documents())
    land(tmp_path / "mapping_messages.parquet", schemas.MAPPING_MESSAGES_SCHEMA, rows)
    return lambda line: cli.main(
        [arg.replace("@", str(tmp_path)) for arg in line.split()], spark
    )


def test_query_writes_result_to_snapshot_table(spark, run, tmp_path):
    run("query --name links --data-dir @ --output-path @/links")
    assert SnapshotTable(spark, str(tmp_path / "links")).read().count() == 3


def test_job_accepts_parsed_documents_table_as_input(spark, run, tmp_path):
    run("parse --messages-path @/mapping_messages.parquet --output-path @/parsed")
    run("column-catalog --messages-path @/parsed/documents --output-path @/catalog")
    assert SnapshotTable(spark, str(tmp_path / "catalog")).read().count() == 6


def test_alerts_job_reads_stored_graph(spark, run, tmp_path):
    with pytest.raises(FileNotFoundError):
        run("alerts --stored-graph @/graph --output-path @/alerts")
    run("write-graph --messages-path @/mapping_messages.parquet --graph-path @/graph")
    run(
        "alerts --stored-graph @/graph --output-path @/alerts --map-names load_stage load_dim"
    )
    alerts = SnapshotTable(spark, str(tmp_path / "alerts")).read()
    assert collect_sorted_tuples(alerts, "map_name", "hops") == [("load_stage", 6)]


@pytest.mark.parametrize("file", ["", "/part-000.parquet"])
def test_stream_without_trigger_interval_terminates(spark, run, tmp_path, file):
    source = f"@/mapping_messages.parquet{file}"
    run(f"archive --source {source} --archive-path @/archive --checkpoint @/done")
    assert (
        MessageArchive(spark, str(tmp_path / "archive")).documents.read().count() == 2
    )


@pytest.mark.parametrize(
    "line", ["query --name nothing --data-dir @", "lineage --messages-path @"]
)
def test_rejects_invalid_arguments(run, line):
    with pytest.raises(SystemExit):
        run(line)
