"""The end-to-end pipeline as a single job, from changed listings to the merged graph and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtrail import schemas
from fieldtrail.functions.identity import DEFAULT_TOOL_NAME
from fieldtrail.operators.documents import parse_valid_documents
from fieldtrail.operators.graph import EDGE_KEY, Graph, explode_edges
from fieldtrail.operators.lineage import build_column_lineage
from fieldtrail.operators.packages import encode_document_messages
from fieldtrail.operators.relational import matching, aggregate_by
from fieldtrail.operators.skew import salted_lookup_join
from fieldtrail.plans.extraction import get_documents_path, land_documents
from fieldtrail.runtime.folders import Folder
from fieldtrail.runtime.scratch import materialize
from fieldtrail.sources.cursor import load_cursor, save_cursor
from fieldtrail.sources.graph_store import GraphStore
from fieldtrail.sources.topics import FolderTopic
from fieldtrail.streaming.consumers import (
    LineageOutput,
    start_archiver,
    start_lineage_consumer,
)
from fieldtrail.streaming.publishers import start_document_publisher
from fieldtrail.streaming.runner import await_all_streams

_FINISHED_MARKER = "finished"


def extract_to_alerts(
    spark: SparkSession,
    listings_path: str,
    packages_path: str,
    output_path: str,
    cursor_path: str,
    graph_path: str,
    initial_graph: Graph | None = None,
    package_files: bool = False,
    tool_name: str = DEFAULT_TOOL_NAME,
) -> DataFrame:
    """Extract, publish and archive changed mappings, export their lineage, merge it and alert.

    Each stage checkpoints its progress and the cursor is saved last, so an interrupted run resumes
    where it stopped. Returns one row per valid document of the changed mappings.
    """
    cursor = load_cursor(spark, cursor_path)
    extraction = land_documents(
        spark, listings_path, packages_path, output_path, cursor, package_files
    )
    store = GraphStore(spark, graph_path, initial_graph)
    run_folder = _get_or_create_run(
        Folder(spark, f"{output_path}/runs"), store.version()
    )

    topic = FolderTopic(f"{output_path}/topic", schemas.PUBLISHED_DOCUMENTS_SCHEMA)
    checkpoint_root = f"{output_path}/checkpoints"
    await_all_streams(
        start_document_publisher(
            spark, get_documents_path(output_path), topic, f"{checkpoint_root}/topic"
        )
    )
    await_all_streams(
        start_archiver(
            spark, topic, f"{output_path}/archive", f"{checkpoint_root}/archive"
        ),
        start_lineage_consumer(
            spark,
            topic,
            output_path,
            graph_path,
            f"{checkpoint_root}/lineage",
            initial_graph,
            tool_name,
            record_edges=True,
        ),
    )
    save_cursor(spark, cursor_path, extraction.next_cursor)
    (run_folder / _FINISHED_MARKER).create()

    run_messages = encode_document_messages(
        extraction.results.filter("status = 'extracted'")
    )
    messages = matching(topic.read(spark), run_messages, ["message_id"])
    previous_edges = store.edges_at(run_folder.path.rpartition("@")[2])
    return _summarize_documents(
        messages, previous_edges, LineageOutput(spark, output_path)
    )


def _get_or_create_run(runs_folder: Folder, graph_version: str) -> Folder:
    """Return the unfinished run's folder, or create one suffixed with the starting graph version."""
    run_names = runs_folder.names("[0-9]*")
    if run_names and not (runs_folder / run_names[-1] / _FINISHED_MARKER).exists():
        return runs_folder / run_names[-1]
    run_folder = runs_folder / f"{len(run_names) + 1:010d}@{graph_version}"
    run_folder.create()
    return run_folder


def _load_message_edges(messages: DataFrame, output: LineageOutput) -> DataFrame:
    """Return the messages' edges, re-parsing the messages only if a batch has no recorded edges."""
    if output.receipts.batches() <= output.edges.batches():
        return output.edges.read().join(
            messages.select("message_id"), "message_id", "left_semi"
        )
    return explode_edges(
        build_column_lineage(parse_valid_documents(messages)), ["message_id"]
    )


def _summarize_documents(
    messages: DataFrame, previous_edges: DataFrame, output: LineageOutput
) -> DataFrame:
    """Return each valid message's lineage row count, new edge count and its batch's alert."""
    documents = output.receipts.read()
    edges = _load_message_edges(messages, output)
    edges = materialize(
        aggregate_by(edges, ["message_id", *EDGE_KEY], flows="count_if(kind = 'map')")
    )
    known_edges = previous_edges.selectExpr(*EDGE_KEY, "true AS is_known")
    counts = aggregate_by(
        salted_lookup_join(edges, known_edges, EDGE_KEY, ["message_id"]),
        ["message_id"],
        lineage_rows="sum(flows)",
        new_edges="count_if(is_known IS NULL)",
    )
    return (
        documents.join(messages.select("message_id", "file_name"), "message_id")
        .join(counts, "message_id", "left")
        .join(output.alerts_by_message(), "message_id", "left")
        .fillna({"lineage_rows": 0, "new_edges": 0})
        .select(
            "file_name", "map_id", "map_name", "lineage_rows", "new_edges", "message"
        )
    )
