"""Streaming jobs that publish documents and log lines to their topics."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldtrail.functions.json_text import encode_json_string
from fieldtrail.operators.documents import parse_valid_documents
from fieldtrail.operators.logs import encode_lines_as_messages
from fieldtrail.operators.packages import encode_document_messages
from fieldtrail.operators.relational import add_columns
from fieldtrail.sources.tables import BatchTable
from fieldtrail.sources.topics import FolderTopic, RotatedLogSource, Topic
from fieldtrail.streaming.runner import start

_REPLAY_PARTITIONS = 64


def start_document_publisher(
    spark: SparkSession,
    documents_path: str,
    sink: Topic,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish each extracted document, keyed by its asset."""
    documents_df = BatchTable(spark, documents_path).read_stream()
    return start(
        encode_document_messages(documents_df), sink.writer, checkpoint, interval
    )


def start_log_shipper(
    spark: SparkSession,
    source: FolderTopic | RotatedLogSource,
    sink: Topic,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish every line of new log files, including malformed and empty lines."""
    return start(
        encode_lines_as_messages(source.read_stream(spark)),
        sink.writer,
        checkpoint,
        interval,
    )


def start_replay_filter(
    spark: SparkSession,
    source: Topic,
    sink: Topic,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate and forward valid documents, no matter how late a duplicate arrives.

    Streaming deduplication shuffles all copies of a document to one task. To limit skew, a first
    pass deduplicates within salt buckets (``lane``), so that task receives at most a few dozen
    copies. Only hashes are kept in state.
    """
    documents_df = parse_valid_documents(
        source.read_stream(spark), keep_text=True
    ).selectExpr(
        "md5(document_text) AS document_md5",
        f"pmod(xxhash64(message_id), {_REPLAY_PARTITIONS}) AS lane",
        "map_id",
        "update_time",
        "message_id",
        "received_at",
        "document_text",
    )
    deduped_df = documents_df.dropDuplicates(["document_md5", "lane"]).dropDuplicates(
        ["document_md5"]
    )
    messages_df = add_columns(
        deduped_df, message_key="map_id", payload=encode_json_string("document_text")
    )
    return start(
        messages_df.drop("lane", "document_text"), sink.writer, checkpoint, interval
    )
