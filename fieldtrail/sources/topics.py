"""Streaming sources and sinks backed by Kafka or by a Parquet directory that emulates a topic."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from fieldtrail.functions.syntax import quote
from fieldtrail.operators.relational import add_columns
from fieldtrail.runtime.folders import Folder
from fieldtrail.runtime.scratch import ScratchFolder
from fieldtrail.runtime.settings import REPLAY_BYTES_PER_FILE
from fieldtrail.sources.inputs import read_table

_KAFKA_SCHEME = "kafka://"
_MAX_KAFKA_PARTITIONS = 2**16
_UNSPLIT_PARTITION_BYTES = str(2**44)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet message files, with exactly-once writes.

    If ``schema`` is omitted, it is inferred from the existing files.
    """

    path: str
    schema: str | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read if self.schema is None else spark.read.schema(self.schema)
        return reader.parquet(self.path)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(self.schema or self.read(spark).schema)
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if Folder(spark, self.path).is_file():
            # The file source requires a directory or a glob, so match a single file with a glob.
            parent, separator, name = self.path.rpartition("/")
            return reader.parquet(f"{parent}{separator}{{{name}}}")
        return reader.parquet(self.path)

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer, adding ``received_at`` if missing to mimic a broker timestamp."""
        if "received_at" not in messages_df.columns:
            messages_df = add_columns(messages_df, received_at="current_timestamp()")
        return messages_df.writeStream.format("parquet").option("path", self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, whose writes are at-least-once."""

    servers: str
    name: str
    starting_offsets: str = "latest"
    messages_per_batch: int | None = None

    def read_stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        reader = reader.options(
            subscribe=self.name,
            startingOffsets=self.starting_offsets,
            includeHeaders=True,
        )
        if self.messages_per_batch is not None:
            reader = reader.option("maxOffsetsPerTrigger", self.messages_per_batch)
        return from_kafka_records(reader.load())

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        writer = to_kafka_records(messages_df).writeStream.format("kafka")
        return writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        )


Topic = FolderTopic | KafkaTopic


@dataclass(frozen=True)
class RotatedLogSource:
    """A streaming source of fully written text log files at ``<path>/<host>/<file>``.

    Files are read line by line, so they can be any size. Each file is read by a single task so
    that its lines can be numbered.
    """

    path: str

    def read_stream(self, spark: SparkSession) -> DataFrame:
        def add_positions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            last_file, lines_read = None, 0
            for pdf in batches:
                position = pdf.groupby("file_path").cumcount()
                position += lines_read * (pdf["file_path"] == last_file)
                last_file = pdf["file_path"].iloc[-1]
                lines_read = position.iloc[-1] + 1
                yield pdf.assign(position=position)

        reader = _clone_session_without_file_splits(spark).readStream
        raw_df = reader.text(
            self.path, lineSep="\n", recursiveFileLookup=True
        ).selectExpr(
            "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_path",
            "make_valid_utf8(value) AS line_text",
        )
        df = raw_df.mapInPandas(
            add_positions, "file_path STRING, line_text STRING, position INT"
        )
        return df.selectExpr(
            "xxhash64(file_path, position) AS line_id",
            "split_part(file_path, '/', -2) AS host_name",
            "split_part(file_path, '/', -1) AS log_file",
            "position + 1 AS line_no",
            "line_text",
        )


def open_topic(location: str) -> Topic:
    """Return the topic for a ``kafka://<servers>/<name>`` URI or a directory path."""
    if not location.startswith(_KAFKA_SCHEME):
        return FolderTopic(location)
    servers, _, name = location.removeprefix(_KAFKA_SCHEME).partition("/")
    return KafkaTopic(servers, name)


def replay(
    spark: SparkSession, path: str, schema: str, batches: int = 1
) -> FolderTopic:
    """Return a topic that replays a stored table in at least ``batches`` micro-batches.

    A table with enough files is streamed in place; otherwise it is first repartitioned into scratch
    files. Neither the size of those files nor the number of batches grows with the table.
    """
    df = read_table(spark, path, schema)
    num_files = len(df.inputFiles())
    cores = spark.sparkContext.defaultParallelism
    if num_files < batches * cores:
        path = ScratchFolder(spark, "topic").path
        total_bytes = sum(
            Folder(spark, unquote(url)).size_bytes() for url in df.inputFiles()
        )
        num_partitions = batches * max(
            cores, math.ceil(total_bytes / batches / REPLAY_BYTES_PER_FILE.get(spark))
        )
        df.repartition(num_partitions).write.mode("append").parquet(path)
        num_files = len(read_table(spark, path, schema).inputFiles())
    return FolderTopic(path, schema, max(1, num_files // batches))


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. ``message_id`` is unique and increases with the offset."""
    host_expr = "get(filter(headers, header -> header.key = 'host_name'), 0).value"
    return records_df.selectExpr(
        f"offset * {_MAX_KAFKA_PARTITIONS} + partition AS message_id",
        "string(key) AS message_key",
        f"string({host_expr}) AS host_name",
        "timestamp AS received_at",
        "string(value) AS payload",
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka records. Columns other than the key and payload become headers."""
    header_cols = [
        name for name in messages_df.columns if name not in ("message_key", "payload")
    ]
    headers = [
        f"struct({quote(name)} AS key, binary(string({name})) AS value)"
        for name in header_cols
    ]
    key_expr = "message_key" if "message_key" in messages_df.columns else "string(NULL)"
    return messages_df.selectExpr(
        f"binary({key_expr}) AS key",
        "binary(payload) AS value",
        f"array({', '.join(headers)}) AS headers",
    )


def _clone_session_without_file_splits(spark: SparkSession) -> SparkSession:
    """Return a copy of the session configured to read each file in its own task."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    for key in ("maxPartitionBytes", "openCostInBytes"):
        session.conf.set(f"spark.sql.files.{key}", _UNSPLIT_PARTITION_BYTES)
    return session
