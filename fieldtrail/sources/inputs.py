"""Batch readers for the input tables."""

from __future__ import annotations

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fieldtrail import schemas
from fieldtrail.operators.documents import parse_valid_documents
from fieldtrail.operators.relational import add_columns, spread, union_all
from fieldtrail.sources.tables import SnapshotTable


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema, avoiding a schema inference job."""
    return spark.read.schema(schema).parquet(path)


def read_mapping_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved copy of the document topic."""
    return spread(read_table(spark, path, schemas.MAPPING_MESSAGES_SCHEMA))


def read_documents(
    spark: SparkSession, path: str, keep_text: bool = False
) -> DataFrame:
    """Read valid documents from a saved copy of the topic, or from a typed table built from one.

    Parsing dominates the cost of most jobs, so multiple jobs should share the typed table.
    """
    if not keep_text and (typed_table := SnapshotTable(spark, path)).exists():
        return typed_table.read()
    return parse_valid_documents(read_mapping_messages(spark, path), keep_text)


def read_log_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved copy of the log topic."""
    return spread(read_table(spark, path, schemas.LOG_MESSAGES_SCHEMA))


def read_packages(
    spark: SparkSession, path: str, from_files: bool = False
) -> DataFrame:
    """Read export packages from a Parquet table or the download folder, adding ``size_bytes``."""
    if not from_files:
        packages = read_table(spark, path, schemas.EXPORT_PACKAGES_SCHEMA)
        return add_columns(packages, size_bytes="bigint(length(content))")
    binary_files = spark.read.format("binaryFile").load(path)
    files = binary_files.selectExpr(
        "substring_index(path, '/', -1) AS file_name",
        "modificationTime AS modified_at",
        "content",
        "length AS size_bytes",
    )
    # Spark lists zero-byte files but returns no rows for them. Add them with a null modified_at.
    file_names = [unquote(url.rpartition("/")[2]) for url in binary_files.inputFiles()]
    listed_files = spark.createDataFrame(
        pa.table({"file_name": pa.array(file_names, pa.string())})
    )
    empty_files = listed_files.join(files.select("file_name"), "file_name", "left_anti")
    return union_all([files, add_columns(empty_files, content="X''", size_bytes="0L")])
