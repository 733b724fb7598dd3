"""Queries on catalog listings and export packages."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fieldtrail import schemas
from fieldtrail.operators import listings, packages
from fieldtrail.plans import end_to_end, extraction
from fieldtrail.queries.data_folder import DataFolder, create_workspace
from fieldtrail.sources.cursor import load_cursor, save_cursor
from fieldtrail.sources.inputs import read_packages
from fieldtrail.sources.topics import FolderTopic
from fieldtrail.streaming.publishers import start_document_publisher
from fieldtrail.streaming.runner import await_all_streams

RUN_TIME = datetime(2025, 4, 5, tzinfo=UTC)


def changed_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mappings changed since the saved cursor, with their total count."""
    changed_df = _read_changed_assets(DataFolder(spark, data_dir))
    columns = ("asset_id", "listing_id", "asset_path", "updated_by", "update_time")
    return listings.with_asset_count(changed_df.select(*columns))


def export_manifest(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the export job and package of each changed mapping, flagging missing downloads."""
    folder = DataFolder(spark, data_dir)
    return extraction.write_export_manifest(
        spark,
        *_get_input_paths(folder),
        create_workspace(spark),
        folder.path("extract_cursor"),
        run_time,
    )


def advance_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cursor history per poll, with the assets picked up and the versions missed."""
    listings_path = DataFolder(spark, data_dir).path("asset_listings")
    return extraction.advance_cursor(spark, listings_path, create_workspace(spark))


def scan_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each downloaded file with its parsed file name and whether this run needs it."""
    folder = DataFolder(spark, data_dir)
    return packages.scan_packages(
        _read_export_packages(folder), _read_changed_assets(folder)
    )


def unpack_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping definitions in each package, with errors for invalid packages."""
    files = _read_export_packages(DataFolder(spark, data_dir))
    return packages.explode_definitions(packages.unzip_validly_named_packages(files))


def unpack_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connections in each package, with errors for unreadable ones."""
    files = _read_export_packages(DataFolder(spark, data_dir))
    return packages.explode_connections(packages.unzip_validly_named_packages(files))


def extract_changed_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one JSON document per package of each changed mapping, or the failure reason."""
    return _run_extraction(DataFolder(spark, data_dir), create_workspace(spark))


def publish_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the extracted documents and return the resulting messages on the topic."""
    output_path = create_workspace(spark)
    _run_extraction(DataFolder(spark, data_dir), output_path)
    topic = FolderTopic(f"{output_path}/topic", schemas.PUBLISHED_DOCUMENTS_SCHEMA)
    documents_path = extraction.get_documents_path(output_path)
    await_all_streams(
        start_document_publisher(
            spark, documents_path, topic, f"{output_path}/checkpoint"
        )
    )
    return packages.describe_messages(topic.read(spark))


def extract_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline once; return lineage rows, new edges and type alert per changed document."""
    folder = DataFolder(spark, data_dir)
    output_path = create_workspace(spark)
    cursor_path = _copy_cursor(folder, output_path)
    return end_to_end.extract_to_alerts(
        spark,
        *_get_input_paths(folder),
        output_path,
        cursor_path,
        f"{output_path}/graph",
        folder.graph(),
    )


def _read_changed_assets(folder: DataFolder) -> DataFrame:
    cursor = load_cursor(folder.spark, folder.path("extract_cursor"))
    return listings.changed_assets(folder.table("asset_listings"), cursor)


def _read_export_packages(folder: DataFolder) -> DataFrame:
    return read_packages(folder.spark, folder.path("export_packages"))


def _run_extraction(folder: DataFolder, output_path: str) -> DataFrame:
    cursor_path = _copy_cursor(folder, output_path)
    return extraction.extract_changed_mappings(
        folder.spark, *_get_input_paths(folder), output_path, cursor_path
    )


def _get_input_paths(folder: DataFolder) -> tuple[str, str]:
    return folder.path("asset_listings"), folder.path("export_packages")


def _copy_cursor(folder: DataFolder, output_path: str) -> str:
    """Copy the cursor so that the job can advance it without modifying the data folder."""
    cursor_path = f"{output_path}/cursor"
    save_cursor(
        folder.spark,
        cursor_path,
        load_cursor(folder.spark, folder.path("extract_cursor")),
    )
    return cursor_path
