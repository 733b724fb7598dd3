"""Jobs that turn catalog listings and export packages into mapping documents."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtrail import schemas
from fieldtrail.operators import listings, packages
from fieldtrail.runtime.scratch import materialize
from fieldtrail.sources.cursor import load_cursor, save_cursor
from fieldtrail.sources.inputs import read_packages, read_table
from fieldtrail.sources.tables import BatchTable, publish


@dataclass(frozen=True)
class ExtractionResult:
    """The outcome for each changed asset, and the cursor to save after all downstream steps."""

    results: DataFrame
    next_cursor: datetime


def get_documents_path(output_path: str) -> str:
    """Return the path that extracted documents are written to."""
    return f"{output_path}/documents"


def land_documents(
    spark: SparkSession,
    listings_path: str,
    packages_path: str,
    output_path: str,
    cursor: datetime,
    package_files: bool = False,
) -> ExtractionResult:
    """Write the documents and extraction failures for mappings changed since ``cursor``.

    Rows written by an earlier run are skipped, so a rerun from the same cursor appends only data
    that has arrived since.
    """
    asset_listings = read_table(spark, listings_path, schemas.ASSET_LISTINGS_SCHEMA)
    changed_assets = materialize(listings.changed_assets(asset_listings, cursor))
    files = read_packages(spark, packages_path, package_files)
    results = materialize(packages.assemble_documents(changed_assets, files))

    is_recent = F.col("update_time") >= cursor
    documents = results.filter("status = 'extracted'").drop("status", "problems")
    BatchTable(spark, get_documents_path(output_path)).append_unseen(
        documents, ["file_name", "update_time"], look_where=is_recent
    )
    failures = results.selectExpr(
        "asset_id", "file_name", "update_time", "inline(problems)"
    )
    BatchTable(spark, f"{output_path}/failures").append_unseen(
        failures, failures.columns, look_where=is_recent
    )
    next_cursor = listings.get_max_timestamp(changed_assets, "update_time") or cursor
    return ExtractionResult(results.drop("problems"), next_cursor)


def extract_changed_mappings(
    spark: SparkSession,
    listings_path: str,
    packages_path: str,
    output_path: str,
    cursor_path: str,
    package_files: bool = False,
) -> DataFrame:
    """Write the documents for mappings changed since the saved cursor, then advance the cursor."""
    cursor = load_cursor(spark, cursor_path)
    extraction = land_documents(
        spark, listings_path, packages_path, output_path, cursor, package_files
    )
    save_cursor(spark, cursor_path, extraction.next_cursor)
    return extraction.results


def write_export_manifest(
    spark: SparkSession,
    listings_path: str,
    packages_path: str,
    output_path: str,
    cursor_path: str,
    run_time: datetime,
    package_files: bool = False,
) -> DataFrame:
    """Write the manifest of export jobs and package files that the downloader must provide."""
    asset_listings = read_table(spark, listings_path, schemas.ASSET_LISTINGS_SCHEMA)
    changed_assets = listings.changed_assets(
        asset_listings, load_cursor(spark, cursor_path)
    )
    files = read_packages(spark, packages_path, package_files)
    return publish(
        listings.build_export_manifest(changed_assets, files, run_time), output_path
    )


def advance_cursor(
    spark: SparkSession, listings_path: str, cursor_path: str
) -> DataFrame:
    """Advance the cursor through all polls, save its final value and return its history."""
    history = listings.build_cursor_history(
        read_table(spark, listings_path, schemas.ASSET_LISTINGS_SCHEMA)
    )
    final_cursor = listings.get_max_timestamp(history, "cursor_after")
    save_cursor(spark, cursor_path, final_cursor or listings.INITIAL_CURSOR)
    return history
