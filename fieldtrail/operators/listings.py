"""Detect changed mappings from polls of the asset catalog."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrail.operators.relational import get_latest_per_key, aggregate_by, union_all
from fieldtrail.operators.skew import RunningAggregate, add_running_aggregates
from fieldtrail.runtime.scratch import materialize

MAPPING_TYPE = "DTEMPLATE"
INITIAL_CURSOR = datetime(1900, 3, 1, 12, tzinfo=UTC)

IS_MAPPING_VERSION = f"asset_type = '{MAPPING_TYPE}' AND update_time IS NOT NULL"


def get_max_timestamp(df: DataFrame, column: str) -> datetime | None:
    """Return the maximum value of a timestamp column, in UTC."""
    (micros,) = df.selectExpr(f"unix_micros(max({column}))").first()
    epoch = datetime.fromtimestamp(0, UTC)
    return None if micros is None else epoch + timedelta(microseconds=micros)


def get_current_cursor(cursors: DataFrame) -> datetime:
    """Return the latest saved ``last_run``, or `INITIAL_CURSOR` if none was saved."""
    return get_max_timestamp(cursors, "last_run") or INITIAL_CURSOR


def changed_assets(listings: DataFrame, cursor: datetime) -> DataFrame:
    """Return the latest listing row for each mapping updated at or after the cursor."""
    recent = listings.filter(IS_MAPPING_VERSION).filter(
        F.col("update_time") >= F.lit(cursor)
    )
    return get_latest_per_key(recent, ["asset_id"], ["update_time", "listing_id"])


def with_asset_count(assets: DataFrame) -> DataFrame:
    """Add ``run_assets``, the total number of changed assets, to every row."""
    return assets.withColumn("run_assets", assets.selectExpr("count(*)").scalar())


def build_export_manifest(
    assets: DataFrame, packages: DataFrame, run_time: datetime
) -> DataFrame:
    """Return each changed mapping's export job and package file, and whether the file has landed."""
    run_timestamp = run_time.astimezone(UTC).strftime("%d/%m/%Y %H:%M:%S")
    exports = assets.selectExpr(
        "asset_id",
        "substring_index(asset_path, '/', -1) AS asset_name",
        f"concat(asset_id, '^', asset_name, '^{MAPPING_TYPE}.zip') AS package_name",
        f"concat(asset_id, '_', asset_name, '_{MAPPING_TYPE}_{run_timestamp}') AS job_name",
    )
    package_status = packages.selectExpr(
        "file_name AS package_name", "size_bytes > 0 AS is_landed"
    )
    # Assets without a path have a null join key, so they bypass the join to avoid skewing one task.
    joined = exports.filter("package_name IS NOT NULL").join(
        package_status, "package_name", "left"
    )
    manifest = union_all([exports.filter("package_name IS NULL"), joined])
    return manifest.fillna({"is_landed": False})


def build_cursor_history(listings: DataFrame) -> DataFrame:
    """Return the cursor before and after each poll, with changed asset and missed version counts.

    A version is missed if the cursor is already past its update time when it is first listed.
    """
    polls = aggregate_by(
        listings,
        ["listed_at"],
        newest=f"max(IF({IS_MAPPING_VERSION}, update_time, NULL))",
    )
    running_max = {"earlier": RunningAggregate("max", "newest", "earlier")}
    polls = add_running_aggregates(materialize(polls), [], "listed_at", running_max)
    cursors = materialize(
        polls.withColumn("first_cursor", F.lit(INITIAL_CURSOR)).selectExpr(
            "listed_at",
            "greatest(earlier, first_cursor) AS cursor_before",
            "greatest(cursor_before, newest) AS cursor_after",
        )
    )

    versions = listings.filter(IS_MAPPING_VERSION).select(
        "listed_at", "asset_id", "update_time"
    )
    detected = versions.join(cursors, "listed_at").filter(
        "update_time >= cursor_before"
    )
    first_listed = aggregate_by(
        versions, ["asset_id", "update_time"], listed_at="min(listed_at)"
    )
    missed = first_listed.join(cursors, "listed_at").filter(
        "update_time < cursor_before"
    )
    count_dfs = [
        aggregate_by(
            detected, ["listed_at"], changed_assets="count(DISTINCT asset_id)"
        ),
        aggregate_by(missed, ["listed_at"], missed_versions="count(*)"),
    ]
    for count_df in count_dfs:
        cursors = cursors.join(count_df, "listed_at", "left")
    return cursors.fillna({"changed_assets": 0, "missed_versions": 0})
