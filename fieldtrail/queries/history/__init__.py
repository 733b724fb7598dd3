"""Queries on how mappings and the graph change over time."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from fieldtrail.plans import reports
from fieldtrail.queries.data_folder import DataFolder, create_workspace
from fieldtrail.runtime.scratch import materialize
from fieldtrail.streaming.runner import await_all_streams

AS_OF_TIME = datetime(2025, 3, 16, tzinfo=UTC)


def mapping_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every map version with its validity period, handling replayed and late messages."""
    messages_path = DataFolder(spark, data_dir).messages_path
    return reports.write_version_history(spark, messages_path, create_workspace(spark))
