"""Queries that train a model on the data folder and return its predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fieldtrail.plans import training
from fieldtrail.queries.data_folder import DataFolder, create_workspace

TRAIN_UNTIL = date(2025, 3, 22)


def suggest_manual_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an expression column for each manually assigned target in the held-out maps."""
    messages_path = DataFolder(spark, data_dir).messages_path
    return training.train_assignment_model(
        spark, messages_path, create_workspace(spark)
    )


def predict_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the data type of each untyped or held-out column from its name and provider."""
    return training.train_type_model(
        DataFolder(spark, data_dir).graph(), create_workspace(spark)
    )


def mapping_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster maps by size and structure, and report each map's distance from its cluster."""
    messages_path = DataFolder(spark, data_dir).messages_path
    return training.cluster_mappings(spark, messages_path, create_workspace(spark))


def log_volume_anomalies(
    spark: SparkSession, data_dir: str, train_until: date = TRAIN_UNTIL
) -> DataFrame:
    """Score each component's hourly log volume against its daily seasonal baseline."""
    messages_path = DataFolder(spark, data_dir).path("log_messages")
    return training.score_log_volume(
        spark, messages_path, create_workspace(spark), train_until
    )


def log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log line with its learned template, flagging new or rare templates."""
    messages_path = DataFolder(spark, data_dir).path("log_messages")
    return training.learn_log_templates(spark, messages_path, create_workspace(spark))
