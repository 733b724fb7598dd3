"""Queries on the paths of the stored graph and the type changes along them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from fieldtrail.queries.data_folder import DataFolder, create_workspace
