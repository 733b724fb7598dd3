"""The extraction high-water mark: the maximum ``last_run`` in a small Parquet table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fieldtrail import schemas
from fieldtrail.operators.listings import INITIAL_CURSOR, get_current_cursor
from fieldtrail.runtime.folders import Folder
from fieldtrail.sources.inputs import read_table


def load_cursor(spark: SparkSession, path: str) -> datetime:
    """Return the saved cursor, or `INITIAL_CURSOR` if none has been saved yet."""
    if not Folder(spark, path).exists():
        return INITIAL_CURSOR
    return get_current_cursor(read_table(spark, path, schemas.EXTRACT_CURSOR_SCHEMA))


def save_cursor(spark: SparkSession, path: str, cursor: datetime) -> None:
    """Append a cursor value. Readers take the maximum, so the cursor never moves backwards."""
    cursor_df = spark.range(1, numPartitions=1).select(F.lit(cursor).alias("last_run"))
    cursor_df.write.mode("append").parquet(path)
