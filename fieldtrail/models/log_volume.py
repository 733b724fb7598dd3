"""Hourly log volume baselines and anomaly detection for each log source."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrail.functions.clock import DAY, HOUR, utc_date, utc_hour
from fieldtrail.operators.relational import add_columns, aggregate_by
from fieldtrail.runtime.scratch import materialize

ANOMALY_THRESHOLD = 3

_HOUR_KEY = ["source_name", "day", "hour"]


def hourly_counts(log_lines: DataFrame) -> DataFrame:
    """Count log lines per source and UTC hour, zero-filling all 24 hours of each day with logs."""
    source_hours = log_lines.selectExpr(
        "source_name",
        f"{utc_date('received_at')} AS day",
        f"{utc_hour('received_at')} AS hour",
    )
    counts = materialize(aggregate_by(source_hours, _HOUR_KEY, line_count="count(*)"))
    # The array stays small: it grows with the date range, not with the number of log lines.
    days = counts.selectExpr("collect_set(day)").scalar()
    sources = counts.filter("source_name IS NOT NULL").select("source_name").distinct()
    grid = add_columns(sources.withColumn("days", days), day="explode(days)").drop(
        "days"
    )
    grid = add_columns(grid, hour="explode(sequence(0, 23))")
    return grid.join(counts, _HOUR_KEY, "left").fillna({"line_count": 0})


def fit_hourly_baseline(counts: DataFrame, until: date) -> DataFrame:
    """Compute the count's mean and standard deviation per source and hour of day before ``until``."""
    return aggregate_by(
        counts.filter(F.col("day") < until),
        ["source_name", "hour"],
        expected="avg(line_count)",
        spread="stddev_pop(line_count)",
    )


def score_hours(counts: DataFrame, baseline: DataFrame, since: date) -> DataFrame:
    """Compute the z-score of each hour from ``since`` onward and flag anomalies.

    The baseline's standard deviation is floored at 1.
    """
    joined = counts.filter(F.col("day") >= since).join(
        baseline, ["source_name", "hour"], "left"
    )
    return joined.selectExpr(
        "source_name",
        f"timestamp_seconds(bigint(unix_date(day)) * {DAY} + hour * {HOUR}) AS hour_start",
        "line_count",
        "expected",
        "spread",
        "(line_count - expected) / greatest(spread, 1D) AS score",
        f"coalesce(round(abs(score), 6) > {ANOMALY_THRESHOLD}, false) AS is_anomaly",
    )
