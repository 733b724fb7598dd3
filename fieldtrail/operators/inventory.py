"""Inventory of the columns and connections that mappings use, and ingestion lag metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrail.functions.clock import seconds_between, utc_date
from fieldtrail.operators import wiring
from fieldtrail.operators.graph import TYPE_COLUMNS
from fieldtrail.operators.relational import aggregate_by, union_all

SKETCH_BITS = 14
"""Each HyperLogLog sketch has ``2 ** SKETCH_BITS`` buckets, for a standard error of 0.8%."""

_SKETCH_AGGREGATES = {
    "documents": "coalesce(sum(documents), 0)",
    "distinct_columns": "hll_sketch_estimate(hll_union_agg(sketch))",
}


def column_catalog(current_documents: DataFrame) -> DataFrame:
    """Return every physical column referenced by current documents, flagging type conflicts."""
    column_refs = wiring.get_column_mentions(current_documents).selectExpr(
        "guid",
        *(
            f"`{part}` AS {part}_name"
            for part in ("server", "database", "schema", "table")
        ),
        "column_name",
        "map_id",
        f"struct({', '.join(TYPE_COLUMNS)}) AS variant",
        "struct(~unix_micros(update_time), ~message_id, id, field_id) AS newest_first",
    )
    catalog = aggregate_by(
        column_refs,
        [
            "guid",
            "server_name",
            "database_name",
            "schema_name",
            "table_name",
            "column_name",
        ],
        maps="count(DISTINCT map_id)",
        variants="count(DISTINCT variant)",
        newest="min_by(variant, newest_first)",
    )
    return catalog.selectExpr(
        "* EXCEPT (newest)", "variants > 1 AS has_conflict", "newest.*"
    )


def summarize_connection_usage(current_documents: DataFrame) -> DataFrame:
    """Count the maps, projects, tables and hosts for each connection in use."""
    return aggregate_by(
        wiring.steps(current_documents).filter("connection_id IS NOT NULL"),
        ["connection_id"],
        maps="count(DISTINCT map_id)",
        projects="count(DISTINCT project_name)",
        tables_read="count(DISTINCT IF(starts_link, `table`, NULL))",
        tables_written="count(DISTINCT IF(ends_link, `table`, NULL))",
        hosts="count(DISTINCT host)",
        maps_missing="count(DISTINCT IF(has_connection, NULL, map_id))",
    )


def aggregate_type_variants(documents: DataFrame) -> DataFrame:
    """Return first and last seen times and the message count per physical column and declared type.

    This is a plain aggregation, so ``documents`` may be a streaming DataFrame.
    """
    declarations = wiring.with_declared_columns(documents).selectExpr(
        "update_time", "inline(declared)"
    )
    return aggregate_by(
        declarations,
        ["guid", *TYPE_COLUMNS, "table_name", "column_name"],
        first_seen="min(update_time)",
        last_seen="max(update_time)",
        messages="count(*)",
    )


def build_daily_column_sketches(documents: DataFrame) -> DataFrame:
    """Count documents and build a mergeable sketch of their columns per project and UTC update date."""
    columns = wiring.with_declared_columns(documents).selectExpr(
        "project_name",
        f"{utc_date('update_time')} AS update_date",
        "posexplode_outer(declared.guid) AS (position, guid)",
    )
    return aggregate_by(
        columns,
        ["project_name", "update_date"],
        documents="count_if(coalesce(position, 0) = 0)",
        sketch=f"hll_sketch_agg(guid, {SKETCH_BITS})",
    )


def rollup_distinct_columns(sketches: DataFrame) -> DataFrame:
    """Estimate distinct column counts per project and day, per project, and overall."""
    grains = {
        "day": ["project_name", "update_date"],
        "project": ["project_name"],
        "all": [],
    }
    return union_all(
        aggregate_by(sketches, keys, **_SKETCH_AGGREGATES).selectExpr(
            f"'{grain}' AS grain", "*"
        )
        for grain, keys in grains.items()
    )


def estimate_distinct_columns_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct column counts per project over an inclusive date range."""
    in_range = sketches.filter(F.col("update_date").between(start_date, end_date))
    return aggregate_by(in_range, ["project_name"], **_SKETCH_AGGREGATES)


def estimate_lag_quantiles(documents: DataFrame) -> DataFrame:
    """Estimate quantiles of the lag in seconds from map update to receipt, per UTC ingest date."""
    lags = documents.selectExpr(
        f"{utc_date('received_at')} AS ingest_date",
        f"{seconds_between('update_time', 'received_at')} AS lag",
    )
    daily_stats = aggregate_by(
        lags,
        ["ingest_date"],
        documents="count(*)",
        p="percentile_approx(lag, array(0.5, 0.9, 0.99), 10000)",
        max_lag="max(lag)",
    )
    return daily_stats.selectExpr(
        "ingest_date",
        "documents",
        "p[0] AS p50",
        "p[1] AS p90",
        "p[2] AS p99",
        "max_lag",
    )
