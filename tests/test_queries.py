"""Check each built-in query on the sample data against DuckDB, exactly or within its stated tolerance."""

from __future__ import annotations

import bisect

import pyarrow as pa
import pytest

from fieldtrail.queries.catalog import get_all_queries, build_duckdb_statements
from tests.comparison import assert_same_table, collect_dicts

QUERIES = get_all_queries()


@pytest.mark.parametrize("name", build_duckdb_statements())
def test_query_matches_duckdb_result(spark, data_dir, tables, name):
    assert_same_table(QUERIES[name](spark, data_dir), tables.result(name))


def test_approx_downstream_reach_is_within_tolerance(spark, data_dir, tables):
    exact = {
        row["guid"]: row["reach"]
        for row in tables.result("exact_downstream_reach").to_pylist()
    }
    rows = collect_dicts(QUERIES["approx_downstream_reach"](spark, data_dir))
    assert {row["guid"]: row["reach"] for row in rows} == pytest.approx(exact, rel=0.1)


def test_approx_distinct_columns_is_within_tolerance(spark, data_dir, tables):
    def index_counts_by_group(rows):
        key_columns = ("grain", "project_name", "update_date", "documents")
        return {
            tuple(row[name] for name in key_columns): row["distinct_columns"]
            for row in rows
        }

    exact = index_counts_by_group(tables.result("exact_distinct_columns").to_pylist())
    estimates = index_counts_by_group(
        collect_dicts(QUERIES["approx_distinct_columns"](spark, data_dir))
    )
    assert estimates == pytest.approx(exact, rel=0.05)


def test_approx_lag_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, tables
):
    lags_by_date = {
        row["ingest_date"]: row["lags"]
        for row in tables.result("sorted_lags").to_pylist()
    }
    for row in collect_dicts(QUERIES["approx_lag_quantiles"](spark, data_dir)):
        lags = lags_by_date.pop(row["ingest_date"])
        assert (row["documents"], row["max_lag"]) == (len(lags), lags[-1])
        rank_tolerance = 0.005 * len(lags) + 1
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = lags.index(row[column]) + 1
            max_rank = bisect.bisect_right(lags, row[column])
            assert (
                min_rank - rank_tolerance
                <= quantile * len(lags)
                <= max_rank + rank_tolerance
            )
    assert not lags_by_date


def test_stream_drop_replays_deduplicates_by_document_hash(spark, data_dir, tables):
    expected_by_md5 = {
        row["document_md5"]: row
        for row in tables.result("distinct_document_texts").to_pylist()
    }
    for row in collect_dicts(QUERIES["stream_drop_replays"](spark, data_dir)):
        expected = expected_by_md5.pop(row["document_md5"])
        assert row["message_id"] in expected["message_ids"]
        assert (row["map_id"], row["update_time"]) == (
            expected["map_id"],
            expected["update_time"],
        )
    assert not expected_by_md5
