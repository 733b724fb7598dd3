"""Tests for the loser-tree merge and substring deduplication."""

from __future__ import annotations

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldtrail.llm.substring_dedup import (
    SUFFIXES_PER_BUCKET,
    remove_repeated_substrings,
)
from fieldtrail.llm.suffix_merge import merge_runs
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpora import (
    edge_case_rows,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

BYTE_STRINGS = st.lists(st.sampled_from([0, 1, 255]), max_size=6).map(bytes)


def common_prefix_lengths(strings: list[bytes]) -> list[int]:
    return [len(commonprefix(pair)) for pair in zip([b"", *strings], strings)]


def assert_matches_reference(spark, rows, window):
    docs = with_conflicting_columns(
        documents(spark, rows), "removed", "kept", "id", "segments"
    )
    result_df = remove_repeated_substrings(docs, window)
    actual = result_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(removed)", "kept"
    ).collect()
    assert sort_rows(actual) == sort_rows(remove_repeated_spans(rows, window))


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(BYTE_STRINGS, max_size=8).map(sorted), max_size=9))
def test_merge_runs_returns_sorted_order_and_lcp_array(runs):
    strings = [string for run in runs for string in run]
    run_lcps = [length for run in runs for length in common_prefix_lengths(run)]
    tails = b"".join(string[lcp:] for string, lcp in zip(strings, run_lcps))
    lengths = np.array(list(map(len, strings)), int)
    run_sizes = list(map(len, runs))
    order, merged_lcps = merge_runs(run_sizes, np.array(run_lcps, int), lengths, tails)
    assert sorted(order) == list(range(len(strings)))
    assert [strings[index] for index in order] == sorted(strings)
    assert merged_lcps.tolist() == common_prefix_lengths(sorted(strings))


def test_matches_reference_on_duplicates_shared_passages_and_edge_cases(spark):
    passage = generate_text("passage", 200, "cc")
    rows = [
        (i, f"{generate_text(i, i)} {passage[i : 90 + 2 * i]} {generate_text(-i, 30)}")
        for i in range(60)
    ]
    rows += [(-5, rows[40][1]), (None, rows[50][1]), (70, "a" * 100), (71, "b" * 101)]
    rows += [(72, "ab\0" * 40_000), (73, "c" * 99), (74, "c" * 99), *edge_case_rows()]
    assert_matches_reference(spark, [*rows, (75, rows[-1][1][1000:200_000])], 100)


@pytest.mark.parametrize("per_bucket", [100_000, 40])
@pytest.mark.parametrize("window", [2, 9, 16, 33])
def test_matches_reference_with_skewed_anchors(spark, configure, window, per_bucket):
    configure(SUFFIXES_PER_BUCKET.key, per_bucket)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 11)
    rng = random.Random(window)
    fragments = ["a", "\0", "ab" * 3, "é", "abcdefgh" * 2]
    rows = [(i - 30, "".join(rng.choices(fragments, k=i))) for i in range(70)]
    assert_matches_reference(spark, rows + rows[::9], window)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_null_and_short_inputs(spark, rows):
    assert_matches_reference(spark, rows, 100)
