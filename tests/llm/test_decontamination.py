"""Tests for benchmark contamination detection."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from fieldtrail.llm.decontamination import find_contamination
from fieldtrail.runtime.settings import PAIRS_PER_TASK
from tests.llm.brute_force import compute_contamination
from tests.llm.corpora import (
    edge_case_rows,
    documents,
    sort_rows,
    generate_text,
    table,
    with_conflicting_columns,
)


def assert_matches_reference(spark, rows, items, **options) -> list[tuple]:
    docs = with_conflicting_columns(
        documents(spark, rows), "n_words", "item_ids", "contaminated", "shingle"
    )
    benchmark = with_conflicting_columns(
        table(spark, items, item_id=pa.int64(), text=pa.string()), "width"
    )
    result_df = find_contamination(docs, benchmark, **options)
    columns = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    return sort_rows(result_df.select(*columns).collect())


def test_matches_reference_on_injected_passages_and_edge_cases(spark):
    items = [(i, generate_text(("item", i), 10 + i)) for i in range(12)]
    items += [
        (20, "two, Words"),
        (21, "ONE"),
        (22, None),
        (23, "?!"),
        (None, "É É"),
        items[3],
    ]
    words = items[11][1].split()
    rows = [
        (1, f"{generate_text(1, 40_000)} {items[5][1].upper()}"),
        (2, " ".join(words[2:12])),
        (3, " ".join(words[2:11])),
        (4, " ".join(words[11:])),
        (5, " ".join(reversed(words))),
        (6, f"{items[2][1]}\n{items[10][1].replace(' ', ' - ')}"),
        *edge_case_rows(),
    ]
    expected = sort_rows(compute_contamination(rows, items))
    assert assert_matches_reference(spark, rows, items) == expected
    assert [row[0] for row in expected if row[-1]] == [-907, 1, 2, 4, 6, 903, 904]


@pytest.mark.parametrize("shingle_words", [1, 3])
def test_matches_reference_with_hot_shingle_keys(spark, configure, shingle_words):
    configure(PAIRS_PER_TASK.key, 500)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices("abc", k=i))) for i in range(80)]
    items = [(i, " ".join(rng.choices("abc", k=4 + i))) for i in range(8)]
    actual = assert_matches_reference(
        spark, rows, items, window_words=6, shingle_words=shingle_words
    )
    assert actual == sort_rows(compute_contamination(rows, items, 6))


def test_allows_up_to_max_mismatches(spark):
    words = "a b c d e f g h i j".split()
    rows = [(i, " ".join([*words[:i], "x", *words[i + 1 :]])) for i in range(10)]
    rows.append((10, "a b x d e f g x i j"))
    actual = assert_matches_reference(
        spark, rows, [(1, " ".join(words))], max_mismatches=1
    )
    assert {row[0]: row[2] for row in actual} == {**dict.fromkeys(range(10), 10), 10: 0}


def test_handles_empty_inputs(spark):
    assert assert_matches_reference(spark, [], [(1, "some item")]) == []
    assert assert_matches_reference(spark, [(1, "some text")], []) == [
        (1, 2, 0, [], False)
    ]
