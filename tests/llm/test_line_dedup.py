"""Tests for cuckoo filters, line deduplication and incremental line index updates."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fieldtrail.llm import cuckoo
from fieldtrail.llm.line_dedup import (
    BROADCAST_FILTER_BYTES,
    KEYS_PER_SHARD,
    LineIndex,
    dedup_lines,
)
from fieldtrail.runtime.settings import PAIRS_PER_TASK
from tests.llm.brute_force import remove_frequent_lines
from tests.llm.corpora import (
    edge_case_rows,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

SHARED_LINES = [generate_text(("shared", line), 12) for line in range(120)] + [
    "é" * 39,
    "é" * 40,
    "É" * 40,
    "",
]


def make_rows_with_shared_lines(doc_ids: range) -> list[tuple]:
    def build_text(rng: random.Random) -> str:
        lines = [*rng.choices(SHARED_LINES, k=6), *rng.choices(SHARED_LINES[-5:], k=2)]
        variants = [
            rng.choice([line, f" {line}\r", line.replace("k", "K")]) for line in lines
        ]
        return "\n".join([*variants, generate_text(rng.random(), rng.randrange(12))])

    return [(doc_id, build_text(random.Random(doc_id))) for doc_id in doc_ids]


def collect_sorted_results(result_df) -> list[tuple]:
    return sort_rows(
        result_df.select("doc_id", "n_lines", "n_dropped", "text").collect()
    )


def count_stored_tags(index: LineIndex) -> int:
    return sum(
        np.count_nonzero(cuckoo.load(row.tags)) for row in index.filters.collect()
    )


def test_cuckoo_filter_membership_after_insert_and_delete():
    retained, deleted, absent = np.random.default_rng(0).integers(
        -(2**63), 2**63, (3, 5000)
    )
    cuckoo_filter = cuckoo.build(np.concatenate((retained, deleted)))
    assert cuckoo.contains(cuckoo_filter, deleted).all()
    cuckoo.delete(cuckoo_filter, deleted)
    assert cuckoo.contains(cuckoo_filter, retained).all()
    assert cuckoo.contains(cuckoo_filter, np.concatenate((deleted, absent))).sum() < 10
    assert not cuckoo.insert(cuckoo.build(retained[:10]), absent)


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_dedup_lines_matches_reference(spark, configure, broadcast_bytes):
    configure(BROADCAST_FILTER_BYTES.key, broadcast_bytes)
    configure(PAIRS_PER_TASK.key, 50)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    rows = make_rows_with_shared_lines(range(100))
    rows += [*edge_case_rows(), *rows[95:], (None, rows[99][1]), (-1, SHARED_LINES[-5])]
    docs = with_conflicting_columns(
        documents(spark, rows), "n_lines", "dropped_lines", "lines", "digest"
    )
    assert collect_sorted_results(dedup_lines(docs)) == sort_rows(
        remove_frequent_lines(rows, rows)
    )


def test_dedup_lines_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_index_supports_incremental_inserts_and_deletes(spark, configure, tmp_path):
    configure(KEYS_PER_SHARD.key, 40)
    batches = [
        make_rows_with_shared_lines(range(start, start + 50)) for start in (0, 50, 100)
    ]
    rows = sum(batches, [])
    first_df, second_df, third_df = (documents(spark, batch) for batch in batches)
    all_docs = documents(spark, rows)

    initial_index = LineIndex.empty(spark, shards=2).insert(first_df)
    initial_index.insert(second_df).insert(first_df).save(str(tmp_path / "index"))
    full_index = LineIndex.load(spark, str(tmp_path / "index")).insert(third_df)
    assert full_index.shards == 4
    assert collect_sorted_results(
        full_index.remove_frequent_lines(all_docs)
    ) == sort_rows(remove_frequent_lines(rows, rows))

    reverted_index = full_index.delete(spark.range(50, 999).toDF("doc_id"))
    assert sort_rows(reverted_index.counts.collect()) == sort_rows(
        initial_index.counts.collect()
    )
    assert (
        count_stored_tags(reverted_index)
        == count_stored_tags(initial_index)
        < count_stored_tags(full_index)
    )
    assert collect_sorted_results(
        reverted_index.remove_frequent_lines(all_docs)
    ) == sort_rows(remove_frequent_lines(rows, batches[0]))
