"""Tests for bit-sliced Hamming search and SimHash near-duplicate grouping."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fieldtrail.llm.bit_planes import find_pairs_within_radius
from fieldtrail.llm.frames import ROW_KEY, join_one_per_key
from fieldtrail.llm.simhash import (
    BUCKET_SIZE,
    drop_near_duplicates,
    build_hamming_edges,
    find_near_duplicate_groups,
)
from fieldtrail.operators.traversal import connected_components
from fieldtrail.runtime.scratch import materialize
from tests.comparison import physical_plan
from tests.llm.brute_force import group_by_hamming_distance, find_near_duplicates
from tests.llm.corpora import (
    edge_case_rows,
    documents,
    sort_rows,
    generate_text,
    table,
    with_conflicting_columns,
)


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate fingerprints that skew buckets by flipping a few of 24 fixed bits in earlier values."""
    rng = random.Random(count)
    bits = rng.sample(range(64), 23) + [63]
    values = [rng.getrandbits(64)]
    while len(values) < count:
        flipped_bits = set(rng.choices(bits, k=rng.randint(1, 7)))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    return values


def near_duplicate_rows() -> list[tuple]:
    rows = []
    for group in range(12):
        words = generate_text(group, 500).split()
        for variant in range(6):
            words[37 * variant] = "edited"
            rows.append((100 - 12 * variant - group, " ".join(words)))
    return [*rows, (200, rows[0][1].upper()), (None, rows[7][1]), *edge_case_rows()]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_search_matches_brute_force(radius):
    values = generate_clustered_fingerprints(400)
    ends = np.repeat([1, 64, 65, 300, 400], [1, 63, 1, 235, 100])
    batches = find_pairs_within_radius(np.array(values, np.uint64), ends, radius)
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (i, j)
        for i in range(400)
        for j in range(i + 1, ends[i])
        if (values[i] ^ values[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize("bucket_size", [40, 2048])
def test_splitting_skewed_buckets_preserves_connected_components(
    spark, configure, bucket_size
):
    configure(BUCKET_SIZE.key, bucket_size)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 101)
    values = set(generate_clustered_fingerprints(500))
    signed_values = np.array(list(values), np.uint64).view(np.int64).tolist()
    edges = build_hamming_edges(
        table(spark, zip(signed_values), fingerprint=pa.int64()), 3
    )
    groups = defaultdict(set)
    for vertex, label in (
        connected_components(edges).select("vertex", "label").collect()
    ):
        groups[label].add(vertex % 2**64)
    expected = [
        group for group in group_by_hamming_distance(values, 3) if len(group) > 1
    ]
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected))


def test_near_duplicate_groups_match_reference(spark):
    rows = near_duplicate_rows()
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows), "fingerprint")
    )
    actual_df = groups_df.selectExpr(
        "doc_id", "lpad(lower(hex(fingerprint)), 16, '0')", "component_id"
    )
    expected = find_near_duplicates(rows)
    assert sort_rows(actual_df.collect()) == sort_rows(expected)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 10


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text("copied", 60)
    rows = [
        (3, text),
        (2, text),
        (2, text),
        (None, text),
        (5, None),
        (4, ""),
        (None, "alone"),
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "row_rank")
    )
    expected = [(2, text, "clash"), (4, "", "clash"), (None, "alone", "clash")]
    assert (
        sort_rows(deduped_df.select("doc_id", "text", "row_key").collect()) == expected
    )
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_join_one_per_key_shuffles_each_side_once(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = materialize(documents(spark, [(1, "text")]))
    joined_df = join_one_per_key(
        docs, materialize(docs.selectExpr(f"{ROW_KEY} AS row_key"))
    )
    assert physical_plan(joined_df).count("Exchange") == 2
