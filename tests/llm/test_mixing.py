"""Tests for source mixing and the splitting tree that assigns blocks to shards."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from fieldtrail.llm.mixing import assign_cyclic_weights, mix_sources
from fieldtrail.llm.splitting_tree import assign_blocks_to_shards, sample_hypergeometric
from tests.comparison import physical_plan
from tests.llm.brute_force import WORD_PATTERN
from tests.llm.corpora import (
    edge_case_rows,
    sort_rows,
    generate_text,
    table,
    with_conflicting_columns,
)

SOURCES = ["hot"] * 6 + ["Z", "a", "b", "b", "é", None]
ROWS = [(i, generate_text(i, 1 + i % 90), SOURCES[i % 12]) for i in range(600)]
ROWS += [(doc_id, text, "a") for doc_id, text in edge_case_rows()[:-1]] + [
    (1, " ", "blank")
]


def create_source_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def build_mix_plan(docs):
    return mix_sources(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), block_words=200, shard_words=6000
    )


@pytest.fixture(scope="module")
def mix(spark):
    return build_mix_plan(
        with_conflicting_columns(
            create_source_df(spark, ROWS), "size", "shard", "words", "weight"
        )
    )


def compute_redistributed_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = {source: 2 * sizes[source] for source in weights}
        over_cap = {
            source: cap
            for source, cap in over_cap.items()
            if scale * weights[source] > cap
        }
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in weights.items()
            }
        capped |= over_cap
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in over_cap
        }


def test_sampled_word_counts_match_source_targets(mix):
    sizes = Counter()
    sampled_words = Counter()
    ledger_rows = mix.ledger().collect()
    for row in ledger_rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = compute_redistributed_targets(sizes)
    expected = [
        (doc_id, len(WORD_PATTERN.findall(text or ""))) for doc_id, text, _ in ROWS
    ]
    assert sort_rows((row.doc_id, row.size) for row in ledger_rows) == sort_rows(
        expected
    )
    for row in ledger_rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        assert abs(sampled_words[row.source] - row.target) <= 0.5


def test_shard_contents_match_ledger(mix):
    mixed_df = mix.documents()
    rows = mixed_df.selectExpr("*", "spark_partition_id() AS partition").collect()
    output_words, ledger_words = Counter(), Counter()
    for row in rows:
        assert (
            len(WORD_PATTERN.findall(row.text)) == row.words
            and row.shard == row.partition
        )
        output_words[row.doc_id] += row.words
    for row in mix.ledger().collect():
        ledger_words[row.doc_id] += row.taken
    assert output_words == ledger_words
    assert max(Counter(row.source for row in rows if row.is_cut).values()) == 1
    assert rows == sorted(rows, key=lambda row: (row.shard, row.place))
    assert mix.shards == len({row.shard for row in rows if row.source == "hot"}) == 8
    assert "Python" not in physical_plan(mixed_df)


def test_mix_plan_is_independent_of_row_order_and_partitioning(spark, mix):
    reordered_mix = build_mix_plan(create_source_df(spark, ROWS[::-1]).repartition(7))
    assert sort_rows(reordered_mix.draws.collect()) == sort_rows(mix.draws.collect())


def test_drops_unweighted_sources_and_truncates_long_document(spark):
    docs = create_source_df(
        spark, [(1, "word \n" * 50_000, "kept"), (2, "x " * 10_000, "other")]
    )
    weights = table(spark, [("kept", 1.0)], source=pa.string(), weight=pa.float64())
    mixed_df = (
        mix_sources(docs, weights)
        .documents()
        .selectExpr("epoch", "words", "length(text)")
    )
    assert sort_rows(mixed_df.collect()) == [(0, 50_000, 300_000), (1, 40_000, 239_998)]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mix = build_mix_plan(create_source_df(spark, rows))
    assert mix.documents().collect() == []
    assert sort_rows(mix.ledger().collect()) == [(1, 0, 0, 0.0, 0, None)] * len(rows)


def test_assigns_each_block_once_and_balances_shards(spark):
    quotas = {1: 1000, 2: 333, 3: 1, 4: 0, 5: 64}
    quotas_df = table(spark, quotas.items(), source_no=pa.int32(), blocks=pa.int64())
    assignments = assign_blocks_to_shards(quotas_df, levels=7, seed=1).collect()
    blocks = defaultdict(list)
    for row in assignments:
        blocks[row.source_no].append(row.block)
    assert all(
        sorted(blocks[source]) == list(range(quota)) for source, quota in quotas.items()
    )
    shard_sizes = Counter(row.shard for row in assignments)
    assert set(shard_sizes) == set(range(128)) and set(shard_sizes.values()) == {10, 11}


def test_samples_follow_hypergeometric_distribution(spark):
    samples_df = spark.range(20_000).selectExpr(
        f"{sample_hypergeometric('20L', '13L', '10L', 'id')} AS drawn"
    )
    observed_pmf = {
        value: count / 20_000
        for value, count in samples_df.groupBy("drawn").count().collect()
    }
    expected_pmf = {
        k: math.comb(13, k) * math.comb(7, 10 - k) / math.comb(20, 10)
        for k in range(3, 11)
    }
    assert observed_pmf == pytest.approx(expected_pmf, abs=0.01)
