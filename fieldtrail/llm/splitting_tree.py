"""Assign exact block quotas to shards as a uniform shuffle would, without shuffling the blocks.

If all blocks were shuffled and split in half, the per-source counts in the first half would follow
the multivariate hypergeometric distribution. Sampling those counts and recursively splitting each
half gives every shard's allocation from counts alone (Sanders, Lamm, Hübschle-Schneider, Schrade
and Dachsbacher, "Efficient parallel random sampling", 2018). Implemented entirely in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldtrail.functions.syntax import let
from fieldtrail.llm.frames import seeded_uniform
from fieldtrail.operators.relational import add_columns, add_columns_once

STRIDE = 2**31 - 1
"""A prime larger than every quota, so multiplying by it modulo the quota is a permutation."""

_LEVELS_PER_SHUFFLE = 6


def assign_blocks_to_shards(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Return ``source_no``, a zero-based ``block`` and ``shard`` for each of a source's ``blocks``.

    The ``2 ** levels`` shards differ in size by at most one block. Each tree node is one row, with
    an entry for every source that has blocks in that node.
    """
    entry_expr = "struct(source_no, 0L AS first, bigint(blocks) AS blocks)"
    nodes = quotas.filter("blocks > 0").selectExpr(
        "0 AS shard", f"sort_array(collect_list({entry_expr})) AS shares"
    )
    for level in range(1, levels + 1):
        nodes = _split_nodes(nodes, f"{seed}, {level}, shard")
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition("shard")
    # Each shard holds a contiguous range of ranks per source; a permutation maps ranks to blocks.
    leaves = nodes.selectExpr("shard", "inline(shares)").join(
        quotas.selectExpr("source_no", "blocks AS quota"), "source_no"
    )
    offset_expr = f"pmod(xxhash64({seed}, source_no), quota)"
    return add_columns(
        leaves, rank="explode(sequence(first, first + blocks - 1))"
    ).selectExpr(
        "source_no", f"(rank * {STRIDE} + {offset_expr}) % quota AS block", "shard"
    )


def sample_hypergeometric(
    population: str, successes: str, draws: str, seeds: str
) -> str:
    """Return a SQL expression that samples from the hypergeometric distribution.

    It gives the number of successes in ``draws`` draws without replacement from ``population``
    items, of which ``successes`` are successes. Probabilities are computed by recurrence and
    sampled with the Gumbel-max trick. Outcomes further from the mean than Hoeffding's bound for a
    probability of 1e-21 are skipped.
    """
    mean = f"double({draws}) * {successes} / {population}"
    max_deviation = f"5 * sqrt(least({draws}, {successes}))"
    outcomes = f"""sequence(greatest(0L, {draws} + {successes} - {population}, floor({mean} - {max_deviation})),
                            least({draws}, {successes}, ceil({mean} + {max_deviation})))"""
    pmf_ratio = f"""double({successes} - k) * ({draws} - k)
                / (double(k + 1) * ({population} - {successes} - {draws} + k + 1))"""
    gumbel_score = f"walk.log_mass - ln(-ln({seeded_uniform(seeds, 'k')}))"
    return f"""aggregate({outcomes},
        struct(0D AS log_mass, double('-inf') AS best, 0L AS pick),
        (walk, k) -> struct(
            walk.log_mass + coalesce(ln({pmf_ratio}), 0D) AS log_mass,
            greatest(walk.best, {gumbel_score}) AS best,
            IF({gumbel_score} > walk.best, k, walk.pick) AS pick),
        walk -> walk.pick)"""


def _split_nodes(nodes: DataFrame, seeds: str) -> DataFrame:
    """Split each node in two, sampling each source's count in turn against the remaining sources."""
    draw_expr = sample_hypergeometric(
        "urn.total", "share.blocks", "urn.draws", f"{seeds}, share.source_no"
    )
    next_state = """struct(urn.total - share.blocks AS total, urn.draws - drawn AS draws,
                     array_append(urn.lefts, drawn) AS lefts)"""
    with_totals = add_columns_once(
        nodes, total="aggregate(shares, 0L, (sum, share) -> sum + share.blocks)"
    )
    left_counts = f"""aggregate(shares,
        struct(total, total DIV 2 AS draws, CAST(array() AS ARRAY<BIGINT>) AS lefts),
        (urn, share) -> {let("drawn", draw_expr, next_state)},
        urn -> urn.lefts)"""

    def build_child_expr(side: int, first_rank: str, num_blocks: str) -> str:
        entry_expr = (
            f"struct(share.source_no, {first_rank} AS first, {num_blocks} AS blocks)"
        )
        shares = f"zip_with(shares, lefts, (share, drawn) -> {entry_expr})"
        nonempty_shares = f"filter({shares}, share -> share.blocks > 0)"
        return f"struct(2 * shard + {side} AS shard, {nonempty_shares} AS shares)"

    left = build_child_expr(0, "share.first", "drawn")
    right = build_child_expr(1, "share.first + drawn", "share.blocks - drawn")
    return add_columns_once(with_totals, lefts=left_counts).selectExpr(
        f"inline(array({left}, {right}))"
    )
