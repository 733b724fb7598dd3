"""Mix sources by target weight into shuffled shards, using only built-in DataFrame functions.

Each pass over a source (an *epoch*) hashes its documents into blocks. A source's quota covers all
blocks of its full epochs, plus enough blocks of the final epoch to reach its target. A splitting
tree assigns blocks to shards, and each shard is shuffled independently. Planning uses only narrow
metadata rows; the text column is not shuffled until the mixed documents are requested.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrail.functions.syntax import quote
from fieldtrail.llm.frames import (
    SORT_ID,
    CLEAN_TEXT_EXPR,
    assign,
    join_one_per_key,
    seeded_uniform,
)
from fieldtrail.llm.splitting_tree import STRIDE, assign_blocks_to_shards
from fieldtrail.operators.relational import add_columns, join_null_safe, aggregate_by
from fieldtrail.runtime.scratch import materialize, materialize_with_metric

_WORD_PATTERN = quote(r"[^\x20\x09-\x0D]+")
_ROW_KEY = (
    f"struct({SORT_ID} AS id, xxhash64(doc_id, text, text IS NULL, source) AS hash)"
)

_MAX_BLOCKS = 2**24
"""Maximum blocks per source and epoch. Sources that would exceed it use larger blocks."""

_MAX_BROADCAST_SOURCES = 100_000


@dataclass(frozen=True)
class MixPlan:
    """A sampling and sharding plan for mixing ``docs``."""

    docs: DataFrame
    sizes: DataFrame
    """Each input row's ``row_key``, ``doc_id``, ``source`` and ``size`` in words."""
    sources: DataFrame
    """Each ``source`` with its ``source_size`` and ``target`` in words."""
    draws: DataFrame
    """One row per sample: ``row_key``, ``epoch``, sampled ``words``, ``shard`` and ``place``."""
    shards: int

    def documents(self) -> DataFrame:
        """Return the mixed corpus with one partition per shard, sorted by the random key ``place``.

        Each row has the document's columns plus ``epoch``, ``words``, ``is_cut``, ``shard`` and
        ``place``. If ``is_cut`` is true, the text is truncated to ``words`` words.
        """
        suffix_expr = f"element_at(split(text, {_WORD_PATTERN}, int(words) + 1), -1)"
        truncate_expr = (
            f"IF(is_cut, left(text, length(text) - length({suffix_expr})), text)"
        )
        mixed_df = assign(
            join_one_per_key(self.docs, self.draws.drop("copy"), _ROW_KEY),
            text=truncate_expr,
        )
        return mixed_df.repartitionById(self.shards, "shard").sortWithinPartitions(
            "shard", "place"
        )

    def ledger(self) -> DataFrame:
        """Return each input row's ``size`` and words ``taken``, with its source's size and target."""
        sampled_words_df = aggregate_by(
            self.draws, ["row_key", "copy"], taken="sum(words)"
        )
        sizes_with_targets = join_null_safe(self.sizes, self.sources, ["source"])
        return sizes_with_targets.join(
            sampled_words_df, ["row_key", "copy"], "left"
        ).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order, nulls last."""
    index_expr = f"(row_number() OVER (ORDER BY source NULLS LAST) - 1) % {len(cycle)}"
    weights_expr = f"array({', '.join(f'{weight}D' for weight in cycle)})"
    return add_columns(
        docs.select("source").distinct(), weight=f"{weights_expr}[{index_expr}]"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_epochs: float = 2,
    block_words: int = 2**12,
    shard_words: int = 2**22,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix in which every source contributes its target word count, rounded.

    Each document is sampled at most once per epoch. At most one sample per source is truncated to
    meet the target exactly. The plan is deterministic for the given rows and seed, regardless of
    row order or partitioning.

    Args:
        docs: Documents with a ``source``; null is treated as a regular source. Texts without words
            are never sampled. Duplicate rows are counted and sampled as separate documents.
        weights: ``source`` and ``weight``. Sources without a positive weight are excluded.
        budget: Size of the mix, as a multiple of the total input word count.
        max_epochs: Cap on each target, as a multiple of its source's size. Any shortfall is
            redistributed by weight among the sources that are still below their caps.
        block_words: Mean block size in words.
        shard_words: Approximate maximum words per shard. The shard count is a power of two.
    """
    if not 0 <= math.ceil(max_epochs) * _MAX_BLOCKS < STRIDE:
        raise ValueError(f"max_epochs must be between 0 and {STRIDE // _MAX_BLOCKS}.")
    sizes = materialize(_compute_document_sizes(docs))
    sources, (num_sources, total_words) = materialize_with_metric(
        _compute_source_targets(sizes, weights, budget, max_epochs, block_words),
        "array(count(*), coalesce(sum(quota), 0))",
    )

    def broadcast_if_small(per_source_df: DataFrame) -> DataFrame:
        return (
            F.broadcast(per_source_df)
            if num_sources <= _MAX_BROADCAST_SOURCES
            else per_source_df
        )

    doc_epochs = _expand_epochs(
        join_null_safe(sizes, broadcast_if_small(sources), ["source"]), seed
    )
    quotas = materialize(_compute_block_quotas(doc_epochs))
    tree_depth = (max(total_words - 1, 0) // shard_words).bit_length()
    sharded_df = doc_epochs.join(
        assign_blocks_to_shards(quotas, tree_depth, seed), ["source_no", "block"]
    )
    draws = _trim_last_blocks(
        sharded_df.join(broadcast_if_small(quotas), "source_no")
    ).selectExpr(
        "row_key",
        "copy",
        "epoch",
        "words",
        "words < size AS is_cut",
        "shard",
        f"xxhash64({seed}, shard, row_key, copy, epoch) AS place",
    )
    return MixPlan(
        docs, sizes, broadcast_if_small(sources), materialize(draws), 2**tree_depth
    )


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Compute each row's word count, distinguishing duplicate rows with a ``copy`` number."""
    sizes = docs.selectExpr(
        f"{_ROW_KEY} AS row_key",
        "doc_id",
        "string(source) AS source",
        f"bigint(regexp_count({CLEAN_TEXT_EXPR}, {_WORD_PATTERN})) AS size",
    )
    copy_counts = aggregate_by(sizes, sizes.columns, copies="count(*)")
    return add_columns(copy_counts, copy="explode(sequence(1, copies))").drop("copies")


def _compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: float,
    block_words: int,
) -> DataFrame:
    """Compute each source's target by water-filling: ``min(cap, weight * level)`` for a common level.

    Sources reach their caps in order of size per weight. For each source, assuming that exactly the
    preceding ones are capped gives a lower bound on the level. The true level is the largest bound.
    """
    source_sizes = aggregate_by(sizes, ["source"], source_size="sum(size)")
    weights = aggregate_by(weights, ["source"], weight="sum(double(weight))")
    weighted_df = assign(
        join_null_safe(source_sizes, weights, ["source"], "left"),
        weight="greatest(weight, 0D)",
        cap=f"IF(weight > 0, {max_epochs}D * source_size, 0D)",
    )
    order_template = "try_divide(cap, weight) {0}, source {0}"
    cumulative_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    cumulative_df = add_columns(
        weighted_df,
        source_no="row_number() OVER (ORDER BY source)",
        all_words="sum(source_size) OVER ()",
        capped=f"sum(cap) OVER (ORDER BY {order_template.format('ASC')} {cumulative_frame}) - cap",
        open_weight=f"sum(weight) OVER (ORDER BY {order_template.format('DESC')} {cumulative_frame})",
    )
    level_expr = f"coalesce(max(try_divide({budget}D * all_words - capped, open_weight)) OVER (), 0D)"
    return add_columns(
        cumulative_df, target=f"least(cap, weight * {level_expr})"
    ).selectExpr(
        "source",
        "source_no",
        "source_size",
        "target",
        "bigint(round(target)) AS quota",
        f"least(ceil(source_size / {block_words}), {_MAX_BLOCKS}) AS epoch_blocks",
    )


def _expand_epochs(sizes_with_targets: DataFrame, seed: int) -> DataFrame:
    """Emit each document once per full or partial epoch, with a random sort key (``turn``) and block."""
    doc_epochs = add_columns(
        sizes_with_targets.filter("size > 0 AND quota > 0"),
        epoch="explode(sequence(0, int((quota - 1) DIV source_size)))",
    )
    return doc_epochs.selectExpr(
        "row_key",
        "copy",
        "size",
        "source_no",
        "epoch",
        "quota - epoch * source_size AS wanted",
        "quota <= (epoch + 1) * source_size AS is_last_epoch",
        f"{seeded_uniform(seed, 'row_key', 'copy', 'epoch')} AS turn",
        "epoch * epoch_blocks + least(floor(turn * epoch_blocks), epoch_blocks - 1) AS block",
        "block DIV ceil(sqrt(epoch_blocks)) AS stretch",
    )


def _compute_block_quotas(doc_epochs: DataFrame) -> DataFrame:
    """Compute how many ``blocks`` each source contributes and the word quota of its last block.

    The cutoff is located first among ranges of blocks (``stretch``) and then within one range, so
    no task scans more than the square root of a source's block count.
    """

    def find_cutoff(df: DataFrame, group_col: str) -> DataFrame:
        sizes = aggregate_by(df, ["source_no", "wanted", group_col], words="sum(words)")
        preceding_words_expr = (
            f"sum(words) OVER (PARTITION BY source_no ORDER BY {group_col}) - words"
        )
        remaining_df = assign(sizes, wanted=f"wanted - ({preceding_words_expr})")
        return remaining_df.filter("wanted BETWEEN 1 AND words").drop("words")

    group_keys = ["source_no", "wanted", "stretch", "block"]
    blocks = materialize(
        aggregate_by(doc_epochs.filter("is_last_epoch"), group_keys, words="sum(size)")
    )
    candidate_blocks = blocks.drop("wanted").join(
        find_cutoff(blocks, "stretch"), ["source_no", "stretch"]
    )
    return find_cutoff(candidate_blocks, "block").selectExpr(
        "source_no", "block + 1 AS blocks", "wanted AS last_words"
    )


def _trim_last_blocks(sharded_df: DataFrame) -> DataFrame:
    """Add the sampled ``words`` count, trimming each source's last block to quota in ``turn`` order."""
    preceding_words_expr = "sum(size) OVER (PARTITION BY source_no, block ORDER BY turn, row_key, copy) - size"
    words_expr = f"IF(block + 1 < blocks, size, least(size, last_words - ({preceding_words_expr})))"
    return add_columns(sharded_df, words=words_expr).filter("words > 0")
