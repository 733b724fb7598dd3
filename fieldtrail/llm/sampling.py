"""Bounded, deterministic sampling of labelled documents for classifier training."""

from __future__ import annotations

from collections.abc import Hashable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrail.llm.frames import CLEAN_TEXT_EXPR, seeded_uniform
from fieldtrail.operators.relational import aggregate_by

MAX_LABELS = 1000


@dataclass(frozen=True)
class LabelledSample:
    """Sampled ``examples`` with ``text`` and ``label``, and the label counts before sampling."""

    examples: DataFrame
    label_counts: dict[Hashable, int]


def stratified_sample(
    docs: DataFrame, labels: DataFrame, per_label: int, seed: int = 0
) -> LabelledSample:
    """Sample about ``per_label`` documents per label, keeping all documents of rarer labels.

    ``labels`` contains ``doc_id`` and ``label``; rows with a null in either are ignored. The sample
    is capped at ``per_label`` rows times the number of labels, which bounds the broadcast size.
    Each id yields one example per distinct label, using its lexicographically smallest text.
    """
    labels = labels.select("doc_id", "label").dropna()
    counts = dict(labels.groupBy("label").count().orderBy("label").take(MAX_LABELS + 1))
    if len(counts) > MAX_LABELS:
        raise ValueError(f"A classifier can learn at most {MAX_LABELS} labels.")
    count_by_label = F.create_map(
        *(F.lit(value) for pair in counts.items() for value in pair)
    )
    random_rank = F.expr(seeded_uniform(seed, "doc_id")) * (
        count_by_label[F.col("label")] if counts else 1
    )
    candidates = (
        labels.withColumn("place", random_rank)
        .filter(F.col("place") < per_label)
        .distinct()
    )
    sampled = candidates.orderBy("place", "doc_id", "label").limit(
        per_label * len(counts)
    )
    texts = docs.selectExpr("doc_id", "text").join(
        F.broadcast(sampled.drop("place")), "doc_id"
    )
    return LabelledSample(
        aggregate_by(texts, ["doc_id", "label"], text=f"min({CLEAN_TEXT_EXPR})"), counts
    )
