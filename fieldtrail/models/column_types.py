"""Predict a column's data type from its name and provider.

The model is a lookup table of the most frequent type per feature value (the ``clue`` column).
Features back off from the exact name to increasingly general forms, and a column gets the type of
the first feature value that was seen in training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldtrail.functions.identity import concat_key_parts
from fieldtrail.functions.text import abbreviate, split_identifier
from fieldtrail.operators.relational import add_columns, aggregate_by
from fieldtrail.operators.skew import salted_lookup_join

_BACKOFF_FEATURES = (
    ("provider", "column_name"),
    ("provider", "array_join(words, ' ')"),
    (
        "provider",
        "concat_ws(' ', try_element_at(words, -2), try_element_at(words, -1))",
    ),
    ("provider", "try_element_at(words, -1)"),
    ("provider",),
    ("''",),
)


def assign_splits(vertices: DataFrame) -> DataFrame:
    """Return the physical columns with a ``split``: ``train``, ``test`` or ``missing`` (no type)."""
    return vertices.filter("NOT is_map").selectExpr(
        "guid",
        "IF(data_type IS NULL, 'missing', IF(guid RLIKE '^[012]', 'test', 'train')) AS split",
        "column_name",
        "provider",
        "data_type",
    )


def train(columns: DataFrame) -> DataFrame:
    """Return the most frequent type per feature value, with its smoothed relative frequency.

    Ties go to the type that sorts first.
    """
    counts = aggregate_by(
        _explode_features(columns), ["level", "clue", "data_type"], examples="count(*)"
    )
    return aggregate_by(
        counts,
        ["level", "clue"],
        predicted_type="min_by(data_type, struct(-examples, data_type))",
        confidence="max(examples) / (sum(examples) + 1)",
    )


def predict(columns: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_type`` and ``confidence`` to distinct rows, using a materialized model."""
    matches = salted_lookup_join(
        _explode_features(columns), model, ["level", "clue"], columns.columns
    )
    best_match = "min(struct(level, predicted_type, confidence)) FILTER (WHERE confidence IS NOT NULL)"
    predictions = aggregate_by(matches, columns.columns, best=best_match)
    return predictions.select(
        *columns.columns, "best.predicted_type", "best.confidence"
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of test columns and the fraction predicted correctly."""
    return predictions.filter("split = 'test'").selectExpr(
        "count(*) AS test_rows", "avg(int(predicted_type <=> data_type)) AS accuracy"
    )


def _explode_features(columns: DataFrame) -> DataFrame:
    words = (
        f"transform({split_identifier('column_name')}, word -> {abbreviate('word')})"
    )
    features = ", ".join(concat_key_parts(parts) for parts in _BACKOFF_FEATURES)
    return add_columns(columns, words=words).selectExpr(
        "* EXCEPT (words)", f"posexplode(array({features})) AS (level, clue)"
    )
