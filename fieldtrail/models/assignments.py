"""Suggest which expression column should feed a target column.

Each pair of a target and a candidate column from its expression gets features for name similarity
and for how the candidate is used. A logistic regression learns the feature weights from manual
assignments, supported by a lookup table of historical word rename rates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtrail.functions.text import abbreviate, split_identifier
from fieldtrail.operators.relational import add_columns, aggregate_by
from fieldtrail.runtime.scratch import materialize, materialize_with_metric
from fieldtrail.sources.tables import SnapshotTable, publish

TARGET_KEY = ("map_id", "src_id", "dst_id", "dst_field_id")

IS_HELD_OUT = "md5(map_id) < '4'"
"""Selects the quarter of the maps that is held out from training to measure accuracy."""

_EXPRESSION_KEY = ["map_id", "src_id"]
_RENAME_KEY = ["source_word", "target_word"]
_NUM_FOLDS = 4


def _overlap_ratio(left: str, right: str, reference: str) -> str:
    return f"array_size(array_intersect({left}, {right})) / greatest(array_size({reference}), 1)"


_FEATURES = {
    "is_same_name": "candidate = dst_column",
    "is_same_words": "words = target_words",
    "target_words_found": _overlap_ratio(
        "words", "target_words", "array_distinct(target_words)"
    ),
    "own_words_found": _overlap_ratio("words", "target_words", "array_distinct(words)"),
    "found_in_formula": _overlap_ratio(
        "formula_words", "target_words", "array_distinct(target_words)"
    ),
    "spelling": """1 - levenshtein(lower(candidate), lower(dst_column))
                   / greatest(length(candidate), length(dst_column), 1)""",
    "is_same_last_word": "source_word = target_word",
    "is_formula": "formula IS NOT NULL",
    "is_same_size": "size <=> target_size",
    "passes_through": "passes_through AND candidate <> dst_column",
    "rename_rate": "coalesce(rename_rate, 0)",
}


@dataclass(frozen=True)
class AssignmentModel:
    """Feature weights, and the rate at which each pair of last words was chosen as a candidate."""

    weights: dict[str, float]
    renames: DataFrame

    def save(self, path: str) -> None:
        """Write the model as one table, so that weights and renames are published together."""
        weights = F.create_map(
            *(F.lit(item) for pair in self.weights.items() for item in pair)
        )
        weights_df = self.renames.sparkSession.range(1, numPartitions=1).select(
            weights.alias("weights")
        )
        publish(weights_df.unionByName(self.renames, allowMissingColumns=True), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AssignmentModel:
        table = SnapshotTable(spark, path).read()
        (weights,) = table.filter("weights IS NOT NULL").select("weights").first()
        return cls(weights, table.filter("weights IS NULL").drop("weights"))


def get_assigned_targets(lineage: DataFrame) -> DataFrame:
    """Return the manually assigned target fields, with their source columns as ``labels``."""
    manual = lineage.filter("rule = 'manual'")
    key = [*TARGET_KEY, "dst_column", "dst_precision", "dst_scale"]
    return aggregate_by(manual, key, labels="collect_set(src_column)")


def build_candidate_pairs(targets: DataFrame, lineage: DataFrame) -> DataFrame:
    """Pair each target with every column of its upstream expression, ignoring assignments."""
    is_outgoing = "rule = 'out_of_expression'"
    expression_columns = lineage.filter(
        "rule NOT IN ('name_match', 'manual')"
    ).selectExpr(
        "map_id",
        f"IF({is_outgoing}, src_id, dst_id) AS src_id",
        "dst_column AS candidate",
        f"{is_outgoing} AS is_outgoing",
        "IF(rule = 'inside_expression', src_column, NULL) AS formula",
        "struct(dst_precision, dst_scale) AS size",
    )
    candidates = aggregate_by(
        expression_columns,
        [*_EXPRESSION_KEY, "candidate"],
        formula="min(formula)",
        size="min(size) FILTER (WHERE NOT is_outgoing)",
        passes_through="bool_or(is_outgoing)",
    ).filter("size IS NOT NULL")
    candidates = add_columns(
        candidates,
        words=_abbreviate_name("candidate"),
        formula_words=_abbreviate_name("coalesce(formula, '')"),
        source_word=_last_word("words"),
    )
    targets = add_columns(
        targets,
        target_words=_abbreviate_name("dst_column"),
        target_word=_last_word("target_words"),
        target_size="struct(dst_precision, dst_scale)",
    )
    return targets.join(candidates, _EXPRESSION_KEY)


def train(pairs: DataFrame) -> AssignmentModel:
    """Train the model on materialized candidate pairs that have ``labels``."""
    examples = add_columns(
        pairs,
        label="int(array_contains(labels, candidate))",
        fold=f"pmod(xxhash64(map_id), {_NUM_FOLDS})",
    )
    counts = materialize(
        aggregate_by(
            examples, [*_RENAME_KEY, "fold"], chosen="sum(label)", offered="count(*)"
        )
    )
    # Compute rename rates out of fold to avoid label leakage.
    other_fold_counts = add_columns(
        counts, other=f"explode(sequence(0L, {_NUM_FOLDS - 1}))"
    ).filter("other <> fold")
    out_of_fold_rates = _compute_rename_rates(
        other_fold_counts, "other"
    ).withColumnRenamed("other", "fold")
    examples = examples.join(
        materialize(out_of_fold_rates), [*_RENAME_KEY, "fold"], "left"
    )
    features = F.expr(
        f"array({', '.join(f'double({expr})' for expr in _FEATURES.values())})"
    )
    examples, has_both_classes = materialize_with_metric(
        examples.select("label", features.alias("values")), "min(label) < max(label)"
    )
    weights = {"spelling": 1.0, "target_words_found": 1.0}
    if has_both_classes:
        regression = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4)
        fitted = regression.fit(
            examples.withColumn("features", array_to_vector("values"))
        )
        weights = dict(zip(_FEATURES, map(float, fitted.coefficients)))
    return AssignmentModel(weights, _compute_rename_rates(counts))


def suggest_assignments(pairs: DataFrame, model: AssignmentModel) -> DataFrame:
    """Return the top candidate for each target, with its softmax probability as ``confidence``."""
    with_rates = pairs.join(model.renames, _RENAME_KEY, "left")
    score = " + ".join(
        f"{w!r}D * double({_FEATURES[name]})" for name, w in model.weights.items()
    )
    scored = with_rates.selectExpr(
        *TARGET_KEY, "dst_column", "candidate", f"exp({score}) AS odds"
    )
    return aggregate_by(
        scored,
        [*TARGET_KEY, "dst_column"],
        candidates="int(count(*))",
        suggestion="min_by(candidate, struct(-odds, candidate))",
        confidence="max(odds) / sum(odds)",
    )


def accuracy(suggestions: DataFrame, targets: DataFrame) -> DataFrame:
    """Return one row with the suggestion count and the fraction matching a manual assignment."""
    return suggestions.join(targets, list(TARGET_KEY)).selectExpr(
        "count(*) AS held_out_rows",
        "avg(int(array_contains(labels, suggestion))) AS accuracy",
    )


def _compute_rename_rates(counts: DataFrame, *group_cols: str) -> DataFrame:
    rates = aggregate_by(
        counts,
        [*_RENAME_KEY, *group_cols],
        rename_rate="sum(chosen) / (sum(offered) + 1)",
    )
    return rates.filter("rename_rate > 0")


def _abbreviate_name(name: str) -> str:
    """Return SQL for a name's abbreviated words, dropping port affixes as in o_X and X_out."""
    words = f"filter({split_identifier(name)}, word -> length(word) > 1 AND word NOT IN ('in', 'out'))"
    return f"transform({words}, word -> {abbreviate('word')})"


def _last_word(words: str) -> str:
    return f"coalesce(try_element_at({words}, -1), '')"
