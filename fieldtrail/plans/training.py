"""Jobs that train a model, save it under ``output_path`` and return its predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fieldtrail.models import (
    assignments,
    column_types,
    log_templates,
    log_volume,
    map_families,
)
from fieldtrail.operators.documents import current_documents
from fieldtrail.operators.graph import Graph
from fieldtrail.operators.lineage import FLOW_COLUMNS, RULES, build_column_lineage
from fieldtrail.operators.logs import build_log_index
from fieldtrail.runtime.scratch import materialize
from fieldtrail.sources.inputs import read_documents, read_log_messages
from fieldtrail.sources.tables import publish


def train_assignment_model(
    spark: SparkSession, messages_path: str, output_path: str
) -> DataFrame:
    """Train on manual assignments; write ``model``, ``suggestions`` and ``accuracy``."""
    rules = [rule for rule in RULES if rule != "name_match"]
    current_docs = current_documents(read_documents(spark, messages_path))
    lineage = materialize(
        build_column_lineage(current_docs, rules).select("rule", *FLOW_COLUMNS)
    )
    targets = assignments.get_assigned_targets(lineage)
    pairs = materialize(assignments.build_candidate_pairs(targets, lineage))

    assignments.train(pairs.filter(f"NOT {assignments.IS_HELD_OUT}")).save(
        f"{output_path}/model"
    )
    model = assignments.AssignmentModel.load(spark, f"{output_path}/model")
    held_out = pairs.filter(assignments.IS_HELD_OUT).drop("labels")
    suggestions = publish(
        assignments.suggest_assignments(held_out, model), f"{output_path}/suggestions"
    )
    publish(assignments.accuracy(suggestions, targets), f"{output_path}/accuracy")
    return suggestions


def train_type_model(stored_graph: Graph, output_path: str) -> DataFrame:
    """Train the column type model; write ``model``, ``predictions`` and ``accuracy``."""
    columns = column_types.assign_splits(stored_graph.vertices)
    model = publish(
        column_types.train(columns.filter("split = 'train'")), f"{output_path}/model"
    )
    predictions = column_types.predict(columns.filter("split <> 'train'"), model)
    predictions = publish(predictions, f"{output_path}/predictions")
    publish(column_types.accuracy(predictions), f"{output_path}/accuracy")
    return predictions


def cluster_mappings(
    spark: SparkSession, messages_path: str, output_path: str
) -> DataFrame:
    """Cluster the current documents and write each cluster's centroid and size."""
    current_docs = current_documents(read_documents(spark, messages_path))
    clustered = map_families.assign_clusters(
        materialize(map_families.map_sizes(current_docs))
    )
    centroids = publish(map_families.compute_centroids(clustered), output_path)
    return map_families.compute_centroid_distances(clustered, centroids)


def score_log_volume(
    spark: SparkSession, messages_path: str, output_path: str, train_until: date
) -> DataFrame:
    """Write each source's hourly baseline from the days before ``train_until``; score the rest."""
    lines = build_log_index(
        read_log_messages(spark, messages_path), ["source_name", "received_at"]
    )
    counts = log_volume.hourly_counts(lines)
    baseline = publish(log_volume.fit_hourly_baseline(counts, train_until), output_path)
    return log_volume.score_hours(counts, baseline, train_until)


def learn_log_templates(
    spark: SparkSession, messages_path: str, output_path: str
) -> DataFrame:
    """Write the learned log templates and return each log line with its template."""
    columns = ["received_at", "source_name", "is_record", "data_text", "log_text"]
    lines = build_log_index(read_log_messages(spark, messages_path), columns)
    shapes = materialize(log_templates.extract_line_shapes(lines))
    templates = publish(log_templates.learn_templates(shapes), output_path)
    return log_templates.assign_templates(shapes, templates)
