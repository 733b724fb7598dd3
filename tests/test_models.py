"""Tests for ML models: held-out accuracy, data leakage, and unusual or empty training data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from fieldtrail import schemas
from fieldtrail.models import log_templates
from fieldtrail.operators import logs
from fieldtrail.plans import training
from fieldtrail.queries import models as queries
from fieldtrail.sources.tables import SnapshotTable
from tests import builders
from tests.builders import (
    BASE_TIME,
    document,
    make_expression_step,
    frame,
    land,
    make_log_row,
    make_table_step,
)
from tests.comparison import collect_dicts, collect_sorted_tuples

SIZE_COLUMNS = (
    "transformations",
    "links",
    "physical_fields",
    "ports",
    "manual_mappings",
)


def test_suggestions_for_held_out_mappings_meet_accuracy_threshold(
    spark, data_dir, tables
):
    def assignment_key(row):
        return tuple(
            row[name] for name in ("map_id", "src_id", "dst_id", "dst_field_id")
        )

    ground_truth = {
        assignment_key(row): row
        for row in tables.result("held_out_assignments").to_pylist()
    }
    rows = collect_dicts(queries.suggest_manual_mappings(spark, data_dir))
    assert sorted(map(assignment_key, rows)) == sorted(ground_truth)
    for row in rows:
        assert row["suggestion"] in ground_truth[assignment_key(row)]["candidates"]
        assert row["candidates"] == len(ground_truth[assignment_key(row)]["candidates"])
        assert 0 <= row["confidence"] <= 1
    assert (
        np.mean(
            [
                row["suggestion"] in ground_truth[assignment_key(row)]["labels"]
                for row in rows
            ]
        )
        >= 0.75
    )


def make_map_with_renames(map_id, source_field):
    source_fields = [(name, "text") for name in ("Notes", "Remake", "Marks")]
    target = make_table_step(
        3, "Target", "T", [("Remarks", "text")], assigned=[(source_field, 0)]
    )
    return document(
        map_id,
        [
            make_table_step(1, "Source", "S", source_fields),
            make_expression_step(2),
            target,
        ],
    )


def is_held_out(map_id):
    return builders.make_guid(map_id) < "4"


def test_renames_are_learned_from_training_mappings_only(spark, tmp_path):
    map_ids = [f"m{n}" for n in range(200)]
    training_maps = [
        make_map_with_renames(map_id, "Notes")
        for map_id in map_ids[:24]
        if not is_held_out(map_id)
    ]
    held_out_maps = [
        make_map_with_renames(map_id, "Marks")
        for map_id in map_ids
        if is_held_out(map_id)
    ]
    path = land(
        tmp_path / "in",
        schemas.MAPPING_MESSAGES_SCHEMA,
        builders.make_message_rows(training_maps + held_out_maps),
    )
    suggestions = training.train_assignment_model(spark, path, str(tmp_path))
    assert collect_sorted_tuples(suggestions, "suggestion") == [("Notes",)] * len(
        held_out_maps
    )
    assert collect_sorted_tuples(
        SnapshotTable(spark, str(tmp_path / "accuracy")).read()
    ) == [(len(held_out_maps), 0.0)]


def test_suggestions_fall_back_to_most_similar_name_without_training_data(
    spark, tmp_path
):
    held_out_map = make_map_with_renames(
        next(filter(is_held_out, map(str, range(99)))), "Notes"
    )
    path = land(
        tmp_path / "in",
        schemas.MAPPING_MESSAGES_SCHEMA,
        builders.make_message_rows([held_out_map]),
    )
    suggestions = training.train_assignment_model(spark, path, str(tmp_path))
    assert collect_sorted_tuples(suggestions, "candidates", "suggestion") == [
        (3, "Marks")
    ]


def test_type_prediction_accuracy_is_comparable_to_most_frequent_type_baseline(
    spark, data_dir, tables
):
    type_counts = defaultdict(Counter)
    training_sql = "FROM stored_vertices WHERE NOT is_map AND data_type IS NOT NULL AND guid >= '3'"
    for row in tables.sql(training_sql).to_pylist():
        for key in ((row["provider"], row["column_name"]), (row["provider"],), ()):
            type_counts[key][row["data_type"]] += 1

    def predict_most_frequent_type(row):
        backoff_keys = ((row["provider"], row["column_name"]), (row["provider"],), ())
        counts = next(type_counts[key] for key in backoff_keys if key in type_counts)
        return min(counts, key=lambda name: (-counts[name], name))

    rows = collect_dicts(
        queries.predict_column_types(spark, data_dir).filter("split = 'test'")
    )
    baseline_accuracy = np.mean(
        [predict_most_frequent_type(row) == row["data_type"] for row in rows]
    )
    assert (
        np.mean([row["predicted_type"] == row["data_type"] for row in rows])
        >= baseline_accuracy - 0.03
    )


def test_type_model_generalizes_to_name_variants_without_leaking_test_labels(
    spark, tmp_path
):
    vertices = {
        "a": {"column_name": "BirthDate", "data_type": "date"},
        "b": {"column_name": "Id", "data_type": "int"},
        "c": {"column_name": "Key", "data_type": "int"},
        "d": {"column_name": "", "data_type": None, "provider": "unseen"},
        "e": {"column_name": "due_date", "data_type": "port", "is_map": True},
        "0": {"column_name": "due_date", "data_type": "leak"},
        "1": {"column_name": "due_date", "data_type": "leak"},
    }

    def predict(guids):
        stored = builders.graph(spark, {guid: vertices[guid] for guid in guids}, [])
        predictions = training.train_type_model(stored, str(tmp_path))
        return collect_sorted_tuples(predictions, "guid", "split", "predicted_type")

    assert predict(vertices) == [
        ("0", "test", "date"),
        ("1", "test", "date"),
        ("d", "missing", "int"),
    ]
    assert predict("0") == [("0", "test", None)]


def best_k_means_over_restarts(points, num_clusters=8, restarts=30):
    rng = np.random.default_rng(0)
    best_inertia = np.inf
    for _ in range(restarts):
        centroids = points[rng.choice(len(points), num_clusters, replace=False)]
        for _ in range(40):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in np.unique(labels)]
            )
        best_inertia = min(best_inertia, squared_distances.min(axis=1).sum())
    return best_inertia


def test_clusters_have_low_inertia_and_assign_mappings_to_nearest_centroid(
    spark, data_dir, tables
):
    rows = collect_dicts(queries.mapping_clusters(spark, data_dir))
    expected_sizes = sorted(
        tuple(row.values()) for row in tables.result("map_sizes").to_pylist()
    )
    assert (
        sorted((row["map_id"], *(row[name] for name in SIZE_COLUMNS)) for row in rows)
        == expected_sizes
    )

    points = np.log1p([[row[name] for name in SIZE_COLUMNS] for row in rows])
    cluster_ids, labels = np.unique(
        [row["cluster"] for row in rows], return_inverse=True
    )
    centroids = np.array(
        [points[labels == n].mean(axis=0) for n in range(len(cluster_ids))]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert set(cluster_ids) <= set(range(8))
    assert [row["distance"] for row in rows] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.98
    assert (assigned_distances**2).sum() <= 1.2 * best_k_means_over_restarts(points)


@pytest.mark.parametrize("maps", [0, 3])
def test_clustering_handles_fewer_distinct_points_than_clusters(spark, tmp_path, maps):
    rows = builders.make_message_rows(
        ["junk", *(document(f"m{n}", []) for n in range(maps))]
    )
    path = land(tmp_path / "in", schemas.MAPPING_MESSAGES_SCHEMA, rows)
    result = training.cluster_mappings(spark, path, str(tmp_path / "means"))
    assert collect_sorted_tuples(result, "cluster", "distance") == [(0, 0.0)] * maps


def test_log_volume_is_scored_against_training_days_including_empty_hours(
    spark, tmp_path
):
    offsets_seconds = [3_600] * 2 + [90_000] * 4 + [176_400] * 7
    rows = [
        make_log_row(message_id, seconds, "x")
        for message_id, seconds in enumerate(offsets_seconds)
    ]
    path = land(tmp_path / "in", schemas.LOG_MESSAGES_SCHEMA, rows + rows)

    def count_scores(train_until):
        hourly_scores = training.score_log_volume(
            spark, path, str(tmp_path / "profile"), train_until
        )
        return Counter(
            collect_sorted_tuples(
                hourly_scores, "line_count", "expected", "score", "is_anomaly"
            )
        )

    assert count_scores(builders.timestamp_at(days=2).date()) == {
        (7, 3.0, 4.0, True): 1,
        (0, 0.0, 0.0, False): 23,
    }
    assert count_scores(BASE_TIME.date())[0, None, None, False] == 69


def test_templates_are_recovered_from_generated_lines(spark, tmp_path):
    rng = random.Random(6)
    templates = [
        "saved {} in {}",
        "saved nothing at all",
        "user {} took {}",
        "user root was refused",
    ]

    def random_value():
        return rng.choice(["".join(rng.sample("abcdefgh", 5)), f"{rng.random()}s"])

    sampled_templates = [rng.choice(templates) for _ in range(1_200)]
    rows = [
        make_log_row(n, n, text.format(random_value(), random_value()))
        for n, text in enumerate(sampled_templates)
    ]
    rows += [
        make_log_row(2_000, 200_000, "disk  is\nfull"),
        make_log_row(2_001, 0, None),
    ]
    path = land(tmp_path / "in", schemas.LOG_MESSAGES_SCHEMA, rows)
    lines = training.learn_log_templates(spark, path, str(tmp_path / "templates"))
    assert collect_sorted_tuples(
        lines, "message_id", "template", "is_new", "is_rare"
    ) == [
        *(
            (n, text.format("<*>", "<*>"), False, False)
            for n, text in enumerate(sampled_templates)
        ),
        (2_000, "disk is full", True, True),
        (2_001, "", False, True),
    ]

    new_rows = [
        make_log_row(1, 0, "saved 1 in 2"),
        make_log_row(2, 0, "never seen before"),
    ]
    shapes = log_templates.extract_line_shapes(
        logs.build_log_index(frame(spark, schemas.LOG_MESSAGES_SCHEMA, new_rows))
    )
    saved_templates = SnapshotTable(spark, str(tmp_path / "templates")).read()
    assert collect_sorted_tuples(
        log_templates.assign_templates(shapes, saved_templates), "message_id", "is_new"
    ) == [
        (1, False),
        (2, True),
    ]


def test_template_matches_atypical_and_multi_token_values_but_not_new_text(spark):
    texts = [f"stored {n} safely" for n in range(20)]
    texts += [
        "stored abcdef safely",
        "stored copy of 7 safely",
        "stored nothing at all safely",
    ]
    rows = [make_log_row(message_id, 0, text) for message_id, text in enumerate(texts)]
    shapes = log_templates.extract_line_shapes(
        logs.build_log_index(frame(spark, schemas.LOG_MESSAGES_SCHEMA, rows))
    )
    templates = (
        log_templates.learn_templates(shapes)
        .select("template", "template_lines")
        .distinct()
    )
    assert collect_sorted_tuples(templates) == [
        ("stored <*> safely", 22),
        ("stored nothing at all safely", 1),
    ]


def test_variable_length_lists_and_malformed_records_each_have_one_template(spark):
    replies = [f"reply [ {'row 7 ok, ' * length}]" for length in range(1, 40)]
    rows = [
        make_log_row(message_id, 0, text) for message_id, text in enumerate(replies)
    ]
    # Synthetic records, deliberately truncated for this test.
    truncated_payloads = [row["payload"][:-9] + '"' for row in rows]
    rows += [
        {**make_log_row(100 + n, 0, None), "payload": payload}
        for n, payload in enumerate(truncated_payloads)
    ]
    shapes = log_templates.extract_line_shapes(
        logs.build_log_index(frame(spark, schemas.LOG_MESSAGES_SCHEMA, rows))
    )
    templates = log_templates.learn_templates(shapes).select(
        "template", "template_lines"
    )
    assert collect_sorted_tuples(templates) == [
        ("<broken record>", 39),
        ("reply [ row <*> ok, ]", 39),
    ]
