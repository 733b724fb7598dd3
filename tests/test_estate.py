"""Tests for cross-mapping dependencies, similarity and quality, and expression references."""

from __future__ import annotations

import itertools
import random

import pytest

from fieldtrail.operators import (
    dependencies,
    derivations,
    formulas,
    inventory,
    quality,
    similarity,
)
from fieldtrail.runtime.scratch import materialize
from fieldtrail.runtime.settings import PAIRS_PER_TASK
from tests.builders import (
    timestamp_at,
    make_copy_mapping_document,
    document,
    documents,
    make_expression_step,
    make_guid,
    make_table_step,
)
from tests.comparison import collect_dicts, collect_sorted_tuples


def make_int_columns(*names):
    return [(name, "int") for name in names]


def test_table_lineage_traverses_intermediate_steps_and_cycles(spark):
    steps = [
        make_table_step(n, "Table", name, [])
        for n, name in ((1, "A"), (20, "B"), (21, "C"))
    ]
    steps += [make_expression_step(n, "Filter") for n in range(2, 14)]
    links = [*zip(range(1, 13), range(2, 14)), (13, 20), (5, 3), (4, 1), (20, 21)]
    lineage_df = dependencies.table_lineage(
        documents(spark, document("m", steps, links))
    )
    assert collect_sorted_tuples(
        lineage_df, "src_table", "dst_table", "link_count"
    ) == [
        ("A", "A", 4),
        ("A", "B", 13),
        ("B", "C", 1),
    ]


def test_mutually_dependent_mappings_share_load_order_level(spark):
    tables_by_mapping = {
        "first": ("Raw", "Shared"),
        "loop_a": ("Shared", "Back"),
        "loop_b": ("Back", "Shared"),
        "reader": ("Shared", "Audit"),
        "self": ("Own", "Own"),
        "writer": ("Own", "Audit"),
        "zed": ("Audit", "End"),
    }
    mappings = [
        make_copy_mapping_document(name, *tables)
        for name, tables in tables_by_mapping.items()
    ]
    documents_df = materialize(documents(spark, *mappings, document("idle", [])))
    assert collect_sorted_tuples(dependencies.map_load_order(documents_df)) == [
        ("first", "first", 1, 0),
        ("idle", "idle", 1, 0),
        ("loop_a", "loop_a", 2, 1),
        ("loop_b", "loop_a", 2, 1),
        ("reader", "reader", 1, 2),
        ("self", "self", 1, 0),
        ("writer", "writer", 1, 1),
        ("zed", "zed", 1, 3),
    ]


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_similar_mappings_match_brute_force_jaccard(spark, configure, threshold):
    configure(PAIRS_PER_TASK.key, 100)
    rng = random.Random(4)
    column_sets = {
        f"m{n:02d}": set(rng.sample("abcdefghij", n % 11)) for n in range(66)
    }
    mappings = [
        document(name, [make_table_step(1, "S", "T", make_int_columns(None, *cols))])
        for name, cols in column_sets.items()
    ]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in itertools.combinations(column_sets.items(), 2)
        if x and len(x & y) / len(x | y) >= threshold
    ]
    assert (
        collect_sorted_tuples(
            similarity.find_similar_mappings(documents(spark, *mappings), threshold)
        )
        == expected
    )


def test_target_column_is_unfed_without_exact_name_match_or_assignment(spark):
    steps = [
        make_table_step(
            1, "Source", "S", make_int_columns("kept", "NAME", "Name", "É")
        ),
        make_expression_step(2, made="1"),
        make_table_step(
            3,
            "Target",
            "T",
            make_int_columns("kept", "made", "set", "name", "é"),
            assigned=[("x", 2)],
        ),
    ]
    documents_df = materialize(
        documents(spark, document("m", steps), document("idle", [], ProjectName=None))
    )
    unfed_df = quality.find_unfed_target_columns(documents_df)
    assert collect_sorted_tuples(unfed_df, "column_name", "near_name") == [
        ("name", "NAME"),
        ("é", None),
    ]
    assert collect_sorted_tuples(quality.compute_lineage_coverage(documents_df)) == [
        (None, 1, 1, 0, 0, 0, 0, None),
        ("Sales", 1, 0, 11, 1, 5, 2, 0.6),
    ]


def test_daily_sketches_estimate_distinct_columns_over_date_range(spark):
    daily_tables = [("A", "B"), ("B", "C"), ("C", "D")]
    mappings = [
        make_copy_mapping_document("m", *tables, hour=24 * day)
        for day, tables in enumerate(daily_tables)
    ]
    sketches_df = inventory.build_daily_column_sketches(
        documents(spark, *mappings, document("bare", []))
    )
    estimates_df = inventory.estimate_distinct_columns_between(
        sketches_df, timestamp_at(days=0).date(), timestamp_at(days=1).date()
    )
    assert collect_sorted_tuples(estimates_df) == [("Sales", 3, 3)]


def test_expression_references_skip_string_and_numeric_literals(spark):
    expression = "IIF(Größe > 1st, 'Größe' || own, IIF (e\u0301, $$Rate(Größe))) + $x'open (quote"
    steps = [
        make_table_step(1, "Source", "S", make_int_columns("Größe")),
        make_expression_step(2, own=expression, idle=""),
    ]
    references_df = formulas.expression_references(
        documents(spark, document("m", steps))
    )
    assert collect_sorted_tuples(references_df, "token", "uses", "kind") == [
        ("$$Rate", 1, "parameter"),
        ("$x", 1, "unknown"),
        ("Größe", 2, "column"),
        ("IIF", 2, "function"),
        ("e\u0301", 1, "unknown"),
        ("own", 1, "port"),
    ]


def test_large_duplicate_group_yields_one_row_per_mapping(spark):
    duplicates = [
        make_copy_mapping_document(f"copy{n:04d}", *("ST" if n % 2 else "TS"))
        for n in range(3_000)
    ]
    others = [
        make_copy_mapping_document("twin", "S", "t"),
        document("bare", []),
        document("empty", []),
    ]
    groups_df = similarity.group_duplicate_mappings(
        documents(spark, *duplicates, *others)
    )
    assert collect_sorted_tuples(groups_df) == [
        ("bare", "bare", 1, 0),
        *((mapping["id"], "copy0000", 3_000, 2) for mapping in duplicates),
        ("empty", "empty", 1, 0),
        ("twin", "twin", 1, 2),
    ]


def test_derivations_trace_through_filters_expressions_assignments_and_cycles(spark):
    expressions = dict(
        alias="a", total="SUM(alias) + $$b + 'c' + total", b="b", x="y", y="x"
    )
    target_columns = make_int_columns("a", "b", "c", "total", "x", "lost", None)
    steps = [
        make_table_step(1, "Source", "S", make_int_columns("a", "b", "c", "SUM")),
        make_table_step(2, "Lookup", "L", make_int_columns("b", "total")),
        make_expression_step(3, "Joiner", c=""),
        make_expression_step(4, "Renamed", **expressions),
        make_expression_step(5, "Filter"),
        make_table_step(
            6, "Target", "T", target_columns, assigned=[("alias", 2), (None, 0)]
        ),
    ]
    mapping = document(
        "m", steps, links=[(1, 3), (2, 3), (3, 4), (4, 5), (5, 5), (5, 6), (5, 9)]
    )
    derivations_df = derivations.column_derivations(
        materialize(documents(spark, mapping))
    )
    assert collect_sorted_tuples(
        derivations_df, "dst_column", "src_table", "src_column", "is_computed"
    ) == [
        ("a", "S", "a", False),
        ("b", "L", "b", False),
        ("b", "S", "b", False),
        ("c", "S", "a", False),
        ("total", "L", "total", True),
        ("total", "S", "a", True),
    ]
