"""Column lineage for sources defined by a custom SQL query.

Each field is resolved by name to its underlying tables and columns using the statement's parsed
outline. Resolution follows aliases, expressions, ``*``, UNION branches, subqueries and common table
expressions to any depth. Fields that the SQL text alone cannot resolve are flagged in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldtrail.functions.identity import guid, concat_key_parts, physical_key
from fieldtrail.functions.syntax import let
from fieldtrail.operators import wiring
from fieldtrail.operators.relational import (
    add_columns,
    add_columns_once,
    aggregate_by,
    union_all,
)
from fieldtrail.operators.skew import salted_lookup_join, estimate_task_count
from fieldtrail.operators.sql_outline import is_reserved, outline, tokenize_sql
from fieldtrail.runtime.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

_FIELD_KEY = ["statement", "column_name"]
_LOOKUP_COLUMNS = [*_FIELD_KEY, "query", "name", "status"]


def custom_sql_lineage(current_docs: DataFrame) -> DataFrame:
    """Return one row per named field of each custom SQL source and per column that feeds it.

    ``status`` is one of:

    * ``traced``: the field is a copy of ``source_column`` in ``source_table``;
    * ``computed``: the field is an expression over that column, or a constant if there is none;
    * ``ambiguous``: the column could belong to several tables, or is only inferred from a ``*``;
    * ``unresolved``: nothing in the statement produces the field.
    """
    steps = wiring.steps(current_docs).filter("trim(sql) <> ''")
    steps = steps.drop("ports", "assignments")
    steps = materialize(add_columns(steps, statement="sha2(sql, 256)"))
    fields = add_columns(
        steps.drop("sql"), field=f"explode({wiring.named_fields_sql('fields')})"
    )
    fields = add_columns(fields.drop("fields"), column_name="field.nativeName")
    branches = materialize(outline(_repartition_statements(steps)))
    field_origins = aggregate_by(
        _trace_fields(fields.select(_FIELD_KEY).distinct(), branches),
        _FIELD_KEY,
        origins="collect_set(struct(status, source.database, source.schema, source.name, column))",
    )
    traced_fields = add_columns(
        salted_lookup_join(fields, field_origins, _FIELD_KEY, ["map_id"]),
        origin="explode_outer(origins)",
    )
    namespace_parts = [
        "server",
        "coalesce(origin.database, database)",
        "coalesce(origin.schema, schema)",
    ]
    source_guid = guid(
        concat_key_parts([*namespace_parts, "origin.name", "origin.column"])
    )
    return traced_fields.selectExpr(
        "map_id",
        "id AS transformation_id",
        "field.ID AS field_id",
        "column_name",
        f"{guid(physical_key('column_name'))} AS guid",
        "coalesce(origin.status, 'unresolved') AS status",
        "origin.name AS source_table",
        "origin.column AS source_column",
        f"IF(origin.name IS NULL, NULL, {source_guid}) AS source_guid",
    )


def _repartition_statements(steps: DataFrame) -> DataFrame:
    """Deduplicate statements and repartition them according to their total length.

    Partitioning by statement avoids shuffling the tokens later. Tokens compress so well in a
    shuffle that Spark would assign millions of them to a single task to sort.
    """
    statements, total_chars = materialize_with_metric(
        steps.select("statement", "sql").distinct(), "coalesce(sum(length(sql)), 0)"
    )
    return statements.repartition(
        estimate_task_count(steps.sparkSession, total_chars), "statement"
    )


def _trace_fields(fields: DataFrame, branches: DataFrame) -> DataFrame:
    """Trace each field through nested queries, skipping lookups that were already visited."""
    frontiers = [add_columns(fields, query="0", name="column_name", status="'traced'")]
    results = []
    while True:
        resolved, pending_count = materialize_with_count(
            _resolve_output_name(frontiers[-1], branches), "query IS NOT NULL"
        )
        results.append(resolved.filter("query IS NULL"))
        if pending_count == 0:
            return union_all(results)
        next_lookups = add_columns(
            resolved.filter("query IS NOT NULL"), name="coalesce(column, '')"
        )
        frontiers.append(
            materialize(
                next_lookups.select(_LOOKUP_COLUMNS).subtract(
                    union_all(frontiers).select(_LOOKUP_COLUMNS)
                )
            )
        )


def _resolve_output_name(lookups: DataFrame, branches: DataFrame) -> DataFrame:
    """Resolve an output ``name`` to the inputs that each branch of a query reads for it.

    An empty name refers to the query's first output column.
    """

    def position_expr(names: str) -> str:
        return f"nullif(array_position({names}, lower(name)), 0)"

    strict_names = (
        "transform(heading, entry -> IF(entry.is_loosely_named, NULL, entry.name))"
    )
    # Some tools write names with spaces, dots or commas into the SELECT list without quoting them.
    is_listed_unquoted = let(
        "words",
        tokenize_sql("name"),
        f"""NOT name RLIKE "[+*/|(']|^[0-9.]*$" AND NOT {is_reserved("upper(get(words, 0))")}
            AND contains(' , ' || array_join(items.text, ' , ') || ' , ',
                         ' , ' || array_join(words, ' ') || ' , ')""",
    )
    reads_by_name = """array(struct(
        IF(size(stars) = 1, stars[0].star_of, NULL) AS qualifier, name AS column, NULL AS query))"""
    matched = add_columns(
        # Use a sort-merge join: outlines are far larger in memory than on disk, so never broadcast.
        lookups.join(branches.hint("merge"), ["statement", "query"]),
        place=f"IF(name = '', 1, coalesce({position_expr(strict_names)}, {position_expr('heading.name')}))",
        stars="filter(items, entry -> entry.is_star)",
        # Later branches match the first by position, which is unknown if either one selects `*`.
        is_aligned="branch = query OR NOT array_contains(concat(heading, items).is_star, true)",
        item="IF(is_aligned, get(items, int(place) - 1), NULL)",
    )
    with_reads = add_columns_once(
        matched,
        reads=f"""CASE WHEN item IS NOT NULL THEN item.reads
                       WHEN size(stars) > 0 OR {is_listed_unquoted} THEN {reads_by_name} END""",
        certainty="""CASE WHEN status = 'ambiguous' OR NOT is_aligned THEN 'ambiguous'
                          WHEN NOT item.is_plain THEN 'computed' ELSE status END""",
    ).select(*_FIELD_KEY, "sources", "reads", "certainty")
    resolved = add_columns(
        add_columns(with_reads, is_lost="reads IS NULL", read="explode_outer(reads)"),
        owners="filter(sources, s -> read.qualifier IS NULL OR s.known_as = lower(read.qualifier))",
        source="IF(read.column IS NOT NULL AND size(owners) = 1, owners[0], NULL)",
        query="coalesce(read.query, source.query)",
        status="""CASE WHEN is_lost THEN 'unresolved'
                       WHEN read IS NOT NULL AND query IS NULL AND source.name IS NULL
                       THEN 'ambiguous' ELSE certainty END""",
    )
    return resolved.select(*_FIELD_KEY, "status", "query", "source", "read.column")
