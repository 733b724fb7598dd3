"""Flattening, profiling and schema inference for JSON documents with arbitrary keys.

These operators take ``message_id`` and ``document_text``, where the text is a well-formed JSON
object. Each document is expanded level by level within its row, to any depth. A *path* is an array
of keys, in which null stands for an array element.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from fieldtrail.functions.json_text import (
    STRICT_JSON_OPTIONS,
    from_json,
    tag_scalars,
    strip_key_prefixes,
    untag_scalars,
)
from fieldtrail.functions.lists import group_by_key
from fieldtrail.functions.syntax import let, quote
from fieldtrail.operators.relational import add_columns, aggregate_by
from fieldtrail.operators.skew import skew_lookup_join
from fieldtrail.schemas import FREE_FORM_KEYS

MAX_FIELDS = 500
"""An object with more distinct keys across all documents has dynamic keys and is typed as a map."""

_VALUE_TYPE_EXPR = """CASE WHEN value IS NULL THEN 'null'
                WHEN startswith(value, "'") THEN 'string'
                WHEN startswith(value, '[') THEN 'list'
                WHEN value IN ('true', 'false') THEN 'boolean' ELSE 'number' END"""
_IS_INTEGER = "value RLIKE '^-?[0-9]+$' AND try_cast(value AS BIGINT) IS NOT NULL"
_SPARK_TYPES = {
    "boolean": BooleanType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "string": StringType(),
    "map": MapType(StringType(), StringType()),
}


def flatten_attributes(documents: DataFrame) -> DataFrame:
    """Flatten documents into one row per document and dotted key with a non-object value.

    Arrays are kept as JSON, and the numbers in them retain full precision. If a dotted key is
    duplicated, its last value is used.
    """
    keyed_leaves_expr = f"""transform({_leaves_expr(opens_lists=False)}, (leaf, place) ->
        struct(array_join(leaf.path, '.') AS key, place, leaf.value))"""
    last_per_key_expr = (
        f"transform({group_by_key(keyed_leaves_expr)}, same -> element_at(same, -1))"
    )
    leaves = documents.selectExpr("message_id", f"inline({last_per_key_expr})")
    return leaves.selectExpr(
        "message_id",
        "key AS attribute",
        f"{_VALUE_TYPE_EXPR} AS kind",
        """CASE kind WHEN 'string' THEN substring(value, 2) WHEN 'boolean' THEN value END
           AS text_value""",
        "IF(kind = 'number', double(value), NULL) AS number_value",
        "IF(kind = 'list', json_array_length(value), NULL) AS list_length",
        f"IF(kind = 'list', {untag_scalars('value')}, NULL) AS list_json",
    )


def profile_leaves(documents: DataFrame) -> DataFrame:
    """Return the inferred type and counts for each path that holds a scalar in any document.

    ``leaf_path`` is a string such as ``map.content.links[].ID``; ``path`` is its array form.
    """
    leaves = documents.selectExpr(
        "message_id", f"inline({_leaves_expr(opens_lists=True)})"
    )
    per_document = aggregate_by(
        add_columns(leaves.filter("value IS NOT NULL"), kind=_VALUE_TYPE_EXPR),
        ["message_id", "path"],
        value_count="count(*)",
        are_booleans="every(kind = 'boolean')",
        are_numbers="every(kind = 'number')",
        are_integers=f"every(kind = 'number' AND {_IS_INTEGER})",
    )
    segments_expr = "transform(path, key -> coalesce('.' || key, '[]'))"
    return aggregate_by(
        add_columns(
            per_document, leaf_path=f"substring(array_join({segments_expr}, ''), 2)"
        ),
        ["leaf_path"],
        inferred_type="""CASE WHEN every(are_booleans) THEN 'boolean'
                              WHEN every(are_integers) THEN 'bigint'
                              WHEN every(are_numbers) THEN 'double' ELSE 'string' END""",
        documents="count(DISTINCT message_id)",
        value_count="sum(value_count)",
        path="min(path)",
    )


def infer_schema(
    leaves: DataFrame,
    free_form: Sequence[str] = FREE_FORM_KEYS,
    max_fields: int = MAX_FIELDS,
) -> DataType:
    """Infer a Spark schema that fits every document from a materialized `profile_leaves` result.

    Each subtree is typed independently. Objects become structs unless they have dynamic keys: the
    top-level ``free_form`` objects, and any with more than ``max_fields`` keys. These become maps
    with JSON string values, and their keys are never collected to the driver. A value whose
    structure varies is also typed as a JSON string.
    """
    segments = leaves.selectExpr(
        "path", "inferred_type", "posexplode(path) AS (depth, key)"
    )
    segments = add_columns(segments, parent="slice(path, 1, depth)")
    free_form_keys_expr = (
        f"CAST(array({', '.join(map(quote, free_form))}) AS ARRAY<STRING>)"
    )
    is_free_form = f"size(parent) = 1 AND arrays_overlap(parent, {free_form_keys_expr})"
    parents = aggregate_by(
        segments,
        ["parent"],
        is_open=f"count(DISTINCT key) > {max_fields:d} OR ({is_free_form})",
    )
    truncated_leaf_expr = (
        "struct(parent AS path, IF(key IS NULL, 'string', 'map') AS inferred_type)"
    )
    columns = aggregate_by(
        skew_lookup_join(segments, parents, "parent"),
        ["path", "inferred_type"],
        column=f"coalesce(min({truncated_leaf_expr}) FILTER (WHERE is_open), struct(path, inferred_type))",
    )
    return _infer_spark_type(
        [tuple(row) for row in columns.select("column.*").distinct().collect()]
    )


def parse_with_schema(documents: DataFrame, schema: DataType) -> DataFrame:
    """Return ``message_id`` and the ``document`` parsed with a schema from `infer_schema`."""
    df = add_columns(documents, document=strip_key_prefixes("document_text"))
    if not isinstance(schema, StringType):
        df = df.withColumn(
            "document", F.from_json("document", schema, STRICT_JSON_OPTIONS)
        )
    return df.select("message_id", "document")


def _leaves_expr(opens_lists: bool) -> str:
    """Build a SQL expression for the ``path`` and tagged ``value`` of every leaf in a document.

    Arrays are expanded if ``opens_lists`` is true, and are otherwise treated as leaves.
    """
    is_object = "startswith(node.value, '{')"
    is_list = "startswith(node.value, '[')" if opens_lists else "false"
    members = f"map_entries({from_json('node.value', 'MAP<STRING, STRING>')})"
    children = f"""CASE
        WHEN {is_object} THEN transform({members}, member ->
            struct(array_append(node.path, substring(member.key, 2)) AS path, member.value))
        WHEN {is_list} THEN transform({from_json("node.value", "ARRAY<STRING>")}, value ->
            struct(array_append(node.path, string(NULL)) AS path, value))
        ELSE array(node) END"""
    next_level = let(
        "nodes",
        f"flatten(transform(level.nodes, node -> {children}))",
        f"struct(exists(nodes, node -> {is_object} OR {is_list}) AS is_open, nodes)",
    )
    root = f"""struct(CAST(array() AS ARRAY<STRING>) AS path,
                      {tag_scalars(strip_key_prefixes("document_text"))} AS value)"""
    level_type = (
        "STRUCT<is_open BOOLEAN, nodes ARRAY<STRUCT<path ARRAY<STRING>, value STRING>>>"
    )
    # Spark copies the accumulator on every iteration, even a no-op, so levels are expanded in
    # batches of 10, 100 and so on. The text length is an upper bound on the nesting depth.
    expand_batch = f"""aggregate(sequence(1, bigint(pow(10, digits))), reached,
        (level, depth) -> IF(level.is_open, {next_level}, level))"""
    return f"""aggregate(sequence(1, length(string(octet_length(document_text)))),
        CAST(struct(true, array({root})) AS {level_type}),
        (reached, digits) -> IF(reached.is_open, {expand_batch}, reached), reached -> reached.nodes)"""


def _infer_spark_type(leaves: Sequence[tuple[Sequence[str | None], str]]) -> DataType:
    leaf_types = {type_name for path, type_name in leaves if not path}
    children = defaultdict(list)
    for path, type_name in leaves:
        if path:
            children[path[0]].append((path[1:], type_name))
    if not children and len(leaf_types) == 1:
        return _SPARK_TYPES[leaf_types.pop()]
    if leaf_types or not children or (None in children and len(children) > 1):
        return StringType()
    if None in children:
        return ArrayType(_infer_spark_type(children[None]))
    if len({key.lower() for key in children if key}) < len(children):
        # Parquet does not support empty field names or names that differ only in case.
        return _SPARK_TYPES["map"]
    return StructType(
        [StructField(key, _infer_spark_type(children[key])) for key in sorted(children)]
    )
