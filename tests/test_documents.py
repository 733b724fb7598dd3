"""Tests for message decoding and validation, and for JSON flattening and profiling."""

from __future__ import annotations

import json

import pytest

from fieldtrail.functions.json_text import decode_json_string, encode_json_string
from fieldtrail.functions.syntax import quote
from fieldtrail.operators import free_form, nested
from fieldtrail.operators.documents import current_documents, parse_messages
from fieldtrail.runtime.scratch import materialize
from tests.builders import (
    timestamp_at,
    document,
    documents,
    make_expression_step,
    frame,
    messages,
)
from tests.comparison import physical_plan, collect_dicts, collect_sorted_tuples

VALID_DOCUMENT = document("m", [])
VALID_DOCUMENT_JSON = json.dumps(VALID_DOCUMENT)

# Synthetic payloads, many deliberately malformed, paired with their expected status.
PAYLOAD_CASES = [
    (VALID_DOCUMENT, "valid"),
    (VALID_DOCUMENT_JSON, "valid"),
    (f" \n{json.dumps(VALID_DOCUMENT_JSON)}\n", "valid"),
    ({**VALID_DOCUMENT, "unknown": [1, {"a": None}], "connections": None}, "valid"),
    ({**VALID_DOCUMENT, "map": {"content": {}}}, "valid"),
    (
        {
            "$$id": "m",
            "##mapName": "m",
            "updateTime": "2025-03-09T10:00Z",
            "map": VALID_DOCUMENT["map"],
        },
        "valid",
    ),
    (None, "not_json"),
    ("", "not_json"),
    ("null", "not_json"),
    ("42", "not_json"),
    ('"[]"', "not_json"),
    (f"[{VALID_DOCUMENT_JSON}]", "not_json"),
    (VALID_DOCUMENT_JSON[:-1], "not_json"),
    (VALID_DOCUMENT_JSON + " junk", "not_json"),
    (VALID_DOCUMENT_JSON + "]}", "not_json"),
    (f"{VALID_DOCUMENT_JSON},{VALID_DOCUMENT_JSON}", "not_json"),
    (json.dumps(VALID_DOCUMENT_JSON) + "x", "not_json"),
    (json.dumps(json.dumps(VALID_DOCUMENT_JSON)), "not_json"),
    (VALID_DOCUMENT_JSON.replace('"', "'"), "not_json"),
    (json.dumps({**VALID_DOCUMENT, "tags": "daily"})[:-1], "not_json"),
    (VALID_DOCUMENT_JSON + '],"x":[1', "not_json"),
    (VALID_DOCUMENT_JSON + ',"x":null', "not_json"),
    (VALID_DOCUMENT_JSON + '},"members":{"x":' + VALID_DOCUMENT_JSON, "not_json"),
    (
        {
            **VALID_DOCUMENT,
            "mapName": "[x]",
            "tags": ['{"a":1}'],
            "customAttributes": {"id": [1]},
        },
        "valid",
    ),
    (VALID_DOCUMENT_JSON.replace('"Sales"', r'"\u007B}"'), "valid"),
    ({**VALID_DOCUMENT, "mapName": {"a": 1}}, "invalid"),
    ({**VALID_DOCUMENT, "id": [1, 2]}, "invalid"),
    ({**VALID_DOCUMENT, "mapName": "[x]", "tags": [{"a": 1}]}, "invalid"),
    (
        document("m", [{"$$ID": 1, "$$class": 1, "fields": [{"ID": 1, "name": []}]}]),
        "invalid",
    ),
    ("{}", "invalid"),
    ({**VALID_DOCUMENT, "id": None}, "invalid"),
    ({**VALID_DOCUMENT, "map": {"content": None}}, "invalid"),
    ({**VALID_DOCUMENT, "map": {"content": {"links": "none"}}}, "invalid"),
    (
        document("m", [{"$$ID": 1, "$$class": 1, "fields": [{"ID": 1, "scale": "x"}]}]),
        "invalid",
    ),
    ({**VALID_DOCUMENT, "updateTime": "unknown"}, "invalid"),
    ({**VALID_DOCUMENT, "updateTime": "2025"}, "invalid"),
    ({**VALID_DOCUMENT, "updateTime": "2025-02-30T00:00:00Z"}, "invalid"),
    ({**VALID_DOCUMENT, "updateTime": 1741478400}, "invalid"),
]

EDGE_CASE_TEXTS = [
    "",
    " ",
    "[a]",
    "]",
    "it's",
    'a"b\\',
    "\n\r\t\x00\x1f",
    "é😀\u2028",
    "${x} $1 %s",
]


def test_parse_messages_assigns_status_and_keeps_rejected_payloads(spark):
    messages_df = messages(spark, [payload for payload, _ in PAYLOAD_CASES])
    rows = collect_dicts(parse_messages(messages_df).orderBy("message_id"))
    assert [row["status"] for row in rows] == [status for _, status in PAYLOAD_CASES]
    for row, message in zip(rows, collect_dicts(messages_df)):
        is_valid = row["status"] == "valid"
        assert (row["reason"] is None, row["map_id"] is not None) == (
            is_valid,
            is_valid,
        )
        assert row["payload"] == (None if is_valid else message["payload"])


def test_strips_special_prefixes_from_keys_but_not_values(spark):
    expressions = {
        "a": "$$Rate * x",
        "b": "##",
        "c": '{"$$ID": 1, "##k": 2}',
        "d": '\\", "$$x": \\',
    }
    parsed_df = documents(
        spark,
        document("m", [make_expression_step(1, **expressions)], tags=["$$a", "##b"]),
    )
    (row,) = collect_dicts(parsed_df)
    assert {
        port["name"]: port["expression"] for port in row["transformations"][0]["fields"]
    } == expressions
    assert (row["transformations"][0]["ID"], row["tags"]) == ("1", ["$$a", "##b"])


def test_current_documents_picks_latest_timestamp_then_highest_message_id(spark):
    times = [
        "2025-03-09T12:00:00Z",
        "2025-03-09T14:00:00.000+02:00",
        "2025-03-09T13:00:00+05:30",
    ]
    versions = documents(spark, *(document("m", [], updateTime=time) for time in times))
    assert collect_sorted_tuples(
        current_documents(versions), "message_id", "update_time"
    ) == [(2, timestamp_at(hours=12))]


def test_text_round_trips_through_json_encoding_and_sql_quoting(spark):
    encoded_df = frame(spark, "text STRING", zip(EDGE_CASE_TEXTS)).selectExpr(
        "text", f"{encode_json_string('text')} AS json", decode_json_string("json")
    )
    for text, literal, decoded in encoded_df.collect():
        assert json.loads(literal) == decoded == text
        assert "\n" not in literal and "\r" not in literal
    assert (
        list(spark.range(1).selectExpr(*map(quote, EDGE_CASE_TEXTS)).first())
        == EDGE_CASE_TEXTS
    )


@pytest.fixture
def tree(spark):
    rows = [
        (1, {"x": 1, "ys": [1, 2]}, [{"k": "p"}, {"k": "q"}, {"k": "q"}]),
        (2, {"x": 2, "ys": []}, [{"k": "p"}]),
        (3, None, None),
    ]
    return frame(
        spark,
        "id INT, a STRUCT<x: INT, ys: ARRAY<INT>>, bs ARRAY<STRUCT<k: STRING>>",
        rows,
    )


def test_flatten_outer_cross_joins_sibling_arrays_and_keeps_empty_arrays(tree):
    flat_df = nested.flatten_outer(tree)
    product = [(1, 1, y, k) for y in (1, 2) for k in "pqq"]
    assert flat_df.columns == ["id", "a_x", "a_ys", "bs_k"]
    assert collect_sorted_tuples(flat_df) == [
        *product,
        (2, 2, None, "p"),
        (3, None, None, None),
    ]


def test_flatten_inner_drops_empty_arrays_and_first_prefix(tree):
    flat_df = nested.flatten_inner(tree)
    assert flat_df.columns == ["id", "x", "ys", "bs_k"]
    assert collect_sorted_tuples(flat_df, "id") == [(1,)] * 6
    assert nested.flatten_inner(tree.select("id")).columns == ["id"]
    assert nested.flatten_structs(tree).columns == ["id", "a.x", "a.ys", "bs"]


def test_flatten_handles_nested_arrays_maps_and_special_characters_in_names(spark):
    df = spark.sql(
        "SELECT array(array(struct(1 AS `x.y`)), NULL) AS `a``b`, map(1, 2) AS m"
    )
    flat_df = nested.flatten_outer(df)
    assert flat_df.columns == ["a`b_x.y", "m"]
    assert [tuple(row) for row in flat_df.collect()] == [(1, {1: 2}), (None, {1: 2})]


@pytest.mark.parametrize("other", ["a_x", "A_X", "x"])
def test_flatten_rejects_column_name_collisions(spark, other):
    with pytest.raises(ValueError, match="collide"):
        nested.flatten_inner(spark.sql(f"SELECT struct(1 AS x) AS a, 2 AS {other}"))


@pytest.fixture
def texts(spark):
    rows = [
        {
            "$$n": 1,
            "f": 1,
            "s": "1",
            "mix": True,
            "o": {"l": [[1], [2, None]], "e": {}},
            "z": None,
        },
        {"n": -(2**63), "f": 1.0, "big": 2**63, "mix": 1, "s": {"t": False}},
        {"twins": {"key": 1, "KEY": 2}},
    ]
    return create_text_df(spark, *map(json.dumps, rows))


def test_profile_leaves_infers_types_from_json_literals(texts):
    assert collect_sorted_tuples(free_form.profile_leaves(texts).drop("path")) == [
        ("big", "double", 1, 1),
        ("f", "double", 2, 2),
        ("mix", "string", 2, 2),
        ("n", "bigint", 2, 2),
        ("o.l[][]", "bigint", 1, 2),
        ("s", "string", 1, 1),
        ("s.t", "boolean", 1, 1),
        ("twins.KEY", "bigint", 1, 1),
        ("twins.key", "bigint", 1, 1),
    ]


def parse_texts(texts, **options):
    schema = free_form.infer_schema(
        materialize(free_form.profile_leaves(texts)), **options
    )
    return [
        row.document for row in free_form.parse_with_schema(texts, schema).collect()
    ]


def create_text_df(spark, *texts):
    return frame(spark, "message_id BIGINT, document_text STRING", enumerate(texts))


def test_inferred_schema_preserves_all_values(texts):
    first, second, third = parse_texts(texts)
    assert (first.o.l, first.s, second.s) == ([[1], [2, None]], "1", '{"t":false}')
    assert third.twins == {"key": "1", "KEY": "2"}
    assert parse_texts(texts, free_form=["o"])[0].o == {
        "l": "[[1],[2,null]]",
        "e": "{}",
    }


def test_wide_and_deeply_nested_objects_keep_other_fields_typed(spark):
    wide = {f"key{n}": n for n in range(5_000)}
    deep = 7
    for _ in range(30):
        deep = {"d": deep}
    mapping = document(
        "m", [make_expression_step(1, a="b")], customAttributes=wide, ids=wide, d=deep
    )
    (parsed,) = parse_texts(create_text_df(spark, json.dumps(mapping)))
    (step,) = parsed.map.content.transformations
    assert (step.ID, step.fields[0].platformType.SID) == (1, "types/string")
    assert (
        parsed.customAttributes
        == parsed.ids
        == {key: str(n) for key, n in wide.items()}
    )
    assert parsed.d.asDict(recursive=True) == deep


def test_array_literals_are_preserved_without_python_udfs(spark):
    array_json = (
        '[12345678901234567890.123456789,1e400,-0.0,"1","\'x\\"2\\\\",{"3":true}]'
    )
    texts = create_text_df(
        spark, f'{{"a.b": 1, "a": {{"b": {array_json}}}, "s": "{{\\"k\\": 1}}"}}'
    )
    attributes_df = free_form.flatten_attributes(texts)
    assert collect_sorted_tuples(
        attributes_df, "attribute", "text_value", "list_json"
    ) == [
        ("a.b", None, array_json),
        ("s", '{"k": 1}', None),
    ]
    for plan in map(physical_plan, (attributes_df, free_form.profile_leaves(texts))):
        assert "Python" not in plan and "Arrow" not in plan


def test_flatten_attributes_recurses_into_objects_only(texts):
    assert collect_sorted_tuples(
        free_form.flatten_attributes(texts.filter("message_id = 0")).drop("message_id")
    ) == [
        ("f", "number", None, 1.0, None, None),
        ("mix", "boolean", "true", None, None, None),
        ("n", "number", None, 1.0, None, None),
        ("o.l", "list", None, None, 2, "[[1],[2,null]]"),
        ("s", "string", "1", None, None, None),
        ("z", "null", None, None, None, None),
    ]
