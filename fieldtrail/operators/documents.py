"""Parse raw topic messages into typed mapping documents.

A *documents* DataFrame has one row per valid message, with the columns in `DOCUMENT_COLUMNS`. It is
the input to nearly every other operator. Parsing is row by row, so it works in batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fieldtrail.functions.clock import parse_iso_timestamp
from fieldtrail.functions.json_text import (
    decode_payload,
    has_nested_json_in_string_field,
    is_json_object,
    parse_json,
    strip_key_prefixes,
)
from fieldtrail.functions.lists import size_or_zero
from fieldtrail.functions.syntax import alias_columns
from fieldtrail.operators.relational import (
    add_columns,
    add_columns_once,
    get_latest_per_key,
)
from fieldtrail.schemas import DOCUMENT_SCHEMA, FREE_FORM_KEYS

_DOCUMENT_FIELDS = {
    "map_id": "document.id",
    "map_name": "document.mapName",
    "project_name": "document.ProjectName",
    "map_path": "document.path",
    "description": "document.description",
    "updated_by": "document.updatedBy",
    "update_time": "update_time",
    "tags": "document.tags",
    "source_control": "document.sourceControl",
    "custom_attributes": "document.customAttributes",
    "connections": "document.connections",
    "links": "document.map.content.links",
    "transformations": "document.map.content.transformations",
}

DOCUMENT_COLUMNS = ("message_id", "received_at", *_DOCUMENT_FIELDS)
REJECT_COLUMNS = ("message_id", "received_at", "status", "reason", "payload")

_NOT_JSON_REASON = "the payload does not decode to a JSON object"
_SCHEMA_MISMATCH_REASON = "a value does not fit the document schema"
_STATUS_EXPR = f"IF(reason IS NULL, 'valid', IF(reason = '{_NOT_JSON_REASON}', 'not_json', 'invalid'))"


def parse_messages(messages: DataFrame, keep_text: bool = False) -> DataFrame:
    """Decode and validate every message.

    ``status`` is ``valid``, ``invalid`` or ``not_json``. Valid messages have the document columns
    populated; rejected messages keep their raw ``payload`` and get a ``reason``. With ``keep_text``,
    the result also includes ``document_text``: the payload without its outer string encoding.
    """
    # A generator expression stops Spark from parsing in-memory messages during query planning, where
    # two threads planning the same DataFrame would share its lambda variables.
    decoded = add_columns_once(messages, document_text=decode_payload("payload"))
    normalized = add_columns(decoded, plain_text=strip_key_prefixes("document_text"))
    parsed = add_columns(normalized, document=parse_json("plain_text", DOCUMENT_SCHEMA))
    with_update_time = add_columns(
        parsed, update_time=parse_iso_timestamp("document.updateTime")
    )
    return add_columns_once(with_update_time, reason=_reject_reason_expr()).selectExpr(
        "message_id",
        "received_at",
        f"{_STATUS_EXPR} AS status",
        "reason",
        "IF(reason IS NULL, NULL, payload) AS payload",
        *alias_columns(
            {
                name: f"IF(reason IS NULL, {expr}, NULL)"
                for name, expr in _DOCUMENT_FIELDS.items()
            }
        ),
        *(["document_text"] if keep_text else []),
    )


def select_accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid documents from parsed messages."""
    return parsed.filter("status = 'valid'").drop("status", "reason", "payload")


def select_rejected(parsed: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with the reject reason and raw payload."""
    return parsed.filter("status <> 'valid'").select(*REJECT_COLUMNS)


def parse_valid_documents(messages: DataFrame, keep_text: bool = False) -> DataFrame:
    """Parse raw messages and return the valid documents, including all versions and replays."""
    return select_accepted(parse_messages(messages, keep_text))


def current_documents(documents: DataFrame) -> DataFrame:
    """Return the latest document for each map by update time, breaking ties by highest message id."""
    return get_latest_per_key(documents, ["map_id"], ["update_time", "message_id"])


def summarize_documents(documents: DataFrame) -> DataFrame:
    """Return each document's metadata and entity counts, including duplicate entries."""
    return documents.selectExpr(
        "message_id",
        "'valid' AS status",
        "map_id",
        "map_name",
        "project_name",
        "map_path",
        "updated_by",
        "update_time",
        f"{size_or_zero('links')} AS link_count",
        f"{size_or_zero('transformations')} AS transformation_count",
        f"{size_or_zero('connections')} AS connection_count",
    )


def _reject_reason_expr() -> str:
    """Build a SQL expression for a message's reject reason, which is null for valid messages."""
    typed_fields = [
        field
        for field in StructType.fromDDL(DOCUMENT_SCHEMA)
        if field.name not in FREE_FORM_KEYS
    ]
    return f"""CASE
        WHEN document IS NULL THEN IF({is_json_object("document_text")}, '{_SCHEMA_MISMATCH_REASON}', '{_NOT_JSON_REASON}')
        WHEN {has_nested_json_in_string_field("plain_text", "document", StructType(typed_fields))} THEN '{_SCHEMA_MISMATCH_REASON}'
        WHEN document.id IS NULL THEN 'id is missing'
        WHEN document.mapName IS NULL THEN 'mapName is missing'
        WHEN document.updateTime IS NULL THEN 'updateTime is missing'
        WHEN update_time IS NULL THEN 'updateTime is not an ISO 8601 instant'
        WHEN document.map.content IS NULL THEN 'map.content is missing' END"""
