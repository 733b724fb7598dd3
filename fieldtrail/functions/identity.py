"""Column keys, GUIDs and other scalar expressions used to compute lineage.

The *physical key* identifies a column by its fully qualified table name. It is independent of any
mapping, so one mapping's target and another's source resolve to the same vertex. The *port key*
identifies a column within one layer of one mapping. A key's GUID is its MD5 hash.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

# ETL tool metadata attached to every exported row and stored vertex.
DEFAULT_TOOL_NAME = "Cloud ETL"
CONTAINER_TYPE = "Map"
TOOL_TYPE = "ETL"
TOOL_CONNECTION = "100"

# Sentinel physical key for expression columns, which do not belong to a table.
NO_PHYSICAL_KEY = "-1"

_GUID_BYTES = 16


class KeyStyle(Enum):
    """How the parts of a composite key are concatenated."""

    SEPARATED = "separated"
    """Parts are delimited by U+001F, with U+001E for null, so distinct columns never collide."""

    PLAIN = "plain"
    """Parts have no delimiter, as legacy catalogs expect; a null part makes the whole key null."""


def concat_key_parts(parts: Sequence[str], style: KeyStyle = KeyStyle.SEPARATED) -> str:
    """Concatenate ``parts`` into a composite key."""
    if style is KeyStyle.PLAIN:
        return f"concat({', '.join(parts)})"
    return f"concat_ws(chr(31), {', '.join(f'coalesce({part}, chr(30))' for part in parts)})"


def physical_key(
    column: str, prefix: str = "", style: KeyStyle = KeyStyle.SEPARATED
) -> str:
    """Build the physical key of ``column``, qualified by ``<prefix>server`` to ``<prefix>table``."""
    table_parts = [
        f"{prefix}{part}" for part in ("server", "database", "schema", "table")
    ]
    return concat_key_parts([*table_parts, column], style)


def port_key(
    layer: str, role: str, column: str, style: KeyStyle = KeyStyle.SEPARATED
) -> str:
    """Build the port key of ``column``. ``map_name`` is repeated as it is also the flow path."""
    mapping_parts = ["project_name", "map_path", "map_name", "map_name"]
    return concat_key_parts([*mapping_parts, layer, role, column], style)


def guid(key: str) -> str:
    """Return the GUID of a key: its MD5 hash in lowercase hex."""
    return f"md5({key})"


def pack_guid(text: str) -> str:
    """Encode a GUID as 16 bytes to halve its shuffle size. Other strings are padded beyond 16."""
    is_guid = rf"{text} RLIKE r'\A[0-9a-f]{{{2 * _GUID_BYTES}}}\z'"
    return f"IF({is_guid}, unhex({text}), binary(space({_GUID_BYTES + 1}) || {text}))"


def unpack_guid(packed: str) -> str:
    """Decode the output of `pack_guid` back to the original string."""
    unpadded = f"string(substr({packed}, {_GUID_BYTES + 2}))"
    return f"IF(length({packed}) = {_GUID_BYTES}, lower(hex({packed})), {unpadded})"


def connection_key(connection_id: str) -> str:
    """Normalize a transformation's connection id to match the ids of the document's connections."""
    return f"replace({connection_id}, 'saas:@')"


def normalize_type(platform_type: str) -> str:
    """Map an expression port's platform type to the corresponding database type."""
    return f"""CASE WHEN contains({platform_type}, 'string') THEN 'nvarchar'
                    WHEN contains({platform_type}, 'integer') THEN 'integer'
                    ELSE {platform_type} END"""
