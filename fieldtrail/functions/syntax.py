"""SQL syntax helpers shared by the other expression builders."""

from __future__ import annotations

from collections.abc import Mapping


def quote(text: str) -> str:
    """Build a SQL string literal, escaping ``$`` to prevent Spark variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def identifier(name: str) -> str:
    """Quote a column or field name, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``.

    Spark re-evaluates every expression in a lambda for each array element, so expensive values
    must be bound this way before a lambda references them.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def alias_columns(columns: Mapping[str, str]) -> list[str]:
    """Return ``expression AS name`` for each entry of a name-to-expression mapping."""
    return [
        f"{expression} AS {identifier(name)}" for name, expression in columns.items()
    ]


def named_struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a name-to-expression mapping."""
    return f"struct({', '.join(alias_columns(fields))})"
