"""Extract the identifiers referenced in formulas, which lineage on the full formula text misses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldtrail.functions.lists import group_by_key
from fieldtrail.functions.syntax import quote, named_struct
from fieldtrail.operators import wiring

_LITERAL_PATTERN = r"'[^']*+'?"
_TOKEN_CHARACTER = r"[\p{L}\p{M}0-9_$]"
_TOKEN_WITH_PAREN_PATTERN = rf"(?<!{_TOKEN_CHARACTER})(?![0-9]){_TOKEN_CHARACTER}++\(?"


def tokenize_formula(formula: str) -> str:
    """Build a SQL expression for the distinct tokens of a formula, ignoring string literals.

    Each element has the ``token``, its occurrence count (``uses``), and the ``is_parameter`` and
    ``is_function`` flags.
    """
    without_literals = f"regexp_replace({formula}, {quote(_LITERAL_PATTERN)}, ' ')"
    occurrences = f"""transform(regexp_extract_all({without_literals}, {quote(_TOKEN_WITH_PAREN_PATTERN)}, 0),
        found -> struct(trim(TRAILING '(' FROM found) AS key, endswith(found, '(') AS is_call))"""
    token_fields = {
        "token": "same[0].key",
        "uses": "array_size(same)",
        "is_parameter": "startswith(same[0].key, '$$')",
        "is_function": "array_contains(same.is_call, true)",
    }
    return (
        f"transform({group_by_key(occurrences)}, same -> {named_struct(token_fields)})"
    )


def expression_references(current_docs: DataFrame) -> DataFrame:
    """Return each distinct token of each expression formula, with its count and reference kind."""
    incoming_links = "filter(wires, wire -> wire.dst = i AND wire.src IS NOT NULL)"
    step_struct = named_struct(
        {
            "transformation_id": "step.id",
            "formulas": "filter(step.ports, port -> port.expression IS NOT NULL)",
            "port_names": "step.ports.name",
            "column_names": f"flatten(transform({incoming_links}, w -> steps[w.src].fields.nativeName))",
        }
    )
    expression_steps = (
        f"transform(steps, (step, i) -> IF(step.is_expression, {step_struct}, NULL))"
    )
    expressions_df = wiring.resolve_step_links(current_docs).selectExpr(
        "map_id", f"inline(array_compact({expression_steps}))"
    )
    token_struct = named_struct(
        {
            "port_id": "port.ID",
            "token": "entry.token",
            "uses": "entry.uses",
            "kind": """CASE WHEN entry.is_parameter THEN 'parameter'
                            WHEN entry.is_function THEN 'function'
                            WHEN array_contains(column_names, entry.token) THEN 'column'
                            WHEN array_contains(port_names, entry.token) THEN 'port'
                            ELSE 'unknown' END""",
        }
    )
    port_tokens = (
        f"transform({tokenize_formula('port.expression')}, entry -> {token_struct})"
    )
    step_tokens = f"transform(formulas, port -> {port_tokens})"
    return expressions_df.selectExpr(
        "map_id", "transformation_id", f"inline(flatten({step_tokens}))"
    )
