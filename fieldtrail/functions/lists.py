"""Lookups and grouping within a single document's array columns, avoiding a shuffle."""

from __future__ import annotations

from fieldtrail.functions.syntax import let


def size_or_zero(array: str) -> str:
    """Return the array size, or 0 for a null array."""
    return f"coalesce(array_size({array}), 0)"


def index_of(array: str, value: str) -> str:
    """Return the 0-based index of ``value``; -1 if it is not found and null if it is null."""
    return f"int(array_position({array}, {value})) - 1"


def find_by_key(array: str, value: str, key: str = "ID") -> str:
    """Return the element whose ``key`` equals ``value``, or null if there is none."""
    return f"get({array}, {index_of(f'{array}.{key}', value)})"


def find_by_keys(array: str, values: str, key: str = "ID") -> str:
    """Batch `find_by_key` over ``values``, preserving order, by sorting instead of rescanning."""
    tagged_keys = f"""concat(
        transform(coalesce({array}.{key}, array()),
                  (id, i) -> struct(array(id) AS key, false AS is_sought, i)),
        transform({values}, (id, i) -> struct(array(id) AS key, true AS is_sought, i)))"""
    match_index = "IF(same[0].is_sought OR same[0].key[0] IS NULL, -1, same[0].i)"
    matches = f"""flatten(transform({group_by_key(tagged_keys)}, same ->
        transform(filter(same, one -> one.is_sought), one -> struct(one.i, {match_index} AS found))))"""
    return f"transform(sort_array({matches}), answer -> get({array}, answer.found))"


def sorted_distinct(array: str) -> str:
    """Sort and deduplicate an array, avoiding ``array_distinct``'s pairwise struct comparisons."""
    deduplicated = "filter(sorted, (entry, i) -> NOT entry <=> get(sorted, i - 1))"
    return let("sorted", f"sort_array({array})", deduplicated)


def deduplicate_array(array: str, key: str = "ID") -> str:
    """Remove duplicate elements, returning an empty array for null.

    Most arrays have no duplicates, which a hash-based check on the keys detects, so only the
    remaining ones are sorted.
    """
    has_unique_keys = f"array_size(array_distinct({array}.{key})) = array_size({array})"
    return (
        f"coalesce(IF({has_unique_keys}, {array}, {sorted_distinct(array)}), array())"
    )


def group_by_key(array: str) -> str:
    """Group structs into subarrays by their first field, which must be a non-null ``key``."""
    group_starts = """array_compact(transform(
        sorted, (entry, i) -> IF(entry.key <=> get(sorted, i - 1).key, NULL, i)))"""
    groups = """transform(starts, (start, n) ->
        slice(sorted, start + 1, coalesce(get(starts, n + 1), array_size(sorted)) - start))"""
    return let("sorted", f"sort_array({array})", let("starts", group_starts, groups))
