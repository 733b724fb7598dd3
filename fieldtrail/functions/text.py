"""String normalization, formatting and sort keys."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from fieldtrail.functions.syntax import quote

_HEX_DIGITS = "0123456789ABCDEF"
_NAME_WORD_PATTERN = r"\p{Lu}+(?!\p{Ll})|\p{Lu}?[\p{Ll}\p{Lo}\p{M}]+|\d+"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def split_identifier(name: str) -> str:
    """Split a CamelCase, snake_case or space-separated column name into lowercase words."""
    return f"transform(regexp_extract_all({name}, {quote(_NAME_WORD_PATTERN)}, 0), word -> lower(word))"


def abbreviate(word: str) -> str:
    """Abbreviate a lowercase word as in column names: first letter plus up to three consonants."""
    return f"left(regexp_replace({word}, '(?<=.)[aeiou]', ''), 4)"


def format_nullable(text: str) -> str:
    """Format ``text`` for display, rendering null as ``None``."""
    return f"coalesce({text}, 'None')"


def format_path(values: str) -> str:
    """Join the values along a path with ``>``, rendering null as ``None``."""
    return f"array_join({values}, '>', 'None')"


def descending_sort_key(text: str) -> str:
    """Build a key that reverses the sort order of ``text``.

    This lets a single ``min`` combine ascending and descending fields. The trailing ``G`` sorts
    after every hex digit, so a string sorts after any longer string that it is a prefix of.
    """
    return (
        f"concat(translate(hex({text}), '{_HEX_DIGITS}', '{_HEX_DIGITS[::-1]}'), 'G')"
    )


def numeric_sort_key(number: str) -> str:
    """Encode a 64-bit integer as a fixed-width string that sorts in numeric order."""
    return f"lpad(hex(bigint({number}) ^ shiftleft(1L, 63)), 16, '0')"
