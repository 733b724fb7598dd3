"""Mine templates from free-text log lines by counting words per position.

1. Normalize each line to a *shape*: mask words that contain a digit and collapse consecutive
   repeats of a phrase, as in a list. All truncated or malformed records share one shape.
2. Group shapes into families by source, first word and length. Where a family has many distinct
   words at one position, or mostly masked ones, mask the infrequent words there too.
3. Merge a template into a common template if it differs only by a longer value in place of that
   template's single wildcard.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrail.functions.identity import guid, concat_key_parts
from fieldtrail.functions.syntax import quote
from fieldtrail.operators.relational import add_columns, aggregate_by
from fieldtrail.operators.skew import salted_lookup_join
from fieldtrail.runtime.scratch import materialize

WILDCARD = "<*>"
MALFORMED_RECORD = "<broken record>"

MAX_DISTINCT_VALUES = 5
"""Up to this many distinct words at a position count as constant text rather than as variables."""

NEW_WITHIN_DAYS = 1
RARE_SHARE_THRESHOLD = 0.001

_TOKEN_POSITION_KEY = ["family", "position"]
_REPEATED_PHRASE_PATTERN = r"(?<!\S)((?:\S++ ){1,8}?)\1++"


def extract_line_shapes(lines: DataFrame) -> DataFrame:
    """Return each line's ``shape`` and a ``shape_id`` derived from its source and shape."""
    words = r"regexp_extract_all(coalesce(IF(is_record, data_text, log_text), ''), '\\S+', 0)"
    masked = f"transform({words}, word -> IF(word RLIKE '[0-9]', '{WILDCARD}', word))"
    collapsed = f"regexp_replace(array_join({masked}, ' ') || ' ', {quote(_REPEATED_PHRASE_PATTERN)}, '$1')"
    is_malformed = "NOT is_record AND startswith(log_text, '{')"
    shape = f"IF({is_malformed}, '{MALFORMED_RECORD}', rtrim({collapsed}))"
    shapes = lines.selectExpr(
        "message_id", "received_at", "source_name", f"{shape} AS shape"
    )
    return add_columns(
        shapes, shape_id=guid(concat_key_parts(["source_name", "shape"]))
    )


def learn_templates(shapes: DataFrame) -> DataFrame:
    """Map each distinct ``shape_id`` to a template, with its line count and first-seen time.

    A template ``is_new`` if it first appeared within the last day of the log, and ``is_rare`` if it
    accounts for less than 0.1% of all lines.
    """
    distinct_shapes = materialize(
        aggregate_by(
            shapes,
            ["shape_id", "source_name", "shape"],
            lines="count(*)",
            first_seen="min(received_at)",
            last_seen="max(received_at)",
        )
    )
    masked = materialize(
        distinct_shapes.join(_mask_values(distinct_shapes), "shape_id").drop("shape")
    )
    template_id = guid(concat_key_parts(["source_name", "template"]))
    assigned = materialize(
        add_columns(_merge_multiword_values(masked), template_id=template_id)
    )
    templates = aggregate_by(
        assigned,
        ["template_id"],
        template_lines="sum(lines)",
        first_seen="min(first_seen)",
    )
    log_stats = distinct_shapes.selectExpr(
        "struct(sum(lines) AS lines, max(last_seen) AS end)"
    ).scalar()
    templates = add_columns(
        templates.withColumn("log", log_stats),
        is_new=f"first_seen > log.end - INTERVAL {24 * NEW_WITHIN_DAYS} HOURS",
        is_rare=f"template_lines < {RARE_SHARE_THRESHOLD} * log.lines",
    ).drop("log")
    shape_templates = assigned.select("shape_id", "template_id", "template")
    return salted_lookup_join(shape_templates, templates, ["template_id"], ["shape_id"])


def assign_templates(shapes: DataFrame, templates: DataFrame) -> DataFrame:
    """Join each line to its template. Unseen shapes get a null template and are new and rare."""
    lines = salted_lookup_join(
        shapes.drop("shape"), templates, ["shape_id"], ["message_id"]
    )
    return lines.drop("shape_id").fillna({"is_new": True, "is_rare": True})


def _mask_values(shapes: DataFrame) -> DataFrame:
    words = add_columns(shapes, words="split(shape, ' ')").selectExpr(
        "shape_id",
        "lines",
        "xxhash64(source_name, words[0], array_size(words)) AS family",
        "posexplode(words) AS (position, word)",
    )
    counts = materialize(
        aggregate_by(words, [*_TOKEN_POSITION_KEY, "word"], word_lines="sum(lines)")
    )
    has_values = f"""count(*) > {MAX_DISTINCT_VALUES}
        OR 2 * sum(IF(word = '{WILDCARD}', word_lines, 0)) > sum(word_lines)"""
    position_stats = aggregate_by(
        counts, _TOKEN_POSITION_KEY, has_values=has_values, slot_lines="sum(word_lines)"
    )
    value_flags = salted_lookup_join(
        counts, position_stats, _TOKEN_POSITION_KEY, ["word"]
    ).selectExpr(
        *_TOKEN_POSITION_KEY,
        "word",
        f"has_values AND {MAX_DISTINCT_VALUES} * word_lines < slot_lines AS is_value",
    )
    flagged_words = words.join(
        materialize(value_flags.filter("is_value")),
        [*_TOKEN_POSITION_KEY, "word"],
        "left",
    )
    tokens = f"collect_list(struct(position, IF(is_value, '{WILDCARD}', word) AS word))"
    return aggregate_by(
        flagged_words,
        ["shape_id"],
        template=f"array_join(sort_array({tokens}).word, ' ')",
    )


def _merge_multiword_values(shapes: DataFrame) -> DataFrame:
    prefix_key = ["source_name", "first_word"]
    shapes = add_columns(shapes, first_word="substring_index(template, ' ', 1)")
    counts = aggregate_by(shapes, [*prefix_key, "template"], lines="sum(lines)")
    top_templates = aggregate_by(
        counts.filter(f"first_word <> '{WILDCARD}'"),
        prefix_key,
        common="max_by(template, struct(lines, template))",
    )
    matches_common = f"""array_size(parts) = 2 AND contains(template, '{WILDCARD}')
        AND startswith(template, get(parts, 0)) AND endswith(template, get(parts, 1))"""
    candidates = add_columns(
        salted_lookup_join(shapes, top_templates, prefix_key, ["shape_id"]),
        parts=f"split(common, {quote(re.escape(WILDCARD))})",
    )
    merged = candidates.withColumn(
        "template", F.expr(f"IF({matches_common}, common, template)")
    )
    return merged.drop("first_word", "common", "parts")
