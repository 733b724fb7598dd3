"""Synthetic training data for the secret scanner, for corpora without labelled strings.

Both classes are labelled by construction. Random strings are hash digests in the encodings that
keys use. Non-random strings are identifiers built from corpus words and common source code words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtrail.functions.syntax import quote
from fieldtrail.operators.relational import add_columns, add_columns_once, union_all

# Words commonly found in identifiers, paths and settings.
_CODE_WORDS = """
    abstract access account action adapter address admin application array async attribute
    authentication backup batch binary block buffer builder button cache callback channel check
    class client column command component configuration connection container content context
    controller count create current customer database default delete development directory display
    document download element error event example exception export factory field file filter format
    function get global group handler header image implementation index input instance interface
    item java json key length library license limit list local logger manager map maximum message
    method model module name network number object option output package parameter password path
    process production project property provider public query queue request resource response
    result security server service session settings size source state status storage stream string
    system table template test timeout token type update user utility value version view window
"""
_PLAIN_WORD_PATTERN = r"\b[A-Za-z][a-z]{1,39}\b"


def generate_labelled_strings(
    texts: DataFrame, per_text: int = 10, num_synthetic: int = 20_000
) -> DataFrame:
    """Generate ``value`` and ``is_random`` training rows from a bounded sample of ``texts``.

    The result has ``per_text`` identifiers for each text that contains a plain word,
    ``num_synthetic`` identifiers built from source code words, and ``num_synthetic`` random strings.
    """
    spark = texts.sparkSession
    corpus = texts.selectExpr("text", f"{per_text} AS names")
    code_words = spark.range(1).selectExpr(
        f"{quote(_CODE_WORDS)} AS text", f"{num_synthetic} AS names"
    )
    identifiers = add_columns(
        _generate_identifiers(union_all([corpus, code_words])), is_random="false"
    )
    return union_all(
        [
            identifiers,
            add_columns(
                _generate_random_strings(spark, num_synthetic), is_random="true"
            ),
        ]
    )


def _generate_identifiers(texts: DataFrame) -> DataFrame:
    tokenized = add_columns_once(
        texts,
        words=f"regexp_extract_all(text, {quote(_PLAIN_WORD_PATTERN)}, 0)",
        seed="xxhash64(text)",
    )
    draws = add_columns(
        tokenized.filter("size(words) > 0"),
        draw="explode(transform(sequence(1, names), number -> xxhash64(seed, number)))",
    )
    word_expr = "lower(words[pmod(hash(draw, place), size(words))])"
    phrases = add_columns_once(
        draws,
        phrase=f"array_join(transform(sequence(0, pmod(draw, 4)), place -> {word_expr}), ' ')",
        number="IF(pmod(hash(draw, 'numbered'), 6) = 0, ' ' || pmod(hash(draw), 2100), '')",
    )
    naming_styles = [
        "replace(phrase || number, ' ')",
        "replace(initcap(phrase) || number, ' ')",
        "left(phrase, 1) || replace(substring(initcap(phrase), 2) || number, ' ')",
        "replace(upper(phrase) || number, ' ', '_')",
        *(f"replace(phrase || number, ' ', '{separator}')" for separator in "_-/"),
    ]
    return phrases.selectExpr(f"{_seeded_choice(naming_styles, 'draw')} AS value")


def _generate_random_strings(spark: SparkSession, count: int) -> DataFrame:
    digests = add_columns(
        spark.range(count),
        base16="sha2(string(id), 384)",
        base64="base64(unhex(base16))",
        base62="translate(base64, '+/', '')",
    )
    encodings = [
        "base16",
        "upper(base16)",
        "base64",
        "translate(base64, '+/', '-_')",
        "base62",
        "upper(base62)",
        "lower(base62)",
    ]
    return digests.selectExpr(
        f"left({_seeded_choice(encodings, 'id')}, 16 + pmod(hash(id), 33)) AS value"
    )


def _seeded_choice(choices: list[str], seed_expr: str) -> str:
    return f"elt(1 + pmod(hash({seed_expr}, 'choice'), {len(choices)}), {', '.join(choices)})"
