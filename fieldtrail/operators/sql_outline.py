"""Extract the select list and source tables of each SELECT in a SQL statement.

Parsing is token-based and uses no grammar. Statements are exploded into tokens, running sums assign
each token a parenthesis depth and a query, and adjacent tokens determine whether it is a column
reference. A *query* is a statement or subquery, identified by the position of its first token. Its
*branches* are the SELECTs separated by its set operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldtrail.functions.syntax import let, quote, named_struct
from fieldtrail.operators.relational import add_columns, aggregate_by

_IDENTIFIER_PATTERN = r"""(?:"[^"]*+"|\[[^\]]*+\]|`[^`]*+`|[\p{L}\p{M}0-9_$#@]++)"""
_ROW_LIMIT_PATTERN = (
    r"TOP(?:\s++\d++|\s*+\(\s*+\d++\s*+\))(?:\s++PERCENT\b)?(?:\s++WITH\s++TIES\b)?"
)
_TOKENIZER_PATTERN = (
    rf"(?is)--[^\n]*+|/\*.*?\*/|{_ROW_LIMIT_PATTERN}"
    rf"|([a-z]?(?:'[^']*+'?)++|::|:?{_IDENTIFIER_PATTERN}(?:\.++(?:{_IDENTIFIER_PATTERN}|\*))*+|\S)"
)
_LITERAL_PATTERN = quote(r"^(?:[A-Z]?'|[0-9$@?]|:[^:])")
_IDENTIFIER_START_PATTERN = quote(r"""^["\[`\p{L}_#]""")

# Reserved words of common SQL dialects, grouped by role.
_VALUE_KEYWORDS = """NULL TRUE FALSE END CURRENT_DATE CURRENT_TIME CURRENT_TIMESTAMP CURRENT_USER
    CURRENT_SCHEMA LOCALTIME LOCALTIMESTAMP ROWID ROWNUM SESSION_USER SYSDATE SYSTEM_USER
    SYSTIMESTAMP USER"""
_SET_OPERATORS = "UNION INTERSECT EXCEPT MINUS"
_CLAUSE_KEYWORDS = (
    f"SELECT INTO FROM WHERE HAVING QUALIFY LIMIT FETCH ; {_SET_OPERATORS}"
)
_SYNTAX_KEYWORDS = f"""{_CLAUSE_KEYWORDS} ALL AND ANY APPLY AS BETWEEN BOTH BY CASE COLLATE CROSS CURRENT
    DISTINCT DIV ELSE ESCAPE EXISTS FOR FULL ILIKE IN INNER INTERVAL IS JOIN LATERAL LEADING LEFT
    LIKE MOD NATURAL NEXT NOT ON OR OUTER OVER RIGHT RLIKE ROWS THEN TRAILING
    UNBOUNDED USING WHEN WITH"""
# Functions whose first argument is a data type or a time unit.
_TYPE_FIRST_FUNCTIONS = (
    "CONVERT TRY_CONVERT DATEADD DATEDIFF DATENAME DATEPART EXTRACT TIMESTAMPDIFF"
)


def tokenize_sql(text: str) -> str:
    """Return SQL that tokenizes ``text``, keeping qualified names whole and dropping comments."""
    return (
        f"array_remove(regexp_extract_all({text}, {quote(_TOKENIZER_PATTERN)}, 1), '')"
    )


def is_reserved(word: str) -> str:
    """Return a SQL predicate for whether an uppercase word must be quoted to name a column."""
    return _in_list_sql(word, f"{_VALUE_KEYWORDS} {_SYNTAX_KEYWORDS}")


def outline(statements: DataFrame) -> DataFrame:
    """Parse the ``sql`` column into one row per ``statement``, ``query`` and ``branch``.

    ``items`` describes each select-list item: its ``text``, output ``name``, the columns and
    subqueries it ``reads``, and the ``is_plain`` and ``is_star`` flags. ``heading`` holds the items
    of the query's first branch, which determines the output column names. ``sources`` lists each
    source table, or the ``query`` ID of each subquery or common table expression (CTE). EXCEPT and
    MINUS branches are omitted because they contribute no values.
    """
    tokens = _add_token_context(_classify_tokens(statements))
    clause_tokens = tokens.filter(
        f"clause = 'SELECT' OR is_top AND {_in_list_sql('clause', 'FROM WITH')}"
    )
    token_struct = "struct(position, token, word, is_column, is_alias, opens_query, is_called, query_end)"
    entries = aggregate_by(
        clause_tokens.unionByName(
            tokens.filter(_in_list_sql("clause", _SET_OPERATORS))
        ),
        ["statement", "query", "branch", "clause", "entry"],
        tokens=f"sort_array(collect_list({token_struct}) FILTER (WHERE position > entry))",
    )
    ctes = f"""collect_list(IF(clause = 'WITH', {_cte_sql()}, NULL))
        OVER (PARTITION BY statement)"""

    def collect_entries(clause: str, value: str) -> str:
        entry = f"IF(clause = '{clause}', struct(entry, {value} AS value), NULL)"
        return f"sort_array(collect_list({entry})).value"

    branches = aggregate_by(
        add_columns(entries, named_queries=ctes),
        ["statement", "query", "branch"],
        items=collect_entries("SELECT", _select_item_sql()),
        sources=collect_entries("FROM", _from_item_sql()),
        only_removes=f"any({_in_list_sql('clause', 'EXCEPT MINUS')})",
    )
    first_branch_items = (
        "first(items) OVER (PARTITION BY statement, query ORDER BY branch)"
    )
    return add_columns(
        branches.filter("NOT only_removes"), heading=first_branch_items
    ).drop("only_removes")


def _classify_tokens(statements: DataFrame) -> DataFrame:
    """Return one row per token, classified using its adjacent tokens."""
    window = "OVER (PARTITION BY statement ORDER BY position)"
    tokens = statements.selectExpr(
        "statement", f"posexplode({tokenize_sql('sql')}) AS (position, token)"
    )
    with_neighbours = add_columns(
        add_columns(tokens, word="upper(token)"),
        second_last=f"lag(word, 2, '') {window}",
        previous=f"lag(word, 1, '') {window}",
        following=f"lead(word, 1, '') {window}",
        depth=f"sum(int(word = '(') - int(word = ')')) {window} - int(word = '(')",
    )
    return add_columns(
        with_neighbours,
        is_name=f"word RLIKE {_IDENTIFIER_START_PATTERN} AND NOT word RLIKE {_LITERAL_PATTERN}",
        follows_value=f"""previous = ')' OR previous RLIKE {_LITERAL_PATTERN}
            OR previous RLIKE {_IDENTIFIER_START_PATTERN} AND NOT {_in_list_sql("previous", _SYNTAX_KEYWORDS)}""",
        is_called="following = '('",
        is_alias=f"is_name AND (previous = 'AS' OR follows_value AND NOT {is_reserved('word')})",
        is_column=f"""is_name AND NOT (follows_value OR is_called OR {is_reserved("word")}
            OR {_in_list_sql("previous", "AS :: COLLATE OVER FOR")} OR following RLIKE "^'|^BY$"
            OR previous = '(' AND {_in_list_sql("second_last", _TYPE_FIRST_FUNCTIONS)}
            OR word RLIKE '[.](NEXT|CURR)VAL$' OR endswith(word, '*'))""",
        opens_query=f"word = '(' AND {_in_list_sql('following', 'SELECT WITH')}",
        starts_query=f"position = 0 OR previous = '(' AND {_in_list_sql('word', 'SELECT WITH')}",
    )


def _add_token_context(tokens: DataFrame) -> DataFrame:
    """Add each token's ``query``, ``branch``, ``clause`` and list ``entry``.

    The parentheses around a subquery belong to the enclosing query. ``is_top`` marks tokens that
    are not inside any parentheses within their own query.
    """

    def over_clause(*keys: str) -> str:
        return (
            f"OVER (PARTITION BY {', '.join(['statement', *keys])} ORDER BY position)"
        )

    def forward_fill(value: str, condition: str) -> str:
        return f"last(IF(starts_query OR {condition}, {value}, NULL), true) {over_clause('nesting')}"

    closes_query = f"word = ')' AND lag(opens_query, 1, false) {over_clause('depth')}"
    nesting = (
        f"sum(int(opens_query) - int(closes_query)) {over_clause()} - int(opens_query)"
    )
    with_nesting = add_columns(
        add_columns(tokens, closes_query=closes_query), nesting=nesting
    )
    with_query = add_columns(
        with_nesting,
        query=forward_fill("position", "false"),
        is_top=f"depth = {forward_fill('depth', 'false')}",
    )
    starts_clause = f"""is_top AND ({_in_list_sql("word", _CLAUSE_KEYWORDS)} OR following = 'BY')
        AND NOT (word = 'FROM' AND previous = 'DISTINCT')"""
    return add_columns(
        with_query,
        query_end="max(position) OVER (PARTITION BY statement, query)",
        branch=forward_fill(
            "position", f"is_top AND {_in_list_sql('word', _SET_OPERATORS)}"
        ),
        clause=forward_fill("word", starts_clause),
        entry=forward_fill(
            "position",
            f"{starts_clause} OR is_top AND {_in_list_sql('word', ', JOIN APPLY')}",
        ),
    )


def _select_item_sql() -> str:
    """Return SQL that parses a select-list item from its ``tokens``."""
    last_token = "try_element_at(tokens, -1)"
    is_assignment = f"""get(tokens, 0).is_column AND get(tokens, 1).word <=> '='
        AND NOT {last_token}.is_alias"""
    value_tokens = f"""filter(tokens, (t, i) -> NOT ({_in_list_sql("t.word", "DISTINCT ALL AS")}
        OR t.is_alias AND i = size(tokens) - 1 OR i < 2 AND {is_assignment}))"""
    reference_fields = {
        "qualifier": _name_part_sql("t", -2),
        "column": _name_part_sql("t", -1),
        "query": "IF(t.opens_query, t.position + 1, NULL)",
    }
    single_token = "IF(size(value) = 1, get(value, 0), NULL)"
    name_token = f"""CASE WHEN {last_token}.is_alias THEN {last_token} WHEN {is_assignment} THEN tokens[0]
                      WHEN NOT endswith({single_token}.word, '*') THEN {single_token} END"""
    item_fields = {
        "text": "array_join(tokens.token, ' ')",
        "name": f"lower({_name_part_sql(name_token, -1)})",
        "is_loosely_named": f"{last_token}.is_alias AND NOT try_element_at(tokens, -2).word <=> 'AS'",
        "is_plain": f"coalesce({single_token}.is_column, false)",
        "is_star": f"coalesce(endswith({single_token}.word, '*'), false)",
        "star_of": _name_part_sql(single_token, -1),
        "reads": f"""transform(filter(value, t -> t.is_column OR t.opens_query),
                               t -> {named_struct(reference_fields)})""",
    }
    return let("value", value_tokens, named_struct(item_fields))


def _from_item_sql() -> str:
    """Return SQL that parses a FROM item. Table functions and column alias lists are unresolved."""
    matching_ctes = f"""filter(named_queries, named -> named.name = lower({_name_part_sql("head", -1)})
        AND {_name_part_sql("head", -2)} IS NULL
        AND head.position BETWEEN named.position AND named.query_end)"""
    is_table = "head.is_column AND shadow IS NULL"
    source_fields = {
        "database": f"IF({is_table}, {_name_part_sql('head', -3)}, NULL)",
        "schema": f"IF({is_table}, {_name_part_sql('head', -2)}, NULL)",
        "name": f"IF({is_table}, {_name_part_sql('head', -1)}, NULL)",
        "query": """CASE WHEN alias.is_called THEN NULL
                         WHEN head.opens_query THEN head.position + 1 ELSE shadow.query END""",
        "known_as": f"lower({_name_part_sql('coalesce(alias, head)', -1)})",
    }
    alias_token = "get(filter(slice(tokens, 2, 3), t -> t.is_alias), 0)"
    source_struct = let(
        "shadow",
        f"array_max({matching_ctes})",
        let("alias", alias_token, named_struct(source_fields)),
    )
    return let("head", "get(tokens, 0)", source_struct)


def _cte_sql() -> str:
    """Return SQL that parses a CTE. Its ``query`` is null if it has a column alias list."""
    open_paren = "get(filter(tokens, t -> t.opens_query), 0)"
    cte_fields = {
        "position": "head.position",
        "query_end": "head.query_end",
        "name": f"lower({_name_part_sql('head', -1)})",
        "query": f"IF(head.is_called, NULL, {open_paren}.position + 1)",
    }
    return let(
        "head",
        "get(filter(tokens, t -> t.word <> 'RECURSIVE'), 0)",
        named_struct(cte_fields),
    )


def _name_part_sql(token: str, index: int) -> str:
    """Return SQL that extracts and unquotes one part of a qualified name."""
    parts = f"""regexp_extract_all(replace(({token}).token, '..', '."".'), {quote(_IDENTIFIER_PATTERN)}, 0)"""
    unquoted = f"""trim(BOTH '"[]`' FROM try_element_at({parts}, {index}))"""
    return let("part", unquoted, "IF(part = '', NULL, part)")


def _in_list_sql(expr: str, values: str) -> str:
    return f"{expr} IN ({', '.join(map(quote, values.split()))})"
