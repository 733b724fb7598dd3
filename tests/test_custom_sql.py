"""Tests for tracing custom SQL fields back to their source tables and columns."""

from __future__ import annotations

from collections import defaultdict
from unittest.mock import Mock

import pytest

from fieldtrail.operators.custom_sql import custom_sql_lineage
from fieldtrail.operators.sql_outline import outline
from fieldtrail.runtime.settings import PAIRS_PER_TASK
from tests.builders import document, documents, make_guid, make_table_step
from tests.comparison import physical_plan, collect_dicts, collect_sorted_tuples

FROM_JOIN_CLAUSE = "FROM sales.Orders o LEFT JOIN [Cust omer] AS c ON f(o.id, c.id) = 1"
DEEPLY_NESTED_CALLS = "f(" * 10 + "x" + ")" * 10
NESTED_SUBQUERIES = (
    "SELECT k FROM (" * 4 + "SELECT x AS k FROM Real" + ") inner_query" * 4
)

# Each case is (statement, field, expected), with one "status table.column" per lineage row.
STATEMENT_CASES = [
    ('SELECT a, k\nFROM "Real"\nWHERE a NOT IN ($$Keys)', "k", "traced Real.k"),
    (f"SELECT o.* {FROM_JOIN_CLAUSE}", "k", "traced Orders.k"),
    ("SELECT k FROM Other..Real WITH (NOLOCK)", "k", "traced Real.k"),
    ("select distinct top 5 K from Real order by 1", "k", "traced Real.K"),
    (
        f'SELECT o.id, c."full, name" AS k {FROM_JOIN_CLAUSE}',
        "k",
        "traced Cust omer.full, name",
    ),
    (
        "SELECT k /* FROM No */, ' FROM No' x -- FROM No\nFROM Real",
        "k",
        "traced Real.k",
    ),
    ("SELECT k FROM Real WHERE k IN (SELECT k FROM Other)", "k", "traced Real.k"),
    ("SELECT EXTRACT(YEAR FROM day) y, k FROM Real", "k", "traced Real.k"),
    (
        f"SELECT k FROM Real WHERE k IN ({', '.join('1' * 50_000)})",
        "k",
        "traced Real.k",
    ),
    ("SELECT Unit Price, k FROM Real", "Unit Price", "traced Real.Unit Price"),
    ("SELECT Order Date, k FROM Real", "Order Date", "traced Real.Order Date"),
    ("SELECT Unit Price, Price FROM Real", "Price", "traced Real.Price"),
    ("SELECT k, Rate, % FROM Real", "Rate, %", "traced Real.Rate, %"),
    ("SELECT k = x FROM Real", "k", "traced Real.x"),
    # Literals and keywords are not column references.
    ("SELECT 'text' AS k FROM Real", "k", "computed"),
    ("SELECT NULL AS k FROM Real", "k", "computed"),
    ("SELECT CURRENT_DATE AS a FROM t", "a", "computed"),
    ("SELECT SYSDATE a FROM t", "a", "computed"),
    ("SELECT SYSDATE FROM t", "SYSDATE", "computed"),
    ("SELECT count(*) + ids.NEXTVAL + @offset + :n + 1.5e3 a FROM t", "a", "computed"),
    ("SELECT DATE '2025-01-01' + INTERVAL '1' DAY AS a FROM t", "a", "computed"),
    ("SELECT NOT a FROM t", "a", "unresolved"),
    ("SELECT NOT a FROM t", "NOT a", "unresolved"),
    # Expressions produce one row per referenced column.
    ("SELECT UPPER(x) AS a FROM t", "a", "computed t.x"),
    ("SELECT CAST(a AS DOUBLE PRECISION) + a::int AS a FROM t", "a", "computed t.a"),
    ("SELECT EXTRACT(YEAR FROM day) y FROM t", "y", "computed t.day"),
    ("SELECT coalesce(a, nvl(b, 0)) AS k FROM t", "k", "computed t.a; computed t.b"),
    (
        "SELECT CASE WHEN a IS NULL THEN N'x' ELSE b END k FROM t",
        "k",
        "computed t.a; computed t.b",
    ),
    (
        "SELECT sum(a) OVER (ORDER BY b DESC NULLS LAST) k FROM t",
        "k",
        "computed t.a; computed t.b",
    ),
    (f"SELECT COALESCE({DEEPLY_NESTED_CALLS}, a) AS b FROM t", "a", "unresolved"),
    (
        f"SELECT COALESCE({DEEPLY_NESTED_CALLS}, a) AS b FROM t",
        "b",
        "computed t.a; computed t.x",
    ),
    (
        "SELECT (SELECT max(x) FROM u WHERE u.id = t.id) AS k FROM t",
        "k",
        "computed u.x",
    ),
    # Subqueries, common table expressions and set operators.
    ("SELECT s.k FROM (SELECT x AS k FROM Real) s", "k", "traced Real.x"),
    (NESTED_SUBQUERIES, "k", "traced Real.x"),
    ("WITH x AS (SELECT k FROM Real) SELECT k FROM x", "k", "traced Real.k"),
    (
        "WITH x AS (SELECT -a b FROM t), y AS (SELECT * FROM x) SELECT b FROM y",
        "b",
        "computed t.a",
    ),
    (
        "WITH r AS (SELECT k FROM t UNION ALL SELECT k FROM r) SELECT k FROM r",
        "k",
        "traced t.k",
    ),
    ("SELECT k FROM A UNION ALL SELECT j FROM B", "k", "traced A.k; traced B.j"),
    ("SELECT k FROM A EXCEPT SELECT k FROM B", "k", "traced A.k"),
    # Fields that cannot be resolved from the SQL text alone.
    ("SELECT * FROM A UNION SELECT * FROM B", "k", "ambiguous B.k; traced A.k"),
    ("WITH x (k) AS (SELECT j FROM Real) SELECT k FROM x", "k", "ambiguous None.k"),
    (f"SELECT k {FROM_JOIN_CLAUSE}", "k", "ambiguous None.k"),
    ("SELECT a + b FROM Real", "a + b", "unresolved"),
    ("SELECT other FROM Real", "k", "unresolved"),
    ("EXEC load_all", "k", "unresolved"),
    ("SELECT ((, FROM )", "k", "unresolved"),
]


@pytest.fixture(scope="module")
def traces(spark):
    steps = [
        make_table_step(n, "Source", "Query", [(field, "int"), (None, "int")], sql=sql)
        for n, (sql, field, _) in enumerate(STATEMENT_CASES)
    ]
    mapping = document(
        "m", [*steps, make_table_step(99, "Source", "Plain", [("k", "int")])], links=[]
    )
    rows_by_case = defaultdict(list)
    for row in collect_dicts(custom_sql_lineage(documents(spark, mapping))):
        rows_by_case[int(row["transformation_id"])].append(row)
    return dict(rows_by_case)


@pytest.mark.parametrize("number", range(len(STATEMENT_CASES)))
def test_field_has_expected_status_and_sources(traces, number):
    rows = [
        f"{r['status']} {r['source_table']}.{r['source_column']}"
        for r in traces[number]
    ]
    assert (
        "; ".join(sorted(rows)).removesuffix(" None.None") == STATEMENT_CASES[number][2]
    )


def test_guids_use_connection_defaults_for_missing_qualifiers(traces):
    assert [traces[number][0]["source_guid"] for number in range(3)] == [
        make_guid("c1.example", "DB", "dbo", "Real", "k"),
        make_guid("c1.example", "DB", "sales", "Orders", "k"),
        make_guid("c1.example", "Other", "dbo", "Real", "k"),
    ]
    assert len(traces) == len(STATEMENT_CASES)


def test_repartitions_statements_by_length_without_shuffling_tokens(
    spark, configure, monkeypatch
):
    configure(PAIRS_PER_TASK.key, 32)
    monkeypatch.setattr(
        "fieldtrail.operators.custom_sql.outline", outline_spy := Mock(wraps=outline)
    )
    steps = [
        make_table_step(n, "Source", "S", [("k", "int")], sql=f"SELECT k FROM t{n}")
        for n in range(8)
    ]
    lineage_df = custom_sql_lineage(documents(spark, document("m", steps)))
    assert collect_sorted_tuples(lineage_df, "source_table") == [
        (f"t{n}",) for n in range(8)
    ]
    (statements,) = outline_spy.call_args.args
    plan = physical_plan(outline(statements))
    assert plan.count("Exchange") == plan.count("REPARTITION_BY_NUM") > 0
    assert statements.rdd.getNumPartitions() == 4
