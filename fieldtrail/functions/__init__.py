"""Spark SQL expression builders.

Each builder takes a SQL expression string, usually a column name, and returns one that uses only
built-in functions. The result can be used in ``selectExpr``, ``where``, ``F.expr`` or the body of a
SQL lambda.
"""
