"""Schema-driven flattening of nested DataFrames."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

from fieldtrail.functions.syntax import alias_columns, identifier


def flatten_structs(df: DataFrame, separator: str = ".") -> DataFrame:
    """Flatten structs into one column per leaf, named by its path. Arrays and maps are unchanged.

    Raises:
        ValueError: If two columns would get the same name.
    """
    leaves = [
        leaf
        for column in df.schema
        for leaf in _iter_leaf_columns(
            identifier(column.name), column.name, column.dataType, separator
        )
    ]
    _check_name_collisions([name for _, name in leaves])
    return df.selectExpr(*(f"{path} AS {identifier(name)}" for path, name in leaves))


def flatten_outer(df: DataFrame) -> DataFrame:
    """Recursively flatten structs and arrays, keeping rows with null or empty arrays.

    Structs become ``parent_child`` columns. Arrays are exploded to one row per element (a single
    null if there are none), so sibling arrays produce a Cartesian product.
    """
    return _flatten(df, "explode_outer")


def flatten_inner(df: DataFrame) -> DataFrame:
    """Recursively flatten structs and arrays, dropping rows with null or empty arrays.

    The first nested column's name is then stripped from every column name that it prefixes.
    """
    nested_columns = [
        c.name for c in df.schema if isinstance(c.dataType, (ArrayType, StructType))
    ]
    flat_df = _flatten(df, "explode")
    if not nested_columns:
        return flat_df
    names = [name.removeprefix(f"{nested_columns[0]}_") for name in flat_df.columns]
    _check_name_collisions(names)
    return flat_df.toDF(*names)


def _flatten(df: DataFrame, explode_func: str) -> DataFrame:
    while True:
        df = flatten_structs(df, "_")
        array_column = next(
            (c.name for c in df.schema if isinstance(c.dataType, ArrayType)), None
        )
        if array_column is None:
            return df
        columns = {name: identifier(name) for name in df.columns}
        df = df.selectExpr(
            *alias_columns(
                {**columns, array_column: f"{explode_func}({identifier(array_column)})"}
            )
        )


def _iter_leaf_columns(
    path: str, name: str, data_type: DataType, separator: str
) -> Iterator[tuple[str, str]]:
    if not isinstance(data_type, StructType):
        yield path, name
        return
    for field in data_type:
        child_path = f"{path}.{identifier(field.name)}"
        yield from _iter_leaf_columns(
            child_path, name + separator + field.name, field.dataType, separator
        )


def _check_name_collisions(names: Sequence[str]) -> None:
    """Raise on duplicate names, ignoring case because Spark resolves names case-insensitively."""
    counts = Counter(name.lower() for name in names)
    if duplicates := sorted({name for name in names if counts[name.lower()] > 1}):
        raise ValueError(f"Flattened column names collide: {', '.join(duplicates)}")
