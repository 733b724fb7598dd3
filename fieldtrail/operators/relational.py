"""Generic DataFrame operations with no mapping-specific logic."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldtrail.functions.syntax import alias_columns, identifier, named_struct


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def add_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add new columns, given as SQL expressions."""
    return rows.selectExpr("*", *alias_columns(expressions))


def add_columns_once(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Spark inlines a projected expression into every downstream filter that references it, which
    would parse a document several times. Generator output is not inlined.
    """
    return rows.selectExpr("*", f"inline(array({named_struct(expressions)}))")


def transform_columns(
    rows: DataFrame, func: Callable[[str], str], *columns: str
) -> DataFrame:
    """Replace each column with the SQL expression that ``func`` builds from its name."""
    return rows.withColumns({name: F.expr(func(name)) for name in columns})


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and compute aggregates, given as SQL expressions."""
    return rows.groupBy(*keys).agg(*map(F.expr, alias_columns(aggregates)))


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Partial aggregation keeps one row per key and task before the shuffle, so hot keys cause no skew.
    """
    value_columns = ", ".join(
        identifier(name) for name in rows.columns if name not in keys
    )
    latest_df = aggregate_by(
        rows,
        keys,
        latest=f"max_by(struct({value_columns}), struct({', '.join(order_by)}))",
    )
    return latest_df.select(*keys, "latest.*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda rows, df: rows.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on same-named keys using null-safe equality.

    Spark reshuffles both sides for this join, so it can split a skewed key even when one side is
    an aggregate.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
    )
    joined_df = left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how)
    return joined_df.drop(*right_keys.values())


def matching(rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``lookup_df`` (null-safe semi join)."""
    return join_null_safe(rows, lookup_df.select(*keys), keys, "left_semi")


def unseen(rows: DataFrame, existing_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``, which may be much larger.

    An anti join alone would shuffle all of ``existing_df``. Prefiltering it with a semi join lets
    Spark scan it without a shuffle whenever ``rows`` is small enough to broadcast.
    """
    return join_null_safe(
        rows, matching(existing_df.select(*keys), rows, keys), keys, "left_anti"
    )


def upsert_rows(
    rows: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``rows``, replacing any rows with matching keys."""
    return union_all(
        [join_null_safe(rows, updates_df.select(*keys), keys, "left_anti"), updates_df]
    )


def ensure_columns(rows: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add any missing columns as nulls of the given types."""
    missing = {
        name: data_type
        for name, data_type in column_types.items()
        if name not in rows.columns
    }
    return add_columns(
        rows,
        **{name: f"CAST(NULL AS {data_type})" for name, data_type in missing.items()},
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions so that parsing uses every core.

    JSON compresses so well that one file split can take minutes to parse. A scan with enough splits
    is returned unchanged, so large inputs are never shuffled for this.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if 2 * rows.rdd.getNumPartitions() <= parallelism
        else rows
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
