"""DataFrame helpers that add result columns to documents, with a UDF or a join on the row key."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fieldtrail.functions.syntax import identifier
from fieldtrail.llm.texts import TextBatch
from fieldtrail.runtime.settings import SHUFFLE_PARTITIONS

CLEAN_TEXT_EXPR = "coalesce(make_valid_utf8(string(text)), '')"
"""Document text as read by every operator: valid UTF-8, with null replaced by an empty string."""

SORT_ID = f"coalesce(bigint(doc_id), {2**63 - 1})"
"""Sort key for the document id that orders nulls last."""

ROW_HASH = "xxhash64(bigint(doc_id), string(text))"
ROW_KEY = f"struct({SORT_ID} AS id, {ROW_HASH} AS hash)"
"""Composite key that identifies and orders documents, even when ids are null or duplicated."""

Results = Mapping[str, np.ndarray | pa.Array]


def add_text_columns(
    docs: DataFrame,
    compute: Callable[..., Results],
    schema: str,
    *extra_cols: Column | str,
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``compute`` on each `TextBatch` and ``extra_cols``.

    Only the text and the extra columns are serialized to Python. The results are expanded with a
    generator expression so that a downstream filter cannot make Spark evaluate the UDF twice.
    """
    result_schema = StructType.fromDDL(schema)
    result_type = to_arrow_type(result_schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], result_type)]
        for rows, texts in TextBatch.blocks(columns[0]):
            results = compute(texts, *(column[rows] for column in columns[1:]))
            arrays = [
                pa.array(results[field.name]).cast(field.type) for field in result_type
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=list(result_type)))
        return pa.concat_arrays(chunks)

    temp_col = unique_column_name(docs, "computed")
    result_df = docs.withColumn(
        temp_col,
        F.arrow_udf(compute_batch, result_schema)(F.expr(CLEAN_TEXT_EXPR), *extra_cols),
    )
    return (
        result_df.drop(*result_schema.names)
        .select("*", F.inline(F.array(temp_col)))
        .drop(temp_col)
    )


def join_results(
    docs: DataFrame, results: DataFrame, key_expr: str = ROW_KEY
) -> DataFrame:
    """Left join ``results`` to ``docs``, matching its ``row_key`` column to ``key_expr``."""
    key_col = unique_column_name(docs, "row_key")
    results = results.withColumnRenamed("row_key", key_col)
    keyed_df = docs.drop(*results.columns).withColumn(key_col, F.expr(key_expr))
    return keyed_df.join(results, key_col, "left").drop(key_col)


def join_one_per_key(
    docs: DataFrame, selected_df: DataFrame, key_expr: str = ROW_KEY
) -> DataFrame:
    """Join each row of ``selected_df`` to one document, with document columns first and no ``row_key``.

    Documents are deduplicated by key, keeping the row whose non-text columns sort first as a string.
    """
    key_col = unique_column_name(docs, "row_key")
    rank_col = unique_column_name(docs, "row_rank")
    selected_df = selected_df.withColumnRenamed("row_key", key_col)
    docs = docs.drop(*selected_df.columns)
    tiebreaker = F.struct(*map(identifier, docs.drop("text").columns)).cast("string")
    # Cast to the exact type of the other side's join key so the join reuses the window's shuffle.
    keyed_df = docs.withColumn(
        key_col, F.expr(key_expr).cast(selected_df.schema[key_col].dataType)
    )
    ranked_df = keyed_df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker))
    )
    return (
        ranked_df.where(F.col(rank_col) == 1)
        .join(selected_df, key_col)
        .drop(key_col, rank_col)
    )


def sort_partitions_by_hash(df: DataFrame) -> DataFrame:
    """Sort each partition by ``row_hash``, for steps whose output depends on how rows are batched.

    This ensures that a task retried after executor loss sends the same rows to each downstream task.
    """
    return df.sortWithinPartitions("row_hash")


def per_bucket(
    df: DataFrame, compute: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``compute`` to the rows of each ``bucket``, assigning buckets to partitions round-robin."""
    num_partitions = SHUFFLE_PARTITIONS.get(df.sparkSession)
    partitioned_df = assign(df, bucket="int(bucket)").repartitionById(
        num_partitions, "bucket"
    )
    return partitioned_df.groupBy("bucket").applyInArrow(
        lambda table: compute(table), schema
    )


def assign(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions over the existing columns."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def seeded_uniform(*seeds: str | int) -> str:
    """Return SQL for a pseudorandom number in the open interval (0, 1), determined by ``seeds``."""
    return f"((shiftrightunsigned(xxhash64({', '.join(map(str, seeds))}), 12) + 0.5D) / {2**52})"


def to_numpy(df: DataFrame) -> list[np.ndarray]:
    """Collect each column to the driver as a NumPy array. Use only for results of bounded size."""
    return [column.to_numpy() for column in df.toArrow().columns]
