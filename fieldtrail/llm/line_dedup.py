"""Incremental, reversible deduplication of lines that occur in many documents.

A line's *key* is the line with ASCII whitespace trimmed and ASCII letters lowercased. The index
stores exact reference counts for the keys' 128-bit digests, plus sharded cuckoo filters of the
frequent keys. The filters rule out most lines using two bytes per frequent key, and the rest are
checked against the exact counts, so a false positive never drops a line. Deleting documents
decrements the counts and removes keys from the filters, as if the documents had never been indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from fieldtrail.llm import cuckoo
from fieldtrail.llm.arrays import iter_group_slices, build_list_array
from fieldtrail.llm.frames import (
    ROW_KEY,
    CLEAN_TEXT_EXPR,
    Results,
    add_text_columns,
    assign,
    join_results,
)
from fieldtrail.llm.texts import TextBatch
from fieldtrail.operators.relational import (
    add_columns,
    create_empty_df,
    aggregate_by,
    union_all,
)
from fieldtrail.operators.skew import skew_lookup_join
from fieldtrail.runtime.scratch import materialize, materialize_with_count
from fieldtrail.runtime.settings import IntSetting

BROADCAST_FILTER_BYTES = IntSetting("spark.fieldtrail.lines.broadcastBytes", 64 * 2**20)
"""Maximum total filter size to broadcast. Above it, keys are shuffled to their shard's filter."""

KEYS_PER_SHARD = IntSetting("spark.fieldtrail.lines.keysPerShard", 100_000)
"""The shard count doubles whenever the mean number of frequent keys per shard reaches this limit."""

_TABLE_SCHEMAS = {
    "references": "digest binary, doc_id long",
    "counts": "digest binary, n_docs long, keeper long",
    "filters": "shard long, tags binary",
}
_INDEX_PARAMS = ("min_length", "min_docs", "shards")


@dataclass(frozen=True)
class LineIndex:
    """An immutable inverted index from lines to documents. Updates return a new index.

    Rows with the same id count as one document. Rows with a null id are never indexed.
    """

    references: DataFrame
    """Distinct pairs of key digest and the id of a document that contains the key."""
    counts: DataFrame
    """Document count and largest document id for each digest."""
    filters: DataFrame
    """One cuckoo filter per shard, over the keys that occur in at least ``min_docs`` documents."""
    min_length: int
    min_docs: int
    shards: int

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        min_length: int = 40,
        min_docs: int = 5,
        shards: int = 64,
    ) -> LineIndex:
        """Create an empty index for keys with at least ``min_length`` code points."""
        tables = {
            name: create_empty_df(spark, schema)
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(**tables, min_length=min_length, min_docs=min_docs, shards=shards)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        """Load an index written by `save`."""
        tables = {
            name: spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(**tables, **spark.read.parquet(f"{path}/settings").first().asDict())

    def save(self, path: str) -> None:
        """Write the index to a new directory, settings last so a partial write cannot be loaded."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = [F.lit(getattr(self, name)).alias(name) for name in _INDEX_PARAMS]
        self.counts.sparkSession.range(1).select(settings).write.parquet(
            f"{path}/settings"
        )

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add documents to the index. This operation is idempotent."""
        docs_with_id = docs.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
            "doc_id IS NOT NULL"
        )
        incoming_refs = self._lines(docs_with_id).select("digest", "doc_id").distinct()
        new_refs = materialize(
            incoming_refs.join(self.references, ["digest", "doc_id"], "left_anti")
        )
        increments = new_refs.selectExpr("digest", "1L AS n_docs", "doc_id AS keeper")
        counts = aggregate_by(
            union_all([self.counts, increments]),
            ["digest"],
            n_docs="sum(n_docs)",
            keeper="max(keeper)",
        )
        return self._with(union_all([self.references, new_refs]), counts)

    def delete(self, docs: DataFrame) -> LineIndex:
        """Remove documents from the index by ``doc_id``. Unknown ids are ignored."""
        doc_ids = docs.select("doc_id").distinct()
        remaining_refs = materialize(
            self.references.join(doc_ids, "doc_id", "left_anti")
        )
        affected_digests = materialize(
            self.references.join(doc_ids, "doc_id").select("digest").distinct()
        )
        updated_counts = aggregate_by(
            remaining_refs.join(affected_digests, "digest"),
            ["digest"],
            n_docs="count(*)",
            keeper="max(doc_id)",
        )
        unchanged_counts = self.counts.join(affected_digests, "digest", "left_anti")
        return self._with(remaining_refs, union_all([unchanged_counts, updated_counts]))

    def remove_frequent_lines(self, docs: DataFrame) -> DataFrame:
        """Drop each frequent line from ``text``, except in the largest ``doc_id`` indexed for its key.

        Adds ``n_lines`` (before removal), ``n_dropped`` and ``dropped_lines`` (zero-based). Lines
        are split on line feeds, and a null or empty text counts as one empty line. The text is
        unchanged if no lines are dropped and becomes empty if all are. Rows with a null id have all
        their frequent lines dropped.
        """
        lines = self._lines(docs.selectExpr(f"{ROW_KEY} AS row_key", "doc_id", "text"))
        candidates = materialize(self._passing_filters(lines))
        frequent_keys = self.counts.filter(f"n_docs >= {self.min_docs}")
        frequent_lines = skew_lookup_join(candidates, frequent_keys, "digest")
        dropped_df = aggregate_by(
            frequent_lines.filter("NOT doc_id <=> keeper"),
            ["row_key"],
            dropped_lines="sort_array(collect_set(line))",
        )
        annotated_df = join_results(docs, materialize(dropped_df))
        annotated_df = assign(
            annotated_df, dropped_lines="coalesce(dropped_lines, array())"
        )
        retained_lines_expr = (
            "array_except(sequence(0, size(lines) - 1), dropped_lines)"
        )
        deduped_text_expr = f"""transform(array(split({CLEAN_TEXT_EXPR}, '\\n')),
            lines -> array_join(transform({retained_lines_expr}, line -> lines[line]), '\\n'))[0]"""
        return assign(
            annotated_df,
            n_lines=f"bigint(size(split({CLEAN_TEXT_EXPR}, '\\n')))",
            n_dropped="bigint(size(dropped_lines))",
            text=f"IF(size(dropped_lines) = 0, text, {deduped_text_expr})",
        )

    def _lines(self, docs: DataFrame) -> DataFrame:
        """Explode ``text`` into ``line`` and ``digest`` rows, skipping keys below ``min_length``."""
        min_length = self.min_length

        def hash_lines(texts: TextBatch) -> Results:
            lines = pc.split_pattern(texts.strings, "\n")
            keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
            eligible_indices = np.flatnonzero(
                pc.utf8_length(keys).to_numpy() >= min_length
            )
            doc_indices = lines.value_parent_indices().to_numpy()[eligible_indices]
            key_bytes = (
                keys.take(eligible_indices)
                .cast(pa.large_binary())
                .to_numpy(zero_copy_only=False)
            )
            digests = pa.array(map(xxh3_128_digest, key_bytes), pa.binary())
            line_numbers = eligible_indices - lines.offsets.to_numpy()[doc_indices]
            return {
                "lines": build_list_array(
                    doc_indices, len(texts), line=line_numbers, digest=digests
                )
            }

        hashed_df = add_text_columns(
            docs, hash_lines, "lines array<struct<line: int, digest: binary>>"
        )
        return hashed_df.select(*docs.drop("text").columns, F.inline("lines"))

    def _with(self, references: DataFrame, counts: DataFrame) -> LineIndex:
        """Return a new index with the given references and counts, and filters updated to match."""
        is_frequent = f"n_docs >= {self.min_docs}"
        counts, num_frequent = materialize_with_count(counts, is_frequent)
        load_factor = num_frequent // (
            self.shards * KEYS_PER_SHARD.get(counts.sparkSession)
        )
        shards = self.shards << load_factor.bit_length()
        combined_counts = union_all(
            [
                add_columns(self.counts, is_new="false"),
                add_columns(counts, is_new="true"),
            ]
        )
        keys = aggregate_by(
            combined_counts.filter(is_frequent),
            ["digest"],
            before="NOT min(is_new)",
            after="max(is_new)",
        )
        existing_filters = (
            self.filters if shards == self.shards else self.filters.limit(0)
        )
        keys_by_shard = _assign_shards(keys, shards).drop("digest").groupBy("shard")
        filters = keys_by_shard.cogroup(existing_filters.groupBy("shard")).applyInArrow(
            _update_shard, _TABLE_SCHEMAS["filters"]
        )
        return replace(
            self,
            references=references,
            counts=counts,
            filters=materialize(filters),
            shards=shards,
        )

    def _passing_filters(self, lines: DataFrame) -> DataFrame:
        """Return the lines that pass the cuckoo filters, which may include false positives."""
        spark = lines.sparkSession
        filter_bytes = self.filters.selectExpr(
            "coalesce(sum(length(tags)), 0)"
        ).first()[0]
        if filter_bytes > BROADCAST_FILTER_BYTES.get(spark):
            # Shuffle each distinct key to its shard once, sorted so the shard's filter is read first.
            lines = materialize(lines)
            keys = _assign_shards(lines.select("digest").distinct(), self.shards)
            keys_and_filters = union_all([keys, self.filters]).repartition("shard")
            candidate_digests = keys_and_filters.sortWithinPartitions(
                "shard", F.isnull("tags")
            ).mapInArrow(_probe_sharded_batches, "digest binary")
            return skew_lookup_join(lines, candidate_digests, "digest")

        broadcast_filters = spark.sparkContext.broadcast(dict(self.filters.collect()))

        def may_be_frequent(shards: pa.Array, hashes: pa.Array) -> pa.Array:
            return pa.array(
                _probe_filters(
                    broadcast_filters.value, shards.to_numpy(), hashes.to_numpy()
                )
            )

        is_candidate = F.arrow_udf(may_be_frequent, "boolean")("shard", "hash")
        return (
            _assign_shards(lines, self.shards)
            .filter(is_candidate)
            .select(lines.columns)
        )


def dedup_lines(docs: DataFrame, min_length: int = 40, min_docs: int = 5) -> DataFrame:
    """Index all documents and apply `LineIndex.remove_frequent_lines` to them."""
    index = LineIndex.empty(docs.sparkSession, min_length, min_docs).insert(docs)
    return index.remove_frequent_lines(docs)


def _assign_shards(keys: DataFrame, shards: int) -> DataFrame:
    return add_columns(
        keys, hash="xxhash64(digest)", shard=f"pmod(xxhash64(digest), {shards})"
    )


def _update_shard(keys: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply deletes and inserts to a shard's filter, rebuilding it from the exact keys on overflow."""
    hashes, was_frequent, is_frequent = (
        keys[name].to_numpy() for name in ("hash", "before", "after")
    )
    if not is_frequent.any():
        return stored[:0]
    cuckoo_filter = None
    if len(stored):
        cuckoo_filter = cuckoo.load(stored["tags"][0].as_py()).copy()
        cuckoo.delete(cuckoo_filter, hashes[was_frequent & ~is_frequent])
    if cuckoo_filter is None or not cuckoo.insert(
        cuckoo_filter, hashes[is_frequent & ~was_frequent]
    ):
        cuckoo_filter = cuckoo.build(hashes[is_frequent])
    return pa.table({"shard": keys["shard"][:1], "tags": [cuckoo_filter.tobytes()]})


def _probe_filters(
    shard_filters: dict[int, bytes], shards: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    hit_mask = np.zeros(len(hashes), bool)
    order = np.argsort(shards)
    for shard, rows in iter_group_slices(shards[order]):
        if shard in shard_filters:
            hit_mask[order[rows]] = cuckoo.contains(
                cuckoo.load(shard_filters[shard]), hashes[order[rows]]
            )
    return hit_mask


def _probe_sharded_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shard_filters: dict[int, bytes] = {}
    for batch in batches:
        filters, keys = (
            batch.filter(batch[name].is_valid()) for name in ("tags", "digest")
        )
        first_shard = batch["shard"][0].as_py()
        shard_filters = {
            shard: tags for shard, tags in shard_filters.items() if shard >= first_shard
        }
        shard_filters.update(
            zip(filters["shard"].to_pylist(), filters["tags"].to_pylist())
        )
        hit_mask = _probe_filters(
            shard_filters, keys["shard"].to_numpy(), keys["hash"].to_numpy()
        )
        yield keys.select(["digest"]).filter(pa.array(hit_mask))
