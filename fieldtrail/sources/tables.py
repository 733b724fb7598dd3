"""Output tables with atomic, idempotent writes.

Spark writes to a hidden staging directory, which is committed with a single rename. Existing data
is never overwritten or deleted. Like a streaming checkpoint, this requires a file system with
atomic directory renames and a single writer per table at a time.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from fieldtrail.operators.relational import cached, create_empty_df, upsert_rows, unseen
from fieldtrail.runtime.folders import Folder

# Stored with the data so that empty or partitioned directories are read back with exact types.
_SCHEMA_FILE = "_schema.json"
_BATCH_FIELD = StructField("batch", StringType())


@dataclass(frozen=True)
class TableLayout:
    """Partitioning, sort order, file format and I/O options of a table."""

    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


PLAIN_PARQUET = TableLayout()


class BatchTable:
    """An append-only table with one ``batch=<name>`` partition per write."""

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout = PLAIN_PARQUET
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._layout = layout

    def exists(self) -> bool:
        return self._folder.first_name("batch=*") is not None

    def batches(self) -> set[str]:
        return {name.removeprefix("batch=") for name in self._folder.names("batch=*")}

    def has_batch(self, batch_name: str) -> bool:
        return self._batch_folder(batch_name).exists()

    def append(self, df: DataFrame, batch_name: str | None = None) -> str:
        """Append ``df`` unless the batch already exists, and return the batch name."""
        batch_name = batch_name or f"run-{uuid4().hex}"
        if not self.has_batch(batch_name):
            _write_atomically(df, self._folder, f"batch={batch_name}", self._layout)
        return batch_name

    def append_unseen(
        self,
        df: DataFrame,
        key: Sequence[str],
        batch_name: str | None = None,
        look_where: Column | str = "true",
    ) -> str:
        """Append rows with new keys. ``look_where`` filters the scan for existing keys."""
        if self.exists():
            df = unseen(df, self.read().filter(look_where), key)
        return self.append(df, batch_name)

    def read(
        self, batch_name: str | None = None, with_batch: bool = False
    ) -> DataFrame:
        """Read the whole table or a single batch, optionally including the ``batch`` column."""
        schema = self._schema()
        folder = self._folder if batch_name is None else self._batch_folder(batch_name)
        df = self._load(self._spark.read, schema, folder)
        return df.select(*schema.names, *(["batch"] if with_batch else []))

    def read_stream(self) -> DataFrame:
        """Read the table as a stream. Requires at least one batch, which may be empty."""
        schema = self._schema()
        return self._load(self._spark.readStream, schema, self._folder).select(
            *schema.names
        )

    def _load(
        self,
        reader: DataFrameReader | DataStreamReader,
        schema: StructType,
        folder: Folder,
    ) -> DataFrame:
        # A stream expects partition columns last and in order, even before it finds a partition.
        data_fields = [
            column for column in schema if column.name not in self._layout.partition_by
        ]
        partition_fields = [
            _BATCH_FIELD,
            *(schema[name] for name in self._layout.partition_by),
        ]
        reader = reader.schema(StructType(data_fields + partition_fields))
        reader = reader.options(basePath=self._folder.path, **self._layout.read_options)
        return reader.format(self._layout.file_format).load(folder.path)

    def _batch_folder(self, batch_name: str) -> Folder:
        return self._folder / f"batch={batch_name}"

    def _schema(self) -> StructType:
        name = self._folder.first_name("batch=*")
        if name is None:
            raise FileNotFoundError(f"No batch has been written to {self._folder.path}")
        return _read_schema(self._folder / name)


class SnapshotTable:
    """A versioned, merge-on-read table that supports full replacement and upserts by key.

    Each version is either a full ``snapshot`` or the cumulative ``changes`` since the last
    snapshot. A small upsert therefore does not rewrite a large table, and a read scans at most two
    directories. Older versions remain readable until they are expired externally.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: str | None = None,
    ) -> None:
        """If ``schema`` is given, reading before the first write returns an empty DataFrame."""
        self._spark = spark
        self._folder = Folder(spark, path)
        self._key = list(key)
        self._schema = schema

    def exists(self) -> bool:
        return self._folder.first_name("*-snapshot*") is not None

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new snapshot and return a DataFrame that reads from it."""
        return self._read_version(self._add_version(df, "snapshot"))

    def upsert(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Upsert ``df`` by the table's key. A named batch is applied only once."""
        if not self._key:
            raise ValueError("An upsert needs the table's key")
        if (
            batch_name is not None
            and self._folder.first_name(f"*-{batch_name}") is not None
        ):
            return
        snapshot, changes = self._current_versions()
        if snapshot is None or not changes:
            self._add_version(
                df, "snapshot" if snapshot is None else "changes", batch_name
            )
            return
        # Compact once rewriting the cumulative changes has cost more than writing a snapshot.
        change_bytes = sum((self._folder / name).size_bytes() for name in changes)
        if change_bytes > (self._folder / snapshot).size_bytes():
            version_type = "snapshot"
            existing_df = self.read()
        else:
            version_type = "changes"
            existing_df = self._read_version(changes[-1])
        with cached(df):
            self._add_version(
                upsert_rows(existing_df, df, self._key), version_type, batch_name
            )

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        snapshot, changes = self._current_versions()
        if snapshot is None and self._schema is not None:
            return create_empty_df(self._spark, self._schema)
        if snapshot is None:
            raise FileNotFoundError(
                f"No snapshot has been written to {self._folder.path}"
            )
        if not changes:
            return self._read_version(snapshot)
        if not self._key:
            raise ValueError(
                f"{self._folder.path} holds upserts; reading it needs its key"
            )
        return upsert_rows(
            self._read_version(snapshot), self._read_version(changes[-1]), self._key
        )

    def _current_versions(self) -> tuple[str | None, list[str]]:
        """Return the names of the latest snapshot and the change versions written after it."""
        names = self._version_names()
        snapshots = [name for name in names if name.split("-")[1] == "snapshot"]
        if not snapshots:
            return None, []
        return snapshots[-1], [name for name in names if name > snapshots[-1]]

    def _version_names(self) -> list[str]:
        return self._folder.names("[0-9]*-*")

    def _add_version(
        self, df: DataFrame, version_type: str, batch_name: str | None = None
    ) -> str:
        names = self._version_names()
        next_version = int(names[-1].split("-")[0]) + 1 if names else 1
        name = f"{next_version:010d}-{version_type}" + (
            f"-{batch_name}" if batch_name else ""
        )
        _write_atomically(df, self._folder, name, PLAIN_PARQUET)
        return name

    def _read_version(self, name: str) -> DataFrame:
        folder = self._folder / name
        return self._spark.read.schema(_read_schema(folder)).parquet(folder.path)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next snapshot at ``path`` and return a DataFrame that reads from it."""
    return SnapshotTable(df.sparkSession, path).replace(df)


def _write_atomically(
    df: DataFrame, table_dir: Folder, name: str, layout: TableLayout
) -> None:
    staging_dir = table_dir / f"_staging-{uuid4().hex}"
    if layout.partition_by:
        # Rebalance to avoid small files and to split oversized partitions.
        df = df.hint("rebalance", *layout.partition_by)
    if layout.sort_by:
        df = df.sortWithinPartitions(*layout.partition_by, *layout.sort_by)
    writer = df.write.format(layout.file_format).options(**layout.write_options)
    writer.partitionBy(*layout.partition_by).save(staging_dir.path)
    staging_dir.write_text(_SCHEMA_FILE, df.schema.json())
    staging_dir.rename_to(table_dir / name)


def _read_schema(folder: Folder) -> StructType:
    return StructType.fromJson(json.loads(folder.read_text(_SCHEMA_FILE)))
