"""Lineage graph storage: mutually consistent vertex and edge tables, plus an index by map name."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fieldtrail import schemas
from fieldtrail.operators.graph import (
    EDGE_KEY,
    PROVENANCE_COLUMNS,
    Graph,
    LoadMetadata,
    build_graph,
    merge_graph,
    merge_vertices,
)
from fieldtrail.operators.relational import ensure_columns, create_empty_df, union_all
from fieldtrail.operators.traversal import find_edges_within_hops
from fieldtrail.runtime.concurrency import run_concurrently
from fieldtrail.runtime.folders import Folder
from fieldtrail.runtime.scratch import materialize, scratch_scope
from fieldtrail.sources.buckets import BucketedTable
from fieldtrail.sources.inputs import read_table

_INITIAL_VERSION = "initial"


def read_graph(spark: SparkSession, vertices_path: str, edges_path: str) -> Graph:
    """Read a graph from two plain Parquet tables."""
    return Graph(
        read_table(spark, vertices_path, schemas.VERTICES_SCHEMA),
        read_table(spark, edges_path, schemas.EDGES_SCHEMA),
    )


class _GraphTables(NamedTuple):
    """A generation's tables in publish order, so readers never see an edge before its vertices."""

    members: BucketedTable
    """Index of each vertex ``guid`` by every ``map_name`` it has ever had."""
    vertices: BucketedTable
    edges: BucketedTable


class GraphStore:
    """A graph stored under one folder, initialized from ``initial`` if given and otherwise empty.

    Merges update the tables of the latest *generation*, reading and rewriting only the affected
    buckets. Replacing the graph writes a new generation and publishes all its tables at once.
    """

    def __init__(
        self, spark: SparkSession, path: str, initial: Graph | None = None
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._initial = initial or Graph(
            create_empty_df(spark, schemas.VERTICES_SCHEMA),
            create_empty_df(spark, schemas.EDGES_SCHEMA),
        )

    def exists(self) -> bool:
        return bool(self._generations())

    def read(self) -> Graph:
        """Return the current graph with deduplicated edges."""
        # Pin the edge version first, so a concurrent merge can only add vertices to this snapshot.
        version = self.version()
        if version == _INITIAL_VERSION:
            return Graph(self._initial.vertices, self.edges_at(version))
        vertices = self._tables(version.partition(".")[0]).vertices
        return Graph(vertices.read(), self.edges_at(version))

    def version(self) -> str:
        """Return the current edge snapshot's ID, which `edges_at` can read after later merges."""
        if not (generations := self._generations()):
            return _INITIAL_VERSION
        return f"{generations[-1]}.{self._tables(generations[-1]).edges.version()}"

    def edges_at(self, version: str) -> DataFrame:
        if version == _INITIAL_VERSION:
            return self._initial.edges.distinct()
        generation, _, table_version = version.partition(".")
        return self._tables(generation).edges.read(version=int(table_version))

    def downstream_of(self, map_names: DataFrame, max_hops: int) -> Graph:
        """Return a subgraph with all outgoing edges of vertices within ``max_hops`` of the maps.

        Only the buckets visited by the traversal are read. If the maps' own vertices already span
        every bucket, pruning saves nothing and the full graph is returned.
        """
        if not (generations := self._generations()):
            return self.read()
        members, vertices, edges = self._tables(generations[-1])
        start_vertices = members.matching(map_names).selectExpr("guid AS src")
        if len(edges.buckets_of(start_vertices)) == edges.bucket_count():
            return self.read()
        reachable_edges = find_edges_within_hops(
            start_vertices, edges.matching, max_hops
        )
        endpoint_guids = materialize(
            reachable_edges.selectExpr("explode(array(src, dst)) AS guid").distinct()
        )
        return Graph(materialize(vertices.matching(endpoint_guids)), reachable_edges)

    def merge(
        self, lineage: DataFrame, load_metadata: LoadMetadata = LoadMetadata()
    ) -> None:
        """Idempotently upsert column lineage into the graph. ``lineage`` is read several times."""
        incoming = build_graph(lineage, load_metadata)
        if not (generations := self._generations()):
            self.replace(merge_graph(self._initial, incoming), lineage.count())
            return
        tables = self._tables(generations[-1])

        def stage_insert(table: BucketedTable, rows: DataFrame) -> Folder:
            return table.stage_update(
                rows, lambda existing: union_all([existing, rows]).distinct()
            )

        with scratch_scope():
            incoming = incoming.materialized()
            upsert_vertices = partial(merge_vertices, incoming=incoming.vertices)
            staged_versions = run_concurrently(
                self._spark,
                partial(
                    stage_insert,
                    tables.members,
                    incoming.vertices.select("map_name", "guid"),
                ),
                partial(
                    tables.vertices.stage_update, incoming.vertices, upsert_vertices
                ),
                partial(stage_insert, tables.edges, incoming.edges),
            )
        for table, version in zip(tables, staged_versions):
            table.publish(version)

    def replace(self, graph: Graph, expected_growth: int = 0) -> None:
        """Replace the stored graph with ``graph``, whose edges must be distinct.

        Readers see the old graph until the write completes. The tables are sized for the old
        graph's vertex count plus ``expected_growth``.
        """
        expected_rows = self.read().vertices.count() + expected_growth
        generations = self._generations()
        next_generation = (
            int(generations[-1].removeprefix("generation-")) + 1 if generations else 1
        )
        staging_dir = f"_staging-{uuid4().hex}"
        members, vertices, edges = self._tables(staging_dir)

        def write_vertices() -> None:
            vertices.replace(
                ensure_columns(graph.vertices, PROVENANCE_COLUMNS), expected_rows
            )
            members.replace(
                vertices.read().select("map_name", "guid"), vertices.row_count()
            )

        write_edges = partial(edges.replace, graph.edges, expected_rows)
        run_concurrently(self._spark, write_vertices, write_edges)
        (self._folder / staging_dir).rename_to(
            self._folder / f"generation-{next_generation:06d}"
        )

    def _generations(self) -> list[str]:
        return self._folder.names("generation-*")

    def _tables(self, generation: str) -> _GraphTables:
        path = f"{self._folder.path}/{generation}"
        return _GraphTables(
            BucketedTable(self._spark, f"{path}/members", "map_name", guids=["guid"]),
            BucketedTable(self._spark, f"{path}/vertices", "guid", joined_on_key=True),
            BucketedTable(self._spark, f"{path}/edges", "src", guids=EDGE_KEY),
        )
