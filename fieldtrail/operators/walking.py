"""Propagate rows along graph edges: the step shared by all graph traversals.

A *walk* is a row with a ``vertex``, any payload columns and an ``is_open`` flag, which is true
while the row has yet to be expanded along that vertex's outgoing edges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrail.functions.syntax import alias_columns
from fieldtrail.operators.relational import add_columns, aggregate_by, union_all
from fieldtrail.operators.skew import (
    JoinLoad,
    PartitionedTable,
    SaltingPlan,
    skew_lookup_join,
)
from fieldtrail.runtime.scratch import materialize, materialize_with_metric
from fieldtrail.runtime.settings import BROADCAST_GRAPH_BYTES, PAIRS_PER_TASK

EXTRA_HOPS = 16
"""Default number of additional hops to run within a single stage."""

_DENSE_WALKS_PER_EDGE = 2

# A walk fans out within a single task, so cap the multiplier on its branching budget.
_LARGEST_SHARE = 16

# Broadcast the vertex ids of up to this many walks, so that only their edges are shuffled.
_FEW_WALKS = 200_000


@dataclass(frozen=True)
class EdgeTransition:
    """SQL expressions, over a walk's columns and the ``edge`` struct, applied on each hop."""

    updates: Mapping[str, str]
    may_cross: str = "true"
    """Predicate for whether the walk may traverse this edge."""
    goes_on: str = "true"
    """Predicate for whether the walk may continue along any edge."""


class Walker:
    """Materializes ``(src, dst)`` edges and advances walks along them.

    On a graph of any size, a hop is a join that is salted for high-degree vertices (hubs). If the
    edges are small enough to broadcast, additional hops run within the same stage. Larger graphs
    are partitioned by ``src`` once, on the first hop with many walks, after which only the walks
    are shuffled.

    Args:
        edges: The edges of the graph.
        attributes: The columns of ``edges``, besides ``dst``, that transitions can reference.
        extra_hops: Number of additional hops to run within a stage.
        branching: Maximum fan-out of one walk during the extra hops, since rows are neither merged
            nor repartitioned within a stage. A walk that would exceed it stays open.
    """

    def __init__(
        self,
        edges: DataFrame,
        attributes: Sequence[str] = (),
        extra_hops: int = EXTRA_HOPS,
        branching: int = 128,
    ) -> None:
        self._edge = f"struct({', '.join(['dst', *attributes])})"
        self._extra_hops = extra_hops
        self._branching = branching
        self._last_hop: tuple[DataFrame, JoinLoad] | None = None
        size_sql = f"coalesce(sum(octet_length(string(struct(src, {self._edge})))), 0)"
        self.edges, (self.edge_count, size_bytes) = materialize_with_metric(
            edges, f"struct(count(*), {size_sql})", compact=True
        )
        self.is_small = size_bytes <= BROADCAST_GRAPH_BYTES.get(edges.sparkSession)

    @property
    def out_degrees(self) -> DataFrame:
        """``vertex`` and ``degree`` for every vertex with outgoing edges."""
        return self._degrees("src")

    @property
    def in_degrees(self) -> DataFrame:
        """``vertex`` and ``degree`` for every vertex with incoming edges."""
        return self._degrees("dst")

    def look_up(self, df: DataFrame, table: DataFrame, key: str, how: str) -> DataFrame:
        """Join a narrow table with at most one row per vertex, broadcasting it on small graphs."""
        if self.is_small:
            return df.join(F.broadcast(table), key, how)
        return skew_lookup_join(df, table, key, how)

    def start(
        self, walks: DataFrame, transition: EdgeTransition, count: int | None = None
    ) -> DataFrame:
        """Initialize ``is_open`` on new walks and, on a small graph, expand them within one stage.

        If their ``count`` is known, they share a total branching budget equal to that of one walk
        per edge.
        """
        share = min(max(self.edge_count / count, 1), _LARGEST_SHARE) if count else 1
        return self._run_on(
            add_columns(walks, is_open=transition.goes_on), transition, share
        )

    def would_multiply(self, walks: DataFrame, count: int) -> bool:
        """Return whether one hop of ``count`` materialized walks would exceed the edge count."""
        if count * self._max_degree <= self.edge_count:
            return False
        return self._measure_hop(walks).pairs > self.edge_count

    def advance(
        self,
        walks: DataFrame,
        count: int,
        transition: EdgeTransition,
        one_per_vertex: bool = False,
    ) -> DataFrame:
        """Advance ``count`` materialized walks by one hop, or by several on a small graph.

        With ``one_per_vertex``, no edge is traversed twice, so only a hub could overload a task.
        """
        out_edges = self._exits()
        if count <= _FEW_WALKS and not self.is_small:
            out_edges = out_edges.join(
                F.broadcast(walks.select("vertex")), "vertex", "semi"
            )

        dense_threshold = _DENSE_WALKS_PER_EDGE * self.edge_count
        salting_plan = SaltingPlan("vertex")
        max_rows = count * self._max_degree
        pairs_per_task = PAIRS_PER_TASK.get(walks.sparkSession)
        if one_per_vertex and not self.is_small and self._max_degree <= pairs_per_task:
            max_rows = min(max_rows, self.edge_count)
        elif max_rows > min(dense_threshold, pairs_per_task):
            join_load = self._measure_hop(walks)
            salting_plan = join_load.slicing()
            max_rows = join_load.pairs

        if self.is_small or count <= _FEW_WALKS:
            joined = salting_plan.join(walks, out_edges)
        else:
            joined = self._partitioned_exits.join(walks, salting_plan)
        joined = joined.filter(transition.may_cross)
        columns = {name: name for name in walks.columns if name != "is_open"}
        advanced = joined.selectExpr(
            *alias_columns({**columns, **transition.updates, "vertex": "edge.dst"})
        )
        advanced = add_columns(advanced, is_open=transition.goes_on)
        # Walks that outnumber the edges are fanning out, so measure each further hop first.
        return (
            advanced
            if max_rows > dense_threshold
            else self._run_on(advanced, transition)
        )

    def _run_on(
        self, walks: DataFrame, transition: EdgeTransition, share: float = 1
    ) -> DataFrame:
        """Add the extra hops of open walks using broadcast joins, and close the expanded walks."""
        if not self.is_small or self._extra_hops == 0:
            return walks
        # The null entry keeps the original walk alongside its continuations.
        adjacency = aggregate_by(
            self.edges,
            ["src"],
            degree="count(*)",
            exits=f"array_append(collect_list({self._edge}), NULL)",
        )
        adjacency = F.broadcast(adjacency.withColumnRenamed("src", "exit_vertex"))
        updates = {
            **transition.updates,
            "vertex": "edge.dst",
            "budget": "budget / degree",
        }
        columns = {name: name for name in walks.columns}
        columns |= {
            name: f"IF(edge IS NULL, {name}, {expr})" for name, expr in updates.items()
        }
        columns["is_open"] = "edge IS NOT NULL OR coalesce(degree > budget, false)"
        join_condition = F.expr(
            f"vertex = exit_vertex AND is_open AND ({transition.goes_on})"
        )
        explode_sql = "explode_outer(IF(degree <= budget, exits, NULL))"

        walks = add_columns(walks, budget=f"{float(share * self._branching)}D")
        for _ in range(self._extra_hops):
            walks = add_columns(
                walks.join(adjacency, join_condition, "left"), edge=explode_sql
            )
            walks = walks.filter(
                f"edge IS NULL OR ({transition.may_cross})"
            ).selectExpr(*alias_columns(columns))
        return walks.drop("budget").withColumn(
            "is_open", F.expr(f"is_open AND ({transition.goes_on})")
        )

    def _measure_hop(self, walks: DataFrame) -> JoinLoad:
        """Measure the join of materialized walks to their edges, caching the latest result."""
        if self._last_hop is None or self._last_hop[0] is not walks:
            # Include hubs even if no walk visits them, because their edges are shuffled anyway.
            visits = union_all([walks.select("vertex"), self._hubs.select("vertex")])
            degrees, (vertex_count, _) = self._forks
            degrees = F.broadcast(degrees) if vertex_count <= _FEW_WALKS else degrees
            visits = add_columns(visits, code="xxhash64(vertex)").join(
                degrees, "code", "left"
            )
            visits = add_columns(visits, rights="coalesce(degree, 1)")
            self._last_hop = walks, JoinLoad(visits, "vertex", "code")
        return self._last_hop[1]

    @cached_property
    def _forks(self) -> tuple[DataFrame, tuple[int, int]]:
        """The ``degree`` of each vertex with multiple out-edges, their count and the max degree.

        These are only used to size joins, so a short hash ``code`` can replace the vertex id.
        """
        src_hashes = self.edges.selectExpr("xxhash64(src) AS code")
        degrees = aggregate_by(src_hashes, ["code"], degree="count(*)").filter(
            "degree > 1"
        )
        return materialize_with_metric(
            degrees, "struct(count(*), coalesce(max(degree), 1))"
        )

    @property
    def _max_degree(self) -> int:
        return self._forks[1][1]

    @cached_property
    def _hubs(self) -> DataFrame:
        """Each ``vertex`` whose out-degree exceeds the per-task limit, with that degree."""
        pairs_per_task = PAIRS_PER_TASK.get(self.edges.sparkSession)
        hub_degrees = F.broadcast(self._forks[0].filter(f"degree > {pairs_per_task}"))
        hubs = add_columns(self.edges.select("src"), code="xxhash64(src)").join(
            hub_degrees, "code"
        )
        hubs = hubs.selectExpr("src AS vertex", "degree AS rights").distinct()
        return materialize(hubs) if self._max_degree > pairs_per_task else hubs.limit(0)

    @cached_property
    def _partitioned_exits(self) -> PartitionedTable:
        return PartitionedTable(self._exits(), "vertex", self._hubs, self.edge_count)

    def _exits(self) -> DataFrame:
        return self.edges.selectExpr("src AS vertex", f"{self._edge} AS edge")

    def _degrees(self, end: str) -> DataFrame:
        endpoints = self.edges.selectExpr(f"{end} AS vertex")
        degrees = aggregate_by(endpoints, ["vertex"], degree="count(*)")
        return F.broadcast(degrees) if self.is_small else degrees
