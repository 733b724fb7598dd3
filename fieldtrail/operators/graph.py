"""Build the lineage graph from column lineage and merge it into the stored graph.

Every endpoint of a lineage row is a *port vertex*. A physical endpoint is also a *physical vertex*.
Physical vertices are shared across maps, which connects the maps into a single graph.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from fieldtrail.functions import identity
from fieldtrail.functions.syntax import alias_columns, quote, named_struct
from fieldtrail.functions.text import descending_sort_key, numeric_sort_key
from fieldtrail.operators.lineage import RULES
from fieldtrail.operators.relational import (
    transform_columns,
    add_columns,
    ensure_columns,
    aggregate_by,
    unseen,
)
from fieldtrail.operators.skew import plan_lookup
from fieldtrail.operators.wiring import ENDPOINT_PREFIXES, endpoint_column_names
from fieldtrail.runtime.concurrency import run_concurrently
from fieldtrail.runtime.scratch import materialize, materialize_with_count
from fieldtrail.runtime.settings import PAIRS_PER_TASK
from fieldtrail.schemas import VERTICES_SCHEMA

EDGE_KEY = ENDPOINT_PREFIXES
TYPE_COLUMNS = ("data_type", "data_precision", "data_scale")

# Each vertex records which documents supplied its properties and its type, so that merges are
# order-independent. Both columns are null for a vertex that was not built from a document.
_DOCUMENT_ORDER_TYPE = "STRUCT<update_time: TIMESTAMP, map_id: STRING, message: STRING>"
PROVENANCE_COLUMNS = {
    "first_document": _DOCUMENT_ORDER_TYPE,
    "last_document": _DOCUMENT_ORDER_TYPE,
}

# Vertex property -> lineage endpoint attribute. Order matters: within a document, source endpoints
# and lower rule numbers take precedence, and these attributes break remaining ties, ascending.
_ENDPOINT_PROPERTIES = {
    "layer_name": "layer",
    "data_type": "type",
    "data_precision": "precision",
    "data_scale": "scale",
    "table_name": "table",
    "server_name": "server",
    "database_name": "database",
    "schema_name": "schema",
    "provider": "provider",
    "column_name": "column",
    "object_type": "role",
}
_MAP_PROPERTIES = ("project_name", "map_path", "map_name")
_VERTEX_KEY_COLUMNS = ("port_key", "data_key")


@dataclass(frozen=True)
class Graph:
    """Vertices keyed by ``guid`` and directed ``(src, dst)`` edges, possibly duplicate or dangling."""

    vertices: DataFrame
    edges: DataFrame

    def materialized(self) -> Graph:
        """Materialize the graph to scratch tables so that repeated reads do not recompute it."""
        tasks = (
            partial(materialize, df, compact=True) for df in (self.vertices, self.edges)
        )
        return Graph(*run_concurrently(self.edges.sparkSession, *tasks))

    def with_properties(self, *names: str) -> Graph:
        """Select only the given vertex properties, so that Spark can prune the others."""
        return Graph(self.vertices.select("guid", *names), self.edges)

    def physical_vertices(self) -> DataFrame:
        return self.vertices.filter("NOT is_map")

    def sound_edges(self, **attributes: str) -> DataFrame:
        """Return the distinct, non-dangling edges with the given attributes of each endpoint."""
        return self.with_ends(self.edges.select(*EDGE_KEY).distinct(), attributes)

    def with_ends(
        self, edges: DataFrame, attributes: Mapping[str, str], how: str = "inner"
    ) -> DataFrame:
        """Add ``src_<name>`` and ``dst_<name>`` for each SQL expression over a vertex.

        The joins handle skew by spreading a high-degree vertex's edges across several tasks.
        """
        lookup_plan = plan_lookup(self.edges, *ENDPOINT_PREFIXES)
        for prefix in ENDPOINT_PREFIXES:
            columns = alias_columns(
                {f"{prefix}_{name}": expr for name, expr in attributes.items()}
            )
            vertices = self.vertices.selectExpr(f"guid AS {prefix}", *columns)
            edges = lookup_plan.on(prefix).join(edges, vertices, how)
        return edges.selectExpr(*EDGE_KEY, "* EXCEPT (src, dst)")


@dataclass(frozen=True)
class LoadMetadata:
    """Metadata recorded on the vertices that a load inserts. The load time defaults to now."""

    load_time: datetime | None = None
    tool_name: str = identity.DEFAULT_TOOL_NAME

    def properties(self) -> dict[str, str]:
        """Return the vertex properties that are constant within a load, as SQL literals."""
        load_time = self.load_time or datetime.now(UTC).replace(microsecond=0)
        string_properties = {
            "container_type": identity.CONTAINER_TYPE,
            "tool_type": identity.TOOL_TYPE,
            **dict.fromkeys(
                ("container_tool", "tool_name", "connection_label"), self.tool_name
            ),
            **dict.fromkeys(
                ("connection_ref", "display_connection"), identity.TOOL_CONNECTION
            ),
        }
        timestamp_sql = f"TIMESTAMP '{load_time.astimezone(UTC).isoformat()}'"
        return {
            **{name: quote(value) for name, value in string_properties.items()},
            "updated_at": timestamp_sql,
        }


def distinct_endpoints(lineage: DataFrame) -> DataFrame:
    """Return each map's distinct source and target endpoints, with their port and data GUIDs."""
    columns = (
        "map_id",
        "object_type",
        "layer_name",
        "table_name",
        "column_name",
        *TYPE_COLUMNS,
    )
    guids = {
        "port_guid": identity.guid("port_key"),
        "data_guid": identity.guid("data_key"),
    }
    return (
        _unpivot_endpoints(lineage)
        .selectExpr(*columns, *alias_columns(guids))
        .distinct()
    )


def build_vertices(
    lineage: DataFrame, metadata: LoadMetadata = LoadMetadata(), with_ports: bool = True
) -> DataFrame:
    """Build one row per vertex in the lineage, with all stored properties and `PROVENANCE_COLUMNS`.

    Properties come from the vertex's first endpoint, ordered by earliest document, source before
    target, then lowest rule number. ``latest`` holds the type columns and ``message_id`` from the
    first endpoint of the *last* document. A plain key with a null component produces no vertex. If
    ``with_ports`` is false, only physical vertices are built.
    """
    has_string_ids = isinstance(lineage.schema["message_id"].dataType, StringType)

    def document_sort_key(endpoint: str) -> str:
        message_key = (
            f"{endpoint}.message_id"
            if has_string_ids
            else numeric_sort_key(f"{endpoint}.message_id")
        )
        return f"struct({endpoint}.update_time, {endpoint}.map_id, {message_key} AS message)"

    columns = {
        **{name: f"first.{name}" for name in StructType.fromDDL(VERTICES_SCHEMA).names},
        **{name: f"first_map.{name}" for name in _MAP_PROPERTIES},
        "guid": "guid",
        "object_key": "object_key",
        "is_visible": "first.is_physical",
        "is_object_data": "NOT first.is_map",
        "flow_path": "first_map.map_name",
        **metadata.properties(),
        "first_document": document_sort_key("first"),
        "last_document": document_sort_key("latest"),
        "latest": named_struct(
            {name: f"latest.{name}" for name in (*TYPE_COLUMNS, "message_id")}
        ),
    }
    return _first_and_latest_endpoints(lineage, has_string_ids, with_ports).selectExpr(
        *alias_columns(columns)
    )


def explode_edges(lineage: DataFrame, keep_columns: Sequence[str] = ()) -> DataFrame:
    """Explode each lineage row into one to three edges, with ``kind`` and the ``keep_columns``.

    Every row has an edge between its two ports (``map``). A physical source adds an edge to its
    port (``read``), and a physical target adds an edge from its port (``write``).
    """
    edges_sql = """stack(3,
        src_port_guid, dst_port_guid, 'map',
        IF(src_is_physical, src_data_guid, NULL), src_port_guid, 'read',
        dst_port_guid, IF(dst_is_physical, dst_data_guid, NULL), 'write') AS (src, dst, kind)"""
    return lineage.selectExpr(*keep_columns, edges_sql).filter(
        "src IS NOT NULL AND dst IS NOT NULL"
    )


def build_edges(lineage: DataFrame) -> DataFrame:
    """Build the distinct edges in the lineage, with their kind and first and last seen times."""
    return aggregate_by(
        explode_edges(lineage, ["update_time"]),
        [*EDGE_KEY, "kind"],
        first_seen="min(update_time)",
        last_seen="max(update_time)",
    )


def stage_lineage(lineage: DataFrame) -> DataFrame:
    """Materialize the columns that `build_graph` needs, so that the lineage is computed only once.

    GUIDs would take more space than all other columns, so they are recomputed from their keys.
    """
    endpoint_attributes = [
        *_ENDPOINT_PROPERTIES.values(),
        "is_physical",
        *_VERTEX_KEY_COLUMNS,
    ]
    document_columns = ["message_id", "update_time", "map_id", *_MAP_PROPERTIES]
    projected = lineage.select(
        *document_columns, "rule", *endpoint_column_names(*endpoint_attributes)
    )
    guids = zip(
        endpoint_column_names("port_guid", "data_guid"),
        map(identity.guid, endpoint_column_names(*_VERTEX_KEY_COLUMNS)),
    )
    return add_columns(
        colocate_map_versions(*materialize_with_count(projected, compact=True)),
        **dict(guids),
    )


def colocate_map_versions(lineage: DataFrame, row_count: int) -> DataFrame:
    """Range-partition ``row_count`` stored lineage rows evenly, co-locating the versions of a map.

    Versions share most of their vertices and edges, so these combine map-side before the shuffle by
    GUID. Each partition is small enough to sort in memory; a larger map is split by message.
    """
    spark = lineage.sparkSession
    num_partitions = math.ceil(row_count / PAIRS_PER_TASK.get(spark))
    if num_partitions <= 1:
        return lineage
    num_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)
    return lineage.repartitionByRange(num_partitions, "map_id", "message_id")


def build_graph(
    lineage: DataFrame, metadata: LoadMetadata = LoadMetadata(), with_ports: bool = True
) -> Graph:
    """Build a graph from column lineage, ready to be merged into a stored graph.

    If ``with_ports`` is false, ports appear only as edge endpoints.
    """
    return Graph(
        build_vertices(lineage, metadata, with_ports),
        build_edges(lineage).select(*EDGE_KEY),
    )


def find_new_vertices(stored: Graph, incoming: DataFrame) -> DataFrame:
    """Return the incoming vertices whose GUID is not stored yet."""
    return unseen(incoming, stored.vertices, ["guid"])


def new_edges(stored: Graph, incoming: DataFrame) -> DataFrame:
    """Return the incoming edges whose ``(src, dst)`` key is not stored yet."""
    return unseen(incoming, stored.edges, EDGE_KEY)


def merge_graph(stored: Graph, incoming: Graph) -> Graph:
    """Upsert ``incoming`` into ``stored``, updating vertex types and deduplicating edges.

    A vertex takes its properties from the earliest document that contains it and its type from the
    latest, regardless of arrival order. The merge is idempotent.
    """
    # The join reuses the shuffle that deduplicates each side.
    stored_edges, incoming_edges = (
        _pack_edge_guids(graph).distinct() for graph in (stored, incoming)
    )
    edges = transform_columns(
        stored_edges.join(incoming_edges, [*EDGE_KEY], "full"),
        identity.unpack_guid,
        *EDGE_KEY,
    )
    return Graph(merge_vertices(stored.vertices, incoming.vertices), edges)


def merge_vertices(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert the incoming vertices into the stored ones, as described in `merge_graph`."""
    stored = ensure_columns(stored, PROVENANCE_COLUMNS)
    properties = [name for name in stored.columns if name != "guid"]
    existing = stored.withColumnsRenamed({name: f"old_{name}" for name in properties})
    joined = add_columns(
        incoming.join(existing, "guid", "full"),
        is_earlier="old_is_map IS NULL OR coalesce(first_document < old_first_document, false)",
        is_later="coalesce(last_document > old_last_document, last_document IS NOT NULL)",
    )
    merge_exprs = {name: f"IF(is_earlier, {name}, old_{name})" for name in properties}
    merge_exprs.update(
        {name: f"IF(is_later, latest.{name}, old_{name})" for name in TYPE_COLUMNS}
    )
    merge_exprs["last_document"] = "IF(is_later, last_document, old_last_document)"
    merge_exprs["updated_at"] = "coalesce(old_updated_at, updated_at)"
    return joined.selectExpr("guid", *alias_columns(merge_exprs))


def merge_report(stored: Graph, merged: Graph) -> DataFrame:
    """Report each merged vertex's merge status and edge counts, including dangling edges."""
    types_sql = f"struct({', '.join(TYPE_COLUMNS)})"
    stored_types = stored.vertices.selectExpr("guid", f"{types_sql} AS old_types")
    before, after = (
        transform_columns(df, identity.pack_guid, "guid")
        for df in (stored_types, merged.vertices)
    )
    joined = after.join(before, "guid", "left").join(
        compute_degrees(_pack_edge_guids(merged)), "guid", "left"
    )
    return transform_columns(joined, identity.unpack_guid, "guid").selectExpr(
        "guid",
        f"IF(old_types IS NULL, 'inserted', IF(old_types = {types_sql}, 'kept', 'updated')) AS status",
        "is_map",
        "is_visible",
        "map_name",
        "layer_name",
        "column_name",
        *TYPE_COLUMNS,
        "coalesce(in_degree, 0) AS in_edges",
        "coalesce(out_degree, 0) AS out_edges",
    )


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return ``guid``, ``in_degree`` and ``out_degree`` for every endpoint of the given edges."""
    endpoints = edges.selectExpr(
        "stack(2, src, false, dst, true) AS (guid, is_entered)"
    )
    return aggregate_by(
        endpoints,
        ["guid"],
        in_degree="count_if(is_entered)",
        out_degree="count_if(NOT is_entered)",
    )


def detect_type_changes(
    stored_vertices: DataFrame, incoming_vertices: DataFrame
) -> DataFrame:
    """Find stored vertices whose type, precision or scale differs in the last incoming document."""
    joined = stored_vertices.join(incoming_vertices.select("guid", "latest"), "guid")
    is_unchanged = " AND ".join(f"{name} <=> latest.{name}" for name in TYPE_COLUMNS)
    short_names = {name: name.removeprefix("data_") for name in TYPE_COLUMNS}
    return joined.filter(f"NOT ({is_unchanged})").selectExpr(
        "guid",
        "is_map",
        "column_name",
        *(f"{name} AS old_{short_name}" for name, short_name in short_names.items()),
        *(
            f"latest.{name} AS new_{short_name}"
            for name, short_name in short_names.items()
        ),
        "latest.message_id",
    )


def apply_type_changes(vertices: DataFrame, changes: DataFrame) -> DataFrame:
    """Update only the vertices' type, precision and scale from `detect_type_changes` output."""
    new_types = changes.selectExpr(
        "guid",
        f"{named_struct({name: name.replace('data_', 'new_') for name in TYPE_COLUMNS})} AS new",
    )
    updates = {
        name: F.expr(f"IF(new IS NULL, {name}, new.{name})") for name in TYPE_COLUMNS
    }
    return (
        vertices.join(new_types, "guid", "left")
        .withColumns(updates)
        .select(*vertices.columns)
    )


def _pack_edge_guids(graph: Graph) -> DataFrame:
    return transform_columns(
        graph.edges.select(*EDGE_KEY), identity.pack_guid, *EDGE_KEY
    )


def _unpivot_endpoints(lineage: DataFrame) -> DataFrame:
    """Unpivot each lineage row into one row per endpoint; ``side`` is 0 for the source."""
    attributes = {
        **_ENDPOINT_PROPERTIES,
        **{name: name for name in ("is_physical", *_VERTEX_KEY_COLUMNS)},
    }
    endpoint_structs = [
        named_struct(
            {
                "side": str(side),
                **{name: f"{prefix}_{attr}" for name, attr in attributes.items()},
            }
        )
        for side, prefix in enumerate(ENDPOINT_PREFIXES)
    ]
    shared_columns = [
        name for name in lineage.columns if not name.startswith(("src_", "dst_"))
    ]
    return lineage.selectExpr(
        *shared_columns, f"inline(array({', '.join(endpoint_structs)}))"
    )


def _first_and_latest_endpoints(
    lineage: DataFrame, has_string_ids: bool, with_ports: bool
) -> DataFrame:
    """Find each vertex's first and latest endpoints in one shuffle with map-side aggregation.

    The long string columns are determined by the document or the GUID, so they never break a tie.
    They are aggregated separately so that Spark can prune them from the shuffle when unused.
    """
    message_id_desc = (
        descending_sort_key("message_id") if has_string_ids else "~message_id"
    )
    descending_keys = [
        "~unix_micros(update_time)",
        descending_sort_key("map_id"),
        message_id_desc,
    ]
    ranked = add_columns(
        lineage,
        rule_number=f"array_position(array({', '.join(map(quote, RULES))}), rule)",
        newest_first=f"struct({', '.join(descending_keys)})",
    )
    endpoints = add_columns(
        _unpivot_endpoints(ranked),
        is_map="explode(IF(is_physical, array(true, false), array(true)))",
    )
    endpoints = endpoints if with_ports else endpoints.filter("NOT is_map")
    candidates = add_columns(
        endpoints,
        object_key="IF(is_map, port_key, data_key)",
        guid=identity.guid("object_key"),
    )
    document_order = ["update_time", "map_id", "message_id"]
    endpoint_order = ["side", "rule_number"]
    first_fields = [
        *document_order,
        *endpoint_order,
        *_ENDPOINT_PROPERTIES,
        "is_map",
        "is_physical",
    ]
    latest_fields = [
        "newest_first",
        *endpoint_order,
        "layer_name",
        *TYPE_COLUMNS,
        *document_order,
    ]
    return aggregate_by(
        candidates.filter("object_key IS NOT NULL"),
        ["guid"],
        first=f"min(struct({', '.join(first_fields)}))",
        latest=f"min(struct({', '.join(latest_fields)}))",
        first_map=f"min(struct({', '.join([*document_order, *_MAP_PROPERTIES])}))",
        object_key="min(object_key)",
    )
