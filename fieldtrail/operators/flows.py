"""Direct flows between physical columns, with intermediate ports collapsed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldtrail.operators.graph import Graph
from fieldtrail.operators.relational import add_columns, aggregate_by
from fieldtrail.operators.skew import salted_lookup_join
from fieldtrail.operators.traversal import find_shortest_anchor_paths
from fieldtrail.operators.wiring import ENDPOINT_PREFIXES, endpoint_column_names
from fieldtrail.runtime.scratch import materialize

_ENDPOINT_ATTRIBUTES = {
    "guid": "guid",
    "provider": "provider",
    "table": "table_name",
    "column": "column_name",
    "type": "data_type",
    "precision": "data_precision",
    "scale": "data_scale",
}


def physical_column_flows(graph: Graph) -> DataFrame:
    """Return physical column pairs connected only through ports, with the shortest path length."""
    return _build_column_flows(graph).select(
        *endpoint_column_names("guid", "table", "column", "type"), "hops"
    )


def truncation_risks(graph: Graph) -> DataFrame:
    """Return flows that keep their data type but lose length or scale, which the type alert ignores."""
    src_length, dst_length = (
        f"bigint({prefix}_precision) - coalesce({prefix}_scale, 0)"
        for prefix in ENDPOINT_PREFIXES
    )
    risks = (
        _build_column_flows(graph)
        .filter("src_type = dst_type")
        .selectExpr(
            *endpoint_column_names("guid", "table", "column", "precision", "scale"),
            "src_type AS data_type",
            f"coalesce({dst_length} < {src_length}, false) AS loses_length",
            "coalesce(dst_scale < src_scale, false) AS loses_decimals",
        )
    )
    return risks.filter("loses_length OR loses_decimals")


def type_conversion_matrix(graph: Graph) -> DataFrame:
    """Count flows per source and target provider and type, with their share of the source total."""
    source_keys = ["src_provider", "src_type"]
    target_keys = ["dst_provider", "dst_type"]
    conversion_counts = materialize(
        aggregate_by(
            _build_column_flows(graph),
            source_keys + target_keys,
            flows="count(*)",
            target_columns="count(DISTINCT dst_guid)",
        )
    )
    source_totals = aggregate_by(
        conversion_counts, source_keys, source_flows="sum(flows)"
    )
    return add_columns(
        salted_lookup_join(conversion_counts, source_totals, source_keys, target_keys),
        share="flows / source_flows",
        is_mismatch="NOT src_type <=> dst_type",
    ).drop("source_flows")


def _build_column_flows(graph: Graph) -> DataFrame:
    edges = graph.sound_edges(is_map="is_map").selectExpr(
        "src", "dst", "NOT src_is_map AS from_anchor", "NOT dst_is_map AS to_anchor"
    )
    return graph.with_ends(
        find_shortest_anchor_paths(materialize(edges)), _ENDPOINT_ATTRIBUTES
    )
