"""Command-line interface: run a job on the given paths, or a built-in query on a data directory."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from fieldtrail.functions.identity import KeyStyle
from fieldtrail.operators.graph import Graph
from fieldtrail.plans import end_to_end, extraction, graph, lineage, reports, training
from fieldtrail.queries.catalog import get_all_queries
from fieldtrail.session import build_session
from fieldtrail.sources.graph_store import GraphStore, read_graph
from fieldtrail.sources.tables import publish
from fieldtrail.sources.topics import FolderTopic, RotatedLogSource, open_topic
from fieldtrail.streaming import consumers, logs, monitors, publishers
from fieldtrail.streaming.runner import await_all_streams


def query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run a built-in query on a data directory and optionally publish the result as a table."""
    result_df = get_all_queries()[name](spark, data_dir)
    return result_df if output_path is None else publish(result_df, output_path)


JOBS: dict[str, Callable] = {
    "query": query,
    "manifest": extraction.write_export_manifest,
    "extract": extraction.extract_changed_mappings,
    "advance-cursor": extraction.advance_cursor,
    "extract-to-alerts": end_to_end.extract_to_alerts,
    "parse": lineage.write_documents,
    "infer-schema": lineage.infer_document_schema,
    "lineage": lineage.write_lineage,
    "export": lineage.export_lineage,
    "write-graph": graph.write_graph,
    "refresh-types": graph.refresh_vertex_types,
    "rebuild-graph": graph.rebuild_graph,
    "recover-edges": graph.recover_edges,
    "dangling-edges": graph.report_dangling_edges,
    "alerts": graph.raise_alerts,
    "mismatch-causes": graph.report_mismatch_causes,
    "stale-reads": graph.report_stale_reads,
    "version-history": reports.write_version_history,
    "column-catalog": reports.write_column_catalog,
    "findings": reports.write_findings,
    "column-sketches": reports.write_column_sketches,
    "crosswalk": reports.write_crosswalk,
    "train-assignments": training.train_assignment_model,
    "train-types": training.train_type_model,
    "cluster-maps": training.cluster_mappings,
    "score-log-volume": training.score_log_volume,
    "learn-log-templates": training.learn_log_templates,
    "publish": publishers.start_document_publisher,
    "drop-replays": publishers.start_replay_filter,
    "archive": consumers.start_archiver,
    "consume": consumers.start_lineage_consumer,
    "update-graph": consumers.start_graph_updater,
    "fan-out": consumers.start_fan_out,
    "current-mappings": monitors.start_current_mappings,
    "type-drift": monitors.start_type_drift,
    "publish-lag": monitors.start_publish_lag,
    "ship-logs": publishers.start_log_shipper,
    "index-logs": logs.start_log_indexer,
    "log-windows": logs.start_log_windows,
    "log-sessions": logs.start_log_sessions,
}


def instant(text: str) -> datetime:
    """Parse an ISO 8601 datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_GRAPH_HELP = "a graph folder, or two Parquet tables as <vertices>,<edges>"

# Maps a job parameter's type annotation to its add_argument() keyword arguments.
_OPTIONS = {
    "str": {},
    "int": {"type": int},
    "bool": {"action": "store_true"},
    "date": {"type": date.fromisoformat},
    "datetime": {"type": instant, "help": "ISO 8601; UTC unless it has an offset"},
    "Sequence[str]": {"nargs": "+"},
    "KeyStyle": {"type": KeyStyle, "help": "separated or plain"},
    "Graph": {"help": _GRAPH_HELP},
    "Topic": {
        "type": open_topic,
        "help": "a Parquet folder, or kafka://<servers>/<topic>",
    },
    "FolderTopic": {"type": FolderTopic, "help": "a Parquet folder"},
    "FolderTopic | RotatedLogs": {
        "type": RotatedLogSource,
        "help": "a folder of <host>/<log file>",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(prog="fieldtrail", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for job_name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(job_name, help=summary, description=summary)
        for name, parameter in inspect.signature(job).parameters.items():
            if name == "spark":
                continue
            kwargs = {
                "required": parameter.default is parameter.empty,
                **_OPTIONS[_parameter_type(parameter)],
            }
            if job is query and name == "name":
                kwargs.update(choices=sorted(get_all_queries()), metavar="NAME")
            subparser.add_argument(
                f"--{name.replace('_', '-')}", default=argparse.SUPPRESS, **kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job. Batch jobs print their first rows; streaming jobs block until termination."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS.get(options.pop("job"))
    if job is None:
        for name, query_fn in get_all_queries().items():
            print(f"{name}: {inspect.getdoc(query_fn)}")
        return

    spark = spark or build_session()
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "spark":
            options[name] = spark
        elif _parameter_type(parameter) == "Graph" and name in options:
            options[name] = _load_graph(spark, options[name])
    result = job(**options)
    if isinstance(result, DataFrame):
        result.show()
    else:
        await_all_streams(*(result.values() if isinstance(result, dict) else [result]))


def _parameter_type(parameter: inspect.Parameter) -> str:
    return parameter.annotation.removesuffix(" | None")


def _load_graph(spark: SparkSession, location: str) -> Graph:
    if "," in location:
        return read_graph(spark, *location.split(",", 1))
    store = GraphStore(spark, location)
    if not store.exists():
        raise FileNotFoundError(f"No graph has been written to {location}")
    return store.read()
