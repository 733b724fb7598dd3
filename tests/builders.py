"""Test data builders. All names, hosts and values are synthetic."""

from __future__ import annotations

import hashlib
import io
import json
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldtrail import schemas
from fieldtrail.operators.documents import parse_valid_documents
from fieldtrail.operators.graph import Graph

BASE_TIME = datetime(2025, 3, 9, tzinfo=UTC)
TABLE_CLASS, EXPRESSION_CLASS = 10, 11


def timestamp_at(**offset: float) -> datetime:
    return BASE_TIME + timedelta(**offset)


def make_guid(*parts: str | None) -> str:
    """Return the GUID for a composite key."""
    key = "\x1f".join("\x1e" if part is None else part for part in parts)
    return hashlib.md5(key.encode()).hexdigest()


def make_arrow_table(schema: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows. Missing columns are filled with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def frame(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(schema, records))


def land(folder: Path, schema: str, rows: Iterable[Mapping]) -> str:
    """Write ``rows`` to a new Parquet file in ``folder`` and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(folder.iterdir())):03d}.parquet"
    pq.write_table(make_arrow_table(schema, rows), folder / file_name)
    return str(folder)


def connection(connection_id: str = "c1", **overrides: object) -> dict:
    location = {"host": f"{connection_id}.example", "database": "DB", "schema": "dbo"}
    return {
        "federatedId": connection_id,
        "name": connection_id,
        "type": "sql",
        **location,
        **overrides,
    }


def make_table_step(
    step_id: int,
    layer: str,
    table: str,
    columns: Sequence[tuple[str | None, str | None]],
    connection_id: str = "c1",
    assigned: Sequence[tuple[str | None, int]] = (),
    sql: str | None = None,
) -> dict:
    """Build a source or target step. ``assigned`` holds (expression column, column index) pairs."""
    fields = [
        {
            "$$ID": 100 + n,
            "nativeName": name,
            "nativeType": data_type,
            "precision": 10,
            "scale": 0,
        }
        for n, (name, data_type) in enumerate(columns)
    ]
    ports = [
        {"$$ID": f"p{n}", "name": name, "adapterField": {"##ID": 100 + n}}
        for n, (name, _) in enumerate(columns)
    ]
    field_mappings = [
        {"$$ID": f"a{n}", "fromFieldName": source, "toField": {"##ID": f"p{index}"}}
        for n, (source, index) in enumerate(assigned)
    ]
    return {
        "$$ID": step_id,
        "$$class": TABLE_CLASS,
        "name": layer,
        "dataAdapter": {
            "connectionId": f"saas:@{connection_id}",
            "typeSystem": "sql",
            "object": {"name": table, "customQuery": sql, "fields": fields},
        },
        "fields": ports,
        "manualMappings": {"mappingList": field_mappings},
    }


def make_expression_step(
    step_id: int, layer: str = "Expression", **formulas: str | None
) -> dict:
    ports = [
        {
            "$$ID": n,
            "name": name,
            "expression": expr,
            "platformType": {"##SID": "types/string"},
        }
        for n, (name, expr) in enumerate(formulas.items())
    ]
    return {
        "$$ID": step_id,
        "$$class": EXPRESSION_CLASS,
        "name": layer,
        "fields": ports,
    }


def document(
    map_id: str,
    steps: Sequence[dict],
    links: Sequence[tuple[int, int]] | None = None,
    hour: float = 0,
    **overrides: object,
) -> dict:
    """Build a mapping document. If ``links`` is omitted, the steps are linked in sequence."""
    class_by_id = {step["$$ID"]: step["$$class"] for step in steps}
    edges = list(zip(class_by_id, list(class_by_id)[1:])) if links is None else links
    link_entries = [
        {
            "$$ID": 900 + n,
            "fromTransformation": {
                "##ID": src,
                "$$class": class_by_id.get(src, TABLE_CLASS),
            },
            "toTransformation": {
                "##ID": dst,
                "$$class": class_by_id.get(dst, TABLE_CLASS),
            },
        }
        for n, (src, dst) in enumerate(edges)
    ]
    return {
        "id": map_id,
        "mapName": map_id,
        "ProjectName": "Sales",
        "path": f"Sales/{map_id}",
        "updateTime": timestamp_at(hours=hour).isoformat(),
        "connections": [connection("c1"), connection("c2")],
        "map": {"content": {"links": link_entries, "transformations": list(steps)}},
        **overrides,
    }


def make_copy_mapping_document(
    map_id: str,
    source: str,
    target: str,
    types: tuple[str, str] = ("int", "int"),
    **kwargs: object,
) -> dict:
    """Build a mapping document that copies column ``k`` from ``source`` to ``target``."""
    steps = [
        make_table_step(1, "Source", source, [("k", types[0])]),
        make_table_step(2, "Target", target, [("k", types[1])]),
    ]
    return document(map_id, steps, **kwargs)


def make_staging_documents() -> list[dict]:
    """Build two mappings: one loads a staging table through an expression, the other reads it."""
    staging_cols = [("CustomerKey", "bigint"), ("FullName", "nvarchar")]
    staging_steps = [
        make_table_step(
            1, "Source", "Customer", [("CustomerKey", "int"), ("Name", "nvarchar")]
        ),
        make_expression_step(2, NameUpper="UPPER(Name)"),
        make_table_step(
            3, "Target", "StgCustomer", staging_cols, "c2", assigned=[("NameUpper", 1)]
        ),
    ]
    dim_cols = [("CustomerKey", "bigint"), ("fullname", "nvarchar")]
    dim_steps = [
        make_table_step(1, "Source", "StgCustomer", staging_cols, "c2"),
        make_table_step(3, "Target", "DimCustomer", dim_cols, "c2"),
    ]
    return [
        document("load_stage", staging_steps),
        document("load_dim", dim_steps, hour=24),
    ]


def make_message_rows(
    payloads: Iterable[dict | str | None], first_id: int = 1
) -> list[dict]:
    """Build topic message rows. Dict payloads are JSON-encoded twice; strings are used as is."""
    return [
        {
            "message_id": message_id,
            "received_at": timestamp_at(hours=message_id),
            "payload": (
                json.dumps(json.dumps(payload))
                if isinstance(payload, dict)
                else payload
            ),
        }
        for message_id, payload in enumerate(payloads, first_id)
    ]


def messages(spark: SparkSession, payloads: Iterable[dict | str | None]) -> DataFrame:
    return frame(spark, schemas.MAPPING_MESSAGES_SCHEMA, make_message_rows(payloads))


def documents(spark: SparkSession, *payloads: dict) -> DataFrame:
    return parse_valid_documents(messages(spark, payloads))


def graph(
    spark: SparkSession, vertices: Mapping[str, Mapping], edges: Iterable[tuple]
) -> Graph:
    """Build a graph from edges and per-GUID vertex properties. Vertices are physical by default."""
    defaults = {"is_map": False, "is_visible": True, "map_name": "map"}
    rows = [
        {"guid": guid, "column_name": guid, **defaults, **props}
        for guid, props in vertices.items()
    ]
    return Graph(
        frame(spark, schemas.VERTICES_SCHEMA, rows),
        frame(spark, schemas.EDGES_SCHEMA, edges),
    )


def make_log_row(
    message_id: int, seconds: float, data: object, source: str | None = "loader"
) -> dict:
    line = json.dumps({"date": "2025-03-09 00:00:00", "source": source, "data": data})
    return {
        "message_id": message_id,
        "host_name": "host",
        "received_at": timestamp_at(seconds=seconds),
        "payload": json.dumps(line + "\n"),
    }


def make_zip_bytes(entries: Mapping[str, bytes | str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in entries.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_package_row(mapping: dict, **extra_entries: bytes) -> dict:
    """Build an export package row containing a mapping's definition and connections."""
    entries = {
        "Explore/Sales/map.zip": make_zip_bytes(
            {"bin/@3.bin": json.dumps(mapping["map"]) + "\nrest"}
        )
    }
    for conn in mapping["connections"]:
        name = f"SYS/{conn['name']}.Connection.zip"
        entries[name] = make_zip_bytes({"connection.json": json.dumps(conn)})
    return {
        "file_name": f"{mapping['id']}^{mapping['mapName']}^DTEMPLATE.zip",
        "modified_at": BASE_TIME,
        "content": make_zip_bytes({**entries, **extra_entries}),
    }


def make_listing_row(
    listing_id: int, asset_id: str, hour: float, **overrides: object
) -> dict:
    return {
        "listing_id": listing_id,
        "listed_at": timestamp_at(hours=hour + 1),
        "asset_id": asset_id,
        "asset_path": f"Sales/{asset_id}",
        "asset_type": "DTEMPLATE",
        "update_time": timestamp_at(hours=hour),
        **overrides,
    }
