"""Extraction of mapping documents from export packages.

A package is a zip of zips named ``<asset id>^<name>^<type>.zip``. Unzipping is the only step that
runs in Python: in memory, on the executors, once per package. The JSON is then handled by Spark.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtrail.functions.clock import format_iso_timestamp, parse_iso_timestamp
from fieldtrail.functions.json_text import (
    decode_payload,
    encode_json_string,
    is_json_object,
    json_or_null,
    parse_json,
    strip_key_prefixes,
)
from fieldtrail.functions.lists import size_or_zero
from fieldtrail.functions.syntax import alias_columns, quote, named_struct
from fieldtrail.operators.relational import add_columns, add_columns_once, union_all
from fieldtrail.operators.skew import salted_lookup_join
from fieldtrail.schemas import CONNECTION_SCHEMA

# Pickle the unzip UDF by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PACKAGE_NAME_PATTERN = r"(?s)\A([^^]*)\^([^^]*)\^([^^]*)\.zip\z"
_NAME_PARTS = ("asset_id", "asset_name", "asset_type")

# Inner zip kind -> (entry name pattern, member file whose first line is read).
_INNER_ZIP_SPECS = {
    "definition": (re.compile(r"Explore/[^/]+/[^/]+\.zip"), "bin/@3.bin"),
    "connection": (re.compile(r"SYS/[^/]*Connection\.zip"), "connection.json"),
}
_ENTRY_FIELDS = ("entry_name", "kind", "status", "line")
_FIRST_LINE_PATTERN = re.compile(rb"[^\r\n]*")
_SCREEN_SIZE = 2**23
"""Number of hash buckets in the asset ID prefilter, which bounds the broadcast size."""


def parse_package_names(packages_df: DataFrame) -> DataFrame:
    """Add the asset ID, name and type parsed from each file name, or nulls if it is malformed."""
    pattern = quote(_PACKAGE_NAME_PATTERN)
    part_exprs = {
        name: f"IF(file_name RLIKE {pattern}, regexp_extract(file_name, {pattern}, {group}), NULL)"
        for group, name in enumerate(_NAME_PARTS, start=1)
    }
    return add_columns(packages_df, **part_exprs)


def scan_packages(packages_df: DataFrame, changed_df: DataFrame) -> DataFrame:
    """Classify each file in the download folder as ``wanted``, ``unwanted`` or ``bad_name``."""
    files_df = parse_package_names(packages_df.select("file_name", "size_bytes"))
    changed_ids_df = changed_df.selectExpr("asset_id", "true AS is_wanted")
    return salted_lookup_join(
        files_df, changed_ids_df, ["asset_id"], ["file_name"]
    ).selectExpr(
        "file_name",
        *_NAME_PARTS,
        "IF(asset_id IS NULL, 'bad_name', IF(is_wanted, 'wanted', 'unwanted')) AS status",
        "size_bytes",
    )


def unzip_packages(packages_df: DataFrame) -> DataFrame:
    """Replace ``content`` with ``definitions`` and ``connections`` arrays (null for invalid zips).

    Each entry has ``entry_name``, a ``status`` and, if that is ``ok``, the JSON object as ``line``.
    """
    entry_type = (
        f"ARRAY<STRUCT<{', '.join(f'{name}: STRING' for name in _ENTRY_FIELDS)}>>"
    )
    unzipped_df = packages_df.withColumn(
        "entries", F.arrow_udf(_unzip_batch, entry_type)("content")
    )

    def validated_entries_sql(kind: str) -> str:
        is_valid = f"entry.status = 'ok' AND {is_json_object('entry.line')}"
        error_status = "IF(entry.status = 'ok', 'bad_json', entry.status)"
        return f"""transform(filter(entries, entry -> entry.kind = '{kind}'), entry -> IF({is_valid},
            struct(entry.entry_name, entry.status, entry.line),
            struct(entry.entry_name, {error_status} AS status, NULL AS line)))"""

    validated_df = add_columns_once(
        unzipped_df,
        definitions=validated_entries_sql("definition"),
        connections=validated_entries_sql("connection"),
    )
    return validated_df.drop("content", "entries")


def unzip_validly_named_packages(packages_df: DataFrame) -> DataFrame:
    """Apply `unzip_packages` to every file with a valid package name."""
    return unzip_packages(
        parse_package_names(packages_df).filter("asset_id IS NOT NULL")
    )


def explode_definitions(unzipped_df: DataFrame) -> DataFrame:
    """Return one row per definition entry, or a single error row for a package that has none."""
    entries_df = add_columns(
        unzipped_df,
        entry="explode_outer(definitions)",
        is_zip="definitions IS NOT NULL",
    )
    return entries_df.selectExpr(
        "file_name",
        "entry.entry_name",
        f"{_project_name_sql('entry')} AS project_name",
        "coalesce(entry.status, IF(is_zip, 'no_definition', 'bad_package')) AS status",
        "entry.line AS definition",
    )


def explode_connections(unzipped_df: DataFrame) -> DataFrame:
    """Return one row per connection entry, with its properties if it could be parsed."""
    entries_df = unzipped_df.selectExpr("file_name", "inline(connections)")
    return add_columns(
        entries_df, connection=parse_json("line", CONNECTION_SCHEMA)
    ).selectExpr(
        "file_name",
        "entry_name",
        "status",
        "connection.federatedId AS connection_id",
        "connection.name AS connection_name",
        "connection.host AS host_name",
        "connection.database AS database_name",
        "connection.schema AS schema_name",
        "connection.type AS connection_type",
    )


def assemble_documents(changed_df: DataFrame, packages_df: DataFrame) -> DataFrame:
    """Return one row per changed asset and package, with the JSON ``document`` if one was extracted.

    ``status`` is ``extracted``, ``no_definition`` or ``no_package``. ``problems`` lists errors as
    (``entry_name``, ``reason``), including skipped connections. Packages are prefiltered with a
    broadcast semi join on hash buckets of the changed IDs and unzipped in the scan stage, so zip
    content is never shuffled.
    """
    files_df = parse_package_names(packages_df.select("file_name", "content")).drop(
        "asset_type"
    )
    bucket_sql = f"pmod(hash(asset_id), {_SCREEN_SIZE})"
    buckets_df = F.broadcast(
        changed_df.selectExpr(f"{bucket_sql} AS short_hash").distinct()
    )
    candidates_df = files_df.join(
        buckets_df, F.expr(f"{bucket_sql} = short_hash"), "left_semi"
    )
    unzipped_df = add_columns(
        unzip_packages(candidates_df).join(changed_df, "asset_id"),
        definition="array_max(filter(definitions, entry -> entry.status = 'ok'))",
        connection_lines="filter(connections, entry -> entry.status = 'ok').line",
    )
    document_exprs = {
        "map_name": "asset_name",
        "project_name": _project_name_sql("definition"),
        "connection_count": "array_size(connection_lines)",
        "document": _document_json_sql(),
    }
    entry_errors_sql = """transform(
        filter(concat(definitions, connections), entry -> entry.status <> 'ok'),
        entry -> struct(entry.entry_name, entry.status AS reason))"""
    matched_df = unzipped_df.selectExpr(
        "asset_id",
        "file_name",
        "IF(definition IS NULL, 'no_definition', 'extracted') AS status",
        "update_time",
        *alias_columns(
            {
                name: f"IF(definition IS NULL, NULL, {sql})"
                for name, sql in document_exprs.items()
            }
        ),
        f"""CASE WHEN definitions IS NULL THEN {_error_array_sql("bad_package")}
                 WHEN definition IS NULL THEN concat({_error_array_sql("no_definition")}, {entry_errors_sql})
                 ELSE {entry_errors_sql} END AS problems""",
    )
    unmatched_df = changed_df.join(
        files_df.select("asset_id").distinct(), "asset_id", "left_anti"
    ).selectExpr(
        "asset_id",
        "'no_package' AS status",
        "update_time",
        f"{_error_array_sql('no_package')} AS problems",
    )
    return union_all([matched_df, unmatched_df])


def encode_document_messages(extracted_df: DataFrame) -> DataFrame:
    """Convert extracted documents to keyed messages, double-encoding the JSON as consumers expect.

    ``message_id`` is unique and orders packages of the same version by file name.
    """
    return extracted_df.selectExpr(
        f"concat({format_iso_timestamp('update_time')}, ' ', file_name) AS message_id",
        "file_name",
        "asset_id AS message_key",
        f"{encode_json_string('document')} AS payload",
    )


def describe_messages(messages_df: DataFrame) -> DataFrame:
    """Parse summary fields from published payloads, keeping messages with invalid documents."""
    envelope_schema = (
        "STRUCT<mapName: STRING, ProjectName: STRING, updateTime: STRING, map: STRING>"
    )
    content_schema = "STRUCT<content: STRUCT<transformations: ARRAY<STRING>>>"
    decoded_df = add_columns(
        messages_df,
        document=parse_json(
            strip_key_prefixes(decode_payload("payload")), envelope_schema
        ),
    )
    transformations = (
        f"{parse_json('document.map', content_schema)}.content.transformations"
    )
    return decoded_df.selectExpr(
        "file_name",
        "message_key",
        "document.mapName AS map_name",
        "document.ProjectName AS project_name",
        f"{parse_iso_timestamp('document.updateTime')} AS update_time",
        f"{size_or_zero(transformations)} AS transformation_count",
        "payload",
    )


def _project_name_sql(entry: str) -> str:
    return f"split_part({entry}.entry_name, '/', 2)"


def _error_array_sql(reason: str) -> str:
    return f"array(struct(string(NULL) AS entry_name, '{reason}' AS reason))"


def _document_json_sql() -> str:
    """Return SQL that builds the document JSON, embedding already serialized fields verbatim."""
    plain_fields = {
        "mapName": "asset_name",
        "ProjectName": _project_name_sql("definition"),
        "id": "asset_id",
        "path": "asset_path",
        "description": "description",
        "updatedBy": "updated_by",
        "updateTime": format_iso_timestamp("update_time"),
        "tags": "tags",
    }
    raw_json_fields = {
        "map": "definition.line",
        "connections": "concat('[', array_join(connection_lines, ','), ']')",
        "sourceControl": json_or_null("source_control"),
        "customAttributes": json_or_null("custom_attributes"),
    }
    raw_json_sql = ", ".join(
        f"""'"{key}":', {value}, ','""" for key, value in raw_json_fields.items()
    )
    plain_sql = f"substring(to_json({named_struct(plain_fields)}, map('ignoreNullFields', 'false')), 2)"
    return f"concat('{{', {raw_json_sql}, {plain_sql})"


def _unzip_batch(contents: pa.Array) -> pa.Array:
    entry_type = pa.struct([(name, pa.string()) for name in _ENTRY_FIELDS])
    return pa.array(
        [_unzip_package(content.as_py()) for content in contents], pa.list_(entry_type)
    )


def _unzip_package(content: bytes) -> list[tuple[str, str, str, str | None]] | None:
    # Corrupt archives raise many exception types, and one bad package must not fail the others.
    try:
        package = zipfile.ZipFile(io.BytesIO(content))
    except Exception:
        return None
    return [
        (name, kind, *_read_first_line(package, name, member))
        for name in sorted(set(package.namelist()))
        for kind, (pattern, member) in _INNER_ZIP_SPECS.items()
        if pattern.fullmatch(name)
    ]


def _read_first_line(
    package: zipfile.ZipFile, entry_name: str, member: str
) -> tuple[str, str | None]:
    try:
        with zipfile.ZipFile(io.BytesIO(package.read(entry_name))).open(member) as file:
            first_line = file.readline()
            # Read and discard the rest in chunks so that the checksum is verified.
            while file.read(2**20):
                pass
    except KeyError:
        return "no_entry", None
    except Exception:
        return "bad_zip", None
    try:
        return "ok", _FIRST_LINE_PATTERN.match(first_line).group().decode()
    except UnicodeDecodeError:
        return "bad_json", None
