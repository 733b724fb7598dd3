"""Tests for extracting documents from listings and packages, including end-to-end reruns."""

from __future__ import annotations

import io
import json
import zipfile

import pytest

from fieldtrail import schemas
from fieldtrail.operators import listings, packages
from fieldtrail.plans import extraction
from fieldtrail.queries import extraction as queries
from fieldtrail.sources.cursor import load_cursor
from fieldtrail.sources.inputs import read_packages
from fieldtrail.sources.tables import BatchTable
from tests.brute_force import iter_package_entries
from tests.builders import (
    BASE_TIME,
    timestamp_at,
    make_copy_mapping_document,
    frame,
    land,
    make_listing_row,
    make_package_row,
    make_zip_bytes,
)
from tests.comparison import (
    assert_same_rows,
    physical_plan,
    collect_dicts,
    collect_sorted_tuples,
)

CONNECTION_KEYS = ("federatedId", "name", "host", "database", "schema", "type")


@pytest.fixture(scope="module")
def unpacked(tables):
    """Unzip each validly named sample package in plain Python; non-ZIP files map to None."""
    asset_id_by_file = {
        row["file_name"]: row["asset_id"]
        for row in tables.result("scan_packages").to_pylist()
    }
    files = tables.sql("FROM export_packages").to_pydict()
    return {
        name: (
            list(iter_package_entries(content))
            if zipfile.is_zipfile(io.BytesIO(content))
            else None
        )
        for name, content in zip(files["file_name"], files["content"])
        if asset_id_by_file[name] is not None
    }


@pytest.fixture(scope="module")
def assembled(tables, unpacked):
    """Build the expected sample documents in plain Python, keyed by asset ID and file name.

    The value is None when there is no usable definition.
    """
    changed_listing_ids = set(tables.result("changed_assets")["listing_id"].to_pylist())
    documents = {}
    for listing in tables.sql("SELECT DISTINCT * FROM asset_listings").to_pylist():
        if listing["listing_id"] in changed_listing_ids:
            files = [
                name for name in unpacked if name.split("^")[0] == listing["asset_id"]
            ]
            for name in files or [None]:
                documents[listing["asset_id"], name] = assemble_expected_document(
                    listing, name, unpacked.get(name)
                )
    return documents


def assemble_expected_document(listing, file_name, entries):
    valid_entries = sorted(entry for entry in entries or [] if entry[2] == "ok")
    definitions = [entry for entry in valid_entries if entry[0] == "definition"]
    if not definitions:
        return None
    return {
        "map": json.loads(definitions[-1][3]),
        "connections": [
            json.loads(entry[3]) for entry in valid_entries if entry[0] == "connection"
        ],
        "mapName": file_name.split("^")[1],
        "ProjectName": definitions[-1][1].split("/")[1],
        "id": listing["asset_id"],
        "path": listing["asset_path"],
        "description": listing["description"],
        "updatedBy": listing["updated_by"],
        "updateTime": listing["update_time"].isoformat().replace("+00:00", "Z"),
        "tags": listing["tags"],
        "sourceControl": json.loads(listing["source_control"] or "null"),
        "customAttributes": json.loads(listing["custom_attributes"] or "null"),
    }


def test_sample_definitions_match_python_reference(spark, data_dir, unpacked):
    expected = []
    for file, entries in unpacked.items():
        rows = [
            (file, *entry[1:]) for entry in entries or [] if entry[0] == "definition"
        ]
        expected += rows or [
            (file, None, "bad_package" if entries is None else "no_definition", None)
        ]
    definitions_df = queries.unpack_definitions(spark, data_dir).drop("project_name")
    assert collect_sorted_tuples(definitions_df) == sorted(expected)


def test_sample_connections_match_python_reference(spark, data_dir, unpacked):
    expected = [
        (file, name, status, *map(json.loads(line or "{}").get, CONNECTION_KEYS))
        for file, entries in unpacked.items()
        for kind, name, status, line in entries or []
        if kind == "connection"
    ]
    assert collect_sorted_tuples(queries.unpack_connections(spark, data_dir)) == sorted(
        expected
    )


def test_sample_documents_match_python_reference(spark, data_dir, assembled):
    expected = [
        {
            "asset_id": asset_id,
            "file_name": file,
            "status": (
                "extracted" if document else "no_definition" if file else "no_package"
            ),
            "map_name": document and document["mapName"],
            "project_name": document and document["ProjectName"],
            "connection_count": document and len(document["connections"]),
            "document": document and json.dumps(document),
        }
        for (asset_id, file), document in assembled.items()
    ]
    extracted_df = queries.extract_changed_mappings(spark, data_dir).drop("update_time")
    assert_same_rows(collect_dicts(extracted_df), expected)


def test_published_payloads_decode_to_expected_documents(spark, data_dir, assembled):
    remaining = {key: document for key, document in assembled.items() if document}
    for row in collect_dicts(queries.publish_documents(spark, data_dir)):
        document = remaining.pop((row["message_key"], row["file_name"]))
        assert json.loads(json.loads(row["payload"])) == document
        assert row["transformation_count"] == len(
            document["map"]["content"]["transformations"]
        )
        assert (row["map_name"], row["project_name"]) == (
            document["mapName"],
            document["ProjectName"],
        )
    assert not remaining


def test_corrupt_entries_get_error_status_without_affecting_others(spark):
    # Synthetic archives, deliberately corrupted for this test.
    entries = {
        "Explore/P/cut.zip": make_zip_bytes({"bin/@3.bin": "{}"})[:-30],
        "Explore/P/empty.zip": make_zip_bytes({"bin/@2.bin": "{}"}),
        "Explore/P/good.zip": make_zip_bytes(
            {"bin/@3.bin": b' {"a": "\xe2\x80\xa8"} \r\n\xff'}
        ),
        "Explore/P/junk.zip": make_zip_bytes({"bin/@3.bin": "{} junk"}),
        "Explore/P/latin.zip": make_zip_bytes({"bin/@3.bin": b'{"a": "\xe9"}'}),
        "Explore/P/list.zip": make_zip_bytes({"bin/@3.bin": "[{}]"}),
        "Explore/P/more.zip": make_zip_bytes({"bin/@3.bin": '{"a":1}],"b":[2'}),
        "SYS/more.Connection.zip": make_zip_bytes(
            {"connection.json": '{"a":1}],"b":[2'}
        ),
        "Explore/P/too/deep.zip": b"",
        "explore/P/case.zip": b"",
    }
    files = {
        "a^a^T.zip": make_zip_bytes(entries),
        "b^b^T.zip": b"",
        "c^^.zip": make_zip_bytes({}),
        "d^d^T.ZIP": b"",
    }
    rows = [{"file_name": name, "content": content} for name, content in files.items()]
    unzipped_df = packages.unzip_validly_named_packages(
        frame(spark, schemas.EXPORT_PACKAGES_SCHEMA, rows)
    )
    assert collect_sorted_tuples(
        packages.explode_definitions(unzipped_df), "entry_name", "status", "definition"
    ) == [
        (None, "bad_package", None),
        (None, "no_definition", None),
        ("Explore/P/cut.zip", "bad_zip", None),
        ("Explore/P/empty.zip", "no_entry", None),
        ("Explore/P/good.zip", "ok", ' {"a": "\u2028"} '),
        ("Explore/P/junk.zip", "bad_json", None),
        ("Explore/P/latin.zip", "bad_json", None),
        ("Explore/P/list.zip", "bad_json", None),
        ("Explore/P/more.zip", "bad_json", None),
    ]
    assert collect_sorted_tuples(
        packages.explode_connections(unzipped_df), "status"
    ) == [("bad_json",)]


def test_reads_packages_from_download_directory(spark, tmp_path):
    for name in (
        "a^für 100%^DTEMPLATE.zip",
        "b^b^DTEMPLATE.zip",
        "a^a^DTEMPLATE.zip.part",
    ):
        (tmp_path / name).write_bytes(b"zip")
    (tmp_path / "a^no bytes+50%^T.zip").touch()
    changed_df = frame(spark, "asset_id STRING", [("a",)])
    scanned_df = packages.scan_packages(
        read_packages(spark, str(tmp_path), from_files=True), changed_df
    )
    assert collect_sorted_tuples(scanned_df, "asset_name", "status", "size_bytes") == [
        (None, "bad_name", 3),
        ("b", "unwanted", 3),
        ("für 100%", "wanted", 3),
        ("no bytes+50%", "wanted", 0),
    ]


def test_packages_are_unzipped_before_any_shuffle(spark, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    packages_path = land(
        tmp_path,
        schemas.EXPORT_PACKAGES_SCHEMA,
        [make_package_row(make_copy_mapping_document("a", "S", "T"))],
    )
    changed_df = frame(
        spark, schemas.ASSET_LISTINGS_SCHEMA, [make_listing_row(1, "a", 1)]
    )
    plan = physical_plan(
        packages.assemble_documents(changed_df, read_packages(spark, packages_path))
    )
    (unzip_subplan,) = plan.split("ArrowEvalPython")[1:]
    assert "Exchange" not in unzip_subplan.partition("FileScan")[0]


def test_export_manifest_requires_asset_path_and_non_empty_file(spark):
    paths = {"a": "x/y/ z", "b": "bare", "c": None}
    listing_rows = [
        make_listing_row(1, asset, 1, asset_path=path) for asset, path in paths.items()
    ]
    sizes = [("a^ z^DTEMPLATE.zip", 1), ("b^bare^DTEMPLATE.zip", 0)]
    files_df = frame(spark, "file_name STRING, size_bytes BIGINT", sizes)
    changed_df = frame(spark, schemas.ASSET_LISTINGS_SCHEMA, listing_rows)
    assert collect_sorted_tuples(
        listings.build_export_manifest(changed_df, files_df, BASE_TIME)
    ) == [
        ("a", " z", "a^ z^DTEMPLATE.zip", "a_ z_DTEMPLATE_09/03/2025 00:00:00", True),
        (
            "b",
            "bare",
            "b^bare^DTEMPLATE.zip",
            "b_bare_DTEMPLATE_09/03/2025 00:00:00",
            False,
        ),
        ("c", None, None, None, False),
    ]


def test_cursor_is_inclusive_and_misses_late_arriving_versions(spark):
    rows = [
        make_listing_row(1, "a", 5, listed_at=timestamp_at(days=1)),
        make_listing_row(2, "a", 5, listed_at=timestamp_at(days=2)),
        *[make_listing_row(3, "late", 4, listed_at=timestamp_at(days=2))] * 2,
        make_listing_row(4, "late", 4, listed_at=timestamp_at(days=3)),
        make_listing_row(
            5, "other", 9, listed_at=timestamp_at(days=4), asset_type="dtemplate"
        ),
        make_listing_row(
            6, "untimed", 9, listed_at=timestamp_at(days=4), update_time=None
        ),
    ]
    listings_df = frame(spark, schemas.ASSET_LISTINGS_SCHEMA, rows)
    assert collect_sorted_tuples(
        listings.changed_assets(listings_df, timestamp_at(hours=5)), "listing_id"
    ) == [(2,)]
    assert collect_sorted_tuples(listings.build_cursor_history(listings_df)) == [
        (timestamp_at(days=1), listings.INITIAL_CURSOR, timestamp_at(hours=5), 1, 0),
        (timestamp_at(days=2), timestamp_at(hours=5), timestamp_at(hours=5), 1, 1),
        (timestamp_at(days=3), timestamp_at(hours=5), timestamp_at(hours=5), 0, 0),
        (timestamp_at(days=4), timestamp_at(hours=5), timestamp_at(hours=5), 0, 0),
    ]


def test_rerun_after_interruption_appends_only_new_documents(spark, tmp_path):
    listings_path, packages_path, output_path, cursor_path = (
        tmp_path / name for name in ("listed", "files", "out", "cursor")
    )
    first_package = make_package_row(
        make_copy_mapping_document("a", "S", "T"), **{"SYS/cut.Connection.zip": b"PK"}
    )
    land(
        listings_path,
        schemas.ASSET_LISTINGS_SCHEMA,
        [make_listing_row(1, "a", 1, source_control="{cut")],
    )
    land(listings_path, schemas.ASSET_LISTINGS_SCHEMA, [make_listing_row(2, "b", 2)])
    land(packages_path, schemas.EXPORT_PACKAGES_SCHEMA, [first_package])
    paths = (str(listings_path), str(packages_path), str(output_path))
    extraction.land_documents(spark, *paths, load_cursor(spark, str(cursor_path)))

    land(
        packages_path,
        schemas.EXPORT_PACKAGES_SCHEMA,
        [make_package_row(make_copy_mapping_document("b", "T", "U"))],
    )
    assert (
        extraction.extract_changed_mappings(spark, *paths, str(cursor_path)).count()
        == 2
    )
    assert load_cursor(spark, str(cursor_path)) == timestamp_at(hours=2)
    assert (
        extraction.extract_changed_mappings(spark, *paths, str(cursor_path)).count()
        == 1
    )

    written_rows = collect_sorted_tuples(
        BatchTable(spark, str(output_path / "documents")).read(), "asset_id", "document"
    )
    assert [
        (asset, json.loads(text)["sourceControl"]) for asset, text in written_rows
    ] == [
        ("a", None),
        ("b", None),
    ]
    failures_df = BatchTable(spark, str(output_path / "failures")).read()
    assert collect_sorted_tuples(failures_df, "asset_id", "entry_name", "reason") == [
        ("a", "SYS/cut.Connection.zip", "bad_zip"),
        ("b", None, "no_package"),
    ]
