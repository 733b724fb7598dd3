"""Schemas of the mapping document, the topics and the tables, as Spark DDL."""

_REFERENCE_SCHEMA = "STRUCT<ID: STRING, class: STRING>"

CONNECTION_SCHEMA = """STRUCT<
    federatedId: STRING, name: STRING, host: STRING, database: STRING, schema: STRING,
    type: STRING>"""

LINK_SCHEMA = f"""STRUCT<
    ID: STRING, class: STRING, name: STRING,
    fromGroup: {_REFERENCE_SCHEMA}, fromTransformation: {_REFERENCE_SCHEMA},
    toGroup: {_REFERENCE_SCHEMA}, toTransformation: {_REFERENCE_SCHEMA}>"""

PHYSICAL_FIELD_SCHEMA = """STRUCT<
    ID: STRING, class: STRING, nativeName: STRING, nativeType: STRING,
    precision: INT, scale: INT>"""

DATA_OBJECT_SCHEMA = f"""STRUCT<
    ID: STRING, class: STRING, label: STRING, name: STRING, path: STRING, objectType: STRING,
    customQuery: STRING, fields: ARRAY<{PHYSICAL_FIELD_SCHEMA}>>"""

PORT_SCHEMA = f"""STRUCT<
    ID: STRING, class: STRING, name: STRING, expression: STRING, precision: INT, scale: INT,
    adapterField: {_REFERENCE_SCHEMA}, platformType: STRUCT<SID: STRING>>"""

ASSIGNMENT_SCHEMA = f"STRUCT<ID: STRING, class: STRING, fromFieldName: STRING, toField: {_REFERENCE_SCHEMA}>"

TRANSFORMATION_SCHEMA = f"""STRUCT<
    ID: STRING, class: STRING, name: STRING,
    dataAdapter: STRUCT<connectionId: STRING, typeSystem: STRING, object: {DATA_OBJECT_SCHEMA}>,
    fields: ARRAY<{PORT_SCHEMA}>,
    manualMappings: STRUCT<ID: STRING, class: STRING, mappingList: ARRAY<{ASSIGNMENT_SCHEMA}>>>"""

FREE_FORM_KEYS = ("sourceControl", "customAttributes")
"""Keys with arbitrary JSON values, which are stored as JSON text in STRING fields."""

DOCUMENT_SCHEMA = f"""STRUCT<
    id: STRING, mapName: STRING, ProjectName: STRING, path: STRING, description: STRING,
    updatedBy: STRING, updateTime: STRING, tags: ARRAY<STRING>,
    sourceControl: STRING, customAttributes: STRING,
    connections: ARRAY<{CONNECTION_SCHEMA}>,
    map: STRUCT<content: STRUCT<
        links: ARRAY<{LINK_SCHEMA}>, transformations: ARRAY<{TRANSFORMATION_SCHEMA}>>>>"""

MAPPING_MESSAGES_SCHEMA = (
    "message_id BIGINT, message_key STRING, received_at TIMESTAMP, payload STRING"
)

ASSET_LISTINGS_SCHEMA = """
    listing_id BIGINT, listed_at TIMESTAMP, asset_id STRING, asset_path STRING, asset_type STRING,
    description STRING, updated_by STRING, update_time TIMESTAMP, tags ARRAY<STRING>,
    source_control STRING, custom_attributes STRING"""

EXPORT_PACKAGES_SCHEMA = "file_name STRING, modified_at TIMESTAMP, content BINARY"

EXTRACT_CURSOR_SCHEMA = "last_run TIMESTAMP"

VERTICES_SCHEMA = """
    guid STRING, object_key STRING, column_name STRING, object_type STRING,
    is_map BOOLEAN, is_visible BOOLEAN, is_object_data BOOLEAN,
    server_name STRING, database_name STRING, schema_name STRING, table_name STRING,
    provider STRING, layer_name STRING, data_type STRING, data_precision INT, data_scale INT,
    project_name STRING, map_path STRING, map_name STRING, flow_path STRING,
    container_type STRING, container_tool STRING, tool_type STRING, tool_name STRING,
    connection_ref STRING, display_connection STRING, connection_label STRING,
    updated_at TIMESTAMP"""

EDGES_SCHEMA = "src STRING, dst STRING"

LOG_MESSAGES_SCHEMA = (
    "message_id BIGINT, host_name STRING, received_at TIMESTAMP, payload STRING"
)

LOG_LINES_SCHEMA = (
    "line_id BIGINT, host_name STRING, log_file STRING, line_no INT, line_text STRING"
)

PUBLISHED_DOCUMENTS_SCHEMA = """
    message_id STRING, file_name STRING, message_key STRING, received_at TIMESTAMP,
    payload STRING"""

SHIPPED_LINES_SCHEMA = (
    f"{LOG_MESSAGES_SCHEMA}, line_id BIGINT, log_file STRING, line_no INT"
)

LOG_WINDOWS_SCHEMA = """
    window_start TIMESTAMP, source_name STRING, line_count BIGINT, unparsed BIGINT,
    failures BIGINT, last_seen TIMESTAMP"""

LOG_SESSIONS_SCHEMA = """
    host_name STRING, source_name STRING, started_at TIMESTAMP, ended_at TIMESTAMP,
    line_count BIGINT, failures BIGINT, is_merged BOOLEAN"""

INPUT_TABLES = {
    "mapping_messages": MAPPING_MESSAGES_SCHEMA,
    "asset_listings": ASSET_LISTINGS_SCHEMA,
    "export_packages": EXPORT_PACKAGES_SCHEMA,
    "extract_cursor": EXTRACT_CURSOR_SCHEMA,
    "stored_vertices": VERTICES_SCHEMA,
    "stored_edges": EDGES_SCHEMA,
    "log_messages": LOG_MESSAGES_SCHEMA,
    "log_lines": LOG_LINES_SCHEMA,
}
