"""Archive of raw, unmodified documents."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtrail.functions.clock import utc_date, utc_time
from fieldtrail.functions.json_text import (
    decode_payload,
    parse_json,
    strip_key_prefixes,
)
from fieldtrail.functions.syntax import let
from fieldtrail.operators.relational import add_columns, add_columns_once
from fieldtrail.runtime.scratch import materialize, scratch_scope
from fieldtrail.sources.tables import BatchTable, TableLayout

# Partitioning by map would create millions of small files. Sorting by map name gives readers
# equivalent data skipping.
_ARCHIVE_LAYOUT = TableLayout(partition_by=("ingest_date",), sort_by=("map_name",))


class MessageArchive:
    """Archive of every message that decodes to a JSON object with a map name, valid or not.

    All other messages are written to a quarantine table.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.documents = BatchTable(spark, f"{path}/documents", _ARCHIVE_LAYOUT)
        self.quarantine = BatchTable(spark, f"{path}/quarantine")

    def add(self, messages: DataFrame, batch_id: str | None = None) -> None:
        """Archive raw messages. The write is idempotent when ``batch_id`` is given."""
        name_variant_expr = f"{parse_json(strip_key_prefixes('document'), 'STRUCT<mapName: VARIANT>')}.mapName"
        map_name_expr = let(
            "name",
            name_variant_expr,
            "IF(schema_of_variant(name) = 'STRING', string(name), NULL)",
        )
        decoded = add_columns_once(
            add_columns(messages, document=decode_payload("payload")),
            map_name=map_name_expr,
        )
        classified = decoded.selectExpr(
            "message_id",
            "received_at",
            "map_name",
            "IF(map_name IS NULL, payload, document) AS text",
        )
        with scratch_scope():
            # Caching would store the text uncompressed, in blocks many times the input split size.
            classified = materialize(classified, compact=True)
            self.documents.append(
                _build_archive_rows(classified.filter("map_name IS NOT NULL")), batch_id
            )
            quarantined = classified.filter("map_name IS NULL").selectExpr(
                "message_id",
                "received_at",
                "'the payload is no JSON object with a text mapName' AS reason",
                "text AS payload",
            )
            self.quarantine.append(quarantined, batch_id)

    def fetch(self, ingest_date: date, map_name: str) -> DataFrame:
        """Return the documents for ``map_name`` that were ingested on the given UTC date."""
        documents = self.documents.read()
        return documents.filter(
            (F.col("ingest_date") == ingest_date) & (F.col("map_name") == map_name)
        )

    def messages_before(self, cutoff: datetime) -> DataFrame:
        """Return documents received strictly before ``cutoff``, converted back to messages.

        Partitions for later dates are pruned.
        """
        pruned = self.documents.read().filter(
            F.col("ingest_date") <= cutoff.astimezone(UTC).date()
        )
        before_cutoff = pruned.filter(F.col("received_at") < cutoff)
        return before_cutoff.selectExpr(
            "message_id", "received_at", "document AS payload"
        )


def _build_archive_rows(messages: DataFrame) -> DataFrame:
    time_expr = utc_time("received_at", "-")
    return messages.selectExpr(
        "message_id",
        "received_at",
        "map_name",
        f"{utc_date('received_at')} AS ingest_date",
        f"concat(map_name, '/', ingest_date, '/', map_name, '_', {time_expr}, '.json') AS archive_name",
        "text AS document",
    )
