"""Performance tuning settings read from the Spark session config. None of them affect results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer setting that can be overridden in the session config under ``key``."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)

PAIRS_PER_TASK = IntSetting("spark.fieldtrail.join.pairsPerTask", 100_000)
"""Output row count above which a many-to-many join is split evenly across tasks."""

BROADCAST_GRAPH_BYTES = IntSetting("spark.fieldtrail.graph.broadcastBytes", 64 * 2**20)
"""Maximum uncompressed size for broadcasting edges, so traversals take many hops per stage."""

ROWS_PER_BUCKET = IntSetting("spark.fieldtrail.graph.rowsPerBucket", 100_000)
"""Average rows per bucket above which a stored graph table doubles its bucket count."""

REPLAY_BYTES_PER_FILE = IntSetting("spark.fieldtrail.replay.bytesPerFile", 8 * 2**20)
"""Stored bytes per scratch file when a table is split into files for a replay."""
