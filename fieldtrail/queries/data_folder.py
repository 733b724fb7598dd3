"""Readers for the input tables of a data folder, shared by all queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fieldtrail.operators.documents import current_documents
from fieldtrail.operators.graph import Graph
from fieldtrail.runtime.scratch import ScratchFolder
from fieldtrail.schemas import INPUT_TABLES
from fieldtrail.sources import inputs, topics
from fieldtrail.sources.graph_store import read_graph


@dataclass(frozen=True)
class DataFolder:
    """A folder containing the tables listed in `fieldtrail.schemas.INPUT_TABLES`."""

    spark: SparkSession
    root: str

    def path(self, table_name: str) -> str:
        return f"{self.root}/{table_name}.parquet"

    @property
    def messages_path(self) -> str:
        return self.path("mapping_messages")

    def table(self, table_name: str) -> DataFrame:
        return inputs.read_table(
            self.spark, self.path(table_name), INPUT_TABLES[table_name]
        )

    def topic(self, table_name: str, batches: int = 1) -> topics.FolderTopic:
        return topics.replay(
            self.spark, self.path(table_name), INPUT_TABLES[table_name], batches
        )

    def documents(self, keep_text: bool = False) -> DataFrame:
        return inputs.read_documents(self.spark, self.messages_path, keep_text)

    def current_documents(self) -> DataFrame:
        return current_documents(self.documents())

    def log_messages(self) -> DataFrame:
        return inputs.read_log_messages(self.spark, self.path("log_messages"))

    def graph(self) -> Graph:
        return read_graph(
            self.spark, self.path("stored_vertices"), self.path("stored_edges")
        )


def create_workspace(spark: SparkSession) -> str:
    """Return the path of a new shared scratch folder for the output of one query run."""
    return ScratchFolder(spark, "output").path
