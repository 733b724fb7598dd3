"""Column-level data lineage for ETL mappings, computed with Spark."""

__version__ = "0.1.0"
