"""Readers: warehouse and operational tables from Parquet, JDBC sources, and register DBF files."""

from bodega.sources.tables import SCHEMAS, Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table"]
