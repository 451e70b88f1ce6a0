"""Readers and writers: Parquet tables and delimited text files."""
from enerlake.sources.tables import TABLES, Tables, read_table, table_path

__all__ = ["TABLES", "Tables", "read_table", "table_path"]
