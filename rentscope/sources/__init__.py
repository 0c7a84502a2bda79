"""Readers and writers: parquet tables, headered CSV, stored catalog tables, JDBC."""

from rentscope.sources.csv import read_csv_checked, write_csv
from rentscope.sources.tables import conform, read_table, read_tables

__all__ = ["conform", "read_csv_checked", "read_table", "read_tables", "write_csv"]
