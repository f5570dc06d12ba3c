"""Readers and writers for the raw tables, CSV files and named tables."""

from tidemark.sources.tables import read_table, read_csv, write_csv, replace_table
