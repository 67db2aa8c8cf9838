"""Readers for DBF files, hex dumps, run reports, Parquet tables and databases."""
