"""Readers with fixed schemas: Parquet tables, headerless CSV text files and
JSON media documents."""
