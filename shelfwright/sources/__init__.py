"""Readers for the catalog tables: Parquet folders, file streams and a relational database."""
