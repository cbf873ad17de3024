"""Readers: Parquet tables, headerless delimited text, census text and sparse text."""
