"""Structured Streaming jobs: ingest and score rows as they arrive.

Every job reads a folder (or file) of Parquet rows as a file stream, sends
rows that fail validation to their own quarantine table, and writes results
with the file sink. Offsets, sink logs and operator state live under a
checkpoint folder, so a stopped job resumes where it left off and the final
tables hold every row exactly once.
"""
