"""Readers for the Parquet tables and for raw roll files, sheet exports and workbooks."""
