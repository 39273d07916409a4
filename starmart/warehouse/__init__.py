"""Typed Parquet tables with declared constraints and atomic loads."""
