"""Readers and writers for landing folders, Parquet tables and scratch storage."""
