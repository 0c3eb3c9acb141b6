"""Scheduled batch jobs that ingest landed files into the history and publish analytics tables."""
