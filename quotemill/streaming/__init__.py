"""Streaming jobs that incrementally update tables as records arrive.

Each job stores its tables and checkpoint in one folder. A run processes all new input and then
exits, so data freshness depends on the schedule. Late records are never dropped for exceeding a
watermark, and a job can be interrupted at any point without losing or duplicating input.
"""
