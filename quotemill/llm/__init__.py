"""Prepare text corpora for LLM training: filtering, deduplication, packing and file I/O."""
