"""Batch jobs that write tables: landing backfill, publishing, membership merges."""
