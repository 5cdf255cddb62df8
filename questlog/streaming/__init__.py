"""Structured Streaming jobs: landing, enrichment, running aggregates, serving refresh."""
