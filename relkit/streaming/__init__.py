"""Structured Streaming jobs: exactly-once landing, running counts, enrichment."""
