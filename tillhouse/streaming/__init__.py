"""Structured Streaming jobs that ingest the event topic and incrementally maintain derived tables."""
