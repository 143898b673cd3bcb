"""Data quality: validation and profiling of stored events, and audits of loads and the topic."""
