"""SCD Type 2 user history analysis: integrity checks, state over time and point-in-time joins with events."""
