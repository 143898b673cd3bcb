"""Column expressions: UTC time arithmetic, dimension attributes, measures and the JSON message format."""
