"""Column expressions for string parsing, exact aggregates, JSON payloads and geospatial calculations."""
