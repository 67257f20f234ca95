"""Data quality checks and audits for source files, topics, raw tables and the published data product."""
