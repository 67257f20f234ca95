"""Historical tables: snapshot archives, incremental merges and backfills."""
