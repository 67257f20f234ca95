"""Market analyses over the clean listings, reviews and calendar."""
