"""Spark jobs that load, clean, check and analyse short-term-rental listings, reviews and calendars."""

__version__ = "0.1.0"
