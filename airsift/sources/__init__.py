"""Data sources for readings: stored tables, CSV files and message topics."""
