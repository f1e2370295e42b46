"""Structured Streaming jobs: the consumer that populates the stored tables, and live views of the feed."""
