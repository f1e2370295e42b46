"""Batch jobs for ingesting readings and maintaining the stored tables."""
