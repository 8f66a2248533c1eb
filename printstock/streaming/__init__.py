"""Structured Streaming and incremental maintenance jobs."""
