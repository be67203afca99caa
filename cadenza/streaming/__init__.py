"""Structured Streaming monitors over the task status-change feed."""
