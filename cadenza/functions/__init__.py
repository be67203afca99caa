"""Shared column expressions and JSON payload views."""
