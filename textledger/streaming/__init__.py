"""Structured Streaming versions of the running totals and alerts."""
