"""Structured Streaming versions of the review counters."""
