"""Structured Streaming versions of the consumer, the history state and the reports."""
