"""Recurring jobs implemented as Structured Streaming queries over feed directories."""
