"""Structured Streaming jobs that keep the raw table and the marts current."""
