"""Operators: deduplication, upserts, ordering, payload handling, checks and reports."""
