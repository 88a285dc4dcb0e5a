"""Distributed operators over DataFrames: keyed aggregates, running totals and leaders,
event-time sessions, user reduces and aggregates, deduplication, validation, quality checks
and surrogate keys."""
