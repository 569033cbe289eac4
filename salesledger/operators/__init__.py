"""Reusable DataFrame operators: joins, windows, aggregates, set operations,
incremental upkeep and data-quality checks."""
