"""Composing reference SQL: each statement is a chain of named steps.

The SQL texts beside the jobs state independently, in DuckDB's dialect,
what each job returns. Tests run them over the raw tables (registered as
views under their names) and compare with the Spark result.
"""

from __future__ import annotations


def chain(final: str, *steps: tuple[str, str]) -> str:
    """``WITH name AS (sql), ... final`` from (name, sql) steps."""
    if not steps:
        return final
    body = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in steps)
    return f"WITH {body}\n{final}"
