"""Casts that either succeed or stop the job.

Spark's ANSI mode makes ``cast`` fail on bad input, but a session may turn
ANSI off. These helpers fail the same way whatever the session says: a
present value that does not convert raises an error naming the field, and
NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fail(label: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"cannot convert {label}: '"), value, F.lit("'")))


def strict_cast(c: Column | str, to: str, label: str) -> Column:
    """Cast text to ``to`` (e.g. ``bigint``, ``int``, ``double``), failing on bad input."""
    c = _col(c)
    converted = c.try_cast(to)
    return F.when(c.isNotNull() & converted.isNull(), _fail(label, c)).otherwise(converted)


def strict_date(c: Column | str, label: str, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse text in ``fmt`` to a date, failing on text that is not such a date."""
    c = _col(c)
    converted = F.try_to_date(c, fmt)
    return F.when(c.isNotNull() & converted.isNull(), _fail(label, c)).otherwise(converted)


def strict_bool(c: Column | str, label: str) -> Column:
    """``true`` or ``false`` in any letter case to a boolean; anything else fails."""
    c = _col(c)
    low = F.lower(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("boolean"))
        .when(low == "true", F.lit(True))
        .when(low == "false", F.lit(False))
        .otherwise(_fail(label, c))
    )


def integer_text(c: Column | str) -> Column:
    """A 64-bit integer when the text is a whole number (optional sign), else NULL.

    ``12.5`` and ``"12.5"`` give NULL rather than a rounded or truncated value.
    """
    c = F.trim(_col(c))
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("bigint"))
