"""Reading fields out of JSON documents held as text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def json_fields(doc: Column | str, keys: Sequence[str], failfast: bool = True) -> Column:
    """Parse a JSON object once and return a struct with one text field per key.

    Keys are matched by exact name. Every leaf is read as text: a quoted
    number stays its text, an unquoted number or boolean becomes its JSON
    text, and a nested object becomes its JSON text. That keeps quoted and
    unquoted amounts alike, and leaves the cast to the caller. A missing key
    or JSON null gives NULL. With ``failfast`` a malformed document stops the
    job instead of silently becoming a row of NULLs.
    """
    doc = F.col(doc) if isinstance(doc, str) else doc
    schema = T.StructType([T.StructField(k, T.StringType()) for k in keys])
    options = {"mode": "FAILFAST"} if failfast else {}
    return F.from_json(doc, schema, options)


def json_text_field(doc: Column | str, key: str) -> Column:
    """One key of a JSON object as text (see :func:`json_fields`)."""
    return json_fields(doc, [key])[key]
