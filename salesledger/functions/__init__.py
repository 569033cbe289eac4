"""Column-level helpers shared by the jobs."""

from salesledger.functions.casts import strict_bool, strict_cast, strict_date, integer_text
from salesledger.functions.dates import calendar, calendar_fields, month_ends, month_start
from salesledger.functions.json import json_fields, json_text_field
from salesledger.functions.keys import surrogate_key

__all__ = [
    "strict_bool", "strict_cast", "strict_date", "integer_text",
    "calendar", "calendar_fields", "month_ends", "month_start",
    "json_fields", "json_text_field", "surrogate_key",
]
