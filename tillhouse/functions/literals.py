"""Helpers for SQL string literals and small array or map literals."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Return an array or map literal of the given type.

    ``F.lit`` needs a JVM call and an expression node per element. This needs one of each for the
    whole value, and the generated code stays the same when only the values change.
    """
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


def quote_sql_string(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
