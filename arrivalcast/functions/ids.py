"""Strict integer parsing of identifiers that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only, nothing before or after.
# The look-ahead rules out a final line break, which "$" alone lets pass.
PLAIN_INTEGER = r"^[+-]?[0-9]+(?![^0-9])$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int32(text) -> Column:
    """The 32-bit integer spelled by ``text``, or null.

    Only an optional '+' or '-' and ASCII digits are accepted: blanks, a
    decimal point, letters, other digit scripts, the empty text and values
    outside the 32-bit range all give null.  Never raises.
    """
    t = _col(text)
    return F.when(t.rlike(PLAIN_INTEGER), t.try_cast("int"))


def parse_int64(text) -> Column:
    """As :func:`parse_int32`, for 64-bit values."""
    t = _col(text)
    return F.when(t.rlike(PLAIN_INTEGER), t.try_cast("long"))


def string_to_int(text) -> Column:
    """Station id text to its integer: the column form of SQL ``string_to_int``."""
    return parse_int32(text)


# The SQL body of string_to_int, the same expression as parse_int32.
STRING_TO_INT_SQL_BODY = (
    f"CASE WHEN regexp_like(t, '{PLAIN_INTEGER}') THEN try_cast(t AS INT) END")


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``string_to_int(text)`` so SQL statements can call it by name.

    It is a SQL function over built-in expressions, so it runs in the JVM and
    works in batch and streaming SQL alike.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION string_to_int(t STRING) RETURNS INT "
        f"RETURN {STRING_TO_INT_SQL_BODY}")
