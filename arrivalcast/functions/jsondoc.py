"""Telling JSON objects from other text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_object(raw: Column, parsed: Column) -> Column:
    """Whether ``raw`` is one JSON object, given its permissive parse result.

    The parser gives null for blank text and ignores what follows the first
    value.  So the text is also put into arrays before one and two more values:
    only if it is a single value have these a length of two and three.
    """
    length = lambda rest: F.json_array_length(F.concat(F.lit("["), raw, F.lit(rest)))
    whole = raw.rlike(r"^\s*\{") & F.coalesce((length(",0]") == 2) & (length(",0,0]") == 3), F.lit(False))
    return raw.isNotNull() & parsed.isNotNull() & whole & parsed.getField("_corrupt_record").isNull()
