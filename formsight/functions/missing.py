"""Missing-value tokens of exported survey answers."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values read as missing, as a CSV reader with default missing-value handling does:
# the empty string and these 18 tokens, matched exactly.
MISSING_TOKENS = [
    "",
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def _tokens() -> Column:
    return F.from_json(F.lit(json.dumps(MISSING_TOKENS)), "array<string>")


def is_token(c: Column) -> Column:
    """True for a non-null value that is one of the missing-value tokens."""
    return F.coalesce(F.array_contains(_tokens(), c), F.lit(False))


def is_missing(c: Column) -> Column:
    """True for null or a missing-value token."""
    return c.isNull() | is_token(c)


def null_if_missing(c: Column) -> Column:
    """The value itself, or null when it is missing."""
    return F.when(~F.array_contains(_tokens(), c), c)
