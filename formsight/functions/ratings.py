"""Ratings such as ``3 - Sometimes``: the integer of the leading ASCII digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATING_QUESTIONS = ["academic", "subopt_freq", "expect_refs", "verify_freq"]


def parse_rating(c: Column) -> Column:
    """Integer of the leading ASCII digits, else null.

    No trimming: ``' 3'`` and non-ASCII digits give null, ``'3.5'`` gives 3 and
    ``'03 - x'`` gives 3. Values beyond 64 bits give null.
    """
    digits = F.regexp_extract(c, r"^([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("long"))


def starts_with_digit(c: Column) -> Column:
    """True when the value starts with an ASCII digit."""
    return c.rlike(r"^[0-9]")
