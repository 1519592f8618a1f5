"""The seeded random baseline: a uniform assistant label that ignores the answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASSISTANTS = ["ChatGPT", "Claude", "Gemini"]


def random_label(id_col: Column, seed: int = 42, classes: list[str] = ASSISTANTS) -> Column:
    """Class at position h mod K, h = first 8 hex digits of md5('<seed>:<id>').

    Depends only on the id, never on partitioning or the other columns.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.element_at(F.array(*[F.lit(c) for c in classes]),
                        (F.pmod(h, F.lit(len(classes))) + 1).cast("int"))
