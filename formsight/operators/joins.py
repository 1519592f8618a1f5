"""Joins that stay balanced when a few keys hold much of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsight.runtime import freeze


def spread_join(rows: DataFrame, lookup: DataFrame, key: str, hot_keys: int = 1000) -> DataFrame:
    """Left join of ``rows`` with ``lookup`` on ``key``, without a task per hot key.

    A key is hot if it holds more than one in ``hot_keys`` of the rows, so there are
    fewer than ``hot_keys`` of them: their part of ``lookup`` is broadcast and their
    rows stay where they are. All other rows are shuffled as usual. Rows with a null
    key match nothing and stay in place, too. ``lookup`` should hold a few rows per
    key; both tables are read more than once, so pass stored ones.
    """
    limit = rows.count() / hot_keys
    hot = freeze(rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_rows"))
                 .where(F.col("_rows") > limit).select(key, F.lit(True).alias("_hot")))
    if hot.isEmpty():
        usual, resting = rows.where(F.col(key).isNotNull()), []
    else:
        marked = rows.join(F.broadcast(hot), key, "left")
        usual = marked.where(F.col("_hot").isNull() & F.col(key).isNotNull()).drop("_hot")
        found = F.broadcast(lookup.join(F.broadcast(hot), key).drop("_hot"))
        resting = [marked.where("_hot").drop("_hot").join(found, key, "left")]
    none = [F.lit(None).cast(f.dataType).alias(f.name) for f in lookup.schema if f.name != key]
    out = usual.join(lookup, key, "left")
    for part in [*resting, rows.where(F.col(key).isNull()).select("*", *none)]:
        out = out.unionByName(part)
    return out
