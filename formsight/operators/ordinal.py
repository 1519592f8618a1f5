"""Gap-free row positions in a global order, without moving all rows to one task.

Rows are range-partitioned on the order keys plus a per-row tie-breaker, so even
a key shared by a third of the table spreads over many partitions. Each
partition is sorted locally, its row count is collected (one number per
partition), and a row's position is its partition's offset plus its index
within the partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsight.runtime import array_literal, freeze

# monotonically_increasing_id() puts the partition index above bit 33 and the
# record index within the partition below it.
_INDEX_BITS = 33
_INDEX_MASK = (1 << _INDEX_BITS) - 1


@dataclass
class Ordered:
    """A DataFrame with a 0-based position column and its total row count."""
    df: DataFrame
    n: int


def with_ordinal(df: DataFrame, order: list, name: str = "ordinal",
                 num_partitions: int | None = None) -> Ordered:
    """Add ``name``: the row's 0-based position when sorted by ``order``.

    Rows that tie on every order key get consecutive positions in an arbitrary
    but fixed order. The result is checkpointed so positions survive the loss of
    an executor.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys: list[Column] = [F.col(c) if isinstance(c, str) else c for c in order]
    keys.append(F.col("_fs_tie").asc())
    ranged = (df.withColumn("_fs_tie", F.monotonically_increasing_id())
              .repartitionByRange(parts, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_fs_pos", F.monotonically_increasing_id()))
    ranged = freeze(ranged)
    part = F.shiftright(F.col("_fs_pos"), _INDEX_BITS)
    sizes = dict(ranged.groupBy(part.alias("p")).count().collect())
    offsets, running = [], 0
    for p in range(max(sizes) + 1 if sizes else 0):
        offsets.append(running)
        running += sizes.get(p, 0)
    if not offsets:
        return Ordered(ranged.withColumn(name, F.lit(0).cast("long"))
                       .drop("_fs_tie", "_fs_pos"), 0)
    position = (F.element_at(array_literal(offsets, "bigint"), (part + 1).cast("int"))
                + F.col("_fs_pos").bitwiseAND(F.lit(_INDEX_MASK)))
    return Ordered(ranged.withColumn(name, position).drop("_fs_tie", "_fs_pos"), running)


def train_count(n: int, train_fraction: float = 0.7) -> int:
    """Rows in the leading share: the double-precision product, truncated."""
    return int(train_fraction * n)


def ordered_split(df: DataFrame, order: list, train_fraction: float = 0.7,
                  name: str = "split") -> tuple[DataFrame, int, int]:
    """Label the first ``floor(train_fraction * n)`` rows in ``order`` 'train', the rest 'test'.

    No shuffling or stratification. Returns the labelled rows (with their
    ``ordinal``), the row count and the train count.
    """
    ordered = with_ordinal(df, order, "ordinal")
    n_train = train_count(ordered.n, train_fraction)
    labelled = ordered.df.withColumn(
        name, F.when(F.col("ordinal") < n_train, "train").otherwise("test"))
    return labelled, ordered.n, n_train
