"""Merkle manifest of a table: proof that each row is unchanged since it was written.

Rows are leaves of one tree per group, and the groups' roots are leaves of one last
tree. A tree joins every ``fan_out`` consecutive nodes into the hash of their digests,
level by level; the last run of a level may be shorter, even a single node. Whoever
holds the root can check a row with the digests beside its path alone.

Trees are built in blocks of ``fan_out ** height`` consecutive nodes, each one window
partition, so a group that holds most of the table still spreads over many tasks. In a
block, a node lives in the row of its first leaf: on level l its siblings are a fixed
number of rows behind (lag) and ahead (lead). What remains of each block is a leaf of
the next, far smaller round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from formsight.operators.joins import spread_join
from formsight.operators.ordinal import with_ordinal
from formsight.runtime import freeze

_PATH = "array<struct<before:string,after:string>>"


def hashed(text: Column) -> Column:
    """Lower-case hex SHA-256 of a text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row: per column ``-`` for null, else its length in bytes, ``:`` and its text."""
    texts = [c.cast("string") for c in columns]
    return hashed(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _fold_blocks(nodes: DataFrame, fan_out: int, height: int) -> DataFrame:
    """Fold blocks of nodes ``tree, pos, n, digest``; ``n`` is the number of nodes in the tree.

    Adds ``block``, ``links`` (the siblings on each level that has any merge) and, in
    the first row of a block, ``node``: what remains of it.
    """
    at = F.col("pos")
    block = Window.partitionBy("tree", "block").orderBy("pos")
    rows = nodes.withColumn("block", F.expr(f"pos div {fan_out ** height}")).withColumn("node", F.col("digest"))
    for level in range(height):
        step = fan_out ** level
        slot = F.expr(f"pos div {step} % {fan_out}")
        left = F.expr(f"(n + {step - 1}) div {step}")          # nodes of the tree on this level
        run = F.least(F.lit(fan_out), left - F.expr(f"pos div {step}") + slot)  # nodes joined here
        before = [F.when(slot >= k, F.lag("node", k * step).over(block)) for k in range(fan_out - 1, 0, -1)]
        after = [F.when(slot + k < run, F.lead("node", k * step).over(block)) for k in range(1, fan_out)]
        rows = rows.withColumn(f"link{level}", F.when(
            (at % step == 0) & (left > 1),
            F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))))
        rows = rows.withColumn("node", F.when(at % (step * fan_out) == 0, F.when(
            left > 1, hashed(F.concat("node", f"link{level}.after"))).otherwise(F.col("node"))))
    # The latest link up to a row is that of the node above it.
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    names = [f"link{level}" for level in range(height)]
    links = F.array_compact(F.array(*[F.last(name, ignorenulls=True).over(so_far) for name in names]))
    return rows.withColumn("links", links).drop(*names)


def _rest(nodes: DataFrame, fan_out: int, height: int) -> DataFrame:
    """What remains of every block, as stored nodes of the next round."""
    size = fan_out ** height
    return freeze(_fold_blocks(nodes, fan_out, height).where(F.col("pos") % size == 0).select(
        "tree", F.col("block").alias("pos"), F.expr(f"(n + {size - 1}) div {size}").alias("n"),
        F.col("node").alias("digest")))


def _climb(nodes: DataFrame, fan_out: int, height: int) -> DataFrame:
    """Add ``path`` (siblings on every level, lowest first) and ``top`` (the tree's root) to stored nodes."""
    if nodes.where("n > 1").isEmpty():
        return nodes.select("*", F.array().cast(_PATH).alias("path"), F.col("digest").alias("top"))
    above = _climb(_rest(nodes, fan_out, height), fan_out, height).select(
        "tree", F.col("pos").alias("block"), "path", "top")
    return (_fold_blocks(nodes, fan_out, height).join(above, ["tree", "block"])
            .withColumn("path", F.concat("links", "path")).drop("block", "node", "links"))


def prove(rows: DataFrame, digest: Column, group: str, order: list[str], fan_out: int = 2, height: int = 8) -> DataFrame:
    """Add ``leaf`` (the given digest), ``subroot``, ``root`` and ``path`` to every row.

    There is one tree per value of ``group``, null included and first, over its rows in
    the order of ``order``. Equal rows are leaves of their own, side by side, and an empty
    table gives an empty result. Columns that bear the name of a new one are replaced.
    """
    if fan_out < 2 or height < 1:
        raise ValueError("fan_out must be at least 2 and height at least 1")
    new = ["leaf", "subroot", "root", "path"]
    packed = rows.select(F.struct("*").alias("row"), digest.alias("digest"), F.coalesce(
        F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-")).alias("name"))
    leaves = with_ordinal(packed, [F.col(f"row.`{c}`") for c in [group, *order]] + ["digest"], "ordinal").df
    trees = freeze(leaves.groupBy("name").agg(F.min("ordinal").alias("tree"), F.count("*").alias("n")))
    nodes = freeze(spread_join(leaves, trees, "name").select(
        "tree", (F.col("ordinal") - F.col("tree")).alias("pos"), "n", "digest", "row"))
    blocks = freeze(_climb(_rest(nodes, fan_out, height), fan_out, height))
    # The first block of each tree carries its root to the last tree.
    roots = with_ordinal(blocks.where("pos = 0").select("tree", F.col("top").alias("digest")), ["tree"], "pos")
    last = _climb(roots.df.select(F.lit(0).alias("tree"), "pos", F.lit(roots.n).alias("n"), "digest",
                                  F.col("tree").alias("member")), fan_out, height)
    last = freeze(last.select(F.col("member").alias("tree"), F.col("path").alias("rest"), F.col("top").alias("root")))
    above = spread_join(blocks, last, "tree").select(
        "tree", F.col("pos").alias("block"), F.concat("path", "rest").alias("above"), F.col("top").alias("subroot"), "root")
    return _fold_blocks(nodes, fan_out, height).join(above, ["tree", "block"]).select(
        *[f"row.`{c}`" for c in rows.columns if c.lower() not in new],
        F.col("digest").alias("leaf"), "subroot", "root", F.concat("links", "above").alias("path"))


def folded(digest: Column, path: Column) -> Column:
    """The root that a row's digest leads to along its path."""
    return F.aggregate(path, digest, lambda node, beside: hashed(F.concat(beside["before"], node, beside["after"])))


def path_digest(path: Column) -> Column:
    """One digest of all siblings along a path, from the leaf up and left to right."""
    return hashed(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), ""))
