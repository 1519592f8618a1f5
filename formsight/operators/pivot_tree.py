"""Approximate nearest neighbours with a tree of pivots whose leaves have a bounded size.

Rows go to the nearest of up to ``FAN_OUT`` pivots, themselves rows drawn by hash. Cells
that are still large are divided again, level by level, until none holds more than a fixed
number of rows. A query follows its nearest cells down and compares itself with the rows of
a fixed number of leaves, so its cost does not grow with the table; more rows only add levels.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from formsight.operators.joins import spread_join
from formsight.operators.knn import local_top_k, pivot_sq_distances, vector_matrix
from formsight.runtime import freeze, ship_package

FAN_OUT = 256
# Rows that one task compares with a cell's pivots, or queries with a leaf's rows.
_PART_ROWS = 50_000


@dataclass
class PivotTree:
    """``rows`` (``node, _tid, _tf, _tl``) lie in the leaves; ``levels`` hold ``node, pivots`` of divided cells."""
    rows: DataFrame
    levels: list[DataFrame]
    k: int


def _nearest_cells(rows: pa.Table, cell: pa.Table, features: str, keep: int) -> pa.Table:
    """``rows`` once per nearest child cell, with the child as ``node`` and its ``distance``."""
    if not rows.num_rows or not cell.num_rows:
        return rows.slice(0, 0).drop_columns("part").append_column("distance", pa.array([], pa.float64()))
    pivots = np.array(cell.column("pivots")[0].as_py(), float)
    distances = pivot_sq_distances(vector_matrix(rows.column(features).combine_chunks(), pivots.shape[1]), pivots)
    near = np.argsort(distances, axis=1, kind="stable")[:, :keep]
    out = rows.drop_columns("part").take(pa.array(np.repeat(np.arange(len(near)), near.shape[1])))
    # Children of all nodes get different numbers.
    node = cell.column("node")[0].as_py() * FAN_OUT + 1 + near.ravel()
    return (out.set_column(out.column_names.index("node"), "node", pa.array(node))
            .append_column("distance", pa.array(np.take_along_axis(distances, near, axis=1).ravel())))


def _dealt(rows: DataFrame, cells: DataFrame, features: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows of the given cells and the cells, both with a ``part`` of bounded size; then all other rows."""
    sizes = freeze(rows.groupBy("node").agg(F.ceil(F.count("*") / _PART_ROWS).alias("parts"))
                   .join(cells.select("node").distinct(), "node"))
    marked = spread_join(rows, sizes, "node")
    inside = marked.where(F.col("parts").isNotNull()).withColumn(
        "part", F.pmod(F.xxhash64(features), F.col("parts"))).drop("parts")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    return (inside, cells.join(sizes, "node").withColumn("part", every).drop("parts"),
            marked.where(F.col("parts").isNull()).drop("parts"))


def _descend(rows: DataFrame, level: DataFrame, features: str, keep: int) -> DataFrame:
    """Stored ``rows`` one level further down; those in a leaf stay where they are."""
    rows = rows if "distance" in rows.columns else rows.withColumn("distance", F.lit(0.0))
    inside, cells, resting = _dealt(rows, level, features)
    inside = inside.drop("distance")
    schema = ", ".join(f"{name} {kind}" for name, kind in inside.drop("part").dtypes) + ", distance double"
    moved = inside.groupBy("node", "part").cogroup(cells.groupBy("node", "part")).applyInArrow(
        lambda group, cell: _nearest_cells(group, cell, features, keep), schema)
    return moved.unionByName(resting)


def build_tree(train: DataFrame, k: int, id_col: str, features_col: str, label_col: str, leaf_rows: int = 1024) -> PivotTree:
    """Divide training rows until no leaf holds more than ``leaf_rows``; equal vectors keep their k smallest ids."""
    if leaf_rows < 2 * k:
        raise ValueError("a leaf must have room for 2 k rows")
    ship_package(train.sparkSession)
    same = F.row_number().over(Window.partitionBy("_tf").orderBy("_tid"))
    rows = freeze(train.select(F.lit(0).cast("long").alias("node"), F.col(id_col).alias("_tid"),
                               F.col(features_col).cast("array<double>").alias("_tf"), F.col(label_col).alias("_tl"))
                  .withColumn("same", same).where(F.col("same") <= k))
    levels = []
    while True:
        large = freeze(rows.groupBy("node").agg(F.count("*").alias("n")).where(F.col("n") > leaf_rows))
        if large.isEmpty():
            return PivotTree(rows.select("node", "_tid", "_tf", "_tl"), levels, k)
        # Each task sends no more than the first rows of a cell, whatever the cell's size.
        first = F.row_number().over(Window.partitionBy("node").orderBy(F.xxhash64("_tf"), "_tf"))
        drawn = rows.where("same = 1").withColumn("first", first).where(F.col("first") <= FAN_OUT)
        # Leaves far below the limit on average, so that few uneven ones need another level.
        wanted = F.ceil(8 * F.col("n") / leaf_rows)
        level = freeze(drawn.join(large, "node").where(F.col("first") <= wanted)
                       .groupBy("node").agg(F.collect_list("_tf").alias("pivots")))
        levels.append(level)
        rows = freeze(_descend(rows, level, "_tf", 1).drop("distance"))


def search_tree(tree: PivotTree, queries: DataFrame, features_col: str, leaves: int = 8) -> DataFrame:
    """About the k nearest training rows of every distinct query vector, from its ``leaves`` nearest leaves.

    Returns ``_qf, rank, _tid, sq_distance, _tl``. There are k rows for each query, unless the
    table has fewer, as long as ``leaves`` is at least k.
    """
    if leaves < tree.k:
        raise ValueError("search at least k leaves")
    asked = freeze(queries.select(F.col(features_col).cast("array<double>").alias("_qf")).distinct()
                   .withColumn("_qid", F.monotonically_increasing_id()))
    at = asked.withColumn("node", F.lit(0).cast("long"))
    near = F.row_number().over(Window.partitionBy("_qid").orderBy("distance", "node"))
    for level in tree.levels:
        at = freeze(_descend(at, level, "_qf", leaves).withColumn("near", near).where(F.col("near") <= leaves).drop("near"))
    visits, rows, _ = _dealt(at, tree.rows, "_qf")
    k = tree.k
    found = (visits.withColumn("_u", F.lit(math.inf)).groupBy("node", "part").cogroup(rows.groupBy("node", "part"))
             .applyInArrow(lambda q, t: local_top_k(q, t, k), "_qid bigint, _tid bigint, _tl string, sq_distance double"))
    rank = F.row_number().over(Window.partitionBy("_qid").orderBy("sq_distance", "_tid"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k).join(asked, "_qid")
            .select("_qf", "rank", "_tid", "sq_distance", "_tl"))
