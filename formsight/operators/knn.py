"""Exact k-nearest-neighbour search as joins over pivot cells.

Training rows are first pruned to the k smallest ids per distinct feature
vector: a dropped row always has k rows at the same distance with smaller ids
ranked ahead of it, so pruning never changes a result. Repeated vectors are
common in survey answers, so this also bounds the work a hot vector can cause.

A query vector that equals a training vector held by at least k rows is
answered by an equi-join alone: those k rows sit at distance 0 and win every
tie by id.

Every other query is searched among cells. The kept rows are assigned to the
nearest of P pivot vectors (drawn deterministically from the training vectors),
giving cells with a known radius. The pivots are real training vectors, so the
k-th smallest query-to-pivot distance, each pivot counted as often as it
occurs, bounds the k-th neighbour distance from above. By the triangle
inequality a cell can only hold a neighbour if ``|q - pivot| - radius`` is
within that bound, and only those cells are joined.

Pivot distances are computed inside tasks with NumPy over Arrow batches. The
scan itself is a block nested loop: probe rows and training rows are cogrouped
by (cell, sub-block, query part), each group becomes one NumPy distance matrix,
and only each query's local top k within its bound leaves the task; a window
then keeps the global top k. Large cells are cut into sub-blocks of at most
``block_rows`` training rows, and the queries probing a cell into parts of at
most ``query_block`` rows, so no group grows with the data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from formsight.operators.joins import spread_join
from formsight.runtime import array_literal, collect_bounded, freeze, ship_package
from formsight.sources.model_store import load_version, save_version

# Relative and absolute slack on the distance bound, so rounding can never
# exclude a cell that holds a true neighbour.
_BOUND_SLACK = 1e-9
# Rows per NumPy block when measuring distances to the pivots.
_CHUNK = 256


def pivot_sq_distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Squared distances of every row of ``x`` to every pivot, from direct differences."""
    out = np.empty((len(x), len(pivots)))
    for lo in range(0, len(x), _CHUNK):
        diff = x[lo:lo + _CHUNK, None, :] - pivots[None, :, :]
        out[lo:lo + _CHUNK] = np.einsum("ijk,ijk->ij", diff, diff)
    return out


def vector_matrix(column: pa.Array, dim: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return values.reshape(-1, dim) if dim else np.zeros((len(column), 0))


def _small(batches):
    """The same rows, few enough at a time for a matrix with a column per pivot."""
    for batch in batches:
        for lo in range(0, max(batch.num_rows, 1), _CHUNK):
            yield batch.slice(lo, _CHUNK)


def _assign_batches(batches, pivots: np.ndarray):
    """Cell (nearest pivot) and distance to it of every training row."""
    for batch in _small(batches):
        d = pivot_sq_distances(vector_matrix(batch.column("_tf"), pivots.shape[1]), pivots)
        cell = d.argmin(axis=1) if len(d) else np.zeros(0, dtype=int)
        radius = np.sqrt(d[np.arange(len(d)), cell]) if len(d) else np.zeros(0)
        yield pa.RecordBatch.from_arrays(
            [batch.column("_tid"), batch.column("_tf"), batch.column("_tl"),
             pa.array(cell.astype(np.int32)), pa.array(radius)],
            names=["_tid", "_tf", "_tl", "_cell", "_r"])


def _probe_batches(batches, pivots, multiplicity, radius, k):
    """Cells each query vector must visit (all that the bound allows) and ``_u``, an
    upper bound on the query's k-th squared neighbour distance."""
    for batch in _small(batches):
        d = pivot_sq_distances(vector_matrix(batch.column("_qf"), pivots.shape[1]), pivots)
        qids = batch.column("_qid").to_numpy(zero_copy_only=False)
        out_q, out_c, out_u = [], [], []
        if len(d):
            order = np.argsort(d, axis=1, kind="stable")
            cum = np.cumsum(multiplicity[order], axis=1)
            reach = (cum >= k).argmax(axis=1)
            enough = cum[:, -1] >= k
            rows = np.arange(len(d))
            kth = np.where(enough, d[rows, order[rows, reach]], np.inf)
            bound = np.sqrt(kth) * (1 + _BOUND_SLACK) + _BOUND_SLACK
            keep = np.sqrt(d) - radius[None, :] <= bound[:, None]
            hit_rows, hit_cells = np.nonzero(keep)
            out_q.append(qids[hit_rows])
            out_c.append(hit_cells)
            out_u.append((kth * (1 + _BOUND_SLACK) + _BOUND_SLACK)[hit_rows])
        q = np.concatenate(out_q) if out_q else np.zeros(0, dtype=np.int64)
        c = np.concatenate(out_c) if out_c else np.zeros(0, dtype=np.int64)
        u = np.concatenate(out_u) if out_u else np.zeros(0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(q.astype(np.int64)), pa.array(c.astype(np.int32)), pa.array(u.astype(float))],
            names=["_qid", "_cell", "_u"])


def local_top_k(queries: pa.Table, train: pa.Table, k: int) -> pa.Table:
    """The k nearest rows of one block of training rows for each query that probes it.

    Training rows are sorted by id first, so a stable sort of the distances
    breaks ties by the smaller id. Pairs farther than the query's bound ``_u``
    are dropped.
    """
    empty = pa.table({"_qid": pa.array([], pa.int64()), "_tid": pa.array([], pa.int64()),
                      "_tl": pa.array([], pa.string()), "sq_distance": pa.array([], pa.float64())})
    if queries.num_rows == 0 or train.num_rows == 0:
        return empty
    train = train.sort_by("_tid")
    dim = len(train.column("_tf")[0])
    t = vector_matrix(train.column("_tf").combine_chunks(), dim)
    tids = train.column("_tid").to_numpy()
    labels = train.column("_tl").combine_chunks()
    q = vector_matrix(queries.column("_qf").combine_chunks(), dim)
    qids = queries.column("_qid").to_numpy()
    bound = queries.column("_u").to_numpy()
    keep = min(k, len(t))
    out_q, out_t, out_d = [], [], []
    for lo in range(0, len(q), _CHUNK):
        diff = q[lo:lo + _CHUNK, None, :] - t[None, :, :]
        d = np.einsum("ijk,ijk->ij", diff, diff)
        best = np.argsort(d, axis=1, kind="stable")[:, :keep]
        dist = np.take_along_axis(d, best, axis=1)
        ok = dist <= bound[lo:lo + _CHUNK, None]
        rows, cols = np.nonzero(ok)
        out_q.append(qids[lo:lo + _CHUNK][rows])
        out_t.append(best[rows, cols])
        out_d.append(dist[rows, cols])
    pos = np.concatenate(out_t)
    return pa.table({"_qid": pa.array(np.concatenate(out_q), pa.int64()),
                     "_tid": pa.array(tids[pos], pa.int64()),
                     "_tl": labels.take(pa.array(pos, pa.int64())),
                     "sq_distance": pa.array(np.concatenate(out_d), pa.float64())})


@dataclass
class NeighbourIndex:
    """Pruned training rows grouped into pivot cells.

    ``rows`` has columns ``_cell, _sub, _tid, _tf, _tl``: cell, sub-block,
    training id, features and label. ``full`` holds the kept rows of vectors
    that occur at least k times, with their rank ``_rn`` among that vector's rows.
    """
    rows: DataFrame
    full: DataFrame
    pivots: np.ndarray
    multiplicity: np.ndarray
    radius: np.ndarray
    blocks: list
    k: int
    dim: int

    @property
    def n_cells(self) -> int:
        return len(self.pivots)


def build_index(train: DataFrame, k: int, id_col: str, features_col: str, label_col: str,
                max_pivots: int = 4096, block_rows: int = 2048,
                vectors_per_cell: int | None = 16) -> NeighbourIndex:
    """Index training rows for k-nearest-neighbour search.

    ``train`` needs an orderable id (ties keep the smaller id), an
    ``array<double>`` feature column of one fixed length, and a label.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = train.sparkSession
    ship_package(spark)
    base = train.select(F.col(id_col).alias("_tid"),
                        F.col(features_col).cast("array<double>").alias("_tf"),
                        F.col(label_col).alias("_tl"))
    by_vector = Window.partitionBy("_tf")
    # Limit first, so Spark keeps at most k rows per vector before the shuffle
    # (a hot vector never reaches one task whole); then _m counts the kept rows.
    kept = base.withColumn("_rn", F.row_number().over(by_vector.orderBy("_tid"))).filter(F.col("_rn") <= k)
    pruned = freeze(kept.withColumn("_m", F.count("*").over(by_vector)))
    vectors = pruned.filter(F.col("_rn") == 1).select("_tf", "_m")
    n_vectors = vectors.count()
    if n_vectors == 0:
        raise ValueError("no training rows")
    per_cell = vectors_per_cell or max(1, int(math.sqrt(n_vectors)))
    n_pivots = max(1, min(max_pivots, -(-n_vectors // per_cell)))
    chosen = collect_bounded(vectors.orderBy(F.xxhash64("_tf"), "_tf").limit(n_pivots),
                             n_pivots, "pivot vectors")
    pivots = np.array([[float(v) for v in r["_tf"]] for r in chosen], dtype=float)
    multiplicity = np.array([int(r["_m"]) for r in chosen], dtype=np.int64)
    dim = pivots.shape[1]

    assigned = freeze(pruned.select("_tid", "_tf", "_tl").mapInArrow(
        lambda it: _assign_batches(it, pivots),
        "_tid bigint, _tf array<double>, _tl string, _cell int, _r double"))
    stats = {r["_cell"]: (float(r["_radius"]), int(r["_n"]))
             for r in collect_bounded(assigned.groupBy("_cell").agg(
                 F.max("_r").alias("_radius"), F.count("*").alias("_n")), n_pivots, "cell sizes")}
    radius = np.array([stats.get(c, (0.0, 0))[0] for c in range(n_pivots)])
    blocks = [max(1, -(-stats.get(c, (0.0, 0))[1] // block_rows)) for c in range(n_pivots)]
    block_lit = array_literal(blocks, "int")
    rows = assigned.select(
        "_cell",
        F.pmod(F.xxhash64("_tid"), F.element_at(block_lit, F.col("_cell") + 1)).cast("int").alias("_sub"),
        "_tid", "_tf", "_tl")
    full = pruned.filter(F.col("_m") >= k).select("_tf", "_rn", "_tid", "_tl")
    return NeighbourIndex(rows, full, pivots, multiplicity, radius, blocks, k, dim)


def search(index: NeighbourIndex, queries: DataFrame, features_col: str,
           k: int | None = None, query_block: int = 4096) -> DataFrame:
    """The k nearest training rows of every distinct query vector.

    Returns ``_qf`` (the query features), ``rank`` (1..k), ``_tid``, ``sq_distance``
    and ``_tl``. Ranks order by distance, then by the smaller training id.
    """
    k = k or index.k
    if k > index.k:
        raise ValueError(f"index keeps {index.k} rows per vector; cannot answer k={k}")
    vectors = queries.select(F.col(features_col).cast("array<double>").alias("_qf")).distinct()
    at_zero = (vectors.join(index.full.withColumnRenamed("_tf", "_qf"), "_qf")
               .filter(F.col("_rn") <= k)
               .select("_qf", F.col("_rn").alias("rank"), "_tid",
                       F.lit(0.0).alias("sq_distance"), "_tl"))
    answered = index.full.filter(F.col("_rn") == 1).select(F.col("_tf").alias("_qf"))
    rest = freeze(vectors.join(answered, "_qf", "left_anti")
                  .withColumn("_qid", F.monotonically_increasing_id()))
    pivots, mult, radius = index.pivots, index.multiplicity, index.radius
    cells = rest.select("_qid", "_qf").mapInArrow(
        lambda it: _probe_batches(it, pivots, mult, radius, k),
        "_qid bigint, _cell int, _u double")
    # Queries probing one cell are cut into parts of at most query_block rows,
    # so every block pair a task holds is bounded on both sides. When all the
    # distinct queries fit in one part, no cell needs more than one.
    if rest.count() <= query_block:
        loads = [0] * index.n_cells
    else:
        cells = freeze(cells)
        counted = {r["_cell"]: int(r["n"]) for r in collect_bounded(
            cells.groupBy("_cell").agg(F.count("*").alias("n")), index.n_cells, "cell loads")}
        loads = [counted.get(c, 0) for c in range(index.n_cells)]
    parts = array_literal([max(1, -(-n // query_block)) for n in loads], "int")
    blocks = array_literal(index.blocks, "int")
    n_parts = F.element_at(parts, F.col("_cell") + 1)
    probe = (cells.join(rest.select("_qid", "_qf"), "_qid")
             .withColumn("_part", F.pmod(F.xxhash64("_qid"), n_parts).cast("int"))
             .withColumn("_sub", F.explode(F.sequence(
                 F.lit(0), F.element_at(blocks, F.col("_cell") + 1) - 1))))
    train = index.rows.withColumn("_part", F.explode(F.sequence(F.lit(0), n_parts - 1)))
    keys = ["_cell", "_sub", "_part"]
    local = probe.groupBy(*keys).cogroup(train.groupBy(*keys)).applyInArrow(
        lambda left, right: local_top_k(left, right, k),
        "_qid bigint, _tid bigint, _tl string, sq_distance double")
    nearest = Window.partitionBy("_qid").orderBy("sq_distance", "_tid")
    top = (local.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)
           .join(rest.select("_qid", "_qf"), "_qid")
           .select("_qf", "rank", "_tid", "sq_distance", "_tl"))
    return at_zero.unionByName(top).withColumn("rank", F.col("rank").cast("int"))


def search_within(train: DataFrame, queries: DataFrame, group: str, k: int, id_col: str, features_col: str,
                  label_col: str, block_rows: int = 2048, query_block: int = 4096) -> DataFrame:
    """The k nearest training rows of the same group for every distinct query vector of a group.

    Returns ``group``, ``_qf``, ``rank``, ``_tid``, ``sq_distance`` and ``_tl``. Suits many
    groups that are small beside the table; a large one is cut into blocks, of which all
    pairs are compared.
    """
    ship_package(train.sparkSession)
    same = F.row_number().over(Window.partitionBy(group, "_tf").orderBy("_tid"))
    kept = freeze(train.select(group, F.col(id_col).alias("_tid"), F.col(features_col).alias("_tf"),
                               F.col(label_col).alias("_tl")).withColumn("_rn", same).filter(F.col("_rn") <= k).drop("_rn"))
    asked = freeze(queries.select(group, F.col(features_col).alias("_qf")).distinct()
                   .withColumn("_qid", F.monotonically_increasing_id()))
    # One row per group.
    sizes = freeze(kept.groupBy(group).agg(F.ceil(F.count("*") / block_rows).alias("_subs"))
                   .join(asked.groupBy(group).agg(F.ceil(F.count("*") / query_block).alias("_parts")), group))

    def dealt(rows: DataFrame, row_id: str, own: str, own_n: str, every: str, every_n: str) -> DataFrame:
        return (spread_join(rows, sizes, group).filter(F.col("_subs").isNotNull())
                .withColumn(own, F.pmod(F.xxhash64(row_id), own_n))
                .withColumn(every, F.explode(F.sequence(F.lit(0).cast("long"), F.col(every_n) - 1))).drop("_subs", "_parts"))
    keys = [group, "_sub", "_part"]
    probes = dealt(asked, "_qid", "_part", "_parts", "_sub", "_subs").withColumn("_u", F.lit(math.inf))
    blocks = dealt(kept, "_tid", "_sub", "_subs", "_part", "_parts")
    local = probes.groupBy(*keys).cogroup(blocks.groupBy(*keys)).applyInArrow(
        lambda left, right: local_top_k(left, right, k),
        "_qid bigint, _tid bigint, _tl string, sq_distance double")
    rank = F.row_number().over(Window.partitionBy("_qid").orderBy("sq_distance", "_tid"))
    return (local.withColumn("rank", rank).filter(F.col("rank") <= k).join(asked, "_qid")
            .select(group, "_qf", "rank", "_tid", "sq_distance", "_tl"))


def vote(neighbours: DataFrame, keys: list[str], label_col: str = "_tl") -> DataFrame:
    """Majority label per key; a tied vote goes to the smallest label."""
    counts = neighbours.groupBy(*keys, label_col).agg(F.count("*").alias("_votes"))
    return counts.groupBy(*keys).agg(
        F.min_by(label_col, F.struct(-F.col("_votes"), F.col(label_col))).alias("prediction"))


def weighted_vote(neighbours: DataFrame, keys: list[str], label_col: str = "_tl") -> DataFrame:
    """Label with the largest sum of inverse distances per key.

    If neighbours lie at distance 0, only those vote, each with weight 1. Sums
    within a relative 1e-9 of the largest tie, and a tie goes to the smallest label.
    """
    distance = F.sqrt("sq_distance")
    sums = neighbours.groupBy(*keys, label_col).agg(
        F.count_if(distance == 0).cast("double").alias("equal"),
        F.coalesce(F.sum(F.when(distance > 0, 1 / distance)), F.lit(0.0)).alias("near"))
    labels = sums.groupBy(*keys).agg(
        F.collect_list(F.struct(F.col(label_col).alias("label"), "equal", "near")).alias("labels"),
        (F.max("equal") > 0).alias("any_equal"))
    weights = F.transform("labels", lambda x: F.struct(
        x["label"].alias("label"), F.when(F.col("any_equal"), x["equal"]).otherwise(x["near"]).alias("weight")))
    largest = F.array_max(F.transform("weights", lambda x: x["weight"]))
    return (labels.withColumn("weights", weights).withColumn("largest", largest)
            .select(*keys, F.array_min(F.transform(
                F.filter("weights", lambda x: x["weight"] >= F.col("largest") * (1 - 1e-9)),
                lambda x: x["label"])).alias("prediction")))


def vote_for_each_k(neighbours: DataFrame, ks: list[int], label_col: str = "_tl") -> DataFrame:
    """Majority label per query vector for each k in ``ks``, from one search at max(ks)."""
    per_k = (neighbours.withColumn("k", F.explode(array_literal(sorted(set(ks)), "int")))
             .filter(F.col("rank") <= F.col("k")))
    return vote(per_k, ["_qf", "k"], label_col)


@dataclass
class KnnModel:
    """A fitted k-nearest-neighbour classifier: its training rows, k and settings."""
    train: DataFrame
    k: int
    id_col: str
    features_col: str
    label_col: str
    settings: dict

    def index(self) -> NeighbourIndex:
        return build_index(self.train, self.k, self.id_col, self.features_col, self.label_col)

    def predict(self, rows: DataFrame, features_col: str | None = None,
                index: NeighbourIndex | None = None) -> DataFrame:
        """``rows`` with a ``prediction`` column; rows with null features get null."""
        features_col = features_col or self.features_col
        index, rows = index or self.index(), freeze(rows)
        usable = rows.filter(F.col(features_col).isNotNull())
        votes = vote(search(index, usable, features_col, self.k), ["_qf"])
        return spread_join(rows, freeze(votes.withColumnRenamed("_qf", features_col)), features_col)

    def save(self, path: str) -> None:
        """Write the training rows and settings under ``path``; they take the place of an earlier copy."""
        meta = {"k": self.k, "id_col": self.id_col, "features_col": self.features_col,
                "label_col": self.label_col, "settings": self.settings}
        save_version(path, {"rows": self.train.select(self.id_col, self.features_col, self.label_col)}, meta)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "KnnModel":
        table, meta = load_version(spark, path)
        return KnnModel(table("rows"), **meta)
