"""Exact top-k search by inner product over integer vectors.

Vectors are processed from the longest to the shortest. A rotation found by
singular value decomposition gathers most of their length in the first
coordinates; a partial product over these plus the Cauchy-Schwarz bound on the
rest rules out most candidates before their product is computed in full. The
answer is exact, whatever the rotation prunes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formsight.llm.common import map_batches
from formsight.runtime import freeze

#: Vectors and queries compared as one pair of blocks.
BLOCK = 2048
#: Vectors from which the rotation is fitted, and longest vectors that give first thresholds.
SAMPLE, SEEDS = 4096, 1024


def whole_numbers(vector: str, scale: int = 1024) -> Column:
    """floor(scale * x) of every component; null if the vector is, or holds, null, NaN or infinity."""
    parts = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(parts, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(parts, lambda x: F.floor(x * scale).cast("long")))


def _matrix(rows: list, width: int) -> np.ndarray:
    """Vectors as a matrix; missing components count as zero."""
    out = np.zeros((len(rows), width), np.int64)
    for row, values in zip(out, rows):
        row[:len(values)] = values
    return out


def _blocks(vectors: DataFrame, width: int, size: int = BLOCK) -> DataFrame:
    """Rows ``ids`` and ``vectors`` (packed) of up to ``size`` vectors, in the order of each partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                packed = _matrix(part.column("v").to_pylist(), width)
                yield pa.record_batch([pa.array([part.column("id").to_numpy().tobytes()]),
                                       pa.array([packed.tobytes()])], ["ids", "vectors"])
    return map_batches(vectors.select("id", "v"), run, "ids binary, vectors binary")


class Searcher:
    """Compares a block of queries with blocks of vectors, keeping the best ``k`` of each query."""

    def __init__(self, rotation: np.ndarray, head: int, k: int) -> None:
        self.rotation, self.head, self.k = rotation, head, k

    def _turn(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First rotated coordinates, length of the rest, whole length."""
        turned = vectors @ self.rotation
        return turned[:, :self.head], np.linalg.norm(turned[:, self.head:], axis=1), np.linalg.norm(turned, axis=1)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]],
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query row, vector id and score of the best ``k`` over all blocks.

        Blocks are searched in the given order; each raises the thresholds of the next.
        """
        q_head, q_rest, q_length = self._turn(queries)
        floor = np.full(len(queries), -np.inf)
        best = [np.empty(0, np.int64)] * 3
        for ids, vectors in blocks:
            order = np.argsort(-np.linalg.norm(vectors.astype(float), axis=1), kind="stable")
            ids, vectors = ids[order], vectors[order]
            v_head, v_rest, v_length = self._turn(vectors)
            for at in range(0, len(ids), 512):
                part = slice(at, at + 512)
                slack = 1e-9 * q_length * v_length[at] + 1e-6  # for rounding of the bounds
                open_rows = np.flatnonzero(q_length * v_length[at] + slack >= floor)
                if not len(open_rows):
                    break  # all that follow are shorter still
                bound = q_head[open_rows] @ v_head[part].T + np.outer(q_rest[open_rows], v_rest[part])
                row, col = np.nonzero(bound + slack[open_rows, None] >= floor[open_rows, None])
                row, col = open_rows[row], col + at
                other = ids[col] != query_ids[row]
                row, col = row[other], col[other]
                found = [row, ids[col], self._products(queries, vectors, row, col)]
                best = self._best([np.concatenate(x) for x in zip(best, found)])
                rows, first, count = np.unique(best[0], return_index=True, return_counts=True)
                full = count >= self.k
                floor[rows[full]] = best[2][first[full] + self.k - 1]
        return tuple(best)

    @staticmethod
    def _products(queries: np.ndarray, vectors: np.ndarray, row: np.ndarray, col: np.ndarray) -> np.ndarray:
        out = np.empty(len(row), np.int64)
        for at in range(0, len(row), 50_000):
            part = slice(at, at + 50_000)
            out[part] = np.einsum("ij,ij->i", queries[row[part]], vectors[col[part]])
        return out

    def _best(self, found: list[np.ndarray]) -> list[np.ndarray]:
        """The best ``k`` of each query, by descending score, then ascending id."""
        order = np.lexsort((found[1], -found[2], found[0]))
        found = [x[order] for x in found]
        starts = np.flatnonzero(np.r_[True, found[0][1:] != found[0][:-1]]) if len(order) else order
        place = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
        return [x[place < self.k] for x in found]


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, head: int = 24) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's best ``k`` other vectors.

    ``vectors`` has ``vec_id`` and ``v``, an array of whole numbers whose products
    fit 64 bits; rows with a null ``v`` take no part, and equal scores go to the
    smaller id. Queries and vectors meet in blocks, so neither side has to fit a task.
    """
    rows = freeze(vectors.where("v IS NOT NULL").select(
        F.col("vec_id").cast("long").alias("id"), "v", is_query.alias("asks"),
        F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x).alias("length")))
    width = rows.agg(F.max(F.size("v"))).first()[0] or 0
    schema = "query_id long, vec_id long, score long"
    if not width:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample = _matrix([r["v"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()], width)
    rotation = np.linalg.svd(sample.astype(float), full_matrices=True)[2].T if len(sample) >= width else np.eye(width)
    longest = rows.orderBy(F.desc("length"), "id").limit(SEEDS).collect()
    seeds = np.array([r["id"] for r in longest], np.int64), _matrix([r["v"] for r in longest], width)
    searcher = Searcher(rotation, min(head, width), k)

    asked = _blocks(rows.where("asks").repartitionByRange("id"), width).withColumn("part", F.monotonically_increasing_id())
    asked = freeze(asked)
    parts = [r["part"] for r in asked.select("part").collect()]
    n_blocks = max(1, -(-rows.count() // BLOCK))
    blocks = _blocks(rows.repartitionByRange(n_blocks, F.desc("length"), "id"), width)
    pairs = (blocks.withColumn("part", F.explode(F.array(*[F.lit(p) for p in parts]).cast("array<bigint>")))
             .join(asked.toDF("query_ids", "queries", "part"), "part"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = lambda b, shape: np.frombuffer(b.as_py(), np.int64).reshape(shape)
        for batch in batches:
            for i in range(batch.num_rows):
                ids, vecs, query_ids, queries = (batch.column(n)[i] for n in ("ids", "vectors", "query_ids", "queries"))
                ids, query_ids = read(ids, -1), read(query_ids, -1)
                vecs, queries = read(vecs, (-1, width)), read(queries, (-1, width))
                # The seeds only set thresholds; those that are not in this block are reported by their own.
                row, found, score = searcher.search(query_ids, queries, [seeds, (ids[~np.isin(ids, seeds[0])], vecs[~np.isin(ids, seeds[0])])])
                here = np.isin(found, ids)
                yield pa.record_batch([pa.array(query_ids[row[here]]), pa.array(found[here]), pa.array(score[here])],
                                      ["query_id", "vec_id", "score"])
    found = map_batches(pairs.select("ids", "vectors", "query_ids", "queries"), run, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
