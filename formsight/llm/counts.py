"""Counting very many whole-number keys and keeping the frequent ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsight.llm.common import map_batches
from formsight.runtime import freeze


def count_keys(df: DataFrame, produce: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], ranges: int,
               over: int) -> DataFrame:
    """Rows ``key``, ``n``, ``pairs`` for every key that occurs more than ``over`` times.

    ``produce`` yields unsigned keys below ``ranges * 2 ** 32`` from a partition.
    Tasks send them packed and sorted, one row per range: four bytes for a key that
    a task met once, eight with the count for others. Every range adds a row with key -1: the sums of n and of n * (n - 1) over
    its rarer keys.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        def packed() -> pa.RecordBatch:
            row, n = np.unique(np.concatenate(waiting), return_counts=True)
            starts = np.arange(1, ranges, dtype=np.uint64) << np.uint64(32)
            once, more = row[n == 1], row[n > 1]
            columns = [np.split(x.astype(np.uint32), np.searchsorted(keys, starts))
                       for x, keys in ((once, once), (more, more), (n[n > 1], more))]
            return pa.record_batch([pa.array(np.arange(ranges)), *(
                pa.array([x.tobytes() for x in column], pa.binary()) for column in columns)], ["part", "once", "more", "n"])
        for keys in produce(batches):
            waiting.append(keys)
            size += len(keys)
            if size > 1_500_000:
                yield packed()
                waiting, size = [], 0
        if waiting:
            yield packed()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[tuple[bytes, bytes, bytes]]] = {}
        for batch in batches:
            for part, *packed in zip(*(column.to_pylist() for column in batch.columns)):
                parts.setdefault(part, []).append(packed)
        while parts:
            part, held = parts.popitem()
            once, more, n = (np.frombuffer(b"".join(x), np.uint32) for x in zip(*held))
            keys, n = np.concatenate([once, more]), np.concatenate([np.ones(len(once), np.int64), n])
            order = np.argsort(keys)
            row, starts = np.unique(keys[order], return_index=True)
            n = np.add.reduceat(n[order], starts) if len(row) else n
            often = n > over
            rare = n[~often]
            yield pa.record_batch([
                pa.array(np.r_[(part << 32) + row[often].astype(np.int64), -1]), pa.array(np.r_[n[often], rare.sum()]),
                pa.array(np.r_[n[often] * 0, (rare * (rare - 1)).sum()])], ["key", "n", "pairs"])
    sent = map_batches(df, send, "part long, once binary, more binary, n binary")
    return freeze(map_batches(sent.repartition(ranges, "part"), count, "key long, n long, pairs long"))


def most_frequent(counts: DataFrame, max_rows: int, count: str = "n") -> tuple[DataFrame, int]:
    """The rows with the highest counts, at most ``max_rows``, and the least count among them.

    Rows of equal count stay or go together, so the result does not depend on
    their order.
    """
    steps = counts.groupBy(F.least(count, F.lit(50_000)).alias("n")).agg(F.count("*").alias("rows")).collect()
    least, kept = 50_001, 0
    for n, rows in sorted(((r["n"], r["rows"]) for r in steps), reverse=True):
        kept += rows
        if kept > max_rows:
            break
        least = n
    return counts.where(F.col(count) >= least), least
