"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsight.runtime import freeze, ship_package

#: A word: a run of characters other than space and tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(column: str | Column) -> Column:
    """The text, with null as the empty text."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string"), F.lit(""))


def crc_fold(doc_id: str, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def small_side(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """``df`` written once, and marked for broadcast only if it has at most ``max_rows`` rows.

    A larger table is returned unmarked, so that Spark joins it by shuffling.
    """
    frozen = freeze(df)
    return F.broadcast(frozen) if frozen.count() <= max_rows else frozen


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """Run ``function`` over the Arrow batches of every partition of ``df``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the strings of ``column`` take about ``max_bytes`` each.

    A single longer text forms a slice of its own; no row is dropped.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(np.asarray(sizes, dtype=np.int64))
        start, done = 0, 0
        while start < batch.num_rows:
            stop = max(int(np.searchsorted(ends, done + max_bytes, "right")), start + 1)
            yield batch.slice(start, stop - start)
            start, done = stop, int(ends[stop - 1])
