"""Packing tokenized documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared lengths). Pieces are placed longest first, each into the open
sequence that fits it best under all three, judged by the weighted norm of what
would stay free or by the weighted product of demand and free capacity.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from formsight.llm.common import map_batches, slices
from formsight.runtime import freeze

#: Words whose ids a Python worker remembers between texts, and words that are tokenized as one text.
MAX_KNOWN, WORDS_TOGETHER = 500_000, 200

#: Stands between words that are tokenized together; a word that holds it goes alone.
MARK = b"|"


@dataclass(frozen=True)
class Capacity:
    """Limits of a sequence, and how much each counts when sequences are compared."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 * 4096
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    fit: str = "norm"  # or "product"


class WordTokenizer:
    """Ids of whole texts from a vocabulary that never joins characters across white space.

    Each distinct word goes to the tokenizer once; a text's ids are those of its words.
    """

    def __init__(self, vocabulary: str) -> None:
        self.full, self.plain = Tokenizer.from_str(vocabulary), Tokenizer.from_str(vocabulary)
        for tokenizer in (self.full, self.plain):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        self.plain.normalizer = None  # for words that normalizing would not change
        self.mark, = self.full.encode(MARK.decode(), add_special_tokens=False).ids
        self.known: dict[bytes, bytes] = {}

    def learn(self, words: set[bytes]) -> None:
        """Tokenize words and remember their ids."""
        plain, other = [], []
        for word in words:
            if MARK in word:
                self._learn(self.full, [word], 1)
            elif word.isascii() and word == word.lower():
                plain.append(word)
            else:
                other.append(word)
        self._learn(self.plain, plain)
        self._learn(self.full, other)

    def _learn(self, tokenizer: Tokenizer, words: list[bytes], together: int = WORDS_TOGETHER) -> None:
        between = b" " + MARK + b" "
        for start in range(0, len(words), together):
            group = words[start:start + together]
            coded, = tokenizer.encode_batch_fast([between.join(group).decode()], add_special_tokens=False)
            ids = np.array(coded.ids, "<u4")
            packed, at = ids.tobytes(), 0
            marks = (4 * np.flatnonzero(ids == self.mark)).tolist() if together > 1 else []
            for word, end in zip(group, [*marks, len(packed)], strict=True):
                self.known[word] = packed[at:end]
                at = end + 4

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """Ids of each text, as packed unsigned 32-bit numbers."""
        # The vocabulary ignores case, but marks such as <|endoftext|> do not.
        split = [(t if b"<|" in t else t.lower()).split() for t in texts]
        words = set().union(*split)
        if len(self.known) > MAX_KNOWN:  # forget the older half
            self.known = dict(islice(self.known.items(), MAX_KNOWN // 2, None))
        self.learn(words - self.known.keys())
        for s in split:
            yield b"".join(map(self.known.__getitem__, s))


_LOADED: dict[str, WordTokenizer] = {}


def token_pieces(docs: DataFrame, vocabulary: str, max_tokens: int = 4096, end_id: int = 1,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut those over ``max_tokens``.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids before it),
    ``length`` and ``ids_crc32`` (over little-endian unsigned 32-bit ids). A null
    or empty text is one piece with the end id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        key = hashlib.sha256(vocabulary.encode()).hexdigest()
        if key not in _LOADED:
            _LOADED[key] = WordTokenizer(vocabulary)
        end, width = np.array([end_id], "<u4").tobytes(), 4 * max_tokens
        for batch in slices(batches, "text", 4_000_000):
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            rows, pieces, lengths, sums = [], [], [], []
            for row, ids in enumerate(_LOADED[key].encode(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    rows.append(row)
                    pieces.append(piece)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
            pieces = np.array(pieces, np.int32)
            yield pa.record_batch([
                batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces),
                pa.array(pieces.astype(np.int64) * max_tokens), pa.array(lengths, pa.int64()),
                pa.array(sums, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])
    rows = docs.selectExpr(f"`{doc_id}` AS doc_id", f"CAST(`{text}` AS STRING) AS text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for pieces given by descending length.

    Every piece must fit an empty sequence. Ties go to the older sequence.
    """
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free, ids = np.empty((1024, 3)), np.empty(1024, np.int64)  # of open sequences, as shares
    n_open, n_bins = 0, 0
    smallest = np.minimum.accumulate(lengths[::-1])[::-1] if len(lengths) else lengths
    for i, length in enumerate(lengths.tolist()):
        need = np.array([length, 1, length * length], float) / limits
        room = free[:n_open]
        fits = np.flatnonzero((room >= need - 1e-12).all(axis=1))
        if len(fits):
            if capacity.fit == "product":
                chosen = fits[np.argmax(room[fits] @ (weights * need))]
            else:
                left = room[fits] - need
                chosen = fits[np.argmin((left * left) @ weights)]
        else:
            if n_open == len(free):
                free, ids = np.concatenate([free, np.empty_like(free)]), np.concatenate([ids, np.empty_like(ids)])
            chosen, free[n_open], ids[n_open] = n_open, 1.0, n_bins
            n_open, n_bins = n_open + 1, n_bins + 1
        bins[i] = ids[chosen]
        offsets[i] = round((1.0 - free[chosen, 0]) * capacity.tokens)
        free[chosen] -= need
        # Close a sequence that cannot take even the shortest piece to come.
        if i + 1 < len(lengths) and free[chosen, 0] * capacity.tokens < smallest[-1] - 1e-6:
            n_open -= 1
            free[chosen:n_open], ids[chosen:n_open] = free[chosen + 1:n_open + 1].copy(), ids[chosen + 1:n_open + 1].copy()
    return bins, offsets


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), tokens_per_task: int = 8_000_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``.

    Pieces are dealt evenly to tasks of about ``tokens_per_task`` and packed
    there; only the last sequence of a task may stay far from full. ``pieces`` is
    written once, since its total is needed before it is dealt out.
    """
    pieces = freeze(pieces)
    total = pieces.agg(F.sum("length")).first()[0] or 0
    names = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        table = table.sort_by([("length", "descending")] + [(n, "ascending") for n in names if n != "length"])
        bins, offsets = best_fit(table.column("length").to_numpy(), capacity)
        table = table.append_column("sequence_id", pa.array(bins + (TaskContext.get().partitionId() << 40)))
        yield from table.append_column("offset", pa.array(offsets)).combine_chunks().to_batches()
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.repartition(max(1, -(-total // tokens_per_task)), *names)
    return map_batches(dealt, run, f"{schema}, sequence_id long, offset long")
