"""Language-model scores from a weighted backoff automaton.

Smoothed n-grams become states. A state has an arc for each word that was seen
after it, with the word's log-probability, and a failure arc to the state of its
shorter context, with the backoff weight. One pass over the words from left to
right carries the state and adds up the weights of the arcs it takes.

The automaton holds every word and n-gram of the learning texts, however many
there are. Texts are read in blocks. A block sends its distinct n-grams, with how
often its learning texts have them, to the parts of a table; each part adds up the
counts and returns the sums. From these the block builds the piece of the automaton
that its texts can reach, so a task holds one part or one block. Each n-gram travels
once a block, for counting and for scoring together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsight.llm.common import map_batches, slices
from formsight.llm.words import gram_hashes, word_hashes
from formsight.runtime import freeze

#: Marks before the first and after the last word of a text. Keys of words are odd.
START, END = np.uint64(3), np.uint64(1)
_ODD = np.uint64(1)
#: Words that one lane of a traversal reads.
_LANE = 512


@dataclass(frozen=True)
class Settings:
    """Longest n-gram (2 or more), weight of the shorter context in words, and bytes of text for a block and a part."""

    order: int = 3
    prior: float = 100.0
    block_bytes: int = 6_000_000
    part_bytes: int = 8_000_000


def text_grams(texts: list[bytes | None], order: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Keys of the n-grams that end at each word, by length; places in the text; and where texts start.

    Place 0 is the start mark. An n-gram of k words exists from place k - 1 on.
    """
    # Hashing takes many bytes for each of the text, so a few texts are hashed at a time.
    group = np.cumsum([len(t or b"") for t in texts]) >> 20
    cut = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    hashed = [word_hashes([t or b"" for t in texts[a:b]]) for a, b in zip(cut, cut[1:])]
    hashes = np.concatenate([words for words, _ in hashed])
    ends = np.cumsum(np.concatenate([np.diff(ends, prepend=0) for _, ends in hashed]))
    begins = np.r_[0, ends[:-1]].astype(np.int64)
    marks = np.c_[begins, ends].ravel()
    words = np.insert(hashes | _ODD, marks, np.tile([START, END], len(ends)))
    starts = begins + 2 * np.arange(len(ends))
    place = np.arange(len(words)) - np.repeat(starts, np.diff(np.r_[starts, len(words)]))
    grams = [words]
    for k in range(2, order + 1):
        grams.append(np.r_[np.zeros(min(k - 1, len(words)), np.uint64), gram_hashes(words, k)])
    return grams, place, starts


def number_grams(grams: list[np.ndarray], place: np.ndarray, bits: int = 64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words, distinct longer n-grams by the first ``bits`` bits of their keys, and the number of each one's key.

    Numbers stand by length and position, -1 where a text has no such n-gram yet;
    those of longer n-grams go on after those of words.
    """
    numbers = np.full((len(grams), len(place)), -1, np.int32)
    words, numbers[0] = np.unique(grams[0], return_inverse=True)
    found = [place >= k for k in range(1, len(grams))]
    keys = np.concatenate([keys[at] for keys, at in zip(grams[1:], found)]) >> np.uint64(64 - bits) << np.uint64(64 - bits)
    longer, number = np.unique(keys, return_inverse=True)
    numbers[1:][np.array(found)] = number + len(words)
    return words, longer, numbers


class Automaton:
    """The states and weighted arcs that a block of texts can reach.

    ``n`` has the count of every numbered n-gram in the learning texts. All words are
    states, and the longer n-grams that were seen. The chance of a word is its share
    among the words seen after the context, mixed with its chance after the shorter
    context, which weighs as much as ``prior`` words.
    """

    def __init__(self, numbers: np.ndarray, place: np.ndarray, n: np.ndarray, tokens: int, distinct: int, prior: float) -> None:
        self.numbers, self.place, self.known = numbers, place, n > 0
        #: Smoothed chance of each n-gram's last word; at first, that of words alone.
        chance = (n + 0.5) / (tokens + 0.5 * (distinct + 1))
        self.alone = np.log10(chance[:numbers[0].max() + 1])
        self.fail = np.full(len(n), -1, np.int32)
        for k in range(1, len(numbers)):
            at = np.flatnonzero(place >= k)
            # The n-gram without its last word is the state before, without its first word the one to fall back to.
            state, context, shorter = numbers[k, at], numbers[k - 1, at - 1], numbers[k - 1, at]
            chance[state] = (n[state] + prior * chance[shorter]) / (n[context] + prior)
            self.fail[state] = shorter
        self.weight, self.backoff = np.log10(chance), np.log10(prior / (n + prior))

    def walk(self) -> np.ndarray:
        """Log-probability (base 10) of the word at every position, 0 for start marks.

        Many lanes read from left to right at once, each its own stretch of words. A
        lane starts a few words early, so that it arrives with the right state.
        """
        order, size = self.numbers.shape
        begins, out = np.arange(0, size, _LANE), np.zeros(size)
        state, length = np.zeros(len(begins), np.int32), np.zeros(len(begins), np.int32)
        for step in range(1 - order, _LANE):
            lanes = np.searchsorted(begins, size - step)
            at, state, length = np.maximum(begins[:lanes] + step, 0), state[:lanes], length[:lanes]
            start = self.place[at] == 0
            length[start] = 0
            total = np.zeros(lanes)
            for k in range(order - 1, 0, -1):
                lost = np.flatnonzero(length == k)
                lost = lost[~self.known[self.numbers[k, at[lost]]]]
                total[lost] += self.backoff[state[lost]]
                state[lost] = self.fail[state[lost]]
                length[lost] -= 1
            state = self.numbers[length, at]
            total += self.weight[state]
            length += 1
            full = length == order  # no arcs leave the longest n-grams
            state[full] = self.fail[state[full]]
            length[full] -= 1
            if step >= 0:
                out[at] = np.where(start, 0, total)
        return out


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0 on, compressed: the lowest bytes of all, then the next ones."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple(column[i].as_py() for column in batch.columns)


def _split(keys: np.ndarray, n: np.ndarray, parts: int) -> Iterator[tuple[bytes, bytes]]:
    """The sorted keys of each part as packed differences, and their packed counts."""
    part = (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    cut = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
    for a, b in zip(cut, cut[1:]):
        yield (_pack(np.diff(keys[a:b], prepend=np.uint64(0))), _pack(n[a:b])) if b > a else (None, None)


def _add_up(keys: list[bytes | None], n: list[bytes | None]) -> tuple[list[bytes | None], np.ndarray, np.ndarray]:
    """For each block its keys' sums over all blocks, packed; then the distinct keys and their sums."""
    held = [np.cumsum(_unpack(x)) if x else np.zeros(0, np.uint64) for x in keys]
    counts = [_unpack(x) for x in n if x]
    distinct, number = np.unique(np.concatenate(held), return_inverse=True)
    sums = np.bincount(number, np.concatenate(counts) if counts else None, len(distinct)).astype(np.int64)
    ends = np.cumsum([len(x) for x in held])
    return [_pack(sums[number[b - len(x):b]]) if len(x) else None for x, b in zip(held, ends)], distinct, sums


def score(docs: DataFrame, learn: Column, settings: Settings = Settings()) -> DataFrame:
    """Score every document with a model learnt from those for which ``learn`` is true.

    One row per document: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score``, ``score``. ``base_score`` uses the smoothed count of each word
    alone, ``score`` the automaton; both are log-probabilities of the whole text and
    its end. A null text counts as empty; repeated rows are counted each and get equal
    scores. A very long text forms a block of its own.

    N-grams of two words or more are told apart by 48 bits of a hash, and by more the
    larger the corpus is: fewer than one in a million shares its key with another.
    """
    order = settings.order
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.coalesce(learn.cast("boolean"), F.lit(False)).alias("learn"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, batch in enumerate(slices(batches, "text", settings.block_bytes)):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(batch)
            yield pa.record_batch([pa.array([TaskContext.get().partitionId() << 32 | i]), pa.array([batch.nbytes]),
                                   pa.array([sink.getvalue().to_pybytes()])], ["block", "size", "texts"])
    blocks = freeze(map_batches(docs, gather, "block long, size long, texts binary"))
    size = blocks.agg(F.sum("size")).first()[0] or 0
    parts, bits = size // settings.part_bytes + 8, min(max(size.bit_length() + 20, 48), 64)

    def read(texts: bytes) -> tuple:
        batch = pa.ipc.open_stream(texts).read_next_batch()
        grams, place, starts = text_grams(batch.column("text").cast(pa.binary()).to_pylist(), order)
        return batch, place, starts, *number_grams(grams, place, bits)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in _rows(batches):
            batch, place, starts, words, longer, numbers = read(texts)
            learnt = np.repeat(batch.column("learn").to_numpy(zero_copy_only=False), np.diff(np.r_[starts, len(place)]))
            n = sum(np.bincount(row[learnt & (row >= 0)], minlength=len(words) + len(longer)) for row in numbers)
            rows = [(part, block, *a, *b) for part, (a, b) in enumerate(zip(
                _split(words, n[:len(words)], parts), _split(longer, n[len(words):], parts))) if a[0] or b[0]]
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(
                zip(*rows), [pa.int64()] * 2 + [pa.binary()] * 4)], ["part", "block", "words", "n", "longer", "longer_n"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in groupby(_rows(batches), lambda r: r[0]):
            _, block, words, n, longer, longer_n = zip(*rows)
            n, words, sums = _add_up(words, n)
            longer_n = _add_up(longer, longer_n)[0]
            word = (sums > 0) & (words != START)
            rest = [0] * (len(block) - 1)
            yield pa.record_batch([
                pa.array(block), pa.array([part] * len(block)), pa.array(n, pa.binary()), pa.array(longer_n, pa.binary()),
                pa.array([int(sums[word].sum()), *rest]), pa.array([int(word.sum()), *rest])],
                ["block", "part", "n", "longer_n", "tokens", "distinct"])
    asked = map_batches(blocks.select("block", "texts"), ask,
                        "part long, block long, words binary, n binary, longer binary, longer_n binary")
    answers = freeze(map_batches(asked.repartition(parts, "part").sortWithinPartitions("part"), answer,
                                 "block long, part long, n binary, longer_n binary, tokens long, distinct long"))
    tokens, distinct = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A block's texts have no part and come first.
        for _, rows in groupby(_rows(batches), lambda r: r[0]):
            texts = next(rows)[2]
            _, _, _, n, longer_n = zip(*rows)
            batch, place, starts, _, _, numbers = read(texts)
            n = np.concatenate([_unpack(x) for x in (*n, *longer_n) if x]).astype(np.int64)
            automaton = Automaton(numbers, place, n, tokens, distinct, settings.prior)
            sums = lambda values: pa.array(np.add.reduceat(np.where(place > 0, values, 0), starts))
            yield pa.record_batch([
                batch.column("doc_id"), pa.array(np.diff(np.r_[starts, len(place)]) - 1),
                sums(automaton.known[numbers[0]].astype(np.int64)), pa.array([tokens] * len(starts), pa.int64()),
                sums(automaton.alone[numbers[0]]), sums(automaton.walk())],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    both = blocks.select("block", F.lit(None).cast("long").alias("part"), "texts").unionByName(
        answers.drop("tokens", "distinct"), allowMissingColumns=True)
    return map_batches(both.repartition(parts, "block").sortWithinPartitions("block", "part"), walk,
                       "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
