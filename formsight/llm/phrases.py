"""Phrases whose words occur together far more often than apart.

Counting works in two steps, since most word sequences of a corpus are rare:

1. A sieve counts hashed sequences, shorter ones first, and looks at longer ones only
   where all their parts passed. Hashes can collide, so it may let a rare phrase pass,
   but never stops a frequent one.
2. The phrases that passed become double-array tries. Each task moves the states of all
   positions of its texts down the trie at once, one word per level, and counts the
   states it reaches. The sums over tasks are exact.

To spell the phrases, a sixteenth of the texts is read first, since frequent phrases are
nearly all in there. Where the sieve counted more than the phrases found so far explain,
all texts are read for the rest.

A trie holds at most ``max_phrases`` phrases. If more pass the sieve, they are counted in
several tries, one after another, so what is broadcast has a fixed bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from formsight.llm.common import map_batches, slices, whole_text
from formsight.llm.counts import count_keys
from formsight.llm.words import gram_hashes, mix, word_hashes
from formsight.runtime import freeze

# Marks that end a piece become line ends, and letters A-Z small.
_PLAIN = bytes.maketrans(b".,;:!?" + bytes(range(65, 91)), b"\n" * 6 + bytes(range(97, 123)))
_ALL = (1 << 64) - 1
# Slots of a trie that are tried at once for a node's children.
_WINDOW = 4096
# States whose counts travel together, as one array per task.
_SLICE = 4096
_PHRASE = "key long, sieve long, lang string, size int, words array<long>, phrase string"


@dataclass
class _Words:
    """The words of a batch of texts: hashes that differ by language, places and pieces."""
    row: bytes
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    piece: np.ndarray
    text: np.ndarray

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``size`` words from each position on, and whether one piece holds them."""
        hashes = gram_hashes(self.hashes, size)
        return hashes, self.piece[:len(hashes)] == self.piece[size - 1:][:len(hashes)]


def _split(batch: pa.RecordBatch) -> _Words:
    texts = [t.translate(_PLAIN) for t in batch.column("text").cast(pa.binary()).to_pylist()]
    hashes, text_ends = word_hashes(texts)
    row = b"\n".join([*texts, b""])
    letters = np.frombuffer(row, np.uint8)
    breaks = (letters >= 10) & (letters <= 13)
    edge = np.diff((~breaks & (letters != 32) & (letters != 9)).astype(np.int8), prepend=np.int8(0), append=np.int8(0))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    text = np.repeat(np.arange(len(texts)), np.diff(text_ends, prepend=0))
    langs = batch.column("code").to_numpy().astype(np.uint64)
    return _Words(row, mix(hashes ^ langs[text]), starts, ends, np.cumsum(breaks, dtype=np.int32)[starts], text)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _sieve(texts: DataFrame, sizes: list[int], min_count: int, ranges: int, part: int, passed: np.ndarray | None) -> DataFrame:
    """``key, n``: hashes, modulo ``ranges * 2 ** 32``, of word sequences that may occur ``min_count`` times.

    Only sequences whose parts of ``part`` words are all in ``passed`` are counted,
    or all sequences if that is None.
    """
    span = np.uint64(ranges << 32)

    def produce(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slices(batches, "text"):
            words = _split(batch)
            good = None if passed is None else _among(words.grams(part)[0] % span, passed)
            for size in sizes:
                hashes, whole = words.grams(size)
                for k in range(size - part + 1 if good is not None else 0):
                    whole = whole & good[k:k + len(whole)]
                yield hashes[whole] % span
    counted = count_keys(texts, produce, ranges, min_count - 1)
    return counted.where("key >= 0").select("key", "n")


def _collected(keys: DataFrame) -> np.ndarray:
    return np.sort(keys.select("key").toArrow().column(0).to_numpy().astype(np.uint64))


def _spell(texts: DataFrame, keys: np.ndarray, max_words: int, ranges: int) -> DataFrame:
    """The phrases of up to ``max_words`` words whose hashes are among ``keys``, each once."""
    span = np.uint64(ranges << 32)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for batch in slices(batches, "text"):
            words, langs, out = _split(batch), batch.column("lang"), []
            for size in range(1, max_words + 1):
                hashes, whole = words.grams(size)
                at = np.flatnonzero(whole & _among(hashes % span, keys))
                new, first = np.unique(hashes[at], return_index=True)
                fresh = ~_among(new, seen)
                for key, i in zip(new[fresh].astype(np.int64).tolist(), at[first[fresh]].tolist()):
                    text = b" ".join(words.row[words.starts[j]:words.ends[j]] for j in range(i, i + size))
                    out.append((key, int(np.uint64(key & _ALL) % span), langs[words.text[i]].as_py(), size,
                                words.hashes[i:i + size].astype(np.int64).tolist(), text.decode()))
            if out:
                columns = list(map(list, zip(*out)))
                seen = np.union1d(seen, np.array(columns[0], np.int64).astype(np.uint64))
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(columns, (
                        pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.list_(pa.int64()), pa.string()))],
                    ["key", "sieve", "lang", "size", "words", "phrase"])
    return map_batches(texts, spell, _PHRASE).dropDuplicates(["key"])


@dataclass
class Trie:
    """Double-array trie: from state s, symbol c leads to base[s] + c if check[base[s] + c] == s."""
    symbols: np.ndarray       # sorted word hashes; a word's symbol is its position
    base: np.ndarray
    check: np.ndarray
    keys: np.ndarray          # of the phrase that ends in each state

    @staticmethod
    def build(phrases: list[list[int]], keys: list[int]) -> "Trie":
        """Trie of phrases given as lists of word hashes; ``keys`` name them in the counts."""
        words = [np.array(p, np.int64).astype(np.uint64) for p in phrases]
        symbols = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]))
        names, children = {}, {(): set()}
        for hashes, key in zip(words, keys):
            path = tuple(np.searchsorted(symbols, hashes).tolist())
            names[path] = key
            for depth, symbol in enumerate(path):
                children.setdefault(path[:depth], set()).add(symbol)
        size = 4 * len(symbols) + 2 * _WINDOW
        base, check, name = np.zeros(size, np.int64), np.full(size, -1), np.zeros(size, np.int64)
        check[0] = -2
        free, places = 1, {(): 0}
        # By level, and the nodes with most children first, while there is most room.
        for path in sorted(children, key=lambda p: (len(p), -len(children[p]))):
            symbol = np.array(sorted(children[path]), np.int64)
            while free < len(check) and check[free] != -1:
                free += 1
            start, slots = free, np.zeros(0, np.int64)
            while len(symbol) and not len(slots):
                if start + _WINDOW + len(symbols) > len(check):
                    more = len(check)
                    base, check, name = (np.append(x, np.full(more, v)) for x, v in ((base, 0), (check, -1), (name, 0)))
                slots = start + np.flatnonzero(check[start:start + _WINDOW] == -1)
                for c in symbol[1:]:
                    slots = slots[check[slots - symbol[0] + c] == -1]
                start += _WINDOW
            if len(symbol):
                at = places.pop(path)
                base[at] = slots[0] - symbol[0]
                check[base[at] + symbol] = at
                for c in symbol.tolist():
                    places[(*path, c)] = int(base[at]) + c
                    name[base[at] + c] = names.get((*path, c), 0)
        used = int(np.flatnonzero(check != -1)[-1]) + 1
        return Trie(symbols, base[:used], check[:used], name[:used])

    def reached(self, hashes: np.ndarray, piece: np.ndarray, max_words: int) -> Iterator[np.ndarray]:
        """Per level, the states that the positions of a text reach with that many words."""
        symbol = np.searchsorted(self.symbols, hashes)
        symbol[~_among(hashes, self.symbols)] = -1
        at = np.arange(len(hashes))
        state = np.zeros(len(hashes), np.int64)
        for depth in range(max_words):
            inside = at + depth < len(hashes)
            at, state = at[inside], state[inside]
            known = (symbol[at + depth] >= 0) & (piece[at + depth] == piece[at])
            at, state = at[known], state[known]
            after = self.base[state] + symbol[at + depth]
            fits = (after >= 0) & (after < len(self.check))
            fits[fits] = self.check[after[fits]] == state[fits]
            at, state = at[fits], after[fits]
            yield state


def _count(texts: DataFrame, trie: Trie, max_words: int) -> DataFrame:
    """``key, n`` for every phrase of the trie that occurs, and for every language its number of words."""
    held = texts.sparkSession.sparkContext.broadcast(trie)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = held.value
        total, langs = np.zeros(len(trie.check), np.int64), {}
        for batch in slices(batches, "text"):
            words = _split(batch)
            states = np.concatenate(list(trie.reached(words.hashes, words.piece, max_words)))
            total += np.bincount(states, minlength=len(total))
            sizes = np.bincount(words.text, minlength=batch.num_rows)
            for code, n in zip(batch.column("code").to_pylist(), sizes.tolist()):
                langs[code] = langs.get(code, 0) + n
        starts = range(0, len(total), _SLICE)
        languages = np.array(list(langs.items()), np.int64)
        yield pa.record_batch([
            pa.array([-1, *(i // _SLICE for i in starts)], pa.int64()),
            pa.array([languages.tobytes(), *(total[i:i + _SLICE].astype(np.uint32).tobytes() for i in starts)], pa.binary())],
            ["slice", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sums, langs = held.value.keys, {}, {}
        for batch in batches:
            for i, counts in zip(*(column.to_pylist() for column in batch.columns)):
                if i < 0:
                    for code, n in np.frombuffer(counts, np.int64).reshape(-1, 2).tolist():
                        langs[code] = langs.get(code, 0) + n
                else:
                    sums[i] = sums.get(i, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
        for i, n in sums.items():
            named = keys[i * _SLICE:(i + 1) * _SLICE]
            met = (named != 0) & (n > 0)
            yield pa.record_batch([pa.array(named[met]), pa.array(n[met])], ["key", "n"])
        yield pa.record_batch([pa.array(list(langs), pa.int64()), pa.array(list(langs.values()), pa.int64())], ["key", "n"])

    sent = map_batches(texts, count, "slice long, counts binary")
    return map_batches(sent.repartition(len(trie.check) // _SLICE + 2, "slice"), add_up, "key long, n long")


def frequent_phrases(docs: DataFrame, min_count: int = 100, max_words: int = 5, max_phrases: int = 500_000,
                     ranges: int | None = None) -> DataFrame:
    """Every phrase of one to ``max_words`` words that occurs ``min_count`` times in a language.

    Takes ``text`` and ``lang`` (null: ``und``) and returns ``lang, phrase, size, a`` (its
    occurrences, overlaps included) and ``n`` (all words of the language). Words are
    separated by spaces and tabs; marks ``.,;:!?`` and line breaks end a piece, and no
    phrase spans two pieces. Letters A-Z count as a-z. A null text is empty, repeated
    rows count each, and other columns are ignored.
    """
    spark = docs.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(whole_text("text").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    texts = texts.withColumn("code", F.xxhash64("lang"))
    passed, part, sieved = None, 1, None
    for sizes in [[1], [2], list(range(3, max_words + 1))]:
        sizes = [size for size in sizes if size <= max_words]
        if not sizes:
            break
        found = _sieve(texts, sizes, min_count, ranges, part, passed)
        sieved = found if sieved is None else sieved.union(found)
        # Leaving longer sequences out early only saves work, so a set too large to send is not needed.
        passed = _collected(found) if found.count() <= 8 * max_phrases else None
        part = sizes[0]
    due, found = sieved.groupBy("key").agg(F.sum("n").alias("n")), None
    for share in (1 / 16, 1):
        some = texts if share == 1 else texts.where(F.rand(7) < share)
        tries = -(-due.count() // max_phrases)
        for i in range(tries if found is not None else max(tries, 1)):
            keys = _collected(due.where(F.pmod(F.xxhash64("key"), F.lit(tries)) == i))
            phrases = _spell(some, keys, max_words, ranges)
            phrases = freeze(phrases if found is None else phrases.join(found, "key", "left_anti"))
            spelled = phrases.select("words", "key").toArrow()
            trie = Trie.build(spelled.column("words").to_pylist(), spelled.column("key").to_pylist())
            counts = freeze(_count(texts, trie, max_words))
            more = phrases.join(counts.where(F.col("n") >= min_count).withColumnRenamed("n", "a"), "key")
            found = more if found is None else found.union(more)
        explained = found.groupBy(F.col("sieve").alias("key")).agg(F.sum("a").alias("a"))
        due = freeze(due.join(explained, "key", "left").where(
            F.col("n") - F.coalesce("a", F.lit(0)) >= min_count).select("key", "n"))
    # The last trie's counts hold the number of words per language, too.
    langs = texts.select("lang", F.col("code").alias("key")).distinct().join(counts, "key").select("lang", "n")
    return freeze(found.join(F.broadcast(langs), "lang").select("lang", "phrase", "size", "a", "n"))


def _part(first: int | str, size: int | str) -> str:
    """SQL for ``size`` words of a phrase from the given one (from 1) on."""
    return f"array_join(slice(split(phrase, ' '), {first}, {size}), ' ')"


def collocations(phrases: DataFrame, top: int = 2000, covered: int = 100) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    Takes the result of ``frequent_phrases``. A phrase is cut after each of its words in
    turn; with l and r as the counts of both sides, the cut scores floor(1000 a n / (l r)).
    Its lowest score counts, of the first such cut. Phrases inside a longer one that has
    at least ``covered`` percent of their occurrences are left out. Adds ``l, r, score``
    and ``rank``: by score, then by count, then by the phrase.
    """
    known = phrases.select("lang", "phrase", "a")
    several = phrases.where("size > 1")
    cuts = several.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"left": F.expr(_part(1, "k")), "right": F.expr(_part("k + 1", "size - k"))})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.toDF("lang", side, count), ["lang", side])
    score = F.expr("CAST(a AS DECIMAL(19)) * n * 1000 DIV (CAST(l AS DECIMAL(19)) * r)")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = (several.where("size > 2").withColumn("s", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
             .withColumn("i", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("s") + 1)))
             .select("lang", F.expr(_part("i", "s")).alias("phrase"), F.col("a").alias("longer"))
             .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    rows = freeze(best.join(inner, ["lang", "phrase"], "left")
                  .where(F.coalesce(F.col("longer") * 100 < F.col("a") * covered, F.lit(True)))
                  .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    # A first choice in groups of bounded size keeps a large language from one task.
    groups = rows.count() // 100_000 + 1
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rank = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(groups))).orderBy(*order))
    chosen = rows.withColumn("rank", rank).where(F.col("rank") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return chosen.withColumn("rank", rank).where(F.col("rank") <= top)
