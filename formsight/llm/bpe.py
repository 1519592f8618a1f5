"""Byte-level BPE encoding and decoding with a pair occurrence index.

The distinct pieces of many texts are encoded together: an index maps each pair
of neighbouring symbols to all places where it occurs, and the merge rules are
applied in ascending rank, each to all of its places at once. A merge changes
the pairs around it, which are added to the lists of their own rules.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from formsight.llm.common import map_batches, slices

#: How the vocabulary's texts were split into pieces before merges were learnt.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

#: Pieces whose ids are remembered, and pieces encoded together.
MAX_KNOWN, MAX_TOGETHER = 400_000, 50_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class ByteBPE:
    """A byte-level vocabulary: ``encode`` and ``decode`` whole texts."""

    def __init__(self, vocabulary: str) -> None:
        """``vocabulary`` is the content of a tokenizer file in JSON."""
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        symbols = byte_symbols()
        as_byte = {c: b for b, c in enumerate(symbols)}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        #: (left id, right id) as one number -> (rank, merged id)
        self.rules = {ids[a] << 32 | ids[b]: (rank, ids[a + b]) for rank, (a, b) in enumerate(merges)}
        self.pairs = list(self.rules)
        self.first = [ids[c] for c in symbols]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes = {i: bytes(as_byte[c] for c in s) for s, i in ids.items() if s not in special}
        self.bytes |= {i: s.encode() for s, i in special.items()}
        self.special = {s: array("I", [i]).tobytes() for s, i in special.items()}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.pieces = regex.compile(PIECES)
        self.known: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """Pieces of a text; special tokens are pieces of their own."""
        if not self.at_special or not self.at_special.search(text):
            return self.pieces.findall(text)
        return [p for part in self.at_special.split(text)
                for p in ([part] if part in self.special else self.pieces.findall(part))]

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces and remember their ids."""
        if len(self.known) + len(pieces) > MAX_KNOWN:
            self.known.clear()
        new = list(pieces)
        for start in range(0, len(new), MAX_TOGETHER):
            part = new[start:start + MAX_TOGETHER]
            self.known.update(zip(part, self.merge([p.encode() for p in part])))
        self.known.update(self.special)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, as packed unsigned 32-bit numbers."""
        first, rules = self.first, self.rules
        # Symbols of all pieces in one row; -1 stands between pieces and for merged places.
        symbol, ends = array("q", [-1]), []
        for piece in pieces:
            symbol.extend([first[b] for b in piece])
            symbol.append(-1)
            ends.append(len(symbol) - 1)
        before, after = array("l", range(-1, len(symbol) - 1)), array("l", range(1, len(symbol) + 1))
        places: dict[int, list[int]] = {}
        row = np.frombuffer(symbol, np.int64)
        keys = row[:-1] << 32 | row[1:]
        whole = np.flatnonzero((row[:-1] >= 0) & (row[1:] >= 0))
        order = whole[np.argsort(keys[whole], kind="stable")]
        found, starts = np.unique(keys[order], return_index=True)
        for key, at in zip(found.tolist(), np.split(order, starts[1:]) if len(found) else []):
            if key in rules:
                places[key] = at.tolist()
        del row
        active = [rules[key][0] for key in places]
        heapq.heapify(active)
        while active:
            pair = self.pairs[heapq.heappop(active)]
            left, right, merged = pair >> 32, pair & 0xFFFFFFFF, rules[pair][1]
            touched = places.pop(pair)
            touched.sort()
            for i in touched:
                j = after[i]
                if symbol[i] != left or symbol[j] != right:
                    continue  # an earlier merge took one of the two
                symbol[i], symbol[j] = merged, -1
                k = after[i] = after[j]
                before[k] = i
                h = before[i]
                for at, key in ((h, symbol[h] << 32 | merged), (i, merged << 32 | symbol[k])):
                    if key in rules:
                        if key in places:
                            places[key].append(at)
                        else:
                            places[key] = [at]
                            heapq.heappush(active, rules[key][0])
        row, out, start = np.frombuffer(symbol, np.int64), [], 1
        kept = np.cumsum(row >= 0)
        packed = row[row >= 0].astype("<u4").tobytes()
        for end in ends:
            out.append(packed[4 * int(kept[start - 1]):4 * int(kept[end])])
            start = end + 1
        return out

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text, as packed unsigned 32-bit numbers."""
        split = [self.split(t) for t in texts]
        pieces = {p for s in split for p in s}
        if new := pieces - self.known.keys():
            self.learn(pieces if len(self.known) + len(new) > MAX_KNOWN else new)
        for s in split:
            yield b"".join(map(self.known.__getitem__, s))

    def decode(self, ids: list[int]) -> str:
        """The text of ids, special tokens included; broken UTF-8 becomes replacement characters."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


_LOADED: dict[str, ByteBPE] = {}


def loaded(vocabulary: str) -> ByteBPE:
    """The vocabulary's codec, kept by each Python worker."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _LOADED:
        _LOADED[key] = ByteBPE(vocabulary)
    return _LOADED[key]


def encode_texts(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` (array of long) and ``decoded`` of every whole text; null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = loaded(vocabulary)
        for batch in slices(batches, "text"):
            ids = [np.frombuffer(x, "<u4") for x in codec.encode(
                [t or "" for t in batch.column("text").to_pylist()])]
            ends = np.cumsum([0, *map(len, ids)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).astype(np.int64)))
            yield pa.record_batch([batch.column("doc_id"), lists, pa.array(
                [codec.decode(x.tolist()) for x in ids], pa.string())], ["doc_id", "ids", "decoded"])
    rows = docs.selectExpr(f"`{doc_id}` AS doc_id", f"CAST(`{text}` AS STRING) AS text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, run, f"doc_id {kind}, ids array<bigint>, decoded string")
