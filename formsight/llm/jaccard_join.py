"""Exact Jaccard similarity join over word n-grams, by a size-aware heavy-light search.

Each text is the set of its distinct n-grams. Elements are ordered from rare to
frequent; two sets that are similar enough share one of their first elements,
and in fact several of a slightly longer beginning. Small sets enumerate the
pairs of elements of that beginning and meet where a pair is equal; large sets
scan the inverted lists of single elements. The size between the two is chosen
by estimated cost.

Elements in more than ``common`` texts are frequent and get no list of partners.
Two texts that share frequent elements only must consist mostly of them. Such
texts are grouped by their frequent part, and then by the text that owns an
element they share. A group is compared with its owner first, and only what stays
apart is compared with the rest, in blocks that return links and not pairs.
All candidates are checked on their whole sets. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsight.llm.common import map_batches, slices, small_side
from formsight.llm.counts import count_keys, most_frequent
from formsight.llm.words import gram_hashes, mix, word_hashes
from formsight.operators.ordinal import with_ordinal
from formsight.runtime import freeze


@dataclass(frozen=True)
class Join:
    """Words per n-gram and the least similarity, as a fraction ``num / den``.

    Groups of near copies are compared in blocks of about ``block_rows`` texts or
    ``block_elements`` elements.
    """

    words: int = 5
    num: int = 3
    den: int = 4
    common: int = 16
    max_frequent: int = 2_000_000
    block_rows: int = 1_000
    block_elements: int = 500_000

    def least(self, size: int) -> int:
        """Elements that a set of this size shares with any similar set, at least."""
        return -(-size * self.num // self.den)


def sets_of(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a shorter text is one n-gram, one without words none."""
    hashes, ends = word_hashes(texts)
    grams, out, start = gram_hashes(hashes, words), [], 0
    for end in ends.tolist():
        if end - start >= words:
            found = np.unique(grams[start:end - words + 1])
        elif end > start:
            found = mix(gram_hashes(hashes[start:end], end - start) + np.uint64(end - start))
        else:
            found = grams[:0]
        out.append(found)
        start = end
    return out


def _map_sets(docs: DataFrame, words: int, function: Callable[[np.ndarray, list[np.ndarray]], dict], schema: str,
              ) -> DataFrame:
    """Apply ``function`` to the ids and sets of slices of ``docs`` (``id``, ``text``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1_000_000):
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_pydict(function(batch.column("id").to_numpy(), sets_of(texts, words)))
    return map_batches(docs, run, schema)


def _keys(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each whole set."""
    a = [int(np.sum(mix(s), dtype=np.uint64)) for s in sets]
    b = [int(np.sum(mix(s ^ np.uint64(0x5555555555555555)), dtype=np.uint64)) for s in sets]
    return np.array(a, np.uint64).view(np.int64), np.array(b, np.uint64).view(np.int64)


def _frequent(docs: DataFrame, join: Join, total: int) -> tuple[np.ndarray, np.ndarray, int, float]:
    """Elements in over ``common`` texts (as leading bits, sorted), their counts, the
    number of bits dropped, and the mean number of partners of the others.

    At most ``max_frequent`` elements are shared with all tasks; the limit rises
    if more would pass.
    """
    bits = max(4, int(total // 1_000_000).bit_length())

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        seen = set()
        for batch in slices(batches, "text", 1_000_000):
            for s in sets_of([t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()], join.words):
                key = int(np.sum(mix(s), dtype=np.uint64))
                if key not in seen:  # an exact copy adds nothing
                    seen.add(key)
                    yield s >> np.uint64(32 - bits)
    found = count_keys(docs.select("text"), elements, 2 ** bits, join.common)
    rare = found.where("key < 0").agg(F.sum("n"), F.sum("pairs")).first()
    rows = most_frequent(found.where("key >= 0"), join.max_frequent)[0].select("key", "n").toPandas().sort_values("key")
    return (rows["key"].to_numpy(np.int64), rows["n"].to_numpy(np.int64), 32 - bits,
            (rare[1] or 0) / max(rare[0] or 0, 1))


def small_size(partners: float, join: Join, pair_cost: float = 30.0) -> int:
    """Largest size at which enumerating pairs of elements costs less than scanning lists.

    A set of size s has p = s - least(s) + 1 list entries, each met by ``partners``
    others on average; a candidate costs ``pair_cost`` times as much as an entry.
    Its beginning one longer has (p + 1) * p / 2 pairs.
    """
    size = 2
    while (size + 1 - join.least(size + 1) + 2) / 2 <= 1 + pair_cost * partners and size < 200:
        size += 1
    return size


def _beginnings(docs: DataFrame, join: Join, frequent: tuple[np.ndarray, np.ndarray, int], small: int,
                ) -> tuple[DataFrame, DataFrame]:
    """Two tables: meeting points of texts through rare elements, and of mostly frequent texts."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def ordered(sets: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rare elements by hash and frequent ones by count, for each set."""
        elements, counts, shift = shared.value
        every = np.concatenate(sets) if sets else np.empty(0, np.uint64)
        lead = (every >> np.uint64(shift)).astype(np.int64)
        at = np.minimum(np.searchsorted(elements, lead), max(len(elements) - 1, 0))
        often = elements[at] == lead if len(elements) else np.zeros(len(every), bool)
        start = 0
        for s in sets:
            mask = often[start:start + len(s)]
            held = s[mask]
            if len(held):
                held = held[np.lexsort((held, counts[at[start:start + len(s)][mask]]))]
            yield s[~mask], held
            start += len(s)

    def rare(ids: np.ndarray, sets: list[np.ndarray]) -> dict:
        points, owners, sizes, hidden = [], [], [], []
        def add(values: np.ndarray, owner: int, size: int, left_out: int = 0) -> None:
            points.append(values)
            owners.append(np.full(len(values), owner))
            sizes.append(np.full(len(values), size, np.int32))
            hidden.append(np.full(len(values), left_out, np.int32))
        seen = set()
        for i, s, (light, heavy) in zip(ids.tolist(), sets, ordered(sets)):
            size, key = len(s), int(np.sum(mix(s), dtype=np.uint64))
            if size < 2 or key in seen:
                continue
            seen.add(key)
            first = size - join.least(size) + 1
            if size <= small:
                row = np.concatenate([light, heavy])[:first + 1]
                a, b = np.triu_indices(len(row), 1)
                use = a < len(light)
                add(mix(row[a[use]] * np.uint64(3) + row[b[use]]), i, -size)
            if size * join.den > small * join.num:
                add(light[:first], i, size, max(first - len(light), 0))
        cat = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
        return {"point": cat(points, np.uint64).view(np.int64), "id": cat(owners, np.int64),
                "size": cat(sizes, np.int32), "hidden": cat(hidden, np.int32)}

    def often(ids: np.ndarray, sets: list[np.ndarray]) -> dict:
        out = {"id": [], "size": [], "held": [], "part": [], "points": []}
        for i, s, (light, heavy) in zip(ids.tolist(), sets, ordered(sets)):
            first = len(s) - join.least(len(s)) + 1
            if len(s) > 1 and len(light) < first:
                values = (i, len(s), len(heavy), int(np.sum(mix(heavy), dtype=np.uint64)) - (1 << 63),
                          heavy[:first - len(light)].view(np.int64))
                for column, value in zip(out.values(), values):
                    column.append(value)
        return {"id": pa.array(out["id"], pa.int64()), "size": pa.array(out["size"], pa.int32()),
                "held": pa.array(out["held"], pa.int32()), "part": pa.array(out["part"], pa.int64()),
                "points": pa.array(out["points"], pa.list_(pa.int64()))}
    return (_map_sets(docs, join.words, rare, "point long, id long, size int, hidden int"),
            _map_sets(docs, join.words, often, "id long, size int, held int, part long, points array<long>"))


def _needed(x: np.ndarray, y: np.ndarray, join: Join) -> np.ndarray:
    """Elements that the beginnings of similar sets of these sizes have in common, at least.

    What two sets share beyond the shorter-reaching beginning is less than
    ``least`` of its size, so the rest of the required overlap lies before it.
    """
    overlap = -(-(x + y) * join.num // (join.num + join.den))
    return np.maximum(overlap + 1 - (-(-np.maximum(x, y) * join.num // join.den)), 1)


def _meet(points: DataFrame, join: Join) -> DataFrame:
    """Pairs ``a < b`` of texts of fitting sizes that share enough meeting points.

    A negative size marks a pair of elements of a small set, one of which is enough.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.int64)] * 4
        for batch in batches:
            point, owner, size, hidden = (np.concatenate([r, batch.column(n).to_numpy().astype(np.int64)])
                                          for r, n in zip(rest, ("point", "id", "size", "hidden")))
            found, step = [], 1
            while len(i := np.flatnonzero(point[step:] == point[:-step])):
                x, y = np.abs(size[i]), np.abs(size[i + step])
                i = i[(np.minimum(x, y) * join.den >= np.maximum(x, y) * join.num) & (owner[i] != owner[i + step])]
                j, step = i + step, step + 1
                need = _needed(np.abs(size[i]), np.abs(size[j]), join) - np.minimum(hidden[i], hidden[j])
                found.append(np.stack([np.minimum(owner[i], owner[j]), np.maximum(owner[i], owner[j]),
                                       np.where(size[i] < 0, 1, need)]))
            last = int(np.searchsorted(point, point[-1])) if len(point) else 0
            rest = [x[last:] for x in (point, owner, size, hidden)]
            if found:
                rows, n = np.unique(np.concatenate(found, axis=1), axis=1, return_counts=True)
                yield pa.record_batch([*map(pa.array, rows), pa.array(n)], ["a", "b", "need", "n"])
    dealt = points.repartition("point").sortWithinPartitions("point")
    met = map_batches(dealt, run, "a long, b long, need long, n long").groupBy("a", "b", "need").agg(F.sum("n").alias("n"))
    return met.where("n >= need").select("a", "b").distinct()


def _without_copies(pairs: DataFrame, copies: DataFrame) -> DataFrame:
    """Pairs of texts with exact copies replaced by the one that stands for them."""
    first, second = copies.toDF("a", "first"), copies.toDF("b", "second")
    pairs = pairs.join(first, "a", "left").join(second, "b", "left").select(
        F.coalesce("first", "a").alias("a"), F.coalesce("second", "b").alias("b"))
    return pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _whole_sets(docs: DataFrame, join: Join) -> DataFrame:
    """``id`` and packed sorted ``elements`` of every text."""
    return _map_sets(docs, join.words, lambda ids, sets: {
        "id": pa.array(ids), "elements": pa.array([s.tobytes() for s in sets], pa.binary())}, "id long, elements binary")


def _similar(pairs: DataFrame, docs: DataFrame, join: Join) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    pairs = freeze(pairs)
    ids = small_side(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), 1_000_000)
    sets = freeze(_whole_sets(docs.join(ids, "id", "left_semi"), join))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                if len(x) > len(y):
                    x, y = y, x
                both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                keep.append(both * join.den >= join.num * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    joined = (pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y"))
    return map_batches(joined, run, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every node of undirected ``edges`` (``a``, ``b``).

    Every node is linked to the smallest node around it, alternately from its
    larger and its smaller neighbours, until all hang on their smallest node.
    """
    edges = freeze(edges.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").where("a != b").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.toDF("id", "component").union(
                edges.select(F.col("b").alias("id"), F.col("b")).distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        small = edges.join(least, "a")
        edges = freeze(small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", "m"))
                       .where("a != b").distinct())


def _block_links(members: DataFrame, sets: DataFrame, join: Join) -> DataFrame:
    """Links between the rows of each ``group`` marked ``left`` and all rows of the group.

    ``members`` has ``group``, ``id``, ``size`` and ``left``. Both sides of a group are
    dealt to blocks, and every two blocks are compared in one matrix product. A block pair returns at most one row
    per text, its smallest partner by any chain of links found there.
    """
    blocks = lambda use: F.ceil(F.greatest(
        F.sum(F.when(use, F.col("size"))) / join.block_elements, F.count(F.when(use, 1)) / join.block_rows))
    sides = small_side(members.groupBy("group").agg(
        blocks(F.col("left")).alias("lefts"), blocks(F.lit(True)).alias("rights"), F.count("*").alias("n"))
        .where("lefts > 0 AND n > 1").drop("n"), 1_000_000)
    dealt = members.join(sides, "group")
    part = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    cells = (dealt.where("left").select("group", "id", "left", part("lefts").alias("i"), every("rights").alias("j"))
             .union(dealt.select("group", "id", F.lit(False), every("lefts"), part("rights"))))

    def compare(table: pa.Table) -> pa.Table:
        left, ids = (table.column(n).to_numpy() for n in ("left", "id"))
        found = [np.frombuffer(v, np.uint64) for v in table.column("elements").to_pylist()]
        size = np.array([len(s) for s in found], np.int64)
        _, code, n = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
        code, row = np.where(n > 1, np.cumsum(n > 1) - 1, -1)[code], np.repeat(np.arange(len(found)), size)
        order = np.argsort(code, kind="stable")
        code, row = code[order], row[order]
        both = np.zeros((left.sum(), (~left).sum()), np.int64)
        for start in range(0, int(code[-1]) + 1, 4096):
            low, high = np.searchsorted(code, (start, start + 4096))
            grid = np.zeros((len(found), 4096), np.float32)
            grid[row[low:high], code[low:high] - start] = 1
            both += (grid[left] @ grid[~left].T).astype(np.int64)
        linked = both * join.den >= join.num * (size[left][:, None] + size[~left] - both)
        least, before = ids.copy(), None
        while before is None or (least != before).any():
            before = least.copy()
            for here, there, links in ((left, ~left, linked), (~left, left, linked.T)):
                if there.any():
                    around = np.where(links, least[there], np.iinfo(np.int64).max).min(axis=1)
                    least[here] = np.minimum(least[here], around)
        return pa.table({"a": ids[least != ids], "b": least[least != ids]})
    return cells.join(sets, "id").groupBy("group", "i", "j").applyInArrow(compare, "a long, b long").distinct()


def _frequent_links(texts: DataFrame, docs: DataFrame, join: Join, known: DataFrame) -> DataFrame:
    """Links among texts that consist mostly of frequent elements and may share no rare one.

    Texts with the same frequent part of h elements and sizes s and t are similar
    if h is at least the required share of s + t - h, so each is compared with the
    smallest text of its part. A text similar to any text of another part is
    also similar to the smallest one there, so only those and the unlinked go on.

    Each element belongs to one of its texts, the one with the fewest rare elements,
    which in a family of near copies is close to the original. Texts that share an
    element meet in the group of its owner. They are compared with the owner first;
    then those that this has not linked to it, with the whole group.
    """
    texts = freeze(texts)
    smallest = texts.groupBy("part").agg(F.min(F.struct("size", "id")).alias("least"))
    texts = texts.join(smallest, "part").withColumn(
        "linked", F.expr(f"{join.den} * held >= {join.num} * (size + least.size - held)"))
    inside = texts.where("linked AND id != least.id").select(F.col("id").alias("a"), F.col("least.id").alias("b"))
    active = freeze(texts.where("id = least.id OR NOT linked").select(
        "id", "size", (F.col("size") - F.col("held")).alias("rare"), F.explode("points").alias("point")))
    owners = active.groupBy("point").agg(F.min(F.struct("rare", "id")).alias("owner"))
    owners = small_side(owners.select("point", F.col("owner.id").alias("group")), 1_000_000)
    members = freeze(active.join(owners, "point").select("group", "id", "size").distinct())
    ids = small_side(members.select("id").distinct(), 1_000_000)
    sets = freeze(_whole_sets(docs.join(ids, "id", "left_semi").distinct(), join))

    links = freeze(known.union(inside).union(_block_links(members.withColumn("left", F.expr("id = group")), sets, join)))
    members = freeze(members.join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id")))
    home = small_side(members.where("id = group").select("group", F.col("component").alias("home")), 1_000_000)
    members = members.join(home, "group").withColumn("left", F.expr("component != home"))
    return links.union(_block_links(members, sets, join))


def link_texts(docs: DataFrame, join: Join = Join(), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every text.

    Two texts are linked if their sets' intersection is at least ``num / den`` of
    their union; ``component_id`` is the smallest id reachable by links. Letters
    A-Z count as a-z. Null texts and texts without words have an empty set and no
    links. Ids are whole numbers; rows without one are left out, and rows that
    share one count as one text if their texts are equal.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    docs = docs.where("id IS NOT NULL")

    def whole(ids: np.ndarray, sets: list[np.ndarray]) -> dict:
        a, b = _keys(sets)
        return {"id": ids, "n": np.array([len(s) for s in sets], np.int64), "x": a, "y": b}
    sizes = freeze(_map_sets(docs, join.words, whole, "id long, n long, x long, y long"))
    # Exact copies: the smallest id stands for all.
    copies = sizes.where("n > 0").groupBy("x", "y", "n").agg(F.min("id").alias("b"), F.count("*").alias("c"))
    copies = freeze(sizes.join(copies.where("c > 1"), ["x", "y", "n"]).where("id != b")
                    .select(F.col("id").alias("a"), "b").distinct())
    total = sizes.agg(F.sum("n")).first()[0] or 0
    *frequent, partners = _frequent(docs, join, total)
    rare, often = _beginnings(docs, join, tuple(frequent), small_size(partners, join))
    links = freeze(copies.union(_similar(_without_copies(_meet(rare, join), copies), docs, join)))
    if len(frequent[0]):
        links = _frequent_links(often, docs, join, links)
    found = components(links)
    return sizes.join(found, "id", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def keep_one_per_group(docs: DataFrame, join: Join = Join()) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the smallest ``doc_id`` stays.

    Rows with the same id and text are reduced to one; different texts under one
    id are compared like those of different ids. Rows without an id all stay.
    """
    found = freeze(link_texts(docs, join))
    if not found.groupBy("doc_id").count().where("count > 1").isEmpty():
        rows = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id", "text"])
        rows = with_ordinal(rows, [F.col("doc_id").cast("long"), "text"], "_place").df
        found = freeze(link_texts(rows, join, "_place")).where("doc_id != component_id")
        extra = small_side(found.select(F.col("doc_id").alias("_place")), 1_000_000)
        return rows.join(extra, "_place", "left_anti").select(*docs.columns).union(docs.where("doc_id IS NULL"))
    extra = small_side(found.where("doc_id != component_id").select("doc_id"), 1_000_000)
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
