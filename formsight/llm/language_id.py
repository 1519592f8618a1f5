"""Language identification with a string kernel.

Two texts are alike by the share of byte n-grams of several lengths that both
hold (a blended spectrum kernel on presence, not counts). A bounded sample of
labelled texts gives landmarks, whose n-grams form the vocabulary; the Nystroem
map turns kernel values with the landmarks into features, and one ridge
regression per language learns on them. Scoring a batch of texts is a presence
matrix times the folded weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formsight.llm.common import map_batches, slices, whole_text
from formsight.runtime import collect_bounded

#: Result for texts without a letter.
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass(frozen=True)
class Settings:
    """Sample sizes per language and the model's constants.

    The learning sample is bounded: ``per_language`` texts of each language,
    chosen by a hash of their id, of which ``landmarks`` serve as landmarks.
    """

    per_language: int = 400
    landmarks: int = 60
    longest: int = 3
    vocabulary: int = 20_000
    max_languages: int = 500
    ridge: float = 1e-3


def gram_codes(text: bytes | np.ndarray, longest: int = 3) -> list[np.ndarray]:
    """Codes of the n-grams at every place, one array per length; letters A-Z in lower case."""
    row = _LOWER[np.frombuffer(text, np.uint8)].astype(np.int32)
    out, code = [], row
    for n in range(1, longest + 1):
        if n > 1:
            code = code[:-1] << 8 | row[n - 1:]
        # Shorter n-grams share no code with longer ones unless a text holds NUL bytes.
        out.append(code)
    return out


class Model:
    """Vocabulary lookup and folded weights; ``predict`` gives a language and a score."""

    def __init__(self, languages: list[str], grams: np.ndarray, weights: np.ndarray, longest: int) -> None:
        self.languages, self.grams, self.weights, self.longest = languages, grams, weights, longest
        self.columns: np.ndarray | None = None

    def presence(self, texts: list[bytes]) -> np.ndarray:
        """One row per text: which n-grams of the vocabulary it holds."""
        if self.columns is None:
            self.columns = np.zeros(1 << 8 * self.longest, np.uint16)
            self.columns[self.grams] = np.arange(1, len(self.grams) + 1)
        out = np.zeros((len(texts), len(self.grams) + 1), np.float32)
        for row, text in zip(out, texts):
            for at in range(0, len(text), 1 << 20):  # long texts in overlapping parts
                for codes in gram_codes(text[at:at + (1 << 20) + self.longest - 1], self.longest):
                    row[self.columns[codes]] = 1
        return out[:, 1:]

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language and its score from 0 to 1 for each text."""
        seen = self.presence(texts)
        scale = np.sqrt(np.maximum(seen.sum(axis=1, keepdims=True), 1))
        values = seen @ self.weights / scale
        best = values.argmax(axis=1)
        # Regression targets are 0 and 1; the score is the best one's share after clipping.
        values = np.clip(values, 1e-6, 1)
        return best, values[np.arange(len(best)), best] / values.sum(axis=1)


def _sample(docs: DataFrame, settings: Settings) -> list:
    """Distinct n-grams of a bounded number of texts per language."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = (docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
            .select("doc_id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= settings.per_language))
    chosen = docs.select("doc_id", "text").join(F.broadcast(rows.select("doc_id", "lang", "place")), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            grams = [np.unique(np.concatenate(gram_codes(t, settings.longest))).astype("<i4").tobytes()
                     for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.record_batch([batch.column("lang"), batch.column("place"), pa.array(grams, pa.binary())],
                                  ["lang", "place", "grams"])
    grams = map_batches(chosen.select("text", "lang", "place"), run, "lang string, place int, grams binary")
    return collect_bounded(grams, settings.max_languages * settings.per_language, "language sample")


def fit(docs: DataFrame, settings: Settings = Settings()) -> Model | None:
    """Learn from ``docs`` (``doc_id``, ``text``, ``lang``); None if no text has a language."""
    rows = sorted(_sample(docs.select("doc_id", "text", F.col("lang").cast("string").alias("lang")), settings),
                  key=lambda r: (r["lang"], r["place"]))
    if not rows:
        return None
    languages = sorted({r["lang"] for r in rows})
    texts = [np.frombuffer(r["grams"], "<i4") for r in rows]
    marks = [i for i, r in enumerate(rows) if r["place"] <= settings.landmarks]
    grams, held = np.unique(np.concatenate([texts[i] for i in marks]), return_counts=True)
    # The n-grams that most landmarks hold; rare ones are mostly names and noise.
    common = np.sort(grams[np.argsort(-held, kind="stable")][:settings.vocabulary])
    seen = np.stack([np.isin(common, t) for t in texts]).astype(np.float32)
    seen /= np.sqrt(np.maximum(seen.sum(axis=1, keepdims=True), 1))
    landmarks = seen[marks]
    # Nystroem features: kernel with the landmarks times the inverse root of their own kernel.
    size, basis = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    keep = size > 1e-6 * size.max()
    root = basis[:, keep] / np.sqrt(size[keep])
    features = (seen @ landmarks.T) @ root
    lang = np.array([r["lang"] for r in rows])
    targets = (lang[:, None] == np.array(languages)[None, :]).astype(float)
    # Every language counts the same, however many texts it has in the sample.
    share = 1 / targets.sum(axis=0)[targets.argmax(axis=1)][:, None]
    ridge = settings.ridge * len(languages) * np.eye(features.shape[1])
    solved = np.linalg.solve(features.T @ (features * share) + ridge, features.T @ (targets * share))
    weights = landmarks.T @ (root @ solved)
    return Model(languages, common, weights.astype(np.float32), settings.longest)


def identify(docs: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to ``docs``; all its columns are kept.

    Texts that are null or hold no letter get ``und`` with score 0, as do all
    texts if there is no model.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    rows = docs.toDF(*names).select("*", whole_text(F.col(names[docs.columns.index(text)])).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            langs, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            known = [i for i, t in enumerate(texts) if model and _LETTER.search(t)]
            for start in range(0, len(known), 256):
                part = known[start:start + 256]
                best, score = model.predict([texts[i].encode() for i in part])
                scores[part] = score
                for i, b in zip(part, best):
                    langs[i] = model.languages[b]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(langs, pa.string()), pa.array(scores)], [*names, "lang_pred", "lang_score"])
    schema = ", ".join(f"{n} {f.dataType.simpleString()}" for n, f in zip(names, docs.schema))
    out = map_batches(rows, run, f"{schema}, lang_pred string, lang_score double")
    return out.toDF(*docs.columns, "lang_pred", "lang_score")


def keep_identified(docs: DataFrame, min_score: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose language is recognised, with their columns unchanged.

    The model learns from the ``lang`` column of ``docs`` itself. If that names no
    language to learn from, every text with a letter is kept.
    """
    model = fit(docs)
    if model is None:
        return docs.where(whole_text("text").rlike(r"\p{L}"))
    found = identify(docs, model)
    certain: Column = (F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= min_score)
    return found.where(certain).select(*docs.columns)
