"""Frequent phrases and their scores against plain counting."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from formsight.llm import phrases, queries
from formsight.runtime import read_table


def _plain(rows, min_count, max_words=5, top=2000):
    """The same phrases from one loop over all texts."""
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, max_words + 1):
                f.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    f = {k: v for k, v in f.items() if v >= min_count}
    longer = Counter()
    for (lang, p), a in f.items():
        for size in range(2, len(p)):
            for i in range(len(p) - size + 1):
                longer[lang, p[i:i + size]] = max(a, longer[lang, p[i:i + size]])
    out = {}
    for (lang, p), a in f.items():
        if len(p) > 1 and longer[lang, p] < a:
            cuts = [(1000 * a * n[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
    return [(lang, rank, p.decode(), -a, left, right, n[lang], -score) for lang, found in out.items()
            for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]


@pytest.mark.parametrize("max_phrases", [500_000, 40])
def test_equals_plain_counting(spark, max_phrases):
    """Made-up texts of few words, so that phrases overlap, repeat and tie."""
    draw = random.Random(5)
    gaps = [" ", " ", " ", " ", "  ", "\t", ". ", "\n", ",", "\x0b", "; ", " "]
    words = ["A", "a", "b", "B", "c", "d", "é", "É", "ça", "x-y", "\U0001F600", "(e)"]
    rows = [("".join(draw.choice(words) + draw.choice(gaps) for _ in range(draw.randrange(60))), draw.choice(["en", "de", None, "und"]))
            for _ in range(300)]
    rows += [(None, "en"), ("", None), ("...", "fr"), ("a a a a a a " * 2000, "es")] + [("one two three", "en")] * 30
    docs = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], "text string, lang string, n int, phrase string")
    found = phrases.frequent_phrases(docs.repartition(3), min_count=20, max_phrases=max_phrases)
    for top in (2000, 7):
        result = phrases.collocations(found, top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()
        assert sorted(map(tuple, result)) == sorted(_plain(rows, 20, top=top))


def test_documents(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    rows = read_table(spark, tables, "documents").select("text", "lang").collect()
    assert sorted(map(tuple, queries.document_phrases(spark, tables).collect())) == sorted(_plain(map(tuple, rows), 100))


def test_no_documents(spark):
    for rows in ([], [(None, "en")], [("rare words", "en")]):
        found = phrases.frequent_phrases(spark.createDataFrame(rows, "text string, lang string"))
        assert phrases.collocations(found).count() == 0
