"""The corpus operators on small tables, against plain versions of the same rules."""

from __future__ import annotations

import collections
import itertools
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from formsight.llm import (bpe, chat, jaccard_join, language_id, lm_scoring, packing, page_text, pii, quality,
                           vector_search)

WORD = r"[^\x20\x09-\x0D]+"
# Made up for the tests: odd, empty, repeated and very long texts.
TEXTS = ["a b c a b c", "", None, " \t\n", "one line\none line\n\nlast", "x" * 5000, "a b c a b c", "# $ | é", "w " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    # "measures" and "id" clash with names that the operators use themselves.
    rows = [(i, t, "en" if i % 2 else None, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, measures string")


def vocabulary(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def test_text_measures(docs):
    got = {r["doc_id"]: r["m"] for r in quality.measure_texts(docs.drop("measures")).select(
        "doc_id", F.col("measures").alias("m")).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall(WORD, text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(covered))


def test_binomial_tail_is_exact(spark):
    cases = [(0, 500, 0.01), (3, 1000, 0.01), (40, 10_000, 0.005), (9, 1000, 0.01)]
    for k, n, p in cases:
        want = sum(math.comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1))
        got = spark.range(1).select(quality.binomial_tail(F.lit(k), F.lit(n), p)).first()[0]
        assert got == pytest.approx(want, rel=1e-6)


def test_cutoffs_spare_good_documents(spark):
    good = " ".join(f"word{i}" for i in range(60))
    bad = " ".join(f"word{i}###" for i in range(60))
    rows = [(i, bad if i % 10 == 0 else good, "en", int(i % 10 != 0)) for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    kept = quality.keep_good_documents(table.drop("quality"), table.select("doc_id", "quality"))
    assert kept.columns == ["doc_id", "text", "lang"]
    assert kept.count() == 3600 and kept.where("doc_id % 10 = 0").isEmpty()


def test_pseudonyms(spark):
    # Made-up personal data; the second card number fails its check digit.
    text = ("call +1 (212) 555-0100, card 4111111111111111 not 4111111111111112, from 10.1.2.3 on 2024-02-29 "
            "or 1.2.3.4.5, mail éa.b@mail.example.com, token \"04dbebab91ab85687d33eeaaf9ac699e1188f962\".")
    frame = spark.createDataFrame([(1, text, "k"), (2, text, "k"), (3, None, "k"), (4, "", None)],
                                  "doc_id long, text string, _text string")
    rows = pii.pseudonymize(frame, "secret", count="n").orderBy("doc_id").collect()
    assert rows[0]["text"] == rows[1]["text"] and rows[0]["n"] == 6
    assert rows[2]["text"] is None and rows[3]["text"] == "" and rows[0]["_text"] == "k"
    assert re.sub(r"\d", "9", rows[0]["text"].split(", from")[0]) == re.sub(r"\d", "9", text.split(", from")[0])
    assert "4111111111111112" in rows[0]["text"] and "1.2.3.4.5" in rows[0]["text"]
    for value in ("555-0100", "4111111111111111 ", "10.1.2.3", "2024-02-29", "@mail.example", "04dbebab"):
        assert value not in rows[0]["text"]


def test_the_key_is_random_unless_set(spark):
    assert pii.session_key(spark) != pii.session_key(spark)
    spark.conf.set("spark.formsight.pseudonym.key", "made up for the test")
    try:
        assert pii.session_key(spark) == "made up for the test"
    finally:
        spark.conf.unset("spark.formsight.pseudonym.key")


def test_pseudonyms_of_accounts_and_short_dates(spark):
    # Made-up personal data and published sample account numbers; the last three values are invalid.
    values = ["3/14/2024", "1.5.1990", "2024-3-1", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "123-45-6789",
              "DE88 3704 0044 0532 0130 00", "666-45-6789", "31.2.2024"]
    rows = spark.createDataFrame([(i, f"see {v}, 100") for i, v in enumerate(values)], "doc_id long, text string")
    once = pii.pseudonymize(rows, "secret", count="n").orderBy("doc_id").collect()
    assert [r["n"] for r in once] == [1] * 6 + [0] * 3
    new = [r["text"][4:-5] for r in once]
    assert not set(new[:6]) & set(values) and new[6:] == values[6:]
    assert re.fullmatch(r"\d{1,2}/\d{1,2}/20\d\d", new[0]) and re.fullmatch(r"\d{1,2}\.\d{1,2}\.19\d\d", new[1])
    for old, account in zip(values[3:5], new[3:5]):
        assert re.sub(r"\d", "9", account) == re.sub(r"\d", "9", old)
        plain = account.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    assert re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", new[5])


def test_equal_values_get_equal_pseudonyms_in_every_spelling(spark):
    # Made-up personal data: numbers, addresses and names reserved for examples.
    same = [["+1 (212) 555-0100", "212 555 0100", "2125550100", "212-555-0100"],
            ["+44 20 7946 0958", "0044 20 7946 0958", "020 7946 0958"],
            ["03-14-2024", "3/14/2024", "2024/03/14", "14/03/24"],
            ["2001:db8::1", "2001:0DB8:0:0:0:0:0:1"], ["jo@b\u00fccher.example", "Jo@B\u00fccher.example"]]
    other = ["30/30/24", "version 1.2.34", "std::face::add", "1700000000", "id=2125550100", "12:30:45", "2001:db8"]
    values = [v for group in same for v in group] + other
    rows = spark.createDataFrame([(i, f"see {v}, thanks") for i, v in enumerate(values)], "doc_id long, text string")
    new = [r["text"][4:-8] for r in pii.pseudonymize(rows, "secret").orderBy("doc_id").collect()]
    assert new[-len(other):] == other and not set(new[:-len(other)]) & set(values)
    digits = [re.sub(r"\D", "", x)[-10:] for x in new]
    assert len(set(digits[:4])) == 1 and len(set(digits[4:7])) == 1
    dates = [tuple(map(int, re.split(r"\D", x))) for x in new[7:11]]
    assert {(m, d, y % 100) for m, d, y in dates[:2]} | {(dates[2][1], dates[2][2], dates[2][0] % 100)} == {
        (dates[3][1], dates[3][0], dates[3][2])}
    assert new[11] == new[12] and new[13] == new[14]


def test_permutation_is_one_to_one(spark):
    out = spark.range(1000).select(pii.permute_digits(F.lpad(F.col("id").cast("string"), 3, "0"), "k", "x").alias("d"))
    assert {r["d"] for r in out.collect()} == {f"{i:03d}" for i in range(1000)}


def test_conversations_read_back(spark):
    # Made-up turns that hold the template's own marks.
    texts = ["\\### a: </turn>\n b\\", "", None, "<</turn>", "##### x: y\\\\"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)] + [(2, 0, "odd: role", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(table).withColumn("back", chat.read_turns(F.col("formatted")))
    got = {r["conv_id"]: r for r in out.collect()}
    assert [(t["role"], t["text"]) for t in got[1]["back"]] == [(r[2], r[3] or "") for r in rows[:-1]]
    assert got[1]["broken_turn"] is None and got[2]["broken_turn"] == 1
    assert [(t["role"], t["text"]) for t in got[2]["back"]] == [("odd: role", "x")]


def test_token_ids_equal_the_library():
    random.seed(1)
    letters = "aab  \n\t'stA.,09²éß漢😀́\u0085\x1c<|endoftext|>" + "İΣ"
    texts = ["".join(random.choices(letters, k=random.randrange(50))) for _ in range(500)] + ["", "a<|endoftext|> b", "a" * 99]
    # The packing tokenizer puts "|" between words.
    texts += ["|", " | ", "a|b c", "||", "\u0301x |y"]
    for name, codec, source in (("byte_bpe_50k.json", bpe.ByteBPE, texts),
                                ("word_bpe_49k.json", packing.WordTokenizer, [t.encode() for t in texts])):
        content = vocabulary(name)
        want = Tokenizer.from_str(content).encode_batch(texts, add_special_tokens=False)
        assert [np.frombuffer(x, "<u4").tolist() for x in codec(content).encode(source)] == [e.ids for e in want]


def test_packing(docs):
    pieces = packing.token_pieces(docs, vocabulary("word_bpe_49k.json"), max_tokens=1000)
    rows = packing.pack(pieces, packing.Capacity(tokens=1000)).collect()
    places = collections.defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for held in places.values():
        held.sort()
        assert [o for o, _ in held] == [0, *itertools.accumulate(n for _, n in held)][:-1]
        assert sum(n for _, n in held) <= 1000
    assert {r["doc_id"] for r in rows} == set(range(len(TEXTS)))


def test_best_fit_respects_every_capacity():
    lengths = np.sort(np.random.default_rng(1).integers(1, 100, 300))[::-1]
    for fit in ("norm", "product"):
        bins, _ = packing.best_fit(lengths, packing.Capacity(100, 4, 6000 + 4000, (1, 1, 1), fit))
        for b in set(bins):
            held = lengths[bins == b]
            assert held.sum() <= 100 and len(held) <= 4 and (held ** 2).sum() <= 10_000


@pytest.mark.parametrize("join", [jaccard_join.Join(), jaccard_join.Join(block_rows=25)])
def test_near_copies_against_all_pairs(spark, join):
    random.seed(2)
    base = [f"w{i}" for i in range(80)]
    texts = list(TEXTS)
    for _ in range(60):  # a large group of near copies, with a passage that others share
        copy = list(base)
        for _ in range(random.randrange(4)):
            copy[random.randrange(80)] = f"z{random.random()}"
        texts.append(" ".join(copy))
        texts.append(" ".join(base[:40] + [f"u{random.random()}" for _ in range(random.randrange(30))]))
    sets = [{tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if (w := re.findall(WORD, (t or "").lower())) else set()
            for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(group[:], 2):
        if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.link_texts(table, join).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_texts_that_share_an_id_stay(spark):
    long = " ".join(f"w{i}" for i in range(50))
    rows = [(1, "one text here"), (1, "one text here"), (1, "quite another one"), (2, long), (1, long + " end"), (None, long)]
    kept = jaccard_join.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[2], rows[4], rows[5]], key=str)


def test_automaton_chances_sum_to_one():
    texts = [b"a b c a b d", b"a b c", b"", b"c c a b c"] * 3
    endings = (b"a", b"b", b"c", b"d", b"unseen", b"")
    contexts = (b"", b"a", b"a b", b"c b a", b"unseen b", b"c d")
    asked = [b"%s %s" % (c, w) for c in contexts for w in endings]
    grams, place, starts = lm_scoring.text_grams([*texts, *asked], 3)
    words, longer, numbers = lm_scoring.number_grams(grams, place)
    seen = numbers[:, :starts[len(texts)]]
    n = np.bincount(seen[seen >= 0], minlength=len(words) + len(longer))
    tokens = int((place[:starts[len(texts)]] > 0).sum())
    weights = lm_scoring.Automaton(numbers, place, n, tokens, 5, 2.0).walk()
    for i, context in enumerate(contexts):
        # The word after the context, or the end of the text if there is none.
        at = starts[len(texts) + i * len(endings):][:len(endings)] + len(context.split()) + 1
        assert (10 ** weights[at]).sum() == pytest.approx(1)


def test_scores_use_every_ngram(spark):
    names = [f"w{i}" for i in range(480)]
    texts = [" ".join(f"{a} {b}" for b in names) for a in names]  # 230,000 pairs of words, most of them seen twice
    texts += ["w1 w2 w3 new w4", ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lines = [["<s>", *t.split(), "</s>"] for t in texts]
    counts = collections.Counter(tuple(x[i:i + k]) for x in lines[:-2] for k in (1, 2, 3) for i in range(len(x) - k + 1))
    size = sum(n for g, n in counts.items() if len(g) == 1 and g != ("<s>",)) + 0.5 * (len(names) + 2)

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.5) / size
        return (counts[gram] + 100 * chance(gram[1:])) / (counts[gram[:-1]] + 100)
    got = lm_scoring.score(table, F.col("doc_id") < 480, lm_scoring.Settings(block_bytes=300_000)).orderBy("doc_id").collect()
    for i in (0, 7, 479, 480, 481):
        line = lines[i]
        want = sum(math.log10(chance(tuple(line[max(k - 2, 0):k + 1]))) for k in range(1, len(line)))
        assert got[i]["score"] == pytest.approx(want)
        assert got[i]["base_score"] == pytest.approx(sum(math.log10(chance((w,))) for w in line[1:]))
    assert (got[480]["n_tokens"], got[480]["n_known"]) == (6, 5)


def test_language_of_odd_texts(spark):
    rows = [(i, t, l) for i in range(0, 40, 2) for i, t, l in (
        (i, f"the cat and the dog {i}", "en"), (i + 1, f"der Hund und die Katze {i}", "de"))]
    table = spark.createDataFrame([*rows, (90, None, "en"), (91, "12 !", None)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(table, language_id.fit(table)).collect()}
    assert found == {i: l for i, _, l in rows} | {90: "und", 91: "und"}
    assert language_id.fit(table.limit(0)) is None
    unlabelled = language_id.keep_identified(table.withColumn("lang", F.lit(None).cast("string")))
    assert {r["doc_id"] for r in unlabelled.collect()} == set(range(40))


def test_nearest_vectors(spark):
    random.seed(3)
    rows = [(i, [random.uniform(-2, 2) for _ in range(6)]) for i in range(200)]
    rows += [(200, rows[0][1]), (201, None), (202, [math.nan] * 6), (203, [None] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, e array<double>")
    found = vector_search.top_k(table.select("vec_id", vector_search.whole_numbers("e").alias("v")), F.col("vec_id") % 50 == 0, 5)
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows[:201]}
    got = collections.defaultdict(list)
    for r in found.orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((-r["score"], r["vec_id"]))
    for q in range(0, 201, 50):
        assert got[q] == sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]


def test_page_text(spark):
    # Made-up pages: five of one site share an unnamed notice.
    page = ("<html><head><title>t</title></head><body><nav>menu</nav><div><p>Read our rules.</p></div>"
            "<section><h2>Head {0}</h2>{1}</section><footer>f</footer><script>x='</p>'</script></body>")
    rows = [(i, "http://a.example/x", page.format(i, f"<p>A &amp; b\n {i}<p>c" * (i + 1))) for i in range(6)]
    rows += [(9, None, None), (10, "http://b.example", "<article><p>x<br>y</p><div class='ad'>no</div></article><fo")]
    got = {r["page_id"]: r["text"] for r in page_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "Head 1\nA & b 1\nc\nA & b 1\nc"
    assert got[9] == "" and got[10] == "x y"


def test_page_names_do_not_lose_the_article(spark):
    # Made-up pages whose wrappers bear names of furniture.
    pages = ['<body class="single has-sidebar"><nav>menu</nav><p>text</p>', '<article class="post no-comments"><p>text</p></article>',
             '<div id="page" class="with-header"><nav>menu</nav><main><p>text</p></main></div>',
             "<body><form><nav>menu</nav><div><p>text</p></div></form></body>"]
    rows = [(i, f"http://{i}.example", page) for i, page in enumerate(pages)]
    # One site has its articles in an element named after the sidebar, another has a sidebar beside them.
    for first, rest in ((10, ""), (50, "<article><p>more {0}</p><div class='x7f'>Get our letter</div></article>")):
        rows += [(first + i, f"http://site{first}.example", f"<nav>menu {i}</nav><div class='sidebar-left'><h1>Head {i}</h1>"
                  f"{'<p>text</p>' * i}</div><p>© us</p>{rest.format(i)}") for i in range(1, 31)]
    got = {r["page_id"]: r["text"] for r in page_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(4)] == ["text"] * 4
    assert got[12] == "Head 2\ntext\ntext" and got[52] == "more 2"


@pytest.mark.parametrize("n", [4, 10, 60])
def test_page_text_does_not_depend_on_the_size_of_the_site(spark, n):
    # Made-up pages: comments, a form and a sidebar that differ on every page, and a heading that does not.
    page = ("<nav>menu</nav><article id='post-{0}'><h1>Title {0}</h1><h2>Summary</h2><p>Text {0}</p></article>"
            "<section class='comments'>{1}</section><form><p>Ask {0}</p></form><aside><b>{0}</b>{1}</aside>")
    rows = [(i, "http://a.example", page.format(i, f"<p>I say {i}</p>" * (i % 7 + 1))) for i in range(n)]
    # One article under many addresses, beside two others.
    rows += [(100 + i, "http://b.example", f"<article><p>Article {max(i, n)}</p></article><footer>Address {i}</footer>")
             for i in range(n + 3)]
    got = {r["page_id"]: r["text"] for r in page_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Title {i}\nSummary\nText {i}" for i in range(n))
    assert all(got[100 + i] == f"Article {max(i, n)}" for i in range(n + 3))


def test_template_boxes_inside_numbered_wrappers_go(spark):
    # Made-up pages: the wrapper's id differs on every page, the box in it does not.
    rows = [(i, "http://a.example", f"<div id='post-{i}'><p>Text {i}</p><div class='box'>Get our letter</div></div>") for i in range(40)]
    got = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r["text"] == f"Text {r['page_id']}" for r in got)


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    assert lm_scoring.score(none, F.lit(True)).isEmpty()
    assert jaccard_join.keep_one_per_group(none).columns == docs.columns
    assert packing.pack(packing.token_pieces(none, vocabulary("word_bpe_49k.json"))).isEmpty()
    assert quality.keep_good_documents(none.drop("measures"), none.selectExpr("doc_id", "1 AS quality")).isEmpty()
