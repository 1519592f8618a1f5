"""Quality rules whose cutoffs come with a guarantee on wrongly rejected documents.

A rule compares one measure of a text with a cutoff. Cutoffs are chosen from
labelled documents, separately per stratum (by default the language column): a
cutoff qualifies only if an exact binomial test shows that it rejects at most a
given share of good documents. The error level is divided among all strata and
rules, and the cutoffs of one rule are tested from loose to strict, stopping at
the first failure, so that all chosen cutoffs hold together with the requested
confidence. Everything is a Spark SQL expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formsight.llm.common import WORD, small_side, whole_text
from formsight.runtime import freeze

SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """Reject a text whose ``measure`` exceeds a cutoff; cutoffs run from loose to strict."""

    name: str
    measure: str
    cutoffs: tuple[float, ...]


RULES = (
    Rule("symbols", "n_symbols / n_words", (2.0, 1.5, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1)),
    Rule("duplicate_lines", "n_dup_lines / n_lines", (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3)),
    Rule("repeated_words", "n_repeat_words / n_words", (0.9, 0.7, 0.5, 0.4, 0.3, 0.2)),
    Rule("word_length", "word_chars / n_words", (20.0, 15.0, 12.0, 10.0, 9.0, 8.0, 7.5, 7.0, 6.5)),
)


@dataclass(frozen=True)
class Risk:
    """At most ``max_false_rejection`` of the good documents of a stratum are lost to
    the rules together, with probability ``confidence`` over all strata."""

    max_false_rejection: float = 0.02
    confidence: float = 0.95
    rules: tuple[Rule, ...] = field(default=RULES)


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct column ``measures`` to ``docs``: counts over each whole text.

    Words are maximal runs of characters other than space and tab to carriage
    return. ``n_dup_lines`` counts lines with a word that equal an earlier line,
    ``n_repeat_words`` the words inside three-word windows that occur at least
    twice in the text. Null and empty texts have zero everywhere.
    """
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(WORD))
    steps = docs.select(F.struct("*").alias("_row"), whole_text(text).alias("_text"))
    steps = steps.select(
        "_row", "_text", lines.alias("_lines"),
        F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)).alias("_words"))
    # A window is identified by the 64-bit hash of its three words.
    steps = steps.select(
        "_row",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform(
            F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))),
            lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)),
        ).alias("_windows"))
    # Only texts with a repeated window need their windows sorted.
    steps = steps.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    repeated = F.filter("_sorted", lambda x, i: (
        F.coalesce(F.get("_sorted", i - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get("_sorted", i + 1)["h"] == x["h"], F.lit(False))))
    covered = F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    steps = steps.withColumn(
        "n_repeat_words", F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long"))
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    steps = steps.withColumn("n_repeat_words", F.greatest("n_repeat_words", F.lit(0).cast("long")))
    return steps.select("_row.*", F.struct(*names).alias("measures"))


def base_failed(measures: str = "measures") -> Column:
    """True for texts under 50 words, or with over half of their words in repeated windows."""
    m = F.col(measures)
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def _log_gamma(x: Column) -> Column:
    """ln gamma(x) for x >= 1, by Stirling's series at x + 8."""
    y = x + 8
    series = (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y)
    shift = F.lit(0.0)
    for i in range(8):
        shift = shift + F.log(x + i)
    return series - shift


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p); 1 where k is not below the mean n * p.

    The largest term comes from log-gamma; the terms below it follow by their
    ratio and vanish after some standard deviations.
    """
    k, n = k.cast("double"), n.cast("double")
    top = F.exp(_log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1)
                + k * math.log(p) + (n - k) * math.log1p(-p))
    terms = F.least(k, F.ceil(200 + 20 * F.sqrt(n * p))).cast("int")
    odds = (1 - p) / p
    total = F.aggregate(
        F.sequence(F.lit(0), terms),
        F.struct(F.lit(0.0).alias("sum"), F.lit(1.0).alias("term")),
        lambda acc, j: F.struct(
            (acc["sum"] + acc["term"]).alias("sum"),
            (acc["term"] * (k - j) / (n - k + j + 1) * odds).alias("term")),
        lambda acc: acc["sum"])
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.least(F.lit(1.0), top * total))


def choose_cutoffs(measured: DataFrame, risk: Risk = Risk()) -> DataFrame:
    """One row per stratum: the chosen cutoff of every rule, or null where none qualifies.

    ``measured`` has ``stratum``, ``measures`` and ``good`` (boolean; rows with
    null are left out). Among the qualifying cutoffs of a rule the one that best
    separates bad from good documents is taken, the looser one on ties; a rule
    that rejects no larger share of bad than of good documents stays unused.
    """
    rows = measured.where("good IS NOT NULL").select("stratum", "good", "measures.*")
    sums = [F.count_if(F.col("good")).alias("n_good"), F.count_if(~F.col("good")).alias("n_bad")]
    tests = []
    for rule in risk.rules:
        for step, cutoff in enumerate(rule.cutoffs):
            over = F.expr(f"try_divide(1.0D * {rule.measure.replace(' / ', ', ')})") > cutoff
            good, bad = f"g_{rule.name}_{step}", f"b_{rule.name}_{step}"
            sums += [F.count_if(over & F.col("good")).alias(good),
                     F.count_if(over & ~F.col("good")).alias(bad)]
            tests.append(F.struct(
                F.lit(rule.name).alias("rule"), F.lit(step).alias("step"),
                F.lit(cutoff).alias("cutoff"), F.col(good).alias("lost"), F.col(bad).alias("caught")))
    counts = freeze(rows.groupBy("stratum").agg(*sums))
    n_tests = max(counts.count(), 1) * len(risk.rules)
    share = risk.max_false_rejection / len(risk.rules)
    level = (1 - risk.confidence) / n_tests
    tested = (counts.select("stratum", "n_good", "n_bad", F.inline(F.array(*tests)))
              .withColumn("passes", binomial_tail(F.col("lost"), F.col("n_good"), share) <= level)
              .withColumn("gain", F.try_divide("caught", "n_bad") - F.try_divide("lost", "n_good")))
    so_far = Window.partitionBy("stratum", "rule").orderBy("step")
    qualified = (tested.withColumn("qualifies", F.min("passes").over(so_far))
                 .where("qualifies AND gain > 0"))
    best = qualified.groupBy("stratum", "rule").agg(
        F.max_by("cutoff", F.struct("gain", -F.col("step"))).alias("cutoff"))
    return best.groupBy("stratum").pivot("rule", [r.name for r in risk.rules]).agg(F.first("cutoff"))


def judge(measured: DataFrame, labels: DataFrame, doc_id: str = "doc_id", stratum: str = "lang",
          risk: Risk = Risk()) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the result of ``measure_texts``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null unknown; if an
    id has several labels, all count). Documents that fail the base rule take no
    part in the choice of cutoffs. Without enough labels nothing but the base
    rule rejects. ``measured`` is read twice, so pass a written table.
    """
    key = F.coalesce(F.col(stratum).cast("string"), F.lit(""))
    labelled = (measured.where(~base_failed())
                .select(F.col(doc_id).alias("_id"), key.alias("stratum"), "measures")
                .join(labels.select(F.col("doc_id").alias("_id"), (F.col("quality") == 1).alias("good")), "_id"))
    cutoffs = small_side(choose_cutoffs(labelled, risk))
    broken = F.lit(False)
    for rule in risk.rules:
        value = F.expr("try_divide(1.0D * " + ", ".join(
            f"measures.{name}" for name in rule.measure.split(" / ")) + ")")
        broken = broken | F.coalesce(value > F.col(f"_cutoffs.{rule.name}"), F.lit(False))
    rows = measured.select(F.struct("*").alias("_row"), key.alias("stratum"))
    joined = rows.join(cutoffs.select("stratum", F.struct(*[r.name for r in risk.rules]).alias("_cutoffs")),
                       "stratum", "left").select("_row.*", "_cutoffs")
    return (joined.withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & ~broken).drop("_cutoffs"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, risk: Risk = Risk()) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns unchanged."""
    packed = docs.select("doc_id", "text", "lang", F.struct("*").alias("document"))
    measured = freeze(measure_texts(packed).drop("text"))
    return judge(measured, labels).where("kept").select("document.*")
