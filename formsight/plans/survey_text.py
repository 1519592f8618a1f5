"""Free-text answers: vocabulary, token-id encoding and token statistics.

Tokens are maximal runs of Unicode letters or digits of the lower-cased text.
Vocabulary ids run from 0 by descending frequency, ties by ascending token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsight.functions.missing import is_missing
from formsight.functions.text import TEXT_FIELDS, tokens
from formsight.operators.joins import spread_join
from formsight.operators.ordinal import with_ordinal
from formsight.runtime import freeze, read_table, scratch_path, write_table

# Token ids are below this number.
_IDS = 1 << 33


def _field_tokens(rows: DataFrame, keep: list[str]) -> DataFrame:
    """One row per token occurrence of each text field: ``keep`` columns, field, pos, token."""
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in TEXT_FIELDS])
    per_field = rows.select(*keep, F.explode(fields).alias("f")).filter(F.col("f.text").isNotNull())
    return per_field.select(*keep, F.col("f.field").alias("field"),
                            F.posexplode(tokens(F.col("f.text"))).alias("pos", "token"))


def vocabulary(responses: DataFrame) -> DataFrame:
    """``(token, token_id, freq)`` over every non-null free-text value, repeats counted."""
    counts = _field_tokens(responses, []).groupBy("token").agg(F.count("*").alias("freq"))
    ranked = with_ordinal(counts, [F.col("freq").desc(), F.col("token").asc()], "token_id")
    return ranked.df.select("token", "token_id", "freq")


def build_vocab(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the vocabulary of the free-text answers and return it."""
    vocab = vocabulary(read_table(spark, tables_dir, "responses"))
    return write_table(vocab, out_dir or scratch_path(spark, "vocabulary"))


def encode_text_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-null free-text answer as the vocabulary ids of its tokens, in order."""
    responses = read_table(spark, tables_dir, "responses")
    vocab = vocabulary(responses).select("token", "token_id")
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in TEXT_FIELDS])
    texts = (responses.dropDuplicates(["response_id"])
             .select("response_id", F.explode(fields).alias("f"))
             .filter(F.col("f.text").isNotNull())
             .select("response_id", F.col("f.field").alias("field"),
                     F.posexplode_outer(tokens(F.col("f.text"))).alias("pos", "token")))
    ids = spread_join(freeze(texts), freeze(vocab), "token")
    # Position and id travel as one number, which takes half the space of a struct. No text has 2^30 tokens.
    item = F.col("pos").cast("long") * _IDS + F.col("token_id")
    return (ids.groupBy("response_id", "field")
            .agg(F.sort_array(F.collect_list(item)).alias("items"))
            .select("response_id", "field",
                    F.transform("items", lambda e: e % _IDS).alias("token_ids")))


def token_freq_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each token and responses containing it, per label."""
    rows = (read_table(spark, tables_dir, "responses")
            .filter(~is_missing(F.col("label"))).dropDuplicates(["response_id"]))
    # Sorted, the first of equal tokens stands for the response, so responses need no groups of their own.
    words = F.sort_array(F.concat(*[F.coalesce(tokens(F.col(f)), F.array().cast("array<string>")) for f in TEXT_FIELDS]))
    marked = F.transform("words", lambda word, i: F.struct(
        word.alias("token"), ((i == 0) | (word != F.get("words", i - 1))).alias("first")))
    return (rows.select("label", words.alias("words")).select("label", F.explode(marked).alias("w"))
            .groupBy("label", F.col("w.token").alias("token"))
            .agg(F.count("*").alias("n"), F.count_if("w.first").alias("n_responses")))


def approx_vocab_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tokens per free-text field and overall (HyperLogLog++, 1% error)."""
    occurrences = _field_tokens(read_table(spark, tables_dir, "responses"), [])
    counts = (occurrences.rollup("field")
              .agg(F.approx_count_distinct("token", rsd=0.01).alias("distinct_tokens"))
              .select(F.coalesce(F.col("field"), F.lit("all")).alias("field"), "distinct_tokens"))
    # A field without any answer has no tokens to count, but still gets its row.
    fields = spark.createDataFrame([(f,) for f in [*TEXT_FIELDS, "all"]], "field string")
    return fields.join(counts, "field", "left").select(
        "field", F.coalesce("distinct_tokens", F.lit(0)).cast("long").alias("distinct_tokens"))
