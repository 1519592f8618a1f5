"""The corpus operators applied to whole tables of a folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formsight.llm import (bpe, chat, jaccard_join, language_id, lm_scoring, merkle, packing, page_text,
                           phrases, pii, quality, vector_search, warc)
from formsight.llm.common import crc_fold
from formsight.runtime import freeze, read_table, scratch_path


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the risk-controlled rules keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    measured = freeze(quality.measure_texts(docs).drop("text"))
    judged = quality.judge(measured, read_table(spark, tables_dir, "labels"))
    return judged.select(
        "doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols",
        "measures.n_dup_lines", "measures.n_repeat_words", "base_failed", "kept")


def pseudonymized_documents(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced by keyed pseudonyms, under the session's key if none is given."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pii.pseudonymize(docs, key or pii.session_key(spark), count="n_replaced")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digest of every conversation after formatting it and reading it back."""
    return chat.digest(chat.format_conversations(turns))


def _vocabulary(file_name: str, folder: str | None) -> str:
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / file_name).read_text("utf-8")


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level token count of every document, with hashes of its ids and of the decoded text."""
    coded = bpe.encode_texts(read_table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json", tokenizers))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as token pieces, each with its place in a training sequence."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack(packing.token_pieces(docs, _vocabulary("word_bpe_49k.json", tokenizers)))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = crc_fold("doc_id", 4) == 2
    found = language_id.identify(docs.select("doc_id", "text"), language_id.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best other embeddings, by inner product, for every hundredth one."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", vector_search.whole_numbers("embedding").alias("v"))
    return vector_search.top_k(vectors, F.col("vec_id") % 100 == 0)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.main_text(read_table(spark, tables_dir, "pages"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return jaccard_join.link_texts(read_table(spark, tables_dir, "documents"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document; a fifth of them is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = crc_fold("doc_id", 5) == 1
    scores = lm_scoring.score(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its place in a Merkle manifest, checked after some were tampered with.

    One in seven documents has its ``n_chars`` raised by one after the manifest was
    written; exactly those no longer lead to the root.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "lang", "n_chars", "text")

    def digest(n_chars: Column) -> Column:
        return merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    tampered = F.when(crc_fold("doc_id", 7) == 0, digest(F.col("n_chars") + 1))
    rows = docs.select("doc_id", "lang", digest(F.col("n_chars")).alias("digest"), tampered.alias("tampered"))
    proven = merkle.prove(rows, F.col("digest"), "lang", ["doc_id"])
    return proven.select(
        "doc_id", "leaf", "subroot", "root", merkle.path_digest(F.col("path")).alias("proof_sha256"),
        merkle.folded(F.coalesce("tampered", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def archived_pages(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Every web page as its WARC record tells it, after writing all pages to archives and reading them back."""
    index = warc.write_archives(read_table(spark, tables_dir, "pages"), folder or scratch_path(spark, "archives"))
    return warc.read_records(index, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language in the documents whose words attract each other most."""
    found = phrases.frequent_phrases(read_table(spark, tables_dir, "documents"))
    return phrases.collocations(found).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
