"""Corpus jobs of ``(spark, data_dir)`` over the tables ``documents``, ``embeddings``, ``benchmark``, ``pages`` and ``conversations``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.llm import chat, decontaminate, fertility, language_id, line_templates, mixing, recurrent_lm, repetitions, secret_spans, simhash, token_store, warc, whitening


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(folds: int) -> Column:
    """Whether a document is kept from training: one of ``folds`` folds by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 2, F.lit(False))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is copied from benchmark items, and from which."""
    return decontaminate.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a training mix with target source weights takes from every document, prose preferred."""
    docs = _table(spark, data_dir, "documents")
    mixed = mixing.mix(docs, mixing.text_size(F.col("text")), preference=mixing.prose_odds(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def lines_without_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs in other documents."""
    return line_templates.drop_recurring_lines(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three of four folds."""
    found = language_id.identify(_table(spark, data_dir, "documents"), ~_held_out(4))
    return found.select("doc_id", _held_out(4).alias("held_out"), "lang_pred", "score", "accepted", "entropy", "letters")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    index = warc.write_archives(_table(spark, data_dir, "pages"))
    return warc.read_archives(index).select("page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as training text, once for each of its speakers."""
    return chat.perspectives(_table(spark, data_dir, "conversations"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document under a recurrent model learnt from six of seven folds."""
    found = recurrent_lm.log_likelihood(_table(spark, data_dir, "documents"), ~_held_out(7))
    return found.select("doc_id", _held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain quality counts of every document, and whether its tokenizer fertility is that of clean text."""
    return fertility.quality(_table(spark, data_dir, "documents"), vocabulary("piece_bpe_32k.model")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lang", "script", "n_tokens", "chars_per_token", "byte_share", "token_entropy",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents in order and describe each document as read back."""
    return token_store.token_digests(_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets, with counts and a digest of those that plain patterns find."""
    plain = F.filter("secrets", lambda span: span["kind"].isin(secret_spans.PATTERN_KINDS))
    count = lambda kind: F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secret_spans.find_secrets(_table(spark, data_dir, "documents")).select(
        "doc_id", *map(count, secret_spans.PATTERN_KINDS), F.sha2(secret_spans.listed(plain), 256).alias("base_sha256"),
        secret_spans.listed(F.col("secrets")).alias("spans"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight largest whitened components of every embedding, one row each."""
    found = whitening.whiten(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), components=8)
    each = found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "of"))
    return each.select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
        F.col("of.whitened").alias("whitened"), F.col("of.explained").alias("explained"), "identity_error",
    )


def repetition_digests(docs: DataFrame) -> DataFrame:
    """Number, longest and digest of the periodic runs in every document, and a digest of its text without repeats."""
    # Longest first, then the smallest start and period.
    best = F.array_max(F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    found = repetitions.collapse_repetitions(docs).withColumn("best", best)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.floor(1000 * F.col("best.length") / -F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
