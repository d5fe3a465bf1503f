"""Each operator over a folder of tables, with the parameters used in production.

Jobs take a session and a data folder and read ``<table>.parquet`` whole:
``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and
``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rnaspark.llm import (embedding_dedup, embedding_whitening, exact_dedup, html_extraction, language_id, license_scan,
                          mixing, packing, personal_data, quality, secret_scan, simhash_dedup, target_resampling)
from rnaspark.llm.workers import prepare_workers
from rnaspark.sources.tables import read_table

DOCUMENTS = "documents"


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file from ``folder``, or from the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings at cosine 0.9 or more."""
    return embedding_dedup.near_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.9)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three of four folds."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    held_out = in_fold(F.col("doc_id"), 4, 2)
    names, vectors = language_id.learn_languages(docs.where(~held_out))
    found = language_id.language_column(F.col("text"), names, vectors)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies of documents; the one with the largest id stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, DOCUMENTS), keep="largest").drop("row")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    prepare_workers(spark)
    found = read_table(spark, data_dir, DOCUMENTS).select("doc_id", license_scan.scan_column(F.col("text")).alias("s"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", F.col("s.n_words").alias("n_words"), F.size("s.base").cast("long").alias("n_base"),
        F.array_min("s.base.word").alias("first_word"), F.array_max("s.base.word").alias("last_word"),
        joined(F.col("s.base.label")).alias("base_labels"),
        joined(F.concat("s.base.label", "s.notices.label")).alias("labels"), F.col("s.score").alias("score"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    prepare_workers(spark)
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", html_extraction.main_text_column(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def _counted(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, counted by kind, with their spans."""
    prepare_workers(spark)
    found = read_table(spark, data_dir, DOCUMENTS).select("doc_id", secret_scan.secrets_column(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", *[_counted(F.col("found"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, counted by kind, with the spans of it and of words that disclose it."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, DOCUMENTS))
    kinds = [kind.name for kind in personal_data.KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[_counted(F.col("spans"), kind).alias(f"n_{kind}") for kind in kinds],
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of four of five folds."""
    scored = quality.score_quality(read_table(spark, data_dir, DOCUMENTS), read_table(spark, data_dir, "labels"),
                                   in_fold(F.col("doc_id"), 5, 0))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens, one row per piece."""
    pieces = packing.pack_documents(read_table(spark, data_dir, DOCUMENTS), read_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "sequence_length")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the sources takes of every document."""
    rows, pieces = mixing.mix_sources(read_table(spark, data_dir, DOCUMENTS))
    return mixing.taken_words(rows, pieces).select("doc_id", "size", "source_size", "target", "taken")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHashes differ in 3 bits or fewer."""
    found = simhash_dedup.near_duplicates(read_table(spark, data_dir, DOCUMENTS))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark texts."""
    return target_resampling.resample(read_table(spark, data_dir, DOCUMENTS), read_table(spark, data_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their 16 strongest components, in standard deviations."""
    return embedding_whitening.whiten(read_table(spark, data_dir, "embeddings"), components=16)
