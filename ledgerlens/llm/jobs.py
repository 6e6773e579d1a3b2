"""The operators applied to a folder of tables; each job takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    bpe,
    decontamination,
    language_id,
    language_model,
    near_duplicates,
    neighbours,
    repeated_passages,
    token_counts,
    toxicity,
    url_filters,
)

WORD_TOKENIZER, BYTE_TOKENIZER = "word_bpe_49k.json", "byte_bpe_50k.json"
# (verdict, host, path) of the filter rules.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
LEAST_TOXICITY = 0.3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(n: int) -> Column:
    """Number from 0 to n - 1 by which documents are split into parts for learning and testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % n


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return neighbours.nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, tables_dir, "documents")
    model = language_id.learn(docs.where(fold(4) != 2))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of their spelling."""
    file = tokenizer_file(WORD_TOKENIZER)
    encoded = bpe.encode(table(spark, tables_dir, "documents").select("doc_id", "text"), file)
    digested = encoded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids"
    )
    return bpe.spell(digested, file).withColumn("decoded", F.sha2("decoded", 256)).withColumnRenamed("decoded", "decoded_sha256")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the place and extent of the match."""
    return decontamination.contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from six sevenths of them."""
    docs = table(spark, tables_dir, "documents")
    model = language_model.learn(docs.where(fold(7) != 2), held=fold(7) == 3)
    marked = docs.select("doc_id", "text", (fold(7) == 2).alias("held_out"))
    scored = language_model.score(marked, model, "doc_id", "held_out")
    return scored.withColumn("train_tokens", F.lit(model.tokens).cast("long"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three quarters of them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.learn(docs, table(spark, tables_dir, "labels").where(fold(4) != 2))
    return toxicity.score(docs, model).select(
        "doc_id",
        (fold(4) == 2).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= LEAST_TOXICITY).cast("int").alias("predicted"),
    )


def document_piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, tokenizer_file(BYTE_TOKENIZER)).drop("text")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=4)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    pages = table(spark, tables_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_filters.judge_urls(pages, url_filters.page_links(pages), rules)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 400 bytes that occur again are taken out."""
    cut = repeated_passages.remove_repeats(table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
