"""Training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that it
keeps, with their columns; the last one returns their token ids. ``run`` stores the
result of each stage and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import bpe, decontamination, language_id, near_duplicates, toxicity
from ledgerlens.llm.jobs import LEAST_TOXICITY, WORD_TOKENIZER, table, tokenizer_file
from ledgerlens.session import new_output_path

# Share of a text's trigrams that its language must explain.
LEAST_LANGUAGE_SCORE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts in no language that the corpus has labels for; set ``lang`` to the language found."""
    found = language_id.identify(docs, language_id.learn(docs))
    kept = found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE))
    return kept.withColumn("lang", F.col("lang_pred")).select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier trained on the labels table takes for toxic."""
    model = toxicity.learn(docs, table(spark, tables_dir, "labels"))
    return toxicity.score(docs, model).where(F.col("toxicity") < LEAST_TOXICITY).select(*[F.col(f"`{c}`") for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.deduplicate(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table."""
    return decontamination.decontaminate(docs, table(spark, tables_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    rows = docs.select("doc_id", "lang", "source", "text")
    encoded = bpe.encode_and_decode(rows, tokenizer_file(WORD_TOKENIZER))
    return encoded.withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_output_path(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
