"""The corpus pipeline on small made-up tables, stage by stage."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)

ENGLISH = "the river runs past the old mill and the children walk to school along its quiet bank every morning number {}"
GERMAN = "der fluss fließt an der alten mühle vorbei und die kinder gehen jeden morgen am ufer entlang zur schule nummer {}"
ITEM = "which of the seven planets that people knew long ago was thought to rule over sleep and dreams at night"
# A made-up insult that only toxic texts hold.
TOXIC = "you are a filthy snorkwad and everybody here knows it so go away number {}"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    distinct = lambda text, k: text.format(k) + " " + " ".join(f"{w}{k}" for w in ("stone", "wagon", "meadow", "lantern", "harbour", "thimble"))
    texts = [(k, distinct(ENGLISH, k), "en") for k in range(40)] + [(100 + k, distinct(GERMAN, k), "de") for k in range(40)]
    texts += [(200 + k, distinct(TOXIC, k), "en") for k in range(20)]
    texts += [(300, texts[0][1], "en"), (300, texts[0][1], "en"), (301, f"{distinct(ENGLISH, 77)} {ITEM}", None)]
    texts += [(400, None, "en"), (401, "", None), (402, "12345 !!", None), (None, distinct(GERMAN, 99), None)]
    rows = [(i, text, lang, "web", len(text or ""), "x") for i, text, lang in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, `_row.n` string")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(200 <= i < 300)) for i, *_ in texts if i is not None and i < 300]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_out_what_it_is_for(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        left[name] = sorted(r.doc_id if r.doc_id is not None else -1 for r in docs.collect())
    clean = [-1, *range(40), *range(100, 140)]
    assert left["language"] == sorted([*clean, *range(200, 220), 300, 300, 301])
    assert left["toxicity"] == sorted([*clean, 300, 300, 301])
    assert len(left["near_duplicates"]) == len(clean) + 1 and len({0, 300} & set(left["near_duplicates"])) == 1
    assert left["benchmark_leaks"] == [i for i in left["near_duplicates"] if i != 301]


def test_the_whole_run_gives_back_the_texts_it_keeps(spark, tables):
    got = corpus_pipeline.run(spark, tables)
    assert got.count() == 81
    assert got.where(F.col("n_tokens") <= 0).isEmpty()


def test_empty_tables_pass_through(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
