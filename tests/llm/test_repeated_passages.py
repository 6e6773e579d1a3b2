"""Removal of repeated passages, against a search of all substrings."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import repeated_passages


def plain_cut(texts, length):
    """Removed bytes, removed runs and what is kept of each text."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[p : p + length] for t in raw for p in range(len(t) - length + 1))
    out = []
    for t in raw:
        gone = bytearray(len(t))
        for p in range(len(t) - length + 1):
            if seen[t[p : p + length]] > 1:
                gone[p : p + length] = b"\1" * length
        out.append((len(t), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), bytes(b for b, g in zip(t, gone) if not g)))
    return out


def odd_texts():
    """Invented texts: shared passages with edits, copies, periodic texts and split characters."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeéß漢") for _ in range(rng.randrange(1, 8)))
    passage = [" ".join(word() for _ in range(40)) for _ in range(4)]
    texts = [None, "", "short", "x" * 300, "ab" * 90, passage[0], passage[0], passage[0] + "é"]
    for _ in range(60):
        parts = [word() + " " for _ in range(rng.randrange(30))]
        for p in rng.choices(passage, k=rng.randrange(3)):
            cut = sorted(rng.randrange(len(p)) for _ in range(2))
            parts.insert(rng.randrange(len(parts) + 1), p[cut[0] : cut[1]] if rng.random() < 0.7 else p[: cut[0]] + "Q" + p[cut[0] :])
        texts.append("".join(parts))
    return texts


@pytest.mark.parametrize("length", [12, 25, 64])
def test_all_repeated_bytes_go(spark, length):
    texts = odd_texts()
    rows = [(k if k % 9 else None, t, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(4)
    got = repeated_passages.remove_repeats(docs, length).collect()
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    want = [(doc_id, *cut) for (doc_id, _, _), cut in zip(rows, plain_cut(texts, length))]
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_long_text_in_segments(spark, monkeypatch):
    rng = random.Random(5)
    text = "".join(rng.choices("abcdefgh ", k=5000))
    texts = [text[:3000] + text[1000:2500] + text, text[4000:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = repeated_passages.remove_repeats(docs, 100).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in whole] == plain_cut(texts, 100)

    # Runs found segment by segment still cover every substring once.
    monkeypatch.setattr(repeated_passages, "SEGMENT", 700)
    batch = pa.record_batch({"text": texts, "text_id": pa.array([0, 1], pa.int64())})
    covered = []
    for part in repeated_passages._runs(100)(iter([batch])):
        for row in part.to_pylist():
            covered += [(row["text_id"], p) for p in range(row["first"], row["last"] + 1)]
    assert sorted(covered) == [(k, p) for k, t in enumerate(texts) for p in range(len(t) - 99)]


def test_empty_table_and_bad_length(spark):
    none = spark.createDataFrame([], "doc_id int, text string")
    assert repeated_passages.remove_repeats(none).count() == 0
    with pytest.raises(ValueError):
        repeated_passages.remove_repeats(none, 5)
    docs = spark.range(3).select(F.col("id").alias("doc_id"), F.repeat(F.lit("same words "), 50).alias("text"))
    assert {tuple(r)[1:] for r in repeated_passages.remove_repeats(docs).collect()} == {(550, 550, 1, b"")}
