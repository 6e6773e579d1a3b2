"""Operators on texts, against brute force, the tokenizers library and held-out rows."""

import collections
import itertools
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import bpe, decontamination, language_id, language_model, near_duplicates, token_counts, toxicity

# Made-up texts: empty, blank, without letters, in several scripts, very long.
ODD = [None, "", " \t\n", "1234 !!", "ΑΣ Σ", "中文 テスト", "x" * 5000, "the " * 3000, "it's <|endoftext|> Ok", "é́ a​b"]
TEXTS = "doc_id long, text string"


@pytest.mark.parametrize("members, shingles", [(50_000, 1 << 20), (4, 150)])
def test_near_duplicates_match_brute_force(spark, monkeypatch, members, shingles):
    """Also with buckets and groups that have to be dealt into tiles."""
    monkeypatch.setattr(near_duplicates, "MOST_MEMBERS", members)
    monkeypatch.setattr(near_duplicates, "MOST_SHINGLES", shingles)
    random.seed(5)
    words = [f"w{k}" for k in range(400)]
    texts = list(ODD)
    for _ in range(12):
        base = random.choices(words, k=random.randint(2, 60))
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 4):
            copy = list(base)
            for _ in range(edits):
                copy[random.randrange(len(copy))] = random.choice(words)
            texts.append(" ".join(copy).upper())
    rows = [*enumerate(texts), (11, texts[11]), (None, "a b c d e")]
    sets = {}
    for i, text in rows[:-1]:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[k : k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, TEXTS), shingle_words=4).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and not r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root(r.doc_id), root(r.doc_id) == r.doc_id)


def test_a_group_is_joined_through_any_of_its_members(spark):
    def changed(words, *places):
        return [f"{w}x{next(fresh)}" if k in places else w for k, w in enumerate(words)]

    fresh = itertools.count()
    base = [f"w{k}" for k in range(100)]
    family = [changed(base, 10 + 5 * (k % 8)) for k in range(300)]
    # Each has 85 % in common with one member and at most 78 % with any other text.
    outer = [changed(member, 60, 80) for member in family[::10]]
    df = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(family + outer)], TEXTS)
    assert {r.component_id for r in near_duplicates.near_duplicates(df, shingle_words=4).collect()} == {0}


def test_deduplicate_keeps_one_row_of_each_group(spark):
    same = "one two three four five six seven"
    rows = [(1, same, "a"), (1, same, "a"), (None, same, "b"), (2, None, "c"), (3, "", "d"), (4, "other words", "e")]
    got = near_duplicates.deduplicate(spark.createDataFrame(rows, TEXTS + ", n_shingles string"))
    assert sorted(r.n_shingles for r in got.collect())[-3:] == ["c", "d", "e"]
    assert got.count() == 4
    assert near_duplicates.near_duplicates(spark.createDataFrame([], TEXTS)).count() == 0


@pytest.fixture(scope="module")
def word_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_bpe_equals_the_tokenizers_library(spark, word_file):
    from tokenizers import Tokenizer

    random.seed(9)
    texts = [*ODD, "".join(random.choices("thean", k=9000)), "!?" * 3000]
    known = Tokenizer.from_file(word_file)
    df = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts)], TEXTS + ", _value string")
    encoded = bpe.encode(df.drop("_value"), word_file)
    ids = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encoded.collect()}
    spelled = {r.doc_id: r.decoded for r in bpe.spell(encoded, word_file).collect()}
    for k, text in enumerate(texts):
        want = known.encode(text or "", add_special_tokens=False).ids
        assert ids[k] == want
        assert spelled[k] == known.decode(want, skip_special_tokens=False)


def test_decoder_holds_back_unfinished_characters(word_file):
    with open(word_file, encoding="utf-8") as f:
        encoder = bpe.Encoder(f.read())
    packed = b"".join(encoder.encode("ß 中文 😀 tea"))
    decoder = bpe.TextDecoder(encoder)
    pieces = [decoder.feed(packed[k : k + 4]) for k in range(0, len(packed), 4)]
    assert "".join(pieces) + decoder.feed(b"", last=True) == "ß 中文 😀 tea "


def test_piece_counts_equal_greedy_longest_match():
    random.seed(2)
    pieces = {"".join(random.choices("abc", k=random.randint(1, 5))).encode() for _ in range(25)}
    starts, inner = {p for p in pieces if random.random() < 0.7}, {p for p in pieces if random.random() < 0.7}
    counter = token_counts.PieceCounter(starts, inner)
    for _ in range(3000):
        word = "".join(random.choices("abc", k=random.randint(1, 14))).encode()
        at, n = 0, 0
        while at < len(word):
            end = max((e for e in range(at + 1, len(word) + 1) if word[at:e] in (inner if at else starts)), default=0)
            if not end:
                n = 1
                break
            at, n = end, n + 1
        assert counter.count(word) == n, word


def test_replaced_words_do_not_hide_a_benchmark_item(spark):
    item = " ".join(f"q{k}" for k in range(30))
    changed = " ".join("zz" if k % 6 == 5 else f"Q{k}," for k in range(30))
    far = " ".join("zz" if k % 2 else f"q{k}" for k in range(30))
    docs = [(1, f"so {item} end"), (2, f"well, {changed}"), (3, far), (4, None), (5, ""), (None, item), (6, "q1 q2 q3 q4 q5 q6 q7")]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "q1 q2")], "item_id long, text string")
    df = spark.createDataFrame(docs, TEXTS)
    got = {(r.doc_id, r.item_id): r for r in decontamination.contaminated(df, bench).collect()}
    assert set(got) == {(1, 7), (2, 7)}
    assert got[1, 7].first_word == 1 and got[1, 7].share == 1.0 and got[2, 7].n_matched == 25
    assert {r.doc_id for r in decontamination.decontaminate(df, bench).collect()} == {3, 4, 5, None, 6}
    assert decontamination.contaminated(df, bench.limit(0)).count() == 0


def test_leaks_match_a_comparison_at_every_place(spark):
    """Items of any length, with as many words replaced as may be, are found and no others."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    items = {n: [word() for _ in range(n)] for n in range(1, 24)}
    texts = {}
    for n, item in items.items():
        for extra in range(3):
            for _ in range(6):
                copy = list(item)
                for k in rng.sample(range(n), min(n, n // 5 + extra)):
                    copy[k] = word()
                texts[len(texts)] = [word() for _ in range(rng.randrange(9))] + copy + [word() for _ in range(rng.randrange(4))]
        texts[len(texts)] = list(item)

    def holds(text, item):
        if len(item) < 3:
            return text == item
        places = range(len(text) - len(item) + 1)
        return any(sum(a == b for a, b in zip(text[at:], item)) >= 0.8 * len(item) for at in places)

    want = {(d, n) for d, text in texts.items() for n, item in items.items() if holds(text, item)}
    df = spark.createDataFrame([(d, ", ".join(t)) for d, t in texts.items()] + [(-1, ""), (-2, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(n, " ".join(i).upper()) for n, i in items.items()] + [(0, "?")], "item_id long, text string")
    got = decontamination.contaminated(df, bench).where(F.col("share") >= 0.8).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want


def test_languages_of_held_out_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    late = F.col("doc_id") % 4 == 0
    model = language_id.learn(docs.where(~late))
    got = language_id.identify(docs.where(late), model)
    assert got.where("lang_pred = lang").count() >= 0.98 * got.count()
    odd = spark.createDataFrame(list(enumerate(ODD)), TEXTS)
    found = [r.lang_pred for r in language_id.identify(odd, model).orderBy("doc_id").collect()]
    assert found[:4] == ["und"] * 4 and "und" not in found[4:]
    nothing = language_id.learn(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify(odd, nothing).collect()} == {"und"}


def test_language_model_counts_and_beats_its_base(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    late = F.col("doc_id") % 5 == 0
    model = language_model.learn(docs.where(~late), held=F.col("doc_id") % 5 == 1)
    got = language_model.score(docs.where(late), model, "doc_id").collect()
    counts = collections.Counter()
    texts = {r.doc_id: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")), None] for r in docs.collect()}
    for k, words in texts.items():
        if k % 5:
            counts.update(words)
    total = sum(counts.values())
    for r in got:
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in texts[r.doc_id])
        assert r.base_score == pytest.approx(base) and r.n_known == sum(counts[w] > 0 for w in texts[r.doc_id])
    assert sum(r.score for r in got) > sum(r.base_score for r in got)


@pytest.mark.parametrize("sent", [1 << 20, 40, 0])
def test_every_bigram_counts_however_few_are_sent(spark, monkeypatch, sent):
    monkeypatch.setattr(language_model, "MOST_SENT", sent)
    random.seed(6)
    words = [f"w{k}" for k in range(60)]
    texts = [" ".join(words[(a + k) % 60] for k in range(random.randint(0, 9))) for a in random.choices(range(60), k=300)]
    df = spark.createDataFrame(list(enumerate([*texts, None, "w1 w9 new w2"])), TEXTS)
    model = language_model.learn(df.where("doc_id < 300"), held=F.col("doc_id") % 5 == 1)
    single, double = collections.Counter(), collections.Counter()
    for text in texts:
        tokens = [None, *text.split(), None]
        single.update(tokens[1:])
        double.update(zip(tokens, tokens[1:]))
    total = sum(single.values())
    for r in language_model.score(df, model, "doc_id").collect():
        tokens = [None, *([*texts, "", "w1 w9 new w2"][r.doc_id]).split(), None]
        want = 0
        for a, b in zip(tokens, tokens[1:]):
            w = model.weights[min(single[a].bit_length(), len(model.weights)) - 1] if single[a] else 0
            rest = model.unigram * single[b] / total + (1 - model.unigram) / (len(single) + 1)
            want += np.log10(w * double[a, b] / max(single[a], 1) + (1 - w) * rest)
        assert r.score == pytest.approx(want)
    assert model.weights.max() > 0.5 and len(model.pairs) <= sent


def test_toxicity_learns_from_labels(spark):
    random.seed(4)
    calm, rude = [f"calm{k}" for k in range(200)], ["grumble", "grumbling", "snarl"]
    rows = []
    for k in range(600):
        words = random.choices(calm, k=30)
        if k % 5 == 0:
            words[3:5] = random.choices(rude, k=2)
        rows.append((k, " ".join(words), int(k % 5 == 0)))
    df = spark.createDataFrame(rows, TEXTS + ", toxic int")
    model = toxicity.learn(df.drop("toxic"), df.where("doc_id < 400").select("doc_id", "toxic"))
    late = toxicity.score(df.where("doc_id >= 400"), model).collect()
    assert all((r.toxicity >= 0.3) == (r.toxic == 1) for r in late)
    odd = toxicity.score(spark.createDataFrame(list(enumerate(ODD)), TEXTS), model).collect()
    assert all(0 <= r.toxicity < 0.3 for r in odd)
    unlabelled = toxicity.learn(df.drop("toxic"), df.select("doc_id", "toxic").limit(0))
    assert toxicity.score(df, unlabelled).where("toxicity between 0 and 1").count() == 600


def test_word_hashes_do_not_depend_on_batches():
    from ledgerlens.llm import wordhash

    texts = ["Ab cd", "", None, "ab", "x" * 3000 + " ab", "cd  ab"]
    whole = wordhash.Words(pa.array(texts))
    alone = [wordhash.Words(pa.array([t])).hashes.tolist() for t in texts]
    assert [whole.hashes[a:b].tolist() for a, b in zip(whole.rows, whole.rows[1:])] == alone
    assert alone[0] == alone[5][::-1]


def test_common_counts_are_gathered_without_an_object_for_each_value(spark):
    rows = spark.range(0, 200_000, 1, 4).select(F.xxhash64("id").alias("key"), "id", (F.col("id") + 1).alias("next"))
    tracemalloc.start()
    try:
        keys, ids, after = language_model._gathered(rows)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(keys) == 200_000 and (keys[1:] > keys[:-1]).all() and (after == ids + 1).all()
    assert peak < 100 * len(keys)
