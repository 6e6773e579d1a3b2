"""Spelling variants against a comparison of all words."""

import random
from collections import Counter

from ledgerlens.llm import spelling


def edits(a, b):
    """Edit distance by the usual table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain_variants(counts):
    out = {}
    for w, n in counts.items():
        near = sorted((-m, v) for v, m in counts.items() if abs(len(v) - len(w)) < 2 and edits(v, w) == 1)
        form = near[0][1] if near and -near[0][0] >= 10 * n else None
        out[w] = [form, w, n, len(near), counts.get(form)]
    for w in out:
        while out[out[w][1]][0]:
            out[w][1] = out[out[w][1]][0]
    return {(w, *rest) for w, rest in out.items()}


def test_variants_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "MOST_WORDS", 20)  # subtrees are split between tasks
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdéüÿ", k=rng.randrange(7, 10))) for _ in range(60)]
    found = []
    for w in words:  # chains of rarer and rarer misspellings
        for n in (200, 20, 2, 1):
            found += [w] * n
            at = rng.randrange(len(w))
            w = rng.choice([w[:at] + w[at + 1 :], w[:at] + "x" + w[at:], w[:at] + "z" + w[at + 1 :]])
    found += ["ab" * 500, "ab" * 499 + "b"] * 3 + ["listens", "silents", "enlists"] * 2
    rng.shuffle(found)
    counts = {w: n for w, n in Counter(found).items() if n > 1 and len(w) > 6}
    df = spark.createDataFrame([(w,) for w in found + [None, ""]], "word string")
    got = {tuple(r) for r in spelling.spelling_variants(df).collect()}
    assert got == plain_variants(counts)
    assert any(root not in (word, form) for word, form, root, *_ in got)
    assert spelling.spelling_variants(df.limit(0)).count() == 0


def test_words_are_runs_of_letters(spark):
    rows = [(1, "Ünlike THÉ the-end 12x_y", "a"), (None, "ß÷ŁÀ", "b"), (3, None, "c"), (4, "", "d"), (5, "1 2", "e")]
    got = spelling.occurrences(spark.createDataFrame(rows, "doc_id long, text string, word string")).collect()
    assert [r.word for r in got] == ["Ünlike", "thÉ", "the", "end", "x", "y", "ß÷", "À"]
    assert {r.doc_id for r in got} == {1, None}
