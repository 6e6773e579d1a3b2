"""Spelling variants: rare words that are one edit away from a frequent one.

A word's letter counts form a vector. One inserted, deleted or replaced letter raises
at most one count by one and lowers at most one by one. The words are arranged in a
trie by the counts of successive letter groups, and a depth-first search follows every
word down all branches that stay within this surplus and deficit; the words in the
leaves it reaches are compared letter by letter. Counts of three coarse groups are the
top of the trie: they say which tasks hold the subtrees that a word has to visit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import join_lookup, new_output_path, store

LETTERS = "A-Za-zÀ-ÿ"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Letters a to z have a group each, which accented ones share.
GROUPS, COARSE = 26, 3
# Words of a subtree, and words that visit it, that one task compares at a time.
MOST_WORDS = 100_000
# Words below a node from which on the search goes to each of them directly.
LEAF_WORDS = 8
# Pairs compared letter by letter in one go, and letters of a word that are compared that way.
PAIRS_AT_ONCE, WIDE = 1 << 15, 32

HELD, AT_HOME, ABROAD = 0, 1, 2
_PLACED = "visits int, subtree long, word string, n long"


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each letter group occurs in each word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    cells = np.repeat(np.arange(len(words)), lengths) * GROUPS + codes % GROUPS
    return np.bincount(cells, minlength=len(words) * GROUPS).reshape(-1, GROUPS)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if len(a) == len(b):
        return same < len(a) and a[same + 1 :] == b[same + 1 :]
    return len(a) + 1 == len(b) and a[same:] == b[same + 1 :]


class _Letters:
    """The letters of words as two tables of ``WIDE`` columns, aligned at their starts and at their ends."""

    def __init__(self, words: list[str]):
        self.words = words
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = self._table(w[:WIDE] for w in words)
        self.ends = self._table(w[: -WIDE - 1 : -1] for w in words)

    def _table(self, parts: Iterator[str]) -> np.ndarray:
        return np.frombuffer("".join(p.ljust(WIDE, "\0") for p in parts).encode("utf-32-le"), np.uint32).reshape(-1, WIDE)


def _verified(a: _Letters, b: _Letters, i: np.ndarray, j: np.ndarray) -> Iterator[tuple[int, int]]:
    """The pairs of words ``a[i]`` and ``b[j]`` that are one edit apart."""
    longer, shorter = np.maximum(a.lengths[i], b.lengths[j]), np.minimum(a.lengths[i], b.lengths[j])
    alike = np.zeros(len(i), np.int64)
    for left, right in ((a.starts, b.starts), (a.ends, b.ends)):
        differs = left[i] != right[j]
        alike += np.where(differs.any(axis=1), differs.argmax(axis=1), WIDE)
    near = (longer - shorter <= 1) & (alike >= longer - 1) & (alike < 2 * WIDE)
    for k in np.flatnonzero(near | (longer > WIDE)).tolist():
        if longer[k] <= WIDE or one_edit_apart(a.words[i[k]], b.words[j[k]]):
            yield int(i[k]), int(j[k])


def near_pairs(visitors: list[str], words: list[str]) -> Iterator[tuple[int, int]]:
    """Places of all pairs (visitor, word) that are one edit apart."""
    asked, held = letter_counts(visitors), letter_counts(words)
    telling = np.argsort(-held.std(axis=0), kind="stable")  # levels that part the words best come first
    asked, held = (np.minimum(x[:, telling], 127).astype(np.int8) for x in (asked, held))
    order = np.lexsort(held.T[::-1])
    held = held[order]  # sorted by counts, the words below a node are neighbours
    letters = _Letters(visitors), _Letters(words)
    by_level = np.ascontiguousarray(asked.T)
    everyone = np.ones(len(visitors), np.int8)
    nodes = [(0, 0, len(words), np.arange(len(visitors)), everyone, everyone)]
    reached, waiting = [], 0
    while nodes:
        level, start, stop, who, surplus, deficit = nodes.pop()
        if stop - start <= LEAF_WORDS or level == GROUPS:
            for at in range(start, stop, LEAF_WORDS):
                below = slice(at, min(at + LEAF_WORDS, stop))
                more = held[below, None, level:] - asked[who, level:]
                fits = (np.maximum(more, 0).sum(axis=2) <= surplus) & (np.maximum(-more, 0).sum(axis=2) <= deficit)
                word, visitor = np.nonzero(fits)
                reached.append((who[visitor], order[at + word]))
                waiting += len(word)
        else:
            counts = held[start:stop, level]
            cuts = start + np.append(np.flatnonzero(np.diff(counts, prepend=-1)), len(counts))
            counts = by_level[level, who]
            for a, b in zip(cuts[:-1], cuts[1:]):
                more = held[a, level] - counts
                fits = np.flatnonzero((more <= surplus) & (-more <= deficit))
                if len(fits):
                    more = more[fits]
                    nodes.append((level + 1, a, b, who[fits], surplus[fits] - (more > 0), deficit[fits] - (more < 0)))
        if reached and (waiting >= PAIRS_AT_ONCE or not nodes):
            yield from _verified(*letters, *map(np.concatenate, zip(*reached)))
            reached, waiting = [], 0


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word in its own subtree, as a visitor there, and as a visitor of other subtrees within its budget.

    Of two subtrees that could visit each other, one does.
    """
    unit = np.eye(COARSE, dtype=np.int64)
    abroad = [*unit, *(unit[i] - unit[j] for i in range(COARSE) for j in range(i))]
    for batch in batches:
        words = batch.column("word")
        counts = letter_counts(words.to_pylist())
        coarse = np.stack([counts[:, k::COARSE].sum(axis=1) for k in range(COARSE)], axis=1)
        for visits, step in [(HELD, 0), (AT_HOME, 0), *((ABROAD, step) for step in abroad)]:
            goal = coarse + step
            there = (goal >= 0).all(axis=1)
            subtree = goal[there] @ (1 << 21 * np.arange(COARSE, dtype=np.int64))
            chosen = pa.array(there)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(subtree), visits, np.int32)), pa.array(subtree), words.filter(chosen), batch.column("n").filter(chosen)],
                names=["visits", "subtree", "word", "n"],
            )


def _meet(table: pa.Table) -> pa.Table:
    """Near words of the visitors of a subtree; those from other subtrees are told of there only, so both ways."""
    visits = table["visits"].to_numpy()
    left, right = (table.filter(pa.array(side)) for side in (visits != HELD, visits == HELD))
    pairs = np.array(list(near_pairs(left["word"].to_pylist(), right["word"].to_pylist())), np.int64).reshape(-1, 2)
    abroad = pairs[left["visits"].to_numpy()[pairs[:, 0]] == ABROAD]
    found = []
    for a, b, (i, j) in ((left, right, pairs.T), (right, left, abroad[:, ::-1].T)):
        found.append(pa.table({"word": a["word"].take(i), "near": b["word"].take(j), "near_n": b["n"].take(j)}))
    return pa.concat_tables(found)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one edit apart, in both directions: ``word``, ``near`` and its count ``near_n``."""
    placed = store(words.mapInArrow(_place, _PLACED), new_output_path(words.sparkSession, "placed-words"))
    visits = F.col("visits") != HELD
    size = lambda which: F.ceil(F.count_if(which) / MOST_WORDS)
    sizes = placed.groupBy("subtree").agg(size(visits).alias("down"), size(~visits).alias("across")).where("across > 0")
    piece = lambda n: F.pmod(F.xxhash64("word"), F.col(n))
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    rows = F.when(visits, F.array(piece("down"))).otherwise(every("down"))
    cols = F.when(visits, every("across")).otherwise(F.array(piece("across")))
    cells = join_lookup(placed, sizes, "subtree", "inner").withColumn("i", F.explode(rows)).withColumn("j", F.explode(cols))
    met = cells.select("subtree", "i", "j", "visits", "word", "n").groupBy("subtree", "i", "j")
    return met.applyInArrow(_meet, "word string, near string, near_n long")


def occurrences(docs: DataFrame) -> DataFrame:
    """A row of ``doc_id`` and ``word`` for every run of letters in ``text``, with A-Z in lower case.

    Null texts and texts without letters give no rows. Other columns are ignored.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]+"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", CAPITALS, CAPITALS.lower()))


def spelling_variants(found: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """Lead rare spellings to the frequent word that they most likely stand for.

    ``found`` has a row per occurrence of a ``word``; null words are left out. Words of
    ``least_letters`` letters that occur ``least_count`` times are returned once each, with

    * ``form``: the most frequent word one edit away (ties: the first in code-point
      order), if it occurs at least ``times`` as often; else null
    * ``root``: the last word reached by going on from form to form; the word itself if it has none
    * ``n``, ``n_near``, ``form_n``: occurrences, number of words one edit away, occurrences of the form
    """
    keep = lambda df, name: store(df, new_output_path(found.sparkSession, name))
    counted = found.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    words = keep(counted.where(F.col("n") >= least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    leads = -F.col("best.less") >= times * F.col("n")
    near = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("best.near")).alias("form"), F.when(leads, -F.col("best.less")).alias("form_n"),
    )
    near = keep(near, "near-words")

    # Each round doubles the steps taken; counts grow from form to form, so there is an end.
    ends = near.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = keep(ends.select("word", "root").join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots")
        if ends.where("next is not null").isEmpty():
            break
    return near.join(ends.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
