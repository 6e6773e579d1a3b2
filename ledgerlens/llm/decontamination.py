"""Benchmark passages in training texts, found by spaced seeds.

A seed hashes the words of a window under a fixed mask that ignores some
positions, so a passage is still found where single words were replaced. Every
hit fixes an alignment of text and benchmark item; the words are then compared
along it. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint

# Word positions that a seed reads, by the length from which items use it. However the replaced
# words that LEAST_SHARE allows are placed, one seed of an item stays whole (tried for up to 25 words).
MASKS = {
    3: ((0, 1, 2),),
    4: ((0, 1, 2, 3), (0, 2, 3, 4), (0, 1, 3, 4), (0, 1, 2, 4)),
    16: ((0, 1, 2, 3, 5), (0, 1, 3, 4, 6)),
}
# Items of fewer words are everyday phrases, which count only where they are the whole text.
LEAST_WORDS = min(MASKS)
# Share of an item's words that must stand in the text, in order and in place.
LEAST_SHARE = 0.8
# A part of an item counts as well if it has so many matches, less four for each replaced word.
LEAST_RUN = 13
# Seeds (about 40 bytes) and ids up to which a counted table is broadcast.
BROADCAST_ROWS = 500_000


def _words(text: str) -> Column:
    """Lower-cased words of letters and digits; punctuation is dropped."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _length_class(words: str) -> Column:
    """The key of ``MASKS`` that items of this length use, or 0 below all of them."""
    return F.greatest(*[F.when(F.size(words) >= least, least).otherwise(0) for least in (0, *MASKS)])


def _seeds(rows: DataFrame, classes: list[int], *kept: str, own: bool = False) -> DataFrame:
    """One row for each window and mask of the length ``classes``: ``kept`` columns, ``at`` and ``seed``.

    With ``own``, rows use only the masks of their own length.
    """
    words, at = F.col("words"), F.col("at")
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - LEAST_WORDS, F.lit(0))))
    windows = rows.where(F.size("words") > 0).select(*kept, "words", _length_class("words").alias("class"), starts.alias("at"))
    hashes = [F.when(F.col("class") == 0, F.xxhash64(F.lit(0), words))]
    for least in classes:
        for k, mask in enumerate(MASKS.get(least, ())):
            fits = at + max(mask) < F.size("words")
            seed = F.xxhash64(F.lit(least), F.lit(k), *[F.get("words", at + i) for i in mask])
            hashes.append(F.when(fits & (F.col("class") == least) if own else fits, seed))
    return windows.select(*kept, "at", F.explode(F.array(*hashes)).alias("seed")).where("seed is not null")


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``. Returns one row for each pair: ``doc_id``, ``item_id``,
    ``first_word`` (where the item starts in the text; negative if its start is
    cut off), ``n_matched`` and ``share`` of the item's words. A pair counts if
    80 % of the item's words match along one alignment, or if a part of it does
    over at least 13 words.

    Items of three or four words must stand in the text without a replaced word;
    those of one or two count only where they are the whole text. Rows with a null
    id, or without any word, take no part. An id on several rows stands for all its
    texts.
    """
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", _words("text").alias("words"))
    items = benchmark.where("item_id is not null and text is not null").select("item_id", _words("text").alias("item"))
    items = checkpoint(items.distinct())
    classes = sorted(r[0] for r in items.select(_length_class("item")).distinct().collect())
    known = _seeds(items.withColumnRenamed("item", "words"), classes, "item_id", own=True)
    known = checkpoint(known.select("seed", "item_id", F.col("at").alias("item_at")))
    hits = checkpoint(
        _seeds(texts, classes, "doc_id")
        .join(_small(known), "seed")
        .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("first_word"))
        .distinct()
    )
    hit_ids = checkpoint(hits.select("doc_id").distinct())
    found = docs.join(_small(hit_ids), "doc_id", "left_semi").where("text is not null")
    window = F.greatest(F.col("first_word"), F.lit(0))
    before = F.greatest(-F.col("first_word"), F.lit(0))
    aligned = (
        hits.join(found.select("doc_id", _words("text").alias("words")), "doc_id")
        .join(_small(items), "item_id")
        .where(window < F.size("words"))
        .withColumn("part", F.slice("words", window + 1, F.greatest(F.size("item") - before, F.lit(0))))
        .withColumn("same", F.zip_with("part", F.slice("item", before + 1, F.greatest(F.size("part"), F.lit(0))), lambda a, b: a.eqNullSafe(b)))
    )
    none = F.struct(F.lit(0).alias("run"), F.lit(0).alias("best"), F.lit(0).alias("n"))

    def follow(state: Column, same: Column) -> Column:
        run = F.greatest(state.run + F.when(same, 1).otherwise(-4), F.lit(0))
        return F.struct(run.alias("run"), F.greatest(state.best, run).alias("best"), (state.n + same.cast("int")).alias("n"))

    judged = aligned.select(
        "doc_id", "item_id", "first_word", F.size("item").alias("size"), F.aggregate("same", none, follow).alias("got")
    ).where((F.col("got.n") >= LEAST_SHARE * F.col("size")) | (F.col("got.best") >= LEAST_RUN))
    best = judged.groupBy("doc_id", "item_id").agg(
        F.max(F.struct(F.col("got.n").alias("n"), -F.col("first_word"), "first_word", "size")).alias("best")
    )
    return best.select(
        "doc_id", "item_id", "best.first_word", F.col("best.n").alias("n_matched"), (F.col("best.n") / F.col("best.size")).alias("share")
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; rows with a null id stay."""
    leaks = checkpoint(contaminated(docs, benchmark).select("doc_id").distinct())
    return docs.join(_small(leaks), "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
