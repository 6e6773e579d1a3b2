"""Language identification with bit-sliced Bloom filters of character trigrams.

All languages share one filter: a slot holds a bit for each language, so one
lookup returns the set of all languages that use a trigram. A text's language is
the one with the most trigrams, after the share that its bits would match by
chance is taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.wordhash import mix, random_odd, row_sums, slices, with_answers
from ledgerlens.session import new_output_path, store_new

# Slots of the filter for each trigram of the language that has most of them.
SLOTS_PER_GRAM = 8
PROBES = 3
# A trigram that makes up less than this share of a language's text is left out, so a language has 2**20 at most.
LEAST_FREQUENCY = 2.0**-20
# A trigram belongs to a language if it is at least this common there, against the language that uses it most.
LEAST_SHARE = 0.25
UNKNOWN = "und"

_SEEDS = random_odd(PROBES, 31)
_COMPACT = 1 << 20


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed trigrams around each letter, row offsets, and the letters of each row.

    Words are lower-cased; whatever is no letter stands for a word's edge.
    """
    texts = [(x or "").replace("\0", " ") for x in column.to_pylist()]
    joined = "\0".join(["", *texts, ""]).lower()
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    ends = np.flatnonzero(codes == 0)
    middle = np.flatnonzero(letter)
    clean = np.where(letter, codes, np.uint32(32)).astype(np.uint64)
    grams = clean[middle - 1] << np.uint64(42) | clean[middle] << np.uint64(21) | clean[middle + 1]
    return grams, np.searchsorted(middle, ends), np.diff(np.searchsorted(middle, ends))


def _slots(grams: np.ndarray, probe: int, slots: int) -> np.ndarray:
    """Slot of each trigram in a filter of ``slots``, a power of two."""
    return (mix(grams * _SEEDS[probe]) & np.uint64(slots - 1)).astype(np.int64)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts by language, summed up in the task."""
    found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def merged(parts):
        grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        return grams, np.bincount(at, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)

    def out(lang, parts):
        grams, n = merged(parts)
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n)],
            names=["lang", "gram", "n"],
        )

    for whole in batches:
        for batch in slices(whole, "text"):
            grams, rows, _ = trigrams(batch.column("text"))
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                parts = [grams[rows[k] : rows[k + 1]] for k in np.flatnonzero(langs == lang)]
                kept = found.setdefault(lang, [])
                kept.append(np.unique(np.concatenate(parts), return_counts=True))
                if sum(len(g) for g, _ in kept) > _COMPACT:
                    grams_now, n = merged(kept)
                    found[lang] = [(grams_now, n)]
                    if len(grams_now) > _COMPACT // 2:
                        yield out(lang, found.pop(lang))
    for lang, parts in found.items():
        yield out(lang, parts)


@dataclass
class LanguageFilter:
    """The learned filter: language names, a bit mask in each slot, and chance matches per language."""

    languages: list[str]
    masks: np.ndarray
    by_chance: np.ndarray

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The best language and its share of trigrams (0 to 1) for every text."""
        grams, rows, letters = trigrams(column)
        if not self.languages:
            return [UNKNOWN] * len(column), np.zeros(len(column))
        shares = np.zeros((len(self.languages), len(column)))
        slots = [_slots(grams, k, len(self.masks)) for k in range(PROBES)]
        for word in range(self.masks.shape[1]):
            held = self.masks[slots[0], word]
            for at in slots[1:]:
                held &= self.masks[at, word]
            for bit in range(min(64, len(self.languages) - 64 * word)):
                hits = row_sums((held >> np.uint64(bit) & np.uint64(1)).astype(np.int64), rows)
                shares[64 * word + bit] = hits / np.maximum(letters, 1)
        shares = (shares - self.by_chance[:, None]) / (1 - self.by_chance[:, None])
        best = shares.argmax(axis=0)
        score = np.where(letters > 0, np.clip(shares.max(axis=0), 0, 1), 0)
        return [self.languages[b] if n else UNKNOWN for b, n in zip(best, letters)], score


def learn(docs: DataFrame) -> LanguageFilter:
    """Build the filter from the columns ``text`` and ``lang`` of all rows that have both.

    Counts cover every row. The filter grows with the number of trigrams of the richest
    language, so that texts rarely match by chance; it has 2**23 slots at most.
    """
    labelled = docs.where("lang is not null and text is not null").select("text", "lang")
    counts = labelled.mapInArrow(_counts, "lang string, gram long, n long").groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    path = new_output_path(docs.sparkSession, "trigrams")
    counts.write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    totals = sorted(((r.n, r.lang) for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()), key=lambda t: (-t[0], t[1]))
    languages = [lang for _, lang in totals]
    words = max(1, -(-len(languages) // 64))
    if not languages:
        return LanguageFilter([], np.zeros((1, words), np.uint64), np.zeros(0))
    known = docs.sparkSession.createDataFrame(
        [(lang, k // 64, (1 << k % 64) - (1 << 64 if k % 64 == 63 else 0), n) for k, (n, lang) in enumerate(totals)],
        "lang string, word int, bit long, total long",
    )
    shares = counts.join(F.broadcast(known), "lang").withColumn("share", F.col("n") / F.col("total"))
    shares = shares.where(F.col("share") >= LEAST_FREQUENCY)
    most = shares.groupBy("gram").agg(F.max("share").alias("most"))
    typical = shares.join(most, "gram").where(F.col("share") >= LEAST_SHARE * F.col("most"))
    typical = store_new(typical.select("gram", "word", "bit"), "typical-trigrams")
    richest = typical.groupBy("word", "bit").count().agg(F.max("count")).first()[0] or 1
    size = 1 << (SLOTS_PER_GRAM * richest - 1).bit_length()
    masks = np.zeros((size, words), np.uint64)

    def to_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = batch.column("gram").to_numpy(zero_copy_only=False).view(np.uint64)
            slots = np.concatenate([_slots(grams, k, size) for k in range(PROBES)])
            repeat = lambda name: pa.array(np.tile(batch.column(name).to_numpy(zero_copy_only=False), PROBES))
            yield pa.RecordBatch.from_arrays([pa.array(slots), repeat("word"), repeat("bit")], names=["slot", "word", "bit"])

    filled = (
        typical.mapInArrow(to_slots, "slot long, word int, bit long")
        .groupBy("slot", "word")
        .agg(F.bit_or("bit").alias("bits"))
        .toPandas()
    )
    masks[filled["slot"].to_numpy(), filled["word"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    fill = [np.mean(masks[:, k // 64] >> np.uint64(k % 64) & np.uint64(1)) for k in range(len(languages))]
    return LanguageFilter(languages, masks, np.array(fill) ** PROBES)


def identify(docs: DataFrame, model: LanguageFilter, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to every row; existing columns of these names are replaced.

    ``lang_pred`` is a learned language, or ``und`` with score 0 for a null text,
    one without letters, or a model that has learned nothing. The score is the
    share of the text's trigrams that are typical of the language. Ties go to the
    language with more training text.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return with_answers(docs, text, lambda column: sent.value.predict(column), "lang_pred string, lang_score double")
