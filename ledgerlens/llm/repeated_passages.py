"""Passages that occur more than once, found by refining buckets of equal substrings.

All substrings of ``length`` bytes that are equal have to end up in one bucket. As in
suffix sorting by bucket refinement, the first buckets hold positions with the same
q-gram, and a bucket is split by the bucket identifiers of later offsets:

* The identifier of 2h bytes at a position is made from those of h bytes at the
  position and at h bytes further on, so each doubling reuses the last one.
* A substring belongs to the bucket of its least q-gram. Neighbouring substrings
  mostly share that q-gram; such a run is one row, and q-grams that occur once end there.
* Runs with the same q-gram are split by the identifiers along the whole run. Where
  equal runs meet, all their substrings repeat.
* Buckets that still hold different runs are split once more, by each single substring.

Identifiers are 64-bit fingerprints, and two of them decide every comparison, so Spark
can group by them and no bucket has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.wordhash import mix, release_memory, text_buffer
from ledgerlens.session import new_output_path, store

SEGMENT = 1 << 20
# Low bits of a q-gram's identifier that give way to its place, so that the first of equal ones is least.
PLACE_BITS = 22
# Rows, or entries of lists, up to which a counted side of a join is broadcast.
BROADCAST_ROWS = 1_000_000

_HERE, _THERE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_TOP = np.uint64((1 << 64) - 1)


def gram_length(length: int) -> int:
    """The q of the first buckets: a power of two that leaves a choice of q-grams in each substring."""
    if not 12 <= length <= SEGMENT:
        raise ValueError(f"repeated passages need a length from 12 to {SEGMENT} bytes")
    return 1 << (2 * length // 3).bit_length() - 1


def identifiers(raw: np.ndarray, size: int) -> np.ndarray:
    """Identifier of the ``size`` bytes (a power of two from 8) at every position that has as many."""
    ids = raw.astype(np.uint64)
    h = 1
    while h < size:
        if len(ids) <= h:
            return ids[:0]
        if h < 8:  # up to eight bytes are their own identifier
            ids = ids[:-h] | ids[h:] << np.uint64(8 * h)
        else:
            ids = ids[:-h] * _HERE + ids[h:] * _THERE
            ids ^= ids >> np.uint64(29)
        h *= 2
    return mix(ids)


def _joined(ids: np.ndarray, gram: int, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Identifier of the bytes from ``start`` to ``stop``, from those of the q-grams that cover them."""
    total = (stop - start).astype(np.uint64)
    last = stop - gram
    for step in range(-(-int((stop - start).max(initial=0)) // gram)):
        total = mix(total * _HERE + ids[np.minimum(start + step * gram, last)])
    return total


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` successive values."""
    blocks = np.append(values, np.full(-len(values) % width, _TOP)).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


def _runs(length: int):
    """Rows of (gram, run, text_id, first, last): successive substrings with the same least q-gram."""
    gram = gram_length(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = text_buffer(batch.column("text"))
            text_ids = batch.column("text_id").to_numpy(zero_copy_only=False)
            for at in range(0, len(raw) - length + 1, SEGMENT):
                ids = identifiers(raw[at : at + SEGMENT + length - 1], gram)
                places = np.arange(len(ids), dtype=np.uint64)
                low = np.uint64((1 << PLACE_BITS) - 1)
                chosen = (_least(ids & ~low | places, length - gram + 1) & low).astype(np.int64)
                starts = np.arange(len(chosen))
                row = np.searchsorted(offsets, starts + at, "right") - 1
                inside = starts + at + length <= offsets[row + 1]
                starts, chosen, row = starts[inside], chosen[inside], row[inside]
                if not len(starts):
                    continue
                new = np.append(True, (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1]))
                first = starts[new]
                last = starts[np.append(np.flatnonzero(new)[1:], len(starts)) - 1]
                chosen, row = chosen[new], row[new]
                whole = _joined(ids, gram, first, last + length)
                whole = mix(whole + (chosen - first).astype(np.uint64))
                begin = at - offsets[row]
                yield _batch(
                    gram=ids[chosen].view(np.int64), run=whole.view(np.int64), text_id=text_ids[row],
                    first=(first + begin).astype(np.int32), last=(last + begin).astype(np.int32),
                )
            release_memory()

    return run


def _substrings(length: int):
    """Rows of (gram, whole, text_id, first): every single substring of the listed runs of a text."""
    gram = gram_length(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # copies of a text say nothing new
        for batch in batches:
            raw, offsets = text_buffer(batch.column("text"))
            waiting, size = [], 0
            for text_id, begin, runs in zip(batch.column("text_id").to_pylist(), offsets, batch.column("runs")):
                if text_id in seen:
                    continue
                seen.add(text_id)
                parts = [runs.values.field(name).to_numpy() for name in ("gram", "first", "last")]
                for bucket, first, last in zip(*parts):
                    waiting.append((bucket, text_id, first, last - first + 1, raw[begin + first : begin + last + length]))
                    size += len(waiting[-1][-1])
                    if size >= SEGMENT:
                        yield spell(waiting)
                        waiting, size = [], 0
            if waiting:
                yield spell(waiting)
            release_memory()

    def spell(waiting: list) -> pa.RecordBatch:
        buckets, texts, firsts, counts, pieces = zip(*waiting)
        counts = np.array(counts, np.int64)
        ids = identifiers(np.concatenate(pieces), gram)
        step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        begins = np.cumsum([0] + [len(p) for p in pieces[:-1]])
        starts = np.repeat(begins, counts) + step
        return _batch(
            gram=np.repeat(np.array(buckets, np.int64), counts),
            whole=_joined(ids, gram, starts, starts + length).view(np.int64),
            text_id=np.repeat(np.array(texts, np.int64), counts),
            first=(np.repeat(np.array(firsts, np.int64), counts) + step).astype(np.int32),
        )

    return run


def _cut(length: int):
    """Take the repeated bytes out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = text_buffer(batch.column("text"))
            removed, spans, kept = [], [], []
            for begin, end, runs in zip(offsets[:-1], offsets[1:], batch.column("runs")):
                text = raw[begin:end]
                starts = stops = np.zeros(0, np.int64)
                if runs.is_valid:
                    first, last = (runs.values.field(name).to_numpy() for name in ("first", "last"))
                    order = np.argsort(first)
                    first, stop = first[order], np.maximum.accumulate(last[order]) + length
                    gap = np.flatnonzero(first[1:] > stop[:-1])
                    starts, stops = first[np.append(0, gap + 1)], stop[np.append(gap, len(stop) - 1)]
                edges = zip(np.append(0, stops), np.append(starts, len(text)))
                kept.append(b"".join(text[a:b].tobytes() for a, b in edges))
                removed.append(len(text) - len(kept[-1]))
                spans.append(len(starts))
            lengths = np.diff(offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )
            release_memory()

    return run


def _beside_texts(texts: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    """Texts with the list of their runs; a small set of lists is broadcast."""
    lists = runs.groupBy("text_id").agg(F.collect_set(F.struct(*[c for c in runs.columns if c != "text_id"])).alias("runs"))
    lists = store(lists, new_output_path(texts.sparkSession, "text-runs"))
    few = (lists.agg(F.sum(F.size("runs"))).first()[0] or 0) <= BROADCAST_ROWS
    return texts.join(F.broadcast(lists) if few else lists, "text_id", how)


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts anywhere else.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are taken
    as UTF-8 bytes, matches never cross documents, overlapping occurrences count, and
    all strings are judged on the input. Returns a row per input row: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the
    remaining bytes; a cut may split a character, so these are binary. Null and empty
    texts have no bytes. Repeated rows are occurrences of their own, whatever their id.
    """
    spark = docs.sparkSession
    keep = lambda df, name: store(df, new_output_path(spark, name))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"))
    long = texts.where(F.octet_length("text") >= length).select("text_id", "text")
    runs = keep(long.mapInArrow(_runs(length), "gram long, run long, text_id long, first int, last int"), "passage-runs")

    grams = keep(runs.groupBy("gram").count().where("count > 1").select("gram"), "repeated-grams")
    few = grams.count() <= BROADCAST_ROWS
    shared = keep(runs.join(F.broadcast(grams) if few else grams, "gram", "left_semi"), "shared-runs")
    one = F.min(F.struct("text_id", "first", "last")).alias("one")
    kinds = keep(shared.groupBy("gram", "run").agg(F.count("*").alias("n"), one), "run-kinds")
    repeated = shared.join(kinds.where("n > 1"), ["gram", "run"], "left_semi").select("text_id", "first", "last")

    # Where different runs share a q-gram, some of their substrings may still be equal.
    mixed = kinds.groupBy("gram").count().where("count > 1")
    open_runs = kinds.join(mixed, "gram", "left_semi").select("gram", "one.*")
    beside = _beside_texts(long, open_runs, "inner").select("text_id", "text", "runs")
    single = keep(beside.mapInArrow(_substrings(length), "gram long, whole long, text_id long, first int"), "substrings")
    twice = single.groupBy("gram", "whole").count().where("count > 1")
    found = single.join(twice, ["gram", "whole"], "left_semi").select("text_id", "first", F.col("first").alias("last"))

    marked = _beside_texts(texts, repeated.union(found), "left").select("doc_id", "text", "runs")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return marked.mapInArrow(_cut(length), f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
