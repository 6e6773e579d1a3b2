"""Vectorised hashing of the words of an Arrow text column.

Words are runs of bytes other than space and 0x09-0x0D, with A-Z lower-cased.
A word's hash is a polynomial in its bytes, read off one running sum over the
whole batch, so no Python string is made and the cost per byte is constant.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SEGMENT_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def random_odd(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    return np.random.Generator(np.random.PCG64(seed)).integers(
        0, 1 << 64, n, dtype=np.uint64
    ) | np.uint64(1)


_CODE = random_odd(256, 11)
_CODE[ord("A") : ord("Z") + 1] = _CODE[ord("a") : ord("z") + 1]
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SEGMENT_BYTES + 1)
        made = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        _powers = (made[0], made[1])
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; nulls are empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if n == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def segments(raw: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut a buffer into pieces of about ``SEGMENT_BYTES`` that split no word."""
    start, end = 0, len(raw)
    while start < end:
        stop = start + SEGMENT_BYTES
        if stop >= end:
            yield start, end
            return
        row = offsets[np.searchsorted(offsets, stop, "right") - 1]
        if row > start:
            stop = int(row)
        else:
            step = 4096
            back = np.flatnonzero(_SPACE[raw[max(start + 1, stop - step) : stop]])
            if len(back):
                stop = max(start + 1, stop - step) + int(back[-1])
            else:  # a very long word: go on to its end
                limit = int(offsets[np.searchsorted(offsets, start, "right")])
                while stop < limit and not _SPACE[raw[stop]]:
                    ahead = np.flatnonzero(_SPACE[raw[stop : min(limit, stop + SEGMENT_BYTES)]])
                    stop = stop + int(ahead[0]) if len(ahead) else min(limit, stop + SEGMENT_BYTES)
        yield start, stop
        start = stop


class Words:
    """Hashes of all words of a batch; ``rows`` holds each text's first word, then the total.

    With ``prefixes``, ``prefix[n]`` holds the hash of each word's first ``n``
    bytes, or 0 for words that are not longer than that.
    """

    def __init__(self, column: pa.Array, prefixes: tuple[int, ...] = ()):
        raw, offsets = text_buffer(column)
        hashes, starts_all = [], []
        prefix: dict[int, list[np.ndarray]] = {n: [] for n in prefixes}
        for a, b in segments(raw, offsets):
            part = raw[a:b]
            ink = ~_SPACE[part]
            inside = offsets[np.searchsorted(offsets, a) : np.searchsorted(offsets, b)] - a
            first = ink.copy()
            first[1:] &= ~ink[:-1]
            first[inside[ink[inside]]] = True
            starts = np.flatnonzero(first)
            if not len(starts):
                continue
            last = ink.copy()
            last[:-1] &= ~ink[1:] | first[1:]
            ends = np.flatnonzero(last) + 1
            power, inverse = powers(len(part) + 1)
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_CODE[part] * power[: len(part)], out=total[1:])
            before, back = total[starts], inverse[starts]
            hashes.append(mix((total[ends] - before) * back))
            for n, found in prefix.items():
                long = ends - starts > n
                at = np.where(long, starts + n, 0)
                found.append(np.where(long, mix((total[at] - before) * back + np.uint64(n)), np.uint64(0)))
            starts_all.append(starts + a)
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        self.hashes = join(hashes, np.uint64)
        self.prefix = {n: join(found, np.uint64) for n, found in prefix.items()}
        self.rows = np.searchsorted(join(starts_all, np.int64), offsets)

    def row_of(self) -> np.ndarray:
        """The row index of every word."""
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def row_sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of the values of each row, given each row's first position and the total."""
    running = np.zeros(len(values) + 1, values.dtype if values.dtype.kind != "b" else np.int64)
    np.cumsum(values, out=running[1:])
    return running[rows[1:]] - running[rows[:-1]]


def release_memory() -> None:
    """Give freed memory back to the system: Python workers stay alive between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, text: str | int, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut an Arrow batch into runs of whole rows of about ``most`` bytes of text."""
    _, offsets = text_buffer(batch.column(text))
    at = 0
    while at < batch.num_rows:
        to = int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1
        to = min(max(to, at + 1), batch.num_rows)
        yield batch.slice(at, to - at)
        at = to
    release_memory()


def with_answers(docs: DataFrame, text: str, answer: Callable[[pa.Array], Sequence], schema: str) -> DataFrame:
    """Add the columns of ``schema`` that ``answer`` gives for the texts; existing ones of these names are replaced.

    Only the texts go to Python and only the answers come back, so wide rows cost no memory there.
    """
    fields = StructType.fromDDL(schema)
    kinds = to_arrow_schema(fields)

    def run(column: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.struct(kinds))]
        for batch in slices(pa.RecordBatch.from_arrays([column], names=["text"]), "text"):
            found = [pa.array(x, kind.type) for x, kind in zip(answer(batch.column("text")), kinds)]
            parts.append(pa.StructArray.from_arrays(found, fields=list(kinds)))
        return pa.concat_arrays(parts)

    others = [c for c in docs.columns if c not in fields.names]
    place = "_answers"
    while place in others:
        place += "_"
    # Taken for deterministic, it would run once more for each filter on its answers.
    asked = F.arrow_udf(run, fields).asNondeterministic()
    found = docs.withColumn(place, asked(F.col(f"`{text}`")))
    return found.select(*[F.col(f"`{c}`") for c in others], *[F.col(place)[c].alias(c) for c in fields.names])
