"""Hard negatives for contrastive training, by exact integer matrix products.

Vectors become integers and are packed into tiles. Tiles of anchors meet tiles of
candidates in the cells of a grid, and Strassen's recursion multiplies them in 64-bit
integers, so scores are exact. A first pass keeps a heap of each anchor's best
positives; these set windows of scores, and a second pass keeps a heap of the best
candidates with other labels in each window. Heaps of different cells are merged by rank.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint

TILE_ROWS = 2048
# Tiles of either side that meet in one cell, which bounds a task's memory.
CELL_TILES = 4
# Side of a block from which on it is multiplied as it is.
LEAF = 32

_TILE = "tile long, dim int, width int, ids binary, labels binary, vectors binary"


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two int64 matrices by seven half-sized products, exact modulo 2**64."""
    rows, inner, cols = *a.shape, b.shape[1]
    if min(rows, inner, cols) <= LEAF:
        return a @ b
    half = [-(-n // 2) for n in (rows, inner, cols)]
    a = np.pad(a, ((0, 2 * half[0] - rows), (0, 2 * half[1] - inner)))
    b = np.pad(b, ((0, 2 * half[1] - inner), (0, 2 * half[2] - cols)))
    r, i, c = half
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    m1 = strassen(a11 + a22, b11 + b22)
    m2 = strassen(a21 + a22, b11)
    m3 = strassen(a11, b12 - b22)
    m4 = strassen(a22, b21 - b11)
    m5 = strassen(a11 + a12, b22)
    m6 = strassen(a21 - a11, b11 + b12)
    m7 = strassen(a12 - a22, b21 + b22)
    out = np.empty((2 * r, 2 * c), np.int64)
    out[:r, :c], out[:r, c:] = m1 + m4 - m5 + m7, m3 + m5
    out[r:, :c], out[r:, c:] = m2 + m4, m1 - m2 + m3 + m6
    return out[:rows, :cols]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tiles of vectors of one length, ordered by label and id, in the narrowest integers that hold them."""
    waiting = defaultdict(list)

    def tile(dim: int, rows: list) -> pa.RecordBatch:
        rows.sort(key=lambda row: row[:2])
        labels, ids = (np.array([row[k] for row in rows], np.int64) for k in (0, 1))
        vectors = np.array([row[2] for row in rows], np.int64).reshape(len(rows), dim)
        most = int(np.abs(vectors).max(initial=0))
        width = next(w for w in (1, 2, 4, 8) if most < 1 << 8 * w - 1)
        number = int(np.bitwise_xor.reduce(ids * np.int64(0x9E3779B97F4A7C1)) & np.int64((1 << 62) - 1))
        packed = vectors.astype(f"<i{width}").tobytes()
        columns = zip(([number], [dim], [width], [ids.tobytes()], [labels.tobytes()], [packed]),
                      (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names=["tile", "dim", "width", "ids", "labels", "vectors"])

    for batch in batches:
        for i, label, v in zip(batch.column("id").to_pylist(), batch.column("label").to_pylist(), batch.column("vector")):
            v = v.values.to_numpy(zero_copy_only=False)
            rows = waiting[len(v)]
            rows.append((label, i, v))
            if len(rows) == TILE_ROWS:
                yield tile(len(v), waiting.pop(len(v)))
    for dim, rows in waiting.items():
        yield tile(dim, rows)


class _Tile:
    def __init__(self, row: dict):
        self.ids, self.labels = (np.frombuffer(row[name], np.int64) for name in ("ids", "labels"))
        vectors = np.frombuffer(row["vectors"], f"<i{row['width']}")
        self.vectors = vectors.reshape(len(self.ids), row["dim"]).astype(np.int64)
        self.number = row["tile"]
        self.windows = defaultdict(list)
        for found in row.get("windows") or ():
            self.windows[found["anchor_id"]].append((found["positive_id"], found["positive_score"]))

    def groups(self) -> Iterator[tuple[int, slice]]:
        """Each label with the rows that have it."""
        cuts = np.flatnonzero(np.diff(self.labels, prepend=self.labels[:1] - 1, append=self.labels[-1:] + 1))
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield int(self.labels[a]), slice(a, b)


def _keep(heap: list, k: int, scores: np.ndarray, ids: np.ndarray) -> None:
    """Push the best of some candidates onto a heap of (score, -id) that holds ``k`` at most."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        near = scores >= least
        scores, ids = scores[near], ids[near]
    for item in zip(scores.tolist(), (-ids).tolist()):
        if len(heap) < k:
            heapq.heappush(heap, item)
        elif item > heap[0]:
            heapq.heapreplace(heap, item)


def _positives(anchors: _Tile, held: list[_Tile], k: int) -> Iterator[tuple]:
    """Each anchor's best rows of its own label."""
    for label, rows in anchors.groups():
        heaps = [[] for _ in anchors.ids[rows]]
        for tile in held:
            same = slice(*np.searchsorted(tile.labels, [label, label + 1]))
            ids = tile.ids[same]
            scores = strassen(anchors.vectors[rows], tile.vectors[same].T)
            for heap, anchor, row in zip(heaps, anchors.ids[rows], scores):
                other = ids != anchor
                _keep(heap, k, row[other], ids[other])
        for anchor, heap in zip(anchors.ids[rows].tolist(), heaps):
            for score, minus in heap:
                yield anchors.number, anchor, -minus, score


def _negatives(anchors: _Tile, held: list[_Tile], k: int, window: tuple[int, int]) -> Iterator[tuple]:
    """The best rows of other labels whose score lies in a window below that of an anchor's positive."""
    heaps = defaultdict(list)
    for tile in held:
        scores = strassen(anchors.vectors, tile.vectors.T)
        for anchor, label, row in zip(anchors.ids.tolist(), anchors.labels, scores):
            other = tile.labels != label
            for positive, score in anchors.windows[anchor]:
                low, high = -(-window[0] * score // 100), window[1] * score // 100
                fits = other & (row >= low) & (row <= high)
                _keep(heaps[anchor, positive, score], k, row[fits], tile.ids[fits])
    for (anchor, positive, positive_score), heap in heaps.items():
        for score, minus in heap:
            yield anchor, positive, -minus, positive_score, score


def _usable(vectors: DataFrame, is_anchor: Column, scale: int, id: str, vector: str, label: str) -> DataFrame:
    """One row of whole numbers per id, for vectors that can be multiplied in 64 bits."""
    finite = ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    length = F.aggregate("v", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x * scale).cast("double"), 2))
    rows = vectors.select(
        F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.col(vector).cast("array<double>").alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    ).where("id is not null and label is not null and v is not null")
    whole = F.transform("v", lambda x: F.floor(x * scale).cast("long"))
    rows = rows.where(finite).where(length < 2.0**62).select("id", "asks", F.struct("label", whole.alias("vector")).alias("row"))
    return rows.groupBy("id").agg(F.min("row").alias("row"), F.bool_or("asks").alias("asks")).select("id", "row.*", "asks")


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
    scale: int = 256, id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's positives, but not higher.

    Components become ``floor(scale * x)`` and a score is the integer inner product
    with the anchor. The positives of a row where ``is_anchor`` holds are the
    ``positives`` best rows of its label. For each of them the best ``negatives`` rows of
    other labels are returned whose score lies within ``window``, in per cent of the
    positive's score: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``. Ties go to the smaller id.

    Rows with a null id or label take no part, nor do vectors that are null, hold null
    or non-finite components or are longer than 2**31 after scaling. An id on
    several rows counts once, with its smallest label and vector. Vectors are compared
    with those of their own length only. Other columns are ignored.
    """
    usable = checkpoint(_usable(vectors, is_anchor, scale, id, vector, label))
    pack = lambda rows: checkpoint(rows.select("id", "label", "vector").mapInArrow(_pack, _TILE))
    tiles, anchors = pack(usable), pack(usable.where("asks"))
    across, down = (max(1, -(-df.count() // CELL_TILES)) for df in (tiles, anchors))
    place = lambda n: F.pmod("tile", F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = tiles.select(every(down).alias("i"), place(across).alias("j"), "*")

    def meet(asked: DataFrame, search: Callable[[_Tile, list[_Tile]], Iterator[tuple]], names: list[str]) -> DataFrame:
        def cell(left: pa.Table, right: pa.Table) -> pa.Table:
            candidates = [_Tile(row) for row in right.to_pylist()]
            found = [row for tile in left.to_pylist() for row in search(_Tile(tile), candidates)]
            columns = zip(*found) if found else [[] for _ in names]
            return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)

        placed = asked.select(place(down).alias("i"), every(across).alias("j"), "*")
        return placed.groupBy("i", "j", "dim").cogroup(held.groupBy("i", "j", "dim")).applyInArrow(
            cell, ", ".join(f"{name} long" for name in names)
        )

    def best(found: DataFrame, by: list[str], kind: str, k: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.col(f"{kind}_score").desc(), f"{kind}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = meet(anchors, lambda tile, held: _positives(tile, held, positives), ["tile", "anchor_id", "positive_id", "positive_score"])
    windows = best(near, ["anchor_id"], "positive", positives).groupBy("tile").agg(
        F.collect_list(F.struct("anchor_id", "positive_id", "positive_score")).alias("windows")
    )
    hard = meet(
        anchors.join(checkpoint(windows), "tile"), lambda tile, held: _negatives(tile, held, negatives, window),
        ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"],
    )
    ranked = best(hard, ["anchor_id", "positive_id"], "negative", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
