"""Exact nearest neighbours by a block matrix join on int8 codes.

Vectors are packed into tiles and rounded to int8. Tiles of queries meet tiles of
candidates in the cells of a grid; one matrix product of codes gives all inner
products of a cell, each with a bound on its rounding error. Only pairs that may
still be among a query's best are computed again from the original vectors, and
heaps keep the best of them.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint

TILE_ROWS = 2048
# Tiles of either side that meet in one cell, which bounds a task's memory.
CELL_TILES = 4
_TILE = "tile long, dim int, ids binary, vectors binary"


def _usable(vector: str) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~F.coalesce(bad, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tiles of vectors of one length; what is left over at the end forms smaller ones."""
    waiting = defaultdict(list)

    def tile(dim: int, rows: list) -> pa.RecordBatch:
        ids = np.array([i for i, _ in rows], np.int64)
        number = int(np.bitwise_xor.reduce(ids * np.int64(0x9E3779B97F4A7C1)) & np.int64((1 << 62) - 1))
        vectors = np.stack([v for _, v in rows])
        columns = [[number], [dim], [ids.tobytes()], [vectors.tobytes()]]
        kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["tile", "dim", "ids", "vectors"])

    for batch in batches:
        for i, v in zip(batch.column("id").to_pylist(), batch.column("vector")):
            v = v.values.to_numpy(zero_copy_only=False)
            rows = waiting[len(v)]
            rows.append((i, v))
            if len(rows) == TILE_ROWS:
                yield tile(len(v), waiting.pop(len(v)))
    for dim, rows in waiting.items():
        yield tile(dim, rows)


class _Tile:
    """Vectors of a tile with their int8 codes and what the rounding left out."""

    def __init__(self, dim: int, ids: bytes, vectors: bytes):
        self.ids = np.frombuffer(ids, np.int64)
        self.exact = np.frombuffer(vectors, np.float64).reshape(-1, dim)
        scale = np.abs(self.exact).max(axis=1, keepdims=True) / 127
        scale[scale == 0] = 1
        codes = np.rint(self.exact / scale).astype(np.int8)
        rounded = codes * scale
        self.codes = codes.astype(np.float32)  # integers up to 127: products add up exactly below dimension 1000
        self.scale = scale[:, 0]
        self.norm = np.linalg.norm(self.exact, axis=1)
        self.rounded_norm = np.linalg.norm(rounded, axis=1)
        self.lost = np.linalg.norm(self.exact - rounded, axis=1)


def _search(queries: _Tile, tiles: list[_Tile], k: int) -> list[list[tuple[float, int]]]:
    """The best (score, -id) of each query over some tiles, highest first."""
    best: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
    floor = np.full(len(best), -np.inf)
    for tile in tiles:
        near = (queries.codes @ tile.codes.T) * queries.scale[:, None] * tile.scale
        slack = np.outer(queries.norm, tile.lost) + np.outer(queries.lost, tile.rounded_norm)
        slack += 1e-6 * np.outer(queries.norm, tile.norm)
        own = queries.ids[:, None] == tile.ids
        near[own] = -np.inf
        if near.shape[1] > k:
            sure = np.partition(near - slack, -k, axis=1)[:, -k]
            floor = np.maximum(floor, sure)
        row, col = np.nonzero((near + slack >= floor[:, None]) & ~own)
        score = np.empty(len(row))
        for at in range(0, len(row), 1 << 16):
            part = slice(at, at + (1 << 16))
            score[part] = (queries.exact[row[part]] * tile.exact[col[part]]).sum(axis=1)
        cuts = np.searchsorted(row, np.arange(len(best) + 1))
        scores, ids = score.tolist(), (-tile.ids[col]).tolist()
        for q, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if a < b:
                best[q] = heapq.nlargest(k, chain(best[q], zip(scores[a:b], ids[a:b])))
                if len(best[q]) == k:
                    floor[q] = max(floor[q], best[q][-1][0])
    return best


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for every row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``id`` under its own name and
    ``score`` in double precision; ties go to the smaller id. All candidates are
    returned if there are fewer than ``k``. Rows with a null id, and vectors that
    are null, empty, all zero or hold null or non-finite values, take no part. An
    id on several rows counts once, with its smallest vector. Vectors are
    compared with those of their own length only.
    """
    doubles = F.col(vector).cast("array<double>")
    usable = vectors.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("id"), doubles.alias("vector"), is_query.alias("asks"))
    usable = usable.where(_usable("vector")).groupBy("id").agg(F.min("vector").alias("vector"), F.bool_or("asks").alias("asks"))
    usable = checkpoint(usable)
    pack = lambda rows: checkpoint(rows.select("id", "vector").mapInArrow(_pack, _TILE))
    tiles, asking = pack(usable), pack(usable.where("asks"))
    across, down = (max(1, -(-df.count() // CELL_TILES)) for df in (tiles, asking))
    place = lambda n: F.pmod("tile", F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asking.select(place(down).alias("i"), every(across).alias("j"), "dim", "ids", "vectors")
    right = tiles.select(every(down).alias("i"), place(across).alias("j"), "dim", "ids", "vectors")

    def cell(asked: pa.Table, held: pa.Table) -> pa.Table:
        out: tuple[list, list, list] = ([], [], [])
        read = lambda table: [_Tile(r["dim"], r["ids"], r["vectors"]) for r in table.to_pylist()]
        candidates = read(held)
        for queries in read(asked):
            for query, found in zip(queries.ids.tolist(), _search(queries, candidates, k)):
                for score, minus in found:
                    out[0].append(query)
                    out[1].append(-minus)
                    out[2].append(score)
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(out, kinds)], names=["query_id", id, "score"])

    schema = f"query_id long, `{id}` long, score double"
    met = left.groupBy("i", "j", "dim").cogroup(right.groupBy("i", "j", "dim")).applyInArrow(cell, schema)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col(id))
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", id, "score")
