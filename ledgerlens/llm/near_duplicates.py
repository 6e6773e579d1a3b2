"""Near-duplicate documents by b-bit MinHash.

A document is its set of distinct word shingles. Every set gets 128 minima;
runs of four form the keys of 32 bands, and only the low two bits of each
minimum are kept, packed into four integers. Equal sets are folded into one
representative first.

The members of a band's bucket are candidates. A task estimates their similarity from
the matching low bits, corrected for chance matches, and reports just enough pairs to
tie together those that may be similar. The groups that arise get their full sets, and
a task reports just enough pairs of truly similar ones to tie these together. So every
pair that counts is looked at, but none has a row of its own. Buckets and groups that
are too large for one task are dealt into tiles, and every two tiles meet in a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.components import connected_components
from ledgerlens.llm.wordhash import Words, mix, random_odd, slices
from ledgerlens.session import checkpoint, join_lookup, new_output_path, store_new

BANDS, ROWS, LOW_BITS = 32, 4, 2
HASHES = BANDS * ROWS
PACKED = HASHES * LOW_BITS // 64
# Standard errors by which an estimate may fall short before a pair is dropped.
SLACK = 5.0
# Documents up to which a counted id list is broadcast.
BROADCAST_IDS = 500_000
# Members of buckets, and shingles of full sets, that one task compares at a time.
MOST_MEMBERS, MOST_SHINGLES = 50_000, 1 << 20

_PLACES = random_odd(64, 21)
_MINIMA = random_odd(HASHES, 22)
_EVEN = np.uint64(0x5555555555555555)
_SIGNATURE = (
    "doc_id long, n_shingles long, set_a long, set_b long, "
    "bands array<long>, low array<long>"
)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct ``size``-word shingles of each row, sorted, and row offsets.

    A row with fewer words gives one shingle of them all, a row without words none.
    """
    h, rows = words.hashes, words.rows
    counts = np.diff(rows)
    wide = np.zeros(len(h), np.uint64)
    full = max(0, len(h) - size + 1)
    for k in range(size):
        wide[:full] += h[k : k + full] * _PLACES[k % 64] + np.uint64(k // 64)
    wide = mix(wide)
    sets = []
    for first, n in zip(rows[:-1], counts):
        if n >= size:
            sets.append(np.unique(wide[first : first + n - size + 1]))
        elif n:
            whole = (h[first : first + n] * _PLACES[np.arange(n) % 64]).sum(dtype=np.uint64)
            sets.append(mix(np.array([whole + np.uint64(n)], np.uint64) ^ _PLACES[63]))
        else:
            sets.append(np.zeros(0, np.uint64))
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate(sets) if sets else wide[:0], np.concatenate([[0], np.cumsum(sizes)])


def _list(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(offsets.astype(np.int32)), pa.array(np.ascontiguousarray(values).view(np.int64))
    )


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                sets, at = shingles(Words(batch.column("text")), size)
                sizes = np.diff(at)
                real = np.flatnonzero(sizes)
                starts = at[:-1][real]
                minima = np.empty((len(real), HASHES), np.uint64)
                prints = np.zeros((2, len(sizes)), np.uint64)
                if len(real):
                    for k in range(HASHES):
                        minima[:, k] = np.minimum.reduceat(sets * _MINIMA[k], starts)
                    prints[0, real] = np.add.reduceat(mix(sets), starts)
                    prints[1, real] = np.add.reduceat(mix(sets ^ _PLACES[0]), starts)
                grouped = minima.reshape(-1, BANDS, ROWS)
                keys = np.zeros(grouped.shape[:2], np.uint64)
                for r in range(ROWS):
                    keys = mix(keys + grouped[:, :, r])
                keys = mix(keys + np.arange(BANDS, dtype=np.uint64))
                bits = (minima & np.uint64((1 << LOW_BITS) - 1)).reshape(-1, PACKED, 64 // LOW_BITS)
                shifts = np.arange(0, 64, LOW_BITS, dtype=np.uint64)
                low = np.bitwise_or.reduce(bits << shifts, axis=2)
                full = (sizes > 0).astype(np.int64)
                per_row = np.concatenate([[0], np.cumsum(full)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").cast(pa.int64()),
                        pa.array(sizes),
                        pa.array(prints[0].view(np.int64)),
                        pa.array(prints[1].view(np.int64)),
                        _list(keys.ravel(), per_row * BANDS),
                        _list(low.ravel(), per_row * PACKED),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "low"],
                )

    return run


def _full_sets(size: int):
    """The full shingle set of each text that has one; other columns are passed on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                sets, at = shingles(Words(batch.column("text")), size)
                full = pa.array(np.diff(at) > 0)
                found = batch.drop_columns(["text"]).append_column("shingles", _list(sets, at))
                yield found.filter(full)

    return run


def _most_unlike(percent: int) -> int:
    """How many of the low bits' matches may fail before a pair is dropped."""
    chance = 2.0**-LOW_BITS
    match = percent / 100 * (1 - chance) + chance
    return int(HASHES * (1 - match) + SLACK * (match * (1 - match) * HASHES) ** 0.5)


def _unlike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many minima the packed low bits differ."""
    x = a ^ b
    return np.bitwise_count((x | x >> np.uint64(1)) & _EVEN).sum(axis=-1, dtype=np.int64)


def ties(n: int, alike: Callable[[int], np.ndarray]) -> Iterator[tuple[int, int]]:
    """The fewest pairs that tie together all of ``n`` members that are alike, directly or over others.

    ``alike`` tells for one member which of them are like it. Members of small groups are
    asked first, and once all that are left belong together, nobody has to be asked any more.
    """
    group, left = np.arange(n), np.arange(n)
    while True:
        sizes = np.bincount(group[left], minlength=n)
        if np.count_nonzero(sizes) < 2:
            return
        at = int(np.argmin(sizes[group[left]]))
        asked, left = left[at], np.delete(left, at)
        near = np.flatnonzero(alike(asked) & (group != group[asked]))
        joined, first = np.unique(group[near], return_index=True)
        for other in near[first].tolist():
            yield int(asked), other
        group[np.isin(group, joined)] = group[asked]


def _links(ids: np.ndarray, pairs: list[tuple[int, int]]) -> pa.Table:
    a, b = np.array(pairs, np.int64).reshape(-1, 2).T
    return pa.table({"a": ids[a], "b": ids[b]})


def _tie_buckets(percent: int):
    """Tie together the members of each bucket whose low bits allow the wanted similarity."""
    most = _most_unlike(percent)

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("band")
        band, ids = table["band"].to_numpy(), table["rep"].to_numpy()
        low = table["low"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, PACKED)
        new = np.append(True, band[1:] != band[:-1])
        bucket, starts = np.cumsum(new) - 1, np.flatnonzero(new)
        first, sizes = starts[bucket], np.bincount(bucket)
        near = _unlike(low, low[first]) <= most
        round_first = np.logical_and.reduceat(near, starts)  # most buckets lie around their first member
        near &= ~new & round_first[bucket]
        pairs = [*zip(first[near].tolist(), np.flatnonzero(near).tolist())]
        for k in np.flatnonzero(~round_first & (sizes > 2)):
            mine = low[starts[k] : starts[k] + sizes[k]]
            pairs += [(starts[k] + a, starts[k] + b) for a, b in ties(len(mine), lambda i: _unlike(mine, mine[i]) <= most)]
        return _links(ids, pairs)

    return run


def _tie_sets(percent: int):
    """Tie together the members of each group whose full sets are similar enough."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("component")
        lists = table["shingles"].combine_chunks()
        sizes = lists.value_lengths().to_numpy().astype(np.int64)
        at = np.concatenate([[0], np.cumsum(sizes)])
        names, places = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        asked = np.zeros(len(names), np.int32)
        pairs = []
        component = table["component"].to_numpy()
        cuts = np.flatnonzero(np.concatenate([[True], component[1:] != component[:-1], [True]])).tolist()
        for start, end in zip(cuts[:-1], cuts[1:]):
            mine, n = places[at[start] : at[end]], sizes[start:end]
            begins = at[start:end] - at[start]

            def alike(k: int) -> np.ndarray:
                own = mine[begins[k] : begins[k] + n[k]]
                asked[own] = 1
                both = np.add.reduceat(asked[mine], begins)
                asked[own] = 0
                return 100 * both >= percent * (n + n[k] - both)

            pairs += [(start + a, start + b) for a, b in ties(end - start, alike)]
        return _links(table["doc_id"].to_numpy(), pairs)

    return run


def _with_tiles(rows: DataFrame, group: str, weight: Column, most: int) -> DataFrame:
    """Add ``tiles``: into how many parts a group is dealt so that two of them weigh at most ``most``."""
    sizes = rows.groupBy(group).agg(F.sum(weight).alias("weight")).where(F.col("weight") > most)
    tiles = store_new(sizes.select(group, F.ceil(F.col("weight") * 2 / most).cast("int").alias("tiles")), "large-groups")
    return join_lookup(rows, tiles, group).withColumn("tiles", F.coalesce("tiles", F.lit(1)))


def _meet(rows: DataFrame, group: str, id: str, packs: int):
    """Bring the members of each group together; small groups share a task, of large ones every two tiles meet."""
    alone = F.col("tiles") == 1
    tile = F.pmod(F.xxhash64(id), "tiles").cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("tiles") - 1), lambda other: alone | (other != tile))
    placed = rows.withColumn("other", F.explode(others)).withColumns({
        "pack": F.when(alone, F.pmod(F.xxhash64(group), F.lit(packs))).otherwise(F.xxhash64(group)),
        "i": F.least(tile, "other"), "j": F.greatest(tile, "other"),
    })
    return placed.drop("other", "tiles").groupBy("pack", "i", "j")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have ``percent`` % or more in common.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a
    row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, the document's own included) and ``kept``
    (whether it is that one). Null, empty and blank texts have no shingles and
    link with nothing; a null id keeps its row, with null component and ``kept``
    false. An id on several rows stands for all its texts.

    A pair at exactly 80 % shares no band with probability 5e-8, and its estimate falls
    short with probability 3e-6. The exact check decides, so estimates never link two
    documents by themselves.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    path = new_output_path(spark, "minhash")
    docs.mapInArrow(_signatures(shingle_words), _SIGNATURE).write.parquet(path)
    signed = spark.read.parquet(path)
    real = signed.where("n_shingles > 0 and doc_id is not null")

    # One representative per distinct set: copies are reduced before the shuffle.
    first = F.min(F.struct("doc_id", "n_shingles", "bands", "low")).alias("first")
    folded = real.groupBy("set_a", "set_b").agg(first)
    sets = checkpoint(folded.select("set_a", "set_b", F.col("first.doc_id").alias("rep"), "first.n_shingles", "first.bands", "first.low"))
    banded = _with_tiles(sets.select("rep", "low", F.explode("bands").alias("band")), "band", F.lit(1), MOST_MEMBERS)
    buckets = _meet(banded, "band", "rep", 1 + sets.count() * BANDS // MOST_MEMBERS)
    candidates = connected_components(buckets.applyInArrow(_tie_buckets(percent), "a long, b long"), "a", "b")

    smallest = candidates.select(F.col("component").alias("node"), "component").distinct()
    sizes = sets.groupBy(F.col("rep").alias("node")).agg(F.sum("n_shingles").alias("n"))
    members = candidates.union(smallest).join(sizes, "node").withColumnRenamed("node", "doc_id")
    members = store_new(_with_tiles(members, "component", F.col("n"), MOST_SHINGLES), "candidates")
    packs = 1 + (members.agg(F.sum("n")).first()[0] or 0) // MOST_SHINGLES
    texts = join_lookup(docs, members.drop("n"), "doc_id", "inner", BROADCAST_IDS).select("doc_id", "component", "tiles", "text")
    full = texts.mapInArrow(_full_sets(shingle_words), "doc_id long, component long, tiles int, shingles array<long>")
    links = checkpoint(_meet(full, "component", "doc_id", packs).applyInArrow(_tie_sets(percent), "a long, b long"))

    # An id on several rows ties their sets together.
    reps = sets.select("set_a", "set_b", "rep")
    texts = real.groupBy("doc_id").agg(F.min("set_a").alias("p"), F.max("set_a").alias("q")).where("p <> q")
    named = real.select("doc_id", "set_a", "set_b").join(texts, "doc_id", "left_semi").join(reps, ["set_a", "set_b"])
    links = links.union(named.select(F.col("rep").alias("a"), F.col("doc_id").alias("b")))
    groups = connected_components(links, "a", "b")
    whole = reps.join(groups, reps.rep == groups.node, "left").select(
        "set_a", "set_b", F.coalesce("component", "rep").alias("component_id")
    )
    found = signed.select("doc_id", "n_shingles", "set_a", "set_b").join(whole, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    component = F.coalesce(component, "doc_id")
    return found.select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"),
    )


def deduplicate(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the first in storage order.

    Rows are told apart by their place, so repeated ids and null ids are handled
    too. ``docs`` must give its rows in the same order when it is read again, as
    stored tables do. Rows without words all stay.
    """
    placed = docs.withColumn("_row", F.monotonically_increasing_id())
    rows = placed.select(F.col("_row").alias("doc_id"), "text")
    gone = checkpoint(near_duplicates(rows, shingle_words, percent).where("not kept").select(F.col("doc_id").alias("_row")))
    few = gone.count() <= BROADCAST_IDS
    return placed.join(F.broadcast(gone) if few else gone, "_row", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
