"""Text scores from an n-gram model with deleted interpolation.

The model mixes bigram, unigram and uniform estimates. How much weight a bigram
estimate gets depends on how often its context occurs; the weights are learned by
expectation-maximisation on counts of texts that were held out of the estimates.

Counts of words and of bigrams cover the whole corpus and stay distributed, however
rare a bigram is. Only the most common of each, at most ``MOST_SENT``, also go to every
task, which saves looking them up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.wordhash import Words, mix, random_odd, row_sums, slices
from ledgerlens.session import new_output_path, store

# Words, and bigrams, that are sent to every task.
MOST_SENT = 1 << 20
END = np.uint64(0)
_RARE = np.uint64(1 << 63)
_CONTEXT = random_odd(1, 41)[0]
_COMPACT = 1 << 21


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's words with an end token after each text, and row offsets."""
    words = Words(column)
    ends = words.rows[1:]
    return np.insert(words.hashes, ends, END), words.rows + np.arange(len(words.rows))


def _tally(batches: Iterator[pa.RecordBatch], keys_of, *about: str) -> Iterator[pa.RecordBatch]:
    """Sum up the keys of a task's fitted and held-out texts before they are sent.

    ``keys_of`` gives a key for each token, and the columns ``about`` that go with the key.
    """
    parts: list[tuple[np.ndarray, ...]] = []

    def merged():
        keys, first, at = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_inverse=True)
        sums = [np.bincount(at, np.concatenate([p[k] for p in parts]), len(keys)).astype(np.int64) for k in (1, 2)]
        return keys, *sums, *[np.concatenate([p[3 + k] for p in parts])[first] for k in range(len(about))]

    def out():
        keys, fitted, held, *rest = merged()
        columns = [keys.view(np.int64), fitted, held, *[x.view(np.int64) for x in rest]]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["key", "fitted", "held", *about])

    for whole in batches:
        for batch in slices(whole, "text"):
            tokens, rows = _tokens(batch.column("text"))
            held = np.repeat(batch.column("held").to_numpy(zero_copy_only=False), np.diff(rows))
            keys, *rest = keys_of(tokens)
            names, first, at = np.unique(keys, return_index=True, return_inverse=True)
            late = np.bincount(at, held, len(names)).astype(np.int64)
            parts.append((names, np.bincount(at, minlength=len(names)) - late, late, *[x[first] for x in rest]))
            if sum(len(p[0]) for p in parts) > _COMPACT:
                parts = [merged()]
                if len(parts[0][0]) > _COMPACT // 2:
                    yield out()
                    parts = []
    if parts:
        yield out()


def _place(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Position of each value among the sorted ``known`` ones, or -1."""
    if not len(known):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, at, -1)


def _pairs(tokens: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A key for each token with the one before it, and the hashes of both if one is not in ``words``.

    A text's first token follows an end token. The key of two known words holds their
    places; other keys are hashes with the highest bit set, so they are negative as longs.
    """
    before = np.concatenate([[END], tokens[:-1]])
    word = _place(words, tokens)
    context = np.concatenate([_place(words, before[:1]), word[:-1]])
    known = (word >= 0) & (context >= 0)
    key = np.where(known, (context << 32 | word).astype(np.uint64), mix(before * _CONTEXT + tokens) | _RARE)
    return key, np.where(known, END, before), np.where(known, END, tokens)


def _gathered(rows: DataFrame) -> list[np.ndarray]:
    """The columns of up to ``MOST_SENT`` rows, sorted by the first one, whose longs count as unsigned.

    They come as Arrow columns: a Python object for each row and value would take many times the memory.
    """
    table = rows.toArrow()
    keys, *rest = (table.column(c).to_numpy() for c in table.column_names)
    keys = keys.view(np.uint64)
    order = np.argsort(keys)
    return [keys[order], *[x[order] for x in rest]]


def _least_sent(counts: DataFrame) -> int:
    """The smallest power of two that at most ``MOST_SENT`` of the counts ``n`` reach."""
    steps = counts.groupBy((F.length(F.bin("n")) - 1).alias("step")).agg(F.count("*").alias("kinds")).collect()
    least, total = 1 << max((r.step + 1 for r in steps), default=0), 0
    for r in sorted(steps, reverse=True):
        total += r.kinds
        if total > MOST_SENT:
            break
        least = 1 << r.step
    return least


@dataclass
class LanguageModel:
    """Common words and bigrams, and where the counts of all of them are stored."""

    words: np.ndarray  # sorted hashes of common words
    counts: np.ndarray
    pairs: np.ndarray  # sorted keys of common bigrams
    pair_gain: np.ndarray  # log10 of what having seen the bigram adds
    least_pair: int  # count from which a bigram is among them
    weights: np.ndarray  # of the bigram estimate, by the binary logarithm of the context's count
    tokens: int
    distinct: int
    unigram: float  # weight of the unigram against the uniform estimate
    table: str
    pair_tables: tuple[str, str]

    def context_weight(self, n: np.ndarray) -> np.ndarray:
        return self.weights[np.minimum(_bucket(n), len(self.weights) - 1)]


def _bucket(n: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(n, 1))[1] - 1


def _unigram_weight(counts: np.ndarray, held: np.ndarray, tokens: int, distinct: int) -> float:
    """EM for the mix of relative frequency and a uniform share for each known word and one unknown."""
    weight = 0.9
    if not held.sum():
        return tokens / (tokens + distinct + 1)
    for _ in range(200):
        known = weight * counts / max(tokens, 1)
        weight = float((held * known / (known + (1 - weight) / (distinct + 1))).sum() / held.sum())
        weight = min(max(weight, 1e-6), 1 - 1e-6)
    return weight


def _context_weights(buckets: np.ndarray, ratio: np.ndarray, held: np.ndarray) -> np.ndarray:
    """EM for each context-frequency bucket; ``ratio`` is bigram over unigram probability."""
    n = int(buckets.max()) + 1 if len(buckets) else 1
    weight = np.full(n, 0.5)
    total = np.bincount(buckets, held, n)
    for _ in range(200):
        mine = weight[buckets] * ratio
        share = held * mine / (mine + 1 - weight[buckets])
        weight = np.where(total > 0, np.bincount(buckets, share, n) / np.maximum(total, 1), 0.0)
        weight = np.clip(weight, 0, 1 - 1e-6)
    return weight


def learn(docs: DataFrame, held: Column) -> LanguageModel:
    """Count the column ``text`` of all rows; where ``held`` is true, rows serve to set the weights.

    Final estimates use the counts of both parts. Null texts count as empty.
    """
    spark = docs.sparkSession
    docs = docs.select("text", F.coalesce(held, F.lit(False)).alias("held"))
    schema = "key long, fitted long, held long"

    def summed(keys_of, *about: str) -> DataFrame:
        sent = docs.mapInArrow(lambda batches: _tally(batches, keys_of, *about), schema + "".join(f", {c} long" for c in about))
        sums = sent.groupBy("key").agg(F.sum("fitted").alias("fitted"), F.sum("held").alias("held"), *[F.max(c).alias(c) for c in about])
        return sums.withColumn("n", F.col("fitted") + F.col("held"))

    table = new_output_path(spark, "word-counts")
    counts = store(summed(lambda tokens: (tokens,)), table)
    size = counts.agg(F.sum("n"), F.count("*"), F.sum("fitted"), F.sum((F.col("fitted") > 0).cast("long"))).first()
    tokens, distinct, early, early_distinct = (x or 0 for x in size)
    # Counts in steps of about 1 %: a few thousand rows for any corpus.
    curve = counts.groupBy(F.floor(F.log2(F.col("fitted") + 1) * 64)).agg(F.avg("fitted").alias("c"), F.sum("held").alias("held")).toPandas()
    unigram = _unigram_weight(curve["c"].to_numpy(), curve["held"].to_numpy(), early, early_distinct)

    words, n, fitted = _gathered(counts.where(F.col("n") >= _least_sent(counts)).select("key", "n", "fitted"))
    shared = spark.sparkContext.broadcast((words, fitted))

    tables = new_output_path(spark, "bigram-counts"), new_output_path(spark, "rare-word-bigrams")
    pairs = store(summed(lambda tokens: _pairs(tokens, shared.value[0]), "context", "word"), tables[0])
    ends = [counts.select(F.col("key").alias(c), F.col("fitted").alias(f"{c}_fitted"), F.col("n").alias(f"{c}_n")) for c in ("context", "word")]
    store(pairs.where("key < 0").join(ends[1], "word").join(ends[0], "context").drop("context", "word"), tables[1])

    def curve_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Held-out bigrams by context frequency and by bigram over unigram probability, in steps of 2 %."""
        for batch in batches:
            pair, held = (batch.column(c).to_numpy() for c in ("fitted", "held"))
            context, word = _end_counts(batch, "fitted", shared.value[1])
            ratio = _ratio(pair, context, word, unigram, early, early_distinct)
            step = np.where(pair > 0, np.floor(np.log2(np.maximum(ratio, 1e-300)) * 32), -1e6).astype(np.int64)
            seen = context > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[seen]) for x in (_bucket(context).astype(np.int64), step, held, held * ratio)], names=["bucket", "step", "held", "ratio"]
            )

    late = _all_pairs(spark, tables).where("held > 0").mapInArrow(curve_of, "bucket long, step long, held long, ratio double")
    late = late.groupBy("bucket", "step").agg(F.sum("held").alias("held"), F.sum("ratio").alias("ratio")).toPandas()
    held_n = late["held"].to_numpy()
    weights = _context_weights(late["bucket"].to_numpy(), late["ratio"].to_numpy() / np.maximum(held_n, 1), held_n)
    nothing = np.zeros(0, np.int64)
    model = LanguageModel(words, n, nothing, np.zeros(0), _least_sent(pairs), weights, tokens, distinct, unigram, table, tables)
    model.pairs, model.pair_gain = _gathered(_pair_gains(spark, model, F.col("n") >= model.least_pair))
    return model


def _all_pairs(spark: SparkSession, tables: tuple[str, str]) -> DataFrame:
    """Every bigram's counts; those with a rare word also have the counts of both words."""
    known = spark.read.parquet(tables[0]).where("key >= 0").drop("context", "word")
    return known.unionByName(spark.read.parquet(tables[1]), allowMissingColumns=True)


def _end_counts(batch: pa.RecordBatch, kind: str, counts: np.ndarray) -> list[np.ndarray]:
    """Counts of the context and of the word of each bigram, from ``counts`` if its key holds their places."""
    key = batch.column("key").to_numpy()
    found = []
    for end, place in (("context", key >> 32), ("word", key & 0xFFFFFFFF)):
        n = batch.column(f"{end}_{kind}").fill_null(0).to_numpy().copy()
        n[key >= 0] = counts[place[key >= 0]]
        found.append(n)
    return found


def _ratio(pair: np.ndarray, context: np.ndarray, word: np.ndarray, unigram: float, total: int, kinds: int) -> np.ndarray:
    """Bigram over unigram probability."""
    return pair / np.maximum(context, 1) / (unigram * word / max(total, 1) + (1 - unigram) / (kinds + 1))


def _pair_gains(spark: SparkSession, model: LanguageModel, which: Column) -> DataFrame:
    """``key`` and ``gain`` of the stored bigrams for which ``which`` holds."""
    sent = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        for batch in batches:
            context, word = _end_counts(batch, "n", m.counts)
            weight = m.context_weight(context)
            ratio = _ratio(batch.column("n").to_numpy(), context, word, m.unigram, m.tokens, m.distinct)
            gain = np.log10(1 + weight / (1 - weight) * ratio)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(gain)], names=["key", "gain"])

    return _all_pairs(spark, model.pair_tables).where(which).mapInArrow(run, "key long, gain double")


def score(docs: DataFrame, model: LanguageModel, *kept: str) -> DataFrame:
    """Score the column ``text`` of every row; ``kept`` columns are passed on.

    Adds ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``base_score`` (log10 probability under add-one unigram counts) and ``score``
    (log10 probability under the model). Null texts are empty: one end token.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(model)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        plain = np.log10((m.counts + 1) / (m.tokens + m.distinct + 1))
        mixed = np.log10(m.unigram * m.counts / max(m.tokens, 1) + (1 - m.unigram) / (m.distinct + 1))
        mixed += np.log10(1 - m.context_weight(m.counts))  # each token is the context of one other
        for whole in batches:
            for batch in slices(whole, "text"):
                tokens, at = _tokens(batch.column("text"))
                word = _place(m.words, tokens)
                common = word >= 0
                pair = _place(m.pairs, _pairs(tokens, m.words)[0])
                first, second = np.zeros((2, len(tokens)))
                second[pair >= 0] = m.pair_gain[pair[pair >= 0]]
                first[common] = plain[word[common]]
                second[common] += mixed[word[common]]
                rare = ~common
                offsets = np.concatenate([[0], np.cumsum(row_sums(rare, at))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row"),
                        pa.array(np.diff(at)),
                        pa.array(row_sums(common, at)),
                        pa.array(np.add.reduceat(first, at[:-1])),
                        pa.array(np.add.reduceat(second, at[:-1])),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens[rare].view(np.int64))),
                    ],
                    names=["row", "n_tokens", "n_known", "base_score", "score", "rare"],
                )

    def other_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bigrams of each text that were not sent."""
        m = sent.value
        for whole in batches:
            for batch in slices(whole, "text"):
                tokens, at = _tokens(batch.column("text"))
                key = _pairs(tokens, m.words)[0]
                other = _place(m.pairs, key) < 0
                row = np.repeat(batch.column("row").to_numpy(), np.diff(at))
                yield pa.RecordBatch.from_arrays([pa.array(row[other]), pa.array(key[other].view(np.int64))], names=["row", "key"])

    schema = "row long, n_tokens long, n_known long, base_score double, score double, rare array<long>"
    scored = store(rows.mapInArrow(run, schema), new_output_path(spark, "text-scores"))
    n = F.coalesce("n", F.lit(0))
    uniform = (1 - model.unigram) / (model.distinct + 1)
    missed = F.array(*[F.lit(float(x)) for x in np.log10(1 - model.weights)])
    step = F.least(F.length(F.bin("n")), F.lit(len(model.weights)))
    words = (
        scored.select("row", F.explode("rare").alias("key"))
        .join(spark.read.parquet(model.table).select("key", "n"), "key", "left")
        .select("row", n.alias("n"))
        .select(
            "row",
            (F.col("n") > 0).cast("long").alias("k"),
            F.log10((F.col("n") + 1) / F.lit(float(model.tokens + model.distinct + 1))).alias("b"),
            (
                F.log10(F.col("n") * F.lit(model.unigram / max(model.tokens, 1)) + F.lit(uniform))
                + F.when(F.col("n") > 0, F.element_at(missed, step)).otherwise(0.0)
            ).alias("s"),
        )
    )
    pairs = (
        rows.mapInArrow(other_pairs, "row long, key long")
        .join(_pair_gains(spark, model, F.col("n") < model.least_pair), "key")
        .select("row", F.lit(0).cast("long").alias("k"), F.lit(0.0).alias("b"), F.col("gain").alias("s"))
    )
    rare = words.union(pairs).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("k", "b", "s")])
    more = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    totals = scored.drop("rare").join(rare, "row", "left")
    totals = totals.select("row", "n_tokens", more("n_known", "k"), more("base_score", "b"), more("score", "s"))
    names = docs.select(F.monotonically_increasing_id().alias("row"), *kept)
    return names.join(totals, "row").drop("row")
