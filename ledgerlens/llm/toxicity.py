"""Toxicity by weak supervision.

Thousands of candidate voters, each a word or the start of a word, are counted
over labelled texts; the most telling become the lexicon. A generative label
model estimates how often each voter speaks up in toxic and in clean texts, and
how much voters repeat each other. Its posterior labels train a linear classifier
that scores any text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.wordhash import Words, mix, row_sums, slices, with_answers
from ledgerlens.session import new_output_path

# Labelled texts that the model is fitted on at most, drawn by a hash of the id.
FIT_ROWS = 20_000
# Words and patterns that vote at most.
VOTERS = 512
# Standard errors by which a voter must be more common in toxic texts; chance words stay below.
LEAST_EVIDENCE = 4.0
# How often a given label is taken to be right.
LABEL_TRUST = 0.98
# Bytes of a word's start that make a pattern voter.
STARTS = (3, 4, 5, 6, 8)


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every voter candidate that occurs: whole words and their starts."""
    row = words.row_of()
    hashes = [words.hashes, *words.prefix.values()]
    rows = np.concatenate([row] * len(hashes))
    flat = np.concatenate(hashes)
    real = flat != 0
    return rows[real], flat[real]


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts of the task each candidate occurs, and a fingerprint of these texts."""
    for whole in batches:
        for batch in slices(whole, "text"):
            words = Words(batch.column("text"), STARTS)
            text_print = mix(row_sums(words.hashes, words.rows))
            rows, hashes = _features(words)
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False) == 1
            order = np.lexsort((rows, hashes))
            rows, hashes = rows[order], hashes[order]
            new = np.ones(len(rows), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
            rows, hashes = rows[new], hashes[new]
            names, first = np.unique(hashes, return_index=True)
            if not len(names):
                continue
            bad = np.add.reduceat(toxic[rows].astype(np.int64), first)
            every = np.diff(np.append(first, len(hashes)))
            where = np.bitwise_xor.reduceat(text_print[rows], first)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names.view(np.int64)), pa.array(bad), pa.array(every - bad), pa.array(where.view(np.int64))],
                names=["voter", "toxic", "clean", "texts"],
            )


def _votes(column: pa.Array, voters: np.ndarray) -> np.ndarray:
    """A 0/1 matrix: whether each voter, given sorted, occurs in each text."""
    votes = np.zeros((len(column), len(voters)), np.uint8)
    if len(voters):
        rows, hashes = _features(Words(column, STARTS))
        sieve = np.zeros(1 << 16, bool)
        sieve[voters & np.uint64(0xFFFF)] = True
        maybe = sieve[hashes & np.uint64(0xFFFF)]
        rows, hashes = rows[maybe], hashes[maybe]
        at = np.minimum(np.searchsorted(voters, hashes), len(voters) - 1)
        hit = voters[at] == hashes
        votes[rows[hit], at[hit]] = 1
    return votes


@dataclass
class ToxicityModel:
    """Sorted voter hashes and the classifier's weights."""

    voters: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(_votes(column, self.voters) @ self.weights + self.bias)))


def label_posteriors(votes: np.ndarray, labels: np.ndarray, counts: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Posterior probability of the toxic class under the generative label model.

    Each row is a pattern of votes with its label, found in ``counts`` texts.

    The given labels are one more voter, trusted to ``LABEL_TRUST``. Every other
    voter's evidence is divided by how many voters speak up along with it inside
    a class, so that ten spellings of one word don't count as ten witnesses.
    """
    votes = votes.astype(float)
    given = np.where(labels > 0, 1, -1) * np.log(LABEL_TRUST / (1 - LABEL_TRUST))
    posterior = np.where(labels > 0, LABEL_TRUST, 1 - LABEL_TRUST)
    for _ in range(rounds):
        rates = []
        repeats = np.ones(votes.shape[1])
        for p in (posterior * counts, (1 - posterior) * counts):
            rate = (p @ votes + 0.05) / (p.sum() + 0.1 + 1e-9)
            apart = (votes - rate) * np.sqrt(p)[:, None]
            spread = np.sqrt((apart**2).sum(0)) + 0.1
            repeats = np.maximum(repeats, np.clip(apart.T @ apart / np.outer(spread, spread), 0, 1).sum(0))
            rates.append(np.clip(rate, 1e-4, 1 - 1e-4))
        toxic, clean = rates
        speaks = np.log(toxic / clean) / repeats
        silent = np.log((1 - toxic) / (1 - clean)) / repeats
        odds = given + votes @ speaks + (1 - votes) @ silent
        now = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        done = np.abs(now - posterior).max() < 1e-4
        posterior = now
        if done:
            break
    return posterior


def _logistic(votes: np.ndarray, target: np.ndarray, counts: np.ndarray, penalty: float = 0.2, rounds: int = 30) -> np.ndarray:
    """Weights and bias of an L2-regularised logistic regression on soft labels, by Newton steps."""
    x = np.column_stack([votes.astype(float), np.ones(len(votes))])
    w = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (counts * (p - target)) + ridge * w
        bend = (x * (counts * p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(bend, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic``) marks with 0 or 1.

    At most ``FIT_ROWS`` labelled rows are used, so the driver gets a bounded
    table of votes. The ``VOTERS`` words and patterns with the strongest evidence vote;
    weaker ones are left out. An id with both labels counts as toxic. Without any toxic or
    any clean text, every score is the share of toxic labels.
    """
    marked = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS)
    fit = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id").select("text", "toxic")
    path = new_output_path(docs.sparkSession, "labelled-texts")
    fit.write.parquet(path)
    fit = docs.sparkSession.read.parquet(path)
    sizes = fit.agg(F.sum("toxic").alias("bad"), F.count("*").alias("every")).first()
    bad, clean = sizes.bad or 0, sizes.every - (sizes.bad or 0)
    if not bad or not clean:
        share = (bad + 0.01) / (bad + clean + 1)
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(share / (1 - share))))
    rate1, rate0 = F.col("toxic") / bad, F.col("clean") / clean
    both = (F.col("toxic") + F.col("clean") + 1) / (bad + clean + 2)
    evidence = (rate1 - rate0) / F.sqrt(both * (1 - both) * (1 / bad + 1 / clean))
    chosen = (
        fit.mapInArrow(_candidates, "voter long, toxic long, clean long, texts long")
        .groupBy("voter")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.bit_xor("texts").alias("texts"))
        .where((F.col("toxic") >= 2) & (evidence >= LEAST_EVIDENCE))
        .groupBy("toxic", "clean", "texts")  # one of several spellings that occur in the same texts
        .agg(F.min("voter").alias("voter"))
        .orderBy(evidence.desc(), "voter")
        .limit(VOTERS)
        .toPandas()
    )
    voters = np.sort(chosen["voter"].to_numpy().astype(np.int64).view(np.uint64))

    def cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                packed = np.packbits(_votes(batch.column("text"), voters), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v.tobytes() for v in packed], pa.binary()), batch.column("toxic")], names=["votes", "toxic"]
                )

    # Most clean texts have the same few patterns of votes, so the driver gets a small table.
    patterns = fit.mapInArrow(cast, "votes binary, toxic int").groupBy("votes", "toxic").agg(F.count("*").alias("n"))
    table = patterns.orderBy("votes", "toxic").toPandas()
    counts = table["n"].to_numpy().astype(float)
    votes = np.unpackbits(
        np.frombuffer(b"".join(table["votes"]), np.uint8).reshape(len(table), -1), axis=1, count=len(voters)
    ) if len(voters) else np.zeros((len(table), 0), np.uint8)
    posterior = label_posteriors(votes, table["toxic"].to_numpy().astype(float), counts)
    fitted = _logistic(votes, posterior, counts)
    return ToxicityModel(voters, fitted[:-1], float(fitted[-1]))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every row; a column of that name is replaced.

    Null and empty texts get the score of a text in which no voter speaks up.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return with_answers(docs, text, lambda column: [sent.value.score(column)], "toxicity double")
