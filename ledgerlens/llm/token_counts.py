"""Counts of greedy longest-match word pieces, without building the pieces.

The vocabulary's trie gets failure links, as in string matching: where no branch
fits the next byte, the link leads to the state for what remains after the
longest pieces are taken off, and the number of these pieces is stored beside the
link. One pass over a word's bytes so gives its piece count, however the pieces
overlap.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words whose counts a task remembers before it starts over.
MEMO_WORDS = 150_000


class PieceCounter(dict):
    """Pieces of a word by its bytes; ``starts`` may begin a word, ``inner`` pieces may follow."""

    def __init__(self, starts: Iterable[bytes], inner: Iterable[bytes]):
        super().__init__()
        self.next: dict[int, int] = {}
        full = [False, False]
        below: list[list[tuple[int, int]]] = [[], []]
        for root, pieces in ((0, starts), (1, inner)):
            for piece in pieces:
                at = root
                for b in piece:
                    to = self.next.get(at << 8 | b)
                    if to is None:
                        to = self.next[at << 8 | b] = len(full)
                        full.append(False)
                        below.append([])
                        below[at].append((b, to))
                    at = to
                full[at] = at > 1
        self.link = [-1] * len(full)
        self.popped = [0] * len(full)
        queue = deque([0, 1])
        while queue:
            above = queue.popleft()
            for b, at in below[above]:
                queue.append(at)
                if full[at]:
                    self.link[at], self.popped[at] = 1, 1
                    continue
                back, popped = self.link[above], self.popped[above]
                while back >= 0 and back << 8 | b not in self.next:
                    popped += self.popped[back]
                    back = self.link[back]
                if back >= 0:
                    self.link[at], self.popped[at] = self.next[back << 8 | b], popped

    def count(self, word: bytes) -> int:
        """Number of pieces; a word that the vocabulary can't spell is one unknown piece."""
        at, n = 0, 0
        follow = self.next.get
        for b in word:
            to = follow(at << 8 | b)
            while to is None:
                n += self.popped[at]
                at = self.link[at]
                if at < 0:
                    return 1
                to = follow(at << 8 | b)
            at = to
        while at != 1:
            n += self.popped[at]
            at = self.link[at]
            if at < 0:
                return 1
        return n

    def __missing__(self, word: str) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        n = self.count(word.encode("utf-8", "surrogatepass"))
        if len(word) <= 64:
            self[word] = n
        return n


def byte_level_pieces(file_text: str) -> tuple[list[bytes], list[bytes]]:
    """Word starts and inner pieces of a byte-level vocabulary, where a leading space marks a start."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    value = {chr(b): b for b in plain}
    value |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    pieces = [bytes(value[c] for c in p) for p in json.loads(file_text)["model"]["vocab"] if all(c in value for c in p)]
    starts = [p[1:] for p in pieces if p[:1] == b" " and p[1:]]
    inner = [p for p in pieces if p[:1] != b" "]
    # A byte without a start of its own can still begin a word.
    return [*starts, *(bytes([b]) for b in range(256))], inner


_counters: dict[int, PieceCounter] = {}


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``n_pieces`` to every row; columns of these names are replaced.

    Words are what white space separates. A null, empty or blank text has none.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())
    others = docs.drop("n_words", "n_pieces")
    place = others.columns.index(text)
    zero = F.lit(0).cast("long")
    schema = others.withColumns({"n_words": zero, "n_pieces": zero}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(content.value)
        if key not in _counters:
            _counters[key] = PieceCounter(*byte_level_pieces(content.value))
        counter = _counters[key]
        for batch in batches:
            words, pieces = [], []
            for value in batch.column(place):
                found = (value.as_py() or "").split()
                words.append(len(found))
                pieces.append(sum(map(counter.__getitem__, found)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(words, pa.int64()), pa.array(pieces, pa.int64())], names=schema.names
            )

    return others.mapInArrow(run, schema)
