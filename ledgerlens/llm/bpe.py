"""Byte-pair encoding and decoding as streaming transducers.

The encoder reads a tokenizer file's merge list and works out from it how many
bytes to the right can still change a token: the list's sufficient lookahead.
A token that ends further back than that is stable and is emitted at once, so
memory does not grow with the length of a text or of a word. The decoder turns
token ids back into text piece by piece, holding at most one unfinished
character.
"""

from __future__ import annotations

import codecs
import json
import sys
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.wordhash import release_memory

# Characters of text normalised and split at a time.
CHUNK_CHARS = 1 << 16
# Words whose tokens a task remembers before it starts over.
MEMO_WORDS = 150_000

_NONE = 1 << 29
# The white space that these tokenizer files split on.
_SPACES = "\t-\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_SPACE = regex.compile(f"[{_SPACES}]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    symbols = [""] * 256
    for b in plain:
        symbols[b] = chr(b)
    for k, b in enumerate(b for b in range(256) if b not in set(plain)):
        symbols[b] = chr(256 + k)
    return symbols


class MergeList:
    """Symbols and ranked merges of a byte-level vocabulary."""

    def __init__(self, vocab: dict[str, int], merges: Iterable[tuple[str, str]], suffix: str = ""):
        self.vocab = vocab
        symbols = byte_symbols()
        self.inner = [vocab.get(s) for s in symbols]
        self.final = [vocab.get(s + suffix) for s in symbols]
        self.ranks: dict[tuple[int, int], int] = {}
        rules = []
        for rank, (a, b) in enumerate(merges):
            whole = a + b if not suffix or not a.endswith(suffix) else a[: -len(suffix)] + b
            left, right, made = vocab[a], vocab[b], vocab[whole]
            self.ranks.setdefault((left, right), rank)
            rules.append((left, right, made))
        self.made = [made for _, _, made in rules]
        self.lookahead = self._sufficient_lookahead(rules)

    def _sufficient_lookahead(self, rules: list[tuple[int, int, int]]) -> int:
        """Bytes after a token boundary that can decide whether it stays.

        More text on the right can undo a merge (x, t). That changes what x, or
        a token grown from x, offers to its own left neighbour, but only for
        later rules. So the longest chain of rules, each later than the one
        before and taking the earlier one's left part as the start of its right
        part, bounds how far back a change can travel.
        """
        size = {i: 1 for i in [*self.inner, *self.final] if i is not None}
        first: dict[int, int] = {}
        for left, right, made in rules:
            size[made] = size[left] + size[right]
            first.setdefault(made, left)
        self.size = size
        reach: dict[int, int] = {}
        longest = 1
        for left, right, _ in reversed(rules):
            far = size[left] + reach.get(left, 0)
            longest = max(longest, far)
            part: int | None = right
            while part is not None:
                reach[part] = max(reach.get(part, 0), far)
                part = first.get(part)
        return longest

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the merges, earliest rule first and leftmost first within a rule."""
        get, made = self.ranks.get, self.made
        best = list(map(get, zip(ids, ids[1:]), repeat(_NONE)))
        while best:
            least = min(best)
            if least == _NONE:
                break
            i = best.index(least)
            ids[i] = new = made[least]
            del ids[i + 1], best[i]
            if i:
                best[i - 1] = get((ids[i - 1], new), _NONE)
            if i < len(best):
                best[i] = get((new, ids[i + 1]), _NONE)
        return ids

    def encode(self, word: bytes) -> Iterator[list[int]]:
        """Emit the tokens of a word as they become stable; a short word comes at once."""
        at, end, step = 0, len(word), 2 * self.lookahead + 64
        inner, final = self.inner, self.final
        while end - at > self.lookahead + step:
            window = word[at : at + self.lookahead + step]
            ids = self.merge([inner[b] for b in window])
            stable, bytes_out = 0, 0
            for i in ids:
                if bytes_out + self.size[i] > step:
                    break
                bytes_out += self.size[i]
                stable += 1
            yield ids[:stable]
            at += bytes_out
        rest = [inner[b] for b in word[at:end]]
        rest[-1] = final[word[-1]]
        yield self.merge(rest)


class Encoder(dict):
    """Texts to packed token ids by a tokenizer file; remembers the words it has met."""

    def __init__(self, file_text: str):
        super().__init__()
        spec = json.loads(file_text)
        model = spec["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.list = MergeList(model["vocab"], merges, self.suffix)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: s for s, i in [*model["vocab"].items(), *self.special.items()]}
        self._token_bytes: dict[int, bytes] | None = None
        parts = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.cut = regex.compile(f"({parts})") if parts else None
        steps = spec["pre_tokenizer"]["pretokenizers"]
        pattern = next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split")
        self.words = regex.compile(pattern.replace("\\s", _SPACES))

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMO_WORDS:
            self.clear()
        raw = word.encode("utf-8", "surrogatepass")
        packed = b"".join(map(self._pack, self.list.encode(raw)))
        if len(raw) <= 64:
            self[word] = packed
        return packed

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        packed = array("I", ids)
        if sys.byteorder == "big":
            packed.byteswap()
        return packed.tobytes()

    def encode(self, text: str) -> Iterator[bytes]:
        """Token ids as little-endian 32-bit integers, a piece of text at a time."""
        at = 0
        while at < len(text):
            end = at + CHUNK_CHARS
            if end < len(text):  # white space splits words, and no composition crosses it
                space = _SPACE.search(text, end)
                end = space.start() if space else len(text)
            piece = text[at:end]
            at = end
            for part in self.cut.split(piece) if self.cut else [piece]:
                if part in self.special:
                    yield self.special[part].to_bytes(4, "little")
                elif part:
                    plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                    yield b"".join(map(self.__getitem__, self.words.findall(plain)))

    def token_bytes(self) -> dict[int, bytes]:
        """The bytes that each token stands for; a word's end is a space."""
        if self._token_bytes is None:
            value = {s: b for b, s in enumerate(byte_symbols())}
            self._token_bytes = {i: s.encode() for s, i in self.special.items()}
            for i, name in self.names.items():
                ends = bool(self.suffix) and name.endswith(self.suffix)
                plain = name[: -len(self.suffix)] if ends else name
                self._token_bytes.setdefault(i, bytes(value[c] for c in plain if c in value) + b" " * ends)
        return self._token_bytes

    def spell(self, packed: bytes) -> str:
        """The tokens' own spellings, separated by spaces."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(packed, "<u4").tolist()))


class TextDecoder:
    """Token ids to readable text, one piece after another.

    The state is the start of a character whose other bytes are still to come.
    Bytes that form no character become U+FFFD.
    """

    def __init__(self, encoder: Encoder):
        self._bytes = encoder.token_bytes()
        self._state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, packed: bytes, last: bool = False) -> str:
        tokens = np.frombuffer(packed, "<u4").tolist()
        return self._state.decode(b"".join(map(self._bytes.__getitem__, tokens)), last)


_encoders: dict[int, Encoder] = {}


def _encoder(text: str) -> Encoder:
    """One encoder for each tokenizer file and Python process."""
    key = hash(text)
    if key not in _encoders:
        _encoders[key] = Encoder(text)
    return _encoders[key]


def _map_rows(docs: DataFrame, tokenizer_file: str, column: str, made: dict[str, str], convert) -> DataFrame:
    """Replace ``column`` by the columns ``made`` (name to type) that ``convert(encoder, value)`` returns."""
    with open(tokenizer_file, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())
    others = [F.col(f"`{c}`") for c in docs.columns if c != column and c not in made]
    rows = docs.select(*others, F.col(column).alias("_value"))
    schema = docs.select(*others, *[F.lit(None).cast(kind).alias(name) for name, kind in made.items()]).schema
    kinds = [pa.binary() if kind == "binary" else pa.string() for kind in made.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                values = [convert(encoder, x.as_py()) for x in part.column(part.num_columns - 1)]
                arrays = [pa.array(column, kind) for column, kind in zip(zip(*values), kinds)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *arrays], names=schema.names)
            release_memory()

    return rows.mapInArrow(run, schema)


def _read(encoder: Encoder, packed: bytes) -> str:
    decoder = TextDecoder(encoder)
    pieces = [decoder.feed(packed[at : at + CHUNK_CHARS]) for at in range(0, len(packed), CHUNK_CHARS)]
    return "".join([*pieces, decoder.feed(b"", last=True)])


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the column ``text`` by ``ids``: packed little-endian 32-bit token ids.

    Ids equal those of the tokenizers library for the same file without added
    special tokens. A null or empty text gives no tokens. Other columns stay as
    they are; the file is read where the job is started and sent to the tasks.
    """
    return _map_rows(docs, tokenizer_file, text, {ids: "binary"}, lambda e, x: (b"".join(e.encode(x or "")),))


def spell(encoded: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Replace packed ``ids`` by the tokens' spellings, as a tokenizer without decoder rules prints them."""
    return _map_rows(encoded, tokenizer_file, ids, {text: "string"}, lambda e, x: (e.spell(x or b""),))


def decode(encoded: DataFrame, tokenizer_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Replace packed ``ids`` by readable text: words separated by spaces, as normalised before encoding."""
    return _map_rows(encoded, tokenizer_file, ids, {text: "string"}, lambda e, x: (_read(e, x or b""),))


def encode_and_decode(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``encode`` and ``decode`` in one pass: replace ``text`` by ``ids`` and the text that they stand for."""

    def both(encoder: Encoder, value: str | None) -> tuple[bytes, str]:
        packed = b"".join(encoder.encode(value or ""))
        return packed, _read(encoder, packed)

    return _map_rows(docs, tokenizer_file, text, {ids: "binary", decoded: "string"}, both)
