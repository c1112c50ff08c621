"""Token counts of whole texts from a tokenizer compiled to a finite-state transducer.

The transducer reads the bytes of a pre-token. Its state is what later bytes can depend on: the longest suffix that begins
some vocabulary entry, and for each position in it the last token of the text up to there. Each transition carries how many
tokens it adds to the count (it can also take some away, when a byte lets tokens join). States are compiled when they are
first reached and shared by all words.

The last token up to a position is the one entry ending there that merging leaves intact after the last token before it,
so a transition follows from earlier positions without merging the word again.

Texts are cut into chunks at fixed lengths, wherever that falls. A chunk's effect is a map from the state before it to the
state and count after it. After the first space before a visible character the state is always the same, so the map is kept as the text
before that point, the count of what follows, and the open end. Maps compose associatively, and a tree-shaped prefix scan
gives the tokens before every chunk.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import map_batches
from footfall.llm.pieces import BYTE_LEVEL_PATTERN, CUT, Memo, byte_characters, pre_tokens, tokenizer_spec

CHUNK = 1 << 16
STATES = 400_000  # compiled transitions kept
CAPACITY = 160 << 20  # bytes of remembered pieces


class CountTransducer:
    """Counts the tokens of one pre-token, given as a string of byte characters."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.vocabulary = vocabulary
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in reversed(merges)}
        self.beginnings = {token[:n] for token in vocabulary for n in range(1, len(token) + 1)}
        self.fits = Memo(self._fits)
        self.reset()

    def reset(self) -> None:
        """Forget the compiled states, all but the start."""
        self.states: list[tuple[str, tuple]] = [("", ((None, 0),))]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[tuple[int, str], tuple[int, int]] = {}

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """Parts of a token at its last (1) or first (0) byte, each with the rank of the merge that absorbs it."""
        found, absorbed = [], float("inf")
        while True:
            found.append((token, absorbed))
            if token not in self.parts:
                return found
            absorbed, token = self.rank[self.parts[token]], self.parts[token][side]

    def _fits(self, pair: tuple[str, str]) -> bool:
        """Whether no merge joins parts of two neighbouring tokens before the tokens themselves are complete."""
        return not any(self.rank.get((a, b), float("inf")) < left and self.rank[a, b] <= right
                       for a, left in self._edge(pair[0], 1) for b, right in self._edge(pair[1], 0))

    def _compile(self, state: int, byte: str) -> tuple[int, int]:
        suffix, before = self.states[state]
        text = suffix + byte
        for length in range(len(text), 0, -1):
            token, (last, tokens) = text[-length:], before[length - 1]
            if token in self.vocabulary and (last is None or self.fits[last, token]):
                break
        else:
            raise ValueError(f"no token ends with {byte!r}")
        added = tokens + 1
        reach = next((n for n in range(len(text), 0, -1) if text[-n:] in self.beginnings), 0)
        history = ((token, 0), *((t, n - added) for t, n in before[:reach]))
        new = (text[len(text) - reach:], history)
        if new not in self.numbers:
            self.numbers[new] = len(self.states)
            self.states.append(new)
        return self.numbers[new], added

    def count(self, word: str) -> int:
        if len(self.moves) > STATES:
            self.reset()
        state = total = 0
        for byte in word:
            move = self.moves.get((state, byte))
            if move is None:
                move = self.moves[state, byte] = self._compile(state, byte)
            state, added = move
            total += added
        return total


class Chunk(NamedTuple):
    """What a chunk of text does to the state and count before it. ``end`` is null if the chunk never resets the state."""

    head: str
    tokens: int
    end: str | None


class TokenCounter:
    """Counts tokens as the tokenizers library does by default, special strings inside texts included."""

    def __init__(self, spec: str, chunk: int = CHUNK):
        config = json.loads(spec)
        if config["normalizer"] or config["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in config["model"]["merges"]]
        self.transducer = CountTransducer(config["model"]["vocab"], merges)
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in config["added_tokens"]) or r"(?!)")
        self.pattern, self.chunk = regex.compile(BYTE_LEVEL_PATTERN), chunk
        self.words, self.pieces = Memo(self._word), Memo(lambda piece: self._piece(" " + piece))

    def _word(self, word: str) -> int:
        return self.transducer.count(word.encode().decode("latin-1").translate(byte_characters()))

    def _piece(self, piece: str) -> int:
        return sum(map(self.words.__getitem__, pre_tokens(self.pattern, piece)))

    def read(self, text: str) -> Chunk:
        head, *rest = CUT.split(text)
        return Chunk(head, sum(map(self.pieces.__getitem__, rest[:-1])), " " + rest[-1] if rest else None)

    def join(self, a: Chunk, b: Chunk) -> Chunk:
        """The effect of two chunks in a row."""
        if a.end is None:
            return Chunk(a.head + b.head, b.tokens, b.end)
        if b.end is None:
            return Chunk(a.head, a.tokens, a.end + b.head)
        return Chunk(a.head, a.tokens + self._piece(a.end + b.head) + b.tokens, b.end)

    def scan(self, chunks: list[Chunk]) -> list[Chunk]:
        """The effect of the first 1, 2, ... chunks, by joining neighbours, scanning the pairs, and filling the gaps."""
        if len(chunks) < 2:
            return chunks
        pairs = self.scan([self.join(a, b) for a, b in zip(chunks[::2], chunks[1::2], strict=False)])
        return [chunks[0], *(pairs[i // 2] if i % 2 else self.join(pairs[i // 2 - 1], chunks[i])
                             for i in range(1, len(chunks)))]

    def count(self, text: str) -> int:
        for memo in (self.words, self.pieces, self.transducer.fits):
            memo.keep_within(CAPACITY)
        parts = self.special.split(text)
        total = len(parts) - 1
        for part in parts:
            chunks = [self.read(part[at:at + self.chunk]) for at in range(0, len(part), self.chunk)]
            if chunks:
                whole = self.scan(chunks)[-1]
                total += self._piece(whole.head) + whole.tokens + (self._piece(whole.end) if whole.end else 0)
        return total


@lru_cache(maxsize=1)
def counter(spec: str) -> TokenCounter:
    return TokenCounter(spec)


def _count(batches: Iterator[pa.RecordBatch], spec: str) -> Iterator[pa.RecordBatch]:
    count = counter(spec).count
    for batch in batches:
        texts = (t or "" for t in batch.column(1).to_pylist())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(count, texts), pa.int64())],
                                         names=["id", "n_tokens"])


def count_tokens(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text: str = "text",
                 limit: int = 512) -> DataFrame:
    """Size of every row's text: the id column, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    A null text counts as empty and has no tokens; every row is counted alone.
    """
    sized = docs.select(F.struct(F.col(id_column).alias("id"), F.coalesce(F.octet_length(F.col(text).cast("string")), F.lit(0))
                                 .cast("long").alias("n_bytes")).alias("row"), F.col(text).cast("string").alias("text"))
    counted = map_batches(sized, partial(_count, spec=tokenizer_spec(tokenizer_file)),
                          f"row {sized.schema['row'].dataType.simpleString()}, n_tokens long")
    return counted.select(F.col("row.id").alias(id_column), "row.n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
