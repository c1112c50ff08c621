"""Token ids of whole texts from the tokenizers library, with each distinct piece encoded once per worker.

A text is cut before every space that a visible character follows. No pre-token of the supported tokenizers joins a
visible character to a space after it, so the ids of a text are the ids of its pieces, one after the other. Most pieces of
a corpus repeat, so the library's merge loop only runs for new ones.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from array import array
from functools import lru_cache

import regex
from tokenizers import Tokenizer

#: Pre-token pattern of byte-level BPE vocabularies.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CUT = re.compile(r" (?=\S)")
CAPACITY = 300 << 20  # bytes of remembered pieces
ENTRY_BYTES = 100  # what a dictionary takes for an entry, apart from its key and value
LONGEST = 256  # longer pieces hardly ever repeat and aren't remembered
# Characters that came after version 3.2 of Unicode: Python and the library may know different ones.
NEWER = re.compile("[" + "".join(re.escape(chr(c)) for c in range(0x80, 0xD800) if unicodedata.ucd_3_2_0.category(chr(c)) == "Cn")
                   + "\ue000-\U0010ffff]")


@lru_cache(maxsize=1)
def byte_characters() -> dict[int, int]:
    """The visible character that byte-level vocabularies write for each byte value."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: b for b in visible} | {b: 256 + i for i, b in enumerate(hidden)}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenizer_spec(path: str) -> str:
    """The tokenizer file's text. Jobs hand it to their tasks, so executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def pre_tokens(pattern: regex.Pattern, piece: str) -> list[str]:
    """Pre-tokens of a piece. A space and letters, the usual case, need no search."""
    return [piece] if piece[:1] == " " and piece[1:].isalpha() else pattern.findall(piece)


class Memo(dict):
    """Remembers what it made for each text, up to a number of bytes."""

    def __init__(self, make):
        super().__init__()
        self.make, self.bytes = make, 0

    def __missing__(self, key):
        value = self.make(key)
        if len(key) <= LONGEST:
            self[key] = value
            self.bytes += sys.getsizeof(key) + sys.getsizeof(value) + ENTRY_BYTES
        return value

    def keep_within(self, capacity: int) -> None:
        """Forget everything if it takes more than ``capacity`` bytes."""
        if self.bytes > capacity:
            self.forget()

    def forget(self) -> None:
        self.clear()
        self.bytes = 0


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer of the tokenizers library, without added special tokens.

    Special strings inside a text are treated as the library does by default. ``encode`` returns native unsigned 32-bit
    ids as bytes.
    """

    def __init__(self, spec: str, capacity: int = CAPACITY):
        self.capacity = capacity
        self.tokenizer = Tokenizer.from_str(spec)
        self.model = self.tokenizer.model
        config = json.loads(spec)
        self.special = [t["content"] for t in config["added_tokens"]]
        steps = config["normalizer"] or {"type": "Sequence", "normalizers": []}
        self.normal = {s["type"] for s in steps.get("normalizers", [steps])}
        before = config["pre_tokenizer"]
        before = before.get("pretokenizers", [before])
        split = [s["pattern"]["Regex"] for s in before if s["type"] == "Split"]
        if not self.normal <= {"NFC", "Lowercase", "Replace"} or before[-1]["type"] != "ByteLevel":
            raise ValueError("only byte-level BPE tokenizers are supported")
        self.drops_space = bool(split)
        self.pattern = regex.compile(split[0] if split else BYTE_LEVEL_PATTERN)
        self.words, self.pieces = Memo(self._word), Memo(lambda piece: self._piece(" " + piece))

    def _word(self, word: str) -> bytes:
        mapped = word.encode().decode("latin-1").translate(byte_characters())
        return array("I", [t.id for t in self.model.tokenize(mapped)]).tobytes()

    def _piece(self, piece: str) -> bytes:
        # The library lower-cases character by character, which differs for a final sigma only.
        if any(s in piece for s in self.special) or (not piece.isascii() and NEWER.search(piece)) or (
                "Lowercase" in self.normal and "Σ" in piece):
            return array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        if "NFC" in self.normal:
            piece = unicodedata.normalize("NFC", piece)
        if "Lowercase" in self.normal:
            piece = piece.lower()
        if self.drops_space:
            piece = piece.lstrip(" ")
            return self._word(piece) if piece.isalpha() else b"".join(
                map(self.words.__getitem__, self.pattern.findall(piece)))
        words = pre_tokens(self.pattern, piece)
        return self._word(piece) if len(words) == 1 else b"".join(map(self.words.__getitem__, words))

    def encode(self, text: str) -> bytes:
        for memo in (self.words, self.pieces):
            memo.keep_within(self.capacity)
        first, *rest = CUT.split(text)
        return self._piece(first) + b"".join(map(self.pieces.__getitem__, rest))

    def forget(self) -> None:
        """Free the memory of encoded pieces."""
        for memo in (self.words, self.pieces):
            memo.forget()


@lru_cache(maxsize=1)
def encoder(spec: str, capacity: int = CAPACITY) -> PieceEncoder:
    """One encoder per worker process, kept with its memory from task to task."""
    return PieceEncoder(spec, capacity)
