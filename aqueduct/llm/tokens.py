"""Token ids of many texts through a public tokenizer, word by word.

Both tokenizer kinds used here never join what lies on either side of a single space, so
a text's ids are those of its space-separated pieces in order.  Each process encodes a
piece once with the ``tokenizers`` library and then reuses its ids, which is many times
faster than encoding whole texts and gives the same ids.
"""

from __future__ import annotations

import json
import os
import re
from array import array

import numpy as np

#: Latin letters up to the end or an ASCII character that is no letter.
_WORD = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u0233]+(?=[\x21-\x40\x5b-\x60\x7b-\x7e]|\\Z)")
#: Byte-level vocabularies write bytes that aren't printable as the characters from U+0100 on, in their order.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_WRITTEN = {b: 0x100 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
#: Distinct pieces a process keeps before it starts afresh; a million take some 250 MB.
KEPT_PIECES = 1_000_000


def vocabulary_size(path: str) -> int:
    """One more than the largest id of the tokenizer file."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    return 1 + max([*spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"])])


class _WideSpace(Exception):
    """A piece is empty or begins or ends with white space, which belongs with its neighbour's."""


class PieceEncoder(dict):
    """Maps a piece of text that follows a space to its ids, as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.kept = KEPT_PIECES
        self.tails: dict[str, bytes] = {}
        self.openings: dict[str, bytes] = {}
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        #: A vocabulary without a normalizer keeps the space at the front of the piece that follows it.
        self.lead, self.written, self.folds = (" ", "\u0120", False) if self.tokenizer.normalizer is None else ("", "", True)
        self.line_end = self.ids("\n")

    def __missing__(self, piece: str) -> bytes:
        if self.lead and (not piece or piece[0].isspace() or piece[-1].isspace()):
            raise _WideSpace
        head, line_end, rest = piece.partition("\n")
        if line_end and head and rest and not head[-1].isspace() and not rest[0].isspace():
            return self[head] + self.line_end + self.opening(rest)  # few such pieces come twice
        word = _WORD.match(piece)
        if word and word.end() < len(piece):  # what follows the word stands alone
            found = self[word[0]] + self.tail(piece[word.end():])
        else:
            found = self.ids(piece, self.lead, self.written)
        if len(piece) < 100:
            self[piece] = found
        return found

    def tail(self, rest: str) -> bytes:
        """Ids of what follows a word within a piece."""
        if len(rest) >= 4:
            return self.ids(rest)
        if rest not in self.tails:
            self.tails[rest] = self.ids(rest)
        return self.tails[rest]

    def opening(self, piece: str) -> bytes:
        """Ids of a piece that opens a text or a line."""
        if piece not in self.openings:
            found = self.ids(piece)
            if len(piece) >= 100:
                return found
            self.openings[piece] = found
        return self.openings[piece]

    def ids(self, piece: str, lead: str = "", written: str = "") -> bytes:
        word = _WORD.match(piece)
        if not word:
            return array("I", self.tokenizer.encode(lead + piece, add_special_tokens=False).ids).tobytes()
        letters = word[0]  # one word for the tokenizer's model
        if self.folds:
            letters = letters.lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(_WRITTEN)
        found = array("I", [t.id for t in self.model.tokenize(written + letters)]).tobytes()
        rest = piece[word.end():]
        return found + self.tail(rest) if rest else found

    def encode(self, text: str | None, end: int) -> np.ndarray:
        """Ids of the whole text (null: empty), then ``end``."""
        if len(self) + len(self.openings) > self.kept:
            self.clear()
            self.openings.clear()
        last = array("I", [end]).tobytes()
        if not text:
            found = b""
        elif not self.lead:
            found = b"".join(map(self.__getitem__, text.split(" ")))
        else:
            first, *rest = text.split(" ")
            try:
                if first and first[-1].isspace():
                    raise _WideSpace
                found = b"".join([self.opening(first) if first else b"", *map(self.__getitem__, rest)])
            except _WideSpace:
                found = self.ids(text)
        return np.frombuffer(found + last, "<u4")


_encoders: dict[str, PieceEncoder] = {}


def encoder(path: str, kept: int = KEPT_PIECES) -> PieceEncoder:
    """This process's encoder for a tokenizer file, which keeps up to ``kept`` pieces."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    _encoders[path].kept = kept
    return _encoders[path]
