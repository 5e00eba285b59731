"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word rule is a table of 256 bytes: 0 for a byte that separates words, else the
byte that stands for it (so letters can be folded).  Texts are taken as UTF-8, in
windows of bounded size cut between words, so memory doesn't follow the length of
a text.  A word's hash is a polynomial over its bytes, read off running sums.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

WINDOW_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_FOLD = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

#: Words are runs of anything but white space; A-Z count as a-z.
SPACED = np.frombuffer(_FOLD, np.uint8).copy()
SPACED[[0x20, *range(0x09, 0x0E)]] = 0
SPACED[0] = 1  # a zero byte belongs to a word, like any other control character

#: Words are runs of ASCII letters, digits and everything beyond ASCII; A-Z count as a-z.
ALPHANUMERIC = np.frombuffer(_FOLD, np.uint8).copy()
ALPHANUMERIC[[*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any few of them can serve as a key."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


_cache: dict[str, tuple[np.ndarray, np.ndarray]] = {}


def _windows(data: bytes) -> Iterator[tuple[int, int]]:
    start = 0
    while start < len(data):
        end = start + WINDOW_BYTES
        if end < len(data):
            cut = max(data.rfind(b" ", start, end), data.rfind(b"\n", start, end))
            if cut < 0:  # one word longer than a window
                cut = min((x for x in (data.find(b" ", end), data.find(b"\n", end)) if x >= 0), default=len(data) - 1)
            end = cut + 1
        yield start, min(end, len(data))
        start = end


def hashed_words(texts: Sequence[str | None], rule: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (one more entry than texts)."""
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    begin = np.zeros(len(encoded) + 1, np.int64)
    np.cumsum([len(e) + 1 for e in encoded], out=begin[1:])
    data = b"\n".join([*encoded, b""])
    del encoded
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for start, end in _windows(data):
        byte = rule[np.frombuffer(data, np.uint8, end - start, start)]
        if "powers" not in _cache or len(_cache["powers"][0]) < len(byte):
            _cache["powers"] = _powers(max(len(byte), WINDOW_BYTES))
        up, down = _cache["powers"]
        inside = np.zeros(len(byte) + 2, np.int8)
        inside[1:-1] = byte != 0
        edge = np.diff(inside)
        first, after = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        sums = np.zeros(len(byte) + 1, np.uint64)
        np.cumsum(byte * up[: len(byte)], out=sums[1:])
        hashes.append(mix((sums[after] - sums[first]) * down[first]))
        places.append(first + start)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), begin)


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each n consecutive words; empty if there are fewer."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + hashes[k : len(hashes) - n + 1 + k]
    return mix(total)


def shingle_set(hashes: np.ndarray, n: int) -> np.ndarray:
    """Distinct n-word shingles of one text, sorted; all its words as one if it has fewer, none if it has none."""
    if not len(hashes):
        return hashes
    return np.unique(runs(hashes, min(n, len(hashes))))
