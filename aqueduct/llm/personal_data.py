"""Personal data in texts: fixed patterns, and a conditional random field for what they miss.

E-mail and IP addresses, card and phone numbers follow rules that patterns state exactly.
Credentials and numbers written in other ways don't, so a linear-chain conditional random
field labels every word from its shape and its neighbours' shapes: which kinds of
characters it has, and about how many.  It is trained in numpy from a small labelled table
and decoded by Viterbi for many stretches of text at once.  Its spans are added unless
patterns have matched all of their letters and digits; pattern matches always stay.

Most words are so plainly ordinary that no labelling of their surroundings could change
their own label: the bound for it follows from the trained weights.  Such words split the
text into short stretches that are decoded apart, with the result of decoding it whole.

Defined results: null and empty texts have no spans.  Offsets count code points, ends are
exclusive.  Repeated rows give repeated results.  Other columns pass through unread.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqueduct.llm.memory import trimmed

BASE_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = ("secret", "number")
KINDS = BASE_KINDS + LEARNED_KINDS
SPANS = "array<struct<kind:string,start:int,end:int>>"

#: Small labelled table, made up for training: [kind|words] marks a span; all else is ordinary text.
EXAMPLES = """
set token = [secret|"9f3b22c07de1a4558b6f01c2d93e77aa4410ce52"] in the file
api_key = [secret|"c0ffee77aa01b2c3d4e5f60718293a4b"] was found
le token = [secret|"77ab0c9de2f4415566778899aabbccddeeff0011"] est ici
password: [secret|hX92kLm44PqRz81vT0] and then more words
secret = [secret|'a81bc81bdead4e5dabff90865d1e13b1aa22bb33'] de la casa
un token = [secret|"0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"] ende der zeile
Bearer [secret|eyJhbGciOiJIUzI1NiJ9xyz012345678] was sent to us
token = [secret|"5e884898da28047151d0e56f8dc6292773603d0d"]
call [number|(415) 555-0137] before noon
the number [number|0171 555 0199] is mine
tel [number|555-0142-8891] or write
ring [number|(030) 555 01234] heute abend
fax [number|212-555-0188] for the office
account [number|4929 1111 2222 3333] was closed
The thon was here and there, erthin of the onand.
Le chat est parti, mais la maison est encore ici.
Die katze ist nicht hier und der hund schläft.
El perro come en la casa de los niños.
Licensed under the Apache License, Version 2.0.
This work is licensed under the GNU General Public License, version 3.
Licensed under CC BY-NC 4.0.
chapter 12 begins on page 340 of the book
in 1998 there were 250 of them, and 17 left
THE!! ONEREA!! THAT!! INGAND!! WAS!! HERE!!
the*** onand%%% erthin&&& was### here$$$ and*** there%%%
one | two | three. | four | five, | six |
x = y + z and a = b in the text
"quoted words" and 'other words' stand in the text
see https://www.example.org/en/page for more of this
it costs 3.50 or 4,200 in all, about 15% more
on 2024-03-17 at 10:45 we met them
antidisestablishmentarianism is a long word and so is donaudampfschifffahrt
name: value and key: word with: colons
I said: no. He said: yes!
version 10.2.1 of the tool was released
""".strip().split("\n")

#: What a character is: letters (all beyond ASCII too), capitals, digits, quotes and so on; bits of a word's shape.
_SIGNS = {1: "abcdefghijklmnopqrstuvwxyz", 3: "ABCDEFGHIJKLMNOPQRSTUVWXYZ", 4: "0123456789", 8: "@", 16: "=:", 32: "\"'", 64: "()+-", 128: "!#$%&*,./;<>?[\\]^_`{|}~"}
_SIGN = np.ones(129, np.uint8)
for _bits, _characters in _SIGNS.items():
    _SIGN[[ord(c) for c in _characters]] = _bits
_SIGN[[*range(0x09, 0x0E), 0x20]] = 0
SHAPES = 1024


def word_shapes(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shape, first and end code point of each white-space separated word."""
    sign = _SIGN[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), 128)]
    inside = np.zeros(len(sign) + 2, np.int8)
    inside[1:-1] = sign != 0
    edge = np.diff(inside)
    first, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(first):
        return first, first, end
    length = end - first
    size = (length >= 4).astype(np.int64) + (length >= 8) + (length >= 16)
    return np.bitwise_or.reduceat(sign, first) * np.int64(4) + size, first, end


def _features() -> np.ndarray:
    """Features of each shape: its bits, its length class, and both for words of letters and digits."""
    shape = np.arange(SHAPES)
    bits = (shape[:, None] // 4 >> np.arange(8)) & 1
    size = shape[:, None] % 4 == np.arange(4)
    mixed = (bits[:, :1] & bits[:, 2:3]).astype(bool)
    digits = (~bits[:, :1] & bits[:, 2:3]).astype(bool)
    return np.hstack([np.ones((SHAPES, 1)), bits, size, size & mixed, size & digits])


@dataclass(frozen=True)
class Tagger:
    """Scores of a label for a word by the shapes of the word before, itself and the next; and of label pairs."""

    before: np.ndarray
    own: np.ndarray
    after: np.ndarray
    follow: np.ndarray

    def scores(self, shapes: np.ndarray) -> np.ndarray:
        """A row per word; outside the text, shape 0 stands."""
        around = np.concatenate([[0], shapes, [0]])
        return self.before[around[:-2]] + self.own[shapes] + self.after[around[2:]]

    def labels(self, shapes: np.ndarray) -> np.ndarray:
        """The best labelling as a whole; 0 is ordinary text."""
        out = np.zeros(len(shapes), np.int8)
        if not len(shapes):
            return out
        score = self.scores(shapes)
        # Changing one label changes two pair scores, so a lead beyond this is never worth giving up.
        bound = 2 * (self.follow.max() - self.follow.min())
        open_ = np.concatenate([[False], score[:, 0] - score[:, 1:].max(axis=1) <= bound, [False]])
        edge = np.diff(open_.astype(np.int8))
        first, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        length = end - first
        for n in np.unique(length):
            rows = first[length == n][:, None] + np.arange(n)
            out[rows] = self._viterbi(score[rows], first[length == n] > 0, end[length == n] < len(shapes))
        return out

    def _viterbi(self, score: np.ndarray, after_word: np.ndarray, before_word: np.ndarray) -> np.ndarray:
        """Best labels of equally long stretches; an ordinary word stands on each side unless the text ends there."""
        best = score[:, 0] + after_word[:, None] * self.follow[0]
        back = np.zeros(score.shape, np.int8)
        for k in range(1, score.shape[1]):
            ways = best[:, :, None] + self.follow
            back[:, k] = ways.argmax(axis=1)
            best = ways.max(axis=1) + score[:, k]
        last = (best + before_word[:, None] * self.follow[:, 0]).argmax(axis=1)
        labels = np.zeros(score.shape[:2], np.int8)
        for k in range(score.shape[1] - 1, -1, -1):
            labels[:, k] = last
            last = back[np.arange(len(last)), k, last]
        return labels


def parse_example(line: str) -> tuple[np.ndarray, np.ndarray]:
    """Word shapes and labels of a marked line."""
    text, spans = "", []
    for part in re.split(r"(\[\w+\|[^\]]*\])", line):
        if mark := re.fullmatch(r"\[(\w+)\|([^\]]*)\]", part):
            spans.append((len(text), len(text) + len(mark[2]), 1 + LEARNED_KINDS.index(mark[1])))
            part = mark[2]
        text += part
    shapes, first, _ = word_shapes(text)
    labels = np.zeros(len(shapes), np.int64)
    for start, end, label in spans:
        labels[(first >= start) & (first < end)] = label
    return shapes, labels


def train_tagger(examples: Sequence[str] = tuple(EXAMPLES), steps: int = 250, rate: float = 0.1, decay: float = 1e-3) -> Tagger:
    """Fit the field to marked lines by gradient ascent on their likelihood (forward-backward, Adam)."""
    features = _features()
    n, kinds = features.shape[1], 1 + len(LEARNED_KINDS)
    lines = [parse_example(e) for e in examples]
    weights = np.zeros((3 * n + kinds, kinds))  # the last rows are the pair scores
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    inputs = []
    for shapes, labels in lines:
        around = np.concatenate([[0], shapes, [0]])
        inputs.append((np.hstack([features[around[:-2]], features[shapes], features[around[2:]]]), labels))
    for step in range(1, steps + 1):
        slope = -decay * weights * len(lines)
        follow = weights[3 * n:]
        for x, labels in inputs:
            score = x @ weights[:3 * n]
            ahead, behind = np.zeros_like(score), np.zeros_like(score)
            ahead[0] = score[0]
            for k in range(1, len(score)):
                ahead[k] = score[k] + np.logaddexp.reduce(ahead[k - 1][:, None] + follow, axis=0)
                j = len(score) - 1 - k
                behind[j] = np.logaddexp.reduce(follow + score[j + 1] + behind[j + 1], axis=1)
            total = np.logaddexp.reduce(ahead[-1])
            slope[:3 * n] += x.T @ (np.eye(kinds)[labels] - np.exp(ahead + behind - total))
            pairs = np.exp(ahead[:-1, :, None] + follow + (score + behind)[1:, None, :] - total).sum(axis=0)
            np.add.at(slope[3 * n:], (labels[:-1], labels[1:]), 1)
            slope[3 * n:] -= pairs
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    before, own, after = (features @ weights[k * n:(k + 1) * n] for k in range(3))
    return Tagger(before, own, after, weights[3 * n:])


_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[tuple[str, int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def passes_luhn(digits: str) -> bool:
    """Whether the digits' check sum is right, every second one from the right doubled."""
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Pattern matches, leftmost and non-overlapping per kind, in order of start and kind."""
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() >= 14 else ""
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def learned_spans(text: str, tagger: Tagger) -> list[tuple[str, int, int]]:
    """Runs of words with one learned label."""
    shapes, first, end = word_shapes(text)
    labels = tagger.labels(shapes)
    out: list[tuple[str, int, int]] = []
    previous = -2
    for k in np.flatnonzero(labels):
        kind = LEARNED_KINDS[labels[k] - 1]
        if k == previous + 1 and out[-1][0] == kind:
            out[-1] = (kind, out[-1][1], int(end[k]))
        else:
            out.append((kind, int(first[k]), int(end[k])))
        previous = k
    return out


def reaches_beyond(text: str, span: tuple[str, int, int], base: Sequence[tuple[str, int, int]]) -> bool:
    """Whether letters or digits of a span lie outside all of ``base``, which is in order of start."""
    _, done, end = span
    for _, first, last in base:
        if last > done and first < end:
            if any(map(str.isalnum, text[done:first])):
                return True
            done = last
    return any(map(str.isalnum, text[done:end]))


def all_spans(text: str, tagger: Tagger) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Pattern matches, and these with the learned spans that reach beyond them; such spans may overlap."""
    base = base_spans(text)
    added = [s for s in learned_spans(text, tagger) if reaches_beyond(text, s, base)]
    return base, sorted(base + added, key=lambda s: (s[1], KINDS.index(s[0])))


def mask(text: str, spans: Sequence[tuple[str, int, int]]) -> str:
    """The text with each span, or run of overlapping spans, replaced by its kind in capitals."""
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None, text_column: str = "text", masked: bool = False) -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans``; with ``masked``, the text column has them replaced."""
    tagger = tagger or train_tagger()
    out = docs.withColumns({"base_spans": F.array().cast(SPANS), "spans": F.array().cast(SPANS)})

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows(spans: list) -> list[dict]:
            return [{"kind": k, "start": s, "end": e} for k, s, e in spans]

        for batch in batches:
            found = [all_spans(t or "", tagger) for t in batch[text_column]]
            if masked:
                batch[text_column] = [t if t is None else mask(t, f[1]) for t, f in zip(batch[text_column], found, strict=True)]
            yield batch.assign(base_spans=[rows(f[0]) for f in found], spans=[rows(f[1]) for f in found])

    return out.mapInPandas(trimmed(scan), out.schema)


def count_of(spans: Column, kind: str) -> Column:
    """How many spans are of this kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def as_text(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
