"""Fast exact use of a byte-level BPE tokenizer on many texts.

Such a tokenizer first cuts a text into pieces (a word with the space before it,
a run of digits, of signs, of white space) and then merges bytes inside each
piece only. Most pieces occur again and again. So the pieces of a whole batch are
found with numpy, the tokenizer encodes each different piece once, and its token
ids are copied to all places.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from seatwise.llm.words import mix

LETTER, DIGIT, SIGN, SPACE, UNKNOWN = 0, 1, 2, 3, 9

#: Different pieces whose ids a task remembers; beyond that it starts afresh.
REMEMBERED = 1_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
# English endings that form a piece of their own after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


@dataclass
class Pieces:
    """Pieces of some texts, in order, with their token ids."""

    starts: np.ndarray  # character positions in all texts joined
    first: np.ndarray  # for each text, its first piece's number; one more entry for the end
    counts: np.ndarray  # tokens of each piece
    ids: np.ndarray  # token ids of all pieces

    def token_offsets(self) -> np.ndarray:
        """For each text, its first token's number in ``ids``; one more entry for the end."""
        return np.concatenate(([0], np.cumsum(self.counts)))[self.first]


class Encoder:
    """Encodes without special tokens, as ``Tokenizer.encode(text, add_special_tokens=False)`` does."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        parts = json.loads(self.tokenizer.to_str())
        cut = parts.get("pre_tokenizer") or {}
        if cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True) or parts.get("normalizer"):
            raise ValueError(f"{path} isn't a byte-level tokenizer that keeps texts as they are")
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kinds = np.full(0x110000, UNKNOWN, np.uint8)
        self._forget()

    @property
    def dtype(self) -> np.dtype:
        """The smallest unsigned type that holds all token ids."""
        return np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted hashes of the remembered pieces
        self.begin, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)  # where their ids are in ``pool``
        self.pool = np.zeros(0, np.uint32)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of sorted hashes among the remembered ones, and which of them aren't there."""
        place = np.searchsorted(self.known, hashes)
        there = place < len(self.known)
        there[there] = self.known[place[there]] == hashes[there]
        return place, np.flatnonzero(~there)

    def _learn_kinds(self, points: np.ndarray) -> None:
        """Asks the tokenizer which characters it keeps together with a letter, a digit or a sign."""
        self.kinds[points] = SPACE
        for kind, like in ((LETTER, "a"), (DIGIT, "1"), (SIGN, ".")):
            probe = "".join(f"{like}{chr(p)}\n" for p in points)
            joined = [a // 3 for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(probe) if a % 3 == 0 and b - a >= 2]
            same = points[joined]
            self.kinds[same[self.kinds[same] == SPACE]] = kind

    def _starts(self, points: np.ndarray, heads: np.ndarray) -> np.ndarray:
        """Marks where pieces start; ``heads`` are the first characters of the texts."""
        kind = self.kinds[points]
        before, after = np.roll(kind, 1), np.roll(kind, -1)
        blank = np.roll(points == 0x20, 1)
        before[heads], blank[heads], after[heads - 1] = UNKNOWN, False, UNKNOWN
        # A blank belongs to what follows it; of other white space only the last character stands alone.
        start = np.where(kind == SPACE, (before != SPACE) | (after <= SIGN), (before != kind) & ~blank)
        quotes = np.flatnonzero(start & (points == 0x27) & (after == LETTER))
        if len(quotes):
            ends = np.append(heads, len(points))[np.searchsorted(heads, quotes, "right")]
            following = np.concatenate((points, [0, 0]))
            for ending in ENDINGS:
                n = len(ending)
                hit = (quotes + n < ends) & np.logical_and.reduce([following[quotes + 1 + k] == ord(c) for k, c in enumerate(ending)])
                start[quotes[hit] + 1] = False
                rest = quotes[hit] + 1 + n
                start[rest[rest < ends[hit]]] = True
        return start

    def encode(self, texts: pa.Array | list[str | None]) -> Pieces:
        """Pieces and ids of all texts; null counts as empty."""
        texts = [t or "" for t in (texts.to_pylist() if isinstance(texts, pa.Array) else texts)]
        joined = "".join(texts)
        heads = np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))
        if any(a in joined for a in self.added):
            return self._slow(texts, heads)
        points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        if not len(points):
            return Pieces(np.zeros(0, np.int64), np.zeros(len(heads), np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32))
        new = self.kinds[points] == UNKNOWN
        if new.any():
            self._learn_kinds(np.unique(points[new]))
        starts = np.flatnonzero(self._starts(points, np.unique(heads[:-1][heads[:-1] < len(points)])))
        length = np.diff(np.append(starts, len(points)))
        place = np.arange(len(points)) - np.repeat(starts, length)
        power = np.cumprod(np.full(int(length.max()), _ODD, np.uint64))
        hashes = mix(np.add.reduceat((points.astype(np.uint64) + np.uint64(1)) * power[place], starts))
        order = np.argsort(hashes)
        ranked = hashes[order]
        new = np.concatenate(([True], ranked[1:] != ranked[:-1]))
        different, sample, which = ranked[new], order[new], np.empty(len(order), np.int64)
        which[order] = np.cumsum(new) - 1
        if len(self.known) > REMEMBERED:
            self._forget()
        place, missing = self._find(different)
        if len(missing):
            at = starts[sample[missing]]
            strings = [joined[a : a + n] for a, n in zip(at.tolist(), length[sample[missing]].tolist())]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
            size = np.fromiter(map(len, found), np.int64, len(found))
            begin = len(self.pool) + np.cumsum(size) - size
            self.pool = np.concatenate((self.pool, np.fromiter(chain.from_iterable(found), np.uint32, int(size.sum()))))
            self.known, self.begin, self.size = (
                np.insert(old, place[missing], new) for old, new in ((self.known, different[missing]), (self.begin, begin), (self.size, size))
            )
            place, _ = self._find(different)
        counts = self.size[place][which]
        ends = np.cumsum(counts)
        begin = self.begin[place][which] - (ends - counts)
        ids = self.pool[np.repeat(begin, counts) + np.arange(int(ends[-1]))]
        return Pieces(starts, np.searchsorted(starts, heads), counts, ids)

    def count(self, text: str) -> int:
        """Tokens of one short text; nothing of it is remembered."""
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _slow(self, texts: list[str], heads: np.ndarray) -> Pieces:
        """Texts that spell out one of the tokenizer's added tokens: each is one piece."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.array([len(x) for x in found], np.int64)
        return Pieces(heads[:-1], np.arange(len(heads)), counts, np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum())))
