"""Words of many texts at once, as numpy arrays.

Tasks receive texts in Arrow batches. Instead of cutting each text into Python
strings, the functions here find the word boundaries of a whole batch in its
UTF-8 bytes and give every word a 64-bit hash. Windows, shingles and skip-grams
are then sums over shifted arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; a longer text is handled alone.
CHUNK_BYTES = 1_000_000

_BYTES = np.arange(256)
#: Digits, letters and everything outside ASCII.
ALPHANUMERIC = (_BYTES >= 0x80) | ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
#: Everything but ASCII white space.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatters 64-bit values so that all bits depend on all others (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that the texts in ``column`` take about ``limit`` bytes a piece."""
    for batch in batches:
        if not batch.num_rows:
            continue
        length = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(length, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def with_texts(batches: Iterable[pa.RecordBatch], place: int) -> Iterator[pa.RecordBatch]:
    """Adds a column ``text``: field number ``place`` of the rows in column ``doc``, which so needn't be sent twice."""
    for batch in batches:
        yield batch.append_column("text", batch.column("doc").field(place).cast(pa.string()))


def column_place(columns: list[str], name: str) -> int:
    """The number of column ``name``, in upper or lower case."""
    return [c.lower() for c in columns].index(name.lower())


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins (one more entry for the end); null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    length = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    offsets = np.concatenate(([0], np.cumsum(length, dtype=np.int64)))
    data = texts.buffers()[2]
    first = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset] if len(texts) else 0
    buf = np.frombuffer(data, np.uint8)[first : first + offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return buf, offsets


@dataclass
class Words:
    """All words of some texts, in order."""

    buf: np.ndarray  # the texts' bytes, A-Z lower-cased unless asked otherwise
    offsets: np.ndarray  # for each text, its first byte; one more entry for the end
    starts: np.ndarray  # byte positions in buf
    ends: np.ndarray
    text: np.ndarray  # the number of the text that each word is in
    first: np.ndarray  # for each text, its first word's number; one more entry for the end
    hashes: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``size`` words within one text."""
        return run_hashes(self.hashes, self.text, size)

    def joined(self, at: int, size: int) -> bytes:
        """``size`` words from word ``at`` on, with single spaces."""
        return b" ".join(self.buf[a:b].tobytes() for a, b in zip(self.starts[at : at + size], self.ends[at : at + size]))


def run_hashes(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * _ODD + hashes[i : i + n]
    at = np.flatnonzero(text[:n] == text[size - 1 :])
    return at, mix(total[at] + np.uint64(size))


def find_words(texts: pa.Array, word_bytes: np.ndarray = ALPHANUMERIC, lower: bool = True) -> Words:
    """Words are the longest runs of ``word_bytes``; with ``lower``, A-Z count as a-z."""
    buf, offsets = utf8(texts)
    if lower:
        buf = _LOWER[buf]
    inside = word_bytes[buf]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(buf))]
    begins[edges] = inside[edges]  # no word runs on into the next text
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.searchsorted(starts, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    if not len(starts):
        return Words(buf, offsets, starts, ends, text, first, np.zeros(0, np.uint64))
    length = ends - starts
    place = np.flatnonzero(inside)
    heads = np.concatenate(([0], np.cumsum(length)[:-1]))
    place = np.arange(len(place)) - np.repeat(heads, length)
    with np.errstate(over="ignore"):
        power = np.cumprod(np.full(int(length.max()), _ODD, np.uint64))
        hashes = mix(np.add.reduceat((buf[inside].astype(np.uint64) + np.uint64(1)) * power[place], heads))
    return Words(buf, offsets, starts, ends, text, first, hashes)
