"""Licence notices and licence expressions in documents.

One Aho-Corasick automaton finds all notice phrases and identifier tags in a
single pass over a text's words. Behind an identifier tag (``SPDX-License-Identifier:``) stands an
expression such as ``(MIT OR Apache-2.0) AND GPL-2.0-only WITH
Classpath-exception-2.0``; it is put into postfix order by the shunting-yard
algorithm and evaluated.

The score says how much the found terms restrict reuse: 0 not at all (or nothing
found), 1 all rights reserved. Of licences joined by AND the strictest counts, by
OR the freest; an exception behind WITH halves a licence's restriction.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise.llm.words import ALPHANUMERIC, chunks

#: Phrases whose places are counted, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Licences by the names that notices use, and the phrases in which these stand.
LICENCE_NAMES = {
    "mit": "mit", "isc": "isc", "bsd": "bsd", "apache": "apache", "mozilla public": "mpl", "mpl": "mpl",
    "gpl": "gpl", "gnu gpl": "gpl", "lgpl": "lgpl", "gnu lgpl": "lgpl", "agpl": "agpl", "gnu agpl": "agpl", "cc0": "cc0",
}
NAME_PHRASES = ["{} license", "{} licence", "license {}", "licence {}", "licensed under {}", "licensed under the {}", "released under the {}"]

#: Further notices.
NOTICE_PHRASES = {phrase.format(name): label for name, label in LICENCE_NAMES.items() for phrase in NAME_PHRASES} | {
    "gnu gpl": "gpl",
    "gnu lgpl": "lgpl",
    "gnu agpl": "agpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "public domain": "public-domain",
    "proprietary and confidential": "reserved",
}

#: How much a licence restricts reuse, by the beginning of its label or identifier; the longest one counts.
RESTRICTION = {
    "public-domain": 0.0, "cc0": 0.0, "unlicense": 0.0, "mit": 0.1, "bsd": 0.1, "isc": 0.1, "apache": 0.1, "cc-by": 0.2, "mpl": 0.4, "lgpl": 0.5,
    "cc-by-sa": 0.5, "gpl": 0.6, "agpl": 0.7, "cc-by-nc": 0.8, "cc-by-nd": 0.8, "reserved": 1.0,
}
UNKNOWN_RESTRICTION = 0.5

_TAG = "spdx license identifier"
_WORD = re.compile(rb"\S+")
_EXPRESSION = re.compile(rb"[ \t]*:([^\r\n]*)")
_SENTENCE_END = re.compile(r"[.:]+(?:\s|$)")
_PARTS = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_BINDS = {"or": 1, "and": 2, "with": 3}

_NORMAL = bytes((b + 0x20 if 0x41 <= b <= 0x5A else b) if ALPHANUMERIC[b] else 0x20 for b in range(256))


def restriction(name: str) -> float:
    fits = [k for k in RESTRICTION if name.startswith(k)]
    return RESTRICTION[max(fits, key=len)] if fits else UNKNOWN_RESTRICTION


def postfix(expression: str) -> list[str]:
    """The licence expression in postfix order, lower-cased; reading stops at the end of a sentence or a part that doesn't fit."""
    out: list[str] = []
    waiting: list[str] = []
    operand = True  # whether a licence or an opening bracket comes next
    for part in (p.lower() for p in _PARTS.findall(_SENTENCE_END.split(expression)[0])):
        if operand != (part == "(" or (part not in _BINDS and part != ")")):
            break
        if part == "(":
            waiting.append(part)
        elif part == ")":
            while waiting and waiting[-1] != "(":
                out.append(waiting.pop())
            if not waiting:
                break
            waiting.pop()
        elif part in _BINDS:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[part]:
                out.append(waiting.pop())
            waiting.append(part)
            operand = True
        else:
            out.append(part)
            operand = False
    if operand and waiting and waiting[-1] in _BINDS:
        waiting.pop()  # nothing follows the last operator
    return out + [p for p in reversed(waiting) if p != "("]


def evaluate(expression: str) -> tuple[set[str], float]:
    """The licences that an expression names and how much it restricts reuse."""
    names: set[str] = set()
    stack: list[tuple[str, float]] = []
    for part in postfix(expression):
        if part in _BINDS and len(stack) > 1:
            (right, b), (left, a) = stack.pop(), stack.pop()
            if part == "with":
                names.discard(right)
                names.add(f"{left}-with-{right}")
                stack.append((left, a / 2))
            else:
                stack.append((left, max(a, b) if part == "and" else min(a, b)))
        elif part not in _BINDS:
            names.add(part)
            stack.append((part, restriction(part)))
    return names, max((x for _, x in stack), default=0.0)


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {*BASE_PHRASES, *NOTICE_PHRASES, _TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def _expressions(data: bytes, plain: bytes, tags: list[int]) -> Iterator[str]:
    """What stands behind the colon of each identifier tag, given the numbers of the tags' last words."""
    words, passed = _WORD.finditer(plain), 0
    for last in tags:
        found = _EXPRESSION.match(data, next(islice(words, last - passed, None)).end())
        passed = last + 1
        if found:
            yield found[1].decode()


def scan_text(text: str, automaton: ahocorasick.Automaton) -> tuple:
    data = text.encode()
    plain = data.translate(_NORMAL)
    words = plain.split()
    line = f" {b' '.join(words).decode('latin-1')} "
    places, base, labels, score = [], set(), set(), 0.0
    spaces = counted = 0
    tags = []
    for end, phrase in automaton.iter(line):
        if phrase == _TAG or phrase in BASE_PHRASES:
            spaces += line.count(" ", counted, end)
            counted = end
        if phrase == _TAG:
            tags.append(spaces - 1)
            continue
        if phrase in BASE_PHRASES:
            places.append(spaces - phrase.count(" ") - 1)
            base.add(BASE_PHRASES[phrase])
        label = NOTICE_PHRASES.get(phrase) or BASE_PHRASES[phrase]
        labels.add(label)
        score = max(score, restriction(label))
    for expression in _expressions(data, plain, tags):
        names, strict = evaluate(expression)
        labels |= names
        score = max(score, strict)
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(labels | base)), score


_KINDS = {"n_words": T.LongType(), "n_base": T.LongType(), "first_word": T.LongType(), "last_word": T.LongType(), "base_labels": T.StringType(), "labels": T.StringType(), "score": T.DoubleType()}
FOUND = T.StructType([T.StructField(name, kind) for name, kind in _KINDS.items()])


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = _automaton()
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    for batch in chunks(batches, "text"):
        rows = [scan_text(t or "", automaton) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))], ["doc", *FOUND.names])


def find_licences(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Finds licence terms in every whole text, however long; null counts as empty, and repeated rows give repeated results.

    Columns: doc (the row as it was), n_words, n_base (places of
    ``BASE_PHRASES``), first_word and last_word (the smallest and largest of
    them, counted in words from 0; null without any), base_labels and labels
    (distinct, sorted, joined by commas; the second with all other notices and
    the licences of expressions) and score.
    """
    given = docs.select(F.struct("*").alias("doc"), F.col(text_column).cast("string").alias("text"))
    return given.mapInArrow(_scan, T.StructType([*given.select("doc").schema.fields, *FOUND.fields]))
