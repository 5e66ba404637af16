"""Token counts that follow edits without encoding whole texts again.

White space after another character always begins a new piece for a byte-level
tokenizer, whatever stands around it. A text is cut into segments at such places,
and the token counts of its segments are the leaves of a tree of sums. An edit
encodes again only the segments that it touches, with a neighbour where it reaches
the cut between them, and renews the sums above.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.pretokens import SPACE, Encoder
from seatwise.llm.tables import left_join, stored
from seatwise.llm.words import chunks

#: Possible cuts from one segment to the next.
SEGMENT = 16


class CountTree:
    """The segments of one text and the sums of their token counts."""

    def __init__(self, text: str, starts: list[int], counts: list[int], encoder: Encoder):
        self.encoder = encoder
        self.starts = starts
        self.texts = [text[a:b] for a, b in zip(starts, [*starts[1:], len(text)])]
        self.width = 1 << (len(starts) - 1).bit_length()
        self.sums = [0] * self.width + counts + [0] * (self.width - len(counts))
        for k in range(self.width - 1, 0, -1):
            self.sums[k] = self.sums[2 * k] + self.sums[2 * k + 1]

    @property
    def total(self) -> int:
        return self.sums[1]

    def _set(self, leaf: int, count: int) -> None:
        k = self.width + leaf
        change = count - self.sums[k]
        while k:
            self.sums[k] += change
            k //= 2

    def replace(self, start: int, stop: int, new: str) -> int:
        """Puts ``new`` for the characters from ``start`` to ``stop``; returns how many are encoded again.

        Places are those of the first text, so edits go from its end to its beginning.
        """
        first = max(0, bisect_left(self.starts, start) - 1)
        last = bisect_right(self.starts, stop) - 1
        region = "".join(self.texts[first : last + 1])
        a, b = start - self.starts[first], stop - self.starts[first]
        region = region[:a] + new + region[b:]
        self.texts[first : last + 1] = [region, *[""] * (last - first)]
        for k in range(first + 1, last + 1):
            self._set(k, 0)
        self._set(first, self.encoder.count(region))
        return len(region)


def trees(texts: list[str], encoder: Encoder) -> Iterator[CountTree]:
    """A tree for each text."""
    pieces = encoder.encode(texts)
    heads = np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))
    total = np.concatenate(([0], np.cumsum(pieces.counts)))
    points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    space = encoder.kinds[points] == SPACE
    for i, text in enumerate(texts):
        at = pieces.starts[pieces.first[i] : pieces.first[i + 1]]
        cuts = np.flatnonzero(space[at] & ~space[at - 1] & (at > heads[i]))[SEGMENT - 1 :: SEGMENT]
        edges = pieces.first[i] + np.concatenate(([0], cuts, [len(at)]))
        yield CountTree(text, [0, *(at[cuts] - heads[i]).tolist()], np.diff(total[edges]).tolist(), encoder)


def _counted(batches: Iterable[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
    encoder = Encoder(tokenizer)
    for batch in chunks(batches, "text"):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        rows = []
        for tree, edits in zip(trees(texts, encoder), batch.column("edits").to_pylist()):
            before, again = tree.total, 0
            for e in sorted(edits or (), key=lambda e: (e["start"], e["stop"]), reverse=True):
                again += tree.replace(e["start"], e["stop"], e["new"] or "")
            rows.append((before, len(edits or ()), tree.total, again))
        yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, pa.int64()) for c in zip(*rows))], ["id", "n_before", "n_edits", "n_tokens", "n_encoded"])


def edited_token_counts(docs: DataFrame, edits: DataFrame, tokenizer: str, id_column: str = "doc_id") -> DataFrame:
    """Token counts of all documents before and after their edits.

    ``edits`` has the document's id, start and stop (characters of the text as
    given, from 0) and new (what to put there, null for nothing); edits of one
    document don't overlap, and none has a null place. Ids are unique. A null
    text counts as empty. ``tokenizer`` is the path of a byte-level BPE file on
    every machine. Columns: the id, n_before, n_edits, n_tokens (after the
    edits) and n_encoded (characters that the edits had encoded again).
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    listed = edits.groupBy(F.col(id_column).cast("long").alias("id")).agg(F.collect_list(F.struct("start", "stop", "new")).alias("edits"))
    schema = "id long, n_before long, n_edits long, n_tokens long, n_encoded long"
    return left_join(texts, stored(listed, "edits"), "id").mapInArrow(lambda x: _counted(x, tokenizer), schema).withColumnRenamed("id", id_column)
