"""Pack token sequences of fixed length with as little padding as possible.

Only the number of pieces of each length matters for the plan, so the driver plans
from a table with one row per length.  It works in two steps:

1. Exact complements.  The gap that a long piece leaves is looked up among the
   sums of one, two and three available lengths.  A combination that fills it
   exactly is used as often as the pieces last.
2. Best fit.  What is left goes, longest first, where it leaves the smallest gap.

The plan has some thousand rows, whatever the number of documents: each says which
pieces of a length lie at which place of which sequences.  Every piece finds its
place by its number among the pieces of its length.
"""

from __future__ import annotations

import os
import struct
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphlinks.llm.token_counts import pretokens
from graphlinks.llm.word_cache import WordCache
from graphlinks.runtime import materialize

SEQUENCE_TOKENS = 2048
#: Parts in which the pieces of one length are numbered side by side.
SLICES = 256
_loaded: dict[bytes, tuple] = {}


def token_ids(text: str, data: bytes) -> bytes:
    """The ids of a text under the tokenizer in ``data``, as little-endian 32-bit numbers."""
    if data not in _loaded:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(data)

        def encoded(word: str) -> bytes:
            ids = tokenizer.encode(word, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)

        _loaded[data] = [t.content for t in tokenizer.get_added_tokens_decoder().values()], WordCache(encoded)
    special, known = _loaded[data]
    ids = b"".join(map(known.__getitem__, pretokens(text, special)))
    known.trim()
    return ids


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, piece, start, length, ids``: every document as token pieces of at most ``capacity``.

    A document is its token ids followed by ``end_id``; only longer ones are cut, and
    only their last piece may be shorter.  ``ids`` holds little-endian 32-bit numbers.
    ``tokenizer_file`` is a ``tokenizers`` JSON file whose rules drop white space, read
    once on the driver.  A null or empty text gives one piece with ``end_id`` alone.
    Rows that share an id, or have none, are documents of their own.
    """
    with open(tokenizer_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = int(end_id).to_bytes(4, "little")
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in batches:
            rows = []
            for doc_id, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                ids = token_ids(text or "", shared.value) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
            columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    named = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    return named.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


class Layout:
    """Where the pieces of each length go; ``slots`` holds ``(length, first, count, sequence, place)``.

    A slot puts the pieces numbered ``first`` to ``first + count`` of a length into
    consecutive sequences, each at the same place.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.slots, self.sequences = capacity, [], 0
        self.left = np.zeros(capacity + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.used = np.zeros(capacity + 1, np.int64)
        self._pair_sums: np.ndarray | None = None
        self._fill_exactly()
        self._fit_rest()

    def _put(self, length: int, count: int, sequence: int, place: int) -> None:
        self.slots.append((length, int(self.used[length]), count, sequence, place))
        self.used[length] += count
        self.left[length] -= count
        if self.left[length] == 0:
            self._pair_sums = None

    def _fill_exactly(self) -> None:
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                self.left[length] -= 1
                rest = self._complement(self.capacity - length)
                self.left[length] += 1
                if rest is None:
                    break
                parts = (length, *rest)
                times = min(int(self.left[x]) // n for x, n in Counter(parts).items())
                place = 0
                for part in parts:
                    self._put(part, times, self.sequences, place)
                    place += part
                self.sequences += times

    def _complement(self, gap: int) -> tuple[int, ...] | None:
        """At most three available lengths that add up to ``gap``, the longest first."""
        if gap == 0:
            return ()
        if self.left[gap]:
            return (gap,)
        if pair := self._pair(gap):
            return pair
        if self._pair_sums is None:
            lengths = np.flatnonzero(self.left)
            self._pair_sums = np.zeros(2 * self.capacity + 1, bool)
            self._pair_sums[np.add.outer(lengths, lengths)] = True
        lengths = np.flatnonzero(self.left[:gap])
        for third in lengths[self._pair_sums[gap - lengths]][::-1].tolist():
            self.left[third] -= 1
            pair = self._pair(gap - third)
            self.left[third] += 1
            if pair:
                return (third, *pair)
        return None

    def _pair(self, gap: int) -> tuple[int, int] | None:
        there = self.left[: gap + 1] > 0
        both = np.flatnonzero(there & there[::-1])
        both = both[both >= gap - both]
        for high in both[::-1].tolist():
            if 2 * high != gap or self.left[high] > 1:
                return high, gap - high
        return None

    def _fit_rest(self) -> None:
        gaps: dict[int, list[tuple[int, int]]] = {}  # sequences (first, count) by free tokens
        for length in range(self.capacity, 0, -1):
            while left := int(self.left[length]):
                gap = min((g for g in gaps if g >= length), default=None)
                each = (gap or self.capacity) // length
                wanted = max(1, left // each)
                if gap is None:
                    gap, first, count = self.capacity, self.sequences, wanted
                    self.sequences += wanted
                else:
                    first, count = gaps[gap].pop()
                    if count > wanted:
                        gaps[gap].append((first + wanted, count - wanted))
                        count = wanted
                    if not gaps[gap]:
                        del gaps[gap]
                each = min(each, left)
                for k in range(each):
                    self._put(length, count, first, self.capacity - gap + k * length)
                gaps.setdefault(gap - each * length, []).append((first, count))


def packed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the sequence of each row and its place there.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``), and any other
    columns; columns that bear the new names are replaced.  Sequences have no gap
    before their end.  Copies of a row are placed one by one.  An empty table stays empty.
    """
    rows = pieces.drop("sequence_id", "offset")
    rows = materialize(rows.withColumn("_slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SLICES)).cast("int")))
    counts = materialize(rows.groupBy(F.col("length").alias("_length"), "_slice").agg(F.count("*").alias("_n")))
    totals = {r[0]: r[1] for r in counts.groupBy("_length").agg(F.sum("_n")).collect()}
    if bad := [n for n in totals if n is None or not 0 < n <= capacity]:
        raise ValueError(f"pieces must have 1 to {capacity} tokens, found {bad[:3]}")
    slots = rows.sparkSession.createDataFrame(
        Layout(totals, capacity).slots, "_length long, _first long, _count long, _sequence long, _place long"
    )
    earlier = Window.partitionBy("_length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_length", F.col("_slice").alias("_part"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("length", "_slice").orderBy("doc_id", "piece")) - 1
    numbered = rows.withColumn("_row", number).join(starts, (F.col("length") == F.col("_length")) & (F.col("_slice") == F.col("_part")))
    numbered = numbered.withColumn("_row", F.col("_row") + F.col("_before")).drop("_length")
    inside = (F.col("_row") >= F.col("_first")) & (F.col("_row") < F.col("_first") + F.col("_count"))
    # The plan's size depends on the capacity alone.
    placed = numbered.join(F.broadcast(slots), (F.col("length") == F.col("_length")) & inside)
    return placed.select(
        *[c for c in rows.columns if c != "_slice"],
        (F.col("_sequence") + F.col("_row") - F.col("_first")).alias("sequence_id"),
        F.col("_place").alias("offset"),
    )
