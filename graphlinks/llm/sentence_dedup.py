"""Remove sentences of passages that occurred before.

Every run of a few consecutive sentences is hashed, and runs with equal hashes are
brought together over the whole corpus.  The first one, by document id and place,
stays; sentences covered by any later one are removed, always as a whole.  A run has
at least ``RUN`` sentences and grows until it has ``RUN_WORDS`` words, so lists of very
short sentences are found and short phrases that many texts share by chance stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphlinks.llm.bit_filter import packed, position, probed
from graphlinks.llm.words import SPACE, hash_words, mixed, pieces
from graphlinks.runtime import materialize

RUN, RUN_WORDS = 2, 20

_STEP = 0xFF51AFD7ED558CCD
_BACK = pow(_STEP, -1, 1 << 64)


def sentences(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The byte and the word at which every sentence of a text starts, with an end mark, and the words' hashes.

    A sentence ends with its line or with a word that ends in ``.``, ``!`` or ``?``.
    """
    hashes, starts, ends = _words(data)
    if not len(hashes):
        return np.array([0, len(data)]), np.array([0, 0]), hashes
    raw = np.frombuffer(data, np.uint8)
    lines = np.concatenate([[0], np.cumsum(raw == 10)])
    last = raw[ends - 1]
    full = (last == 46) | (last == 33) | (last == 63)
    full[:-1] |= lines[starts[1:]] > lines[ends[:-1]]
    full[-1] = True
    firsts = np.concatenate([[0], np.flatnonzero(full) + 1])
    return np.append(np.where(firsts[:-1] == 0, 0, starts[firsts[:-1]]), len(data)), firsts, hashes


def _words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of a text of any length, ASCII letters folded."""
    found, at = [], 0
    for piece in pieces(data.lower(), SPACE):
        hashes, starts, ends = hash_words(piece)
        found.append((hashes, starts + at, ends + at))
        at += len(piece)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def run_bounds(firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First sentence of every run and the sentence after its last one.

    A run is the shortest one from its first sentence on.  Where no such run ends, the
    shortest one up to there is added, so that the runs inside any repeated passage
    cover it to its last sentence.
    """
    n = len(firsts) - 1
    ahead = np.maximum(np.arange(n) + RUN, np.searchsorted(firsts, firsts[:-1] + RUN_WORDS))
    ahead = ahead[ahead <= n]
    ends = np.setdiff1d(np.arange(n + 1), ahead)
    back = np.minimum(ends - RUN, np.searchsorted(firsts, firsts[ends] - RUN_WORDS, side="right") - 1)
    return np.append(np.arange(len(ahead)), back[back >= 0]), np.append(ahead, ends[back >= 0])


def sentence_runs(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of sentences, and its span: first sentence times 2^32 plus the one after its last."""
    _, firsts, hashes = sentences(data)
    begin, end = run_bounds(firsts)
    if not len(begin):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Differences of one running sum give the hash of any stretch of words.
    forward = np.full(len(hashes), _STEP, np.uint64)
    forward[0] = 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * np.multiply.accumulate(forward))])
    back = np.full(len(hashes) + 1, _BACK, np.uint64)
    back[0] = 1
    a, b = firsts[begin], firsts[end]
    keys = mixed((total[b] - total[a]) * np.multiply.accumulate(back)[a] + (b - a).astype(np.uint64))
    return keys.view(np.int64), begin << 32 | end


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 512):
            part = batch.iloc[start : start + 512]
            found = [sentence_runs(_encoded(t)) for t in part["text"]]
            yield pd.DataFrame({
                "doc_id": np.repeat(part["doc_id"].to_numpy(), [len(f[0]) for f in found]),
                "key": np.concatenate([f[0] for f in found]),
                "span": np.concatenate([f[1] for f in found]),
            })


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, found in zip(texts, spans, strict=True):
        data = _encoded(text)
        begins = sentences(data)[0]
        found = np.asarray(found, np.int64)
        n = len(begins)
        opened, closed = np.bincount(found >> 32, minlength=n), np.bincount(found & 0xFFFFFFFF, minlength=n)
        gone = np.cumsum(opened - closed)[:-1] > 0
        kept = b"".join(data[a:b] for a, b, g in zip(begins, begins[1:], gone, strict=False) if not g)
        rows.append((kept.decode("utf-8", "replace"), int(gone.sum())))
    return pd.DataFrame(rows, columns=["text", "n_removed"])


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text, n_removed)``: the remaining text, one row per input row.

    ``n_removed`` counts sentences.  Case and white space
    do not matter for equality.  Null texts come back empty.  Ids are integers; a
    row with a null id stays whole, and rows that repeat an id are one document
    of which the first equal passage stays in each.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    runs = docs.where("doc_id is not null").mapInPandas(_runs, "doc_id long, key long, span long")
    earliest = F.min(F.struct("doc_id", "span"))
    repeated = materialize(runs.groupBy("key").agg(earliest.alias("kept"), F.count("*").alias("n")).where("n > 1").select("key", "kept"))
    # Runs without a partner are dropped where they are made; few others pass the filter.
    marked = probed(runs, packed(repeated.select(position(F.col("key")).alias("position")).distinct()), F.col("key"))
    later = marked.where("maybe").join(repeated, "key").where(F.struct("doc_id", "span") != F.col("kept"))
    # A later run that overlaps the one that stays leaves it whole.
    end, kept_end = F.col("span").bitwiseAND(0xFFFFFFFF), F.col("kept.span").bitwiseAND(0xFFFFFFFF)
    begin = F.shiftright("span", 32)
    begin = F.when(F.col("doc_id") == F.col("kept.doc_id"), F.greatest(begin, kept_end)).otherwise(begin)
    lost = materialize(later.where(begin < end).select("doc_id", F.shiftleft(begin, 32).bitwiseOR(end).alias("span")).distinct())
    rows = probed(docs, packed(lost.select(position(F.col("doc_id")).alias("position")).distinct()), F.col("doc_id"))
    by_doc = lost.groupBy("doc_id").agg(F.collect_list("span").alias("lost"))
    none = F.array().cast("array<bigint>")
    cut = F.pandas_udf(_without, "text string, n_removed long")
    some = rows.where("maybe").join(by_doc, "doc_id", "left")
    changed = some.select("doc_id", cut("text", F.coalesce("lost", none)).alias("cut")).select("doc_id", "cut.*")
    return rows.where("not maybe or maybe is null").select("doc_id", "text", F.lit(0).cast("long").alias("n_removed")).unionByName(changed)
