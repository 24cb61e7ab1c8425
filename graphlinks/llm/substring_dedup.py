"""Remove every long string that an earlier document already has.

A byte goes if it lies in a string of ``WINDOW`` bytes that also starts in a
document with a smaller id.  Comparing all such strings would move the corpus fifty
times over.  Prefix-free parsing avoids that:

* A rolling hash places triggers in the text, the smallest hash in each window.
  They depend on the text only, so equal strings are cut alike, and every string of
  ``WINDOW`` bytes holds its own trigger.  The strings that share a trigger form a
  phrase, which overlaps the next one by ``WINDOW - 1`` bytes.
* Triggers that occur in one document only are dropped: nothing in their phrases
  repeats.  A bitmap, which grows with the texts, marks the others.
* The parse says which documents hold a phrase.  All but the first lose it whole.
* The dictionary holds each phrase once.  Where several phrases share a trigger,
  the sorted suffixes of these phrases show which strings they have in common.
  Since strings have a fixed length and phrases overlap by one byte less, the
  order of the dictionary's suffixes settles every comparison.

A trigger with very many phrases, such as the first words of a common footer, is not
sorted in one task: its strings are grouped by Spark one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphlinks.llm.bit_filter import BITMAP_BITS, packed, position, probed
from graphlinks.llm.words import mixed
from graphlinks.runtime import materialize

WINDOW = 50
#: Bytes under the rolling hash.  A window has WINDOW - TRIGGER + 1 = 31 of them, fewer than the bits of a long.
TRIGGER = 20
#: Least and most positions of the trigger filter (16 and 128 MiB when packed).
TRIGGER_BITS, MOST_TRIGGER_BITS = 1 << 27, 1 << 30
#: Phrases of one trigger that are sorted together.
SORTED_TOGETHER = 10_000
#: Bytes parsed at once.
PIECE = 1 << 19
_BASE = 0x9E3779B97F4A7C15


def phrases(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(trigger hashes, starts, ends)`` of the phrases of each piece of ``data``.

    A phrase covers the window starts from ``start`` to ``end - 1``, so its text is
    ``data[start : end + WINDOW - 1]``.
    """
    count = WINDOW - TRIGGER + 1
    for begin in range(0, len(data) - WINDOW + 1, PIECE):
        rolling = np.frombuffer(data[begin : begin + PIECE + WINDOW - 1], np.uint8).astype(np.uint64) + np.uint64(1)
        by_length, length = {1: rolling}, 1
        while 2 * length <= TRIGGER:
            rolling = rolling[:-length] + np.uint64(pow(_BASE, length, 1 << 64)) * rolling[length:]
            length *= 2
            by_length[length] = rolling
        for more in sorted((x for x in by_length if (TRIGGER - length) & x), reverse=True):
            size = len(rolling) - more
            rolling = rolling[:size] + np.uint64(pow(_BASE, length, 1 << 64)) * by_length[more][length : length + size]
            length += more
        hashes = mixed(rolling)
        # The place in the low bits makes the first of equal hashes the smallest.
        least = hashes & ~np.uint64(0xFFFFF) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while 2 * width <= count:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < count:
            least = np.minimum(least[: len(least) - (count - width)], least[count - width :])
        at = (least & np.uint64(0xFFFFF)).astype(np.int64)
        starts = np.flatnonzero(np.diff(at, prepend=-1))
        yield hashes[at[starts]], starts + begin, np.append(starts[1:], len(at)) + begin


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def trigger_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct triggers of each document."""
    for batch in batches:
        held, size = [], 0
        for text in batch["text"]:
            own = [p[0] for p in phrases(_encoded(text))]
            if own:
                held.append(np.unique(np.concatenate(own)).view(np.int64))
                size += len(held[-1])
            if size > 200_000:
                yield pd.DataFrame({"trigger": np.concatenate(held)})
                held, size = [], 0
        if held:
            yield pd.DataFrame({"trigger": np.concatenate(held)})


def shared_phrases(marked: Callable[[], np.ndarray]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Each document's distinct phrases whose trigger may occur in several documents."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = marked()
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                data, own = _encoded(text), {}
                for triggers, starts, ends in phrases(data):
                    at = triggers & np.uint64(8 * len(bits) - 1)
                    kept = np.flatnonzero(bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1)
                    for trigger, a, b in zip(triggers[kept].view(np.int64).tolist(), starts[kept].tolist(), ends[kept].tolist(), strict=True):
                        phrase = data[a : b + WINDOW - 1]
                        own[_phrase_hash(phrase)] = trigger, phrase
                rows.extend((doc_id, trigger, key, phrase) for key, (trigger, phrase) in own.items())
                if len(rows) > 50_000:
                    yield pd.DataFrame(rows, columns=["doc_id", "trigger", "phrase", "text"])
                    rows = []
            yield pd.DataFrame(rows, columns=["doc_id", "trigger", "phrase", "text"])

    return run


def repeated_triggers(docs: DataFrame) -> np.ndarray:
    """A bitmap with the triggers that several documents have.

    It has a position for every 8 bytes of text or more, so that few other triggers pass.
    """
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    positions = max(TRIGGER_BITS, min(MOST_TRIGGER_BITS, 1 << (size // 8).bit_length()))
    repeated = docs.mapInPandas(trigger_keys, "trigger long").groupBy("trigger").count().where("count > 1")
    marked = materialize(packed(repeated.select(F.pmod("trigger", F.lit(positions)).alias("position")).distinct()))
    bits = np.zeros(positions // 8, np.uint8)
    for row in marked.toLocalIterator():
        at = row["bucket"] * BITMAP_BITS // 8
        bits[at : at + BITMAP_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _phrase_hash(phrase: bytes) -> int:
    return xxhash.xxh3_64_intdigest(phrase) - (1 << 63)


def _strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All strings of ``WINDOW`` bytes, one per row; their phrase and their place in it."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts])
    counts = lengths - WINDOW + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    begins = (np.cumsum(lengths) - lengths)[owner] + place
    return np.lib.stride_tricks.sliding_window_view(data, WINDOW)[begins], owner, place


def earlier_strings(texts: list[bytes], triggers: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each phrase, the bits of its strings that an earlier document has.

    Sorts the suffixes of the phrases; equal strings are then neighbors.
    """
    strings, owner, place = _strings(texts)
    wide = np.zeros((len(strings), 56), np.uint8)
    wide[:, :WINDOW] = strings
    words = wide.view(">u8").astype(np.uint64)
    order = np.lexsort((docs[owner], *words.T[::-1], triggers[owner]))
    ordered, first = words[order], np.ones(len(order), bool)
    same_trigger = triggers[owner[order]]
    first[1:] = (ordered[1:] != ordered[:-1]).any(axis=1) | (same_trigger[1:] != same_trigger[:-1])
    least = docs[owner[order]][np.flatnonzero(first)][np.cumsum(first) - 1]
    again = order[least < docs[owner[order]]]
    bits = np.zeros(len(texts), np.int64)
    np.bitwise_or.at(bits, owner[again], np.int64(1) << place[again])
    return bits


def sorted_dictionary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(doc_id, phrase, strings)`` from rows that arrive trigger by trigger."""
    rest = None
    for batch in batches:
        rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if len(rest) < SORTED_TOGETHER:
            continue
        whole = rest["trigger"] != rest["trigger"].iloc[-1]
        if whole.any():
            yield _compared(rest[whole])
            rest = rest[~whole]
    if rest is not None and len(rest):
        yield _compared(rest)


def _compared(rows: pd.DataFrame) -> pd.DataFrame:
    bits = earlier_strings(rows["text"].tolist(), rows["trigger"].to_numpy(), rows["doc_id"].to_numpy())
    found = bits != 0
    return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[found], "phrase": rows["phrase"].to_numpy()[found], "strings": bits[found]})


def single_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 2000):
            part = batch.iloc[start : start + 2000]
            strings, owner, place = _strings(part["text"].tolist())
            yield pd.DataFrame({
                "doc_id": part["doc_id"].to_numpy()[owner], "phrase": part["phrase"].to_numpy()[owner],
                "bit": np.int64(1) << place, "string": [s.tobytes() for s in strings],
            })


def repeated_strings(found: DataFrame) -> DataFrame:
    """``(doc_id, phrase, strings)``: what each document loses, as bits of window starts."""
    firsts = materialize(found.groupBy("phrase").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"), F.first("trigger").alias("trigger")))
    repeated = firsts.where("n > 1").select("phrase", "first")
    whole = found.select("doc_id", "phrase").join(repeated, "phrase").where("doc_id > first").select("doc_id", "phrase", F.lit(-1).cast("long").alias("strings"))
    # Texts move only for phrases that share their trigger with another phrase.
    sizes = materialize(firsts.groupBy("trigger").agg(F.count("*").alias("n")).where("n > 1"))
    marked = packed(sizes.select(position(F.col("trigger")).alias("position")).distinct())
    dictionary = probed(found, marked, F.col("trigger")).where("maybe").groupBy("phrase").agg(
        F.min("doc_id").alias("doc_id"), F.first("trigger").alias("trigger"), F.first("text").alias("text")
    )
    several = materialize(dictionary.join(sizes, "trigger"))
    columns = "doc_id long, phrase long, strings long"
    few = several.where(F.col("n") <= SORTED_TOGETHER).select("trigger", "doc_id", "phrase", "text")
    by_order = few.repartition("trigger").sortWithinPartitions("trigger").mapInPandas(sorted_dictionary, columns)
    strings = several.where(F.col("n") > SORTED_TOGETHER).select("doc_id", "phrase", "text").mapInPandas(
        single_strings, "doc_id long, phrase long, bit long, string binary"
    )
    earliest = strings.groupBy("string").agg(F.min("doc_id").alias("first"))
    by_group = strings.join(earliest, "string").where("doc_id > first").groupBy("doc_id", "phrase").agg(F.bit_or("bit").alias("strings"))
    return whole.unionByName(by_order).unionByName(by_group)


def removed_bytes(data: bytes, lost: dict[int, int]) -> np.ndarray:
    """Which bytes of a document go, given the bits of each phrase."""
    change = np.zeros(len(data) + 1, np.int64)
    for _, starts, ends in phrases(data):
        for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
            bits = lost.get(_phrase_hash(data[a : b + WINDOW - 1]))
            if bits == -1:
                change[a] += 1
                change[b + WINDOW - 1] -= 1
            elif bits:
                at = a + np.flatnonzero(np.int64(bits) >> np.arange(b - a) & 1)
                change[at] += 1
                change[at + WINDOW] -= 1
    return np.cumsum(change[:-1]) > 0


def _cut(frame: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for text, phrase, strings in zip(frame["text"], frame["phrases"], frame["strings"], strict=True):
        data = _encoded(text)
        gone = removed_bytes(data, dict(zip(phrase.tolist(), strings.tolist(), strict=True)))
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
        rows.append((int(gone.sum()), spans, kept, hashlib.sha256(kept).hexdigest()))
    return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept", "kept_sha256"])


def without_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256)``, one row per input row.

    ``kept`` holds the remaining UTF-8 bytes.  Null texts are empty; texts shorter
    than ``WINDOW`` bytes stay whole.  Ids are integers; rows that share an id are one
    document and do not shorten each other.  A row with a null id stays whole.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    named = docs.where("doc_id is not null")
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(repeated_triggers(named))
    found = materialize(named.mapInPandas(shared_phrases(lambda: shared.value), "doc_id long, trigger long, phrase long, text binary"))
    lost = materialize(repeated_strings(found))
    shortened = packed(lost.select(position(F.col("doc_id")).alias("position")).distinct())
    rows = probed(docs, shortened, F.col("doc_id"))
    by_doc = lost.groupBy("doc_id").agg(F.collect_list(F.struct("phrase", "strings")).alias("lost"))
    cut = F.pandas_udf(lambda t, p, s: _cut(pd.DataFrame({"text": t, "phrases": p, "strings": s})), "n_removed long, n_spans long, kept binary, kept_sha256 string")
    some = rows.where("maybe").join(by_doc, "doc_id", "left")
    none = F.array().cast("array<long>")
    size = F.octet_length("text").cast("long").alias("n_bytes")
    changed = some.select("doc_id", size, cut("text", F.coalesce("lost.phrase", none), F.coalesce("lost.strings", none)).alias("cut")).select("doc_id", "n_bytes", "cut.*")
    data = F.encode("text", "UTF-8")
    same = rows.where("not maybe or maybe is null").select(
        "doc_id", size, F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), data.alias("kept"), F.sha2(data, 256).alias("kept_sha256")
    )
    return same.unionByName(changed)
