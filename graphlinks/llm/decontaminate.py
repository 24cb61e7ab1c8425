"""Find benchmark items inside documents, edited copies included.

An item counts as present where a stretch of a document is within a fifth of its
words of it, in edit distance over words.  The search has three steps:

1. Only item-sized windows that could be close enough are looked at.  If ``k``
   edits are allowed, an item cut into ``k + 1`` parts keeps one part unchanged, so
   a window must share a short run of words with the item.
2. The CGK embedding walks through a text, repeating or skipping ahead by random
   bits that depend on the word it stands on.  Texts at a small edit distance end up
   at a small Hamming distance, so comparing a few sampled positions of the walk,
   repeated often enough, finds the close windows with high probability.
3. What agrees in any repetition is verified by the exact edit distance.

Benchmarks are small next to the corpus.  They are searched in blocks of
``BLOCK_ITEMS`` items, so a block always fits into a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphlinks.llm.words import PUNCTUATION, mixed, word_hashes

BLOCK_ITEMS = 20_000
#: Share of an item's words that may be edited.
EDITS = 0.2
#: Independent walks, samples taken from each, and positions in a sample.
WALKS, SAMPLES, POSITIONS = 4, 16, 2
#: Characters of text searched together in a task.
TOGETHER = 1 << 23
_TABLE_BITS = 22


@dataclass(frozen=True)
class Benchmark:
    """A block of items: their ids and words, and where each unchanged part may stand."""

    ids: list
    words: list[np.ndarray]
    #: By length of a part: its sorted hashes, with the item and the offset of each.
    parts: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    sampled: list[np.ndarray]


def allowed_edits(length: int) -> int:
    return int(EDITS * length)


def _runs(words: np.ndarray, n: int) -> np.ndarray:
    total = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        total = total * np.uint64(0xFF51AFD7ED558CCD) + words[i : i + len(total)]
    return total ^ (total >> np.uint64(31))


def _sample_steps(length: int) -> np.ndarray:
    """Steps of the walk compared in each sample, from the part that stays inside an item."""
    rng = np.random.default_rng(length)
    return np.sort(rng.integers(0, max(1, 3 * length // 2), (WALKS, SAMPLES, POSITIONS)), axis=2)


def cgk_samples(windows: np.ndarray) -> np.ndarray:
    """The words seen at the sampled steps of each walk, for windows of one length.

    ``windows`` has a row per window and a last column of zeros, where walks that
    run off the end stay.  Returns an array of window, walk, sample and position.
    """
    count, length = windows.shape[0], windows.shape[1] - 1
    steps = _sample_steps(length)
    seen = np.zeros((count, *steps.shape), np.uint64)
    row = np.arange(count)
    for walk in range(WALKS):
        last = int(steps[walk].max())
        at = np.zeros(count, np.int64)
        path = np.zeros((last + 1, count), np.int64)
        for step in range(last + 1):
            if step % 64 == 0:
                # A word's own random stream of bits says whether the walk moves on.
                stream = mixed(windows + np.uint64(walk * 64 + step // 64 + 1))
            path[step] = at
            at = np.minimum(at + (stream[row, at] >> np.uint64(step % 64) & np.uint64(1)).astype(np.int64), length)
        seen[:, walk] = np.moveaxis(windows[row, path[steps[walk]]], -1, 0)
    return seen


def prepared(ids: list, texts: list[str | None]) -> Benchmark:
    """A searchable block of items; those without a word are left out."""
    pairs = [(i, w) for i, w in zip(ids, word_hashes(texts, PUNCTUATION), strict=True) if len(w)]
    by_length: dict[int, list[tuple[np.ndarray, int, np.ndarray]]] = {}
    for k, (_, words) in enumerate(pairs):
        edits = allowed_edits(len(words))
        size = max(1, (len(words) - edits) // (edits + 1))
        hashes = _runs(words, size)
        by_length.setdefault(size, []).append((hashes, k, np.arange(len(hashes))))
    parts = {}
    for size, found in by_length.items():
        hashes = np.concatenate([f[0] for f in found])
        items = np.concatenate([np.full(len(f[0]), f[1]) for f in found])
        offsets = np.concatenate([f[2] for f in found])
        order = np.argsort(hashes, kind="stable")
        parts[size] = hashes[order], items[order], offsets[order]
    sampled: list[np.ndarray] = [np.zeros(0)] * len(pairs)
    for length in {len(w) for _, w in pairs}:
        own = [k for k, (_, w) in enumerate(pairs) if len(w) == length]
        windows = np.stack([np.append(pairs[k][1], np.uint64(0)) for k in own])
        for k, samples in zip(own, cgk_samples(windows), strict=True):
            sampled[k] = samples
    return Benchmark([p[0] for p in pairs], [p[1] for p in pairs], parts, sampled)


def edit_distance_within(item: np.ndarray, region: np.ndarray) -> int:
    """Fewest word edits that turn the item into some stretch of the region."""
    column = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)
    for word in item:
        best = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (region != word)))
        row = np.minimum.accumulate(best - column) + column
    return int(row.min())


def _windows(words: np.ndarray, benchmark: Benchmark, tables: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Items and starts of the windows that share an unchanged part with an item."""
    found = []
    for size, (hashes, items, offsets) in benchmark.parts.items():
        own = _runs(words, size)
        at = np.flatnonzero(tables[size][own & np.uint64((1 << _TABLE_BITS) - 1)])
        first, last = np.searchsorted(hashes, own[at], "left"), np.searchsorted(hashes, own[at], "right")
        counts = last - first
        entry = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        found.append(np.stack([items[entry], np.repeat(at, counts) - offsets[entry]]))
    return tuple(np.unique(np.concatenate(found, axis=1), axis=1)) if found else (np.zeros(0, np.int64),) * 2


def _close(words: np.ndarray, items: np.ndarray, starts: np.ndarray, benchmark: Benchmark) -> np.ndarray:
    """Which windows agree with their item in at least one whole sample."""
    close = np.zeros(len(items), bool)
    lengths = np.array([len(w) for w in benchmark.words])[items]
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        for some in np.array_split(own, len(own) // 4096 + 1):
            at = starts[some][:, None] + np.arange(length + 1)
            windows = np.where((at >= 0) & (at < len(words)), words[np.clip(at, 0, len(words) - 1)], np.uint64(0))
            windows[:, -1] = 0
            wanted = np.stack([benchmark.sampled[i] for i in items[some]])
            close[some] = (cgk_samples(windows) == wanted).all(axis=3).any(axis=(1, 2))
    return close


def matches(texts: list[str | None], benchmark: Benchmark, tables: dict[int, np.ndarray]) -> list[list[dict]]:
    """The items found in each text, each with its fewest edits."""
    found: list[dict[int, int]] = [{} for _ in texts]
    split = word_hashes(texts, PUNCTUATION)
    # The texts stand in one array, with a word between them that no text has.
    words = np.concatenate([x for own in split for x in (own, np.zeros(1, np.uint64))])
    begins = np.concatenate([[0], np.cumsum([len(own) + 1 for own in split])])
    items, starts = _windows(words, benchmark, tables)
    if len(items):
        close = _close(words, items, starts, benchmark)
        for item, start in zip(items[close].tolist(), starts[close].tolist(), strict=True):
            wanted = benchmark.words[item]
            edits = allowed_edits(len(wanted))
            # The shared part lies inside the window, so its middle may still be in the wrong text.
            for text in {int(np.searchsorted(begins, x, "right")) - 1 for x in (max(start, 0), min(start + len(wanted), len(words)) - 1)}:
                best = found[text].get(item, edits + 1)
                region = words[max(begins[text], start - edits) : min(begins[text + 1] - 1, start + len(wanted) + edits)]
                if not best or np.isin(wanted, region).sum() < len(wanted) - edits:
                    continue  # each word that the region lacks costs an edit
                if (distance := edit_distance_within(wanted, region)) < best:
                    found[text][item] = distance
    return [
        [{"item_id": benchmark.ids[i], "edits": d, "item_words": len(benchmark.words[i])} for i, d in sorted(best.items())]
        for best in found
    ]


def benchmark_blocks(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Iterator[Benchmark]:
    """The benchmark in blocks of about ``BLOCK_ITEMS`` items, one at a time."""
    items = benchmark.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text"))
    blocks = -(-max(1, items.count()) // BLOCK_ITEMS)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield prepared([r["item_id"] for r in rows], [r["text"] for r in rows])


def found_items(text: Column, benchmark: Benchmark, spark, id_type: str = "long") -> Column:
    """The benchmark items inside ``text``: an array of ``(item_id, edits, item_words)``.

    Case, punctuation and white space do not matter.  Null and empty texts hold no
    item, texts are searched whole, and an item that occurs repeatedly is listed
    once with its closest place.
    """
    shared = spark.sparkContext.broadcast(benchmark)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tables = {}
        for size, (hashes, _, _) in shared.value.parts.items():
            tables[size] = np.zeros(1 << _TABLE_BITS, bool)
            tables[size][hashes & np.uint64((1 << _TABLE_BITS) - 1)] = True
        for batch in batches:
            part = batch.fillna("").str.len().cumsum() // TOGETHER
            yield pd.Series([m for _, own in batch.groupby(part) for m in matches(own.tolist(), shared.value, tables)], dtype="object")

    return F.pandas_udf(run, f"array<struct<item_id {id_type}, edits int, item_words int>>")(text)


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """``(doc_id, item_id, edits, item_words)``: every benchmark item in every document."""
    kind = benchmark.schema[item_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = None
    for block in benchmark_blocks(benchmark, item_col):
        part = texts.select("doc_id", F.inline(found_items(F.col("text"), block, docs.sparkSession, kind)))
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, without a shuffle."""
    kind = benchmark.schema[item_col].dataType.simpleString()
    for block in benchmark_blocks(benchmark, item_col):
        docs = docs.where(F.size(found_items(docs[text_col], block, docs.sparkSession, kind)) == 0)
    return docs
