"""Near-duplicate documents by BagMinHash signatures.

A document is the multiset of its five-word shingles, so a repeated passage
weighs as often as it occurs.  BagMinHash samples from that multiset: every
shingle starts Poisson processes over its weight range, discretized to whole
counts and split at powers of two; each point has a time, a register and a
weight, and counts if the shingle's weight reaches it.  The earliest point of a
register agrees between two documents with the probability of their weighted
Jaccard similarity.

Bands of registers bring similar documents into common buckets.  A bucket first
compares its members with one leader; different bands choose different leaders.  That
joins most groups of copies at the cost of one comparison per member.  Buckets that
still hold several classes are then searched inside a task, where the signatures of all
members of different classes are compared.  First every member proposes the partner
whose signature agrees most.  Members that then still agree with another class are
brought together with their shingles and compared exactly.  So a task gives out no
more rows than it has members, however many pairs a bucket has.

Every link is verified on the whole multisets, and connected documents form a class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphlinks.llm.bit_filter import packed, position, probed
from graphlinks.llm.words import mixed, runs, word_hashes
from graphlinks.operators.components import connected_components
from graphlinks.runtime import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
REGISTERS = 120
#: Two documents of similarity 0.8 share one of 20 bands of 6 registers with probability 0.998.
BANDS = 20
#: Share of registers in which a pair must agree to be verified.  At a similarity of 0.8 that
#: fails for fewer than 2 of 10,000 pairs.
AGREEING = 2 / 3
#: Signature comparisons that one task makes for a bucket.
CELL_PAIRS = 1 << 30
#: Members of a bucket that are compared with all others at once.
BLOCK = 64
#: Documents handled together in a task.
ROWS = 512


def bag_minhash(shingles: np.ndarray, weights: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """The earliest point of each register, as the bits of its time.

    ``shingles`` are distinct hashes with whole ``weights`` of at least one.
    """
    horizon = (np.log(registers) + 6) * registers / weights.sum()
    while True:
        earliest = np.full(registers, np.inf)
        low, high = 0, 1
        while low < weights.max():
            heavy = weights > low
            _points(shingles[heavy], weights[heavy], low, high, horizon, earliest)
            low, high = high, 2 * high
        if np.isfinite(earliest).all():
            return earliest.view(np.uint64)
        horizon *= 2


def _points(shingles: np.ndarray, weights: np.ndarray, low: int, high: int, horizon: float, earliest: np.ndarray) -> None:
    """Enter all points up to ``horizon`` whose weight lies in ``(low, high]``."""
    rate, registers = high - low, len(earliest)
    seeds = mixed(shingles ^ np.uint64(high * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
    times, step = np.zeros(len(seeds)), 0
    block = int(rate * horizon * 1.2) + 1
    while len(seeds):
        draws = mixed(seeds[:, None] + np.arange(step + 1, step + block + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
        waits = -np.log(((draws >> np.uint64(11)).astype(float) + 0.5) / 2.0**53) / rate
        at = times[:, None] + np.cumsum(waits, axis=1)
        extra = mixed(draws)
        counts = (at <= horizon) & (low + (extra >> np.uint64(32)) % np.uint64(rate) < weights[:, None])
        np.minimum.at(earliest, (extra[counts] & np.uint64(0xFFFFFFFF)) % np.uint64(registers), at[counts])
        going = at[:, -1] <= horizon
        seeds, weights, times, step = seeds[going], weights[going], at[going, -1], step + block


def _signed(x: np.ndarray) -> np.ndarray:
    return x.astype(np.uint64).view(np.int64)


def signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``doc_id``, the hash of the whole multiset, its size, one key per band, and a byte per register."""
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            part = batch.iloc[start : start + ROWS]
            rows = []
            for words in word_hashes(part["text"].tolist()):
                shingles, weights = np.unique(runs(words, SHINGLE_WORDS), return_counts=True)
                if not len(shingles):
                    rows.append((0, 0, [], b""))
                    continue
                whole = np.bitwise_xor.reduce(mixed(shingles * np.uint64(3) + weights.astype(np.uint64)))
                registers = mixed(bag_minhash(shingles, weights))
                sketch = registers.reshape(BANDS, -1)
                keys = sketch[:, 0]
                for column in sketch.T[1:]:
                    keys = mixed(keys * np.uint64(5) + column)
                rows.append((int(_signed(whole[None])[0]), int(weights.sum()), _signed(keys), registers.astype(np.uint8).tobytes()))
            frame = pd.DataFrame(rows, columns=["content", "size", "bands", "sketch"])
            frame.insert(0, "doc_id", part["doc_id"].to_numpy())
            yield frame


def numbered_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``doc_id`` and its shingles, the second and later copies of one told apart by number."""
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            part = batch.iloc[start : start + ROWS]
            members = []
            for words in word_hashes(part["text"].tolist()):
                found = np.sort(runs(words, SHINGLE_WORDS))
                first = np.flatnonzero(np.diff(found, prepend=~found[:1]))
                copy = np.arange(len(found)) - np.repeat(first, np.diff(first, append=len(found)))
                members.append(np.sort((mixed(found + copy.astype(np.uint64)) >> np.uint64(24)).astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :5].tobytes())
            yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "members": members})


def _members(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return wide.view("<u8").ravel()


def overlap(left: bytes, right: bytes) -> float:
    """Weighted Jaccard similarity of numbered shingles."""
    both = np.concatenate([_members(left), _members(right)])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return common / max(1, len(both) - common)


def candidate_links(sketches: DataFrame) -> DataFrame:
    """``(a, b)``: every member of a bucket with the bucket's leader."""
    keys = sketches.select("doc_id", F.posexplode("bands").alias("band", "key"))
    # Even bands are led by the smallest id, odd ones by a hashed order.
    order = F.when(F.col("band") % 2 == 0, F.col("doc_id")).otherwise(F.xxhash64("doc_id", "band"))
    leaders = keys.groupBy("band", "key").agg(F.min_by("doc_id", order).alias("leader"), F.count("*").alias("n")).where("n > 1")
    joined = keys.join(leaders, ["band", "key"]).where("doc_id != leader")
    return joined.select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct()


def open_buckets(sketches: DataFrame, classes: DataFrame) -> DataFrame:
    """``(band, key, part, parts, doc_id, class, size, sketch)`` of the buckets that hold several classes.

    Large buckets are searched in several parts, each with a copy of all members.
    """
    named = sketches.join(classes.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
    keys = materialize(named.select("doc_id", F.coalesce("component", "doc_id").alias("class"), F.posexplode("bands").alias("band", "key")))
    several = keys.groupBy("band", "key").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    parts = F.ceil(F.col("n") * F.col("n") / F.lit(float(CELL_PAIRS))).cast("int")
    members = keys.join(several.select("band", "key", parts.alias("parts")), ["band", "key"])
    members = members.join(sketches.select("doc_id", "size", "sketch"), "doc_id")
    return members.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))


def agreements(bucket: pa.Table, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(rows, agree)`` for blocks of the bucket's own part.

    ``agree`` counts the registers in which each of these rows agrees with every member.
    It is 0 within a class, and where sizes or signatures rule out ``similarity``.
    """
    ids, classes, sizes = (bucket[c].to_numpy() for c in ("doc_id", "class", "size"))
    sketches = np.frombuffer(b"".join(bucket["sketch"].to_pylist()), np.uint8).reshape(len(ids), -1)
    part, parts = bucket["part"][0].as_py(), np.uint64(bucket["parts"][0].as_py())
    mine, columns = np.flatnonzero(mixed(ids.astype(np.uint64)) % parts == part), np.ascontiguousarray(sketches.T)
    for start in range(0, len(mine), BLOCK):
        rows = mine[start : start + BLOCK]
        agree = np.zeros((len(rows), len(ids)), np.uint8)
        for column in columns:
            agree += column[rows, None] == column
        small, large = (f(sizes[rows, None], sizes) for f in (np.minimum, np.maximum))
        agree[(classes[rows, None] == classes) | (small < similarity * large) | (agree < AGREEING * len(columns))] = 0
        yield rows, agree


def best_partners(bucket: pa.Table, similarity: float) -> pa.RecordBatch:
    """``(a, b)``: every member with the member of another class that agrees most."""
    ids, pairs = bucket["doc_id"].to_numpy(), [np.zeros((0, 2), np.int64)]
    for rows, agree in agreements(bucket, similarity):
        best, there = agree.argmax(1), agree.any(1)
        pairs.append(np.sort(np.stack([ids[rows[there]], ids[best[there]]], 1), axis=1))
    return pa.record_batch([pa.array(c) for c in np.concatenate(pairs).T.copy()], names=["a", "b"])


def undecided(bucket: pa.Table, similarity: float) -> pa.RecordBatch:
    """``(band, key, doc_id)`` of the members that agree with a member of another class."""
    rows = [rows[agree.any(1)] for rows, agree in agreements(bucket, similarity)]
    found = bucket.select(["band", "key", "doc_id"]).take(pa.array(np.concatenate([np.zeros(0, np.int64), *rows])))
    return pa.record_batch([c.combine_chunks() for c in found.columns], names=found.column_names)


def joining_links(bucket: pa.Table, similarity: float) -> pa.RecordBatch:
    """``(a, b)``: links of at least ``similarity`` that join the classes of a bucket, none of them twice."""
    ids, names = bucket["doc_id"].to_numpy(), bucket["class"].to_pylist()
    shingles, above, found = bucket["members"].to_pylist(), {c: c for c in set(names)}, []

    def top(name: int) -> int:
        while above[name] != name:
            above[name] = name = above[above[name]]
        return name

    for rows, agree in agreements(bucket, similarity):
        for i, j in np.argwhere(agree).tolist():
            i = int(rows[i])
            one, other = top(names[i]), top(names[j])
            if one != other and overlap(shingles[i], shingles[j]) >= similarity:
                above[one] = other
                found.append(sorted((ids[i], ids[j])))
    return pa.record_batch([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["a", "b"])


def in_buckets(buckets: DataFrame, search: Callable[[pa.Table, float], pa.RecordBatch], similarity: float, schema: str) -> DataFrame:
    """What ``search`` finds in each part of a bucket; a task holds one at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_key = [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("band", "key", "part")], 1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)], strict=True):
                if start < end:
                    if held and held_key != tuple(keys[start]):
                        yield search(pa.Table.from_batches(held), similarity)
                        held = []
                    held_key = tuple(keys[start])
                    held.append(batch.slice(start, end - start))
        if held:
            yield search(pa.Table.from_batches(held), similarity)

    n = int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return buckets.repartition(n, "band", "key", "part").sortWithinPartitions("band", "key", "part").mapInArrow(run, schema)


def linked_classes(docs: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """``(node, component)``: the class of every document that has a link."""

    def joined(classes: DataFrame, links: DataFrame) -> DataFrame:
        known = classes.select(F.col("node").alias("a"), F.col("component").alias("b"))
        return materialize(connected_components(known.unionByName(links), "a", "b"))

    close = materialize(verified_links(docs, materialize(likely(candidate_links(sketches), sketches, similarity)), similarity))
    classes = materialize(connected_components(close, "a", "b"))
    buckets = open_buckets(sketches, classes)
    partners = materialize(in_buckets(buckets, best_partners, similarity, "a long, b long").distinct())
    classes = joined(classes, materialize(verified_links(docs, partners, similarity)))
    buckets = open_buckets(sketches, classes)
    open_ids = materialize(in_buckets(buckets, undecided, similarity, "band int, key long, doc_id long").distinct())
    # A part needs all members that any part found undecided.
    members = buckets.join(open_ids, ["band", "key", "doc_id"], "left_semi").join(shingled(docs, open_ids), "doc_id")
    return joined(classes, materialize(in_buckets(members, joining_links, similarity, "a long, b long")))


def likely(links: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """The links whose sizes and signatures allow ``similarity``."""

    def agreement(left: pd.Series, right: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1) for x in (left, right))
        return pd.Series((a == b).mean(1) if len(left) else [], dtype=float)

    ends = [sketches.select(F.col("doc_id").alias(c), F.col("size").alias(f"size_{c}"), F.col("sketch").alias(f"sketch_{c}")) for c in "ab"]
    both = links.join(ends[0], "a").join(ends[1], "b")
    fitting = both.where(F.least("size_a", "size_b") >= similarity * F.greatest("size_a", "size_b"))
    return fitting.where(F.pandas_udf(agreement, "double")("sketch_a", "sketch_b") >= AGREEING).select("a", "b")


def shingled(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id, members``: the shingles of the documents that ``wanted`` names; only these are moved."""
    bits = packed(wanted.select(position(F.col("doc_id")).alias("position")).distinct())
    needed = probed(docs, bits, F.col("doc_id")).where("maybe").select("doc_id", "text")
    return needed.mapInPandas(numbered_shingles, "doc_id long, members binary")


def verified_links(docs: DataFrame, links: DataFrame, similarity: float) -> DataFrame:
    """The links whose documents reach ``similarity``; only linked documents are moved."""
    members = shingled(docs, links.select(F.explode(F.array("a", "b")).alias("doc_id")))
    score = F.pandas_udf(lambda left, right: pd.Series(map(overlap, left, right), dtype=float), "double")
    return (
        links.join(members.select(F.col("doc_id").alias("b"), F.col("members").alias("right")), "b")
        .join(members.select(F.col("doc_id").alias("a"), F.col("members").alias("left")), "a")
        .where(score("left", "right") >= similarity)
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, group_id, kept)``: the class of every document, one row per input row.

    A class holds the documents connected by links of at least ``similarity``
    (weighted Jaccard of five-word shingles, lower case); its smallest id names
    it and stays.  Fewer than five words make one shingle.  Documents without a
    word, null ones included, are copies of each other.  Ids are integers; rows
    with a null id form no class and stay.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    named = docs.where("doc_id is not null")
    sketches = materialize(named.mapInPandas(signatures, "doc_id long, content long, size long, bands array<long>, sketch binary"))
    # Equal multisets are one text from here on: its smallest id stands for all.
    same = sketches.groupBy("content", "size").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    repeats = materialize(
        sketches.select("doc_id", "content", "size").join(same.where("n > 1"), ["content", "size"]).select("doc_id", "first").distinct()
    )
    distinct = sketches.join(repeats.where("doc_id != first").select("doc_id"), "doc_id", "left_anti")
    classes = linked_classes(named, materialize(distinct.where("size > 0").select("doc_id", "size", "bands", "sketch")), similarity).withColumnRenamed("node", "first")
    renamed = repeats.join(classes, "first", "left").select("doc_id", F.coalesce("component", "first").alias("group_id"))
    linked = classes.select(F.col("first").alias("doc_id"), F.col("component").alias("group_id"))
    found = renamed.unionByName(linked).groupBy("doc_id").agg(F.min("group_id").alias("group_id"))
    out = docs.select("doc_id").join(found, "doc_id", "left")
    return out.select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"), F.coalesce(F.col("doc_id") == F.coalesce("group_id", "doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one document of each class.

    Only rows whose id may be on the list of dropped ones are compared with it;
    all others pass without a shuffle.  Rows that share an id but not a text are
    documents of their own; rows that repeat both stay or go together.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[id_col].cast("long").alias("id"), F.xxhash64(docs[text_col]).alias("content"))
    shared = materialize(rows.groupBy("id").agg(F.min("content").alias("low"), F.max("content").alias("high")).where("id is not null and low != high").select("id"))
    # An id that may name several texts gives way to a hash of id and text.
    own = F.when(F.col("shared"), F.xxhash64("id", "content")).otherwise(F.col("id"))
    rows = probed(rows, packed(shared.select(position(F.col("id")).alias("position")).distinct()), F.col("id"), name="shared").select(
        "row", F.when(F.col("id").isNotNull(), own).alias("id")
    )
    found = near_duplicates(rows.select("id", F.col(f"row.{text_col}").alias("text")), similarity, "id", "text")
    gone = materialize(found.where("not kept").select(F.col("doc_id").alias("gone")).distinct())
    marked = probed(rows, packed(gone.select(position(F.col("gone")).alias("position")).distinct()), F.col("id"))
    stay = marked.where("maybe").join(gone, F.col("id") == F.col("gone"), "left_anti")
    return marked.where("not maybe").select("row.*").unionByName(stay.select("row.*"))
