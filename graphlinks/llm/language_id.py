"""Language identification by nearest centroid.

A text becomes a normalized TF-IDF vector of hashed byte trigrams of its
lower-cased letters.  Each language is described by a few centroids, found by
spherical k-means over a bounded sample of labelled documents, because one
language is written in several styles.  A text gets the language of the centroid
with the highest cosine, and is rejected if it is further from that centroid than
the labelled documents of about its length are from theirs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

DIMENSIONS = 4096
UNKNOWN = "und"
#: Bytes of text turned into trigrams at once, which bounds memory for any text length.
PIECE = 1 << 20
#: A labelled sample is taken for so many languages at most.
MOST_LANGUAGES = 1000
#: Classes of text length, each twice as long as the one before, and documents that set the bound of a class.
BANDS, BAND_ROWS = 40, 100
#: Documents vectorized together.
ROWS = 256

_FOLD = np.arange(256, dtype=np.int32)
_FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 32


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (one row each), their languages, rejection bounds by text length, and term weights."""

    languages: list[str]
    centroids: np.ndarray
    nearest_allowed: np.ndarray
    idf: np.ndarray


def trigram_counts(texts: list[str]) -> np.ndarray:
    """Counts of hashed trigrams, one row per text."""
    counts = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    for row, text in enumerate(texts):
        data = b" " + text.lower().encode("utf-8", "replace") + b" "
        for start in range(0, len(data) - 2, PIECE):
            b = _FOLD[np.frombuffer(data[start : start + PIECE + 2], dtype=np.uint8)]
            key = (b[:-2] * 961 + b[1:-1] * 31 + b[2:]) * 40503 >> 4 & DIMENSIONS - 1
            counts[row] += np.bincount(key, minlength=DIMENSIONS)
    blank = (32 * 961 + 32 * 31 + 32) * 40503 >> 4 & DIMENSIONS - 1
    counts[:, blank] = 0
    return counts


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


def length_band(counts: np.ndarray) -> np.ndarray:
    """The length class of each text, from its trigram counts."""
    return np.log2(np.maximum(counts.sum(axis=1), 1)).astype(int).clip(0, BANDS - 1)


def rejection_bounds(nearest: np.ndarray, bands: np.ndarray) -> np.ndarray:
    """For each length class, the similarity that all but a thousandth of the sample's texts of that length reach.

    All languages count together, so that one with few documents has a bound as well.

    A class with few texts takes in the next shorter ones, which are less similar.  Texts shorter
    than all of them have no bound.
    """
    order = np.argsort(bands, kind="stable")
    nearest, bounds = nearest[order], np.zeros(BANDS)
    starts = np.searchsorted(bands[order], np.arange(BANDS + 1))
    for band, (start, end) in enumerate(zip(starts, starts[1:], strict=False)):
        if end:
            bounds[band] = np.quantile(nearest[max(0, min(start, end - BAND_ROWS)) : end], 0.001)
    return bounds


def labelled_sample(docs: DataFrame, id_col: str, lang_col: str, per_language: int) -> DataFrame:
    """At most ``per_language`` labelled rows of each language, the same ones on every run.

    The cut is found on ids and languages alone; texts are read once and never
    shuffled.  There may be ``MOST_LANGUAGES`` languages.
    """
    order = F.xxhash64(F.col(id_col).cast("string"))
    ranked = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), order.alias("cut")).withColumn(
        "place", F.row_number().over(W.partitionBy("lang").orderBy("cut"))
    )
    cuts = ranked.where(F.col("place") <= per_language).groupBy("lang").agg(F.max("cut").alias("cut")).limit(MOST_LANGUAGES + 1).collect()
    if len(cuts) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages are labelled")
    if not cuts:
        return docs.limit(0)
    cut_of = F.create_map(*[F.lit(x) for row in cuts for x in (row["lang"], row["cut"])])
    return docs.where(order <= cut_of[F.col(lang_col)])


def fit_languages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 500,
    clusters: int = 4,
) -> LanguageModel:
    """Learn centroids from a sample of at most ``per_language`` rows per language.

    Only the sample's trigram counts reach the driver: 16 KiB a row.  Null
    languages and texts are left out.
    """

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.iloc[start : start + ROWS]
                yield pd.DataFrame({"lang": part["lang"], "counts": [c.tobytes() for c in trigram_counts(part["text"].tolist())]})

    columns = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sample = labelled_sample(columns.where("text is not null"), "doc_id", "lang", per_language)
    rows = sample.select("lang", "text").mapInPandas(vectors, "lang string, counts binary").collect()
    if not rows:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), np.zeros(BANDS), np.ones(DIMENSIONS, np.float32))
    rows.sort(key=lambda r: (r["lang"], r["counts"]))
    counts = np.stack([np.frombuffer(r["counts"], dtype=np.float32) for r in rows])
    idf = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    unit, langs = unit_vectors(counts, idf), np.array([r["lang"] for r in rows])
    names, centroids, nearest = [], [], np.zeros(len(rows))
    for lang in sorted(set(langs)):
        own = unit[langs == lang]
        found = spherical_kmeans(own, min(clusters, len(own)))
        nearest[langs == lang] = (own @ found.T).max(axis=1)
        names += [str(lang)] * len(found)
        centroids.append(found)
    return LanguageModel(names, np.concatenate(centroids), rejection_bounds(nearest, length_band(counts)), idf)


def spherical_kmeans(unit: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    """``k`` unit centroids of unit vectors.

    They start from vectors at even steps of similarity rank, without the least similar quarter,
    so that no odd document becomes a centroid of its own.
    """
    ranked = np.argsort(-(unit @ unit.mean(axis=0)), kind="stable")
    centers = unit[ranked[np.arange(k) * max(1, len(unit) * 3 // (4 * k))]]
    for _ in range(steps):
        nearest = np.argmax(unit @ centers.T, axis=1)
        sums = np.stack([unit[nearest == i].sum(axis=0) if (nearest == i).any() else centers[i] for i in range(k)])
        centers = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centers.astype(np.float32)


def predict(texts: list[str | None], model: LanguageModel) -> pd.DataFrame:
    """``lang``, ``score`` and ``rejected`` of each text."""
    out = []
    for start in range(0, len(texts), ROWS):
        part = texts[start : start + ROWS]
        written = np.array([t is not None and any(map(str.isalpha, t)) for t in part])
        if not model.languages:
            out.append(pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "rejected": ~written}))
            continue
        counts = trigram_counts([t or "" for t in part])
        cosine = unit_vectors(counts, model.idf) @ model.centroids.T
        best = cosine.argmax(axis=1)
        score = np.clip(cosine[np.arange(len(part)), best], 0, 1).astype(float)
        out.append(
            pd.DataFrame(
                {
                    "lang": np.where(written, np.array(model.languages, dtype=object)[best], UNKNOWN),
                    "score": np.where(written, score, 0.0),
                    "rejected": ~written | (score < model.nearest_allowed[length_band(counts)]),
                }
            )
        )
    return pd.concat(out, ignore_index=True) if out else pd.DataFrame({"lang": [], "score": [], "rejected": []})


def identified(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, ``score`` (cosine, 0 to 1) and ``rejected`` for ``text``.

    A null text, or one without a letter, is ``und`` with score 0 and rejected.
    Every other text gets its nearest language, also when it is rejected.  A model that
    learned no language says ``und`` with score 0 and rejects only texts without a letter.
    Texts are read whole.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield predict(batch.tolist(), model)

    return F.pandas_udf(run, "lang string, score double, rejected boolean")(text)
