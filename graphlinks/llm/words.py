"""Hashes of words, computed for many texts at once."""

from __future__ import annotations

import numpy as np

#: Bytes of text hashed together; longer texts are cut at a separator.
PIECE = 1 << 20

_FACTOR = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, dtype=np.uint64)


def _table(separates) -> np.ndarray:
    return np.array([b < 128 and separates(chr(b)) for b in range(256)])


#: What ends a word: ASCII white space only, or every ASCII character that is no letter or digit.
SPACE = _table(lambda c: c in " \t\n\r\v\f")
PUNCTUATION = _table(lambda c: not c.isalnum())


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        grown = np.full(max(n, 2 * len(_powers)), _FACTOR, dtype=np.uint64)
        grown[0] = 1
        _powers = np.multiply.accumulate(grown)
    return _powers


def hash_words(data: bytes, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every word of ``data`` and the bytes at which it starts and ends."""
    raw = np.frombuffer(data, dtype=np.uint8)
    inside = ~separators[raw]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    lengths = ends - starts
    offsets = np.zeros(len(lengths), np.int64)
    np.cumsum(lengths[:-1], out=offsets[1:])
    letters = raw[inside].astype(np.uint64) + np.uint64(1)
    letters *= _powers_to(int(lengths.max()))[np.arange(len(letters)) - np.repeat(offsets, lengths)]
    return mixed(np.add.reduceat(letters, offsets)), starts, ends


def pieces(data: bytes, separators: np.ndarray) -> list[bytes]:
    """``data`` cut before separators into parts of about ``PIECE`` bytes."""
    if len(data) <= PIECE:
        return [data]
    gaps = np.flatnonzero(separators[np.frombuffer(data, dtype=np.uint8)])
    at = gaps[np.minimum(np.searchsorted(gaps, np.arange(PIECE, len(data), PIECE)), len(gaps) - 1)] if len(gaps) else []
    cuts = [0, *sorted({int(x) for x in at if x > 0}), len(data)]
    return [data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


def word_hashes(texts: list[str | None], separators: np.ndarray = SPACE) -> list[np.ndarray]:
    """The hashes of the lower-cased words of each text; a null text has none."""
    encoded = [(t or "").lower().encode("utf-8", "replace") for t in texts]
    out: list[np.ndarray] = []
    group: list[bytes] = []

    def flush() -> None:
        if group:
            hashes, starts, _ = hash_words(b" ".join(group), separators)
            bounds = np.cumsum([len(g) + 1 for g in group])[:-1]
            out.extend(np.split(hashes, np.searchsorted(starts, bounds)))
            group.clear()

    held = 0
    for data in encoded:
        if len(data) > PIECE:
            flush()
            held = 0
            out.append(np.concatenate([hash_words(p, separators)[0] for p in pieces(data, separators)]))
            continue
        if held + len(data) > PIECE:
            flush()
            held = 0
        group.append(data)
        held += len(data) + 1
    flush()
    return out


def runs(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` words; fewer words make one run, none make none."""
    n = min(n, len(words))
    if not n:
        return words
    total = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        total = (total ^ words[i : len(words) - n + 1 + i]) * np.uint64(0xFF51AFD7ED558CCD)
        total ^= total >> np.uint64(32)
    return mixed(total)
