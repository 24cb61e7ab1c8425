"""Line up the tokens of two tokenizers over the same text.

Both tokenizers start a new token where white space follows a word, so every distinct
word is aligned once, and a document is the sequence of its words.  New words are
aligned together, by products of sparse 0/1 matrices in compressed rows:

* Tokens by bytes: ``A @ B.T`` links two tokens that overlap and counts their common
  bytes.  Where both end at one byte, a group of tokens ends.
* Tokens by groups: ``A @ B.T`` links the tokens of one group.  With only those tokens
  that end their group, the links are the tokens that end together.

Of two tokens that end together one is the end of the other, so the number of
different linked pairs is bounded by the vocabularies' total length.  The table of
their counts therefore fits into every worker, whatever the size of the corpus.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphlinks.runtime import materialize

#: Characters of all words that a worker remembers before it starts afresh.
KNOWN_CHARACTERS = 9_000_000
#: Characters of documents whose new words are aligned together.
BLOCK_CHARACTERS = 2_000_000

# A word with the white space before it.  Only blanks, tabs and line breaks end a word,
# as pieces may hold other white space.  Separator characters are white space to
# Python, but not to tokenizers.
_SPACE, _VISIBLE_CHARACTER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_WORD = rf"{_SPACE}*{_VISIBLE_CHARACTER}+(?:(?![ \t\n]){_SPACE}+{_VISIBLE_CHARACTER}*)*|{_SPACE}+"
_LETTER = r"[^\W\d_]"


class Rows(NamedTuple):
    """A sparse 0/1 matrix in compressed rows: row ``i`` has ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.starts)


def rows_of(sizes: np.ndarray, columns: np.ndarray) -> Rows:
    return Rows(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), columns)


def transposed(matrix: Rows, width: int) -> Rows:
    """The transpose of a matrix with ``width`` columns."""
    row = np.repeat(np.arange(len(matrix.sizes)), matrix.sizes)
    return rows_of(np.bincount(matrix.columns, minlength=width), row[np.argsort(matrix.columns, kind="stable")])


def product(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, column, value)`` of the entries of ``left @ right``, row by row.

    Each row of the product adds up the rows of ``right`` that the row of ``left`` names.
    """
    named = right.sizes[left.columns]
    row = np.repeat(np.repeat(np.arange(len(left.sizes)), left.sizes), named)
    within = np.arange(len(row)) - np.repeat(np.cumsum(named) - named, named)
    column = right.columns[np.repeat(right.starts[left.columns], named) + within]
    order = np.lexsort((column, row)) if len(row) and (np.diff(column)[np.diff(row) == 0] < 0).any() else slice(None)
    row, column = row[order], column[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(column) != 0)])[: len(row)])
    return row[first], column[first], np.diff(first, append=len(row))


class Alignment(NamedTuple):
    """Two token sequences over the same bytes."""

    overlaps: tuple[np.ndarray, np.ndarray, np.ndarray]
    group_a: np.ndarray
    group_b: np.ndarray
    n_groups: int

    def group_links(self, inside_a: np.ndarray | None = None, inside_b: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of tokens that share a group; only of the marked tokens, if given."""
        a, b = (np.ones(len(g), bool) if m is None else m for g, m in ((self.group_a, inside_a), (self.group_b, inside_b)))
        first, second, _ = product(rows_of(a, self.group_a[a]), transposed(rows_of(b, self.group_b[b]), self.n_groups))
        return first, second

    def ending_together(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of tokens that end at the same byte."""
        return self.group_links(*(np.diff(g, append=self.n_groups) > 0 for g in (self.group_a, self.group_b)))


def align(sizes_a: np.ndarray, sizes_b: np.ndarray) -> Alignment:
    """Align tokens of these lengths in bytes, none of them empty, with equal sums."""
    end_a, end_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    a, b = (rows_of(s, np.arange(s.sum())) for s in (sizes_a, sizes_b))
    overlaps = product(a, transposed(b, int(sizes_b.sum())))
    ends = end_a[overlaps[0]]
    common = ends[ends == end_b[overlaps[1]]]
    return Alignment(overlaps, np.searchsorted(common, end_a), np.searchsorted(common, end_b), len(common))


def _byte_level(entry: str) -> bytes:
    """The bytes of a byte-level vocabulary entry, which writes each as a visible character."""
    return bytes(_BYTE_OF.get(c, 0) for c in entry)


# Byte-level vocabularies keep visible Latin characters and write the other bytes, in
# order, as the characters from U+0100 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF = {chr(b): b for b in _VISIBLE} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


def _piece(piece: str) -> bytes:
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


class Words:
    """Tokens and links of distinct words under a byte-level and a sentence-piece tokenizer."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_buffer(byte_level), SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True
        entries = json.loads(byte_level)
        ids = entries["model"]["vocab"] | {t["content"]: t["id"] for t in entries["added_tokens"]}
        self.bytes_a = [b""] * (max(ids.values()) + 1)
        for entry, i in ids.items():
            self.bytes_a[i] = _byte_level(entry)
        pieces_b = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search(r"[^\s▁][▁\t\n]", p) for p in pieces_b):
            raise ValueError("the sentence-piece model has pieces that span several words")
        # Marks that no piece joins to a letter before them end a word, too.
        joined = {x for p in pieces_b for x in re.findall(rf"{_LETTER}(?=([^\w\s]))", p)}
        marks = "".join(re.escape(x) for x in ",.;:!?" if x not in joined)
        self.word = re.compile(rf"{_SPACE}*{_LETTER}+(?=[{marks}])|{_WORD}" if marks else _WORD)
        self.bytes_b = [_piece(p) for p in pieces_b]
        self.sizes = [np.array([len(x) for x in table], np.int64) for table in (self.bytes_a, self.bytes_b)]
        self.clear()

    def clear(self) -> None:
        self.characters, self.row, self.groups = 0, {}, []
        self.counts = np.zeros((0, 3), np.int64)
        self.links = np.zeros(0, np.int64)

    def rows(self, texts: list[str]) -> list[np.ndarray | None]:
        """The words of each text as rows of this table; none if a tokenizer changes the text."""
        split = [self.word.findall(" " + text) if text else [] for text in texts]
        self._add([w for w in set(chain.from_iterable(split)) if w not in self.row])
        rows = [np.fromiter(map(self.row.__getitem__, words), np.int64, len(words)) for words in split]
        return [r if len(r) and self.counts[r, 2].all() else None for r in rows]

    def _add(self, words: list[str]) -> None:
        if not words:
            return
        ids_a = [e.ids for e in self.a.encode_batch_fast(words, add_special_tokens=False)]
        # A letter in front keeps the tokenizer from adding a space of its own.
        ids_b = self.b.encode(["x" + w for w in words], num_threads=1)
        for ids in ids_b:
            del ids[0]
        (n_a, flat_a), (n_b, flat_b) = _flat(ids_a), _flat(ids_b)
        if not (self._faithful(words, n_a, flat_a, 0) and self._faithful(words, n_b, flat_b, 1)):
            self._keep_faithful(words, ids_a, ids_b)
            (n_a, flat_a), (n_b, flat_b) = _flat(ids_a), _flat(ids_b)
        aligned = align(self.sizes[0][flat_a], self.sizes[1][flat_b])
        first, second = aligned.ending_together()
        # Every group ends with one pair, so pairs and groups of a word are equal in number.
        n_groups = np.bincount(np.repeat(np.arange(len(words)), n_a)[first], minlength=len(words))
        written = iter(_written(flat_a, flat_b, aligned, np.cumsum(n_groups)))
        self.groups += [next(written) if n else "" for n in n_groups.tolist()]
        self.row.update(zip(words, range(len(self.row), len(self.row) + len(words)), strict=True))
        self.characters += sum(map(len, words))
        self.counts = np.concatenate([self.counts, np.stack([n_a, n_b, n_groups], 1)])
        self.links = np.concatenate([self.links, flat_a[first] * len(self.bytes_b) + flat_b[second]])

    def _faithful(self, words: list[str], n: np.ndarray, flat: np.ndarray, side: int) -> bool:
        """Whether a tokenizer gives back all of the words byte by byte."""
        whole = [w.encode() for w in words]
        ends = np.append(0, np.cumsum(self.sizes[side][flat]))[np.cumsum(n)]
        same = np.array_equal(ends, np.cumsum(np.fromiter(map(len, whole), np.int64, len(whole))))
        return same and b"".join(map((self.bytes_a, self.bytes_b)[side].__getitem__, flat.tolist())) == b"".join(whole)

    def _keep_faithful(self, words: list[str], ids_a: list[list[int]], ids_b: list[list[int]]) -> None:
        """Take away the tokens of words that a tokenizer does not give back byte by byte."""
        for i, word in enumerate(words):
            whole = word.encode()
            if b"".join(map(self.bytes_a.__getitem__, ids_a[i])) != whole or b"".join(map(self.bytes_b.__getitem__, ids_b[i])) != whole:
                ids_a[i], ids_b[i] = [], []


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The number of ids of each word, and all ids in a row."""
    n = np.fromiter(map(len, ids), np.int64, len(ids))
    return n, np.fromiter(chain.from_iterable(ids), np.int64, n.sum())


def _written(ids_a: np.ndarray, ids_b: np.ndarray, aligned: Alignment, word_ends: np.ndarray) -> list[str]:
    """The groups of each word with tokens as ``a1,a2|b1;a3|b2``; ``word_ends`` counts groups."""
    # Tokens in the order of writing: for each group those of A, then those of B.
    from_a, from_b = (np.bincount(g, minlength=aligned.n_groups) for g in (aligned.group_a, aligned.group_b))
    at_a = np.arange(len(ids_a)) + (np.cumsum(from_b) - from_b)[aligned.group_a]
    at_b = np.arange(len(ids_b)) + np.cumsum(from_a)[aligned.group_b]
    ids, marks = np.empty(len(ids_a) + len(ids_b), np.int64), np.full(len(ids_a) + len(ids_b), ",", object)
    ids[at_a], ids[at_b] = ids_a, ids_b
    ends = np.cumsum(from_a + from_b) - 1
    marks[at_a[np.cumsum(from_a) - 1]] = "|"
    marks[ends] = ";"
    marks[ends[word_ends[word_ends > 0] - 1]] = "\n"
    parts = np.empty(2 * len(ids), object)
    parts[0::2], parts[1::2] = list(map(str, ids.tolist())), marks
    return "".join(parts.tolist()).split("\n")


_loaded: dict[tuple[bytes, bytes], Words] = {}


def _words(files: tuple[bytes, bytes]) -> Words:
    if files not in _loaded:
        _loaded[files] = Words(*files)
    return _loaded[files]


def _blocks(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, list[str]]]:
    """``(first row, texts)`` of parts with a bounded number of characters."""
    start, texts, size = 0, [], 0
    for i, text in enumerate(batch.column(column).to_pylist()):
        texts.append(text or "")
        size += len(texts[-1])
        if size >= BLOCK_CHARACTERS:
            yield start, texts
            start, texts, size = i + 1, [], 0
    if texts:
        yield start, texts


def link_counts(docs: DataFrame, files, text_col: str = "text") -> DataFrame:
    """``a_id, b_id, n, best``: how many links of all documents hold a pair of ids.

    ``best`` marks the pairs that no other pair of the same ``b_id`` exceeds.
    """
    schema = pa.schema([("a_id", pa.int64()), ("b_id", pa.int64()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(files.value)
        seen = np.zeros(len(words.row), np.int64)

        def found() -> pa.RecordBatch:
            pairs, which = np.unique(words.links, return_inverse=True)
            n = np.bincount(which, np.repeat(seen, words.counts[:, 2]), len(pairs)).astype(np.int64)
            there = n > 0
            a, b = np.divmod(pairs[there], len(words.bytes_b))
            return pa.record_batch([pa.array(x) for x in (a, b, n[there])], schema=schema)

        for batch in batches:
            for _, texts in _blocks(batch, text_col):
                rows = [r for r in words.rows(texts) if r is not None]
                seen = np.concatenate([seen, np.zeros(len(words.row) - len(seen), np.int64)])
                if rows:
                    seen += np.bincount(np.concatenate(rows), minlength=len(seen))
                if words.characters > KNOWN_CHARACTERS:
                    yield found()
                    words.clear()
                    seen = np.zeros(0, np.int64)
        yield found()

    partial = docs.select(text_col).mapInArrow(count, "a_id long, b_id long, n long")
    summed = partial.groupBy("a_id", "b_id").agg(F.sum("n").alias("n"))
    return summed.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b_id")))


def token_alignments(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups``, one row per document.

    ``byte_level_file`` is a byte-level ``tokenizers`` JSON file (A), ``piece_file`` a
    sentence-piece model (B); both are read once on the driver.  A encodes the text
    after one space, which B adds itself.  Two tokens are linked if they end at the
    same byte; such ends cut the text into groups, written as ``a1,a2|b1;a3|b2``.
    ``count_sum`` adds up, over the links, how often the corpus links their ids, and
    ``n_best`` counts the links whose pair is the most frequent of its B id.

    Null and empty texts have no tokens, and neither has a text that a tokenizer does not
    give back byte by byte: all counts are 0 and ``groups`` is empty.  Rows that share
    an id, or have none, keep a row each.
    """
    contents = []
    for path in (byte_level_file, piece_file):
        with open(path, "rb") as file:
            contents.append(file.read())
    context = docs.sparkSession.sparkContext
    files = context.broadcast(tuple(contents))
    # Bounded by the vocabularies, see above.
    table = materialize(link_counts(docs, files, text_col)).toPandas()
    known = context.broadcast(tuple(table[c].to_numpy() for c in ("a_id", "b_id", "n", "best")))
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    schema = pa.schema([("doc_id", pa.int64()), *[(n, pa.int64()) for n in names], ("groups", pa.string())])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(files.value)
        a, b, n, best = known.value
        pairs = a * len(words.bytes_b) + b
        order = np.argsort(pairs)
        pairs, n, best = np.append(pairs[order], -1), np.append(n[order], 0), np.append(best[order], 0).astype(np.int64)

        def sums(start: int) -> np.ndarray:
            """All counts of the words from row ``start`` on."""
            counts = words.counts[start:]
            links = words.links[words.counts[:start, 2].sum() :]
            at = np.searchsorted(pairs[:-1], links)
            # Words of documents without tokens may have pairs that were not counted.
            at[pairs[at] != links] = len(pairs) - 1
            ends = np.concatenate([[0], np.cumsum(counts[:, 2])])
            return np.column_stack([counts, counts[:, 2], *[np.diff(np.concatenate([[0], np.cumsum(v[at])])[ends]) for v in (best, n)]])

        per_word = sums(0)
        for batch in batches:
            for start, texts in _blocks(batch, text_col):
                rows = words.rows(texts)
                per_word = np.concatenate([per_word, sums(len(per_word))])
                totals = np.array([np.zeros(6, np.int64) if r is None else per_word[r].sum(0) for r in rows]).reshape(-1, 6)
                groups = ["" if r is None else ";".join(map(words.groups.__getitem__, r.tolist())) for r in rows]
                ids = batch.column("doc_id").slice(start, len(texts))
                yield pa.record_batch([ids, *[pa.array(c) for c in totals.T.copy()], pa.array(groups, pa.string())], schema=schema)
                if words.characters > KNOWN_CHARACTERS:
                    words.clear()
                    per_word = per_word[:0]

    named = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias(text_col))
    return named.mapInArrow(measure, ", ".join(["doc_id long", *[f"{n} long" for n in names], "groups string"]))
