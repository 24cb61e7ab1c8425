"""Token counts without token ids.

A tokenizer splits text into pre-tokens (words, digits, punctuation runs) and
encodes each on its own, so a document has as many tokens as its pre-tokens
have pieces.  The pieces of a distinct pre-token are therefore counted once, and
a document's count is the sum over its pre-token frequencies.

The pre-token table is joined inside each task: almost every rare pre-token
occurs in one document only, and a shuffled join would move several times the
corpus.  The table of known pre-tokens is bounded per Python worker, so memory
does not grow with the input.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphlinks.llm.word_cache import WordCache

# Letters of Latin text up to U+017F after lower-casing.  For these characters the
# patterns below split as the tokenizer's own rules do; other texts are split at
# white space only, which the tokenizer drops.
_LETTERS = "a-zªµºß-öø-ÿĀ-ſ"
_DIGITS = "0-9²³¹¼-¾"
_PLAIN = re.compile(r"[\t\n\r -~¡-įı-ſ]*")
# Separator characters are white space to Python, but not to the tokenizer.
_WORD = re.compile(r"[\S\x1c-\x1f]+")
_PRETOKEN = re.compile(f"'(?:s|t|re|ve|m|ll|d)|[{_LETTERS}]+|[{_DIGITS}]|[^\\s{_LETTERS}{_DIGITS}]+")

_loaded: dict[bytes, tuple] = {}


def _tokenizer(data: bytes) -> tuple[list[str], WordCache]:
    """The special strings of a tokenizer and its table of counted pre-tokens."""
    if data not in _loaded:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(data)
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        _loaded[data] = special, WordCache(lambda word: len(tokenizer.encode(word, add_special_tokens=False)))
    return _loaded[data]


def pretokens(text: str, special: list[str]) -> list[str]:
    """The parts of a text that the tokenizer encodes each on its own."""
    if _PLAIN.fullmatch(text) and not any(s in text for s in special):
        return _PRETOKEN.findall(text.lower())
    return _WORD.findall(text)


def count_tokens(texts: list[str], data: bytes) -> list[int]:
    """Tokens of each text, as the tokenizer in ``data`` gives them without added ones."""
    special, known = _tokenizer(data)
    counts = []
    for text in texts:
        counts.append(sum(n * known[p] for p, n in Counter(pretokens(text, special)).items()))
        known.trim()
    return counts


def with_token_counts(docs: DataFrame, tokenizer_file: str, text: Column, name: str = "n_tokens") -> DataFrame:
    """``docs`` with the token count of ``text`` under ``name``.

    ``tokenizer_file`` is a tokenizer of the word-splitting kind (lower case, BPE
    with word ends) in the ``tokenizers`` JSON format, read once on the driver.
    Null and empty texts count zero; long texts are counted whole.  A column
    already called ``name`` is replaced.
    """
    with open(tokenizer_file, "rb") as file:
        data = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(data)

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in batches:
            yield pd.Series(count_tokens(batch.tolist(), shared.value), dtype="int64")

    counted = F.pandas_udf(count, "long")
    return docs.withColumn(name, counted(F.coalesce(text, F.lit(""))))
