"""Packing, token alignment and conversation repair against brute force, on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphlinks.llm.conversation_repair import NEXT, Turn, cheapest_edits, repair_reports, repaired_turns
from graphlinks.llm.packing import Layout, packed, token_pieces
from graphlinks.llm.token_alignment import align, token_alignments
from graphlinks.llm.token_counts import with_token_counts

DOCS = "doc_id long, text string, sequence_id string"
TURNS = "conv_id long, turn long, role string, text string, cost string"
# Made-up texts: odd white space, special strings, other scripts, separators, very long words.
SNIPPETS = ["don't stop", " ", "  \n", "\t", "\r", "Ünï", "ΣΑΣ", "中文字", "😀", "\x1c", "<|endoftext|>", "</s>", "▁", "tion", "3.14", "x" * 300, "'s", "é", " "]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd_docs(spark):
    rng = random.Random(2)
    texts = [None, "", " ", "a", "a", "word " * 5000] + ["".join(rng.choices(SNIPPETS, k=rng.randint(1, 12))) for _ in range(300)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(1, "", "clash"), (None, "no id", "clash"), (None, None, "clash")]
    return spark.createDataFrame(rows, DOCS)


def word_ids(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer("word_bpe_49k.json")).encode(text or "", add_special_tokens=False).ids


def test_pieces_hold_the_tokenizers_ids(spark, odd_docs):
    pieces = defaultdict(list)
    for r in token_pieces(odd_docs, tokenizer("word_bpe_49k.json"), 64, end_id=7).orderBy("piece").collect():
        assert r["length"] * 4 == len(r["ids"]) <= 256
        pieces[r["doc_id"]].append((r["piece"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
    for r in odd_docs.where("doc_id > 1").collect():
        parts = pieces[r["doc_id"]]
        assert [p[:2] for p in parts] == [(i, 64 * i) for i in range(len(parts))]
        assert sum((p[2] for p in parts), []) == [*word_ids(r["text"]), 7]
    assert len(pieces[1]) == 2 and len(pieces[None]) == 2


def test_counts_of_odd_texts(odd_docs):
    counted = with_token_counts(odd_docs, tokenizer("word_bpe_49k.json"), F.col("text")).collect()
    assert all(r["n_tokens"] == len(word_ids(r["text"])) for r in counted)


def test_packed_sequences_have_no_gaps(spark):
    rng = random.Random(5)
    # A third of all pieces have one length; some rows are copies.
    rows = [(i % 900, 0, rng.choice([7, rng.randint(1, 100), rng.randint(1, 100)]), "x") for i in range(1000)]
    out = packed(spark.createDataFrame(rows, "doc_id long, piece int, length long, offset string"), 100)
    placed = out.collect()
    assert out.columns == ["doc_id", "piece", "length", "sequence_id", "offset"]
    assert Counter(r[:3] for r in placed) == Counter(r[:3] for r in rows)
    sequences = defaultdict(list)
    for r in placed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 100
    assert len(sequences) <= -(-sum(r[2] for r in rows) // 100) + 2
    assert packed(spark.createDataFrame([], "doc_id long, piece int, length long")).count() == 0
    with pytest.raises(ValueError, match="1 to 100"):
        packed(spark.createDataFrame([(1, 0, 101)], "doc_id long, piece int, length long"), 100)


@pytest.mark.parametrize("lengths", [{50: 3}, {1: 1000}, {60: 10, 40: 4, 20: 12}, {51: 9}, {97: 2, 1: 6}, {34: 7, 33: 3}, {}])
def test_layout_places_every_piece_once(lengths):
    layout = Layout(lengths, 100)
    numbers, filled = defaultdict(list), defaultdict(set)
    for length, first, count, sequence, place in layout.slots:
        numbers[length] += range(first, first + count)
        for s in range(sequence, sequence + count):
            taken = set(range(place, place + length))
            assert not filled[s] & taken and place + length <= 100
            filled[s] |= taken
    assert {n: sorted(v) for n, v in numbers.items()} == {n: list(range(c)) for n, c in lengths.items()}
    assert filled.keys() == set(range(layout.sequences))


def test_sparse_products_match_all_pairs():
    rng = np.random.default_rng(1)
    for _ in range(50):
        cuts = [np.unique(np.append(rng.integers(1, 40, rng.integers(0, 20)), 40)) for _ in range(2)]
        sizes = [np.diff(c, prepend=0) for c in cuts]
        aligned = align(*sizes)
        spans = [list(zip(c - s, c)) for c, s in zip(cuts, sizes)]
        overlap = {(i, j): min(b, d) - max(a, c) for i, (a, b) in enumerate(spans[0]) for j, (c, d) in enumerate(spans[1]) if min(b, d) > max(a, c)}
        assert {(i, j): n for i, j, n in zip(*aligned.overlaps)} == overlap
        together = {(i, j) for i, x in enumerate(cuts[0]) for j, y in enumerate(cuts[1]) if x == y}
        assert set(zip(*aligned.ending_together())) == together
        ends = sorted(set(cuts[0]) & set(cuts[1]))
        group = [[sum(e < x for e in ends) for x in c] for c in cuts]
        assert set(zip(*aligned.group_links())) == {(i, j) for i, g in enumerate(group[0]) for j, h in enumerate(group[1]) if g == h}


def test_alignment_matches_whole_texts(spark, odd_docs):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    a.encode_special_tokens = True

    def piece(i):
        found = re.fullmatch("<0x(..)>", b.id_to_piece(i))
        return bytes([int(found[1], 16)]) if found else b.id_to_piece(i).replace("▁", " ").encode()

    def tokens(text):
        """Groups of both tokenizers' ids, from encodings of the whole text."""
        whole = (" " + (text or "")).encode()
        encoded = a.encode(" " + (text or ""), add_special_tokens=False)
        # Byte offsets are those of the decoded ids up to each token.
        sizes = [len(ENTRY[t]) for t in encoded.tokens]
        ids_b = b.encode(text or "")
        if not text or b"".join(map(piece, ids_b)) != whole or sum(sizes) != len(whole):
            return []
        ends_a, ends_b = np.cumsum(sizes).tolist(), np.cumsum([len(piece(i)) for i in ids_b]).tolist()
        groups, last = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups.append(tuple([i for i, e in zip(ids, ends) if last < e <= end] for ids, ends in ((encoded.ids, ends_a), (ids_b, ends_b))))
            last = end
        return groups

    class Entry(dict):
        def __missing__(self, token):
            return token  # one visible character for each byte

    ENTRY = Entry()
    expected = [(r["doc_id"], tokens(r["text"])) for r in odd_docs.collect()]
    counts = Counter((g[-1], h[-1]) for _, groups in expected for g, h in groups)
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(n, best.get(y, 0))
    rows = []
    for doc_id, groups in expected:
        links = [(g[-1], h[-1]) for g, h in groups]
        written = ";".join(f"{','.join(map(str, g))}|{','.join(map(str, h))}" for g, h in groups)
        n_a, n_b = (sum(len(g[k]) for g in groups) for k in (0, 1))
        rows.append((doc_id, n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), written))
    found = token_alignments(odd_docs, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")).collect()
    assert Counter(map(tuple, found)) == Counter(rows)
    assert sum(r[1] > 0 for r in rows) > 150


def all_repairs(turns):
    """The cheapest repair, first in ASCII order, among all of them."""
    found = []

    def walk(i, last, cost, edits, inserted):
        if cost > 3 * len(turns):
            return
        if i == len(turns) and last in ("", "a"):
            found.append((cost, edits))
        if inserted < 2:
            walk(i, NEXT[last][-1], cost + 2, edits + "I", inserted + 1)
        if i < len(turns):
            turn = turns[i]
            walk(i + 1, last, cost + 3, edits + "D", 0)
            if not turn.must_go:
                if turn.initial and turn.initial in NEXT[last]:
                    walk(i + 1, turn.initial, cost + turn.truncated, edits + "K", 0)
                walk(i + 1, NEXT[last][-1], cost + 2 + turn.truncated, edits + "R", 0)

    walk(0, "", 0, "", 0)
    return min(found)


def test_cheapest_edits_among_all():
    rng = random.Random(1)
    for _ in range(400):
        turns = [Turn(rng.choice(["s", "u", "a", "u", "a", " ", ""]), rng.random() < 0.2, rng.random() < 0.2) for _ in range(rng.randint(0, 5))]
        assert cheapest_edits(turns) == all_repairs(turns)


def test_repaired_conversations(spark):
    # Made-up chats: sound; two users in a row; a copy, a blank and an open end; nulls; a long one.
    chats = {
        1: [(0, "system", "Hi."), (1, "user", "A?"), (2, "assistant", "B.")],
        2: [(0, "user", "A?"), (3, "user", "C?"), (4, "assistant", "D.")],
        3: [(0, "user", "A?"), (1, "assistant", "B"), (1, "assistant", "B"), (2, "user", " \n")],
        4: [(None, None, "A."), (1, "assistant", None)],
        None: [(0, "user", "A?"), (1, "assistant", "B.")],
        6: [(i, ("user", "assistant")[i % 2], f"{i}.") for i in range(3000)],
    }
    rows = [(c, *turn, "clash") for c, turns in chats.items() for turn in turns]
    turns = spark.createDataFrame(random.Random(0).sample(rows, len(rows)), TURNS)
    reports = {r["conv_id"]: tuple(r)[1:] for r in repair_reports(turns, spark.createDataFrame([(1,), (9,)], "conv_id long")).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert reports[1] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Hi.\nuser:A?\nassistant:B."))
    assert reports[2] == (2, 0, 0, 0, 1, 2, "KIKK", digest("user:A?\nassistant:\nuser:C?\nassistant:D."))
    assert reports[3] == (0, 1, 1, 1, 1, 7, "KKDD", digest("user:A?\nassistant:B"))
    assert reports[4] == (0, 1, 0, 0, 1, 6, "DD", digest(""))
    assert reports[None][5:7] == (0, "KK") and reports[9] == (0, 0, 0, 0, 0, 0, "", digest(""))
    assert reports[6][5:7] == (0, "K" * 3000)
    kept = [tuple(r) for r in repaired_turns(turns).where("conv_id = 2").orderBy("turn").collect()]
    assert kept == [(2, 0, "user", "A?", "K"), (2, 1, "assistant", "", "I"), (2, 2, "user", "C?", "K"), (2, 3, "assistant", "D.", "K")]
    assert repair_reports(turns.limit(0)).count() == 0
