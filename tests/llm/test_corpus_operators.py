"""Corpus operators on small made-up rows, against brute force or held-out labels."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest

from graphlinks.llm import mixing, near_dedup, sentence_dedup, substring_dedup
from graphlinks.llm.decontaminate import contaminated, drop_contaminated
from graphlinks.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from graphlinks.llm.html_text import main_text
from graphlinks.llm.language_id import fit_languages, identified, predict
from graphlinks.llm.mixing import mix_to_targets, mixed_documents
from graphlinks.llm.near_dedup import bag_minhash, drop_near_duplicates, near_duplicates
from graphlinks.llm.sentence_dedup import run_bounds, without_repeated_passages
from graphlinks.llm.token_counts import with_token_counts
from graphlinks.llm.url_rules import judge_urls

# Made-up prose: numbered words, so that texts share only what a test repeats on purpose.
WORDS = [f"w{i}" for i in range(4000)]
LONG = " ".join(WORDS[:60]) + "."
COLUMNS = "doc_id long, text string, lang string, source string, kept string, bits long"


def prose(start: int, count: int) -> str:
    return " ".join(WORDS[start : start + count])


def docs(spark, texts, ids=None):
    rows = [(i, t, "xx", None if i == 3 else f"s{(i or 0) % 2}", "own column", 7) for i, t in zip(ids or range(len(texts)), texts, strict=True)]
    return spark.createDataFrame(rows, COLUMNS)


ODD = [None, "", " \t\n", "a", "...", prose(0, 3000), prose(0, 3000), "é ü 漢字 😀", LONG, LONG]


@pytest.mark.parametrize("texts", [[], ODD])
def test_operators_take_odd_rows_and_empty_tables(spark, texts):
    table = docs(spark, texts)
    items = spark.createDataFrame([(1, LONG), (2, None), (3, "")], "item_id long, text string")
    assert exact_duplicates(table).count() == len(texts)
    assert near_duplicates(table).count() == len(texts)
    assert mix_to_targets(table).count() == len(texts)
    assert without_repeated_passages(table).count() == len(texts)
    assert substring_dedup.without_repeated_strings(table).count() == len(texts)
    assert table.select(identified(table["text"], fit_languages(table))).count() == len(texts)
    for kept in (drop_exact_duplicates(table), drop_near_duplicates(table), drop_contaminated(table, items)):
        assert kept.columns == table.columns
        assert kept.count() <= len(texts)
    assert mixed_documents(table).columns == [*table.columns, "mix_copy"]


def test_equal_texts_keep_the_smallest_id(spark):
    rows = exact_duplicates(docs(spark, ["a  b", None, "a\tb", "", "c"], [5, 4, 3, 2, 1])).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in rows} == {
        5: (3, 2, False), 3: (3, 2, True), 4: (2, 2, False), 2: (2, 2, True), 1: (1, 1, True),
    }
    assert {r["doc_id"]: r["text_sha256"] for r in rows}[5] == hashlib.sha256(b"a b").hexdigest()


def test_rows_that_share_an_id_are_dropped_by_text(spark):
    rows = [(1, "a"), (None, "a"), (None, "b"), (None, "b"), (2, "c"), (3, "c"), (3, "d"), (4, "d")]
    kept = drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"] for r in kept) == ["a", "b", "b", "c", "d"]


def test_near_copies_that_share_an_id_are_dropped_by_text(spark):
    a, b, c = prose(0, 40), prose(100, 40), prose(200, 40)
    rows = [(1, a), (2, a), (2, b), (3, c), (4, c), (None, c)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"] for r in kept) == [a, b, c, c]


def test_a_mix_can_be_mixed_again(spark):
    again = mixed_documents(mixed_documents(docs(spark, [prose(i, 20) for i in range(8)])))
    assert again.columns.count("mix_copy") == 1 and again.count() > 0


def test_without_labels_only_texts_without_letters_are_rejected(spark):
    table = spark.createDataFrame([(1, "some text", None), (2, "12 !", None), (3, None, None)], "doc_id long, text string, lang string")
    found = table.select("doc_id", identified(table["text"], fit_languages(table)).alias("found")).collect()
    assert {r["doc_id"]: (r["found"]["lang"], r["found"]["rejected"]) for r in found} == {1: ("und", False), 2: ("und", True), 3: ("und", True)}


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    agree = truth = 0.0
    for _ in range(80):
        items = rng.integers(0, 2**63, 50).astype(np.uint64)
        a, b = rng.integers(0, 9, 50), rng.integers(0, 9, 50)
        agree += (bag_minhash(items[a > 0], a[a > 0]) == bag_minhash(items[b > 0], b[b > 0])).mean() / 80
        truth += np.minimum(a, b).sum() / np.maximum(a, b).sum() / 80
    assert abs(agree - truth) < 0.03


def test_near_copies_form_one_class(spark):
    text = prose(0, 300)
    edited = text.replace("w100 ", "other ")
    found = {r["doc_id"]: r["group_id"] for r in near_duplicates(docs(spark, [prose(1000, 300), text, edited, text, prose(150, 300)])).collect()}
    assert found == {0: 0, 1: 1, 2: 1, 3: 1, 4: 4}


@pytest.mark.parametrize("cell_pairs", [1 << 30, 100])
def test_classes_match_all_pairs(spark, monkeypatch, cell_pairs):
    monkeypatch.setattr(near_dedup, "CELL_PAIRS", cell_pairs)
    rng = np.random.default_rng(5)
    texts = []
    for _ in range(70):  # Edited copies of one text, some of which are close only to a few others.
        words = WORDS[:150]
        for at in rng.choice(30, rng.integers(1, 6), replace=False):
            words[5 * at] = f"new{at}"
        texts.append(" ".join(words))
    shingles = [{tuple(t.split()[i : i + 5]) for i in range(146)} for t in texts]
    group = list(range(len(texts)))
    for b, right in enumerate(shingles):
        for a, left in enumerate(shingles[:b]):
            if len(left & right) >= 0.8 * len(left | right):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = {r["doc_id"]: r["group_id"] for r in near_duplicates(docs(spark, texts)).collect()}
    assert len(set(group)) > 1
    assert [found[i] for i in range(len(texts))] == group


def without_long_strings(texts: list[str]) -> list[bytes]:
    """Each text without the 50-byte strings of earlier ones, by comparing all of them."""
    seen, out = set(), []
    for data in (t.encode() for t in texts):
        own = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for i, string in enumerate(own):
            gone[i : i + 50] |= string in seen
        seen.update(own)
        out.append(bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("together", [10_000, 2])
def test_repeated_strings_match_brute_force(spark, monkeypatch, together):
    monkeypatch.setattr(substring_dedup, "SORTED_TOGETHER", together)
    passage = prose(500, 12)
    texts = [f"{prose(40 * i, 15)} {passage} {prose(40 * i + 900, 9)}" for i in range(12)]
    texts += ["ab" * 200, "x" + "ab" * 90, passage[:50], passage[:49], "ü" * 60, "ü" * 24]
    found = {r["doc_id"]: bytes(r["kept"]) for r in substring_dedup.without_repeated_strings(docs(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == without_long_strings(texts)


def test_trigger_filter_grows_with_the_texts(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "TRIGGER_BITS", 1 << 15)
    # Made-up text of random letters, which the first two documents share.
    shared, other = ("".join(map(chr, np.random.default_rng(seed).integers(97, 123, 300_000))) for seed in (1, 2))
    bits = substring_dedup.repeated_triggers(docs(spark, [shared, shared, other]))
    assert 0.05 < np.unpackbits(bits).mean() < 0.2


def test_repeated_passages_go_from_later_documents(spark):
    passage = ". ".join(prose(600 + 8 * i, 8) for i in range(7)) + "."
    texts = [f"{prose(0, 9)}. {passage} {prose(20, 9)}.", f"{prose(50, 9)}. {passage} {prose(70, 9)}.", prose(90, 40)]
    found = {r["doc_id"]: r["text"] for r in without_repeated_passages(docs(spark, texts)).collect()}
    assert found == {0: texts[0], 1: f"{prose(50, 9)}. {prose(70, 9)}.", 2: texts[2]}


def test_removed_sentences_match_brute_force(spark):
    rng = np.random.default_rng(11)
    pool = [prose(30 * i, int(n)) + "." for i, n in enumerate(rng.choice([1, 3, 8, 15, 28], 60))]
    texts = []
    for _ in range(40):
        at, n = rng.integers(0, 55), rng.integers(2, 6)
        start = [int(x) for x in rng.permutation(60)[:6] if not at <= x < at + n]
        texts.append(start[:3] + list(range(at, at + n)) + start[3:])
    seen, expected = set(), []
    for text in texts:
        runs = {(a, b): tuple(text[a:b]) for a in range(len(text)) for b in range(a + sentence_dedup.RUN, len(text) + 1)}
        long = {span: run for span, run in runs.items() if sum(len(pool[i].split()) for i in run) >= sentence_dedup.RUN_WORDS}
        gone = {i for (a, b), run in long.items() if run in seen for i in range(a, b)}
        expected.append([pool[k] for i, k in enumerate(text) if i not in gone])
        seen.update(long.values())
    found = {r["doc_id"]: r["text"].split() for r in without_repeated_passages(docs(spark, [" ".join(pool[i] for i in t) for t in texts])).collect()}
    assert [found[i] for i in range(len(texts))] == [" ".join(e).split() for e in expected]
    assert sum(map(len, texts)) > sum(map(len, expected))


def test_short_phrases_in_long_sentences_stay(spark):
    phrases = [prose(2000 + 10 * i, 10) for i in range(40)]
    texts = [f"{prose(30 * i, 15)} {p} {prose(30 * i + 15, 15)}." for i, p in enumerate(phrases)]
    texts.append(" ".join(f"{p} {prose(3000 + 15 * i, 15)}" for i, p in enumerate(phrases)))
    found = {r["doc_id"]: r["text"] for r in without_repeated_passages(docs(spark, texts)).collect()}
    assert found == dict(enumerate(texts))


def test_repeated_lists_of_short_sentences_go(spark):
    listed = "\n".join(WORDS[500:650]) + "\n"
    texts = [f"{prose(0, 9)}.\n{listed}{prose(20, 9)}.", f"{prose(50, 9)}.\n{listed}{prose(70, 9)}.", "again!! " * 150]
    found = {r["doc_id"]: r["text"] for r in without_repeated_passages(docs(spark, texts)).collect()}
    assert found == {0: texts[0], 1: f"{prose(50, 9)}.\n{prose(70, 9)}.", 2: "again!! " * sentence_dedup.RUN_WORDS}


@pytest.mark.parametrize("lengths", [[25, 1, 2, 1, 1, 30, 2, 2], [1] * 30, [9] * 5, [4, 20, 1, 1, 1, 1, 12, 3, 3]])
def test_runs_cover_every_passage_to_its_end(lengths):
    firsts = np.concatenate([[0], np.cumsum(lengths)])
    runs = list(zip(*run_bounds(firsts), strict=True))
    for a in range(len(lengths)):
        for b in range(a + 3, len(lengths) + 1):
            covered = {i for begin, end in runs if a <= begin and end <= b for i in range(begin, end)}
            assert covered == (set(range(a, b)) if firsts[b] - firsts[a] >= sentence_dedup.RUN_WORDS else set())


def test_edited_benchmark_items_are_found(spark):
    items = spark.createDataFrame([(i, prose(100 * i, 30)) for i in range(8)], "item_id long, text string")
    edited = prose(200, 30).replace("w205 ", "").replace("w214", "new").upper().replace(" ", ", ")
    texts = [f"{prose(3000, 50)} {edited} {prose(3100, 50)}", prose(3000, 400), prose(300, 12)]
    assert [(r["doc_id"], r["item_id"], r["edits"]) for r in contaminated(docs(spark, texts), items).collect()] == [(0, 2, 2)]


def test_main_text_leaves_the_frame_of_the_page():
    page = (
        "<head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href=/>Home</a></nav>"
        "<div class='cookie-notice'><p>We use cookies and you can say no to them at any time.</p></div>"
        "<article><header><h1>Head&amp;line</h1></header><p>One <b>tw</b>o\n three<p>Four.<aside>More</aside>"
        "<section id=comments><p>I think that this is the best text of all the texts.</p></section></article>"
        "<aside>Side</aside><form><p>Name</p></form><footer>&copy; all</footer>"
    )
    assert main_text(page) == "Head&line\nOne two three\nFour."
    plain = "<div><a href=/a>Go there</a></div><p>Title<p>It is the story of a man who had to be in the house for a day.<p>End"
    assert main_text(plain) == "Title\nIt is the story of a man who had to be in the house for a day.\nEnd"
    assert main_text(None) == main_text("") == ""


@pytest.mark.parametrize("text", [
    "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw oraz są obdarzeni rozumem.",
    "人人生而自由，在尊严和权利上一律平等。他们赋有理性和良心，并应以兄弟关系的精神相对待。",
])
def test_articles_in_languages_without_stop_words_stay(text):
    menu = "<ul><li><a href=/a>Start</a><li><a href=/b>Kontakt</a></ul>"
    assert main_text(f"{menu}<div><p>{text}</p><p>{text}</p></div><footer>{text}</footer>") == f"{text}\n{text}"


def test_linked_paragraphs_of_an_article_stay():
    text = "It is the story of a man who had to be in the house for a day."
    assert main_text(f"<article><p>{text}</p><p><a href=/x>{text}</a></p><p><a href=/y>More</a></p></article>") == f"{text}\n{text}\nMore"


def test_short_blocks_follow_the_nearest_decided_one():
    good, bad = "It is the story of a man who had to be in the house for a day.", "<a href=/x>Link to a page</a>"
    page = f"<p>{bad}</p><p>one</p><p>two</p><p>three</p><p>{good}</p><p>four</p><p>{bad}</p><p>five</p>"
    assert main_text(page) == f"two\nthree\n{good}\nfour"
    assert main_text("<ul>" + "<li>short item</li>" * 100_000 + "</ul>") == ""


@pytest.mark.parametrize("frame", [
    "<main class='content with-sidebar'>{}</main>", "<div class='layout has-sidebar'>{}</div>", "<div class='sidebar-right'>{}</div>",
    "<article class='post category-social tag-search'>{}</article>", "<div id=page class=sidebar><article class=promo>{}</article></div>",
])
def test_class_names_do_not_condemn_the_article(frame):
    text = "It is the story of a man who had to be in the house for a day."
    advert = "<div class='ad-box'><p>This is the best of all the offers that you have had in a year.</p></div>"
    assert main_text(frame.format(f"<p>{text}</p><p>{text}</p>{advert}<p>{text}</p>")) == "\n".join([text] * 3)


@pytest.mark.parametrize("attribute", ['data-state="' + "{a>b}" * 9000 + '"', 'title="never closed'])
def test_long_and_unclosed_attribute_values_keep_the_article(attribute):
    text = "It is the story of a man who had to be in the house for a day."
    page = f"<div><article><p>{text}</p><div {attribute}>Inside</div><p>{text}</p></article></div>"
    assert main_text(page) == f"{text}\nInside\n{text}"


def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [t or "" for t in ODD] + ["It's <|endoftext|> DON'T 12²³ ½ İstanbul", "Ǆ ﬁ é  x\x1cy", "!!'s 'll"]
    expected = [len(e) for e in Tokenizer.from_file(file).encode_batch(texts, add_special_tokens=False)]
    table = docs(spark, texts)
    assert [r["n_tokens"] for r in with_token_counts(table, file, table["text"]).orderBy("doc_id").collect()] == expected


def test_sources_reach_their_targets(spark):
    rows = [(i, prose(0, 1 + i * 7 % 90), ["a", "b", "c", None][i % 4]) for i in range(400)]
    found = mix_to_targets(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    taken = found.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(taken["taken"] / taken["target"] - 1) < 0.01).all()
    assert (found["taken"] <= 2 * found["size"]).all()
    assert abs(taken["target"].sum() / found["size"].sum() - 1.5) < 1e-6


def test_urls_follow_the_longest_rule_then_mined_ones(spark):
    urls = ["https://a.EXAMPLE.com/en/1?x", "http://b.com/", "no url", None, "http://bad.org/x/1", "http://good.org/x/1", "http://com"]
    urls += ["http://bad.org/y"] * 20 + ["http://good.org/y"] * 20
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(i, "bad" in u) for i, u in enumerate(urls) if i > 6], "page_id long, bad boolean")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, labels, [("com/", "allow"), ("example.com/en/", "block")]).collect()}
    assert found[0] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert found[1] == ("b.com", "/", "com/", "allow")
    assert found[2] == found[3] == ("", "", None, "allow")
    assert found[4][3] == "block" and found[5][3] == "allow"
    assert found[6] == ("com", "", None, "allow")


def test_languages_of_held_out_documents(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = fit_languages(table.where("doc_id % 2 = 0"))
    found = table.where("doc_id % 2 = 1 and text is not null").select("lang", identified(table["text"], model).alias("found"))
    assert found.where("lang = found.lang").count() > 0.98 * found.count()


def test_texts_in_unlearned_languages_are_rejected(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("text is not null")
    model = fit_languages(table.where("doc_id % 2 = 0"))
    finnish = (
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto, "
        "ja heidän on toimittava toisiaan kohtaan veljeyden hengessä. "
    )
    letters = np.random.default_rng(1).choice(list("abcdefghijklmnopqrstuvwxyz    "), 20_000)
    assert predict([finnish, finnish * 20, "".join(letters)], model)["rejected"].all()
    held_out = [r["text"] for r in table.where("doc_id % 2 = 1 and length(text) > 200").collect()]
    # Texts that often repeat a word right after itself are not clean.
    words = [t.lower().split() for t in held_out]
    clean = [t for t, w in zip(held_out, words, strict=True) if sum(map(str.__eq__, w, w[1:])) < 0.2 * len(w)]
    assert len(clean) > 0.8 * len(held_out)
    assert predict(clean, model)["rejected"].mean() < 0.01


def test_blank_texts_are_ranked_in_slices_and_kept_once(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANKED_TOGETHER", 5)
    rows = [(i, None if i % 3 else " \t", "web") for i in range(40)] + [(i, "one two three", s) for i in range(40, 60) for s in ("web", None)]
    rows += [(99, "", "only blank")]
    found = mix_to_targets(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert len(found) == len(rows)
    assert (found[found["size"] == 0]["copies"] == 1).all() and (found[found["size"] == 0]["taken"] == 0).all()
    assert found["taken"].sum() == 3 * 60
