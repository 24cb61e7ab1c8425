"""Main text of web pages by two-pass block rules.

A page is cut into blocks of text.  The first pass decides every block that is
clear from its length, its density of stop words and links, and the elements
that hold it (menus, adverts, forms, comments).  Short blocks without a clear
sign stay ambiguous; in the second pass they take the label of the nearest
decided block around them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he in is it not of on or she that the they this to was were which with you "
    "aber als auch auf aus bei das dem den der des die ein eine einen er es für ich im ist mit nicht sich sie sind und von war wie wir zu "
    "au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous ont ou par pas pour que qui se son sur un une vous "
    "al como con del desde el ella ellos entre era esta este fue hay las lo los muy más no nos para pero por si sin son su sus también una y".split()
)

#: Elements whose content is never text of the page.
_OPAQUE = "script|style|noscript|template|title|textarea|select|button|iframe|object|svg|math|canvas|video|audio"
# Quoted values have any length.  A tag whose quotes never close ends at the next ">".
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_OPAQUE})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-z][a-z0-9:-]*)([^>]*)(?:>|\Z)|<[/!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_HOLDERS = frozenset("article main nav aside header footer form div section ul ol dl table menu details dialog fieldset figure".split())
_BOILERPLATE = frozenset("nav aside footer form menu dialog".split())
#: Words that name what is not the article, and words that may stand beside them in one class name or id.
_MARKED = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer "
    "login masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion related replies respond search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
_BESIDE = frozenset(
    "area article articles bar block bottom box button buttons container content desktop entry form global google group header icons inner item items left link links list main "
    "message mobile outer overlay page post posts primary right secondary section site slot sticky text top unit wrap wrapper x".split()
)
_ROLES = frozenset("alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split())
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+)))?""")
_HIDDEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_WORD = re.compile(r"[^\W\d_]+")
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese letters.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff]")

LONG_WORDS, LINK_DENSITY, STOP_DENSITY = 12, 0.5, 0.1


@dataclass(slots=True)
class Block:
    text: str
    linked: int
    #: Number of the article it lies in, 0 outside.
    article: int
    boilerplate: bool
    good: bool | None = None
    #: Number of the innermost element around it whose class or id is marked.
    suspect: int = -1


@dataclass(slots=True)
class Suspect:
    """An element with a marked class name or id, which is boilerplate unless its content says otherwise."""

    parent: int
    long_blocks: int = 0
    holds_article: bool = False


def signs(attributes: str) -> tuple[bool, bool]:
    """Whether attributes hide an element or give it a role beside the article, and whether a whole class name or id is marked."""
    sure = named = False
    for found in _ATTRIBUTE.finditer(attributes):
        key, value = found[1].lower(), found[2] or found[3] or found[4] or ""
        if key in ("class", "id"):
            for name in value.lower().split():
                words = set(re.findall("[a-z]+", name))
                named |= bool(words & _MARKED) and words <= _MARKED | _BESIDE
        elif key == "role":
            sure |= value.strip().lower() in _ROLES
        elif key == "style":
            sure |= bool(_HIDDEN.search(value))
        else:
            sure |= key == "hidden" or key == "aria-hidden" and value.lower() == "true"
    return sure, named


def judge_suspects(found: list[Block], suspects: list[Suspect]) -> None:
    """Mark the blocks of suspects, except those that hold an article or most of the page's long blocks."""
    total = 0
    for b in found:
        if not b.boilerplate and b.linked <= LINK_DENSITY * len(b.text) and word_count(b.text) >= LONG_WORDS:
            total += 1
            if b.suspect >= 0:
                suspects[b.suspect].long_blocks += 1
    for s in reversed(suspects):
        if s.parent >= 0:
            suspects[s.parent].long_blocks += s.long_blocks
            suspects[s.parent].holds_article |= s.holds_article
    guilty: list[bool] = []
    for s in suspects:
        cleared = s.holds_article or s.long_blocks > max(1, total / 2)
        guilty.append(not cleared or s.parent >= 0 and guilty[s.parent])
    for b in found:
        b.boilerplate |= b.suspect >= 0 and guilty[b.suspect]


def blocks(page: str) -> list[Block]:
    """Blocks of text in page order, with white space collapsed."""
    found: list[Block] = []
    parts: list[str] = []
    linked = links = articles = at = 0
    stack: list[tuple[str, bool, int, int]] = []  # element, inside boilerplate, article, suspect
    opened: Counter[str] = Counter()
    suspects: list[Suspect] = []
    marked_block = False

    def close() -> None:
        nonlocal linked, marked_block
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            _, boilerplate, article, suspect = stack[-1] if stack else ("", False, 0, -1)
            found.append(Block(text, linked, article, boilerplate or marked_block, suspect=suspect))
        parts.clear()
        linked, marked_block = 0, False

    for tag in _MARKUP.finditer(page):
        piece = page[at : tag.start()]
        at = tag.end()
        if piece:
            parts.append(piece)
            linked += len(piece) if links else 0
        slash, name, attributes = tag.group(2, 3, 4) if tag[3] else tag.group(5, 6, 7)
        name = (name or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
        elif name == "a":
            links = 0 if slash else 1
        if name in _INLINE or name == "br":
            continue
        ending = bool(slash)
        close()
        links = 0
        if name not in _HOLDERS:
            marked_block = not ending and name not in ("html", "body") and bool(attributes) and any(signs(attributes))
        elif ending:
            while opened[name]:
                closed = stack.pop()[0]
                opened[closed] -= 1
                if closed == name:
                    break
        elif not attributes.endswith("/"):
            _, boilerplate, article, suspect = stack[-1] if stack else ("", False, 0, -1)
            sure, named = signs(attributes) if attributes else (False, False)
            boilerplate |= sure or name in _BOILERPLATE or name == "header" and not article
            if named:
                suspects.append(Suspect(suspect))
                suspect = len(suspects) - 1
            if name in ("article", "main") and not boilerplate and not article:
                articles += 1
                article = articles
                if suspect >= 0:
                    suspects[suspect].holds_article = True
            stack.append((name, boilerplate, article, suspect))
            opened[name] += 1
    parts.append(page[at:])
    close()
    judge_suspects(found, suspects)
    return found


def main_text(page: str | None) -> str:
    """The article of a page, blocks joined by line breaks; empty if there is none."""
    found = blocks(page or "")
    has_article = any(b.article and not b.boilerplate for b in found)
    for b in found:
        b.good = decided(b, has_article)
    if not any(b.good for b in found):
        # No stop-word list fits the page's language: length and links decide alone.
        for b in found:
            if b.good is None and word_count(b.text) >= LONG_WORDS:
                b.good = True
    inherit_labels(found)
    return "\n".join(b.text for b in found if b.good)


def word_count(text: str) -> int:
    """Words of a text; of scripts without spaces, two letters make one."""
    return len(_WORD.findall(text)) + len(_UNSPACED.findall(text)) // 2


def decided(block: Block, has_article: bool) -> bool | None:
    """First pass: the label of a clear block, None for an ambiguous one.

    Inside an article links say nothing, as paragraphs may be linked as a whole.
    """
    if block.boilerplate or has_article and not block.article:
        return False
    if not block.article and block.linked > LINK_DENSITY * len(block.text):
        return False
    if word_count(block.text) < LONG_WORDS:
        return None
    words = _WORD.findall(block.text.lower())
    return True if block.article or sum(w in STOP_WORDS for w in words) >= STOP_DENSITY * len(words) else None


def inherit_labels(found: list[Block]) -> None:
    """Second pass: ambiguous blocks take the label of the nearest decided block in the same part of the page.

    On a tie the block stays.  Where nothing around is decided, only text inside an
    article stays.  One walk in each direction carries the last decided block along.
    """
    nearest: dict[int, tuple[int, bool]] = {}
    for places in (range(len(found)), reversed(range(len(found)))):
        last: dict[int, int] = {}
        for i in places:
            b = found[i]
            if b.good is None:
                if b.article in last:
                    k = last[b.article]
                    candidate = (-abs(i - k), bool(found[k].good))
                    nearest[i] = max(nearest.get(i, candidate), candidate)
            elif not (b.article and b.boilerplate):
                last[b.article] = i
    for i, b in enumerate(found):
        if b.good is None:
            b.good = nearest[i][1] if i in nearest else bool(b.article)


def extracted(page: Column) -> Column:
    """The main text of an html column.

    Null and empty pages, and pages without an article, give an empty text.
    Unclosed elements end with the page; very long pages are read whole.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(p) for p in batch], dtype="object")

    return F.pandas_udf(run, "string")(page)
