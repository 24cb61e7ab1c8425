"""URL filtering with a rule list and mined association rules.

An explicit list of host/path rules decides first.  What it leaves open is
judged by rules that FP-growth mines from labelled pages: each page is a basket
of URL tokens, plus an item that says whether the page was labelled bad.
Rules of the form ``tokens -> bad`` that pass the support and confidence
thresholds form an inverted index under their rarest token, so a hot token
such as a top-level domain never pairs every page with every rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAD = "label=bad"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Host after the first ``://``, ASCII letters lower-cased; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host labels and path segments, marked by where they stand."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host="), x))
    segments = F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("path="), x))
    return F.filter(F.array_distinct(F.concat(labels, segments)), lambda x: ~x.isin("host=", "path="))


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, both null if none fits.

    ``rules`` is a short list of ``("example.com/en/", "block")``.  A rule fits
    its host and all subdomains when the path starts with the rule's path.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: (len(r[0]), r[0].index("/"))):
        at = text.index("/")
        fits = ((host == text[:at]) | host.endswith("." + text[:at])) & path.startswith(text[at:])
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def mine_rules(baskets: DataFrame, min_support: float, min_confidence: float, min_pages: int) -> DataFrame:
    """``(tokens, key)``: token sets that predict a bad page, with their rarest token.

    ``baskets`` has one array column ``items``, holding ``BAD`` for bad pages.
    """
    support = min(1.0, max(min_support, min_pages / max(1, baskets.count())))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    bad = model.associationRules.where(F.col("consequent")[0] == BAD).select(F.array_sort("antecedent").alias("tokens"))
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    return (
        bad.withColumn("token", F.explode("tokens"))
        .join(single, "token")
        .groupBy("tokens")
        .agg(F.min(F.struct("freq", "token"))["token"].alias("key"))
    )


def judge_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[tuple[str, str]],
    min_support: float = 0.002,
    min_confidence: float = 0.7,
    min_pages: int = 10,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every page.

    ``labels`` is ``(page_id, bad boolean)``; null flags are ignored.  A mined
    rule must hold on ``min_support`` of the labelled pages and on ``min_pages``
    of them, and be right for ``min_confidence`` of the pages it fits.  A null
    url, or one without ``://``, has empty host and path, matches nothing and
    is allowed.  Repeated rows get one verdict each.  Without labelled pages no
    rule is mined and everything the list leaves open is allowed.
    """
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    rule, listed = listed_rule(F.col("host"), F.col("path"), rules)
    urls = parts.select("page_id", "host", "path", rule.alias("rule"), listed.alias("listed"))
    tokens = url_tokens(F.col("host"), F.col("path"))
    known = labels.where("bad is not null").groupBy("page_id").agg(F.max("bad").alias("bad"))
    baskets = parts.join(known, "page_id").select(
        F.when(F.col("bad"), F.concat(tokens, F.array(F.lit(BAD)))).otherwise(tokens).alias("items")
    )
    mined = mine_rules(baskets.where(F.size("items") > 0), min_support, min_confidence, min_pages)
    # Equal host and path get equal verdicts, so each distinct pair is matched once.
    distinct = urls.where("listed is null").select("host", "path").distinct().withColumn("items", tokens)
    blocked = (
        distinct.withColumn("key", F.explode("items"))
        .join(mined, "key")
        .where(F.size(F.array_except("tokens", "items")) == 0)
        .select("host", "path", F.lit("block").alias("mined"))
        .distinct()
    )
    return urls.join(blocked, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("listed", "mined", F.lit("allow")).alias("verdict")
    )
