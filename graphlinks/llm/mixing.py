"""Mix sources to target token weights by entropy balancing.

Every source gets a share of the mix.  Within a source, documents are copied at
rates as close to one as the share allows, in the sense of relative entropy:
the solution of that convex problem is an exponential tilt,
``rate = min(cap, exp(tilt * size))``, with one dual variable per source, found
by Newton steps.  The rates depend on a document only through its source and
size, so all steps after the first read a histogram of ``(source, size)``
instead of the documents.

Rates are rounded to whole copies along the size order: what one size class
loses, the next smaller one gains, so a source misses its target by less than
one document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from graphlinks.runtime import materialize

#: Rows of one size class that are ranked together when its copies are dealt.
RANKED_TOGETHER = 100_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, cap: float) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``.

    ``weights`` repeat over the sources in code-point order, null last.  The
    sources share ``share`` times all sizes by weight; a source stops at ``cap``
    times its own size and the others take over the rest by weight.
    """
    order = W.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int"))
    everything = W.partitionBy(F.lit(1))
    # Sources reach their cap in the order of cap / weight.  The level is what one
    # unit of weight gets once all sources before this one have stopped.
    filling = W.partitionBy(F.lit(1)).orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = filling.rowsBetween(W.currentRow, W.unboundedFollowing)
    before = filling.rowsBetween(W.unboundedPreceding, -1)
    level = (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("most", cap * F.col("source_size"))
        .withColumn("total", min(share, cap) * F.sum("source_size").over(everything))
        .withColumn("level", level)
        .withColumn("open", F.col("most") > F.col("level") * F.col("weight"))
        .withColumn("level", F.min(F.when(F.col("open"), F.struct(F.col("most") / F.col("weight"), "level"))).over(everything)["level"])
        .select("source", "source_size", F.when(F.col("open"), F.col("level") * F.col("weight")).otherwise(F.col("most")).alias("target"))
    )


def tilt_rates(classes: DataFrame, targets: DataFrame, cap: float, tolerance: float = 1e-4, max_steps: int = 60) -> DataFrame:
    """``classes`` of ``(source, size, n)`` with each class's ``rate`` and its source's ``target``.

    Newton's method on the dual, one variable per source, kept inside a
    bracket that halves whenever a step would leave it.  Sizes are scaled by the
    source's largest so that the tilt is of moderate size.
    """
    of_source = classes.groupBy("source").agg(F.min("size").alias("least"), F.max("size").alias("top"))
    state = of_source.join(targets, of_source["source"].eqNullSafe(targets["source"])).select(
        of_source["source"], "source_size", "target", "top", F.lit(0.0).alias("tilt"),
        (F.least(F.lit(0.0), F.log(F.col("target") / F.col("source_size"))) * F.col("top") / F.col("least")).alias("low"),
        (F.log(F.lit(float(cap))) * F.col("top") / F.col("least")).alias("high"),
    )
    # A source at its cap has every rate at the cap: the end of the bracket.
    state = materialize(state.withColumn("tilt", F.when(F.col("target") >= cap * F.col("source_size") * (1 - 1e-9), F.col("high")).otherwise(F.col("tilt"))))

    def with_rates(state: DataFrame) -> DataFrame:
        solved = state.withColumnRenamed("source", "of")
        raw = F.exp(F.col("tilt") * F.col("size") / F.col("top"))
        return classes.join(solved, classes["source"].eqNullSafe(solved["of"])).drop("of").withColumn("rate", F.least(F.lit(float(cap)), raw))

    for _ in range(max_steps):
        words = F.col("n") * F.col("size") * F.col("rate")
        slope = F.when(F.col("rate") < cap, words * F.col("size") / F.col("top")).otherwise(0.0)
        stepped = (
            with_rates(state)
            .groupBy("source", "source_size", "target", "top", "tilt", "low", "high")
            .agg((F.sum(words) - F.col("target")).alias("over"), F.sum(slope).alias("slope"))
            .withColumn("low", F.when(F.col("over") < 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(F.col("over") > 0, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("next", F.when(F.col("slope") > 0, F.col("tilt") - F.col("over") / F.col("slope")))
            .withColumn("done", F.abs("over") <= tolerance * F.col("target"))
            .withColumn("next", F.when(F.col("next").between(F.col("low"), F.col("high")), F.col("next")).otherwise((F.col("low") + F.col("high")) / 2))
            .select("source", "source_size", "target", "top", F.when(F.col("done"), F.col("tilt")).otherwise(F.col("next")).alias("tilt"), "low", "high", "done")
        )
        state = materialize(stepped)
        if state.where(~F.col("done")).isEmpty():
            break
        state = state.drop("done")
    return with_rates(state).select("source", "size", "n", "source_size", "target", "rate")


def whole_copies(rated: DataFrame, cap: int) -> DataFrame:
    """``(source, size, n, copies)``: how many copies each size class gives in all."""
    down = W.partitionBy("source").orderBy(F.col("size").desc())
    running = F.round(F.sum(F.col("n") * F.col("rate")).over(down))
    dealt = rated.withColumn("running", running).withColumn(
        "copies", F.least(F.col("running") - F.coalesce(F.lag("running").over(down), F.lit(0.0)), cap * F.col("n"))
    )
    # One class per source takes the few copies that bring the sum closest to the target.
    missing = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(W.partitionBy("source"))
    more = F.greatest(-F.col("copies"), F.least(cap * F.col("n") - F.col("copies"), F.round(F.col("missing") / F.col("size"))))
    first = F.row_number().over(W.partitionBy("source").orderBy(F.abs(F.col("missing") - F.col("more") * F.col("size")), "size"))
    return (
        dealt.withColumn("missing", missing)
        .withColumn("more", more)
        .withColumn("copies", (F.col("copies") + F.when(first == 1, F.col("more")).otherwise(0)).cast("long"))
        .select("source", "size", "n", "copies")
    )


def mix_to_targets(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    cap: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Copies of every document that bring each source to its target.

    Returns ``(doc_id, source, size, source_size, target, copies, taken)``, one
    row per input row; ``taken`` is ``copies * size``.  Null is a source of its
    own.  Null, empty and blank texts have size zero: they take no words and get
    one copy.  Which documents of a size class get the extra copies follows a
    hash of the id, so reruns agree.  An empty table gives an empty result.
    """
    sized = materialize(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")))
    every_class = materialize(sized.groupBy("source", "size").agg(F.count("*").alias("n")))
    totals = every_class.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = materialize(source_targets(totals, weights, share, cap))
    classes = every_class.where("size > 0")
    blank = every_class.where("size = 0").withColumn("copies", F.col("n"))
    copies = whole_copies(materialize(tilt_rates(classes, targets, cap)), cap).unionByName(blank)

    def by_source(left: DataFrame, right: DataFrame, *also: str) -> DataFrame:
        right = right.withColumnsRenamed({c: f"_{c}" for c in ("source", *also)})
        on = left["source"].eqNullSafe(right["_source"])
        for c in also:
            on = on & (left[c] == right[f"_{c}"])
        return left.join(right, on, "left").drop("_source", *(f"_{c}" for c in also))

    # A size class may hold a third of all documents: it is ranked in slices of
    # the hash order, and each slice learns how many rows come before it.
    slices = F.ceil(F.col("n") / RANKED_TOGETHER)
    fraction = (F.xxhash64("doc_id") / F.lit(2.0**64)) + 0.5
    sliced = by_source(sized, copies, "size").withColumn("slice", F.floor(fraction * slices))
    counts = sliced.groupBy("source", "size", "slice").agg(F.count("*").alias("in_slice"))
    up = W.partitionBy("source", "size").orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    before = counts.select("source", "size", "slice", F.coalesce(F.sum("in_slice").over(up), F.lit(0)).alias("before"))
    rank = F.row_number().over(W.partitionBy("source", "size", "slice").orderBy(F.xxhash64("doc_id"), "doc_id"))
    ranked = by_source(sliced.withColumn("rank", rank), before, "size", "slice")
    extra = F.when(F.col("before") + F.col("rank") <= F.pmod("copies", "n"), 1).otherwise(0)
    whole = (F.floor(F.col("copies") / F.col("n")) + extra).cast("long")
    return by_source(ranked.select("doc_id", "source", "size", whole.alias("copies")), targets).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix: every row as often as :func:`mix_to_targets` says.

    ``mix_copy`` numbers the copies of a row; a column of that name from an earlier mix
    is replaced.  Rows that share an id all get the most copies that one of them has.
    """
    docs = docs.drop("mix_copy")
    id_col = options.get("id_col", "doc_id")
    copies = mix_to_targets(docs, **options).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[id_col].alias("row_id"))
    return (
        rows.join(copies, F.col("row_id").eqNullSafe(F.col("mixed_id")))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(0)))))
        .where("copies > 0")
        .select("row.*", F.col("copy").cast("int").alias("mix_copy"))
    )
