"""Mixing sources to target sizes by entropy balancing.

Every document gets a rate, how often the mix takes it on average. Among all rates that
give each source its target number of words, entropy balancing picks those closest to
treating all words alike: a document's entropy counts as often as it has words. The rates
have the form

    rate = limit / (1 + exp(-(usual + tilt))),

where ``usual`` stands for the rate of a document in a mix without targets, and each source
has a tilt, zero if its target is met without one. So documents of every length are taken
equally often within a source, and a source that must shrink keeps its long texts in
proportion. The tilts solve a convex dual problem by Newton's method. Rates are then rounded
to whole copies so that each source meets its target closely.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.staging import staged, table
from ledgerflow.llm.words import word_count

#: Columns that a mix adds.
MADE = ("source_size", "target", "copies")
CELL_DOCS = 5_000


def source_targets(cells: DataFrame, weights: tuple[int, ...], share: float, limit: float) -> DataFrame:
    """``source, source_size, target``: the words each source should give.

    ``cells`` is a histogram ``source, size, n``. Sources in code point order, null last, weigh
    ``weights`` in turn and share ``share`` of all words. No target exceeds ``limit`` times its
    source's size; what is above goes to the others by weight.
    """
    sources = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    # These windows run over one row per source.
    turn = (F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    # Sources reach their limit in the order of limit to weight. The level is what a unit of weight gets
    # once all sources before have reached it. It rises as long as those are rightly full, then falls.
    weighed = weighed.withColumn("most", F.col("source_size") * limit).withColumn("fills_at", F.col("most") / F.col("weight"))
    order = Window.orderBy("fills_at", F.col("source").isNull(), "source")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(after)
    leveled = weighed.withColumn("level", level)
    target = F.least(F.col("most"), F.max("level").over(everything) * F.col("weight"))
    return leveled.select("source", "source_size", target.cast("double").alias("target"))


def rate(share: float, limit: float) -> Column:
    """Copies to take of a document on average; an infinite tilt takes all documents ``limit`` times."""
    usual = math.log(share / (limit - share)) if share < limit else 0.0  # else every source is at its limit
    return limit / (1 + F.exp(-(usual + F.col("tilt"))))


def balance(targets: DataFrame, share: float, limit: float, tolerance: float = 1e-5) -> DataFrame:
    """The solution of the dual problem: ``of_source, tilt`` per source with words.

    A Newton step that leaves the interval known to hold the solution is replaced by halving that
    interval, so the iterations always end.
    """
    full = F.col("part") > 1 - tolerance
    none = F.lit(None).cast("double")
    current = staged(
        targets.where("source_size > 0 and target > 0")
        .select(F.col("source").alias("of_source"), (F.col("target") / F.col("source_size") / limit).alias("part"))
        .withColumns({"tilt": F.when(full, float("inf")).otherwise(0.0), "low": none, "high": none}),
        "mix-tilts",
    )
    taken = rate(share, limit) / limit
    # Gradient and curvature of a source are these times its words, which cancel out in the step.
    gap, slope = F.col("part") - taken, taken * (1 - taken)
    longest = 2 + 2 * F.abs("tilt")
    newton = F.col("tilt") + F.greatest(-longest, F.least(longest, F.col("gap") / F.greatest("slope", F.lit(1e-12))))
    outside = F.coalesce(newton <= F.col("low"), F.lit(False)) | F.coalesce(newton >= F.col("high"), F.lit(False))
    # A small part is met as closely, in proportion, as a large one.
    met = F.abs("gap") < tolerance * F.col("part")
    solved = current.where(full)
    current = current.where(~full)
    while True:
        bounded = current.withColumns({"gap": gap, "slope": slope}).withColumns(
            {
                "low": F.when(F.col("gap") > 0, F.col("tilt")).otherwise(F.col("low")),
                "high": F.when(F.col("gap") > 0, F.col("high")).otherwise(F.col("tilt")),
            }
        )
        tilt = F.when(met, F.col("tilt")).when(outside, (F.col("low") + F.col("high")) / 2).otherwise(newton)
        stepped = staged(bounded.withColumns({"met": met, "tilt": tilt}), "mix-tilts")
        current = stepped.select(*current.columns)
        if stepped.where("not met").isEmpty():
            return current.unionByName(solved).select("of_source", "tilt")


def cell_copies(cells: DataFrame, targets: DataFrame, limit: int) -> DataFrame:
    """Whole copies to take from each cell ``source, size, slice, n, rate``: adds ``copies``.

    Within a source, from the largest size down, rounding errors are carried on to the next cell; what
    the source's words then lack or exceed is settled with smaller documents.
    """
    order = Window.partitionBy("source").orderBy(F.desc("size"), "slice")
    due = F.round(F.sum(F.round(F.col("n") * F.col("rate"), 6)).over(order))
    copies = (due - F.coalesce(F.lag("due").over(order), F.lit(0.0))).cast("long")
    rounded = cells.withColumn("due", due).withColumn(
        "copies", F.greatest(F.lit(0), F.least(F.col("n") * limit, copies))
    )
    for _ in range(3):
        rounded = settle(rounded, targets, limit)
    return rounded.select("source", "size", "slice", "n", "copies")


def settle(cells: DataFrame, targets: DataFrame, limit: int) -> DataFrame:
    """``cells`` with copies added or taken away so that each source's words come closer to its target.

    The words missing or left over are made up from the largest documents that are not larger than
    them, so what remains is less than one of these documents.
    """
    taken = cells.groupBy(F.col("source").alias("of_source")).agg(F.sum(F.col("copies") * F.col("size")).alias("taken"))
    gaps = targets.join(taken, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "of_source", (F.round("target") - F.col("taken")).cast("long").alias("gap")
    )
    joined = cells.join(gaps, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    usable = (F.col("size") > 0) & (F.col("size") <= F.abs("gap"))
    room = F.when(usable, F.when(F.col("gap") > 0, F.col("n") * limit - F.col("copies")).otherwise(F.col("copies"))).otherwise(0)
    before = Window.partitionBy("source").orderBy(F.desc("size"), "slice").rowsBetween(Window.unboundedPreceding, -1)
    left = F.abs("gap") - F.coalesce(F.sum(F.col("room") * F.col("size")).over(before), F.lit(0))
    change = F.greatest(F.lit(0), F.least(F.col("room"), F.floor(F.col("left") / F.greatest("size", F.lit(1)))))
    return (
        joined.withColumn("room", room).withColumn("left", left)
        .withColumn("copies", (F.col("copies") + F.signum("gap") * change).cast("long"))
        .drop("room", "left", "gap")
    )


def mix(
    docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, limit: int = 2
) -> DataFrame:
    """``docs`` (with ``doc_id``, ``source``, ``size`` and ``text_key``) and how many copies the mix takes of each.

    Adds ``source_size``, ``target`` and ``copies``, from 0 to ``limit``. Reruns agree. Documents
    of one source and size are told apart by a hash of id and text; identical rows are taken
    as often as each other but for one copy. A null source is a source; documents without words are
    not taken; null ids and further columns are kept, but for earlier ones of the added names; no rows
    give no rows.
    """
    sized = docs.select("source", "size", "doc_id", "text_key")
    cells = staged(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "mix-sizes")
    targets = staged(source_targets(cells, weights, share, limit), "mix-targets")
    solved = staged(balance(targets, share, limit), "mix-rates")
    # Cells of very many documents are cut into slices, so that no task ranks more than a slice.
    slices = F.ceil(F.col("n") / CELL_DOCS)
    rated = cells.join(solved, F.col("source").eqNullSafe(F.col("of_source")), "left").select(
        F.col("source").alias("of_source"), F.col("size").alias("of_size"), slices.alias("slices"),
        F.when(F.col("size") > 0, F.coalesce(rate(share, limit), F.lit(0.0))).otherwise(0.0).alias("rate"),
    )
    same_cell = F.col("source").eqNullSafe(F.col("of_source")) & (F.col("size") == F.col("of_size"))
    spread = F.xxhash64("doc_id", "text_key")

    def sliced(rows: DataFrame) -> DataFrame:
        return rows.join(rated, same_cell).withColumn("slice", F.pmod(spread, F.col("slices"))).drop("of_source", "of_size")

    counted = sliced(sized).groupBy("source", "size", "slice").agg(F.count("*").alias("n"), F.max("rate").alias("rate"))
    quotas = staged(cell_copies(staged(counted, "mix-cells"), targets, limit), "mix-quotas").select(
        F.col("source").alias("of_source"), F.col("size").alias("of_size"), F.col("slice").alias("of_slice"),
        F.col("n").alias("cell_docs"), F.col("copies").alias("cell_copies"),
    )
    per_source = targets.select(F.col("source").alias("_source"), "source_size", "target")
    place = F.row_number().over(Window.partitionBy("source", "size", "slice").orderBy(spread, "doc_id", "text_key"))
    whole = F.floor(F.col("cell_copies") / F.col("cell_docs"))
    copies = whole + (place <= F.col("cell_copies") - whole * F.col("cell_docs")).cast("long")
    return (
        sliced(docs.drop(*MADE))
        .join(quotas, same_cell & (F.col("slice") == F.col("of_slice")))
        .join(per_source, F.col("source").eqNullSafe(F.col("_source")))
        .select(*[F.col(c) for c in docs.columns if c not in MADE], "source_size", "target", copies.alias("copies"))
    )


def sized_documents(docs: DataFrame) -> DataFrame:
    return docs.withColumn("size", word_count(F.col("text"))).withColumn("text_key", F.xxhash64("text"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    docs = staged(sized_documents(table(spark, data_dir, "documents")).select("doc_id", "source", "size", "text_key"), "sizes")
    return mix(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )
