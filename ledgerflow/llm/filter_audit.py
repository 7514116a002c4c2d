"""What each text filter removes, on its own and in every order of applying them.

Five filters fail a text for a condition of its own:

* A: fewer than 50 words;
* B: distinct words are under 65% of all words;
* C: capitals A to Z are over 5% of all characters;
* D: one of the characters ``#$%&*|`` occurs;
* E: a row with a smaller ``doc_id`` has the same text.

How much a filter removes depends on those applied before it. A set of filters, a coalition, always
removes the same documents, though, so the removals of all 32 coalitions are tabulated once, and the
step of an order is the difference of two of them. The fair share of a filter, its Shapley value, is
the exact solution of a least-squares problem over the coalitions: additive shares that come closest
to all removals, weighted by the Shapley kernel, and sum to what all filters remove together. The
problem is linear in the removals, so it is solved once, in rationals, for all parts of a corpus.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.staging import staged, table
from ledgerflow.llm.words import word_list

FILTERS = "ABCDE"
ALL = 2 ** len(FILTERS) - 1
COPY = 2 ** FILTERS.index("E")


def text_failures(text: Column) -> Column:
    """The filters A to D that a text fails, as a sum of 1, 2, 4 and 8."""
    words = word_list(text)
    n, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    fails = [n < 50, 100 * distinct < 65 * n, 100 * capitals > 5 * F.length(text), text.rlike("[#$%&*|]")]
    return sum((F.when(fail, 2**i).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))


def judged_texts(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """One narrow row per document: its part, text digest, failed filters A to D and labels."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.sha2(text, 256).alias("digest"), text_failures(text).alias("fails"),
    )
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("of_doc")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    return rows.join(known, F.col("doc_id") == F.col("of_doc"), "left").select(
        "doc_id", "part", "digest", "fails", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")]
    )


def failure_counts(judged: DataFrame) -> DataFrame:
    """``part, fails`` (now with filter E), and how many ``docs``, ``good`` and ``toxic`` ones fail just these.

    All documents count as copies at first; then the first document of each text is moved to
    the originals. So a text's copies meet as one partial row per task, however many there are.
    """
    first = judged.groupBy("digest").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "part", "fails", "good", "toxic")).alias("x")
    ).select("x.part", "x.fails", "x.good", "x.toxic")
    measures = [F.count("*").alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")]
    everyone = judged.groupBy("part", "fails").agg(*measures)
    originals = first.groupBy("part", "fails").agg(*measures)
    moved = originals.select("part", (F.col("fails") + COPY).alias("fails"), *[(-F.col(c)).alias(c) for c in ("docs", "good", "toxic")])
    copies = everyone.withColumn("fails", F.col("fails") + COPY)
    return copies.unionByName(moved).unionByName(originals).groupBy("part", "fails").agg(
        *[F.sum(c).alias(c) for c in ("docs", "good", "toxic")]
    )


def removals(counts: DataFrame) -> DataFrame:
    """Per part the number of its documents, and arrays of what each coalition 0 to 31 removes."""
    hit = (F.col("fails").bitwiseAND(F.col("coalition")) != 0).cast("long")
    tabulated = (
        counts.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(ALL))))
        .groupBy("part", "coalition")
        .agg(F.sum("docs").alias("all_docs"), *[F.sum(F.col(c) * hit).alias(c) for c in ("docs", "good", "toxic")])
    )
    ordered = F.sort_array(F.collect_list(F.struct("coalition", "docs", "good", "toxic")))
    return tabulated.groupBy("part").agg(F.first("all_docs").alias("all_docs"), ordered.alias("x")).select(
        "part", "all_docs", "x.docs", "x.good", "x.toxic"
    )


def solve(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """The exact solution X of ``matrix`` X = ``right``, by elimination with row exchange."""
    rows = [a + b for a, b in zip(matrix, right)]
    n = len(rows)
    for i in range(n):
        pivot = next(r for r in range(i, n) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[n:] for row in rows]


def share_weights(n: int = len(FILTERS)) -> list[list[Fraction]]:
    """For each of n filters the weight of every coalition's removals in its Shapley value.

    Shares s minimise the sum over coalitions C of k(C) * (removed(C) - sum of s in C)^2, for the
    Shapley kernel k, under the condition that they sum to what all filters remove. The normal
    equations with a multiplier for the condition are solved for each coalition's unit vector.
    """
    whole = 2**n - 1
    kernel = {
        c: Fraction(n - 1, comb(n, size) * size * (n - size)) for c in range(1, whole) for size in [c.bit_count()]
    }
    inside = [[c >> i & 1 for i in range(n)] for c in range(whole + 1)]
    matrix = [
        [sum((k * inside[c][i] * inside[c][j] for c, k in kernel.items()), Fraction(0)) for j in range(n)] + [Fraction(1)]
        for i in range(n)
    ] + [[Fraction(1)] * n + [Fraction(0)]]
    right = [[kernel.get(c, Fraction(0)) * inside[c][i] for c in range(whole + 1)] for i in range(n)]
    right.append([Fraction(int(c == whole)) for c in range(whole + 1)])
    return solve(matrix, right)[:n]


def filter_steps(tabulated: DataFrame) -> DataFrame:
    """Every step of every order for each part of ``removals``: 600 rows a part."""
    orders = factorial(len(FILTERS))
    # Summed over all orders a share is whole, as each order removes whole documents.
    weights = F.array(*[F.array(*[F.lit(int(w * orders)) for w in row]) for row in share_weights()])
    shares = F.transform(
        weights, lambda row: F.aggregate(F.zip_with("docs", row, lambda d, w: d * w), F.lit(0).cast("long"), lambda a, x: a + x)
    )
    places = F.transform(F.split("filter_order", ""), lambda letter: F.ascii(letter) - ord(FILTERS[0]))
    bits = F.lit([2**i for i in range(len(FILTERS))])
    before = F.aggregate(F.slice("places", F.lit(1), F.col("step") - 1), F.lit(0), lambda a, i: a + F.get(bits, i))
    steps = (
        tabulated.withColumn("shares", shares)
        .withColumn("filter_order", F.explode(F.lit(["".join(p) for p in permutations(FILTERS)])))
        .withColumn("places", places)
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
        .withColumn("own", F.get("places", F.col("step") - 1))
        .withColumn("bit", F.get(bits, F.col("own")))
        .withColumn("before", before)
    )
    after = F.col("before") + F.col("bit")

    def gained(column: str) -> Column:
        return F.get(column, after) - F.get(column, F.col("before"))

    return steps.select(
        "part", "filter_order", "step",
        (F.col("all_docs") - F.get("docs", after)).alias("kept"),
        gained("docs").alias("removed"),
        (F.get("docs", F.col("bit")) - gained("docs")).alias("redundant"),
        (F.get("docs", F.lit(ALL)) - F.get("docs", ALL - F.col("bit"))).alias("unique_fails"),
        gained("good").alias("good_lost"),
        gained("toxic").alias("toxic_lost"),
        F.get("shares", F.col("own")).alias("shapley"),
    )


def audit(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """What each step of each of the 120 orders does to the documents of each part.

    ``docs`` has ``doc_id``, ``text`` and the column that ``part`` names; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``. Returns per part, ``filter_order`` and ``step`` the documents ``kept``
    after it, ``removed`` by it, ``redundant`` (they fail its filter but went before), ``unique_fails``
    (they fail this filter only), ``good_lost`` and ``toxic_lost`` (removed ones labelled so), and
    ``shapley``, the filter's removals summed over all orders.

    A null text is empty and a null part is the part ''. Of rows that share text and id, one is the
    original. Rows without an id have no labels and are copies of any row with the same text. Of several
    labels of an id, one is enough. Other columns are ignored, and no documents give no rows.
    """
    return filter_steps(removals(failure_counts(staged(judged_texts(docs, labels, part), "judged-texts"))))


def audited_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's documents kept and removed at every step of every order of the five filters."""
    return audit(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
