"""Quality rules whose cutoffs are certified on labelled documents.

Fixed base rules reject texts that are too short or mostly repeat themselves. For the
rest, five measures of junk (symbols, capitals, repeated phrases, repeated lines, a small
vocabulary) share one scale: how many standard deviations a text lies above good texts,
at its worst measure. A text is rejected above a cutoff on that scale, chosen per language:

1. Half of the labelled documents, the tuning half, give the scale and tell how well each
   cutoff of a ladder separates good from bad.
2. On the other half, the holdout, an exact binomial test asks of each cutoff, from the
   loosest down, whether it rejects at most ``max_loss`` of the good documents. Testing in
   this order, up to the first failure, needs no correction between cutoffs; between
   languages the error is shared out equally (Bonferroni).
3. Of the certified cutoffs the one that separated best on the tuning half is used. A
   language without a certified cutoff rejects nothing beyond the base rules.

So with probability 1 - ``error``, no language loses more than ``max_loss`` of its good texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.staging import staged, table
from ledgerflow.llm.words import word_list

MEASURES = ("symbols", "capitals", "phrases", "lines", "vocabulary")
#: Standard deviations above the mean of good texts, from the strictest cutoff to the loosest.
LADDER = (3, 4, 5, 6, 8, 10, 12, 16, 20, 24, 32, 48, 64, 96)


def count_measures(docs: DataFrame) -> DataFrame:
    """``doc_id, lang`` and the counts behind the rules for each row of ``docs``.

    A null text has no words; a null language is a language of its own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), text.alias("text"), word_list(text).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike("[^ \\t-\\r]"))
    windows = F.transform(
        "words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))
    )
    rows = rows.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", "[ \\t-\\r]+", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.length("text") - F.length(F.regexp_replace("text", "\\p{Lu}+", ""))).cast("long").alias("n_capitals"),
        F.size(F.array_distinct("words")).alias("n_distinct"),
        lines.alias("lines"),
        F.slice(windows, 1, F.greatest(F.size("words") - 2, F.lit(0))).alias("windows"),
    )
    # Only texts that repeat a window need its places.
    places = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    rows = rows.withColumn("places", places).withColumn("n_lines", F.size("lines"))
    repeated = F.filter(
        "places",
        lambda p, k: (p.h == F.get("places", k + 1).h) | (F.coalesce(p.h == F.get("places", k - 1).h, F.lit(False))),
    )
    starts = F.sort_array(F.transform(repeated, lambda p: p.i))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
        lambda a, i: F.struct((a.words + F.least(F.lit(3), i - a.last)).alias("words"), i.alias("last")),
        lambda a: a.words,
    )
    return rows.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_capitals", "n_distinct", "n_lines",
        (F.col("n_lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def with_shares(counts: DataFrame) -> DataFrame:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return counts.withColumns(
        {
            "symbols": F.col("n_symbols") / chars,
            "capitals": F.col("n_capitals") / chars,
            "phrases": F.col("n_repeat_words") / words,
            "lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            "vocabulary": 1 - F.col("n_distinct") / words,
        }
    )


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X of a binomial distribution with n trials, for k up to n * p; else 1."""
    odds = p / (1 - p)
    first = F.exp(n * F.log(F.lit(1 - p)))
    term = F.aggregate(
        F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>")),
        F.struct((n * F.log(F.lit(1 - p))).alias("log_term"), first.alias("total")),
        lambda a, i: F.struct(
            (a.log_term + F.log((n - i + 1) / i * odds)).alias("log_term"),
            (a.total + F.exp(a.log_term + F.log((n - i + 1) / i * odds))).alias("total"),
        ),
        lambda a: a.total,
    )
    return F.when(k <= n * p, term).otherwise(F.lit(1.0))


def certified_cutoffs(shares: DataFrame, labels: DataFrame, max_loss: float, error: float) -> tuple[DataFrame, dict]:
    """Per language the chosen cutoff (``lang, cutoff``), and each measure's mean and deviation."""
    one = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("good"))
    rated = staged(
        shares.where(~base_failed()).join(one, "doc_id").withColumn("tuning", F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0),
        "rated-texts",
    )
    stats = rated.where("tuning and good = 1").agg(
        *[F.avg(m).alias(f"{m}_mean") for m in MEASURES], *[F.stddev_pop(m).alias(f"{m}_dev") for m in MEASURES]
    ).first()
    # A deviation of at least one in a hundred keeps measures that good texts never show from being all or nothing.
    scale = {m: (round(stats[f"{m}_mean"] or 0.0, 6), max(round(stats[f"{m}_dev"] or 0.0, 6), 0.01)) for m in MEASURES}
    steps = F.explode(F.array(*[F.lit(float(c)) for c in LADDER]))
    # The strictest cutoffs that a text is above reject it; the highest of them tells them all.
    above = F.coalesce(F.array_max(F.filter(F.lit([float(c) for c in LADDER]), lambda c: F.col("severity") > c)), F.lit(0.0))
    rejected = F.col("above") >= F.col("cutoff")

    ladder = (
        rated.withColumn("severity", severity(scale)).groupBy("lang", "tuning", "good", above.alias("above"))
        .count().withColumn("cutoff", steps)
        .groupBy("lang", "cutoff")
        .agg(
            *[
                F.coalesce(F.sum(F.when(where, F.col("count"))), F.lit(0)).alias(name)
                for name, where in {
                    "held": ~F.col("tuning") & (F.col("good") == 1),
                    "lost": ~F.col("tuning") & (F.col("good") == 1) & rejected,
                    "tuned_good": F.col("tuning") & (F.col("good") == 1),
                    "tuned_lost": F.col("tuning") & (F.col("good") == 1) & rejected,
                    "tuned_bad": F.col("tuning") & (F.col("good") == 0),
                    "tuned_caught": F.col("tuning") & (F.col("good") == 0) & rejected,
                }.items()
            ]
        )
    )
    languages = max(1, rated.select("lang").distinct().count())
    passed = F.col("held") > 0
    passed &= binomial_tail(F.col("lost"), F.col("held"), max_loss) <= error / languages
    looser = Window.partitionBy("lang").orderBy(F.desc("cutoff"))
    gain = F.col("tuned_caught") / F.greatest("tuned_bad", F.lit(1)) - F.col("tuned_lost") / F.greatest("tuned_good", F.lit(1))
    chosen = (
        ladder.withColumn("certified", F.min(passed).over(looser))
        .where("certified")
        .groupBy("lang").agg(F.max_by("cutoff", F.struct(F.round(gain, 6), "cutoff")).alias("cutoff"))
    )
    return chosen, scale


def severity(scale: dict) -> Column:
    """How far a text lies above good ones, in standard deviations, at its worst measure."""
    return F.greatest(*[(F.col(m) - mean) / dev for m, (mean, dev) in scale.items()])


def judge(docs: DataFrame, labels: DataFrame, max_loss: float = 0.02, error: float = 0.05) -> DataFrame:
    """The counts, ``base_failed`` and ``kept`` for each row of ``docs`` (``doc_id, text, lang``).

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); of several labels of an id the worst
    counts, and null labels none. Without labels only the base rules reject. Repeated rows and null ids
    each give a row; other columns are ignored.
    """
    shares = with_shares(staged(count_measures(docs), "text-counts"))
    chosen, scale = certified_cutoffs(shares, labels, max_loss, error)
    judged = shares.join(staged(chosen, "cutoffs"), "lang", "left").withColumn("severity", severity(scale))
    return judged.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"),
        (~base_failed() & ~F.coalesce(F.col("severity") > F.col("cutoff"), F.lit(False))).alias("kept"),
        "severity", "cutoff",
    )


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its counts and whether the quality rules keep it."""
    return judge(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
