"""Personal data in texts: emails, IP addresses, payment cards and phone numbers.

Fixed forms find what is certain to be one of them. Identifiers written otherwise (a phone number
without its country code, "ann (at) example (dot) org", a mistyped card number) look like any other
number or word, but stand in the same places: after "call me on" or "my card number". So the certain
ones are the seeds of a bootstrap:

1. Every identifier, seed or merely possible, has cues: the word before it and the last two words.
2. A cue is as trustworthy as the share of all its occurrences in the corpus that a known identifier
   follows; few different ones are no evidence. A possible identifier is as credible as its best cue.
3. Credible identifiers make further cues trustworthy, so both are scored again, round by round.

Possible identifiers after a trustworthy cue are personal data too. All of this is built from Spark
SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.staging import staged, table

KINDS = ("email", "ip", "card", "phone")
#: An email's local part may start where the email before it ended; other matches start at the first character
#: that fits. Possessive repeats keep the search linear in the length of a text, and looking for a digit before
#: looking back keeps it short where there are few.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?=[0-9])(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?=[0-9])(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Whatever may be an identifier: numbers with marks between digits, and in texts that hold the marks of
#: MARKED also IPv6 addresses and emails with marks spelt out.
NUMBER = r"(?=[+(0-9])(?<![A-Za-z0-9])(?<![0-9][ ().-]{1,3})[+(]{0,2}[0-9](?:[ ().-]{0,3}+[0-9]){3,}+"
MARKED = r"@|[(\[]at[)\]]|:[0-9A-Fa-f]{0,4}:"
POSSIBLE = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@| ?[(\[]at[)\]] ?)[A-Za-z0-9-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]++)*+"
    rf"|(?<![A-Za-z0-9:])(?:[0-9A-Fa-f]{{0,4}}:){{3,7}}[0-9A-Fa-f]{{1,4}}(?![A-Za-z0-9:])|{NUMBER}"
)
CUE = r"(?:(?<!\p{L})(\p{L}++)\P{L}++)?(?<!\p{L})(\p{L}++)\P{L}*+\z"
CHUNK = 1_000


def running_totals(values: Column) -> Column:
    """Sums of an array's first 1, 2, 3 ... numbers, in chunks so that long arrays are soon done too."""
    none = F.array().cast("array<bigint>")

    def last(sums: Column) -> Column:
        return F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0))

    def with_chunk(done: Column, chunk: Column) -> Column:
        numbers = F.slice(values, (chunk * CHUNK + 1).cast("int"), F.lit(CHUNK))
        sums = F.aggregate(numbers, none, lambda a, x: F.array_append(a, last(a) + x))
        return F.concat(done, F.transform(sums, lambda x: x + last(done)))

    return F.aggregate(F.sequence(F.lit(0), F.floor(F.size(values) / CHUNK).cast("int")), none, with_chunk)


def n_digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


def passes_luhn(value: Column) -> Column:
    """Is the last digit the Luhn check digit of the others?"""
    digits = F.filter(F.split(F.reverse(value), ""), lambda c: c.between("0", "9"))
    doubled = F.transform(digits, lambda c, i: c.cast("int") * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + x - F.when(x > 9, 9).otherwise(0)) % 10 == 0


VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    "card": lambda v: n_digits(v).between(12, 19) & passes_luhn(v),
    "phone": lambda v: n_digits(v).between(9, 15),
}


def with_matches(rows: DataFrame, name: str, pattern: str, where: Column) -> DataFrame:
    """``rows`` with an array ``name`` of the matches in ``text``: ``value``, ``end`` and the text ``before`` each.

    Matches are leftmost and don't overlap; ends count code points. Only texts ``where`` a match can be are searched.
    """
    none = F.array().cast("array<string>")
    gaps = F.slice(F.split("text", pattern, -1), F.lit(1), F.size("values"))
    return (
        rows.withColumn("values", F.when(where, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).otherwise(none))
        .withColumn("gaps", F.when(F.size("values") > 0, gaps).otherwise(none))
        .withColumn("reach", F.zip_with("gaps", "values", lambda gap, v: F.length(gap) + F.length(v)))
        .withColumn("ends", running_totals(F.col("reach")))
        .withColumn(name, F.arrays_zip(F.col("values").alias("value"), F.col("ends").alias("end"), F.col("gaps").alias("before")))
        .drop("values", "gaps", "reach", "ends")
    )


def certain_spans(kind: str) -> Column:
    """``start, kind, end`` of the valid matches of a kind; kinds as their numbers in ``KINDS``."""
    valid = F.filter(kind, lambda m: VALID[kind](m.value))
    return F.transform(
        valid, lambda m: F.struct((m.end - F.length(m.value)).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m.end.alias("end"))
    )


def possible_kinds(value: Column) -> Column:
    """``kind, seed`` of whatever a match of ``POSSIBLE`` may be: the certain kind, or all that it looks like."""
    certain = [
        (value.rlike("^[^@ ]++@[A-Za-z0-9-]++(?:[.][A-Za-z0-9-]++)++$"), "email"),
        (value.rlike(f"^{IP}$") & VALID["ip"](value), "ip"),
        (value.rlike(f"^{PHONE}$") & VALID["phone"](value), "phone"),
        (value.rlike("^[0-9](?:[ -]?[0-9])++$") & VALID["card"](value), "card"),
    ]
    looks = {
        "email": value.rlike("[@\\[(]") & value.rlike("[A-Za-z]"),
        "ip": value.contains(":"),
        "card": ~value.rlike("[A-Za-z:]") & n_digits(value).between(12, 19),
        "phone": ~value.rlike("[A-Za-z:]") & n_digits(value).between(7, 15),
    }
    seed = F.coalesce(*[F.when(is_kind, KINDS.index(kind)) for is_kind, kind in certain])
    other = F.array_compact(F.array(*[F.when(fits, KINDS.index(kind)) for kind, fits in looks.items()]))
    return F.when(seed.isNotNull(), F.array(F.struct(seed.alias("kind"), F.lit(True).alias("seed")))).otherwise(
        F.transform(other, lambda k: F.struct(k.alias("kind"), F.lit(False).alias("seed")))
    )


def cues(before: Column) -> Column:
    """The last word and the last two words of a text, words being runs of letters."""
    near = F.lower(F.right(before, F.lit(200)))
    one, two = F.regexp_extract(near, CUE, 2), F.regexp_extract(near, CUE, 1)
    return F.array_compact(F.array(F.when(one != "", one), F.when(two != "", F.concat(two, F.lit(" "), one))))


def identifiers(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` its ``row`` number, the ``certain`` spans, and the ``possible`` identifiers with cues."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = F.col("text").rlike(MARKED)
    for name, pattern, where in (
        ("email", EMAIL, F.col("text").contains("@")), ("ip", IP, F.lit(True)), ("card", CARD, F.lit(True)),
        ("phone", PHONE, F.col("text").contains("+")), ("marked", POSSIBLE, marked), ("numbers", NUMBER, ~marked),
    ):
        rows = with_matches(rows, name, pattern, where)
    possible = F.transform(F.concat("marked", "numbers"), lambda m: F.struct(m.value.alias("value"), m.end.alias("end"), cues(m.before).alias("cues")))
    possible = F.filter(possible, lambda m: F.size(m.cues) > 0)
    return rows.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        *[F.size(certain_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sort_array(F.concat(*[certain_spans(kind) for kind in KINDS])).alias("certain"), possible.alias("possible"),
    )


def cue_totals(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``cue, total``: how often the words of each cue in ``wanted`` stand in all texts."""
    words = F.filter(F.split(F.lower("text"), r"\P{L}+"), lambda w: w != "")
    hashes = F.transform("words", lambda w, i: F.array(F.xxhash64(w), F.xxhash64(F.concat(w, F.lit(" "), F.get("words", i + 1)))))
    said = docs.select(words.alias("words")).select(F.explode(F.flatten(hashes)).alias("said"))
    return said.join(wanted.select("cue", F.xxhash64("cue").alias("said")), "said").groupBy("cue").agg(F.count("*").alias("total"))


def uses_of(found: DataFrame) -> DataFrame:
    """One row per possible identifier, kind it may be, and cue: ``row, start, end, instance, kind, seed, cue``."""
    each = found.select("row", F.explode("possible").alias("m")).select("row", "m.*")
    instance = F.xxhash64(F.lower(F.regexp_replace("value", "[ ().-]+", "")))
    return each.select("*", F.explode(possible_kinds(F.col("value"))).alias("k")).select(
        "row", (F.col("end") - F.length("value")).alias("start"), "end", instance.alias("instance"), "k.kind", "k.seed",
        F.explode("cues").alias("cue"),
    )


def trusted_cues(docs: DataFrame, found: DataFrame, least: float, known: int, rounds: int) -> DataFrame:
    """``kind, cue, trust`` of the cues that a credible identifier of the kind follows in a share of ``least`` or more.

    Seeds have credit 1, others that of their most trusted cue. A cue needs ``known`` different credible
    identifiers, so copies of a text don't count as evidence.
    """
    links = staged(
        uses_of(found).groupBy("kind", "cue", "instance").agg(F.count("*").alias("uses"), F.max("seed").alias("seed")), "cue-links"
    )
    common = links.groupBy("kind", "cue").agg(F.count("*").alias("followers"), F.sum("uses").alias("followed"))
    common = staged(common.where(F.col("followers") >= known), "common-cues")
    # Most cues are ordinary words; even if all that follows them were credible, they'd stay below the limit.
    able = common.join(cue_totals(docs, common.select("cue").distinct()), "cue").where(F.col("followed") >= least * (F.col("total") + 1))
    credit = F.col("seed").cast("double")
    graph = staged(links.join(able.select("kind", "cue", "total"), ["kind", "cue"]).withColumn("credit", credit), "cue-graph")
    for _ in range(rounds):
        share = F.sum(F.col("uses") * F.col("credit")) / (F.first("total") + 1)
        scored = graph.groupBy("kind", "cue").agg(share.alias("trust"), F.count_if(F.col("credit") >= least).alias("n"))
        trust = staged(scored.where((F.col("n") >= known) & (F.col("trust") >= least)).select("kind", "cue", "trust"), "trusted-cues")
        best = graph.join(trust, ["kind", "cue"]).groupBy("kind", "instance").agg(F.max("trust").alias("best"))
        credit = F.when(F.col("seed"), 1.0).otherwise(F.coalesce("best", F.lit(0.0)))
        graph = staged(graph.join(best, ["kind", "instance"], "left").withColumn("credit", credit).drop("best"), "cue-graph")
    return trust


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.lit(list(KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")


def find_personal_data(docs: DataFrame, least: float = 0.8, known: int = 4, rounds: int = 3) -> DataFrame:
    """Where personal data lies in each text of ``docs`` (``doc_id, text``).

    Returns ``doc_id``, the number of certain emails, IP addresses, cards and phone numbers (``n_email``,
    ``n_ip``, ``n_card``, ``n_phone``), and as arrays of ``start, kind, end`` the ``certain`` spans and all
    ``spans``, those found by their cues included. Positions count code points, ends are exclusive.

    A cue is trusted if a credible identifier follows at least ``least`` of its occurrences, and ``known``
    different ones do. A null or empty text has no spans. Each row gives a row, repeated ones and those without
    an id too; other columns are ignored.
    """
    found = staged(identifiers(docs), "identifiers")
    trust = trusted_cues(docs, found, least, known, rounds)
    added = uses_of(found).where("not seed").join(trust, ["kind", "cue"]).groupBy("row").agg(
        F.collect_set(F.struct("start", "kind", "end")).alias("added")
    )
    spans = F.when(F.col("added").isNull(), F.col("certain")).otherwise(F.sort_array(F.concat("certain", "added")))
    return found.join(added, "row", "left").select("doc_id", *[f"n_{kind}" for kind in KINDS], "certain", spans.alias("spans"))


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: how much of each kind is certain, a digest of its places, and all places."""
    return find_personal_data(table(spark, data_dir, "documents")).select(
        "doc_id", *[f"n_{kind}" for kind in KINDS], F.sha2(listed(F.col("certain")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), (F.size("spans") - F.size("certain")).alias("n_by_cue"),
    )
