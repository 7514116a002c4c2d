"""Personal data against Python's regular expressions, and identifiers that only their cues give away.

All names, addresses and numbers are made up for the test.
"""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import personal_data

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        total = sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def brute_force(text):
    found = [
        (m.start(), i, m.end())
        for i, (kind, pattern) in enumerate(KINDS.items())
        for m in re.finditer(pattern, text or "")
        if valid(kind, m.group())
    ]
    return sorted(found)


def spans(row):
    return [tuple(s) for s in row]


ODD_TEXTS = [
    None, "", " \n ", "a@b.cc_d@e.f", "a@b.c.@d.e@g.h", "x@y", "1.2.3.4.5.6.7.8", "001.2.3.256 0255.1.1.1", "4111 1111-1111 1111",
    "5 4111111111111111", "4111  111111111111", "+49 (30) 123456-78.", "+1 2", "++123456789 +1234567890123456", "é𝄞 a@b.c 日本 +123456789é",
    "9" * 50_000, "a" * 50_000, "1 " * 3_000, "1.2.3.4 " * 2_500, "٣٤ 4111111111111111", "a@b.c\r\n1.2.3.4\x1c",
]


def test_certain_spans_equal_plain_expressions(spark):
    rng = random.Random(2)
    pieces = ["+49", " ", "-", ".", "(", "4111111111111111", "7", "255", "1.2.3", "@", "a.b", "é", "  ", "_x", "+", "12345678"]
    texts = ODD_TEXTS + ["".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(400)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(frame).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        want = brute_force(text)
        assert spans(found[i].certain) == want, repr(text[:100])
        assert [found[i][f"n_{k}"] for k in KINDS] == [sum(k == s[1] for s in want) for k in range(4)]


@pytest.fixture(scope="module")
def letters():
    """Texts whose phone numbers mostly follow "call me on"; "my mobile" only precedes numbers without a country code."""
    rng, out = random.Random(3), []
    for _ in range(40):
        out.append(f"Please call me on +49 30 {rng.randrange(10**6, 10**7)} today, we sold {rng.randrange(10**7, 10**8)} units.")
    local = [f"030 {rng.randrange(10**6, 10**7)}" for _ in range(6)]
    out += [f"You can call me on {n} instead." for n in local] + [f"This is my mobile {n}, thanks." for n in local]
    out += ["This is my mobile 0171 5550123."] + [f"We sold {rng.randrange(10**7, 10**8)} units of it." for _ in range(30)]
    return out


def test_cues_give_identifiers_away(spark, letters):
    frame = spark.createDataFrame(list(enumerate(letters)), "doc_id long, text string")
    for row in personal_data.find_personal_data(frame, least=0.6).collect():
        text, places = letters[row.doc_id], spans(row.spans)
        numbers = [text[a:b] for a, _, b in places]
        if "units" in text:
            assert numbers == re.findall(r"\+49 30 \d+", text)
        else:  # a number without country code, after a cue learnt in the first round or through its numbers
            assert numbers == re.findall(r"0\d+ \d+", text) and places[0][1] == 3


def test_copies_are_no_evidence(spark, letters):
    copies = [(i, "My order number +49 30 5550100 and my order number 55501234.") for i in range(50)]
    rows = personal_data.find_personal_data(spark.createDataFrame(copies, "doc_id long, text string")).collect()
    assert all(spans(r.spans) == spans(r.certain) and len(r.spans) == 1 for r in rows)


@pytest.mark.parametrize("long", ["1" * 50_000, "1-" * 30_000 + "1", "a@b" + ".c" * 50_000])
def test_endless_identifiers_after_a_cue(spark, long):
    row = personal_data.find_personal_data(spark.createDataFrame([(1, f"call me on {long}")], "doc_id long, text string")).first()
    assert spans(row.spans) == spans(row.certain) == brute_force(f"call me on {long}")


def test_empty_table(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_running_totals_of_long_arrays(spark):
    numbers = spark.range(1).select(F.sequence(F.lit(1), F.lit(4_321)).alias("x"))
    totals = numbers.select(personal_data.running_totals(F.col("x"))).first()[0]
    assert totals == [n * (n + 1) // 2 for n in range(1, 4_322)]
