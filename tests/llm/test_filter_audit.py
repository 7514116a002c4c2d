"""The filter audit against applying every filter order to each document in plain Python."""

from __future__ import annotations

import re
from collections import defaultdict
from fractions import Fraction
from itertools import permutations

from ledgerflow.llm import filter_audit

# Texts made up for the test: short ones, repetitive ones, capitals, marks and copies.
WORDS = [f"word{i}" for i in range(60)]
TEXTS = [
    None, "", " \n\t ", " ".join(WORDS), " ".join(WORDS), " ".join(WORDS) + " #", "SHORT TEXT", "one two",
    " ".join(WORDS[:30] * 3), " ".join(WORDS).upper(), " ".join(WORDS[:20] * 4) + " A|B", "x\x1cy " * 60, "ÄÖ " * 55,
]


def fails(text: str, smaller: list[str]) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
        "E": text in smaller,
    }
    return {name for name, fail in found.items() if fail}


def brute_force(docs, labels):
    docs = sorted((d, t or "", p or "") for d, t, p in docs)
    failed = {d: fails(t, [x for e, x, _ in docs if e < d]) for d, t, _ in docs}
    out = {}
    for part in {p for _, _, p in docs}:
        own, share = [d for d, _, p in docs if p == part], defaultdict(int)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in failed[d]]
                left = [d for d in left if f not in failed[d]]
                share[f] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), sum(f in failed[d] for d in own) - len(gone), sum(failed[d] == {f} for d in own),
                    sum(labels.get(d, (0, 0))[0] == 1 for d in gone), sum(labels.get(d, (0, 0))[1] == 1 for d in gone),
                ]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(share[order[step - 1]])
    return out


def test_every_order_equals_applying_it(spark):
    docs = [(i, TEXTS[i % len(TEXTS)], [None, "a", "", "b"][i // 3 % 4]) for i in range(70)]
    labels = {i: (i % 2, None if i % 5 == 0 else i % 3 // 2) for i in range(0, 70, 2)}
    frame = spark.createDataFrame([(*d, 7, "x") for d in docs], "doc_id long, text string, source string, step int, good string")
    known = spark.createDataFrame([(d, *v) for d, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = filter_audit.audit(frame, known).collect()
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in rows} == brute_force(docs, labels)
    assert len(rows) == 3 * 600


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit.audit(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).isEmpty()


def test_shares_average_the_marginal_removals():
    weights = filter_audit.share_weights(3)
    removed = [0, 5, 7, 9, 2, 6, 9, 11]  # made-up removals of the 8 coalitions of 3 filters
    for i in range(3):
        marginal = Fraction(0)
        for order in permutations(range(3)):
            before = sum(1 << f for f in order[: order.index(i)])
            marginal += Fraction(removed[before | 1 << i] - removed[before], 6)
        assert sum(w * r for w, r in zip(weights[i], removed)) == marginal
