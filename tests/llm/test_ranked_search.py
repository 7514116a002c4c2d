"""Ranked search against scoring every document for every item in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ledgerflow.llm import ranked_search

# Texts made up for the test.
WORDS = "river Stone market UNDER light séven 7 grün ÄRGER paper_window b2b naïve 日本語 the the the".split()
ODD_TEXTS = [None, "", " \n\t ", "...", "The\x00river\x1cstone", "ÄRGER ärger İi", "one " * 5000]


def terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute_force(docs, items, k):
    bags = [(d, Counter(terms(t))) for d, t in docs if terms(t)]
    n_docs, n_terms = len(bags), sum(sum(b.values()) for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        scores = []
        for doc_id, bag in bags:
            m = 100 - 90 + 90 * sum(bag.values()) * n_docs // n_terms
            score = 0
            for t in set(terms(text)) & bag.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                score += weight * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * m))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_terms, cells", [(200_000, 2_000_000), (8, 5)])
def test_ranks_equal_scoring_everything(spark, monkeypatch, block_terms, cells):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(ranked_search, "SCORE_CELLS", cells)
    rng = random.Random(4)
    docs = [(i, " ".join(rng.choices(WORDS, k=rng.randrange(1, 30)))) for i in range(150)]
    docs += [(1000 - i, docs[3][1]) for i in range(40)]  # a group of copies larger than k
    docs += [(2000 + i, " ".join(reversed(docs[5][1].split()))) for i in range(3)]  # equal counts, other texts
    docs += [(3000 + i, t) for i, t in enumerate(ODD_TEXTS)] + [docs[0], docs[0], (None, "river stone")]
    items = [(1, "The RIVER, the river."), (2, "grün-Stone séven"), (3, None), (4, ""), (5, "unknown"), (6, docs[3][1]), (7, "7")]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, score string, item int")
    wanted = spark.createDataFrame(items + [items[0], (None, "river")], "item_id long, text string")
    found = ranked_search.search(frame, wanted, 10)
    assert sorted(tuple(r) for r in found.collect()) == brute_force(docs, items, 10)
    assert found.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]


def test_empty_tables(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    some = spark.createDataFrame([(1, "river")], docs)
    assert ranked_search.search(some, spark.createDataFrame([], items)).isEmpty()
    assert ranked_search.search(spark.createDataFrame([], docs), spark.createDataFrame([(1, "river")], items)).isEmpty()
