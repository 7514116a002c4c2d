"""Corpus operators on small made-up tables, against plain Python versions of what they compute."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from ledgerflow.llm import (
    grade_model,
    near_copies,
    packing,
    page_text,
    pivot_search,
    quality_rules,
    site_lines,
    source_mix,
    token_bytes,
    token_store,
    toxicity,
)
from ledgerflow.llm.staging import new_folder

# The texts of this module are made up for the tests; "moronic" and the like stand for insults.
WORDS = "river stone market under light seven green morning paper window train summer quiet garden letter".split()
ODD_TEXTS = [None, "", " \n\t ", "one", "Zwei  Wörter\n\nund mehr ", "a\x1cb <|endoftext|> c", "日本語 テキスト"]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents with near and exact copies, odd texts, null columns, repeated rows and a column of its own."""
    rng, rows = random.Random(1), []
    for i in range(60):
        words = prose(rng, 40 + i).split()
        rows.append((i, " ".join(words), "en", f"s{i % 3}"))
        if i % 4 == 0:
            words[rng.randrange(len(words))] = "changed"
            rows += [(100 + i, " ".join(words), "en", None), (200 + i, " ".join(words), None, "s1")]
    rows += [(300 + i, t, "en", "s0") for i, t in enumerate(ODD_TEXTS)] + [(None, prose(rng, 50), None, None)]
    rows += [rows[0], rows[0], (5, "another text of document five", "en", "s2"), (400, prose(rng, 9000), "en", "s2")]
    schema = "doc_id long, text string, lang string, source string, size string, node string"
    return spark.createDataFrame([(*r, "x", None) for r in rows], schema)


def ids_of(text, file, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


# -- near copies --------------------------------------------------------------------------


def grams(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_copies_match_brute_force(spark, corpus):
    rows = [(r.doc_id, grams(r.text)) for r in corpus.collect()]
    links = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        x, y = rows[a][1], rows[b][1]
        if x and y and len(x & y) >= 0.8 * len(x | y):
            links[a] += 1
            links[b] += 1
    found = near_copies.near_copy_classes(corpus).collect()
    assert Counter((r.doc_id, r.links) for r in found) == Counter((r[0], n) for r, n in zip(rows, links))
    by_id = {r.doc_id: r.class_id for r in found if r.doc_id != 5}
    assert by_id[140] == by_id[240] == by_id[40] == 40 and by_id[1] == 1
    kept = near_copies.drop_near_copies(corpus)
    assert kept.columns == corpus.columns
    assert not {140, 240, 200} & {r.doc_id for r in kept.collect()}


def test_large_group_of_copies_is_compared_in_tiles(spark):
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(base[:i % 190] + [f"x{i}"] + base[i % 190 + 1 :]) for i in range(700)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.class_id, r.links) for r in near_copies.near_copy_classes(docs).collect()} == {(0, 699)}


def test_recall_in_deep_nodes(spark, monkeypatch):
    # Texts made of a few very frequent passages part from the others late; small buckets make the paths long.
    monkeypatch.setattr(near_copies, "NODE_TEXTS", 4)
    rng, texts = random.Random(14), []
    passages = [" ".join(f"p{i}w{k}" for k in range(20)) for i in range(40)]
    for i in range(300):
        own = " ".join(rng.sample(passages, 16))
        texts += [own, own.replace(" ", f" changed{i} ", 1), own + f" end{i}" * 12]
    sets = [grams(t) for t in texts]
    linked = {(a, b) for a, b in combinations(range(len(texts)), 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    depths, split = [], near_copies.split_nodes
    monkeypatch.setattr(near_copies, "split_nodes", lambda *a: depths.append(split(*a)) or depths[-1])
    found = near_copies.near_copy_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert max(d[1] for d in depths) >= 4
    assert sum(r.links for r in found) >= 0.999 * 2 * len(linked)


def test_tiles_stay_small_in_a_group_of_any_size(spark):
    for size in (300, 20_000, 300_000, 5_000_000):
        text = spark.createDataFrame([(7, size, b"a")], "node long, size long, set_id binary")
        tiles = [r.tile for r in near_copies.tiles(text).collect()]
        # A tile joins two blocks, and a text is in one tile with each block.
        assert len(set(tiles)) == len(tiles) and 2 * size / len(tiles) <= 4096


def test_slices_of_a_tile_give_the_same_links(monkeypatch):
    rng = np.random.default_rng(10)
    base = rng.integers(0, 2**32, (6, 100), dtype=np.uint32)
    rows = []
    for i in range(90):
        grams = base[i % 6].copy()
        grams[rng.integers(0, 100, i % 15)] = rng.integers(0, 2**32, i % 15, dtype=np.uint32)
        rows.append((i // 45, 0, 0, bytes([i]), 1 + i % 2, grams.tobytes(), np.zeros(64, np.int32), np.array([i // 45])))
    frame = pd.DataFrame(rows, columns=["node", "tile", "block", "set_id", "copies", "grams", "sketch", "nodes"])
    sets = [set(np.frombuffer(g, "<u4")) for g in frame["grams"]]
    linked = [[b for b in range(90) if a != b and a // 45 == b // 45 and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])] for a in range(90)]
    for pairs in (200_000, 50, 1):
        monkeypatch.setattr(near_copies, "SLICE_PAIRS", pairs)
        found = near_copies.links(frame, 0.8, 0)
        assert dict(zip(found["set_id"], found["links"])) == {bytes([a]): sum(1 + b % 2 for b in x) for a, x in enumerate(linked) if x}
        least = {r.set_id[0]: r.linked[0] for r in found.itertuples()}
        assert all(least[a] == least[b] for a, x in enumerate(linked) for b in x)


def test_encoder_equals_the_tokenizer():
    rng = random.Random(15)
    signs = "aab ceXÀéßÿŒ𝄞日 \n\t.,!?#$&|-'’0123 \u0301ªİ@\r\x1c"
    texts = ODD_TEXTS + ["".join(rng.choices(signs, k=rng.randrange(30))) for _ in range(4000)]
    texts += [prose(rng, 30) + rng.choice(signs) for _ in range(50)] + ["don't", " é\u0301a", "A.\nB!", "<|endoftext|>x"]
    for file in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], file)
        encoder, tokenizer = token_bytes.token_bytes(path), Tokenizer.from_file(path)
        for text in texts:
            ids = tokenizer.encode(text or "", add_special_tokens=False).ids
            assert encoder.encode(text) == np.array(ids, dtype="<u4").tobytes(), repr(text)


# -- tokens ----------------------------------------------------------------------------------


def test_packing_places_every_id_once(corpus):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(corpus, file, end_id=1, window=256).toPandas()
    expected = Counter()
    for r in corpus.collect():
        ids = ids_of(r.text, "byte_bpe_50k.json", 1)
        expected.update((r.doc_id, s, crc(ids[s : s + 256]), len(ids)) for s in range(0, len(ids), 256))
    got = pieces.astype(object).where(pieces.notna(), None)
    assert Counter(zip(got.doc_id, got.start, got.ids_crc32, got.doc_tokens)) == expected
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert window["length"].sum() <= 256
        assert (window["offset"] == window["length"].cumsum() - window["length"]).all()


def test_windows_are_nearly_full():
    lengths = np.random.default_rng(8).integers(1, 2049, 5000)
    number, _ = packing.pack_lengths(lengths, 2048)
    assert lengths.sum() > 0.99 * 2048 * (number.max() + 1)


def test_closest_fill_is_the_best_subset_sum():
    rng = random.Random(2)
    for _ in range(200):
        lengths, room = [rng.randint(1, 40) for _ in range(7)], rng.randint(0, 90)
        best = max(sum(c) for n in range(8) for c in combinations(lengths, n) if sum(c) <= room)
        chosen = packing.closest_fill(np.bincount(lengths, minlength=100), room)
        assert sum(n * k for n, k in chosen) == best
        assert all(lengths.count(n) >= k for n, k in chosen)


def test_token_store_round_trip_and_unknown_ids(spark, corpus):
    folder = new_folder(spark, "test-store")
    token_store.write_store(corpus, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    rows = sorted(token_store.read_all(spark, folder, corpus).collect(), key=lambda r: r.start)
    expected = Counter((r.doc_id, crc(ids_of(r.text, "word_bpe_49k.json", 2))) for r in corpus.collect())
    assert Counter((r.doc_id, zlib.crc32(r.ids)) for r in rows) == expected
    assert [r.start for r in rows] == list(np.cumsum([0] + [len(r.ids) // 4 for r in rows])[:-1])
    known = [r.doc_id for r in rows if r.doc_id is not None]
    assert known == sorted(known)
    keys = spark.createDataFrame([(7,), (99_999,), (None,)], "doc_id long")
    assert [r.doc_id for r in token_store.find(spark, folder, keys).collect()] == [7]


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(0).integers(-(2**62), 2**62, 5000))
    assert sorted(token_store.PerfectHash(keys)(keys)) == list(range(len(keys)))


# -- search, mixing, lines and rules -------------------------------------------------------------


def test_top_k_matches_all_products(spark):
    rng = np.random.default_rng(4)
    rows = [(i // 2 if i < 20 else i, rng.integers(-9, 9, 6).tolist()) for i in range(300)]
    rows += [(None, [1, 2, 3, 4, 5, 6]), (301, None), (302, [1, None]), (303, []), (304, [9]), rows[50], rows[50]]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, vector array<long>, score string")
    got = pivot_search.top_k(vectors, vectors["vec_id"] % 5 == 0, k=7).collect()
    usable = [(i, np.pad(v, (0, 6 - len(v)))) for i, v in rows if v is not None and None not in v]
    expected = Counter()
    for q, (i, v) in enumerate(usable):
        if i is not None and i % 5 == 0:
            others = [(-int(v @ w), 2**63 if j is None else j, j) for p, (j, w) in enumerate(usable) if p != q]
            best = sorted(others, key=lambda o: o[:2])[:7]
            expected.update((i, rank + 1, j, -s) for rank, (s, _, j) in enumerate(best))
    assert Counter((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == expected


def test_mix_meets_targets_within_the_limit(corpus):
    sized = source_mix.sized_documents(corpus.where("doc_id is null or doc_id < 400"))
    rows = source_mix.mix(sized).collect()
    assert len(rows) == sized.count() and {r.copies for r in rows} <= {0, 1, 2}
    total = sum(r["size"] for r in rows)
    sources = {r.source: r for r in rows}
    assert sum(r.target for r in sources.values()) == pytest.approx(1.5 * total)
    for source, r in sources.items():
        taken = sum(x.copies * x["size"] for x in rows if x.source == source)
        assert r.target <= 2 * r.source_size and abs(taken - r.target) <= 0.05 * r.target + 50
    assert Counter(rows) == Counter(source_mix.mix(sized).collect())


def test_mix_rates_are_tilted_by_source_and_meet_the_targets(spark):
    words = {"down": 3333, "up": 3333, None: 3333, "full": 14}
    wanted = {"down": 0.2, "up": 1.9, None: 1.5, "full": 2.0}
    targets = spark.createDataFrame(
        [(s, words[s], w * words[s]) for s, w in wanted.items()], "source string, source_size long, target double"
    )
    tilts = {r.of_source: r.tilt for r in source_mix.balance(targets, 1.5, 2).collect()}
    for source, share in wanted.items():
        taken = 2 / (1 + np.exp(-(np.log(3) + tilts[source]))) * words[source]
        assert taken == pytest.approx(share * words[source], rel=1e-4)
    assert tilts["down"] < 0 < tilts["up"] and abs(tilts[None]) < 1e-4


def test_mix_takes_long_documents_as_often_as_short_ones(spark):
    rows = [(i, f"s{i % 3}", 2000 + i if i % 30 < 3 else 50 + i % 100, i) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, text_key long")
    mixed = source_mix.mix(docs).toPandas()
    for _, own in mixed.groupby("source"):
        due = own["target"].iloc[0] / own["source_size"].iloc[0]
        for part in (own[own["size"] >= 2000], own[own["size"] < 2000]):
            assert part["copies"].mean() == pytest.approx(due, abs=0.05)


def test_boilerplate_is_relative_to_the_site(spark):
    rows = [(i, f"Menu of a\nbody {i}\nshared" if i < 20 else f"body {i}\n shared", "a" if i < 20 else None) for i in range(60)]
    rows += [(60, "rare\nMenu of a", None), (61, None, "a"), (62, "", "a")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, source string, key int")
    got = {r.doc_id: (r.text, r.dropped_lines) for r in site_lines.drop_boilerplate(docs, ratio=0.5).collect()}
    assert got[3] == ("body 3", 2) and got[30] == ("body 30", 1)
    menu = docs.unionByName(spark.createDataFrame([(63, "Menu of a", "a", 7)], docs.schema))
    emptied = site_lines.drop_boilerplate(menu, ratio=0.5).where("doc_id = 63").first()
    assert (emptied.text, emptied.dropped_lines) == ("", 1)
    assert got[60] == ("rare\nMenu of a", 0) and got[61] == (None, 0) and got[62] == ("", 0) and len(got) == 63


def test_rare_headers_go_and_ordinary_lines_stay(spark):
    rng, rows = random.Random(9), []
    for i in range(1000):
        lines = [prose(rng, 8) for _ in range(7)]
        if i % 25 == 0:
            lines[3] = "And so."  # on 4% of the pages, amid the text
        if i % 50 == 1:
            lines[:0] = ["Home", "News", "Contact"]
        if i % 25 == 2:
            lines.append("All rights reserved.")
        if i % 80 == 3:
            lines.insert(0, "Printed from the archive")
        rows.append((i, "\n".join(lines), "a"))
    article = [prose(rng, 8) for _ in range(9)]
    rows += [(1000 + i, "\n".join([*article[:4], f"changed {i}", *article[5:]]), "a") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    dropped = {r.doc_id: r.dropped_lines for r in site_lines.drop_boilerplate(docs).collect()}
    expected = {i: 3 * (i % 50 == 1) + (i % 25 == 2) + (i % 80 == 3) for i in range(1000)}
    assert dropped == expected | {1000 + i: 0 for i in range(30)}


def test_rule_counts_and_certified_cutoffs(spark, corpus):
    for r in quality_rules.count_measures(corpus.where("doc_id = 304")).collect():
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (4, 17, 0)
    repeated = spark.createDataFrame([(1, "a b c a b c x\n|#|\n|#|\n", None)], "doc_id long, text string, lang string")
    r = quality_rules.count_measures(repeated).first()
    assert (r.n_words, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (9, 6, 1, 6)
    rng = random.Random(3)
    rows = [(i, prose(rng, 60) if i % 4 else "&&& ".join(prose(rng, 60).split()), "en") for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(1200)] + [(None, 1), (3, None)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_rules.judge(docs, labels).collect()}
    assert sum(kept[i] for i in kept if i % 4) > 0.97 * 900 and not any(kept[i] for i in kept if i % 4 == 0)
    assert all(r.kept for r in quality_rules.judge(docs, labels.limit(0)).collect())


def test_certified_cutoffs_hold_for_texts_just_above_them(spark):
    # A tenth of the good texts lie a hair above the strictest cutoff, so rejecting them breaks the promise of 2%.
    rng, rows = random.Random(12), []
    for i in range(4000):
        symbols = "|" * (1 + i % 3) if i % 10 else "|" * rng.randrange(9, 13)
        rows.append((i, prose(rng, 60) + " " + ("|" * 200 if i % 8 == 7 else symbols), "en"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 8 != 7)) for i in range(4000)], "doc_id long, quality int")
    judged = quality_rules.judge(docs, labels).collect()
    good = [r for r in judged if r.doc_id % 8 != 7]
    assert sum(not r.kept for r in good) <= 0.02 * len(good) and not any(r.kept for r in judged if r.doc_id % 8 == 7)


def test_counts_equal_plain_python(spark, corpus):
    def counts(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)

    rng = random.Random(13)
    odd = ODD_TEXTS + [" ".join(rng.choices("a b |# c\nd é".split(" "), k=rng.randrange(60))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(odd)], "doc_id long, text string, lang string")
    for r in quality_rules.count_measures(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(odd[r.doc_id])


def test_binomial_tail(spark):
    from math import comb

    p, rows = 0.1, [(k, n) for n in (1, 30, 200) for k in range(n // 10 + 1)]
    data = spark.createDataFrame(rows, "k long, n long")
    for r in data.withColumn("p", quality_rules.binomial_tail(data.k, data.n, p)).collect():
        assert r.p == pytest.approx(sum(comb(r.n, i) * p**i * (1 - p) ** (r.n - i) for i in range(r.k + 1)))


# -- models ------------------------------------------------------------------------------------


def test_grades_are_ordered_on_unseen_texts():
    rng = random.Random(5)
    make = [lambda: "!! ".join(prose(rng, 40).upper().split()), lambda: prose(rng, 40) + " shabby" * 3, lambda: prose(rng, 40)]
    texts = [(make[g](), g) for g in range(3) for _ in range(80)]
    model = grade_model.fit_grades([t for t, _ in texts], np.array([g for _, g in texts]), 3)
    unseen = [[make[g]() for _ in range(30)] for g in range(3)]
    reach = [model.reaches(model.scores(t)) for t in unseen]
    assert (reach[0][:, 0] < 0.5).mean() > 0.9 and (reach[2][:, 0] > 0.5).mean() > 0.9
    assert (np.diff(np.concatenate(reach), axis=1) <= 0).all()
    assert reach[0].sum(1).mean() < reach[1].sum(1).mean() < reach[2].sum(1).mean()
    assert len(model.scores([None, "", "x"])) == 3


def test_grades_that_no_label_has():
    texts, rng = [prose(random.Random(i), 40) for i in range(40)], np.random.default_rng(1)
    for grades, reached in (
        (np.zeros(40, int), [0, 0]), (np.ones(40, int), [1, 0]), (np.full(40, 2), [1, 1]), (np.zeros(0, int), [1, 1]),
    ):
        model = grade_model.fit_grades(texts[: len(grades)], grades, 3)
        assert np.allclose(model.reaches(model.scores(texts)), reached, atol=0.01)
    model = grade_model.fit_grades(texts, rng.integers(0, 2, 40), 3)
    assert model.reaches(model.scores(texts)).shape == (40, 2) and (model.reaches(model.scores(texts))[:, 1] < 0.01).all()


def test_toxicity_finds_unseen_spellings():
    rng = random.Random(6)

    def text(insults):
        words = prose(rng, 60).split()
        for w in insults:
            words[rng.randrange(60)] = w
        return " ".join(words)

    seen = ["moronic", "moronical", "moroness", "scumbag", "scumbags"]
    texts = [text([]) for _ in range(150)] + [text(rng.sample(seen, 2)) for _ in range(150)]
    model = toxicity.fit_toxicity(texts, np.repeat([0, 1], 150))
    toxic, civil = (model.scores([text(w) for _ in range(40)]) for w in (["moronics"], []))
    assert (toxic[:, None] > civil).mean() > 0.9
    assert model.scores([None, "", " "]).tolist() == [0, 0, 0]


def page(i, rng, names):
    text = [prose(rng, 12) + " &amp; more." for _ in range(4)]
    top, body, foot = names
    return (
        f"<html><head><title>t</title><script>var a='</p>';</script></head><body>{top}<a href='/'>Home</a> <a>{prose(rng, 1)}</a></div></nav>"
        f"{body}<p>" + "<p>".join(text) + f"</article></main>{foot}all rights {i}</footer></div></body></html>",
        " ".join(t.replace("&amp;", "&") for t in text),
    )


def test_page_text_on_unseen_pages():
    rng = random.Random(7)
    names = ("<nav><div class='menu'>", "<article>", "<footer>")
    model = page_text.fit_labeller([page(i, rng, names)[0] for i in range(80)], epochs=8)
    unseen = [page(i, rng, names) for i in range(30)]
    assert np.mean([a == b for a, (_, b) in zip(model.texts([p for p, _ in unseen]), unseen)]) > 0.95
    assert model.texts([None, "", "<br>"]) == ["", "", ""]


def test_page_text_learns_from_pages_that_name_no_part():
    rng = random.Random(8)
    names = ("<div><div>", "<div>", "<div>")
    made = [page(i, rng, names) for i in range(60)]
    model = page_text.fit_labeller([html for html, _ in made[:30]])
    assert np.mean([a == b for a, (_, b) in zip(model.texts([p for p, _ in made[30:]]), made[30:])]) > 0.9


def test_images_labels_and_buttons_do_not_cut_a_block():
    html = "<div>Hello<img src=a>, <label>wide</label> world<button class=x>Copy</button>! <button>Open<p>next</div>"
    assert [b[1] for b in page_text.blocks(html)] == ["Copy", "Hello, wide world!", "Open", "next"]
    assert page_text.blocks("<p>a<button>b</button>c<hr>d")[0] == (("p", "button"), "b", 0)


@pytest.mark.parametrize(
    "markup",
    [
        "<svg class='i'/>", "<svg viewBox='0 0 1 1' />", "<svg-icon></svg-icon>", "<title-bar>", "<object-view a=1></object-view>",
        """<img alt="12" screen">""", "<img alt='it's here'>", "<img alt=5' width=3>", "<img src=/a?b=\"c>", "<a-b></a-b>",
        "<svg><path d='M0'/><text>hidden</text></svg>", "<script>if (a<b) '</p>'</script>", "<img alt='a > b'>", '<img alt = "<p>hidden</p>">',
    ],
)
def test_markup_takes_no_text_along(markup):
    html = f"<p>one {markup} two</p><p class=\"x\">three</p><svg></svg><p title='y'>four</p>"
    assert " ".join(b[1] for b in page_text.blocks(html)) == "one two three four"
    assert all(b[2] == 0 for b in page_text.blocks(html))


# -- empty tables ----------------------------------------------------------------------------------


def test_empty_tables(spark, corpus):
    none = corpus.limit(0)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = new_folder(spark, "test-store")
    token_store.write_store(none, folder, file, end_id=2)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [
        near_copies.near_copy_classes(none),
        packing.pack(none, file, end_id=1),
        token_store.read_all(spark, folder, none),
        pivot_search.top_k(vectors, vectors["vec_id"] > 0, k=3),
        source_mix.mix(source_mix.sized_documents(none)),
        site_lines.drop_boilerplate(none),
        quality_rules.judge(none, labels),
        grade_model.graded(none, grade_model.train(none, grade_model.label_grades(labels), grades=3)),
        toxicity.toxicity(none, toxicity.train(none, labels)),
        page_text.extract_text(pages, page_text.train(pages)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
