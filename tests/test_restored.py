"""Words that lost letters to a wrong decoding, and the layers built from the restored text."""

from __future__ import annotations

from ledgerflow.plans import restored
from tests.test_plans import plan_text


def test_only_a_single_fitting_word_is_restored(spark):
    # Made-up words: "?" stands for a lost letter.
    texts = [
        "educação  de saúde", "educa??o  de sa?de ", "educa?ão", "Educa??o", "pão pés pôs", "p?o p?s p?s?", "a?b", "axb", "?", "é", "",
        "𝒳y", "?y",
    ]
    rows = spark.createDataFrame([(t.replace("?", restored.LOST),) for t in texts], "text string")
    got = {r.damaged_text.replace(restored.LOST, "?"): (r.restored_text.replace(restored.LOST, "?"), r.open_words) for r in restored.restored_texts(rows).collect()}
    assert got == {
        "educa??o  de sa?de ": ("educação  de saúde ", 0),
        "educa?ão": ("educação", 0),
        "Educa??o": ("Educa??o", 1),
        "p?o p?s p?s?": ("pão p?s p?s?", 2),
        "a?b": ("a?b", 1),
        "?": ("é", 0),
        "?y": ("𝒳y", 0),
    }


def test_only_damaged_texts_are_shuffled(spark):
    # Made-up descriptions, each with a number of its own, in one of two wordings; a few are damaged.
    texts = spark.range(3000).selectExpr("concat(if(id % 100 = 0, 'educa��o ', 'educação '), id) AS text")
    assert sorted(r.word for r in restored.accented_words(texts).collect()) == ["educação", "educa��o"]
    fixes = restored.restored_texts(texts.unionByName(texts))
    assert {r.restored_text for r in fixes.collect()} == {f"educação {i}" for i in range(0, 3000, 100)}
    assert fixes.count() == 30
    # Whole texts are grouped only behind the filter for damaged ones.
    keys = [line for line in plan_text(restored.accented_words(texts)).splitlines() if line.startswith("Keys")]
    assert keys and all("word" in line and "text" not in line for line in keys)


def test_lines_keep_all_but_their_damaged_texts(spark):
    raw = spark.createDataFrame([(1, "a�", "b�", "1"), (2, "a", None, "2"), (3, "a�", None, "3"), (4, None, "c�", None)], "line_no long, x string, y string, v string")
    fixes = spark.createDataFrame([("a�", "aé", 0), ("b�", "bô", 0), ("c�", "c�", 1)], "damaged_text string, restored_text string, open_words long")
    got = restored.with_restored_text(raw, fixes, ["x", "y"])
    assert got.columns == raw.columns
    assert sorted(map(tuple, got.collect())) == [(1, "aé", "bô", "1"), (2, "a", None, "2"), (3, "aé", None, "3"), (4, None, "c�", None)]
