"""Text statistics, quality rules and the rule ensemble, on small texts made up for the tests."""

import pytest
from pyspark.sql import functions as F

from threatlens.llm import quality_model, quality_rules, queries
from threatlens.llm.statistics import STATISTICS, measure, text_statistics
from tests.support import data_dir


def plain(text: str) -> dict:
    """The statistics, counted word by word."""
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text).split(" ") if w]
    lines = [x for x in text.split("\n") if x.strip(" \t\v\f\r")]
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(text.count(c) for c in "#*$%&|<>"),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated), "n_chars": len(text)}


@pytest.mark.parametrize("text", [
    "", " \n\t ", "one", "a b c a b c", "a a a a a", "x y z\nx y z\n\n \nx y z", "é ß # $ 漢字 漢字\r\nA&B", "a b c d a b c", "b a a a b a a"])
def test_statistics_match_a_plain_count(text):
    found = dict(zip(STATISTICS, measure(text.encode())))
    assert {k: found[k] for k in plain(text)} == plain(text)


def test_null_text_counts_as_empty(spark):
    row = spark.createDataFrame([(None,), ("",)], "text string").select(text_statistics("text").alias("s")).collect()
    assert all(v == 0 for r in row for v in r.s)


def test_rules_reject_unusual_and_keep_usual_documents(spark):
    usual = [(i, "en" if i % 2 else None, "a", " ".join(f"w{i}x{k}" for k in range(60))) for i in range(300)]
    odd = [(1000, "en", "a", " ".join(f"w{k} $$$" for k in range(60))), (1001, "en", "rare", " ".join(f"v{k}" for k in range(60))),
           (1002, "en", "a", None), (1003, "en", "a", "too short"), (1004, "en", "a", "same words here " * 40)]
    docs = spark.createDataFrame(usual + odd, "doc_id long, lang string, source string, text string")
    kept = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules.judge(docs).collect()}
    assert all(kept[i] == (False, True) for i in range(300)) and kept[1001] == (False, True)
    assert kept[1000] == (False, False) and all(kept[i] == (True, False) for i in (1002, 1003, 1004))
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_limits_follow_a_group_and_lean_on_larger_ones(spark):
    plain, code = "word " * 60, "w $ " * 60  # half a symbol for each word of the second
    rows = [("a", "x", plain)] * 400 + [("c", "y", code)] * 300
    stats = spark.createDataFrame(rows, "lang string, source string, text string").select("lang", "source", text_statistics("text").alias("s"))
    high = {r.lang: r.high.symbols_per_word for r in quality_rules.quality_limits(stats).collect()}
    of_lang = (300 * 0.5 + 200 * 0) / 500
    assert high == pytest.approx({"a": 0.2, "c": (300 * 0.5 + 200 * of_lang) / 500 + 0.2})


def test_score_on_held_out_labels(spark):
    folder = data_dir("sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = queries.quality_scores(spark, folder).join(labels, "doc_id").where("held_out")
    n, right = scored.agg(F.count("*"), F.sum((F.col("predicted") == F.col("quality")).cast("int"))).first()
    assert n > 100 and right / n > 0.97


def test_score_without_two_classes_is_constant(spark):
    rows = spark.createDataFrame([("some text", 1), (None, 1)], "text string, quality int").select(text_statistics("text").alias("s"), "quality")
    for labelled, low, high in ((rows, 0.5, 1), (rows.limit(0), 0.5, 0.5)):
        model = quality_model.fit_rules(labelled)
        assert all(low <= r[0] <= high for r in rows.select(model.score(quality_model.features())).collect())
