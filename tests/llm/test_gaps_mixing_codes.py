"""Fill-in-middle forms, mixed sources and vector codes against plain Python. All rows are made up for the tests."""

import hashlib
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from threatlens.llm import queries
from threatlens.llm.fill_in_middle import fill_in_middle, restored
from threatlens.llm.mixing import cycled_weights, mixed, repetitions, with_targets
from threatlens.llm.vector_codes import CoverTree, compress, squared_distances

TEXTS = [None, "", "a", "two words", "Ünï 漢字 🙂\r\n\tx" * 7, "has <P> inside", "<S", "<", "M>" * 30, "\n", "long " * 60_000, *map(str, range(200))]


def folder_with(spark, tmp_path, **tables) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_texts_are_cut_and_restored(spark, tmp_path):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, form string")
    rows = queries.texts_with_gaps(spark, folder_with(spark, tmp_path, documents=docs)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        digest = hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
        n = len(text)
        a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
        form = "plain" if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90 else "spm" if h4 % 100 < 20 else "psm"
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        counts = (None, None) if form == "plain" else (a, b - a)
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, *counts)
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_units_can_be_words(spark):
    df = spark.createDataFrame([(i, "one two  three ") for i in range(30)] + [(99, " x")], "id long, text string")
    cut = df.select("id", "text", fill_in_middle(F.col("text"), F.col("id"), 0, 50, unit=r"\S+\s*").alias("cut"))
    rows = cut.select("id", "text", "cut.*", restored(F.col("cut.output"), F.col("cut.form")).alias("back")).collect()
    assert all(r.back == r.text for r in rows)
    assert {(r.n, r.form) for r in rows if r.id == 99} == {(None, "plain")}
    assert {r.prefix_chars for r in rows if r.id < 99} <= {0, 4, 9, 15} and all(r.n == 3 for r in rows if r.id < 99)


def test_targets_share_out_what_limits_leave_over(spark):
    sizes = spark.createDataFrame([("b", 10), ("a", 1), (None, 500), ("ab", 0), ("é", 30)], "source string, source_size long")
    weighted = cycled_weights(sizes, (5, 2, 1))
    assert {r.source: r.weight for r in weighted.collect()} == {"a": 5, "ab": 2, "b": 1, "é": 5, None: 2}
    found = {r.source: r.target for r in with_targets(weighted).collect()}
    assert found == {"a": 3.0, "ab": 0.0, "b": 30.0, "é": 90.0, None: 418.0}
    assert with_targets(weighted.limit(0)).count() == 0


def test_a_mix_comes_near_its_targets_and_agrees_with_itself(spark, tmp_path):
    rows = [(i, "w " * (i % 50), None if i % 10 == 9 else "abc"[min(i % 10, 2)], 0) for i in range(6000)]
    docs = spark.createDataFrame([*rows, (7000, None, "a", 0), (7001, " \t", "d", 0)], "doc_id long, text string, source string, size int")
    folder = folder_with(spark, tmp_path, documents=docs)
    found = queries.mixed_sources(spark, folder).toPandas()
    assert len(found) == 6002 and (found.taken <= 3 * found["size"]).all()
    own = pd.DataFrame({"doc_id": [r[0] for r in rows], "n": [r[0] % 50 for r in rows], "source": [r[2] or "" for r in rows]})
    both = found.merge(own, on="doc_id")
    assert (both["size"] == both.n).all()
    for _, group in both.groupby("source"):
        assert group.source_size.nunique() == 1 and group.source_size.iloc[0] == group.n.sum()
        assert abs(group.taken.sum() / group.target.iloc[0] - 1) < 0.1
    assert np.isclose(both.groupby("source").target.first().sum(), own.n.sum())
    again = repetitions(docs.repartition(7), (5, 2, 1)).toPandas()
    copies = dict(zip(again.doc_id, again.copies))
    assert (found.taken == found["size"] * found.doc_id.map(copies)).all()
    mix = mixed(docs, (5, 2, 1))
    assert mix.columns == docs.columns
    assert {r.doc_id: r["count"] for r in mix.groupBy("doc_id").count().collect()} == {d: c for d, c in copies.items() if c}
    assert repetitions(docs.limit(0), (5, 2, 1)).count() == 0 == mixed(docs.limit(0), (5, 2, 1)).count()


@pytest.mark.parametrize("spread", [1, 40, 1 << 26])
def test_trees_assign_like_a_comparison_of_all_pairs(spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(-spread, spread + 1, (12, 4))
    points = np.concatenate([centres[rng.integers(0, 12, 600)] + rng.integers(-1, 2, (600, 4)), np.repeat(centres[:1], 300, 0)])
    entries = points[rng.integers(0, 900, 40)]
    tree = CoverTree.over(points)
    assert (points[tree.order] == tree.points).all()
    codes, counts, sums = tree.assign(entries)
    exact = ((tree.points[:, None] - entries) ** 2).sum(2)
    assert (squared_distances(tree.points, entries) == exact).all() and (codes == exact.argmin(1)).all()
    assert (counts == np.bincount(codes, minlength=40)).all()
    assert all((sums[e] == tree.points[codes == e].sum(0)).all() for e in range(40))


def plain_codes(vectors: dict, parts: int = 4, entries: int = 256, rounds: int = 4):
    """Codes, errors and codebooks by comparing every part with every entry."""
    ids = sorted(vectors)
    x = np.floor(np.array([vectors[i] for i in ids], dtype=np.float64) * 1024).astype(np.int64).reshape(len(ids), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        away = [((x[:, p, None] - books[p]) ** 2).sum(2) for p in range(parts)]
        codes = np.stack([a.argmin(1) for a in away], 1)
        if step < rounds:
            for p in range(parts):
                for e in set(codes[:, p].tolist()):
                    own = x[codes[:, p] == e, p]
                    books[p, e] = own.sum(0) // len(own)
    return ids, codes, sum(a.min(1) for a in away), books


def test_codes_match_plain_rounds(spark, tmp_path):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((700, 16)).astype(np.float32) / 4
    rows = [(i * 3 % 2999, base[i % 700].tolist(), None if i % 7 == 0 else i % 5, "x") for i in range(2000)]
    odd = [(5000, None, 1, "x"), (5001, [None] * 16, 1, "x"), (5002, [float("nan")] * 16, 1, "x"), (5003, [float("inf")] * 16, 1, "x"),
           (5004, [], 1, "x"), (5005, [1.0] * 4, 1, "x")]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>, label int, code string")
    found = {r.vec_id: r for r in queries.compressed_embeddings(spark, folder_with(spark, tmp_path, embeddings=table.repartition(5))).collect()}
    ids, codes, errors, books = plain_codes({r[0]: r[1] for r in rows})
    label = {r[0]: r[2] for r in rows}
    of_label = pd.Series(errors).groupby([label[i] if label[i] is not None else -1 for i in ids]).sum()
    checksum = hashlib.sha256(",".join(str(v) for p in books for e in p for v in e).encode()).hexdigest()
    assert sorted(found) == ids
    for i, code, error in zip(ids, codes, errors):
        r = found[i]
        assert (r.code, r.error, r.codebooks_sha256) == ("".join(f"{c:02x}" for c in code), error, checksum)
        assert r.label_error == of_label[label[i] if label[i] is not None else -1]


def test_codes_of_few_and_no_vectors(spark):
    few = spark.createDataFrame([(i, [float(i), -0.5]) for i in range(3)], "vec_id long, embedding array<double>")
    codes, books = compress(few, parts=2)
    assert {(r.key, bytes(r.code), r.error) for r in codes.collect()} == {(0, b"\0\0", 0), (1, b"\1\0", 0), (2, b"\2\0", 0)}
    assert books.shape == (2, 3, 1)
    codes, books = compress(few.limit(0), parts=2)
    assert codes.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        compress(few, parts=4)
