"""Near duplicates, repeated passages, linked vectors and components against brute force."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from threatlens.llm import repeats, vector_links
from threatlens.llm.simhash import close_fingerprints, near_duplicates, simhash, without_near_duplicates


def groups(nodes, linked) -> dict:
    """The smallest node that links reach, by spreading until nothing changes."""
    name = {n: n for n in nodes}
    while True:
        new = {n: min([name[n], *(name[m] for m in nodes if linked(n, m))]) for n in nodes}
        if new == name:
            return name
        name = new


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_close_fingerprints_are_all_found(spark, bits):
    rng = random.Random(bits)
    values = [rng.getrandbits(64) for _ in range(20)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), k)) for v in values for k in (1, 2, 3, 4)]
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    found = {tuple(r) for r in close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), bits).collect()}
    assert found == {(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= bits}


def test_near_duplicate_documents_match_all_pairs(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(120)) for _ in range(12)]
    texts = [*base, *base[:4], *(b.replace("aa ", "Aa x ", 1) for b in base), None, "", "  ", "two words", "TWO words"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    prints = {i: simhash((t or "").encode(), 3) & (1 << 64) - 1 for i, t in enumerate(texts)}
    expected = groups(prints, lambda a, b: bin(prints[a] ^ prints[b]).count("1") <= 2)
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, 3, 2).collect()} == expected
    kept = without_near_duplicates(docs.union(docs.limit(3)), 3, 2)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values())) and kept.columns == docs.columns


def test_different_texts_stay_when_rows_repeat_an_id(spark):
    docs = spark.createDataFrame([(1, "x one two three"), (2, "x one two three"), (2, "another text of its own"), (2, "another text of its own"),
                                  (None, "x one two three")], "doc_id long, text string")
    assert sorted(map(tuple, without_near_duplicates(docs, 3, 2).collect()), key=str) == [
        (1, "x one two three"), (2, "another text of its own"), (None, "x one two three")]


@pytest.mark.parametrize("crowd", [2, 16_000])
def test_repeated_bytes_match_a_count_of_all_windows(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rng, length = random.Random(9), 40
    part = ["".join(rng.choice("abcdé ") for _ in range(n)) for n in (39, 40, 41, 70, 200)]
    fill = lambda: "".join(rng.choice("vwxyz") for _ in range(rng.randint(0, 60)))  # noise between the passages
    texts = [fill() + rng.choice(part) + fill() + rng.choice(part) + fill() for _ in range(40)]
    texts += [texts[0], "ab" * 100, "z" * 90, "", None, "q" * 40, part[4][:-1]]
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    for row in repeats.without_repeats(docs, length).collect():
        d, gone = data[row.doc_id], set()
        for i in range(len(d) - length + 1):
            if count[d[i:i + length]] > 1:
                gone |= set(range(i, i + length))
        assert row.repeats.kept == bytes(b for i, b in enumerate(d) if i not in gone)
        assert (row.repeats.n_bytes, row.repeats.n_removed) == (len(d), len(gone))
        assert row.repeats.n_spans == sum(i - 1 not in gone for i in gone)
    assert repeats.without_repeats(docs.limit(0), length).count() == 0


def test_long_texts_are_read_in_blocks(spark, monkeypatch):
    rng = np.random.default_rng(3)
    long = bytes(rng.integers(97, 123, 5000, dtype=np.uint8)).decode()
    monkeypatch.setattr(repeats, "BLOCK", 700)
    batch = pa.record_batch({"doc": [1], "text": [long.encode()]})
    parts = [p for _, ps in repeats._blocks(iter([batch]), 200) for p in ps]
    starts = [s for _, begin, size in parts for s in range(begin, begin + size - 199)]
    assert sorted(set(starts)) == list(range(5000 - 199))


def test_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "CELL", 100)
    monkeypatch.setattr(vector_links, "BLOCK", 60)
    rng = np.random.default_rng(2)
    base = rng.standard_normal((150, 24))
    rows = [(i, (b + rng.standard_normal(24) * s).tolist(), int(k % 2)) for i, (b, s, k) in enumerate(
        (b, s, k) for k, b in enumerate(base) for s in (0, 0.1, 0.25, 0.3))]
    n = len(rows)
    rows += [(n, rows[0][1], 0), (n + 1, rows[0][1], None), (n + 2, None, 0), (n + 3, [0.0] * 24, 0),
             (n + 4, [float("nan")] * 24, 0), (n + 5, [None] * 24, 0), (n + 6, [], 0), (n + 7, [1.0, 2.0], 0)]
    x = np.array([r[1] for r in rows[:n + 1]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:n + 1]])
    close = (x @ x.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(close, False)
    expected = groups(range(n + 1), lambda a, b: close[a, b])
    found = {r.vec_id: r for r in vector_links.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), 0.93).collect()}
    right = sum(found[i].n_links == close[i].sum() and found[i].component_id == expected[i] for i in range(n + 1))
    assert len(found) == len(rows) and right >= 0.99 * (n + 1)
    assert all(found[i].n_links == 0 and found[i].kept for i in range(n + 1, len(rows)))
