"""The stages from documents to packed sequences, on documents made up for the tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "s int, kept int, low int, row int, doc int, spans int, repeats int, label int, fingerprint int")


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """60 good documents, one of them three times and two with a passage in common, and 40 bad ones, with odd columns."""
    shared = prose(999, 60)
    texts = [prose(i) for i in range(60)]
    texts[1] = texts[2] = texts[0]
    texts[3], texts[4] = texts[3] + " " + shared, texts[4] + " " + shared
    texts += ["$$$ ### buy " * (1 + i % 5) for i in range(38)] + [None, ""]
    path = str(tmp_path_factory.mktemp("documents"))
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else "web", len(t or ""), *range(9)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


def test_stages_keep_good_documents_and_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r.doc_id: r for r in docs.collect()}
    expected = [set(range(60)), set(range(60)), set(range(60)) - {1, 2}, set(range(60)) - {1, 2}]
    for (name, stage), ids in zip(corpus_pipeline.STAGES, expected):
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), spark, "pipeline")
        rows = {r.doc_id: r for r in docs.collect()}
        assert set(rows) == ids and docs.columns == list(before[0].asDict()), name
        assert all(r[5:] == before[i][5:] for i, r in rows.items()), name
    assert all(r.n_chars == len(r.text) and (r.text == before[i].text) == (i not in (3, 4)) for i, r in rows.items())
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == expected[-1]


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_of_an_empty_table_are_empty(spark, folder, stage):
    assert stage(spark, spark.read.parquet(f"{folder}/documents.parquet").limit(0), folder).count() == 0
