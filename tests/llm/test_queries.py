"""The jobs over whole tables, column by column against plain Python, on small tables made up for the tests."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from threatlens.llm import queries

PASSAGE = "this passage stands in more than one document of the small corpus and is longer than two hundred bytes, which makes " \
          "every copy of it go, wherever it starts and whatever stands before or after it in the text of a document. "
TEXTS = ["The first text. " + PASSAGE + "Its own end.", None, "", "Çok BELEDİYESİ, 漢字 🙂", "A b c d", "a B C D", PASSAGE + "Another end", "x " * 300]
CLASHING = ["ids", "s", "kept", "lm", "repeats", "piece_ids", "component_id", "id", "doc", "size"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(10 * i, t, "en", f"s{i % 2}", *["x"] * len(CLASHING)) for i, t in enumerate(TEXTS)]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in CLASHING)
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(3, "u", "<article><p>é &amp; è</p></article>"), (4, "v", None)], "page_id long, url string, html string").write.parquet(
        f"{path}/pages.parquet")
    spark.createDataFrame([(0, 1, 0), (40, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def by_doc(df) -> dict:
    rows = df.collect()
    assert sorted(r.doc_id for r in rows) == [10 * i for i in range(len(TEXTS))]
    return {r.doc_id // 10: r for r in rows}


def token_ids(text: str | None, end: int) -> np.ndarray:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], dtype="<u4")


def test_fingerprints(spark, folder):
    found = by_doc(queries.near_duplicate_documents(spark, folder))
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
        assert found[i].fingerprint == f"{sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)):016x}"
    assert (found[2].component_id, found[4].component_id, found[5].component_id) == (10, 40, 40)


def test_packed_pieces(spark, folder):
    rows = queries.packed_sequences(spark, folder).collect()
    for i, text in enumerate(TEXTS):
        ids = token_ids(text, 2)
        own = sorted((r for r in rows if r.doc_id == 10 * i), key=lambda r: r.start)
        assert sum(r.length for r in own) == len(ids) == own[0].doc_tokens and own[0].start == 0
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own)


def test_stored_ids(spark, folder):
    found, start = by_doc(queries.stored_token_ids(spark, folder)), 0
    for i, text in enumerate(TEXTS):
        ids = token_ids(text, 1)
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_repeated_passages(spark, folder):
    data = [(t or "").encode() for t in TEXTS]
    windows = [d[i:i + 200] for d in data for i in range(len(d) - 199)]
    again = {w for w in windows if windows.count(w) > 1}
    found = by_doc(queries.repeated_passages(spark, folder))
    for i, d in enumerate(data):
        gone = {k for s in range(len(d) - 199) if d[s:s + 200] in again for k in range(s, s + 200)}
        kept = bytes(b for k, b in enumerate(d) if k not in gone)
        assert (found[i].n_bytes, found[i].n_removed, found[i].kept_sha256) == (len(d), len(gone), hashlib.sha256(kept).hexdigest())


def test_other_jobs_keep_every_row(spark, folder):
    assert {(r.page_id, r.url, r.text, r.n_chars) for r in queries.page_main_text(spark, folder).collect()} == {(3, "u", "é & è", 5), (4, "v", "", 0)}
    rules = by_doc(queries.adaptive_quality_rules(spark, folder))
    assert [(rules[i].n_words, rules[i].base_failed, rules[i].kept) for i in (1, 3, 7)] == [(0, True, False), (4, True, False), (300, True, False)]
    pieces = by_doc(queries.sentence_pieces(spark, folder))
    assert all(pieces[i].decoded and pieces[i].n_pieces == len(pieces[i].piece_ids) for i in pieces)
    likeness = by_doc(queries.likeness_to_good_text(spark, folder))
    assert likeness[4].n_words == 4 and likeness[0].difference < likeness[4].difference


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    for job in (queries.near_duplicate_documents, queries.packed_sequences, queries.stored_token_ids, queries.repeated_passages,
                queries.near_duplicate_embeddings, queries.sentence_pieces, queries.adaptive_quality_rules, queries.texts_with_gaps,
                queries.mixed_sources, queries.compressed_embeddings):
        assert job(spark, str(tmp_path)).count() == 0, job.__name__
