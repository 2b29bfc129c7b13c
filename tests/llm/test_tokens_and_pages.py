"""Encoding, packing and page text: exact round trips and small pages made up for the tests."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threatlens.llm import lm_scores, pieces
from threatlens.llm.html_text import main_text
from threatlens.llm.lm_scores import cross_entropy_difference
from threatlens.llm.packing import _Packer, pack, pack_group
from threatlens.llm.pieces import decode_pieces, encode_pieces, encode_words
from threatlens.llm.token_files import read_token_files, write_token_files
from threatlens.sources.storage import new_run_folder

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["It's a test, isn't it? ^ a^b", "", None, "ÉTUDE Σας 漢字。 🙂 12.5", "tab\there\n\nline  two ", "<|endoftext|> x<|startoftext|>y",
         "long " * 3000, "w" * 500, "the. The, THE. the", " \n ", "BELEDİYESİ. BELEDİYESİ, ΣΑΣ. ǅ ŉ. straße Łódź, ªº"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 11, t, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def expected(end: int) -> dict:
    tokenizer = Tokenizer.from_file(WORDS)
    return {i * 7 % 11: [*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for i, t in enumerate(TEXTS)}


def test_token_files_hold_the_tokenizers_ids(spark, docs):
    folder = new_run_folder(spark, "token-files")
    write_token_files(docs, folder, WORDS, 1)
    rows = sorted(read_token_files(spark, folder).collect())
    ids = expected(1)
    assert [r.doc_id for r in rows] == sorted(ids)
    assert all(np.frombuffer(r.ids, "<u4").tolist() == ids[r.doc_id] for r in rows)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()


def test_packing_keeps_every_id_once(docs):
    rows = pack(docs, WORDS, 2, capacity=256).collect()
    ids = expected(2)
    for doc, want in ids.items():
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == want and all(r.doc_tokens == len(want) for r in own)
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert sum(r.length for r in own) <= 256


def test_rest_of_a_task_is_packed_closely():
    for lengths in ([900] * 20, [5000, 30, 7], [513, 1, 700] * 40, [4096], [3]):
        packer = _Packer(4096, 0)
        rows = [r for doc, n in enumerate(lengths) for batch in packer.add(doc, b"abcd" * n) for r in batch.to_pylist()]
        rows += [r for batch in packer.rest() for r in batch.to_pylist()]
        filled = Counter()
        for r in rows:
            filled[r["sequence_id"]] += r["length"]
        assert filled.total() == sum(lengths) and max(filled.values()) <= 4096
        assert sum(4096 - n for n in filled.values() if n & n - 1) <= 0.05 * sum(lengths)


def test_groups_get_another_sequence_when_one_would_overflow():
    assert sorted(map(sorted, pack_group([5, 5, 5], 10))) == [[0, 1], [2]] or len(pack_group([5, 5, 5], 10)) == 2
    assert len(pack_group([6, 6, 6], 10)) == 3
    lengths = np.random.default_rng(0).integers(1, 300, 400).tolist()
    packed = pack_group(lengths, 4096)
    assert sorted(i for s in packed for i in s) == list(range(400)) and max(sum(lengths[i] for i in s) for s in packed) <= 4096


def test_pieces_match_the_library_and_decode(spark, docs):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    found = encode_pieces(docs.select("doc_id", "text"), PIECES).withColumn("back", decode_pieces("piece_ids", PIECES)).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        assert list(row.piece_ids) == model.encode(row.text or "") and row.back == (row.text or "")
    words = sorted({"▁" + w for t in TEXTS if t for w in t.split() if len(w) < 40} | {"▁▁", "▁①x"})
    for row in encode_words(spark.createDataFrame([(w,) for w in words], "word string"), PIECES).collect():
        assert row.ids == model.encode(row.word[1:].replace("▁", " ")), row.word


def test_every_word_takes_the_lattice_once(spark, monkeypatch):
    taken = []

    def recorded(words, model_file):
        taken.extend(r.word for r in words.collect())
        return encode_words(words, model_file)

    monkeypatch.setattr(pieces, "encode_words", recorded)
    texts = ["common words " * 500, "common rarity", "w" * 70, "a" + " " * 40 + "b", "漢字と日本語の文章です。" * 20, None]
    found = encode_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3), PIECES).collect()
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    assert {r.doc_id: list(r.piece_ids) for r in found} == {i: model.encode(t or "") for i, t in enumerate(texts)}
    assert len(taken) == len(set(taken)) and {"▁common", "▁words", "▁rarity", "▁" + "w" * 70} <= set(taken)


def test_texts_like_the_target_have_lower_differences(spark):
    rows = [(i, ("red green blue " if i % 2 else "one two three ") * (5 + i % 3), bool(i % 2)) for i in range(60)] + [(99, None, None), (98, "", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, target boolean")
    found = {r.doc_id: r.lm for r in cross_entropy_difference(docs, F.col("target")).collect()}
    assert max(found[i].difference for i in range(1, 60, 2)) < min(found[i].difference for i in range(0, 60, 2))
    assert found[99].difference == found[98].difference == 0 and found[0].n_words == 15
    assert cross_entropy_difference(docs.limit(0), F.col("target")).count() == 0


def test_losses_use_every_repeated_word_and_pair(spark):
    """Against a plain count; the corpus is large enough that two occurrences are a tiny share of it."""
    texts = ["common words " * 1000] * 300 + ["Rare bird sings once", "a rare bird", None, "common bird"]
    marks = [i % 3 == 0 for i in range(len(texts))]
    words = [(t or "").lower().split() for t in texts]
    single, pair = ([Counter(), Counter()] for _ in range(2))
    for own, mark in zip(words, marks):
        for k in range(1 + mark):
            single[k].update(own)
            pair[k].update(zip(own, own[1:]))
    known = {w for w, n in single[0].items() if n > 1}

    def loss(own: list, k: int) -> float:
        def count(w):
            return single[k][w] if w in known else sum(n for x, n in single[k].items() if x not in known)

        total = 0.0
        for i, w in enumerate(own):
            p = (count(w) + 1) / (single[k].total() + len(known) + 1)
            if i:
                both = (own[i - 1], w)
                p = 0.4 * p + 0.6 * (min(1, pair[k][both] / max(1, count(own[i - 1]))) if pair[0][both] > 1 else 0)
            total -= math.log(p)
        return total / max(1, len(own))

    docs = spark.createDataFrame(list(zip(range(len(texts)), texts, marks)), "doc_id long, text string, target boolean")
    found = {r.doc_id: r.lm for r in cross_entropy_difference(docs, F.col("target")).collect()}
    assert len(found) == len(texts)
    for i in (0, 1, 300, 301, 302, 303):
        assert (found[i].background_loss, found[i].target_loss) == pytest.approx((loss(words[i], 0), loss(words[i], 1)))


LONG = "The old house by the river was sold to a family from the north in the spring of that year."


@pytest.mark.parametrize("html, text", [
    ("", ""), ("no markup", "no markup"), ("<p>a &amp; b<br>c</p>", "a & b c"),
    (f"<nav><a href='/'>Home</a></nav><article><h1>Title</h1><p>{LONG}</p><p>Short.</p></article><footer>(c) The firm</footer>", f"Title\n{LONG}\nShort."),
    (f"<div class='content has-sidebar'><div id=sidebar>More of the same</div><main><p>{LONG}</p></main></div>", LONG),
    (f"<article><p>{LONG}<p>Open</article><section id='comments'><article class='comment'><p>{LONG}</p></article></section>", f"{LONG}\nOpen"),
    (f"<p>{LONG}</p><script>var x = '<p>no</p>';</script><form>Name <input name=a></form><div class='cookie-notice'>{LONG}</div>", LONG),
    (f"<!-- <p>no</p> --><p>{LONG}</p><ul><li><a href=a>Link one</a></li><li><a href=b>Link two</a></li></ul>", LONG),
    (f"<p>{LONG}</p><div hidden>{LONG}</div><p>5 &lt; 6 &#233;</p>", f"{LONG}\n5 < 6 é"),
    (f"<html><head><title>Name</title><meta charset=utf-8><body><p>{LONG}</p>", LONG),
    (f"<head><title>Name</title><link href=a><p>{LONG}</p>", LONG),
    (f"<svg/><p>{LONG}</p><svg><text>no</text></svg><script src='a'/><p>{LONG}</p><script>no</script>", f"{LONG}\n{LONG}"),
    (f"<script src=/a/>no</script><button>Go<p>{LONG}</p>", f"Go\n{LONG}"),
    (f"<div class='content has-sidebar'><p>{LONG}</p><p>{LONG}</p><div class=sidebar><p>{LONG}</p></div></div>", f"{LONG}\n{LONG}"),
    (f"<div class='content has-sidebar'><p>{LONG}</p><nav>{LONG}</nav><div hidden>{LONG}</div></div>", LONG),
    (f"<article><img alt='don't' title=\"a > b\"><p>{LONG}</p><p>It's late.</p></article>", f"{LONG}\nIt's late."),
    (f"<article><p>{LONG}</p><section id='market-share'><h2 id=legal>Shares</h2><p>{LONG}</p></section><div class='search-engines'>{LONG}</div></article>",
     f"{LONG}\nShares\n{LONG}\n{LONG}"),
    (f"<article><p>{LONG}</p><div class='newsletter-signup box'>{LONG}</div><ol class=reader-comments><li id=comment-12>{LONG}</li></ol></article>", LONG),
    (f"<article><p>{LONG}</p><ul><li>First item</li><li>Last item</li></ul></article><div><a href=a>One</a></div><div><a href=b>Two</a></div>",
     f"{LONG}\nFirst item\nLast item"),
    (f"<header>Site name</header><main><header><h1>Title</h1></header><p>{LONG}</p></main>", f"Title\n{LONG}"),
    (f"<article><p>{LONG}</p><p><a href=a>{LONG}</a></p><p>{LONG}</p><ul><li><a href=b>{LONG}</a></li><li><a href=c>{LONG}</a></li></ul></article>",
     f"{LONG}\n{LONG}\n{LONG}"),
    ("<article " + "a=\"x\" " * 3000, "<article " + "a=\"x\" " * 2999 + "a=\"x\""),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_blocks_send_no_empty_ranges():
    rows = pa.record_batch({"block": [1, 1, 2], "row": [0, 1, 2], "text": [b"a b a", None, None], "target": [True, False, False]},
                           pa.schema([("block", pa.int64()), ("row", pa.int64()), ("text", pa.string()), ("target", pa.bool_())]))
    sent = [r for batch in lm_scores._sent(10_000)(iter([rows])) for r in batch.to_pylist()]
    assert Counter(r["block"] for r in sent) == {1: 4, 2: 1}  # two words and two pairs; a block without words has a row all the same
