import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from txnrisk.llm import language
from txnrisk.llm.common import bounded_sample

# Invented sample sentences.
TEXTS = {"en": ["the cat sat on the mat", "then the other thing", ""], "fr": ["le chat est sur la table", "été à la plage"]}


def plain_bits(sample, text, order):
    """Code length of a text by walking the contexts one byte at a time."""
    trees = defaultdict(Counter)
    for t in sample:
        data = b" " * order + t.encode()
        for i in range(order, len(data)):
            for k in range(order + 1):
                trees[data[i - k:i]][data[i]] += 1
    data, total = b" " * order + text.encode(), 0.0
    for i in range(order, len(data)):
        for k in range(order, -1, -1):
            seen = trees.get(data[i - k:i], Counter())
            n, distinct = sum(seen.values()), len(seen)
            if seen[data[i]]:
                total += math.log2((n + distinct) / seen[data[i]])
                break
            total += math.log2((n + distinct) / distinct) if n else 0
        else:
            total += 8
    return total


@pytest.mark.parametrize("slice_bytes", [7, 1 << 20])
def test_code_lengths_equal_a_walk_through_the_trees(monkeypatch, slice_bytes):
    monkeypatch.setattr(language, "SLICE_BYTES", slice_bytes)  # long texts are read in pieces
    trees = language.ContextTrees.fit(TEXTS, order=3)
    texts = ["the table", "", "x", "été 123 ???", "chat chat the thing \0 ß", " "]
    parts = [t.encode() for t in texts]
    got = trees.code_lengths(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)]))
    want = [[plain_bits(sample, t, 3) for sample in TEXTS.values()] for t in texts]
    assert np.allclose(got, want, rtol=1e-5, atol=1e-3)


def test_texts_without_letters_and_without_training():
    trees = language.ContextTrees.fit(TEXTS)
    found, score = language.identify(pa.array([None, "", "12 !", "the thing", "la plage est"]), trees)
    assert found == ["und", "und", "und", "en", "fr"]
    assert (score[:3] == 0).all() and (score[3:] > 0.5).all() and (score <= 1).all()
    assert language.identify(pa.array(["text"]), language.ContextTrees.fit({}))[0] == ["und"]


def test_numbers_are_no_letters():
    trees = language.ContextTrees.fit(TEXTS)
    assert language.identify(pa.array(["²", "½ ①", "Ⅻ", "_", "é"]), trees)[0][:4] == ["und"] * 4


def test_long_texts_teach(spark):
    rows = [(i, "the cat sat on the mat " * 6, "en") for i in range(60)] + [(100 + i, "le chat est sur la table " * 1000, "fr") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.identify(pa.array(["le chat", "the cat"]), language.fit_documents(docs))[0] == ["fr", "en"]
    sample = bounded_sample(docs, docs, "lang", 600, 10).groupBy("lang").count().collect()  # a first text is taken however long it is
    assert {r.lang: r["count"] for r in sample} == {"en": 1, "fr": 1}


def test_held_out_documents(spark, data_root):
    found = language.document_languages(spark, f"{data_root}/sf0.01").where("held_out")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = found.join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(rows) > 200 and sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)


def test_odd_documents(spark):
    rows = [(1, "the cat", "en"), (1, "the cat", "en"), (None, "le chat", "fr"), (3, None, "fr"), (5, "le chat", None), (7, "la table " * 9000, "fr"), (8, "la table", "fr")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, score string")
    trees = language.fit_documents(docs)
    assert trees.languages == ["en", "fr"]
    out = language.with_language(docs, trees)
    assert out.count() == len(rows) and {r.lang_pred for r in out.where("row.text is null").collect()} == {"und"}
    assert language.with_language(docs.limit(0), language.fit_documents(docs.limit(0))).count() == 0
