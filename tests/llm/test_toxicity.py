import numpy as np

from txnrisk.llm import toxicity

# Invented texts: "blarg" and "snerk" play the part of insults.
CLEAN = [f"a quiet note about item {i} and the garden" for i in range(60)]
TOXIC = [f"you blargish snerk, note {i} is for the garden" for i in range(60)]


def test_subwords_of_a_word():
    buckets, owners = toxicity.word_grams(["ab", "abcde", "ab"])
    of = [sorted(buckets[owners == i].tolist()) for i in range(3)]
    assert of[0] == of[2] and len(of[0]) == 2 + 1 + 1  # <ab ab> <ab> and the word
    assert len(of[1]) == 5 + 4 + 3 + 2 + 1
    assert len(set(of[0]) & set(of[1])) == 1  # <ab
    assert [len(x) for x in toxicity.word_grams([])] == [0, 0]


def test_misspelt_words_are_near(monkeypatch):
    model = toxicity.fit(CLEAN + TOXIC, [0] * 60 + [1] * 60)
    assert model.score("you blargissh snerkk") > 0.5 > model.score("a note about the garden")
    whole = model.score("word blargish note " * 50)
    monkeypatch.setattr(toxicity, "SLICE_BYTES", 30)  # long texts are read in pieces
    assert np.isclose(model.score("word blargish note " * 50), whole)
    assert model.score(None) == model.score("") == model.score("!?")


def test_every_subword_seen_has_a_vector():
    model = toxicity.fit(CLEAN + TOXIC, [0] * 60 + [1] * 60)
    buckets = set(toxicity.word_grams([w for t in CLEAN + TOXIC for w in t.replace(",", "").split()])[0].tolist())
    assert {*np.flatnonzero(model.weights).tolist()} == buckets


def test_scores_equal_a_loop_over_words():
    model = toxicity.fit(CLEAN + TOXIC, [0] * 60 + [1] * 60)
    for text in ("you blargissh, you!", "note 7", "x" * 300 + " snerk"):
        words = text.replace(",", "").replace("!", "").split()
        total = sum(model.weights[b] for w in words for b in toxicity.word_grams([w])[0])
        assert np.isclose(model.score(text), 1 / (1 + np.exp(-model.bias - total / len(words))), atol=1e-5)


def test_averages_equal_dense_matrices():
    texts = ["ab abc ab", "", "abc", "zz"]
    bags = toxicity.Bags.of(texts)
    dense = np.zeros((len(texts), len(bags.buckets)))
    for row, text in zip(dense, texts):
        for word in text.split():
            for bucket in toxicity.word_grams([word])[0]:
                row[np.searchsorted(bags.buckets, bucket)] += 1 / len(text.split())
    values = np.arange(len(bags.buckets)) + 1.0
    assert np.allclose(bags.to_texts(values), dense @ values) and np.allclose(bags.to_grams(np.array([1, 2, 3, 4])), [1, 2, 3, 4] @ dense)
    assert (bags.holders(np.array([0, 0, 1, 1])) == [(dense[:2] > 0).sum(axis=0), (dense[2:] > 0).sum(axis=0)]).all()


def test_one_label_or_none():
    assert toxicity.fit([], []).score("x") < 0.01 and toxicity.fit(["a"], [0]).score("x") < 0.01
    assert toxicity.fit(["a"], [1]).score("x") > 0.99


def test_held_out_documents(spark, data_root):
    found = toxicity.document_toxicity(spark, f"{data_root}/sf0.1").where("held_out")
    rows = found.join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id").collect()
    hits, flagged, toxic = (sum(f(r) for r in rows) for f in (lambda r: r.predicted * r.toxic, lambda r: r.predicted, lambda r: r.toxic))
    assert hits >= 0.85 * toxic and hits >= 0.85 * flagged


def test_odd_documents(spark):
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate([*CLEAN, *TOXIC, None, ""])] + [(1, CLEAN[1], None), (None, "you snerk", None)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i >= 60)) for i in range(120)] + [(3, None), (None, 1), (4, 0), (999, 1)], "doc_id long, toxic int")
    kept = toxicity.without_toxic(docs, toxicity.fit_documents(docs, labels))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(60), 120, 121}
    assert toxicity.without_toxic(docs.limit(0), toxicity.fit_documents(docs, labels.limit(0))).count() == 0
