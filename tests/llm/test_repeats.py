import random

import numpy as np

from txnrisk.llm import repeats


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(1, 9))) for _ in range(n))


def as_bytes(text):
    return np.frombuffer(text.encode(), np.uint8)


def test_gear_hash_rolls():
    data = as_bytes(prose(1, 20))
    want = [sum(int(repeats.GEAR[data[i - j]]) << j for j in range(min(16, i + 1))) % 2**32 for i in range(len(data))]
    assert repeats.gear_hashes(data).tolist() == want


def test_passages_hold_whole_words_and_survive_insertions(monkeypatch):
    shared = prose(2, 300)
    texts = [prose(3, 40) + " " + shared, "x " + shared + "\n" + prose(4, 10)]
    found = []
    for text in texts:
        spans = list(zip(*(x.tolist() for x in repeats.passages(as_bytes(text)))))
        assert all(20 <= len(text[a:b].split()) and f" {text} "[a] in " \n" and f" {text} "[b + 1] in " \n" for a, b in spans)
        found.append({text[a:b] for a, b in spans})
        whole = spans
        with monkeypatch.context() as m:
            m.setattr(repeats, "SLICE_BYTES", 50)  # long texts are read in slices
            assert list(zip(*(x.tolist() for x in repeats.passages(as_bytes(text))))) == whole
    assert len(found[0] & found[1]) >= 30
    assert [len(x) for x in repeats.passages(as_bytes(prose(5, 19)))] == [0, 0]


def test_shared_passages_are_cut_but_once(spark):
    shared = [prose(i, 51) for i in range(100, 140)]
    rows = [(i, f"{prose(i, 60)} {shared[i % 40]}\n{prose(i + 5000, 30)}", "x") for i in range(80)]
    rows += [(900, prose(900, 80), "x"), (901, None, None), (902, "", None), (None, prose(901, 50), "x"), (900, prose(900, 80), "x"), (903, "one " * 500, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = repeats.without_repeats(docs).collect()
    assert len(found) == len(rows)
    assert {r.row.doc_id for r in found if r.repeats} == set(range(80))
    cut = [r for r in found if r.removed_bytes]
    assert len({r.row.doc_id % 40 for r in cut}) == len(cut) == 40
    for r in cut:  # what is gone stands in the other document
        assert len(r.row.text.encode()) - len(r.text.encode()) == r.removed_bytes
        assert set(r.row.text.split()) - set(r.text.split()) <= set(shared[r.row.doc_id % 40].split())
    assert all(r.text == r.row.text for r in found if not r.removed_bytes)
    assert repeats.without_repeats(docs.limit(0)).count() == 0
