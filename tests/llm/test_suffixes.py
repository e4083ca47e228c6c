"""Removal of repeated strings against a table of all windows in plain Python."""

import random

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from txnrisk.llm import suffixes
from txnrisk.llm.suffixes import repeated_windows, without_repeated_strings


def removed_bytes(docs, size):
    """Of each (id, text), in the order given, the places of its removed bytes."""
    order = sorted(range(len(docs)), key=lambda k: docs[k][0])
    seen, found = set(), {}
    for k in order:
        text = (docs[k][1] or "").encode()
        gone = set()
        for at in range(len(text) - size + 1):
            window = text[at:at + size]
            if window in seen:
                gone.update(range(at, at + size))
            seen.add(window)
        found[k] = gone
    return [found[k] for k in range(len(docs))]


def kept(text, gone):
    return bytes(b for k, b in enumerate((text or "").encode()) if k not in gone)


def test_windows_of_random_texts():
    r = random.Random(3)
    for _ in range(200):
        size = r.randint(3, 12)
        texts = list(dict.fromkeys(bytes(r.choices(b"ab\x00", k=r.randint(size, 40))) for _ in range(r.randint(1, 8))))
        keys = r.sample(range(50), len(texts))
        found = repeated_windows(texts, np.array(keys) << 32, size)
        seen = set()
        for k in sorted(range(len(texts)), key=keys.__getitem__):
            windows = [texts[k][a:a + size] for a in range(len(texts[k]) - size + 1)]
            expected = []
            for w in windows:
                expected.append(w in seen)
                seen.add(w)
            assert found[k].tolist() == expected


@pytest.mark.parametrize("block, many", [(1 << 24, 1000), (5000, 1000), (5000, 2)])
def test_removal_equals_a_table_of_all_windows(spark, monkeypatch, block, many):
    monkeypatch.setattr(suffixes, "BLOCK_BYTES", block)
    monkeypatch.setattr(suffixes, "ANCHOR_SEGMENTS", many)
    r = random.Random(9)
    words = lambda n: " ".join("".join(r.choices("abcdeé", k=r.randint(1, 7))) for _ in range(n))
    shared = [words(40) for _ in range(6)]
    line = words(9)
    texts = [None, "", "a" * 5000, " \n" * 300, "short", "x" * 100, shared[0]]
    texts += [words(r.randint(0, 60)) + r.choice(shared)[r.randint(0, 50):] + line + words(r.randint(0, 60)) for _ in range(80)]
    texts += texts[20:30] + [t[:150] + "+" + t[150:] for t in texts[30:40]]
    docs = [(k * 7919 % 1009, t, "x") for k, t in enumerate(texts)]
    found = without_repeated_strings(spark.createDataFrame(docs, "doc_id long, text string, kept string").repartition(4)).collect()
    expected = {i: (len((t or "").encode()), kept(t, gone), gone) for (i, t, _), gone in zip(docs, removed_bytes(docs, 100))}
    assert len(found) == len(docs)
    for row in found:
        size, left, gone = expected[row.doc_id]
        assert (row.n_bytes, bytes(row.kept)) == (size, left), row.doc_id
        assert {k for s in row.spans for k in range(s.start, s.end)} == gone
        assert all(a.end < b.start for a, b in zip(row.spans, row.spans[1:]))


def test_repeated_rows_are_one_document(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=300))
    rows = [(5, text), (5, text), (None, text[:200]), (9, text), (9, text[100:])]
    found = without_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, len(r.kept)) for r in found) == [(0, 200, 200), (5, 300, 100), (5, 300, 100), (9, 200, 0), (9, 300, 0)]


def test_no_rows(spark):
    assert without_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("many", [1000, 2])
def test_a_block_is_compared_in_small_parts(monkeypatch, many):
    monkeypatch.setattr(suffixes, "PART_SEGMENTS", 50)
    monkeypatch.setattr(suffixes, "BATCH_ROWS", 20)
    monkeypatch.setattr(suffixes, "ANCHOR_SEGMENTS", many)
    texts = ["".join(random.Random(k % 30).choices("abcdefgh", k=2000 + k)).encode() for k in range(40)]
    anchors = np.unique(np.concatenate([suffixes.segments(np.frombuffer(t, np.uint8), 100)[0] for t in texts]))
    row = {"block": 7, "doc_id": [*range(40)], "hash": [*range(40)], "n_bytes": [len(t) for t in texts], "data": zstandard.compress(b"".join(texts)),
           "shared": anchors.tolist(), "crowded": anchors[::50].tolist()}
    found = list(suffixes._candidates(100)(iter([pa.RecordBatch.from_pylist([row])])))
    assert len(found) > 10 and max(batch.num_rows for batch in found) <= 20
    rows = [r for batch in found for r in batch.to_pylist()]
    assert len({r["content"] for r in rows if r["content"]}) == sum(r["content"] is not None for r in rows)
    gone = {(r["place"], at) for r in rows if r["content"] is None for at in range(r["start"], r["start"] + r["size"])}
    assert {k for k, _ in gone} == set(range(30, 40)) and len(gone) >= 10 * 1900
