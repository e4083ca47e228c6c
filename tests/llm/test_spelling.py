"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from txnrisk.llm.spelling import near_pairs, near_words, spelling_variants

SCHEMA = "doc_id long, text string, word string"


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts, min_length, min_count, ratio):
    lower = [re.sub("[A-Z]", lambda x: x[0].lower(), t or "") for t in texts]
    counts = Counter(w for t in lower for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= min_length)
    counts = {w: n for w, n in counts.items() if n >= min_count}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= ratio * counts[w] else None
    rows = set()
    for w, form in forms.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.add((w, form, root, counts[w], len(near[w]), counts[form] if form else None))
    return rows


def test_pairs_of_random_words():
    r = random.Random(1)
    for _ in range(300):
        words = sorted({"".join(r.choices("abé", k=r.randint(0, 6))) for _ in range(r.randint(0, 30))})
        found = near_pairs(words)
        assert len(found) == len(set(found))
        assert {frozenset(p) for p in found} == {frozenset((i, j)) for i in range(len(words)) for j in range(i) if one_edit(words[i], words[j])}


@pytest.mark.parametrize("min_length", [1, 4])
def test_variants_equal_a_comparison_of_all_pairs(spark, min_length):
    r = random.Random(min_length)
    words = ["".join(r.choices("aBéz", [5, 2, 1, 1], k=r.randint(1, 9))) for _ in range(400)]
    texts = [" ".join(r.choices(words, [1 / (k + 1) for k in range(400)], k=200)) for _ in range(40)]
    texts += [None, "", "1 ×÷ ß", "ab" * 3000 + " " + "ab" * 3000, texts[0]]  # no words, a very long word, a copy
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], SCHEMA)
    found = spelling_variants(docs, min_length=min_length, min_count=2, ratio=2)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(x) for x in found.collect()} == expected(texts, min_length, 2, 2)


def test_large_partitions_are_halved_again(spark):
    r = random.Random(5)
    words = sorted({"".join(r.choices("abc", k=r.randint(5, 8))) for _ in range(1500)})
    table = spark.createDataFrame([(w, r.randint(1, 9)) for w in words], "word string, n long")
    rows = lambda most: sorted(map(tuple, near_words(table, most).collect()))
    assert rows(20) == rows(10_000)
    assert {w: n for w, n, _, _ in rows(20)} == {w: n for w in words if (n := sum(one_edit(v, w) for v in words))}


def test_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
