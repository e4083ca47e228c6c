import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from txnrisk.llm import mixing


def plain_targets(sizes):
    """Share out by weight, again and again, until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full, left = {}, sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = [s for s in open_ if share[s] > 3 * sizes[s]]
        if not above:
            return full | share
        for s in above:
            full[s] = 3 * sizes[s]
            left -= full[s]


def rows(seed):
    rng = random.Random(seed)
    names = ["a", "B", "é", "", None, "z", "hot", "tiny"]
    out = [(i, " ".join("w" * rng.randint(1, 4) for _ in range(rng.randint(0, 60))), rng.choice(names + ["hot"] * 6)) for i in range(700)]
    return out + [(900, None, "a"), (901, "one\u00a0word\x0b two\n", "tiny"), (901, "one\u00a0word\x0b two\n", "tiny"), (None, "x y", None),
                  (902, None, "no words"), (903, "w " * 5000, "long")]


@pytest.mark.parametrize("seed", [1, 2])
def test_every_source_meets_its_target(spark, tmp_path, seed):
    data = rows(seed)
    spark.createDataFrame([(*r, 7) for r in data], "doc_id long, text string, source string, size long").write.parquet(f"{tmp_path}/documents.parquet")
    got = mixing.mixed_sources(spark, str(tmp_path)).collect()
    words = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert sorted(str((r.doc_id, r.size, r.source)) for r in got) == sorted(str((i, words(t), s)) for i, t, s in data)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size and r.copies * r.size >= r.taken
    want = plain_targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 0.51
    again = mixing.mixed_sources(spark, str(tmp_path)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_ranges_do_not_change_the_mix(spark):
    docs = spark.createDataFrame(rows(3), "doc_id long, text string, source string")
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    one, many = (sorted(map(str, mixing.mix_sources(sized, range_bits=b).collect())) for b in (1, 10))
    assert one == many


def test_mixed_documents_are_whole_rows(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "ab"[i % 10 == 0], i) for i in range(100)], "doc_id long, text string, source string, taken long")
    got = mixing.mixed_documents(docs)
    assert got.columns == docs.columns
    counts = {r.source: r.n for r in got.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert counts == {"a": 72, "b": 29}  # 714.3 and 285.7 words
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
