import math
import random

import pytest

from txnrisk.llm import top_k


def plain(rows, k):
    weights = {(i, tuple(math.floor(256 * x) for x in v)) for i, v in rows
               if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q, a in weights:
        if q % 50 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in weights if i != q)[:k]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(out)


@pytest.mark.parametrize("block_rows, chunk_terms", [(7, 10), (2048, 1 << 20)])
def test_equals_all_inner_products(spark, monkeypatch, block_rows, chunk_terms):
    monkeypatch.setattr(top_k, "HELD_ROWS", 3 * block_rows)
    rng = random.Random(3)
    vector = lambda: [rng.choice([0.0, 0.001, -0.001, 0.5, rng.uniform(-1, 1)]) for _ in range(6)]
    rows = [(i, vector()) for i in range(160)]
    rows += [(200 + i, rows[50][1]) for i in range(9)] + [rows[100], (50, vector()), (None, vector()), (300, None), (350, [0.0] * 6),
                                                         (301, [1.0, None]), (400, [float("nan")] * 6), (302, [float("inf")]), (450, []), (303, [1.0] * 9)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", top_k.integer_vector("embedding").alias("vector"))
    got = top_k.top_k(frame.where("vec_id % 50 = 0"), frame.repartition(3), 5, block_rows, chunk_terms)
    assert sorted(map(tuple, got.collect())) == plain(rows, 5)


def test_few_and_no_rows(spark, tmp_path):
    rows = [(0, [1.0, 2.0], 1), (1, [0.5, 0.5], 1)]
    for n, want in ((2, [(0, 1, 1, 256 * 128 * 3)]), (1, []), (0, [])):
        spark.createDataFrame(rows[:n], "vec_id long, embedding array<float>, score int").write.parquet(f"{tmp_path}/{n}/embeddings.parquet")
        assert [tuple(r) for r in top_k.similar_embeddings(spark, f"{tmp_path}/{n}").collect()] == want
