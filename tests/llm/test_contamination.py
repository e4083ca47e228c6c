import hashlib
import re

import pytest
from pyspark.sql import functions as F

from txnrisk.llm import contamination

ITEM = " ".join(f"w{i}" for i in range(20))
# Texts made up for the test.
ITEMS = [(1, ITEM), (2, "Short One"), (3, None), (4, "..."), (5, ITEM), (10, "été à Paris")]
DOCS = [
    (1, f"before {ITEM.upper()}, after"), (2, " ".join(f"w{i}" for i in range(12))), (3, None), (4, ""),
    (5, "a short, one and SHORT-ONE again"), (6, "x " * 3000 + ITEM), (7, "short"), (8, "one short one"),
    (8, "one short one"), (None, "short one"), (9, "w1 " * 40), (11, "vu: Été à paris; été"), (12, "!?"),
    (13, " ".join(f"w{i}" for i in range(3, 20)) + " " + " ".join(f"w{i}" for i in range(15))),
]


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text):
    found, hit, items = words(text), set(), set()
    for item, passage in ITEMS:
        w = words(passage)
        n = min(13, len(w))
        windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()
        for i in range(len(found) - n + 1):
            if tuple(found[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                items.add(str(item))
    digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
    return len(found), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(found)


def tables(spark, folder, docs=DOCS, items=ITEMS):
    spark.createDataFrame(docs, "doc_id bigint, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_counts_equal_a_scan_word_by_word(spark, tmp_path):
    got = contamination.benchmark_contamination(spark, tables(spark, tmp_path)).drop("spans").collect()
    key = lambda r: (r[0] is not None, r[0] or 0)
    assert sorted(map(tuple, got), key=key) == sorted(((i, *expected(t)) for i, t in DOCS), key=key)


def test_parts_of_a_large_benchmark_give_the_same(spark):
    docs = spark.createDataFrame(DOCS, "n_words bigint, text string")  # a clashing name
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    whole, parted = (sorted(map(str, contamination.scan_documents(docs, items, part_bytes=n).collect())) for n in (1 << 20, 150))
    assert whole == parted


def test_spans_are_cut_and_other_text_stays(spark):
    docs = spark.createDataFrame([(1, f"é before {ITEM}, after"), (2, "fine"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert {r.doc_id: r.text for r in contamination.without_spans(docs, items).collect()} == {1: "é before , after", 2: "fine", 3: None}
    assert [r.doc_id for r in contamination.clean_documents(docs, items).orderBy("doc_id").collect()] == [2, 3]


@pytest.mark.parametrize("docs, items", [([], ITEMS), (DOCS, [])])
def test_empty_tables(spark, tmp_path, docs, items):
    out = contamination.benchmark_contamination(spark, tables(spark, tmp_path, docs, items))
    assert out.count() == len(docs) and out.where("contaminated").count() == 0
