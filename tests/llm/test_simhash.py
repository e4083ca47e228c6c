import random
import re

import numpy as np
import xxhash

from txnrisk.llm import simhash
from txnrisk.llm.components import connected_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(links, nodes):
    root = {n: n for n in nodes}
    for a, b in links:
        ra, rb = root[a], root[b]
        if ra != rb:
            root = {n: min(ra, rb) if r in (ra, rb) else r for n, r in root.items()}
    return root


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def near_values(seed, n=400):
    rng = random.Random(seed)
    out = {0, (1 << 64) - 1, 1, 3, 7, 15}
    while len(out) < n:
        x = rng.getrandbits(64)
        for _ in range(rng.choice([1, 1, 2, 12])):
            out.add(x)
            for _ in range(rng.randint(1, 3)):
                x ^= 1 << rng.randrange(64)
    return sorted(out)


def test_fingerprint_equals_the_definition(monkeypatch):
    monkeypatch.setattr(simhash, "SLICE_BYTES", 50)  # long texts are read in pieces
    for text in [None, "", " \n", "One", "one two", "A b\tC d", "été x y z É", "w " * 99, " ".join(map(str, range(300)))]:
        assert simhash.fingerprint(text) == plain_fingerprint(text), text


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MAX_PAIRS", 50)
    values = near_values(1)
    frame = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    edges = [(a, b) for a, b in simhash.linked_fingerprints(frame).collect()]
    assert all(bin((a ^ b) & (2**64 - 1)).count("1") > 0 for a, b in edges)
    pairs = [(signed(a), signed(b)) for i, a in enumerate(values) for b in values[:i] if bin(a ^ b).count("1") <= 2]
    nodes = sorted(map(signed, values))
    assert plain_components(edges, nodes) == plain_components(pairs, nodes)
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert {n: found.get(n, n) for n in nodes} == plain_components(pairs, nodes)


def test_trie_walk_finds_each_pair_once():
    values = np.array(near_values(2, 300), np.uint64)
    got = sorted((int(a), int(b)) for i, j in simhash.trie_pairs(values, 1, 2) for a, b in zip(i, j))
    want = [(i, j) for j in range(len(values)) for i in range(j)
            if int(values[i]) >> 63 == int(values[j]) >> 63 and bin(int(values[i]) ^ int(values[j])).count("1") <= 2]
    assert got == sorted(want)


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(5, 5), (None, 3), (1000, 999)], "a long, b long")
    assert {c for _, c in connected_components(edges).collect()} == {0, 999}


def test_documents(spark, tmp_path):
    base = " ".join(f"word{i}" for i in range(3000))
    rows = [(7, base), (3, base.upper()), (9, base + " more"), (4, None), (5, ""), (6, "other text here"), (6, "other text here"),
            (None, base), (None, "nobody owns this")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, hash string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    out = simhash.near_duplicate_components(spark, str(tmp_path)).collect()
    assert sorted(str((r.doc_id, r.fingerprint)) for r in out) == sorted(str((i, f"{plain_fingerprint(t):016x}")) for i, t in rows)
    assert {(r.doc_id, r.component_id) for r in out} == {(7, 3), (3, 3), (9, 3), (4, 4), (5, 4), (6, 6), (None, 3), (None, None)}
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == ["3", "4", "6", "None"]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
