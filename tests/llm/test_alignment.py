"""Token alignment against a plain loop over the bytes of each text."""

import hashlib
import os
from collections import Counter, defaultdict

import duckdb
import sentencepiece
from tokenizers import Tokenizer, decoders

from txnrisk.llm.alignment import aligned_documents, aligned_tokens

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def byte_values():
    """The byte of each character that a byte-level vocabulary writes, as its decoder has it."""
    decoder, found = decoders.ByteLevel(), {}
    for point in range(33, 324):
        text = decoder.decode([chr(point)])
        if len(text) == 1 and text != "�" and ord(text) < 128:
            found[chr(point)] = ord(text)
    high = [b for b in range(128, 256) if b >= 161 and b != 173]
    found |= {chr(b): b for b in high}
    return found | {chr(256 + 33 + k): 127 + k for k in range(34)} | {chr(323): 173}


def expected(texts):
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    value = byte_values()
    rows, held = [], []
    for text in texts:
        whole = b" " + (text or "").encode()
        a = [(i, bytes(value[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
        if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
            a = b = []
        covers = [[k for k, (_, token) in enumerate(side) for _ in token] for side in (a, b)]
        links = sorted(set(zip(*covers)))
        groups, start = [], [0, 0]
        for at in range(1, len(covers[0]) + 1):
            if at == len(covers[0]) or all(c[at] != c[at - 1] for c in covers):
                ends = [c[at - 1] + 1 for c in covers]
                groups.append("|".join(",".join(str(i) for i, _ in side[s:e]) for side, s, e in zip((a, b), start, ends)))
                start = ends
        held.append([(a[i][0], b[j][0]) for i, j in links])
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows.append((len(a), len(b), len(groups), len(links), digest))
    counts = Counter(pair for links in held for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    return [(k, *row[:4], sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links), row[4])
            for k, (row, links) in enumerate(zip(rows, held))]


def test_alignment_equals_a_loop_over_bytes(spark, data_root):
    texts = [None, "", " ", "a", "  two  spaces \n\n and\ttabs ", "<|endoftext|> <s> </s>", "lower ▁ line", "naïve 日本語 😀 é",
             "\u0000 zero", "\r\n", "aaaaaaaa" * 2000, "don't stop... believing, 12345.678", "don't stop"]
    texts += [t for t, in duckdb.sql(f"select text from '{data_root}/sf0.001/documents.parquet' order by doc_id").fetchall()]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    found = aligned_tokens(docs, *FILES)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, found.collect())) == expected(texts)


def test_no_rows(spark):
    assert aligned_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0


def test_every_document_has_a_row(spark, data_root):
    assert aligned_documents(spark, f"{data_root}/odd").count() == spark.read.parquet(f"{data_root}/odd/documents.parquet").count()
