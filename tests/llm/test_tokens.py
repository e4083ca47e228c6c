import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from txnrisk.llm import simple8b, tokens

PATH = tokens.default_tokenizer()
TOKENIZER = Tokenizer.from_file(PATH)
ENCODER = tokens.Encoder(PATH)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60000), st.integers(0, 2**64 - 1)), max_size=400))
def test_numbers_survive_packing(numbers):
    packed = simple8b.pack(np.array(numbers, np.uint64))
    assert simple8b.unpack(*packed, len(numbers)).tolist() == numbers


def test_small_numbers_share_words():
    assert len(simple8b.pack(np.ones(1280, np.uint64))[0]) == 30  # 60 + 60 + 8 of each block
    assert len(simple8b.pack(np.full(1280, 50000, np.uint64))[0]) == 430


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab'sé1.,!²\0 \n\t  \x1c<|>"), max_size=30), max_size=4))
def test_pieces_encode_like_whole_texts(texts):
    ids, sizes = ENCODER.encode(texts)
    want = [TOKENIZER.encode(t, add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])][:len(texts)] == want


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(tokens, "SLICE_BYTES", 7)
    for text in ["one two  three   four \n five " * 9, " " * 50, "x" * 50, "a  " * 30, "\n \n " * 20 + "end", "<|endoftext|> a <|endoftext|>"]:
        assert ENCODER.encode([text])[0].tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids, repr(text)


def test_files_hold_every_document_in_order(spark, tmp_path):
    texts = {5: "Hello  world\n", 1: None, 9: "", 2: "naïve café " * 500, -3: "a b", 7: "<|endoftext|> x"}
    rows = [(i, t, 1) for i, t in texts.items()] + [(5, "Hello  world\n", 2), (None, "no id", 3)]
    spark.createDataFrame(rows, "doc_id long, text string, start long").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    got = tokens.encoded_documents(spark, str(tmp_path)).orderBy("start").collect()
    start = 0
    assert [r.doc_id for r in got] == [None, -3, 1, 2, 5, 5, 7, 9]
    for r in got:
        text = "no id" if r.doc_id is None else texts[r.doc_id] or ""
        ids = np.array(TOKENIZER.encode(text, add_special_tokens=False).ids + [2], "<u4")
        assert tuple(r) == (r.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_ids_are_read_back_and_empty_tables_work(spark, tmp_path):
    docs = spark.createDataFrame([(1, "to be"), (2, "or not")], "doc_id long, text string")
    tokens.write_tokens(docs, f"{tmp_path}/a", PATH)
    got = {r.doc_id: r.ids for r in tokens.read_tokens(spark, f"{tmp_path}/a").collect()}
    assert got == {i: TOKENIZER.encode(t).ids + [2] for i, t in docs.collect()}
    tokens.write_tokens(docs.limit(0), f"{tmp_path}/b", PATH)
    assert tokens.read_tokens(spark, f"{tmp_path}/b").count() == 0
