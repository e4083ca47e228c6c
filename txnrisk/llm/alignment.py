"""Aligns what two tokenizers make of the same text, and counts which of their tokens go together.

Both cut a text into stretches of bytes. The start of each token lies in one
token of the other tokenizer, which an as-of join by document finds; the two
directions together are all overlaps. Where both have a token's end, a group of
tokens ends that stands for the same text on both sides.

How often two ids overlap is counted over all documents. Documents are packed in
blocks that list each pair of ids once, so pairs are shuffled by block and not
by document, and the totals come back to the block.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import SLICE_BYTES, read_table, saved
from txnrisk.llm.tokens import Encoder, default_tokenizer

BLOCK_BYTES = 8 * SLICE_BYTES
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class BytePairs:
    """A byte-level vocabulary; the text begins with a space, and special tokens in it are plain text."""

    def __init__(self, path: str):
        self.encoder = Encoder(path)
        self.encoder.tokenizer.encode_special_tokens = True
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves; the others follow from U+0100 on
        characters = dict(zip(map(chr, shown), shown)) | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*shown}))}
        names = self.encoder.tokenizer.get_vocab()
        self.tokens = [b""] * (max(names.values()) + 1)
        for name, k in names.items():
            self.tokens[k] = bytes(characters[c] for c in name) if all(c in characters for c in name) else name.encode()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = self.encoder.encode([" " + t for t in texts])
        return ids.astype(np.int64), sizes


class Pieces:
    """A SentencePiece vocabulary with byte fallback, which puts a space before the text itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(self.model.get_piece_size())
        self.tokens = [bytes([int(self.model.id_to_piece(k)[3:-1], 16)]) if self.model.is_byte(k)
                       else self.model.id_to_piece(k).replace("▁", " ").encode() for k in every]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self.model.encode(texts, num_threads=1)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int64, int(sizes.sum())), sizes


@dataclass
class Tokens:
    """The tokens of several texts that follow each other: their text's number, id, first byte and end."""
    doc: np.ndarray
    id: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Aligner:
    """Aligns the tokens of a byte-level vocabulary (a) and of a SentencePiece vocabulary (b)."""

    def __init__(self, a: str, b: str):
        self.sides = BytePairs(a), Pieces(b)
        self.lengths = [np.array([len(t) for t in side.tokens]) for side in self.sides]
        sizes = [len(side.tokens) for side in self.sides]
        self.b_size = sizes[1]
        self.offsets = np.cumsum([0, sizes[0], sizes[0], sizes[1]])  # a within a group, a at its end, b within, b at the end
        self.written = np.array([f"{k}{mark}" for n, mark in zip((sizes[0], sizes[0], sizes[1], sizes[1]), ",|,;") for k in range(n)], object)

    def tokens(self, texts: list[str]) -> tuple[Tokens, Tokens]:
        """The tokens of all texts that both vocabularies write out byte by byte; others have none."""
        encoded = [side.encode(texts) for side in self.sides]
        whole = np.array([bool(t) for t in texts])
        for side, (ids, sizes) in zip(self.sides, encoded):
            parts, ends = list(map(side.tokens.__getitem__, ids.tolist())), np.cumsum(sizes).tolist()
            whole &= [b"".join(parts[a:b]) == b" " + t.encode() for a, b, t in zip([0, *ends], ends, texts)]
        found = []
        for (ids, sizes), lengths in zip(encoded, self.lengths):
            doc = np.repeat(np.arange(len(texts)), sizes)
            kept = whole[doc]
            doc, ids = doc[kept], ids[kept]
            end = np.cumsum(lengths[ids])
            found.append(Tokens(doc, ids, end - lengths[ids], end))
        return found[0], found[1]

    def align(self, texts: list[str]) -> tuple[dict[str, np.ndarray], list[str], pd.DataFrame]:
        """Counts of each text, its groups as text (``a1,a2|b1;a3|b2,b3``), and all links: ``doc``, ``a``, ``b``."""
        a, b = self.tokens(texts)
        links = overlaps(a, b)
        shared = a.end[np.isin(a.end, b.end, assume_unique=True)]
        count = lambda doc: np.bincount(doc, minlength=len(texts))
        last = np.isin(a.end, shared, assume_unique=True), np.isin(b.end, shared, assume_unique=True)
        counts = dict(zip(COUNTS, (count(a.doc), count(b.doc), count(a.doc[last[0]]), count(links["doc"].to_numpy()))))
        groups = [np.searchsorted(shared, side.end) for side in (a, b)]
        places = (np.arange(len(a.id)) + np.searchsorted(groups[1], groups[0]),
                  np.arange(len(b.id)) + np.searchsorted(groups[0], groups[1], side="right"))
        order = np.zeros(len(a.id) + len(b.id), np.int64)
        order[places[0]] = a.id + self.offsets[last[0].astype(int)]
        order[places[1]] = b.id + self.offsets[2 + last[1].astype(int)]
        written, ends = self.written[order].tolist(), np.cumsum(counts["n_a"] + counts["n_b"]).tolist()
        return counts, ["".join(written[x:y])[:-1] for x, y in zip([0, *ends], ends)], links


def overlaps(a: Tokens, b: Tokens) -> pd.DataFrame:
    """``doc``, ``a`` and ``b`` of every two tokens of a text that share a byte."""
    left, right = (pd.DataFrame({"doc": t.doc, "start": t.start, name: t.id, f"{name}_start": t.start}) for t, name in ((a, "a"), (b, "b")))
    of_a = pd.merge_asof(left, right, on="start", by="doc")
    of_b = pd.merge_asof(right, left, on="start", by="doc")
    of_b = of_b[of_b["a_start"] < of_b["start"]]  # tokens that start together are in of_a already
    return pd.concat([of_a, of_b])[["doc", "a", "b"]]


_ALIGNERS: dict[tuple[str, str], Aligner] = {}


def aligner(a: str, b: str) -> Aligner:
    """The process's aligner for two vocabulary files."""
    if (a, b) not in _ALIGNERS:
        _ALIGNERS[a, b] = Aligner(a, b)
    return _ALIGNERS[a, b]


BLOCK = ("block string, doc_id array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, n_links array<bigint>, "
         "groups_sha256 array<string>, pairs array<bigint>, docs array<bigint>, n_pairs array<bigint>, place binary, times binary")


def _blocks(docs: DataFrame, a: str, b: str) -> DataFrame:
    """Documents in blocks: their counts, the ``pairs`` of ids in the block (a * size of b + b) and in how many ``docs`` each is.

    ``place`` and ``times`` say for each document which pairs it holds and how often.
    """
    def block(ids: list[int], texts: list[str]) -> dict:
        own = aligner(a, b)
        sizes = np.cumsum([len(t) for t in texts])
        row = {name: [] for name in [*COUNTS, "groups_sha256"]}
        keys, times, first = [], [], 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + SLICE_BYTES, side="right")))
            counts, groups, links = own.align(texts[first:last])
            for name in COUNTS:
                row[name] += counts[name].tolist()
            row["groups_sha256"] += [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
            pairs = (links["a"] * own.b_size + links["b"]).to_numpy(np.int64)
            key, n = np.unique((links["doc"].to_numpy(np.int64) + first) << 40 | pairs, return_counts=True)
            keys.append(key)
            times.append(n)
            first = last
        keys, times = np.concatenate(keys), np.concatenate(times)
        pairs, place, docs = np.unique(keys & ((1 << 40) - 1), return_inverse=True, return_counts=True)
        return row | {"block": uuid.uuid4().hex, "doc_id": ids, "pairs": pairs, "docs": docs,
                      "n_pairs": np.bincount(keys >> 40, minlength=len(texts)),
                      "place": place.astype("<u4").tobytes(), "times": times.astype("<u4").tobytes()}

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield as_batch(block(ids, texts))
                    ids, texts, size = [], [], 0
        if ids:
            yield as_batch(block(ids, texts))

    def as_batch(row: dict) -> pa.RecordBatch:
        kinds = {"block": pa.string(), "groups_sha256": pa.list_(pa.string()), "place": pa.binary(), "times": pa.binary()}
        names = [column.split()[0] for column in BLOCK.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([row[n]], kinds.get(n, pa.list_(pa.int64()))) for n in names], names)

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(align, BLOCK)


def _totals(blocks: DataFrame, b_size: int) -> DataFrame:
    """For each ``block`` the documents that hold each of its pairs, in all blocks, and whether no pair of the same a has more."""
    entries = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "docs")).alias("place", "entry")).select(
        "block", "place", F.col("entry.pairs").alias("pair"), F.col("entry.docs").alias("docs"))
    counts = saved(entries.groupBy("pair").agg(F.sum("docs").alias("n")).withColumn("a", F.floor(F.col("pair") / b_size)), "alignment")
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    counts = counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    entry = F.struct("place", "n", "best")
    return entries.join(counts, "pair").groupBy("block").agg(F.collect_list(entry).alias("totals"))


def aligned_tokens(docs: DataFrame, a: str, b: str) -> DataFrame:
    """How the tokens of two vocabularies cover each document of ``docs`` (``doc_id``, ``text``).

    ``a`` is the file of a byte-level vocabulary, ``b`` of a SentencePiece one.
    ``n_a`` and ``n_b`` count the tokens, ``n_groups`` the shortest stretches at
    whose ends both have a token's end, ``n_links`` the overlapping pairs of tokens.
    ``n_best`` counts the links whose b goes with their a in more documents than any
    other (ties included), and ``count_sum`` adds up, over the links, the documents that
    hold the two ids linked. ``groups_sha256`` is the digest of the groups' ids.

    Null and empty texts, and texts that a vocabulary can't write back byte by byte,
    have no tokens: their counts are 0 and the digest is empty. Repeated rows count
    as documents of their own; an empty table gives no rows.
    """
    blocks = saved(_blocks(docs, a, b), "alignment")
    b_size = sentencepiece.SentencePieceProcessor(model_file=b).get_piece_size()
    names = ["doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256"]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                column = {name: batch.column(name)[k] for name in batch.schema.names}
                numbers = lambda name: column[name].values.to_numpy()
                sums = np.zeros((2, len(column["doc_id"])), np.int64)
                if column["totals"].is_valid:
                    totals = column["totals"].values
                    n, best = np.zeros(len(totals), np.int64), np.zeros(len(totals), bool)
                    places = totals.field("place").to_numpy()
                    n[places], best[places] = totals.field("n").to_numpy(), totals.field("best").to_numpy(zero_copy_only=False)
                    place, times = (np.frombuffer(column[name].as_buffer(), "<u4").astype(np.int64) for name in ("place", "times"))
                    ends = np.append(0, np.cumsum(numbers("n_pairs")))
                    for row, values in zip(sums, (times * best[place], times * n[place])):
                        row += np.diff(np.append(0, np.cumsum(values))[ends])
                yield pa.RecordBatch.from_arrays(
                    [column["doc_id"].values, *(column[c].values for c in COUNTS), *map(pa.array, sums), column["groups_sha256"].values], names)

    schema = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
    return blocks.drop("pairs", "docs").join(_totals(blocks, b_size), "block", "left").mapInArrow(unpack, schema)


def aligned_documents(spark: SparkSession, source_dir: str, a: str | None = None, b: str | None = None) -> DataFrame:
    """Alignment of a byte-level vocabulary of 50,000 and a SentencePiece vocabulary of 32,000 entries on every document."""
    pieces = b or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return aligned_tokens(read_table(spark, source_dir, "documents"), a or default_tokenizer(), pieces)
