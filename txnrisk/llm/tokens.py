"""Token ids of all documents in packed files, in the order of their ids.

Documents are range-partitioned by id, encoded and packed in the same task and
written as Parquet, so that a lost task is simply run again. A row of a file is
a record of about ``SLICE_BYTES`` of text: the documents' ids and lengths, and
their token ids as Simple-8b words with the offset of every block.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txnrisk.llm import simple8b
from txnrisk.llm.common import SLICE_BYTES, read_table
from txnrisk.session import scratch_dir

END_ID = 2
MAX_PIECES = 800_000
PLAIN = re.compile(r" \S+").fullmatch
RECORD = ("part int, before bigint, doc_id array<bigint>, n_tokens array<bigint>, "
          "words binary, block_offsets binary, exceptions binary")


class Encoder:
    """Encodes whole texts; what recurs in them is encoded once.

    A byte-level tokenizer never joins white space to what stands before it, nor
    a full stop or comma to a letter or digit before it. A text may be cut at
    these places and its pieces encoded on their own. Texts for any other kind
    of tokenizer are encoded uncut.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark keeps every core busy already
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            kind = json.load(f)
        before = kind.get("pre_tokenizer") or {}
        self.cuts = (kind.get("normalizer") is None and before.get("type") == "ByteLevel" and before.get("use_regex", True)
                     and not before.get("add_prefix_space")
                     and not any(re.search(r"[\s.,]", t["content"]) or t["lstrip"] or t["rstrip"] or t["single_word"]
                                 for t in kind.get("added_tokens", [])))
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(t) for t in vocabulary]  # a character stands for a byte
        self._forget()

    def _forget(self) -> None:
        outer = self

        class Places(dict):
            def __missing__(self, piece):
                outer.new.append(piece)
                place = self[piece] = len(self)
                return place

        self.places, self.new = Places(), []
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self.needs, self.offers = np.zeros(0, np.int8), np.zeros(0, np.int8)

    def _encoded(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and number of ids of pieces that begin with their only space, encoded as one text."""
        text = "".join(pieces)
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        begins = np.cumsum(self.token_bytes[ids]) - self.token_bytes[ids]
        first = np.searchsorted(begins, np.flatnonzero(np.frombuffer(text.encode(), np.uint8) == 32))
        return ids, np.diff(np.append(first, len(ids)))

    def _learn(self) -> None:
        """Encode the new pieces, and note what each needs before it and offers to the next (see ``_cut_well``)."""
        plain = np.fromiter(map(bool, map(PLAIN, self.new)), bool, len(self.new))
        rest = [e.ids for e in self.tokenizer.encode_batch_fast([p for p, x in zip(self.new, plain) if not x], add_special_tokens=False)]
        ids, sizes = self._encoded([p for p, x in zip(self.new, plain) if x])
        counts = np.zeros(len(plain), np.int64)
        counts[plain], counts[~plain] = sizes, [len(x) for x in rest]
        both = np.zeros(int(counts.sum()), np.uint32)
        own = np.repeat(plain, counts)
        both[own], both[~own] = ids, [i for x in rest for i in x]
        self.ids = np.append(self.ids, both)
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(counts))
        needs, offers = np.ones(len(plain), np.int8), np.ones(len(plain), np.int8)
        needs[~plain] = [2 if p[:1] in (".", ",") else p[:1].isspace() for p, x in zip(self.new, plain) if not x]
        offers[~plain] = [2 if not p else not p[-1].isspace() for p, x in zip(self.new, plain) if not x]
        offers[np.fromiter((p[-1:].isalpha() or p[-1:].isdecimal() for p in self.new), bool, len(plain))] = 2
        self.needs, self.offers = np.append(self.needs, needs), np.append(self.offers, offers)
        self.new = []

    def _pieces(self, text: str, carefully: bool) -> Iterator[list[str]]:
        """The text's pieces, in lists for about ``SLICE_BYTES`` characters."""
        at = 0
        while at < len(text) or not at:
            end = at + SLICE_BYTES
            while 0 <= (end := text.find(" ", end)) and text[end - 1].isspace():
                end += 1
            part = text[at:end if end > 0 else len(text)]
            if carefully:
                yield re.split(r"(?<=\S)(?=\s)", part)
            else:
                yield part.replace(" ", "\0 ").replace("\n", "\0\n").replace(".", "\0.").replace(",", "\0,").split("\0")
            at += max(1, len(part))

    def _placed(self, text: str, carefully: bool = False) -> np.ndarray:
        found = [np.fromiter(map(self.places.__getitem__, p), np.int64, len(p)) for p in self._pieces(text, carefully)]
        return found[0] if len(found) == 1 else np.concatenate(found)

    def _cut_well(self, placed: np.ndarray) -> bool:
        """Whether white space only follows other characters, and stops and commas only letters and digits."""
        return bool((self.needs[placed[1:]] <= self.offers[placed[:-1]]).all())

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        if not self.cuts:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            return np.array([i for x in found for i in x], np.uint32), np.fromiter(map(len, found), np.int64, len(found))
        if len(self.places) > MAX_PIECES:
            self._forget()
        placed = [self._placed(t, "\0" in t) for t in texts]
        self._learn()
        for k, p in enumerate(placed):
            if not self._cut_well(p):
                placed[k] = self._placed(texts[k], carefully=True)
        self._learn()
        pieces = np.concatenate(placed) if placed else np.zeros(0, np.int64)
        sizes = np.diff(self.ends)[pieces]
        ends = np.cumsum(sizes)
        ids = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.ends[pieces] - ends + sizes, sizes)]
        edges = np.cumsum([0, *map(len, placed)])
        return ids, np.diff(np.append(0, ends)[edges])


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The process's encoder for a tokenizer file; later tasks find the pieces of earlier ones."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


def _with_end(ids: np.ndarray, sizes: np.ndarray, end_id: int) -> np.ndarray:
    return np.insert(ids, np.cumsum(sizes), end_id)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the token ids of every row of ``docs`` to ``path``.

    Rows are ordered by id, null first; rows of one id by a hash of their text.
    ``end_id`` closes each document; a null or empty text is the end id alone.
    An empty table gives files without records.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            names, texts = batch.column(0), batch.column(1)
            sizes = np.cumsum([t.as_buffer().size if t.is_valid else 0 for t in texts])
            first = 0
            while first < len(texts):
                last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + SLICE_BYTES, side="right")))
                ids, counts = encoder(tokenizer).encode([t or "" for t in texts.slice(first, last - first).to_pylist()])
                words, offsets, exceptions = simple8b.pack(_with_end(ids, counts, end_id))
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "before": before, "doc_id": names.slice(first, last - first).to_pylist(), "n_tokens": (counts + 1).tolist(),
                    "words": words.astype("<u8").tobytes(), "block_offsets": offsets.astype("<u4").tobytes(),
                    "exceptions": exceptions.astype("<u8").tobytes()}], RECORD_ARROW)
                before += int(counts.sum()) + len(counts)
                first = last

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, RECORD).write.parquet(path))


RECORD_ARROW = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
                          ("words", pa.binary()), ("block_offsets", pa.binary()), ("exceptions", pa.binary())])


def decode_record(record: dict) -> Iterator[np.ndarray]:
    """The token ids of each document of a record."""
    ids = simple8b.unpack(*(np.frombuffer(record[k], t) for k, t in (("words", "<u8"), ("block_offsets", "<u4"), ("exceptions", "<u8"))),
                          sum(record["n_tokens"]))
    yield from np.split(ids, np.cumsum(record["n_tokens"])[:-1])


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of ``write_tokens``: ``doc_id``, ``start`` (ids before it in all files), ``n_tokens``, ``ids_crc32``, and ``ids`` if wanted."""
    records = spark.read.parquet(path)
    sizes = records.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    starts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("part_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                record = batch.slice(k, 1).to_pylist()[0]
                ids = [x.astype("<u4") for x in decode_record(record)]
                starts = record["part_start"] + record["before"] + np.cumsum([0, *record["n_tokens"][:-1]])
                columns = [pa.array(record["doc_id"], pa.int64()), pa.array(starts, pa.int64()), pa.array(record["n_tokens"], pa.int64()),
                           pa.array([zlib.crc32(x) for x in ids], pa.int64())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(columns, names + ["ids"] * with_ids)

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids
    return records.join(starts, "part").mapInArrow(decode, schema)


def default_tokenizer() -> str:
    """The byte-level vocabulary of 50,000 entries in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of all documents below the shared folder and list what they hold."""
    path = scratch_dir(spark, "tokens")
    write_tokens(read_table(spark, source_dir, "documents"), path, tokenizer or default_tokenizer())
    return read_tokens(spark, path, with_ids=False)
