"""Finds and removes passages of benchmark items in documents.

Words are runs of letters, digits and non-ASCII characters, with A-Z
lower-cased. Every benchmark item is cut into windows of 13 consecutive words
(an item with fewer words is one window); the hash set of all windows is
broadcast and each document is scanned with the same rolling windows. A hash
hit counts only after the words themselves were compared.

A benchmark larger than ``MAX_PART_BYTES`` of text is broadcast and scanned in
several parts, one after the other, so that no task ever holds more than one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from txnrisk.llm.common import SLICE_BYTES, read_table, saved, slices, utf8

WINDOW = 13
MAX_PART_BYTES = 16 << 20
FILTER_BITS = 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
BYTE_FACTOR = 0x9E3779B97F4A7C15
WORD_FACTOR = np.uint64(0xD6E8FEB86659FD93)
MIX = np.uint64(0xBF58476D1CE4E5B9)
_POWERS = np.ones(1, np.uint64)


def _powers(n: int) -> np.ndarray:
    """The first ``n`` powers of BYTE_FACTOR modulo 2^64."""
    global _POWERS
    if len(_POWERS) < n:
        steps = np.full(max(n, 64), BYTE_FACTOR, np.uint64)
        steps[0] = 1
        _POWERS = np.multiply.accumulate(steps)
    return _POWERS


def words_of(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every word in lower-cased bytes.

    ``breaks`` are the offsets at which a new text begins; no word crosses one.
    """
    inside = IN_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cut = breaks[breaks < len(data)]
    begins[cut] = inside[cut]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return starts, starts, np.zeros(0, np.uint64)
    letters = np.flatnonzero(inside)
    first = np.searchsorted(letters, starts) if len(starts) < 64 else np.flatnonzero(begins[letters])
    lengths = np.diff(np.append(first, len(letters)))
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    terms = (data[letters].astype(np.uint64) + np.uint64(1)) * _powers(int(lengths.max()))[place]
    hashes = np.add.reduceat(terms, first)
    hashes = (hashes ^ (hashes >> np.uint64(29))) * MIX
    return starts, starts + lengths, hashes ^ (hashes >> np.uint64(32))


def long_text_words(data: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``words_of`` for one text, in pieces of about ``limit`` bytes that end between words."""
    parts, at = [], 0
    while at < len(data):
        end = min(len(data), at + limit)
        while end < len(data) and IN_WORD[data[end]]:
            end += 1
        starts, ends, hashes = words_of(data[at:end], np.zeros(1, np.int64))
        parts.append((starts + at, ends + at, hashes))
        at = end
    return tuple(np.concatenate(x) for x in zip(*parts)) if parts else words_of(data, np.zeros(0, np.int64))


def window_hashes(hashes: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each window length, the hash of the window that starts at each word."""
    total, factor = np.zeros(len(hashes), np.uint64), np.uint64(1)
    for k in range(1, max(lengths, default=0) + 1):
        n = len(hashes) - k + 1
        if n <= 0:
            return
        total = total[:n] + hashes[k - 1:] * factor
        factor = factor * WORD_FACTOR if k < max(lengths) else factor
        if k in lengths:
            yield k, (total ^ (total >> np.uint64(31))) * MIX


class WindowSet:
    """The windows of a set of benchmark items: a small bit filter, sorted hashes and the words to confirm."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        found: dict[int, dict[int, dict[bytes, set[str]]]] = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
        with np.errstate(over="ignore"):
            for item, text in items:
                data = LOWER[np.frombuffer((text or "").encode(), np.uint8)]
                starts, ends, hashes = words_of(data, np.zeros(1, np.int64))
                if not len(starts):
                    continue
                words = [data[a:b].tobytes() for a, b in zip(starts, ends)]
                size = min(window, len(words))
                for k, of in window_hashes(hashes, [size]):
                    for i, h in enumerate(of.tolist()):
                        found[k][h][b" ".join(words[i:i + k])].add(item)
        self.lengths = sorted(found)
        self.words = {k: {h: dict(x) for h, x in v.items()} for k, v in found.items()}
        self.filters = {k: self._filter(v) for k, v in found.items()}

    @staticmethod
    def _filter(hashes) -> np.ndarray:
        bits = np.zeros(1 << FILTER_BITS, bool)
        bits[np.fromiter(hashes, np.uint64, len(hashes)) >> np.uint64(64 - FILTER_BITS)] = True
        return bits

    def hits(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
             hashes: np.ndarray) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, number of words, items) of every window of the set that occurs."""
        for k, of in window_hashes(hashes, self.lengths):
            known = self.words[k]
            for i in np.flatnonzero(self.filters[k][of >> np.uint64(64 - FILTER_BITS)]).tolist():
                if candidates := known.get(int(of[i])):
                    text = b" ".join(data[starts[j]:ends[j]].tobytes() for j in range(i, i + k))
                    if items := candidates.get(text):
                        yield i, k, items


SPAN_FIELDS = ("first_word", "last_word", "first_byte", "last_byte")
FOUND = [StructField("spans", ArrayType(StructType([StructField(f, LongType()) for f in SPAN_FIELDS]))),
         StructField("items", ArrayType(StringType())), StructField("n_words", LongType())]


def _scan_slice(known: WindowSet, data: np.ndarray, offsets: np.ndarray, before: list[tuple[list[dict], list[str]]]):
    """For each text between ``offsets``: its number of words, merged spans and items, with those found ``before``."""
    data = LOWER[data]
    if len(offsets) == 2:
        starts, ends, hashes = long_text_words(data, SLICE_BYTES)
    else:
        starts, ends, hashes = words_of(data, offsets[:-1])
    first = np.searchsorted(starts, offsets)
    marked, items = np.zeros(len(starts) + 1, np.int64), defaultdict(set)
    for text, (spans, found) in enumerate(before):
        items[text] |= set(found)
        for span in spans:
            marked[first[text] + span["first_word"]] += 1
            marked[first[text] + span["last_word"]] -= 1
    for i, k, found in known.hits(data, starts, ends, hashes):
        text = int(np.searchsorted(first, i, side="right")) - 1
        if i + k <= first[text + 1]:  # words of two texts are no window
            marked[i] += 1
            marked[i + k] -= 1
            items[text] |= found
    hit = np.cumsum(marked[:-1]) > 0
    for text, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        spans = []
        if items.get(text):
            edge = np.diff(np.concatenate([[0], hit[a:b].view(np.int8), [0]]))
            for x, y in zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist()):
                spans.append((x, y, int(starts[a + x] - offsets[text]), int(ends[a + y - 1] - offsets[text])))
        yield b - a, [dict(zip(SPAN_FIELDS, s)) for s in spans], sorted(items.get(text, ()))


def _scanner(shared, text: str):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            row = batch.column(0)
            offsets, data = utf8(row.field(text))
            before = list(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())) if batch.num_columns > 2 else []
            found = []
            with np.errstate(over="ignore"):
                for a, b in slices(offsets):
                    part = offsets[a:b + 1]
                    found += _scan_slice(known, data[part[0]:part[-1]], part - part[0], before[a:b])
            counts, spans, items = zip(*found) if found else ((), (), ())
            kind = pa.list_(pa.struct([(f, pa.int64()) for f in SPAN_FIELDS]))
            yield pa.RecordBatch.from_arrays(
                [row, pa.array(spans, kind), pa.array(items, pa.list_(pa.string())), pa.array(counts, pa.int64())],
                ["row", "spans", "items", "n_words"])
    return scan


def scan_documents(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW,
                   part_bytes: int = MAX_PART_BYTES) -> DataFrame:
    """Each row of ``docs`` with what it repeats of the benchmark (``item_id``, ``text``).

    Returns ``row`` (the document as a struct, whatever its columns are called),
    ``spans`` (stretches of hit words, as word and byte offsets), ``items`` (ids,
    as strings, of the items with an occurring window) and ``n_words``. A null or
    empty text has no words and no spans; an item without id or words has no
    window; repeated rows are all kept; an empty benchmark hits nothing.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").alias("words")).where("item is not null")
    size = items.agg(F.sum(F.coalesce(F.octet_length("words"), F.lit(0)) + 64)).first()[0] or 0
    parts = max(1, -(-int(size) // part_bytes))
    out = docs.select(F.struct("*").alias("row"))
    schema = StructType([out.schema["row"], *FOUND])
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(parts)) == part)
        known = spark.sparkContext.broadcast(WindowSet([tuple(r) for r in rows.collect()], window))
        out = out.mapInArrow(_scanner(known, text), schema)
        if part < parts - 1:
            out = saved(out, "contamination").drop("n_words")
    return out


def contaminated(n_hit, n_words):
    """True where at least a twentieth of the words is repeated from the benchmark."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def n_hit():
    """Number of hit words of a scanned document."""
    return F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last_word"] - s["first_word"])


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents; every other row as it was."""
    return scan_documents(docs, benchmark).where(~contaminated(n_hit(), F.col("n_words"))).select("row.*")


def without_spans(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every hit span cut out of the text and all rows kept; a null text stays null."""
    found = scan_documents(docs, benchmark, text)
    data = F.col(f"row.{text}").cast("binary")
    starts = F.concat(F.array(F.lit(0).cast("bigint")), F.transform("spans", lambda s: s["last_byte"]))
    ends = F.concat(F.transform("spans", lambda s: s["first_byte"]), F.array(F.octet_length(f"row.{text}").cast("bigint")))
    kept = F.zip_with(starts, ends, lambda a, b: F.substring(data, a.cast("int") + 1, (b - a).cast("int")).cast("string"))
    return found.select(F.when(F.size("spans") == 0, F.col("row")).otherwise(
        F.col("row").withField(f"`{text}`", F.array_join(kept, ""))).alias("row")).select("row.*")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats the benchmark, and whether it should go."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = scan_documents(docs, read_table(spark, source_dir, "benchmark")).withColumn("n_hit", n_hit())
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"), "spans")
