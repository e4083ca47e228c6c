"""Removes passages that documents share, found by content-defined chunks.

A gear hash rolls over the bytes of a text. A word end whose hash is smallest
among its neighbours ends a chunk, so chunks depend on the words around them
alone, and a passage is cut alike wherever it stands and whatever was inserted
before it. From each chunk on, the fewest chunks that hold ``MIN_WORDS`` words
make a passage. A passage whose digest occurs in several documents stays in one
of them and is cut from the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import SLICE_BYTES, read_table, saved, utf8

MIN_WORDS = 20
REACH = 3
GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)
IN_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Gear hash of the 16 bytes that end at each byte: the sum of GEAR[byte] << (bytes behind)."""
    hashes = GEAR[data]
    for step in (1, 2, 4, 8):
        earlier = hashes[:-step] << np.uint32(step)
        hashes = hashes.copy()
        hashes[step:] += earlier
    return hashes


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and the gear hash at the end of every word; long texts are hashed in slices."""
    inside = np.concatenate([[False], ~IN_SPACE[data], [False]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    hashes = [np.zeros(0, np.uint32)]
    for a in range(0, len(data), SLICE_BYTES):
        low = max(0, a - 15)
        here = ends[np.searchsorted(ends, a, side="right"):np.searchsorted(ends, a + SLICE_BYTES, side="right")]
        hashes.append(gear_hashes(data[low:a + SLICE_BYTES])[here - 1 - low])
    return starts, ends, np.concatenate(hashes)


def passages(data: np.ndarray, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each passage of a text: from every chunk, as few chunks as hold ``min_words`` words."""
    starts, ends, hashes = _words(data)
    if len(starts) < min_words:
        return starts[:0], ends[:0]
    around = np.pad(hashes, REACH, constant_values=np.iinfo(np.uint32).max)
    last = np.flatnonzero(sliding_window_view(around, 2 * REACH + 1).min(axis=1) == hashes)  # words that end a chunk
    last = np.unique(np.append(last, len(starts) - 1))
    first = np.append(0, last[:-1] + 1)
    to = np.searchsorted(last, first + min_words - 1)
    first, to = first[to < len(last)], to[to < len(last)]
    return starts[first], ends[last[to]]


def _passage_rows(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc`` (its hash), ``digest``, ``start`` and ``size`` in bytes of every passage of ``docs`` (``doc``, ``text``)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = utf8(batch.column(1))
            found, digests = [], []
            for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
                found.append(passages(data[a:b], min_words))
                view = memoryview(data[a:b])
                digests += [xxhash.xxh3_64_intdigest(view[x:y]) for x, y in zip(*(x.tolist() for x in found[-1]))]
            if digests:
                starts, ends = (np.concatenate(x) for x in zip(*found))
                docs_of = np.repeat(batch.column(0).to_numpy(), [len(x) for x, _ in found])
                columns = docs_of, np.array(digests, np.uint64).view(np.int64), starts.astype(np.int32), (ends - starts).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["doc", "digest", "start", "size"])

    return docs.mapInArrow(cut, "doc bigint, digest bigint, start int, size int")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc``, and its passages that other documents hold too as ``spans``: ``start``, ``end`` (bytes) and ``stays``.

    ``docs`` holds ``doc``, a hash that tells documents apart, and ``text``. A
    passage stays in the document with the smallest hash. Passages are equal if
    a 64-bit digest and their length are.
    """
    rows = saved(_passage_rows(docs, min_words), "passages")
    homes = rows.groupBy("digest", "size").agg(F.min("doc").alias("home"), F.max("doc").alias("other")).where("home < other")
    homes = saved(homes.drop("other"), "passages")  # a plain table, so that Spark can split the rows of a very common passage in the join
    shared = rows.join(homes, ["digest", "size"])
    span = F.struct("start", (F.col("start") + F.col("size")).alias("end"), (F.col("doc") == F.col("home")).alias("stays"))
    return shared.groupBy("doc").agg(F.array_sort(F.collect_set(span)).alias("spans"))


def _without(text: str, spans: list[dict]) -> tuple[str, int]:
    """The text without the sorted spans that don't stay, and how many bytes went."""
    data, kept, at = text.encode(), [], 0
    for span in spans:
        if not span["stays"]:
            kept.append(data[at:max(at, span["start"])])
            at = max(at, span["end"])
    kept = b"".join([*kept, data[at:]])
    return kept.decode(), len(data) - len(kept)


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Each row of ``docs`` (``doc_id``, ``text``) as the struct ``row``, and its text without what other documents hold.

    Adds ``text``, ``removed_bytes``, ``repeats`` (whether it shares a passage
    with another document, cut here or not) and ``spans`` (see ``repeated_passages``).
    A passage has ``min_words`` words or a few more; shorter texts share none.
    Every passage that is cut stays in another document. Rows that agree in id
    and text count as one document and are cut alike. A null text stays null, an
    empty one empty; an empty table gives no rows.
    """
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("doc"))
    spans = repeated_passages(rows.select("doc", F.col("row.text").alias("text")), min_words)

    @F.arrow_udf("struct<text: string, removed_bytes: bigint>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        found = [(t, 0) if t is None or not s else _without(t, s) for t, s in zip(texts.to_pylist(), spans.to_pylist())]
        return pa.array([dict(zip(("text", "removed_bytes"), x)) for x in found], pa.struct([("text", pa.string()), ("removed_bytes", pa.int64())]))

    found = rows.join(spans, "doc", "left").withColumn("left", cut("row.text", "spans"))
    return found.select("row", "left.*", F.col("spans").isNotNull().alias("repeats"), "spans")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that stay in another one."""
    found = without_repeats(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "repeats", "removed_bytes", F.coalesce(F.size("spans"), F.lit(0)).alias("n_passages"), "text")
