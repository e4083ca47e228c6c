"""Removes every string of a given length that occurs earlier in a corpus, found on Burrows-Wheeler transforms.

One suffix array of the corpus would fit no machine, so the text is dealt out first.
The anchor of a window of ``min_bytes`` bytes is its smallest k-gram by hash, which depends
on the window alone: equal windows have the same anchor. Neighbouring windows mostly share
theirs, so a document becomes a row of short segments. Only segments whose anchor occurs
again are compared, those of one anchor in one task.

There the segments are joined to one text and sorted. Strings are extended backward on
its transform, all of one length at a time: where the interval of a string ends, the suffixes
on both sides have just that much in common. The walk stops at ``min_bytes``; what is not
parted by then is a repeat.

Documents travel in blocks. Copies within a block are settled there, so that even the most
common passage has no more than a row for each block.
"""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import SLICE_BYTES, read_table, saved, utf8

MIN_BYTES = 100
BLOCK_BYTES = 32 * SLICE_BYTES
ANCHOR_SEGMENTS = 1000
PART_SEGMENTS = 50_000
BATCH_ROWS = 10_000
BETWEEN = 255  # parts the segments; no byte of UTF-8
UNPARTED = -1
FACTORS = np.random.default_rng(11).integers(0, 1 << 63, 256, np.uint64)
SPREAD = 0x9E3779B97F4A7C15


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes (a power of two) from each place on."""
    hashes, factor, step = FACTORS[data], SPREAD, 1
    while step < size:
        hashes = hashes[:-step] * np.uint64(factor) + hashes[step:]
        factor, step = factor * factor % (1 << 64), 2 * step
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(SPREAD)
    return hashes ^ (hashes >> np.uint64(29))


def segments(data: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, start and end of each run of windows with the same anchor, and a hash of both its ends. Long texts are cut in slices."""
    size = 1 << ((min_bytes // 3).bit_length() - 1)
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for low in range(0, len(data) - min_bytes + 1, SLICE_BYTES):
        hashes = gram_hashes(data[low:low + SLICE_BYTES + min_bytes - 1], size)
        smallest = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)  # of equal ones the first
        reach, step = min_bytes - size + 1, 1
        while reach > 1:
            step = min(step, reach - 1)
            smallest = np.minimum(smallest[:-step], smallest[step:])
            reach, step = reach - step, 2 * step
        first = np.flatnonzero(np.append(True, smallest[1:] != smallest[:-1]))
        last = np.append(first[1:], len(smallest)) - 1
        at = (smallest[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        found.append((hashes[at], low + first, low + last + min_bytes, hashes[first] * np.uint64(3) + hashes[last + min_bytes - size]))
    anchors, starts, ends, marks = map(np.concatenate, zip(*found))
    return anchors.view(np.int64), starts, ends, marks.view(np.int64)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """The places of ``text`` sorted by what follows there, to ``depth`` bytes at least. Up to 2 million bytes."""
    n, bits = len(text), np.uint64(21)
    padded = np.append(text, np.zeros(5, np.uint8)).astype(np.uint64)
    keys = np.zeros(n, np.uint64)
    for k in range(5):
        keys = keys << np.uint64(8) | padded[k:n + k]
    places, known = np.arange(n, dtype=np.uint64), 5
    while True:
        ordered = np.sort(keys << bits | places)
        order = (ordered & np.uint64((1 << 21) - 1)).astype(np.int64)
        if known >= depth:
            return order
        ordered >>= bits
        ranks = np.zeros(n + known, np.uint64)  # what lies behind the end comes first
        ranks[order] = np.cumsum(np.append(True, ordered[1:] != ordered[:-1])).astype(np.uint64)
        keys = ranks[:n] << bits | ranks[known:]
        known *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """How many bytes each suffix in ``order`` shares with the one before it, or ``UNPARTED`` from ``limit`` on.

    ``BETWEEN`` ends each segment of ``text``; strings are not extended beyond it.
    """
    n = len(text)
    before = text[order - 1]  # the transform
    by_byte = np.argsort(before, kind="stable").astype(np.int32)
    to = np.empty(n, np.int32)
    to[by_byte] = np.arange(n, dtype=np.int32)
    following = np.full(n, n, np.int32)  # the next row with the same byte
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    following[by_byte[:-1][same]] = by_byte[1:][same]
    rows_of = before[by_byte].astype(np.int64) * n + by_byte
    shared = np.full(n + 1, UNPARTED, np.int16)
    starts, ends = np.array([0], np.int32), np.array([n], np.int32)
    for length in range(limit):
        sizes = ends - starts
        alone, sizes = starts[sizes == 1], sizes[sizes > 1]
        wide_starts, wide_ends = starts[ends - starts > 1], ends[ends - starts > 1]
        rows = np.arange(sizes.sum()) + np.repeat(wide_starts - np.cumsum(sizes) + sizes, sizes)
        last = following[rows] >= np.repeat(wide_ends, sizes)  # of its byte in the interval
        rows, low = np.append(alone, rows[last]), np.append(alone, np.repeat(wide_starts, sizes)[last])
        new = shared[to[rows] + 1] == UNPARTED
        if length:
            new &= before[rows] != BETWEEN
        rows, low = rows[new], low[new]
        starts, ends = to[low], to[rows] + 1
        inner = np.flatnonzero(before[rows] != before[low])  # the byte first occurs further on in the interval
        starts[inner] = np.searchsorted(rows_of, before[rows[inner]].astype(np.int64) * n + low[inner])
        shared[ends] = length
    return shared[:n]


def repeated_windows(texts: list[bytes], keys: np.ndarray, min_bytes: int) -> list[np.ndarray]:
    """For each text, which of its windows occur earlier. ``keys`` orders the first windows; the others count on from there."""
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes)
    joined = np.frombuffer(bytes([BETWEEN]).join([*texts, b""]), np.uint8)
    order = suffix_order(joined, min_bytes)
    place = np.arange(len(joined)) - np.repeat(ends - sizes, sizes)
    key = np.where(place < np.repeat(sizes - min_bytes, sizes), np.repeat(keys, sizes) + place, np.iinfo(np.int64).max)[order]
    first = np.flatnonzero(np.append(True, common_prefixes(joined, order, min_bytes)[1:] != UNPARTED))
    repeated = np.zeros(len(joined), bool)
    repeated[order] = key > np.repeat(np.minimum.reduceat(key, first), np.diff(np.append(first, len(key))))
    return [repeated[a:b - min_bytes] for a, b in zip((ends - sizes).tolist(), ends.tolist())]


BLOCK = "block bigint, doc_id array<bigint>, hash array<bigint>, n_bytes array<bigint>, data binary, anchors array<bigint>, segments array<bigint>"
FOUND = "block bigint, place int, start bigint, size int, doc_id bigint, hash bigint, bucket bigint, content binary"
SPAN = "block bigint, place int, start bigint, size int"


def _blocks(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Documents in blocks: ids, hashes and sizes, all texts compressed, and each anchor with the number of its different segments."""
    def pack(ids: list[int | None], texts: list[np.ndarray]) -> pa.RecordBatch:
        parts = [segments(text, min_bytes) for text in texts]
        anchors, marks = (np.concatenate([p[k] for p in parts]) for k in (0, 3))
        order = np.lexsort((marks, anchors))
        anchors, marks = anchors[order], marks[order]
        other = np.append(True, (anchors[1:] != anchors[:-1]) | (marks[1:] != marks[:-1]))[:len(anchors)]
        anchors, counts = np.unique(anchors[other], return_counts=True)
        columns = {
            "block": [uuid.uuid4().int >> 65], "doc_id": pa.array([ids], pa.list_(pa.int64())),
            "hash": pa.array([[xxhash.xxh3_64_intdigest(t) >> 1 for t in texts]], pa.list_(pa.int64())),
            "n_bytes": pa.array([[len(t) for t in texts]], pa.list_(pa.int64())),
            "data": [zstandard.compress(np.concatenate(texts))],
            "anchors": pa.array([anchors]), "segments": pa.array([counts])}
        return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], list(columns))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            offsets, data = utf8(batch.column(1))
            for doc_id, a, b in zip(batch.column(0).to_pylist(), offsets.tolist(), offsets[1:].tolist()):
                ids.append(doc_id)
                texts.append(data[a:b])
                size += b - a
                if size >= BLOCK_BYTES:
                    yield pack(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield pack(ids, texts)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(scan, BLOCK)


def _shared_anchors(blocks: DataFrame) -> DataFrame:
    """For each ``block`` its anchors that other blocks have too (``shared``), and those of them with very many different segments (``crowded``)."""
    rows = blocks.select("block", F.inline(F.arrays_zip("anchors", "segments")))
    everywhere = Window.partitionBy("anchors")  # a row for each block
    counted = rows.select("block", "anchors", F.count("*").over(everywhere).alias("blocks"), F.sum("segments").over(everywhere).alias("segments"))
    return counted.where("blocks > 1").groupBy("block").agg(
        F.collect_list("anchors").alias("shared"), F.collect_list(F.when(F.col("segments") > ANCHOR_SEGMENTS, F.col("anchors"))).alias("crowded"))


def _order(doc_id: int | None, text_hash: int, start: int) -> tuple[int, int, int]:
    return -1 << 63 if doc_id is None else doc_id, text_hash, start


def _candidates(min_bytes: int):
    """Task that finds the repeats within a block, and lists the segments to be compared with other blocks.

    Segments of different anchors hold no equal windows, so a block is worked through by anchor, ``PART_SEGMENTS``
    or so at a time: what a task holds doesn't depend on how much of its text occurs elsewhere. Repeats have no ``content``.
    """
    def rows(block: dict) -> Iterator[tuple]:
        sizes, ids, text_hashes = block["n_bytes"], block["doc_id"], block["hash"]
        text = zstandard.decompress(block["data"]) if sum(sizes) else b""
        data = np.frombuffer(text, np.uint8)
        begins = [0, *np.cumsum(sizes).tolist()]
        order = sorted(range(len(sizes)), key=lambda k: _order(ids[k], text_hashes[k], 0))
        parts = [segments(data[begins[k]:begins[k + 1]], min_bytes)[:3] for k in order]
        anchors, starts, ends = map(np.concatenate, zip(*parts))
        docs = np.repeat(order, [len(p[0]) for p in parts])
        del parts
        _, inverse, counts = np.unique(anchors, return_inverse=True, return_counts=True)
        elsewhere = np.isin(anchors, block["shared"])
        chosen = np.flatnonzero(elsewhere | (counts > 1)[inverse])
        anchors, starts, ends, docs, elsewhere = (x[chosen] for x in (anchors, starts, ends, docs, elsewhere))
        crowded = set(block["crowded"].tolist())
        place = {k: i for i, k in enumerate(order)}
        gone = array("q"), array("q"), array("q")  # document, start and end

        def settle(found: dict[bytes, list[tuple]], content: bytes, k: int, start: int) -> None:
            """Note a first occurrence; a later one is a repeat. Rows that agree in id and text are one document."""
            homes = found.setdefault(content, [])
            own, end = (ids[k], text_hashes[k]), start + len(content)
            if not homes or (homes[0][1] >= start and homes[0][3:] == own):
                homes.append((k, start, len(content), *own))
            elif gone[0] and gone[0][-1] == k and gone[1][-1] <= start <= gone[2][-1]:
                gone[2][-1] = max(gone[2][-1], end)
            else:
                for column, value in zip(gone, (k, start, end)):
                    column.append(value)

        share = anchors.view(np.uint64) % np.uint64(len(anchors) // PART_SEGMENTS + 1)
        for part in range(len(anchors) // PART_SEGMENTS + 1):
            own = np.flatnonzero(share == part)
            contents: dict[int, dict[bytes, list[tuple]]] = {}
            for anchor, start, end, k in zip(*(x[own].tolist() for x in (anchors, starts, ends, docs))):
                settle(contents.setdefault(anchor, {}), text[begins[k] + start:begins[k] + end], k, start)
            others = set(anchors[own[elsewhere[own]]].tolist())
            while contents:
                anchor, found = contents.popitem()
                if anchor in crowded or (anchor not in others and len(found) > ANCHOR_SEGMENTS):
                    windows: dict[bytes, list[tuple]] = {}
                    for _, start, k, content in sorted((place[home[0]], home[1], home[0], content) for content, homes in found.items() for home in homes):
                        for at in range(len(content) - min_bytes + 1):
                            settle(windows, content[at:at + min_bytes], k, start + at)
                    yield from ((*home, xxhash.xxh3_64_intdigest(window) - (1 << 63), window) for window, homes in windows.items() for home in homes)
                elif anchor in others or len(found) > 1:
                    yield from ((*home, anchor, content) for content, homes in found.items() for home in homes)
        ks, firsts, lasts = (np.array(column, np.int64) for column in gone)
        by_place = np.lexsort((firsts, ks))
        spans = zip(*(x[by_place].tolist() for x in (ks, firsts, lasts)))
        for k, own in groupby(spans, lambda span: span[0]):
            yield from ((k, start, end - start, None, None, block["block"] ^ k, None) for start, end in _merged(span[1:] for span in own))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block = batch.slice(k, 1).drop_columns(["shared", "crowded"]).to_pylist()[0]
                for name in ("shared", "crowded"):
                    anchors = batch.column(name)[k].values
                    block[name] = np.zeros(0, np.int64) if anchors is None else anchors.to_numpy()
                for some in batched(rows(block), BATCH_ROWS):
                    yield _as_batch([(block["block"], *row) for row in some], FOUND)

    return scan


def _repeats(min_bytes: int):
    """Task that compares the segments of each bucket and yields all stretches that occur earlier."""
    def compare(entries: list[tuple], differing: set[bytes]) -> Iterator[tuple]:
        ranks = {doc: k for k, doc in enumerate(sorted({_order(e[4], e[5], 0) for e in entries}))}
        keys = [(ranks[_order(e[4], e[5], 0)] << 32) + e[2] for e in entries]
        first: dict[bytes, int] = {}
        for key, entry in zip(keys, entries):
            first[entry[7]] = min(key, first.get(entry[7], key))
        texts = sorted(differing)
        windows = dict(zip(texts, repeated_windows(texts, np.array([first[t] for t in texts]), min_bytes))) if texts else {}
        for key, (block, place, start, size, *_, content) in zip(keys, entries):
            if key > first[content]:
                yield block, place, start, size
            elif content in windows and windows[content].any():
                edges = np.flatnonzero(np.diff(np.concatenate([[0], windows[content].view(np.int8), [0]])))
                yield from ((block, place, start + a, b - a + min_bytes - 1) for a, b in edges.reshape(-1, 2).tolist())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, differing, size = [], set(), 0
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, bucket in groupby(rows, lambda row: row[6]):
            bucket = list(bucket)
            if known := [row[:4] for row in bucket if row[7] is None]:
                yield _as_batch(known, SPAN)
                bucket = [row for row in bucket if row[7] is not None]
            if len(bucket) > 1:
                own = sum(len(row[7]) + 1 for row in bucket)
                if size and size + own > SLICE_BYTES:
                    yield _as_batch(list(compare(entries, differing)), SPAN)
                    entries, differing, size = [], set(), 0
                entries += bucket
                size += own
                contents = {row[7] for row in bucket}
                if len(contents) > 1:  # of copies of one segment, the first is kept whole
                    differing |= contents
        if entries:
            yield _as_batch(list(compare(entries, differing)), SPAN)

    return scan


def _as_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
    names, types = zip(*(column.split() for column in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], kinds[t]) for k, t in enumerate(types)], names)


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest stretches that sorted spans make up together."""
    runs: list[tuple[int, int]] = []
    for start, end in spans:
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(end, runs[-1][1])
        else:
            runs.append((start, end))
    return runs


def without_repeated_strings(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` (bytes) and ``spans`` (``start``, ``end``) of every row of ``docs`` (``doc_id``, ``text``).

    A byte is removed if a string of ``min_bytes`` bytes covers it that also starts earlier: in a
    document with a smaller id, or further ahead in the same one. ``spans`` are the stretches
    removed. All strings are judged on the texts as given.

    Rows that agree in id and text count as one document and are cut alike; different texts with
    one id follow a hash of the text, and rows without an id come first. Null and empty texts
    keep no bytes; an empty table gives no rows. A cut may fall inside a character of several bytes.
    """
    blocks = saved(_blocks(docs, min_bytes), "blocks")
    texts = blocks.drop("anchors", "segments")
    candidates = texts.join(_shared_anchors(blocks), "block", "left").mapInArrow(_candidates(min_bytes), FOUND)
    removed = candidates.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_repeats(min_bytes), SPAN)
    removed = removed.groupBy("block").agg(F.collect_list(F.struct("place", "start", "size")).alias("removed"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                column = {name: batch.column(name)[k] for name in ("doc_id", "n_bytes", "data", "removed")}
                sizes = column["n_bytes"].values.to_numpy()
                data = zstandard.decompress(column["data"].as_buffer()) if sizes.sum() else b""
                runs = _runs(column["removed"], len(sizes))
                kept, at = [], 0
                for size, own in zip(sizes.tolist(), runs):
                    edges = [at, *(at + x for run in own for x in run), at + size]
                    kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                    at += size
                spans = pa.array([[{"start": a, "end": b} for a, b in own] for own in runs], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
                yield pa.RecordBatch.from_arrays([column["doc_id"].values, pa.array(sizes), pa.array(kept, pa.binary()), spans],
                                                 ["doc_id", "n_bytes", "kept", "spans"])

    return texts.join(removed, "block", "left").mapInArrow(cut, "doc_id bigint, n_bytes bigint, kept binary, spans array<struct<start: bigint, end: bigint>>")


def _runs(removed: pa.ListScalar, n: int) -> list[list[tuple[int, int]]]:
    """The longest removed stretches of each of ``n`` documents."""
    spans: list[list[tuple[int, int]]] = [[] for _ in range(n)]
    if removed.is_valid:
        place, start, size = (removed.values.field(c).to_numpy().astype(np.int64) for c in ("place", "start", "size"))
        order = np.lexsort((start, place))
        for k, a, b in zip(place[order].tolist(), start[order].tolist(), (start + size)[order].tolist()):
            spans[k].append((a, b))
    return [_merged(own) for own in spans]


def documents_without_repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document once each repeated string of 100 bytes is gone."""
    found = without_repeated_strings(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
