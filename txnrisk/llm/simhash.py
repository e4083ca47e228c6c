"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Fingerprints are joined with themselves as binary tries. Two subtrees are
walked down together, one bit at a time; the differing bits are counted on the
way and the pair is dropped once it has more than allowed. To deal the walk out,
the 64 bits are cut into blocks and the trie is built once for every choice of
blocks that two linked fingerprints must share (with 2 differing bits and 4
blocks, at least 2 are equal). The shared blocks come first in the trie, so all
pairs to be walked lie below one node, and the subtree below it is one key of
the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from txnrisk.llm.common import SLICE_BYTES, read_table, saved
from txnrisk.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
MAX_PAIRS = 1 << 20


def _word_runs(text: bytes, overlap: int) -> Iterator[list[bytes]]:
    """The white-space separated words of a text, in lists that share ``overlap`` words; long texts come in several."""
    rest, at = [], 0
    while at < len(text):
        end = at + SLICE_BYTES
        while end < len(text) and text[end] not in b" \t\n\r\v\f":
            end += 1
        rest += text[at:end].split()
        at = end
        yield rest
        rest = rest[max(0, len(rest) - overlap):]


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of the text's word shingles; 0 without words."""
    counts, n = np.zeros(64, np.int64), 0
    data = (text or "").encode().lower()  # of bytes, only A-Z change
    words: list[bytes] = []
    for words in _word_runs(data, shingle_words - 1):
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.append(0, ends[:-1] + 1)
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED)
                  for a, b in zip(starts.tolist(), ends[shingle_words - 1:].tolist())]
        if hashes:
            n += len(hashes)
            bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            counts += bits.sum(axis=0, dtype=np.int64)
    if not n:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with its text replaced by the column ``fingerprint``, a signed 64-bit number."""
    keep = [c for c in docs.columns if c != text]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(len(keep))), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found.view(np.int64))], [*keep, "fingerprint"])

    rows = docs.select(*keep, F.col(text).cast("string"))
    return rows.mapInArrow(scan, StructType([*rows.schema.fields[:-1], StructField("fingerprint", LongType())]))


def _layouts(distance: int, blocks: int) -> list[list[tuple[int, int]]]:
    """Orders of the bit blocks (lowest bit, width), shared ones first, for every choice of shared blocks."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(a, b - a) for a, b in zip(edges, edges[1:])]
    return [[parts[i] for i in chosen] + [p for i, p in enumerate(parts) if i not in chosen]
            for chosen in combinations(range(blocks), blocks - distance)]


def _arranged(prints: np.ndarray, layout: list[tuple[int, int]]) -> np.ndarray:
    out = np.zeros_like(prints)
    for low, width in layout:
        out = (out << np.uint64(width)) | ((prints >> np.uint64(low)) & np.uint64((1 << width) - 1))
    return out


def trie_pairs(values: np.ndarray, depth: int, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of all pairs of ``values`` (sorted, distinct) that share the first ``depth`` bits
    and differ in at most ``distance`` of the others.

    A node of the trie is a stretch of the sorted values. The node pairs of a
    level are arrays; at most ``MAX_PAIRS`` are expanded at once, the rest wait.
    """
    top = values >> np.uint64(64 - depth)
    cuts = np.flatnonzero(np.append(True, top[1:] != top[:-1]))
    ends = np.append(cuts[1:], len(values))
    large = ends - cuts > 1
    waiting = [(63 - depth, np.stack([cuts, ends, cuts, ends, np.zeros_like(cuts)])[:, large])]
    while waiting:
        bit, pairs = waiting.pop()
        if not pairs.shape[1]:
            continue
        if pairs.shape[1] > MAX_PAIRS:
            half = pairs.shape[1] // 2
            waiting += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        if bit < 0:
            yield pairs[0], pairs[2]
            continue
        a0, a2, b0, b2, differing = pairs
        mask = np.uint64(1 << bit)
        split = lambda low: np.searchsorted(values, (values[low] | mask) & ~(mask - np.uint64(1)))
        a1, b1 = np.minimum(split(a0), a2), np.minimum(split(b0), b2)
        same = a0 == b0
        children = [(a0, a1, b0, b1, differing), (a1, a2, b1, b2, differing), (a0, a1, b1, b2, differing + 1),
                    *[tuple(x[~same] for x in (a1, a2, b0, b1, differing + 1))]]
        down = np.concatenate([np.stack(c) for c in children], axis=1)
        alone = (down[0] == down[2]) & (down[1] - down[0] < 2)
        waiting.append((bit - 1, down[:, (down[0] < down[1]) & (down[2] < down[3]) & (down[4] <= distance) & ~alone]))


def _joined(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``root`` (of each position, the first one it is connected with) after adding the pairs (i, j)."""
    while True:
        a, b = root[i], root[j]
        open_ = a != b
        if not open_.any():
            return root
        i, j = i[open_], j[open_]
        np.minimum.at(root, np.maximum(a, b)[open_], np.minimum(a, b)[open_])
        while (higher := root[root]).tobytes() != root.tobytes():
            root = higher


def linked_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges (``a``, ``b``) that connect all fingerprints which differ in at most ``distance`` bits.

    ``prints`` holds each fingerprint once. Where many are close together, a
    chain of edges stands for all their pairs: the components are the same.
    """
    layouts = _layouts(distance, 2 * distance if distance else 1)
    depths = [sum(w for _, w in x[:max(1, len(x) - distance)]) for x in layouts]
    keys = []
    for k, layout in enumerate(layouts):
        shared = F.lit(0).cast("bigint")
        for low, width in layout[:max(1, len(layout) - distance)]:
            block = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))
            shared = (F.shiftleft(shared, width) if width < 64 else F.lit(0)).bitwiseOR(block)
        keys.append(F.struct(F.lit(k).alias("layout"), shared.alias("shared")))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if not parts:
            return
        prints, layout = (np.concatenate(x) for x in zip(*parts))
        for k in np.unique(layout):
            own = prints[layout == k].view(np.uint64)
            values = _arranged(own, layouts[k])
            order = np.argsort(values)
            own, values = own[order].view(np.int64), values[order]
            root = np.arange(len(own))
            for i, j in trie_pairs(values, depths[k], distance):
                root = _joined(root, i, j)
            linked = root != np.arange(len(root))
            yield pa.RecordBatch.from_arrays([pa.array(own[linked]), pa.array(own[root[linked]])], ["a", "b"])

    return (prints.select("fingerprint", F.inline(F.array(*keys))).repartition("layout", "shared")
            .select("fingerprint", "layout").mapInArrow(join, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                    distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest id that the document reaches over links of
    at most ``distance`` differing bits, its own included. Documents without words
    (null, empty, white space) share the fingerprint zero. Rows without an id
    link others but never name a component, which is null if no row in it has an
    id. Repeated rows are all kept; an empty table gives no rows.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = saved(with_fingerprints(rows, "text", shingle_words), "fingerprints")
    return prints.join(component_ids(prints, distance), "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``docs`` for each component: that with the smallest ``doc_id`` (rows without one come last).

    Ties between rows of one id go to the smallest hash of id and text; of rows
    that agree in both, any one stays.
    """
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("hash"))
    prints = saved(with_fingerprints(rows.select("row.doc_id", "hash", "row.text"), "text", shingle_words), "fingerprints")
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "hash")).alias("best")
    own = prints.groupBy("fingerprint").agg(best)
    components = component_ids(prints, distance, "root")
    kept = own.join(components, "fingerprint").groupBy("root").agg(F.min("best").alias("best"))
    return rows.join(kept.select("best.hash"), "hash", "left_semi").dropDuplicates(["hash"]).select("row.*")


def component_ids(prints: DataFrame, distance: int = MAX_DISTANCE, name: str = "component_id") -> DataFrame:
    """For each ``fingerprint`` of ``prints`` (``doc_id``, ``fingerprint``) its component.

    ``component_id`` is the component's smallest ``doc_id``, ``root`` its smallest fingerprint; ``name`` picks one.
    """
    first = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "fingerprints")
    links = connected_components(linked_fingerprints(first, distance)).withColumnRenamed("node", "fingerprint")
    rooted = first.join(links, "fingerprint", "left").withColumn("root", F.coalesce("component", "fingerprint"))
    if name == "root":
        return rooted.select("fingerprint", "root")
    named = saved(rooted.groupBy("root").agg(F.min("doc_id").alias("component_id")), "components")
    return rooted.join(named, "root").select("fingerprint", "component_id")


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
