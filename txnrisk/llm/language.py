"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts of up to ``ORDER`` bytes is counted
from sample texts. The next byte is predicted in the longest context known; if
it was never seen there, an escape is paid and the context is shortened. The
language whose tree writes a text in the fewest bits is the text's language.

The counts are frozen after fitting, so the price of a byte depends on it and
the bytes before it alone. Prices are worked out once, for every run of bytes
the sample holds, and a text is scored by looking its runs up.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import SLICE_BYTES, bounded_sample, id_share, read_table, utf8

ORDER = 4
#: The trees are fitted on about this many documents of each language at most, and no more than one beyond this many characters.
SAMPLE_DOCUMENTS = 600
SAMPLE_CHARACTERS = 2_500_000
UNKNOWN = "und"
SPACES = 0x2020202020202020


def _low_bytes(n: int) -> np.uint64:
    return np.uint64((1 << 8 * n) - 1)


def byte_runs(data: np.ndarray, starts: np.ndarray, order: int) -> np.ndarray:
    """For each byte, it and the ``order`` bytes before it as one number, the byte itself lowest.

    ``starts`` are the offsets at which texts begin; spaces stand before a text.
    """
    byte = data.astype(np.uint64)
    runs = byte.copy()
    for k in range(1, order + 1):
        runs[k:] |= byte[:-k] << np.uint64(8 * k)
    for k in range(order):
        at = starts + k
        at = at[at < len(data)]
        runs[at] = (runs[at] & _low_bytes(k + 1)) | (np.uint64(SPACES) & _low_bytes(order + 1) & ~_low_bytes(k + 1))
    return runs


class Prices:
    """A table from byte runs to a row of numbers, one for each language."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values.astype(np.float32)
        self.shift = np.uint64(64 - max(8, int(4 * len(keys)).bit_length()))
        self.slots = np.zeros(1 << (64 - int(self.shift)), np.int32)
        self.slots[self._slot(keys)] = np.arange(len(keys))
        self.crowded = np.flatnonzero(self.slots[self._slot(keys)] != np.arange(len(keys)))  # their slot names another run

    def _slot(self, runs: np.ndarray) -> np.ndarray:
        return (runs * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def find(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each run in the table, and whether it is there."""
        if not len(self.keys):
            return np.zeros(len(runs), np.int64), np.zeros(len(runs), bool)
        at = self.slots[self._slot(runs)]
        found = self.keys[at] == runs
        if len(self.crowded):
            rest = np.flatnonzero(~found)
            place = self.crowded[np.minimum(np.searchsorted(self.keys[self.crowded], runs[rest]), len(self.crowded) - 1)]
            at[rest] = place
            found[rest] = self.keys[place] == runs[rest]
        return at, found


@dataclass
class ContextTrees:
    """Frozen context trees of several languages.

    ``bits[k]`` prices a byte after ``k`` known bytes, ``escapes[k]`` leaving a context of ``k`` bytes.
    """

    languages: list[str]
    order: int
    bits: list[Prices]
    escapes: list[Prices]

    @classmethod
    def fit(cls, texts: dict[str, list[str]], order: int = ORDER) -> ContextTrees:
        """Trees from sample texts of each language. A context escapes with probability d / (n + d) after n bytes, d distinct."""
        runs = []
        for own in texts.values():
            parts = [t.encode() for t in own]
            starts = np.cumsum([0, *map(len, parts)])[:-1]
            runs.append(byte_runs(np.frombuffer(b"".join(parts), np.uint8), starts.astype(np.int64), order))
        trees = cls(list(texts), order, [], [])
        for k in range(order + 1 if texts else 0):
            counted = [np.unique(r & _low_bytes(k + 1), return_counts=True) for r in runs]
            keys = np.unique(np.concatenate([x for x, _ in counted])) if k else np.arange(256, dtype=np.uint64)
            seen = np.zeros((len(keys), len(counted)))
            for language, (own, n) in enumerate(counted):
                seen[np.searchsorted(keys, own), language] = n
            contexts, first, of = np.unique(keys >> np.uint64(8), return_index=True, return_inverse=True)
            n, distinct = (np.add.reduceat(x, first) if len(first) else x for x in (seen, (seen > 0).astype(float)))
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(n > 0, np.log2((n + distinct) / distinct), 0)
                own = np.log2((n + distinct)[of] / seen)
            shorter = trees.bits[-1].values[trees.bits[-1].find(keys & _low_bytes(k))[0]] if k else 8.0
            trees.bits.append(Prices(keys, np.where(seen > 0, own, escape[of] + shorter)))
            trees.escapes.append(Prices(contexts, escape))
        return trees

    def _prices(self, runs: np.ndarray) -> np.ndarray:
        """Bits that each language needs for the last byte of each run."""
        out = np.zeros((len(runs), len(self.languages)), np.float32)
        open_ = np.arange(len(runs))
        for k in range(self.order, -1, -1):
            at, found = self.bits[k].find(runs[open_] & _low_bytes(k + 1))
            out[open_[found]] += self.bits[k].values[at[found]]
            open_ = open_[~found]
            at, found = self.escapes[k].find((runs[open_] & _low_bytes(k + 1)) >> np.uint64(8))
            out[open_[found]] += self.escapes[k].values[at[found]]
        return out

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each language needs for each of the texts that ``offsets`` part."""
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        for a in range(0, len(data), SLICE_BYTES):
            b, before = min(len(data), a + SLICE_BYTES), min(a, self.order)
            starts = offsets[:-1][(offsets[:-1] >= a - before) & (offsets[:-1] < b)] - a + before
            prices = self._prices(byte_runs(data[a - before:b], starts, self.order)[before:])
            cuts = np.clip(offsets, a, b) - a
            here = np.flatnonzero(np.diff(cuts))
            total[here] += np.add.reduceat(prices, cuts[here], axis=0, dtype=np.float64)
        return total


def identify(texts: pa.Array, trees: ContextTrees) -> tuple[list[str], np.ndarray]:
    """Language and score of each text (see ``with_language``)."""
    offsets, data = utf8(texts)
    lettered = np.fromiter((t is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()), bool, len(texts))
    if not trees.languages or not len(texts):
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    lengths = trees.code_lengths(data, offsets)
    best = lengths.argmin(axis=1)
    score = 1 / np.exp2(np.maximum(lengths.min(axis=1, keepdims=True) - lengths, -1000)).sum(axis=1)
    return [trees.languages[i] if x else UNKNOWN for i, x in zip(best.tolist(), lettered)], np.where(lettered, score, 0)


def fit_documents(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS, order: int = ORDER) -> ContextTrees:
    """Trees for every value of ``lang`` in ``docs`` (``doc_id``, ``text``, ``lang``), from a bounded sample.

    Rows with a null in one of the three columns teach nothing.
    """
    texts: dict[str, list[str]] = {}
    for row in sorted(bounded_sample(docs, docs, "lang", sample, SAMPLE_CHARACTERS).collect(), key=lambda r: (r.lang, r.doc_id)):
        texts.setdefault(row.lang, []).append(row.text)
    return ContextTrees.fit(texts, order)


def with_language(docs: DataFrame, trees: ContextTrees, text: str = "text") -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with ``lang_pred`` and ``score``.

    ``score`` is the probability of the language among those learned, all being
    equally likely beforehand. A text that is null or has no letter is ``und``
    with score 0, as is every text if no language was learned; of languages with
    equal code lengths the first by name wins. Repeated rows are all kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def language(texts: pa.Array) -> pa.Array:
        found, score = identify(texts, shared.value)
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(score)], ["lang_pred", "score"])

    return docs.select(F.struct("*").alias("row"), language(F.col(text).cast("string")).alias("found")).select("row", "found.*")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, by trees learned from three quarters of them; the others are held out."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    trees = fit_documents(docs.where(id_share("doc_id", 4) != 2))
    found = with_language(docs.select("doc_id", "text"), trees)
    return found.select("row.doc_id", (id_share("row.doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
