"""Toxicity: a linear softmax over averaged subword vectors.

A word is itself and its character n-grams, each hashed to one of ``BUCKETS``
vectors. A text is the average of its words, a word being the sum of its
vectors; two softmax outputs stand on top. Vectors and softmax are trained
together in numpy, so a misspelt word is close to the words it shares n-grams with.

The model is linear in the words: once trained, each bucket comes down to one
number, and a text's score to an average over all its words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.common import SLICE_BYTES, bounded_sample, id_share, read_table

BUCKETS = 1 << 18
DIMENSIONS = 8
GRAMS = (3, 4, 5, 6)
#: The model is fitted on about this many labelled documents of each label at most, and no more than one beyond this many characters.
SAMPLE_DOCUMENTS = 1200
SAMPLE_CHARACTERS = 5_000_000
EVIDENCE = 100
CLEAN_WEIGHT = 0.8
STEPS = 200
RATE = 0.02
DECAY = 1e-3
SEED = 11
MAX_WORDS = 400_000
BLOCK_WORDS = 10_000
WORD = re.compile(r"[^\W_]+")
FACTOR = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of all words (edges marked) and of the words themselves, and the word each belongs to."""
    marked = "".join(f"<{w}>" for w in words)
    letters = np.frombuffer(marked.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word = np.repeat(np.arange(len(words)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(letters))  # letters from here to the word's end
    found, owners = [], []
    hashes = np.zeros(len(letters), np.uint64)
    with np.errstate(over="ignore"):
        for n in range(1, max(GRAMS) + 1):
            hashes = hashes[:len(letters) - n + 1] * FACTOR + letters[n - 1:]
            if n in GRAMS:
                whole = left[:len(hashes)] >= n
                found.append((hashes[whole] + np.uint64(n)) * MIX)
                owners.append(word[:len(hashes)][whole])
        place = np.repeat(sizes, sizes) - left
        terms = (letters + np.uint64(1)) * (MIX * (2 * place.astype(np.uint64) + np.uint64(1)) ^ FACTOR)
        if len(words):
            found.append(np.add.reduceat(terms, np.cumsum(sizes) - sizes) * FACTOR)
            owners.append(np.arange(len(words)))
    buckets = np.concatenate(found) if found else np.zeros(0, np.uint64)
    owners = np.concatenate(owners) if owners else np.zeros(0, np.int64)
    order = np.argsort(owners, kind="stable")
    return (buckets[order] % np.uint64(BUCKETS << 20) >> np.uint64(20)).astype(np.int32), owners[order].astype(np.int32)


@dataclass
class ToxicityModel:
    """What each bucket adds to the log-odds of a text, and the log-odds of a text without words."""

    weights: np.ndarray
    bias: float
    known: dict[str, float] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "bias": self.bias, "known": {}}

    def _learn(self, words: set[str]) -> None:
        new = sorted(words.difference(self.known))
        if new:
            buckets, owners = word_grams(new)
            self.known.update(zip(new, np.bincount(owners, self.weights[buckets]).tolist()))

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic, from all its words; long texts are read in slices."""
        total, n, at, text = 0.0, 0, 0, text or ""
        while at < len(text):
            end = text.find(" ", at + SLICE_BYTES)
            words = WORD.findall(text[at:end if end > 0 else len(text)].lower())
            if len(self.known) > MAX_WORDS:
                self.known.clear()
            self._learn(set(words))
            total, n = total + sum(map(self.known.__getitem__, words)), n + len(words)
            at = end if end > 0 else len(text)
        return float(1 / (1 + np.exp(-np.clip(self.bias + total / max(n, 1), -500, 500))))


class Sparse:
    """A sparse matrix, kept in the order of its rows and of its columns so that both kinds of product are plain sums."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]):
        self.shape = shape
        self.sides = []
        for by, other in ((rows, columns), (columns, rows)):
            order = np.argsort(by, kind="stable")
            by = by[order]
            starts = np.flatnonzero(np.append(True, by[1:] != by[:-1])[:len(by)])
            self.sides.append((by[starts], starts, other[order].astype(np.int32), values[order].astype(np.float32)))

    def _product(self, vector: np.ndarray, side: int) -> np.ndarray:
        at, starts, other, values = self.sides[side]
        out = np.zeros(self.shape[side], np.float32)
        if len(other):
            out[at] = np.add.reduceat(values * vector.astype(np.float32).take(other), starts)
        return out

    def by_rows(self, vector: np.ndarray) -> np.ndarray:
        """The matrix times a value for each column."""
        return self._product(vector, 0)

    def by_columns(self, vector: np.ndarray) -> np.ndarray:
        """A value for each row times the matrix."""
        return self._product(vector, 1)


@dataclass
class Bags:
    """Texts as shares of their words, words as their n-grams, and the bucket of each n-gram.

    What a text adds up to is linear in its n-grams, so a pass to the texts or back
    needs no matrix of texts by n-grams.
    """

    texts: Sparse
    words: Sparse
    buckets: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Bags:
        places: dict[str, int] = {}
        rows = [np.unique(np.array([places.setdefault(w, len(places)) for w in WORD.findall(t.lower())], np.int64), return_counts=True) for t in texts]
        names = list(places)
        parts = [(a, word_grams(names[a:a + BLOCK_WORDS])) for a in range(0, max(1, len(names)), BLOCK_WORDS)]  # the work arrays of all words at once are large
        buckets, gram = np.unique(np.concatenate([g for _, (g, _) in parts]), return_inverse=True)
        shares = Sparse(np.repeat(np.arange(len(texts)), [len(w) for w, _ in rows]), np.concatenate([w for w, _ in rows]),
                        np.concatenate([n / max(1, n.sum()) for _, n in rows]), (len(texts), len(names)))
        return cls(shares, Sparse(np.concatenate([o + a for a, (_, o) in parts]), gram, np.ones(len(gram)), (len(names), len(buckets))), buckets)

    def to_texts(self, values: np.ndarray) -> np.ndarray:
        """The average over each text's words of what their n-grams add up to."""
        return self.texts.by_rows(self.words.by_rows(values))

    def to_grams(self, values: np.ndarray) -> np.ndarray:
        """For each n-gram, the sum of the texts' values times its share in them."""
        return self.words.by_columns(self.texts.by_columns(values))

    def holders(self, labels: np.ndarray) -> np.ndarray:
        """How many texts of each label hold each n-gram."""
        found = np.zeros((2, len(self.buckets)))
        at, starts, words, _ = self.texts.sides[0]
        _, first, grams, _ = self.words.sides[0]
        first = np.append(first, len(grams))  # every word has n-grams
        for text, own in zip(at, np.split(words, starts[1:])):
            held = np.zeros(len(self.buckets), bool)
            sizes = first[own + 1] - first[own]
            held[grams[np.arange(sizes.sum()) + np.repeat(first[own] - np.cumsum(sizes) + sizes, sizes)]] = True
            found[labels[text]] += held
        return found


def _reach(bags: Bags, labels: np.ndarray) -> np.ndarray:
    """How far a step moves each gram: one where its share in a text is usual, and less the weaker it tells the labels apart (chi-squared)."""
    seen, sizes = bags.holders(labels), np.bincount(labels, minlength=2)
    total = seen.sum(axis=0)
    expected = total * (sizes / sizes.sum())[:, None]
    evidence = ((seen - expected) ** 2 / expected).sum(axis=0) / (1 - total / (sizes.sum() + 1))
    return total / bags.to_grams(np.ones(len(labels))) * ((1 + evidence) / (EVIDENCE + evidence)) ** 2


def fit(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Train subword vectors and softmax together, by Adam steps over all texts at once.

    Every n-gram of the texts has a vector. Without examples of both labels every text
    gets the one label there is, or 0 if there is none.
    """
    labels = np.array(toxic, np.int64)
    if len(np.unique(labels)) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 500.0 if labels.sum() else -500.0)
    bags = Bags.of(texts)
    reach = _reach(bags, labels) if len(bags.buckets) else np.zeros(0)
    rng = np.random.default_rng(SEED)
    parameters = [rng.normal(0, 0.01, (len(reach), DIMENSIONS)).astype(np.float32), rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    weight = (np.array([CLEAN_WEIGHT, 1 - CLEAN_WEIGHT]) / np.bincount(labels))[labels]
    toward = np.array([-1, 1], np.float32)  # a slope for label 1 is the opposite for label 0
    for step in range(1, STEPS + 1):
        vectors, softmax, bias = parameters
        odds = bags.to_texts(reach * (vectors @ (softmax @ toward))) + bias @ toward
        slope = (1 / (1 + np.exp(-np.clip(odds, -80, 80))) - labels) * weight
        pull = (bags.to_grams(slope) * reach).astype(np.float32)
        slopes = [np.outer(pull, softmax @ toward) + DECAY * vectors, np.outer(pull @ vectors, toward) + DECAY * softmax, slope.sum() * toward]
        for p, g, (m, v) in zip(parameters, slopes, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    vectors, softmax, bias = parameters
    weights = np.zeros(BUCKETS, np.float32)
    weights[bags.buckets] = reach * (vectors @ (softmax @ toward))
    return ToxicityModel(weights, float(bias @ toward))


def fit_documents(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """The model for ``docs`` (``doc_id``, ``text``) as ``labels`` (``doc_id``, ``toxic`` 0 or 1) mark them, from a bounded sample."""
    rows = sorted(bounded_sample(docs, labels.where("toxic in (0, 1)"), "toxic", sample, SAMPLE_CHARACTERS).collect())
    return fit([r.text for r in rows], [r.toxic for r in rows])


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with its ``score`` from 0 to 1.

    A text that is null, empty or without words gets the score of the model's
    bias alone. Repeated rows are all kept; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return docs.select(F.struct("*").alias("row"), toxicity(F.col(text).cast("string")).alias("score"))


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the rows that score 0.5 or more."""
    return with_toxicity(docs, model).where("score < 0.5").select("row.*")


def learned(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model from four fifths of the labelled documents; the others are held out."""
    return fit_documents(docs, labels.where(id_share("doc_id", 5) != 0))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by a model learned from four fifths of the labelled ones."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = with_toxicity(docs, learned(docs, read_table(spark, source_dir, "labels")))
    return found.select("row.doc_id", (id_share("row.doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
