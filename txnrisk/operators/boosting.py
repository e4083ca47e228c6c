"""Gradient-boosted trees on one-hot columns, grown from narrow rows.

Rows lie in blocks, each with the margin that the trees so far give it. For a level
of a tree every block adds up gradients by node and feature, a shuffle brings the sums of
a feature together, and the best split of every node comes back. Where the rows fill no more than one
block, its task goes through all rounds by itself: a Spark job for each level would take far longer than
the work. Gradients are whole numbers, so no sum depends on how the rows are stored.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame

from txnrisk.operators.trees import Trees, narrow_cells
from txnrisk.session import ensure_checkpoint_dir

BLOCK_ROWS = 1 << 19
ROUNDS_BETWEEN_CHECKPOINTS = 20  # a lost block repeats so many rounds at most
UNIT = 1 << 24
BIN_BITS, NAME_BITS = 16, 48  # a feature's name ends in the bin, and stands behind the node's number


@dataclass(frozen=True)
class Growth:
    """How trees grow. Of the columns, which begin with the features ``starts``, the first ``codes`` hold codes; ``numbers`` are the other features."""

    depth: int
    rounds: int
    rate: float
    least_rows: int
    penalty: float
    starts: np.ndarray
    codes: int
    numbers: list[int]


@dataclass
class Block:
    """Some of the rows. ``row`` and ``own`` list the features of the rows to fit, by their number among the block's sorted ``features``."""

    cells: np.ndarray
    features: np.ndarray
    row: np.ndarray
    own: np.ndarray
    fraud: np.ndarray
    held: np.ndarray
    margin: np.ndarray

    @cached_property
    def slopes(self) -> np.ndarray:
        """First and second derivative of the log loss, in units."""
        p = 1.0 / (1.0 + np.exp(-self.margin))
        return np.rint([(p - self.fraud) * UNIT, p * (1.0 - p) * UNIT]).astype(np.int64)

    def totals(self) -> np.ndarray:
        """Both slopes of the rows to fit and their number, then the loss and number of those held out."""
        loss = np.logaddexp(0.0, np.where(self.fraud, -self.margin, self.margin))[self.held]
        fit = ~self.held
        return np.array([*self.slopes[:, fit].sum(axis=1), fit.sum(), np.rint(loss * UNIT).sum(), self.held.sum()], np.int64)

    def places(self, tree: Trees, codes: int, level: int) -> np.ndarray:
        """The node of ``level`` that each row has reached. The next level goes on from there."""
        before, at = self.__dict__.get("_reached", (0, None))
        at = tree.places(self.cells, codes, level - before, at)
        self.__dict__["_reached"] = level, at
        return at

    def raised(self, tree: Trees, leaves: np.ndarray, growth: Growth) -> Block:
        """The block after one more tree."""
        return replace(self, margin=self.margin + leaves[self.places(tree, growth.codes, growth.depth)])

    def sums(self, tree: Trees, codes: int, level: int) -> np.ndarray:
        """Slopes and rows by node of ``level``, feature and bin, in that order."""
        # Rows that stopped at an earlier level get a high number. The features are in order already.
        node = (self.places(tree, codes, level) - (1 << level)).astype(np.uint16).take(self.row)
        order = np.argsort(node, kind="stable")[:np.count_nonzero(node < 1 << level)]
        node, own, row = node.take(order), self.own.take(order), self.row.take(order)
        start = np.flatnonzero(np.append(True, (node[1:] != node[:-1]) | (own[1:] != own[:-1]))[:len(row)])
        name = (node.take(start).astype(np.int64) + (1 << level) << NAME_BITS) + self.features.take(own.take(start))
        sums = [np.add.reduceat(slope.take(row), start) if len(start) else start for slope in self.slopes]
        return np.stack([name, *sums, np.diff(np.append(start, len(row)))])

    def best(self, tree: Trees, level: int, totals: np.ndarray, growth: Growth) -> np.ndarray:
        """The best split of every node where this block has all rows."""
        return _best(self.sums(tree, growth.codes, level), totals, growth)


def _added(place: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each different ``place`` (in order) with the sums of its ``values``."""
    start = np.flatnonzero(np.append(True, np.diff(place) != 0)[:len(place)])
    return np.vstack([place[start], np.add.reduceat(values, start, axis=1) if len(start) else values])


def _blocks(numbers: list[int], codes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns[1:]], axis=1) for batch in batches]
        rows = np.concatenate(parts) if parts else np.zeros((0, 2), np.int64)
        for low in range(0, len(rows), BLOCK_ROWS):
            part = rows[low:low + BLOCK_ROWS]
            cells, held = part[:, 2:], part[:, 1] > 0
            named = np.hstack([cells[:, :codes] << BIN_BITS, (np.array(numbers) << BIN_BITS) + cells[:, codes:]])
            named[held] = -1
            row, column = np.nonzero(named >= 0)
            features, own = np.unique(named[row, column], return_inverse=True)
            order = np.argsort(own, kind="stable")
            block = Block(cells, features, row[order], own[order], part[:, 0] > 0, held, np.zeros(len(part)))
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block)], pa.binary())], ["block"])

    return scan


def _best(sums: np.ndarray, totals: np.ndarray, growth: Growth) -> np.ndarray:
    """For each node the split that lowers the loss most: node, feature, bin, then slopes and rows of its right side, and the gain.

    ``sums`` are in order of node, feature and bin; of equal splits the first counts.
    """
    place, right = sums[0], sums[1:]
    node, feature, bins = place >> NAME_BITS, (place & (1 << NAME_BITS) - 1) >> BIN_BITS, place & (1 << BIN_BITS) - 1
    # A number splits between two of its bins: what lies in the bins above goes right.
    number = np.flatnonzero(np.isin(feature, growth.numbers))
    whose = place[number] >> BIN_BITS
    up_to = np.cumsum(right[:, number], axis=1)
    right[:, number] = up_to[:, np.searchsorted(whose, whose, side="right") - 1] - up_to
    whole = totals[:, node]
    left = whole - right
    worth = lambda s: (s[0] / UNIT) ** 2 / (s[1] / UNIT + growth.penalty + 1e-9)
    gain = worth(left) + worth(right) - worth(whole)
    good = (gain > 1e-9) & (np.minimum(left[2], right[2]) >= growth.least_rows) & (np.minimum(left[1], right[1]) >= growth.penalty * UNIT)
    return _first_best(np.vstack([node, feature, bins, right, gain])[:, good])


def _first_best(table: np.ndarray) -> np.ndarray:
    """For each node (first line, in order) the first column with its greatest gain (last line)."""
    node, gain = table[0], table[-1]
    if not len(node):
        return table
    start = np.flatnonzero(np.append(True, np.diff(node) != 0))
    most = np.repeat(np.maximum.reduceat(gain, start), np.diff(np.append(start, len(node))))
    top = np.flatnonzero(gain == most)
    return table[:, top[np.unique(node[top], return_index=True)[1]]]


class Spread:
    """Blocks on several executors, with the same steps as a block that has all rows."""

    def __init__(self, blocks: RDD, parts: int, rounds: int = 0, before: RDD | None = None):
        self.blocks, self.parts, self.rounds, self.before = blocks.cache(), parts, rounds, before

    def totals(self) -> np.ndarray:
        found = self.blocks.map(Block.totals).reduce(np.add)
        if self.before:
            self.before.unpersist()
        return found

    def best(self, tree: Trees, level: int, totals: np.ndarray, growth: Growth) -> np.ndarray:
        parts = self.parts

        def dealt(block: Block) -> Iterator[tuple[int, np.ndarray]]:
            found = block.sums(tree, growth.codes, level)
            group = ((found[0] & (1 << NAME_BITS) - 1) >> BIN_BITS) % parts
            for part in range(parts):
                yield part, found[:, group == part]

        def best(sums: Iterator[tuple[int, np.ndarray]]) -> Iterator[np.ndarray]:
            found = [part for _, part in sums]
            if found:
                every = np.concatenate(found, axis=1)
                every = every[:, np.argsort(every[0])]
                yield _best(_added(every[0], every[1:]), totals, growth)

        every = np.concatenate(self.blocks.flatMap(dealt).partitionBy(parts, int).mapPartitions(best).collect(), axis=1)  # a column for each node and part at most
        return _first_best(every[:, np.lexsort((every[1], every[0]))])

    def raised(self, tree: Trees, leaves: np.ndarray, growth: Growth) -> Spread:
        after = Spread(self.blocks.map(lambda b: b.raised(tree, leaves, growth)), self.parts, self.rounds + 1, self.blocks)
        if after.rounds % ROUNDS_BETWEEN_CHECKPOINTS == 0:
            after.blocks.checkpoint()
        return after


def _grow(rows: Block | Spread, tree: Trees, totals: np.ndarray, growth: Growth) -> None:
    """Split the nodes of ``tree`` level by level; ``totals`` gets the slopes and rows of each."""
    by_start = np.argsort(growth.starts)
    for level in range(growth.depth):
        best = rows.best(tree, level, totals, growth)
        if not best.size:
            return
        node, feature, bins = best[:3].astype(np.int64)
        column = by_start[np.searchsorted(growth.starts[by_start], feature, side="right") - 1]
        tree.column[0, node], tree.feature[0, node] = column, feature
        tree.value[0, node] = np.where(column < growth.codes, feature, bins)
        totals[:, 2 * node + 1] = best[3:6]
        totals[:, 2 * node] = totals[:, node] - totals[:, 2 * node + 1]


def _boosted(rows: Block | Spread, growth: Growth, stop: Callable[[list[float]], int | None]) -> list[tuple[Trees, np.ndarray, np.ndarray]]:
    """The trees, each with the weights of its leaves and the slopes and rows of its nodes."""
    found, losses = [], []
    while True:
        *root, loss, held = rows.totals().tolist()
        losses.append(loss / UNIT / max(held, 1))
        kept = stop(losses) if held else None
        if kept is not None or len(found) == growth.rounds:
            if isinstance(rows, Spread):
                rows.blocks.unpersist()
            return found[:max(kept, 1)] if kept is not None else found
        tree = Trees(1, growth.depth)
        totals = np.zeros((3, tree.size), np.int64)
        totals[:, 1] = root
        _grow(rows, tree, totals, growth)
        leaves = -growth.rate * totals[0] / (totals[1] + growth.penalty * UNIT + 1)
        found.append((tree, leaves, totals))
        rows = rows.raised(tree, leaves, growth)


def _listed(tree: Trees, leaves: np.ndarray, totals: np.ndarray, numbers: dict[int, np.ndarray]) -> list[tuple]:
    """The tree's nodes as MLlib saves them. Its boosted models double the margin, so a leaf has half of it."""
    own: list[tuple | None] = []
    error = lambda at: -(totals[0, at] / UNIT) ** 2 / max(int(totals[2, at]), 1)

    def add(at: int) -> int:
        place, rows = len(own), int(totals[2, at])
        own.append(None)
        gain, left, right, split = -1.0, -1, -1, (-1, [], -1)
        if tree.column[0, at] >= 0:
            feature = int(tree.feature[0, at])
            gain = max(0.0, float(error(at) - error(2 * at) - error(2 * at + 1)) / rows)
            split = feature, [float(numbers[feature][tree.value[0, at]]) if feature in numbers else 0.5], -1
            left, right = add(2 * at), add(2 * at + 1)
        slope = float(-totals[0, at] / UNIT)
        own[place] = place, float(leaves[at]) / 2, 0.0, [float(rows), slope, slope ** 2 / max(rows, 1)], rows, gain, left, right, split
        return place

    add(1)
    return own


def fit_boosted(learner: GBTClassifier, rows: DataFrame, n: int, key: str, codes: dict[str, int], numbers: dict[str, int], penalty: float,
                stop: Callable[[list[float]], int | None]) -> list[list[tuple]]:
    """The trees that ``learner`` describes for the ``n`` ``rows``, each as a list of nodes.

    Rows where ``held`` is 1 are not fitted: their loss before the first tree and after each goes to ``stop``, which says how many trees to keep
    once it is time to end. ``penalty`` is added to the weight of a leaf, and a leaf weighs that much at least. See ``fit_trees`` for ``codes`` and ``numbers``.
    """
    context, places = rows.sparkSession.sparkContext, list(numbers.values())
    ensure_checkpoint_dir(rows.sparkSession)
    stored = -(-n // BLOCK_ROWS)
    cells, thresholds = narrow_cells(rows, n, key, [learner.getLabelCol(), "held"], list(codes), list(numbers), learner.getMaxBins(), stored)
    blocks = (cells.coalesce(1) if stored == 1 else cells).mapInArrow(_blocks(places, len(codes)), "block binary").rdd.map(lambda r: pickle.loads(r.block))
    growth = Growth(learner.getMaxDepth(), learner.getMaxIter(), learner.getStepSize(), learner.getMinInstancesPerNode(), penalty,
                    np.array([*codes.values(), *places]), len(codes), places)
    if stored == 1:
        found = blocks.map(lambda block: _boosted(block, growth, stop)).first()
    else:
        found = _boosted(Spread(blocks, min(context.defaultParallelism, stored)), growth, stop)
    bounds = dict(zip(places, thresholds))
    return [_listed(tree, leaves, totals, bounds) for tree, leaves, totals in found]
