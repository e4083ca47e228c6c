"""Scores of trees, forests and boosted trees for narrow rows.

MLlib searches a sparse vector at every node of every tree. Here a row is a number for each
column (the place of its code in the vector, or the number itself), and no row walks down a tree: a
value rules out the leaves left of every split at which it goes right, and the first leaf that no
column rules out is the row's own. Leaves are bits, so a tree takes a few steps for each column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_ROWS = 1 << 13
WORD = 64
ALL = np.uint64(2 ** 64 - 1)


def _without(low: np.ndarray, high: np.ndarray, words: int) -> np.ndarray:
    """For each word of 64 leaves the bits of all leaves but those from ``low`` to before ``high``."""
    def below(leaf: np.ndarray) -> np.ndarray:
        n = np.clip(leaf - WORD * np.arange(words)[:, None], 0, WORD)
        return np.where(n == WORD, ALL, (np.uint64(1) << (n % WORD).astype(np.uint64)) - np.uint64(1))

    return ~(below(high) ^ below(low))


class TreeScores:
    """The trees of an MLlib model of two classes as arrays: its fraud-class probability, row by row.

    ``starts`` has the first feature of each column. ``numbers`` are the columns that
    hold numbers. As MLlib saves them, a tree's nodes come before those below them, and left before right.
    Boosted trees have a column ``margin`` in ``nodes``, which they add up.
    """

    def __init__(self, nodes: pd.DataFrame, starts: dict[str, int], numbers: list[str]):
        self.columns = list(starts)
        first = np.array(list(starts.values()))
        order = np.argsort(first)
        nodes = nodes.sort_values(["tree", "id"])
        tree, leaf = nodes.tree.to_numpy(), nodes.left.to_numpy() < 0
        root = np.flatnonzero(np.append(True, np.diff(tree) != 0))
        begin = np.repeat(root, np.diff(np.append(root, len(tree))))
        self.boosted = "margin" in nodes
        counts = np.stack([np.zeros(len(nodes)), nodes.margin], axis=1) if self.boosted else np.stack(nodes["stats"].to_numpy())[:, :2]
        if len(root) > 1 and not self.boosted:
            counts = counts / counts.sum(axis=1, keepdims=True)
        self.values = np.ascontiguousarray(counts[leaf].T)
        before = np.cumsum(leaf) - leaf
        self.first = before[root]
        self.words = -(-np.diff(np.append(self.first, leaf.sum())) // WORD)
        # The leaves on the left side of each split, counted from the tree's first.
        inner = np.flatnonzero(~leaf)
        low, high = before[inner] - before[begin[inner]], before[begin[inner] + nodes.right.to_numpy()[inner]] - before[begin[inner]]
        feature, threshold, tree = nodes.feature.to_numpy()[inner], nodes.threshold.to_numpy()[inner], np.cumsum(np.diff(tree, prepend=tree[:1]) != 0)[inner]
        column = order[np.searchsorted(first[order], feature, side="right") - 1]
        #: For each column, the features that splits ask for, or the thresholds between which its numbers lie.
        self.known: list[np.ndarray] = []
        #: For each tree and column, places in ``known`` and the leaves that a value there leaves open.
        self.open: list[list[tuple[int, np.ndarray, np.ndarray]]] = [[] for _ in root]
        self.is_number = [c in numbers for c in starts]
        for c, number in enumerate(self.is_number):
            asked = np.flatnonzero(column == c)
            known, place = np.unique(threshold[asked] if number else feature[asked], return_inverse=True)
            self.known.append(known)
            asked, place = (x[np.lexsort((place, tree[asked]))] for x in (asked, place))
            for part in np.split(np.arange(len(asked)), np.flatnonzero(np.diff(tree[asked])) + 1) if len(asked) else ():
                k = tree[asked[part[0]]]
                left = _without(low[asked[part]], high[asked[part]], self.words[k])
                start = np.flatnonzero(np.append(True, np.diff(place[part]) != 0))
                at, left = place[part][start], np.bitwise_and.reduceat(left, start, axis=1)
                if number:  # what lies above a threshold lies above all lower ones
                    left = np.bitwise_and.accumulate(left, axis=1)
                    reached = np.arange(at[0] + 1, len(known) + 1)
                    at, left = reached, left[:, np.searchsorted(at, reached, side="left") - 1]
                self.open[k].append((c, at, left))

    @classmethod
    def of_nodes(cls, trees: list[list[tuple]], starts: dict[str, int], numbers: list[str], boosted: bool = False) -> TreeScores:
        """The trees given as lists of nodes, each as MLlib saves it."""
        rows = [(tree, at, stats, left, right, feature, threshold[0] if threshold else None) + ((value,) if boosted else ())
                for tree, own in enumerate(trees) for at, value, _, stats, _, _, left, right, (feature, threshold, _) in own]
        names = ["tree", "id", "stats", "left", "right", "feature", "threshold"]
        return cls(pd.DataFrame(rows, columns=names + ["margin"] * boosted).astype({"threshold": float}), starts, numbers)

    @classmethod
    def of_saved(cls, spark: SparkSession, path: str, starts: dict[str, int], numbers: list[str], boosted: bool = False) -> TreeScores | None:
        """The trees of the model saved at ``path``; they fit on the driver, as the model itself does.

        None where splits list categories, as in trees that MLlib grew itself: those models score their own vectors.
        """
        saved = spark.read.parquet(f"{path}/data")
        if "nodeData" in saved.columns:
            saved = saved.select(F.col("treeID").alias("tree"), "nodeData.*")
        else:
            saved = saved.select(F.lit(0).alias("tree"), "*")
        if boosted:
            saved = saved.join(spark.read.parquet(f"{path}/treesMetadata").toDF("tree", "metadata", "weights").drop("metadata"), "tree")
        nodes = saved.select("tree", "id", *[(F.col("prediction") * F.col("weights")).alias("margin")] * boosted, F.col("impurityStats").alias("stats"), F.col("leftChild").alias("left"),
                             F.col("rightChild").alias("right"), F.col("split.featureIndex").alias("feature"),
                             F.get("split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"), F.col("split.numCategories").alias("categories")).toPandas()
        return None if (nodes.categories >= 0).any() else cls(nodes, starts, numbers)

    def asked(self) -> Iterator[tuple[str, np.ndarray]]:
        """Each code column with the features that splits ask for. All other codes are alike."""
        return ((c, known) for c, known, number in zip(self.columns, self.known, self.is_number) if not number)

    def _places(self, column: int, values: np.ndarray) -> np.ndarray:
        known = self.known[column]
        at = np.searchsorted(known, values, side="left")  # not a number comes last and goes right, as in MLlib
        if self.is_number[column] or not len(known):
            return at
        return np.where(known[np.minimum(at, len(known) - 1)] == values, at, len(known))

    def sums(self, cells: np.ndarray) -> np.ndarray:
        """Both classes' votes for each of the rows ``cells``."""
        total = np.zeros((2, len(cells)))
        own = [self._places(c, cells[:, c]) for c in range(len(self.columns))]
        tables = {words: [np.full((len(known) + 1, words), ALL) for known in self.known] for words in set(self.words.tolist())}
        for first, words, columns in zip(self.first, self.words.tolist(), self.open):
            free = np.full((len(cells), words), ALL)
            for column, places, left in columns:
                table = tables[words][column]
                table[places] = left.T
                free &= table.take(own[column], axis=0, mode="clip")  # the default mode takes twice as long
                table[places] = ALL
            # The bits below the lowest one that is set: 64 where none is, and the next word decides.
            free = np.bitwise_count((free & (~free + np.uint64(1))) - np.uint64(1))
            leaf = first + free[:, 0]
            for word in range(1, words):
                leaf += free[:, word] * (leaf == first + WORD * word)
            total += self.values.take(leaf, axis=1, mode="clip")
        return total

    def probability(self, columns: dict[str, Column]) -> Column:
        """The fraud-class probability of rows with these columns."""
        def scored(*values: pd.Series) -> pd.Series:
            cells = np.stack([v.to_numpy(float) for v in values], axis=1)
            parts = [self.sums(cells[low:low + CHUNK_ROWS]) for low in range(0, len(cells), CHUNK_ROWS)]
            legitimate, fraud = np.concatenate(parts, axis=1) if parts else np.zeros((2, 0))
            if self.boosted:
                return pd.Series(1.0 / (1.0 + np.exp(-2.0 * fraud)))
            return pd.Series(fraud / (legitimate + fraud))

        return F.pandas_udf(scored, "double")(*[columns[c].cast("double") for c in self.columns])
