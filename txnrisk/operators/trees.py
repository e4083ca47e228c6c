"""Decision trees and forests on one-hot columns, grown level by level.

Most features are values of a code column, so a row has only one of a column's
thousands of features. Spark's own trees keep a number for every feature of every row,
which grows with the square of the data as accounts are added. Here a row stays as
wide as the table: each task counts the classes behind the features that its rows
have, Spark adds up the counts, and the best split of every node is picked from the sums.

The grown trees become an ordinary MLlib model, which scores and is saved like any other.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.session import scratch_dir

TASK_CELLS = 1 << 18  # rows times trees that are worth a task
THRESHOLD_ROWS = 1 << 14
NODE_NAMES = 1 << 9  # a node draws the same features in a tree of any depth up to 8
BAG = np.cumsum([np.exp(-1.0) / f for f in (1, 1, 2, 6, 24, 120, 720, 5040)])  # chances of being drawn up to 0, 1, 2... times
COUNTS = "node bigint, feature bigint, bin int, legitimate bigint, fraud bigint"
SPLITS = "node bigint, loss double, feature bigint, bin int, legitimate bigint, fraud bigint"


def _stirred(h: np.ndarray | np.uint64, part: np.ndarray | int) -> np.ndarray:
    with np.errstate(over="ignore"):
        h = (h ^ np.asarray(part).astype(np.uint64, copy=False)) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _mixed(*parts: np.ndarray | int, h: np.ndarray | np.uint64 = np.uint64(0x9E3779B97F4A7C15)) -> np.ndarray:
    """An even 64-bit hash of whole numbers; ``h`` is what ``_stirred`` made of earlier ones."""
    for part in parts:
        h = _stirred(h, part)
    with np.errstate(over="ignore"):
        h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _gini(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Impurity times rows."""
    return 2.0 * a * b / np.maximum(a + b, 1)


class Trees:
    """Binary trees as arrays: node ``i`` of a tree has the children ``2i`` and ``2i + 1``, the root is 1.

    ``column`` is -1 at a leaf. Rows go right that have the feature ``value`` in a code
    column, or a bin above ``value`` in a number column.
    """

    def __init__(self, trees: int, depth: int):
        self.size = 2 << depth
        self.column = np.full((trees, self.size), -1, np.int8)
        self.value = np.zeros((trees, self.size), np.int64)
        self.feature = np.zeros((trees, self.size), np.int64)
        self.classes = np.zeros((trees, self.size, 2), np.int64)

    def cut(self, trees: int, depth: int) -> Trees:
        """The first ``trees`` trees down to ``depth``: what a smaller forest with the same seed would be."""
        small = Trees(trees, depth)
        for name in ("column", "value", "feature", "classes"):
            getattr(small, name)[:] = getattr(self, name)[:trees, :small.size]
        small.column[:, small.size // 2:] = -1
        return small

    def steps(self, codes: int) -> np.ndarray:
        """For each node of each tree: the column it asks for, the least value that goes right there, how far above that values may lie, and where those
        that go left get to. Nothing goes right at a leaf, and what goes left stays."""
        inner, number, node = self.column >= 0, self.column >= codes, np.arange(self.size)
        low = np.where(inner, self.value + number, np.iinfo(np.int64).max)
        return np.stack([np.maximum(self.column, 0), low, np.where(number, np.iinfo(np.int64).max, 0), np.where(inner, 2 * node, node)], axis=1)

    def places(self, cells: np.ndarray, codes: int, levels: int, at: np.ndarray | None = None) -> np.ndarray:
        """The node of the first tree that each row (of columns ``cells``) has reached after ``levels`` steps from ``at``, or from the root."""
        return _reached(self.steps(codes)[0], cells, np.arange(len(cells)), levels, at)


def _picked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``values[places]``. Numpy's other ways to get them take twice as long."""
    return values.take(places, mode="wrap")


def _reached(steps: np.ndarray, cells: np.ndarray, rows: np.ndarray, levels: int, at: np.ndarray | None = None) -> np.ndarray:
    column, low, above, left = steps
    above, flat, start = above.view(np.uint64), cells.ravel(), cells.shape[1] * rows
    at = np.ones(len(rows), np.int64) if at is None else at
    for _ in range(levels):
        over = _picked(flat, start + _picked(column, at)) - _picked(low, at)  # a huge number if below
        at = _picked(left, at) + (over.view(np.uint64) <= _picked(above, at))
    return at


def _weights(keys: np.ndarray, tree: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows that ``tree`` draws, and how often. It depends on the row's key alone, not on where the row is stored."""
    u = _mixed(tree, h=keys) / 2.0 ** 64
    rows = np.flatnonzero(u >= BAG[0])
    u, weight, more = _picked(u, rows), np.ones(len(rows), np.int64), np.arange(len(rows))
    for bound in BAG[1:]:
        more = more[_picked(u, more) >= bound]
        weight[more] += 1
    return rows, weight


def _counts(grown: Trees, level: int, codes: int, numbers: Sequence[int], chance: float, bootstrap: bool, seed: int, whole: bool = False):
    """Task that counts the classes of its rows by node of ``level``, feature drawn for that node, and bin; if ``whole``, by node alone."""
    trees, size = grown.column.shape
    start = np.uint64(0x9E3779B97F4A7C15)
    names = max(size, NODE_NAMES) * np.arange(trees)[:, None] + np.arange(1 << level, 2 << level)
    by_node = _stirred(_stirred(start, seed + 1), names)
    limit = np.uint64(chance * 2.0 ** 64) if chance < 1 else None

    def drawn(tree: int, node: np.ndarray, row: np.ndarray, known: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Which of the rows have a feature that is drawn for their node. ``known`` lists the features, ``own`` says where a row's own stands there."""
        if limit is None:
            return np.arange(len(row))
        if len(known) << level > len(row):
            return np.flatnonzero(_mixed(_picked(known, _picked(own, row)), h=_picked(by_node[tree], node)) < limit)
        pairs = _mixed(known, h=by_node[tree][:, None]) < limit  # fewer than rows, and often none is drawn
        return np.flatnonzero(_picked(pairs.ravel(), node * len(known) + _picked(own, row))) if pairs.any() else np.zeros(0, np.int64)

    def counted(tree: int, steps: np.ndarray, cells: np.ndarray, keys: np.ndarray, fraud: np.ndarray, features: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple]:
        row, weight = _weights(keys, tree) if bootstrap else (np.arange(len(cells)), np.ones(len(cells), np.int64))
        if whole:
            frauds = weight[fraud[row]].sum()
            yield np.full(2, tree * size + 1), np.full(2, -1), np.zeros(2, np.int64), np.array([weight.sum() - frauds, frauds]), np.array([False, True])
            return
        at = _reached(steps, cells, row, level)
        if level:
            mixed = (grown.classes[tree].min(axis=1) > 0) & (np.arange(size) >= 1 << level)
            on = np.flatnonzero(_picked(mixed, at))
            at, row, weight = _picked(at, on), _picked(row, on), _picked(weight, on)
        for column, (known, own) in enumerate(features):
            taken = drawn(tree, at - (1 << level), row, known, own)
            if not len(taken):
                continue
            feature = known[own[row[taken]]]
            if column < codes:
                taken, feature = taken[feature >= 0], feature[feature >= 0]
            mine = row[taken]
            yield tree * size + at[taken], feature, np.zeros(len(taken), np.int64) if column < codes else cells[mine, column], weight[taken], fraud[mine]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = grown.steps(codes)
        for batch in batches:
            if not len(batch):
                continue
            key, label, *columns = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            cells, fraud = np.stack(columns, axis=1).astype(np.int64), label > 0.5
            features = [np.unique(cells[:, c], return_inverse=True) for c in range(codes)]
            features += [(np.array([number]), np.zeros(len(cells), np.int64)) for number in numbers]
            keys = _stirred(_stirred(start, seed), key)
            found = [part for tree in range(trees) for part in counted(tree, steps[tree], cells, keys, fraud, features)]
            if found:
                yield _summed(*map(np.concatenate, zip(*found)))

    return scan


def _summed(node: np.ndarray, feature: np.ndarray, bins: np.ndarray, weight: np.ndarray, fraud: np.ndarray) -> pa.RecordBatch:
    order = np.lexsort((bins, feature, node))
    node, feature, bins, weight, fraud = (x[order] for x in (node, feature, bins, weight, fraud))
    first = np.flatnonzero(np.append(True, (np.diff(node) != 0) | (np.diff(feature) != 0) | (np.diff(bins) != 0))[:len(node)])
    sums = [np.add.reduceat(x, first) if len(first) else x for x in (weight * ~fraud, weight * fraud)]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (node[first], feature[first], bins[first].astype(np.int32), *sums)],
                                      ["node", "feature", "bin", "legitimate", "fraud"])


def _best_splits(counts: DataFrame, grown: Trees, numbers: Sequence[int]) -> DataFrame:
    """For each node the split after which least impurity is left; ties go to the first feature."""
    classes = grown.classes.reshape(-1, 2)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, feature, bins, a, b = (c.to_numpy() for c in batch.columns)
            whole = classes[node]
            left = np.stack([whole[:, 0] - a, whole[:, 1] - b], axis=1)
            loss = _gini(a, b) + _gini(left[:, 0], left[:, 1])
            good = (a + b > 0) & (left.sum(axis=1) > 0) & (loss < _gini(whole[:, 0], whole[:, 1]) - 1e-9)
            yield pa.RecordBatch.from_arrays([pa.array(x[good]) for x in (node, loss, feature, bins, a, b)],
                                             ["node", "loss", "feature", "bin", "legitimate", "fraud"])

    number = F.col("feature").isin(numbers)
    summed = counts.groupBy("node", "feature", "bin").agg(F.sum("legitimate").alias("legitimate"), F.sum("fraud").alias("fraud"))
    # A number splits between two of its bins: what lies in the bins above goes right.
    above = Window.partitionBy("node", "feature").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
    # One branch for both kinds of column: with two, every row would be counted twice.
    right = {c: F.when(number, F.coalesce(F.sum(c).over(above), F.lit(0))).otherwise(F.col(c)) for c in ("legitimate", "fraud")}
    rated = summed.withColumns(right).mapInArrow(scan, SPLITS)
    return rated.groupBy("node").agg(F.min(F.struct("loss", "feature", "bin", "legitimate", "fraud")).alias("best")).select("node", "best.*")


def _thresholds(rows: DataFrame, key: str, columns: list[str], n: int, bins: int) -> list[np.ndarray]:
    """Where number columns may be split: between values, or so that ``bins`` even parts arise, by a fixed random sample of ``THRESHOLD_ROWS`` rows or so."""
    place = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / (1 << 30)
    sample = rows.where(place * n < THRESHOLD_ROWS).select(*columns).toPandas()
    found = []
    for c in columns:
        values = sample[c].to_numpy(float)
        distinct, counts = np.unique(values[np.isfinite(values)], return_counts=True)
        between = (distinct[1:] + distinct[:-1]) / 2
        if len(distinct) > bins:
            up_to, share = np.cumsum(counts), counts.sum() / bins
            target, chosen = share, []
            for k, (before, after) in enumerate(zip(up_to[:-1].tolist(), up_to[1:].tolist())):
                if abs(before - target) < abs(after - target):
                    chosen.append(k)
                    target += share
            between = between[chosen]
        found.append(between)
    return found


def _binned(columns: list[str], thresholds: list[np.ndarray]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            other = batch.columns[:-len(columns)]
            numbers = [pa.array(np.searchsorted(t, batch.column(c).to_numpy(zero_copy_only=False), side="left")) for c, t in zip(columns, thresholds)]
            yield pa.RecordBatch.from_arrays([*other, *numbers], batch.schema.names)

    return scan


def narrow_cells(rows: DataFrame, n: int, key: str, kept: list[str], codes: list[str], numbers: list[str], bins: int,
                 parts: int) -> tuple[DataFrame, list[np.ndarray]]:
    """``key``, the doubles ``kept``, each row's features and the bins of its numbers in ``parts`` partitions, and the bins' bounds."""
    thresholds = _thresholds(rows, key, numbers, n, bins)
    schema = ", ".join([f"{key} bigint", *(f"{c} double" for c in kept), *(f"{c} bigint" for c in [*codes, *numbers])])
    cells = rows.select(F.col(key).cast("bigint"), *kept, *[F.col(c).cast("bigint") for c in codes], *numbers).repartition(parts, key)
    return cells.mapInArrow(_binned(numbers, thresholds), schema), thresholds


def listed_nodes(grown: Trees, numbers: dict[int, np.ndarray]) -> list[list[tuple]]:
    """Each tree's nodes as MLlib saves them. As there, two leaves of the same class make way for their parent."""
    def add(tree: int, at: int) -> int:
        """List a node, then those below it; numbers follow that order."""
        a, b = map(int, grown.classes[tree, at])
        place, impurity = len(own), 2.0 * a * b / max(a + b, 1) ** 2
        own.append(None)
        gain, left, right, split = -1.0, -1, -1, (-1, [], -1)
        if grown.column[tree, at] >= 0:
            feature = int(grown.feature[tree, at])
            gain = impurity - float(_gini(*grown.classes[tree, 2 * at:2 * at + 2].T).sum()) / (a + b)
            split = feature, [float(numbers[feature][grown.value[tree, at]]) if feature in numbers else 0.5], -1
            left, right = add(tree, 2 * at), add(tree, 2 * at + 1)
            if own[left][6] == own[right][6] == -1 and own[left][1] == own[right][1]:
                del own[left:]
                gain, left, right, split = -1.0, -1, -1, (-1, [], -1)
        own[place] = place, float(b > a), impurity, [float(a), float(b)], a + b, gain, left, right, split
        return place

    found = []
    for tree in range(len(grown.column)):
        own: list[tuple | None] = []
        add(tree, 1)
        found.append(own)
    return found


def as_model(spark: SparkSession, nodes: list[list[tuple]], learner: Estimator, features: int) -> Model:
    """The trees as the model that ``learner`` makes.

    One tree is fitted on two empty rows and saved, then gets its nodes and size.
    """
    path, trees = scratch_dir(spark, "trees"), len(nodes)
    forest, size = (True, "maxIter") if isinstance(learner, GBTClassifier) else (isinstance(learner, RandomForestClassifier), "numTrees")
    empty = spark.createDataFrame([(float(k), Vectors.sparse(1, {})) for k in (0, 1)], [learner.getLabelCol(), learner.getFeaturesCol()])
    model = (learner.copy({learner.getParam(size): 1}) if forest else learner).fit(empty.coalesce(1))
    model.save(path)
    rows = [(tree, node) for tree, own in enumerate(nodes) for node in own] if forest else nodes[0]
    schema = spark.read.parquet(f"{path}/data").schema
    spark.createDataFrame(rows, schema, verifySchema=False).coalesce(1).write.mode("overwrite").parquet(f"{path}/data")
    about = json.loads(spark.read.text(f"{path}/metadata").first()[0]) | {"numFeatures": features}
    if forest:
        about |= {"numTrees": trees, "paramMap": about["paramMap"] | {size: trees}}
        single = spark.read.parquet(f"{path}/treesMetadata")
        _, *rest = single.first()
        spark.createDataFrame([(k, *rest) for k in range(trees)], single.schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/treesMetadata")
    spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/metadata")
    return type(model).load(path)


def fit_trees(learner: RandomForestClassifier | DecisionTreeClassifier, rows: DataFrame, n: int, key: str, codes: dict[str, int],
              numbers: dict[str, int], features: int) -> tuple[Trees, dict[int, np.ndarray]]:
    """The Gini trees of two classes that ``learner`` describes for the ``n`` ``rows``, and where each number may be split.

    Columns ``codes`` hold the feature that a row has there, or -1, and are named with
    their first feature; ``numbers`` are the number columns with their features. In a forest every tree
    draws its rows with replacement, and every node draws each feature with a chance
    that gives the square root of ``features`` on average.
    """
    forest = isinstance(learner, RandomForestClassifier)
    trees, depth, seed, label = learner.getNumTrees() if forest else 1, learner.getMaxDepth(), learner.getSeed(), learner.getLabelCol()
    parts = max(1, min(rows.sparkSession.sparkContext.defaultParallelism, n * trees // TASK_CELLS))
    cells, thresholds = narrow_cells(rows, n, key, [label], list(codes), list(numbers), learner.getMaxBins(), parts)
    cells = cells.cache()
    grown, places = Trees(trees, depth), list(numbers.values())
    starts = np.array([*codes.values(), *places])
    by_start = np.argsort(starts)
    chance = min(1.0, np.ceil(np.sqrt(features)) / features) if forest else 1.0
    for level in range(depth):
        if not level:
            roots = cells.mapInArrow(_counts(grown, level, len(codes), places, chance, forest, seed, whole=True), COUNTS)
            for r in roots.groupBy("node").agg(F.sum("legitimate").alias("a"), F.sum("fraud").alias("b")).collect():
                grown.classes.reshape(-1, 2)[r.node] = r.a, r.b
        counts = cells.mapInArrow(_counts(grown, level, len(codes), places, chance, forest, seed), COUNTS)
        best = _best_splits(counts, grown, places).toPandas()  # a row for each node of the level at most
        if best.empty:
            break
        tree, at = np.divmod(best.node.to_numpy(), grown.size)
        feature, right = best.feature.to_numpy(), best[["legitimate", "fraud"]].to_numpy()
        column = by_start[np.searchsorted(starts[by_start], feature, side="right") - 1]
        grown.column[tree, at], grown.feature[tree, at] = column, feature
        grown.value[tree, at] = np.where(column < len(codes), feature, best.bin)
        grown.classes[tree, 2 * at + 1] = right
        grown.classes[tree, 2 * at] = grown.classes[tree, at] - right
    cells.unpersist()
    return grown, dict(zip(places, thresholds))
