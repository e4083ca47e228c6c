"""Groups the spelling variants of a corpus: words that one edit parts from a far more frequent one.

The words within one edit of each other are those that a chain of three
automata accepts: the vocabulary, a transducer that inserts, deletes or replaces
one character, and the vocabulary again. One automaton for all words would not
fit a task, so the composition is cut at its initial states. Two near words share
their first half or their last half; all words that share it make one partition,
whose composition starts in the state behind that half. A partition with very
many words is halved again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.common import saved

MIN_LENGTH = 6
MIN_COUNT = 5
FORM_RATIO = 5
PARTITION_WORDS = 50_000
WORD = "[a-zÀ-ÿ]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PART = ["size", "head", "tail"]


class Acceptor:
    """The minimal acyclic automaton of some sorted, distinct words.

    A state is known by its number: ``final`` tells whether a word may end there
    and ``edges`` where each character leads. ``words`` counts the endings that a
    state accepts, so that a path through the automaton adds up to the place of its
    word among the sorted ones. States come after all those that they lead to.
    """

    def __init__(self, words: list[str]):
        register: dict[tuple, int] = {}
        path: list[tuple[list[bool], dict[str, int]]] = [([False], {})]
        last = ""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                final, edges = path.pop()
                path[-1][1][last[len(path) - 1]] = register.setdefault((final[0], tuple(edges.items())), len(register))

        for word in words:
            same = 0
            while same < len(last) and same < len(word) and last[same] == word[same]:
                same += 1
            close(same)
            path += [([False], {}) for _ in range(len(word) - same)]
            path[-1][0][0] = True
            last = word
        close(0)
        states = [*register, (path[0][0][0], tuple(path[0][1].items()))]
        self.final = [final for final, _ in states]
        self.edges = [dict(edges) for _, edges in states]
        self.words: list[int] = []
        self.before: list[dict[str, int]] = []  # of each edge: the endings that sort before its own
        for final, edges in states:
            total, before = int(final), {}
            for character, to in edges:
                before[character] = total
                total += self.words[to]
            self.words.append(total)
            self.before.append(before)


def near_pairs(words: list[str]) -> list[tuple[int, int]]:
    """Places (i, j) of all pairs of ``words`` (sorted, distinct) that differ by exactly one edit, each once.

    The state of the composition is a pair of the acceptor's states and whether the edit was made.
    Before the edit both are equal. Behind it both words go on alike, so what remains is
    what the two states accept in common; it is found once for each pair of states.
    An insertion counts at the last place where it gives the same word.
    """
    a = Acceptor(words)
    common: dict[tuple[int, int], list[tuple[int, int]]] = {}

    def ahead(p: int, q: int, but: str = "") -> Iterator[tuple[str, int, int]]:
        p_edges, q_edges = a.edges[p], a.edges[q]
        for character in p_edges if len(p_edges) <= len(q_edges) else q_edges:
            if character != but and character in p_edges and character in q_edges:
                yield character, p_edges[character], q_edges[character]

    def shared(p: int, q: int) -> list[tuple[int, int]]:
        waiting = [(p, q)]
        while waiting:
            pair = waiting[-1]
            if pair in common:
                waiting.pop()
            elif pair[0] == pair[1]:
                common[pair] = [(i, i) for i in range(a.words[pair[0]])]
            elif missing := [(x, y) for _, x, y in ahead(*pair) if (x, y) not in common]:
                waiting += missing
            else:
                common[pair] = joined(*pair)
        return common[p, q]

    def joined(p: int, q: int, but: str = "") -> list[tuple[int, int]]:
        found = [(0, 0)] if a.final[p] and a.final[q] else []
        for character, x, y in ahead(p, q, but):
            i0, j0 = a.before[p][character], a.before[q][character]
            found += [(i0 + i, j0 + j) for i, j in shared(x, y)]
        return found

    found: list[list[tuple[int, int]]] = []
    for state, edges in enumerate(a.edges):
        pairs, before = [], a.before[state]
        steps = list(edges.items())
        for k, (character, to) in enumerate(steps):
            start = before[character]
            pairs += [(start + i, start + j) for i, j in found[to]]
            pairs += [(i, start + j) for i, j in joined(state, to, but=character)]
            for other, target in steps[k + 1:]:
                pairs += [(start + i, before[other] + j) for i, j in shared(to, target)]
        found.append(pairs)
    return found[-1]


def word_counts(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` of the words of ``docs`` with ``min_length`` characters and ``min_count`` occurrences or more.

    A word is a longest run of the letters A-Z (taken as a-z) and of U+00C0 to U+00FF.
    """
    lower = F.translate(F.col(text).cast("string"), UPPER, UPPER.lower())
    words = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _halved(rows: DataFrame) -> DataFrame:
    """Every row in two partitions: near words share the first or the last half of what their partition leaves open."""
    head, tail = F.length("head"), F.length("tail")
    half = (F.col("size") - head - tail).cast("int") / 2
    first, last = head + F.floor(half).cast("int"), tail + F.ceil(half).cast("int")
    ends = F.array(F.struct(F.expr("left(word, _first)").alias("head"), "tail"), F.struct("head", F.expr("right(word, _last)").alias("tail")))
    return rows.withColumns({"_first": first, "_last": last}).select("word", "n", "size", F.inline(ends))


def partitions(words: DataFrame, most: int = PARTITION_WORDS) -> DataFrame:
    """``words`` (``word``, ``n``) by initial state: ``size`` is the length of a pair's shorter word, ``head`` and ``tail`` what both share.

    Partitions of more than ``most`` words are halved until they are smaller or leave a single character open.
    """
    length = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size")).withColumns({"head": F.lit(""), "tail": F.lit("")})
    done = []
    while True:
        rows = saved(_halved(rows), "spelling")
        open_ = F.col("size") - F.length("head") - F.length("tail")
        large = saved(rows.groupBy(*PART).count().where((F.col("count") > most) & (open_ > 1)).drop("count"), "spelling")
        if large.isEmpty():
            return reduce(DataFrame.unionByName, done, rows)
        done.append(rows.join(large, PART, "left_anti").select(rows.columns))
        rows = rows.join(large, PART, "left_semi").select(rows.columns)


def _best_near(size: int, head: str, tail: str, group: list[tuple[str, int]]) -> Iterator[tuple[str, int, str, int]]:
    """Of each word with near ones in its partition: how many, and the most frequent one with its count."""
    rows = sorted((word[len(head):len(word) - len(tail)], word, n) for word, n in group)
    open_ = size - len(head) - len(tail)
    near, best = [0] * len(rows), [(0, "")] * len(rows)
    for i, j in near_pairs([inner for inner, _, _ in rows]):
        a, b = sorted((rows[i][0], rows[j][0]), key=len)
        if len(a) != open_ or tail and len(a) < len(b) and b.startswith(a):
            continue  # a pair of another partition: of longer words, or of those that share the first half
        for x, y in ((i, j), (j, i)):
            near[x] += 1
            best[x] = min(best[x], (-rows[y][2], rows[y][1]))
    for (_, word, _), count, (n, form) in zip(rows, near, best):
        if count:
            yield word, count, form, -n


def near_words(words: DataFrame, most: int = PARTITION_WORDS) -> DataFrame:
    """``word``, ``n_near`` (words one edit away), ``near`` (the most frequent of them, then the first in order) and ``near_n``."""
    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = []
        for part, group in groupby(rows, lambda row: row[:3]):
            group = [row[3:] for row in group]
            if len(group) > 1:
                found += _best_near(*part, group)
            if len(found) > 10_000:
                yield as_batch(found)
                found = []
        yield as_batch(found)

    def as_batch(found: list[tuple]) -> pa.RecordBatch:
        types = {"word": pa.string(), "n_near": pa.int64(), "near": pa.string(), "near_n": pa.int64()}
        return pa.RecordBatch.from_arrays([pa.array([row[k] for row in found], t) for k, t in enumerate(types.values())], list(types))

    rows = partitions(words, most).select(*PART, "word", "n").repartition(*PART).sortWithinPartitions(*PART)
    found = rows.mapInArrow(compose, "word string, n_near bigint, near string, near_n bigint")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.n")).alias("near_n"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and the ``root`` that its forms lead to. Each step doubles the way, and counts grow with every form, so it ends."""
    links = saved(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if links.join(further, "root", "left_semi").isEmpty():
            return links
        links = saved(links.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), "spelling")


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      ratio: int = FORM_RATIO) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every frequent word in the texts of ``docs``.

    A word's form is the most frequent word one edit away (of several the first in
    order), if it occurs at least ``ratio`` times as often; else null, as is ``form_n``.
    ``root`` follows the forms to the last one; a word without a form is its own root.
    ``n_near`` counts all words one edit away. Null and empty texts have no words,
    repeated rows count as often as they occur, and an empty table gives no rows.
    """
    words = saved(word_counts(docs, text, min_length, min_count), "spelling")
    is_form = F.col("near_n") >= ratio * F.col("n")
    found = saved(words.join(near_words(words), "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n")), "spelling")
    roots = _last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
