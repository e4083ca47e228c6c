"""Exact top-k search by inner product, term at a time.

Vectors are sparse rows of (term, weight). Queries go out to all tasks in chunks of a
bounded size, while the candidates stay in their files. A task inverts a block of
candidates to postings by term, and each query scatters its weighted postings into a
dense array of scores. Only the best k of a task's candidates leave it, so what is
shuffled grows with queries times tasks, not with queries times candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.common import read_table, saved
from txnrisk.session import scratch_dir

BLOCK_ROWS = 2048
TILE_ROWS = 16
CHUNK_TERMS = 1 << 20
HELD_ROWS = 1 << 20
FOUND = pa.schema([("query_id", pa.int64()), ("query", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def integer_vector(column: str, scale: int = 256) -> Column:
    """The non-zero terms of floor(scale * x) of an array; null for null arrays and for null or non-finite components."""
    x = F.col(column).cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    terms = F.transform(x, lambda v, i: F.struct(i.alias("term"), F.floor(v * scale).cast("bigint").alias("weight")))
    return F.when(usable, F.filter(terms, lambda t: t["weight"] != 0))


def _sparse(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids of the rows; row, term and weight of every entry."""
    vectors = table.column("vector").combine_chunks()
    entries = vectors.flatten()
    rows = np.repeat(np.arange(len(vectors)), vectors.value_lengths().to_numpy(zero_copy_only=False))
    return table.column("vec_id").to_numpy(), rows, entries.field("term").to_numpy(), entries.field("weight").to_numpy()


def _by_term(rows: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each term, the rows that have it and their weights."""
    order = np.argsort(terms, kind="stable")
    found, first = np.unique(terms[order], return_index=True)
    return dict(zip(found.tolist(), zip(np.split(rows[order], first[1:]), np.split(weights[order], first[1:]))))


def block_scores(queries: tuple, candidates: tuple, n_queries: int, n_candidates: int):
    """(first query, scores) of ``TILE_ROWS`` queries at a time against all candidates of a block."""
    postings = _by_term(*candidates)
    rows, terms, weights = queries
    for first in range(0, n_queries, TILE_ROWS):
        own = slice(*np.searchsorted(rows, [first, first + TILE_ROWS]))
        scores = np.zeros((min(TILE_ROWS, n_queries - first), n_candidates), np.int64)
        for term, (tile, factors) in _by_term(rows[own] - first, terms[own], weights[own]).items():
            if term in postings:
                at, values = postings[term]
                if len(at) == n_candidates and len(tile) == len(scores):
                    scores += factors[:, None] * values
                else:
                    scores[tile[:, None], at] += factors[:, None] * values
        yield first, scores


def _highest(found: np.ndarray, k: int) -> np.ndarray:
    """Of rows (place of the query, id, score), the ``k`` highest scores of each query; ties go to the smaller id."""
    found = found[:, np.lexsort((found[1], -found[2], found[0]))]
    first = np.searchsorted(found[0], found[0])
    return found[:, np.arange(found.shape[1]) - first < k]


def _search(queries: tuple, k: int, block_rows: int):
    """Task that finds the best candidates of its partition for every query of a chunk."""
    def block(table: pa.Table) -> np.ndarray:
        query_ids, _, terms = queries.value
        table = table.sort_by("vec_id")  # a smaller place is a smaller id
        ids, *own = _sparse(table)
        out = [np.zeros((3, 0), np.int64)]
        for first, scores in block_scores(terms, own, len(query_ids), len(ids)):
            for i, row in enumerate(scores, first):
                others = np.flatnonzero(ids != query_ids[i])
                row = row[others]
                if len(row) > k:
                    least = np.partition(row, len(row) - k)[len(row) - k]
                    above = np.flatnonzero(row > least)
                    chosen = np.append(above, np.flatnonzero(row == least)[:k - len(above)])
                else:
                    chosen = np.arange(len(row))
                out.append(np.stack([np.full(len(chosen), i), ids[others[chosen]], row[chosen]]))
        return np.concatenate(out, axis=1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, block_rows):
                held = np.append(held, block(pa.Table.from_batches([batch.slice(first, block_rows)])), axis=1)
                if held.shape[1] > HELD_ROWS:
                    held = _highest(held, k)
        held = _highest(held, k)
        query_ids, names, _ = queries.value
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (query_ids[held[0]], names[held[0]], held[1], held[2])], schema=FOUND)

    return scan


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5, block_rows: int = BLOCK_ROWS, chunk_terms: int = CHUNK_TERMS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` highest inner products.

    Both tables hold ``vec_id`` and ``vector`` (an array of ``term`` and
    ``weight``). Rows with a null id or vector take no part. Ties go to the
    smaller id; rows with the query's own id are no candidates. Fewer than ``k``
    candidates are all returned. Exact copies of a row count once; different
    vectors of one id are queries, and candidates, of their own. No terms in
    common score 0. Empty tables give no rows.

    Each chunk of queries, of about ``chunk_terms`` terms, takes one pass over the
    candidates; its results are written before the next one starts.
    """
    usable = lambda df: df.where("vec_id is not null and vector is not null").select("vec_id", "vector").distinct()
    queries, candidates = saved(usable(queries), "queries"), saved(usable(candidates), "candidates")
    spark = queries.sparkSession
    terms = queries.agg(F.sum(F.size("vector") + 1)).first()[0] or 0
    chunks = max(1, -(-terms // chunk_terms))
    name = F.xxhash64("vec_id", "vector")
    rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id"))
    path = scratch_dir(spark, "nearest")
    for chunk in range(chunks):
        own = queries.withColumn("query", name).where(F.pmod("query", F.lit(chunks)) == chunk).toArrow()
        query_ids, *entries = _sparse(own)
        shared = spark.sparkContext.broadcast((query_ids, own.column("query").to_numpy(), tuple(entries)))
        found = candidates.mapInArrow(_search(shared, k, block_rows), "query_id bigint, query bigint, vec_id bigint, score bigint")
        best = found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
        best.write.mode("append").parquet(path)
    return spark.read.schema(best.schema).parquet(path)


def similar_embeddings(spark: SparkSession, source_dir: str, every: int = 50) -> DataFrame:
    """The 5 nearest of all embeddings for those whose id is divisible by ``every``."""
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", integer_vector("embedding").alias("vector"))
    return top_k(vectors.where(F.col("vec_id") % every == 0), vectors)
