"""Exact top-k search by inner product, with a uniform threshold in three phases.

A score is a sum over lists: each list holds the part that one slice of the
coordinates gives. For a block of queries

1. every task finds the leaders of each list among its vectors and returns
   their best full scores; the k-th best of all is a cutoff that the answer
   cannot fall below;
2. the cutoffs go to all tasks, which go through the lists one after another. A
   pair is dropped as soon as its score so far and the most that the lists left
   can add (the product of the lengths of both slices) stay below the cutoff;
3. once few pairs are left, the remaining lists are resolved for these alone,
   and each task returns its k best, from which the k best of all are taken.

Queries are taken in blocks of bounded size, each of which passes over all
vectors. The answers of a block are stored before the next one is sent out, so
only one block is with the tasks at a time.

Components become whole numbers, floor(scale * x). Vectors that are null or
empty, or hold null or non-finite components, take no part; a shorter vector
counts as filled up with zeros. Scores are exact below 2**53. A query repeated
under its id counts once; repeated vectors are separate candidates. Ties go to
the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainly.llm.common import corpus_table
from retainly.session import job_dir

#: Queries that pass over the vectors together.
QUERY_BLOCK = 16_384
LISTS = 4
SCALE = 256
#: Vectors and queries that are multiplied at a time.
TILE = 1024
#: Share of a tile's pairs below which the lists left are resolved pair by pair.
FEW = 1 / 64


def whole_numbers(vector: Column) -> Column:
    """``floor(SCALE * x)`` of each component, or null for a vector that takes no part."""
    usable = (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(SCALE * x.cast("double"))))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of equal width from lists of numbers, cut or filled with zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    flat = lists.flatten().to_numpy().astype(float)
    if (sizes == width).all():
        return flat.reshape(-1, width)
    rows = np.zeros((len(sizes), width))
    at = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    row = np.repeat(np.arange(len(sizes)), sizes)
    rows[row[at < width], at[at < width]] = flat[at < width]
    return rows


def _best(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The k best (query, id, score) of each query; ties to the smaller id."""
    query, ids, score = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    first = np.searchsorted(query, query, "left")
    keep = np.arange(len(query)) - first < k
    return query[keep], ids[keep], score[keep]


def _lists(width: int) -> list[slice]:
    """Slices of the coordinates, one for each list."""
    ends = np.linspace(0, width, min(LISTS, width) + 1).astype(int)
    return [slice(*ends) for ends in zip(ends, ends[1:])]


def _scores(queries: np.ndarray, vectors: np.ndarray, query: np.ndarray, vector: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", queries[query], vectors[vector])


def _leaders(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Numbers (query, vector) and scores of the pairs that lead one of the lists."""
    leads = min(k + 1, len(vectors))  # one more, as a query may lead its own list
    first = np.arange(len(queries))[:, None] * len(vectors)
    pairs = [first + np.argpartition(-(queries[:, s] @ vectors[:, s].T), leads - 1, 1)[:, :leads]
             for s in _lists(queries.shape[1])]
    query, vector = np.divmod(np.unique(np.concatenate(pairs, 1)), len(vectors))
    return query, vector, _scores(queries, vectors, query, vector)


def _sufficient(queries: np.ndarray, vectors: np.ndarray, cutoff: np.ndarray) -> tuple[np.ndarray, ...]:
    """Numbers (query, vector) and scores of the pairs that reach the query's cutoff."""
    score = np.zeros((len(queries), len(vectors)))
    for part in _lists(queries.shape[1]):
        score += queries[:, part] @ vectors[:, part].T
        left = slice(part.stop, None)
        most = np.outer(*(np.linalg.norm(rows[:, left], axis=1) for rows in (queries, vectors)))
        able = score + most >= cutoff[:, None] - 0.5  # scores are whole, the bound is rounded
        if able.mean() < FEW:
            break
    query, vector = np.nonzero(able)
    full = score[query, vector] + _scores(queries[:, left], vectors[:, left], query, vector)
    reached = full >= cutoff[query]
    return query[reached], vector[reached], full[reached]


def _search(block, k: int, cutoffs=None):
    """A pass of one query block over the vectors; each task returns its best entries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = block.value
        limit = None if cutoffs is None else cutoffs.value
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        for batch in batches:
            vec_ids = batch["vec_id"].to_numpy()
            vectors = _matrix(batch["v"], queries.shape[1])
            found = [best]
            for v in range(0, len(vectors), TILE):
                for q in range(0, len(queries), TILE):
                    tile = queries[q:q + TILE], vectors[v:v + TILE]
                    query, vector, score = (_leaders(*tile, k) if limit is None
                                            else _sufficient(*tile, limit[q:q + TILE]))
                    other = ids[query + q] != vec_ids[vector + v]
                    if other.any():
                        found.append(_best([(query[other] + q, vec_ids[vector[other] + v],
                                             score[other])], k))
            best = _best(found, k)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[best[0]]), pa.array(best[1]), pa.array(best[2].astype(np.int64))],
            ["query_id", "vec_id", "score"])

    return run


def top_matches(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k highest-scoring vectors (vec_id, embedding) for each query of the same form.

    Columns: query_id, rank (from 1), vec_id, score.
    """
    def ready(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("vec_id").cast("long"), whole_numbers(F.col("embedding")).alias("v")
                           ).where("vec_id is not null and v is not null")

    spark = vectors.sparkSession
    vectors, queries = ready(vectors), ready(queries).groupBy("vec_id").agg(F.min("v").alias("v"))
    kind = "query_id long, vec_id long, score long"
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def ranked(rows: DataFrame) -> DataFrame:
        return rows.select("query_id", F.row_number().over(by_score).alias("rank"), "vec_id", "score")

    blocks = -(-queries.count() // QUERY_BLOCK)
    if not blocks:
        return ranked(spark.createDataFrame([], kind))
    answers = job_dir(spark, "top-matches")
    for number in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow()
        if not len(part):
            continue
        lists = part["v"].combine_chunks()
        ids = part["vec_id"].to_numpy()
        block = spark.sparkContext.broadcast((ids, _matrix(lists, max(np.diff(lists.offsets.to_numpy())))))
        kth = (ranked(vectors.mapInArrow(_search(block, k), kind)).where(F.col("rank") == k)
               .select("query_id", "score").toArrow())
        cutoff = np.full(len(ids), -np.inf)
        order = np.argsort(ids)
        cutoff[order[np.searchsorted(ids[order], kth["query_id"].to_numpy())]] = kth["score"].to_numpy()
        cutoffs = spark.sparkContext.broadcast(cutoff)
        best = ranked(vectors.mapInArrow(_search(block, k, cutoffs), kind)).where(F.col("rank") <= k)
        best.write.mode("append").parquet(answers)
        for sent in (block, cutoffs):
            sent.destroy()
    return spark.read.schema(best.schema).parquet(answers)


def search_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 best matches among all other embeddings for every 50th one."""
    vectors = corpus_table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    return top_matches(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)
