"""Exact search for the vectors with the highest inner product, by MaxScore.

A vector's dimensions are a query's terms, and each block of vectors keeps a
posting list for every dimension with its highest and lowest value. These bound
what a term can add to a score in the block. Terms whose bounds together can't
lift a vector over the query's k-th best score so far are non-essential: only
the postings of the others are traversed, and the non-essential ones probed,
strongest first, for the vectors that can still compete. Shards of the vectors
are searched on their own and their results merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.common import stored
from marketlake.session import find_package

#: Most vectors of a shard and most queries that meet it in one task, about.
SHARD, QUERIES = 8192, 4096
BLOCK = 2048
#: Non-essential terms probed before weak candidates are dropped again.
PROBED = 6


def quantised(vector: Column, levels: int = 256) -> Column:
    """floor(levels * x) of every component; null for null vectors and those with null or non-finite components."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * levels)))


def best_of_shard(
    query_ids: np.ndarray, queries: np.ndarray, vector_ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and score of each query's k best vectors, ties to the smaller id, never the query itself.

    Values are whole numbers in doubles; scores below 2**53 are exact.
    """
    order = np.argsort(vector_ids, kind="stable")
    vector_ids, vectors = vector_ids[order], vectors[order]
    blocks = []
    for at in range(0, len(vectors), BLOCK):
        postings = np.ascontiguousarray(vectors[at : at + BLOCK].T)
        blocks.append((vector_ids[at : at + BLOCK], postings, postings.max(axis=1), postings.min(axis=1)))
    found = []
    for query_id, query in zip(query_ids, queries, strict=True):
        best_ids, best_scores = np.zeros(0, np.int64), np.zeros(0)
        for ids, postings, high, low in blocks:
            least = best_scores[-1] if len(best_scores) == k else -np.inf
            bounds = np.maximum(query * high, query * low)
            terms = np.argsort(-bounds)
            # What the terms from each place on can add at most.
            still = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0.0)
            essential = int(np.argmax(still <= least)) if (still <= least).any() else len(terms)
            lists = terms[:essential]
            scores = query[lists] @ postings[lists] if essential else np.zeros(len(ids))
            rivals = np.flatnonzero((scores + still[essential] >= least) & (ids != query_id))
            scores = scores[rivals]
            for at in range(essential, len(terms), PROBED):
                lists = terms[at : at + PROBED]
                scores = scores + query[lists] @ postings[lists[:, None], rivals]
                competitive = scores + still[min(at + PROBED, len(terms))] >= least
                rivals, scores = rivals[competitive], scores[competitive]
            if len(rivals):
                merged_ids, merged = np.append(best_ids, ids[rivals]), np.append(best_scores, scores)
                top = np.lexsort((merged_ids, -merged))[:k]
                best_ids, best_scores = merged_ids[top], merged[top]
        found.append((np.full(len(best_ids), query_id), best_ids, best_scores.astype(np.int64)))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _matrix(rows: pa.Table) -> np.ndarray:
    flat = rows.column("vector").combine_chunks().flatten().to_numpy()
    return flat.reshape(rows.num_rows, -1).astype(np.float64)


def search(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of every query's ``k`` best vectors; all, if there are fewer.

    Both tables have vec_id and vector (an array of longs of up to about 20
    bits); rows without either take no part, and a missing component counts as
    zero. A query that occurs more than once is answered once, for its smallest
    vector; a vector that does is found as often. Every query meets every shard, in tasks of bounded size.
    """
    find_package(vectors.sparkSession)
    present = "vec_id is not null and vector is not null"
    asked_once = queries.where(present).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("vector").alias("vector"))
    queries = stored(asked_once)
    vectors = stored(vectors.where(present).select(F.col("vec_id").cast("long"), "vector"))
    sizes = [t.agg(F.count("*"), F.max(F.size("vector"))).first() for t in (queries, vectors)]
    width = max(s[1] or 0 for s in sizes) or 1
    groups, shards = -(-sizes[0][0] // QUERIES) or 1, -(-sizes[1][0] // SHARD) or 1
    padded = F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width)), 1, width).alias("vector")

    def dealt(table: DataFrame, own: str, parts: int, other: str, other_parts: int) -> DataFrame:
        return table.select(
            F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))).alias(other),
            F.lit(own == "queries").alias("is_query"),
            "vec_id",
            padded,
        )

    def best(task: pa.Table) -> pa.Table:
        is_query = task.column("is_query")
        asked, searched = task.filter(is_query), task.filter(pa.compute.invert(is_query))
        columns = [np.zeros(0, np.int64)] * 3
        if asked.num_rows and searched.num_rows:
            ids = [t.column("vec_id").to_numpy() for t in (asked, searched)]
            columns = best_of_shard(ids[0], _matrix(asked), ids[1], _matrix(searched), k)
        return pa.table(list(columns), ["query_id", "vec_id", "score"])

    met = dealt(queries, "queries", groups, "shard", shards).unionByName(
        dealt(vectors, "shard", shards, "queries", groups)
    )
    of_shards = met.groupBy("queries", "shard").applyInArrow(best, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return of_shards.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
