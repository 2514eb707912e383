"""Exact search for the highest inner products, with candidates ruled out by a table of pivot distances.

Every vector's distances to some fixed pivots are computed once. By the triangle inequality, the largest
difference between a query's and a candidate's distances is a lower bound of their own distance, and
with both lengths it bounds their inner product from above. Each query first tries the candidates with
the best bounds and then only those whose bound still reaches its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.session import cut_lineage

BLOCK_ROWS = 32_768
QUERY_ROWS = 1024
TRIED_FIRST = 512
ROUNDING = 1e-4


def matrix(vectors: pa.Array) -> np.ndarray:
    """Integer vectors as rows; shorter ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    if len(sizes) and (sizes == sizes[0]).all():
        return values.reshape(len(sizes), -1)
    rows = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = values
    return rows


def widened(rows: np.ndarray, width: int) -> np.ndarray:
    return np.pad(rows, ((0, 0), (0, width - rows.shape[1])))


def exact_type(a: np.ndarray, b: np.ndarray):
    """The smallest number type in which all inner products of rows of a and b are exact."""
    most = np.sqrt((a.astype(float) ** 2).sum(axis=1).max(initial=0) * (b.astype(float) ** 2).sum(axis=1).max(initial=0))
    return np.float32 if most < 1 << 23 else np.float64 if most < 1 << 52 else object


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances by pivot and vector."""
    width = max(vectors.shape[1], pivots.shape[1])
    a, b = widened(pivots, width).astype(float), widened(vectors, width).astype(float)
    return np.stack([np.sqrt(((b - pivot) ** 2).sum(axis=1)) for pivot in a]) if len(a) else np.zeros((0, len(b)))


def measure(pivots: np.ndarray):
    """A function that adds to each block of ``members`` their pivot distances, pivot by pivot."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = [distances(matrix(m.values.field("vector")), pivots).ravel() for m in batch["members"]]
            yield pa.RecordBatch.from_arrays([batch["block"], batch["members"], pa.array(far, pa.list_(pa.float64()))], ["block", "members", "far"])

    return measured


def best_of_block(query_ids, queries, query_far, ids, vectors, far, k: int) -> tuple[list, list, list]:
    """Each query's k best candidates of one block: query ids, candidate ids and scores."""
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = widened(queries, width), widened(vectors, width)
    number = exact_type(queries, vectors)
    query_norm, norm = ((x.astype(float) ** 2).sum(axis=1) for x in (queries, vectors))
    queries, vectors = queries.astype(number), vectors.astype(number)
    near, query_near = far.astype(np.float32), query_far.astype(np.float32)
    slack = ROUNDING * (1 + max(near.max(initial=0), query_near.max(initial=0)))
    out: tuple[list, list, list] = ([], [], [])
    first = max(TRIED_FIRST, k)  # fewer would give no k-th best score
    for i, query in enumerate(queries):
        apart = np.zeros(len(ids), np.float32)
        for own, others in zip(query_near[:, i], near):
            np.maximum(apart, np.abs(others - own), out=apart)
        bound = (query_norm[i] + norm - np.maximum(apart - slack, 0).astype(float) ** 2) / 2
        bound += ROUNDING * (1 + np.abs(bound))
        bound[ids == query_ids[i]] = -np.inf
        tried = np.argpartition(-bound, min(first, len(ids) - 1))[:first]
        tried = tried[bound[tried] > -np.inf]
        scores = vectors[tried] @ query
        if len(tried) >= k:
            least = np.sort(scores)[-k]
            left = bound >= float(least)
            if 4 * left.sum() > len(ids):  # so many that picking them costs more than leaving none out
                scores = vectors @ query
                tried = np.flatnonzero(left & (scores >= least))
                scores = scores[tried]
            else:
                tried = np.flatnonzero(left)
                scores = vectors[tried] @ query
        best = np.lexsort((ids[tried], -scores))[:k]
        for column, values in zip(out, (np.full(len(best), query_ids[i]), ids[tried[best]], scores[best])):
            column.append(values)
    return out


def search_blocks(k: int):
    """A function that searches each row's block of candidates for each query of its block of queries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sides = []
                for members, far in (("queries", "query_far"), ("members", "far")):
                    held = batch[members][row].values
                    ids = held.field("vec_id").to_numpy()
                    sides += [ids, matrix(held.field("vector")), batch[far][row].values.to_numpy().reshape(-1, len(ids))]
                query_id, vec_id, score = (np.concatenate(x) if x else np.empty(0) for x in best_of_block(*sides, k))
                limit = (1 << 63) - 1
                score = np.array([max(-limit, min(limit, int(s))) for s in score], np.int64) if score.dtype == object else score.astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(query_id, pa.int64()), pa.array(vec_id, pa.int64()), pa.array(score)], ["query_id", "vec_id", "score"])

    return search


def top_products(queries: DataFrame, candidates: DataFrame, k: int = 20, pivots: int = 16) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query, ties to the smaller vec_id.

    Both tables have vec_id (long) and vector (array of longs, without nulls); other columns are ignored.
    Returns query_id, rank from 1, vec_id and score. A candidate with the query's own id is left out;
    fewer than ``k`` others are all returned. Rows without id or vector take no part; a shorter vector
    counts as ending in zeros; scores beyond a long are set to its limits. Candidates and queries meet in
    blocks, and a query's best of all blocks are ranked at the end.
    """
    rows = candidates.select("vec_id", "vector").where("vec_id is not null and vector is not null")
    asked = queries.select("vec_id", "vector").where("vec_id is not null and vector is not null")
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vector").limit(pivots).select("vector").toArrow()["vector"].combine_chunks()
    table = matrix(chosen)

    def in_blocks(df: DataFrame, size: int) -> tuple[DataFrame, int]:
        count = 1 + df.count() // size
        members = df.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias("block")).agg(F.collect_list(F.struct("vec_id", "vector")).alias("members"))
        shape = "block long, members array<struct<vec_id: long, vector: array<long>>>, far array<double>"
        return cut_lineage(members.mapInArrow(measure(table), shape)), count

    blocks, count = in_blocks(rows, BLOCK_ROWS)
    asked, _ = in_blocks(asked, QUERY_ROWS)
    asked = asked.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))).alias("block"), F.col("members").alias("queries"), F.col("far").alias("query_far"))
    found = blocks.join(asked, "block").repartition(F.xxhash64("block", "query_far")).mapInArrow(search_blocks(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantised(embedding: Column) -> Column:
    """floor(64 * x) of each component; null for a vector that is null or has a null or non-finite component."""
    infinite = F.lit(float("inf"))
    broken = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == infinite))
    return F.when(~broken, F.transform(embedding, lambda x: F.floor(F.lit(64.0) * x.cast("double"))))
