"""Approximate search for the highest inner products with binary codes and several hash tables.

Vectors are rotated so that the signs of their components tell them apart well; the rotations are learned
on a sample. A code is cut into words, and each word has a hash table of its own. Two codes that differ in
at most r bits differ in few bits in one of the words at least, so looking up all near values of
each word finds every code within r bits. These candidates are ranked by their true inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.word_runs import spans

SAMPLE_ROWS = 8192
SAMPLE_QUERIES = 512
BLOCK_ROWS = 16_384
FOUND = 0.99  # share of the sample's nearest neighbours that lie within the radius
WORD = 16


def padded(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy()
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return rows


@dataclass
class Codes:
    """Learned rotations, and the number of differing bits within which neighbours are looked for."""

    rotations: np.ndarray
    longest: float
    radius: int = 0

    def of(self, vectors: np.ndarray, stored: bool = True) -> np.ndarray:
        """Codes as rows of 16-bit words.

        Stored vectors get one more component that makes them all equally long. Their angle to a query, whose
        own extra component is zero, then falls exactly as the inner product rises.
        """
        rest = np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0) if stored else np.zeros(len(vectors))
        signs = np.column_stack([vectors, np.sqrt(rest)]) @ self.rotations > 0
        signs = np.pad(signs, ((0, 0), (0, -signs.shape[1] % WORD)))
        return np.packbits(signs, axis=1).view(np.uint16)


def apart(words: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Number of bits in which each code differs from one; ``words`` holds the codes word by word."""
    return sum((np.bitwise_count(word ^ own) for word, own in zip(words, code)), np.zeros(words.shape[1], np.uint16))


def learn(sample: np.ndarray, longest: float, share: float, k: int, rotations: int = 2, rounds: int = 20) -> Codes:
    """Rotations that move the sample's components away from zero, and the radius that finds its neighbours.

    The sample is the given ``share`` of all vectors, so its few nearest stand for the ``k`` nearest of all.
    """
    rest = np.sqrt(np.maximum(longest**2 - (sample**2).sum(axis=1), 0))
    rows, random, learned = np.column_stack([sample, rest]), np.random.default_rng(0), []
    for _ in range(rotations):
        turn = np.linalg.qr(random.normal(size=(rows.shape[1], rows.shape[1])))[0][:, : 4 * WORD]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(rows.T @ np.sign(rows @ turn), full_matrices=False)
            turn = u @ v
        learned.append(turn)
    codes = Codes(np.concatenate(learned, axis=1), longest)
    stored, asked = codes.of(sample), codes.of(sample[:SAMPLE_QUERIES], stored=False)
    nearest = min(len(sample) - 1, max(1, int(np.ceil(k * share))))
    bits = [0]
    for i, code in enumerate(asked if nearest > 0 else []):
        scores = sample @ sample[i]
        scores[i] = -np.inf
        bits.extend(apart(stored[np.argpartition(-scores, nearest - 1)[:nearest]].T, code))
    codes.radius = int(np.quantile(bits, FOUND, method="higher"))
    return codes


class Tables:
    """One hash table for each word of the codes: the rows that hold each value."""

    def __init__(self, codes: np.ndarray):
        self.words, self.tables = np.ascontiguousarray(codes.T), []
        for word in self.words:
            order = np.argsort(word, kind="stable")
            values, first = np.unique(word[order], return_index=True)
            self.tables.append((values, first, np.diff(np.append(first, len(order))), order))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits.

        If radius = a * words + b, then one of the first b + 1 words differs in at most a bits, or another in fewer.
        """
        near, more = divmod(radius, len(self.tables))
        found = np.zeros(self.words.shape[1], bool)
        for i, (values, first, sizes, order) in enumerate(self.tables):
            hit = np.bitwise_count(values ^ code[i]) <= near - (i > more)
            found[order[spans(first[hit], sizes[hit])]] = True
        rows = np.flatnonzero(found)
        return rows[apart(self.words[:, rows], code) <= radius]

    def nearest(self, code: np.ndarray, radius: int, least: int) -> np.ndarray:
        """The rows within ``radius``, which is widened until there are ``least`` rows or no more."""
        while len(rows := self.within(code, radius)) < min(least, self.words.shape[1]):
            radius += len(self.tables)
        return rows


def search_blocks(codes: Codes, width: int, k: int):
    """A function over rows in order of block, vectors before queries: it indexes a block and lets its queries pass by."""

    def answers(asked: pa.RecordBatch, tables: Tables, ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        queries, out = padded(asked["vector"], width), ([np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)])
        for query_id, query, code in zip(asked["vec_id"].to_numpy(), queries, codes.of(queries, stored=False)):
            rows = tables.nearest(code, codes.radius, k + 1)
            rows = rows[ids[rows] != query_id]
            scores = (vectors[rows] * query).sum(axis=1)  # row by row, so that equal vectors get equal scores
            best = np.lexsort((ids[rows], -scores))[:k]
            for column, values in zip(out, (np.full(len(best), query_id), ids[rows[best]], scores[best])):
                column.append(values)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], ["query_id", "vec_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, index = None, [], None
        for batch in batches:
            keys = batch["block"].to_numpy() * 2 + batch["asked"].to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else []
            for first, last in zip(starts, [*starts[1:], len(keys)]):
                part = batch.slice(first, last - first)
                if keys[first] // 2 != block:
                    block, held, index = keys[first] // 2, [], None
                if keys[first] % 2 == 0:
                    held.append(part)
                elif held:
                    if index is None:
                        ids = np.concatenate([h["vec_id"].to_numpy() for h in held])
                        vectors = np.concatenate([padded(h["vector"], width) for h in held])
                        index = Tables(codes.of(vectors)), ids, vectors
                    yield answers(part, *index)

    return search


def usable(embedding: Column) -> Column:
    """The vector in doubles; null if it is null, zero, or has a null or non-finite component."""
    vector = embedding.cast("array<double>")
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~broken & F.exists(vector, lambda x: x != 0), vector)


def nearest_products(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """About the ``k`` candidates with the highest inner product for each query, ties to the smaller vec_id.

    Both tables have vec_id (long) and vector (see ``usable``); other columns are ignored, and so are rows with
    a null in either. Returns query_id, rank from 1, vec_id and score, the inner product in doubles. A candidate
    with the query's own id is left out; fewer than ``k`` others are all returned. A shorter vector counts as
    ending in zeros. The rotations and the radius come from SAMPLE_ROWS vectors at most; every vector is
    indexed. Vectors stay in blocks of about BLOCK_ROWS, which all queries visit: larger blocks need more memory
    and send the queries fewer times.
    """
    spark = candidates.sparkSession
    rows = candidates.select("vec_id", "vector").where("vec_id is not null and vector is not null")
    asked = queries.select("vec_id", "vector").where("vec_id is not null and vector is not null")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    size = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width"), F.max(length).alias("longest")).first()
    if not size["n"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = max(size["width"], asked.agg(F.max(F.size("vector")).alias("width")).first()["width"] or 0)
    sample = rows.orderBy(F.xxhash64("vec_id", "vector")).limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks()
    codes = learn(padded(sample, width), size["longest"], len(sample) / size["n"], k)

    blocks = 1 + size["n"] // BLOCK_ROWS
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    stored = rows.select(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asked"), "vec_id", "vector")
    both = stored.unionByName(asked.select(every.alias("block"), F.lit(True).alias("asked"), "vec_id", "vector"))
    found = both.repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "asked").mapInArrow(
        search_blocks(codes, width, k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
