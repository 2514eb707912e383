"""Centroid clustering (k-means) that keeps its distance bounds over the rounds.

Each vector remembers its distance to every centroid and the round in which it was measured. All
former centroids are kept, so such a distance is loosened by how far the centroid lies from where it was
then, which is never more than the sum of its moves since. Only centroids whose bound could still
beat the vector's own centroid are measured again, exactly.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.session import checkpoint_root

SLACK = 1e-5  # distances are stored as 32-bit floats
SMALL = 1 << 27  # squared distances of smaller components fit 64 bits in up to 128 dimensions
MOST = (1 << 63) - 1


def squares(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors to one centroid; at most the largest long."""
    if max(np.abs(vectors).max(initial=0), np.abs(centroid).max(initial=0)) < SMALL and vectors.shape[1] <= 128:
        apart = vectors - centroid
        return np.einsum("ij,ij->i", apart, apart)
    apart = vectors.astype(object) - centroid.astype(object)
    return np.array([min(int(s), MOST) for s in (apart * apart).sum(axis=1)], np.int64)


def assign(history: list[np.ndarray], last: bool):
    """A function that moves vectors to the nearest of the newest centroids; ``last`` makes all distances exact."""
    now = history[-1]
    moved = np.stack([np.sqrt(((now.astype(float) - old) ** 2).sum(axis=1)) for old in history])

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, every = batch.num_rows, np.arange(batch.num_rows)
            vectors = batch["vector"].flatten().to_numpy().reshape(count, now.shape[1])
            far = batch["far"].flatten().to_numpy().reshape(count, -1).copy()
            seen = batch["seen"].flatten().to_numpy().reshape(count, -1).copy()
            own = batch["cluster"].to_numpy().copy()
            if far.shape[1]:
                loose = moved[seen, np.arange(len(now))] + SLACK * (1 + far)
                least, most = far - loose, (far + loose)[every, own]
            else:  # nothing is measured yet
                far, seen = np.zeros((count, len(now)), np.float32), np.zeros((count, len(now)), np.int32)
                least, most = np.full(far.shape, -np.inf), np.full(count, np.inf)

            others = least.copy()
            others[every, own] = np.inf
            unsure = np.flatnonzero((others.min(axis=1) <= most) | last)
            measured = np.full((len(unsure), len(now)), MOST)

            def measure(rows: np.ndarray, centroid: int) -> None:
                measured[rows, centroid] = squares(vectors[unsure[rows]], now[centroid])
                far[unsure[rows], centroid] = np.sqrt(measured[rows, centroid])
                seen[unsure[rows], centroid] = len(history) - 1

            for centroid in range(len(now)):
                measure(np.flatnonzero(own[unsure] == centroid), centroid)
            exact = np.sqrt(measured[np.arange(len(unsure)), own[unsure]])
            reach = others[unsure] <= (exact * (1 + SLACK))[:, None]
            for centroid in range(len(now)):
                measure(np.flatnonzero(reach[:, centroid]), centroid)
            own[unsure] = measured.argmin(axis=1)
            distance = np.zeros(count, np.int64)
            distance[unsure] = measured[np.arange(len(unsure)), own[unsure]]

            wide = pa.array(np.arange(count + 1) * len(now), pa.int32())
            columns = {"vec_id": batch["vec_id"], "vector": batch["vector"], "cluster": pa.array(own), "distance": pa.array(distance),
                       "far": pa.ListArray.from_arrays(wide, far.ravel()), "seen": pa.ListArray.from_arrays(wide, seen.ravel())}
            yield pa.RecordBatch.from_pydict(columns)

    return assigned


def means(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each cluster's mean, rounded down in every component; that of an empty one stays."""
    sums = [F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for row in assigned.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
        moved[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(centroids.shape[1])]
    return moved


def starting_vectors(vectors: DataFrame, k: int, seed: int = 1) -> list[list[int]]:
    """The ``k`` vectors whose ids have the smallest salted hashes, in that order; fewer if there are no more."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [r["vector"] for r in vectors.where("vec_id is not null").orderBy(order, "vector").limit(k).select("vector").collect()]


def cluster(spark: SparkSession, vectors: DataFrame, dimensions: int, k: int = 16, rounds: int = 3) -> tuple[DataFrame, DataFrame]:
    """Assigns each vector to the nearest of ``k`` centroids, which move to their vectors' means ``rounds`` times.

    Needs columns vec_id and vector (array of longs, without nulls); others are ignored. Vectors that are null
    or do not have ``dimensions`` components take no part. Of equally near centroids the one with the smallest
    number wins. Returns two tables: vec_id, cluster and distance (squared) of every vector, rows with equal or
    null ids included; and cluster and centroid. Both are empty without vectors. The state of each round is
    written below the checkpoint folder, where a lost executor's part is read again. Squared distances beyond a
    long count as the largest long, and the sum of a component over all vectors must fit a long.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"))
    rows = rows.where(F.size("vector") == dimensions)
    starts = np.array(starting_vectors(rows, k), np.int64).reshape(-1, dimensions)
    folder = f"{checkpoint_root(spark)}/clusters-{uuid.uuid4().hex}"
    state = rows.select("*", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"),
                        F.array().cast("array<float>").alias("far"), F.array().cast("array<int>").alias("seen"))
    if not len(starts):
        state = state.where("false")
    history = [starts]
    for number in range(rounds + 1):
        last = number == rounds
        if len(starts):
            state.mapInArrow(assign(history, last), state.schema).write.parquet(f"{folder}/round={number}")
            state = spark.read.schema(state.schema).parquet(f"{folder}/round={number}")
        if not last:
            history.append(means(state, history[-1]))
    centroids = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(history[-1])], "cluster int, centroid array<long>")
    return state.select("vec_id", "cluster", "distance"), centroids
