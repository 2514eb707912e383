"""Repeated words, clusters and approximate neighbours against slow and simple versions."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.llm import centroid_clusters, hamming_search, pivot_search, queries, word_runs
from tests.llm.plain import plain_runs


def without_repeats(words, runs):
    again = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in again)


def test_runs_of_many_small_texts():
    random = np.random.default_rng(0)
    for _ in range(300):
        texts = []
        for n in random.integers(0, 60, 5):
            words = random.integers(0, random.integers(1, 4), n)
            if n > 8:
                first, period = random.integers(n), random.integers(1, 8)
                words[first:] = np.resize(words[first : first + period], n - first)
            texts.append(words)
        at = np.append(0, np.cumsum([len(t) for t in texts]))
        want = [(start + at[i], length, period) for i, t in enumerate(texts) for start, length, period in plain_runs(t.tolist())]
        assert word_runs.find_runs(np.concatenate(texts).astype(np.int64), at).tolist() == [list(map(int, r)) for r in want]


def test_repeated_words_of_texts(spark):
    texts = [None, "", " \n\t ", "one", "na " * 5, "na " * 6, "a b c\n" * 4 + "a", "x " + "é  ß\x0b" * 9 + "é y", "so so so so so so what what what what what what",
             "a a b " * 9, "word\x1c\x85 " * 7, "long " * 20_000 + "tail", "a b " * 4 + "a c " + "a b " * 4]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "b " * 8, 2)], "doc_id long, text string, runs int").repartition(3)
    got = {r.text: r.f for r in df.select("text", word_runs.repeated_words(F.col("text")).alias("f")).collect()}
    for text in texts[:-2] + texts[-1:]:
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").replace("\x0b", " ").split(" ") if w]
        runs = plain_runs(words)
        assert [tuple(r) for r in got[text].runs] == runs and got[text].n_words == len(words)
        assert got[text].collapsed == without_repeats(words, runs)
    assert [tuple(r) for r in got[texts[11]].runs] == [(0, 20_000, 1)] and got[texts[11]].collapsed == "long tail"
    described = {r.doc_id: r for r in queries.describe_repeats(df).collect()}
    assert tuple(described[6])[1:6] == (1, 0, 13, 3, 4333)
    assert described[6].runs_sha256 == hashlib.sha256(b"0,13,3\n").hexdigest()
    assert described[0].start is None and described[0].runs_sha256 == described[0].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert queries.describe_repeats(df).count() == len(texts) + 1 and queries.describe_repeats(df.where("false")).count() == 0


def plain_clusters(ids, vectors, k, rounds):
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:k]]
    for number in range(rounds + 1):
        distances = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for v in vectors]
        own = [d.index(min(d)) for d in distances]
        for j in range(k if number < rounds else 0):
            held = [v for v, c in zip(vectors, own) if c == j]
            centroids[j] = [sum(x) // len(held) for x in zip(*held)] if held else centroids[j]
    return {i: (c, min(d)) for i, c, d in zip(ids, own, distances)}, centroids


@pytest.mark.parametrize("scale", [1, 1 << 28])
def test_clusters_equal_those_of_plain_rounds(spark, scale):
    random = np.random.default_rng(5)
    vectors = [[int(x) * scale for x in random.integers(-4, 5, 3)] for _ in range(400)]  # with many ties and copies
    rows = [(i, v, 0) for i, v in enumerate(vectors)] + [(400, None, 0), (401, [1, 2], 0)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>, cluster int").repartition(4)
    assigned, centroids = centroid_clusters.cluster(spark, df, dimensions=3, k=9, rounds=5)
    want, means = plain_clusters(range(400), vectors, 9, 5)
    assert {r.vec_id: (r.cluster, r.distance) for r in assigned.collect()} == want
    assert [r.centroid for r in centroids.orderBy("cluster").collect()] == means


def test_clusters_of_few_vectors(spark):
    df = spark.createDataFrame([(1, [1, 1]), (1, [1, 1]), (None, [5, 5])], "vec_id long, vector array<long>")
    assigned, centroids = centroid_clusters.cluster(spark, df, dimensions=2)
    assert assigned.count() == 3 and centroids.count() == 2
    assigned, centroids = centroid_clusters.cluster(spark, df.where("false"), dimensions=2)
    assert assigned.count() == centroids.count() == 0


def test_each_code_within_the_radius_is_found():
    random = np.random.default_rng(6)
    codes = random.integers(0, 1 << 16, (3000, 4)).astype(np.uint16)
    codes[:1000] = codes[0] ^ (1 << random.integers(0, 16, (1000, 4))).astype(np.uint16) * random.integers(0, 2, (1000, 4)).astype(np.uint16)
    tables = hamming_search.Tables(codes)
    for code in codes[::300]:
        bits = np.bitwise_count(codes ^ code).sum(axis=1)
        for radius in (0, 1, 3, 4, 7, 20, 40):
            assert tables.within(code, radius).tolist() == np.flatnonzero(bits <= radius).tolist()


def test_most_of_the_nearest_vectors_are_found(spark, monkeypatch):
    monkeypatch.setattr(hamming_search, "BLOCK_ROWS", 500)
    random = np.random.default_rng(7)
    centres = random.normal(size=(40, 24))
    vectors = [(i, [float(x) for x in centres[i % 40] * random.uniform(0.5, 2) + random.normal(0, 0.7, 24)]) for i in range(2000)]
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [None] * 24), (2003, [float("inf")] * 24), (None, vectors[0][1]), (2005, vectors[0][1]), (2006, vectors[0][1]), (2020, [1.0])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").select("vec_id", hamming_search.usable(F.col("embedding")).alias("vector"))
    got = {}
    for r in hamming_search.nearest_products(df.where("vec_id % 20 = 0"), df, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: np.resize(v + [0.0] * 23, 24) for i, v in vectors + odd[5:]}
    hits = 0
    for i in (i for i in whole if i % 20 == 0):
        scores = {j: float(np.dot(whole[i], v)) for j, v in whole.items() if j != i}
        nearest = sorted(scores, key=lambda j: (-round(scores[j], 9), j))[:10]
        assert len(got[i]) == 10 and all(s == pytest.approx(scores[j]) for j, s in got[i])
        assert [(-round(s, 9), j) for j, s in got[i]] == sorted((-round(s, 9), j) for j, s in got[i])
        hits += len(set(nearest) & {j for j, _ in got[i]})
    assert hits >= 0.95 * 10 * len(got) and len(got) == 101
    few = df.where("vec_id < 5")
    assert hamming_search.nearest_products(few, few).count() == 20
    assert hamming_search.nearest_products(df.where("false"), df).count() == hamming_search.nearest_products(df, df.where("false")).count() == 0


def test_rounded_vectors(spark):
    rows = [(1, [0.5, -0.01]), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, None)]
    df = spark.createDataFrame(rows, "i int, embedding array<float>").select(pivot_search.quantised(F.col("embedding")).alias("v"))
    assert [r.v for r in df.orderBy("i").collect()] == [[32, -1], None, None, None]
