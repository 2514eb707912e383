"""The operators applied to the tables of a folder: each query takes (spark, data_dir) and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.llm import (bpe, centroid_clusters, cross_entropy, hamming_search, language_mixture, license_scan, packing,
                          personal_data, pivot_search, quality_classifier, quality_rules, simhash, word_runs)

SEQUENCE_TOKENS = 2048


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(folds: int) -> Column:
    """A document's fold for held-out tests, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def vocabulary() -> str:
    return bpe.read_specification(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a network trained on two of three folds of the labels."""
    documents = table(spark, data_dir, "documents")
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    network = quality_classifier.train(documents.where(~held_out), table(spark, data_dir, "labels"))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_classifier.quality_score(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def encode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from these."""
    digests = bpe.token_digests(F.col("text"), vocabulary())
    return table(spark, data_dir, "documents").select("doc_id", digests.alias("tokens")).select("doc_id", "tokens.*")


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document, from models of three of four folds."""
    documents = table(spark, data_dir, "documents")
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    models = language_mixture.train(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_mixture.language(F.col("text"), models).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' tokens in sequences of at most SEQUENCE_TOKENS, one row for each piece."""
    return packing.pack(table(spark, data_dir, "documents"), vocabulary(), SEQUENCE_TOKENS)


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", pivot_search.quantised(F.col("embedding")).alias("vector"))
    return pivot_search.top_products(vectors.where("vec_id % 20 = 0"), vectors)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the rules of its language and source."""
    return quality_rules.judge(table(spark, data_dir, "documents"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document.

    The counts and the digest cover e-mail and IP addresses, card and phone numbers; ``spans`` covers all kinds.
    """
    base = ["email", "ip", "card", "phone"]
    found = table(spark, data_dir, "documents").select("doc_id", personal_data.find_spans(F.col("text")).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(personal_data.listed(F.filter("found", lambda s: s["kind"].isin(base))), 256)
    return found.select("doc_id", *map(count, base), digest.alias("base_sha256"), personal_data.listed(F.col("found")).alias("spans"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan(table(spark, data_dir, "documents"))


def score_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document resembles those labelled as good: its background loss less its target loss."""
    good = table(spark, data_dir, "labels").where("quality = 1 and toxic = 0")
    scored = cross_entropy.cross_entropy(table(spark, data_dir, "documents"), good)
    return scored.withColumn("score", F.col("background_loss") - F.col("target_loss"))


def describe_repeats(documents: DataFrame) -> DataFrame:
    """The runs of repeated words in every document: how many, the longest, and digests of all and of the text without them."""
    found = documents.select("doc_id", word_runs.repeated_words(F.col("text")).alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                         F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    start, length, period = -F.col("longest.start"), F.col("longest.length"), -F.col("longest.period")
    return found.select("doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
                        F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding of 64 components, with its distance and the inertia of its cluster and of all."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", pivot_search.quantised(F.col("embedding")).alias("vector"))
    assigned, centroids = centroid_clusters.cluster(spark, vectors, dimensions=64)
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    clusters = inertia.join(centroids, "cluster").select(  # one row for each cluster
        "cluster", "cluster_inertia", F.sum("cluster_inertia").over(Window.partitionBy()).alias("inertia"), digest.alias("centroid_sha256"))
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 20 embeddings with the highest inner product with every twentieth embedding."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", hamming_search.usable(F.col("embedding")).alias("vector"))
    return hamming_search.nearest_products(vectors.where("vec_id % 20 = 0"), vectors)
