"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, with all their columns, and its result is
written before the next one starts, so that a lost executor costs no more than a part of one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import language_mixture, packing, personal_data, quality_classifier, queries, simhash
from hourcast.session import checkpoint_root


def unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one or more of the languages in ``lang``; texts without letters go.

    If no text has a ``lang``, no language is known to tell others from, and all texts with letters stay.
    """
    models = language_mixture.train(docs)
    if not models.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_mixture.language(F.col("text"), models)
    return docs.where(found["lang"] != language_mixture.UNKNOWN)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier of good quality than not, after all labelled ones."""
    network = quality_classifier.train(docs, queries.table(spark, sf_dir, "labels"))
    return docs.where(quality_classifier.quality_score(F.col("text"), network) >= 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest id, null ids last.

    Ids may repeat or be null, so rows are told apart by keys of their own, written with them.
    """
    path, row = f"{checkpoint_root(spark)}/keyed-{uuid.uuid4().hex}", unused(docs, "row_key")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    keyed = spark.read.parquet(path)
    groups = simhash.near_duplicates(keyed.select(F.col(row).alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias(row), "component_id").join(keyed.select(row, "doc_id"), row)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(row).alias("key"))
    first = members.groupBy("component_id").agg(F.min(order).alias("first")).select(F.col("first.key").alias(row))
    return keyed.join(first.hint("shuffle_hash"), row, "left_semi").select(*docs.columns)  # a hash join sorts no texts


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars``, if there is one, follows the new text."""
    spans = unused(docs, "spans")
    hidden = docs.withColumn(spans, personal_data.find_spans(F.col("text")))
    hidden = hidden.withColumn("text", personal_data.redacted(F.col("text"), F.col(spans)))
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return hidden.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in training sequences, one row for each piece of a document."""
    return packing.pack(docs, queries.vocabulary(), queries.SEQUENCE_TOKENS)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``; their results stay in a new folder below the checkpoints."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
