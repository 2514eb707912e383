"""License notices in texts, found by voting along diagonals.

Pairs of words of all texts are joined, by hash, to the places where license templates have them. Pairs of
one notice share the difference of the two places, their diagonal. Diagonals that lie close together, as
after a missing word, are merged. Pairs may skip a word, so that the words beside a missing, added or
changed one still count. A notice counts if it has enough of its template's words, and all those that tell
it from similar licenses. Whole license texts are found in the same way, by runs of four words in place of
pairs, as many pairs of a long text are everyday language. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.llm import license_texts

REACH = 2
RUN = 4
#: Templates with more words than this are found by runs of RUN words.
LONG = 25
NEAR = 2
COVERED = 0.75
#: With up to this many hashes, words are compared with them before the join, which then broadcasts the templates.
FEW_HASHES = 20_000
SEPARATORS = r"[\x00-/:-`{-\x7f]+"

#: Phrases that must stand word for word, with their labels.
PHRASES = (
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
)
#: Notices that may differ a little, with the words that they must have.
NOTICES = (
    ("licensed under the apache license version 2 0", "apache-2.0", "apache 2"),
    ("licensed under the apache license v2 0", "apache-2.0", "apache v2"),
    ("released under the mit license", "mit", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit", ""),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd", ""),
    ("this work is licensed under a creative commons attribution", "cc", "creative commons"),
    ("licensed under cc by nc 4 0", "cc-by-nc-4.0", "cc nc 4"),
    ("subject to the terms of the mozilla public license", "mpl", "mozilla"),
    ("licensed under the gnu lesser general public license", "lgpl", "lesser"),
    (license_texts.MIT, "mit", "sublicense"),
    (license_texts.BSD_3_CLAUSE, "bsd-3-clause", "endorse"),
    (license_texts.ISC, "isc", "appear"),
    (license_texts.ZLIB, "zlib", ""),
)


def words_of(text: Column) -> Column:
    """The lower-case words of a text: runs of letters, digits and all signs beyond ASCII.

    The Kelvin sign, whose lower-case form is an ASCII letter, is replaced first: it must not turn into a "k".
    """
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("å")))
    return F.array_remove(F.split(plain, SEPARATORS), "")


def word_groups(words: Column) -> Column:
    """The hash of every two words at most REACH places apart and of every RUN words in a row, with the place
    of the first word and the distance of the last."""

    def hashed(steps: list[int]) -> Column:
        groups = F.transform(words, lambda word, i: F.struct(
            F.xxhash64(word, *[F.get(words, i + step) for step in steps]).alias("hash"), i.alias("at"), F.lit(steps[-1]).alias("reach")))
        return F.slice(groups, F.lit(1), F.greatest(F.size(words) - steps[-1], F.lit(0)))

    return F.concat(*[hashed([reach]) for reach in range(1, REACH + 1)], hashed(list(range(1, RUN))))


def standard_notices(spark: SparkSession) -> DataFrame:
    """The phrases and notices of this module: notice, label, needed (words that it must have) and exact."""
    rows = [(text, label, "", True) for text, label in PHRASES] + [(*notice, False) for notice in NOTICES]
    every = F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in zip(("notice", "label", "needed", "exact"), row)]) for row in rows])
    return spark.range(1).select(F.inline(every))


def templates(notices: DataFrame) -> DataFrame:
    """One row for each group of words of each notice; exact phrases have pairs of neighbours only."""
    df = notices.select(F.xxhash64("notice", "label").alias("template"), "label", F.coalesce("exact", F.lit(False)).alias("exact"),
                        words_of(F.col("needed")).alias("needed"), words_of(F.col("notice")).alias("words"))
    places = F.transform("needed", lambda word: (F.array_position("words", word) - 1).cast("int"))
    df = df.select("template", "label", "exact", places.alias("needed"), F.size("words").alias("size"), F.explode(word_groups(F.col("words"))).alias("group"))
    long = (F.col("size") > LONG) & ~F.col("exact")
    df = df.where(F.when(F.col("exact"), F.col("group.reach") == 1).otherwise(long == (F.col("group.reach") == RUN - 1)))
    return df.select("template", "label", "exact", "needed", "size", F.col("group.hash").alias("hash"), F.col("group.at").alias("template_at"), F.col("group.reach").alias("template_reach"))


def text_key(text: Column) -> Column:
    """Tells apart the texts of rows with equal ids."""
    return F.xxhash64(text)


def find_notices(documents: DataFrame, notices: DataFrame | None = None) -> DataFrame:
    """License notices in every text: doc_id, text_key, label, exact, start and end in words, and coverage from 0 to 1.

    Needs columns doc_id and text; others are ignored. A null text counts as empty. Rows that repeat an id
    and its text have their notices listed once. ``notices`` has the columns of ``standard_notices``, the
    default; add rows to that for more licenses. A notice of less than two words is never found.
    """
    known = templates(standard_notices(documents.sparkSession) if notices is None else notices)
    hashes = [row["hash"] for row in known.select("hash").distinct().limit(FEW_HASHES + 1).collect()]
    worded = documents.select("doc_id", text_key(F.col("text")).alias("text_key"), words_of(F.col("text")).alias("words"))
    groups = word_groups(F.col("words"))
    if len(hashes) <= FEW_HASHES:
        groups, known = F.filter(groups, lambda group: group["hash"].isin(hashes)), F.broadcast(known)
    grouped = worded.select("doc_id", "text_key", F.explode(groups).alias("group")).select("doc_id", "text_key", "group.*")
    votes = grouped.join(known, "hash").where(~F.col("exact") | (F.col("reach") == 1))

    document = ["doc_id", "text_key", "template", "label", "exact", "needed", "size"]
    step = F.when(F.col("template_reach") < RUN - 1, F.col("template_reach")).otherwise(1)
    places = F.sequence(F.col("template_at"), F.col("template_at") + F.col("template_reach"), step)
    diagonals = votes.groupBy(*document, (F.col("at") - F.col("template_at")).alias("diagonal")).agg(
        F.array_distinct(F.flatten(F.collect_set(places))).alias("covered"), F.min("at").alias("start"), F.max(F.col("at") + F.col("reach") + 1).alias("end"))
    # A long text may name its owner in several words more or less than the template.
    near = F.greatest(F.lit(NEAR), F.floor(F.col("size") / 10))
    place = Window.partitionBy("doc_id", "text_key", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(place) > near, F.lit(True)) | F.col("exact")
    merged = diagonals.withColumn("run", F.sum(apart.cast("int")).over(place)).groupBy(*document, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.array_distinct(F.flatten(F.collect_list("covered"))).alias("covered"))
    coverage = F.size("covered") / F.col("size")
    verified = F.when(F.col("exact"), coverage == 1).otherwise((coverage >= COVERED) & (F.size(F.array_except("needed", "covered")) == 0))
    return merged.where(verified).select("doc_id", "text_key", "label", "exact", "start", "end", coverage.alias("coverage"))


def scan(documents: DataFrame, notices: DataFrame | None = None) -> DataFrame:
    """One row for each document: n_words, places of the exact phrases (n_base, first_word, last_word), labels and score.

    ``base_labels`` are those of exact phrases, ``labels`` all; ``score`` is the best coverage, 0 without a notice. ``notices`` is as in ``find_notices``.
    """
    found = find_notices(documents, notices).groupBy("doc_id", "text_key").agg(
        F.count(F.when(F.col("exact"), 1)).alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("start"))).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("coverage").alias("score")).withColumnsRenamed({"doc_id": "of_doc", "text_key": "of_text"})
    counted = documents.select("doc_id", text_key(F.col("text")).alias("text_key"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    joined = counted.join(found, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_key") == F.col("of_text")), "left")
    return joined.select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
                         F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
