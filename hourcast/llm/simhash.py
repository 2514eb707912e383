"""Near-duplicate groups by SimHash: pigeonhole blocks, exact distance checks, connected groups.

Two fingerprints that differ in at most ``max_bits`` bits agree in at least two of ``max_bits + 2``
blocks. Fingerprints are therefore joined on every pair of blocks and then compared bit by bit. What
leaves a bucket is not its pairs but one link from each fingerprint to the smallest one of its group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.texts import text_function
from hourcast.session import cut_lineage

BITS = 64
SEED = 42
BUCKET_ROWS = 2048


def fingerprint_text(text: str | None, words: int) -> bytes:
    """The 8 bytes of a text's fingerprint, highest bit first: each bit as in most of its shingles' hashes."""
    found = (text or "").encode().lower().split()  # bytes: only ASCII letters and white space count
    if not found:
        return bytes(8)
    joined = b" ".join(found)
    blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.append(0, blanks + 1)[: max(1, len(found) - words + 1)]
    ends = np.append(blanks, len(joined))[min(words, len(found)) - 1 :]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist())])
    each = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(each[i : i + 8192], axis=1).sum(axis=0, dtype=np.int64) for i in range(0, len(each), 8192))
    return np.packbits(2 * ones > len(each)).tobytes()


def fingerprint(texts: Column, words: int = 4) -> Column:
    """The 64-bit SimHash of each text's shingles of ``words`` words, repeats included, as a long.

    A text with fewer words has its whole word sequence as one shingle; one without words, or null, gets 0.
    """

    def hashed(part: pa.Array) -> pa.Array:
        raw = b"".join([fingerprint_text(text, words) for text in part.to_pylist()])
        return pa.array(np.frombuffer(raw, ">i8").astype(np.int64))

    return text_function(hashed, "long")(texts)


def block_masks(max_bits: int) -> list[int]:
    """For each pair of blocks, a mask of their bits as a signed long."""
    blocks = max_bits + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << BITS) if m >= 1 << BITS - 1 else m for m in (a | b for a, b in combinations(masks, 2))]


def smallest_labels(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest node of each node's group, for links between a and b among ``size`` nodes."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def link_buckets(max_bits: int):
    """A function over rows of buckets (arrays ``members``) that links close members to their group's first."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"]
            print_of = members.flatten().to_numpy()
            ends = np.cumsum(members.value_lengths().to_numpy())
            later = np.repeat(ends, np.diff(np.append(0, ends))) - np.arange(len(print_of)) - 1  # members that follow
            order = np.lexsort((print_of, np.repeat(np.arange(len(ends)), np.diff(np.append(0, ends)))))
            print_of = print_of[order]
            at, ahead, links = np.arange(len(print_of)), 1, []
            while (at := at[later[at] >= ahead]).size:
                near = at[np.bitwise_count((print_of[at] ^ print_of[at + ahead]).view(np.uint64)) <= max_bits]
                links.append(np.stack([near, near + ahead]))
                ahead += 1
            a, b = np.concatenate(links, axis=1) if links else np.empty((2, 0), np.int64)
            label = smallest_labels(a, b, len(print_of))
            moved = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_arrays([pa.array(print_of[moved]), pa.array(print_of[label[moved]])], ["node", "other"])

    return link


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (node, other) that connect all of the distinct ``fingerprint`` values within ``max_bits`` bits.

    A bucket of more than BUCKET_ROWS fingerprints is dealt out by hash into parts, and every two parts
    meet in a bucket of their own, so that no task holds a large bucket whole and no pair is missed.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(block_masks(max_bits))])
    keyed = prints.select("fingerprint", F.explode(masks).alias("key")).select("fingerprint", "key.*")
    sizes = keyed.groupBy("blocks", "value").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / BUCKET_ROWS).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    met = F.when(parts == 1, F.array(F.lit(0))).otherwise(F.array_except(F.sequence(F.lit(0), parts - 1), F.array(own)))
    dealt = keyed.join(sizes, ["blocks", "value"]).select("blocks", "value", "fingerprint", own.alias("own"), F.explode(met).alias("other"))
    buckets = dealt.groupBy("blocks", "value", F.least("own", "other"), F.greatest("own", "other")).agg(F.collect_list("fingerprint").alias("members"))
    return buckets.select("members").mapInArrow(link_buckets(max_bits), "node long, other long")


def connected(links: DataFrame) -> DataFrame:
    """The smallest connected node, ``group``, of every linked ``node``.

    ``links`` has columns node and other. In every round each node's larger neighbours, then its smaller
    ones, are tied to its smallest neighbour, until all links lead to their group's smallest node. Links
    stay distributed and are stored between rounds.
    """
    state = None
    links = cut_lineage(links.where("node != other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct())
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        wide = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        least = wide.groupBy("node").agg(F.min("other").alias("least"))
        tied = wide.join(least, "node").where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        links = cut_lineage(tied.unionByName(least.withColumnRenamed("least", "other")).distinct())
        new = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if new == state:
            return links.withColumnRenamed("other", "group")
        state = new


def near_duplicates(documents: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Needs columns doc_id (whole numbers) and text; others are ignored. Returns one row for each row:
    doc_id, ``fingerprint`` (long) and ``component_id``, the smallest doc_id that is reachable over
    fingerprints at most ``max_bits`` bits apart. Rows without a doc_id take part; their group has a
    null id only if no other row is in it.
    """
    prints = cut_lineage(documents.select("doc_id", fingerprint(F.col("text"), words).alias("fingerprint")))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    group = connected(close_links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(group, "fingerprint", "left").select("fingerprint", "first", F.coalesce("group", "fingerprint").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    known = grouped.join(smallest, "group").select("fingerprint", "component_id")
    return prints.join(known, "fingerprint").select("doc_id", "fingerprint", "component_id")
