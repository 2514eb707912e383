"""Packing of tokenised documents into sequences of fixed length: shortest pack first.

Only the histogram of piece lengths is packed, longest lengths first: each length goes to the packs
that hold the fewest tokens so far. Equal packs are one pattern with a count, so that the work does not
depend on the number of documents. Documents then find their place by their rank among equal lengths.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.bpe import encoder
from hourcast.llm.texts import release_memory, text_function
from hourcast.session import cut_lineage

RANKED_TOGETHER = 100_000


def pack_lengths(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns (count, lengths) that hold every length of the histogram as often as it occurs.

    Each length adds one pattern at most for packs it splits and one for packs it opens, so there are
    at most twice as many patterns as lengths.
    """
    open_: list[tuple[int, int, int, tuple[tuple[int, int], ...]]] = []  # tokens, order of making, count, (length, times)
    made = 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            made += 1
            if open_ and open_[0][0] + length <= capacity:
                used, _, count, held = heapq.heappop(open_)
                if left < count:
                    heapq.heappush(open_, (used, made, count - left, held))
                    made, count = made + 1, left
                times = held[-1][1] + 1 if held[-1][0] == length else 1
                held = (held[:-1] if times > 1 else held) + ((length, times),)
                heapq.heappush(open_, (used + length, made, count, held))
                left -= count
            else:
                heapq.heappush(open_, (length, made, left, ((length, 1),)))
                left = 0
    return [(count, tuple(n for n, times in held for _ in range(times))) for _, _, count, held in sorted(open_)]


def places(patterns: list[tuple[int, tuple[int, ...]]]) -> dict[str, np.ndarray]:
    """Where the pieces of each length go: runs of ranks, sorted by length and first rank.

    The piece of a rank in a run lies in sequence ``sequence + rank - rank of the run`` at ``offset``.
    """
    rows, taken, sequence = [], {}, 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rank = taken.get(length, 0)
            rows.append((length, rank, sequence, offset))
            taken[length], offset = rank + count, offset + length
        sequence += count
    rows.sort()
    return dict(zip(("length", "rank", "sequence", "offset"), np.array(rows, np.int64).reshape(-1, 4).T))


def pieces(texts: Column, specification: str, capacity: int, end: int = 1) -> Column:
    """Each text's tokens and the id ``end``, cut into pieces of ``capacity`` tokens and a rest.

    An array of structs: start and length in tokens, and the CRC-32 of the ids as little-endian
    unsigned 32-bit integers.
    """

    def cut(part: pa.Array) -> pa.Array:
        ids, at = encoder(specification).encode(part)
        sizes = np.diff(at) + 1
        counts = -(-sizes // capacity)
        last = np.cumsum(counts)
        start = (np.arange(last[-1] if len(last) else 0) - np.repeat(last - counts, counts)) * capacity
        length = np.minimum(capacity, np.repeat(sizes, counts) - start)
        raw = memoryview(np.insert(ids, at[1:], end).astype("<u4").tobytes())
        first = 4 * (start + np.repeat(np.cumsum(sizes) - sizes, counts))
        crc = [zlib.crc32(raw[a:b]) for a, b in zip(first.tolist(), (first + 4 * length).tolist())]
        rows = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(crc, pa.int64())], ["start", "length", "ids_crc32"])
        return pa.ListArray.from_arrays(pa.array(np.append(0, last), pa.int32()), rows)

    return text_function(cut, "array<struct<start long, length long, ids_crc32 long>>")(texts)


def put_in_place(table: dict[str, np.ndarray]):
    """A function that adds sequence_id and offset to rows with a length and a rank."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder.cache_clear()  # all texts are encoded by now, and the worker may go on to other jobs
        release_memory()
        spread = int(table["rank"].max(initial=0)) + 1
        keys = table["length"].astype(object) * spread + table["rank"] if spread > 1 << 50 else table["length"] * spread + table["rank"]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            run = np.searchsorted(keys, length * spread + np.minimum(rank, spread - 1), "right") - 1
            columns = [batch[name] for name in batch.schema.names if name != "rank"]
            columns += [pa.array(table["sequence"][run] + rank - table["rank"][run]), pa.array(table["offset"][run])]
            yield pa.RecordBatch.from_arrays(columns, [*(n for n in batch.schema.names if n != "rank"), "sequence_id", "offset"])

    return place


def pack(documents: DataFrame, specification: str, capacity: int = 2048) -> DataFrame:
    """Packs all documents into sequences of at most ``capacity`` tokens.

    Needs columns doc_id and text; others are ignored. Returns one row for each piece of a document:
    doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset. A null text is packed like an
    empty one: as its end token alone. Rows with equal or null ids are packed one by one.
    """
    cut = documents.select("doc_id", pieces(F.col("text"), specification, capacity).alias("pieces"))
    last = F.element_at("pieces", -1)
    rows = cut.select("doc_id", (last["start"] + last["length"]).alias("doc_tokens"), F.inline("pieces"))
    rows = cut_lineage(rows)

    histogram = {r.length: r.n for r in rows.groupBy("length").agg(F.count("*").alias("n")).collect()}
    table = places(pack_lengths(histogram, capacity))

    # Ranks among equal lengths: counted within groups of bounded size, then moved on by the groups before.
    groups = 1 + max(histogram.values(), default=0) // RANKED_TOGETHER
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    sizes = rows.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")
    ranked = rows.withColumn("rank", F.row_number().over(order) - 1).join(sizes, ["length", "part"])
    ranked = ranked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("rank") + F.col("before")).alias("rank"))
    kind = ranked.schema["doc_id"].dataType.simpleString()
    returns = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return ranked.mapInArrow(put_in_place(table), returns)
