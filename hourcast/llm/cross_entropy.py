"""Language-model scoring by cross-entropy difference.

Two models of word pairs with one vocabulary and smoothing are counted: one from target texts, one from
the whole corpus as background. A text that the target model predicts better than the background model
resembles the target. Each text is left out of the counts that judge it, since a pair that only this
text has says nothing about its likeness to others.

The models hold every word and pair of the corpus and grow with it, so they stay distributed. Texts are
read once, into chunks of coded words. Each chunk sends the hashes of its distinct words and pairs with
their counts to the tables' buckets and gets the corpus's counts back in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.texts import slices
from hourcast.session import cut_lineage

CHUNK_BYTES = 1 << 23
BUCKET_WORDS = 1 << 20
BROADCAST_TARGETS = 1 << 20
#: Bits of a hash: at a hundred billion distinct pairs, about one in a million shares its count with another.
HASH_BITS = 56
#: Scripts written without blanks, where each character counts as a word.
UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
START = np.uint64(0x9E3779B97F4A7C)
ONE = np.uint64(1)
SPARE = np.uint64(64 - HASH_BITS)


def packed(values: np.ndarray) -> bytes:
    """An array's bytes, compressed place by place: the high bytes of small numbers take no room."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], size * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


def steps(hashes: np.ndarray) -> np.ndarray:
    """The differences of sorted hashes, which take less room."""
    return np.diff(hashes, prepend=np.uint64(0))


def coded_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of words of each text, all words as places in a list, and that list's hashes, sorted and odd."""
    plain = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    split = pc.utf8_split_whitespace(pc.replace_substring_regex(plain, UNSPACED, r" \0 "))
    words, ends = split.flatten(), np.cumsum(split.value_lengths().to_numpy())
    real = pc.greater(pc.binary_length(words), 0)
    sizes = np.diff(np.append(0, np.cumsum(real.to_numpy(zero_copy_only=False)))[np.append(0, ends)])
    found = words.filter(real).dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(word) for word in found.dictionary.to_pylist()], np.uint64) >> SPARE | ONE
    order = np.argsort(hashes)
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    return sizes.astype(np.int32), place[found.indices.to_numpy()], hashes[order]


def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first = 0
        for part in slices(batch["text"], CHUNK_BYTES):
            ids = batch["doc_id"].slice(first, len(part))
            first += len(part)
            sizes, words, hashes = coded_words(part)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([len(words)]), *(pa.array([packed(x)], pa.binary()) for x in (sizes, words, steps(hashes)))],
                ["doc_ids", "n_words", "sizes", "words", "hashes"])


def first_places(sizes: np.ndarray) -> np.ndarray:
    """The place of the first word of each text that has one."""
    return (np.cumsum(sizes) - sizes)[sizes > 0]


@dataclass
class Chunk:
    """The words and pairs of some texts. A text's first word is paired with START."""

    sizes: np.ndarray
    words: np.ndarray  # place of each word's entry
    before: np.ndarray  # place of the entry of the word before it
    pairs: np.ndarray  # place of the pair's entry
    entries: np.ndarray  # hashes of distinct words (odd), START and distinct pairs (even)
    in_target: np.ndarray  # by text

    @classmethod
    def of(cls, row: dict) -> Chunk:
        sizes, words, hashes = unpacked(row["sizes"], np.int32), unpacked(row["words"], np.int32), np.cumsum(unpacked(row["hashes"], np.uint64), dtype=np.uint64)
        known = np.append(hashes, START)
        before = np.append(len(hashes), words[:-1])[: len(words)]
        before[first_places(sizes)] = len(hashes)
        distinct, pairs = np.unique(before.astype(np.int64) * len(known) + words, return_inverse=True)
        mixed = known[distinct // len(known)] * np.uint64(0xC2B2AE3D27D4EB4F) + known[distinct % len(known)]
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x9FB21C651E98DF25)
        in_target = np.zeros(len(sizes), bool)
        in_target[row["targets"] or []] = True
        return cls(sizes, words, before, len(known) + pairs, np.append(known, (mixed ^ mixed >> np.uint64(29)) >> SPARE & ~ONE), in_target)

    def counts(self, texts: np.ndarray) -> np.ndarray:
        """How often the chosen texts have each entry."""
        chosen = np.repeat(texts, self.sizes)
        n = np.bincount(self.words[chosen], minlength=len(self.entries)) + np.bincount(self.pairs[chosen], minlength=len(self.entries))
        n[self.entries == START] = np.count_nonzero(texts & (self.sizes > 0))
        return n

    def own(self, places: np.ndarray) -> np.ndarray:
        """For each word, how often its text has the entry at its place."""
        text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        _, at, n = np.unique(text * len(self.entries) + places, return_inverse=True, return_counts=True)
        return n[at]


def send_counts(buckets: int):
    """A function that deals each chunk's entries, by ranges of their hashes, to the buckets of the tables."""
    edges = np.array([(i << HASH_BITS) // buckets for i in range(1, buckets)], np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                chunk = Chunk.of(row)
                order = np.argsort(chunk.entries, kind="stable")
                entries, n, n_target = chunk.entries[order], chunk.counts(np.ones(len(chunk.sizes), bool))[order], chunk.counts(chunk.in_target)[order]
                at = [0, *np.searchsorted(entries, edges).tolist(), len(entries)]
                parts = [(b, x, y) for b, (x, y) in enumerate(zip(at, at[1:])) if y > x]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b for b, _, _ in parts], pa.int32()), pa.array([row["chunk"]] * len(parts), pa.int64()),
                     pa.array([packed(steps(entries[x:y])) for _, x, y in parts], pa.binary()),
                     *(pa.array([packed(c[x:y]) for _, x, y in parts], pa.binary()) for c in (n, n_target))],
                    ["bucket", "chunk", "entries", "n", "n_target"])

    return send


def add_up(bucket: pa.Table) -> pa.Table:
    """Answers each chunk's entries with their counts in all chunks.

    The first row also has the bucket's distinct words and their counts, for the models' sizes.
    """
    parts = [np.cumsum(unpacked(x, np.uint64), dtype=np.uint64) for x in bucket["entries"].to_pylist()]
    ends = np.cumsum([len(x) for x in parts])[:-1]
    distinct, at = np.unique(np.concatenate(parts), return_inverse=True)
    word, sums, answers = distinct & ONE == ONE, [], []
    for name in ("n", "n_target"):
        n = np.bincount(at, np.concatenate([unpacked(x, np.int64) for x in bucket[name].to_pylist()])).astype(np.int64)
        answers.append(pa.array([packed(x) for x in np.split(n[at], ends)], pa.binary()))
        sums.append(int(n[word].sum()))
    sizes = [pa.array([x] + [0] * (len(parts) - 1), pa.int64()) for x in (int(word.sum()), *sums)]
    return pa.Table.from_arrays([bucket["chunk"], bucket["bucket"], *answers, *sizes], ["chunk", "bucket", "n", "n_target", "vocabulary", "words", "target_words"])


def losses(chunk: Chunk, n: np.ndarray, total: int, vocabulary: int, left_out: np.ndarray, weight: float) -> np.ndarray:
    """Each text's mean loss per word in nats; texts ``left_out`` are taken out of the counts that judge them.

    A word's own chance, with one more observation of each word, counts as ``weight`` more observations of its pairs.
    """
    out = np.repeat(left_out, chunk.sizes)
    own = chunk.own(chunk.words)
    own_before = np.append(1, own[:-1])[: len(own)]
    own_before[first_places(chunk.sizes)] = 1  # START
    word, before, pair = n[chunk.words] - out * own, n[chunk.before] - out * own_before, n[chunk.pairs] - out * chunk.own(chunk.pairs)
    alone = (word + 1) / (total - np.repeat(left_out * chunk.sizes, chunk.sizes) + vocabulary)
    loss = np.append(0, np.cumsum(-np.log((pair + weight * alone) / (before + weight))))
    ends = np.cumsum(chunk.sizes)
    return (loss[ends] - loss[ends - chunk.sizes]) / np.maximum(chunk.sizes, 1)


def judge_chunks(vocabulary: int, words: int, target_words: int, weight: float):
    """A function that scores the texts of a chunk with the counts that came back for it."""

    def judge(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunks.drop_columns(["doc_ids"]).to_pylist()[0]
        chunk = Chunk.of(row)
        order = np.argsort(chunk.entries, kind="stable")
        means = []
        for name, total, left_out in (("n_target", target_words, chunk.in_target), ("n", words, np.ones(len(chunk.sizes), bool))):
            n = np.empty(len(order), np.int64)
            n[order] = np.concatenate([unpacked(x, np.int64) for x in answers.sort_by("bucket")[name].to_pylist()])
            means.append(pa.array(losses(chunk, n, total, vocabulary, left_out, weight)))
        ids = chunks["doc_ids"].combine_chunks().flatten()
        return pa.Table.from_arrays([ids, pa.array(chunk.sizes.astype(np.int64)), *means], ["doc_id", "n_tokens", "target_loss", "background_loss"])

    return judge


def cross_entropy(documents: DataFrame, targets: DataFrame, weight: float = 5.0) -> DataFrame:
    """One row for each document: doc_id, n_tokens (its words), and its mean loss per word under both models.

    ``documents`` has doc_id and text; those whose doc_id is in ``targets`` are the target texts. The losses
    of a null or empty text are 0. The driver gets a few sums only.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    read = documents.select("doc_id", "text").mapInArrow(read_chunks, f"doc_ids array<{kind}>, n_words long, sizes binary, words binary, hashes binary")
    chunks = cut_lineage(read.withColumn("chunk", F.monotonically_increasing_id()))
    places = chunks.select("chunk", F.posexplode("doc_ids").alias("at", "doc_id")).join(targets.select("doc_id").distinct(), "doc_id")
    marks = cut_lineage(places.groupBy("chunk").agg(F.collect_list("at").alias("targets")))
    if (marks.agg(F.sum(F.size("targets"))).first()[0] or 0) <= BROADCAST_TARGETS:
        marks = F.broadcast(marks)  # saves a shuffle of all chunks
    chunks = chunks.join(marks, "chunk", "left")

    buckets = 1 + (chunks.agg(F.sum("n_words")).first()[0] or 0) // BUCKET_WORDS
    sent = chunks.drop("doc_ids").mapInArrow(send_counts(buckets), "bucket int, chunk long, entries binary, n binary, n_target binary")
    answers = cut_lineage(sent.groupBy("bucket").applyInArrow(add_up, "chunk long, bucket int, n binary, n_target binary, vocabulary long, words long, target_words long"))
    sizes = [n or 0 for n in answers.agg(F.sum("vocabulary"), F.sum("words"), F.sum("target_words")).first()]
    judged = chunks.groupBy("chunk").cogroup(answers.select("chunk", "bucket", "n", "n_target").groupBy("chunk"))
    return judged.applyInArrow(judge_chunks(*sizes, weight), f"doc_id {kind}, n_tokens long, target_loss double, background_loss double")
