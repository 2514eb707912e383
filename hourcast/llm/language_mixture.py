"""Language identification of texts that may mix languages.

A text is cut into short stretches, each written in one language. Expectation-maximisation estimates
the share of every language from the stretches' byte trigram likelihoods. Languages join the set one by
one, largest share first, as long as the likelihood gains more than a penalty for the larger set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.texts import flat_bytes, slices, text_function

BUCKETS = 1 << 16
STRETCH = 32
ROUNDS = 12
UNKNOWN = "und"
LOWER = np.arange(256, dtype=np.uint32)
LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class LanguageModels:
    languages: list[str]
    log_likelihood: np.ndarray  # (languages, BUCKETS)


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the byte trigram that starts at each byte of the texts, with the texts' offsets.

    A blank follows each text, so that a text has a trigram for each of its bytes.
    """
    whole = texts.cast(pa.large_string()).fill_null("")
    flat, at = flat_bytes(pc.binary_join_element_wise(whole, pa.scalar("  ", pa.large_string()), pa.scalar("", pa.large_string())))
    low = LOWER[flat]
    grams = low[:-2] << 16 | low[1:-1] << 8 | low[2:]
    return (grams * np.uint32(2654435761)) >> 16, at


def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of (language, bucket) in one partition."""
    counts: dict[str, np.ndarray] = {}

    def counted() -> pa.RecordBatch:
        held = [(lang, np.flatnonzero(n)) for lang, n in counts.items()]
        return pa.RecordBatch.from_arrays(
            [pa.array([lang for lang, at in held for _ in range(len(at))], pa.string()),
             pa.array(np.concatenate([at for _, at in held] or [[]]).astype(np.int32)),
             pa.array(np.concatenate([counts[lang][at] for lang, at in held] or [[]]).astype(np.int64))],
            ["lang", "bucket", "n"])

    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            for part in slices(batch["text"].filter(pc.equal(batch["lang"], lang))):
                grams, at = trigrams(part)
                inside = np.ones(len(grams), bool)
                inside[(at[1:, None] - [2, 1]).ravel()[:-2]] = False
                own = np.bincount(grams[inside], minlength=BUCKETS)
                counts[lang] = own if lang not in counts else counts[lang] + own
        if len(counts) > 64:
            yield counted()
            counts.clear()
    yield counted()


def train(documents: DataFrame) -> LanguageModels:
    """Trigram models of all languages in ``lang``, from every text whose ``lang`` is not null.

    The driver gets one count for each language and bucket, however many texts there are.
    """
    rows = documents.select(F.col("lang").cast("string"), "text").where("lang is not null and text is not null")
    counted = rows.mapInArrow(count_trigrams, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(pc.unique(counted["lang"]).to_pylist())
    counts = np.full((len(languages), BUCKETS), 0.5)
    at = pc.index_in(counted["lang"], pa.array(languages, pa.string())).to_numpy()
    counts[at, counted["bucket"].to_numpy()] += counted["n"].to_numpy()
    return LanguageModels(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def shares(stretches: np.ndarray, first: np.ndarray, sizes: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's language shares and log-likelihood, by expectation-maximisation over its stretches.

    ``stretches`` holds log-likelihoods by stretch and language; ``allowed`` says, by text and language,
    which languages may have a share.
    """
    top = stretches.max(axis=1)
    likelihood = np.exp(stretches - top[:, None])
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        joint = likelihood * np.repeat(share, sizes, axis=0) + 1e-30 * np.repeat(allowed, sizes, axis=0)
        total = joint.sum(axis=1)
        share = np.add.reduceat(joint / total[:, None], first, axis=0) / sizes[:, None]
    return share, np.add.reduceat(np.log(total) + top, first)


def mixtures(texts: pa.Array, models: LanguageModels, penalty: float) -> np.ndarray:
    """Language shares of each text, 0 for languages outside its chosen set."""
    grams, at = trigrams(texts)
    sizes = np.maximum(1, -(-(np.diff(at) - 2) // STRETCH))
    last = np.cumsum(sizes)
    first = last - sizes
    starts = np.repeat(at[:-1], sizes) + STRETCH * (np.arange(last[-1]) - np.repeat(first, sizes))
    # A byte is in three trigrams, which are far from independent: their likelihood counts a third.
    stretches = np.column_stack([np.add.reduceat(row.take(grams), starts) for row in models.log_likelihood]) / 3
    full, _ = shares(stretches, first, sizes, np.ones((len(sizes), len(models.languages))))
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)

    chosen, best = shares(stretches, first, sizes, (rank < 1).astype(float))
    open_ = np.arange(len(sizes))
    for size in range(2, len(models.languages) + 1):
        open_ = open_[sizes[open_] >= size]
        if not open_.size:
            break
        own = np.repeat(first[open_] - (np.cumsum(sizes[open_]) - sizes[open_]), sizes[open_])
        rows = own + np.arange(len(own))
        share, fit = shares(stretches[rows], np.cumsum(sizes[open_]) - sizes[open_], sizes[open_], (rank[open_] < size).astype(float))
        better = fit > best[open_] + penalty * np.log(1 + sizes[open_])
        open_, share, fit = open_[better], share[better], fit[better]
        chosen[open_], best[open_] = share, fit
    return chosen


def language(texts: Column, models: LanguageModels, penalty: float = 2.0) -> Column:
    """A struct for each text: ``lang``, the language with the largest share (of equal ones the first by
    name), and ``score``, that share.

    Texts that are null or have no letter get 'und' and 0, and so does every text if there are no models.
    """

    def found(part: pa.Array) -> pa.Array:
        readable = pc.match_substring_regex(part.cast(pa.large_string()).fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
        names, score = np.full(len(part), UNKNOWN, object), np.zeros(len(part))
        if models.languages and readable.any():
            mixed = mixtures(part.filter(pa.array(readable)), models, penalty)
            names[readable] = np.array(models.languages, object)[mixed.argmax(axis=1)]
            score[readable] = np.clip(mixed.max(axis=1), 0, 1)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], ["lang", "score"])

    return text_function(found, "lang string, score double")(texts)
