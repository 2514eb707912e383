"""Text quality from raw bytes: a small convolutional network in numpy.

Every filter looks at each run of WIDTH bytes of the whole text, so its chunks overlap by all but one
byte. A filter's best chunk is its value for the text, and a logistic unit turns the values into the
probability that the text is of good quality.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.texts import flat_bytes, text_function

WIDTH = 6
FILTERS = 8
PADDING = "\0" * WIDTH


@dataclass
class ByteNetwork:
    filters: np.ndarray  # (WIDTH, 256, FILTERS): what each byte adds at each place of a chunk
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def responses(self, flat: np.ndarray) -> np.ndarray:
        """Each filter's response to the chunk that starts at each byte of the padded texts."""
        chunks = len(flat) - WIDTH + 1
        out = self.filters[0].take(flat[:chunks], axis=0)
        for place in range(1, WIDTH):
            out += self.filters[place].take(flat[place : chunks + place], axis=0)
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        flat, at = padded(texts)
        out = self.responses(flat)
        spans = np.column_stack([at[:-1], at[1:] - WIDTH + 1]).ravel()[:-1]  # without chunks that reach the next text
        best = np.maximum.reduceat(out, spans, axis=0)[::2]
        return probability(np.maximum(best + self.bias, 0) @ self.weights + self.offset)


def probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def padded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, each text followed by zeros so that even an empty one has a chunk."""
    whole = texts.cast(pa.large_string()).fill_null("")
    return flat_bytes(pc.binary_join_element_wise(whole, pa.scalar(PADDING, pa.large_string()), pa.scalar("", pa.large_string())))


def fit(texts: list[str], labels: list[int], epochs: int = 25, batch: int = 32, rate: float = 0.01, seed: int = 0) -> ByteNetwork:
    """Trains the network with Adam; a max-pooled filter learns from the chunk that it chose.

    With rows of one label only, or none, every text gets that label's share (0.5 without rows).
    """
    random = np.random.default_rng(seed)
    net = ByteNetwork(random.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                      random.normal(0, 0.5, FILTERS).astype(np.float32), 0.0)
    y = np.array(labels, np.float32)
    if len(set(labels)) < 2:
        net.weights[:] = 0
        net.offset = 0.0 if not labels else 30.0 * (2 * labels[0] - 1)
        return net
    parameters = [net.filters, net.bias, net.weights, np.zeros(1, np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    flat, at = padded(pa.array(texts))
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for rows in np.split(order, range(batch, len(order), batch)):
            best, chosen = np.empty((len(rows), FILTERS), np.float32), np.empty((len(rows), FILTERS), np.int64)
            for i, row in enumerate(rows):
                out = net.responses(flat[at[row] : at[row + 1]])
                place = out.argmax(axis=0)
                best[i], chosen[i] = out[place, np.arange(FILTERS)], place + at[row]
            hidden = np.maximum(best + net.bias, 0)
            error = (probability(hidden @ net.weights + parameters[3][0]) - y[rows]) / len(rows)
            back = error[:, None] * net.weights * (hidden > 0)
            grown = np.zeros_like(net.filters)
            for place in range(WIDTH):
                np.add.at(grown[place], (flat[chosen + place], np.arange(FILTERS)), back)
            step += 1
            gradients = [grown + 1e-5 * net.filters, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
            for p, g, (mean, square) in zip(parameters, gradients, moments):
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    net.offset = float(parameters[3][0])
    return net


def train(documents: DataFrame, labels: DataFrame, rows_per_label: int = 600, longest: int = 16_384) -> ByteNetwork:
    """Fits the network to a bounded sample of labelled documents.

    ``documents`` has doc_id and text, ``labels`` doc_id and quality (0 or 1; other rows are left out).
    Of either label the ``rows_per_label`` rows first by a hash of the id are taken, without texts of
    over ``longest`` characters: at most 2 * rows_per_label * longest characters reach the driver.
    Scoring has no such bounds.
    """
    rated = labels.select("doc_id", "quality").where("doc_id is not null and quality in (0, 1)")
    short = documents.select("doc_id", F.length("text").alias("size")).where(F.col("size") <= longest)
    known = short.join(rated, "doc_id").select("doc_id", "quality").distinct()
    first = [known.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id")).limit(rows_per_label) for label in (0, 1)]
    chosen = F.broadcast(first[0].unionByName(first[1]))  # ids only, so that no text is shuffled
    texts = documents.select("doc_id", "text").where(F.length("text") <= longest).join(chosen, "doc_id")
    rows = texts.groupBy("doc_id", "quality").agg(F.min("text").alias("text")).collect()  # an id may have many texts
    rows.sort(key=lambda r: (r.quality, r.doc_id, r.text))
    return fit([r.text for r in rows], [int(r.quality) for r in rows])


def quality_score(texts: Column, network: ByteNetwork) -> Column:
    """Probability, from 0 to 1, that a text is of good quality. Null and empty texts get the same score."""
    return text_function(lambda part: pa.array(network.scores(part).astype(np.float64)), "double")(texts)
