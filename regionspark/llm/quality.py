"""A quality classifier: logistic regression on hashed word n-grams.

Features of a text are its words, pairs of neighbouring words, and single and
paired word shapes (the kinds of a word's first and last two characters), so
that markup and shouting count even in words never seen before; a word that
repeats the one before is a feature too.  Each is hashed to one of 2 ** 20
weights.  The weights are learned by follow-the-regularised-leader updates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import mix, pieces, split_words

SLOTS = 1 << 20
#: Most labelled documents that the weights are learned from, and how often each is used.
MOST_EXAMPLES = 12_000
PASSES = 2
#: Step size, its offset, and the penalties on absolute and squared weights.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1

#: Kinds of bytes: a small letter, a capital, a digit; every other ASCII character is its own kind.
_KIND = np.arange(256, dtype=np.uint64)
_KIND[97:123] = _KIND[128:] = 97
_KIND[65:91] = 65
_KIND[48:58] = 48


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight slots of all texts' features, text by text, and how many each text has.

    Every word gives six: itself, its shape, and with the word before it their
    pair, their pair of shapes, and whether they are equal, in itself and by shape.
    """
    words = split_words(data, bounds, lower=False)
    h, a, b = words.hashes, words.starts, words.ends - 1
    if not len(h):
        return np.zeros(0, np.int64), words.count * 0
    shape = _KIND[data[a]]
    for at in (np.minimum(a + 1, b), np.maximum(b - 1, a), b):
        shape = shape * np.uint64(256) + _KIND[data[at]]
    opens = np.zeros(len(h), bool)
    opens[words.first[words.count > 0]] = True
    before, shape_before = np.roll(h, 1), np.roll(shape, 1)
    before[opens], shape_before[opens] = 0, 0
    same = (before == h).astype(np.uint64)
    found = [h, shape, h + before * np.uint64(31), shape + shape_before * np.uint64(0x9E3779B97F4A7C15), same, same * shape]
    slots = np.stack([mix(x + np.uint64(k * 0x632BE59BD9B4E019 % (1 << 64))) for k, x in enumerate(found)], axis=1)
    return (slots.ravel() % np.uint64(SLOTS)).astype(np.int64), words.count * len(found)


def _probability(total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


class Learner:
    """Follow-the-regularised-leader weights, one text at a time."""

    def __init__(self) -> None:
        self.z, self.n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(self, slots: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[slots], self.n[slots]
        return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2), 0)

    def learn(self, slots: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(slots)
        gradient = (_probability(w @ values) - label) * values
        n = self.n[slots]
        self.z[slots] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / ALPHA * w
        self.n[slots] = n + gradient**2


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = []
    for batch in batches:
        labels = batch["quality"].to_numpy()
        for row, end, data, bounds in pieces(batch["text"]):
            slots, count = features(data, bounds)
            ends = np.cumsum(count)
            for label, a, b in zip(labels[row:end], ends - count, ends):
                own, times = np.unique(slots[a:b], return_counts=True)
                # The last slot is the constant feature.
                examples.append((np.append(own, SLOTS).astype(np.int32), np.append(times / np.sqrt(max(b - a, 1)), 1).astype(np.float32), label))
    learner, order = Learner(), np.random.default_rng(5)
    for _ in range(PASSES):
        for k in order.permutation(len(examples)):
            learner.learn(*examples[k])
    yield pa.RecordBatch.from_pydict({"weights": [learner.weights().astype(np.float32).tobytes()]})


def train(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights from up to ``MOST_EXAMPLES`` of the labelled documents, chosen by a hash of their id.

    Rows without a label take no part; without any, every score is one half.
    """
    chosen = labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality")).dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_EXAMPLES)
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
    found = examples.repartition(1).mapInArrow(_train, "weights binary").collect()
    return np.frombuffer(found[0].weights, np.float32) if found else np.zeros(SLOTS + 1, np.float32)


def with_scores(docs: DataFrame, weights: np.ndarray, name: str = "score") -> DataFrame:
    """Add a column ``name``, the probability that a text is good, to documents with a ``text`` column.

    Null and empty texts get the score of a text without features.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for _, _, data, bounds in pieces(batch["text"]):
                slots, count = features(data, bounds)
                sums = np.concatenate([[0], np.cumsum(weights[slots], dtype=np.float64)])
                ends = np.cumsum(count)
                scores.append(_probability((sums[ends] - sums[ends - count]) / np.sqrt(np.maximum(count, 1)) + weights[SLOTS]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))], [*batch.schema.names, name])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, T.DoubleType())]))


def held_out(doc_id: Column, parts: int) -> Column:
    """Whether the document is kept from learning: one in ``parts``, by its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts == 2


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id"), 4))
    scored = with_scores(docs.select("doc_id", "text"), train(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def drop_poor_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that the classifier finds more likely good than not."""
    return with_scores(docs, train(docs, labels), "_quality").where(F.col("_quality") >= least).drop("_quality")
