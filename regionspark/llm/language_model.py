"""Log-probabilities of whole documents under a recurrent language model.

Word counts come from the whole training corpus.  The most frequent words are
in a table of bounded size that every task holds; how often the others occur is
joined to the documents by shuffling.  The network (see ``recurrent``) learns
from the same texts in parallel: each task goes through its own texts, and the
results are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionspark.store import materialize

from . import recurrent
from .hash_table import HashTable
from .quality import held_out
from .recurrent import CLASS_WORDS, Parameters, Tokens
from .words import Words, pieces, split_words

#: Words in the table that every task holds, and those with a softmax of their own.
TABLE_WORDS = 1 << 18
FREQUENT_WORDS = 2048
#: Classes of less frequent words by the power of four of their count; one more holds all words outside the table.
COUNT_CLASSES = 16
#: The network learns in this many rounds, each from another part of the training texts; together they are all of them.
ROUNDS = 2

#: The hash of the token that ends every text.
END = np.uint64(0x9D5C0F1B3A77E421)


def _with_ends(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, an end after each text's words, and the number for each text."""
    length = words.count + 1
    tokens = np.full(int(length.sum()), END)
    tokens[np.arange(len(words.hashes)) + words.text_of_word()] = words.hashes
    return tokens, length


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens and how often they occur, summed over a few million at a time."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0

    def summed() -> pa.RecordBatch:
        keys, place = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
        return pa.RecordBatch.from_pydict({"token": keys.view(np.int64), "times": np.bincount(place, np.concatenate([c for _, c in held])).astype(np.int64)})

    for batch in batches:
        for _, _, data, bounds in pieces(batch["text"]):
            tokens, _ = _with_ends(split_words(data, bounds))
            held.append(np.unique(tokens, return_counts=True))
            size += len(tokens)
        if size > 4_000_000:
            yield summed()
            held, size = [], 0
    if held:
        yield summed()


class Vocabulary:
    """The corpus totals and the table of frequent words: what the network reads for each and its class."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, total: int, distinct: int):
        self.made_of = keys, counts, total, distinct
        self.table = HashTable(keys)
        counts = np.where(self.table.kept, counts, 0)
        self.counts, self.total, self.distinct = counts, total, distinct
        frequent = min(FREQUENT_WORDS, len(keys))
        own = -(-FREQUENT_WORDS // CLASS_WORDS)
        self.classes = own + np.minimum((np.log2(np.maximum(counts, 1)) / 2).astype(np.int64), COUNT_CLASSES - 1)
        self.classes[:frequent] = np.arange(frequent) // CLASS_WORDS
        self.slots = np.full(len(keys), -1)
        self.slots[:frequent] = np.arange(frequent) % CLASS_WORDS
        self.rare = own + COUNT_CLASSES  # the class of words outside the table
        #: What the network reads: a frequent word itself, or another's class.
        self.ids = np.where(self.slots >= 0, np.arange(len(keys)), FREQUENT_WORDS + self.classes)
        self.inputs = FREQUENT_WORDS + self.rare + 2
        smoothed = np.where(self.table.kept, counts + 1.0, 0)
        self.sizes = np.bincount(self.classes, smoothed, self.rare + 1)
        self.sizes[self.rare] = total + distinct + 1 - smoothed.sum()
        self.word_counts = np.zeros((own, CLASS_WORDS))
        self.word_counts.ravel()[:frequent] = smoothed[:frequent]
        #: Log-probability within the class of words drawn by their count; those outside the table lack their own count's share.
        self.drawn = np.where(self.slots >= 0, 0, np.log(np.maximum(smoothed, 1)) - np.log(np.maximum(self.sizes[self.classes], 1)))

    def __reduce__(self) -> tuple:
        return Vocabulary, self.made_of  # tasks get the counts alone and build the rest

    def tokens(self, row: np.ndarray) -> Tokens:
        """Tokens by their row in the table, -1 for others."""
        rare = row < 0
        pick = lambda values, other: np.where(rare, other, values[row]) if len(values) else np.full(len(row), other)
        return Tokens(pick(self.ids, FREQUENT_WORDS + self.rare), pick(self.classes, self.rare), pick(self.slots, -1))


def count_corpus(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, Vocabulary]:
    """How often each token occurs in the texts, and the vocabulary made from that."""
    counts = docs.select("text").mapInArrow(_count, "token long, times long").groupBy("token").agg(F.sum("times").alias("times"))
    counts = materialize(spark, counts, "tokens")
    total = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("times"), "token").limit(TABLE_WORDS).toArrow()
    keys, times = (top[c].to_numpy() for c in ("token", "times"))
    return counts, Vocabulary(keys.astype(np.int64).view(np.uint64), times.astype(np.int64), total[0], total[1])


def train(docs: DataFrame, vocabulary: Vocabulary) -> Parameters:
    """Network parameters, averaged over the tasks after each round by the number of tokens they read."""
    p = recurrent.start(vocabulary.sizes, vocabulary.word_counts, vocabulary.inputs)

    def learn(p: Parameters, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = {name: values.copy() for name, values in p.items()}
        squares, read = {name: np.full_like(values, recurrent.FIRST_SQUARES) for name, values in p.items()}, 0
        for batch in batches:
            for _, _, data, bounds in pieces(batch["text"], 8 << 20):
                tokens, length = _with_ends(split_words(data, bounds))
                recurrent.learn(p, squares, vocabulary.tokens(vocabulary.table.find(tokens)), length, vocabulary.inputs - 1)
                read += len(tokens)
        if read:
            parts = [(name, row, values.tolist()) for name, table in p.items() for row, values in enumerate(np.array_split(table.ravel(), 64))]
            names, rows, values = zip(*parts)
            yield pa.RecordBatch.from_pydict({"name": names, "row": rows, "weight": [float(read)] * len(parts), "values": pa.array(values, pa.list_(pa.float32()))},
                                             pa.schema([("name", pa.string()), ("row", pa.int32()), ("weight", pa.float64()), ("values", pa.list_(pa.float32()))]))

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], list] = {}
        for batch in batches:
            for name, row, weight, values in zip(batch["name"].to_pylist(), batch["row"].to_pylist(), batch["weight"].to_pylist(), batch["values"]):
                held = sums.setdefault((name, row), [0.0, 0.0])
                held[0] += weight
                held[1] = held[1] + weight * values.values.to_numpy()
        for (name, row), (weight, values) in sums.items():
            yield pa.RecordBatch.from_pydict({"name": [name], "row": pa.array([row], pa.int32()), "values": pa.array([(values / weight).astype(np.float32).tobytes()], pa.binary())})

    texts = docs.withColumn("_draw", F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)))
    for step in range(ROUNDS):
        own = texts.where(F.col("_draw") == step).select("text")
        found = own.mapInArrow(lambda b, p=p: learn(p, b), "name string, row int, weight double, values array<float>")
        parts = found.repartition("name", "row").mapInArrow(average, "name string, row int, values binary").collect()  # one set of parameters
        for name in {part.name for part in parts}:
            rows = sorted((part.row, part["values"]) for part in parts if part.name == name)
            p[name] = np.frombuffer(b"".join(v for _, v in rows), np.float32).reshape(p[name].shape)
    return p


def score_documents(spark: SparkSession, docs: DataFrame, training: Column) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every document.

    ``training`` tells which documents to learn from.  ``base_score`` is the
    text's log10 probability by smoothed word frequency, ``score`` that by the
    network.  Null texts count as empty and consist of their end alone.  Rows
    may repeat a doc_id or have none; each is scored by itself.  Other columns
    are ignored, and an empty table gives an empty result.
    """
    counts, vocabulary = count_corpus(spark, docs.where(training))
    p = train(docs.where(training), vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_logs = np.log10(vocabulary.counts + 1.0)
        for batch in batches:
            for row, end, data, bounds in pieces(batch["text"], 8 << 20):
                tokens, length = _with_ends(split_words(data, bounds))
                found = vocabulary.table.find(tokens)
                logs = recurrent.score(p, vocabulary.tokens(found), length, vocabulary.inputs - 1)
                inside, text = found >= 0, np.repeat(np.arange(len(length)), length)
                logs[inside] += vocabulary.drawn[found[inside]]
                known = np.bincount(text[inside], minlength=len(length))
                base = np.bincount(text[inside], known_logs[found[inside]], len(length))
                order = np.flatnonzero(~inside)
                # Words outside the table, to be joined with their counts.
                others = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(length - known)]).astype(np.int32), tokens[order].view(np.int64))
                sums = np.bincount(text, logs / np.log(10), len(length))
                columns = [batch["doc_id"].slice(row, end - row), pa.array(length), pa.array(known), pa.array(base), pa.array(sums), others]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_inside", "base", "network", "others"])

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, n_inside long, base double, network double, others array<long>")
    scored = materialize(spark, scored.withColumn("_row", F.monotonically_increasing_id()), "scored")
    others = scored.select("_row", F.explode("others").alias("token")).join(counts, "token")
    others = others.groupBy("_row").agg(F.count("*").alias("n_joined"), F.sum(F.log10(F.col("times") + 1)).alias("joined"))
    all_tokens, rare = float(np.log10(vocabulary.total + vocabulary.distinct + 1)), float(np.log10(max(vocabulary.sizes[vocabulary.rare], 1)))
    joined = F.coalesce("joined", F.lit(0.0))
    return scored.drop("others").join(others, "_row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_inside") + F.coalesce("n_joined", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("base") + joined - F.col("n_tokens") * all_tokens).alias("base_score"),
        (F.col("network") + joined - (F.col("n_tokens") - F.col("n_inside")) * rare).alias("score"),
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    own = held_out(F.col("doc_id"), 7)
    scored = score_documents(spark, docs, ~own)
    return scored.select("doc_id", own.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
