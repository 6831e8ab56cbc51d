"""Language identification by known words, then by shorter and shorter character n-grams.

A word known from the training texts adds the logarithm of its frequency in
each language.  A word that isn't known is judged by its character n-grams of
the greatest length of which at least one is known.  All frequencies come from
the whole training corpus: every task holds the most frequent entries, and the
others are joined by shuffling.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionspark.store import materialize

from .hash_table import HashTable
from .quality import held_out
from .text import WORD
from .words import ByteHashes, Words, pieces, split_words, text_buffers

#: Lengths of character n-grams, tried in this order; 0 stands for whole words.
LENGTHS = (5, 4, 3, 2, 1)
#: The most entries of each length in the table that every task holds, the most frequent ones.
MOST_ENTRIES = 1 << 18
#: Bytes of different words whose n-grams are counted together.
COUNTED_BYTES = 1 << 20
#: The most that one word can speak for a language, so that a quoted passage doesn't outweigh a whole text.
MOST_EVIDENCE = 6.0
UNKNOWN = "und"


def _grams(words: Words, chosen: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the chosen words' character n-grams, and for each the place of its word in ``chosen``."""
    chars, before = words.characters
    a, b = before[words.starts[chosen]], before[words.ends[chosen]]
    count = np.maximum(b - a - n + 1, 0)
    of = np.repeat(np.arange(len(chosen)), count)
    at = np.arange(len(of)) + np.repeat(a - np.cumsum(count) + count, count)
    return words.ranges.of(chars[at], chars[at + n]), of


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in each language, summed over a few million words at a time."""
    held: dict[str, list[tuple[np.ndarray, np.ndarray, pa.Array]]] = {}
    size = 0

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, found in held.items():
            _, first, place = np.unique(np.concatenate([k for k, _, _ in found]), return_index=True, return_inverse=True)
            times = np.bincount(place, np.concatenate([c for _, c, _ in found])).astype(np.int64)
            words = pa.concat_arrays([w for _, _, w in found]).take(pa.array(first)).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(first), pa.string()), words, pa.array(times)], ["lang", "word", "times"])
        held.clear()

    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        for row, end, data, bounds in pieces(batch["text"]):
            words = split_words(data, bounds)
            for lang in set(langs[row:end]):
                own = np.flatnonzero(np.repeat(langs[row:end] == lang, words.count))
                keys, first, times = np.unique(words.hashes[own], return_index=True, return_counts=True)
                held.setdefault(lang, []).append((keys, times, words.strings(own[first])))
                size += len(own)
        if size > 4_000_000:
            yield from flush()
            size = 0
    yield from flush()


def _count_grams(batches: Iterator[pa.RecordBatch], langs: int) -> Iterator[pa.RecordBatch]:
    """n-grams by hash, with how often they occur in each language, from counted words."""

    def count(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        times = np.stack([table[f"_{k}"].to_numpy() for k in range(langs)])
        for row, end, data, bounds in pieces(table["word"], COUNTED_BYTES):
            words = split_words(data, bounds, lower=False)
            for n in LENGTHS:
                grams, of = _grams(words, np.arange(end - row), n)
                keys, place = np.unique(grams, return_inverse=True)
                sums = [np.bincount(place, own[row:end][of], len(keys)).astype(np.int64) for own in times]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), n, np.int32)), pa.array(keys.view(np.int64)), *map(pa.array, sums)], ["n", "gram", *_names(langs)]
                )

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch["word"].nbytes
        if size > COUNTED_BYTES:
            yield from count(held)
            held, size = [], 0
    if held:
        yield from count(held)


def _names(langs: int) -> list[str]:
    """Names of the columns that hold the counts of each language."""
    return [f"_{k}" for k in range(langs)]


@dataclass
class Table:
    """The most frequent entries of one length, found by hash, and what each says for each language."""

    place: HashTable
    logs: np.ndarray

    def sums(self, rows: np.ndarray, of: np.ndarray, size: int) -> np.ndarray:
        """The logs of the table's ``rows``, summed by ``of``."""
        return np.stack([np.bincount(of, own[rows], size) for own in self.logs.T], axis=1)


@dataclass
class Model:
    """Counts of all words and n-grams in each language, and tables of the most frequent ones.

    ``words`` and ``grams`` hold the complete counts, in one column for each
    language; ``sums`` has for each length the sum of every language's counts,
    each entry counted half a time more.
    """

    langs: list[str]
    words: DataFrame
    grams: DataFrame
    sums: dict[int, list[float]]
    tables: dict[int, Table]

    def logs(self, n: Column) -> list[Column]:
        """What a row's counts say for each language, as entries of length ``n``."""
        own = []
        for k, name in enumerate(_names(len(self.langs))):
            total = F.array(*[F.lit(self.sums[x][k] if x in self.sums else 1.0) for x in range(max(LENGTHS) + 1)])[n]
            own.append(F.log((F.col(name) + 0.5) / total))
        least = F.array_max(F.array(*own)) - MOST_EVIDENCE
        return [F.when(x < least, least).otherwise(x) for x in own]


def _most_frequent(counts: DataFrame, langs: int) -> pa.Table:
    """Up to ``MOST_ENTRIES`` rows of the highest counts, the highest first; rows of about the same count are in or out together."""
    total = sum(F.col(x) for x in _names(langs))
    level = F.floor(F.log2(total) * 16)
    at_level = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)
    fits = np.cumsum([r["count"] for r in at_level]) <= MOST_ENTRIES
    least = at_level[int(fits.sum()) - 1].level if fits.any() else None
    return counts.withColumn("_all", total).where(level >= F.lit(least)).toArrow().sort_by([("_all", "descending"), (counts.columns[0], "ascending")])


def train(spark: SparkSession, docs: DataFrame) -> Model | None:
    """Count words and n-grams of all texts with a language; None if there are no words."""
    texts = docs.where("text is not null and lang is not null").select("lang", "text")
    langs = sorted(r.lang for r in texts.where(F.col("text").rlike(WORD)).select("lang").distinct().collect())
    if not langs:
        return None
    names = _names(len(langs))
    by_lang = [F.coalesce(F.sum(F.when(F.col("lang") == x, F.col("times"))), F.lit(0)).alias(name) for x, name in zip(langs, names)]
    words = materialize(spark, texts.mapInArrow(_count_words, "lang string, word string, times long").groupBy("word").agg(*by_lang), "words")
    kinds = ", ".join(["n int", "gram long", *[f"{x} long" for x in names]])
    grams = words.mapInArrow(lambda b: _count_grams(b, len(langs)), kinds).groupBy("n", "gram").agg(*[F.sum(x).alias(x) for x in names])
    grams = materialize(spark, grams, "grams")

    sums, tables = {}, {}
    sizes = [F.count("*").alias("distinct"), *[F.sum(x).alias(x) for x in names]]
    for r in [*words.select(F.lit(0).alias("n"), *names).groupBy("n").agg(*sizes).collect(), *grams.groupBy("n").agg(*sizes).collect()]:
        sums[r.n] = [r[x] + 0.5 * r.distinct for x in names]
        found = _most_frequent(words if r.n == 0 else grams.where(F.col("n") == r.n).drop("n"), len(langs))
        if r.n == 0:
            data, bounds = text_buffers(found["word"])
            keys = ByteHashes(data).of(bounds[:-1], bounds[1:])
        else:
            keys = found["gram"].to_numpy().astype(np.int64).view(np.uint64)
        logs = np.log((np.stack([found[x].to_numpy() for x in names], axis=1) + 0.5) / np.array(sums[r.n]))
        tables[r.n] = Table(HashTable(keys), np.maximum(logs, logs.max(axis=1, keepdims=True) - MOST_EVIDENCE))
    return Model(langs, words, grams, sums, tables)


def _lists(values: np.ndarray) -> pa.Array:
    """Each row of a matrix as a list."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel().astype(np.float64)))


def _score_known(batches: Iterator[pa.RecordBatch], table: Table) -> Iterator[pa.RecordBatch]:
    """Each text's sums over the words in the table, and its other words with how often they occur."""
    row_id = TaskContext.get().partitionId() << 33
    for batch in batches:
        for row, end, data, bounds in pieces(batch["text"]):
            words = split_words(data, bounds)
            text, found = words.text_of_word(), table.place.find(words.hashes)
            inside, left = np.flatnonzero(found >= 0), np.flatnonzero(found < 0)
            left = left[np.lexsort((words.hashes[left], text[left]))]
            new = np.ones(len(left), bool)
            new[1:] = (words.hashes[left][1:] != words.hashes[left][:-1]) | (text[left][1:] != text[left][:-1])
            first = np.flatnonzero(new)
            others = [words.strings(left[first]).cast(pa.string()), pa.array(np.diff(np.append(first, len(left))))]
            ends = np.searchsorted(text[left[first]], np.arange(end - row + 1)).astype(np.int32)
            columns = [
                pa.array(np.arange(row_id, row_id + end - row)), batch["doc_id"].slice(row, end - row), batch["lettered"].slice(row, end - row),
                _lists(table.sums(found[inside], text[inside], end - row)),
                pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(others, ["word", "times"])),
            ]
            row_id += end - row
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "lettered", "sums", "others"])


def _split_unseen(batches: Iterator[pa.RecordBatch], tables: dict[int, Table]) -> Iterator[pa.RecordBatch]:
    """N-grams of unseen words, from the longest down to the first length of which one is in the table.

    Those in the table come as one row with their summed logs, each other one by its hash.
    """
    for batch in batches:
        for row, end, data, bounds in pieces(batch["word"]):
            words, keys = split_words(data, bounds, lower=False), batch["key"].to_numpy()[row:end]
            left = np.arange(end - row)
            for n in LENGTHS:
                if n not in tables or not len(left):
                    continue
                grams, of = _grams(words, left, n)
                found = tables[n].place.find(grams)
                inside = found >= 0
                hits = np.bincount(of[inside], minlength=len(left))
                hit = np.flatnonzero(hits)
                sums = tables[n].sums(found[inside], of[inside], len(left))[hit]
                pairs, times = np.unique(np.stack([of[~inside].astype(np.uint64), grams[~inside]]), axis=1, return_counts=True)
                for own, gram, count, logs in (
                    (hit, pa.nulls(len(hit), pa.int64()), hits[hit], _lists(sums)),
                    (pairs[0].astype(np.int64), pa.array(pairs[1].view(np.int64)), times, pa.nulls(len(times), pa.list_(pa.float64()))),
                ):
                    columns = [pa.array(keys[left[own]]), pa.array(np.full(len(own), n, np.int32)), gram, pa.array(count.astype(np.int64)), logs]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "n", "gram", "times", "logs"])
                left = left[hits == 0]


def _unseen_words(spark: SparkSession, words: DataFrame, model: Model) -> DataFrame:
    """key and ``logs`` of words (key, word) that no training text has; those without any known part are left out."""
    tables = {n: table for n, table in model.tables.items() if n}
    parts = words.groupBy("key").agg(F.min("word").alias("word"))
    parts = materialize(spark, parts.mapInArrow(lambda b: _split_unseen(b, tables), "key long, n int, gram long, times long, logs array<double>"), "parts")
    rare = parts.where("gram is not null").drop("logs").join(model.grams, ["n", "gram"])
    rare = rare.select("key", "n", "times", F.transform(F.array(*model.logs(F.col("n"))), lambda x: x * F.col("times")).alias("logs"))
    sums = F.array(*[F.sum(F.col("logs")[k]) for k in range(len(model.langs))])
    lengths = parts.where("gram is null").select("key", "n", "times", "logs").union(rare).groupBy("key", "n").agg(F.sum("times").alias("hits"), sums.alias("sums"))
    longest = lengths.groupBy("key").agg(F.max(F.struct("n", "hits", "sums")).alias("_best"))
    return longest.select("key", F.transform("_best.sums", lambda x: x / F.col("_best.hits")).alias("logs"))


def identify(spark: SparkSession, docs: DataFrame, model: Model | None) -> DataFrame:
    """doc_id, ``lang_pred`` and ``score``, its share of the likelihood, for documents with a ``text``.

    Every row is judged by itself, so a null or repeated doc_id does no harm,
    and other columns are not read.  Texts that are null or hold no letter get
    ``und`` and 0, as do all texts without a model.  An empty table gives no rows.
    """
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    langs, table = np.array(model.langs, object), model.tables[0]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = batch["totals"].flatten().to_numpy().reshape(-1, len(langs))
            share = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
            known = batch["lettered"].to_numpy(zero_copy_only=False)
            found = np.where(known, langs[totals.argmax(axis=1)], UNKNOWN)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.string()), pa.array(np.where(known, share, 0.0))], ["doc_id", "lang_pred", "score"])

    def summed(logs: list[Column]) -> Column:
        return F.array(*[F.sum(x * F.col("times")) for x in logs])

    kinds = "row long, doc_id long, lettered boolean, sums array<double>, others array<struct<word: string, times: long>>"
    scored = docs.select("doc_id", "text", lettered.alias("lettered")).mapInArrow(lambda b: _score_known(b, table), kinds)
    scored = materialize(spark, scored, "scored")
    # Only words that no training text has keep their letters from here on.
    names = _names(len(langs))
    others = scored.select("row", F.inline("others")).join(model.words, "word", "left")
    others = materialize(spark, others.select("row", "times", F.when(F.col("_0").isNull(), F.col("word")).alias("word"), *names), "others")
    # Counts are smaller than their logarithms, so they are shuffled first.
    seen = others.where("word is null").select("row", "times", *names).repartition("row").groupBy("row").agg(summed(model.logs(F.lit(0))).alias("_seen"))
    unseen = others.where("word is not null").select("row", "times", F.xxhash64("word").alias("key"), "word")
    logs = _unseen_words(spark, unseen.select("key", "word"), model)
    unseen = unseen.drop("word").join(logs, "key").groupBy("row").agg(summed([F.col("logs")[k] for k in range(len(langs))]).alias("_unseen"))
    totals = F.array(*[F.col("sums")[k] + F.coalesce(F.col("_seen")[k], F.lit(0.0)) + F.coalesce(F.col("_unseen")[k], F.lit(0.0)) for k in range(len(langs))])
    scored = scored.drop("others").join(seen, "row", "left").join(unseen, "row", "left")
    return scored.select("doc_id", "lettered", totals.alias("totals")).mapInArrow(choose, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify(spark, docs, train(spark, docs.where(~held_out(F.col("doc_id"), 4))))
    return found.select("doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), "lang_pred", "score")
