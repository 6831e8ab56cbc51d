"""Documents whose word n-grams overlap, joined exactly and without comparing all pairs.

1. Each text becomes a set of hashed shingles (runs of words), with signatures
   that any similar set must share (see ``segments``), and a parity sketch:
   sets cannot differ in fewer tokens than their sketches in bits.
2. Sets with a common signature are compared with the smallest one of them.
   Pairs that the sketches don't rule out are checked on the sets themselves,
   and the links found are joined into components.
3. Sets that share a signature but are in different components still are
   compared with each other: first the closest of each component, so that a
   large group of copies soon becomes one, then whatever pairs are left.

Equal sets count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionspark.store import materialize

from .components import connected_components
from .segments import band_starts, layout, signatures
from .words import pieces, shingles, split_words

#: Documents wanted by id are sent to all tasks up to this number, and joined by shuffling beyond it.
MOST_BROADCAST = 2_000_000
#: Rounds, after the first, in which each component is compared only through its closest set.
CLOSEST_ROUNDS = 1
#: Sets of one signature compared with each other at a time.
BLOCK = 1024
#: Words of sketches compared at a time: 16 MB.
COMPARED_WORDS = 1 << 21


def _distinct_shingles(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every text's distinct shingles in ascending order, text by text, and their number."""
    tokens, count = shingles(split_words(data, bounds), size)
    owner = np.repeat(np.arange(len(count)), count)
    order = np.argsort(tokens)
    order = order[np.argsort(owner[order], kind="stable")]
    tokens, owner = tokens[order], owner[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
    return tokens[new], np.bincount(owner[new], minlength=len(count))


def _sketches(tokens: np.ndarray, count: np.ndarray) -> list[bytes]:
    """For each set the parity of its tokens in at least four cells per token, as bits."""
    out, ends = [], np.cumsum(count)
    for a, b in zip(ends - count, ends):
        bits = max(64, 1 << int(4 * (b - a) - 1).bit_length()) if b > a else 64
        cells = np.bincount((tokens[a:b] & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
        out.append(np.packbits((cells & 1).astype(np.uint8), bitorder="little").tobytes())
    return out


def _folded(sketch: bytes, size: int) -> np.ndarray:
    """The sketch with as few cells as one of ``size`` bytes."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, size // 8), axis=0)


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, set size, set key and sketch of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in pieces(batch["text"]):
                tokens, count = _distinct_shingles(data, bounds, size)
                columns = [batch["doc_id"].slice(row, end - row), pa.array(count.astype(np.int64)), pa.array(_keys(tokens, count)), pa.array(_sketches(tokens, count), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "key", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, key long, sketch binary")


def _keys(tokens: np.ndarray, count: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tokens, dtype=np.uint64)])
    ends = np.cumsum(count)
    return (sums[ends] - sums[ends - count]).view(np.int64)


def _signed(docs: DataFrame, size: int, least: int, of: int, n_docs: int) -> DataFrame:
    """Every set's signatures, each with the set's key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in pieces(batch["text"]):
                tokens, count = _distinct_shingles(data, bounds, size)
                keys, last = _keys(tokens, count), np.cumsum(count)
                starts = band_starts(int(count.max(initial=1)))
                for band, (low, high) in enumerate(zip(starts[:-1], starts[1:])):
                    # The larger set of a pair is in the band, the smaller one may lie below it.
                    own = np.flatnonzero((count * of >= least * low) & (count < high) & (count > 0))
                    if len(own):
                        chosen = np.concatenate([tokens[last[k] - count[k] : last[k]] for k in own])
                        plan = layout(low, high, n_docs, least, of)
                        found, owner = signatures(chosen, np.repeat(np.arange(len(own)), count[own]), len(own), plan, band)
                        yield pa.RecordBatch.from_pydict({"signature": found.view(np.int64), "key": keys[own[owner]]})

    return docs.select("text").mapInArrow(run, "signature long, key long")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches sorted by signature, with the place in each where a new signature starts."""
    last = None
    for batch in batches:
        if batch.num_rows:
            signature = batch["signature"].to_numpy()
            new = np.ones(len(signature), bool)
            new[1:] = signature[1:] != signature[:-1]
            new[0] = signature[0] != last
            last = signature[-1]
            yield batch, new


def _with_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each signature that several sets share, its sets, each with the first one of them."""
    first = None
    for batch, new in _runs(batches):
        signature, key = batch["signature"].to_numpy(), batch["key"].to_numpy()
        start = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
        head = np.where(start >= 0, key[np.maximum(start, 0)], first if first is not None else 0)
        first = head[-1]
        other = head != key
        other[1:] &= new[1:] | (key[1:] != key[:-1])
        yield pa.RecordBatch.from_pydict({"signature": signature[other], "key": key[other], "first": head[other]})


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bits differ between each row of ``a`` and each of ``b``, a few rows at a time, as sketches of long texts are wide."""
    out = np.empty((len(a), len(b)), np.int64)
    strip = max(1, COMPARED_WORDS // max(b.size, 1))
    for k in range(0, len(a), strip):
        out[k : k + strip] = np.bitwise_count(a[k : k + strip, None, :] ^ b[None, :, :]).sum(axis=2, dtype=np.int64)
    return out


def _open_pairs(batches: Iterator[pa.RecordBatch], least: int, of: int, closest: bool) -> Iterator[pa.RecordBatch]:
    """Pairs of sets with a common signature, in different components, that their sketches don't rule out."""

    def compare(held: pa.Table) -> Iterator[pa.RecordBatch]:
        key, size, component = (held[c].to_numpy() for c in ("key", "n_shingles", "component"))
        sketches = held["sketch"].to_pylist()
        width = min(map(len, sketches))
        bits = np.stack([_folded(x, width) for x in sketches])
        for a in range(0, len(key), BLOCK):
            for b in range(a, len(key), BLOCK):
                i, j = slice(a, a + BLOCK), slice(b, b + BLOCK)
                apart = _distance(bits[i], bits[j])
                sizes = size[i, None] + size[None, j]
                possible = (component[i, None] != component[None, j]) & (apart * (of + least) <= (of - least) * sizes)
                if closest:
                    near = np.where(possible, apart, np.iinfo(np.int64).max)
                    best = near.argmin(axis=1)
                    rows = np.flatnonzero(possible[np.arange(len(best)), best])
                    # One row for each component: its closest set.
                    rows = rows[np.argsort(near[rows, best[rows]], kind="stable")]
                    rows = rows[np.unique(component[i][rows], return_index=True)[1]]
                    x, y = rows, best[rows]
                else:
                    x, y = np.nonzero(possible)
                x, y = key[i][x], key[j][y]
                if len(x):
                    yield pa.RecordBatch.from_pydict({"a": np.minimum(x, y), "b": np.maximum(x, y)})

    held: list[pa.RecordBatch] = []
    for batch, new in _runs(batches):
        cuts = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if held and (start or new[0]) and new[start]:
                yield from compare(pa.Table.from_batches(held))
                held = []
            if end > start:
                held.append(batch.slice(start, end - start))
    if held:
        yield from compare(pa.Table.from_batches(held))


def _not_ruled_out(pairs: DataFrame, index: DataFrame, least: int, of: int) -> DataFrame:
    """The pairs whose sketches allow the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = [
                int(np.bitwise_count(_folded(x, min(len(x), len(y))) ^ _folded(y, min(len(x), len(y)))).sum())
                for x, y in zip(batch["sketch"].to_pylist(), batch["other"].to_pylist())
            ]
            keep = pa.array(np.array(apart, np.int64) * (of + least) <= (of - least) * batch["sizes"].to_numpy())
            yield batch.select(["a", "b"]).filter(keep)

    left = index.select(F.col("key").alias("a"), "sketch", "n_shingles")
    right = index.select(F.col("key").alias("b"), F.col("sketch").alias("other"), F.col("n_shingles").alias("m"))
    sized = pairs.join(left, "a").join(right, "b").withColumn("sizes", F.col("n_shingles") + F.col("m"))
    return sized.where(f"least(n_shingles, m) * {of} >= greatest(n_shingles, m) * {least}").select("a", "b", "sketch", "other", "sizes").mapInArrow(run, "a long, b long")


def _verified(spark: SparkSession, docs: DataFrame, index: DataFrame, pairs: DataFrame, size: int, least: int, of: int) -> DataFrame:
    """The pairs that are similar indeed, by the shingles of one document for each set."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in pieces(batch["text"]):
                tokens, count = _distinct_shingles(data, bounds, size)
                last = np.cumsum(count)
                found = [tokens[b - n : b].tobytes() for b, n in zip(last, count)]
                yield pa.RecordBatch.from_arrays([batch["key"].slice(row, end - row), pa.array(found, pa.binary())], ["key", "tokens"])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["tokens"], batch["other"]):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                common = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(common * of >= least * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = materialize(spark, pairs, "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    wanted = materialize(spark, index.select("key", "doc_id").join(wanted, "key").select("doc_id", "key"), "wanted")
    few = wanted.count() <= MOST_BROADCAST
    texts = docs.select("doc_id", "text").join(F.broadcast(wanted) if few else wanted, "doc_id").select("key", "text")
    tokens = materialize(spark, texts.mapInArrow(sets, "key long, tokens binary"), "sets")
    both = pairs.join(tokens.withColumnRenamed("key", "a"), "a").join(tokens.select(F.col("key").alias("b"), F.col("tokens").alias("other")), "b")
    return materialize(spark, both.select("a", "b", "tokens", "other").mapInArrow(check, "a long, b long"), "verified")


def near_duplicates(spark: SparkSession, docs: DataFrame, size: int = 5, least: int = 80, of: int = 100) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Two documents are linked when their sets of ``size``-word shingles have a
    Jaccard similarity of at least ``least / of``.  A text of fewer words is one
    shingle; null texts and texts without words have none and link with
    nothing.  ``component_id`` is the smallest doc_id that links lead to.
    Rows that repeat a doc_id should be removed before.
    """
    index = materialize(spark, _sets(docs, size), "index")
    sets = index.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    sets = materialize(spark, index.join(sets, ["key", "doc_id"]), "sets")

    ordered = _signed(docs, size, least, of, docs.count()).repartition("signature").sortWithinPartitions("signature", "key")
    shared = materialize(spark, ordered.mapInArrow(_with_first, "signature long, key long, first long"), "shared")
    pairs = shared.select(F.col("first").alias("a"), F.col("key").alias("b")).distinct()
    links = _verified(spark, docs, sets, _not_ruled_out(pairs, sets, least, of), size, least, of)
    components = materialize(spark, connected_components(spark, links), "components")

    members = shared.select("signature", "key").union(shared.select("signature", "first").distinct())
    for step in range(CLOSEST_ROUNDS + 1):
        labelled = members.join(components.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
        # Two sets that share a signature were compared at once; only larger groups can hide a link.
        still = labelled.groupBy("signature").agg(F.min("component").alias("_a"), F.max("component").alias("_b"), F.count("*").alias("_n"))
        split = labelled.join(still.where("_a != _b and _n > 2").select("signature"), "signature")
        split = split.join(sets.select("key", "sketch", "n_shingles"), "key").select("signature", "key", "component", "sketch", "n_shingles")
        closest = step < CLOSEST_ROUNDS
        found = split.repartition("signature").sortWithinPartitions("signature", "key").mapInArrow(
            lambda batches, closest=closest: _open_pairs(batches, least, of, closest), "a long, b long"
        )
        more = _verified(spark, docs, sets, found.distinct(), size, least, of)
        if more.isEmpty():
            if closest:
                continue
            break
        links = links.union(more)
        components = materialize(spark, connected_components(spark, links), "components")

    named = index.join(components.withColumnRenamed("node", "key"), "key", "left")
    # Documents without shingles stand alone; equal sets belong together.
    group = F.when(F.col("n_shingles") > 0, F.coalesce("component", "key"))
    named = named.select("doc_id", "n_shingles", group.alias("_group"))
    names = named.where("_group is not null").groupBy("_group").agg(F.min("doc_id").alias("_least"))
    return named.join(names, "_group", "left").select("doc_id", "n_shingles", F.coalesce("_least", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of all documents by four-word shingles at a similarity of 0.85."""
    return near_duplicates(spark, spark.read.parquet(f"{folder}/documents.parquet"), 4, 85, 100)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, row_id: str = "doc_id") -> DataFrame:
    """One document of each group of near duplicates: that with the smallest ``row_id``.

    That column must be unique, never null, and the same each time ``docs`` is read.
    """
    found = near_duplicates(spark, docs.select(F.col(row_id).alias("doc_id"), "text"))
    dropped = materialize(spark, found.where("doc_id != component_id").select(F.col("doc_id").alias(row_id)), "dropped")
    few = dropped.count() <= MOST_BROADCAST
    return docs.join(F.broadcast(dropped) if few else dropped, row_id, "left_anti").select(*docs.columns)
