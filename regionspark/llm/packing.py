"""Packing tokenised documents into training sequences of fixed length.

Only the number of pieces of each length matters for packing, so the plan is
made on that histogram.  Each piece then finds its place from its rank among
the pieces of its length; token ids are never shuffled.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from regionspark.store import materialize

from .bin_completion import pack

SEQUENCE = 1024
END_ID = 2
VOCABULARY = "byte_bpe_50k"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_tokenizer(folder: str, name: str = VOCABULARY) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a rank file, with the added tokens of the tokenizer file beside it."""
    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.join(folder, f"{name}.json"), encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def cut(n: int, most: int) -> list[int]:
    """Where the pieces of n tokens start: all but the first have ``most``."""
    return [0, *range(n % most or most, n, most)]


def tokenize(docs: DataFrame, tokenizer_folder: str, sequence: int = SEQUENCE) -> DataFrame:
    """Pieces of at most ``sequence`` ids: doc_id, piece, start, length, ids.

    ``task`` and ``nth`` number the pieces of equal length within each task.
    Null texts count as empty; every document ends with the end id.  The string
    of an added token, such as ``<|endoftext|>``, becomes that token's id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, task = load_tokenizer(tokenizer_folder), TaskContext.get().partitionId()
        seen = np.zeros(sequence + 1, np.int64)
        for batch in batches:
            rows: list[tuple] = []
            ids: list[np.ndarray] = []
            held = 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                own = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), END_ID).astype("<u4")
                starts = cut(len(own), sequence)
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(own)])):
                    rows.append((doc_id, piece, a, b - a, task, int(seen[b - a])))
                    seen[b - a] += 1
                ids.append(own)
                held += len(own)
                if held > 4_000_000:
                    yield _pieces(rows, ids)
                    rows, ids, held = [], [], 0
            if rows:
                yield _pieces(rows, ids)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, task int, nth long, ids binary")


def _pieces(rows: list[tuple], ids: list[np.ndarray]) -> pa.RecordBatch:
    types = dict(doc_id=pa.int64(), piece=pa.int32(), start=pa.int64(), length=pa.int64(), task=pa.int32(), nth=pa.int64())
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types.values())]
    bounds = np.concatenate([[0], np.cumsum([4 * r[3] for r in rows])]).astype(np.int32)
    data = pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(bounds), pa.py_buffer(np.concatenate(ids))])
    return pa.RecordBatch.from_arrays([*columns, data], [*types, "ids"])


class Places:
    """Where the pieces of each length go, by their rank among them."""

    def __init__(self, plan: list, sequence: int):
        runs: dict[int, list[tuple[int, int, int, int]]] = {}
        taken: dict[int, int] = {}
        first = 0
        for filling, times in plan:
            at = 0
            for length, k in filling:
                runs.setdefault(length, []).append((taken.get(length, 0), first, k, at))
                taken[length] = taken.get(length, 0) + k * times
                at += k * length
            first += times
        self.runs = {length: np.array(r, np.int64) for length, r in runs.items()}

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequence_id, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
        for x in np.unique(length):
            own = np.flatnonzero(length == x)
            start, first, k, at = self.runs[int(x)][np.searchsorted(self.runs[int(x)][:, 0], rank[own], "right") - 1].T
            sequence_id[own] = first + (rank[own] - start) // k
            offset[own] = at + (rank[own] - start) % k * x
        return sequence_id, offset


def pack_pieces(spark: SparkSession, docs: DataFrame, tokenizer_folder: str, sequence: int = SEQUENCE) -> DataFrame:
    """All documents' pieces with ``sequence_id`` and ``offset``, their place in the packed sequences.

    ``ids`` holds a piece's token ids as little-endian 32-bit numbers.

    Documents longer than a sequence are cut, all others stay whole.  Repeated
    rows are packed as often as they occur.  An empty table gives an empty result.
    """
    pieces = materialize(spark, tokenize(docs, tokenizer_folder, sequence), "pieces")
    counts = materialize(spark, pieces.groupBy("length", "task").count(), "lengths")
    histogram = np.zeros(sequence + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("count")).collect():  # at most one row for each length
        histogram[length] = n
    places = Places(pack(histogram), sequence)
    earlier = W.partitionBy("length").orderBy("task").rowsBetween(W.unboundedPreceding, -1)
    ranks = counts.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = places.find(batch["length"].to_numpy(), batch["rank"].to_numpy())
            kept = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, found)], [*kept.schema.names, "sequence_id", "offset"])

    ranked = pieces.join(ranks, ["length", "task"]).select("doc_id", "piece", "start", "length", "ids", (F.col("nth") + F.col("before")).alias("rank"))
    return ranked.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = pack_pieces(spark, docs, tokenizer_folder or os.environ["TOKENIZER_DIR"])
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
