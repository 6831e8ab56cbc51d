"""Long passages that occur more than once, found byte by byte and cut out.

1. Every window of the wanted length is represented by an anchor (see
   ``anchors``); equal windows have equal anchor strings.  The bytes that an
   anchor's windows cover are its context.
2. Contexts that occur more than once are repeated as a whole.
3. Different contexts of one anchor string may still share windows: one copy of
   each goes to the task of that string, where a suffix array finds them.
4. A very common string, such as a license line, has too many contexts for one
   task.  They are split by longer anchor strings, which such a line is too short
   to fill, and go through steps 2 to 4 again.
5. The spans found are joined to their documents and removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionspark.store import materialize

from .anchors import find_anchors
from .suffixes import repeated_strings
from .words import ByteHashes, mix, pieces, text_buffers

LENGTH = 400
#: Documents with contexts or spans to look up are sent to all tasks up to this number, and joined by shuffling beyond it.
MOST_BROADCAST = 500_000
#: Bytes of contexts whose suffixes are sorted together.
SORTED_BYTES = 1 << 20
#: Bytes of the first anchor strings.
GRAM = 32
#: Different contexts of one anchor string whose suffixes are sorted together; more are split by longer strings.
MOST_CONTEXTS = 512


def _keyed(docs: DataFrame) -> DataFrame:
    """doc_id, text and ``row``, which tells apart all rows but equal ones."""
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))


def _anchors(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """group and context (both hashed), row, and the first and last window start of every anchor.

    ``texts`` are parts of documents: group, row, first (the place in the
    document) and bytes.  Anchors of different groups stay apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, rows, places = (batch[x].to_numpy() for x in ("group", "row", "first"))
            for row, end, data, bounds in pieces(batch["bytes"]):
                hashes = ByteHashes(data)
                found = find_anchors(data, bounds, length, gram, hashes)
                of = found.text + row
                group = mix(found.gram ^ groups[of].view(np.uint64))
                context = mix(hashes.of(found.first, found.last + length) + (found.position - found.first).astype(np.uint64))
                moved = places[of] - bounds[found.text]
                columns = [group.view(np.int64), context.view(np.int64), rows[of], found.first + moved, found.last + moved]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["group", "context", "row", "first", "last"])

    return texts.mapInArrow(run, "group long, context long, row long, first long, last long")


def _related(contexts: DataFrame) -> DataFrame:
    """One copy of each context whose anchor string has others, and whether they are too many to sort together (``common``)."""
    several = contexts.groupBy("group").agg(F.count("*").alias("_different")).where("_different > 1")
    return contexts.join(several, "group").select("group", "one.*", (F.col("_different") > MOST_CONTEXTS).alias("common"))


def _by_row(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    few = rows.count() <= MOST_BROADCAST
    return _keyed(docs).join(F.broadcast(rows) if few else rows, "row", how)


def _cut_contexts(spark: SparkSession, docs: DataFrame, contexts: DataFrame, length: int) -> DataFrame:
    """The contexts with their bytes."""
    kinds = pa.schema([("group", pa.int64()), ("row", pa.int64()), ("first", pa.int64()), ("bytes", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for text, row, parts in zip(batch["text"], batch["row"].to_pylist(), batch["parts"]):
                data = memoryview(text.as_buffer())
                for part in parts.as_py():
                    rows.append((part["group"], row, part["first"], bytes(data[part["first"] : part["last"] + length])))
                if len(rows) > 4096:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kinds)], schema=kinds)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kinds)], schema=kinds)

    parts = contexts.groupBy("row").agg(F.collect_list(F.struct("group", "first", "last")).alias("parts"))
    parts = materialize(spark, parts, "parts")
    return _by_row(docs, parts, "inner").select("row", "text", "parts").mapInArrow(run, "group long, row long, first long, bytes binary")


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of true flags start and end."""
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _sort_contexts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated spans of the contexts, which arrive in the order of their groups."""

    def find(held: pa.Table) -> pa.RecordBatch:
        data, bounds = text_buffers(held["bytes"])
        wanted = np.diff(bounds) - length + 1
        flags = repeated_strings(data, bounds, wanted, length)
        # One place between texts keeps their runs apart.
        spaced = np.zeros(len(flags) + held.num_rows, bool)
        spaced[np.arange(len(flags)) + np.repeat(np.arange(held.num_rows), wanted)] = flags
        a, b = _runs(spaced)
        text_start = np.cumsum(wanted + 1) - wanted - 1
        text = np.searchsorted(text_start, a, "right") - 1
        start = held["first"].to_numpy()[text] + a - text_start[text]
        columns = [held["row"].to_numpy()[text], start, start + (b - a) - 1 + length]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "start", "end"])

    held, size = [], 0
    for batch in batches:
        groups = batch["group"].to_numpy()
        while batch.num_rows:
            if size > SORTED_BYTES:
                # Contexts of one group stay together.
                same = int(np.searchsorted(groups, held[-1]["group"][-1].as_py(), "right"))
                if same < len(groups):
                    if same:
                        held.append(batch.slice(0, same))
                    yield find(pa.Table.from_batches(held))
                    held, size = [], 0
                    batch, groups = batch.slice(same), groups[same:]
                    continue
            part = min(batch.num_rows, 512)
            held.append(batch.slice(0, part))
            size += held[-1].nbytes
            batch, groups = batch.slice(part), groups[part:]
    if held:
        yield find(pa.Table.from_batches(held))


def repeated_spans(spark: SparkSession, docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """row (see ``_keyed``) and ``spans``, the (start, end) byte ranges covered by strings of ``length`` bytes that also start elsewhere.

    Elsewhere can be in the same document.  Spans may overlap; documents
    without any are left out.  Null texts count as empty.
    """
    texts = _keyed(docs).select(F.lit(0).cast("long").alias("group"), "row", F.lit(0).cast("long").alias("first"), F.col("text").alias("bytes"))
    gram, spans, related = min(GRAM, length), [], []
    while True:
        anchors = materialize(spark, _anchors(texts, length, gram), "anchors")
        contexts = anchors.groupBy("group", "context").agg(F.count("*").alias("n"), F.min(F.struct("row", "first", "last")).alias("one"))
        contexts = materialize(spark, contexts, "contexts")
        twice = contexts.where("n > 1").select("group", "context")
        spans.append(anchors.join(twice, ["group", "context"]).select("row", F.col("first").alias("start"), (F.col("last") + length).alias("end")))
        found = materialize(spark, _related(contexts), "related")
        related.append(found.where("not common"))
        common = found.where("common")
        # Anchor strings as long as the windows leave nothing to compare.
        if gram == length or common.isEmpty():
            break
        texts = _cut_contexts(spark, docs, common, length)
        gram += -(-3 * (length - gram) // 4)

    cut = _cut_contexts(spark, docs, reduce(DataFrame.union, related), length)
    found = cut.repartition("group").sortWithinPartitions("group").mapInArrow(lambda b: _sort_contexts(b, length), "row long, start long, end long")
    return reduce(DataFrame.union, spans, found).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping and touching spans of each document as one."""
    for batch in batches:
        merged = []
        for spans in batch["spans"]:
            start, end = (spans.values.field(k).to_numpy() for k in (0, 1))
            order = np.argsort(start)
            start, end = start[order], np.maximum.accumulate(end[order])
            new = np.append(True, start[1:] > end[:-1])
            merged.append(np.stack([start[new], end[np.append(new[1:], True)]], axis=1).ravel())
        yield pa.RecordBatch.from_pydict({"row": batch["row"], "cuts": pa.array(merged, pa.list_(pa.int64()))})


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document's bytes without the repeated passages: doc_id, n_bytes, ``cuts`` and ``kept``.

    ``cuts`` holds the starts and ends of the removed runs in turn.  Every row
    of ``docs`` gives one row, also those with a null or repeated doc_id; equal
    rows count as copies of each other.  Null texts count as empty, an empty
    table gives no rows, and other columns are not read.
    """
    spans = repeated_spans(spark, docs, length).mapInArrow(_merged, "row long, cuts array<long>")
    spans = materialize(spark, spans, "cuts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, size = [], []
            for text, cuts in zip(batch["text"], batch["cuts"].to_pylist()):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                edges = [0, *(cuts or []), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                size.append(len(data))
            columns = [batch["doc_id"], pa.array(size, pa.int64()), batch["cuts"], pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "cuts", "kept"])

    return _by_row(docs, spans, "left").select("doc_id", "text", "cuts").mapInArrow(run, "doc_id long, n_bytes long, cuts array<long>, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from each document because 400 bytes of it occur elsewhere, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    cuts = F.coalesce("cuts", F.array().cast("array<long>"))
    n_bytes = F.col("n_bytes")
    return remove_repeated_passages(spark, docs).select(
        "doc_id", n_bytes, (n_bytes - F.octet_length("kept")).alias("n_removed"),
        (F.size(cuts) / 2).cast("long").alias("n_spans"), F.sha2(F.col("kept"), 256).alias("kept_sha256"),
    )
