"""Nearest neighbours by inner product, searched along shifted Hilbert curves.

Each of several curves orders the vectors by another random projection to a few
dimensions.  A curve is cut into ranges of about equal size; a query is compared
exactly with the vectors in its own range and the two beside it, and the best of
all curves are merged.  Vectors are searched in bands of similar length.  Those
of a band are first given one more component that makes them equally long, so
that a large inner product means a small distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from regionspark.store import materialize

from .hilbert import hilbert_keys

#: Curves, ranges in each, and the projection: dimensions, bits for each, and its seed.
CURVES = 12
RANGES = 20
#: A band of up to so many vectors is one range, so a query is compared with all of them.
WHOLE_BAND = 2000
DIMENSIONS, BITS, SEED = 4, 8, 11
#: Vectors compared in one task; a range with more is dealt out to several.
MOST_ROWS = 20_000


def usable(vector: Column) -> Column:
    """Whether the vector is there, finite in every component and not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)


def _on_curves(batches: Iterator[pa.RecordBatch], longest: dict[int, float]) -> Iterator[pa.RecordBatch]:
    """curve, band, key, vec_id, embedding and is_query: every vector's place on every curve, by the greatest length in its band."""
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = _matrix(batch["embedding"])
        length = np.linalg.norm(rows, axis=1)
        query = batch["is_query"].to_numpy(zero_copy_only=False)
        # A query points in its own direction; a vector shorter than its band's longest has the rest in the new component.
        scale = np.where(query, length, [longest[band] for band in batch["band"].to_pylist()])
        added = np.sqrt(np.maximum(1 - (length / scale) ** 2, 0))
        unit = np.column_stack([rows / scale[:, None], added])
        rng = np.random.default_rng(SEED)
        for curve in range(CURVES):
            turn = np.linalg.qr(rng.standard_normal((unit.shape[1], unit.shape[1])))[0][:, :DIMENSIONS]
            shift = rng.random(turn.shape[1])
            # Most components of a random projection are within three standard deviations.
            spread = (unit @ turn) * np.sqrt(unit.shape[1]) / 6 + 0.5 + (shift - 0.5) / 8
            cells = np.clip(spread * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)
            columns = [pa.array(np.full(len(rows), curve, np.int32)), batch["band"], pa.array(hilbert_keys(cells, BITS)), batch["vec_id"], batch["embedding"], batch["is_query"]]
            yield pa.RecordBatch.from_arrays(columns, ["curve", "band", "key", "vec_id", "embedding", "is_query"])


def _nearest_in_group(group: pa.Table, k: int) -> pa.Table:
    """The k best vectors of the group for each query in it, ties to the smaller id."""
    query = group["is_query"].to_numpy()
    ids, rows = group["vec_id"].to_numpy(), _matrix(group["embedding"])
    asked, wanted, known, vectors = ids[query], rows[query], ids[~query], rows[~query]
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for a in range(0, len(asked) if len(known) else 0, 256):
        products = wanted[a : a + 256] @ vectors.T
        products[asked[a : a + 256, None] == known[None, :]] = -np.inf
        least = np.partition(products, max(len(known) - k, 0), axis=1)[:, max(len(known) - k, 0)]
        for row, line in enumerate(products):
            close = np.flatnonzero((line >= least[row] - 1e-9 * max(abs(least[row]), 1)) & (line > -np.inf))
            # Summed in one order for all, so that equal vectors have equal scores.
            scores = (vectors[close] * wanted[a + row]).sum(axis=1)
            best = np.lexsort((known[close], -scores))[:k]
            found.append((np.full(len(best), asked[a + row]), known[close][best], scores[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest_neighbours(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: for each query the ``k`` nearest other vectors found.

    ``vectors`` has a unique vec_id and an embedding, all of one dimension.
    Vectors that are null, zero or not finite take no part, and an empty table
    gives an empty result.  Other columns are not read.
    """
    rows = vectors.where(usable(F.col("embedding"))).select("vec_id", "embedding", is_query.alias("is_query"))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    # Lengths in a band differ by a factor of two at most; equal ones near 1 share a band.
    rows = rows.withColumn("band", F.floor(F.log2(norm) + 0.5).cast("int"))
    bands = {r.band: r for r in rows.groupBy("band").agg(F.count("*").alias("n"), F.max(norm).alias("longest")).collect()}
    n, longest = sum(r.n for r in bands.values()), {band: r.longest for band, r in bands.items()}
    both = rows.withColumn("is_query", F.lit(False)).union(rows.where("is_query"))
    placed = both.mapInArrow(lambda b: _on_curves(b, longest), "curve int, band int, key long, vec_id long, embedding array<float>, is_query boolean")
    placed = materialize(spark, placed, "curves")

    inner = F.array_distinct(F.percentile_approx("key", [i / RANGES for i in range(1, RANGES)], 10_000))
    cuts = placed.where("not is_query").groupBy("curve", "band").agg(F.when(F.count("*") > WHOLE_BAND, inner).otherwise(F.array().cast("array<long>")).alias("cuts"))
    place = F.size(F.filter("cuts", lambda cut: cut <= F.col("key")))
    known = placed.where("not is_query").join(F.broadcast(cuts), ["curve", "band"]).withColumn("range", place)
    asked = placed.where("is_query").drop("band").join(F.broadcast(cuts), "curve").withColumn("range", place)  # a query looks into every band
    parts = max(1, -(-n // (RANGES * MOST_ROWS)))
    known = known.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
    asked = asked.withColumn("range", F.explode(F.sequence(F.greatest(F.col("range") - 1, F.lit(0)), F.least(F.col("range") + 1, F.size("cuts")))))
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    grouped = known.unionByName(asked).select("curve", "band", "range", "part", "vec_id", "embedding", "is_query").groupBy("curve", "band", "range", "part")
    found = grouped.applyInArrow(lambda group: _nearest_in_group(group, k), "query_id long, vec_id long, score double").distinct()
    ranked = found.withColumn("rank", F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(spark, vectors, F.col("vec_id") % 20 == 0, 20)
