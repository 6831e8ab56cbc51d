"""Fingerprints against the full shingle sets of texts made up for the tests."""

import numpy as np
import pytest

from regionspark.llm import fingerprints as fp
from regionspark.llm.words import PIECE_BYTES


def prose(rng, n):
    return " ".join("".join(rng.choice(list("abcdeé😀nrst"), rng.integers(2, 9))) for _ in range(n))


def shingles(text):
    return {text[k : k + fp.SHINGLE] for k in range(max(len(text) - fp.SHINGLE + 1, 1))} if text else set()


def estimate(a, b):
    return fp.contained(fp.sketch(a.encode()), fp.sketch(b.encode()))


@pytest.mark.parametrize("own, other", [(40, 40), (300, 300), (3000, 3000), (2000, 100_000), (100_000, 3000)])
def test_containment_is_near_the_exact_share(own, other):
    rng = np.random.default_rng(own + other)
    shared, a, b = prose(rng, min(own, other) // 2), prose(rng, own // 2), prose(rng, other // 2)
    first, second = f"{shared} {a}", f"{b} {shared}"
    exact = len(shingles(first) & shingles(second)) / len(shingles(first))
    assert estimate(first, second) == pytest.approx(exact, abs=0.25 if own < 1000 else 0.08)


def test_every_hash_below_the_limit_is_kept_and_unions_merge():
    rng = np.random.default_rng(1)
    for a, b in [(prose(rng, 3), prose(rng, 5)), (prose(rng, 30), prose(rng, 8000)), (prose(rng, 9000), prose(rng, 9000)), ("", prose(rng, 4))]:
        own = [fp.sketch(t.encode()) for t in (a, b)]
        single = np.unique([fp.sketch(s.encode())[0] for s in shingles(a) | shingles(b)])
        kept = single[: max(int((single < fp.LIMIT).sum()), fp.LEAST)]
        assert fp.merge(*own).tolist() == kept.tolist()
        assert all(fp.decode(fp.encode(h)).tolist() == h.tolist() for h in own)


def test_long_text_is_hashed_whole():
    rng = np.random.default_rng(5)
    block = prose(rng, 20_000)
    text = block * (3 * PIECE_BYTES // len(block))
    # Repeating a block adds no shingle but those across its seam.
    assert fp.sketch(text.encode()).tolist() == fp.sketch((block * 2).encode()).tolist()


def test_columns(spark):
    rows = [(1, "the same text twice", 1), (2, "the same text twice", 2), (3, None, 3), (4, "", 4), (None, "short", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    found = docs.select("doc_id", fp.fingerprint("text").alias("own")).collect()
    prints = {r.doc_id: r.own for r in found}
    assert prints[1] == prints[2] and prints[3] == prints[4] == "" and len(prints[None]) == 8
    pairs = spark.createDataFrame([(prints[1], prints[2]), (prints[1], ""), ("", prints[1]), ("", ""), (None, "")], "a string, b string")
    assert [r[0] for r in pairs.select(fp.containment("a", "b")).collect()] == [1, 0, 0, 1, None]
    assert docs.limit(0).select(fp.fingerprint("text")).count() == 0
