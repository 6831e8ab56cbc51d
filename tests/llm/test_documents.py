"""Corpus operators on small documents made up for the tests, against brute force."""

import hashlib
import os
import re
import tempfile
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from regionspark.llm import exact_duplicates, language, language_model, mixture, near_duplicates, nearest, packing, quality, repeated_passages, shards

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts():
    """Invented prose with copies, near copies, a shared passage, nulls, empty, short and long texts."""
    rng = np.random.default_rng(4)
    english = ["the", "of", "and", "house", "river", "walks", "green", "under", "Stone", "light"]
    german = ["der", "und", "nicht", "Straße", "über", "Haus", "geht", "schön", "Fluß", "grün"]

    def prose(words, n):
        return " ".join(rng.choice(words) + str(rng.integers(0, 40)) * int(rng.random() < 0.3) for _ in range(n))

    passage = prose(english, 120)
    texts = [prose(english if k % 3 else german, int(rng.integers(5, 200))) for k in range(60)]
    texts += [texts[1]] * 5 + [texts[1].upper()] + [texts[4].replace("the", "a", 1), texts[4] + " end"]
    texts += [prose(english, 20) + "\n" + passage + "\t" + prose(german, 15) for _ in range(6)]
    return texts + [None, None, "", " \n ", "one", "x" * 900, "Was " * 300, prose(english, 3000), "1 2 3 !!"]


def spoken(text):
    return "de" if text.count("nicht") > text.count("the") else "en"


@pytest.fixture(scope="module")
def folder(spark):
    texts = made_up_texts()
    rows = [(7 * k, t, spoken(t or ""), [None, "a", "b", "b", "b"][k % 5], None) for k, t in enumerate(texts)]
    path = tempfile.mkdtemp(prefix="corpus-test-")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(r[0], int(not (r[1] or "").startswith("Was"))) for r in rows]
    spark.createDataFrame([*labels, *labels[:3], (0, None)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def by_id(rows):
    return {r.doc_id: r for r in rows.collect()}


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_exact_duplicates(spark, folder, texts):
    found = by_id(exact_duplicates.exact_duplicates(spark, folder))
    groups = {}
    for k, t in texts.items():
        groups.setdefault(lowered(t), []).append(k)
    for k, t in texts.items():
        own = groups[lowered(t)]
        assert tuple(found[k]) == (k, max(own), len(own), k == max(own), hashlib.sha256(lowered(t).encode()).hexdigest())


def test_one_of_equal_rows_stays(spark):
    docs = spark.createDataFrame([(1, "A b", "x"), (1, "a b", "x"), (1, "a b", "x"), (None, "a b", "y"), (2, None, "x")], "doc_id long, text string, kept string")
    found = exact_duplicates.drop_exact_duplicates(docs)
    assert found.columns == docs.columns and sorted((r.doc_id, r.kept) for r in found.collect()) == [(1, "x"), (2, "x")]


def test_own_columns_pass_through_the_mix(spark):
    rows = [(k, "some words here", "ab"[k % 2], -k, "x", 7, None) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, last int, passes string, copies int, group_size int")
    found = mixture.mix_documents(spark, docs)
    assert found.columns == docs.columns and {tuple(r) for r in found.collect()} <= set(rows)
    assert found.count() > 40


def test_shards_are_balanced_and_gapless(spark, folder, texts):
    found = shards.document_shards(spark, folder).collect()
    sizes = Counter()
    for r in found:
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        sizes[r.shard] += r.size
    assert len(found) == len(texts)
    for s in sizes:
        slots = sorted(r.slot for r in found if r.shard == s)
        assert slots == list(range(len(slots)))
    longest = max(r.size for r in found)
    assert all(abs(n - sum(sizes.values()) / 16) <= 1.1 * longest for n in sizes.values())


def test_mixture_meets_targets(spark, folder, texts):
    found = mixture.mixed_documents(spark, folder).collect()
    total = sum(len(words(t)) for t in texts.values())
    targets = {r.source: (r.target, r.source_size) for r in found}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    level = max(t / w for (t, s), w in zip((targets[x] for x in ("a", "b", None)), (3, 1, 2)))
    for source, weight in (("a", 3), ("b", 1), (None, 2)):
        target, size = targets[source]
        assert target == pytest.approx(min(2 * size, level * weight))
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - target) <= max(r.size for r in own) / 2 + 1
        assert all(r.size == len(words(texts[r.doc_id])) and r.taken in (0, r.size, 2 * r.size) for r in own)


def test_equal_sources_share_what_limited_ones_leave(spark):
    sources = spark.createDataFrame([("a", 1000, 3.0), ("b", 100, 1.0), ("c", 100, 2.0), ("d", 1000, 3.0)], "source string, source_size long, weight double")
    found = {r.source: r.target for r in mixture.fill_targets(sources, 1.5, 2).collect()}
    assert found == pytest.approx({"a": 1450, "b": 200, "c": 200, "d": 1450})


def test_packing_keeps_added_tokens_whole(spark):
    texts = ["a <|endoftext|> b", "<|endoftext|>", "x  <|endoftext|><|endoftext|>\n y", "<|endoftext|"]  # made up for the test
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {p.doc_id: np.frombuffer(bytes(p.ids), "<u4").tolist() for p in packing.pack_pieces(spark, docs, os.environ["TOKENIZER_DIR"]).collect()}
    assert found == {k: [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for k, t in enumerate(texts)}
    assert found[0] == [64, 220, 50256, 275, 2]


def test_packing_round_trip(spark, folder, texts):
    pieces = packing.pack_pieces(spark, spark.read.parquet(f"{folder}/documents.parquet"), os.environ["TOKENIZER_DIR"]).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for k, t in texts.items():
        own = sorted((p for p in pieces if p.doc_id == k), key=lambda p: p.piece)
        ids = b"".join(bytes(p.ids) for p in own)
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(t, add_special_tokens=False).ids, 2]
        assert len(own) == 1 or all(p.length == 1024 for p in own[1:])
    for s in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == s), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 1024


def test_near_duplicates(spark, folder, texts):
    def shingles(t):
        own = words(lowered(t))
        return {tuple(own[k : k + 4]) for k in range(len(own) - 3)} or ({tuple(own)} if own else set())

    sets = {k: shingles(t) for k, t in texts.items()}
    root = {k: k for k in sets}
    for a, b in combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if sets[a] and 100 * common >= 85 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {k: new if r == old else r for k, r in root.items()}
    found = by_id(near_duplicates.near_duplicate_documents(spark, folder))
    assert {k: tuple(found[k]) for k in sets} == {k: (k, len(s), root[k]) for k, s in sets.items()}


def test_near_copies_with_repeated_or_missing_ids(spark, tmp_path):
    text, other = (" ".join(f"{word}{k}" for k in range(60)) for word in ("tree", "lake"))
    rows = [(1, text), (2, text + " end"), (2, other), (None, text + " stop"), (None, "short and alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"lang": F.lit("en"), "source": F.lit("a"), "n_chars": F.length("text")})
    corpus_pipeline.drop_copies(spark, docs, "").write.parquet(f"{tmp_path}/once")
    kept = [r.text for r in corpus_pipeline.drop_near_copies(spark, spark.read.parquet(f"{tmp_path}/once"), "").collect()]
    assert len(kept) == 3 and {other, "short and alone"} < set(kept)


def test_repeated_passages(spark, folder, texts):
    data = {k: t.encode() for k, t in texts.items()}
    count = Counter(d[s : s + 400] for d in data.values() for s in range(len(d) - 399))
    found = by_id(repeated_passages.documents_without_repeats(spark, folder))
    for k, d in data.items():
        gone = np.zeros(len(d), bool)
        for s in range(len(d) - 399):
            if count[d[s : s + 400]] > 1:
                gone[s : s + 400] = True
        kept = np.frombuffer(d, np.uint8)[~gone].tobytes()
        runs = int((np.diff(np.append(False, gone).astype(int)) == 1).sum())
        assert tuple(found[k]) == (k, len(d), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())


@pytest.mark.parametrize("common", [60, 250, 390])
def test_contexts_of_a_common_line_are_split(spark, monkeypatch, common):
    rng = np.random.default_rng(8)
    noise = lambda n: "".join(map(chr, rng.integers(97, 123, n)))
    line = ("All rights reserved. " * 30)[:common]
    shared = noise(190) + line + noise(190)
    texts = [noise(500) + (shared if k % 20 == 3 else line) + noise(500) for k in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(repeated_passages, "MOST_CONTEXTS", 8)
    sorted_groups, cut = [], repeated_passages._cut_contexts

    def watched(spark, docs, contexts, length):
        sorted_groups[:] = [r["count"] for r in contexts.groupBy("group").count().collect()]
        return cut(spark, docs, contexts, length)

    monkeypatch.setattr(repeated_passages, "_cut_contexts", watched)
    count = Counter(t[s : s + 400] for t in texts for s in range(len(t) - 399))
    spans = repeated_passages.repeated_spans(spark, docs).join(repeated_passages._keyed(docs), "row")
    found = {r.doc_id: {s for a, b in r.spans for s in range(a, b - 399)} for r in spans.collect()}
    assert found == {k: own for k, t in enumerate(texts) if (own := {s for s in range(len(t) - 399) if count[t[s : s + 400]] > 1})}
    assert len(found) == 6 and max(sorted_groups, default=0) <= 8


def test_passages_with_repeated_or_missing_ids(spark):
    rng = np.random.default_rng(9)
    noise = lambda n: "".join(map(chr, rng.integers(97, 123, n)))
    passage = noise(450)
    long = noise(3_000_000)
    rows = [(1, noise(90) + passage), (1, "short text"), (None, passage + noise(70)), (None, None), (2, long), (3, long[2_000_000:2_000_500])]
    docs = spark.createDataFrame([(*r, "x", 5) for r in rows], "doc_id long, text string, row string, first int")
    found = sorted((r.doc_id or 0, r.n_bytes, r.cuts or []) for r in repeated_passages.remove_repeated_passages(spark, docs).collect())
    assert found == [(0, 0, []), (0, 520, [0, 450]), (1, 10, []), (1, 540, [90, 540]), (2, 3_000_000, [2_000_000, 2_000_500]), (3, 500, [0, 500])]


def test_likelihoods(spark, folder, texts):
    tokens = {k: [*words(lowered(t)), None] for k, t in texts.items()}
    counts = Counter(w for k, own in tokens.items() if zlib.crc32(str(k).encode()) % 7 != 2 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    for r in language_model.document_likelihoods(spark, folder).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
        assert r.score < 0


def test_likelihoods_of_repeated_and_missing_ids(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TABLE_WORDS", 2)  # so that most words are joined with their counts
    rows = [(1, "a b c d"), (1, "a b"), (1, None), (None, "b c a e"), (None, "A")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, token int, _row string")
    found = sorted((r.doc_id or 0, r.n_tokens, r.n_known, round(r.base_score, 9)) for r in language_model.score_documents(spark, docs, F.lit(True)).collect())
    counts = Counter(w for _, t in rows for w in [*words(lowered(t or "")), None])
    total = sum(counts.values()) + len(counts) + 1
    want = [[*words(lowered(t or "")), None] for _, t in rows]
    assert found == sorted((k or 0, len(own), len(own), round(sum(log10((counts[w] + 1) / total) for w in own), 9)) for (k, _), own in zip(rows, want))


def test_quality_of_unseen_documents(spark):
    # Made-up prose of two kinds, which share half of their words.
    rng = np.random.default_rng(8)
    kinds = [[f"junk{k}" for k in range(60)] + [f"both{k}" for k in range(60)], [f"good{k}" for k in range(60)] + [f"both{k}" for k in range(60)]]
    rows = [(k, " ".join(rng.choice(kinds[k % 2], 40))) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(300)], "doc_id long, quality int")
    unseen = quality.with_scores(docs, quality.train(docs, labels)).where("doc_id >= 300").collect()
    assert len(unseen) == 100 and sum((r.score >= 0.7) == (r.doc_id % 2 == 1) for r in unseen) >= 95


def test_languages_and_quality(spark, folder, texts):
    for r in language.document_languages(spark, folder).collect():
        own = texts[r.doc_id]
        if not any(c.isalpha() for c in own):
            assert (r.lang_pred, r.score) == ("und", 0)
        elif len(words(own)) > 20 and not own.startswith("Was"):
            assert r.lang_pred == spoken(own)
    scores = quality.quality_scores(spark, folder).collect()
    assert len(scores) == len(texts) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in scores)


def test_counting_ngrams_takes_little_memory():
    """With 4 MB of words counted together, a task took 373 MB."""
    letters = np.random.default_rng(1).integers(97, 123, (600_000, 9), np.uint8)  # words made up for the test
    words = pa.array(letters.view("S9").ravel().astype(str))
    counted = pa.RecordBatch.from_arrays([words, pa.array(np.ones(len(words), np.int64))], ["word", "_0"])
    batches = (counted.slice(k, 10_000) for k in range(0, len(words), 10_000))
    tracemalloc.start()
    found = sum(int(np.sum(b["_0"].to_numpy())) for b in language._count_grams(batches, 1))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == len(words) * (5 + 6 + 7 + 8 + 9) and most < 150e6


def test_languages_do_not_depend_on_the_table_size(spark, folder, monkeypatch):
    want = by_id(language.document_languages(spark, folder))
    monkeypatch.setattr(language, "MOST_ENTRIES", 3)
    found = by_id(language.document_languages(spark, folder))
    assert {k: r.lang_pred for k, r in found.items()} == {k: r.lang_pred for k, r in want.items()}
    assert all(found[k].score == pytest.approx(r.score, abs=1e-6) for k, r in want.items())


def test_empty_tables(spark):
    path = tempfile.mkdtemp(prefix="corpus-test-")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    for job in (
        exact_duplicates.exact_duplicates, shards.document_shards, mixture.mixed_documents, packing.packed_documents, near_duplicates.near_duplicate_documents,
        repeated_passages.documents_without_repeats, language_model.document_likelihoods, language.document_languages, quality.quality_scores, nearest.embedding_neighbours,
    ):
        assert job(spark, path).count() == 0, job.__name__


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((8, 16))
    vectors = (centres[rng.integers(0, 8, 600)] + 0.3 * rng.standard_normal((600, 16))).astype(np.float32)
    vectors[100:140] = vectors[100]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest.nearest_neighbours(spark, table, table.vec_id % 20 == 0, 10).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    exact = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for q in range(0, 600, 20):
        best = [k for k in np.lexsort((np.arange(600), -exact[q].round(9))) if k != q][:10]
        hits += len(set(best) & {v for _, v in found[q]})
        assert [rank for rank, _ in sorted(found[q])] == list(range(1, 11))
    assert set(found) == set(range(0, 600, 20)) and hits >= 0.9 * 300
