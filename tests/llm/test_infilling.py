"""Fill-in-the-middle texts against plain Python on documents made up for the tests."""

import hashlib
import re

import pytest

from regionspark.llm.infilling import Markers, infill, infilled_documents, restored

TEXTS = [
    None, "", "a", "word", "Two words", "1 2 3 !!", "line\nbreak\r\n\ttab", "Straße über Fluß é́ \U0001F600\U0001F601 end", "holds <M> itself",
    "<P", "ends with <", "<<S", "$1 \\2 {3} \\E", "a b c " * 60_000, "x" * 300_000, "!" * 150_000,
] + [f"Document {k} has " + "some more words, " * (k % 7) + "<S" * (k % 3) for k in range(200)]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(key, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = sha(f"1:{key}")
    one, two, keep, turn = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or keep % 100 >= 90:
        return key, len(units), "plain", None, None, sha(text), sha(text)
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if turn % 100 < 20 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return key, len(units), form, len(prefix), len(middle), sha(output), sha(text)


def test_documents_are_cut_and_restored(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(map(tuple, infilled_documents(spark, str(tmp_path)).collect()))
    assert found == [expected(k, t) for k, t in enumerate(TEXTS)]
    assert {form for _, _, form, *_ in found} == {"plain", "psm", "spm"}


def test_odd_rows_and_own_columns(spark):
    rows = [(None, "no key", 1), (3, "same id", 2), (3, "same id", 3), (3, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int").selectExpr("doc_id", "text", "n", "n as form", "n as _text")
    found = infill(docs, plain=0)
    texts = found.select(restored(found.output, found.form).alias("text")).collect()
    assert sorted(r.text for r in texts) == ["", "no key", "same id", "same id"]
    assert infill(docs.limit(0)).count() == 0


def test_markers_and_shares(spark):
    docs = spark.range(400).selectExpr("id as doc_id", "concat('text ', id) as text")
    marks = Markers("[pre]", "[suf]", "[$1]")
    found = infill(docs, plain=0, spm=100, markers=marks)
    assert {r.form for r in found.collect()} == {"spm"}
    assert found.select(restored(found.output, found.form, marks).alias("t")).distinct().count() == 400
    with pytest.raises(ValueError):
        Markers("<P>", "<S<", "<M>")
