"""Fill-in-the-middle training texts: a document with its middle moved to the end.

A text is a sequence of units, by default words of letters and single other
characters.  Two hashed positions cut it into prefix, middle and suffix.  The
cut is made by one regular expression per row that counts units: possessive
groups of a and b - a units capture prefix and middle, and what is left is the
suffix.  Possessive counting never backtracks, so texts of any length are cut in
one pass and constant stack.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import whole

UNIT = "[A-Za-z]+|[^A-Za-z]"


@dataclass(frozen=True)
class Markers:
    """Strings that mark the parts.  Texts that hold one are left as they are."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        for mark in self.all:
            # Otherwise the end of a text and the marker after it could spell a marker too early.
            if not mark or any(mark[0] in other[1:] for other in self.all):
                raise ValueError(f"marker {mark!r} must start with a character that no marker holds further on")

    @property
    def all(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle

    @property
    def pattern(self) -> str:
        return "|".join(rf"\Q{mark}\E" for mark in self.all)


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2 ** 32 that depend on the seed and the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), whole(key.cast("string"))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def infill(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, plain: int = 10, spm: int = 20, markers: Markers = Markers()) -> DataFrame:
    """Every row's key with ``n`` units, ``form``, ``prefix``, ``middle``, ``suffix`` and ``output``.

    ``plain`` percent of the texts stay as they are, as do empty ones and those
    that hold a marker; their parts are null.  Of the others ``spm`` percent put
    the suffix first, the rest the prefix.  Only key and text are read, so other
    columns may have any names.  A null text counts as empty and a null key as
    an empty one; rows that repeat a key are cut by the same draws.
    """
    rows = docs.select(F.col(key), whole(F.col(text)).alias("_text"))
    rows = rows.withColumns({"n": F.regexp_count("_text", F.lit(UNIT)).cast("long"), "_draws": F.array(*draws(F.col(key), seed))})
    one, two, keep, turn = (F.col("_draws")[k] for k in range(4))
    stays = (F.col("_text") == "") | F.col("_text").rlike(markers.pattern) | (keep % 100 >= 100 - plain)
    rows = rows.select(
        key, "_text", "n",
        F.when(stays, "plain").when(turn % 100 < spm, "spm").otherwise("psm").alias("form"),
        F.least(one % (F.col("n") + 1), two % (F.col("n") + 1)).alias("_a"),
        F.greatest(one % (F.col("n") + 1), two % (F.col("n") + 1)).alias("_b"),
    )
    pattern = F.format_string(rf"(?s)\A((?:{UNIT}){{%d}}+)((?:{UNIT}){{%d}}+)(.*)\z", "_a", F.col("_b") - F.col("_a"))
    between = "".join(f"\\{character}" for character in markers.middle)  # no character has a meaning of its own
    captured = F.regexp_replace("_text", pattern, F.lit(f"$1{between}$2{between}$3"))
    rows = rows.withColumn("_parts", F.when(F.col("form") != "plain", F.split(captured, rf"\Q{markers.middle}\E")))
    prefix, middle, suffix = (F.col("_parts")[k] for k in range(3))
    output = (
        F.when(F.col("form") == "plain", F.col("_text"))
        .when(F.col("form") == "spm", F.concat(F.lit(markers.suffix), suffix, F.lit(markers.prefix), prefix, F.lit(markers.middle), middle))
        .otherwise(F.concat(F.lit(markers.prefix), prefix, F.lit(markers.suffix), suffix, F.lit(markers.middle), middle))
    )
    return rows.select(key, "n", "form", prefix.alias("prefix"), middle.alias("middle"), suffix.alias("suffix"), output.alias("output"))


def restored(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that an output of :func:`infill` was made from."""
    parts = F.split(output, markers.pattern)  # the first part, before the first marker, is empty
    return F.when(form == "plain", output).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.concat(parts[1], parts[3], parts[2]))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut, with digests of the output and of the text rebuilt from it."""
    rows = infill(spark.read.parquet(f"{folder}/documents.parquet"))
    return rows.select(
        "doc_id", "n", "form",
        F.length("prefix").cast("long").alias("prefix_chars"),
        F.length("middle").cast("long").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
