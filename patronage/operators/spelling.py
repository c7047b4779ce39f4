"""Texts that differ by few typing errors, found without comparing all with all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most characters that may be inserted, deleted or replaced.
MAX_EDITS = 2
_PARTS = MAX_EDITS + 1


def _part(text: Column, length: Column, part: int, shift: int = 0) -> Column:
    """Piece ``part`` of a text of ``length`` characters cut into equal parts, or what lies ``shift`` further on."""
    start, end = F.floor(length * part / _PARTS), F.floor(length * (part + 1) / _PARTS)
    piece = F.substring(text, (start + shift + 1).cast("int"), (end - start).cast("int"))
    # a piece can't start before the text
    return F.when(start + shift >= 0, F.xxhash64(length.cast("int"), F.lit(part), piece))


def similar_pairs(texts: DataFrame, text: str = "text") -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct values of ``text`` with an edit ``distance`` of 1 or 2.

    Of three parts of the shorter text, two edits leave at least one intact,
    and it can't have moved far.  So texts are joined on their parts, and only
    those that share one are compared in full.
    """
    names = texts.select(F.col(text).alias("name"), F.char_length(text).alias("length"))
    parts = F.array(*(_part(F.col("name"), F.col("length"), i) for i in range(_PARTS)))
    pieces = []
    for longer in range(MAX_EDITS + 1):
        # edits before the part move it, and edits after it must make up for the rest of the lengths' difference
        for shift in range(-((MAX_EDITS - longer) // 2), (MAX_EDITS + longer) // 2 + 1):
            pieces += [F.when(F.col("length") >= longer, _part(F.col("name"), F.col("length") - longer, i, shift)) for i in range(_PARTS)]
    short = names.select(F.col("name").alias("short"), F.explode(parts).alias("part"))
    long = names.select(F.col("name").alias("long"), F.explode(F.array_distinct(F.array_compact(F.array(*pieces)))).alias("part"))
    met = short.join(long, "part").where(F.col("short") != F.col("long"))
    near = met.withColumn("distance", F.levenshtein("short", "long", MAX_EDITS)).where("distance > 0")
    return near.select(F.least("short", "long").alias("a"), F.greatest("short", "long").alias("b"), "distance").distinct()
