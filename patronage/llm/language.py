"""Language of documents by rank-order profiles of letter sequences.

A profile lists the most frequent sequences of up to three bytes of a language,
most frequent first.  A document's own list is compared with each profile by
how many places each sequence is out of place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.sources import tables

#: Places in a profile.
PROFILE = 300
#: Documents from which each language's profile is learned, about.
SAMPLE_DOCS = 5_000
UNKNOWN = "und"

_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
_ASCII_LETTER = re.compile(rb"[a-z]")


def _lowered(text: str) -> Column:
    return F.lower(text).cast("binary")


def sequences(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the sequences of one to three bytes; everything but letters is one space."""
    body = b" " + b" ".join(text.translate(_LETTERS).split()) + b" "
    one = np.frombuffer(body, dtype=np.uint8).astype(np.int32)
    two = (one[:-1] << 8) | one[1:]
    three = (two[:-1] << 8) | one[2:]
    # no byte is zero, so sequences of different lengths have different codes
    return np.unique(np.concatenate((one, two, three)), return_counts=True)


def _most_frequent(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sequences of a profile in order; ties go to the smaller code."""
    return codes[np.lexsort((codes, -counts))[:PROFILE]]


def has_letter(text: bytes | None) -> bool:
    return bool(text) and (bool(_ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode())))


@dataclass
class LanguageProfiles:
    """Places of all profiled sequences in each language; ``PROFILE`` where it lacks one."""

    languages: list[str]
    codes: np.ndarray
    places: np.ndarray

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """The nearest language and the nearness, 1 for a text with the same profile."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        own = _most_frequent(*sequences(text))
        at = np.minimum(np.searchsorted(self.codes, own), len(self.codes) - 1)
        known = self.codes[at] == own
        out_of_place = np.abs(self.places[at[known]] - np.flatnonzero(known)[:, None]).sum(axis=0)
        distance = (out_of_place + (~known).sum() * PROFILE) / (len(own) * PROFILE)
        best = int(np.argmin(distance))
        return self.languages[best], float(max(0.0, 1 - distance[best]))


def _count_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequences counted for each language within the batch."""
    for batch in batches:
        texts: dict[str, list[bytes]] = {}
        for language, text in zip(batch.column("language").to_pylist(), batch.column("body").to_pylist()):
            if has_letter(text):
                texts.setdefault(language, []).append(text)
        for language, own in texts.items():
            codes, counts = sequences(b" ".join(own))
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(codes)), pa.array(codes), pa.array(counts.astype(np.int64))],
                names=["language", "code", "count"],
            )


def learn_languages(docs: DataFrame, *, text: str = "text", language: str = "lang", key: str = "doc_id") -> LanguageProfiles:
    """Learn a profile of each language from about ``SAMPLE_DOCS`` of its documents, chosen by a hash of ``key``.

    Documents without a language, text or letter teach nothing.
    """
    named = docs.select(
        F.col(language).alias("language"), _lowered(text).alias("body"), F.xxhash64(key).alias("draw")
    ).where(F.col("language").isNotNull())
    sizes = named.groupBy("language").count()
    drawn = F.pmod("draw", F.lit(1_000_000)) < F.lit(1_000_000 * SAMPLE_DOCS) / F.col("count")
    # one row for each language, so that no text is moved to draw the sample
    counted = named.join(F.broadcast(sizes), "language").where(drawn).select("language", "body")
    counted = counted.mapInArrow(_count_sequences, "language string, code int, count long")
    counted = counted.groupBy("language", "code").agg(F.sum("count").alias("count"))
    order = Window.partitionBy("language").orderBy(F.desc("count"), "code")
    places = counted.withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < PROFILE).collect()
    languages = sorted({r.language for r in places})
    codes = np.unique(np.array([r.code for r in places], dtype=np.int32))
    table = np.full((len(codes), len(languages)), PROFILE, dtype=np.int32)
    for r in places:
        table[np.searchsorted(codes, r.code), languages.index(r.language)] = r.place
    return LanguageProfiles(languages, codes, table)


def _predictor(profiles: Broadcast[LanguageProfiles]):
    @F.arrow_udf("struct<language:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [profiles.value.predict(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            ["language", "score"],
        )

    return predict.asNondeterministic()


def with_language(
    docs: DataFrame, profiles: LanguageProfiles, *, text: str = "text", output: str = "predicted_language"
) -> DataFrame:
    """Add the struct ``output``: ``language``, one of those learned, and ``score`` from 0 to 1.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    everything if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)
    return docs.withColumn(output, _predictor(shared)(_lowered(text)))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from training."""
    docs = tables.read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    found = with_language(docs.select("doc_id", "text"), learn_languages(docs.where(~held_out)))
    found = found.select("doc_id", "predicted_language")
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("predicted_language.language").alias("lang_pred"),
        F.col("predicted_language.score").alias("score"),
    )
