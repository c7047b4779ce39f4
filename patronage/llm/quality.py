"""Quality of documents, learned from document labels by logistic regression.

A text becomes the words and word pairs in it, each hashed to one of a fixed
number of features.  The weights are learned document by document with
follow-the-regularised-leader updates, which keep features without lasting
evidence at exactly zero.  A score is the sparse dot product of a document's
feature shares and the weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.words import utf8
from patronage.sources import tables

#: Labelled documents that a model is learned from, and bytes of their text, about.
SAMPLE_DOCS, SAMPLE_BYTES = 20_000, 100_000_000
#: Features that words and word pairs are hashed to.
FEATURES = 1 << 18
#: Passes over the sample.
PASSES = 5

#: Runs of letters and digits are words, and so are runs of other signs; case counts.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+")
#: Stands for a word that repeats the one before it, whatever the word.
_REPEATED = crc32(b" ")


def word_features(text: bytes | None) -> np.ndarray:
    """Feature numbers of the words and word pairs of a text, in order and with repeats; none for null."""
    words = _WORD.findall(text or b"")
    hashed = np.fromiter(map(crc32, words), np.int64, len(words))
    hashed[1:][hashed[1:] == hashed[:-1]] = _REPEATED
    pairs = hashed[:-1] * 31 + hashed[1:] * 17 + 1
    return np.concatenate((hashed, pairs)) % FEATURES


class Leader:
    """Logistic regression by follow-the-regularised-leader updates, with a step size for each weight."""

    def __init__(self, features: int, step: float = 1.0, smooth: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.step, self.smooth, self.l1, self.l2 = step, smooth, l1, l2
        self.pulls = np.zeros(features)
        self.squares = np.zeros(features)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        pull = self.pulls[at]
        damping = (self.smooth + np.sqrt(self.squares[at])) / self.step + self.l2
        return -np.sign(pull) * np.maximum(np.abs(pull) - self.l1, 0) / damping

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        """Move the weights of the distinct features ``at``, which have ``values``, towards the label."""
        now = self.weights(at)
        slope = (_chance(now @ values) - label) * values
        squares = self.squares[at]
        self.squares[at] = squares + slope**2
        self.pulls[at] += slope - (np.sqrt(self.squares[at]) - np.sqrt(squares)) / self.step * now


def _chance(evidence: float) -> float:
    return 1 / (1 + float(np.exp(-np.clip(evidence, -50, 50))))


def _shares(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features with their shares, scaled to length one, and last the constant feature."""
    at, counts = np.unique(features, return_counts=True)
    values = counts / max(1.0, float(np.sqrt((counts.astype(float) ** 2).sum())))
    return np.append(at, FEATURES), np.append(values, 1.0)


@dataclass
class QualityModel:
    """One weight for each feature, and last that of the constant feature."""

    weights: np.ndarray

    def score(self, text: bytes | None) -> float:
        at, values = _shares(word_features(text))
        return _chance(self.weights[at] @ values)


def _featurizer():
    @F.arrow_udf("struct<at:array<int>,values:array<double>>")
    def featurize(texts: pa.Array) -> pa.Array:
        rows = [_shares(word_features(text)) for text in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [
                pa.array([at.astype(np.int32) for at, _ in rows], pa.list_(pa.int32())),
                pa.array([values for _, values in rows], pa.list_(pa.float64())),
            ],
            ["at", "values"],
        )

    return featurize


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weights other than zero, learned from all rows of the only partition."""
    examples = []
    for batch in batches:
        found = batch.column("found")
        for at, values, label in zip(found.field("at"), found.field("values"), batch.column("label").to_pylist()):
            examples.append((at.values.to_numpy(), values.values.to_numpy(), label))
    leader = Leader(FEATURES + 1)
    for _ in range(PASSES):
        for example in examples:
            leader.learn(*example)
    weights = leader.weights(slice(None))
    at = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], names=["at", "weight"])


def learn_quality(
    docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text", label: str = "quality"
) -> QualityModel:
    """Learn from labelled documents, chosen by a hash of the id.

    The share chosen is such that about ``SAMPLE_DOCS`` documents and
    ``SAMPLE_BYTES`` of text are expected, so one task can learn from them.
    ``labels`` has one row for each labelled id, with 1 for good; rows with a
    null id or label teach nothing.  Without labels every text scores 0.5.
    """
    labels = labels.select(F.col(doc_id).alias("__id"), F.col(label).cast("int").alias("__label")).dropna()
    count = labels.count()
    mean = docs.agg(F.avg(F.octet_length(text))).first()[0] or 0.0
    share = min(1.0, SAMPLE_DOCS / max(count, 1), SAMPLE_BYTES / max(count * mean, 1.0))
    chosen = labels.where(F.pmod(F.xxhash64("__id"), F.lit(1_000_000)) < 1_000_000 * share)
    # the sample is bounded, so its ids fit every executor and no text is moved
    sample = docs.join(F.broadcast(chosen), F.col(doc_id) == F.col("__id"))
    sample = sample.select(F.col("__label").alias("label"), F.xxhash64("__id", text).alias("turn"), _featurizer()(utf8(text)).alias("found"))
    learned = sample.repartition(1).sortWithinPartitions("turn", "label").mapInArrow(_learn, "at long, weight double")
    weights = np.zeros(FEATURES + 1)
    for at, weight in learned.collect():
        weights[at] = weight
    return QualityModel(weights)


def _scorer(model: Broadcast[QualityModel]):
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.value.score(text) for text in texts.to_pylist()], pa.float64())

    return score


def with_quality(docs: DataFrame, model: QualityModel, *, text: str = "text", output: str = "quality") -> DataFrame:
    """Add ``output``, from 0 to 1: how likely the text would be labelled good.

    Null texts and those without words get the score of a text without evidence.
    """
    return docs.withColumn(output, _scorer(docs.sparkSession.sparkContext.broadcast(model))(utf8(text)))


def held_out(doc_id: str) -> Column:
    """Documents kept from training, a quarter of all, so that accuracy can be measured on them."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Quality score of every document and the verdict at ``threshold``."""
    docs = tables.read_table(spark, root, "documents").select("doc_id", "text")
    labels = tables.read_table(spark, root, "labels").where(~held_out("doc_id"))
    return with_quality(docs, learn_quality(docs, labels), output="score").select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
