"""Toxicity of documents, learned from document labels but placed in sentences.

A toxic document has at least one toxic sentence, though nobody marked which.
Each sentence gets a probability from the word beginnings in it, and a document
is toxic unless all its sentences are clean (noisy-or).  Training moves the
sentence weights until the documents' probabilities fit their labels.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.words import utf8
from patronage.sources import tables

#: Labelled documents that a model is learned from, about.
SAMPLE_DOCS = 20_000
#: Word beginnings that a model may weigh.
FEATURES = 4_096
#: Lengths in bytes of the beginnings, counting the end of the word as one.
_LENGTHS = range(4, 9)
#: Deviations by which a beginning's share of toxic documents must exceed the usual one.
_MIN_DEVIATIONS = 5.0
_REMEMBERED = 500_000

_SENTENCES = bytes(
    10 if b in b".!?\n" else ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32
    for b in range(256)
)


def _beginnings(word: bytes) -> set[bytes]:
    ended = word + b" "
    return {ended[:n] for n in _LENGTHS} if len(ended) > _LENGTHS[0] else {ended}


@dataclass
class ToxicityModel:
    """Weights of word beginnings, and the chance of a toxic label without any evidence."""

    weights: dict[bytes, float] = field(default_factory=dict)
    bias: float = 0.0
    leak: float = 0.0

    def sentences(self, text: bytes | None, known: dict[bytes, float]) -> list[tuple[int, int, float]]:
        """Start, end and probability of each sentence that has a weighted word."""
        found, start = [], 0
        for sentence in (text or b"").translate(_SENTENCES).split(b"\n"):
            end = start + len(sentence)
            evidence = sum(map(known.__getitem__, sentence.split()))
            if evidence:
                found.append((start, end, 1 / (1 + float(np.exp(-np.clip(evidence + self.bias, -50, 50))))))
            start = end + 1
        return found


class _WordWeights(dict):
    """Sum of the weights of each word's beginnings, worked out when first asked for."""

    def __init__(self, weights: dict[bytes, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = weight = sum(self.weights.get(b, 0.0) for b in _beginnings(word))
        return weight


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents, and toxic ones, that have each word beginning, summed within the batch."""
    for batch in batches:
        docs: Counter[bytes] = Counter()
        toxic: Counter[bytes] = Counter()
        for text, label in zip(batch.column("body").to_pylist(), batch.column("label").to_pylist()):
            words = set((text or b"").translate(_SENTENCES).split())
            parts = set().union(*map(_beginnings, words))
            docs.update(parts)
            if label:
                toxic.update(parts)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(list(docs), pa.binary()),
                pa.array(list(docs.values()), pa.int64()),
                pa.array([toxic[p] for p in docs], pa.int64()),
            ],
            names=["part", "docs", "toxic"],
        )


def _bags(features: Broadcast[dict[bytes, int]]):
    """For each text the numbers of the features in each sentence that has any."""

    @F.arrow_udf("array<array<int>>")
    def bags(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            sentences = []
            for sentence in (text or b"").translate(_SENTENCES).split(b"\n"):
                parts = [p for w in sentence.split() for p in _beginnings(w)]
                if bag := [features.value[p] for p in parts if p in features.value]:
                    sentences.append(bag)
            out.append(sentences)
        return pa.array(out, pa.list_(pa.list_(pa.int32())))

    return bags


def _fit(bags: list[list[list[int]]], labels: np.ndarray, features: int, steps: int = 400) -> tuple[np.ndarray, float, float]:
    """Weights, bias and leak that make the noisy-or of the sentences fit the labels (Adam, small L2)."""
    sentence_doc = np.array([d for d, doc in enumerate(bags) for _ in doc], dtype=np.int64)
    flat = [bag for doc in bags for bag in doc]
    part = np.array([p for bag in flat for p in bag], dtype=np.int64)
    part_sentence = np.repeat(np.arange(len(flat)), [len(bag) for bag in flat])
    bare = np.bincount(sentence_doc, minlength=len(bags)) == 0
    leak = (labels[bare].sum() + 0.5) / (bare.sum() + 10)
    theta = np.zeros(features + 1)
    theta[-1] = -2.0
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = theta[-1] + np.bincount(part_sentence, theta[part], len(flat))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = (1 - leak) * np.exp(np.bincount(sentence_doc, np.log1p(-np.minimum(p, 1 - 1e-9)), len(bags)))
        pull = np.where(labels > 0, -clean / np.maximum(1 - clean, 1e-9), 1.0)
        slope = p * pull[sentence_doc]
        grad = np.append(np.bincount(part, slope[part_sentence], features), slope.sum()) / len(bags)
        grad[:-1] += 1e-5 * theta[:-1]
        first = 0.9 * first + 0.1 * grad
        second = 0.999 * second + 0.001 * grad**2
        theta -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1]), float(leak)


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text", label: str = "toxic"
) -> ToxicityModel:
    """Learn from labelled documents, about ``SAMPLE_DOCS`` of them chosen by a hash of the id.

    ``labels`` has one row for each labelled id; rows with a null id or label
    teach nothing.  Without toxic examples every text scores the same.
    """
    spark = docs.sparkSession
    labels = labels.select(F.col(doc_id).alias("__id"), F.col(label).cast("int").alias("__label")).dropna()
    total = labels.count()
    share = F.pmod(F.xxhash64("__id"), F.lit(1_000_000)) < 1_000_000 * min(1.0, SAMPLE_DOCS / max(total, 1))
    # the sample is bounded, so its ids fit every executor and no text is moved
    sample = docs.join(F.broadcast(labels.where(share)), F.col(doc_id) == F.col("__id"))
    sample = sample.select(F.col("__label").alias("label"), utf8(text).alias("body")).checkpoint()
    rows, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not toxic or toxic == rows:
        return ToxicityModel(leak=toxic / max(rows, 1))
    rate = toxic / rows
    parts = sample.mapInArrow(_count_beginnings, "part binary, docs long, toxic long")
    parts = parts.groupBy("part").agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
    excess = (F.col("toxic") - rate * F.col("docs")) / F.sqrt(rate * (1 - rate) * F.col("docs"))
    chosen = parts.where((excess >= _MIN_DEVIATIONS) & (F.col("toxic") >= 5)).orderBy(excess.desc(), "part").limit(FEATURES)
    features = {bytes(r.part): i for i, r in enumerate(chosen.select("part").collect())}
    found = sample.select("label", _bags(spark.sparkContext.broadcast(features))("body").alias("bags")).collect()
    weights, bias, leak = _fit([r.bags for r in found], np.array([r.label for r in found]), len(features))
    return ToxicityModel(dict(zip(features, weights.tolist())), bias, leak)


def _scorer(model: Broadcast[ToxicityModel], min_sentence: float):
    @F.arrow_udf("struct<score:double,sentences:array<string>>")
    def score(texts: pa.Array) -> pa.Array:
        known = _WordWeights(model.value.weights)
        scores, worst = [], []
        for text in texts.to_pylist():
            sentences = model.value.sentences(text, known)
            clean = 1 - model.value.leak
            for _, _, p in sentences:
                clean *= 1 - p
            scores.append(1 - clean)
            worst.append([text[a:b].decode().strip() for a, b, p in sentences if p >= min_sentence])
        return pa.StructArray.from_arrays(
            [pa.array(scores, pa.float64()), pa.array(worst, pa.list_(pa.string()))], ["score", "sentences"]
        )

    return score.asNondeterministic()


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text", min_sentence: float = 0.3, output: str = "toxicity"
) -> DataFrame:
    """Add the struct ``output``: ``score`` from 0 to 1, and ``sentences``, those with ``min_sentence`` or more.

    Null and empty texts have no sentences and get the score of a text without evidence.
    """
    return docs.withColumn(output, _scorer(docs.sparkSession.sparkContext.broadcast(model), min_sentence)(utf8(text)))


def held_out(doc_id: str) -> Column:
    """Documents kept from training, a quarter of all, so that accuracy can be measured on them."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model that the reports use, learned from labels of documents that are not held out."""
    return learn_toxicity(docs, labels.where(~held_out("doc_id")))


def document_toxicity(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity score of every document and the verdict at ``threshold``."""
    docs = tables.read_table(spark, root, "documents").select("doc_id", "text")
    model = document_toxicity_model(docs, tables.read_table(spark, root, "labels"))
    scored = with_toxicity(docs, model).select("doc_id", F.col("toxicity.score").alias("score"))
    return scored.select(
        "doc_id",
        F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
