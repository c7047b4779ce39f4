"""Removing lines that many documents repeat.

Every long line is hashed to 128 bits and counted once for each document that
has it.  The repeated lines become an index of compact arrays behind a minimal
perfect hash, built shard by shard in tasks.  Documents then look their own
lines up in the arrays, so no line is joined with any document.  Tasks hold a
small index whole; the digests of the lines travel to the shards of a large one.
"""

from __future__ import annotations

import math
import pickle

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.hashing import PerfectHash
from patronage.llm.words import utf8
from patronage.sources import tables

#: Lines in one shard of the index, which takes about 25 bytes for each.
SHARD_LINES = 1_000_000
#: Shards up to which every task holds the whole index.
SHARDS_AT_ONCE = 8
#: Lines that one task looks up in a shard, about; shards with more are copied to several tasks.
LOOKED_UP = 4_000_000

_BLANK = b" \t\n\r\x0b\x0c"
_NO_ID = -(2**63)


def _long_keys(body: bytes | None, min_chars: int) -> tuple[list[bytes], dict[int, bytes]]:
    """The lines of a text, and the digests of those of ``min_chars`` characters by their number.

    A line is compared without white space at its ends and with A-Z lower-cased.
    """
    lines = (body or b"").split(b"\n")
    digests = {}
    for i, line in enumerate(lines):
        if len(line) >= min_chars:
            key = line.strip(_BLANK).lower()
            if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                digests[i] = xxhash.xxh3_128_digest(key)
    return lines, digests


def _halves(digests: list[bytes]) -> np.ndarray:
    """128-bit digests as rows of two 64-bit numbers."""
    return np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 2)


def repeated_lines(docs: DataFrame, doc_id: str, text: str, min_chars: int, min_docs: int) -> DataFrame:
    """Digest (``high``, ``low``), document count and largest id of each line in ``min_docs`` documents."""

    @F.arrow_udf("array<struct<high:long,low:long>>")
    def digests(texts: pa.Array) -> pa.Array:
        found = [list(set(_long_keys(t, min_chars)[1].values())) for t in texts.to_pylist()]
        halves = _halves([d for ds in found for d in ds]).view(np.int64)
        pairs = pa.StructArray.from_arrays([pa.array(halves[:, 0]), pa.array(halves[:, 1])], ["high", "low"])
        offsets = np.concatenate(([0], np.cumsum([len(ds) for ds in found], dtype=np.int64))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pairs)

    line = F.explode(digests.asNondeterministic()(utf8(text))).alias("line")
    seen = docs.select(F.coalesce(F.col(doc_id), F.lit(_NO_ID)).alias("id"), line).select("id", "line.*")
    counted = seen.groupBy("high", "low").agg(F.count("*").alias("docs"), F.max("id").alias("last_id"))
    return counted.where(F.col("docs") >= min_docs)


class LineIndex:
    """Arrays of fingerprints, counts and largest ids for the repeated lines of one shard."""

    def __init__(self, high: np.ndarray, low: np.ndarray, docs: np.ndarray, last_id: np.ndarray):
        self.hash = PerfectHash(high)
        order = np.argsort(self.hash.numbers(high))
        self.prints, self.docs, self.last_id = low[order], docs[order], last_id[order]

    def last_ids(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each digest is in the index, and the largest id that has the line."""
        at = self.hash.numbers(digests[:, 0])
        known = at >= 0
        known[known] = self.prints[at[known]] == digests[known, 1]
        return known, self.last_id[np.where(known, at, 0)]


def _build(lines: pd.DataFrame) -> pd.DataFrame:
    """One shard's index.  Lines that share the upper half of their digest get arrays of their own."""
    turn = lines.groupby("high").cumcount()
    parts = []
    for _, part in lines.groupby(turn):
        high, low = (part[c].to_numpy().view(np.uint64) for c in ("high", "low"))
        parts.append(LineIndex(high, low, part["docs"].to_numpy(np.int64), part["last_id"].to_numpy(np.int64)))
    return pd.DataFrame({"shard": [int(lines["shard"].iloc[0])], "index": [pickle.dumps(parts)]})


def _marker(shared: Broadcast[dict[int, list[LineIndex]]], shards: int, min_chars: int):
    """Numbers of the lines to drop from each text."""

    @F.arrow_udf("array<int>")
    def mark(ids: pa.Array, texts: pa.Array) -> pa.Array:
        places, digests = [], []
        for row, body in enumerate(texts.to_pylist()):
            for number, digest in _long_keys(body, min_chars)[1].items():
                places.append((row, number))
                digests.append(digest)
        drops: list[list[int]] = [[] for _ in texts]
        if places:
            at, halves = np.array(places), _halves(digests)
            owner = ids.to_numpy(zero_copy_only=False)[at[:, 0]]
            shard = halves[:, 1].view(np.int64) % shards
            for number, indexes in shared.value.items():
                here = np.flatnonzero(shard == number)
                for index in indexes:
                    known, last_id = index.last_ids(halves[here])
                    for row, line in at[here[known & (last_id != owner[here])]].tolist():
                        drops[row].append(line)
        return pa.array(drops, pa.list_(pa.int32()))

    return mark.asNondeterministic()


def _look_up(asked: pa.Table, index: pa.Table) -> pa.Table:
    """Those of the asked lines that are in the shard's index and stay in another document."""
    digests = np.column_stack([asked[half].to_numpy() for half in ("high", "low")]).view(np.uint64)
    owner, drop = asked["owner"].to_numpy(), np.zeros(len(asked), dtype=bool)
    for packed in index["index"].to_pylist():
        for part in pickle.loads(packed):
            known, last_id = part.last_ids(digests)
            drop |= known & (last_id != owner)
    return asked.select(["owner", "body", "line"]).filter(pa.array(drop))


def _drops_from_shards(docs: DataFrame, indexes: DataFrame, shards: int, text: str, min_chars: int) -> DataFrame:
    """Numbers of the lines to drop (``drops``) for each document (``owner``, ``body``) that loses any.

    ``docs`` has its id in ``owner`` and a hash of its text in ``body``.
    """

    @F.arrow_udf("array<struct<line:int,high:long,low:long>>")
    def digests(texts: pa.Array) -> pa.Array:
        found = [_long_keys(t, min_chars)[1] for t in texts.to_pylist()]
        halves = _halves([d for ds in found for d in ds.values()]).view(np.int64)
        lines = pa.array([number for ds in found for number in ds], pa.int32())
        rows = pa.StructArray.from_arrays([lines, *map(pa.array, halves.T)], ["line", "high", "low"])
        offsets = np.concatenate(([0], np.cumsum([len(ds) for ds in found], dtype=np.int64))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), rows)

    line = F.explode(digests.asNondeterministic()(utf8(text))).alias("asked")
    asked = docs.select("owner", "body", line).select("owner", "body", "asked.*")
    asked = asked.withColumn("shard", F.pmod("low", F.lit(shards)).cast("int")).checkpoint()
    copies = asked.groupBy("shard").agg(F.ceil(F.count("*") / LOOKED_UP).cast("int").alias("copies"))
    # one row for each shard
    copies = F.broadcast(copies.checkpoint())
    asked = asked.join(copies, "shard").withColumn("copy", F.pmod(F.xxhash64("owner", "body", "line"), "copies").cast("int"))
    held = indexes.join(copies, "shard").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    by = ["shard", "copy"]
    dropped = asked.drop("copies").groupBy(*by).cogroup(held.drop("copies").groupBy(*by)).applyInArrow(
        _look_up, "owner long, body long, line int"
    )
    return dropped.groupBy("owner", "body").agg(F.collect_set("line").alias("drops"))


def _remover():
    @F.arrow_udf("string")
    def remove(texts: pa.Array, drops: pa.Array) -> pa.Array:
        out = []
        for body, numbers in zip(texts.to_pylist(), drops.to_pylist()):
            gone = set(numbers or ())
            lines = (body or b"").split(b"\n") if gone else []
            out.append(b"\n".join(x for i, x in enumerate(lines) if i not in gone).decode() if gone else None)
        return pa.array(out, pa.string())

    return remove


def drop_repeated_lines(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    min_chars: int = 40,
    min_docs: int = 5,
    output: str = "lines",
) -> DataFrame:
    """Remove lines that ``min_docs`` or more documents share, except from the one with the largest id.

    Lines count as the same if they differ only in white space at their ends
    and in the case of A-Z; shorter ones than ``min_chars`` always stay.  The
    text is replaced by the lines that stay; texts that lose none, null among
    them, are unchanged.  The struct ``output`` has ``n_lines``, before removal
    (1 for null and empty texts), and ``n_dropped``.  Ids are whole numbers;
    rows without an id count as documents that come before all others.
    """
    spark = docs.sparkSession
    lines = repeated_lines(docs, doc_id, text, min_chars, min_docs).checkpoint()
    shards = max(1, math.ceil(lines.count() / SHARD_LINES))
    sharded = lines.withColumn("shard", F.pmod("low", F.lit(shards)).cast("int"))
    indexes = sharded.groupBy("shard").applyInPandas(_build, "shard int, index binary").checkpoint()
    owner = F.coalesce(F.col(doc_id).cast("long"), F.lit(_NO_ID))
    if shards <= SHARDS_AT_ONCE:
        shared = spark.sparkContext.broadcast({r.shard: pickle.loads(r["index"]) for r in indexes.toLocalIterator()})
        marked = docs.withColumn("__drops", _marker(shared, shards, min_chars)(owner, utf8(text)))
    else:
        body = F.xxhash64(text)
        asking = docs.select(owner.alias("owner"), body.alias("body"), text)
        drops = _drops_from_shards(asking, indexes, shards, text, min_chars)
        drops = drops.select(F.struct("owner", "body").alias("__key"), F.col("drops").alias("__found"))
        marked = docs.join(drops, F.struct(owner.alias("owner"), body.alias("body")) == F.col("__key"), "left")
        marked = marked.withColumn("__drops", F.coalesce("__found", F.array().cast("array<int>"))).drop("__key", "__found")
    breaks = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    return (
        marked.withColumn(
            output,
            F.struct(
                (F.coalesce(breaks, F.lit(0)) + 1).cast("long").alias("n_lines"),
                F.size("__drops").cast("long").alias("n_dropped"),
            ),
        )
        .withColumn(text, F.coalesce(F.when(F.size("__drops") > 0, _remover()(utf8(text), "__drops")), F.col(text)))
        .drop("__drops")
    )


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document, lines dropped as repeated elsewhere, and a digest of what stays."""
    docs = tables.read_table(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id",
        F.col("lines.n_lines").alias("n_lines"),
        F.col("lines.n_dropped").alias("n_dropped"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )
