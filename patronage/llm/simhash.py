"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; bit ``i`` is set if it is set in more than half of
the hashes of the document's word shingles.  Texts that share most shingles
have fingerprints that differ in few bits.

To find all fingerprints within ``max_bits`` of each other, the 64 bits are cut
into so few segments that two such fingerprints differ by at most one bit in
one of them.  Every fingerprint is indexed under each segment with each single
bit of it left out, so such a pair shares a key.  Fingerprints that meet under
a key are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.components import component_roots
from patronage.llm.words import spaced_words, utf8
from patronage.sources import tables

BITS = 64
SEED = 42
#: Hashes whose bits are counted at once, which bounds the memory for long texts.
_CHUNK = 65_536
#: Distinct fingerprints from which on keys are made of two segments.
_MANY = 50_000_000
#: Fingerprints under one key up to which all pairs are compared side by side.
_SHORT_RUN = 32


def simhash(text: bytes | None, shingle: int) -> int:
    """Fingerprint of one text, as a signed 64-bit number; 0 without words.

    Shingles are ``shingle`` words joined by spaces, repeats included; a
    shorter text is one shingle.
    """
    words = spaced_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        spans = [(0, len(joined))]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        spans = zip(starts[: len(words) - shingle + 1].tolist(), ends[shingle - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), _CHUNK):
        part = hashes[at : at + _CHUNK].view(np.uint8).reshape(-1, BITS // 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def _segments(count: int) -> list[tuple[int, list[int]]]:
    """Bit masks of ``count`` nearly equal segments, each with those that leave out one of its bits."""
    cuts = [BITS * i // count for i in range(count + 1)]
    whole = [(1 << end) - (1 << first) for first, end in zip(cuts, cuts[1:])]
    return [(mask, [mask & ~(1 << bit) for bit in range(first, end)]) for mask, first, end in zip(whole, cuts, cuts[1:])]


def _segment_variants(max_bits: int, many: bool) -> list[int]:
    """Bit masks, as signed numbers, one of which covers only equal bits of any two near fingerprints.

    Of ``max_bits // 2 + 1`` segments one differs by a bit at most, so those
    with one bit left out suffice.  Of ``max_bits + 1`` segments one is equal
    and another differs by a bit at most.  Both together make more keys, but
    far fewer fingerprints share one, which pays if there are ``many``.
    """
    if many:
        segments = _segments(max_bits + 1)
        masks = [equal | m for equal, _ in segments for other, variants in segments if other != equal for m in variants]
    else:
        masks = [m for _, variants in _segments(max_bits // 2 + 1) for m in variants]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _forest(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join everything that is within reach, one for each fingerprint at most."""
    left = prints
    while left.size:
        waiting, left = [left[0]], left[1:]
        while waiting and left.size:
            at = waiting.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            if near.any():
                yield np.full(near.sum(), at), left[near]
                waiting.extend(left[near])
                left = left[~near]


def _links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among the fingerprints under each key; rows are sorted by key."""
    found = [(prints[:0], prints[:0])]
    bounds = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
    sizes = np.diff(bounds)
    short = np.repeat(sizes <= _SHORT_RUN, sizes)
    for i in np.flatnonzero(sizes > _SHORT_RUN):
        found += _forest(prints[bounds[i] : bounds[i + 1]], max_bits)
    for apart in range(1, min(_SHORT_RUN, len(keys))):
        both = (keys[apart:] == keys[:-apart]) & short[apart:]
        if not both.any():
            break
        a, b = prints[:-apart][both], prints[apart:][both]
        near = np.bitwise_count(a ^ b) <= max_bits
        found.append((a[near], b[near]))
    a, b = (np.concatenate(side) for side in zip(*found))
    return a, b


def near_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has distinct values in column ``print``.  Columns ``a`` and ``b``
    of the result connect all fingerprints that reach each other through such
    links; pairs that are connected anyway may be left out.
    """
    many = max_bits > 0 and prints.count() > _MANY
    variants = F.array(*map(F.lit, _segment_variants(max_bits, many)))
    keys = F.transform(variants, lambda mask: F.xxhash64(mask, mask.bitwiseAND(F.col("print"))))
    keyed = prints.select("print", F.explode(keys).alias("key"))
    by_key = keyed.repartition("key").sortWithinPartitions("key")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # unsigned, as the bits of a negative number aren't counted as they stand
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def linked(keys, prints):
            a, b = _links(keys, prints, max_bits)
            pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        for batch in batches:
            keys = np.concatenate((keys, batch.column("key").to_numpy()))
            prints = np.concatenate((prints, batch.column("print").to_numpy().view(np.uint64)))
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last key may go on in the next batch
            if whole:
                yield linked(keys[:whole], prints[:whole])
                keys, prints = keys[whole:], prints[whole:]
        if len(keys):
            yield linked(keys, prints)

    return by_key.mapInArrow(link, "a long, b long").distinct()


def _fingerprints(text: str, shingle: int) -> Column:
    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle) for t in texts.to_pylist()], pa.int64())

    return fingerprint(utf8(text))


def near_duplicates(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """Group documents whose fingerprints are linked through near ones.

    Returns one row for each document: its id, ``fingerprint`` (long),
    ``component_id``, the smallest id in its group, and ``component_print``,
    the smallest fingerprint in it, which no other group has.  Null, empty and
    blank texts have fingerprint 0 and are linked like any other.  Repeated ids
    give repeated rows.  Null ids take part, and a group without any id has a
    null ``component_id``.
    """
    marked = docs.select(F.col(doc_id).alias("id"), _fingerprints(text, shingle).alias("print")).checkpoint()
    firsts = marked.groupBy("print").agg(F.min("id").alias("first"))
    roots = component_roots(near_fingerprints(firsts.select("print"), max_bits))
    firsts = firsts.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print")
    )
    groups = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(firsts.join(groups, "root").select("print", "component_id", "root"), "print").select(
        F.col("id").alias(doc_id),
        F.col("print").alias("fingerprint"),
        "component_id",
        F.col("root").alias("component_print"),
    )


def keep_one_of_each_group(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, with all its columns.

    Of several rows with that id in the group one stays, and so does one row of
    a group without any id.  Rows of different groups stay even if they share
    an id or have none.
    """
    groups = near_duplicates(docs, doc_id=doc_id, text=text, shingle=shingle, max_bits=max_bits)
    groups = groups.withColumnRenamed(doc_id, "__id").checkpoint()
    first = F.col("__id").eqNullSafe(F.col("component_id"))
    ids = groups.groupBy("__id").agg(F.count("*").alias("rows"), F.max(first).alias("first")).where("first")
    alone = (F.col("rows") == 1) & F.col("__id").isNotNull()
    chosen = docs.join(ids.where(alone), F.col(doc_id) == F.col("__id"), "left_semi")
    if ids.where(~alone).isEmpty():
        return chosen
    # these ids don't tell rows apart, so their fingerprints have to
    shared = docs.join(ids.where(~alone), F.col(doc_id) == F.col("__id"), "left_semi")
    shared = shared.unionByName(docs.where(F.col(doc_id).isNull())).withColumn("__print", _fingerprints(text, shingle))
    kept = groups.where(first).groupBy("component_print", "__id").agg(F.min("fingerprint").alias("__least"))
    same = F.col(doc_id).eqNullSafe(F.col("__id")) & (F.col("__print") == F.col("__least"))
    picked = shared.join(kept, same, "left_semi").dropDuplicates([doc_id, "__print"]).drop("__print")
    return chosen.unionByName(picked)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(tables.read_table(spark, root, "documents"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
