"""Dealing documents into shards of nearly equal bytes by histogram sort.

Documents have a sort key.  The bytes below candidate key boundaries are
counted exactly over all partitions, and key ranges that are still too coarse
are divided and counted again.  Once the boundaries that cut the whole into
equal shares are known closely enough, the documents move once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.sources import tables

#: Bits of the key told apart by the first count, and by each further one.
_FIRST_BITS, _MORE_BITS = 16, 8
_GROUP_BITS = 32


@dataclass
class Ranges:
    """Key ranges in order: their first keys, shards, and rows of the shard before them."""

    starts: np.ndarray
    shards: np.ndarray
    rows_before: np.ndarray


def _histogram(keyed: DataFrame, most: float) -> np.ndarray:
    """Rows (first key, bytes, rows) of key ranges that each hold at most the share ``most``, or one key.

    ``keyed`` has the columns ``key``, at least 0, and ``size``.  No more than
    ``2 / most`` ranges can be too coarse at a time, which bounds what each
    count returns.
    """
    top, total, rows = keyed.agg(F.max("key"), F.sum("size"), F.count("*")).first()
    shift = max(0, int(top or 0).bit_length() - _FIRST_BITS)
    done, part = [np.zeros((0, 3), dtype=np.int64)], keyed
    while total:
        first = F.shiftright("key", shift)
        counts = part.groupBy(first.alias("range")).agg(F.sum("size"), F.count("*")).collect()
        found = np.array([tuple(r) for r in counts], dtype=np.int64).reshape(-1, 3)
        coarse = (found[:, 1] / total + found[:, 2] / rows > most) & (found[:, 2] > 1) & (shift > 0)
        done.append(np.column_stack((found[~coarse, 0] << shift, found[~coarse, 1:])))
        if not coarse.any():
            break
        part = keyed.where(first.isin(found[coarse, 0].tolist()))
        shift = max(0, shift - _MORE_BITS)
    cells = np.concatenate(done)
    return cells[np.argsort(cells[:, 0])]


def _split(cells: np.ndarray, shards: int, tolerance: float) -> Ranges:
    """Cut the ranges into shards at the boundaries nearest to equal shares.

    Among boundaries within the tolerance, those that keep documents with equal
    texts together come first.
    """
    below = np.concatenate(([0], np.cumsum(cells[:, 1])))
    share = below[-1] / shards
    apart = np.append(cells[:, 0] % (1 << _GROUP_BITS) == 0, True)
    cuts = [0]
    for shard in range(1, shards):
        miss = np.abs(below - shard * share)
        miss = np.where(apart & (miss <= tolerance * share / 2), miss - share, miss)
        cuts.append(max(cuts[-1], int(np.argmin(miss))))
    shard_of = np.searchsorted(cuts, np.arange(len(cells)), side="right") - 1
    rows = np.concatenate(([0], np.cumsum(cells[:, 2])))
    return Ranges(cells[:, 0], shard_of, rows[:-1] - rows[np.array(cuts)[shard_of]])


def _locator(ranges: Broadcast[Ranges]):
    @F.arrow_udf("struct<range:int,shard:int,before:long>")
    def locate(keys: pa.Array) -> pa.Array:
        r = ranges.value
        at = np.searchsorted(r.starts, keys.to_numpy(zero_copy_only=False), side="right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(at.astype(np.int32)), pa.array(r.shards[at].astype(np.int32)), pa.array(r.rows_before[at])],
            ["range", "shard", "before"],
        )

    return locate


def equal_texts_together(text: str, doc_id: str) -> Column:
    """Sort key that puts equal texts next to each other, in no other order; any text can be split by id."""
    mask = F.lit((1 << _GROUP_BITS) - 1)
    group = F.shiftrightunsigned(F.xxhash64(text), _GROUP_BITS + 1)
    return F.shiftleft(group, _GROUP_BITS).bitwiseOR(F.xxhash64(doc_id).bitwiseAND(mask))


def as_written(docs: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, Column]:
    """The documents and a sort key that follows the order in which their files were written.

    Documents that don't come straight from files are put in the order of
    ``equal_texts_together``.
    """
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1)
    place = F.shiftleft(F.coalesce(part.try_cast("long"), F.lit(0)), 40) + F.col("_metadata.row_index")
    try:
        return docs.select("*", place.alias("__place")), F.col("__place")
    except AnalysisException:
        return docs, equal_texts_together(text, doc_id)


def deal_into_shards(
    docs: DataFrame, key: Column, size: Column, *, doc_id: str = "doc_id", shards: int = 8, tolerance: float = 0.01
) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, the document's place in it, without gaps.

    Shards are stretches of the order given by ``key`` (a whole number of at
    least 0; ties go by id) whose sums of ``size`` differ from equal shares by
    ``tolerance`` of a share, or by one document where that is larger.  Every
    row gets a place, with repeated, null and empty values, too.  Columns named
    ``shard`` and ``slot`` are replaced.
    """
    keyed = docs.select(key.alias("key"), size.alias("size")).checkpoint()
    cells = _histogram(keyed, tolerance / (4 * shards))
    ranges = docs.sparkSession.sparkContext.broadcast(_split(cells, shards, tolerance))
    at = F.col("__at")
    placed = docs.withColumn("__key", key).withColumn("__at", _locator(ranges).asNondeterministic()(F.col("__key")))
    order = Window.partitionBy(at["range"]).orderBy("__key", doc_id)
    return (
        placed.withColumn("slot", at["before"] + F.row_number().over(order) - 1)
        .withColumn("shard", at["shard"])
        .drop("__key", "__at")
    )


def text_size(text: str) -> Column:
    """Bytes of a text and of the separator after it."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and place of every document, for eight shards of nearly equal bytes."""
    docs = tables.read_table(spark, root, "documents").select(
        "doc_id",
        text_size("text").alias("size"),
        F.crc32("text").alias("text_crc32"),
        equal_texts_together("text", "doc_id").alias("key"),
    )
    dealt = deal_into_shards(docs, F.col("key"), F.col("size"))
    return dealt.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
