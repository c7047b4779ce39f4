"""Interleaving sources so that every stretch of the corpus has their target weights.

The documents of a source form blocks, and one block runs in each slot.  If all
sources ran at once, each at a speed in proportion to its weight until it runs
out, a block would take some stretch of time.  It may run from the slot in
which that stretch begins and has to by the one in which it ends.  Taking the
open block with the earliest end for each slot keeps every source within one
block of its share at all times (Pfair scheduling).
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.sources import files, tables

#: Rows of a source that one task puts in order.
_CELL_ROWS = 1_000
#: Slots planned at a time.
_STEP = 65_536


def schedule(blocks: np.ndarray, weights: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The source and the number of the block that runs in each slot, some slots at a time.

    ``blocks`` has at least one block for each source, and weights are above 0.
    Time is counted so that a source of weight ``w`` needs ``1 / w`` for a block.
    """
    runs_out = blocks / weights
    order = np.argsort(runs_out, kind="stable")
    still = np.append(np.cumsum(weights[order][::-1])[::-1][1:], 0.0)
    # slots filled by the time at which each source runs out; in between they grow evenly
    times = np.concatenate(([0.0], runs_out[order]))
    filled = np.concatenate(([0.0], np.cumsum(blocks[order]) + runs_out[order] * still))
    fresh = np.argsort(1 / weights, kind="stable")  # sources that haven't run yet, all open from the start
    next_fresh, total = 0, int(blocks.sum())
    opening: list[tuple[float, int, int]] = []
    waiting: list[tuple[float, int, int]] = []
    for start in range(0, total, _STEP):
        slots = np.arange(start, min(start + _STEP, total))
        sources, numbers = np.empty(len(slots), dtype=np.int64), np.empty(len(slots), dtype=np.int64)
        for i, now in enumerate(np.interp(slots + 1, filled, times).tolist()):
            while opening and opening[0][0] < now:
                _, source, number = heappop(opening)
                heappush(waiting, ((number + 1) / weights[source], source, number))
            unused = next_fresh < len(fresh)
            if unused and (not waiting or 1 / weights[fresh[next_fresh]] <= waiting[0][0]):
                source, number = int(fresh[next_fresh]), 0
                next_fresh += 1
            else:
                _, source, number = heappop(waiting or opening)
            sources[i], numbers[i] = source, number
            if number + 1 < blocks[source]:
                heappush(opening, ((number + 1) / weights[source], source, number + 1))
        yield sources, numbers


def _planner(block_docs: int, temperature: float):
    """Plans the blocks of all sources, given as rows of name, documents and weight or null."""

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        sizes = pa.Table.from_batches(parts).sort_by("name")
        names, rows = sizes["name"].combine_chunks(), sizes["rows"].to_numpy()
        given = sizes["weight"].to_numpy().astype(float)  # nan where there is none
        weights = rows.astype(float) ** temperature
        own = ~np.isnan(given)
        if own.any():
            weights = np.where(own, given, weights * (given[own].mean() / weights.mean()))
        slot = 0
        for sources, numbers in schedule(-(-rows // block_docs), weights):
            slots = np.arange(slot, slot + len(sources))
            slot += len(sources)
            columns = [names.take(pa.array(sources)), pa.array(numbers), pa.array(slots)]
            yield pa.RecordBatch.from_arrays(columns, names=["name", "block", "slot"])

    return plan


def mix_sources(
    docs: DataFrame,
    *,
    source: str = "source",
    doc_id: str = "doc_id",
    weights: dict[str, float] | None = None,
    temperature: float = 0.5,
    block_docs: int = 64,
    output: str = "mix",
) -> DataFrame:
    """Add each document's place in the mixed order, as the struct ``output``.

    It has ``block``, the number of the document's block in its source,
    ``slot``, when that block runs, and ``position``, by which the whole corpus
    is to be sorted.  ``weights`` gives sources their target weights, above 0;
    others, and all without it, get their number of documents to the power
    ``temperature``, scaled to the mean of the weights given.  When a source
    runs out, the others go on with their weights scaled up.  No row is dropped
    or repeated.  Documents without a source are a source of their own.
    Within a source, documents are in no particular order.
    """
    if any(not 0 < w < float("inf") for w in (weights or {}).values()):
        raise ValueError("weights have to be above 0 and finite")
    spark = docs.sparkSession
    name = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    sizes = docs.groupBy(name.alias("name")).agg(F.count("*").alias("rows")).checkpoint()
    total = sizes.agg(F.sum("rows")).first()[0] or 0
    given = spark.createDataFrame([("=" + k, float(w)) for k, w in (weights or {}).items()], "name string, weight double")
    planned = sizes.join(given, "name", "left").select("name", "rows", "weight").coalesce(1)
    path = files.scratch_path(spark, "mix")
    planned.mapInArrow(_planner(block_docs, temperature), "name string, block long, slot long").write.parquet(path)
    plan = spark.read.parquet(path).select(F.col("name").alias("__name"), F.col("block").alias("__block"), F.col("slot").alias("__slot"))

    # rows without an id are told apart by the rest of them
    others = [f.name for f in docs.schema.fields if not isinstance(f.dataType, T.MapType)]
    key = F.xxhash64(F.when(F.col(doc_id).isNull(), F.xxhash64(*others)), doc_id, name)
    cell = F.pmod(key, F.lit(max(1, total // _CELL_ROWS)))
    own = docs.withColumn("__name", name).withColumn("__cell", cell)
    counts = own.groupBy("__name", "__cell").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("__name").orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("__name", "__cell", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("__before"))
    within = Window.partitionBy("__name", "__cell").orderBy(F.xxhash64(doc_id), doc_id)
    ranked = own.withColumn("__rank", F.row_number().over(within) - 1).join(before, ["__name", "__cell"])
    ranked = ranked.withColumn("__rank", F.col("__rank") + F.col("__before"))
    ranked = ranked.withColumn("__block", F.floor(F.col("__rank") / block_docs))
    place = F.struct(
        F.col("__block").alias("block"),
        F.col("__slot").alias("slot"),
        (F.col("__slot") * block_docs + F.col("__rank") % block_docs).alias("position"),
    )
    mixed = ranked.join(plan, ["__name", "__block"]).withColumn(output, place)
    return mixed.select(*[c for c in docs.columns if c.lower() != output.lower()], output)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in a training order that evens out the sources' sizes."""
    docs = tables.read_table(spark, root, "documents").select("doc_id", "source")
    return mix_sources(docs).select("doc_id", "source", "mix.*")
