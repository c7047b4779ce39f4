"""Market baskets: which products are bought together.

Frequent product sets are mined with Spark ML's parallel FP-Growth, which
grows conditional pattern trees per item group across the cluster.  It never
lists the pairs inside a basket, so large baskets cost no more than their size.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.lines import is_cancellation, product_code


def baskets(purchases: DataFrame) -> DataFrame:
    """One row per non-cancelled invoice with the sorted set of its products.

    ``collect_set`` merges per-task sets before the shuffle, so a basket's
    state is bounded by its distinct products, not by its lines.
    """
    return (
        purchases.where(~is_cancellation("InvoiceNo"))
        .select("InvoiceNo", product_code("StockCode").alias("product"))
        .where(F.col("product").isNotNull())
        .groupBy("InvoiceNo")
        .agg(F.array_sort(F.collect_set("product")).alias("items"))
    )


def frequent_itemsets(baskets_df: DataFrame, min_support: float, partitions: int | None = None) -> DataFrame:
    """All product sets contained in at least ``min_support`` of the baskets.

    Returns ``items`` (sorted), ``size``, ``baskets`` and ``support``.  The
    threshold is applied exactly (``baskets >= min_support * N``); FP-Growth is
    run with a hair lower support so floating-point rounding never drops a set
    that sits exactly on the threshold.  The baskets are saved once, as
    FP-Growth reads them several times.
    """
    baskets_df = baskets_df.checkpoint()
    n = baskets_df.select(F.count(F.lit(1))).scalar()
    fp = FPGrowth(itemsCol="items", minSupport=max(min_support * (1 - 1e-9), 0.0), minConfidence=1.0)
    if partitions:
        fp = fp.setNumPartitions(partitions)
    model = fp.fit(baskets_df.select("items"))
    sets = model.freqItemsets
    return sets.where(F.col("freq") >= F.lit(min_support) * n).select(
        F.array_sort("items").alias("items"),
        F.size("items").alias("size"),
        F.col("freq").alias("baskets"),
        (F.col("freq") / n).alias("support"),
    )


def frequent_pairs(baskets_df: DataFrame, min_support: float) -> DataFrame:
    """Pairs of different products contained together in at least ``min_support`` of baskets.

    Two passes, as in A-Priori.  A pair can only be frequent if both products
    are, so the first pass counts products and keeps the frequent ones (at most
    total product occurrences / (min_support * N) of them).  The second pass
    pairs, inside each basket, only its frequent products, and counts the pairs
    with partial aggregation.  Returns ``code_a`` < ``code_b``, ``invoices`` and
    ``support``.  The baskets are saved once and read by both passes.
    """
    baskets_df = baskets_df.checkpoint()
    n = baskets_df.select(F.count(F.lit(1))).scalar()
    threshold = F.lit(min_support) * n
    member = baskets_df.select("InvoiceNo", F.explode("items").alias("item"))
    frequent = member.groupBy("item").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") >= threshold).select("item")
    kept = (
        member.join(frequent, "item", "left_semi")
        .groupBy("InvoiceNo")
        .agg(F.array_sort(F.collect_list("item")).alias("f"))
        .where(F.size("f") >= 2)
    )
    idx = F.sequence(F.lit(0), F.size("f") - 2)
    # explode_outer (no row is empty here) keeps Spark from inferring a
    # non-empty filter that would build every basket's pair list twice.
    pairs = kept.select(
        F.explode_outer(
            F.flatten(
                F.transform(
                    idx,
                    lambda i: F.transform(
                        F.slice("f", i + 2, F.size("f")), lambda b: F.struct(F.element_at("f", i + 1).alias("a"), b.alias("b"))
                    ),
                )
            )
        ).alias("p")
    )
    return (
        pairs.groupBy(F.col("p.a").alias("code_a"), F.col("p.b").alias("code_b"))
        .agg(F.count(F.lit(1)).alias("invoices"))
        .where(F.col("invoices") >= threshold)
        .withColumn("support", F.col("invoices") / n)
    )
