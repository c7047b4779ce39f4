"""From raw documents to training shards, in stages that are stored one by one.

Run ``run(spark, folder)`` with a folder of tables that has ``documents``,
``labels`` and ``benchmark``.  Each stage is written as Parquet under the shared
folder of ``spark.checkpoint.dir`` and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import decontamination, mixing, sharding, simhash, toxicity
from patronage.sources import files, tables


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.3; null and empty texts stay."""
    model = toxicity.document_toxicity_model(docs, tables.read_table(spark, sf_dir, "labels"))
    scored = toxicity.with_toxicity(docs, model, output="__toxicity")
    return scored.where(F.col("__toxicity.score") < 0.3).drop("__toxicity")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked by four differing bits or fewer."""
    return simhash.keep_one_of_each_group(docs, shingle=4, max_bits=4)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of ten or more words that stand in a test item."""
    clean = decontamination.remove_contamination(docs, tables.read_table(spark, sf_dir, "benchmark"))
    if "n_chars" in clean.columns:
        clean = clean.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), F.col("n_chars")))
    return clean.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, stored in an order in which the sources keep their target weights."""
    mixed = mixing.mix_sources(docs, output="__mix")
    return mixed.orderBy("__mix.position").drop("__mix")


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their shard and slot: eight stretches of the stored order with nearly equal bytes."""
    docs, key = sharding.as_written(docs, "doc_id", "text")
    return sharding.deal_into_shards(docs, key, sharding.text_size("text")).drop("__place")


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_copy),
    ("decontamination", remove_benchmark),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the sharded corpus."""
    docs = tables.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = files.scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
