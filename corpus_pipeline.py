"""From raw documents to training shards: a fixed chain of stages, each stored before the next reads it.

Each stage takes (spark, docs, root) and returns the documents that it keeps; the last
one adds the shard of each. A stored stage outlives the loss of any executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwright.llm import jobs, leaks, mixing, near, quality, shards
from shopwright.session import run_dir


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without the documents that a quality rule rejects."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near.drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without the documents that hold a benchmark item."""
    return leaks.drop_leaks(docs, jobs.benchmark(spark, root))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sources in their target weights; a document of a scarce source can come twice."""
    copies = "_".join(["copies", *docs.columns])  # longer than any name in the documents
    mixed = mixing.mix(docs, jobs.mixing_levels(docs), jobs.DOMAIN_WEIGHTS, jobs.word_count(docs["text"]), copies_column=copies)
    return mixing.repeat_copies(mixed, copies)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document with the shard that it belongs to."""
    return shards.assign_shards(docs, jobs.SHARD_BYTES)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below `root`."""
    docs, folder = jobs.documents(spark, root), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
