"""Shards of bounded size by extendible hashing.

A directory over the leading bits of each document's hash says where it goes. It
begins as one shard; a shard over the byte limit splits on its next bit, the others
stay as they are. The directory is worked out from the bytes per hash prefix, so
documents are dealt out once, however often a shard has split.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwright.session import shared_dir

#: Bits by which each pass may split an oversized shard.
STEP = 6
HASH_BITS = 64


def _prefix(value: Column, bits: Column | int) -> Column:
    """The leading bits as text such as "0110"; prefixes of different lengths differ."""
    return F.substring(value, 1, bits) if isinstance(bits, int) else value.substr(F.lit(1), bits)


def directory(sizes: DataFrame, most_bytes: int) -> DataFrame:
    """Rows of (shard, n_documents, n_bytes) for documents given by (bits, n_bytes).

    `shard` is the prefix of `bits` that its documents share. Each shard fits the
    limit unless all its documents have one hash, such as a single long document.
    """
    shared_dir(sizes.sparkSession)
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    depth = min(HASH_BITS, STEP + max(0, math.ceil(math.log2(max(total, 1) / most_bytes))))
    open_sizes, reached, done = sizes, 0, None
    while True:
        cells = open_sizes.groupBy(_prefix(F.col("bits"), depth).alias("cell")).agg(
            F.count("*").alias("n"), F.sum("n_bytes").alias("bytes"), F.min("bits").alias("low"), F.max("bits").alias("high"))
        levels = cells.select("*", F.explode(F.sequence(F.lit(reached), F.lit(depth))).alias("depth"))
        nodes = levels.groupBy(_prefix(F.col("cell"), F.col("depth")).alias("shard"), "depth").agg(
            F.sum("n").alias("n_documents"), F.sum("bytes").alias("n_bytes"), F.min("low").alias("low"), F.max("high").alias("high"))
        nodes = nodes.withColumn("fits", (F.col("n_bytes") <= most_bytes) | (F.col("low") == F.col("high"))).checkpoint()
        parents = nodes.where("not fits").select(F.col("shard").alias("parent"), F.col("depth").alias("above"))
        split = nodes.join(parents, (F.expr("substring(shard, 1, depth - 1)") == F.col("parent")) & (F.col("depth") - 1 == F.col("above")), "left")
        shards = split.where(F.col("fits") & (F.col("above").isNotNull() | (F.col("depth") == reached))).select("shard", "n_documents", "n_bytes")
        done = shards if done is None else done.unionByName(shards)
        oversized = nodes.where(~F.col("fits") & (F.col("depth") == depth)).select("shard")
        if depth == HASH_BITS or oversized.isEmpty():
            return done
        open_sizes = open_sizes.join(oversized, _prefix(F.col("bits"), depth) == F.col("shard"), "left_semi")
        reached, depth = depth, min(HASH_BITS, depth + STEP)


def assign_shards(docs: DataFrame, most_bytes: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with all their columns, `shard` and `n_bytes`, the bytes of the text.

    Columns of these names in the documents give way to them. A null text has 0 bytes. Rows that agree in id and text cannot be told apart and
    share a shard, even above the limit; so does a text that alone exceeds it. An empty table has
    no shards.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    bits = F.lpad(F.conv(F.hex(F.xxhash64(docs[id_column], docs[text_column])), 16, 2), HASH_BITS, "0")
    n_bytes = F.coalesce(F.octet_length(docs[text_column]), F.lit(0)).cast("long")
    rows = docs.select(F.struct(*docs.drop("shard", "n_bytes").columns).alias("document"), bits.alias("bits"), n_bytes.alias("n_bytes"))
    shards = directory(rows.select("bits", "n_bytes").checkpoint(), most_bytes).select("shard").checkpoint()
    # Each document meets the few shards that share the shortest prefix, and starts with exactly one of them.
    shortest = shards.agg(F.min(F.length("shard"))).first()[0] or 0
    return (
        rows.withColumn("start", _prefix(F.col("bits"), shortest))
        .join(shards.withColumn("start", _prefix(F.col("shard"), shortest)), "start")
        .where(F.col("bits").startswith(F.col("shard")))
        .select("document.*", "shard", "n_bytes")
    )


def write_shards(docs: DataFrame, path: str) -> None:
    """Writes one folder per shard, with the shard's documents in one file."""
    docs.repartition("shard").write.partitionBy("shard").parquet(path)
