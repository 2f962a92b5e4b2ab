"""Validation of order lines as they stream in, against the loaded orders and
products, with bad lines routed to a quarantine.

A line is bad, for the first reason that applies, when a value is missing,
its quantity is not positive, its order is unknown, its (non-null) product
is unknown, or its ``line_id`` was already delivered. Orders and products
are static tables joined to each micro-batch. Every micro-batch appends good
lines to the accepted table, bad lines with their reason to the quarantine
and the ids it delivered first to a seen-ids table, all below folders named
by its batch id, so a replayed batch replaces its own output and reads only
the ids of earlier batches.

Repeats are found by an anti join against the ids of earlier batches. Ids
are stored sorted, and only the range of ids in the current micro-batch is
read back, so Parquet min/max statistics skip the files of older id ranges;
as line ids mostly grow over time, a micro-batch reads little beyond the
recent history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopwright.sources.tables import SPECS
from shopwright.streaming.state import read_batches, write_batch

LINE_SCHEMA = SPECS["order_lines"].schema
SEEN_SCHEMA = T.StructType([T.StructField("line_id", T.LongType())])
QUARANTINE_SCHEMA = T.StructType(LINE_SCHEMA.fields + [T.StructField("reason", T.StringType())])


def classify(batch: DataFrame, seen_ids: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines of one micro-batch with the first reason that makes each bad (null when good).

    Copies delivered in the same micro-batch are counted by an aggregation
    (the map-side combine collapses them) and restored with ``explode``;
    every copy after the first is a repeat.
    """
    order_keys = orders.select("order_id").distinct().withColumn("_order", F.lit(True))
    product_keys = products.select("product_id").distinct().withColumn("_product", F.lit(True))
    seen = seen_ids.select("line_id").distinct().withColumn("_seen", F.lit(True))
    cols = LINE_SCHEMA.names
    counted = batch.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    firsts = counted.groupBy("line_id").agg(F.min(F.struct(*cols)).alias("_first_row"))
    ranked = counted.join(firsts, "line_id").select(
        *cols, "_n", F.struct(*cols).eqNullSafe(F.col("_first_row")).alias("_first_variant")
    )
    copies = ranked.select(
        *cols,
        F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_i"),
        "_first_variant",
    ).withColumn("_copy", F.when(F.col("_first_variant"), F.col("_i")).otherwise(F.col("_i") + 1))
    marked = (
        copies.drop("_i", "_first_variant")
        .join(seen, "line_id", "left")
        .join(order_keys, "order_id", "left")
        .join(product_keys, "product_id", "left")
    )
    reason = (
        F.when(F.col("quantity").isNull() | F.col("unit_price").isNull(), "missing_value")
        .when(F.col("quantity") <= 0, "bad_quantity")
        .when(F.col("_order").isNull(), "unknown_order")
        .when(F.col("product_id").isNotNull() & F.col("_product").isNull(), "unknown_product")
        .when((F.col("_copy") > 1) | F.col("_seen").isNotNull(), "repeat")
    )
    first = (F.col("_copy") == 1) & F.col("_seen").isNull()
    return marked.select(*LINE_SCHEMA.names, reason.alias("reason"), first.alias("_first"))


def start(
    lines: DataFrame, orders: DataFrame, products: DataFrame, state_dir: str, available_now: bool = True
) -> StreamingQuery:
    state_dir = state_dir.rstrip("/")
    seen_dir, accepted_dir, quarantine_dir = f"{state_dir}/seen", f"{state_dir}/accepted", f"{state_dir}/quarantine"

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bounds = batch.agg(F.min("line_id").alias("lo"), F.max("line_id").alias("hi")).first()
        earlier = read_batches(spark, seen_dir, SEEN_SCHEMA, before=batch_id).where(
            F.col("line_id").between(bounds["lo"], bounds["hi"])
        )
        checked = classify(batch, earlier, orders, products)
        staged = f"{state_dir}/staged/batch={batch_id}"
        checked.write.mode("overwrite").parquet(staged)
        done = spark.read.parquet(staged)
        write_batch(done.where(F.col("reason").isNull()).select(*LINE_SCHEMA.names), accepted_dir, batch_id)
        write_batch(done.where(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.names), quarantine_dir,
                    batch_id)
        write_batch(done.where("_first").select("line_id").sortWithinPartitions("line_id"), seen_dir, batch_id)

    writer = lines.writeStream.foreachBatch(apply).option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def result(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per delivered line: line_id, accepted and reason."""
    state_dir = state_dir.rstrip("/")
    good = read_batches(spark, f"{state_dir}/accepted", LINE_SCHEMA).select(
        "line_id", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason")
    )
    bad = read_batches(spark, f"{state_dir}/quarantine", QUARANTINE_SCHEMA).select(
        "line_id", F.lit(False).alias("accepted"), "reason"
    )
    return good.unionByName(bad)
