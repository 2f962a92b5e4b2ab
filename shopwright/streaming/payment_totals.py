"""Running paid totals per order while payment attempts stream in.

The stream may deliver a payment twice, so payments are de-duplicated by
``payment_id`` in keyed state, then aggregated per order in update mode:
each micro-batch emits only the orders it changed. They are appended to an
update log keyed by batch id; the current table is the latest update of
each order, so no micro-batch ever rewrites the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopwright.streaming.state import BATCH, read_batches, write_batch

RESULT_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("payment_count", T.LongType()),
    T.StructField("paid_total", T.DecimalType(38, 2)),
    T.StructField("completed_total", T.DecimalType(38, 2)),
])


def running_totals(payments: DataFrame) -> DataFrame:
    completed = F.lower(F.trim(F.col("status"))) == "completado"
    return (
        payments.select("payment_id", "order_id", "amount", "status")
        .dropDuplicates(["payment_id"])
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("payment_count"),
            F.sum("amount").cast("decimal(38,2)").alias("paid_total"),
            F.sum(F.when(completed, F.col("amount")).otherwise(F.lit(0))).cast("decimal(38,2)").alias(
                "completed_total"
            ),
        )
    )


def start(payments: DataFrame, state_dir: str, available_now: bool = True) -> StreamingQuery:
    state_dir = state_dir.rstrip("/")

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*RESULT_SCHEMA.names), f"{state_dir}/updates", batch_id)

    writer = (
        running_totals(payments)
        .writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def result(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest totals of every order seen so far."""
    log = read_batches(spark, f"{state_dir.rstrip('/')}/updates", RESULT_SCHEMA)
    latest = log.groupBy("order_id").agg(
        F.max_by(F.struct(*[c for c in RESULT_SCHEMA.names if c != "order_id"]), BATCH).alias("v")
    )
    return latest.select("order_id", "v.*")
