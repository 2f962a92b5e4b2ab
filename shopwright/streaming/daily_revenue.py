"""Revenue and line counts per order date, maintained while orders and order
lines arrive as two append-only streams.

A line may arrive long before or after its order, so nothing can be dropped
for its age. Every micro-batch appends its orders to a stored table, drops the
lines whose ``line_id`` came before, and joins the new lines and those still
waiting for their order to the orders so far. Lines without an order wait on.
Joined lines are summed per date, and every micro-batch merges its per-date
deltas into a new version of the (small, one row per date) result table and
records the dates it updated.

Of the earlier lines and orders only the range of ids that the new lines name
is read back, so Parquet min/max statistics skip older files while ids grow
with time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopwright.functions.columns import line_amount
from shopwright.streaming.state import BATCH, latest_batch, read_batches, write_batch

RESULT_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType()),
    T.StructField("line_count", T.LongType()),
    T.StructField("revenue", T.DecimalType(38, 2)),
])


ORDER_SCHEMA = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("order_date", T.DateType())])
#: A line as one micro-batch leaves it; ``fresh`` when it came with that batch, ``known`` when its order has come.
LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("fresh", T.BooleanType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("known", T.BooleanType()),
])


def arrivals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Both streams as one, with ``is_line`` telling their rows apart."""
    return lines.select(
        F.lit(True).alias("is_line"), "line_id", "order_id",
        line_amount("quantity", "unit_price").alias("amount"),
    ).unionByName(
        orders.select(F.lit(False).alias("is_line"), "order_id", F.col("ordered_at").cast("date").alias("order_date")),
        allowMissingColumns=True,
    )


def join_lines(new: DataFrame, seen_ids: DataFrame, waiting: DataFrame, orders: DataFrame) -> DataFrame:
    """The new lines not seen before and the waiting ones, with the date of their order if it is among ``orders``.

    Of orders with the same id the one of the earliest micro-batch counts.
    """
    columns = ["line_id", "order_id", "amount"]
    new = new.select(*columns).dropDuplicates(["line_id"])
    fresh = new.join(seen_ids, new["line_id"].eqNullSafe(seen_ids["line_id"]), "left_anti")
    lines = fresh.withColumn("fresh", F.lit(True)).unionByName(waiting.select(*columns, F.lit(False).alias("fresh")))
    dates = orders.groupBy("order_id").agg(F.min_by("order_date", BATCH).alias("order_date"), F.lit(True).alias("known"))
    return lines.join(dates, "order_id", "left").select(*LINE_SCHEMA.names)


def merge_deltas(previous: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(next result table, dates updated by this batch)."""
    deltas = (
        batch.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("d_count"), F.sum("amount").alias("d_revenue"))
    )
    merged = previous.join(deltas, "order_date", "full").select(
        "order_date",
        (F.coalesce("line_count", F.lit(0)) + F.coalesce("d_count", F.lit(0))).cast("bigint").alias("line_count"),
        F.when(F.col("revenue").isNull(), F.col("d_revenue"))
        .when(F.col("d_revenue").isNull(), F.col("revenue"))
        .otherwise(F.col("revenue") + F.col("d_revenue"))
        .cast("decimal(38,2)")
        .alias("revenue"),
    )
    return merged, deltas.select("order_date")


def start(orders: DataFrame, lines: DataFrame, state_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the maintenance query over two streaming DataFrames; state lives in ``state_dir``."""
    state_dir = state_dir.rstrip("/")
    results, updates = f"{state_dir}/results", f"{state_dir}/updated_dates"
    lines_dir, orders_dir = f"{state_dir}/lines", f"{state_dir}/orders"

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.where("is_line")
        ends = new.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ("line_id", "order_id") for f in (F.min, F.max)]).first()
        write_batch(batch.where("NOT is_line").select(*ORDER_SCHEMA.names), orders_dir, batch_id)
        orders = read_batches(spark, orders_dir, ORDER_SCHEMA, before=batch_id + 1).where(
            (F.col(BATCH) == batch_id) | F.col("order_id").between(ends["min_order_id"], ends["max_order_id"]))
        seen = read_batches(spark, lines_dir, LINE_SCHEMA, before=batch_id).where("fresh").where(
            F.col("line_id").isNull() | F.col("line_id").between(ends["min_line_id"], ends["max_line_id"]))
        waiting = latest_batch(spark, lines_dir, LINE_SCHEMA, before=batch_id).where("known IS NULL")
        write_batch(join_lines(new, seen.select("line_id"), waiting, orders), lines_dir, batch_id)
        joined = read_batches(spark, lines_dir, LINE_SCHEMA).where((F.col(BATCH) == batch_id) & F.col("known"))
        previous = latest_batch(spark, results, RESULT_SCHEMA, before=batch_id)
        merged, touched = merge_deltas(previous, joined)
        write_batch(merged, results, batch_id)
        write_batch(touched, updates, batch_id)

    writer = (
        arrivals(orders, lines)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def result(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current revenue per order date."""
    return latest_batch(spark, f"{state_dir.rstrip('/')}/results", RESULT_SCHEMA)
