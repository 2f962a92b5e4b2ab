"""Idempotent micro-batch outputs for ``foreachBatch`` sinks.

Every micro-batch writes only below folders named by its batch id, replacing
them if the batch is replayed after a failure, and reads earlier output with
``batch < id``. A replayed batch therefore sees exactly the state its first
attempt saw, which makes the sink exactly-once together with the query's
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All rows written by batches (optionally only those before ``before``), with their batch id."""
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])
    try:
        df = spark.read.schema(full).parquet(folder)
    except Exception as err:  # nothing written yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise
    return df if before is None else df.where(F.col(BATCH) < before)


def latest_batch(spark: SparkSession, folder: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The rows of the most recent batch folder (before ``before``), for full-table versions."""
    rows = read_batches(spark, folder, schema, before)
    top = rows.agg(F.max(BATCH)).first()[0]
    if top is None:
        return spark.createDataFrame([], schema)
    return rows.where(F.col(BATCH) == top).select(*schema.names)
