"""Publishing models: temporary views, stored tables, versioned tables and
partition-wise overwrites.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a session view; readers see its definition, not a copy."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_within: Sequence[str] = (),
) -> DataFrame:
    """Rebuild a model as a stored Parquet table and return a scan of it.

    With ``partition_by`` rows are range-partitioned on the partition and
    sort columns, so each task writes few files and a partition value that
    holds a large share of the rows is split across several tasks by the
    sort columns; ``sort_within`` orders rows inside each file, which
    tightens the Parquet min/max statistics used to skip data.
    """
    out = df
    if partition_by:
        out = out.repartitionByRange(*partition_by, *sort_within)
    if sort_within:
        out = out.sortWithinPartitions(*partition_by, *sort_within)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_version(df: DataFrame, base: str) -> str:
    """Write ``df`` to a new version directory below ``base`` and record it.

    A version being read is never overwritten: readers resolve the latest
    version through the manifest ``{base}/_versions``, which is appended to
    only after the data files are complete.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{base.rstrip('/')}/v_{stamp}_{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    spark = df.sparkSession
    spark.range(1).select(F.lit(path).alias("path"), F.lit(stamp).alias("written_at")).write.mode(
        "append"
    ).parquet(f"{base.rstrip('/')}/_versions")
    return path


def latest_version(spark: SparkSession, base: str) -> DataFrame:
    """Scan the most recently recorded version of a versioned table."""
    row = (
        spark.read.parquet(f"{base.rstrip('/')}/_versions")
        .orderBy(F.col("written_at").desc())
        .select("path")
        .first()
    )
    return spark.read.parquet(row["path"])


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], sort_within: Sequence[str] = ()):
    """Replace only the partitions present in ``df``; all other partitions stay.

    Uses dynamic partition overwrite for this write alone. Rows are
    range-partitioned as in :func:`materialize_table`, so a large partition
    value is written by several tasks.
    """
    (
        df.repartitionByRange(*partition_by, *sort_within)
        .sortWithinPartitions(*partition_by, *sort_within)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


LOAD_LOG = "number bigint, path string, inputs string"


def input_state(tables: Mapping[str, DataFrame]) -> str:
    """A digest of the files that the tables are read from: their names, sizes and times of change."""
    files = [df.select(F.lit(name).alias("name"), "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
             for name, df in tables.items()]
    every = reduce(DataFrame.unionAll, files)
    return str(every.agg(F.sum(F.xxhash64(*every.columns).cast("decimal(38,0)"))).first()[0])


def _last_load(spark: SparkSession, base: str):
    try:
        return spark.read.schema(LOAD_LOG).parquet(f"{base.rstrip('/')}/loads").orderBy(F.desc("number")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_load(spark: SparkSession, base: str) -> str | None:
    """The folder of the current load below ``base``, or None before the first one."""
    last = _last_load(spark, base)
    return None if last is None else last["path"]


def standing_load(spark: SparkSession, base: str, inputs: str) -> str | None:
    """The folder of the current load, if it was made from just these inputs."""
    last = _last_load(spark, base)
    return last["path"] if last is not None and last["inputs"] == inputs else None


def replace_load(spark: SparkSession, base: str, write: Callable[[str], object], inputs: str | None = None) -> str:
    """Let ``write`` fill a new folder below ``base``, then make that the current load; returns the folder.

    ``inputs`` is the state of what it was made from (see :func:`input_state`). Results of
    earlier loads stay readable until someone removes their folders, and a load that stops
    half-way never becomes current.
    """
    last = _last_load(spark, base)
    path = f"{base.rstrip('/')}/load_{uuid.uuid4().hex}"
    write(path)
    entry = [(1 if last is None else last["number"] + 1, path, inputs)]
    spark.createDataFrame(entry, LOAD_LOG).coalesce(1).write.mode("append").parquet(f"{base.rstrip('/')}/loads")
    return path
