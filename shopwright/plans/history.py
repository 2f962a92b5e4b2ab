"""Resumable product history: apply catalog snapshots one date at a time.

Each step merges one snapshot date into the product dimension, writes the
new dimension beside the last one and only then appends the step to a step
log. A run that stops, during a step or between steps, restarts from the
last logged step: an unlogged half-written dimension is simply never read,
and re-applying a logged date changes nothing. Dates must not go backwards:
a date before the last applied one is refused. The log holds a checksum of each
date's rows; if rows of applied dates have changed since, as those of the current
catalog do, one step restates the history. Keys that were issued stay with their
product and start date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwright.operators.constraints import assign_identity
from shopwright.plans.star import UNKNOWN_KEY, dim_product_scd2

STEP_SCHEMA = T.StructType([
    T.StructField("step", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("dim_path", T.StringType()),
    T.StructField("max_key", T.LongType()),
    T.StructField("history", T.LongType()),
    T.StructField("checksum", T.StringType()),
])


class SnapshotHistory:
    """Product dimension state kept below ``state_dir`` (a shared folder)."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.log_path = f"{self.state_dir}/steps"

    def steps(self) -> list[Row]:
        """The logged steps in order, one per snapshot date and history."""
        try:
            return self.spark.read.schema(STEP_SCHEMA).parquet(self.log_path).orderBy("step", "snapshot_date").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def last_step(self):
        """The last logged step, or None."""
        steps = self.steps()
        return steps[-1] if steps else None

    def dimension(self) -> DataFrame | None:
        last = self.last_step()
        return None if last is None else self.spark.read.parquet(last["dim_path"])

    def _log(self, last: Row | None, merged: DataFrame, sums: dict[dt.date, str | None], restated: bool = False) -> Row:
        """Store the dimension beside the last one, then log the dates that it holds anew; returns the last step."""
        number = 0 if last is None else last["step"] + 1
        history = 0 if last is None else last["history"] + restated
        path = f"{self.state_dir}/dimension_{number % 2}"
        merged.write.mode("overwrite").parquet(path)
        highest = max(int(self.spark.read.parquet(path).agg(F.max("product_key")).first()[0]), 0, 0 if last is None else last["max_key"])
        steps = [Row(step=number, snapshot_date=date, dim_path=path, max_key=highest, history=history, checksum=checksum)
                 for date, checksum in sorted(sums.items())]
        self.spark.createDataFrame([tuple(step) for step in steps], STEP_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        return steps[-1]

    def apply(self, snapshot_date: dt.date, rows: DataFrame, last: Row | None = None, checksum: str | None = None) -> Row:
        """Merge the snapshot rows of one date, persist the dimension, then log the step.

        ``last`` is the last logged step when the caller already holds it. Two folders
        take turns, so the last dimension stays whole. Returns the new step.
        """
        last = last if last is not None else self.last_step()
        if last is not None and snapshot_date < last["snapshot_date"]:
            raise ValueError(
                f"snapshot {snapshot_date} is earlier than the last applied one, {last['snapshot_date']}"
            )
        dim = None if last is None else self.spark.read.parquet(last["dim_path"])
        merged = dim_product_scd2(rows, dim, next_key=None if last is None else last["max_key"] + 1)
        return self._log(last, merged, {snapshot_date: checksum})

    def restate(self, rows: DataFrame, last: Row, sums: dict[dt.date, str | None]) -> Row:
        """Build the history of all applied dates again from their changed rows, in one step.

        A version with the product and start date of an earlier one has its key; others
        get keys that were never issued.
        """
        issued = self.spark.read.parquet(last["dim_path"]).where(F.col("product_key") != UNKNOWN_KEY).select(
            "original_product_id", "start_date", F.col("product_key").alias("issued"))
        built = dim_product_scd2(rows)
        versions = built.where(F.col("product_key") != UNKNOWN_KEY).drop("product_key").join(issued, ["original_product_id", "start_date"], "left")
        kept = versions.where(F.col("issued").isNotNull()).withColumnRenamed("issued", "product_key")
        fresh = assign_identity(versions.where(F.col("issued").isNull()).drop("issued"), ["original_product_id", "start_date"],
                                name="product_key", start=last["max_key"] + 1)
        merged = built.where(F.col("product_key") == UNKNOWN_KEY).unionByName(kept).unionByName(fresh)
        return self._log(last, merged, sums, restated=True)

    def run(self, rows: DataFrame) -> DataFrame:
        """Apply every snapshot date after the last logged one, in ascending order."""
        content = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).cast("string")
        sums = {r[0]: r[1] for r in rows.groupBy("snapshot_date").agg(content).collect()}
        steps = self.steps()
        last = steps[-1] if steps else None
        applied = {s["snapshot_date"]: s["checksum"] for s in steps if s["history"] == last["history"]}
        new = sorted(date for date in sums if date not in applied)
        if last is not None and new and new[0] < last["snapshot_date"]:
            raise ValueError(f"snapshot {new[0]} is earlier than the last applied one, {last['snapshot_date']}")
        if any(sums.get(date) != checksum for date, checksum in applied.items()):
            held = rows.where(F.col("snapshot_date") <= F.lit(last["snapshot_date"]))
            last = self.restate(held, last, {date: sums.get(date) for date in applied})
        for date in new:
            last = self.apply(date, rows.where(F.col("snapshot_date") == F.lit(date)), last, sums[date])
        return self.dimension()
