"""Slowly changing dimensions without MERGE: type 1 overwrite, type 2 history
from snapshots, stable surrogate keys and point-in-time lookups.

Plain Parquet tables cannot be updated in place, so each operator computes
the next version of a dimension as a DataFrame; callers write it to a new
directory. History is derived with windows partitioned by the natural key,
whose groups are bounded by the number of snapshots of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwright.functions.columns import HISTORY_START, null_safe_differs
from shopwright.operators.constraints import assign_identity


def first_free_key(dim: DataFrame, key: str) -> int:
    """The first surrogate key after the highest one issued (1 for an empty dimension)."""
    top = dim.agg(F.max(key)).first()[0]
    return int(top) + 1 if top is not None and top > 0 else 1


def literal_row(like: DataFrame, values: dict) -> DataFrame:
    """One row of literals typed like ``like``'s columns (for Unknown members)."""
    return like.sparkSession.range(1).select(
        *[F.lit(values[f.name]).cast(f.dataType).alias(f.name) for f in like.schema.fields]
    )


def scd1_apply(
    dim: DataFrame | None, snapshot: DataFrame, natural_key: str, key: str, unknown: dict
) -> DataFrame:
    """Type 1: overwrite attributes of known keys, add new ones, delete nobody.

    ``snapshot`` holds the natural key and the dimension's attribute columns.
    Existing rows keep their surrogate keys; new natural keys are numbered
    after the highest key in natural-key order. The Unknown row (key -1) is
    rebuilt from ``unknown``, so re-applying a snapshot changes nothing.
    """
    attrs = [c for c in snapshot.columns if c != natural_key]
    columns = [key, natural_key, *attrs]
    if dim is None:
        existing, start = None, 1
        updated = snapshot.withColumn(key, F.lit(None).cast("bigint"))
    else:
        existing = dim.where(F.col(key) != -1)
        start = first_free_key(existing, key)
        updated = snapshot.join(existing.select(natural_key, key), natural_key, "left")
    fresh = assign_identity(updated.where(F.col(key).isNull()).drop(key), [natural_key], name=key, start=start)
    out = updated.where(F.col(key).isNotNull()).select(*columns).unionByName(fresh.select(*columns))
    if existing is not None:
        untouched = existing.join(snapshot.select(natural_key), natural_key, "left_anti")
        out = out.unionByName(untouched.select(*columns))
    return out.unionByName(literal_row(out, unknown))


def scd2_merge(
    dim: DataFrame | None,
    snapshots: DataFrame,
    natural_key: str,
    tracked: Sequence[str],
    key: str,
    carried: Sequence[str] = (),
    date_col: str = "snapshot_date",
    next_key: int | None = None,
) -> DataFrame:
    """Type 2: apply dated snapshots to a dimension, keeping full history.

    ``snapshots`` has ``natural_key``, ``date_col``, the ``tracked`` columns
    and ``carried`` columns (stored on a version, taken from the snapshot
    that opened it, but never a reason for a new version). Exact repeats of a
    (key, date) count once. Per natural key, the first snapshot opens a
    version starting at 1900-01-01; a later snapshot whose tracked values
    differ (nulls equal nulls) closes the open version, setting its end to
    the snapshot date, and opens a new one; absence changes nothing.

    With an existing ``dim`` its current versions take part as the previous
    state, closed versions are untouched, and every version already issued
    keeps its key. New versions are numbered after the highest key in
    (natural key, start date) order. The Unknown row (key -1) is not handled
    here. Output columns: key, natural key, tracked, carried, is_current,
    start_date, end_date.
    """
    value_cols = [*tracked, *carried]
    snaps = (
        snapshots.select(natural_key, F.col(date_col).alias("_at"), *value_cols)
        .dropDuplicates([natural_key, "_at"])
        .select("*", F.lit(None).cast("bigint").alias(key), F.lit(None).cast("date").alias("_start"))
    )
    out_cols = [key, natural_key, *value_cols, "is_current", "start_date", "end_date"]
    if dim is not None:
        versions = dim.where(F.col(key) != -1)
        closed = versions.where(~F.col("is_current")).select(*out_cols)
        current = versions.where(F.col("is_current")).select(
            natural_key, F.col("start_date").alias("_at"), *value_cols, key, F.col("start_date").alias("_start")
        )
        start = next_key if next_key is not None else first_free_key(versions, key)
        sequence = current.unionByName(snaps)
    else:
        closed = None
        start = 1
        sequence = snaps
    # existing current versions sort before a snapshot taken on their start day
    w = Window.partitionBy(natural_key).orderBy(F.col("_at"), F.col(key).asc_nulls_last())
    prev = [F.lag(c).over(w) for c in tracked]
    is_first = F.row_number().over(w) == 1
    changed = is_first | null_safe_differs([F.col(c) for c in tracked], prev)
    opened = sequence.withColumn("_opens", changed).where("_opens")
    w2 = Window.partitionBy(natural_key).orderBy("_at")
    start_date = F.when(F.col(key).isNotNull(), F.col("_start")).when(
        F.row_number().over(w2) == 1, F.lit(HISTORY_START).cast("date")
    ).otherwise(F.col("_at"))
    history = opened.select(
        key, natural_key, *value_cols,
        start_date.alias("start_date"),
        F.lead("_at").over(w2).alias("end_date"),
    ).withColumn("is_current", F.col("end_date").isNull())
    kept = history.where(F.col(key).isNotNull()).select(*out_cols)
    fresh = assign_identity(
        history.where(F.col(key).isNull()).drop(key), [natural_key, "start_date"], name=key, start=start
    ).select(*out_cols)
    out = kept.unionByName(fresh)
    if closed is not None:
        out = out.unionByName(closed)
    return out


def point_in_time(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    date_col: str,
    select: Sequence[Column],
) -> DataFrame:
    """Left-join each fact row to the dimension version valid on its ``date_col``.

    Valid means ``start_date <= d`` and (``end_date`` null or ``d < end_date``).
    The equality on the natural key keeps this an equi-join (hash or
    sort-merge, with skewed keys split under adaptive execution) rather than
    a nested loop; the date range is a join condition on top of it.
    """
    versions = dim.where(F.col(dim_key) != -1).alias("_v")
    d = F.col(date_col)
    cond = (
        (F.col(fact_key) == F.col(f"_v.{dim_key}"))
        & (F.col("_v.start_date") <= d)
        & (F.col("_v.end_date").isNull() | (d < F.col("_v.end_date")))
    )
    return facts.join(versions, cond, "left").select(*[F.col(c) for c in facts.columns], *select)
