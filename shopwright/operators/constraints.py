"""Relational integrity rules re-expressed as set-based DataFrame operators.

A database checks constraints row by row on insert. Here every rule is a
column expression, a window or a join over whole tables, so a load checks
billions of rows in a few shuffles and reports every failure instead of
stopping at the first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwright.functions.columns import normalized_key
from shopwright.sources.tables import LOAD_TIME, TableSpec


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def store_few(frame: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """Store the rows of a small set of keys, to be broadcast if they are few; else Spark joins them as any other."""
    stored = frame.checkpoint()
    return F.broadcast(stored) if stored.count() <= most_rows else stored


def not_null_violations(df: DataFrame, table: str, key: str, columns: Sequence[str]) -> DataFrame:
    """One row (table_name, row_id, column_name) per row and required column holding null."""
    flagged = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull()
    )
    return df.select(
        F.lit(table).alias("table_name"),
        F.col(key).cast("bigint").alias("row_id"),
        F.explode(flagged).alias("column_name"),
    )


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Each key value held by two or more rows: (table_name, row_id, copies)."""
    return (
        df.groupBy(F.col(key).cast("bigint").alias("row_id"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit(table).alias("table_name"), "row_id", "copies")
    )


def missing_references(child: DataFrame, fk: str, parent_keys: DataFrame) -> DataFrame:
    """The distinct non-null values of ``fk`` that match no parent key, stored.

    Only the two key columns are shuffled, and a value that many rows refer to crosses once. Broken
    references are few in most tables, so joining them back leaves the child's rows where they are.
    """
    parents = parent_keys.select(F.col(parent_keys.columns[0]).alias(fk))
    return store_few(child.select(fk).where(F.col(fk).isNotNull()).distinct().join(parents, fk, "left_anti"))


def foreign_key_orphans(
    child: DataFrame, table: str, key: str, fk: str, parent_keys: DataFrame
) -> DataFrame:
    """Child rows whose non-null ``fk`` matches no parent key.

    The missing values are found first, from the key columns alone; only the
    few rows that hold one are then picked out of the child.
    """
    return (
        child.join(missing_references(child, fk, parent_keys), fk)
        .select(
            F.lit(table).alias("table_name"),
            F.col(key).cast("bigint").alias("row_id"),
            F.lit(fk).alias("fk_column"),
            F.col(fk).cast("bigint").alias("missing_id"),
        )
    )


def check_failures(spec: TableSpec) -> list[Column]:
    """Row-local rule names as nullable string columns: not-null, width and value checks."""
    rules = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in spec.required]
    rules += [
        F.when(F.char_length(F.col(c)) > w, F.lit(f"too_long:{c}")) for c, w in spec.widths.items()
    ]
    rules += [
        F.when(~F.coalesce(pred, F.lit(True)), F.lit(f"check:{name}"))
        for name, pred in spec.check_columns().items()
    ]
    return rules


def enforce_unique(
    df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Accept rows in ``order_by`` order unless a key equals that of an earlier accepted row.

    Keys compare after removing trailing spaces and lower-casing; null keys
    never clash. A rejected row blocks nobody, so two independent windows
    would reject too much. Instead, each round accepts the undecided rows
    that come first on every key among the undecided rows (they cannot clash
    with anything earlier), rejects undecided rows sharing a key with them,
    and checkpoints. The earliest undecided row is always accepted, so every
    round makes progress; after the first round only rows in clash chains
    remain. Returns ``order_by``, ``accepted`` and ``clash``, the comma-joined
    names of keys matched by an earlier accepted row. The first row of each
    key is found by aggregation and joined back, never by a window, so a key
    shared by a large share of the rows does not land in one task.
    """
    idc = order_by
    knames = [f"_k{i}" for i in range(len(keys))]
    base = df.select(F.col(idc), *[normalized_key(k).alias(n) for k, n in zip(keys, knames)])
    remaining = base
    decided: list[DataFrame] = []
    while True:
        cand = remaining
        for n in knames:
            # first row per key by aggregation: partial aggregation absorbs a key held by many rows
            # and stored, so that the join deals out both sides anew and can split that key
            firsts = remaining.where(F.col(n).isNotNull()).groupBy(n).agg(F.min(idc).alias(f"{n}_first")).checkpoint()
            cand = cand.join(firsts, n, "left")
        is_first = reduce(
            lambda a, b: a & b,
            [F.col(f"{n}_first").isNull() | (F.col(idc) == F.col(f"{n}_first")) for n in knames],
        )
        cand = cand.withColumn("_first", is_first).drop(*[f"{n}_first" for n in knames])
        winners = cand.where("_first")
        marked = cand
        for n in knames:
            hits = winners.where(F.col(n).isNotNull()).select(n, F.lit(True).alias(f"{n}_hit"))
            marked = marked.join(hits, n, "left")
        hit = reduce(lambda a, b: a | b, [F.coalesce(F.col(f"{n}_hit"), F.lit(False)) for n in knames])
        marked = marked.select(
            idc, *knames,
            F.when(F.col("_first"), F.lit(True)).when(hit, F.lit(False)).alias("_accepted"),
        ).checkpoint()
        decided.append(marked.where(F.col("_accepted").isNotNull()).select(idc, "_accepted"))
        remaining = marked.where(F.col("_accepted").isNull()).select(idc, *knames)
        if remaining.isEmpty():
            break
    decisions = _union(decided)
    accepted = decisions.where("_accepted").select(idc).join(base, idc)
    out = base.join(decisions, idc)
    clash_parts = []
    for key, n in zip(keys, knames):
        holders = accepted.where(F.col(n).isNotNull()).select(n, F.col(idc).alias(f"{n}_holder"))
        out = out.join(holders, n, "left")
        clash_parts.append(F.when(F.col(f"{n}_holder") < F.col(idc), F.lit(key)))
    clash = F.concat_ws(",", *clash_parts)
    return out.select(
        idc,
        F.col("_accepted").alias("accepted"),
        F.when(F.col("_accepted"), F.lit(None).cast("string")).otherwise(clash).alias("clash"),
    )


def coerce_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast text columns to ``spec``'s declared types and list the values that fail.

    Only the spec's columns present in ``df`` are coerced, in spec order.
    Timestamps are read as year-month-day. A value that does not convert, or a
    string longer than its declared width, becomes null and its column name
    enters the sorted ``bad_columns`` array; null inputs are not bad.
    """
    typed, bad = [], []
    present = set(df.columns)
    for field in [f for f in spec.schema.fields if f.name in present]:
        raw = F.col(field.name)
        value = raw.try_cast(field.dataType)
        width = spec.widths.get(field.name)
        failed = raw.isNotNull() & value.isNull()
        if width is not None:
            failed = failed | (F.char_length(value) > width)
        typed.append(F.when(failed, F.lit(None).cast(field.dataType)).otherwise(value).alias(field.name))
        bad.append(F.when(failed, F.lit(field.name)))
    flagged = F.array_sort(F.filter(F.array(*bad), lambda x: x.isNotNull()))
    return df.select(*typed, flagged.alias("bad_columns"))


def apply_defaults(df: DataFrame, spec: TableSpec, now) -> DataFrame:
    """Fill the columns ``df`` omits with their declared defaults; present columns keep nulls.

    ``now`` is the load time used by timestamp defaults; it is an argument so
    that a reload is reproducible.
    """
    present = set(df.columns)
    # as text, so the wall-clock load time does not move with the session time zone
    load_time = now.isoformat(sep=" ") if isinstance(now, dt.datetime) else now
    cols = []
    for field in spec.schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType))
            continue
        default = spec.defaults.get(field.name)
        value = F.lit(load_time) if default == LOAD_TIME else F.lit(default)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def assign_identity(
    df: DataFrame,
    order_by: Sequence[str],
    name: str = "new_id",
    start: int = 1,
    distinct: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps in the total order ``order_by``.

    A global ``row_number`` would pull every row into one task. Instead rows
    are range-partitioned on the order and sorted within each partition; each
    row's position is read from ``monotonically_increasing_id`` (partition id
    in the upper bits, position below) and the row count of all earlier
    partitions is added. The tagged rows are checkpointed, because range
    bounds come from sampling, and only the per-partition counts (one row per
    partition) are broadcast. With ``distinct`` exact repeats are dropped on
    the same range partitioning, without a second shuffle. ``partitions``
    sets the number of ranges (the shuffle default otherwise); numbering a
    whole table should pass its number of input splits, so that each range
    holds about one split of rows however large the table.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_by)
    if distinct:
        ranged = ranged.dropDuplicates()
    tagged = (
        ranged.sortWithinPartitions(*order_by)
        .select(
            "*",
            F.spark_partition_id().alias("_pid"),
            F.monotonically_increasing_id().alias("_mid"),
        )
        .checkpoint()
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.lit(start) + F.col("_offset") + position).cast("bigint"))
        .drop("_pid", "_mid", "_offset")
    )
