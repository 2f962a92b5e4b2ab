"""Loading delivery by delivery, with rows that arrive before their order held back until it comes.

Each delivery writes a folder of its own and is entered in a log once all of it is
stored. A delivery that stopped half-way is simply made again, and one that is in the
log is not applied twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.session import shared_dir
from shopwright.sources.sinks import materialize_table
from shopwright.sources.tables import SPECS

LOG = "delivery int, table_name string, arrived bigint, loaded_new bigint, loaded_late bigint, waiting bigint, path string"
ORDERS = "shop_orders"


class DeliveryLoad:
    """Orders and the tables that refer to them, as loaded so far below ``base`` (a shared folder)."""

    def __init__(self, spark: SparkSession, base: str):
        shared_dir(spark)
        self.spark = spark
        self.base = base.rstrip("/")

    def log(self) -> DataFrame:
        """Per applied delivery and table: what arrived, loaded at once, loaded late and still waits."""
        try:
            return self.spark.read.schema(LOG).parquet(f"{self.base}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG)

    def _paths(self) -> list[str]:
        """The folders of the applied deliveries, in order."""
        return [row["path"] for row in self.log().select("delivery", "path").distinct().orderBy("delivery").collect()]

    def _read(self, name: str, paths: list[str], part: str = "loaded") -> DataFrame:
        schema = SPECS[name].schema
        return self.spark.read.schema(schema).parquet(*(f"{p}/{part}/{name}" for p in paths)) if paths else self.spark.createDataFrame([], schema)

    def loaded(self, name: str) -> DataFrame:
        """All rows of a table that have been loaded."""
        return self._read(name, self._paths())

    def waiting(self, name: str) -> DataFrame:
        """The rows of a table whose order has not arrived yet."""
        return self._read(name, self._paths()[-1:], "waiting")

    def apply(self, delivery: int, orders: DataFrame, children: Mapping[str, DataFrame]) -> None:
        """Add one delivery's ``orders`` and the rows of ``children``, tables with an ``order_id``.

        Rows of a delivery with the same key are copies and count once; an order that an earlier delivery
        brought stays as it was. New rows are held against all orders, those that waited only against this
        delivery's, as all earlier ones have failed them.
        """
        if not self.log().where(F.col("delivery") == delivery).isEmpty():
            return
        earlier, path = self._paths(), f"{self.base}/delivery_{uuid.uuid4().hex}"
        stored = self._read(ORDERS, earlier).select("order_id")
        fresh = orders.dropDuplicates(["order_id"]).join(stored, "order_id", "left_anti").select(SPECS[ORDERS].columns)
        arrived = materialize_table(fresh, f"{path}/loaded/{ORDERS}").select("order_id")
        known = stored.unionAll(arrived)
        counts = []
        for name, rows in children.items():
            new = rows.dropDuplicates([SPECS[name].key]).join(known.withColumn("found", F.lit(True)), "order_id", "left")
            late = self._read(name, earlier[-1:], "waiting").join(arrived.withColumn("found", F.lit(True)), "order_id", "left")
            judged = new.withColumn("late", F.lit(False)).unionByName(late.withColumn("late", F.lit(True)))
            judged = judged.withColumn("found", F.coalesce("found", F.lit(False))).checkpoint()
            for part, chosen in (("loaded", F.col("found")), ("waiting", ~F.col("found"))):
                judged.where(chosen).select(SPECS[name].columns).write.parquet(f"{path}/{part}/{name}")
            found, is_late = F.col("found"), F.col("late")
            counts.append(judged.agg(
                F.lit(delivery).alias("delivery"), F.lit(name).alias("table_name"), F.count_if(~is_late).alias("arrived"),
                F.count_if(found & ~is_late).alias("loaded_new"), F.count_if(found & is_late).alias("loaded_late"),
                F.count_if(~found).alias("waiting"), F.lit(path).alias("path")).first())
        self.spark.createDataFrame(counts, LOG).coalesce(1).write.mode("append").parquet(f"{self.base}/log")


def incremental_load(spark: SparkSession, orders: DataFrame, children: Mapping[str, DataFrame], base: str, deliveries: int = 4) -> DataFrame:
    """Load the tables in ``deliveries`` parts, dealt out by key, and return the log of what loaded when."""
    load = DeliveryLoad(spark, base)

    def part(name: str, rows: DataFrame, number: int) -> DataFrame:
        return rows.where(F.pmod(F.col(SPECS[name].key), F.lit(deliveries)) == number - 1)

    for number in range(1, deliveries + 1):
        load.apply(number, part(ORDERS, orders, number), {name: part(name, rows, number) for name, rows in children.items()})
    return load.log().drop("path")


INCREMENTAL_LOAD_SQL = """
WITH o AS (SELECT order_id, MIN(1 + ((order_id % 4) + 4) % 4) AS came FROM shop_orders GROUP BY 1),
r AS (SELECT 'order_lines' AS table_name, line_id AS id, ANY_VALUE(order_id) AS order_id FROM order_lines GROUP BY line_id
      UNION ALL SELECT 'payment_history', payment_id, ANY_VALUE(order_id) FROM payment_history GROUP BY payment_id),
j AS (SELECT r.table_name, 1 + ((r.id % 4) + 4) % 4 AS came, o.came AS parent FROM r LEFT JOIN o ON o.order_id = r.order_id),
d AS (SELECT * FROM (VALUES (1), (2), (3), (4)) v(delivery), (VALUES ('order_lines'), ('payment_history')) t(table_name))
SELECT CAST(d.delivery AS INTEGER) AS delivery, d.table_name,
       CAST(COUNT(*) FILTER (WHERE came = delivery) AS BIGINT) AS arrived,
       CAST(COUNT(*) FILTER (WHERE came = delivery AND parent <= came) AS BIGINT) AS loaded_new,
       CAST(COUNT(*) FILTER (WHERE parent = delivery AND came < delivery) AS BIGINT) AS loaded_late,
       CAST(COUNT(*) FILTER (WHERE came <= delivery AND (parent IS NULL OR parent > delivery)) AS BIGINT) AS waiting
FROM d LEFT JOIN j ON j.table_name = d.table_name GROUP BY 1, 2
"""
