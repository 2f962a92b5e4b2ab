"""Order lines meet their orders across micro-batches."""

from __future__ import annotations

import datetime as dt

from shopwright.streaming.daily_revenue import join_lines

DAY, NEXT = dt.date(2024, 5, 1), dt.date(2024, 5, 2)


def test_lines_wait_for_their_order_and_repeats_are_dropped(spark):
    line = "line_id bigint, order_id bigint, amount decimal(18,2)"
    new = spark.createDataFrame([(1, 10, None), (2, 10, None), (2, 10, None), (None, 10, None), (3, 99, None)], line)
    seen = spark.createDataFrame([(1,), (None,)], "line_id bigint")
    waiting = spark.createDataFrame([(7, 20, None)], line)
    orders = spark.createDataFrame([(10, DAY, 0), (10, NEXT, 1), (20, NEXT, 1)], "order_id bigint, order_date date, batch bigint")
    rows = {r["line_id"]: (r["fresh"], r["order_date"], r["known"]) for r in join_lines(new, seen, waiting, orders).collect()}
    assert rows == {2: (True, DAY, True), 3: (True, None, None), 7: (False, NEXT, True)}
