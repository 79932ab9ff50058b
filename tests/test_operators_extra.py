"""Operators without a DuckDB statement, checked against brute force on
rows built here, and the error bounds of the approximate jobs."""

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F
from dimforge.operators.facts import salted_aggregate
from dimforge.operators.reduced import reduced_by_dimension

D = dt.date


def test_salted_sum_equals_plain_sum(spark):
    # Made-up rows with one key holding most of them, NULL keys included.
    rows = [("hot", i % 7) for i in range(3000)] + [("a", 1), ("b", 2), (None, 5)]
    df = spark.createDataFrame(rows, "k string, v int")
    salted = salted_aggregate(df, ["k"], {"n": F.count("*"), "s": F.sum("v")}, ["v"], n=8)
    want = defaultdict(lambda: [0, 0])
    for k, v in rows:
        want[k][0] += 1
        want[k][1] += v
    assert {r.k: [r.n, r.s] for r in salted.collect()} == dict(want)


def test_reduced_by_dimension_at_both_boundaries(spark):
    # Made-up monthly arrays and a type-2 browser history of two users.
    reduced = spark.createDataFrame(
        [(Decimal(1), D(2023, 1, 1), [1.0, 2.0, 3.0]), (Decimal(2), D(2023, 1, 1), [5.0, 0.0])],
        "user_id decimal(38,0), month_start date, metric_array array<float>")
    scd = spark.createDataFrame(
        [(Decimal(1), "A", D(2022, 12, 1), D(2023, 1, 10)),
         (Decimal(1), "B", D(2023, 1, 11), D(2023, 2, 28)),
         (Decimal(2), "B", D(2023, 1, 1), D(2023, 1, 31))],
        "user_id decimal(38,0), browser string, valid_from date, valid_to date")
    start = reduced_by_dimension(reduced, scd, ["user_id"], ["browser"], "month_start",
                                 "metric_array", "valid_from", "valid_to", at="start")
    end = reduced_by_dimension(reduced, scd, ["user_id"], ["browser"], "month_start",
                               "metric_array", "valid_from", "valid_to", at="end")
    assert {r.browser: (list(r.total_array), r.users) for r in start.collect()} == {
        "A": ([1, 2, 3], 1), "B": ([5, 0], 1)}
    assert {r.browser: (list(r.total_array), r.users) for r in end.collect()} == {
        "B": ([6, 2, 3], 2)}
