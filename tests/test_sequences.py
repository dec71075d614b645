"""Order-dependent helpers against brute-force loops."""

from __future__ import annotations

import bisect
import random
import tempfile
import time
from decimal import Decimal

from pyspark.sql import functions as F

from trayline.functions import sequences
from trayline.functions.sequences import consecutive_numbers, floored_running_sums, range_bounds
from trayline.plans.order_jobs import link_lines_by_code


def brute_force(start: int, steps: list[tuple[int, bool]]) -> list[int]:
    x, out = start, []
    for d, floor in steps:
        x = max(0, x + d) if floor else x + d
        out.append(x)
    return out


def test_floored_running_sum_matches_loop(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    seq = 0
    for key in range(6):
        start = rng.choice([0, 5, 40, -3])
        # Key 0 is hot: it holds most steps, so it spans many ranges.
        n = 600 if key == 0 else rng.randint(0, 40)
        steps, seqs = [], []
        for _ in range(n):
            seq += rng.randint(1, 3)
            d, floor = rng.randint(-9, 7), rng.random() < 0.6
            steps.append((d, floor))
            seqs.append(seq)
            rows.append((key, seq, d, floor, start))
        for s, v in zip(seqs, brute_force(start, steps)):
            expected[(key, s)] = v
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k long, seq long, d long, fl boolean, x0 long")
    out = floored_running_sums(df, "k", ["seq"], [("d", "fl", "x0", "x")], buckets=9)
    got = {(r["k"], r["seq"]): r["x"] for r in out.collect()}
    assert got == {k: Decimal(v) for k, v in expected.items()}


def test_two_running_sums_share_one_split(spark):
    rows = [(1, s, 1, -2, s % 2 == 0, True, 0, 3) for s in range(1, 30)]
    df = spark.createDataFrame(rows, "k long, seq long, a long, b long, fa boolean, fb boolean, x0 long, y0 long")
    out = floored_running_sums(df, "k", ["seq"], [("a", "fa", "x0", "x"), ("b", "fb", "y0", "y")], buckets=4)
    got = sorted((r["seq"], int(r["x"]), int(r["y"])) for r in out.collect())
    ys = brute_force(3, [(-2, True)] * 29)
    assert [g[1] for g in got] == list(range(1, 30))
    assert [g[2] for g in got] == ys


def test_consecutive_numbers_are_gapless_and_ordered(spark):
    rng = random.Random(3)
    seqs = rng.sample(range(10**12, 10**12 + 10**7), 2000)
    df = spark.createDataFrame([(s, s % 3) for s in seqs], "seq long, part int")
    out = consecutive_numbers(df, ["seq", "part"], "n", first=43, buckets=7).collect()
    by_seq = sorted((r["seq"], r["n"]) for r in out)
    assert [n for _, n in by_seq] == list(range(43, 43 + 2000))


def test_consecutive_numbers_on_empty_input(spark):
    df = spark.createDataFrame([], "seq long")
    assert consecutive_numbers(df, ["seq"], "n").count() == 0


def test_rows_with_one_leading_value_spread_over_ranges(spark):
    df = spark.range(100_000).selectExpr("1 AS created", "99999 - id AS id")
    out = consecutive_numbers(df, ["created", "id"], "n", buckets=20)
    assert out.where("n <> id + 1").count() == 0 and out.count() == 100_000
    largest = (df.repartitionByRange(20, "created", "id").groupBy(F.spark_partition_id()).count()
               .agg(F.max("count")).first()[0])
    assert largest < 10_000


def test_ranges_keep_shrinking_as_more_are_asked_for(spark):
    bounds = range_bounds(spark.range(20_000).withColumnRenamed("id", "seq"), "seq", 400)
    gaps = [b - a for a, b in zip(bounds, bounds[1:])]
    assert len(bounds) > 350 and max(gaps) <= 100


def test_long_tables_are_joined_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(sequences, "PART_ROWS", 100)
    orders, lines = spark.range(1000).toDF("order_id"), spark.range(3000).selectExpr("id", "id % 1000 AS order_id")
    assert sequences.spread(100, (orders, "order_id")) == [orders]
    o, n = sequences.spread(3000, (orders, "order_id"), (lines, "order_id"))
    sizes = n.join(o.hint("merge"), "order_id").groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 20 and max(r["count"] for r in sizes) < 300 and sum(r["count"] for r in sizes) == 3000


def test_lines_that_share_one_unknown_code_are_split_over_tasks(spark):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k"}
    before = {k: spark.conf.get(k) for k in conf}
    orders = spark.range(1, 301).selectExpr("id", "concat('#', id) AS order_code").unionByName(
        spark.createDataFrame([(301, "#7")], "id bigint, order_code string"))
    lines = spark.range(0, 40_000, 1, 8).selectExpr("id AS line_no", "if(id % 100 = 0, concat('#', id div 100), '#0') AS order_code",
                                                    "'p01' AS product_code", "1 AS qty")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        linked = link_lines_by_code(lines, orders, out)
        assert {(r["line_no"], r["order_id"]) for r in linked.collect()} == {(100 * n, n) for n in range(1, 301) if n != 7}
        assert "skew=true" in linked._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert [tuple(r) for r in spark.read.parquet(f"{out}/ambiguous.parquet").collect()] == [("#7", 2, 1)]
