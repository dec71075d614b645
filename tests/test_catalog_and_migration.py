"""Recommendations (distinct, repeatable, evenly spread) and schema migration (idempotent)."""

from __future__ import annotations

import tempfile
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import data_dir
from trayline.operators import catalog as C
from trayline.plans.maintenance_jobs import snapshot_migration
from trayline.sources.tables import TableSet, evolve_schema


def test_recommendations_are_distinct_repeatable_and_spread(spark):
    t = TableSet(spark, data_dir("sf0.01"))
    candidates = {r["product_code"] for r in t.products.where("available = true").collect()}
    first = C.recommend_products(t.students, t.products, k=3, seed=11).collect()
    again = C.recommend_products(t.students, t.products, k=3, seed=11).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    per_student: dict[int, list] = {}
    for r in first:
        per_student.setdefault(r["student_id"], []).append((r["slot"], r["product_code"]))
    assert len(per_student) == t.students.count()
    for picks in per_student.values():
        assert sorted(s for s, _ in picks) == [1, 2, 3]
        assert len({p for _, p in picks}) == 3
        assert {p for _, p in picks} <= candidates
    counts = Counter(r["product_code"] for r in first)
    mean = len(first) / len(candidates)
    assert len(counts) == len(candidates)
    assert max(counts.values()) <= 4 * mean
    other = C.recommend_products(t.students, t.products, k=3, seed=12).collect()
    assert sorted(map(tuple, other)) != sorted(map(tuple, first))


def test_recommendations_with_few_candidates(spark):
    t = TableSet(spark, data_dir("sf0.001"))
    two = t.products.withColumn("available", F.col("product_code").isin("p01", "p02"))
    got = C.recommend_products(t.students, two, k=3, seed=5).collect()
    assert {r["slot"] for r in got} == {1, 2}
    assert {r["product_code"] for r in got} == {"p01", "p02"}


def test_evolve_schema_adds_wallet_columns_once(spark):
    t = TableSet(spark, data_dir("odd"))
    old = t.students.drop("wallet_balance", "points")
    once = evolve_schema(old, "students")
    twice = evolve_schema(once, "students")
    assert once.columns == t.students.columns
    assert {r["wallet_balance"] for r in once.select("wallet_balance").collect()} == {Decimal("0.00")}
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    kept = t.students.select("id", "total_spent").collect()
    assert sorted(map(tuple, once.select("id", "total_spent").collect())) == sorted(map(tuple, kept))


def test_snapshot_migration_is_idempotent(spark):
    src = TableSet(spark, data_dir("odd"))
    first_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/m"
    counts = {r["table_name"]: r["row_count"] for r in snapshot_migration(src, first_dir).collect()}
    assert counts["students"] == src.students.count()
    first = TableSet(spark, first_dir, fallback=src)
    second_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/m"
    snapshot_migration(first, second_dir)
    second = TableSet(spark, second_dir)
    for name in ("students", "products", "ingredients", "recipes", "meal_orders", "order_lines"):
        a = sorted(map(tuple, TableSet(spark, first_dir)[name].collect()), key=repr)
        b = sorted(map(tuple, second[name].collect()), key=repr)
        assert a == b, name
    admins = first.students.where(F.col("is_admin") == F.lit(False))
    assert {r["wallet_balance"] for r in admins.collect()} <= {Decimal("100.00")}
