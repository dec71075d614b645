"""Forecast quality, and what the repair jobs leave behind."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from trayline.operators.insights import demand_forecast
from trayline.plans.maintenance_jobs import merge_duplicate_accounts, reconcile_order_totals
from trayline.plans.order_jobs import tables
from trayline.session import new_run_dir
from trayline.sources.tables import TableSet

FIRST = dt.date(2026, 6, 24)


def test_forecast_beats_last_week_and_zero(spark):
    t = tables(spark, data_dir("sf0.01"))
    found = {(r.product_code, r.order_date): r.units for r in demand_forecast(t.products, t.meal_orders, t.order_lines).collect()}
    orders = t.meal_orders.where(~F.col("status").eqNullSafe("cancelled")).select(F.col("id").alias("order_id"), "order_date")
    sold = {(r.product_code, r.order_date): r.n for r in t.order_lines.where("qty > 0").join(orders, "order_id")
            .groupBy("product_code", "order_date").agg(F.sum("qty").alias("n")).collect()}
    assert len(found) == 7 * t.products.select("product_code").distinct().count()
    assert min(found.values()) >= 0

    def error(guess):
        return sum((sold.get(k, 0) - guess(k)) ** 2 for k in found)

    assert error(found.get) < error(lambda k: 0)
    assert error(found.get) < error(lambda k: sold.get((k[0], k[1] - dt.timedelta(days=7)), 0))


def test_forecast_ignores_later_orders(spark):
    t = tables(spark, data_dir("sf0.001"))
    whole = demand_forecast(t.products, t.meal_orders, t.order_lines, FIRST)
    earlier = demand_forecast(t.products, t.meal_orders.where(F.col("order_date") < F.lit(FIRST)), t.order_lines, FIRST)
    assert whole.exceptAll(earlier).isEmpty() and earlier.exceptAll(whole).isEmpty()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_merging_accounts_keeps_all_money_and_is_done_once(spark, dataset):
    before = tables(spark, data_dir(dataset))
    out = new_run_dir(spark, "merge")
    merged = merge_duplicate_accounts(before, out)
    after = TableSet(spark, out, fallback=before)
    held = F.struct(*[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(18,2)") for c in ("wallet_balance", "points", "total_spent")])
    assert before.students.agg(held).first() == after.students.agg(held).first()
    removed = spark.read.parquet(f"{out}/removed_accounts.parquet")
    assert removed.count() == merged.agg(F.sum(F.col("accounts") - 1)).first()[0]
    assert after.students.count() == before.students.count() - removed.count()
    assert after.meal_orders.count() == before.meal_orders.count()
    assert merge_duplicate_accounts(after, new_run_dir(spark, "merge")).isEmpty()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_reconciling_again_reports_all_but_repeated_lines(spark, dataset):
    before = tables(spark, data_dir(dataset))
    out = new_run_dir(spark, "reconcile")
    first = reconcile_order_totals(before, out)
    after = TableSet(spark, out, fallback=before)
    second = reconcile_order_totals(after, new_run_dir(spark, "reconcile"))
    left = first.where("cause <> 'repeated_lines'")
    assert left.exceptAll(second).isEmpty() and second.exceptAll(left).isEmpty()
    assert after.order_lines.count() + spark.read.parquet(f"{out}/removed_lines.parquet").count() == before.order_lines.count()
