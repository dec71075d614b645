"""Repairs of state tables: accounts registered twice and order lines inserted twice.

Both find the few affected keys with one grouped aggregate and join them back,
so unaffected rows pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.functions.text import code_key
from trayline.operators.accounts import zero
from trayline.sources.schemas import MONEY

BALANCES = ("wallet_balance", "points", "total_spent")
LINE_CONTENT = ("order_id", "product_code", "name", "emoji", "qty", "unit_price", "subtotal")


def repeated_accounts(students: DataFrame) -> DataFrame:
    """(code_key, student_id, codigo, accounts, balances): login codes held by several accounts.

    The account with the lowest id stays; the balances are the sums of all.
    """
    return (students.where(F.col("codigo").isNotNull()).groupBy(code_key(F.col("codigo")).alias("code_key"))
            .agg(F.min("id").alias("student_id"), F.min_by("codigo", "id").alias("codigo"), F.count("*").alias("accounts"),
                 *[F.sum(F.coalesce(F.col(c), zero())).cast(MONEY).alias(c) for c in BALANCES])
            .where("accounts > 1"))


def merge_accounts(students: DataFrame, repeated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(students after the merge, removed ids as (removed_id, kept_id))."""
    merged = repeated.select("code_key", F.col("student_id").alias("_kept"), *[F.col(c).alias(f"_{c}") for c in BALANCES])
    found = students.withColumn("code_key", code_key(F.col("codigo"))).join(merged, "code_key", "left")
    gone = F.col("_kept").isNotNull() & (F.col("id") != F.col("_kept"))
    balances = {c: F.when(F.col("_kept").isNotNull(), F.col(f"_{c}")).otherwise(F.col(c)) for c in BALANCES}
    return (found.where(~gone).withColumns(balances).select(students.columns),
            found.where(gone).select(F.col("id").alias("removed_id"), F.col("_kept").alias("kept_id")))


def readdress_orders(meal_orders: DataFrame, repeated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(orders under the kept login codes, number of changed orders as (code_key, orders_changed))."""
    kept = repeated.select("code_key", F.col("codigo").alias("_codigo"))
    found = meal_orders.withColumn("code_key", code_key(F.col("student_codigo"))).join(kept, "code_key", "left")
    changed = (found.where(F.col("student_codigo") != F.col("_codigo"))
               .groupBy("code_key").agg(F.count("*").alias("orders_changed")))
    return found.withColumn("student_codigo", F.coalesce("_codigo", "student_codigo")).select(meal_orders.columns), changed


def reconcile_order_totals(meal_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders whose stored total is null or differs from the sum of their lines, with the cause.

    once_total counts lines that agree in everything but their id once; where
    it equals the stored total, the order's lines were inserted twice.
    """
    subtotal = F.coalesce("subtotal", zero())
    sums = (order_lines.where(F.col("order_id").isNotNull()).groupBy(*LINE_CONTENT).agg(F.count("*").alias("n"))
            .groupBy("order_id").agg(F.sum(subtotal * F.col("n")).alias("lines_total"), F.sum(subtotal).alias("once_total")))
    total, once = F.col("total"), F.col("once_total")
    cause = F.when(total.isNull(), "missing_total").when(total == once, "repeated_lines").otherwise("other")
    return (meal_orders.select(F.col("id").alias("order_id"), "total").join(sums, "order_id", "left")
            .withColumns({c: F.coalesce(c, zero()).cast(MONEY) for c in ("lines_total", "once_total")})
            .where(total.isNull() | (total != F.col("lines_total")))
            .select("order_id", "total", "lines_total", "once_total", cause.alias("cause")))


def surplus_lines(order_lines: DataFrame, findings: DataFrame) -> DataFrame:
    """Lines to remove from orders with cause repeated_lines: all but the lowest id of each set of copies."""
    orders = findings.where(F.col("cause") == "repeated_lines").select("order_id")
    lines = order_lines.join(orders, "order_id", "left_semi")
    return lines.join(lines.groupBy(*LINE_CONTENT).agg(F.min("id").alias("id")).select("id"), "id", "left_anti")
