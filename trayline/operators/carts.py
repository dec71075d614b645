"""Shopping carts: fold cart taps into final carts and total them.

A cart line's quantity follows taps in seq order: add is +1 (for an
available product), decrement is -1 but never below zero, remove empties
the line.  Only taps after a line's last remove matter, and the rest is a
running sum floored at zero, computed range by range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.functions.sequences import floored_running_sum, range_bounds
from trayline.operators.accounts import zero
from trayline.sources.schemas import MONEY
from trayline.sources.tables import distinct_commands


def consolidate_carts(cart_events: DataFrame, products: DataFrame) -> DataFrame:
    """Final cart lines: cart_id, product_code, student_id, qty (> 0 only)."""
    # Ranges of seq come from a scan of the log's seq column alone.
    bounds = range_bounds(cart_events.select("seq"), "seq")
    taps = distinct_commands(cart_events)
    ev = taps.where(F.col("action").isin("add", "decrement", "remove"))
    avail = products.where(F.col("available") == F.lit(True)).select("product_code").withColumn(
        "_ok", F.lit(True))
    ev = ev.join(avail, "product_code", "left")
    ev = ev.where((F.col("action") != "add") | F.col("_ok").isNotNull())
    line = ["cart_id", "product_code"]
    last_remove = (ev.where(F.col("action") == "remove").groupBy(*line)
                   .agg(F.max("seq").alias("_cut")))
    ev = ev.join(last_remove, line, "left")
    live = ev.where(F.col("_cut").isNull() | (F.col("seq") > F.col("_cut")))
    live = (live.withColumn("_d", F.when(F.col("action") == "add", 1).otherwise(-1).cast("bigint"))
            .withColumn("_floor", F.lit(True)).withColumn("_start", F.lit(0).cast("bigint")))
    run = floored_running_sum(live, line, ["seq"], "_d", "_floor", "_start", "_q", bounds=bounds)
    final = (run.groupBy("cart_id", "product_code")
             .agg(F.max_by("_q", "seq").alias("qty")))
    owners = (taps.groupBy("cart_id")
              .agg(F.max_by("student_id", "seq").alias("student_id")))
    return (final.where(F.col("qty") > 0).join(owners, "cart_id")
            .select("cart_id", "product_code", "student_id", F.col("qty").cast("int").alias("qty")))


def cart_totals(carts: DataFrame, products: DataFrame, students: DataFrame) -> DataFrame:
    """Per cart: units, amount at current prices, sold_out, and wallet coverage."""
    p = products.select("product_code", "price", "available", F.lit(True).alias("_known"))
    j = carts.join(p, "product_code", "left")
    per_cart = j.groupBy("cart_id").agg(
        F.max("student_id").alias("student_id"),
        F.sum(F.col("qty").cast("bigint")).alias("units"),
        F.sum((F.col("qty") * F.col("price")).cast(MONEY)).cast(MONEY).alias("amount"),
        F.bool_or(F.col("_known").isNull() | ~F.coalesce(F.col("available") == F.lit(True), F.lit(False)))
        .alias("sold_out"))
    s = students.select(F.col("id").alias("student_id"), "wallet_balance", F.lit(True).alias("_acct"))
    return (per_cart.join(s, "student_id", "left")
            .select("cart_id", "student_id", "units", "amount", "sold_out",
                    (F.col("_acct").isNotNull() & (F.coalesce("wallet_balance", zero()) >= F.col("amount")))
                    .alias("covered")))
