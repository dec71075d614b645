"""Planning and marketing reports: demand forecast, buying list, baskets, cohorts, student spend.

Every report first sums the large order and line tables down to what it
compares (units per product and weekday, distinct baskets, student months) and
joins the small catalogues to those sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trayline.functions.text import code_key
from trayline.operators.accounts import resolve_accounts, zero
from trayline.operators.orders import order_stars
from trayline.operators.sales import as_date, resolve_range
from trayline.sources.schemas import MONEY

# Orders in these statuses have taken their ingredients from stock.
STOCK_USED = ("preparing", "ready", "delivered", "noshow")


def demand_forecast(products: DataFrame, meal_orders: DataFrame, order_lines: DataFrame,
                    first_day: dt.date | str = "2026-06-24", days: int = 7, weeks: int = 12) -> DataFrame:
    """Expected units of each menu product on each of ``days`` dates from ``first_day``.

    A product's mean daily units over the ``weeks`` before first_day, times how
    busy the whole cafeteria is on that weekday compared with a mean day.  One
    product sells too little for a weekday pattern of its own.  Cancelled
    orders, lines without a positive quantity and orders from first_day on do
    not count; without any sale the forecast is 0.
    """
    first = as_date(first_day)
    past = F.col("order_date").between(F.lit(first - dt.timedelta(weeks=weeks)), F.lit(first - dt.timedelta(days=1)))
    orders = (meal_orders.where(past & ~F.col("status").eqNullSafe("cancelled"))
              .select(F.col("id").alias("order_id"), F.weekday("order_date").alias("weekday")))
    sold = (order_lines.where(F.col("qty") > 0).select("order_id", "product_code", "qty").join(orders, "order_id")
            .groupBy("product_code", "weekday").agg(F.sum("qty").alias("units")))
    daily = sold.groupBy("product_code").agg((F.sum("units") / (7 * weeks)).alias("daily"))
    busy = sold.groupBy("weekday").agg(F.sum("units").alias("units"))
    busy = busy.select("weekday", (7 * F.col("units") / F.sum("units").over(Window.partitionBy())).alias("busy"))
    dates = F.sequence(F.lit(first), F.lit(first + dt.timedelta(days=days - 1)))
    return (products.select("product_code").distinct().join(daily, "product_code", "left")
            .withColumn("order_date", F.explode(dates)).withColumn("weekday", F.weekday("order_date"))
            .join(busy, "weekday", "left")
            .select("product_code", "order_date", F.coalesce(F.col("daily") * F.col("busy"), F.lit(0.0)).alias("units")))


def student_spend_summary(meal_orders: DataFrame, order_lines: DataFrame, products: DataFrame, students: DataFrame,
                          start=None, end=None, as_of: dt.datetime | None = None) -> DataFrame:
    """Orders, delivered spend, refunds and points earned per student over a date range.

    Students are lower-cased login codes; student_id is the account with the
    lowest id under that code, null if there is none.
    """
    s, e = resolve_range(start, end, as_of)
    orders = meal_orders.where(F.col("order_date").between(F.lit(s), F.lit(e)) & F.col("student_codigo").isNotNull())
    delivered = orders.where(F.col("status") == "delivered")
    lines = order_lines.join(delivered.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    stars = order_stars(delivered, lines, products).withColumnRenamed("order_id", "id")

    def spent(status: str):
        return F.coalesce(F.sum(F.when(F.col("status") == status, F.col("total"))), zero()).cast(MONEY)

    per_student = (orders.join(stars, "id", "left").groupBy(code_key(F.col("student_codigo")).alias("code_key"))
                   .agg(F.count("*").alias("orders"), spent("delivered").alias("delivered_spend"),
                        spent("cancelled").alias("refunds"),
                        F.coalesce(F.sum("stars"), F.lit(0).cast("bigint")).alias("points_earned")))
    return (per_student.join(resolve_accounts(students), "code_key", "left")
            .select(F.col("code_key").alias("student_key"), "student_id", "orders", "delivered_spend", "refunds",
                    "points_earned"))


def bought_together(meal_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """How often two products share a delivered order, for every ordered pair that does at least once.

    Orders with the same set of products are counted first, so pairs are only
    formed once per distinct basket.
    """
    delivered = meal_orders.where(F.col("status") == "delivered").select(F.col("id").alias("order_id"))
    held = order_lines.where((F.col("qty") > 0) & F.col("product_code").isNotNull()).select("order_id", "product_code")
    baskets = (held.join(delivered, "order_id", "left_semi")
               .groupBy("order_id").agg(F.array_sort(F.collect_set("product_code")).alias("codes"))
               .groupBy("codes").agg(F.count("*").alias("n")))
    single = baskets.select(F.explode("codes").alias("code"), "n").groupBy("code").agg(F.sum("n").alias("holding"))
    pairs = (baskets.select("codes", "n", F.posexplode("codes").alias("at", "a"))
             .select("a", F.explode(F.expr("slice(codes, at + 2, size(codes))")).alias("b"), "n")
             .groupBy("a", "b").agg(F.sum("n").alias("together")))
    both_ways = F.explode(F.array(F.struct(F.col("a").alias("product_code"), F.col("b").alias("other_code")),
                                  F.struct(F.col("b").alias("product_code"), F.col("a").alias("other_code"))))
    total = baskets.agg(F.sum("n")).scalar()
    return (pairs.select(both_ways.alias("pair"), "together").select("pair.*", "together")
            .join(single.toDF("product_code", "holding"), "product_code")
            .join(single.toDF("other_code", "other_holding"), "other_code")
            .select("product_code", "other_code", "together", (F.col("together") / F.col("holding")).alias("confidence"),
                    (F.col("together").cast("double") * total
                     / (F.col("holding").cast("double") * F.col("other_holding"))).alias("lift")))


def stock_cover(ingredients: DataFrame, recipes: DataFrame, meal_orders: DataFrame, order_lines: DataFrame,
                start=None, end=None, as_of: dt.datetime | None = None) -> DataFrame:
    """Days each ingredient's stock lasts at its mean daily use over a date range; null if it was not used.

    Use is what the current recipes need for the orders the kitchen started in
    the range.  A null or negative stock lasts 0 days.
    """
    s, e = resolve_range(start, end, as_of)
    started = meal_orders.where(F.col("status").isin(*STOCK_USED) & F.col("order_date").between(F.lit(s), F.lit(e)))
    sold = (order_lines.where(F.col("qty") > 0).select("order_id", "product_code", "qty")
            .join(started.select(F.col("id").alias("order_id")), "order_id", "left_semi")
            .groupBy("product_code").agg(F.sum("qty").alias("units")))
    used = (recipes.where(F.col("qty_required") > 0).join(sold, "product_code")
            .groupBy("ingredient_id").agg(F.sum(F.col("units") * F.col("qty_required")).alias("used")))
    stock = F.greatest(F.coalesce("stock", F.lit(0)), F.lit(0))
    return (ingredients.select(F.col("id").alias("ingredient_id"), "name", "stock").join(used, "ingredient_id", "left")
            .withColumn("used", F.coalesce("used", F.lit(0).cast("bigint")))
            .withColumn("daily_use", F.col("used") / ((e - s).days + 1))
            .withColumn("days_left", F.when(F.col("used") > 0, stock / F.col("daily_use"))))


def student_retention(meal_orders: DataFrame) -> DataFrame:
    """Monthly cohorts of students by first delivered order: who comes back in each later month, and their spend."""
    months = (meal_orders.where((F.col("status") == "delivered") & F.col("order_date").isNotNull()
                                & F.col("student_codigo").isNotNull())
              .groupBy(code_key(F.col("student_codigo")).alias("student"),
                       F.trunc("order_date", "month").alias("month"))
              .agg(F.count("*").alias("orders"), F.sum("total").alias("revenue")))
    cohorts = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("student")))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = (cohorts.groupBy("cohort_month", later.alias("months_later"))
              .agg(F.count("*").alias("students"), F.sum("orders").alias("orders"),
                   F.coalesce(F.sum("revenue"), zero()).cast(MONEY).alias("revenue")))
    # All students of a cohort order in its first month, which is also its largest count.
    size = F.max("students").over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_later", size.alias("cohort_size"), "students", "orders", "revenue",
                         (F.col("students") / size).alias("share"))
