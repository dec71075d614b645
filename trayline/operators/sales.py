"""Sales analytics: product ranking and delivered-order counts over a date range.

The ranking filters delivered orders on the scan (status and order_date are
pushed to Parquet), keeps their lines with a semi-join on the order id,
aggregates units and revenue per line identity with partial (map-side)
aggregation, and takes the top k with a single bounded sort.  Only the k
winning groups are ever ordered globally.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trayline.operators.orders import DEFAULT_AS_OF


def resolve_range(start: dt.date | str | None, end: dt.date | str | None,
                  as_of: dt.datetime | None = None) -> tuple[dt.date, dt.date]:
    """The date range a report uses.

    A missing end is the UTC date of as_of; a missing start is end minus 7
    days (so the default range spans eight days).  A reversed range is an
    error only when both ends were given.
    """
    as_of = as_of or DEFAULT_AS_OF
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc)
    s, e = as_date(start), as_date(end)
    if s is not None and e is not None and s > e:
        raise ValueError(f"start {s} is after end {e}")
    if e is None:
        e = as_of.date()
    if s is None:
        s = e - dt.timedelta(days=7)
    return s, e


def as_date(value: dt.date | str | None) -> dt.date | None:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def delivered_in_range(meal_orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return meal_orders.where((F.col("status") == F.lit("delivered"))
                             & F.col("order_date").between(F.lit(start), F.lit(end)))


def top_products(meal_orders: DataFrame, order_lines: DataFrame, start=None, end=None,
                 k: int = 3, as_of: dt.datetime | None = None) -> DataFrame:
    """The k line identities (code, name, emoji) with the most units sold.

    Ties on units go to product_code, name, emoji ascending (code point
    order, nulls last).  pct_of_leader is 100 x units / units of rank 1.
    """
    s, e = resolve_range(start, end, as_of)
    orders = delivered_in_range(meal_orders, s, e).select(F.col("id").alias("order_id"))
    lines = order_lines.join(orders, "order_id", "left_semi")
    groups = (lines.groupBy("product_code", "name", "emoji")
              .agg(F.sum(F.col("qty").cast("bigint")).alias("units"),
                   F.sum("subtotal").cast("decimal(18,2)").alias("revenue")))
    return ranked_sales(groups, k)


def ranked_sales(groups: DataFrame, k: int) -> DataFrame:
    """The top k of summed sales per line identity; see ``top_products``."""
    ranking = [F.col("units").desc_nulls_last(), F.col("product_code").asc_nulls_last(),
               F.col("name").asc_nulls_last(), F.col("emoji").asc_nulls_last()]
    top = groups.orderBy(*ranking).limit(k)
    # Rank and leader share over the k kept rows only.
    w = Window.orderBy(*ranking)
    leader = F.first(F.col("units")).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "product_code", "name", "emoji",
        "units", "revenue",
        (F.lit(100.0) * F.col("units") / F.when(leader == 0, F.lit(1)).otherwise(leader)).cast("double")
        .alias("pct_of_leader"))


def delivered_count(meal_orders: DataFrame, start=None, end=None,
                    as_of: dt.datetime | None = None) -> DataFrame:
    """Delivered orders in the range, with the range actually used."""
    s, e = resolve_range(start, end, as_of)
    return delivered_in_range(meal_orders, s, e).agg(
        F.lit(s).alias("from_date"), F.lit(e).alias("to_date"),
        F.count(F.lit(1)).cast("bigint").alias("delivered_orders"))


def sales_dashboard(meal_orders: DataFrame, order_lines: DataFrame, start=None, end=None,
                    k: int = 3, as_of: dt.datetime | None = None) -> DataFrame:
    """The ranking with the delivered count on every row.

    With no delivered line in range, a single row with null ranking columns.
    """
    s, e = resolve_range(start, end, as_of)
    ranking = (top_products(meal_orders, order_lines, s, e, k, as_of).drop("pct_of_leader")
               .withColumn("from_date", F.lit(s)).withColumn("to_date", F.lit(e)))
    count = delivered_count(meal_orders, s, e, as_of)
    # One count row joined to at most k ranking rows on the range itself.
    return (count.join(ranking, ["from_date", "to_date"], "left")
            .select("rank", "product_code", "name", "emoji", "units", "revenue",
                    "from_date", "to_date", "delivered_orders"))


def daily_sales(meal_orders: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Delivered orders, units and revenue per order_date and current product category.

    Lines of products no longer on the menu fall in a null category.  The
    per-(date, category) sums aggregate partially before the shuffle; the
    menu is joined by broadcast behind a row check.
    """
    delivered = meal_orders.where(F.col("status") == F.lit("delivered")).select(
        F.col("id").alias("order_id"), "order_date")
    cats = products.select("product_code", "category")
    lines = (order_lines.select("order_id", "product_code", "qty", "subtotal")
             .join(delivered, "order_id")
             .join(cats, "product_code", "left"))
    return (lines.groupBy("order_date", "category")
            .agg(F.countDistinct("order_id").cast("bigint").alias("orders"),
                 F.sum(F.col("qty").cast("bigint")).alias("units"),
                 F.sum("subtotal").cast("decimal(18,2)").alias("revenue")))


# ---------------------------------------------------------------- maintained sums

SALES_KEY = ["order_date", "product_code", "name", "emoji"]


def delivery_changes(changed: DataFrame, earlier: DataFrame | None, meal_orders: DataFrame) -> DataFrame:
    """(order_id, order_date, sign) of orders that entered (1) or left (-1) delivered.

    ``changed`` and ``earlier`` hold statuses (order_id, seq, new_status): the
    latest ones, and those known before; without one, the stored status counts.
    """
    orders = meal_orders.select(F.col("id").alias("order_id"), "order_date", "status")
    j = changed.select("order_id", "new_status").join(orders, "order_id")
    if earlier is not None:
        before = earlier.groupBy("order_id").agg(F.max_by("new_status", "seq").alias("_before"))
        j = j.join(before, "order_id", "left").withColumn("status", F.coalesce("_before", "status"))
    was, now = (F.coalesce(F.col(c) == "delivered", F.lit(False)).cast("int") for c in ("status", "new_status"))
    return j.select("order_id", "order_date", (now - was).alias("sign")).where("sign <> 0")


def sales_of(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """What orders (order_id, order_date, sign) add to or take from the sums per SALES_KEY."""
    per_order = (order_lines.join(orders, "order_id").groupBy("order_id", "sign", *SALES_KEY)
                 .agg(F.count("*").alias("lines"), F.sum(F.col("qty").cast("bigint")).alias("units"),
                      F.sum(F.coalesce("subtotal", F.lit(0))).alias("revenue")))
    return per_order.groupBy(*SALES_KEY).agg(
        F.sum("sign").alias("orders"), F.sum(F.col("sign") * F.col("units")).alias("units"),
        F.sum(F.col("sign") * F.col("revenue")).cast("decimal(18,2)").alias("revenue"))


def summed_sales(parts: DataFrame) -> DataFrame:
    """Current sums from all additions and retractions; groups without an order are gone."""
    return (parts.groupBy(*SALES_KEY).agg(F.sum("orders").alias("orders"), F.sum("units").alias("units"),
                                          F.sum("revenue").cast("decimal(18,2)").alias("revenue"))
            .where("orders > 0"))


def top_products_from_sums(sums: DataFrame, start=None, end=None, k: int = 3, as_of: dt.datetime | None = None) -> DataFrame:
    """``top_products`` answered from maintained sums, without reading orders or lines."""
    s, e = resolve_range(start, end, as_of)
    groups = (sums.where(F.col("order_date").between(F.lit(s), F.lit(e))).groupBy("product_code", "name", "emoji")
              .agg(F.sum("units").alias("units"), F.sum("revenue").cast("decimal(18,2)").alias("revenue")))
    return ranked_sales(groups, k)


def delivered_count_from_sums(days: DataFrame, start=None, end=None, as_of: dt.datetime | None = None) -> DataFrame:
    """``delivered_count`` answered from the delivered orders per day (order_date, delivered)."""
    s, e = resolve_range(start, end, as_of)
    return days.where(F.col("order_date").between(F.lit(s), F.lit(e))).agg(
        F.lit(s).alias("from_date"), F.lit(e).alias("to_date"), F.coalesce(F.sum("delivered"), F.lit(0)).alias("delivered_orders"))
