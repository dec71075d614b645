"""Order views: orders nested with their lines, history, boards, screens, reports.

Lines are grouped per order with one shuffle on ``order_id`` (an order has a
handful of lines, so no group is large) and attached to orders with an
equi-join on the order id.  Views that keep only a few orders (history's
newest 150, the pickup board) select the orders first and attach lines
afterwards, so only the lines of kept orders are nested.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trayline.functions.sequences import consecutive_numbers
from trayline.functions.text import JS_SPACE_CLASS, STATUS_LABELS, js_trim, label_map, money_text
from trayline.sources.schemas import ORDER_ITEM

DEFAULT_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)



def empty_items() -> Column:
    return F.array().cast(T.ArrayType(ORDER_ITEM))

STEP_NAMES = ("pending", "preparing", "ready", "delivered")

# Four-step progress labels on the last step.
DELIVERED_LABEL = "Entregado"
NOSHOW_LABEL = "No Recogido"
CANCELLED_LABEL = "Cancelado"


def ts_literal(as_of: dt.datetime | str | None) -> Column:
    """A timestamp literal for a job's notion of "now"."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        return F.to_timestamp(F.lit(as_of))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.lit(as_of.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounding towards minus infinity."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("bigint")


def minutes_since(ts: Column, as_of: Column) -> Column:
    return floor_div(F.unix_micros(as_of) - F.unix_micros(ts), 60_000_000)


def item_struct(lines_alias: str | None = None) -> Column:
    p = (lambda c: F.col(f"{lines_alias}.{c}")) if lines_alias else F.col
    return F.struct(p("product_code").alias("productCode"), p("name").alias("name"),
                    p("emoji").alias("emoji"), p("qty").alias("qty"),
                    p("unit_price").alias("unitPrice"), p("subtotal").alias("subtotal"))


def line_items(order_lines: DataFrame) -> DataFrame:
    """(order_id, items): each order's lines in line id order."""
    grouped = (order_lines.where(F.col("order_id").isNotNull())
               .groupBy("order_id")
               .agg(F.sort_array(F.collect_list(F.struct(F.col("id").alias("k"), item_struct().alias("v"))))
                    .alias("_l")))
    return grouped.select("order_id", F.transform("_l", lambda s: s["v"]).alias("items"))


def lines_of(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """The lines of these orders alone."""
    return order_lines.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")


def attach_items(orders: DataFrame, order_lines: DataFrame, selected: bool = False) -> DataFrame:
    """Add ``items`` to each order; an order without lines gets an empty list.

    ``selected`` says that ``orders`` are a part of the table, so lines of
    other orders are left out before nesting.
    """
    items = line_items(lines_of(orders, order_lines) if selected else order_lines)
    return (orders.join(items, orders["id"] == items["order_id"], "left")
            .drop("order_id")
            .withColumn("items", F.coalesce(F.col("items"), empty_items())))


def orders_with_items(meal_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Every order with all stored columns and its lines in line id order."""
    return attach_items(meal_orders, order_lines).select(*meal_orders.columns, "items")


def order_history(meal_orders: DataFrame, order_lines: DataFrame, status: str | None = None,
                  student: str | None = None, start: dt.date | str | None = None,
                  end: dt.date | str | None = None, limit: int = 150) -> DataFrame:
    """The newest ``limit`` orders matching the optional AND-ed filters, with lines.

    ``status``: None, '' or 'all' mean no filter, else exact match.
    ``student``: lower-cased code LIKE '%text%' with % and _ left as wildcards.
    ``start``/``end``: inclusive bounds on order_date.
    """
    o = meal_orders
    if status not in (None, "", "all"):
        o = o.where(F.col("status") == F.lit(status))
    if student not in (None, ""):
        o = o.where(F.lower(F.col("student_codigo")).like("%" + student.lower() + "%"))
    if start is not None:
        o = o.where(F.col("order_date") >= F.lit(start).cast("date"))
    if end is not None:
        o = o.where(F.col("order_date") <= F.lit(end).cast("date"))
    newest = [F.col("created_at").desc(), F.col("id").desc()]
    top = o.orderBy(*newest).limit(limit)
    top = top.withColumn("position", F.row_number().over(Window.orderBy(*newest)))
    return attach_items(top, order_lines, selected=True).select(
        "position", "id", "order_code", "student_codigo", "student_name", "status", "order_date",
        "created_at", "total", "items")


def order_history_documents(history: DataFrame) -> DataFrame:
    """History rows in the client's camelCase document form."""
    return history.select("position", "id", F.col("order_code").alias("orderCode"),
                          F.col("student_codigo").alias("studentCodigo"),
                          F.col("student_name").alias("studentName"), "total", "status",
                          F.col("order_date").alias("orderDate"), F.col("created_at").alias("createdAt"), "items")


def list_orders(meal_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """All orders with their lines, newest first (position 1 = newest)."""
    shown = meal_orders.select("id", "order_code", "status", "created_at", "total")
    pos = numbered(shown, ["created_at", "id"], descending=True)
    return attach_items(pos, order_lines).select(
        "position", "id", "order_code", "status", "created_at", "total", "items")


def numbered(df: DataFrame, cols: Sequence[str], descending: bool = False,
             out: str = "position") -> DataFrame:
    """A global position 1..n in the given order (nulls last), computed range by range."""
    sign = -1 if descending else 1
    keyed = df
    order_cols = []
    for i, c in enumerate(cols):
        name = f"_ord{i}"
        dtype = dict(df.dtypes)[c]
        if dtype.startswith("timestamp"):
            expr = F.unix_micros(F.col(c))
        elif dtype == "date":
            expr = F.unix_date(F.col(c)).cast("bigint")
        else:
            expr = F.col(c).cast("bigint")
        # Nulls sort last in either direction.
        keyed = keyed.withColumn(name, F.coalesce(expr * F.lit(sign), F.lit(2 ** 63 - 1)))
        order_cols.append(name)
    return consecutive_numbers(keyed, order_cols, out).drop(*order_cols)


def ready_board(meal_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders whose status is exactly ready, oldest first, with their lines."""
    ready = meal_orders.where(F.col("status") == F.lit("ready")).select(
        "id", "order_code", "student_name", "created_at")
    pos = numbered(ready, ["created_at", "id"])
    return attach_items(pos, order_lines, selected=True).select(
        "position", "id", "order_code", "student_name", "created_at", "items")


def kitchen_queue(meal_orders: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Orders not delivered, not collected or cancelled, with minutes waited and urgency."""
    now = ts_literal(as_of)
    q = meal_orders.where(~F.coalesce(F.col("status").isin("delivered", "noshow", "cancelled"), F.lit(False)))
    return urgency_view(q.select("id", "order_code", "status", "created_at"), now).select(
        "id", "order_code", "status", "minutes_waited", "urgency")


def urgency_view(df: DataFrame, now: Column) -> DataFrame:
    minutes = minutes_since(F.col("created_at"), now)
    working = F.col("status").isin("pending", "preparing")
    urgency = (F.when(working & (minutes >= 10), F.lit("high"))
               .when(working & (minutes >= 5), F.lit("medium")))
    return df.withColumn("minutes_waited", minutes).withColumn("urgency", urgency)


def step_state(status: Column, step: int) -> Column:
    """done, active, cancelled or todo for step 1..4 of the progress display."""
    idx = (F.when(status == "pending", 1).when(status == "preparing", 2)
           .when(status == "ready", 3))
    closed = status.isin("cancelled", "noshow")
    return (F.when(status == "delivered", F.lit("done"))
            .when(closed, F.lit("cancelled") if step == 4 else F.lit("done"))
            .when(idx.isNull(), F.lit("todo"))
            .when(idx > step, F.lit("done"))
            .when(idx == step, F.lit("active"))
            .otherwise(F.lit("todo")))


def order_timeline(meal_orders: DataFrame) -> DataFrame:
    """One row per (order, step) of the four-step progress display."""
    st = F.col("status")
    last_label = (F.when(st == "noshow", F.lit(NOSHOW_LABEL))
                  .when(st == "cancelled", F.lit(CANCELLED_LABEL))
                  .otherwise(F.lit(DELIVERED_LABEL)))
    steps = F.array(*[
        F.struct(F.lit(i + 1).alias("step"), F.lit(name).alias("step_name"),
                 step_state(st, i + 1).alias("state"),
                 (last_label if i == 3 else F.lit(None).cast("string")).alias("label"))
        for i, name in enumerate(STEP_NAMES)])
    return (meal_orders.select("id", F.explode(steps).alias("s"))
            .select("id", "s.step", "s.step_name", "s.state", "s.label"))


def status_counts(meal_orders: DataFrame) -> DataFrame:
    """All-time counts of pending, ready, delivered and noshow orders (exact match)."""
    return meal_orders.agg(*[F.count_if(F.col("status") == F.lit(s)).cast("bigint").alias(s)
                             for s in ("pending", "ready", "delivered", "noshow")])


def recent_keys(meal_orders: DataFrame, n: int = 10, keys: DataFrame | None = None) -> DataFrame:
    """Each student's n newest orders: student_key, position and the order columns.

    The row_number filter becomes a per-partition top-n before the shuffle,
    so the counter account's many orders are cut down where they are read.
    """
    o = meal_orders.withColumn("student_key", F.lower(F.col("student_codigo"))).where(
        F.col("student_key").isNotNull())
    if keys is not None:
        o = o.join(keys.select(F.lower(F.col(keys.columns[0])).alias("student_key")).distinct(),
                   "student_key", "left_semi")
    w = Window.partitionBy("student_key").orderBy(F.col("created_at").desc(), F.col("id").desc())
    return o.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)


def recent_orders(meal_orders: DataFrame, order_lines: DataFrame, n: int = 10,
                  keys: DataFrame | None = None) -> DataFrame:
    """Each student's n newest orders with their lines."""
    r = recent_keys(meal_orders, n, keys)
    return attach_items(r, order_lines, selected=True).select(
        "student_key", "position", "id", "order_code", "status", "created_at", "total", "items")


def paginate_orders(recent: DataFrame, size: int = 6, page: int | None = None) -> DataFrame:
    """Zero-based page, page count and the requested page clamped into range."""
    requested = F.lit(page if page is not None else 0)
    m = F.count(F.lit(1)).over(Window.partitionBy("student_key"))
    page_count = F.ceil(m / F.lit(size)).cast("int")
    return (recent.withColumn("page", floor_div(F.col("position") - 1, size).cast("int"))
            .withColumn("page_count", page_count)
            .withColumn("shown_page", F.greatest(F.lit(0), F.least(requested, F.col("page_count") - 1)).cast("int"))
            .withColumn("on_shown_page", F.col("page") == F.col("shown_page"))
            .select("student_key", "id", F.col("position").cast("int").alias("position"),
                    "page", "page_count", "shown_page", "on_shown_page"))


def student_order_screen(meal_orders: DataFrame, order_lines: DataFrame, n: int = 10,
                         size: int = 6) -> DataFrame:
    """Every student's order screen: latest orders, pages, line count and step states."""
    r = recent_keys(meal_orders, n)
    counts = lines_of(r, order_lines).groupBy("order_id").agg(F.count(F.lit(1)).cast("int").alias("items"))
    m = F.count(F.lit(1)).over(Window.partitionBy("student_key"))
    states = F.array(*[step_state(F.col("status"), i + 1) for i in range(4)])
    return (r.join(counts, r["id"] == counts["order_id"], "left")
            .select("student_key", F.col("id").alias("order_id"),
                    F.col("position").cast("int").alias("position"),
                    floor_div(F.col("position") - 1, size).cast("int").alias("page"),
                    F.ceil(m / F.lit(size)).cast("int").alias("page_count"),
                    F.coalesce(F.col("items"), F.lit(0)).alias("items"),
                    states.alias("step_states")))


def short_name(name: Column) -> Column:
    """Words 1 and 3 of a name of 4 or more words, else the first two; '' if blank."""
    words = F.split(js_trim(name), JS_SPACE_CLASS + "+")
    n = F.size(words)
    first = F.get(words, 0)
    return (F.when(name.isNull(), F.lit(""))
            .when(n >= 4, F.concat_ws(" ", first, F.get(words, 2)))
            .when(n >= 2, F.concat_ws(" ", first, F.get(words, 1)))
            .otherwise(F.coalesce(first, F.lit(""))))


def order_report(meal_orders: DataFrame, order_lines: DataFrame,
                 as_of: dt.datetime | str | None = None) -> DataFrame:
    """Ticket and card texts per order: name, money, label, lines, date, time and age."""
    now = ts_literal(as_of)
    amount = F.coalesce(F.col("subtotal"), F.col("qty") * F.col("unit_price"))
    summary = F.concat(F.coalesce(F.col("emoji"), F.lit("")), F.lit(" "),
                       F.coalesce(F.col("name"), F.lit("")), F.lit(" ×"),
                       F.coalesce(F.col("qty").cast("string"), F.lit("")))
    lines = (order_lines.where(F.col("order_id").isNotNull()).groupBy("order_id")
             .agg(F.sort_array(F.collect_list(F.struct(
                 F.col("id").alias("k"), summary.alias("s"),
                 money_text(amount).alias("a")))).alias("_l")))
    o = meal_orders.join(lines, meal_orders["id"] == lines["order_id"], "left")
    diff_us = F.unix_micros(now) - F.unix_micros(F.col("created_at"))
    minutes = floor_div(diff_us, 60_000_000)
    # Seconds within the minute keep the sign of the difference.
    rem_ms = (diff_us - (diff_us / F.lit(60_000_000)).cast("bigint") * F.lit(60_000_000))
    seconds = floor_div(rem_ms, 1_000_000)
    age = F.when(minutes > 0, F.concat(F.lit("Hace "), minutes.cast("string"), F.lit(" min"))) \
        .otherwise(F.concat(F.lit("Hace "), seconds.cast("string"), F.lit("s")))
    status_label = label_map(F.col("status"), STATUS_LABELS, F.col("status"))
    return o.select(
        "id",
        short_name(F.col("student_name")).alias("short_name"),
        F.when(F.col("total").isNull(), F.lit("S/ 0.00")).otherwise(money_text(F.col("total"))).alias("total_text"),
        status_label.alias("status_label"),
        F.coalesce(F.array_join(F.transform("_l", lambda s: s["s"]), " | "), F.lit("")).alias("line_summary"),
        F.coalesce(F.transform("_l", lambda s: s["a"]), F.array().cast("array<string>")).alias("line_amounts"),
        F.date_format("created_at", "yyyy-MM-dd").alias("date_text"),
        F.date_format("created_at", "HH:mm").alias("time_text"),
        age.alias("age_text"))


def line_stars(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per line: stars at the product's current reward (null reward or product = 0)."""
    rewards = products.select(F.col("product_code").alias("_pc"), F.col("stars_reward"))
    return (order_lines.join(rewards, order_lines["product_code"] == rewards["_pc"], "left")
            .withColumn("line_stars",
                        F.coalesce(F.col("qty").cast("bigint") * F.col("stars_reward").cast("bigint"),
                                   F.lit(0).cast("bigint")))
            .drop("_pc"))


def order_stars(meal_orders: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Stars each order earns at the products' current rewards; 0 without lines."""
    per_order = (line_stars(order_lines.where(F.col("order_id").isNotNull()), products)
                 .groupBy("order_id").agg(F.sum("line_stars").alias("stars")))
    return (meal_orders.select(F.col("id").alias("order_id"))
            .join(per_order, "order_id", "left")
            .select("order_id", F.coalesce(F.col("stars"), F.lit(0).cast("bigint")).alias("stars")))


def stars_history(meal_orders: DataFrame, order_lines: DataFrame, products: DataFrame,
                  n: int = 3, recent: int = 10) -> DataFrame:
    """Among each student's last ten orders, the latest n delivered ones that earned stars."""
    r = recent_keys(meal_orders, recent).where(F.col("status") == F.lit("delivered"))
    lines = order_lines.join(r.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    rewards = products.select(F.col("product_code"), F.col("stars_reward")).where(F.col("stars_reward") > 0)
    earning = lines.join(rewards, "product_code")
    per_order = (earning.groupBy("order_id").agg(
        F.sum(F.col("stars_reward").cast("bigint") * F.col("qty").cast("bigint")).alias("stars"),
        F.sort_array(F.collect_list(F.struct(
            F.col("id").alias("k"),
            F.concat(F.coalesce(F.col("name"), F.lit("")), F.lit(" ("),
                     F.coalesce(F.col("qty").cast("string"), F.lit("")), F.lit("x)")).alias("t")))).alias("_l")))
    q = (r.join(per_order, r["id"] == per_order["order_id"]).where(F.col("stars") > 0))
    w = Window.partitionBy("student_key").orderBy(F.col("position").asc())
    q = q.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    desc = F.concat(F.lit("+"), F.col("stars").cast("string"), F.lit(" ⭐ por "),
                    F.array_join(F.transform("_l", lambda s: s["t"]), ", "))
    return q.select("student_key", F.col("rank").cast("int").alias("position"),
                    F.col("id").alias("order_id"), "stars", desc.alias("description"),
                    F.date_format("created_at", "yyyy-MM-dd").alias("date_text"))


def reorder_carts(meal_orders: DataFrame, order_lines: DataFrame, products: DataFrame,
                  recent: int = 10) -> DataFrame:
    """Carts rebuilt from each student's recent orders at current names and prices."""
    r = recent_keys(meal_orders, recent).select(F.col("id").alias("order_id"))
    lines = order_lines.join(r, "order_id", "left_semi")
    avail = products.where(F.col("available") == F.lit(True)).select(
        "product_code", F.col("name").alias("p_name"), F.col("emoji").alias("p_emoji"),
        F.col("price").alias("unit_price_now"))
    j = lines.join(avail, "product_code")
    return j.select("order_id", F.col("id").alias("line_id"), "product_code",
                    F.col("p_name").alias("name"), F.col("p_emoji").alias("emoji"), "qty",
                    F.col("unit_price_now").alias("unit_price"),
                    (F.col("unit_price_now") * F.col("qty")).cast("decimal(18,2)").alias("price"))


def code_holders(meal_orders: DataFrame) -> DataFrame:
    """(order_code, holders, order_id): how many orders hold each code, and the first of them."""
    return meal_orders.groupBy("order_code").agg(F.count(F.lit(1)).alias("holders"), F.min("id").alias("order_id"))


def link_items(lines: DataFrame, codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolve imported lines' order codes to order ids.

    ``lines`` has (line_no, order_code, product_code, qty), ``codes`` are
    written ``code_holders``: Spark splits a code that very many lines share
    only if both sides of the join are plain tables.  Returns the linked lines
    and the ambiguous codes (codes held by two or more orders), whose lines are
    dropped like unknown codes.
    """
    linked = lines.join(codes.where("holders = 1"), "order_code").select("line_no", "order_code", "order_id", "product_code", "qty")
    ambiguous = (lines.groupBy("order_code").agg(F.count(F.lit(1)).alias("lines"))
                 .join(codes.where("holders > 1"), "order_code").select("order_code", "holders", "lines"))
    return linked, ambiguous
