"""Event feeds over the command streams.

* ``order_status_feed``: stateless (after de-duplication) stream-static joins,
  appended to a file sink.
* ``login_throttle``: each micro-batch is counted on its own (failures per
  address and window) and the report adds up the small results, so arbitrarily
  late rows still count and no state grows in the stream.
* ``live_board``, ``kitchen_display``: a streaming aggregate keeps the latest
  status per order and hands on the orders that a micro-batch changed.
* ``ready_notifications``: per-order state with ``applyInPandasWithState``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trayline.operators.orders import ts_literal, urgency_view
from trayline.sources.schemas import FINAL_STATUSES, STATUSES


# ------------------------------------------------------------ status commands

def valid_status_commands(changes: DataFrame, meal_orders: DataFrame) -> DataFrame:
    """Commands with an exact status word for a known order, with the order's stored fields."""
    orders = meal_orders.select(F.col("id").alias("order_id"), F.col("status").alias("stored_status"),
                                "order_code", "student_codigo", "created_at")
    return (changes.where(F.col("new_status").isin(*STATUSES))
            .join(orders, "order_id"))


def order_status_feed(changes: DataFrame, meal_orders: DataFrame, students: DataFrame) -> DataFrame:
    """(seq, order_id, new_status, student_id) per valid command; works on streams."""
    acct = students.select(F.col("id").alias("student_id"), F.col("codigo").alias("student_codigo"))
    return (valid_status_commands(changes.dropDuplicates(["seq"]), meal_orders)
            .join(acct, "student_codigo", "left")
            .select("seq", "order_id", "new_status", "student_id"))


def latest_statuses(changes: DataFrame, meal_orders: DataFrame) -> DataFrame:
    """(order_id, seq, new_status) of each order's highest-seq valid command."""
    return (valid_status_commands(changes, meal_orders).groupBy("order_id")
            .agg(F.max("seq").alias("seq"), F.max_by("new_status", "seq").alias("new_status")))


def current_orders(meal_orders: DataFrame, latest: DataFrame | None) -> DataFrame:
    """Orders with status overlaid by the latest valid command, if any."""
    if latest is None:
        return meal_orders
    last = (latest.groupBy("order_id").agg(F.max_by("new_status", "seq").alias("_ns")))
    return (meal_orders.join(last, meal_orders["id"] == last["order_id"], "left")
            .withColumn("status", F.coalesce(F.col("_ns"), F.col("status")))
            .select(*meal_orders.columns))


def board_counts(orders: DataFrame) -> DataFrame:
    return orders.agg(*[F.count_if(F.col("status") == F.lit(s)).cast("bigint").alias(s)
                        for s in ("pending", "ready", "delivered", "noshow")])


def kitchen_view(orders: DataFrame, as_of=None) -> DataFrame:
    open_orders = orders.where(~F.coalesce(F.col("status").isin(*FINAL_STATUSES), F.lit(False)))
    return urgency_view(open_orders.select(F.col("id").alias("order_id"), "order_code", "status", "created_at"),
                        ts_literal(as_of)).select("order_id", "order_code", "status", "minutes_waited", "urgency")


# ------------------------------------------------------------ ready notices

NOTICE_COLUMNS = ["seq", "order_id", "order_code", "student_codigo"]
NOTICE_SCHEMA = "seq long, order_id long, order_code string, student_codigo string, late boolean"
NOTICE_STATE = "last_status string, last_seq long, ended boolean"


def _ready_notices(key, batches, state: GroupState):
    rows = pd.concat(list(batches)).sort_values("seq")
    if state.exists:
        last_status, last_seq, ended = state.get
    else:
        last_status, last_seq = rows["stored_status"].iloc[0], -1
        ended = last_status in FINAL_STATUSES
    out = []
    for r in rows.itertuples(index=False):
        if ended:
            break
        late = r.seq < last_seq
        if late or (r.new_status == "ready" and last_status != "ready"):
            out.append((r.seq, r.order_id, r.order_code, r.student_codigo, late))
        if not late:
            last_status, last_seq = r.new_status, int(r.seq)
            ended = last_status in FINAL_STATUSES
    state.update((None, None, True) if ended else (last_status, last_seq, False))
    if out:
        yield pd.DataFrame(out, columns=[*NOTICE_COLUMNS, "late"])


def ready_notifications_stream(changes: DataFrame, meal_orders: DataFrame) -> DataFrame:
    """A notice each time an order enters ready, until it reaches a final status.

    Of an ended order only that fact is kept.  A command that arrives after a
    later one of an order still tracked gives a row with ``late`` true, which
    is no notice.
    """
    valid = valid_status_commands(changes.dropDuplicates(["seq"]), meal_orders).select(
        "seq", "order_id", "new_status", "stored_status", "order_code", "student_codigo")
    return valid.groupBy("order_id").applyInPandasWithState(
        _ready_notices, NOTICE_SCHEMA, NOTICE_STATE, "append", GroupStateTimeout.NoTimeout)


# ------------------------------------------------------------ login abuse

def failure_counts(attempts: DataFrame, window: str = "15 minutes") -> DataFrame:
    """Failed attempts per (ip, epoch-aligned window) in one batch of attempts."""
    return (attempts.where(F.col("success") == F.lit(False))
            .groupBy("ip", F.window("ts", window).alias("w"))
            .agg(F.count(F.lit(1)).alias("failures"))
            .select("ip", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "failures"))


def throttle_report(partials: DataFrame, limit: int = 10) -> DataFrame:
    return (partials.groupBy("ip", "window_start", "window_end")
            .agg(F.sum("failures").cast("bigint").alias("failures"))
            .withColumn("limited", F.col("failures") >= limit))
