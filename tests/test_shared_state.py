"""Batches and streams whose commands act on one another's results, worked out by hand.

All commands are made up for the tests.  Order 1 (pending) needs 4 slices of
bread and 3 of mint; order 2 (ready, 9.30) belongs to student 3.
"""

from __future__ import annotations

import os
import tempfile
import threading
from decimal import Decimal as D

from tests.fixture import AS_OF, INGREDIENTS, command, request, write_fixture
from trayline.plans.batch_jobs import admin_command_batch
from trayline.sources.schemas import SCHEMAS
from trayline.sources.tables import TableSet

BREAD, MINT = 3, 9
STATUS = [(20, AS_OF, 1, "preparing"), (21, AS_OF, 2, "cancelled")]
ADMIN = [command(10, "restock", ingredient_id=BREAD, qty=-21), command(11, "recharge", student_id=1, amount=D("5.00"))]
CHECKOUTS = [request(5, 501, 5, [("p06", 1)])]


def cafeteria(spark, **logs):
    """The fixture with little mint, so that one tea brings it below its threshold."""
    stock = [(i, n, 7 if i == MINT else s, u, t) for i, n, s, u, t in INGREDIENTS]
    return write_fixture(spark, logs, {"ingredients": stock})


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def add_file(spark, folder, log, number, rows):
    spark.createDataFrame(rows, SCHEMAS[log]).coalesce(1).write.parquet(os.path.join(folder, f"{log}-{number}.parquet"))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_admin_batch_uses_what_it_added_and_rejects_with_reason(spark):
    log = [command(1, "recipe", product_code="p06", recipe_items=[(11, 2)]),
           command(2, "add_ingredient", name="honey", qty=30),
           command(3, "restock", ingredient_id=BREAD, qty=-25),
           command(4, "restock", ingredient_id=BREAD, qty=-24),
           command(5, "toggle", product_code="p99"), command(6, "dance"), command(6, "dance"),
           command(7, "recharge", student_id=2, amount=D("1.50")), command(8, "unblock", student_id=4)]
    t, out = TableSet(spark, cafeteria(spark, admin_commands=log)), fresh()
    verdicts = admin_command_batch(t, out)
    assert rows(verdicts, "seq", "accepted") == [(1, True), (2, True), (3, False), (4, True), (5, False), (6, False),
                                                 (7, True), (8, True)]
    reasons = {r["seq"]: r["reason"] for r in verdicts.collect()}
    assert (reasons[3], reasons[5], reasons[6]) == ("below_zero", "unknown_product", "unknown_route")
    after = TableSet(spark, out, fallback=t)
    assert {r["id"]: r["wallet_balance"] for r in after.students.collect()}[2] == D("61.50")
    assert not after.students.where("id = 4 AND blocked").count()
    assert rows(after.recipes.where("product_code = 'p06'"), "ingredient_id", "qty_required") == [(11, 2)]
    available = {r["product_code"]: r["available"] for r in after.products.collect()}
    assert available["p02"] is False and available["p03"] is True and available["p06"] is True
