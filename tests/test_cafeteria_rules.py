"""Hand-derived cases on the small fixture: ranking, boards, checkout, stock and refunds."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.fixture import AS_OF, code, command, request, write_fixture
from trayline.functions.text import address_pattern
from trayline.operators import accounts as A
from trayline.operators import inventory as I
from trayline.operators import orders as O
from trayline.operators import sales as S
from trayline.operators.carts import cart_totals
from trayline.operators.quality import constraint_violations
from trayline.plans.batch_jobs import checkout_batch, status_change_batch
from trayline.sources.schemas import SCHEMAS
from trayline.sources.tables import TableSet


@pytest.fixture(scope="module")
def base(spark):
    return TableSet(spark, write_fixture(spark))


def test_ranking_and_count_default_range(base):
    rows = S.top_products(base.meal_orders, base.order_lines, as_of=AS_OF).collect()
    assert [(r["rank"], r["product_code"], r["units"], r["revenue"]) for r in rows] == [
        (1, "p05", 6, D("11.40")), (2, "p01", 2, D("8.40")), (3, "p02", 1, D("3.80"))]
    c = S.delivered_count(base.meal_orders, as_of=AS_OF).first()
    assert c["delivered_orders"] == 3 and c["from_date"] == dt.date(2026, 6, 8)
    with pytest.raises(ValueError):
        S.resolve_range("2026-06-10", "2026-06-01")


def test_boards_and_counts(base):
    counts = O.status_counts(base.meal_orders).first().asDict()
    assert counts == {"pending": 1, "ready": 1, "delivered": 3, "noshow": 1}
    q = {r["order_code"]: (r["minutes_waited"], r["urgency"]) for r in O.kitchen_queue(base.meal_orders, AS_OF).collect()}
    assert q == {"#108": (7, "medium"), "#107": (19, None)}
    listed = [r["order_code"] for r in O.list_orders(base.meal_orders, base.order_lines).orderBy("position").collect()]
    assert listed == ["#108", "#107", "#104", "#103", "#101", "#099"]
    board = O.ready_board(base.meal_orders, base.order_lines).collect()
    assert [r["order_code"] for r in board] == ["#107"]


def test_availability_recompute_turns_the_wrap_on(base):
    before = I.product_availability(base.products, base.recipes, base.ingredients)
    assert before.where("old").count() == 6
    assert before.where("available").count() == 7
    assert [r["product_code"] for r in before.where("changed").collect()] == ["p03"]


def test_recipe_explosion(spark, base):
    reqs = spark.createDataFrame([request(1, 1, 3, [("p02", 3), ("p07", 1)])], base.checkout_requests.schema)
    got = {r["ingredient_id"]: r["required"] for r in I.ingredient_demand(reqs, base.recipes).collect()}
    assert got == {3: 6, 4: 145, 10: 1}


def test_commit_charges_wallet_and_numbers_order(spark, base):
    reqs = spark.createDataFrame([request(1, 1, 1, [("p02", 2), ("p05", 1)])], base.checkout_requests.schema)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    r = checkout_batch(base.with_tables(checkout_requests=reqs), out, as_of=AS_OF)
    res = r["result"].first()
    assert (res["verdict"], res["order_code"], res["total"]) == ("accepted", "#109", D("9.50"))
    after = TableSet(spark, out, fallback=base)
    s1 = after.students.where("id = 1").first()
    assert s1["wallet_balance"] == D("50.50") and s1["total_spent"] == D("9.50")
    assert after.meal_orders.count() == 7 and after.order_lines.count() == 11
    new = after.meal_orders.where("order_code = '#109'").first()
    assert new["id"] == 7 and new["status"] == "pending" and new["order_date"] == AS_OF.date()


def status_run(spark, base, changes):
    df = spark.createDataFrame([(s, AS_OF, o, st) for s, o, st in changes], SCHEMAS["status_changes"])
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    r = status_change_batch(base.with_tables(status_changes=df), out)
    return r, TableSet(spark, out, fallback=base)


def test_preparing_consumes_stock(spark, base):
    _, new = status_run(spark, base, [(1, 1, "preparing")])
    stock = {r["id"]: r["stock"] for r in new.ingredients.collect()}
    assert (stock[3], stock[4], stock[9]) == (20, 470, 24)
    assert spark.read.parquet(f"{new.root}/low_stock_events.parquet").count() == 0


def test_cancel_restores_and_refunds_once_per_move(spark, base):
    _, new = status_run(spark, base, [(1, 2, "cancelled")])
    stock = {r["id"]: r["stock"] for r in new.ingredients.collect()}
    assert (stock[4], stock[7], stock[10]) == (590, 2260, 12)
    assert new.students.where("id = 3").first()["wallet_balance"] == D("69.30")
    _, twice = status_run(spark, base, [(1, 2, "cancelled"), (2, 2, "cancelled")])
    assert twice.students.where("id = 3").first()["wallet_balance"] == D("78.60")
    assert {r["id"]: r["stock"] for r in twice.ingredients.collect()}[10] == 12


def test_consumption_floors_at_zero_and_alerts_every_time(spark, base):
    reqs = [request(1, 1, 1, [("p06", 8)]), request(2, 2, 4, [("p06", 8)])]
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    checkout_batch(base.with_tables(checkout_requests=spark.createDataFrame(reqs, base.checkout_requests.schema)),
                   out, as_of=AS_OF)
    after = TableSet(spark, out, fallback=base)
    new_ids = [r["id"] for r in after.meal_orders.where("id > 6").orderBy("id").collect()]
    r, new = status_run(spark, after, [(10, new_ids[0], "preparing"), (11, new_ids[1], "preparing")])
    ledger = [r2["stock_after"] for r2 in r["ledger"].where("ingredient_id = 9").orderBy("seq").collect()]
    assert ledger == [3, 0]
    assert spark.read.parquet(f"{new.root}/low_stock_events.parquet").where("ingredient_id = 9").count() == 2
    assert new.products.where("product_code = 'p06'").first()["available"] is False


def test_loyalty_tier_boundaries(spark):
    df = spark.createDataFrame([(1, D("99.99")), (2, D("100.00")), (3, D("250.00")), (4, D("300.00"))],
                               "id long, points decimal(18,2)")
    got = {r["id"]: (r["tier"], r["missing"]) for r in A.loyalty_tiers(df).collect()}
    assert got == {1: ("Inicial", 1), 2: ("Bronce", 100), 3: ("Plata", 50), 4: ("Oro", 0)}


def test_address_pattern_is_anchored_at_the_very_end(spark):
    df = spark.createDataFrame([("e_1234567890a@campus.example.edu",), ("e_1234567890a@campus.example.edu\n",),
                                ("E_123456789Z@CAMPUS.EXAMPLE.ED",), ("e_12345678a@campus.example.edu",)], "e string")
    got = [r[0] for r in df.select(F.col("e").rlike(address_pattern())).collect()]
    assert got == [True, False, True, False]


def test_lookup_ignores_case_and_lowest_id_wins(spark, base):
    students = base.students.unionByName(base.students.where("id = 1").withColumn("id", F.lit(9).cast("long"))
                                         .withColumn("codigo", F.upper(F.col("codigo"))))
    keys = spark.createDataFrame([(code(1).upper(),), ("x@y",)], "k string")
    got = {r["key"]: (r["found"], r["student_id"]) for r in A.lookup_students(keys, students).collect()}
    assert got == {code(1).upper(): (True, 1), "x@y": (False, None)}


def test_unfinished_snapshots_are_ignored(spark, base):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    base.recipes.limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{out}/recipes.parquet")
    assert TableSet(spark, out, fallback=base).recipes.count() == base.recipes.count()


def test_long_recipe_codes_are_violations(spark, base):
    recipes = base.recipes.withColumn("product_code", F.when(F.col("id") == 1, F.lit("p0123456789")).otherwise(F.col("product_code")))
    found = constraint_violations(base.with_tables(recipes=recipes)).where("rule = 'product_code:length'").collect()
    assert [(r["table_name"], r["row_id"]) for r in found] == [("recipes", 1)]


def test_each_recharge_has_its_event(spark, base):
    log = spark.createDataFrame([command(1, "recharge", student_id=1, amount=D("5.00")), command(2, "recharge", student_id=1, amount=D("2.50")),
                                 command(3, "recharge", student_id=1, amount=D("-1.00"))], SCHEMAS["admin_commands"])
    events = A.recharge_events(base.students, log).orderBy("seq").collect()
    assert [(e["seq"], e["wallet_balance"]) for e in events] == [(1, D("65.00")), (2, D("67.50"))]


def test_cart_totals(spark, base):
    carts = spark.createDataFrame([(1, "p01", 1, 2), (1, "p06", 1, 1), (2, "p03", 2, 20), (3, "p99", 9, 1)],
                                  "cart_id long, product_code string, student_id long, qty int")
    got = {r["cart_id"]: (r["units"], r["amount"], r["sold_out"], r["covered"]) for r in cart_totals(carts, base.products, base.students).collect()}
    assert got[1] == (3, D("9.80"), False, True)
    assert got[2] == (20, D("112.00"), True, False)
    assert got[3][2:] == (True, False)
