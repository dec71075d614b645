"""State-changing batch jobs over command logs.

Each batch reads one snapshot folder, decides every command of the batch
against it, and writes a new snapshot folder with the changed tables, the
rejected commands with their reason, and the events the batch emits.
Decisions that later steps reuse are written first and read back, which
cuts their lineage: a lost executor then recomputes from the written table,
not from the command log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.operators import accounts as A
from trayline.operators import carts as K
from trayline.operators import catalog as C
from trayline.operators import checkout as CH
from trayline.operators import inventory as I
from trayline.operators import stock_admin as SA
from trayline.operators import status as ST
from trayline.functions.sequences import range_bounds
from trayline.plans.order_jobs import tables
from trayline.session import new_run_dir
from trayline.sources.sinks import write_rows, write_snapshot
from trayline.sources.tables import TableSet


# ---------------------------------------------------------------- checkout

def place_orders(t: TableSet, requests: DataFrame, out_dir: str, as_of: dt.datetime | str | None = None,
                 award_stars: bool = True) -> dict[str, DataFrame]:
    """Judge distinct requests and turn the accepted ones into numbered orders.

    Returns verdicts, new orders and new lines, all written to ``out_dir``, and
    the students table after paying.
    """
    verdicts = write_rows(CH.admit_orders(requests, t.students, t.products, t.ingredients, t.recipes,
                                          t.meal_orders), out_dir, "verdicts")
    done = CH.commit_orders(verdicts, requests, t.students, t.products, t.meal_orders, t.order_lines,
                            as_of=as_of, award_stars=award_stars)
    new_orders = write_rows(done["new_orders"], out_dir, "new_orders")
    return {"verdicts": verdicts, "new_orders": new_orders, "new_lines": write_rows(done["new_lines"], out_dir, "new_lines"),
            "students": CH.charge_students(t.students, new_orders)}


def checkout_batch(t: TableSet, out_dir: str, as_of: dt.datetime | str | None = None,
                   award_stars: bool = True) -> dict[str, DataFrame]:
    """Judge, number, commit and announce one batch of checkout requests.

    Writes new meal_orders, order_lines and students snapshots, the verdicts,
    the rejected requests, and new_order and wallet events.  Returns the
    written frames plus ``result`` (request_id, verdict, order_code, total).
    """
    # The batch's distinct commands are written once; every later step reads them back.
    requests = write_rows(t.commands("checkout_requests"), out_dir, "requests")
    done = place_orders(t, requests, out_dir, as_of, award_stars)
    verdicts, new_orders, new_lines = done["verdicts"], done["new_orders"], done["new_lines"]
    write_snapshot(t.meal_orders.unionByName(new_orders.select(
        F.col("order_id").alias("id"), "order_code", "student_codigo", "student_name", "total", "status",
        "order_date", "created_at")), out_dir, "meal_orders")
    write_snapshot(t.order_lines.unionByName(new_lines.select(*t.order_lines.columns)), out_dir, "order_lines")
    write_snapshot(done["students"], out_dir, "students")
    write_rows(verdicts.where(F.col("verdict") != "accepted"), out_dir, "rejected")
    write_rows(CH.nested_new_orders(new_orders, new_lines), out_dir, "new_order_events")
    balances = TableSet(t.spark, out_dir, fallback=t).students.select(
        F.col("id").alias("student_id"), "wallet_balance", "points")
    write_rows(new_orders.select("seq", "student_id").join(balances, "student_id")
               .withColumn("kind", F.lit("checkout")), out_dir, "wallet_events")
    result = (verdicts.join(new_orders.select("request_id", "order_code", "total"), "request_id", "left")
              .select("request_id", "verdict", "order_code",
                      F.when(F.col("verdict") == "accepted", F.col("total")).alias("total")))
    return {"result": result, "verdicts": verdicts, "new_orders": new_orders, "new_lines": new_lines}


def checkout_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checkout_batch(tables(spark, tables_dir), new_run_dir(spark, "checkout_batch"))["result"]


def admit_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    out = new_run_dir(spark, "admit_orders")
    v = write_rows(CH.admit_orders(t.commands("checkout_requests"), t.students, t.products, t.ingredients,
                                   t.recipes, t.meal_orders), out, "verdicts")
    write_rows(v.where(F.col("verdict") != "accepted"), out, "rejected")
    return v


def commit_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    out = new_run_dir(spark, "commit_orders")
    r = checkout_batch(t, out)
    return r["new_orders"].select("order_id", "order_code", "student_codigo", "student_name", "total",
                                  "status", "order_date", "created_at", "line_count")


def assign_order_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    out = new_run_dir(spark, "assign_order_codes")
    v = write_rows(CH.admit_orders(t.commands("checkout_requests"), t.students, t.products, t.ingredients,
                                   t.recipes, t.meal_orders), out, "verdicts")
    return CH.assign_order_codes(v.where(F.col("verdict") == "accepted"), t.meal_orders)


def price_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return CH.price_requests(t.commands("checkout_requests"), t.products, t.students)


def active_order_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return CH.active_order_conflicts(t.commands("checkout_requests"), t.meal_orders)


def unavailable_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return CH.unavailable_items(t.commands("checkout_requests"), t.products)


# ---------------------------------------------------------------- status changes

def status_change_batch(t: TableSet, out_dir: str) -> dict[str, DataFrame]:
    """Apply one batch of status commands and write the new state and events."""
    changes = write_rows(t.commands("status_changes"), out_dir, "commands")
    moves, rejected = ST.status_transitions(changes, t.meal_orders)
    moves = write_rows(moves, out_dir, "moves")
    write_rows(rejected, out_dir, "rejected")
    # One split of the seq range, from the small written moves, for every running sum below.
    bounds = range_bounds(moves, "seq")
    movements = ST.stock_movements(moves, t.order_lines, t.recipes, t.ingredients)
    ledger, closing = ST.stock_ledger(movements, t.ingredients, bounds)
    ledger = write_rows(ledger, out_dir, "stock_ledger")
    closing = ledger.groupBy("ingredient_id").agg(
        F.max_by("stock_after", F.struct("seq", "line_id", "recipe_id")).alias("closing_stock"))
    write_snapshot(ST.apply_closing_stock(t.ingredients, closing), out_dir, "ingredients")
    refunds = write_rows(ST.refund_movements(moves, t.meal_orders, t.order_lines, t.products, t.students,
                                             bounds), out_dir, "refunds")
    per_student = ST.refund_cancellations(refunds)
    write_snapshot(ST.apply_refunds(t.students, per_student), out_dir, "students")
    write_snapshot(ST.apply_statuses(t.meal_orders, ST.final_statuses(moves)), out_dir, "meal_orders")
    new_state = TableSet(t.spark, out_dir, fallback=t)
    stock_moved = moves.where(F.col("consume") | F.col("restore")).limit(1).count() > 0
    if stock_moved:
        avail = I.product_availability(t.products, t.recipes, new_state.ingredients)
        write_snapshot(I.apply_availability(t.products, t.recipes, new_state.ingredients), out_dir, "products")
        write_rows(avail.where(F.col("changed")).select("product_code", "available"), out_dir,
                   "availability_events")
    write_rows(ST.status_events(moves, t.meal_orders, t.students), out_dir, "status_events")
    write_rows(refunds.select("seq", "student_id", F.lit("refund").alias("kind"), "wallet_balance", "points"),
               out_dir, "wallet_events")
    write_rows(ST.low_stock_alerts(ledger, t.ingredients), out_dir, "low_stock_events")
    result = (moves.groupBy("order_id").agg(F.max_by("new_status", "seq").alias("new_status"))
              .join(t.meal_orders.select(F.col("id").alias("order_id"), F.col("status").alias("old_status")),
                    "order_id")
              .select("order_id", "old_status", "new_status"))
    return {"result": result, "moves": moves, "ledger": ledger, "refunds": refunds,
            "per_student": per_student}


def status_change_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_change_batch(tables(spark, tables_dir), new_run_dir(spark, "status_change_batch"))["result"]


def status_transitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    out = new_run_dir(spark, "status_transitions")
    moves, rejected = ST.status_transitions(t.commands("status_changes"), t.meal_orders)
    write_rows(rejected, out, "rejected")
    return moves


def apply_status_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    out = new_run_dir(spark, "apply_status_changes")
    status_change_batch(t, out)
    return TableSet(spark, out, fallback=t).meal_orders


def stock_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    out = new_run_dir(spark, "stock_ledger")
    moves, _ = ST.status_transitions(t.commands("status_changes"), t.meal_orders)
    moves = write_rows(moves, out, "moves")
    ledger, closing = ST.stock_ledger(ST.stock_movements(moves, t.order_lines, t.recipes, t.ingredients),
                                      t.ingredients, range_bounds(moves, "seq"))
    ledger = write_rows(ledger, out, "ledger")
    closing = ledger.groupBy("ingredient_id").agg(
        F.max_by("stock_after", F.struct("seq", "line_id", "recipe_id")).alias("closing_stock"))
    write_snapshot(ST.apply_closing_stock(t.ingredients, closing), out, "ingredients")
    return ledger


def refund_cancellations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    out = new_run_dir(spark, "refund_cancellations")
    moves, _ = ST.status_transitions(t.commands("status_changes"), t.meal_orders)
    moves = write_rows(moves, out, "moves")
    refunds = write_rows(ST.refund_movements(moves, t.meal_orders, t.order_lines, t.products, t.students,
                                             range_bounds(moves, "seq")), out, "refunds")
    per_student = write_rows(ST.refund_cancellations(refunds), out, "result")
    write_snapshot(ST.apply_refunds(t.students, per_student), out, "students")
    write_rows(refunds.select("seq", "student_id", "wallet_balance", "points"), out, "wallet_events")
    return per_student


# ---------------------------------------------------------------- admin commands

def admin_command_batch(t: TableSet, out_dir: str) -> DataFrame:
    """Apply admin commands in a fixed order of kinds; returns one verdict per seq.

    Order: recharge and unblock; toggle, stars and describe; add_ingredient;
    recipe; restock.  Each kind sees the state the earlier kinds left.
    """
    cmds = write_rows(t.commands("admin_commands"), out_dir, "commands")
    spark = t.spark
    recharges = A.recharge_verdicts(t.students, cmds).select("seq", "route", "student_id", "amount", "reason")
    recharges = write_rows(recharges, out_dir, "recharge_verdicts")
    _, students, _ = A.apply_recharges(t.students, recharges)
    unblock_v, students = A.unblock_students(students, cmds)
    write_snapshot(students, out_dir, "students")
    _, products, toggle_rej = C.toggle_products(t.products, cmds)
    _, products, stars_rej = C.set_product_stars(products, cmds)
    _, products, describe_rej = C.backfill_products(products, cmds)
    products = write_rows(products, out_dir, "menu_edited")
    add_v, ingredients = SA.add_ingredients(t.ingredients, cmds)
    ingredients = write_rows(ingredients, out_dir, "ingredients_added")
    _, recipe_v, recipes = SA.replace_recipes(t.recipes, products, ingredients, cmds)
    write_snapshot(recipes, out_dir, "recipes")
    recipes = TableSet(spark, out_dir).recipes
    restock_v = write_rows(SA.restock_verdicts(ingredients, cmds), out_dir, "restock_verdicts")
    write_snapshot(SA.apply_restocks(ingredients, restock_v), out_dir, "ingredients")
    state = TableSet(spark, out_dir)
    recipe_v = write_rows(recipe_v, out_dir, "recipe_verdicts")
    changed_stock = (recipe_v.where(F.col("accepted")).limit(1).count()
                     + restock_v.where(F.col("accepted")).limit(1).count()) > 0
    if changed_stock:
        flips = I.product_availability(products, recipes, state.ingredients).where(F.col("changed"))
        write_rows(flips.select("product_code", "available"), out_dir, "availability_events")
        products = I.apply_availability(products, recipes, state.ingredients)
    write_snapshot(products, out_dir, "products")

    known = ("recharge", "unblock", "toggle", "stars", "describe", "add_ingredient", "recipe", "restock")
    rejected_menu = toggle_rej.unionByName(stars_rej).unionByName(describe_rej).select("seq", "reason")
    menu_cmds = cmds.where(F.col("route").isin("toggle", "stars", "describe")).select("seq", "route")
    menu_v = menu_cmds.join(rejected_menu, "seq", "left")
    parts = [
        recharges.select("seq", "route", F.col("reason").isNull().alias("accepted"), "reason"),
        unblock_v.select("seq", F.lit("unblock").alias("route"), "accepted", "reason"),
        menu_v.select("seq", "route", F.col("reason").isNull().alias("accepted"), "reason"),
        add_v.select("seq", F.lit("add_ingredient").alias("route"), "accepted", "reason"),
        recipe_v.select("seq", F.lit("recipe").alias("route"), "accepted", "reason"),
        restock_v.select("seq", F.lit("restock").alias("route"), "accepted", "reason"),
        cmds.where(~F.coalesce(F.col("route").isin(*known), F.lit(False))).select(
            "seq", "route", F.lit(False).alias("accepted"), F.lit("unknown_route").alias("reason")),
    ]
    verdicts = parts[0]
    for p in parts[1:]:
        verdicts = verdicts.unionByName(p)
    verdicts = write_rows(verdicts, out_dir, "verdicts")
    write_rows(verdicts.where(~F.col("accepted")), out_dir, "rejected")
    write_rows(recharges.where(F.col("reason").isNull()).select(
        "seq", "student_id", F.lit("recharge").alias("kind"), "amount"), out_dir, "wallet_events")
    return verdicts


def admin_command_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return admin_command_batch(tables(spark, tables_dir), new_run_dir(spark, "admin_command_batch"))


def restock_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    out = new_run_dir(spark, "restock")
    verdicts = write_rows(SA.restock_verdicts(t.ingredients, t.admin_commands), out, "verdicts")
    write_snapshot(SA.apply_restocks(t.ingredients, verdicts), out, "ingredients")
    if verdicts.where(F.col("accepted")).limit(1).count() > 0:
        write_snapshot(I.apply_availability(t.products, t.recipes, TableSet(spark, out).ingredients),
                       out, "products")
    return verdicts


def add_ingredients_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    out = new_run_dir(spark, "add_ingredients")
    verdicts, new_ing = SA.add_ingredients(t.ingredients, t.admin_commands)
    write_snapshot(new_ing, out, "ingredients")
    return write_rows(verdicts, out, "verdicts")


def replace_recipes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    out = new_run_dir(spark, "replace_recipes")
    result, verdicts, new_recipes = SA.replace_recipes(t.recipes, t.products, t.ingredients, t.admin_commands)
    write_snapshot(new_recipes, out, "recipes")
    write_rows(verdicts.where(~F.col("accepted")), out, "rejected")
    write_snapshot(I.apply_availability(t.products, TableSet(spark, out).recipes, t.ingredients), out, "products")
    return write_rows(result, out, "result")


# ---------------------------------------------------------------- carts

def consolidate_carts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return K.consolidate_carts(t.cart_events, t.products)


def cart_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    out = new_run_dir(spark, "cart_totals")
    carts = write_rows(K.consolidate_carts(t.cart_events, t.products), out, "carts")
    return K.cart_totals(carts, t.products, t.students)
