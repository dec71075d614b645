"""Menu and stock jobs: listings and reports, plus menu edits that write snapshots.

Jobs that change state write the new table snapshot, the rejected commands
and their result to a fresh folder below the session's work folder, and
return the result read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trayline.operators import catalog as C
from trayline.operators import inventory as I
from trayline.plans.order_jobs import tables
from trayline.session import new_run_dir
from trayline.sources.sinks import write_rows, write_snapshot


def list_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.list_products(tables(spark, tables_dir).products)


def featured_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.featured_products(tables(spark, tables_dir).products)


def available_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.available_count(tables(spark, tables_dir).products)


def recommend_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return C.recommend_products(t.students, t.products)


def menu_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.menu_report(tables(spark, tables_dir).products)


def export_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Menu documents written as JSON (nulls kept), returned as rows."""
    from trayline.sources.sinks import write_documents

    docs = C.export_products(tables(spark, tables_dir).products)
    out = new_run_dir(spark, "export_products")
    write_documents(docs, f"{out}/products.json")
    return docs


def _menu_edit(spark: SparkSession, tables_dir: str, name: str, op) -> DataFrame:
    t = tables(spark, tables_dir)
    out = new_run_dir(spark, name)
    result, new_products, rejected = op(t.products, t.admin_commands)
    write_snapshot(new_products, out, "products")
    write_rows(rejected, out, "rejected")
    return write_rows(result, out, "result")


def toggle_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _menu_edit(spark, tables_dir, "toggle_products", C.toggle_products)


def set_product_stars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _menu_edit(spark, tables_dir, "set_product_stars", C.set_product_stars)


def backfill_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _menu_edit(spark, tables_dir, "backfill_products", C.backfill_products)


def stock_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.stock_status(tables(spark, tables_dir).ingredients)


def recipe_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return I.recipe_lines(t.recipes, t.ingredients)


def recipe_book_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return I.recipe_book(t.products, t.recipes, t.ingredients)


def addable_ingredients_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return I.addable_ingredients(t.products, t.recipes, t.ingredients)


def product_availability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    out = new_run_dir(spark, "product_availability")
    write_snapshot(I.apply_availability(t.products, t.recipes, t.ingredients), out, "products")
    return write_rows(I.product_availability(t.products, t.recipes, t.ingredients), out, "result")


def ingredient_demand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return I.ingredient_demand(t.commands("checkout_requests"), t.recipes)


def ingredient_shortfalls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return I.ingredient_shortfalls(t.commands("checkout_requests"), t.recipes, t.ingredients)


def pending_ingredient_demand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return I.pending_ingredient_demand(t.meal_orders, t.order_lines, t.recipes, t.ingredients)
