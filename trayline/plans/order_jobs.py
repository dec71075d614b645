"""Read-only order and sales reports over a snapshot folder.

Each job takes a session and the folder holding the tables, reads what it
needs with declared schemas and returns the report as a lazy DataFrame.
Reports use the operators' documented defaults; as_of is
2026-07-01 00:00:00 UTC unless given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trayline.operators import orders as O
from trayline.operators import sales as S
from trayline.session import use_utc
from trayline.sources.sinks import write_rows
from trayline.sources.tables import TableSet


def tables(spark: SparkSession, tables_dir: str) -> TableSet:
    use_utc(spark)
    return TableSet(spark, tables_dir)


def top_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return S.top_products(t.meal_orders, t.order_lines)


def delivered_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return S.delivered_count(t.meal_orders)


def sales_dashboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return S.sales_dashboard(t.meal_orders, t.order_lines)


def daily_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return S.daily_sales(t.meal_orders, t.order_lines, t.products)


def typed_table_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables(spark, tables_dir).meal_orders


def orders_with_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return O.orders_with_items(t.meal_orders, t.order_lines)


def order_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return O.order_history(t.meal_orders, t.order_lines).drop("student_name")


def order_history_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history selection written as one JSON document per order (nulls kept)."""
    from trayline.session import new_run_dir
    from trayline.sources.sinks import write_documents

    t = tables(spark, tables_dir)
    docs = O.order_history_documents(O.order_history(t.meal_orders, t.order_lines))
    out = new_run_dir(spark, "order_history_export")
    write_documents(docs, f"{out}/orders.json")
    return docs


def list_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return O.list_orders(t.meal_orders, t.order_lines)


def ready_board_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return O.ready_board(t.meal_orders, t.order_lines)


def kitchen_queue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.kitchen_queue(tables(spark, tables_dir).meal_orders)


def order_timeline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.order_timeline(tables(spark, tables_dir).meal_orders)


def status_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.status_counts(tables(spark, tables_dir).meal_orders)


def recent_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return O.recent_orders(t.meal_orders, t.order_lines)


def paginate_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return O.paginate_orders(O.recent_keys(t.meal_orders))


def student_order_screen_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return O.student_order_screen(t.meal_orders, t.order_lines)


def order_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return O.order_report(t.meal_orders, t.order_lines)


def order_stars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return O.order_stars(t.meal_orders, t.order_lines, t.products)


def stars_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return O.stars_history(t.meal_orders, t.order_lines, t.products)


def reorder_carts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return O.reorder_carts(t.meal_orders, t.order_lines, t.products)


def link_lines_by_code(lines: DataFrame, meal_orders: DataFrame, out_dir: str) -> DataFrame:
    """The linked lines of an import; lines with ambiguous codes are reported in ``ambiguous`` of ``out_dir``."""
    linked, ambiguous = O.link_items(lines, write_rows(O.code_holders(meal_orders), out_dir, "codes"))
    write_rows(ambiguous, out_dir, "ambiguous")
    return linked


def table_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trayline.operators.quality import table_counts

    return table_counts(tables(spark, tables_dir))
