"""Planning and marketing reports over a snapshot folder, with their documented defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trayline.operators import insights as I
from trayline.operators import status as ST
from trayline.plans.order_jobs import tables
from trayline.session import new_run_dir
from trayline.sources.sinks import write_rows


def demand_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return I.demand_forecast(t.products, t.meal_orders, t.order_lines)


def student_spend_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return I.student_spend_summary(t.meal_orders, t.order_lines, t.products, t.students)


def bought_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return I.bought_together(t.meal_orders, t.order_lines)


def stock_cover_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return I.stock_cover(t.ingredients, t.recipes, t.meal_orders, t.order_lines)


def student_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.student_retention(tables(spark, tables_dir).meal_orders)


def order_prep_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preparation times per order; the throughput per hour is written to ``throughput`` of the run folder."""
    t = tables(spark, tables_dir)
    out = new_run_dir(spark, "order_prep_times")
    times = write_rows(ST.order_prep_times(t.commands("status_changes"), t.meal_orders), out, "prep_times")
    write_rows(ST.kitchen_throughput(times), out, "throughput")
    return times
