"""Plan shape: batch reports stay in the JVM, push filters to the scan, and pair no rows blindly."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from trayline.functions import sequences
from trayline.operators.quality import quality_audit
from trayline.plans import account_jobs, menu_jobs, order_jobs

REPORTS = {
    "top_products": order_jobs.top_products_job,
    "orders_with_items": order_jobs.orders_with_items_job,
    "recent_orders": order_jobs.recent_orders_job,
    "order_report": order_jobs.order_report_job,
    "stars_history": order_jobs.stars_history_job,
    "ingredient_shortfalls": menu_jobs.ingredient_shortfalls_job,
    "product_availability": menu_jobs.product_availability_job,
    "classify_identities": account_jobs.classify_identities_job,
    "lookup_students": account_jobs.lookup_students_job,
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_no_python_and_no_cartesian(spark, name):
    text = plan_text(REPORTS[name](spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plan contains {bad}"


def test_ranking_filters_reach_the_scan(spark):
    text = plan_text(order_jobs.top_products_job(spark, data_dir("sf0.001")))
    assert "EqualTo(status,delivered)" in text


def test_recent_orders_limit_runs_before_the_shuffle(spark):
    text = plan_text(order_jobs.recent_orders_job(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def test_lookup_reads_only_the_columns_it_uses(spark):
    text = plan_text(account_jobs.lookup_students_job(spark, data_dir("sf0.001")))
    assert "wallet_balance" in text and "stamps" not in text and "strikes" not in text


@pytest.mark.parametrize("job", [order_jobs.recent_orders_job, order_jobs.student_order_screen_job,
                                 order_jobs.ready_board_job])
def test_lines_of_other_orders_are_left_out_before_grouping(spark, job):
    assert "LeftSemi" in plan_text(job(spark, data_dir("sf0.001")))


def test_findings_are_dealt_out_before_they_are_counted(spark, monkeypatch):
    monkeypatch.setattr(sequences, "PART_ROWS", 100)
    findings = spark.range(0, 1000, numPartitions=1).selectExpr(
        "'students' AS table_name", "nullif(id % 400, 0) AS row_id", "if(id % 2 = 0, 'name:length', 'codigo:unique') AS rule")
    audit = quality_audit(findings)
    assert "Aggregate" not in plan_text(audit).split("REPARTITION_BY_NUM")[1]
    assert {tuple(r) for r in audit.collect()} == {("students", "name:length", 500, 199), ("students", "codigo:unique", 500, 200)}
