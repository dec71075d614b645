"""Cascading deletes and key changes on every table that has them, worked out by hand on the made-up cafeteria."""

from __future__ import annotations

import pytest

from tests.fixture import ORDER_LINES, RECIPES, code, write_fixture
from trayline.operators.quality import cascade_delete, cascade_rekey
from trayline.sources.tables import TableSet


@pytest.fixture(scope="module")
def tables(spark):
    # Nobody ordered p03, and p04 needs no ingredients.
    return TableSet(spark, write_fixture(spark, None, {"order_lines": ORDER_LINES[:-1], "recipes": [r for r in RECIPES if r[1] != "p04"]}))


DELETES = {
    # target: (keys with outcome and removed children, child table)
    "meal_orders": ({"1": ("deleted", 2), "6": ("deleted", 0), "77": ("not_found", 0)}, "order_lines"),
    "products": ({"p03": ("deleted", 2), "p04": ("refused", 0), "P03": ("not_found", 0)}, "recipes"),
    "ingredients": ({"4": ("deleted", 2), "7": ("deleted", 0), "x": ("not_found", 0)}, "recipes"),
    "students": ({code(5): ("deleted", 0), code(1): ("refused", 0), code(5).upper(): ("not_found", 0)}, None),
}


@pytest.mark.parametrize("target", DELETES)
def test_deletes_take_children_or_are_refused(spark, tables, target):
    keys, child = DELETES[target]
    asked = spark.createDataFrame([(k,) for k in [*keys, *keys, None]], "key string")
    outcome, new = cascade_delete(tables, target, asked)
    assert {r["key"]: (r["outcome"], r["children_removed"]) for r in outcome.collect()} == keys and outcome.count() == len(keys)
    gone = {k for k, (result, _) in keys.items() if result == "deleted"}
    column = {"products": "product_code", "students": "codigo"}.get(target, "id")
    before, after = ({str(r[column]) for r in t.collect()} for t in (tables[target], new[target]))
    assert before - after == gone and after < before
    assert set(new) == {target, child} - {None}
    if child:
        assert tables[child].count() - new[child].count() == sum(n for _, n in keys.values())


REKEYS = {
    "students": ({(code(2), "e_new"): ("applied", 2), (code(3).upper(), "e_other"): ("not_found", 0), (code(1), code(3)): ("conflict", 0),
                  (code(4), "e_same"): ("conflict", 0), (code(5), "e_same"): ("conflict", 0)}, "codigo", "meal_orders", "student_codigo"),
    "products": ({("p04", "p40"): ("applied", 1), ("p05", "p50"): ("refused", 0), ("p99", "p90"): ("not_found", 0),
                  ("p06", "p07"): ("conflict", 0)}, "product_code", "order_lines", "product_code"),
}


@pytest.mark.parametrize("target", REKEYS)
def test_new_keys_flow_to_children_or_are_refused(spark, tables, target):
    wanted, column, child, child_column = REKEYS[target]
    outcome, new = cascade_rekey(tables, target, spark.createDataFrame(list(wanted), "old string, new string"))
    assert {(r["old"], r["new"]): (r["outcome"], r["children_updated"]) for r in outcome.collect()} == wanted
    renamed = {old: new for (old, new), (result, _) in wanted.items() if result == "applied"}
    for table, c in ((target, column), (child, child_column)):
        before, after = ({r["id"]: r[c] for r in t.collect()} for t in (tables[table], new[table]))
        assert after == {i: renamed.get(k, k) for i, k in before.items()} and before != after
