"""Broken JSON and CSV records are set aside with their reason.  All records are made up and deliberately corrupted."""

from __future__ import annotations

import tempfile
from decimal import Decimal as D
from pathlib import Path

from trayline.sources.untidy import load_untidy

JSON = """{"id":1,"product_code":"p,1","name":"a \\"b\\"\\nc ","subtotal":1.50,"qty":2}
{"id":2,"product_code":"p2","qty":"two"}
{"id":3,"product_code":"p3","qty":
{"id":4,"name":"","qty":null}
garbage
"""
# id, order_id, product_code, name, emoji, qty, unit_price, subtotal
CSV = '''"1",,"p,1","a ""b""
c ",,"2",,"1.50"
"2",,"p2",,,"two",,
"3",,"p3",,,
"4",,,"",,,,
'''


def load(spark, fmt, text):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    Path(folder, f"lines.{fmt}").write_text(text, encoding="utf-8")
    rows = load_untidy(spark, f"{folder}/lines.{fmt}", "order_lines", fmt, f"{folder}/out").collect()
    bad = {r["id"]: (r["reason"], r["text"]) for r in spark.read.parquet(f"{folder}/out/bad_records.parquet").collect()}
    assert spark.read.parquet(f"{folder}/out/order_lines.parquet").count() == 2
    return {r["id"]: (r["reason"], r["product_code"], r["name"], r["qty"], r["subtotal"]) for r in rows}, bad


def test_bad_records_leave_the_others_whole(spark):
    want = {1: (None, "p,1", 'a "b"\nc ', 2, D("1.50")), 2: ("bad_value", None, None, None, None),
            3: ("incomplete", None, None, None, None), 4: (None, None, "", None, None)}
    rows, bad = load(spark, "csv", CSV)
    assert rows == want and bad[3][0] == "incomplete" and bad[3][1].strip() == '"3",,"p3",,,'
    rows, bad = load(spark, "json", JSON)
    assert rows == want | {None: ("incomplete", None, None, None, None)}
    assert bad[2] == ("bad_value", '{"id":2,"product_code":"p2","qty":"two"}') and bad[None] == ("incomplete", "garbage")
