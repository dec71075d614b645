"""A small cafeteria written to a scratch folder: six accounts, seven products,
ten stock items, six orders.  All of it is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

from pyspark.sql import SparkSession

from trayline.sources.schemas import SCHEMAS

AS_OF = dt.datetime(2026, 6, 15, 12, 0, 0, tzinfo=dt.timezone.utc)
DAY = AS_OF.date()


def code(n: int) -> str:
    return f"e_000000000{n}a@campus.example.edu"


def ts(delta: dt.timedelta) -> dt.datetime:
    return AS_OF - delta


STUDENTS = [
    (n, code(n), f"Cuenta de Prueba {n}", n == 6, 1 if n == 4 else 0, n == 4, 0, 0, None,
     ts(dt.timedelta(days=45)), D("0.00") if n == 6 else D("60.00"), D("0.00"), D("0.00"))
    for n in range(1, 7)
]

# (code, name, category, price, recipe as (ingredient, qty)); p05 is the reward product
MENU = [
    ("p01", "Lentil soup", "platos", "4.20", [(1, 150), (2, 1)]),
    ("p02", "Cheese toastie", "sandwiches", "3.80", [(3, 2), (4, 45)]),
    ("p03", "Falafel wrap", "sandwiches", "5.60", [(5, 1), (6, 90)]),
    ("p04", "Fruit bowl", "postres", "2.70", [(7, 160)]),
    ("p05", "Filter coffee", "bebidas", "1.90", [(8, 18)]),
    ("p06", "Mint tea", "bebidas", "1.40", [(9, 3)]),
    ("p07", "Corn cake", "postres", "2.20", [(4, 10), (10, 1)]),
]
PRODUCTS = [(i + 1, c, n, cat, D(p), "🍽", c != "p03", cat == "sandwiches", None, None, 0)
            for i, (c, n, cat, p, _) in enumerate(MENU)]
RECIPES = []
for c, _, _, _, recipe in MENU:
    for ing, q in recipe:
        RECIPES.append((len(RECIPES) + 1, c, ing, q))

# (name, stock, alert threshold)
INGREDIENTS = [(i + 1, name, stock, "unidades", threshold) for i, (name, stock, threshold) in enumerate([
    ("lentils", 3300, 400), ("bay leaf", 45, 6), ("sliced bread", 24, 4), ("cheese", 560, 90), ("flatbread", 16, 3),
    ("chickpeas", 1250, 200), ("mixed fruit", 2100, 300), ("ground coffee", 540, 60), ("mint", 27, 5), ("corn cob", 9, 2)])]

PRICE = {c: D(p) for c, _, _, p, _ in MENU}
# (id, code, student, status, created, lines)
ORDERS = [
    (1, "#108", 2, "pending", ts(dt.timedelta(minutes=7)), [("p02", 2), ("p06", 1)]),
    (2, "#107", 3, "ready", ts(dt.timedelta(minutes=19)), [("p04", 1), ("p07", 3)]),
    (3, "#101", 2, "delivered", ts(dt.timedelta(days=4)), [("p02", 1), ("p05", 2)]),
    (4, "#104", 3, "delivered", ts(dt.timedelta(days=1)), [("p05", 4)]),
    (5, "#103", 1, "delivered", ts(dt.timedelta(days=2)), [("p01", 2)]),
    (6, "#099", 1, "noshow", ts(dt.timedelta(days=6)), [("p03", 1)]),
]
MEAL_ORDERS, ORDER_LINES = [], []
for oid, oc, sid, st, created, lines in ORDERS:
    total = sum(PRICE[p] * q for p, q in lines)
    MEAL_ORDERS.append((oid, oc, code(sid), f"Cuenta de Prueba {sid}", total, st, created.date(), created))
    for p, q in lines:
        ORDER_LINES.append((len(ORDER_LINES) + 1, oid, p, dict((m[0], m[1]) for m in MENU)[p], "🍽", q,
                            PRICE[p], PRICE[p] * q))

TABLES = {"students": STUDENTS, "products": PRODUCTS, "ingredients": INGREDIENTS, "recipes": RECIPES,
          "meal_orders": MEAL_ORDERS, "order_lines": ORDER_LINES}


def request(seq: int, request_id: int, student: int | str | None, items: list[tuple[str, int]]):
    who = code(student) if isinstance(student, int) else student
    its = [(i + 1, p, p, "🍽", q) for i, (p, q) in enumerate(items)]
    return (seq, AS_OF, request_id, who, its)


def command(seq, route, **fields):
    names = SCHEMAS["admin_commands"].fieldNames()
    return tuple({"seq": seq, "ts": AS_OF, "route": route, **fields}.get(n) for n in names)


def write_fixture(spark: SparkSession, commands: dict[str, list] | None = None,
                  changes: dict[str, list] | None = None) -> str:
    """Write the fixture (with optional replaced tables and command logs) to a new folder."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = dict(TABLES)
    tables.update(changes or {})
    tables.update(commands or {})
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
