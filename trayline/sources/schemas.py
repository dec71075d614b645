"""Declared schemas of the state tables and command logs, with column defaults."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

STATUSES = ("pending", "preparing", "ready", "delivered", "noshow", "cancelled")
OPEN_STATUSES = ("pending", "preparing", "ready")
FINAL_STATUSES = ("delivered", "noshow", "cancelled")


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


REQUEST_ITEM = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("product_code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("emoji", T.StringType()),
    T.StructField("qty", T.IntegerType()),
])

RECIPE_ITEM = T.StructType([
    T.StructField("ingredient_id", T.LongType()),
    T.StructField("qty_required", T.IntegerType()),
])

# The nested order line every order screen and feed shows.
ORDER_ITEM = T.StructType([
    T.StructField("productCode", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("emoji", T.StringType()),
    T.StructField("qty", T.IntegerType()),
    T.StructField("unitPrice", MONEY),
    T.StructField("subtotal", MONEY),
])

SCHEMAS: dict[str, T.StructType] = {
    "students": _schema(
        ("id", T.LongType()), ("codigo", T.StringType()), ("name", T.StringType()),
        ("is_admin", T.BooleanType()), ("strikes", T.IntegerType()), ("blocked", T.BooleanType()),
        ("stamps", T.IntegerType()), ("stamps_today", T.IntegerType()),
        ("stamps_last_date", T.DateType()), ("created_at", T.TimestampType()),
        ("wallet_balance", MONEY), ("points", MONEY), ("total_spent", MONEY)),
    "products": _schema(
        ("id", T.LongType()), ("product_code", T.StringType()), ("name", T.StringType()),
        ("category", T.StringType()), ("price", MONEY), ("emoji", T.StringType()),
        ("available", T.BooleanType()), ("counts_sandwich", T.BooleanType()),
        ("description", T.StringType()), ("image_url", T.StringType()),
        ("stars_reward", T.IntegerType())),
    "ingredients": _schema(
        ("id", T.LongType()), ("name", T.StringType()), ("stock", T.IntegerType()),
        ("unit", T.StringType()), ("low_stock_threshold", T.IntegerType())),
    "recipes": _schema(
        ("id", T.LongType()), ("product_code", T.StringType()),
        ("ingredient_id", T.LongType()), ("qty_required", T.IntegerType())),
    "meal_orders": _schema(
        ("id", T.LongType()), ("order_code", T.StringType()), ("student_codigo", T.StringType()),
        ("student_name", T.StringType()), ("total", MONEY), ("status", T.StringType()),
        ("order_date", T.DateType()), ("created_at", T.TimestampType())),
    "order_lines": _schema(
        ("id", T.LongType()), ("order_id", T.LongType()), ("product_code", T.StringType()),
        ("name", T.StringType()), ("emoji", T.StringType()), ("qty", T.IntegerType()),
        ("unit_price", MONEY), ("subtotal", MONEY)),
    "checkout_requests": _schema(
        ("seq", T.LongType()), ("ts", T.TimestampType()), ("request_id", T.LongType()),
        ("student_codigo", T.StringType()), ("items", T.ArrayType(REQUEST_ITEM))),
    "status_changes": _schema(
        ("seq", T.LongType()), ("ts", T.TimestampType()), ("order_id", T.LongType()),
        ("new_status", T.StringType())),
    "admin_commands": _schema(
        ("seq", T.LongType()), ("ts", T.TimestampType()), ("route", T.StringType()),
        ("student_id", T.LongType()), ("ingredient_id", T.LongType()),
        ("product_code", T.StringType()), ("amount", MONEY), ("qty", T.IntegerType()),
        ("stars", T.IntegerType()), ("name", T.StringType()), ("unit", T.StringType()),
        ("low_stock_threshold", T.IntegerType()),
        ("recipe_items", T.ArrayType(RECIPE_ITEM)),
        ("description", T.StringType()), ("image_url", T.StringType())),
    "cart_events": _schema(
        ("seq", T.LongType()), ("ts", T.TimestampType()), ("cart_id", T.LongType()),
        ("student_id", T.LongType()), ("product_code", T.StringType()), ("action", T.StringType())),
    "auth_attempts": _schema(
        ("seq", T.LongType()), ("ts", T.TimestampType()), ("ip", T.StringType()),
        ("route", T.StringType()), ("email", T.StringType()), ("name", T.StringType()),
        ("success", T.BooleanType())),
}

STATE_TABLES = ("students", "products", "ingredients", "recipes", "meal_orders", "order_lines")
COMMAND_LOGS = ("checkout_requests", "status_changes", "admin_commands", "cart_events", "auth_attempts")

# Defaults the later migrations declare for columns an older file may lack.
# A typed scan fills these; any other absent column reads as null.
MIGRATION_DEFAULTS: dict[str, dict[str, object]] = {
    "students": {"wallet_balance": Decimal("0.00"), "points": Decimal("0.00"),
                 "total_spent": Decimal("0.00")},
    "products": {"description": None, "image_url": None, "stars_reward": 0},
}

# Defaults a bulk insert gives to omitted columns.  Timestamps and dates that
# default to "now" take the job's as_of instead; they are marked AS_OF.
AS_OF = object()
INSERT_DEFAULTS: dict[str, dict[str, object]] = {
    "students": {"is_admin": False, "strikes": 0, "blocked": False, "stamps": 0,
                 "stamps_today": 0, "created_at": AS_OF, "wallet_balance": Decimal("0.00"),
                 "points": Decimal("0.00"), "total_spent": Decimal("0.00")},
    "products": {"available": True, "counts_sandwich": False, "stars_reward": 0},
    "ingredients": {"stock": 0, "unit": "unidades", "low_stock_threshold": 5},
    "recipes": {"qty_required": 1},
    "meal_orders": {"total": Decimal("0.00"), "status": "pending", "order_date": AS_OF,
                    "created_at": AS_OF},
    "order_lines": {},
}

# The primary key of every state table: the column bulk inserts number.
ID_COLUMN = "id"
