"""Data quality and referential maintenance of the six state tables.

The declared DDL rules run as a batch check: row rules become one filter
per rule, uniqueness a grouped count joined back to its rows, and foreign
keys an anti-join against the parent keys.  All findings are unioned into
one (table_name, row_id, rule) table.  Deletes and key changes follow the
declared cascades and refusals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.functions.sequences import spread
from trayline.sources.schemas import COMMAND_LOGS, STATE_TABLES, STATUSES
from trayline.sources.tables import TableSet

MONEY_CEILING = "999999.99"
#: Keys that Spark can send to every task instead of moving the rows that refer to them.
SMALL_PARENT = 100_000

NOT_NULL = {
    "students": ["codigo", "name"],
    "products": ["product_code", "name", "category", "price"],
    "meal_orders": ["order_code"],
    "order_lines": ["qty"],
    "ingredients": ["name"],
}

MAX_LENGTH = {
    "students": {"codigo": 100, "name": 100},
    "products": {"product_code": 10, "name": 100, "emoji": 10, "category": 50},
    "meal_orders": {"order_code": 10, "student_codigo": 100, "student_name": 100},
    "order_lines": {"product_code": 10, "name": 100, "emoji": 10},
    "ingredients": {"name": 100, "unit": 20},
    "recipes": {"product_code": 10},
}

MONEY_COLUMNS = {
    "students": ["wallet_balance", "points", "total_spent"],
    "products": ["price"],
    "meal_orders": ["total"],
    "order_lines": ["unit_price", "subtotal"],
}

UNIQUE = {
    "students": [["codigo"]],
    "products": [["product_code"]],
    "meal_orders": [["order_code"]],
    "ingredients": [["name"]],
    "recipes": [["product_code", "ingredient_id"]],
}

# (child table, child column, parent table, parent column)
FOREIGN_KEYS = (
    ("meal_orders", "student_codigo", "students", "codigo"),
    ("order_lines", "order_id", "meal_orders", "id"),
    ("order_lines", "product_code", "products", "product_code"),
    ("recipes", "product_code", "products", "product_code"),
    ("recipes", "ingredient_id", "ingredients", "id"),
)


def check_rules() -> dict[str, dict[str, Column]]:
    """Row predicates that must hold (null passes) per table and column."""
    c = F.col
    return {
        "students": {"strikes": c("strikes") >= 0, "stamps": c("stamps").between(0, 10),
                     "stamps_today": c("stamps_today").between(0, 2)},
        "products": {"price": c("price") >= 0},
        "meal_orders": {"status": c("status").isin(*STATUSES)},
        "order_lines": {"qty": c("qty") > 0},
        "ingredients": {"stock": c("stock") >= 0, "low_stock_threshold": c("low_stock_threshold") >= 0},
        "recipes": {"qty_required": c("qty_required") > 0},
    }


def constraint_violations(tables: TableSet) -> DataFrame:
    """One row per (table_name, row_id, rule) broken in the six state tables."""
    parts: list[DataFrame] = []
    checks = check_rules()
    ceiling = F.lit(MONEY_CEILING).cast("decimal(18,2)")
    rows = {table: tables[table].count() for table in STATE_TABLES}
    for table in STATE_TABLES:
        df = tables[table]
        row_rules: list[tuple[str, Column]] = []
        row_rules += [(f"{col}:not_null", F.col(col).isNull()) for col in NOT_NULL.get(table, [])]
        row_rules += [(f"{col}:check", ~F.coalesce(pred, F.lit(True))) for col, pred in checks.get(table, {}).items()]
        row_rules += [(f"{col}:length", F.coalesce(F.length(col) > n, F.lit(False)))
                      for col, n in MAX_LENGTH.get(table, {}).items()]
        row_rules += [(f"{col}:range", F.coalesce(F.abs(F.col(col)) > ceiling, F.lit(False)))
                      for col in MONEY_COLUMNS.get(table, [])]
        if row_rules:
            # One pass over the table: collect the names of the broken rules per row.
            names = F.filter(F.array(*[F.when(pred, F.lit(name)) for name, pred in row_rules]),
                             lambda x: x.isNotNull())
            parts.append(df.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
                                   F.explode(names).alias("rule")))
        for cols in UNIQUE.get(table, []):
            rule = "+".join(cols) + ":unique"
            keyed = df.where(reduce(lambda a, b: a & b, [F.col(x).isNotNull() for x in cols]))
            keyed, = spread(rows[table], (keyed.select("id", *cols), cols[0]))
            dups = keyed.groupBy(*cols).count().where(F.col("count") > 1).drop("count")
            parts.append(keyed.join(dups, cols, "left_semi").select(
                F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.lit(rule).alias("rule")))
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        keys = tables[parent].select(F.col(pcol).alias("_pk")).where(F.col("_pk").isNotNull())
        c = tables[child].where(F.col(ccol).isNotNull()).select("id", ccol)
        if rows[parent] > SMALL_PARENT:
            c, keys = spread(max(rows[child], rows[parent]), (c, ccol), (keys, "_pk"))
        keys = keys.distinct()
        parts.append(c.join(keys, c[ccol] == keys["_pk"], "left_anti").select(
            F.lit(child).alias("table_name"), F.col("id").alias("row_id"),
            F.lit(f"{ccol}:foreign_key").alias("rule")))
    return reduce(DataFrame.unionByName, parts)


def quality_audit(findings: DataFrame) -> DataFrame:
    """Violations and distinct offending rows per (table_name, rule).

    Findings are small on disk, so one file can hold very many row ids.  They
    are dealt out by row id before they are counted: a task then keeps only the
    ids of its part.
    """
    findings, = spread(findings.count(), (findings, "row_id"))
    per_row = findings.groupBy("table_name", "rule", "row_id").agg(F.count(F.lit(1)).alias("violations"))
    return per_row.groupBy("table_name", "rule").agg(
        F.sum("violations").alias("violations"), F.count("row_id").alias("keys"))


def table_counts(tables: TableSet, names=STATE_TABLES + COMMAND_LOGS) -> DataFrame:
    """Rows per table, repeated rows included."""
    parts = [tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("table_name"), "row_count") for n in names]
    return reduce(DataFrame.unionByName, parts)


# Target table -> (key column, child table, child column, referencing table and column that refuses).
CASCADES = {
    "meal_orders": ("id", "order_lines", "order_id", None),
    "products": ("product_code", "recipes", "product_code", ("order_lines", "product_code")),
    "ingredients": ("id", "recipes", "ingredient_id", None),
    "students": ("codigo", None, None, ("meal_orders", "student_codigo")),
}


def cascade_delete(tables: TableSet, target: str, keys: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete rows by key with the declared cascades.

    ``keys`` holds the requested key values (as text) in its first column.
    Returns (one outcome row per distinct key, new snapshots by table).
    """
    key_col, child, child_col, refuser = CASCADES[target]
    k = keys.select(F.col(keys.columns[0]).cast("string").alias("key")).where(F.col("key").isNotNull()).distinct()
    t = tables[target]
    present = t.select(F.col(key_col).cast("string").alias("key")).distinct().withColumn("_found", F.lit(True))
    r = k.join(present, "key", "left")
    if refuser is not None:
        rt, rc = refuser
        refs = tables[rt].select(F.col(rc).cast("string").alias("key")).distinct().withColumn("_ref", F.lit(True))
        r = r.join(refs, "key", "left")
    else:
        r = r.withColumn("_ref", F.lit(None).cast("boolean"))
    if child is not None:
        kids = (tables[child].where(F.col(child_col).isNotNull())
                .groupBy(F.col(child_col).cast("string").alias("key")).agg(F.count(F.lit(1)).alias("_kids")))
        r = r.join(kids, "key", "left")
    else:
        r = r.withColumn("_kids", F.lit(0).cast("bigint"))
    outcome = (F.when(F.col("_found").isNull(), "not_found")
               .when(F.coalesce(F.col("_ref"), F.lit(False)), "refused").otherwise("deleted"))
    res = r.select(F.lit(target).alias("table_name"), "key", outcome.alias("outcome"),
                   F.when(outcome == "deleted", F.coalesce(F.col("_kids"), F.lit(0))).otherwise(F.lit(0))
                   .cast("bigint").alias("children_removed"))
    gone = res.where(F.col("outcome") == "deleted").select("key")
    new = {target: t.join(gone, t[key_col].cast("string") == gone["key"], "left_anti")}
    if child is not None:
        c = tables[child]
        new[child] = c.join(gone, c[child_col].cast("string") == gone["key"], "left_anti")
    return res, new


REKEYS = {
    "students": ("codigo", "meal_orders", "student_codigo", None),
    "products": ("product_code", "order_lines", "product_code", ("recipes", "product_code")),
}


def cascade_rekey(tables: TableSet, target: str, mapping: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Change natural keys with the declared update cascades.

    ``mapping`` has columns old and new.  Returns (one outcome row per
    mapping row, new snapshots of the target and child tables).
    """
    key_col, child, child_col, blocker = REKEYS[target]
    t = tables[target]
    keys = t.select(F.col(key_col).alias("_k")).distinct()
    m = mapping.select("old", "new")
    m = (m.join(keys.withColumn("_old_found", F.lit(True)), F.col("old") == F.col("_k"), "left").drop("_k")
         .join(keys.withColumn("_new_taken", F.lit(True)), F.col("new") == F.col("_k"), "left").drop("_k"))
    olds = m.groupBy("old").agg(F.count(F.lit(1)).alias("_n_old"))
    news = m.groupBy("new").agg(F.count(F.lit(1)).alias("_n_new"))
    m = m.join(olds, "old", "left").join(news, "new", "left")
    if blocker is not None:
        bt, bc = blocker
        held = tables[bt].select(F.col(bc).alias("_b")).distinct().withColumn("_blocked", F.lit(True))
        m = m.join(held, F.col("old") == F.col("_b"), "left").drop("_b")
    else:
        m = m.withColumn("_blocked", F.lit(None).cast("boolean"))
    kids = (tables[child].where(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("old"))
            .agg(F.count(F.lit(1)).alias("_kids")))
    m = m.join(kids, "old", "left")
    outcome = (F.when(F.col("_old_found").isNull(), "not_found")
               .when(F.coalesce(F.col("_new_taken"), F.lit(False)) | (F.col("_n_old") > 1) | (F.col("_n_new") > 1),
                     "conflict")
               .when(F.coalesce(F.col("_blocked"), F.lit(False)), "refused")
               .otherwise("applied"))
    res = m.select("old", "new", outcome.alias("outcome"),
                   F.when(outcome == "applied", F.coalesce(F.col("_kids"), F.lit(0))).otherwise(F.lit(0))
                   .cast("bigint").alias("children_updated"))
    applied = res.where(F.col("outcome") == "applied").select(F.col("old").alias("_o"), F.col("new").alias("_n"))
    new_target = (t.join(applied, t[key_col] == applied["_o"], "left")
                  .withColumn(key_col, F.coalesce(F.col("_n"), F.col(key_col))).select(*t.columns))
    c = tables[child]
    new_child = (c.join(applied, c[child_col] == applied["_o"], "left")
                 .withColumn(child_col, F.coalesce(F.col("_n"), F.col(child_col))).select(*c.columns))
    return res, {target: new_target, child: new_child}
