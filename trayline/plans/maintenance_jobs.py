"""Table maintenance: migration to the current schema, backfills, bulk loads, checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.operators import accounts as A
from trayline.operators import catalog as C
from trayline.operators import quality as Q
from trayline.operators import repairs as R
from trayline.plans.order_jobs import tables
from trayline.session import new_run_dir, use_utc
from trayline.sources.schemas import AS_OF, INSERT_DEFAULTS, SCHEMAS, STATE_TABLES
from trayline.sources.sinks import replace_table, write_rows, write_snapshot
from trayline.sources.tables import TableSet, default_column, evolve_schema, table_path
from trayline.functions.sequences import consecutive_numbers
from trayline.operators.orders import ts_literal


def append_rows(current: DataFrame, rows: DataFrame, table: str, order_col: str,
                as_of: dt.datetime | str | None = None) -> DataFrame:
    """Bulk insert: ``rows`` after ``current``, omitted columns at their defaults.

    New ids continue after the current maximum, consecutive, in
    ``order_col`` order.  Columns ``rows`` carries keep their values, nulls
    included; nothing is merged with existing rows.
    """
    base = current.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    numbered = consecutive_numbers(rows, [order_col], "id", first=base + 1)
    defaults = INSERT_DEFAULTS.get(table, {})
    now = ts_literal(as_of)
    cols = []
    for f in SCHEMAS[table].fields:
        if f.name in numbered.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif defaults.get(f.name) is AS_OF:
            cols.append((F.to_date(now) if f.dataType.typeName() == "date" else now).cast(f.dataType).alias(f.name))
        else:
            cols.append(default_column(defaults.get(f.name), f.dataType).alias(f.name))
    return current.unionByName(numbered.select(*cols))


def snapshot_migration(t: TableSet, out_dir: str) -> DataFrame:
    """Load the six state tables, evolve them, backfill wallets and products, write them.

    Idempotent: rerunning on the output yields the same snapshots.
    """
    students = A.backfill_wallets(evolve_schema(t.students, "students"))
    products = evolve_schema(t.products, "products")
    _, products, rejected = C.backfill_products(products, t.admin_commands)
    frames = {"students": students, "products": products}
    counts = []
    for name in STATE_TABLES:
        df = frames.get(name, t[name])
        written = replace_table(df, out_dir, name)
        counts.append(written.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    write_rows(rejected, out_dir, "rejected_describe")
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def snapshot_migration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_migration(tables(spark, tables_dir), new_run_dir(spark, "snapshot_migration"))


def evolve_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return evolve_schema(spark.read.parquet(table_path(tables_dir, "students")), "students")


def replace_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return replace_table(t.recipes, new_run_dir(spark, "replace_table"), "recipes")


def constraint_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.constraint_violations(tables(spark, tables_dir))


def quality_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_run_dir(spark, "quality_audit")
    findings = write_rows(Q.constraint_violations(tables(spark, tables_dir)), out, "findings")
    return write_rows(Q.quality_audit(findings), out, "summary")


def merge_duplicate_accounts(t: TableSet, out_dir: str) -> DataFrame:
    """Merge accounts whose login codes differ only in letter case; writes students, meal_orders and the removed ids."""
    repeated = write_rows(R.repeated_accounts(t.students), out_dir, "repeated")
    students, removed = R.merge_accounts(t.students, repeated)
    orders, changed = R.readdress_orders(t.meal_orders, repeated)
    write_snapshot(students, out_dir, "students")
    write_rows(removed, out_dir, "removed_accounts")
    write_snapshot(orders, out_dir, "meal_orders")
    return (repeated.join(changed, "code_key", "left")
            .select("student_id", "codigo", "accounts", *R.BALANCES,
                    F.coalesce("orders_changed", F.lit(0).cast("bigint")).alias("orders_changed")))


def merge_duplicate_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_duplicate_accounts(tables(spark, tables_dir), new_run_dir(spark, "merge_duplicate_accounts"))


def reconcile_order_totals(t: TableSet, out_dir: str) -> DataFrame:
    """Report totals that do not match their lines; writes order_lines without lines inserted twice, and those lines."""
    findings = write_rows(R.reconcile_order_totals(t.meal_orders, t.order_lines), out_dir, "findings")
    removed = write_rows(R.surplus_lines(t.order_lines, findings), out_dir, "removed_lines")
    write_snapshot(t.order_lines.join(removed.select("id"), "id", "left_anti"), out_dir, "order_lines")
    return findings


def reconcile_order_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile_order_totals(tables(spark, tables_dir), new_run_dir(spark, "reconcile_order_totals"))
