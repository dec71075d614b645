"""Account jobs: directory, search, loyalty, sign-in checks and account edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trayline.operators import accounts as A
from trayline.plans.order_jobs import tables
from trayline.session import new_run_dir
from trayline.sources.sinks import write_documents, write_rows, write_snapshot

# Address of the configured administrator account.
ADMIN_EMAIL = "admin.cafeteria@campus.example.edu"


def student_directory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.student_directory(tables(spark, tables_dir).students)


def search_students_job(spark: SparkSession, tables_dir: str, text: str = "ma") -> DataFrame:
    return A.search_students(tables(spark, tables_dir).students, text)


def loyalty_tiers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.loyalty_tiers(tables(spark, tables_dir).students)


def lookup_students_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return A.lookup_students(t.checkout_requests.select("student_codigo"), t.students)


def classify_identities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return A.classify_identities(t.auth_attempts, t.students, admin_email=ADMIN_EMAIL)


def register_students_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    out = new_run_dir(spark, "register_students")
    verdicts, new_students = A.register_students(t.auth_attempts, t.students)
    verdicts = write_rows(verdicts, out, "verdicts")
    write_snapshot(new_students, out, "students")
    return verdicts


def unblock_students_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    out = new_run_dir(spark, "unblock_students")
    verdicts, new_students = A.unblock_students(t.students, t.admin_commands)
    write_snapshot(new_students, out, "students")
    return write_rows(verdicts, out, "verdicts")


def recharge_wallets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    out = new_run_dir(spark, "recharge_wallets")
    result, new_students, rejected = A.recharge_wallets(t.students, t.admin_commands)
    write_snapshot(new_students, out, "students")
    write_rows(A.recharge_events(t.students, t.admin_commands), out, "wallet_events")
    write_rows(rejected, out, "rejected")
    return write_rows(result, out, "result")


def export_students_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = A.export_students(tables(spark, tables_dir).students)
    out = new_run_dir(spark, "export_students")
    write_documents(docs, f"{out}/students.json")
    return docs


def backfill_wallets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = A.backfill_wallets(tables(spark, tables_dir).students)
    return s.select("id", "codigo", "is_admin", "wallet_balance")
