"""Account operators: directory, search, loyalty tiers, sign-in checks, wallet edits.

Login codes are matched without regard to case; when codes differ only in
case, the account with the lowest id wins.  ``resolve_accounts`` builds that
one-row-per-key table with a single aggregation, and every lookup is an
equi-join on the lower-cased code, so the students table is never
broadcast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trayline.functions.sequences import consecutive_numbers
from trayline.functions.text import DEFAULT_DOMAINS, address_pattern, blank, code_key, ends_with_domain, js_trim
from trayline.operators.orders import ts_literal
from trayline.sources.schemas import MONEY, SCHEMAS
from trayline.sources.tables import distinct_commands



def zero() -> Column:
    return F.lit(0).cast(MONEY)



def resolve_accounts(students: DataFrame, *profile: str) -> DataFrame:
    """One row per lower-cased code: the lowest-id account holding it.

    Columns: code_key, student_id and the ``profile`` columns asked for; no
    other column of the accounts is read.
    """
    return (students.where(F.col("codigo").isNotNull())
            .groupBy(code_key(F.col("codigo")).alias("code_key"))
            .agg(F.min("id").alias("student_id"),
                 *([F.min_by(F.struct(*profile), F.col("id")).alias("_acct")] if profile else []))
            .select("code_key", "student_id", *[F.col(f"_acct.{c}").alias(c) for c in profile]))


def student_directory(students: DataFrame) -> DataFrame:
    """Accounts newest first (null created_at first, ties by id desc), without codes."""
    keyed = students.withColumn("_k0", F.coalesce(-F.unix_micros("created_at"), F.lit(-(2 ** 63) + 1)))
    keyed = keyed.withColumn("_k1", -F.col("id"))
    shown = keyed.select("_k0", "_k1", "id", "name", "is_admin", "wallet_balance", "points", "total_spent")
    pos = consecutive_numbers(shown, ["_k0", "_k1"], "position")
    return pos.select("position", "id", "name", "is_admin",
                      F.coalesce("wallet_balance", zero()).alias("wallet_balance"),
                      F.coalesce("points", zero()).alias("points"),
                      F.coalesce("total_spent", zero()).alias("total_spent"))


def search_students(students: DataFrame, text: str) -> DataFrame:
    """Non-admin accounts whose name or id contains the text, literally, ignoring case."""
    q = text.lower()
    s = students.where(~F.coalesce(F.col("is_admin"), F.lit(False)))
    if q:
        s = s.where(F.coalesce(F.lower(F.col("name")).contains(F.lit(q)), F.lit(False))
                    | F.col("id").cast("string").contains(F.lit(q)))
    return s.select("id", "name")


def loyalty_tiers(students: DataFrame) -> DataFrame:
    pts = F.coalesce(F.col("points"), zero())
    s = F.floor(pts).cast("bigint")
    tier = (F.when(s >= 300, "Oro").when(s >= 200, "Plata").when(s >= 100, "Bronce").otherwise("Inicial"))
    target = F.when(s >= 200, 300).when(s >= 100, 200).otherwise(100)
    progress = (F.when(s >= 300, F.lit(100).cast("bigint")).when(s >= 200, s - 200)
                .when(s >= 100, s - 100).otherwise(s))
    benefits = F.when(s >= 300, 4).when(s >= 200, 3).when(s >= 100, 2).otherwise(1)
    return students.select(
        "id", s.alias("stars"), tier.alias("tier"), target.cast("int").alias("next_target"),
        F.when(s >= 300, F.lit(0).cast("bigint")).otherwise(target - s).cast("bigint").alias("missing"),
        progress.alias("tier_progress"), benefits.cast("int").alias("benefit_count"),
        F.least(F.lit(100.0), pts.cast("double") / F.lit(3.0)).alias("overall_progress"))


def lookup_students(keys: DataFrame, students: DataFrame) -> DataFrame:
    """Profile per distinct key (first column of ``keys``), matched ignoring case."""
    k = keys.select(F.col(keys.columns[0]).alias("key")).where(F.col("key").isNotNull()).distinct()
    acct = resolve_accounts(students, "name", "wallet_balance", "points", "blocked")
    j = k.join(acct, code_key(F.col("key")) == F.col("code_key"), "left")
    found = F.col("code_key").isNotNull()
    return j.select("key", found.alias("found"), "student_id", "name",
                    F.when(found, F.coalesce("wallet_balance", zero())).alias("wallet_balance"),
                    F.when(found, F.coalesce("points", zero())).alias("points"), "blocked")


def _with_account(df: DataFrame, email_col: str, students: DataFrame) -> DataFrame:
    acct = resolve_accounts(students, "blocked").withColumnRenamed("blocked", "_blocked")
    return df.join(acct, F.col(email_col) == F.col("code_key"), "left").drop("code_key")


def classify_identities(attempts: DataFrame, students: DataFrame,
                        domains: Sequence[str] = DEFAULT_DOMAINS,
                        admin_email: str | None = None) -> DataFrame:
    """Verdict per login or single-sign-on attempt: seq, route, email_norm, verdict, student_id."""
    a = attempts.where(F.col("route").isin("login", "microsoft"))
    email = F.col("email")
    trimmed = js_trim(email)
    completed = F.when(F.lower(trimmed).startswith("e_") & ~trimmed.contains("@"),
                       F.concat(trimmed, F.lit("@" + domains[0]))).otherwise(trimmed)
    norm = F.when(F.col("route") == "login", F.lower(completed)).otherwise(F.lower(trimmed))
    a = a.withColumn("email_norm", F.when(blank(email), F.lit(None).cast("string")).otherwise(norm))
    a = _with_account(a, "email_norm", students)
    login = F.col("route") == "login"
    missing = F.when(login, blank(email)).otherwise(blank(email) | blank(F.col("name")))
    admin = F.lit(admin_email.strip().lower()) if admin_email else F.lit(None).cast("string")
    verdict = (F.when(missing, "missing")
               .when(login & (F.col("email_norm") == admin), "admin")
               .when(login & ~F.col("email_norm").rlike(address_pattern(domains)), "bad_format")
               .when(~login & ~ends_with_domain(F.col("email_norm"), domains), "domain_invalid")
               .when(F.col("student_id").isNull(), "not_registered")
               .when(F.col("_blocked") == F.lit(True), "blocked")
               .otherwise("ok"))
    return a.select("seq", "route", F.when(missing, F.lit(None).cast("string"))
                    .otherwise(F.col("email_norm")).alias("email_norm"),
                    verdict.alias("verdict"),
                    F.when(missing, F.lit(None).cast("bigint")).otherwise(F.col("student_id")).alias("student_id"))


def register_students(attempts: DataFrame, students: DataFrame,
                      domains: Sequence[str] = DEFAULT_DOMAINS,
                      as_of: dt.datetime | str | None = None) -> tuple[DataFrame, DataFrame]:
    """Validate sign-ups; returns (verdict per seq, new students table).

    The first passing request per address (lowest seq) is accepted; later
    ones are already_registered.  Accepted accounts get consecutive ids
    after the current maximum, in seq order.
    """
    r = attempts.where(F.col("route") == "register")
    r = r.withColumn("email_norm", F.lower(js_trim(F.col("email"))))
    known = resolve_accounts(students).select("code_key", F.lit(True).alias("_exists"))
    r = r.join(known, F.col("email_norm") == F.col("code_key"), "left").drop("code_key")
    pre = (F.when(blank(F.col("email")) | blank(F.col("name")), "missing")
           .when(~ends_with_domain(F.col("email_norm"), domains), "domain_invalid")
           .when(~F.col("email_norm").rlike(address_pattern(domains)), "bad_format")
           .when(F.col("_exists") == F.lit(True), "already_registered"))
    r = r.withColumn("_pre", pre)
    # The first passing request per address wins: a grouped min (partially
    # aggregated before the shuffle, so a much-repeated address stays cheap).
    firsts = (r.where(F.col("_pre").isNull()).groupBy("email_norm")
              .agg(F.min("seq").alias("_first")))
    r = r.join(firsts, "email_norm", "left")
    verdict = F.coalesce(F.col("_pre"), F.when(F.col("seq") == F.col("_first"), F.lit("accepted"))
                         .otherwise(F.lit("already_registered")))
    r = r.withColumn("verdict", verdict)
    accepted = r.where(F.col("verdict") == "accepted")
    max_id = students.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m"))
    base = max_id.first()["m"]
    numbered = consecutive_numbers(accepted, ["seq"], "new_id", first=base + 1)
    out = r.join(numbered.select("seq", "new_id"), "seq", "left").select(
        "seq", F.col("email_norm"), "verdict", "new_id")
    now = ts_literal(as_of)
    new_rows = numbered.select(
        F.col("new_id").alias("id"), F.col("email_norm").alias("codigo"),
        js_trim(F.col("name")).alias("name"), F.lit(False).alias("is_admin"), F.lit(0).alias("strikes"),
        F.lit(False).alias("blocked"), F.lit(0).alias("stamps"), F.lit(0).alias("stamps_today"),
        F.lit(None).cast("date").alias("stamps_last_date"), now.alias("created_at"),
        zero().alias("wallet_balance"), zero().alias("points"), zero().alias("total_spent"))
    return out, students.unionByName(conform(new_rows, "students"))


def conform(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])


def ensure_admins(students: DataFrame, admins: DataFrame, admin_name: str = "Administrador",
                  as_of: dt.datetime | str | None = None) -> tuple[DataFrame, DataFrame]:
    """Upsert admin addresses; returns (outcome per address, new students table).

    ``admins`` has the addresses in its first column and a ``pos`` column
    giving list order; inserted accounts get ids after the maximum in that
    order.
    """
    a = admins.select(F.lower(js_trim(F.col(admins.columns[0]))).alias("email_norm"), "pos")
    a = a.groupBy("email_norm").agg(F.min("pos").alias("pos"))
    acct = resolve_accounts(students, "is_admin").withColumnRenamed("is_admin", "_adm")
    j = a.join(acct, F.col("email_norm") == F.col("code_key"), "left")
    outcome = (F.when(F.col("student_id").isNull(), "inserted")
               .when(F.col("_adm") == F.lit(True), "unchanged").otherwise("promoted"))
    j = j.withColumn("outcome", outcome)
    base = students.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    ins = consecutive_numbers(j.where(F.col("outcome") == "inserted"), ["pos"], "new_id", first=base + 1)
    res = (j.join(ins.select("email_norm", "new_id"), "email_norm", "left")
           .select("email_norm", "outcome", F.coalesce("student_id", "new_id").alias("student_id")))
    promote = j.where(F.col("outcome") == "promoted").select(F.col("student_id").alias("_pid"),
                                                              F.lit(True).alias("_promote"))
    updated = (students.join(promote, F.col("id") == F.col("_pid"), "left")
               .withColumn("is_admin", F.when(F.col("_promote"), F.lit(True)).otherwise(F.col("is_admin")))
               .select(*students.columns))
    now = ts_literal(as_of)
    new_rows = ins.select(
        F.col("new_id").alias("id"), F.col("email_norm").alias("codigo"), F.lit(admin_name).alias("name"),
        F.lit(True).alias("is_admin"), F.lit(0).alias("strikes"), F.lit(False).alias("blocked"),
        F.lit(0).alias("stamps"), F.lit(0).alias("stamps_today"),
        F.lit(None).cast("date").alias("stamps_last_date"), now.alias("created_at"),
        zero().alias("wallet_balance"), zero().alias("points"), zero().alias("total_spent"))
    return res, updated.unionByName(conform(new_rows, "students"))


def unblock_students(students: DataFrame, admin_commands: DataFrame
                     ) -> tuple[DataFrame, DataFrame]:
    """Apply unblock commands; returns (verdict per seq, new students table)."""
    cmds = distinct_commands(admin_commands.where(F.col("route") == "unblock"))
    ids = students.select(F.col("id").alias("_sid")).distinct()
    j = cmds.join(ids, F.col("student_id") == F.col("_sid"), "left")
    ok = F.col("_sid").isNotNull()
    res = j.select("seq", "student_id", ok.alias("accepted"),
                   F.when(ok, F.lit(None).cast("string")).otherwise(F.lit("unknown_student")).alias("reason"))
    hit = j.where(ok).select(F.col("student_id").alias("_hit")).distinct()
    updated = (students.join(hit, F.col("id") == F.col("_hit"), "left")
               .withColumn("blocked", F.when(F.col("_hit").isNotNull(), F.lit(False)).otherwise(F.col("blocked")))
               .withColumn("strikes", F.when(F.col("_hit").isNotNull(), F.lit(0)).otherwise(F.col("strikes")))
               .select(*students.columns))
    return res, updated


def recharge_verdicts(students: DataFrame, admin_commands: DataFrame) -> DataFrame:
    """Recharge commands with a reason (null when accepted)."""
    cmds = distinct_commands(admin_commands.where(F.col("route") == "recharge"))
    ids = students.select(F.col("id").alias("_sid")).distinct()
    j = cmds.join(ids, F.col("student_id") == F.col("_sid"), "left")
    reason = (F.when(F.col("amount").isNull() | (F.col("amount") <= 0), "invalid_amount")
              .when(F.col("_sid").isNull(), "unknown_student"))
    return j.withColumn("reason", reason).drop("_sid")


def recharge_wallets(students: DataFrame, admin_commands: DataFrame
                     ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply top-ups: (per-student result, new students table, rejected commands)."""
    return apply_recharges(students, recharge_verdicts(students, admin_commands))


def apply_recharges(students: DataFrame, v: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """As ``recharge_wallets``, from commands that already have their verdicts."""
    rejected = v.where(F.col("reason").isNotNull()).select("seq", "route", "student_id", "amount", "reason")
    added = (v.where(F.col("reason").isNull()).groupBy("student_id")
             .agg(F.count(F.lit(1)).alias("recharges"), F.sum("amount").cast(MONEY).alias("added")))
    j = students.join(added, F.col("id") == added["student_id"], "left")
    new_balance = F.when(F.col("added").isNotNull(),
                         (F.coalesce("wallet_balance", zero()) + F.col("added")).cast(MONEY))
    res = j.where(F.col("added").isNotNull()).select(
        F.col("id").alias("student_id"), "recharges", "added", new_balance.alias("wallet_balance"))
    updated = j.withColumn("wallet_balance", F.coalesce(new_balance, F.col("wallet_balance"))).select(
        *students.columns)
    return res, updated, rejected


def recharge_events(students: DataFrame, admin_commands: DataFrame) -> DataFrame:
    """One wallet event per accepted top-up: (seq, student_id, amount, wallet_balance after it).

    No top-up is negative, so balances are plain running sums in seq order.
    """
    accepted = recharge_verdicts(students, admin_commands).where(F.col("reason").isNull())
    before = students.select(F.col("id").alias("student_id"), F.coalesce("wallet_balance", zero()).alias("_before"))
    so_far = F.sum("amount").over(Window.partitionBy("student_id").orderBy("seq"))
    return (accepted.select("seq", "student_id", "amount").join(before, "student_id")
            .select("seq", "student_id", "amount", (F.col("_before") + so_far).cast(MONEY).alias("wallet_balance")))


def export_students(students: DataFrame) -> DataFrame:
    """Account records in the client's camelCase form, null balances as 0.00."""
    return students.select("id", "codigo", "name", F.col("is_admin").alias("isAdmin"),
                           F.coalesce("wallet_balance", zero()).alias("walletBalance"),
                           F.coalesce("points", zero()).alias("points"),
                           F.coalesce("total_spent", zero()).alias("totalSpent"))


def backfill_wallets(students: DataFrame, amount: str = "100.00") -> DataFrame:
    """Bulk update by predicate: every account whose is_admin is false gets ``amount``."""
    return students.withColumn(
        "wallet_balance",
        F.when(F.col("is_admin") == F.lit(False), F.lit(amount).cast(MONEY)).otherwise(F.col("wallet_balance")))
