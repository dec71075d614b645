"""Loading JSON and CSV files that hold broken records.

Records are read with the declared types.  One that breaks off, or that has a
value of another type, is set aside with its text and a reason; it never stops
the load and never spoils its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trayline.sources.schemas import SCHEMAS

BAD_TEXT = "_bad_text"
# Quotes are doubled inside quoted values, which may hold line breaks.  An unquoted empty value is null; the reader
# stands the null mark in for it, so the mark must differ from a quoted empty text.
CSV_OPTIONS = {"escape": '"', "multiLine": "true", "nullValue": "\0", "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1"}


def _reason(fmt: str, declared: T.StructType) -> Column:
    """Why a record could not be read: incomplete if it breaks off, else bad_value."""
    text = F.col(BAD_TEXT)
    if fmt == "json":
        whole = F.try_parse_json(text).isNotNull()
    else:
        # As plain text every value fits, so only the number of values can be wrong.
        texts = ", ".join(f"`{f.name}` string" for f in declared.fields) + f", {BAD_TEXT} string"
        options = CSV_OPTIONS | {"columnNameOfCorruptRecord": BAD_TEXT}
        whole = F.from_csv(text, texts, options)[BAD_TEXT].isNull()
    return F.when(text.isNull(), None).when(whole, "bad_value").otherwise("incomplete")


def read_untidy(spark: SparkSession, path: str, table: str, fmt: str) -> DataFrame:
    """Every record of JSON lines or CSV files (no header, declared column order) with ``reason`` and its text if bad.

    ``reason`` is null for good records, whose columns hold their values.  Of a
    bad record only the table's first column, a whole number, is kept where it
    is legible; null if not.
    """
    declared = SCHEMAS[table]
    options = {"columnNameOfCorruptRecord": BAD_TEXT, "mode": "PERMISSIVE"} | (CSV_OPTIONS if fmt == "csv" else {})
    rows = spark.read.format(fmt).options(**options).schema(T.StructType([*declared.fields, T.StructField(BAD_TEXT, T.StringType())])).load(path)
    rows = rows.withColumn("reason", _reason(fmt, declared))
    first, *others = declared.fields
    pattern = rf'^\s*\{{\s*"{first.name}"\s*:\s*(-?[0-9]+)' if fmt == "json" else '^"?(-?[0-9]+)"?,'
    legible = F.regexp_extract(BAD_TEXT, pattern, 1).try_cast(first.dataType)
    return rows.select(F.when(F.col("reason").isNull(), F.col(first.name)).otherwise(legible).alias(first.name),
                       *[F.when(F.col("reason").isNull(), F.col(f.name)).alias(f.name) for f in others], "reason", BAD_TEXT)


def load_untidy(spark: SparkSession, path: str, table: str, fmt: str, out_dir: str) -> DataFrame:
    """Load files into ``out_dir``: good records as the typed table, bad ones as (reason, text) in ``bad_records``.

    Returns one row per record with its reason (null if good), read back from what was written.
    """
    columns, folder = SCHEMAS[table].fieldNames(), out_dir.rstrip("/")
    # The files are parsed once; both tables come from the written records.
    read_untidy(spark, path, table, fmt).write.parquet(f"{folder}/records")
    rows = spark.read.parquet(f"{folder}/records")
    rows.where("reason IS NULL").select(*columns).write.parquet(f"{folder}/{table}.parquet")
    rows.where("reason IS NOT NULL").select(columns[0], "reason", F.col(BAD_TEXT).alias("text")).write.parquet(f"{folder}/bad_records.parquet")
    return rows.select(*columns, "reason")
