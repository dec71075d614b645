"""Typed scans of the state tables and command logs.

Every job starts here: a table is read with its declared column names and
types (never an inferred schema), columns an older file lacks are filled
with the defaults the migrations declare, and command logs lose the copies a
retrying client sent twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trayline.sources.schemas import MIGRATION_DEFAULTS, SCHEMAS


def default_column(value: object, dtype: T.DataType) -> Column:
    """A literal of the declared type (null when value is None)."""
    return F.lit(value).cast(dtype)


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def load_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read one table with its declared schema, in declared column order.

    Values are returned as stored.  A column the source lacks comes back with
    the migration default of that column, or null; a column whose stored type
    cannot be read as the declared one fails the scan.  ``fmt`` is any Spark
    source name (parquet, orc, json, csv, jdbc); for jdbc, pass the
    connection in ``options`` and ``path`` as the table name.
    """
    declared = SCHEMAS[table]
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt == "jdbc":
        raw = reader.option("dbtable", path).load()
        present = {c.lower() for c in raw.columns}
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) if f.name.lower() in present
                else default_column(MIGRATION_DEFAULTS.get(table, {}).get(f.name), f.dataType).alias(f.name)
                for f in declared.fields]
        return raw.select(*cols)
    if fmt in ("parquet", "orc"):
        # Self-describing formats: learn which columns exist from file metadata,
        # then scan exactly the declared types of those columns.
        present = set(reader.load(path).columns)
    else:
        present = {f.name for f in declared.fields}
    read_fields = [f for f in declared.fields if f.name in present]
    df = reader.schema(T.StructType(read_fields)).load(path)
    defaults = MIGRATION_DEFAULTS.get(table, {})
    cols = [F.col(f.name) if f.name in present
            else default_column(defaults.get(f.name), f.dataType).alias(f.name)
            for f in declared.fields]
    return df.select(*cols)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system Spark reads it from."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to its end: a single file, or a folder that Spark marked complete."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p)) and (bool(fs.getFileStatus(p).isFile()) or path_exists(spark, f"{path}/_SUCCESS"))


def distinct_commands(commands: DataFrame) -> DataFrame:
    """Command log rows with equal seq are copies of one command; keep one."""
    return commands.dropDuplicates(["seq"])


class TableSet:
    """The tables of one snapshot folder, loaded lazily with declared schemas.

    ``with_tables`` returns a view in which some tables are replaced by
    DataFrames computed in the same job, so later steps of a batch see the
    state earlier steps left.  A batch writes the tables it changed as new
    snapshots; ``TableSet(spark, new_folder, fallback=previous)`` reads the new
    state, taking unchanged tables from the previous one.  Tables whose write
    did not finish are ignored.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 overrides: dict[str, DataFrame] | None = None, fallback: "TableSet | None" = None):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self.fallback = fallback
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            path = table_path(self.root, table)
            if self.fallback is None or is_finished(self.spark, path):
                self._frames[table] = load_table(self.spark, path, table, self.fmt)
            else:
                self._frames[table] = self.fallback[table]
        return self._frames[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in SCHEMAS:
            raise AttributeError(table)
        return self[table]

    def commands(self, table: str) -> DataFrame:
        """A command log with repeated rows removed."""
        return distinct_commands(self[table])

    def with_tables(self, **frames: DataFrame) -> "TableSet":
        merged = dict(self._frames)
        merged.update(frames)
        return TableSet(self.spark, self.root, self.fmt, merged, self.fallback)


def evolve_schema(df: DataFrame, table: str) -> DataFrame:
    """Bring an older file up to the declared schema; idempotent.

    Columns the declared schema has and ``df`` lacks are added with their
    migration default (0.00 for the wallet columns, null for product texts);
    present columns keep their values, nulls included.
    """
    defaults = MIGRATION_DEFAULTS.get(table, {})
    declared = SCHEMAS[table]
    cols = []
    for f in declared.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(default_column(defaults.get(f.name), f.dataType).alias(f.name))
    return df.select(*cols)
