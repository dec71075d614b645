"""Snapshot and document sinks.

State is immutable: a job never writes over the snapshot it reads.  Each new
snapshot goes to a fresh folder and becomes visible only when Spark's commit
protocol has finished the whole write (the folder then holds ``_SUCCESS``);
a failed write leaves the previous snapshot readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from trayline.sources.schemas import SCHEMAS
from trayline.sources.tables import load_table, table_path


def write_snapshot(df: DataFrame, out_dir: str, table: str) -> str:
    """Write one table of a new snapshot folder; returns the table's path."""
    path = table_path(out_dir, table)
    declared = SCHEMAS.get(table)
    if declared is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])
    df.write.mode("errorifexists").parquet(path)
    return path


def replace_table(df: DataFrame, out_dir: str, table: str) -> DataFrame:
    """Replace a table's content with ``df`` as a new snapshot and read it back.

    ``out_dir`` must be a new folder, not the one ``df`` is read from; the
    returned frame reads only the new snapshot, so it also cuts the lineage of
    whatever computed ``df``.
    """
    path = write_snapshot(df, out_dir, table)
    return load_table(df.sparkSession, path, table)


def write_rows(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write a result table (verdicts, rejected commands, findings) and read it back."""
    path = f"{out_dir.rstrip('/')}/{name}.parquet"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_documents(df: DataFrame, path: str) -> None:
    """Write one JSON document per row, keeping null fields as JSON null."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
