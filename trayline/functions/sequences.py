"""Order-dependent arithmetic without funnelling rows through one task.

Two patterns recur in the cafeteria rules:

* consecutive numbers (new order ids and codes, new account ids) in the order
  commands arrived, which an unpartitioned ``row_number`` would compute in a
  single task;
* running balances that are floored at zero on some steps (stock consumed by
  the kitchen, refunded spend and points), whose hot keys (the bread every
  sandwich uses, the counter account) would otherwise put a third of all
  movements into one window partition.

Both split the ordered rows into ranges of the ordering key, work within each
range in parallel, and combine small per-range summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trayline.session import new_run_dir


#: Rows that one task orders comfortably; fewer are not cut into ranges.
RANGE_ROWS = 50_000
#: Rows that one task joins or groups comfortably.
PART_ROWS = 1_000_000


def default_buckets(df: DataFrame) -> int:
    """Ranges for ``df``: one for each RANGE_ROWS rows, up to the shuffle partitions (16 at least)."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return min(max(16, parts), 1 + df.count() // RANGE_ROWS)


def spread(rows: int, *tables: tuple[DataFrame, str]) -> list[DataFrame]:
    """Each (table, key) partitioned by its key, into parts of PART_ROWS rows at most where the largest has ``rows``.

    Joins and groups on the key then keep to these parts, so that the memory
    of a task stays the same however long the tables grow.  Tables that fit
    one part are left to Spark.
    """
    if rows <= PART_ROWS:
        return [df for df, _ in tables]
    # Spark would shuffle again into its own number of partitions if that were higher.
    parts = max(1 + rows // PART_ROWS, int(tables[0][0].sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    return [df.repartition(parts, key) for df, key in tables]


def range_bounds(df: DataFrame, key: str, buckets: int | None = None) -> list[float]:
    """Approximate quantiles of ``key`` splitting ``df`` into about equal ranges.

    Only ``buckets - 1`` numbers reach the driver.  Compute them once from a
    materialised table (a written command batch) and pass them to every
    operator that orders by the same key.  The quantiles are exact to a
    quarter of a range, so ranges keep shrinking as more are asked for.
    """
    buckets = buckets or default_buckets(df)
    probs = [i / buckets for i in range(1, buckets)]
    return sorted(set(df.approxQuantile(key, probs, 0.25 / buckets))) if probs else []


def bucket_column(bounds: Sequence[float], key: str) -> Column:
    """Range number of ``key``: how many bounds are <= it (equal keys share a range).

    Plain comparisons summed in a balanced tree: no lambda, so the
    expression survives self-joins and stays inside generated code.
    """
    k = F.col(key).cast("double")
    terms = [(k >= F.lit(float(b))).cast("int") for b in bounds]
    if not terms:
        return F.lit(0)
    while len(terms) > 1:
        terms = [terms[i] + terms[i + 1] if i + 1 < len(terms) else terms[i] for i in range(0, len(terms), 2)]
    return F.coalesce(terms[0], F.lit(0))


def consecutive_numbers(df: DataFrame, order_cols: Sequence[str], out: str,
                        first: Column | int = 1, buckets: int | None = None) -> DataFrame:
    """Number the rows of ``df`` first, first + 1, ... in ``order_cols`` order.

    Spark range-partitions the rows on all order columns, so many rows with
    the same leading value still spread over many tasks.  The sorted rows are
    written once with their place in their range, because the sampled range
    limits may differ from one evaluation to the next; reading them back, each
    place is shifted by the sizes of the earlier ranges.  There are at most
    ``buckets`` sizes (by default the session's shuffle partitions, of which
    Spark joins small neighbours), a fixed bound, so they are broadcast.
    """
    spark = df.sparkSession
    placed = (df.repartitionByRange(*([buckets] if buckets else []), *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_at", F.monotonically_increasing_id()))
    path = new_run_dir(spark, "numbered")
    placed.write.parquet(path)
    # The id holds the range number above bit 33 and the place within the range below it.
    rows = (spark.read.schema(placed.schema).parquet(path)
            .withColumn("_rng", F.shiftright("_at", 33))
            .withColumn("_place", F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))))
    before = Window.orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_rng").count().select(
        "_rng", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_off"))
    first_col = first if isinstance(first, Column) else F.lit(first)
    return (rows.join(F.broadcast(offsets), "_rng")
            .withColumn(out, (first_col + F.col("_off") + F.col("_place")).cast("bigint"))
            .drop("_at", "_rng", "_place", "_off"))


def floored_running_sums(df: DataFrame, key: str | Sequence[str], order_cols: Sequence[str],
                         specs: Sequence[tuple[str, str, str, str]],
                         buckets: int | None = None,
                         bounds: Sequence[float] | None = None) -> DataFrame:
    """Several running values per ``key`` sharing one split into ranges.

    Each spec is (delta, floor_step, start, out): the value is
    x = max(0, x + d) on floor steps and x + d otherwise (a null d counts as 0), starting from
    ``start`` (the same non-null value on every row of a key).  With prefix
    sums S (S0 = start), the value after step n is
    S_n - min(0, min of S_k over floor steps k <= n).

    Steps are cut into ranges of the first order column.  Each range of a key
    acts on its incoming value x as x -> max(x + D, c), D its total and c
    fixed by its floor steps; these maps compose associatively, so a small
    window over the ranges of each key gives every range its incoming value,
    and a window within each (key, range) finishes the rows.  A hot key is
    spread over as many tasks as it has ranges.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if bounds is None:
        bounds = range_bounds(df, order_cols[0], buckets)
    m = df.withColumn("_rng", bucket_column(bounds, order_cols[0]))
    local = (Window.partitionBy(*keys, "_rng").orderBy(*order_cols)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prior = (Window.partitionBy(*keys).orderBy("_rng")
             .rowsBetween(Window.unboundedPreceding, -1))
    upto = (Window.partitionBy(*keys).orderBy("_rng")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    aggs = []
    for i, (delta, floor_step, start, _) in enumerate(specs):
        # A step of unknown size moves nothing.
        d = F.coalesce(F.col(delta).cast("decimal(38,2)"), F.lit(0).cast("decimal(38,2)"))
        m = (m.withColumn(f"_p{i}", F.sum(d).over(local))
             .withColumn(f"_m{i}", F.min(F.when(F.col(floor_step), F.col(f"_p{i}"))).over(local)))
        aggs += [F.sum(d).alias(f"_d{i}"), F.min(F.when(F.col(floor_step), F.col(f"_p{i}"))).alias(f"_mp{i}"),
                 F.first(start).alias(f"_x0{i}")]
    ranges = m.groupBy(*keys, "_rng").agg(*aggs)
    keep = [*keys, "_rng"]
    for i in range(len(specs)):
        c = F.col(f"_d{i}") - F.col(f"_mp{i}")
        ranges = (ranges.withColumn(f"_c{i}", c)
                  .withColumn(f"_dcum{i}", F.sum(f"_d{i}").over(upto))
                  .withColumn(f"_dprev{i}", F.coalesce(F.sum(f"_d{i}").over(prior), F.lit(0)))
                  .withColumn(f"_cprev{i}", F.col(f"_dprev{i}")
                              + F.max(F.col(f"_c{i}") - F.col(f"_dcum{i}")).over(prior))
                  .withColumn(f"_xin{i}", F.greatest(F.col(f"_x0{i}") + F.col(f"_dprev{i}"), F.col(f"_cprev{i}"))))
        keep.append(f"_xin{i}")
    out = m.join(ranges.select(*keep), [*keys, "_rng"])
    for i, (_, _, _, name) in enumerate(specs):
        x = F.col(f"_xin{i}") + F.col(f"_p{i}") - F.least(F.lit(0), F.col(f"_xin{i}") + F.col(f"_m{i}"))
        out = out.withColumn(name, x).drop(f"_p{i}", f"_m{i}", f"_xin{i}")
    return out.drop("_rng")


def floored_running_sum(df: DataFrame, key: str | Sequence[str], order_cols: Sequence[str], delta: str,
                        floor_step: str, start: str, out: str,
                        buckets: int | None = None,
                        bounds: Sequence[float] | None = None) -> DataFrame:
    """One running value per ``key``; see ``floored_running_sums``."""
    return floored_running_sums(df, key, order_cols, [(delta, floor_step, start, out)], buckets, bounds)
