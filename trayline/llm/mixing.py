"""Mix the sources of a corpus to target sizes, measured in words.

Each source gets a target size.  Whole copies of the source cover what they
can; the rest is a subset-sum problem over its documents.  Documents of equal
length are interchangeable there, so it is solved on counts by length: a
proportional share of every length first, then bounded-knapsack dynamic
programming for the remaining words.  Which documents of a length are taken is
decided by a seeded hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.llm.common import seeded, small_batches, stored

#: Words of a budget that the knapsack can fill; smaller budgets are solved exactly.
EXACT_WORDS = 1 << 16
_SLICES = 1024
_BROADCAST_ROWS = 1_000_000


def text_size(text: str) -> Column:
    """Number of white-space separated words of a text column; 0 for null."""

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([len((t or b"").split()) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return count(F.col(text))


def target_sizes(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Targets that split ``share`` of all words by weight, none above ``most`` times its source.

    What a limited source cannot take goes to the others by weight, again and
    again until no target is above its limit.
    """
    targets, open_, budget = [0.0] * len(sizes), list(range(len(sizes))), share * sum(sizes)
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if budget * weights[i] / total > most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = budget * weights[i] / total
            break
        for i in full:
            targets[i] = float(most * sizes[i])
        budget -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, exact_words: int = EXACT_WORDS) -> np.ndarray:
    """How many documents of each size to take so that their words come nearest to ``budget`` from below.

    Every size gives its proportional share first.  If the remaining words can't
    be met exactly then, the knapsack gets the last ``exact_words`` of the budget
    to fill, so a budget up to that size always gets the best sum there is.
    """
    if budget >= int((sizes * counts).sum()):
        return counts.copy()
    taken = _fill(sizes, counts, budget, budget, exact_words)
    if int((sizes * taken).sum()) < budget:
        again = _fill(sizes, counts, budget, max(0, budget - exact_words), exact_words)
        if (sizes * again).sum() > (sizes * taken).sum():
            return again
    return taken


def _fill(sizes: np.ndarray, counts: np.ndarray, budget: int, shared: int, exact_words: int) -> np.ndarray:
    """``shared`` words in proportion to the counts, the rest of ``budget`` by bounded knapsack."""
    total = int((sizes * counts).sum())
    taken = np.array([int(n) * shared // total if s else 0 for s, n in zip(sizes, counts)], dtype=np.int64)
    rest = budget - int((sizes * taken).sum())
    by_size = [i for i in np.argsort(-sizes, kind="stable") if sizes[i] > 0]
    for i in by_size:
        if rest > exact_words:
            n = min(int(counts[i] - taken[i]), (rest - exact_words) // int(sizes[i]))
            taken[i] += n
            rest -= n * int(sizes[i])
    # Sums that can be reached are the set bits; each remembers the size and count that first reached it.
    reached, mask = 1, (1 << rest + 1) - 1
    via = np.full(rest + 1, -1, dtype=np.int64)
    steps: list[tuple[int, int]] = []
    for i in by_size:
        left, n = int(counts[i] - taken[i]), 1
        while left > 0 and not reached >> rest & 1:
            n = min(n, left)
            if n * int(sizes[i]) > rest:
                break
            new = reached << n * int(sizes[i]) & mask & ~reached
            if new:
                bits = np.frombuffer(new.to_bytes(rest // 8 + 1, "little"), dtype=np.uint8)
                via[np.flatnonzero(np.unpackbits(bits, bitorder="little")[:rest + 1])] = len(steps)
                steps.append((i, n))
                reached |= new
            left -= n
            n *= 2
    at = reached.bit_length() - 1
    while at:
        i, n = steps[via[at]]
        taken[i] += n
        at -= n * int(sizes[i])
    return taken


def mix_plan(sized: DataFrame, folder: str, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
             most: float = 2.0, seed: int = 7) -> DataFrame:
    """What to take of each source and size, from ``sized`` (doc_id, source, size).

    Returns (source_key, size, source_size, target, copies, cut, cut_id): every
    document is taken ``copies`` times, and once more if its seeded number and
    id are at most ``cut`` and ``cut_id`` (never, if they are null).  Sources
    in code-point order, null last, take the weights in turn.  Only one row
    per source reaches the driver.
    """
    spark = sized.sparkSession
    totals = sized.groupBy("source").agg(F.sum("size").alias("n")).collect()
    totals = sorted(totals, key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["n"] for r in totals]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(totals))], share, most)
    rows = [(_key(r["source"]), int(n), float(t)) for r, n, t in zip(totals, sizes, targets)]
    sources = spark.createDataFrame(rows, "source_key string, source_size long, target double")
    keyed = sized.select("doc_id", source_key("source"), "size", seeded("doc_id", seed).alias("number"))

    def fit(source: pd.DataFrame) -> pd.DataFrame:
        source = source.sort_values("size")
        total, target = int(source["source_size"].iloc[0]), float(source["target"].iloc[0])
        copies = int(target // total) if total else 0
        extra = fit_budget(source["size"].to_numpy(), source["n"].to_numpy(), int(target) - copies * total)
        return source.assign(copies=copies, extra=extra if total else 0)

    fields = "source_key string, size long, n long, source_size long, target double, copies int, extra long"
    lengths = keyed.groupBy("source_key", "size").agg(F.count("*").alias("n")).join(F.broadcast(sources), "source_key")
    plan = stored(lengths.groupBy("source_key").applyInPandas(fit, fields), folder, "lengths")

    # The number that cuts each length: count by slices of the numbers first, then rank one slice only.
    cut = keyed.join(plan.where("extra > 0").select("source_key", "size", "extra"), ["source_key", "size"])
    cut = cut.withColumn("slice", (F.col("number") / ((1 << 32) // _SLICES)).cast("int"))
    group = ["source_key", "size"]
    slices = cut.groupBy(*group, "slice", "extra").agg(F.count("*").alias("n"))
    slices = (slices.withColumn("upto", F.expr("sum(n) OVER (PARTITION BY source_key, size ORDER BY slice)"))
              .where("upto >= extra AND upto - n < extra").select(*group, "slice", (F.col("extra") - F.col("upto") + F.col("n")).alias("nth")))
    cut = (cut.join(slices, [*group, "slice"])
           .withColumn("rank", F.expr("row_number() OVER (PARTITION BY source_key, size, slice ORDER BY number, doc_id)"))
           .where("rank = nth").select(*group, F.col("number").alias("cut"), F.col("doc_id").alias("cut_id")))
    return stored(plan.drop("n", "extra").join(cut, group, "left"), folder, "plan")


def _key(source: str | None) -> str:
    return "" if source is None else f"={source}"


def source_key(source: str) -> Column:
    """A join key that null sources share."""
    return F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("source_key")


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 7) -> DataFrame:
    """``docs`` (with doc_id, source_key and size) plus the plan's columns and ``times``, how often the mix takes each."""
    if plan.count() <= _BROADCAST_ROWS:
        plan = F.broadcast(plan)
    more = F.struct(seeded("doc_id", seed), F.col("doc_id")) <= F.struct("cut", "cut_id")
    return (docs.join(plan, ["source_key", "size"])
            .withColumn("times", F.col("copies") + F.when(F.col("cut").isNotNull() & more, 1).otherwise(0)))


def mix(docs: DataFrame, folder: str, text: str = "text", source: str = "source", **options) -> DataFrame:
    """(doc_id, size, source_size, target, taken): the words the mix takes of each document, repeats counted.

    Null and empty texts have size 0 and add nothing; null is a source of its own.
    """
    small_batches(docs.sparkSession)
    sized = stored(docs.select("doc_id", F.col(source).alias("source"), text_size(text).alias("size")), folder, "sizes")
    plan = mix_plan(sized, folder, **options)
    mixed = with_copies(sized.select("doc_id", source_key("source"), "size"), plan)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def mixed_documents(docs: DataFrame, folder: str, text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mix itself: ``docs`` with each document repeated as often as it is taken."""
    small_batches(docs.sparkSession)
    sized = stored(docs.select("doc_id", F.col(source).alias("source"), text_size(text).alias("size")), folder, "sizes")
    plan = mix_plan(sized, folder, **options)
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("document"), source_key(source), text_size(text).alias("size"))
    return (with_copies(rows, plan).where("times > 0")
            .select("document", F.explode(F.expr("sequence(1, times)"))).select("document.*"))
