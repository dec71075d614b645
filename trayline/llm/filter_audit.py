"""How document filters interact: what each removes in every order, and its fair share of the removals.

A document is described by the set of filters it fails, so a part of the corpus
is described by how many documents fail each set.  Those counts give the size
of what any coalition of filters removes, and the rest is arithmetic on
coalitions: a step removes the difference between two of them, and a filter's
Shapley value is the potential of all filters less the potential without it.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations
from math import factorial, lcm

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.llm.common import one_row_per_key

WORD_GAP = r"[\x20\x09-\x0D]+"


def text_failures(text: str) -> dict[str, Column]:
    """Four quality filters on a text, by letter: true where a text fails.  A null text counts as empty.

    A: under 50 words; B: under 65 % different words; C: over 5 % capital
    letters A-Z; D: any of ``#$%&*|``.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(t, WORD_GAP), lambda w: w != "")
    capitals = F.length(t) - F.length(F.translate(t, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {"A": F.size(words) < 50,
            "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            "C": 100 * capitals > 5 * F.length(t),
            "D": t.rlike("[#$%&*|]")}


def failure_counts(docs: DataFrame, failures: Mapping[str, Column], marks: Mapping[str, Column],
                   key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """Documents by the set of filters they fail: (part, fails, documents and one count per mark).

    ``fails`` has bit i set for the i-th of ``failures``, in their order, and
    the next bit for the filter that a text fails if a smaller key has the same
    text.  ``marks`` are conditions to count as well.  Rows that
    share a key share the verdict; a row without a key has no smaller one.
    A text with thousands of copies only meets grouped sums, never one task.
    """
    bits = sum((F.when(failed, F.lit(1 << i)).otherwise(F.lit(0)) for i, failed in enumerate(failures.values())), F.lit(0))
    names = ["documents", *marks]
    counts = {"documents": F.lit(1), **{m: F.when(c, 1).otherwise(0) for m, c in marks.items()}}
    rows = docs.select(F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("_same"), F.col(key).alias("_key"),
                       F.coalesce(F.col(part), F.lit("")).alias("part"), bits.alias("_bits"),
                       *[c.cast("long").alias(n) for n, c in counts.items()])
    by_key = rows.groupBy("_same", "_key", "part", "_bits").agg(*[F.sum(n).alias(n) for n in names])
    keyed = F.col("_key").isNotNull()
    texts = by_key.groupBy("_same", "part", "_bits").agg(
        F.min("_key").alias("_key"), F.min_by(F.struct(*names), "_key").alias("_first"),
        *[F.sum(F.when(~keyed, F.col(n)).otherwise(0)).alias(f"_free_{n}") for n in names],
        *[F.sum(n).alias(n) for n in names])
    least = texts.groupBy("_same").agg(F.min("_key").alias("_least"))
    texts = texts.join(least, "_same")
    first = F.coalesce(F.col("_key") == F.col("_least"), F.lit(False))
    single = {n: F.when(first, F.col(f"_first.{n}")).otherwise(0) + F.col(f"_free_{n}") for n in names}
    copied = 1 << len(failures)
    sets = texts.select("part", F.explode(F.array(
        F.struct(F.col("_bits").alias("fails"), *[single[n].alias(n) for n in names]),
        F.struct((F.col("_bits") + copied).alias("fails"), *[(F.col(n) - single[n]).alias(n) for n in names]))).alias("s"))
    return sets.select("part", "s.*").groupBy("part", "fails").agg(*[F.sum(n).alias(n) for n in names])


def _removed_by(count: str, coalitions: int) -> Column:
    """For every coalition of filters, how many of the counted documents fail at least one of them."""
    return F.array(*[F.sum(F.when(F.col("fails").bitwiseAND(F.lit(c)) != 0, F.col(count)).otherwise(0))
                     for c in range(coalitions)])


def _potentials(removed: Column, filters: int, scale: int) -> Column:
    """Hart-Mas-Colell potentials of all coalitions, times ``scale``.

    P(empty) = 0 and P(S) = (removed(S) + sum of P(S without i) over i in S) / |S|.
    A coalition's number is larger than those of its subsets, so one pass in
    numerical order finds every P(S without i) ready.
    """
    def extended(known: Column, s: Column) -> Column:
        smaller = [F.when(s.bitwiseAND(F.lit(1 << i)) != 0, F.get(known, (s - (1 << i)).cast("int"))).otherwise(0)
                   for i in range(filters)]
        total = F.get(removed, s.cast("int")) * scale + sum(smaller[1:], smaller[0])
        return F.array_append(known, F.call_function("div", total, F.bit_count(s)))

    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << filters) - 1)), F.array(F.lit(0).cast("long")), extended)


def order_audit(counts: DataFrame, filters: str, marks: Mapping[str, str]) -> DataFrame:
    """One row per part, order of the filters and step.

    ``filters`` has one letter per filter, in the order of the bits of
    ``fails``.  ``marks`` names the columns of ``counts`` whose removals are
    also wanted, and their result columns.  Columns: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (fails this filter, removed before),
    ``unique_fails`` (fails no other filter), one column per mark, and
    ``shapley``: the filter's removals summed over all orders.
    """
    n, everyone = len(filters), (1 << len(filters)) - 1
    scale = lcm(*range(1, n + 1))             # makes every potential a whole number
    parts = counts.groupBy("part").agg(
        F.sum("documents").alias("_all"), _removed_by("documents", everyone + 1).alias("_removed"),
        *[_removed_by(m, everyone + 1).alias(f"_{m}") for m in marks])
    parts = parts.withColumn("_potential", _potentials(F.col("_removed"), n, scale))
    orders = F.array(*[F.lit("".join(o)) for o in permutations(filters)])
    steps = (parts.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n)))))
    bit = F.create_map(*[x for i, f in enumerate(filters) for x in (F.lit(f), F.lit(1 << i))])
    place = [F.when(F.col("step") > i, bit[F.substring("filter_order", i + 1, 1)]).otherwise(0) for i in range(n)]
    steps = (steps.withColumn("_after", sum(place[1:], place[0]))
             .withColumn("_own", bit[F.expr("substring(filter_order, step, 1)")])
             .withColumn("_before", F.col("_after") - F.col("_own")))

    def at(values: str, coalition: Column) -> Column:
        return F.get(F.col(values), coalition.cast("int"))

    removed = at("_removed", F.col("_after")) - at("_removed", F.col("_before"))
    others = F.lit(everyone) - F.col("_own")
    share = at("_potential", F.lit(everyone)) - at("_potential", others)
    return steps.select(
        "part", "filter_order", "step", (F.col("_all") - at("_removed", F.col("_after"))).alias("kept"),
        removed.alias("removed"), (at("_removed", F.col("_own")) - removed).alias("redundant"),
        (at("_removed", F.lit(everyone)) - at("_removed", others)).alias("unique_fails"),
        *[(at(f"_{m}", F.col("_after")) - at(f"_{m}", F.col("_before"))).alias(name) for m, name in marks.items()],
        (share * (factorial(n) // scale)).alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The five corpus filters (see ``text_failures``; E: copies of a smaller id) in all 120 orders, per source.

    ``labels`` (doc_id, quality, toxic) tells which removed documents were
    good or toxic; documents without labels count as neither.  An empty table
    gives no rows, a null source is the part ''.
    """
    known = one_row_per_key(labels, "doc_id", "quality", "toxic")
    rows = docs.select("doc_id", "text", "source").join(known, "doc_id", "left")
    counts = failure_counts(rows, text_failures("text"),
                            {"good": F.col("quality") == 1, "bad": F.col("toxic") == 1})
    return order_audit(counts, "ABCDE", {"good": "good_lost", "bad": "toxic_lost"})
