"""Nearest neighbours by inner product over a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is filed under one leaf.
A query opens leaves best-bin-first: a priority queue holds the nodes not yet
opened, and the one whose centre promises most is next.  How many leaves to
open is calibrated: for some of the queries the true neighbours are computed
from all rows, and the number of leaves is widened until enough of them are
found.  A query whose leaves hold fewer rows than it wants opens more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.llm.common import bounded_sample, seeded, stored

BRANCHES = 8
#: Most vectors, and most queries, compared in one group; fuller leaves are split into chunks.
CHUNK = 8192
_HITS = "array<struct<score:double,vec_id:bigint>>"


@dataclass
class KMeansTree:
    """Centres of all nodes; ``children`` of inner nodes, leaf number or -1 in ``leaf``."""

    centres: np.ndarray
    children: list[np.ndarray]
    leaf: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, leaves: int, seed: int = 5) -> "KMeansTree":
        """Split the sample with k-means until the nodes hold about 1 / ``leaves`` of it or cannot be split."""
        rng = np.random.default_rng(seed)
        enough = max(2, len(rows) // leaves)
        centres, children, open_ = [rows.mean(axis=0)], [np.empty(0, dtype=np.int64)], [(0, np.arange(len(rows)))]
        while open_:
            node, members = open_.pop()
            if len(members) <= enough:
                continue
            k = min(BRANCHES, -(-len(members) // enough))
            middle = rows[rng.choice(members, k, replace=False)]
            for _ in range(12):
                side = _closest(rows[members], middle)
                middle = np.stack([rows[members[side == i]].mean(axis=0) if (side == i).any() else middle[i] for i in range(k)])
            side = _closest(rows[members], middle)
            used = np.unique(side)
            if len(used) < 2:
                continue
            children[node] = np.arange(len(centres), len(centres) + len(used))
            for i in used:
                open_.append((len(centres), members[side == i]))
                centres.append(middle[i])
                children.append(np.empty(0, dtype=np.int64))
        leaf = np.full(len(centres), -1)
        ends = [i for i, c in enumerate(children) if not len(c)]
        leaf[ends] = np.arange(len(ends))
        return cls(np.stack(centres), children, leaf)

    @property
    def leaves(self) -> int:
        return int(self.leaf.max()) + 1

    def file(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row: the closest centre at every level."""
        out, open_ = np.empty(len(rows), dtype=np.int64), [(0, np.arange(len(rows)))]
        while open_:
            node, members = open_.pop()
            below = self.children[node]
            if not len(below):
                out[members] = self.leaf[node]
            elif len(members):
                side = _closest(rows[members], self.centres[below])
                open_ += [(int(c), members[side == i]) for i, c in enumerate(below)]
        return out

    def visit(self, query: np.ndarray, leaves: int, sizes: np.ndarray, wanted: int) -> list[int]:
        """Leaves in best-bin-first order: at least ``leaves``, and until their ``sizes`` add up to ``wanted`` rows."""
        promise, found, rows, open_ = self.centres @ query, [], 0, [(0.0, 0)]
        while open_ and (len(found) < leaves or rows < wanted):
            node = heapq.heappop(open_)[1]
            if self.leaf[node] >= 0:
                found.append(int(self.leaf[node]))
                rows += int(sizes[self.leaf[node]])
            for c in self.children[node]:
                heapq.heappush(open_, (-float(promise[c]), int(c)))
        return found


def _closest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64)


def best_hits(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> list[list[dict]]:
    """Per query the k rows with the largest inner product, ties to the smaller id, the query's own id left out."""
    out = []
    reach = np.abs(rows).max(initial=0) * np.abs(queries).sum(axis=1) * 1e-12
    rough = queries @ rows.T
    for q, own, score, slack in zip(queries, query_ids, rough, reach):
        score = np.where(ids == own, -np.inf, score)
        floor = np.partition(score, -k)[-k] if len(score) > k else -np.inf
        near = np.flatnonzero((score >= floor - slack) & (score > -np.inf))
        exact = (rows[near] * q).sum(axis=1)      # equal vectors get equal scores here
        best = np.lexsort((ids[near], -exact))[:k]
        out.append([{"score": s, "vec_id": i} for s, i in zip(exact[best].tolist(), ids[near[best]].tolist())])
    return out


def _top(hits: Column, k: int) -> Column:
    ordered = F.array_sort(hits, lambda a, b: F.when(a.score > b.score, -1).when(a.score < b.score, 1)
                           .when(a.vec_id < b.vec_id, -1).when(a.vec_id > b.vec_id, 1).otherwise(0))
    return F.slice(ordered, 1, k)


def usable(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id, vector): rows with finite components, not all zero; of several vectors under one id the largest stays."""
    sound = (f"{key} IS NOT NULL AND forall({vector}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) "
             f"AND exists({vector}, x -> x <> 0)")
    rows = vectors.where(sound).select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    repeated = rows.groupBy("vec_id").count().where("count > 1").select("vec_id")
    if repeated.isEmpty():
        return rows
    once = rows.join(repeated, "vec_id", "left_semi").groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return rows.join(repeated, "vec_id", "left_anti").unionByName(once)


def nearest(vectors: DataFrame, is_query: Column, folder: str, k: int = 20, recall: float = 0.95, sample_rows: int = 20_000,
            calibration_queries: int = 200, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest rows found for every row that ``is_query`` (on vec_id) marks.

    Rows whose vector is null, zero, or holds null or non-finite components
    take no part, and a repeated id counts once.  Vectors of different length
    have no inner product, so each length is searched by itself.  Scores are
    exact inner products of the original vectors.  Each tree learns from about
    ``sample_rows`` rows, or four for each leaf if that is more; all rows are
    filed.  The leaves grow with the square root of the rows.
    """
    rows = stored(usable(vectors, key, vector), folder, "vectors")
    found = [_nearest_of_length(rows.where(F.size("vector") == n), total, is_query, f"{folder}/length-{n}", k, recall, sample_rows,
                                calibration_queries)
             for n, total in sorted(rows.groupBy(F.size("vector")).count().collect())]
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionByName, found)


def _nearest_of_length(rows: DataFrame, total: int, is_query: Column, folder: str, k: int, recall: float, sample_rows: int,
                       calibration_queries: int) -> DataFrame:
    """``nearest`` for ``total`` sound vectors of equal length."""
    leaves = int(total ** 0.5 / 2) + 1
    sample = bounded_sample(rows, max(sample_rows, 4 * leaves), "vec_id").toPandas().sort_values("vec_id")
    tree = KMeansTree.fit(_matrix(sample["vector"]), min(leaves, len(sample) // 4 + 1))

    @F.arrow_udf("int")
    def leaf_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            m = batch.flatten().to_numpy().reshape(len(batch), -1)
            yield pa.array(tree.file(m).astype(np.int32)) if len(batch) else pa.array([], pa.int32())

    filed = stored(rows.withColumn("leaf", leaf_of("vector")), folder, "leaves")
    queries = filed.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    sizes = np.zeros(tree.leaves, dtype=np.int64)
    for leaf, n in filed.groupBy("leaf").count().collect():
        sizes[leaf] = n
    opened = _leaves_to_open(tree, filed, queries, sizes, k, recall, calibration_queries)

    @F.arrow_udf("array<int>")
    def visits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            m = batch.flatten().to_numpy().reshape(len(batch), -1) if len(batch) else []
            yield pa.array([tree.visit(q, opened, sizes, k + 1) for q in m], pa.list_(pa.int32()))

    # One row more than k, as the query's own may be among them.
    asked = stored(queries.withColumn("leaf", F.explode(visits("query"))), folder, "visits")

    def chunks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("leaf").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias(name))

    cells = F.broadcast(chunks(filed, "row_chunks").join(chunks(asked, "query_chunks"), "leaf"))   # a row per leaf
    filed = (filed.join(cells, "leaf").withColumn("i", F.pmod(F.xxhash64("vec_id"), "row_chunks"))
             .withColumn("j", F.explode(F.expr("sequence(0L, query_chunks - 1L)"))).select("leaf", "i", "j", "vec_id", "vector"))
    asked = (asked.join(cells, "leaf").withColumn("j", F.pmod(F.xxhash64("query_id"), "query_chunks"))
             .withColumn("i", F.explode(F.expr("sequence(0L, row_chunks - 1L)"))).select("leaf", "i", "j", "query_id", "query"))

    def compare(asked: pd.DataFrame, filed: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or filed.empty:
            return pd.DataFrame({"query_id": [], "hits": []})
        hits = best_hits(_matrix(asked["query"]), asked["query_id"].to_numpy(), _matrix(filed["vector"]), filed["vec_id"].to_numpy(), k)
        return pd.DataFrame({"query_id": asked["query_id"], "hits": hits})

    cell = ["leaf", "i", "j"]
    found = asked.groupBy(*cell).cogroup(filed.groupBy(*cell)).applyInPandas(compare, f"query_id long, hits {_HITS}")
    return (found.groupBy("query_id").agg(_top(F.flatten(F.collect_list("hits")), k).alias("hits"))
            .select("query_id", F.posexplode("hits").alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score"))


def _leaves_to_open(tree: KMeansTree, filed: DataFrame, queries: DataFrame, sizes: np.ndarray, k: int, recall: float, some: int) -> int:
    """Leaves a query must open for ``recall``, measured on ``some`` queries against all rows."""
    probe = queries.orderBy(seeded("query_id", 3), "query_id").limit(some).toPandas()
    if probe.empty:
        return 1
    probes, probe_ids = _matrix(probe["query"]), probe["query_id"].to_numpy()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                leaf = dict(zip(batch["vec_id"], batch["leaf"]))
                hits = best_hits(probes, probe_ids, _matrix(batch["vector"]), batch["vec_id"].to_numpy(), k)
                yield pd.DataFrame([(q, h["score"], h["vec_id"], leaf[h["vec_id"]]) for q, hs in zip(probe_ids, hits) for h in hs],
                                   columns=["query_id", "score", "vec_id", "leaf"])

    best = F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)")
    true = (filed.mapInPandas(search, "query_id long, score double, vec_id long, leaf int")
            .withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "leaf").toPandas())
    place = {i: {leaf: n for n, leaf in enumerate(tree.visit(q, tree.leaves, sizes, 0))} for i, q in zip(probe_ids, probes)}
    needed = np.sort([place[q][leaf] + 1 for q, leaf in zip(true["query_id"], true["leaf"])])
    return int(needed[int(np.ceil(recall * len(needed))) - 1]) if len(needed) else 1
