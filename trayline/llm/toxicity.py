"""Toxicity scores from the nearest labelled examples.

Texts are compared by TF-IDF cosine over the terms that labelled examples tie
to toxicity (words, and word beginnings written ``stem*``, chosen by a
likelihood-ratio test).  The nearest examples are found exactly: an inverted
index keeps, for each term and block of examples, the largest weight, and
blocks are opened in order of the score they could still reach.  The
neighbours' votes, weighted by similarity and calibrated on the examples
themselves, give the score; the neighbours are its evidence.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.llm.common import bounded_sample, small_batches, stored
from trayline.llm.simhash import shingle_hashes

BLOCK = 64
_STEMS = range(4, 9)
_CACHED_WORDS = 300_000
_SPLIT = bytes(32 if b < 48 or 57 < b < 65 or 90 < b < 97 or 122 < b < 128 else b for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words: runs of ASCII letters, digits and any non-ASCII characters."""
    return (text or "").lower().encode("utf-8", "replace").translate(_SPLIT).split()


def terms_of(word: bytes) -> list[bytes]:
    """The word itself and its beginnings of 4 to 8 bytes."""
    return [word, *(word[:n] + b"*" for n in _STEMS if n <= len(word))]


class _TermIds(dict):
    """Ids of the known terms of each word, looked up once per distinct word."""

    def __init__(self, vocabulary: dict[bytes, int]):
        super().__init__()
        self._vocabulary = vocabulary
        self._openings = frozenset(t.rstrip(b"*")[:_STEMS.start] for t in vocabulary)

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) > _CACHED_WORDS:
            self.clear()
        found = self[word] = tuple(self._vocabulary[t] for t in terms_of(word) if t in self._vocabulary)
        return found

    def counts(self, text: str | None) -> Counter:
        openings, n = self._openings, _STEMS.start
        return Counter(i for w in words_of(text) if w[:n] in openings for i in self[w])


@dataclass
class ExampleIndex:
    """Examples in id order as a block-max inverted index."""

    ids: np.ndarray
    toxic: np.ndarray
    idf: np.ndarray
    starts: np.ndarray      # term x (block + 1): where a term's entries of a block start
    rows: np.ndarray
    weights: np.ndarray
    block_max: np.ndarray   # term x block

    @classmethod
    def build(cls, ids: np.ndarray, toxic: np.ndarray, counts: list[dict[int, int]], n_terms: int) -> "ExampleIndex":
        rows = np.array([r for r, c in enumerate(counts) for _ in c], dtype=np.int64)
        terms = np.array([t for c in counts for t in c], dtype=np.int64)
        tf = np.array([n for c in counts for n in c.values()], dtype=np.float64)
        df = np.bincount(terms, minlength=n_terms)
        idf = np.log((len(ids) + 1) / (df + 1)) + 1
        w = (1 + np.log(tf)) * idf[terms]
        w /= np.sqrt(np.bincount(rows, w * w, minlength=len(ids)))[rows]
        order = np.lexsort((rows, terms))
        rows, terms, w = rows[order], terms[order], w[order]
        blocks = -(-len(ids) // BLOCK)
        cell = terms * blocks + rows // BLOCK
        top = np.zeros(n_terms * blocks)
        np.maximum.at(top, cell, w)
        starts = np.searchsorted(cell, np.arange(n_terms * blocks + 1))
        edges = np.arange(n_terms)[:, None] * blocks + np.arange(blocks + 1)
        return cls(ids, toxic, idf, starts[edges], rows, w, top.reshape(n_terms, blocks))

    def weigh(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        terms = np.array(sorted(counts), dtype=np.int64)
        w = (1 + np.log([counts[t] for t in terms])) * self.idf[terms]
        return terms, w / np.sqrt((w * w).sum())

    def nearest(self, counts: dict[int, int], k: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the k most similar examples, ties to the smaller id; ``without`` skips one row."""
        terms, w = self.weigh(counts)
        reach = w @ self.block_max[terms]
        found_rows, found = np.empty(0, dtype=np.int64), np.empty(0)
        for b in np.argsort(-reach, kind="stable"):
            if reach[b] <= 0 or (len(found) == k and reach[b] < found[-1] - 1e-12):
                break
            score = np.zeros(BLOCK)
            for t, x in zip(terms, w):
                at = slice(self.starts[t, b], self.starts[t, b + 1])
                score[self.rows[at] - b * BLOCK] += x * self.weights[at]
            hit = np.flatnonzero(score > 0)
            hit = hit[hit + b * BLOCK != without]
            found_rows, found = np.concatenate([found_rows, hit + b * BLOCK]), np.concatenate([found, score[hit]])
            best = np.lexsort((found_rows, -np.round(found, 12)))[:k]
            found_rows, found = found_rows[best], found[best]
        return found_rows, found


@dataclass
class ToxicityModel:
    """Terms, labelled examples, the toxic share overall and among examples without any term, and the calibration."""

    vocabulary: dict[bytes, int]
    index: ExampleIndex | None
    base: float
    base_without_terms: float
    neighbours: int
    slope: float = 1.0
    offset: float = 0.0

    def vote(self, counts: dict[int, int], without: int = -1) -> tuple[float, list[int]]:
        rows, cosine = self.index.nearest(counts, self.neighbours, without)
        weight = cosine ** 2
        share = (weight @ self.index.toxic[rows] + self.base) / (weight.sum() + 1)
        return math.log(share / (1 - share)), self.index.ids[rows[:3]].tolist()

    def score(self, counts: dict[int, int]) -> tuple[float, list[int]]:
        if not counts or self.index is None:
            return self.base_without_terms, []
        vote, evidence = self.vote(counts)
        return 1 / (1 + math.exp(-(self.slope * vote + self.offset))), evidence


def one_of_each(examples: DataFrame, key: str, text: str, label: str) -> DataFrame:
    """One example of each group of copies with equal labels, so that no text's words count many times.

    Copies, even edited ones, nearly always share their smallest shingle hash;
    the example with the smallest id stands for all that do and have its label.
    """

    @F.arrow_udf("bigint")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            hashes = (shingle_hashes(t) for t in texts.cast(pa.binary()).to_pylist())
            yield pa.array([int(h.min() >> 1) if len(h) else 0 for h in hashes], pa.int64())

    rows = examples.select(sketch(F.col(text)).alias("sketch"), F.col(label).alias("label"), F.struct(*examples.columns).alias("example"))
    return rows.groupBy("sketch", "label").agg(F.min_by("example", f"example.{key}").alias("example")).select("example.*")


def telling_terms(examples: DataFrame, limit: int, folder: str, text: str = "text", toxic: str = "toxic") -> list[bytes]:
    """Terms whose presence goes with toxic or with harmless examples, strongest first.

    The test is the likelihood ratio of a term's toxic share against the
    overall share; the threshold rises with the number of terms tested, so
    chance associations stay out whatever the size of the sample.
    """

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            hits: Counter = Counter()
            for t, y in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                terms = {x for w in set(words_of(t)) for x in terms_of(w)}
                seen.update(terms)
                if y:
                    hits.update(terms)
            yield pa.record_batch([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64()),
                                   pa.array([hits[t] for t in seen], pa.int64())], names=["term", "n", "hits"])

    total, positive = examples.select(F.count("*"), F.coalesce(F.sum(toxic), F.lit(0))).first()
    if not 0 < positive < total:
        return []
    p = positive / total
    counts = stored(examples.select(text, toxic).mapInArrow(presence, "term binary, n long, hits long")
                    .groupBy("term").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")).where("n >= 3"),
                    folder, "terms")

    def part(a: Column, expected: Column) -> Column:
        return F.when(a > 0, a * F.log(a / expected)).otherwise(F.lit(0.0))

    n, a = F.col("n"), F.col("hits")
    ratio = 2 * (part(a, n * p) + part(n - a, n * (1 - p)))
    rows = (counts.select("term", ratio.alias("ratio")).where(F.col("ratio") > 2 * math.log(20 * max(counts.count(), 1)))
            .orderBy(F.desc("ratio"), "term").limit(limit).collect())
    return [bytes(r["term"]) for r in rows]


def fit_toxicity(labelled: DataFrame, folder: str, max_examples: int = 8_000, max_terms: int = 5_000,
                 neighbours: int = 15, key: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Index about ``max_examples`` labelled texts (all, if there are fewer), copies only once.

    ``toxic`` is 0 or 1; rows where it is null are left out.  Without examples
    of both kinds, every text gets the share seen (0 without any example).
    """
    spark = labelled.sparkSession
    small_batches(spark)
    sample = bounded_sample(labelled.where(F.col(toxic).isNotNull()), max_examples, key)
    examples = stored(one_of_each(sample.select(key, text, F.col(toxic).cast("long").alias(toxic)), key, text, toxic), folder, "examples")
    vocabulary = {t: i for i, t in enumerate(telling_terms(examples, max_terms, folder, text, toxic))}

    def term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = _TermIds(vocabulary)
        for b in batches:
            counts = [ids.counts(t) for t in b.column(1).to_pylist()]
            yield pa.record_batch([b.column(0), b.column(2), pa.array([list(c) for c in counts], pa.list_(pa.int32())),
                                   pa.array([list(c.values()) for c in counts], pa.list_(pa.int32()))],
                                  names=["id", "toxic", "terms", "counts"])

    rows = (examples.select(F.col(key).cast("long"), text, toxic)
            .mapInArrow(term_counts, "id long, toxic long, terms array<int>, counts array<int>").toPandas().sort_values("id"))
    y = rows["toxic"].to_numpy(dtype=np.float64)
    counts = [dict(zip(map(int, t), map(int, c))) for t, c in zip(rows["terms"], rows["counts"])]
    base = float(y.mean()) if len(y) else 0.0
    has = np.array([bool(c) for c in counts], dtype=bool)
    if not has.any():
        return ToxicityModel(vocabulary, None, base, base, neighbours)
    bare = float((y[~has].sum() + base) / ((~has).sum() + 1))
    at = np.flatnonzero(has)
    index = ExampleIndex.build(rows["id"].to_numpy()[at], y[at], [counts[i] for i in at], len(vocabulary))
    model = ToxicityModel(vocabulary, index, base, bare, neighbours)
    votes = np.array([model.vote(counts[i], without=r)[0] for r, i in enumerate(at)])
    model.slope, model.offset = _calibrate(votes, y[at])
    return model


def _calibrate(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic fit of the labels to the leave-one-out votes, drawn towards the votes as they are."""
    x, beta = np.column_stack([votes, np.ones(len(votes))]), np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (toxic - p) - (beta - [1.0, 0.0])
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), slope)
        beta = beta + np.clip(step, -2, 2)
    return float(max(beta[0], 0.05)), float(beta[1])


def toxicity_of(model: ToxicityModel, text: str) -> Column:
    """struct(score, evidence) of a text column: 0 to 1, and the ids of up to three nearest examples.

    Null and empty texts, like all texts without a telling term, get the toxic
    share of such examples and no evidence.
    """

    @F.arrow_udf("struct<score:double,evidence:array<bigint>>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids, known = _TermIds(model.vocabulary), {}
        for texts in batches:
            scores, evidence = [], []
            for t in texts.to_pylist():
                counts = ids.counts(t)
                key = tuple(sorted(counts.items()))
                if key not in known:
                    if len(known) > 20_000:
                        known.clear()
                    known[key] = model.score(counts)
                s, e = known[key]
                scores.append(s)
                evidence.append(e)
            yield pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))],
                                             names=["score", "evidence"])

    return score(F.col(text))
