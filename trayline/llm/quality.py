"""Document quality by attention over passages.

A document is a bag of passages with one label.  Every passage is encoded from
its pairs of character kinds and from how much it repeats itself.  A gated
attention layer learns which passages decide the label; the document is scored
on its attention-weighted passage representation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trayline.llm.common import bounded_sample, small_batches

PASSAGE_BYTES = 400
_BYTES_AT_ONCE = 2500 * PASSAGE_BYTES
_REPEATS = 512
# Kinds of bytes that features tell apart; letters, digits and non-ASCII bytes come first.
_MARKS = [b"\n\r", b" \t", b".,;:", b"!?", b"|", b"*", b"%", b"$#&", b"<>{}[]()/\\=", b"'\"-_"]
_KINDS = 5 + len(_MARKS)
_KIND = np.full(256, 4, dtype=np.int64)
_KIND[128:] = 3
_KIND[ord("a"):ord("z") + 1], _KIND[ord("A"):ord("Z") + 1], _KIND[ord("0"):ord("9") + 1] = 0, 1, 2
for _i, _marks in enumerate(_MARKS):
    _KIND[list(_marks)] = 5 + _i
FEATURES = _KINDS * _KINDS + 1


def passages(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of (text number of each passage, one feature row per passage), in order.

    Every passage covers 400 bytes, the last one of a text what is left; an empty
    text is one empty passage.  A long text spans several blocks.
    """
    block, held = [], 0
    for number, text in enumerate(texts):
        text = text or b""
        for at in range(0, max(len(text), 1), _BYTES_AT_ONCE):
            part = text[at:at + _BYTES_AT_ONCE]
            block.append((number, part, text[at + len(part):at + len(part) + 4].ljust(4, b"\n")))
            held += len(part) + PASSAGE_BYTES
            if held >= _BYTES_AT_ONCE:
                yield _features(block)
                block, held = [], 0
    if block:
        yield _features(block)


def _features(parts: list[tuple[int, bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and features of the passages in ``parts``: (text number, bytes, the four bytes that follow)."""
    lengths = np.array([len(t) for _, t, _ in parts])
    count = np.maximum(1, -(-lengths // PASSAGE_BYTES))
    chars = np.frombuffer(b"".join(t + after for _, t, after in parts), dtype=np.uint8)
    inside = np.arange(lengths.sum())
    part = np.repeat(np.arange(len(parts)), lengths)
    before = np.cumsum(lengths) - lengths
    passage = (np.cumsum(count) - count)[part] + (inside - before[part]) // PASSAGE_BYTES
    inside += 4 * part
    kind = _KIND[chars]
    total = int(count.sum())
    pairs = np.bincount(passage * _KINDS ** 2 + kind[inside] * _KINDS + kind[inside + 1],
                        minlength=total * _KINDS ** 2).reshape(total, -1)
    wide = chars.astype(np.uint32)
    four = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    bucket = (four * np.uint32(2654435761)) >> np.uint32(23)
    repeats = np.bincount(passage * _REPEATS + bucket[inside], minlength=total * _REPEATS).reshape(total, -1)
    n = np.maximum(pairs.sum(axis=1), 1)
    same = (repeats.astype(np.float64) ** 2).sum(axis=1) / n ** 2 - 1 / n
    rows = np.column_stack([np.sqrt(pairs / n[:, None]), np.sqrt(np.maximum(same, 0))]).astype(np.float32)
    return np.repeat([number for number, _, _ in parts], count), rows


@dataclass
class QualityModel:
    """Passage encoder (w), gated attention (v, u, a), document scorer (c), and the feature scaling."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """Scores of whole texts; attention sums are kept per text against the largest weight so far."""
        top, total = np.full(len(texts), -np.inf), np.zeros(len(texts))
        z = np.zeros((len(texts), len(self.weights["c"])))
        for text, rows in passages(texts):
            s = _attention(self.weights, (rows - self.mean) / self.scale)
            at, starts, sizes = np.unique(text, return_index=True, return_counts=True)
            reached = np.maximum(top[at], np.maximum.reduceat(s["e"], starts))
            earlier = np.exp(top[at] - reached)
            weight = np.exp(s["e"] - np.repeat(reached, sizes))
            total[at] = total[at] * earlier + np.add.reduceat(weight, starts)
            z[at] = z[at] * earlier[:, None] + np.add.reduceat(weight[:, None] * s["h"], starts, axis=0)
            top[at] = reached
        logit = z / total[:, None] @ self.weights["c"] + self.weights["cb"]
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _attention(p: dict[str, np.ndarray], x: np.ndarray) -> dict[str, np.ndarray]:
    """Encoded passages (h), the two halves of their gate, and their attention before scaling (e)."""
    h = np.maximum(x @ p["w"] + p["wb"], 0)
    t, g = np.tanh(h @ p["v"]), 1 / (1 + np.exp(-(h @ p["u"])))
    return {"h": h, "t": t, "g": g, "e": (t * g) @ p["a"]}


def _forward(p: dict[str, np.ndarray], x: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
    starts = np.cumsum(sizes) - sizes
    s = _attention(p, x)
    h, e = s["h"], s["e"]
    weight = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), sizes))
    weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
    z = np.add.reduceat(weight[:, None] * h, starts, axis=0)
    return {**s, "weight": weight, "z": z, "logit": z @ p["c"] + p["cb"]}


def _gradient(p: dict[str, np.ndarray], x: np.ndarray, sizes: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    s = _forward(p, x, sizes)
    starts = np.cumsum(sizes) - sizes
    off = (1 / (1 + np.exp(-s["logit"])) - y) / len(y)
    dz = np.repeat(off[:, None] * p["c"], sizes, axis=0)
    dw = (dz * s["h"]).sum(axis=1)
    de = s["weight"] * (dw - np.repeat(np.add.reduceat(s["weight"] * dw, starts), sizes))
    dt = de[:, None] * p["a"] * s["g"] * (1 - s["t"] ** 2)
    dg = de[:, None] * p["a"] * s["t"] * s["g"] * (1 - s["g"])
    dh = (s["weight"][:, None] * dz + dt @ p["v"].T + dg @ p["u"].T) * (s["h"] > 0)
    return {"w": x.T @ dh, "wb": dh.sum(axis=0), "v": s["h"].T @ dt, "u": s["h"].T @ dg,
            "a": (s["t"] * s["g"]).T @ de, "c": s["z"].T @ off, "cb": off.sum(keepdims=True)}


def train(sizes: np.ndarray, rows: np.ndarray, y: np.ndarray, hidden: int = 24, epochs: int = 40, step: float = 0.01,
          decay: float = 1e-4, seed: int = 3) -> QualityModel:
    """Fit the network by mini-batches of documents; equal input gives an equal model."""
    rng = np.random.default_rng(seed)
    mean, scale = rows.mean(axis=0), rows.std(axis=0) + 0.02
    x, starts = (rows - mean) / scale, np.cumsum(sizes) - sizes
    share = np.clip(y.mean(), 0.01, 0.99)
    p = {"w": rng.normal(0, 0.05, (x.shape[1], hidden)), "wb": np.zeros(hidden), "v": rng.normal(0, 0.2, (hidden, 16)),
         "u": rng.normal(0, 0.2, (hidden, 16)), "a": rng.normal(0, 0.2, 16), "c": rng.normal(0, 0.2, hidden),
         "cb": np.log([share / (1 - share)])}
    p = {k: v.astype(np.float32) for k, v in p.items()}
    m, v = ({k: np.zeros_like(a) for k, a in p.items()} for _ in range(2))
    t = 0
    for epoch in range(epochs):
        rate = step * (1 - epoch / epochs)
        order = rng.permutation(len(y))
        for chosen in np.array_split(order, max(1, len(y) // 64)):
            t += 1
            n = sizes[chosen]
            inside = np.repeat(starts[chosen] - np.cumsum(n) + n, n) + np.arange(n.sum())
            for k, g in _gradient(p, x[inside], n, y[chosen]).items():
                g = g + decay * p[k]
                m[k] = 0.9 * m[k] + 0.1 * g
                v[k] = 0.99 * v[k] + 0.01 * g * g
                p[k] = (p[k] - rate * (m[k] / (1 - 0.9 ** t)) / (np.sqrt(v[k] / (1 - 0.99 ** t)) + 1e-7)).astype(np.float32)
    return QualityModel(mean, scale, p)


@F.arrow_udf(T.StructType([T.StructField("size", T.IntegerType()), T.StructField("rows", T.BinaryType())]))
def _encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        sizes, parts = [], []
        for text in texts.cast(pa.binary()).to_pylist():
            rows = np.concatenate([r for _, r in passages([text])])
            sizes.append(len(rows))
            parts.append(rows.astype(np.float16).tobytes())
        yield pa.StructArray.from_arrays([pa.array(sizes, pa.int32()), pa.array(parts, pa.binary())], names=["size", "rows"])


def fit_quality(labelled: DataFrame, max_documents: int = 5_000, max_bytes: int = 64 << 20, key: str = "doc_id",
                text: str = "text", label: str = "quality") -> QualityModel:
    """Learn from about ``max_documents`` whole labelled documents (all, if there are fewer), fewer if they exceed ``max_bytes``.

    ``label`` is 0 or 1; rows where it is null are left out.  Without any
    labelled row every document scores one half.
    """
    small_batches(labelled.sparkSession)
    sample = bounded_sample(labelled.where(F.col(label).isNotNull()), max_documents, key)
    n, size = sample.select(F.count("*"), F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()
    if size > max_bytes:
        sample = bounded_sample(sample, n * max_bytes // size, key, seed=18)
    bags = (sample.select(F.col(key).alias("id"), F.col(label).cast("double").alias("y"), _encoded(text).alias("bag"))
            .select("id", "y", "bag.size", "bag.rows").toPandas().sort_values("id", kind="stable"))
    if bags.empty:
        model = train(np.array([1]), np.zeros((1, FEATURES), dtype=np.float32), np.array([0.5]), epochs=0)
        model.weights["c"][:] = 0      # nothing learned: no passage moves the score
        return model
    rows = np.frombuffer(b"".join(bags["rows"]), dtype=np.float16).reshape(-1, FEATURES).astype(np.float32)
    return train(bags["size"].to_numpy(dtype=np.int64), rows, bags["y"].to_numpy(dtype=np.float32))


def quality_of(model: QualityModel, text: str) -> Column:
    """Score of a text column, 0 to 1; higher means label 1 is likelier.  Null texts are scored as empty ones."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.score(texts.cast(pa.binary()).to_pylist()), pa.float64())

    return score(F.col(text))
