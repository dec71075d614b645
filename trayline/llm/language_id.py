"""Language identification with a blended-spectrum string kernel.

Two texts are as similar as the sets of byte n-grams (n = 2, 3, 4) they
share: k(x, y) = |G(x) & G(y)| / sqrt(|G(x)| |G(y)|).  The kernel is
approximated by its values against a few landmark texts (Nystrom), and one
ridge regression per language is solved on them.  Scoring a batch of texts is
then two matrix products.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trayline.llm.common import seeded, small_batches

UNDETERMINED = "und"
BUCKETS = 1 << 14
ORDERS = (2, 3, 4)
_ROWS_AT_ONCE = 256
_LETTERS = re.compile(rb"[a-z]")
# Bytes of a text as the kernel sees them: A-Z in lower case, other ASCII non-letters as spaces.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def has_letter(text: str | None) -> bool:
    """Whether a text holds at least one letter of any alphabet."""
    if not text:
        return False
    return bool(_LETTERS.search(text.encode("utf-8", "replace").translate(_FOLD))) or any(map(str.isalpha, text))


def gram_sets(texts: list[str | None]) -> np.ndarray:
    """One row of 0/1 flags per text: which hashed n-grams of its letters occur."""
    out = np.zeros((len(texts), BUCKETS), dtype=np.uint8)
    for row, text in zip(out, texts):
        words = (text or "").lower().encode("utf-8", "replace").translate(_FOLD).split()
        if not words:
            continue
        chars = np.frombuffer(b" " + b" ".join(words) + b" ", dtype=np.uint8).astype(np.uint32)
        gram = chars
        for n in range(2, max(ORDERS) + 1):
            if len(chars) < n:
                break
            gram = gram[:-1] * np.uint32(256) + chars[n - 1:]
            if n in ORDERS:
                row[((gram ^ np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(18)] = 1
    return out


@dataclass(frozen=True)
class LanguageModel:
    """Landmark n-gram sets (packed bits), the weights of each language over them, and the intercepts."""

    languages: tuple[str, ...]
    landmarks: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def landmark_matrix(self) -> np.ndarray:
        bits = np.unpackbits(self.landmarks, axis=1).astype(np.float32)
        return (bits / np.sqrt(np.maximum(bits.sum(axis=1, keepdims=True), 1))).T.copy()

    def scores(self, grams: np.ndarray, landmark_matrix: np.ndarray) -> np.ndarray:
        return _kernel(grams, landmark_matrix) @ self.weights + self.bias


def _kernel(grams: np.ndarray, landmark_matrix: np.ndarray) -> np.ndarray:
    sizes = np.sqrt(np.maximum(grams.sum(axis=1, dtype=np.int64), 1)).astype(np.float32)
    return (grams.astype(np.float32) @ landmark_matrix) / sizes[:, None]


@F.arrow_udf(T.BinaryType())
def _packed_grams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        rows = []
        texts = texts.to_pylist()
        for at in range(0, len(texts), _ROWS_AT_ONCE):
            rows += [r.tobytes() for r in np.packbits(gram_sets(texts[at:at + _ROWS_AT_ONCE]), axis=1)]
        yield pa.array(rows, pa.binary())


@F.arrow_udf(T.BinaryType())
def _packed_opening_grams(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        openings = [" ".join((t or "").split(None, 6)[:6]) for t in texts.to_pylist()]
        yield pa.array([r.tobytes() for r in np.packbits(gram_sets(openings), axis=1)], pa.binary())


def fit_languages(labelled: DataFrame, texts_per_language: int = 800, landmarks_per_language: int = 32,
                  ridge: float = 0.3, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """Learn one scorer per value of ``lang`` from about ``texts_per_language`` whole texts of each.

    Each sampled text counts twice, whole and as its first six words, so that
    short texts are judged well too.  Rows without a language are left out;
    without any labelled row there is no model.
    """
    small_batches(labelled.sparkSession)
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(key, text, lang)
    counts = {r[lang]: r["count"] for r in known.groupBy(lang).count().collect()}
    if not counts:
        return None
    languages = tuple(sorted(counts))
    share = F.create_map(*[F.lit(x) for l in languages
                           for x in (l, int(min(1.0, texts_per_language / counts[l]) * (1 << 32)))])
    sample = (known.where(seeded(key, 29) < F.element_at(share, F.col(lang)))
              .select(key, lang, _packed_grams(text).alias("whole"), _packed_opening_grams(text).alias("opening"))
              .toPandas().sort_values(key))
    y = np.searchsorted(languages, sample[lang].to_numpy(dtype=object))
    whole = np.frombuffer(b"".join(sample["whole"]), dtype=np.uint8).reshape(len(sample), -1)
    opening = np.frombuffer(b"".join(sample["opening"]), dtype=np.uint8).reshape(len(sample), -1)
    chosen = np.concatenate([np.flatnonzero(y == k)[:landmarks_per_language] for k in range(len(languages))])
    landmarks = np.concatenate([whole[chosen], opening[chosen]])
    matrix = LanguageModel(languages, landmarks, np.empty(0), np.empty(0)).landmark_matrix()
    rows = np.concatenate([whole, opening])
    y = np.concatenate([y, y])
    near = np.concatenate([_kernel(np.unpackbits(rows[i:i + _ROWS_AT_ONCE], axis=1), matrix)
                           for i in range(0, len(rows), _ROWS_AT_ONCE)]).astype(np.float64)
    among = _kernel(np.unpackbits(landmarks, axis=1), matrix).astype(np.float64)
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    useful = values > 1e-6 * values.max()
    to_features = vectors[:, useful] / np.sqrt(values[useful])
    features = near @ to_features
    target = (y[:, None] == np.arange(len(languages))).astype(np.float64)
    balance = (1 / np.bincount(y, minlength=len(languages)))[y] * len(y) / len(languages)
    centre, base = np.average(features, axis=0, weights=balance), np.average(target, axis=0, weights=balance)
    x = (features - centre) * np.sqrt(balance)[:, None]
    solved = np.linalg.solve(x.T @ x + ridge * np.eye(x.shape[1]), x.T @ ((target - base) * np.sqrt(balance)[:, None]))
    return LanguageModel(languages, landmarks, (to_features @ solved).astype(np.float32),
                         (base - centre @ solved).astype(np.float32))


def language_of(model: LanguageModel | None, text: str) -> Column:
    """struct(lang, score) of a text column: the best-scoring language and its share of the scores, 0 to 1.

    Null texts and texts without a letter get ``und`` with score 0; so does
    every text when there is no model.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matrix = model.landmark_matrix() if model else None
        for batch in batches:
            texts = batch.to_pylist()
            langs, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
            if model:
                for at in range(0, len(texts), _ROWS_AT_ONCE):
                    part = texts[at:at + _ROWS_AT_ONCE]
                    s = np.maximum(model.scores(gram_sets(part), matrix).astype(np.float64), 1e-6)
                    best, share = s.argmax(axis=1), s.max(axis=1) / s.sum(axis=1)
                    for i, t in enumerate(part):
                        if has_letter(t):
                            langs[at + i], scores[at + i] = model.languages[best[i]], float(share[i])
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             names=["lang", "score"])

    return predict(F.col(text))
