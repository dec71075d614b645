"""Near-duplicate documents by SimHash, joined through anchor points.

Each text becomes a 64-bit fingerprint; texts link when their fingerprints
differ in at most three bits.  Three differing bits leave one half of the
fingerprint with at most one, so halves are compared.  The anchors are the
code words of the perfect (31, 26) Hamming code: every 31-bit half lies within
one bit of exactly one anchor.  A fingerprint is sent to every anchor within
two bits of a half (covering radius plus the one bit allowed), so two halves
that differ in one bit always meet at the anchor nearest to either.
Fingerprints are compared in full per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.llm.common import small_batches, stored
from trayline.llm.components import smallest_reachable

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Most fingerprints compared in one piece; anchors with more are split into pairs of chunks.
ANCHOR_LIMIT = 8192
_SEED = 42
_HALF = np.uint64((1 << 31) - 1)


def shingle_hashes(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 of every run of lower-cased words, repeats included; a shorter text is one run, none without words."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, dtype="<u8")
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), dtype="<u8")


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's shingles: a bit is 1 if set in over half of their hashes; 0 without words."""
    hashes = shingle_hashes(text, shingle_words)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[at:at + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint_of(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed 64-bit number; null texts count as empty."""

    @F.arrow_udf("bigint")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            prints = [fingerprint(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()]
            yield pa.array(np.array(prints, dtype=np.uint64).view(np.int64), pa.int64())

    return compute(F.col(text))


def _syndromes(halves: np.ndarray) -> np.ndarray:
    """Position (1 to 31) of the bit to flip to reach the nearest code word; 0 for a code word."""
    out = np.zeros(len(halves), dtype=np.uint64)
    for bit in range(5):
        mask = np.uint64(sum(1 << (p - 1) for p in range(1, 32) if p >> bit & 1))
        out |= (np.bitwise_count(halves & mask).astype(np.uint64) & np.uint64(1)) << np.uint64(bit)
    return out


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, anchor) for every anchor within two bits of either half of each fingerprint."""
    rows, cells = [], []
    everyone = np.arange(len(prints))
    for side in range(2):
        half = (prints >> np.uint64(32 * side)) & _HALF
        error = _syndromes(half)
        bit = np.where(error > 0, np.uint64(1) << (np.maximum(error, 1) - np.uint64(1)), np.uint64(0))
        rows.append(everyone)
        cells.append(half ^ bit | np.uint64(side << 31))
        for i in range(1, 32):
            j = error ^ np.uint64(i)
            at = np.flatnonzero((error > 0) & (j > i))
            flips = np.uint64(1 << (i - 1)) | np.uint64(1) << (j[at] - np.uint64(1))
            rows.append(at)
            cells.append(half[at] ^ flips | np.uint64(side << 31))
    return np.concatenate(rows), np.concatenate(cells).view(np.int64)


def chain(prints: np.ndarray, max_bits: int = MAX_BITS) -> tuple[list[int], list[int]]:
    """Links that connect what is connected within ``max_bits``: one for each fingerprint but the first of a group."""
    left, a, b = np.unique(prints), [], []
    while len(left) > 1:
        open_, left = [left[0]], left[1:]
        while open_ and len(left):
            centre = open_.pop()
            near = np.bitwise_count(left ^ centre) <= max_bits
            if near.any():
                a += [centre] * int(near.sum())
                b += (found := left[near].tolist())
                open_ += [np.uint64(x) for x in found]
                left = left[~near]
    return a, b


def _links_by_anchor(max_bits: int, limit: int):
    """Compare the fingerprints of each anchor in a stream sorted by anchor.

    Anchors with more than ``limit`` fingerprints pass through unchanged
    (b null) to be split later.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchor, held, passing = None, [], False

        def close() -> tuple[list[int], list[int]]:
            prints = np.concatenate(held).view(np.uint64) if held else np.empty(0, np.uint64)
            return chain(prints, max_bits) if len(prints) > 1 else ([], [])

        def rows(a, b, anchor=None) -> pd.DataFrame:
            a = np.array(a, dtype=np.uint64).view(np.int64)
            b = np.array(b, dtype=np.uint64).view(np.int64) if b is not None else [None] * len(a)
            return pd.DataFrame({"anchor": pd.array([anchor] * len(a), dtype="Int64"), "a": a,
                                 "b": pd.array(b, dtype="Int64")})

        for batch in batches:
            cells, prints = batch["anchor"].to_numpy(), batch["print"].to_numpy()
            starts = np.concatenate([[0], np.flatnonzero(np.diff(cells)) + 1, [len(cells)]]) if len(cells) else [0]
            a, b = [], []
            for s, e in zip(starts[:-1], starts[1:]):
                if cells[s] != anchor:
                    if len(held) > 1 or held and len(held[0]) > 1:
                        x, y = close()
                        a, b = a + x, b + y
                    anchor, held, passing = cells[s], [], False
                held.append(prints[s:e])
                if passing or sum(map(len, held)) > limit:
                    yield rows(np.concatenate(held).view(np.uint64), None, int(anchor))
                    held, passing = [], True
            if a:
                yield rows(a, b)
        x, y = close()
        if x:
            yield rows(x, y)

    return compare


def fingerprint_links(prints: DataFrame, folder: str, max_bits: int = MAX_BITS, limit: int = ANCHOR_LIMIT) -> DataFrame:
    """(a, b): links whose components are those of all pairs of ``print`` values within ``max_bits`` (up to 3) bits.

    Repeated values count once.  No pair within ``max_bits`` is missed; pairs
    already connected through others are not repeated.
    """

    def to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            rows, cells = anchors(values.view(np.uint64))
            yield pa.record_batch([pa.array(cells), pa.array(values[rows])], names=["anchor", "print"])

    sent = prints.select("print").distinct().mapInArrow(to_anchors, "anchor long, print long")
    met = stored(sent.repartition("anchor").sortWithinPartitions("anchor")
                 .mapInPandas(_links_by_anchor(max_bits, limit), "anchor long, a long, b long"), folder, "met")
    links = met.where("b is not null").select("a", "b")
    crowded = met.where("b is null").select("anchor", F.col("a").alias("print"))
    if crowded.isEmpty():
        return links

    # A crowded anchor: deal its fingerprints into chunks and compare every pair of chunks as its own group.
    chunks = crowded.groupBy("anchor").agg(F.ceil(2 * F.count("*") / limit).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("print"), F.col("chunks")).cast("int")
    paired = (crowded.join(chunks, "anchor").withColumn("own", own)
              .withColumn("other", F.explode(F.expr("sequence(0, chunks - 1)")))
              .select("anchor", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "print"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        a, b = chain(group["print"].to_numpy().view(np.uint64), max_bits)
        return pd.DataFrame({"a": np.array(a, dtype=np.uint64).view(np.int64), "b": np.array(b, dtype=np.uint64).view(np.int64)})

    return links.unionByName(paired.groupBy("anchor", "i", "j").applyInPandas(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, folder: str, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, print, component): the fingerprint of each document and the smallest id reachable over links.

    Null and empty texts have fingerprint 0 and link like any other.  Rows
    with equal ids are kept, each with its own fingerprint.
    """
    small_batches(docs.sparkSession)
    prints = stored(docs.select(F.col(key).cast("long").alias(key), fingerprint_of(text, shingle_words).alias("print")), folder, "prints")
    found = smallest_reachable(fingerprint_links(prints, folder, max_bits), folder)
    first = prints.groupBy("print").agg(F.min(key).alias("first"))
    linked = first.join(found.withColumnRenamed("node", "print"), "print", "left")
    classes = linked.select("print", "first", F.coalesce("component", "print").alias("group"))
    smallest = classes.groupBy("group").agg(F.min("first").alias("component"))
    named = classes.join(smallest, "group").select("print", "component")    # a row per fingerprint, however many documents
    return prints.join(named, "print").select(key, "print", "component")
