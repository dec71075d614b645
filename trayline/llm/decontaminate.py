"""Benchmark passages found verbatim in training documents.

Documents are taken in shards (the batches a task reads).  Each shard gets an
array of its suffixes, sorted by their first words, in which every distinct
window of the benchmark is searched by bisection.  Places that hold a word no
item has within those words cannot match and are left out.  The passages found
are then sorted together with their items by whole suffixes, which gives the
longest verbatim matches and where they lie in document and item.  Memory grows
with the words of a shard and of the items, however repetitive they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.llm.common import small_batches

WINDOW_WORDS = 10
#: Benchmark text held by each task; a larger benchmark is searched in several blocks.
BLOCK_BYTES = 8 << 20
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_FOUND = "struct<items:array<{id}>,matches:array<struct<item_id:{id},start:int,item_start:int,length:int>>>"


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-case words: runs of ASCII letters, digits and any non-ASCII characters."""
    return (text or b"").translate(_FOLD).split()


def _sort_keys(words: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """The n words from each start as byte strings that sort like the word numbers; no byte is zero."""
    ids = words[starts[:, None] + np.arange(n)]
    digits = np.stack([ids // 255 ** 3 % 255, ids // 255 ** 2 % 255, ids // 255 % 255, ids % 255], axis=-1)
    return np.ascontiguousarray((digits + 1).astype(np.uint8)).reshape(len(starts), 4 * n).view(f"S{4 * n}").ravel()


class BenchmarkText:
    """Words of all benchmark items, and their distinct windows with the items that hold each."""

    def __init__(self, texts: list[bytes | None], window: int = WINDOW_WORDS):
        self.window, self.vocabulary = window, {}
        self.items = [np.array([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(t)], dtype=np.int64)
                      for t in texts]
        self.windows = {}
        for n in sorted({min(len(i), window) for i in self.items if len(i)}):
            chosen = [(k, i) for k, i in enumerate(self.items) if min(len(i), window) == n]
            keys, at = np.unique(np.concatenate([_sort_keys(i, np.arange(len(i) - n + 1), n) for _, i in chosen]), return_inverse=True)
            holder = np.repeat([k for k, _ in chosen], [len(i) - n + 1 for _, i in chosen])
            pairs = np.unique(at * len(texts) + holder)
            self.windows[n] = keys, np.searchsorted(pairs // len(texts), np.arange(len(keys) + 1)), pairs % len(texts)

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Matches and holders in a shard, where -1 is a word no item has.

        Matches are rows (start, item, item_start, length): the longest ones, each
        with one item that holds it.  Holders are distinct rows (start, window
        length, window): every place where a window occurs.
        """
        stop = np.flatnonzero(np.append(words, -1) < 0)
        ahead = stop[np.searchsorted(stop, np.arange(len(words)))] - np.arange(len(words))
        found, places = [np.empty((0, 4), dtype=np.int64)], [np.empty((0, 3), dtype=np.int64)]
        for n, (keys, edges, holders) in self.windows.items():
            starts = np.flatnonzero(ahead >= n)
            shard = _sort_keys(words, starts, n)
            order = np.argsort(shard, kind="stable")
            shard, starts = shard[order], starts[order]
            low = np.searchsorted(shard, keys, "left")
            times = np.searchsorted(shard, keys, "right") - low
            hit = np.flatnonzero(times)
            if not len(hit):
                continue
            window = np.repeat(hit, times[hit])
            rank = np.arange(len(window)) - np.repeat(np.cumsum(times[hit]) - times[hit], times[hit])
            pos = starts[low[window] + rank]
            order = np.argsort(pos)
            pos, window = pos[order], window[order]
            places.append(np.column_stack([pos, np.full(len(pos), n), window]))
            if n < self.window:
                found.append(np.column_stack([pos, holders[edges[window]], np.zeros_like(pos), np.full(len(pos), n)]))
            else:
                held = np.unique(np.concatenate([holders[edges[w]:edges[w + 1]] for w in hit]))
                found.append(longest_matches(words, pos, n, [self.items[i] for i in held], held))
        return np.concatenate(found), np.concatenate(places)

    def holders(self, places: np.ndarray) -> np.ndarray:
        """Items that hold any of the windows found at ``places``, each once."""
        held = [np.empty(0, dtype=np.int64)]
        for n, w in np.unique(places[:, 1:], axis=0):
            _, edges, holders = self.windows[n]
            held.append(holders[edges[w]:edges[w + 1]])
        return np.unique(np.concatenate(held))


def longest_matches(words: np.ndarray, pos: np.ndarray, n: int, items: list[np.ndarray], numbers: np.ndarray) -> np.ndarray:
    """Rows (start, item, item_start, length): the longest match from each of ``pos``, without those inside the one before.

    The matching passages of the shard and the whole items are sorted into one
    suffix array by doubling.  A suffix shares most words with the nearest item
    suffix before or after it, so no pairs of places are listed.
    """
    change = np.zeros(len(words) + 2, dtype=np.int64)
    np.add.at(change, pos, 1)
    np.add.at(change, pos + n, -1)
    covered = np.cumsum(change) > 0
    kept = np.flatnonzero(covered[:-1] | np.append(False, covered[:-2]))      # each passage and one place after it
    shard = np.where(covered[kept], words[np.minimum(kept, len(words) - 1)], -1)
    text = np.concatenate([shard, *(np.append(i, -1) for i in items)])
    ends = np.flatnonzero(text < 0)
    text[ends] = np.arange(len(ends)) - len(ends)                              # no end equals another
    sizes = np.array([len(i) + 1 for i in items])
    item = np.repeat(np.arange(len(items)), sizes)
    offset = np.arange(len(item)) - np.repeat(np.cumsum(sizes) - sizes, sizes)

    levels = [np.unique(text, return_inverse=True)[1]]
    while levels[-1].max() + 1 < len(text):
        rank, step = levels[-1], 1 << len(levels) - 1
        after = np.zeros_like(rank)
        after[:-step] = rank[step:] + 1
        levels.append(np.unique(rank * (len(text) + 1) + after, return_inverse=True)[1])

    def shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        length = np.zeros(len(a), dtype=np.int64)
        for k in range(len(levels) - 2, -1, -1):
            length += (levels[k][a + length] == levels[k][b + length]).astype(np.int64) << k
        return length

    order = np.argsort(levels[-1])
    of_item = order >= len(shard)
    at = np.arange(len(order))
    before = np.maximum.accumulate(np.where(of_item, at, -1))
    behind = np.minimum.accumulate(np.where(of_item, at, len(order))[::-1])[::-1]
    here = np.searchsorted(kept, pos)
    place = levels[-1][here]
    best, length = np.zeros_like(pos), np.zeros_like(pos)
    for near in (before[place], behind[place]):
        known = np.flatnonzero((near >= 0) & (near < len(order)))
        other = order[near[known]]
        size = shared(here[known], other)
        longer = size > length[known]
        best[known[longer]], length[known[longer]] = other[longer] - len(shard), size[longer]
    inside = np.append(False, (np.diff(pos) == 1) & (np.diff(length) == -1))
    return np.column_stack([pos, numbers[item[best]], offset[best], length])[~inside]


def _shard(texts: list[bytes | None], vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all texts, each followed by -1, and where each text starts (and the last one ends)."""
    parts = [np.fromiter(map(vocabulary.get, words := words_of(t) + [b""], repeat(-1)), dtype=np.int64, count=len(words))
             for t in texts]
    return np.concatenate([np.empty(0, dtype=np.int64), *parts]), np.cumsum([0, *map(len, parts)])


def word_count(text: str) -> Column:
    """Number of words of a text column, as matches count them; 0 for null."""

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([len(words_of(t)) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return count(F.col(text))


def benchmark_matches(benchmark: DataFrame, text: str, window: int = WINDOW_WORDS, item: str = "item_id",
                      item_text: str = "text") -> Column:
    """struct(items, matches) of a text column: all items found in it, and the longest verbatim matches.

    An item is found if ``window`` consecutive words of it occur, or all words of
    a shorter item.  ``matches`` holds struct(item_id, start, item_start, length),
    in words: where each longest match lies, and one item that has it.  Null
    texts, empty texts and items without words match nothing.  The driver holds
    one block of the benchmark at a time.
    """
    spark = benchmark.sparkSession
    small_batches(spark)
    items = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item).alias("item"), F.col(item_text).alias("text"))
    kind = items.schema["item"].dataType.simpleString()
    arrow_kind = pa.string() if kind == "string" else pa.int32() if kind == "int" else pa.int64()
    total = items.select(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = total // BLOCK_BYTES + 1
    match = pa.struct([("item_id", arrow_kind), ("start", pa.int32()), ("item_start", pa.int32()), ("length", pa.int32())])

    def search(block: int) -> Column:
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct().orderBy("item", "text").collect()
        held = spark.sparkContext.broadcast([(r["item"], r["text"].encode("utf-8", "replace")) for r in rows])

        @F.arrow_udf(_FOUND.format(id=kind))
        def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            ids = pa.array([i for i, _ in held.value], arrow_kind)
            known = BenchmarkText([t for _, t in held.value], window)
            for batch in batches:
                words, edges = _shard(batch.cast(pa.binary()).to_pylist(), known.vocabulary)
                matches, places = known.search(words)
                matches, places = (m[np.argsort(m[:, 0], kind="stable")] for m in (matches, places))
                cuts = np.searchsorted(places[:, 0], edges)
                holders = [known.holders(places[a:b]) if b > a else places[:0, 0] for a, b in zip(cuts, cuts[1:])]
                ends = np.searchsorted(matches[:, 0], edges)
                matches[:, 0] -= np.repeat(edges[:-1], np.diff(ends))
                values = pa.StructArray.from_arrays(
                    [ids.take(pa.array(matches[:, 1])), *(pa.array(matches[:, c].astype(np.int32)) for c in (0, 2, 3))], fields=list(match))
                yield pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, holders)]), pa.int32()),
                                              ids.take(pa.array(np.concatenate([places[:0, 0], *holders])))),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], names=["items", "matches"])

        return found(F.col(text))

    parts = [search(b) for b in range(blocks)]
    if len(parts) == 1:
        return parts[0]
    return F.struct(*[F.concat(*[p[name] for p in parts]).alias(name) for name in ("items", "matches")])


def covered_words(matches: str) -> Column:
    """Number of words inside at least one match; overlapping matches count once."""
    return F.expr(f"""
        aggregate(array_sort(transform({matches}, m -> struct(m.start AS s, m.start + m.length AS e))),
                  struct(0 AS n, 0 AS reached),
                  (a, m) -> struct(a.n + greatest(0, m.e - greatest(m.s, a.reached)) AS n, greatest(a.reached, m.e) AS reached),
                  a -> CAST(a.n AS bigint))""")
