"""How the tokens of two tokenizers meet on the same texts.

Two tokens are linked where their byte ranges overlap, and places where both
tokenizers end a token cut a text into groups.  Most groups hold one token of
each with the same bytes: such a pair follows from the first token alone, so
its occurrences are counted in one vector as long as the vocabulary.  Only the
pairs of other groups are shuffled.

Neither tokenizer merges across the space that follows a word, so the alignment of
each distinct chunk between such spaces is found once and remembered.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from trayline.llm.common import small_batches, stored

_CACHED_CHUNKS = 400_000
#: Characters that are aligned together.
_PORTION = 1_000_000
# White space in any common reading: a chunk must not end inside a run of it.
_SPACE = "\t-\r \x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# From a space after a word up to the next such space.
_CHUNKS = re.compile(f" [{_SPACE}]*+[^{_SPACE}]*+(?:(?! )[{_SPACE}]++[^{_SPACE}]*+)*+")
ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "same array<int>, same_n array<int>, pairs array<bigint>, pairs_n array<int>")


def byte_level_bytes(token: str) -> bytes:
    """The bytes of a byte-level vocabulary entry, which stands for each byte with one printable character."""
    return bytes(map(_byte_characters().__getitem__, token))


@lru_cache(maxsize=1)
def _byte_characters() -> dict[str, int]:
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def piece_bytes(piece: str, is_byte: bool) -> bytes:
    """The bytes of a SentencePiece entry: U+2581 is a space, <0xHH> a single byte."""
    return bytes([int(piece[3:5], 16)]) if is_byte else piece.replace(chr(0x2581), " ").encode()


class TokenPair(dict):
    """Token ids of chunks by a byte-level tokenizer (A) and a SentencePiece model (B), as 32-bit numbers.

    A chunk that one of them cannot give back byte for byte has None.
    """

    def __init__(self, a_json: str, b_model: bytes):
        super().__init__()
        self._a = Tokenizer.from_str(a_json)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=b_model)
        size_a, self.size_b = self._a.get_vocab_size(), self._b.get_piece_size()
        self._a_bytes = [b""] * size_a
        special = {i for i, t in self._a.get_added_tokens_decoder().items() if t.special}
        for token, i in self._a.get_vocab().items():
            self._a_bytes[i] = token.encode() if i in special else byte_level_bytes(token)
        self._b_bytes = [piece_bytes(self._b.id_to_piece(i), self._b.is_byte(i)) for i in range(self.size_b)]
        self.lengths_a, self.lengths_b = (np.array(list(map(len, x))) for x in (self._a_bytes, self._b_bytes))
        by_bytes = {b: i for i, b in reversed(list(enumerate(self._b_bytes))) if not self._b.is_byte(i)}
        # The B id with the same bytes for every A id, or -1.
        self.same_bytes = np.array([by_bytes.get(b, -1) for b in self._a_bytes], dtype=np.int64)
        # How a token is written in a list of groups: within its side of the group, and at the end of it.
        self.written = [f"{i}{mark}" for size, end in ((size_a, "|"), (self.size_b, ";")) for i in range(size) for mark in (",", end)]
        self._space = self._b.piece_to_id(chr(0x2581))

    def learn(self, chunks: Iterable[str]) -> None:
        """Tokenize the chunks that are not known yet, all together."""
        wanted = set(chunks)
        if len(self) + len(wanted) > _CACHED_CHUNKS:
            self.clear()
        new = [c for c in wanted if c not in self]
        found_a = self._a.encode_batch_fast(new, add_special_tokens=False)
        for chunk, a, b in zip(new, found_a, self._b.encode([c[1:] for c in new], num_threads=1)):
            a, b = a.ids, b if len(chunk) > 1 else [self._space]
            whole = b"".join(map(self._a_bytes.__getitem__, a)) == chunk.encode() == b"".join(map(self._b_bytes.__getitem__, b))
            self[chunk] = (array("i", a).tobytes(), array("i", b).tobytes()) if whole else None


@lru_cache(maxsize=1)
def token_pair(a_json: str, b_model: bytes) -> TokenPair:
    return TokenPair(a_json, b_model)


def _lists(keys: np.ndarray, width: int, docs: int, kind: pa.DataType) -> list[pa.Array]:
    """The distinct values of each document and their numbers; a key is document * width + value."""
    distinct, n = np.unique(keys, return_counts=True)
    ends = pa.array(np.searchsorted(distinct, np.arange(docs + 1) * width), pa.int32())
    return [pa.ListArray.from_arrays(ends, pa.array(distinct % width, kind)), pa.ListArray.from_arrays(ends, pa.array(n, pa.int32()))]


def align(texts: list[str | None], both: TokenPair) -> list[pa.Array]:
    """The columns of ALIGNED from ``n_a`` on for some texts.

    The tokens of all texts lie end to end, so that every step is one array
    operation; texts always begin and end at places where both tokenizers end
    a token.
    """
    chunks = [_CHUNKS.findall(f" {t}") if t else [] for t in texts]
    both.learn(chain.from_iterable(chunks))
    found = [list(map(both.__getitem__, c)) for c in chunks]
    found = [[] if None in f else f for f in found]
    sides = [[b"".join([c[side] for c in f]) for f in found] for side in (0, 1)]
    (a, n_a), (b, n_b) = ((np.frombuffer(b"".join(s), dtype=np.int32).astype(np.int64), np.array([len(x) // 4 for x in s], dtype=np.int64))
                          for s in sides)
    end_a, end_b = np.cumsum(both.lengths_a[a]), np.cumsum(both.lengths_b[b])
    at_b = np.searchsorted(end_b, end_a)              # the B token over the last byte of each A token
    shared_a = end_b[at_b] == end_a
    shared_b = np.zeros(len(b), dtype=bool)
    shared_b[at_b[shared_a]] = True
    doc_a, doc_b = np.repeat(np.arange(len(texts)), n_a), np.repeat(np.arange(len(texts)), n_b)
    # Every link ends where one of its tokens does: one per A token, and one per B token that ends inside an A token.
    inner = np.flatnonzero(~shared_b)
    pairs = a * both.size_b + b[at_b]
    first_a, first_b = np.append(True, shared_a)[:len(a)], np.append(True, shared_b)[:len(b)]
    plain = shared_a & first_a & first_b[at_b] & (both.same_bytes[a] == b[at_b])
    width = len(both.lengths_a) * both.size_b
    odd = np.concatenate([(doc_a * width + pairs)[~plain], doc_b[inner] * width + a[np.searchsorted(end_a, end_b[inner])] * both.size_b + b[inner]])

    # Groups as text: the A tokens of a group, then its B tokens.
    before_a, before_b = (np.append(0, np.flatnonzero(s) + 1) for s in (shared_a, shared_b))
    written = np.empty(len(a) + len(b), dtype=np.int64)
    written[np.arange(len(a)) + before_b[np.cumsum(shared_a) - shared_a]] = 2 * a + shared_a
    written[np.arange(len(b)) + before_a[np.cumsum(shared_b) - shared_b + 1]] = 2 * (b + len(both.lengths_a)) + shared_b
    digests, at = [], 0
    for n in (n_a + n_b).tolist():
        groups = "".join(map(both.written.__getitem__, written[at:at + n].tolist()))[:-1]
        digests.append(hashlib.sha256(groups.encode()).hexdigest() if n else "")
        at += n
    n_groups = np.bincount(doc_a[shared_a], minlength=len(texts))
    return [pa.array(n_a), pa.array(n_b), pa.array(n_groups, pa.int64()), pa.array(n_a + n_b - n_groups, pa.int64()), pa.array(digests, pa.string()),
            *_lists((doc_a * len(both.lengths_a) + a)[plain], len(both.lengths_a), len(texts), pa.int32()),
            *_lists(odd, width, len(texts), pa.int64())]


def aligned_texts(docs: DataFrame, a_json: str, b_model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text's counts, the digest of its groups, and its distinct links with their numbers (see ALIGNED)."""
    small_batches(docs.sparkSession)
    names = [c.split()[0] for c in ALIGNED.split(", ")]

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = token_pair(a_json, b_model)
        for batch in batches:
            held, start = 0, 0
            for i, length in enumerate(pc.utf8_length(batch.column(2)).to_pylist(), 1):
                held += length or 0
                if held >= _PORTION or i == len(batch):
                    part = batch.slice(start, i - start)
                    yield pa.record_batch([*part.columns[:2], *align(part.column(2).to_pylist(), both)], names=names)
                    held, start = 0, i

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("long"), text)
    return rows.mapInArrow(align_batches, ALIGNED)


def _plain_totals(aligned: DataFrame, same_bytes: np.ndarray, size_b: int) -> DataFrame:
    """(pair, n) of plain groups: each task adds up one vector as long as A's vocabulary."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(same_bytes), dtype=np.int64)
        for batch in batches:
            np.add.at(totals, *(batch.column(i).flatten().to_numpy(zero_copy_only=False) for i in (0, 1)))
        ids = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(ids * size_b + same_bytes[ids]), pa.array(totals[ids])], names=["pair", "n"])

    return aligned.select("same", "same_n").mapInArrow(add_up, "pair long, n long")


def _pair_totals(aligned: DataFrame, same_bytes: np.ndarray, size_b: int, folder: str) -> DataFrame:
    """Every linked pair with its number of links, whether plain groups hold it, and whether it is its B token's most frequent."""
    odd = aligned.select(F.explode(F.arrays_zip("pairs", "pairs_n")).alias("p")).select(
        F.col("p.pairs").alias("pair"), F.col("p.pairs_n").cast("long").alias("n"))
    totals = (_plain_totals(aligned, same_bytes, size_b).withColumn("plain", F.lit(True))
              .unionByName(odd.withColumn("plain", F.lit(False)))
              .groupBy("pair").agg(F.sum("n").alias("total"), F.bool_or("plain").alias("plain")))
    totals = stored(totals, folder, "totals").withColumn("b", F.col("pair") % size_b)
    best = totals.groupBy("b").agg(F.max("total").alias("most"))     # one row per entry of B's vocabulary
    return totals.join(F.broadcast(best), "b").select("pair", "total", "plain", (F.col("total") == F.col("most")).alias("best"))


def link_tokens(docs: DataFrame, a_json: str, b_model: bytes, folder: str, frequent: int = 100_000,
                key: str = "doc_id", text: str = "text") -> DataFrame:
    """Alignment of every text, weighed by how often the corpus links each pair of tokens.

    Columns: doc_id, the numbers of A tokens, B tokens, groups and links
    (``n_a``, ``n_b``, ``n_groups``, ``n_links``), ``n_best`` (links whose pair
    is the most frequent of its B token, ties included), ``count_sum`` (the
    corpus-wide counts summed over the links) and ``groups_sha256``.  Null and
    empty texts, and those a tokenizer cannot give back byte for byte, have no
    tokens: zeros and ''.  Repeated rows count as often as they occur.

    At most ``frequent`` pairs can each make up one in ``frequent`` links.
    Every task knows those and the pairs of plain groups, so the occurrences
    that are left to join hold no hot key.
    """
    both = token_pair(a_json, b_model)
    size_b, same_bytes = both.size_b, both.same_bytes
    aligned = stored(aligned_texts(docs, a_json, b_model, key, text), folder, "aligned")
    totals = stored(_pair_totals(aligned, same_bytes, size_b, folder), folder, "pairs")
    links = aligned.agg(F.sum("n_links")).first()[0] or 0
    known = totals.where(F.col("plain") | (F.col("total") * frequent >= links)).orderBy("pair").toArrow()
    # An entry that no text holds ends the list, so that every search finds a place in it.
    pairs = np.append(known["pair"].to_numpy(), np.iinfo(np.int64).max)
    total, best = (np.append(known[c].to_numpy(), 0).astype(np.int64) for c in ("total", "best"))
    counts = [c.split()[0] for c in ALIGNED.split(", ")][:7]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_best, count_sum, rare, rare_n = [], [], [], []
            for same, same_n, odd, odd_n in zip(*(batch.column(i) for i in range(7, 11))):
                same, same_n, odd, odd_n = (x.values.to_numpy(zero_copy_only=False) for x in (same, same_n, odd, odd_n))
                ids, n = np.concatenate([same.astype(np.int64) * size_b + same_bytes[same], odd]), np.concatenate([same_n, odd_n])
                at = np.searchsorted(pairs, ids)
                known = pairs[at] == ids
                n_best.append(int((n * best[at])[known].sum()))
                count_sum.append(int((n * total[at])[known].sum()))
                rare.append(ids[~known])
                rare_n.append(n[~known])
            yield pa.record_batch([*batch.columns[:7], pa.array(n_best, pa.int64()), pa.array(count_sum, pa.int64()),
                                   pa.array(rare, pa.list_(pa.int64())), pa.array(rare_n, pa.list_(pa.int32()))],
                                  names=[*counts, "n_best", "count_sum", "rare", "rare_n"])

    weighed = stored(aligned.mapInArrow(weigh, ", ".join(ALIGNED.split(", ")[:7])
                                        + ", n_best long, count_sum long, rare array<bigint>, rare_n array<int>"), folder, "weighed")
    rest = (weighed.select("row", F.explode(F.arrays_zip("rare", "rare_n")).alias("r"))
            .select("row", F.col("r.rare").alias("pair"), F.col("r.rare_n").alias("n"))
            .join(totals, "pair").groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("_best"), F.sum(F.col("n") * F.col("total")).alias("_sum")))
    return weighed.join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"), F.col("groups").alias("groups_sha256"))
