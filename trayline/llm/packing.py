"""Token ids packed into fixed-length training rows.

Documents are tokenized in full; documents longer than a row are split
without loss.  The pieces are packed by best-fit decreasing: each goes, longest
first, into the row with the least room that still holds it.  A segment tree
over the amounts of free room finds that row in logarithmic time.  Every task
packs its own documents in bounded portions, so nothing is shuffled.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.llm.common import small_batches

ROW_TOKENS = 2048
#: Tokens a task holds before it packs them.
PORTION_TOKENS = 4_000_000
_CACHED_CHUNKS = 300_000
# The published split pattern of the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters with the Unicode property White_Space.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNKS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
PACKED = ("token_ids binary, n_tokens int, cu_seqlens array<int>, position_resets array<int>, "
          "doc_ids array<bigint>, doc_offsets array<int>")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


class Tokenizer(dict):
    """Token ids of texts as little-endian bytes.

    Splitting at white space first never crosses a token of the split
    pattern, so the ids of each distinct chunk can be remembered.
    """

    def __init__(self, ranks: bytes, dtype: str):
        super().__init__()
        self._encode, self._dtype = _encoding(ranks).encode_ordinary, dtype

    def __missing__(self, chunk: str) -> bytes:
        ids = np.array(self._encode(chunk), dtype=self._dtype).tobytes()
        if len(chunk) <= 24:
            if len(self) > _CACHED_CHUNKS:
                self.clear()
            self[chunk] = ids
        return ids

    def ids(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, _CHUNKS.findall(text))), dtype=self._dtype)


class RoomTree:
    """Open rows by free room; ``take(n)`` removes and returns a row with the least room of at least n."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._rows: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._any = bytearray(2 * self._leaves)

    def _mark(self, room: int, value: int) -> None:
        node = room + self._leaves
        self._any[node] = value
        while node > 1:
            node >>= 1
            self._any[node] = self._any[2 * node] | self._any[2 * node + 1]

    def put(self, row: int, room: int) -> None:
        self._rows[room].append(row)
        if len(self._rows[room]) == 1:
            self._mark(room, 1)

    def take(self, n: int) -> tuple[int, int] | None:
        node = n + self._leaves
        while not self._any[node]:
            while node & 1:          # the right end of its parent: go up
                node >>= 1
            if node == 0:
                return None
            node += 1                # the neighbour with more room
        while node < self._leaves:
            node = 2 * node if self._any[2 * node] else 2 * node + 1
        room = node - self._leaves
        row = self._rows[room].pop()
        if not self._rows[room]:
            self._mark(room, 0)
        return row, room


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Rows of piece numbers, packed by best-fit decreasing; every length is 1 to ``capacity``."""
    tree, rows = RoomTree(capacity), []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[piece])
        if found is None:
            rows.append([])
            found = len(rows) - 1, capacity
        rows[found[0]].append(piece)
        if found[1] > lengths[piece]:
            tree.put(found[0], found[1] - lengths[piece])
    return rows


def pack(docs: DataFrame, ranks: bytes, end_token: int = 50256, row_tokens: int = ROW_TOKENS,
         portion_tokens: int = PORTION_TOKENS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of exactly ``row_tokens`` ids, made from all documents.

    ``ranks`` is the content of a tiktoken rank file; ``end_token`` ends every
    document and fills up rows.  Null texts are left out; an empty text is its
    end token.  Repeated documents are packed as often as they occur.  Columns:

    * ``token_ids``: the row as little-endian numbers (16 bits if all ids fit, else 32);
    * ``n_tokens``: how many of them are documents, not filling;
    * ``cu_seqlens``: 0 and the running total of segment lengths;
    * ``position_resets``: where positions start again at 0, the start of each segment;
    * ``doc_ids``, ``doc_offsets``: each segment's document and the segment's first token in it.
    """
    small_batches(docs.sparkSession)
    wide = max(end_token, ranks.count(b"\n")) >= 1 << 16
    dtype = "<u4" if wide else "<u2"

    def portion(pieces: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
        rows = best_fit([len(p[2]) for p in pieces], row_tokens)
        out: dict[str, list] = {c.split()[0]: [] for c in PACKED.split(", ")}
        for row in rows:
            ids = np.full(row_tokens, end_token, dtype=dtype)
            ends = [0, *np.cumsum([len(pieces[i][2]) for i in row]).tolist()]
            for i, at in zip(row, ends):
                ids[at:at + len(pieces[i][2])] = pieces[i][2]
            for column, value in zip(out, (ids.tobytes(), ends[-1], ends, ends[:-1], [pieces[i][0] for i in row],
                                           [pieces[i][1] for i in row])):
                out[column].append(value)
        kinds = [pa.binary(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32())]
        return pa.record_batch([pa.array(v, k) for v, k in zip(out.values(), kinds)], names=list(out))

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = Tokenizer(ranks, dtype), np.array([end_token], dtype=dtype)
        pieces, held = [], 0
        for batch in batches:
            for doc, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.concatenate([tokenizer.ids(t.as_py()), end])
                for at in range(0, len(ids), row_tokens):
                    pieces.append((doc, at, ids[at:at + row_tokens]))
                held += len(ids)
                if held >= portion_tokens:
                    yield portion(pieces)
                    pieces, held = [], 0
        if pieces:
            yield portion(pieces)

    return docs.where(F.col(text).isNotNull()).select(F.col(key).cast("long"), text).mapInArrow(pack_batches, PACKED)


def segments(row_ids: bytes, cu_seqlens: list[int], dtype: str = "<u2") -> list[np.ndarray]:
    """The segments of a packed row as arrays of token ids."""
    ids = np.frombuffer(row_ids, dtype=dtype)
    return [ids[a:b] for a, b in zip(cu_seqlens, cu_seqlens[1:])]
