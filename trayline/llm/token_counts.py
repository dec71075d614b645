"""Word-piece token counts without building the pieces.

Greedy longest-match segmentation of a word normally backtracks.  Here the
vocabulary is a trie in which every state also knows how many pieces are
complete when no longer match goes on from it, and the state in which the rest
of what was read continues.  One pass over the characters gives the count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_START = chr(0x2581)   # how SentencePiece vocabularies mark the start of a word
_CACHED_WORDS = 300_000


class PieceCounter(dict):
    """Number of pieces of each word; distinct words are remembered.

    Pieces that begin a word start with ``WORD_START``.  A character that no
    piece covers counts as its UTF-8 bytes.
    """

    def __init__(self, pieces: Iterable[str]):
        super().__init__()
        self._next: list[dict[str, int]] = [{}]
        whole = [0]                                    # cost of the piece that ends at a state; 0: none
        for piece in pieces:
            state = 0
            for depth, c in enumerate(piece):
                if c not in self._next[state]:
                    self._next[state][c] = len(self._next)
                    self._next.append({})
                    whole.append(len(c.encode("utf-8", "replace")) if depth == 0 else 0)
                state = self._next[state][c]
            if state:
                whole[state] = 1
        self._rest, self._done = [0] * len(whole), [0] * len(whole)
        level = [(0, c, s) for c, s in self._next[0].items()]
        while level:                                   # by depth: shorter states are complete first
            below = []
            for parent, c, state in level:
                if whole[state]:
                    self._rest[state], self._done[state] = 0, whole[state]
                else:
                    self._rest[state], self._done[state] = self._step(self._rest[parent], c, self._done[parent])
                below += [(state, d, s) for d, s in self._next[state].items()]
            level = below

    def _step(self, state: int, c: str, count: int) -> tuple[int, int]:
        """Read one more character: the new state and the pieces complete by then."""
        while c not in self._next[state]:
            if not state:
                return 0, count + len(c.encode("utf-8", "replace"))
            count += self._done[state]
            state = self._rest[state]
        return self._next[state][c], count

    def __missing__(self, word: str) -> int:
        state, count = 0, 0
        for c in WORD_START + word:
            state, count = self._step(state, c, count)
        while state:
            count += self._done[state]
            state = self._rest[state]
        if len(word) <= 32:
            if len(self) > _CACHED_WORDS:
                self.clear()
            self[word] = count
        return count


def token_count(pieces: list[str], text: str) -> Column:
    """Number of word pieces of a text column, split at white space; 0 for null and blank texts."""

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(pieces)
        for texts in batches:
            yield pa.array([sum(map(counter.__getitem__, (t or "").split())) for t in texts.to_pylist()], pa.int64())

    return count(F.col(text))
