"""Personal identifiers in texts, found by their format and by the words around them.

Addresses, numbers and cards in a strict format are seeds.  The words before
seeds become patterns ("tel:", "card number").  A pattern is trusted by how
many of the places it occurs in hold a known identifier, and an identifier in
another format by the patterns it is found with.  Both scores are updated in
turn over the graph of patterns and identifiers; the trusted patterns then
reveal identifiers that no strict format describes.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.llm.common import small_batches, stored

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "A-Za-z0-9._%+-"
_LOCAL_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Looser formats, taken for identifiers only where a trusted pattern precedes them.
_LOOSE_EMAIL = re.compile(rf"(?<![{_LOCAL}])[{_LOCAL}]{{1,64}}(?:@| ?[(\[](?:at|@)[)\]] ?)[A-Za-z0-9-]+"
                          r"(?:(?:\.| ?[(\[](?:dot|\.)[)\]] ?)[A-Za-z0-9-]+)*", re.IGNORECASE)
_LOOSE_IP = re.compile(r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])")
_LOOSE_NUMBER = re.compile(r"(?<![\w.,+-])\(?[0-9](?:[ ()./-]{0,2}[0-9])+(?![\w-])")
_LOOSE_DIGITS = {"card": (13, 19), "phone": (7, 15)}
# A word, with the mark that makes it a label.
_CONTEXT_WORD = re.compile(r"[^\W\d_]+[:=#]?")
_CONTEXT_REACH = 100
_SLOTS = 1 << 20
FOUND = ("row long, doc_id long, spans array<struct<kind:int,start:int,end:int,known:boolean,value:bigint,"
         "patterns:array<string>>>")


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the identifiers in a strict format, by kind and place.

    Kinds are numbered as in KINDS.  Matches are the leftmost ones and do not
    overlap within a kind; one that fails its check (parts up to 255, 16 to 19
    digits with a valid check digit, 8 to 15 digits) is dropped.
    """
    emails, done, from_at = [], 0, 0
    for m in _DOMAIN.finditer(text):
        # Only this stretch can hold the name; searching for it forwards could take quadratic time.
        before = text[max(done, from_at):m.start()]
        name = len(before) - len(before.rstrip(_LOCAL_CHARACTERS))
        from_at = m.start() + 1
        if name:
            emails.append((0, m.start() - name, m.end()))
            done = m.end()
    ips = [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    cards = [(2, *m.span()) for m in _CARD.finditer(text)
             if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    phones = [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return emails + ips + cards + phones


def loose_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """(kind, start, end) of everything that could be an identifier in another format."""
    lower = text.lower()
    if "@" in text or "(at" in lower or "[at" in lower:
        yield from ((0, *m.span()) for m in _LOOSE_EMAIL.finditer(text))
    if ":" in text:
        yield from ((1, *m.span()) for m in _LOOSE_IP.finditer(text))
    for m in _LOOSE_NUMBER.finditer(text):
        n = len(_digits(m[0]))
        for kind, (least, most) in _LOOSE_DIGITS.items():
            if least <= n <= most:
                yield KINDS.index(kind), *m.span()


def patterns_before(text: str, start: int) -> list[str]:
    """The lower-cased word before a place, and the two words before it, as patterns."""
    words = _CONTEXT_WORD.findall(text[max(0, start - _CONTEXT_REACH):start].lower())
    return [" ".join(words[-n:]) for n in (1, 2) if len(words) >= n]


def _slot(pattern: str) -> int:
    return zlib.crc32(pattern.encode()) % _SLOTS


def spans_of(text: str) -> list[dict]:
    """Strict and loose spans of a text with what their graph needs; loose ones never overlap strict ones."""
    known = strict_spans(text)
    taken = sorted((s, e) for _, s, e in known)
    starts, last_end = [s for s, _ in taken], np.maximum.accumulate([e for _, e in taken]) if taken else []
    out = []
    for i, (kind, start, end) in enumerate([*known, *loose_spans(text)]):
        if i >= len(known):
            at = int(np.searchsorted(starts, end))       # spans that begin before this one ends
            if at and last_end[at - 1] > start:
                continue
        shown = text[start:end].lower() if kind < 2 else _digits(text[start:end])
        out.append({"kind": kind, "start": start, "end": end, "known": i < len(known),
                    "value": xxhash.xxh64_intdigest(shown) - (1 << 63), "patterns": patterns_before(text, start)})
    return out


def _found(docs: DataFrame, key: str, text: str) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("known", pa.bool_()),
                          ("value", pa.int64()), ("patterns", pa.list_(pa.string()))])
        for batch in batches:
            spans = [spans_of(t.as_py() or "") for t in batch.column(2)]
            yield pa.record_batch([*batch.columns[:2], pa.array(spans, pa.list_(span))], names=["row", "doc_id", "spans"])

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("long"), text).mapInArrow(find, FOUND)


def _occurrences(docs: DataFrame, patterns: DataFrame, text: str) -> DataFrame:
    """How often each pattern occurs in all texts: (pattern, places).

    A table of 2^20 flags, whatever the number of patterns, keeps most other
    words from being counted; the join removes the few that share a flag.
    """
    wanted = np.zeros(_SLOTS, dtype=bool)
    slot = F.pmod(F.crc32(F.col("pattern").cast("binary")), F.lit(_SLOTS))
    wanted[[r[0] for r in patterns.select(slot.cast("int")).distinct().collect()]] = True

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, asked = Counter(), {}
        for batch in batches:
            for t in batch.column(0):
                words = _CONTEXT_WORD.findall((t.as_py() or "").lower())
                for pattern in (*words, *map(" ".join, zip(words, words[1:]))):
                    found = asked.get(pattern)
                    if found is None:
                        if len(asked) > 500_000:
                            asked.clear()
                        found = asked[pattern] = bool(wanted[_slot(pattern)])
                    if found:
                        counts[pattern] += 1
            if len(counts) > 200_000:
                yield pa.record_batch([pa.array(counts), pa.array(counts.values(), pa.int64())], names=["pattern", "places"])
                counts.clear()
        yield pa.record_batch([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], names=["pattern", "places"])

    counted = docs.select(text).mapInArrow(count, "pattern string, places long")
    return patterns.join(counted.groupBy("pattern").agg(F.sum("places").alias("places")), "pattern")


def trusted_patterns(docs: DataFrame, spans: DataFrame, folder: str, min_seeds: int, trust: float, rounds: int,
                     text: str = "text") -> DataFrame | None:
    """(kind, pattern, trust) of the patterns that mostly precede identifiers of a kind; None if there are none.

    ``spans`` has the columns of a span.  A pattern needs ``min_seeds``
    different seeds.  Its trust is the share of its places that hold an
    identifier, each weighed by its own score: one for seeds, else the
    probability that at least one of its patterns is right.
    """
    graph = stored(spans.select("kind", "value", "known", F.explode("patterns").alias("pattern"))
                   .groupBy("kind", "pattern", "value").agg(F.bool_or("known").alias("known"), F.count("*").alias("n")), folder, "graph")
    supported = stored(graph.where("known").groupBy("kind", "pattern").agg(F.count("*").alias("seeds"))
                       .where(F.col("seeds") >= min_seeds), folder, "supported")
    if supported.isEmpty():
        return None
    places = _occurrences(docs, supported.select("pattern").distinct(), text)
    edges = graph.join(supported.join(places, "pattern"), ["kind", "pattern"])
    edges = stored(edges.withColumn("score", F.col("known").cast("double")), folder, "round-0")
    trusts = edges.groupBy("kind", "pattern").agg(
        F.least(F.lit(1.0), F.sum(F.col("n") * F.col("score")) / F.max("places")).alias("trust"))
    for number in range(1, rounds + 1):
        scores = (edges.drop("score").join(trusts, ["kind", "pattern"]).groupBy("kind", "value")
                  .agg(F.when(F.bool_or("known"), 1.0)
                       .otherwise(1 - F.exp(F.sum(F.log1p(-F.least(F.col("trust"), F.lit(0.999)))))).alias("score")))
        edges = stored(edges.drop("score").join(scores, ["kind", "value"]), folder, f"round-{number}")
        trusts = edges.groupBy("kind", "pattern").agg(
            F.least(F.lit(1.0), F.sum(F.col("n") * F.col("score")) / F.max("places")).alias("trust"))
    return stored(trusts.where(F.col("trust") >= trust), folder, "trusted")


def private_spans(docs: DataFrame, folder: str, min_seeds: int = 5, trust: float = 0.5, rounds: int = 3,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """The identifiers in every text: (doc_id, base, added), both arrays of (kind, start, end).

    ``base`` holds those in a strict format (see ``strict_spans``), ``added``
    those that trusted patterns reveal; both are sorted, places count code
    points, and ends are exclusive.  Null and empty texts have none.  Repeated
    rows each keep their own result.
    """
    small_batches(docs.sparkSession)
    found = stored(_found(docs, key, text), folder, "found")
    places = ["kind", "start", "end"]
    base = F.transform(F.filter("spans", lambda s: s["known"]), lambda s: F.struct(*[s[p].alias(p) for p in places]))
    found_base = found.select("row", "doc_id", base.alias("base"))
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    spans = found.select("row", F.explode("spans").alias("s")).select("row", "s.*")
    trusted = trusted_patterns(docs, spans, folder, min_seeds, trust, rounds, text)
    if trusted is None:
        return found_base.select("doc_id", "base", none.alias("added"))
    revealed = (spans.where("NOT known").withColumn("pattern", F.explode("patterns")).join(trusted, ["kind", "pattern"])
                .groupBy("row", "start", "end").agg(F.max_by("kind", F.struct("trust", "kind")).alias("kind"))
                .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(*places))).alias("added")))
    return found_base.join(revealed, "row", "left").select("doc_id", "base", F.coalesce("added", none).alias("added"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
