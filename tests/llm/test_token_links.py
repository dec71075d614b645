"""Token alignment against a direct computation over whole texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from trayline.llm import queries as Q
from trayline.llm.alignment import TokenPair, align, byte_level_bytes, link_tokens, piece_bytes
from trayline.session import new_run_dir


def spans(ids, size):
    out, at = [], 0
    for i in ids:
        out.append((at, at + len(size[i]), i))
        at += len(size[i])
    return out


def expected(rows):
    """The result rows for (doc_id, text) pairs, found by comparing all byte ranges."""
    a_json, b_model = Q.tokenizer_pair()
    a_tok, b_tok = Tokenizer.from_str(a_json), SentencePieceProcessor(model_proto=b_model)
    a_tok.encode_special_tokens = True
    a_bytes = {i: byte_level_bytes(t) for t, i in a_tok.get_vocab().items() if t != "<|endoftext|>"}
    b_bytes = [piece_bytes(b_tok.id_to_piece(i), b_tok.is_byte(i)) for i in range(b_tok.get_piece_size())]
    found = []
    for doc, text in rows:
        a = a_tok.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_tok.encode(text) if text else []
        raw = f" {text}".encode()
        if not text or b"".join(a_bytes[i] for i in a) != raw or b"".join(b_bytes[i] for i in b) != raw:
            found.append((doc, [], [], [], ""))
            continue
        a, b = spans(a, a_bytes), spans(b, b_bytes)
        links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        groups, start = [], 0
        for end in sorted({x[1] for x in a} & {y[1] for y in b}):
            groups.append("|".join(",".join(str(t[2]) for t in side if start <= t[0] < end) for side in (a, b)))
            start = end
        found.append((doc, a, b, links, ";".join(groups)))
    count = Counter(link for f in found for link in f[3])
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    return [(doc, len(a), len(b), len(groups.split(";")) if groups else 0, len(links), sum(count[x] == best[x[1]] for x in links),
             sum(count[x] for x in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            for doc, a, b, links, groups in found]


def texts():
    rng = random.Random(5)
    parts = ["river", "Brücke", " ", "  ", "\n", "\t", "\n ", "aaaaaaa", "don't", "<|endoftext|>", "<s>", "0x7f", "2024", "日本語",
             "🙂", "é", "!!!", " ", " ", "...", "unbelievable", "ﬁ", "\x00", "</s>", "_", "\r\n"]
    odd = [None, "", " ", "   ", "\n", "a ", " a", "low ▁ block", "x" * 3000, "tab\t\tend \t", "a\n \n b"]
    return list(enumerate(odd + ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(1, 40))) for _ in range(300)]))


@pytest.mark.parametrize("frequent", [100_000, 20])
def test_links_equal_a_direct_computation(spark, frequent):
    rows = texts()
    rows += [rows[20], rows[20]]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, pairs string, row int").repartition(3)
    got = link_tokens(docs, *Q.tokenizer_pair(), new_run_dir(spark, "test"), frequent=frequent)
    assert sorted(map(tuple, got.collect())) == sorted(expected(rows))


def test_forgotten_chunks_are_learned_again(monkeypatch):
    monkeypatch.setattr("trayline.llm.alignment._CACHED_CHUNKS", 50)
    few, many = (TokenPair(*Q.tokenizer_pair()) for _ in range(2))
    some = [t for _, t in texts()]
    whole = align(some, many)
    parts = [align(some[i:i + 7], few) for i in range(0, len(some), 7)]
    assert [c.to_pylist() for c in whole] == [sum((p[i].to_pylist() for p in parts), []) for i in range(len(whole))]


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert link_tokens(docs, *Q.tokenizer_pair(), new_run_dir(spark, "test")).count() == 0
    docs = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    assert {tuple(r)[1:] for r in link_tokens(docs, *Q.tokenizer_pair(), new_run_dir(spark, "test")).collect()} == {(0, 0, 0, 0, 0, 0, "")}
