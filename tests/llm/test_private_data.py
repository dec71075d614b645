"""Personal identifiers: strict formats against plain expressions, looser ones by the words around them.

All names, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

from trayline.llm.private_data import KINDS, private_spans, strict_spans
from trayline.llm.queries import document_private_data
from trayline.session import new_run_dir

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn or kind == "phone" and 8 <= len(digits) <= 15):
                out.append((KINDS.index(kind), *m.span()))
    return out


def test_strict_formats_equal_plain_expressions():
    rng = random.Random(2)
    pieces = ["a@b.c", "@", ".", "-", "+", "%", "_", "x", "Ann", "1", "25", "256", "+1 (555) 010-1234", "4111 1111 1111 1111",
              "5500-0000-0000-0004", " ", "  ", "10.0.0.1", "é", "(", ")", "🙂", "@mail.example.org", "0", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        assert strict_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    for text, n in (("a" * 2_000_000, 0), ("1" * 2_000_000, 0), ("@b.c " * 300_000, 0), ("1.2." * 400_000, 200_000), ("a@" * 500_000, 0)):
        assert len(strict_spans(text)) == n


def test_trusted_words_reveal_other_formats(spark):
    rng = random.Random(4)
    filler = "the house by a river was quiet and people walked along it".split()
    prose = lambda n: " ".join(rng.choice(filler) for _ in range(n))
    rows = [(i, f"{prose(9)} tel: +1 (555) 01{i % 10}-{1000 + i} {prose(5)}") for i in range(40)]
    rows += [(100 + i, f"{prose(9)} mail: ann{i}@example.org {prose(5)} the +1 555 010 {3000 + i} {prose(3)}") for i in range(30)]
    rows += [(200, f"Tel: (0555) 010-7788 {prose(4)}"), (201, f"{prose(4)} mail: ann (at) example (dot) org"),
             (202, f"{prose(5)} the 555 010 4455 {prose(2)}"), (203, "order 5550104455"), (204, None), (205, ""), (206, "tel: none"), (206, "tel: none")]
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, spans string, kind int")
    got = private_spans(docs, new_run_dir(spark, "test")).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        assert [tuple(s) for s in r["base"]] == plain_spans(texts[r["doc_id"]] or "")
    added = {(r["doc_id"], KINDS[s["kind"]], texts[r["doc_id"]][s["start"]:s["end"]]) for r in got for s in r["added"]}
    assert added == {(200, "phone", "(0555) 010-7788"), (201, "email", "ann (at) example (dot) org")}


def test_no_seeds(spark):
    docs = spark.createDataFrame([(1, "tel: 5550104455")], "doc_id long, text string")
    assert [tuple(r) for r in private_spans(docs, new_run_dir(spark, "test")).collect()] == [(1, [], [])]
    assert private_spans(docs.limit(0), new_run_dir(spark, "test")).count() == 0


def test_numbers_and_digest_of_a_document(spark, tmp_path):
    texts = {1: "4111 1111 1111 1111 is a card", 2: "10.0.0.1 10.0.0.2 a@b.c 10.0.0.3", 3: "+1 555 010 1234, +1 555 010 1235; 5500-0000-0000-0004",
             4: "a@b.c d@e.f g@h.i 10.0.0.1 4111111111111111 +1 555 010 1234", 5: "", 6: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = document_private_data(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in rows) == list(texts)
    for r in rows:
        spans = plain_spans(texts[r["doc_id"]] or "")
        assert [r[f"n_{kind}"] for kind in KINDS] == [sum(s[0] == i for s in spans) for i in range(len(KINDS))]
        listed = ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)
        assert r["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
