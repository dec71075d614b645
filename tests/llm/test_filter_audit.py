"""Filter audits against applying the filters one after another in every order."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

from trayline.llm.filter_audit import audit_filters


def failed(rows):
    """Which filters each (doc_id, text, source) row fails, by reading texts plainly."""
    out = []
    for doc, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": doc is not None and any(d is not None and d < doc and (t or "") == text for d, t, _ in rows)}
        out.append({f for f, bad in fails.items() if bad})
    return out


def by_hand(rows, good, toxic):
    fails, want, totals = failed(rows), {}, Counter()
    for part in {s or "" for _, _, s in rows}:
        members = [i for i, r in enumerate(rows) if (r[2] or "") == part]
        for order in map("".join, itertools.permutations("ABCDE")):
            left, gone = members, []
            for step, f in enumerate(order, 1):
                removed = [i for i in left if f in fails[i]]
                left = [i for i in left if f not in fails[i]]
                want[part, order, step] = [len(left), len(removed), sum(f in fails[i] for i in gone),
                                           sum(fails[i] == {f} for i in members), sum(rows[i][0] in good for i in removed),
                                           sum(rows[i][0] in toxic for i in removed)]
                totals[part, f] += len(removed)
                gone += removed
    return {k: [*v, totals[k[0], k[1][k[2] - 1]]] for k, v in want.items()}


def test_every_order_agrees_with_filtering_step_by_step(spark):
    rng = random.Random(11)
    words = [f"word{i}" for i in range(90)] + ["CAPITALS", "#tag", "a|b", "é"]
    rows = [(i, " ".join(rng.choices(words[:rng.choice([20, 94])], k=rng.choice([5, 49, 50, 80]))), rng.choice(["a", "b", None])) for i in range(60)]
    rows += [(100 + i, rng.choice(rows[:8])[1], rng.choice(["a", "b"])) for i in range(40)]
    rows += [(200, None, "a"), (201, "", "a"), (202, " \t ", ""), (None, rows[0][1], "a"), (None, None, "b"), rows[3], rows[3],
             (0, rows[0][1], "c"), (203, "LONG TEXT " * 30_000, "b")]
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, text string, source string, quality int, part string")
    labels = spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(0, 150)] + [(3, None, 1), (None, 1, 1), (4, 0, 0)],
                                   "doc_id long, quality int, toxic int")
    got = {(r[0], r[1], r[2]): list(r)[3:] for r in audit_filters(docs, labels).collect()}
    good = {i for i in range(150) if i % 2}
    toxic = {i for i in range(150) if i % 5 == 0} | {3}
    assert got == by_hand(rows, good, toxic)
    assert audit_filters(docs.limit(0), labels).count() == 0
    assert {r["good_lost"] for r in audit_filters(docs, labels.limit(0)).collect()} == {0}
