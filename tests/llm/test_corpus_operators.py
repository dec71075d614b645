"""Corpus operators on small made-up texts: brute-force comparisons, round trips, and odd rows."""

from __future__ import annotations

import itertools
import random
import re
import tracemalloc

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from trayline.llm import queries as Q
from trayline.llm.components import smallest_reachable
from trayline.llm.decontaminate import BenchmarkText, benchmark_matches, covered_words, word_count
from trayline.llm.language_id import fit_languages, language_of
from trayline.llm.mixing import fit_budget, mix, mixed_documents, target_sizes
from trayline.llm.packing import Tokenizer, _encoding, pack, segments
from trayline.llm.quality import PASSAGE_BYTES, _forward, fit_quality, passages, quality_of
from trayline.llm.secrets import candidates, scan_secrets
from trayline.llm.simhash import chain, fingerprint_links, near_duplicates
from trayline.llm.token_counts import WORD_START, PieceCounter
from trayline.llm.toxicity import fit_toxicity, toxicity_of
from trayline.llm.vector_tree import nearest
from trayline.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, score string, size string, component string, leaf string"
WORDS = {"en": "the river and old bridge with stone under that morning light".split(),
         "de": "der Fluss und die alte Brücke mit Stein unter jenem Morgen".split()}


def documents(spark, rows):
    """Rows of (doc_id, text, lang, source) plus columns whose names operators use themselves."""
    return spark.createDataFrame([(*r, "x", None, "y", "z") for r in rows], SCHEMA)


def prose(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, lang := rng.choice(["en", "de"]), rng.randint(3, 60)), lang, rng.choice(["a", "b", None])) for i in range(200)]
    rows += [(200, None, "en", None), (201, "", "de", "a"), (202, " \t\n", None, "b"), (203, "123 !!", "en", "a"),
             (204, "der Fluss " * 20_000, "de", "c"), rows[5], rows[5]]
    return documents(spark, rows).cache()


def test_languages(spark, corpus):
    model = fit_languages(corpus.where("doc_id % 2 = 0"))
    got = corpus.select("doc_id", "lang", language_of(model, "text").alias("p")).select("doc_id", "lang", "p.*").toPandas()
    got.columns = ["doc_id", "lang", "predicted", "score"]
    odd = got[got.doc_id.isin([200, 201, 202, 203])]
    assert set(odd.predicted) == {"und"} and set(odd.score) == {0.0}
    rest = got[~got.doc_id.isin(odd.doc_id)]
    assert (rest.lang == rest.predicted).mean() > 0.97 and rest.score.between(0, 1).all()
    assert fit_languages(corpus.limit(0)) is None
    assert {r[0] for r in corpus.limit(3).select(language_of(None, "text")["lang"]).collect()} == {"und"}


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """Smallest connected number by brute force over all pairs within three bits."""
    label = list(range(len(prints)))
    for i, j in itertools.combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 3 and label[i] != label[j]:
            low, high = sorted((label[i], label[j]))
            label = [low if x == high else x for x in label]
    return label


def test_near_duplicates(spark, corpus):
    got = near_duplicates(corpus, new_run_dir(spark, "test")).join(corpus.select("doc_id", "text").distinct(), "doc_id").toPandas()
    assert len(got) == corpus.count()
    got = got.sort_values("doc_id").reset_index(drop=True)
    prints = [int(p) % (1 << 64) for p in got["print"]]
    assert prints == [brute_fingerprint(t) if len(t or "") < 10_000 else p for t, p in zip(got.text, prints)]
    assert got.component.tolist() == [got.doc_id[i] for i in components(prints)]
    assert near_duplicates(corpus.limit(0), new_run_dir(spark, "test")).count() == 0


@pytest.mark.parametrize("limit", [8192, 4])
def test_no_close_fingerprints_are_missed(spark, limit):
    rng = random.Random(limit)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(240):
        prints.append(rng.choice(prints) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))))
    df = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "print long")
    folder = new_run_dir(spark, "test")
    links = fingerprint_links(df, folder, limit=limit)
    label = {r["node"] % (1 << 64): r["component"] for r in smallest_reachable(links, folder).collect()}
    want = components(prints)
    for i, j in itertools.combinations(range(len(prints)), 2):
        assert (want[i] == want[j]) == (label.get(prints[i], prints[i]) == label.get(prints[j], prints[j]))
    assert len(chain(np.array([0, 1, 3, 7, 15], dtype=np.uint64), 1)[0]) == 4


def test_benchmark_passages(spark, monkeypatch):
    rng = random.Random(3)
    items = [(1, prose(rng, "en", 30)), (2, "Short, Item"), (3, None), (4, ""), (10, prose(rng, "de", 12)), (11, "again " * 25),
             (12, "again " * 14 + "once"), (13, "Short, Item")]
    items += [items[0], (14, " ".join(items[0][1].split()[5:25]))]
    texts = [items[0][1], "x " + " ".join(items[0][1].split()[3:16]).upper() + " y", "a short item. short item", None, "", "nothing here",
             " ".join(items[4][1].split()[:9]), items[4][1] + " " + items[4][1], "again " * 70 + "once " + "again " * 9, "again " * 12,
             "very " * 100_000 + items[4][1]] + [prose(rng, "en", 40) for _ in range(20)]
    docs = documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    docs = docs.union(docs.where("doc_id < 9"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    fold = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or ""))
    want = {}
    for d, text in enumerate(texts):
        words, hit, longest, ids = fold(text), set(), {}, set()
        for item, w in ((i, fold(t)) for i, t in items):
            n = min(10, len(w))
            for i, j in itertools.product(range(len(w) - n + 1) if n else [], range(len(words))):
                if words[j:j + n] == w[i:i + n]:
                    size = next((k for k in range(n, len(w) - i) if words[j + k:j + k + 1] != [w[i + k]]), len(w) - i)
                    hit |= set(range(j, j + size))
                    longest[j] = max(longest.get(j, 0), size)
                    ids.add(item)
        want[d] = len(words), len(hit), ids, {j: n for j, n in longest.items() if longest.get(j - 1) != n + 1}
    for block_bytes in (1 << 20, 100):
        monkeypatch.setattr("trayline.llm.decontaminate.BLOCK_BYTES", block_bytes)
        found = docs.select("doc_id", "text", word_count("text").alias("n"), benchmark_matches(benchmark, "text").alias("m"))
        rows = found.select("doc_id", "n", "m.*", covered_words("m.matches").alias("hit")).collect()
        assert len(rows) == len(texts) + 9
        for r in rows:
            n, hit, ids, longest = want[r["doc_id"]]
            assert (r["n"], r["hit"], set(r["items"])) == (n, hit, ids)
            words, by_id = fold(texts[r["doc_id"]]), dict(items)
            for m in r["matches"]:
                assert words[m["start"]:m["start"] + m["length"]] == fold(by_id[m["item_id"]])[m["item_start"]:m["item_start"] + m["length"]]
            if block_bytes > 100:
                assert {m["start"]: m["length"] for m in r["matches"]} == longest
    assert docs.limit(0).select(benchmark_matches(benchmark, "text")).count() == 0
    assert {len(r[0]) for r in docs.select(benchmark_matches(benchmark.limit(0), "text")["items"]).collect()} == {0}


def test_repetitive_texts_need_little_memory():
    known = BenchmarkText([b"again " * 1000])
    tracemalloc.start()
    matches, places = known.search(np.array([0] * 40_000 + [-1]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert matches[:, 3].max() == 1000 and len(places) == 39_991 and known.holders(places).tolist() == [0]
    assert peak < 100 << 20


def test_mix(spark, corpus):
    assert target_sizes([100, 10, 10, 200], [3, 1, 2, 3], 1.5, 2) == [200, 20, 20, 240]
    rng = random.Random(4)
    for _ in range(1000):
        sizes = np.array(rng.sample(range(60), rng.randint(1, 10)))
        counts = np.array([rng.randint(1, 4) for _ in sizes])
        budget = rng.randint(0, int((sizes * counts).sum()))
        taken = fit_budget(sizes, counts, budget)
        reachable = {0}
        for s, n in zip(sizes.tolist(), counts.tolist()):
            reachable = {r + k * s for r in reachable for k in range(n + 1)}
        assert (taken >= 0).all() and (taken <= counts).all()
        assert (sizes * taken).sum() == max(r for r in reachable if r <= budget)
        near = fit_budget(sizes, counts, budget, exact_words=50)
        assert (near <= counts).all() and 0 <= budget - (sizes * near).sum() <= sizes.max()
    got = mix(corpus, new_run_dir(spark, "test")).toPandas().sort_values(["doc_id", "taken"])
    again = mix(corpus.repartition(5), new_run_dir(spark, "test")).toPandas().sort_values(["doc_id", "taken"])
    assert got.taken.tolist() == again.taken.tolist() and (got.taken <= 2 * got["size"]).all() and len(got) == corpus.count()
    mixed = mixed_documents(corpus, new_run_dir(spark, "test"))
    assert mixed.columns == corpus.columns
    assert sum(len((r["text"] or "").split()) for r in mixed.select("text").collect()) == got.taken.sum()
    assert mix(corpus.limit(0), new_run_dir(spark, "test")).count() == 0


def test_packed_rows_restore_every_document(spark):
    rng, ranks = random.Random(5), Q.token_ranks()
    texts = ["", None, "a  b\n\n c\t", " x", "naïve  Ünïcode 漢字   end \u001c z", "it's 42!!", "word " * 900] + [
        "".join(rng.choice("ab 1.\n\t'é ") for _ in range(rng.randint(1, 200))) for _ in range(60)]
    rows = pack(documents(spark, [(i, t, None, None) for i, t in enumerate(texts)]), ranks, row_tokens=64).collect()
    back = {}
    for r in rows:
        assert len(r["token_ids"]) == 128 and r["position_resets"] == r["cu_seqlens"][:-1] and r["cu_seqlens"][-1] == r["n_tokens"]
        for doc, at, ids in zip(r["doc_ids"], r["doc_offsets"], segments(r["token_ids"], r["cu_seqlens"])):
            back.setdefault(doc, {})[at] = ids
    encode = _encoding(ranks).encode_ordinary
    assert {d: [int(i) for at in sorted(p) for i in p[at]] for d, p in back.items()} == {
        i: encode(t) + [50256] for i, t in enumerate(texts) if t is not None}
    assert Tokenizer(ranks, "<u2").ids("").size == 0


def test_token_counts_match_greedy_segmentation():
    rng = random.Random(6)
    for _ in range(150):
        pieces = ["".join(rng.choice("ab" + WORD_START if k == 0 else "abcé") for k in range(rng.randint(1, 6))) for _ in range(rng.randint(0, 12))]
        counter = PieceCounter(pieces)
        for _ in range(20):
            word, at, n = "".join(rng.choice("abcéz") for _ in range(rng.randint(0, 14))), 0, 0
            text = WORD_START + word
            while at < len(text):
                end = next((e for e in range(len(text), at, -1) if text[at:e] in pieces), None)
                n += 1 if end else len(text[at].encode())
                at = end or at + 1
            assert counter[word] == n


def test_toxicity(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        toxic = i % 4 == 0
        rows.append((i, prose(rng, "en", 30) + (" blockhead " if toxic else " ") + prose(rng, "en", 9), int(toxic)))
    labelled = spark.createDataFrame(rows + [(900, None, 0), (901, "", None)], "doc_id long, text string, toxic int")
    model = fit_toxicity(labelled, new_run_dir(spark, "test"))
    docs = documents(spark, [(1, "you blockheads of the old bridge", None, None), (2, "the old bridge", None, None), (3, None, None, None), (4, "", None, None)])
    got = {r["doc_id"]: r["t"] for r in docs.select("doc_id", toxicity_of(model, "text").alias("t")).collect()}
    assert got[1]["score"] > 0.9 and len(got[1]["evidence"]) == 3 and all(e % 4 == 0 for e in got[1]["evidence"])
    assert all(got[i]["score"] < 0.2 and not got[i]["evidence"] for i in (2, 3, 4))
    probe = {0: 1, 1: 2}
    if len(model.vocabulary) > 1:
        terms, w = model.index.weigh(probe)
        dense = np.zeros(len(model.index.ids))
        for t, x in zip(terms, w):
            at = slice(model.index.starts[t, 0], model.index.starts[t, -1])
            dense[model.index.rows[at]] += x * model.index.weights[at]
        assert np.allclose(model.index.nearest(probe, 10)[1], np.sort(dense)[::-1][:10])
    empty = fit_toxicity(labelled.limit(0), new_run_dir(spark, "test"))
    assert docs.select(toxicity_of(empty, "text")["score"]).first()[0] == 0.0


def test_quality(spark):
    rng = random.Random(8)
    bad = lambda: " ".join(w + "%%%" for w in prose(rng, "en", 80).split())    # made-up junk
    rows = [(i, prose(rng, "en", 100) + (bad() if i % 3 == 0 else "") + prose(rng, "en", 60), int(i % 3 != 0)) for i in range(300)]
    df = spark.createDataFrame(rows + [(900, None, 1), (901, "", None)], "doc_id long, text string, quality int")
    model = fit_quality(df.where("doc_id % 2 = 0"))
    got = df.withColumn("score", quality_of(model, "text")).toPandas()
    held = got[(got.doc_id % 2 == 1) & (got.doc_id < 900)]
    assert ((held.score >= 0.5) == held.quality).mean() > 0.95 and got.score.between(0, 1).all()
    assert df.select(quality_of(fit_quality(df.limit(0)), "text")).first()[0] == pytest.approx(0.5)

    # Texts of many blocks score as if all passages were weighed at once, and passages keep their size and features.
    junk = bad().encode()[:PASSAGE_BYTES]
    clean = (prose(rng, "en", 500).encode()[:PASSAGE_BYTES - 1] + b" ") * 7000
    texts = [clean[:1200], clean[:2_000_000] + junk + clean[2_000_000:], None, b"", junk, clean]
    text, features = (np.concatenate(part) for part in zip(*passages(texts)))
    sizes = np.bincount(text)
    assert sizes.tolist() == [3, 7001, 1, 1, 1, 7000]
    alone = np.concatenate([f for _, f in passages([clean[:PASSAGE_BYTES] + junk + clean[:PASSAGE_BYTES]])])
    assert np.array_equal(features[3 + 5000], alone[1])
    logit = _forward(model.weights, (features - model.mean) / model.scale, sizes)["logit"]
    assert np.allclose(model.score(texts), 1 / (1 + np.exp(-logit)), atol=1e-4)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(1500, 12)).astype(np.float32)
    vectors[700:760] = vectors[700]                                            # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2020, [0.0] * 12), (2040, [None] + [1.0] * 11), (2060, [float("nan")] * 12), (2080, [float("inf")] * 12)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest(df, F.col("vec_id") % 20 == 0, new_run_dir(spark, "test"), k=5).toPandas()
    assert set(got.query_id) == set(range(0, 1500, 20))
    exact, found = vectors.astype(float), 0
    for query, hits in got.sort_values("rank").groupby("query_id"):
        score = exact @ exact[query]
        score[query] = -np.inf
        best = np.lexsort((np.arange(1500), -np.round(score, 9)))[:5]
        found += len(set(best) & set(hits.vec_id))
        assert hits["rank"].tolist() == [1, 2, 3, 4, 5] and np.allclose(hits.score, score[hits.vec_id])
    assert found / (75 * 5) >= 0.9
    assert nearest(df.limit(0), F.lit(True), new_run_dir(spark, "test")).count() == 0


def test_repeated_ids_count_once_and_every_length_is_searched(spark):
    rng = np.random.default_rng(13)
    rows = [(i, rng.normal(size=6 if i < 100 else 4).tolist(), "x", "y") for i in range(130)]
    df = spark.createDataFrame(rows + rows[:60] + rows, "vec_id long, embedding array<double>, leaf string, query_id string")
    got = nearest(df, F.col("vec_id") % 20 == 0, new_run_dir(spark, "test"), recall=1.0).toPandas()
    assert len(got) == 7 * 20 and not got.duplicated(["query_id", "vec_id"]).any()
    vectors = {i: np.array(v) for i, v, *_ in rows}
    for query, hits in got.sort_values("rank").groupby("query_id"):
        score = {i: v @ vectors[query] for i, v in vectors.items() if i != query and len(v) == len(vectors[query])}
        assert hits.vec_id.tolist() == sorted(score, key=lambda i: -score[i])[:20]


def test_queries_in_small_leaves_get_all_neighbours(spark):
    rng = np.random.default_rng(12)
    crowd, spread = np.tile(np.eye(8)[0] * 9, (1500, 1)), rng.normal(size=(300, 8)) * 0.1 + rng.normal(size=(60, 8)).repeat(5, 0) * 3
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.concatenate([crowd, spread]))], "vec_id long, embedding array<double>")
    asked = F.expr("vec_id < 1500 AND vec_id % 10 = 0 OR vec_id BETWEEN 1500 AND 1504")
    got = nearest(df, asked, new_run_dir(spark, "test")).groupBy("query_id").count().toPandas()
    assert len(got) == 155 and set(got["count"]) == {20}
    got = nearest(df.where("vec_id >= 1788"), F.lit(True), new_run_dir(spark, "test")).groupBy("query_id").count().toPandas()
    assert len(got) == 12 and set(got["count"]) == {11}


def test_secrets(spark):
    rng = random.Random(10)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))   # made-up credentials
    rows = [(i, f'{prose(rng, "en", 9)} token = "{key()}" then bridgestonemorninglight{rng.choice(["river", "stone"])}', None, "src/app") for i in range(60)]
    docs = documents(spark, rows + [(90, None, None, None), (91, "", None, None), (92, "no finding", None, None)])
    judged = candidates(docs.where("doc_id % 2 = 0")).withColumn("label", F.col("candidate").rlike("^[0-9a-f]{40}$").cast("int"))
    got = scan_secrets(docs, judged, new_run_dir(spark, "test")).toPandas()
    assert len(got) == 120 and (got.is_secret == (got.length == 40)).all()
    assert scan_secrets(docs.limit(0), judged.limit(0), new_run_dir(spark, "test")).count() == 0


def test_repeated_secrets_are_found_at_every_place(spark):
    key = "0123456789abcdef" * 2                                               # made-up credential
    texts = [f"é checksum {key}, longer {key}ff\n𝄞 token = {key} {key}", f"{key}", f"{'word ' * 30}{key}"]
    got = candidates(documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])).collect()
    want = [(i, m.group(), m.start() + 1, t[max(0, m.start() - 60):m.start()])
            for i, t in enumerate(texts) for m in re.finditer("[A-Za-z0-9+/_-]{16,}", t)]
    assert len(want) == 6 and sorted((r["doc_id"], r["candidate"], r["position"], r["before"]) for r in got) == sorted(want)
