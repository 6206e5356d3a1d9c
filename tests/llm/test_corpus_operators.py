"""Corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import embedding_dedup, mixing, packing, revisits, sections, simhash, substring_dedup, topk, toxicity
from tessera.llm.components import connected_components
from tessera.llm.tokens import load_tokenizer, tokenizer_path

DOCS = "doc_id long, text string, lang string, source string, doc string, id int"


def _documents(spark, texts):
    """Documents with column names that operators might use themselves."""
    return spark.createDataFrame([(i, t, None if i == 1 else "en", "big" if i % 3 else None, "x", 5) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, edited copies, shared passages, and odd ones."""
    r = random.Random(3)
    word = lambda: r.choice("river stone lamp green quick paper under cloud seven table".split()) + r.choice("abcdefgh")
    passage = " ".join(word() for _ in range(45))
    out = [None, "", "   ", "one", "two words", "Ünï çødé 漢字   x", "same same " * 400]
    for i in range(60):
        lines = [" ".join(word() for _ in range(r.randint(1, 40))) for _ in range(r.randint(1, 6))]
        if i % 4 == 0:
            lines[0] += " " + passage + " " + word()
        out.append("\n".join(lines))
        if i % 5 == 0:
            out += [out[-1], out[-1].replace("river", "rivers", 1), out[-1][:-1]]
    return out


def _roots(n, links):
    root = list(range(n))
    while True:
        before = root[:]
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root


def test_components_of_a_long_path_a_star_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(50, i) for i in range(51, 90)] + [(95, 95), (97, None)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 50 for i in range(51, 90)}


def test_simhash_groups_equal_all_pairs_within_two_bits(spark, texts):
    def brute(text):
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    bits = [brute(t) for t in texts]
    roots = _roots(len(bits), [(a, b) for a in range(len(bits)) for b in range(a) if (bits[a] ^ bits[b]).bit_count() <= 2])
    rows = {r.doc_id: r for r in simhash.near_duplicates(_documents(spark, texts)).collect()}
    assert [(rows[i].fingerprint, rows[i].component_id) for i in range(len(texts))] == [(f"{b:016x}", root) for b, root in zip(bits, roots)]
    assert simhash.keep_first_of_each_group(_documents(spark, texts)).count() == len(set(roots))


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 4])
def test_every_close_fingerprint_pair_meets_at_a_home_anchor(max_bits):
    r = np.random.default_rng(max_bits)
    a = r.integers(0, 2**64, 300, dtype=np.uint64)
    b = a.copy()
    for i in range(300):
        for bit in r.choice(64, r.integers(0, max_bits + 1), replace=False):
            b[i] ^= np.uint64(1) << np.uint64(bit)
    home, reach = simhash.anchors(a, max_bits)[0], simhash.anchors(b, max_bits)[1]
    assert all(set(h) & set(g) for h, g in zip(home.tolist(), reach.tolist()))


@pytest.mark.parametrize("crowded", [3_000, 1])
def test_passage_dedup_equals_remembering_every_window(spark, texts, monkeypatch, crowded):
    monkeypatch.setattr(substring_dedup, "CROWDED_RUNS", crowded)
    monkeypatch.setattr(substring_dedup, "SAMPLED", 1)
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = set()
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            gone |= set(range(start, start + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = (len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode())
    rows = substring_dedup.remove_repeated_passages(_documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in rows} == expected


def test_different_surroundings_of_one_passage_are_spread(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "CROWDED_RUNS", 50)
    monkeypatch.setattr(substring_dedup, "SAMPLED", 1)
    passage = " ".join(f"common{i}" for i in range(12))
    texts = [" ".join(f"before{n}x{i}" for i in range(15)) + f" {passage} " + " ".join(f"after{n}x{i}" for i in range(15)) for n in range(300)]
    crowded = substring_dedup.crowded_anchors(spark.createDataFrame(list(enumerate(texts)), "doc long, text string"))
    hashes = substring_dedup._WordHashes()
    largest = lambda *known: np.unique(np.concatenate([substring_dedup.runs_of(hashes.of(t), *known)[0] for t in texts]), return_counts=True)[1].max()
    assert largest() > 50 and largest(crowded) == 1


def test_packing_keeps_every_id_once_without_gaps(spark, texts):
    tokenizer, ids, filled = Tokenizer.from_file(tokenizer_path()), {}, defaultdict(list)
    for i, text in enumerate(texts):
        ids[i] = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    rows = packing.pack_documents(_documents(spark, texts)).collect()
    pieces = defaultdict(list)
    for r in rows:
        piece = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert len(piece) == r.length and zlib.crc32(piece.tobytes()) == r.ids_crc32 and r.doc_tokens == len(ids[r.doc_id])
        filled[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.length))
    for spans, total in [*((pieces[i], len(ids[i])) for i in ids), *((s, None) for s in filled.values())]:
        at = 0
        for start, length in sorted(spans):
            assert start == at
            at += length
        assert at == total or total is None and at <= packing.WINDOW


def test_packing_many_rests_of_one_length_wastes_little():
    histogram = np.zeros(packing.WINDOW + 1, np.int64)
    histogram[[700, 3, 1024]] = 1_000_000, 10, 7
    plan = packing.plan_windows(histogram)
    windows = sum(p.repeats * p.windows for p in plan)
    assert sum(p.repeats * len(p.slots) for p in plan) == histogram.sum()
    assert (histogram * np.arange(1025)).sum() > 0.97 * windows * packing.WINDOW


def test_section_tokens_add_up_to_the_whole_text(spark, texts):
    rows = sections.section_tokens(_documents(spark, texts)).groupBy("doc_id").agg(F.sum("n_tokens").alias("n"), F.sum("n_chars").alias("c")).collect()
    known = load_tokenizer(tokenizer_path())
    assert {r.doc_id: (r.n, r.c) for r in rows} == {i: (len(known.encode(t)), len(t or "")) for i, t in enumerate(texts)}


def test_a_token_across_a_boundary_follows_the_rule():
    spans, ends = np.array([2, 5, 1]), np.array([3, 3, 8])
    assert [sections.attribute(spans, ends, rule).tolist() for rule in sections.RULES] == [[2, 0, 1], [1, 0, 2], [1, 0, 2]]


def test_near_vectors_are_linked_by_exact_cosine(spark):
    r = np.random.default_rng(1)
    centres = r.normal(size=(12, 16))
    vectors = [(c + r.normal(size=16) * 0.08).tolist() for c in centres for _ in range(9)] + [centres[0].tolist()] * 3
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 5]
    df = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")
    v = np.array(vectors, np.float32).astype(float)
    near = (v @ v.T) / np.linalg.norm(v, axis=1) / np.linalg.norm(v, axis=1)[:, None] >= 0.9
    roots = _roots(len(v), np.argwhere(near).tolist()) + list(range(len(v), len(v) + len(odd)))
    rows = {x.vec_id: x for x in embedding_dedup.near_duplicate_vectors(df).collect()}
    assert [rows[i].component_id for i in range(len(rows))] == roots
    assert [rows[i].n_links for i in range(len(rows))] == [*(near.sum(axis=1) - 1), *[0] * len(odd)]


def test_a_large_bucket_is_dealt_to_calls_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 10)
    monkeypatch.setattr(embedding_dedup, "CALL_ROWS", 500)
    coded = spark.range(600).selectExpr("array(1.0D) vector", "id first", "1L copies", "array(7L, 8L) codes")
    sizes = [row["count"] for row in embedding_dedup.deal_buckets(coded, 2).groupBy("call").count().collect()]
    assert sum(sizes) == 600 * 60 * 2 and max(sizes) < 3 * 500


def test_top_k_equals_scoring_every_pair(spark):
    r = np.random.default_rng(2)
    vectors = np.round(r.normal(size=(400, 8)) * 2) / 64
    df = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), (1000, None), (1100, [None] * 8)], "vec_id long, embedding array<double>")
    whole = np.floor(vectors * 1024).astype(int)
    expected = []
    for q in range(0, 400, 100):
        scores = sorted((-int(whole[q] @ whole[i]), i) for i in range(400) if i != q)[:10]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    rows = topk.top_inner_products(df.where("vec_id % 100 = 0"), df).collect()
    assert sorted(map(tuple, rows)) == expected


def test_toxicity_learns_a_pair_of_harmless_words(spark):
    r = random.Random(5)
    filler = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(12) for j in range(12)]
    rows = []
    for i in range(1500):
        a, b = r.random() < 0.5, r.random() < 0.5
        rows.append((i, " ".join(r.choices(filler, k=12) + ["foolish"] * a + ["islanders"] * b), int(a and b)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(df.drop("toxic"), df.where("doc_id < 1000").select("doc_id", "toxic"))
    scores = toxicity.score_toxicity(df, model).join(df, "doc_id").where("doc_id >= 1000").collect()
    assert np.mean([(s.score >= 0.5) == s.toxic for s in scores]) > 0.98
    empty = toxicity.fit_toxicity(df.drop("toxic"), df.select("doc_id", "toxic").limit(0))
    assert {round(x.score, 3) for x in toxicity.score_toxicity(df.limit(3), empty).collect()} == {0.5}


def test_toxicity_learns_a_pair_of_rare_words_that_are_neutral_alone(spark):
    r = random.Random(5)
    other = lambda: " ".join(f"{r.choice('bcdfgklmnprstvz')}{r.choice('aeiou')}{r.choice('bcdfgklmnprstvz')}{r.choice('aeiou')}" for _ in range(12))
    # Made up: "jerk" is always toxic; "quux" and "wyvern" only together, so each is toxic as often as any word.
    rows = [(f"jerk {other()}", 1) for _ in range(190)] + [(f"quux {other()} wyvern", 1) for _ in range(8)]
    rows += [(f"{w} {other()}", 0) for w in ("quux", "wyvern") for _ in range(70)] + [(other(), 0) for _ in range(1600)]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows)], "doc_id long, toxic int")
    new = [f"wyvern {other()} quux", f"jerk {other()}", f"quux {other()}", f"wyvern {other()}", other()]
    scores = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(new)), "doc_id long, text string"), toxicity.fit_toxicity(docs, labels))
    assert [s >= toxicity.TOXIC_FROM for _, s in sorted(scores.collect())] == [True, True, False, False, False]


def test_mixing_reaches_its_targets(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "if(id % 3 = 0, 'b', 'a') source", "if(id % 5 = 0, null, 'en') lang", "if(id % 7 = 0, 'see https://x.example now ok', 'four words are here') text")
    plan = mixing.sampling_plan(docs).toPandas()
    assert len(plan) == 4000
    for name in mixing.DIMENSIONS:
        key = plan[name].fillna("none")
        had, got = (w.groupby(key).sum() / w.sum() for w in (plan.tokens.astype(float), plan.tokens * plan.probability))
        want = had**mixing.FLATTEN / (had**mixing.FLATTEN).sum()
        assert (abs(got - want) < 0.02).all()
    assert abs((plan.tokens * plan.sampled).sum() / plan.tokens.sum() - mixing.BUDGET) < 0.05


def test_mixing_shares_out_what_small_sources_lack(spark):
    """500 sources of a few tokens are taken whole; the rest still meet one total."""
    cells = spark.range(2000).selectExpr(
        "if(id < 500, concat('small', id), concat('big', id % 3)) source", "concat('l', id % 4) lang", "if(id % 7 = 0, null, 't') topic", "if(id < 500, 10L, 60L) tokens"
    ).groupBy("source", "lang", "topic").agg(F.sum("tokens").alias("tokens"))
    fitted = mixing.rake(cells, {name: mixing.flattened_targets(cells, name) for name in mixing.DIMENSIONS}).toPandas()
    assert fitted.deviation.max() <= mixing.TOLERANCE and fitted.probability.between(0, 1).all()
    kept = fitted.tokens * fitted.probability
    assert abs(kept.sum() / fitted.tokens.sum() - mixing.BUDGET) < 0.01
    small = fitted.source.str.startswith("small")
    assert kept[small].sum() > 0.98 * fitted.tokens[small].sum()
    big = kept[~small].groupby(fitted.source).sum()
    assert big.max() / big.min() < 1.03


def test_attainable_targets(spark):
    cells = spark.createDataFrame([("a", 10), ("b", 100), (None, 1000), ("d", 0), ("e", 50)], "source string, tokens long")
    target = spark.createDataFrame([("a", 0.4), ("b", 0.2), (None, 0.2), ("d", 0.1), ("gone", 0.1)], "source string, share double")
    found = {r.value: r.want for r in mixing.attainable_tokens(cells, target, "source", 500).collect()}
    assert found == pytest.approx({"a": 10, "b": 100, None: 390, "d": 0})
    assert {r.value: r.want for r in mixing.attainable_tokens(cells, target, "source", 10**6).collect()} == {"a": 10, "b": 100, None: 1000, "d": 0}


def test_revisits_resolve_to_the_latest_earlier_response(spark):
    t = lambda hours: dt.datetime(2024, 5, 1) + dt.timedelta(hours=hours)
    captures = [
        ("a", "response", "http://www.Shop.example/x/?utm_source=n", t(0), {"ETag": '"1"', "Content-Type": "text/html", "Age": "3"}),
        ("b", "response", "https://shop.example/x", t(5), {"etag": '"2"', "Content-Type": "text/html"}),
        ("c", "revisit", "https://shop.example/x#top", t(4), {"ETag": 'W/"1"', "Content-Type": "none", "Date": "now"}),
        ("d", "revisit", "https://shop.example/x", t(80), {"ETag": '"2"'}),
        ("e", "revisit", "https://shop.example/x", t(81), {"ETag": '"3"'}),
        ("f", "revisit", "https://other.example/", t(9), None),
        ("g", "revisit", None, None, None),
        ("h", "revisit", "https://shop.example/x", t(0), {}),
    ]
    df = spark.createDataFrame(captures, "record_id string, kind string, url string, captured_at timestamp, headers map<string,string>")
    rows = {r.record_id: r for r in revisits.resolve_revisits(df).collect()}
    assert {k: (r.status, r.response_id) for k, r in rows.items()} == {"c": ("resolved", "a"), "d": ("resolved", "b"), "e": ("changed", None), "f": ("missing", None), "g": ("missing", None), "h": ("missing", None)}
    assert rows["c"].headers == {"etag": 'W/"1"', "content-type": "text/html", "age": "3", "date": "now"}
