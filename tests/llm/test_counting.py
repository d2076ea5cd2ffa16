"""Operators that count over a whole corpus, against brute force on small made-up rows."""

from __future__ import annotations

import itertools
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.llm import collocations, filter_audit, top_scores

SCHEMA = "doc_id bigint, text string, lang string, word string, n int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    """Short texts with repeated phrases, copies, empty and long ones; made up for the test."""
    rng = np.random.default_rng(7)
    word = lambda: str(rng.choice(["new", "York", "É", "city", "a", "the", "in", "state", "of#"]))
    texts = [" ".join(word() + str(rng.choice(["", "", "", ",", "\n", "\t"])) for _ in range(rng.integers(0, 160))) for _ in range(90)]
    texts += [None, "", "", " \t\n.", "LOUD WORDS", "new york " * 3000, " ".join(map(str, range(150))), " ".join(map(str, range(150)))]
    out = [(i, t, ["en", "de", None, ""][i % 4]) for i, t in enumerate(texts)]
    return out + [(3, texts[3], "de"), (3, texts[3], "de"), (None, texts[3], "en"), (5, texts[7], "de"), (200, texts[40], "en")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(4).cache()


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_collocations(docs, rows, block_bytes):
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            counts["und" if lang is None else lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    want = []
    for lang, c in counts.items():
        often = {p: a for p, a in c.items() if len(p) > 1 and a >= 12}
        inner = {p[i : i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a * 100 >= 80 * often[p[i : i + k]]}
        scored = []
        for p, a in often.items():
            if p not in inner:
                score, _, left, right = min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        n = sum(v for p, v in c.items() if len(p) == 1)
        want += [(lang, i + 1, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:25])]
    got = collocations.collocations(*collocations.frequent_phrases(docs, least=12, block_bytes=block_bytes), top=25)
    assert want and sorted(map(tuple, got.collect())) == sorted(want)


def _fails(text):
    words = re.findall("[^ \t-\r]+", text)
    checks = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), re.search("[#$%&*|]", text)]
    return {name for name, failed in zip("ABCD", checks) if failed}


def test_filter_audit(spark, docs, rows):
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 90, 3)] + [(3, 0, 1), (3, None, None)]
    good, toxic = ({r[0] for r in labels if r[k] == 1} for k in (1, 2))
    first = {}
    ids = lambda i: 1 << 62 if i is None else i
    for i, text, _ in rows:
        first[text or ""] = min(first.get(text or "", 1 << 62), ids(i))
    want, shares = Counter(), Counter()
    for i, text, lang in rows:
        failed = _fails(text or "") | ({"E"} if first[text or ""] < ids(i) else set())
        for order in map("".join, itertools.permutations("ABCDE")):
            for k, own in enumerate(order):
                earlier, key = failed & set(order[:k]), (lang or "", order, k + 1)
                removed = own in failed and not earlier
                values = [not earlier and own not in failed, removed, own in failed and bool(earlier), failed == {own}, removed and i in good, removed and i in toxic]
                for name, value in enumerate(values):
                    want[*key, name] += value
                shares[lang or "", own] += removed
    got = filter_audit.audit_filters(filter_audit.mask_counts(docs, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))).collect()
    assert len(got) == 3 * 600
    for r in got:
        key = (r["part"], r["filter_order"], r["step"])
        values = [r[c] for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")]
        assert values == [want[*key, name] for name in range(6)] and r["shapley"] == shares[r["part"], r["filter_order"][r["step"] - 1]]


def test_only_possible_copies_are_compared(spark):
    hashes = spark.range(4000).select(F.xxhash64("id").alias("text_hash"))
    twice = hashes.unionByName(hashes.where("text_hash % 10 = 0"))
    crowded = {r["word"]: r["crowded"] for r in filter_audit.crowded_cells(twice, 2048).collect()}
    word, bits = filter_audit._cells(F.col("text_hash"), 2048)
    rows = hashes.select("text_hash", word.alias("word"), bits.alias("bits")).collect()
    kept = {r["text_hash"] for r in rows if crowded.get(r["word"], 0) & r["bits"] == r["bits"]}
    copied = {r["text_hash"] for r in rows if r["text_hash"] % 10 == 0}
    assert copied <= kept and len(kept) < len(copied) + 100


def test_top_scores(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(size=6).round(2).tolist(), 1) for i in range(300)] + [(300 + i, [0.5] * 6, 1) for i in range(40)]
    vectors += [(400, None, 1), (401, [float("nan")] * 6, 1), (402, [None, 1.0], 1), (403, [9.0], 1), (404, [], 1), (None, [1.0] * 6, 1), (410, [1e9] * 6, 1), (8, vectors[8][1], 1)]
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v, _ in vectors if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    frame = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>, rank int")
    want = {}
    for q in whole:
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            want |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(scores[:5])}
    got = top_scores.top_scores(frame, F.col("vec_id") % 10 == 0, block=16, shard_rows=90, query_rows=20).collect()
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in got} == want


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert collocations.collocations(*collocations.frequent_phrases(docs)).isEmpty()
    assert filter_audit.audit_filters(filter_audit.mask_counts(docs, labels)).isEmpty()
    assert top_scores.top_scores(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), F.col("vec_id") % 50 == 0).isEmpty()
