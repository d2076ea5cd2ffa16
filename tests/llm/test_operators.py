"""Corpus operators against brute force and round trips, on small made-up rows."""

from __future__ import annotations

import html
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.llm import main_text, neighbours, packing, perplexity, phrases, repeated_bytes, repeated_windows, sharding, simhash, warc

SCHEMA = "doc_id bigint, text string, lang string, N_REMOVED string, block int"


@pytest.fixture(scope="module")
def texts():
    """Texts with shared passages, exact copies, one near copy, long and empty ones; made up for the test."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    passages = [[word() for _ in range(60)] for _ in range(3)]
    out = []
    for i in range(120):
        words = [word() for _ in range(rng.choice((0, 3, 40, 120)))]
        if i % 3 == 0:
            at = rng.randint(0, len(words))
            cut = rng.randint(0, 20)
            words[at:at] = rng.choice(passages)[cut : cut + rng.randint(20, 60)]
        out.append(" ".join(words))
    return out + [out[6], out[6], out[9] + " end", " \t\n", "x" * 3000, "ab " * 2000, None]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "old", i) for i, t in enumerate(texts)] + [(None, texts[6], None, None, None), (3, texts[3], "en", "old", 3), (3, texts[3], "en", "old", 3)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def _rows(docs):
    return [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]


@pytest.mark.parametrize("window,period", [(12, 7), (35, 21)])
def test_repeated_windows(docs, window, period):
    want, seen = Counter(), Counter()
    rows = [(i, t.split()) for i, t in _rows(docs)]
    for _, w in rows:
        seen.update(tuple(w[k : k + window]) for k in range(len(w) - window + 1))
    for i, w in rows:
        gone = {j for k in range(len(w) - window + 1) if seen[tuple(w[k : k + window])] > 1 for j in range(k, k + window)}
        want[i, len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()] += 1
    got = repeated_windows.remove_repeated_windows(docs, window=window, period=period, block_bytes=9000)
    assert Counter((r["doc_id"], r["n_words"], r["n_removed"], r["kept_text"]) for r in got.collect()) == want
    assert "block" in got.columns


@pytest.mark.parametrize("crowd", [1, 512])
def test_repeated_bytes(docs, crowd):
    size, first, want = 24, {}, Counter()
    rows = [(1 << 62 if i is None else i, t) for i, t in _rows(docs)]
    for i, t in sorted(rows):
        for k in range(len(t) - size + 1):
            first.setdefault(t[k : k + size], i)
    for i, t in rows:
        gone = {j for k in range(len(t) - size + 1) if first[t[k : k + size]] < i for j in range(k, k + size)}
        want[None if i == 1 << 62 else i, len(t), len(gone), bytes(x for j, x in enumerate(t) if j not in gone)] += 1
    got = repeated_bytes.remove_repeated_bytes(docs, length=size, anchor=9, crowd=crowd, block_bytes=9000)
    assert Counter((r["doc_id"], r["n_bytes"], r["n_removed"], bytes(r["kept_bytes"])) for r in got.collect()) == want


def test_near_duplicates(spark):
    """Close fingerprints at every split of four bits over the three segments are found."""
    rng, errors = np.random.default_rng(3), simhash._errors()
    a = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    b = a.copy()
    for i in range(len(b)):
        for bit in rng.choice(64, 4, replace=False):
            b[i] ^= np.uint64(1) << np.uint64(bit)
    keys = [defaultdict(set), defaultdict(set)]
    for found, prints in zip(keys, (a, b)):
        for key, owner in zip(*simhash.fingerprint_keys(prints, errors)):
            found[owner].add(key)
    assert all(keys[0][i] & keys[1][i] for i in range(len(a)))


def test_near_duplicate_groups(docs):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: int(r["fingerprint"], 16) for i, r in got.items()}
    top = {i: i for i in prints if i is not None}
    for _ in top:
        new = {i: min([top[j] for j in top if (prints[i] ^ prints[j]).bit_count() <= 4]) for i in top}
        if new == top:
            break
        top = new
    assert {i: got[i]["component_id"] for i in top} == top
    assert got[None]["component_id"] == got[6]["component_id"] and got[126]["fingerprint"] == "0" * 16


def test_benchmark_overlap(spark, docs, texts):
    items = [(1, " ".join(texts[0].split()[5:30])), (2, "Ab ab"), (3, None), (4, ""), (None, "x"), (12, texts[0])]
    words = lambda t: phrases_words(t)
    windows = defaultdict(set)
    for i, t in items:
        w = words(t)
        for k in range(max(1, len(w) - 9) if w and i is not None else 0):
            windows[tuple(w[k : k + 10])].add(str(i))
    want = Counter()
    for i, t in _rows(docs):
        w, hit, found = words(t.decode()), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[tuple(w[k : k + size])]
        want[i, len(w), len(hit), tuple(sorted(found))] += 1
    got = phrases.benchmark_overlap(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in got.collect()) == want


def phrases_words(text):
    import re

    low = "".join(c.lower() if c < "\x80" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "a z b"), (2, "a z z z b"), (3, "b a")], "doc_id bigint, text string")
    windows, _ = phrases.phrase_windows(spark.createDataFrame([(1, "a b")], "item_id bigint, text string"), 10)
    index = phrases.posting_index(docs, windows)
    ids = index.where("term IS NULL").select("doc", "id")
    assert {r["id"] for r in phrases.proximity_matches(index, windows, 2).join(ids, "doc").collect()} == {1, 3}


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    special = docs.sparkSession.createDataFrame([(900, "It's<|endoftext|>İ’, «Ça», don't!?", None, None, None)], SCHEMA)
    rows = packing.pack_documents(docs.union(special), path, size=64, open_windows=4).collect()
    sequences, found = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        found[r["doc_id"], r["start"]].append(np.frombuffer(r["tokens"], "<u4"))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0
    for i, text in [*_rows(docs), (900, special.first()["text"].encode())]:
        want, at = [*tokenizer.encode(text.decode(), add_special_tokens=False).ids, 1], 0
        while at < len(want):
            piece = next(p for p in found[i, at] if want[at : at + len(p)] == p.tolist())
            at += len(piece)


def test_archives_survive_pages_that_play_records(spark, tmp_path):
    """Made-up pages that contain record starts, one of them a whole record."""
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
    pages = [(1, "http://a/ b", "<p>x</p>"), (2, None, f"<p>{fake}</p>"), (3, "u", fake), (4, "u", "WARC/1.1\r\n" * 5), (5, "u", None), (6, "u", ""), (7, "u", "<p>x</p>"), (8, "u", "é\r\n\r\n")]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1)
    warc.write_archives(frame, f"{tmp_path}/w", "2026-01-01T00:00:00Z")
    got = {int(r["record_id"].split(":")[-1][:-1]): r for r in warc.read_archives(spark, f"{tmp_path}/w").collect()}
    assert sorted(got) == list(range(1, 9))
    for i, _, text in pages:
        again = i in (1, 5)
        assert got[i]["record_type"] == ("revisit" if again else "response")
        assert got[i]["payload"] == (None if again else (text or "").encode())
        assert got[i]["payload_bytes"] == len((text or "").encode())


def test_shards(docs):
    rows = sharding.shard_documents(docs, shards=4).collect()
    slots, load = defaultdict(list), Counter()
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        load[r["shard"]] += r["size"]
    assert len(rows) == docs.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(load.values()) - min(load.values()) <= max(r["size"] for r in rows)


def test_equal_texts_share_a_shard_beside_a_hot_one(spark):
    """Made-up texts: 3,000 pairs of equal ones, and one that holds a third of all rows."""
    texts = [f"text {i // 2} of a pair" for i in range(6000)] + ["the hot text of all"] * 3000
    rows = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shards=4, ranges_per_shard=16).collect()
    found, load, slots = defaultdict(set), Counter(), defaultdict(list)
    for r in rows:
        assert (r["size"], r["text_crc32"]) == (len(texts[r["doc_id"]]) + 1, zlib.crc32(texts[r["doc_id"]].encode()))
        found[texts[r["doc_id"]]].add(r["shard"])
        load[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == len(texts) and len(found.pop("the hot text of all")) == 4
    assert {len(s) for s in found.values()} == {1}
    assert max(load.values()) < 1.1 * min(load.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_main_text(spark):
    """Made-up pages: the second has parts that no training page has."""
    page = lambda body: f"<html><head><title>t</title></head><body><nav><a href=x>menu</a></nav>{body}<footer>foot</footer></body></html>"
    known = [(i, page(f"<div class=ad>buy {i}</div><article><h1>Title {i}</h1><p>Some longer text of page {i}, with words.</p></article>")) for i in range(30)]
    new = page("<aside>side</aside><main><p>One&amp;two<br>three <i>four</i></p><div class='comments'><p>I disagree with all of this.</p></div><p>Five</main><script>if (a<b) x('<p>no</p>')</script>")
    frame = spark.createDataFrame([*known, (99, new), (100, None), (101, "")], "page_id bigint, html string")
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(frame, main_text.train(frame)).collect()}
    assert got[3] == "Title 3\nSome longer text of page 3, with words."
    assert got[99] == html.unescape("One&amp;two three four\nFive") and got[100] == got[101] == ""


@pytest.mark.parametrize("tag", ["<svg/>", '<svg width="1" />', "<button>", "<select>", "<template>", "<svg>"])
def test_text_after_an_unclosed_element_stays(tag):
    page = main_text.read_page(f"<article><p>one {tag} two</p><p>three</p><button>no</button></article>")
    assert [t for t in page.texts if t] == ["one two", "three"]


def test_article_parts_with_unlucky_names_stay():
    """Made-up page: names that hold a word for side parts, but mean something else, beside real side parts."""
    source = """<body><div class="site-header">logo</div><article><h1>A title</h1><section id="related-work"><p>What others did before us.</p></section>
        <div class="social-history"><p>How people lived in those days.</p></div><div class="related-posts"><p>Read this next, it is good.</p></div></article>
        <ul class="comment-list"><li>I liked this article very much.</li></ul></body>"""
    counts = Counter()
    main_text.count_page(main_text.read_page(source), counts)
    want = "A title\nWhat others did before us.\nHow people lived in those days."
    assert main_text.Model(counts).text(source) == want
    assert main_text.Model({}).text(source) == want


def test_pages_without_named_parts_give_text(spark):
    pages = spark.createDataFrame([(1, "<p>A paragraph of plain text, long enough to read.</p><p><a href=x>Home</a></p>")], "page_id long, html string")
    assert main_text.extract_main_text(pages, main_text.train(pages)).first()["text"] == "A paragraph of plain text, long enough to read."


def test_nearest(spark):
    rng = np.random.default_rng(1)
    points = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(1500, 12)).astype(np.float32))]
    points += [(2000 + i, points[0][1]) for i in range(30)] + [(3000, None), (3001, [0.0] * 12), (3002, [float("nan")] * 12), (3003, [None] * 12), (3004, [1.0])]
    frame = spark.createDataFrame(points, "vec_id bigint, embedding array<float>")
    got = defaultdict(list)
    for r in neighbours.nearest(frame, F.col("vec_id") % 50 == 0, shard_size=500).collect():
        got[r["query_id"]].append((r["rank"], r["vec_id"]))
    real = {i: np.array(v, np.float64) for i, v in points if i < 3000}
    hits = 0
    for i in [i for i in real if i % 50 == 0]:
        want = sorted((j for j in real if j != i), key=lambda j: (np.linalg.norm(real[j] - real[i]), j))[:10]
        hits += len(set(want) & {j for _, j in got[i]})
        assert [r for r, _ in sorted(got[i])] == list(range(1, 11))
    assert hits >= 0.9 * 10 * len(got) and [j for _, j in sorted(got[0])] == list(range(2000, 2010))


def test_perplexity_does_not_depend_on_the_texts_beside(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(["a", "bc", "def", "ghij"], k=rng.randint(0, 9))), "en" if i % 3 else None) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    trusted, toxic = docs.where("doc_id < 90").select("doc_id"), docs.where("doc_id >= 90").select("doc_id")
    one, other = (sorted(map(repr, perplexity.score_documents(docs, trusted, toxic=toxic, block_bytes=size).collect())) for size in (400, 1 << 20))
    assert one == other and len(one) == 120


def test_perplexity_tells_held_out_junk(spark):
    rng = random.Random(2)
    good = lambda: " ".join("".join(rng.choice(("ta", "ri", "mo", "sel")) for _ in range(rng.randint(1, 4))) for _ in range(50))
    rows = [(i, "en", good()) for i in range(200)] + [(300, "en", good().upper()), (301, "en", "tamo " * 50), (302, "xx", "?!"), (303, None, None), (None, "en", good())]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    got = {r["doc_id"]: r["keep"] for r in perplexity.score_documents(docs, docs.where("doc_id < 100").select("doc_id")).collect()}
    assert not got[300] and not got[301] and got[302] and got[303]
    assert sum(got[i] for i in range(100, 200)) >= 85


def test_words_of_common_pairs_in_an_uncommon_order_are_junk(spark):
    rng = random.Random(4)
    text = lambda words: " ".join(rng.choices(words, k=50))
    docs = [(i, "en", text(("abc", "dbe", "fbg"))) for i in range(200)] + [(i, "en", text(("abe", "dbg", "fbc"))) for i in range(200, 220)]
    docs = spark.createDataFrame(docs, "doc_id bigint, lang string, text string")
    got = {r["doc_id"]: r["keep"] for r in perplexity.score_documents(docs, docs.where("doc_id < 100").select("doc_id")).collect()}
    assert not any(got[i] for i in range(200, 220)) and sum(got[i] for i in range(100, 200)) >= 85


def test_insults_in_well_formed_text_are_dropped(spark, tmp_path):
    # Texts and insults are made up for the test.
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(("ta", "ri", "mo", "sel")) for _ in range(rng.randint(1, 4)))
    clean = [" ".join(word() for _ in range(50)) for _ in range(400)]
    foul = [" ".join([word() for _ in range(50)] + rng.choices(("Molori!", "tasorim,", "selimta"), k=3)) for _ in range(100)]
    docs = [(i, "en", t) for i, t in enumerate(clean + foul)]
    spark.createDataFrame(docs, "doc_id bigint, lang string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i >= 400)) for i in range(500) if i % 2]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r["doc_id"]: r["keep"] for r in perplexity.quality_by_perplexity(spark, str(tmp_path)).collect()}
    assert not any(got[i] for i in range(400, 500, 2))  # none of these is labelled
    assert sum(got[i] for i in range(0, 400, 2)) >= 180


def test_empty_tables(spark, docs, tmp_path):
    none = docs.where("false")
    assert repeated_windows.remove_repeated_windows(none).count() == repeated_bytes.remove_repeated_bytes(none).count() == 0
    assert simhash.near_duplicates(none).count() == sharding.shard_documents(none).count() == 0
    assert phrases.benchmark_overlap(none, docs.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert perplexity.score_documents(none, none.select("doc_id")).count() == 0
    assert packing.pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
    assert neighbours.nearest(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), F.lit(True)).count() == 0
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert main_text.extract_main_text(pages, main_text.train(pages)).count() == 0
    warc.write_archives(pages, f"{tmp_path}/w", "2026-01-01T00:00:00Z")
    assert warc.read_archives(spark, f"{tmp_path}/w").count() == 0
