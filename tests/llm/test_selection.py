"""URL judgements, importance resampling and ranked search against brute force.  All texts and URLs are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from campaignlens.llm import importance, lexical_search, url_filter
from campaignlens.llm.impact_grid import ImpactGrid
from campaignlens.llm.span_crc import crc32_of_spans

_draw = random.Random(11)
WORDS = ["".join(_draw.choices("abcdeéß7", k=_draw.randint(1, 6))) for _ in range(150)]
DOCS = "doc_id long, text string, rank int, score string, item string, n long, w int"  # with names the operators use inside


def prose(words: int) -> str:
    return " ".join(_draw.choices(WORDS, weights=range(1, 151), k=words)).title()


COPY = prose(80)
TEXTS = [None, "", " \n.,", "One", "two  WORDS", "x" * 3000 + " " + "y" * 700 + "-z", prose(40_000), *[COPY] * 70, *(prose(_draw.randint(1, 120)) for _ in range(300))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, "s", "i", 1, 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def items(spark):
    rows = [(0, COPY[:200], "a"), (1, prose(30), "a"), (2, None, None), (3, "...", "a"), (4, "nowhere-to-be-found", "a"), (None, "one TWO", "a"), (6, WORDS[-1] * 2 + " " + WORDS[-1], "a")]
    return spark.createDataFrame(rows, "item_id long, text string, doc_id string")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))


def test_checksums_of_spans_equal_zlib():
    data = np.random.default_rng(3).integers(0, 256, 70_000, np.uint8)
    starts = np.array([0, 0, 5, 5, 9, 100, 30, 69_999, 1, 512] + [_draw.randrange(60_000) for _ in range(500)])
    sizes = np.array([1, 70_000, 256, 257, 255, 512, 513, 1, 69_000, 1024] + [_draw.randint(1, 900) for _ in range(500)])
    raw = data.tobytes()
    assert crc32_of_spans(data, starts, starts + sizes).tolist() == [zlib.crc32(raw[s : s + n]) for s, n in zip(starts, sizes)]
    short = np.minimum(sizes, 40)
    assert crc32_of_spans(data, starts, starts + short).tolist() == [zlib.crc32(raw[s : s + n]) for s, n in zip(starts, short)]


def test_resampling_equals_its_definition(spark, docs, items):
    def buckets(text):
        words = words_of(text)
        runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return [zlib.crc32(r.encode()) % 10_000 for r in runs]

    s, t = Counter(b for text in TEXTS for b in buckets(text)), Counter(b for r in items.collect() for b in buckets(r["text"]))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    want, drawable = {}, []
    for i, text in enumerate(TEXTS):
        found = buckets(text)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        want[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
        if len(words_of(text)) >= 20:
            drawable.append((-want[i][2], i))
    for rank, (_, i) in enumerate(sorted(drawable)[: 5 * len(drawable) // 100], 1):
        want[i][3] = rank
    got = importance.resampled(docs, items).collect()
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in got} == want
    assert len(got) == len(TEXTS) and sum(v[3] is not None for v in want.values()) > 5


def test_resampling_of_odd_tables(spark, docs, items):
    assert importance.resampled(docs.limit(0), items).count() == 0
    assert importance.resampled(docs, items.limit(0)).where("weight is null").count() == 0
    twice = spark.createDataFrame([(None, COPY), (None, COPY), (3, COPY), (3, COPY)], "doc_id long, text string")
    ranks = [r["rank"] for r in importance.resampled(twice, items, per_cent=100).collect()]
    assert sorted(ranks) == [1, 2, 3, 4]


def _ranking(item: str | None) -> list[tuple[int, int]]:
    held = [Counter(words_of(t)) for t in TEXTS]
    n_docs, n_words = sum(map(bool, held)), sum(c.total() for c in held)
    df = Counter(w for c in held for w in c)
    scored = []
    for i, c in enumerate(held):
        m = 100 - 50 + (50 * c.total() * n_docs) // n_words
        score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * ((1_000_000_000 * c[w]) // (1000 * c[w] + 20 * m)) for w in {*words_of(item)} if c[w])
        scored.append((-score, i))
    return [(i, -s) for s, i in sorted(scored)[:50] if s < 0]


@pytest.mark.parametrize("item_bytes", [lexical_search.ITEM_BYTES, 150])
def test_search_equals_scoring_every_document(docs, items, item_bytes):
    got = {}
    for r in lexical_search.ranked_documents(docs, items, item_bytes=item_bytes).orderBy("rank").collect():
        got.setdefault(r["item_id"], []).append((r["rank"], r["doc_id"], r["score"]))
    want = {r["item_id"]: [(n, *hit) for n, hit in enumerate(_ranking(r["text"]), 1)] for r in items.collect()}
    assert got == {item: hits for item, hits in want.items() if hits}
    # The longest text holds every word; then come the first of the many equal copies.
    assert [doc_id for _, doc_id, _ in got[0]] == [6, *range(7, 56)]


def test_blocks_do_not_change_the_search(docs, items, monkeypatch):
    found = lambda: sorted(map(tuple, lexical_search.ranked_documents(docs.coalesce(1), items).collect()), key=str)
    whole = found()
    hold = lexical_search._blocks
    monkeypatch.setattr(lexical_search, "_blocks", lambda batches: hold(b.slice(at, 37) for b in batches for at in range(0, len(b), 37)))
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 37)
    assert found() == whole


def test_search_of_odd_tables(docs, items):
    assert lexical_search.ranked_documents(docs.limit(0), items).count() == 0
    assert lexical_search.ranked_documents(docs, items.limit(0)).count() == 0
    assert lexical_search.ranked_documents(docs.where("doc_id < 3"), items).count() == 0


def test_grid_finds_the_best_columns():
    draw = np.random.default_rng(4)
    for n_rows, n_columns in ((1, 1), (1, 40), (30, 1), (13, 700), (300, 20)):
        table = draw.integers(0, 9, (n_rows, n_columns)) * (draw.random((n_rows, n_columns)) < 0.3)
        rows, columns = np.nonzero(table)
        grid = ImpactGrid(rows, columns, table[rows, columns], n_rows, n_columns)
        asked = np.unique(draw.integers(0, n_rows, 6))
        weights = draw.integers(0, 5, len(asked))
        total = weights @ table[asked]
        edge = max(1, np.sort(total)[-10:][0])
        found, scores = grid.best(asked, weights, 10)
        assert dict(zip(found.tolist(), scores.tolist())) == {c: int(total[c]) for c in np.flatnonzero(total >= edge).tolist()}


RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def test_url_parts_and_longest_rule(spark):
    cases = [
        ("http://WWW.Example.com/en/1?x=://y", "www.example.com", "/en/1", "www.example.com/en/"),
        ("https://a.example.com/en/", "a.example.com", "/en/", "example.com/en/"),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/"),
        ("https://example.com#top", "example.com", "", None),
        ("https://b.net/es", "b.net", "/es", None),
        ("ftp://b.net/es/x#://", "b.net", "/es/x", "net/es/"),
        ("b.com/en/", "", "", None), ("", "", "", None), (None, "", "", None), ("://É.COM/", "É.com", "/", "com/"),
        ("http://com/" + "a/" * 40_000, "com", "/" + "a/" * 40_000, "com/"),
    ]
    pages = spark.createDataFrame([(i, url, "h", "r", 1.0) for i, (url, *_) in enumerate(cases)], "page_id long, url string, host string, rule string, prediction double")
    got = {r["page_id"]: r for r in url_filter.judged(pages, RULES).collect()}
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"]) for i in range(len(cases))] == [tuple(c[1:]) for c in cases]
    assert all(r["verdict"] == RULES[r["rule"]] for r in got.values() if r["rule"]) and {r["verdict"] for r in got.values()} <= {"allow", "block"}


def test_trees_judge_urls_that_no_rule_covers(spark):
    """Hosts with a rule teach what blocked URLs look like; hosts without one follow."""
    clean = lambda host: f"https://{host}.org/" + "/".join(_draw.choices(["news", "about", "guide", "garden"], k=_draw.randint(1, 3)))
    spam = lambda host: f"http://{host}.org/{_draw.getrandbits(60)}?" + "&".join(f"{c}={_draw.getrandbits(30):x}" for c in "abcd"[: _draw.randint(2, 4)])
    urls = [(make(host), bad) for host in ("good", "bad", "new") for make, bad in ((clean, 0), (spam, 1)) for _ in range(150) if (host, bad) not in (("good", 1), ("bad", 0))]
    pages = spark.createDataFrame([(i, url) for i, (url, _) in enumerate(urls)], "page_id long, url string")
    got = url_filter.judged(pages, {"good.org/": "allow", "bad.org/": "block"}).where("rule is null").collect()
    right = [r["verdict"] == ("block" if urls[r["page_id"]][1] else "allow") for r in got]
    assert len(right) == 300 and sum(right) > 285


def test_urls_without_training_rows(spark):
    pages = spark.createDataFrame([(1, "https://a.org/x"), (1, None)], "page_id long, url string")
    assert [r["verdict"] for r in url_filter.judged(pages, RULES).collect()] == ["allow"] * 2
    assert [r["verdict"] for r in url_filter.judged(pages, {}).collect()] == ["allow"] * 2
    assert url_filter.judged(pages.limit(0), RULES).count() == 0
    one_kind = spark.createDataFrame([(1, "https://a.com/x"), (2, "https://b.org/")], "page_id long, url string")
    assert {r["verdict"] for r in url_filter.judged(one_kind, RULES).collect()} == {"allow"}
