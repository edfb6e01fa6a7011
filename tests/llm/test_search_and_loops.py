"""Ranked search and loops against plain Python versions, on small made-up tables."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from logtally.llm import periodic_runs, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def _ranking(docs, queries, k):
    counts = {i: Counter(_terms(t)) for i, t in docs}
    documents = sum(1 for c in counts.values() if c)
    everything = sum(sum(c.values()) for c in counts.values())
    out = set()
    for item, text in queries:
        scores = []
        for i, count in counts.items():
            m, score = 50 + 50 * sum(count.values()) * documents // max(everything, 1), 0
            for term in set(_terms(text)) & count.keys():
                df = sum(1 for c in counts.values() if term in c)
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
                score += weight * (10**9 * count[term] // (1000 * count[term] + 20 * m))
            if score > 0:
                scores.append((-score, i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize(("tile", "chars", "limit"), [(64, 8_000_000, 1 << 52), (2, 60, 1 << 33)])
def test_search(spark, monkeypatch, tile, chars, limit):
    """All tile sizes give the ranking by plain integers, ties and odd texts included."""
    monkeypatch.setattr(ranked_search, "TILE_QUERIES", tile)
    monkeypatch.setattr(ranked_search, "TILE_DOCUMENTS", 4 * tile)
    monkeypatch.setattr(ranked_search, "QUERY_CHARS", chars)
    monkeypatch.setattr(ranked_search, "SUM_LIMIT", limit)
    rng = random.Random(1)
    words = ["Ab", "ab", "x1", "é", "É", "no", "yes", "long", "rare", "z"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(150)]
    docs = [*enumerate([*texts, None, "", "-- !", "ab," * 5000, "ab_AB"]), (-5, texts[3])]
    queries = [(1, "AB ab é!"), (2, "rare; z"), (3, None), (4, "unknown"), (5, "x1 no yes long"),
               (None, "z"), (7, "")]
    table = spark.createDataFrame([(i, t, "r") for i, t in docs], "doc_id long, text string, rank string")
    asked = spark.createDataFrame([*queries, queries[0]], "item_id int, text string")
    got = [tuple(r) for r in ranked_search.search(table.repartition(5), asked, 20).collect()]
    assert len(got) == len(set(got)) and set(got) == _ranking(docs, queries, 20)
    assert ranked_search.search(table, asked.limit(0)).count() == 0
    assert ranked_search.search(table.limit(0), asked).columns == ["item_id", "rank", "doc_id", "score"]
    assert ranked_search.search(table.limit(0), asked).count() == 0


def _runs(words):
    """All runs by trying each period, shortest first."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            begin = at
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            start, length = begin - period, at - begin + period
            if length >= max(6, 4 * period) and not any(
                    s <= start and start + length <= s + n for s, n, _ in found):
                found.append((start, length, period))
            at += 1
    return sorted(found)


def _looping_texts():
    rng = random.Random(2)
    texts = [None, "", " \t", "a", "a a a a a", "a a a a a a", "ab " * 3000, "a b a b\na b a b c",
             "é ñ " * 5, "a b b " * 4 + "a b"]
    for _ in range(300):
        words = []
        while len(words) < rng.choice([8, 40, 200]):
            part = rng.choices("abc", k=rng.randint(1, 9))
            words += part * rng.choice([1, 1, 3, 4, 7]) + part[:rng.randint(0, len(part))]
        texts.append(" ".join(words))
    return texts


def test_loops(spark):
    texts = _looping_texts()
    docs = spark.createDataFrame([(i, t, []) for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs array<int>")
    got = {r["doc_id"]: r for r in periodic_runs.collapsed_loops(docs).collect()}
    report = {r["doc_id"]: r for r in periodic_runs.loop_report(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        want = _runs(words)
        assert [tuple(r) for r in got[i]["runs"]] == want, text
        gone = {w for s, n, q in want for w in range(s + q, s + n)}
        assert got[i]["collapsed"] == " ".join(w for n, w in enumerate(words) if n not in gone)
        top = min(want, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        assert (report[i]["start"], report[i]["length"], report[i]["period"]) == top
        assert report[i]["n_runs"] == len(want)
        assert report[i]["exponent_milli"] == (1000 * top[1] // top[2] if want else None)
    assert periodic_runs.loop_report(docs.limit(0)).count() == 0
