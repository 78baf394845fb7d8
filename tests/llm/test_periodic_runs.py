"""Periodic runs against comparing all words at all distances."""

from __future__ import annotations

import numpy as np

from tarmac.llm.periodic_runs import collapse_runs, find_runs
from tarmac.llm.words import mix


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run ``(start, end, period)``, by comparing at every distance."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(6, 4 * period) and end > at:
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted(((*span, period) for span, period in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_those_of_comparing_all_words():
    draw = np.random.default_rng(7)
    for _ in range(300):
        texts = []
        for _ in range(draw.integers(1, 4)):
            words: list[int] = []
            for _ in range(draw.integers(0, 4)):
                part = draw.integers(0, draw.choice([2, 3, 60]), draw.integers(1, draw.choice([3, 12, 60]))).tolist()
                words += (part * 6)[:int(len(part) * draw.uniform(1, 6))]
                if draw.random() < 0.3:  # runs within runs
                    words = (words * 5)[:int(len(words) * draw.uniform(1, 5))]
            texts.append(words[:600])
        first = np.cumsum([0, *map(len, texts)])
        hashes = mix(np.array(sum(texts, []), np.uint64) + np.uint64(1))
        want = [(s + f, e + f, p) for f, text in zip(first.tolist(), texts) for s, e, p in all_runs(text)]
        assert [tuple(r) for r in find_runs(hashes, first).tolist()] == want


def test_each_cycle_is_kept_once(spark):
    rows = [(1, "a  b\na b a b a b c"), (1, "a  b\na b a b a b c"), (2, None), (3, ""), (4, "no no no no no"),
            (None, "x " + "so it goes " * 4), (5, "A a A a A a a a")]
    got = collapse_runs(spark.createDataFrame(rows, "doc_id int, text string"))
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.text) for r in got.collect()]
    assert found == [(1, [(0, 8, 2)], "a b c"), (1, [(0, 8, 2)], "a b c"), (2, [], ""), (3, [], ""),
                     (4, [], "no no no no no"), (None, [(1, 12, 3)], "x so it goes"), (5, [], "A a A a A a a a")]


def test_very_long_texts(spark):
    cycle = " ".join(f"w{i * i % 9973}" for i in range(3000))
    rows = spark.createDataFrame([(1, f"start {' '.join([cycle] * 30)} end"), (2, "=" * 3_000_000), (3, "ha " * 200_000)],
                                 "doc_id int, text string")
    got = {r.doc_id: (len(r.runs), r.text) for r in collapse_runs(rows).collect()}
    assert got[1][1] == f"start {cycle} end" and got[2] == (0, "=" * 3_000_000) and got[3] == (1, "ha")


def test_no_texts(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id int, text string")).count() == 0
