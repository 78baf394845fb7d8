"""Duplicate removal against brute-force versions, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tarmac.llm.exact_dedup import CuckooFilter, delete, entries, exact_copies, insert, new_index, text_digest
from tarmac.llm.jaccard_join import LEADER_ROUNDS, near_duplicates
from tarmac.llm.suffix_dedup import remove_repeats

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def _texts(seed: int) -> list[str | None]:
    """Prose of random words with copies, edited copies, shared passages and odd texts."""
    rng = random.Random(seed)
    draw = lambda n: " ".join(rng.choice("aeiou") + str(rng.randrange(300)) for _ in range(n))
    texts = [draw(rng.choice([3, 8, 40, 150])) for _ in range(25)]
    shared, near = draw(60), draw(90)
    for i in range(12):
        words = near.split()
        words[rng.randrange(90)] = f"edit{i}"
        texts += [" ".join(words), f"{draw(20)} {shared} {draw(5)}"]
    return texts + texts[:4] + [None, "", " \t\n", "One two", "one  TWO", "é" * 130, "x" * 250, "ab" * 150]


def _shingles(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in _WORD.findall(text or "")]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicates_equal_all_pairs(spark, scratch_dir):
    texts = _texts(1)
    sets = [_shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and 100 * len(x & y) >= 80 * len(x | y):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = near_duplicates(_table(spark, list(enumerate(texts))), scratch_dir).collect()
    assert sorted(map(tuple, got)) == [(i, len(s), group[i]) for i, s in enumerate(sets)]


def test_near_duplicates_of_nothing(spark, scratch_dir):
    assert near_duplicates(_table(spark, []), scratch_dir).collect() == []


def test_repeated_passages_equal_brute_force(spark, scratch_dir):
    texts, seen, want = _texts(2), set(), []
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - 99):
            piece = data[at:at + 100]
            if piece in seen:
                gone.update(range(at, at + 100))
            seen.add(piece)
        spans = sum(1 for b in gone if b - 1 not in gone)
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        want.append((i, len(data), len(gone), spans, hashlib.sha256(kept).hexdigest()))
    got = remove_repeats(_table(spark, list(enumerate(texts))), scratch_dir).collect()
    assert sorted(map(tuple, got)) == want
    assert sum(w[2] for w in want) > 1000


def test_repeated_passages_of_nothing(spark, scratch_dir):
    assert remove_repeats(_table(spark, []), scratch_dir).collect() == []


def test_exact_copies_keep_the_smallest_id(spark, scratch_dir):
    rows = [(5, "a  b"), (2, "a\tb"), (9, "a b"), (None, "a b"), (3, None), (1, ""), (4, "c"), (4, "c")]
    _table(spark, rows).write.parquet(f"{scratch_dir}/documents.parquet")
    got = exact_copies(spark, scratch_dir).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in got} == {
        (5, 2, 4), (2, 2, 4), (9, 2, 4), (None, 2, 4), (3, 1, 2), (1, 1, 2), (4, 4, 2)}
    assert sorted(r.doc_id for r in got if r.kept) == [1, 2, 4]
    assert {r.text_sha256 for r in got if r.doc_id == 9} == {hashlib.sha256(b"a b").hexdigest()}


def test_index_forgets_deleted_digests(spark):
    rows = _table(spark, [(i, f"text {i}") for i in range(200)]).select(
        "doc_id", "doc_id", text_digest(F.col("text")).alias("digest")).toDF("doc_id", "row", "digest")
    index = delete(insert(new_index(spark), rows, 3), rows.where("doc_id < 50"), 3)
    again = rows.selectExpr("doc_id + 1000 AS doc_id", "row", "digest")
    kept = {r.keep_id for r in entries(insert(index, again, 3)).collect()}
    assert kept == {*range(50, 200), *range(1000, 1050)}


@pytest.mark.parametrize("seed", range(3))
def test_cuckoo_filter_has_no_false_misses(seed):
    rng = random.Random(seed)
    keys = [rng.getrandbits(64) for _ in range(3000)]
    held = CuckooFilter(len(keys))
    assert all(held.add(k) for k in keys)
    for k in keys[:1000]:
        held.remove(k)
    assert all(k in CuckooFilter(0, held.to_bytes()) for k in keys[1000:])
    assert sum(k in held for k in keys[:1000]) < 20


def test_a_shared_passage_does_not_pair_all_texts(spark, scratch_dir):
    # Invented texts: n different ones with one line in common, and n reworked copies of another.
    line = " ".join(f"shared{k}" for k in range(25))
    compared = {}
    for n in (100, 200):
        texts = [f"{line} " + " ".join(f"t{i}w{k}" for k in range(80)) for i in range(n)]
        texts += [" ".join(f"new{i}" if k == i % 120 else f"w{k}" for k in range(120)) for i in range(n)]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(5)
        got = {r.doc_id: r.component_id for r in near_duplicates(docs, f"{scratch_dir}/{n}").collect()}
        assert got == {i: min(i, n) for i in range(2 * n)}
        compared[n] = sum(spark.read.parquet(f"{scratch_dir}/{n}/{name}-pairs").count()
                          for name in (*(f"leader-{k}" for k in range(LEADER_ROUNDS)), "other"))
    assert compared[200] <= 2.2 * compared[100] <= 2.2 * 300
