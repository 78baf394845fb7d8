"""Every stage of the corpus pipeline on odd rows: repeated and missing ids, equal rows, clashing columns, no rows."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, _language string, lang_score string, row_hash int"


def _prose(seed: int, words: int = 60) -> str:
    """Invented prose, different for every seed."""
    return " ".join(f"word{seed}x{k}" for k in range(words)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    texts = [(1, _prose(1)), (1, _prose(2)), (2, _prose(2) + " more"), (None, _prose(3)), (None, _prose(3)), (None, _prose(4)),
             (5, _prose(5)), (5, _prose(5)), (6, None), (7, ""), (8, _prose(8))]
    return spark.createDataFrame([(i, t, "en", "s", 1, "x", "y", 3) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    passage = " ".join(_prose(8).split()[10:40])
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (5, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def _run(spark, name, docs, tables) -> list[tuple]:
    got = dict(corpus_pipeline.STAGES)[name](spark, docs, tables)
    assert got.columns[:len(docs.columns)] == docs.columns
    rows = got.collect()
    assert all(tuple(r)[3:8] == ("s", 1, "x", "y", 3) for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=repr)


def test_known_languages_stay(spark, docs, tables):
    assert len(_run(spark, "languages", docs, tables)) == 9


def test_one_of_similar_rows_stays(spark, docs, tables):
    want = [(1, _prose(1)), (1, _prose(2)), (None, _prose(3)), (None, _prose(4)), (5, _prose(5)), (6, None), (7, ""), (8, _prose(8))]
    assert _run(spark, "near_duplicates", docs, tables) == sorted(want, key=repr)


def test_only_rows_with_benchmark_passages_go(spark, docs, tables):
    moved = docs.unionByName(docs.where("doc_id = 8").selectExpr("1L AS doc_id", *docs.columns[1:]))
    assert _run(spark, "benchmark_leaks", moved, tables) == sorted(((r.doc_id, r.text) for r in docs.collect() if r.doc_id != 8), key=repr)


@pytest.mark.parametrize("name", ["mixing", "shards"])
def test_later_stages_add_no_rows(spark, docs, tables, name):
    got = _run(spark, name, docs, tables)
    assert set(got) <= {(r.doc_id, r.text) for r in docs.collect()} and (name == "mixing" or len(got) == docs.count())


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_no_documents(spark, docs, tables, name):
    assert _run(spark, name, docs.limit(0), tables) == []
