"""Sharding, labelling, mixing, token files and the pipeline on small tables."""

from __future__ import annotations

import itertools
import os
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm import decontamination, language_id, mixing, personal_data, sharding, simple8b, token_files, toxicity
from tarmac.llm.tokens import CachedTokenizer


def test_a_new_shard_only_takes_records(spark):
    rows = spark.range(4000).selectExpr("nullif(id, 7) AS k", "'old' AS shard")
    got = sharding.assign_shards(rows, "k", [1.0, 1.0, 2.0], grown_column="grown").collect()
    assert all(r.grown in (r.shard, 3) for r in got)
    sizes = Counter(r.shard for r in got)
    assert sizes[2] == pytest.approx(2000, rel=0.1) and sizes[0] == pytest.approx(1000, rel=0.15)
    assert sum(r.grown == 3 for r in got) == pytest.approx(800, rel=0.15)


def test_slots_have_no_gaps(spark, odd_dir):
    slots: dict[int, list[int]] = {}
    for r in sharding.sharded_documents(spark, odd_dir).collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_languages_of_documents_not_learned_from(spark, small_dir):
    truth = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang")
    got = language_id.document_languages(spark, small_dir).where("held_out").join(truth, "doc_id").where(
        "lang IS NOT NULL AND lang_pred != 'und'").collect()
    assert len(got) > 20
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.9


def test_texts_without_letters_have_no_language(spark):
    rows = spark.createDataFrame([("12 + 3",), ("",), (None,)], "text string")
    got = language_id.identify(rows, {"x": np.array([97])}).collect()
    assert {(r.lang_pred, r.lang_score) for r in got} == {("und", 0.0)}


def test_each_text_is_identified_once_under_a_condition(spark):
    rows = spark.createDataFrame([("aha",), ("",)], "text string")
    known = language_id.identify(rows, {"x": np.array([97])}).where("lang_pred != 'und' and lang_score > 0")
    assert known._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert [r.text for r in known.collect()] == ["aha"]


def test_ngrams_of_long_texts_are_counted_in_little_memory():
    words = "ab éc, d " * 400_000
    tracemalloc.start()
    grams, counts = language_id.ngram_counts(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
    once = dict(zip(*map(np.ndarray.tolist, language_id.ngram_counts("ab éc, d "))))
    found = dict(zip(grams.tolist(), counts.tolist()))
    between = ord("d") << 42 | ord(" ") << 21 | ord("a")
    assert found == {gram: n * 400_000 for gram, n in once.items()} | {between: 399_999}


def test_toxic_texts_score_higher(spark):
    # Made-up insults among plain words.
    rows = [(i, f"the {'vile' if i % 4 == 0 else 'calm'} plane number{i} lands", int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (998, None, None), (999, "", None)], "doc_id long, text string, label int")
    weights = toxicity.train(docs.where("doc_id < 300"))
    scores = {r.doc_id: r.score for r in toxicity.score(docs.drop("label"), weights).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert 0 <= scores[998] == scores[999] < 0.5


def test_mixing_meets_the_targets(spark, scratch_dir):
    rows = [(i, "A fine day, and a long walk." if i % 2 else "$$$ !!! 555 ||| $$$ !!! 555") for i in range(3000)]
    docs = spark.createDataFrame([*rows, (5000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, "good" if i % 2 else "poor") for i in range(100)], "doc_id long, domain string")
    got = mixing.mix(docs, labels, {"good": 0.8, "poor": 0.2}, scratch_dir).where("taken AND doc_id < 5000").collect()
    good = sum(r.tokens for r in got if r.doc_id % 2)
    assert good / sum(r.tokens for r in got) == pytest.approx(0.8, abs=0.03)


def test_benchmark_passages_are_found_also_reworded(spark):
    passages = [" ".join(f"w{(i * 37 + k * k) % 500}" for k in range(24)) for i in range(30)]
    reworded = " ".join("other" if k % 8 == 3 else w for k, w in enumerate(passages[3].split()))
    clean = " ".join(f"c{k}" for k in range(300))
    docs = [(1, f"{clean} {passages[5]} {clean}"), (2, f"{clean} {reworded}"), (3, clean), (4, None), (5, "")]
    docs += [(100 + i, f"{clean} {i}") for i in range(60)]
    got = decontamination.benchmark_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([*enumerate(passages), (99, None)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 5), (2, 3)}


def test_frequent_and_short_benchmark_passages_are_found(spark):
    passage = " ".join(f"w{k}" for k in range(20))
    docs = [(i, f"some text {i} {passage if i % 5 == 0 else 'and'} more {'brief words' if i == 7 else ''}")
            for i in range(100)]
    got = decontamination.benchmark_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(1, passage), (2, "brief words")], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {*((i, 1) for i in range(0, 100, 5)), (7, 2)}


def test_reworded_passages_are_found_in_a_large_benchmark(spark):
    """One word in eight is replaced; at least nine passages of ten must be found, and no other text."""
    draw = np.random.default_rng(5)
    passages = [[f"w{k}" for k in draw.zipf(1.3, 30) % 5000] for _ in range(1000)]
    reworded = [["other" if k % 8 == 3 else w for k, w in enumerate(p)] for p in passages[:100]]
    around = [[f"w{k}" for k in draw.zipf(1.3, 40) % 5000] for _ in range(200)]
    texts = [" ".join(a + p) for a, p in zip(around, reworded)] + [" ".join(a) for a in around[100:]]
    got = decontamination.benchmark_leaks(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(passages)], "item_id long, text string")).collect()
    assert len({r.doc_id for r in got if r.doc_id == r.item_id}) >= 90
    assert not [r for r in got if r.doc_id >= 100]


def test_a_full_block_of_reworded_benchmark_passages_is_found(spark):
    draw = np.random.default_rng(5)
    passages = [[f"w{k}" for k in draw.integers(0, 5000, 24)] for _ in range(decontamination.BLOCK_ITEMS)]
    docs = [(i, " ".join("other" if k % 8 == 3 else w for p in passages[i:i + 10] for k, w in enumerate(p)))
            for i in range(0, len(passages), 10)]
    got = decontamination.benchmark_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(passages)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(i // 10 * 10, i) for i in range(len(passages))}


def test_long_benchmark_passages_are_found_reworded(spark):
    passages = [[f"w{i}x{k}" for k in range(600)] for i in range(3)]
    docs = [(i, " ".join("other" if k % 8 == 3 else w for k, w in enumerate(p))) for i, p in enumerate(passages)]
    got = decontamination.benchmark_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(passages)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(i, i) for i in range(3)}


def test_patterns_of_personal_data():
    # Invented addresses and numbers.
    text = "a.b@c.org 10.0.0.256 10.0.0.25 4111 1111 1111 1111 +1 (555) 010-9999 x@y"
    found = [(text[a:b], kind) for a, b, kind in personal_data.pattern_spans(text)]
    assert ("a.b@c.org", "email") in found and ("10.0.0.25", "ip") in found
    assert ("+1 (555) 010-9999", "phone") in found
    assert not any(t in ("10.0.0.256", "x@y") for t, _ in found)


@pytest.mark.parametrize("kind, text, found", [
    ("secret", "key='{0}' a_b : \"{0}\" é= '{0}'", 3),
    ("secret", "='{0}' -='{0}' a  ='{0}' a=  '{0}' a\n='{0}' a='{0}", 0),
    ("account", "{1}, 1234-5678 9012-3456,{1}", 3),
    ("account", "a{1} {1}a x1 {1}5678901 1234567890123", 0),
])
def test_seeds_of_personal_data(kind, text, found):
    # Invented keys and numbers.
    text = text.format("k3y0123456789abc", "12345678901234")
    assert len(dict(personal_data._SEEDS)[kind].findall(text)) == found


def test_addresses_start_with_a_whole_number():
    # Invented addresses.
    text = "1.2.3.4 a5.6.7.8 1234.5.6.7 1.2.3 9.8.7.6.5"
    assert [text[a:b] for a, b, _ in personal_data.pattern_spans(text)] == ["1.2.3.4", "5.6.7.8", "9.8.7.6"]


def test_personal_data_where_most_splits_have_none(spark):
    # Invented texts; only one has anything to learn from or to find.
    rows = [(i, "plain words") for i in range(6)] + [(6, None), (7, ""), (None, "write to a.b@c.org, password: x81b2c9d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(9, "doc_id")
    got = personal_data.find_personal_data(docs, personal_data.train(docs)).collect()
    assert {r.doc_id: r.n_email for r in got} == {**dict.fromkeys(range(8), 0), None: 1}
    assert all(r.spans == "" for r in got if r.doc_id is not None)


def test_rare_secrets_are_learned(spark):
    # Invented keys in a few of many texts.
    keys = {i: f"x{i * 7919:07d}Qb{i * 104729:09d}Zt" for i in range(0, 4000, 500)}
    docs = spark.createDataFrame([(i, f'api_key = "{keys[i]}"' if i in keys else f"gate {i % 90} at {i % 24}:15")
                                  for i in range(4000)], "doc_id long, text string")
    got = personal_data.find_personal_data(docs, personal_data.train(docs, max_texts=40)).where("spans != ''").collect()
    assert {r.doc_id for r in got} == keys.keys() and all(r.spans.startswith("secret:") for r in got)


@pytest.mark.parametrize("top", [2, 50_000, 2 ** 40, 2 ** 64 - 1])
def test_simple8b_round_trip(top):
    values = np.random.default_rng(3).integers(0, top, 5001, dtype=np.uint64, endpoint=True)
    words, starts = simple8b.encode(values)
    assert (simple8b.decode(words, starts, len(values)) == values).all()
    assert simple8b.encode(values[:0])[0].size == 0


def test_added_tokens_in_texts_keep_their_id(scratch_dir):
    from tokenizers import Tokenizer, models, pre_tokenizers, trainers

    plain = Tokenizer(models.BPE())
    plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    plain.train_from_iterator(["one text, and another text"], trainers.BpeTrainer(
        special_tokens=["<|endoftext|>"], initial_alphabet=pre_tokenizers.ByteLevel.alphabet(), show_progress=False))
    plain.save(f"{scratch_dir}/vocabulary.json")
    texts = ["one text", "a text<|endoftext|>another, text", "", "<|endoftext|>", "text|text <|end"]
    got = CachedTokenizer(f"{scratch_dir}/vocabulary.json").encode(texts)
    assert [ids.tolist() for ids in got] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary")
def test_pieces_are_encoded_once_and_give_the_ids_of_whole_texts():
    tokenizer = CachedTokenizer(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    spaced = [f"{a}  {b}, {a}" for a in "vwxyz" for b in "abcde"]
    # Made up: every order of white space, marks and letters that a cut could get wrong.
    odd = ["".join(x) for x in itertools.product(["a", "é", "д", "'s", "1", ".", "»", " ", "\n", "\t", "\u00a0", "\u3000"], repeat=4)]
    got = [ids.tolist() for ids in tokenizer.encode(spaced)]
    assert len(tokenizer.recent) == 5 + 1 + 5 + 1 + 5  # with a space before, or not
    got += [ids.tolist() for ids in tokenizer.encode(odd)]
    assert got == [x.ids for x in tokenizer.tokenizer.encode_batch(spaced + odd, add_special_tokens=False)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary")
def test_token_files_hold_the_ids_of_whole_texts(spark, odd_dir, scratch_dir):
    from tokenizers import Tokenizer

    vocabulary = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    files = token_files.write_token_files(docs, scratch_dir, vocabulary).collect()
    plain = Tokenizer.from_file(vocabulary)
    want = Counter((r.doc_id, *plain.encode(r.text or "", add_special_tokens=False).ids, 0) for r in docs.collect())
    got = [(doc_id, *ids.tolist()) for f in files for doc_id, ids in token_files.read_documents(f.file)]
    assert Counter(got) == want
    ids = [g[0] for g in got if g[0] is not None]
    assert ids == sorted(ids)


def test_pipeline_over_odd_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    got = corpus_pipeline.run(spark, odd_dir)
    assert got.columns == [*docs.columns, "shard"]
    assert 0 < got.count() < docs.count()
    assert got.where(F.col("shard").isNull() | ~F.col("shard").between(0, 39)).count() == 0
