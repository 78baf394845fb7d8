"""Line-first cleaning: counts against a plain version, rules on invented lines."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from tarmac.llm.line_cleaning import clean_lines, cleaned_documents, failed_rule

PROSE = ("The early train was late again, so we walked along the river and talked about the summer. "
         "Nobody minded the rain.")


def plain_counts(text: str | None) -> tuple:
    """The measures of a text, found by the simplest means."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_counts_equal_plain_ones(spark, odd_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    got = cleaned_documents(spark, odd_dir).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in got} == {k: plain_counts(t) for k, t in texts.items()}


def test_counts_of_random_texts(spark):
    draw = np.random.default_rng(2)
    pieces = ["a", "b", "é", "#x", " ", " ", " ", "\n", "\t", "\x0b", "\x85", "　", "a b a b a b a b a ", "|"]
    rows = [(i, "".join(draw.choice(pieces, draw.integers(0, 120)))) for i in range(300)]
    got = clean_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got] == \
        [plain_counts(t) for _, t in rows]


@pytest.mark.parametrize("line, rule", [
    ("Home | News | Sport | Contact", "navigation"),
    ("BUY!! NOW!! ONLY!! TODAY!! CHEAP!! WATCHES!!", "punctuation"),
    ("win$$$ big*** prizes&&& here###", "punctuation"),
    ("Our Team", "punctuation"),
    ("spam " * 40, "boilerplate"),
    ("Yes.", None),
    (PROSE, None),
])
def test_line_rules(line, rule):
    assert failed_rule(line, len(line.split()), len(set(line.split()))) == rule


def test_bad_lines_go_and_gutted_documents_too(spark):
    menu = "Home | News | Sport | Contact"
    rows = [(1, f"{menu}\n{PROSE}\n\nAll rights reserved.\n{PROSE}"), (2, f"{PROSE}\n" + "\n".join(
        f"Page {i} | Part {i} | Back | Next" for i in range(20))), (3, None), (4, ""), (5, "Too short."), (None, PROSE),
            (None, PROSE), (6, " \n" * 9)]
    got = clean_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert [(r.doc_id, r.kept) for r in got] == [(1, False), (2, False), (3, False), (4, False), (5, False),
                                                 (None, True), (None, True), (6, False)]
    assert got[0].text == f"{PROSE}\n" and got[0].n_failed_lines == 3 and got[0].n_dup_lines == 1
    assert clean_lines(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_a_very_long_line(spark):
    long = " ".join(f"word{i}" for i in range(400_000)) + "."
    got = clean_lines(spark.createDataFrame([(1, long)], "doc_id int, text string")).first()
    assert got.n_words == 400_000 and got.kept and got.text == long
