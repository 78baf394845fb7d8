"""Raw files: line numbers across splits, lines added later, code files as CSV and in zip archives."""

from __future__ import annotations

import os
import zipfile

import pytest

from tarmac.sources import codes, flight_table
from tarmac.sources.lines import read_numbered_lines
from tarmac.sources.tables import EXTRACT_LINE_SCHEMA


@pytest.fixture()
def small_splits(spark):
    """Let Spark cut files into splits of a few hundred bytes."""
    names = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_line_numbers_across_splits(spark, scratch_dir, small_splits):
    # Made-up lines of all lengths, empty ones and ones with carriage returns included.
    files = {f"f{k}.csv": [f"{i}:" + "x" * (i * 7919 % (90 + k)) + "\r" * (i % 3 == 0) if i % 5 else "" for i in range(n)]
             for k, n in enumerate((1, 500, 37))}
    os.makedirs(f"{scratch_dir}/files")
    for name, lines in files.items():
        with open(f"{scratch_dir}/files/{name}", "w", newline="") as out:
            out.write("\n".join(lines) + "\n" * (name != "f2.csv"))
    got = read_numbered_lines(spark, f"{scratch_dir}/files")
    assert got.rdd.getNumPartitions() > 20
    assert sorted(map(tuple, got.collect())) == sorted(
        (name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1))


def test_parts_of_a_file_are_numbered_through(spark, scratch_dir, small_splits):
    lines = spark.range(1, 400, numPartitions=7).selectExpr("'a.csv' AS file_name", "repeat(id, 9) AS value")
    lines.write.partitionBy("file_name").text(f"{scratch_dir}/parts")
    got = read_numbered_lines(spark, f"{scratch_dir}/parts").collect()
    assert sorted(map(tuple, got)) == sorted(("a.csv", i, str(i) * 9) for i in range(1, 400))


def test_lines_added_to_a_loaded_file_are_loaded_once(spark, odd_dir, scratch_dir):
    lines = spark.read.schema(EXTRACT_LINE_SCHEMA).parquet(f"{odd_dir}/flight_csv_lines.parquet")
    table = f"{scratch_dir}/table"
    assert flight_table.read_flight_table(spark, table).collect() == []
    early = lines.where("line_no % 7 != 3 AND line_no < 40")
    first = {(r.file_name, r.line_no): r.flight_id for r in flight_table.load_extracts(spark, early, table).collect()}
    for part in (lines.where("line_no < 60"), lines, lines):
        loaded = flight_table.load_extracts(spark, part, table)
    whole = flight_table.load_extracts(spark, lines, f"{scratch_dir}/whole")
    assert sorted(map(repr, loaded.drop("flight_id").collect())) == sorted(map(repr, whole.drop("flight_id").collect()))
    ids = {(r.file_name, r.line_no): r.flight_id for r in loaded.collect()}
    assert len(set(ids.values())) == len(ids) and first.items() <= ids.items()


def test_unfinished_loads_are_not_read(spark, odd_dir, scratch_dir):
    lines = spark.read.parquet(f"{odd_dir}/flight_csv_lines.parquet")
    loaded = flight_table.load_extracts(spark, lines, scratch_dir)
    plan = loaded._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(tag" in plan or "PartitionFilters: [tag" in plan


#: Odd descriptions: quotes, commas, backslashes, line breaks, blanks and other letters.
DESCRIPTIONS = ['Say "Air", Inc.: SA', "back\\slash\\", "two\nlines: TL", "two\r\nlines", "a\rb", "", " padded\t", '"', "Åir: Ø", "\\N"]


def _code_file(rows: list[tuple[str, str]]) -> str:
    quoted = [",".join('"' + field.replace('"', '""') + '"' for field in row) for row in rows]
    return "".join(line + "\r\n" for line in ["Code,Description", *quoted])


def test_code_files_come_through_unchanged(spark, scratch_dir):
    rows = [(str(i), text) for i, text in enumerate(DESCRIPTIONS)]
    with open(f"{scratch_dir}/codes.csv", "w", newline="", encoding="utf-8") as out:
        out.write(_code_file(rows))
    got = codes.read_code_file(spark, f"{scratch_dir}/codes.csv").orderBy("line_no").collect()
    assert [(r.code, r.description) for r in got] == rows


def test_code_files_in_archives(spark, scratch_dir):
    later = [("3", "Later: L"), ("77", "New")]
    for name, members in {"1.zip": {"in/codes.csv": [(str(i), t) for i, t in enumerate(DESCRIPTIONS)], "x.csv": later},
                          "2.zip": {"codes.csv": later}, "3.zip": {"other.csv": [("5", "ignored")]}}.items():
        with zipfile.ZipFile(f"{scratch_dir}/{name}", "w") as archive:
            for member, rows in members.items():
                archive.writestr(member, _code_file(rows))
    got = codes.read_zipped_code_file(spark, scratch_dir, "codes.csv")
    assert [(r.code, r.description) for r in got.orderBy("line_no").collect()] == [
        *((str(i), t) for i, t in enumerate(DESCRIPTIONS)), *later]
    names = {r.code: (r.name, r.abbreviation) for r in codes.airline_lookup(got).collect()}
    assert names[3] == ("Later", "L") and names[77] == ("New", None) and len(names) == 11
    assert codes.read_zipped_code_file(spark, scratch_dir, "missing.csv").count() == 0
