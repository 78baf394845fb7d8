"""Raw airport master and carrier decode files read back into their tables."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pytest

from tarmac.sources.master import (
    AIRPORT_FILE_FIELDS, AIRPORT_FILE_POSITIONS, CARRIER_FILE_FIELDS, CARRIER_FILE_POSITIONS,
    read_airport_master, read_carrier_decode,
)

from helpers import assert_same_rows


def _text(value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return "1" if value else "0"
    if isinstance(value, dt.date):
        return value.isoformat()
    return str(value)


def _write_file(rows, columns, positions, width, path, ending):
    """Render table rows as a master-style CSV file (made up for the test from the table)."""
    with open(path, "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, lineterminator=ending)
        writer.writerow([f"HEADER{i}" for i in range(width)])
        for row in rows:
            fields = ["12.5"] * width  # coordinates and other unread fields
            for name in columns:
                fields[positions[name]] = _text(row[name])
            writer.writerow(fields)


def _round_trip(spark, odd_dir, scratch_dir, table, positions, width, reader, ending):
    source = spark.read.parquet(f"{odd_dir}/{table}.parquet")
    rows = sorted(source.collect(), key=lambda r: r.line_no)
    folder = f"{scratch_dir}/{table}"
    os.makedirs(folder)
    columns = [c for c in source.columns if c != "line_no"]
    _write_file(rows, columns, positions, width, f"{folder}/{table}.csv", ending)
    got = reader(spark, folder).orderBy("line_no").collect()
    assert_same_rows([tuple(r[c] for c in columns) for r in got],
                     [tuple(r[c] for c in columns) for r in rows])
    # File order follows the table's line order, so last-line-wins is kept.
    assert [tuple(r[c] for c in columns) for r in got] == [tuple(r[c] for c in columns) for r in rows]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_airport_master_file(spark, odd_dir, scratch_dir, ending):
    _round_trip(spark, odd_dir, scratch_dir, "airports", AIRPORT_FILE_POSITIONS, AIRPORT_FILE_FIELDS,
                read_airport_master, ending)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_carrier_decode_file(spark, odd_dir, scratch_dir, ending):
    _round_trip(spark, odd_dir, scratch_dir, "carriers", CARRIER_FILE_POSITIONS, CARRIER_FILE_FIELDS,
                read_carrier_decode, ending)
