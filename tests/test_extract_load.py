"""The extract load, its quarantine and the reports built on raw extracts."""

from __future__ import annotations

import pandas as pd
import pytest

from tarmac.plans import ingest
from tarmac.sources.extracts import parse_extract_lines, quarantine_lines
from tarmac.sources.flight_table import load_extracts, read_flight_table
from tarmac.sources.tables import EXTRACT_LINE_SCHEMA

from extract_parser import classify, typed
from helpers import assert_same_rows

FIELDS_ROW = '2008,3,9,7,2008-03-09,20530,"N152GT","7252",11231,1123101,30314,16235,1623501,32543,"0545",-10.00,"0739",-27.00,0.00,0.00,'


def _expected(lines: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    flights, quarantined = [], []
    for file_name, line_no, line in lines:
        kind, fields = classify(line)
        if kind == "data":
            flights.append((file_name, line_no, *typed(fields)))
        elif kind not in ("blank", "header"):
            quarantined.append((file_name, line_no, line, kind))
    return flights, quarantined


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_parse_matches_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    lines_df = spark.read.parquet(f"{data_dir}/flight_csv_lines.parquet")
    lines = [tuple(r) for r in lines_df.select("file_name", "line_no", "line").collect()]
    want_flights, want_quarantine = _expected(lines)
    got = parse_extract_lines(lines_df)
    assert_same_rows([tuple(r) for r in got.collect()], want_flights)
    assert_same_rows([tuple(r) for r in quarantine_lines(lines_df).collect()], want_quarantine)


# Made-up extract lines for the test, covering each kind of odd line.
ODD_LINES = [
    ("f.csv", 1, "Year,Month,DayofMonth,DayOfWeek,FlightDate,AirlineID,TailNum,FlightNum,x"),
    ("f.csv", 2, FIELDS_ROW),
    ("f.csv", 3, FIELDS_ROW + "\r"),
    ("f.csv", 4, ""),
    ("f.csv", 5, " \t "),
    ("f.csv", 6, "YEAR,2008"),
    ("f.csv", 7, "2008,3,9"),
    ("f.csv", 8, FIELDS_ROW.replace("20530", "x")),
    ("f.csv", 9, FIELDS_ROW.replace('"N152GT"', '"N1\\"52"')),
    ("f.csv", 10, FIELDS_ROW.replace("2008-03-09", "2008-02-30")),
    ("f.csv", 11, FIELDS_ROW.replace("-27.00", "-5.90").replace('"0739"', '""')),
    ("f.csv", 12, FIELDS_ROW.replace("0.00,0.00,", "1,,")),
    ("f.csv", 13, 'junk "with, quotes\tand tabs" ÄÖü ' * 50),
    ("f.csv", 14, FIELDS_ROW.replace("-10.00", "")),
    ("f.csv", 15, FIELDS_ROW),
    ("f.csv", 16, "N/A,2008"),
    ("f.csv", 17, FIELDS_ROW.replace("11231", "1123100000")),
    ("f.csv", 18, FIELDS_ROW.replace('"N152GT"', '"N1,52"')),
    ("f.csv", 19, FIELDS_ROW.replace("20530", '"20530"')),
    ("f.csv", 20, FIELDS_ROW.rstrip(",")),
    ("f.csv", 21, FIELDS_ROW + 'extra,"x,y",z'),
]


def test_odd_lines(spark):
    df = spark.createDataFrame(ODD_LINES, EXTRACT_LINE_SCHEMA)
    want_flights, want_quarantine = _expected(ODD_LINES)
    got = {(r.line_no): r for r in parse_extract_lines(df).collect()}
    assert_same_rows([tuple(r) for r in got.values()], want_flights)
    assert sorted(got) == [2, 3, 9, 10, 11, 12, 14, 15, 18, 19, 20, 21]
    assert got[18].tail_number == "N1,52"
    assert got[9].tail_number == 'N1"52'
    assert got[10].flight_date is None and got[10].month == 3
    assert got[11].arr_delay == -5 and got[11].crs_arr_time is None
    assert got[12].cancelled is True and got[12].diverted is True
    assert got[14].dep_delay is None
    reasons = {r.line_no: r.reason for r in quarantine_lines(df).collect()}
    assert reasons == {7: "short_row", 8: "bad_integer", 13: "not_data", 16: "not_data",
                       17: "bad_integer"}


def test_load_resumes_without_duplicates(spark, scratch_dir):
    df = spark.createDataFrame(ODD_LINES, EXTRACT_LINE_SCHEMA)
    more = spark.createDataFrame([("g.csv", 1, FIELDS_ROW), ("g.csv", 2, FIELDS_ROW)],
                                 EXTRACT_LINE_SCHEMA)
    table = f"{scratch_dir}/table"
    load_extracts(spark, df, table)
    first = read_flight_table(spark, table).collect()
    # Loading the same files again adds nothing; a new file is appended.
    load_extracts(spark, df.unionByName(more), table)
    rows = read_flight_table(spark, table).collect()
    assert len(rows) == len(first) + 2
    keys = [(r.file_name, r.line_no) for r in rows]
    assert len(set(keys)) == len(keys)
    ids = [r.flight_id for r in rows]
    assert len(set(ids)) == len(ids)
    again = {(r.file_name, r.line_no): r.flight_id for r in read_flight_table(spark, table).collect()}
    assert again == {(r.file_name, r.line_no): r.flight_id for r in rows}


def test_flight_table_is_partitioned_by_month(spark, small_dir):
    loaded = ingest.flight_extract_load(spark, small_dir)
    files = loaded.inputFiles()
    assert files and all("/year=" in f and "/month=" in f for f in files)


def _raw_flights(spark, data_dir) -> pd.DataFrame:
    lines = [tuple(r) for r in spark.read.parquet(f"{data_dir}/flight_csv_lines.parquet")
             .select("file_name", "line_no", "line").collect()]
    flights, _ = _expected(lines)
    columns = ["file_name", "line_no", "year", "month", "day_of_month", "day_of_week",
               "flight_date", "airline_id", "tail_number", "flight_number", "origin_airport_id",
               "origin_airport_seq_id", "origin_city_market_id", "dest_airport_id",
               "dest_airport_seq_id", "dest_city_market_id", "crs_dep_time", "dep_delay",
               "crs_arr_time", "arr_delay", "cancelled", "diverted"]
    return pd.DataFrame(flights, columns=columns)


def test_popular_airports_report(spark, odd_dir):
    raw = _raw_flights(spark, odd_dir)
    done = raw[~raw.cancelled & ~raw.diverted]
    counts = done.groupby("dest_airport_id").size().reset_index(name="flights")
    counts = counts.sort_values(["flights", "dest_airport_id"], ascending=[False, True]).head(10)
    got = ingest.popular_airports_report(spark, odd_dir).orderBy("rank").collect()
    assert [(r.airport_id, r.flights) for r in got] == list(
        zip(counts.dest_airport_id.astype(int), counts.flights.astype(int)))
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    assert all(r.airport_name for r in got)


def test_carrier_arrival_report(spark, odd_dir):
    raw = _raw_flights(spark, odd_dir)
    done = raw[~raw.cancelled & ~raw.diverted & raw.arr_delay.notna()]
    g = done.groupby("airline_id").arr_delay
    stats = pd.DataFrame({"n": g.count(), "mean": g.mean(), "sd": g.std(ddof=1).fillna(0.0)})
    stats["score"] = stats["mean"] + 2 * stats["sd"]
    best = stats.reset_index().sort_values(["score", "airline_id"]).head(10)
    got = ingest.carrier_arrival_report(spark, odd_dir).orderBy("rank").collect()
    assert [r.airline_id for r in got] == list(best.airline_id.astype(int))
    for r, (_, w) in zip(got, best.iterrows()):
        assert r.num_flights == w.n
        assert r.score == pytest.approx(w.score, rel=1e-9, abs=1e-9)


def test_route_carrier_arrival_report(spark, odd_dir):
    raw = _raw_flights(spark, odd_dir)
    done = raw[~raw.cancelled & ~raw.diverted & raw.arr_delay.notna()]
    keys = ["origin_airport_id", "dest_airport_id", "airline_id"]
    g = done.groupby(keys).arr_delay
    stats = pd.DataFrame({"n": g.count(), "mean": g.mean(), "sd": g.std(ddof=1).fillna(0.0)})
    stats["score"] = stats["mean"] + 2 * stats["sd"]
    stats = stats.reset_index().sort_values(["origin_airport_id", "dest_airport_id", "score",
                                             "airline_id"])
    stats["rank"] = stats.groupby(["origin_airport_id", "dest_airport_id"]).cumcount() + 1
    want = stats[stats["rank"] <= 10]
    got = ingest.route_carrier_arrival_report(spark, odd_dir).collect()
    assert_same_rows(
        [(r.origin_airport_id, r.dest_airport_id, r.rank, r.airline_id, r.num_flights, r.score)
         for r in got],
        [(int(w.origin_airport_id), int(w.dest_airport_id), int(w["rank"]), int(w.airline_id),
          int(w.n), float(w.score)) for _, w in want.iterrows()], rel=1e-9, abs_tol=1e-7)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_plain_split_agrees_with_full_parse(spark, request, which):
    from pyspark.sql import functions as F
    from tarmac.sources.extracts import is_plain_data, split_fields, split_plain, strip_carriage_return

    data_dir = request.getfixturevalue(which)
    lines = spark.read.parquet(f"{data_dir}/flight_csv_lines.parquet")
    text = strip_carriage_return(F.col("line"))
    plain = lines.where(is_plain_data(text)).select(
        F.slice(split_plain(text), 1, 20).alias("fast"),
        F.slice(split_fields(text), 1, 20).alias("full"))
    assert plain.count() > 0
    assert plain.where(F.col("fast") != F.col("full")).count() == 0
    # Every plain line is a data line under the full rules.
    kinds = {r.kind for r in classify_plain(spark, lines)}
    assert kinds <= {"data"}


def classify_plain(spark, lines):
    from pyspark.sql import functions as F
    from tarmac.sources.extracts import classify_lines, is_plain_data, strip_carriage_return

    return classify_lines(lines).where(is_plain_data(strip_carriage_return(F.col("line")))) \
        .select("kind").distinct().collect()


# Made-up lines in Excel quoting for the test: doubled quotes, a backslash kept.
EXCEL_LINES = [
    ("e.csv", 1, FIELDS_ROW.replace('"N152GT"', '"N1""52"')),
    ("e.csv", 2, FIELDS_ROW.replace('"N152GT"', '"N1\\52"')),
    ("e.csv", 3, FIELDS_ROW.replace('"N152GT"', '""""')),
    ("e.csv", 4, FIELDS_ROW.replace('"7252"', '"72,52"')),
    ("e.csv", 5, FIELDS_ROW),
    ("e.csv", 6, '"2008"' + FIELDS_ROW[4:]),
]


def test_excel_dialect(spark, odd_dir):
    df = spark.createDataFrame(EXCEL_LINES, EXTRACT_LINE_SCHEMA)
    got = {r.line_no: r for r in parse_extract_lines(df, dialect="excel").collect()}
    assert got[1].tail_number == 'N1"52'
    assert got[2].tail_number == "N1\\52"
    assert got[3].tail_number == '"'
    assert got[4].flight_number == "72,52"
    assert got[6].year == 2008
    want = []
    for file_name, line_no, line in EXCEL_LINES:
        kind, fields = classify(line, "excel")
        if kind == "data":
            want.append((file_name, line_no, *typed(fields)))
    assert_same_rows([tuple(r) for r in got.values()], want)
    lines_df = spark.read.parquet(f"{odd_dir}/flight_csv_lines.parquet")
    lines = [tuple(r) for r in lines_df.select("file_name", "line_no", "line").collect()]
    want = [(f, n, *typed(fields)) for f, n, line in lines
            for kind, fields in [classify(line, "excel")] if kind == "data"]
    assert_same_rows([tuple(r) for r in parse_extract_lines(lines_df, "excel").collect()], want)
    with pytest.raises(ValueError):
        parse_extract_lines(df, dialect="tsv")


def _random_lines(seed: int, count: int) -> list[tuple]:
    import random

    rng = random.Random(seed)
    alphabet = ['"', ",", "\\", "x", "5", " ", "\t", "\r", "Y"]
    lines = []
    for i in range(count):
        if i % 3 == 0:
            line = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30)))
        else:
            chars = list(FIELDS_ROW)
            for _ in range(rng.randint(1, 3)):
                chars.insert(rng.randrange(len(chars) + 1), rng.choice(alphabet))
            line = "".join(chars)
        lines.append(("r.csv", i + 1, line))
    return lines


@pytest.mark.parametrize("dialect", ["backslash", "excel"])
def test_random_lines_agree_with_brute_force(spark, dialect):
    from pyspark.sql import functions as F
    from tarmac.sources.extracts import classify_lines

    # Random made-up lines for the test, most of them near-copies of a data row.
    lines = _random_lines(7, 3000)
    df = spark.createDataFrame(lines, EXTRACT_LINE_SCHEMA)
    got = {r.line_no: (r.kind, list(r.fields)) for r in
           classify_lines(df, dialect).select("line_no", "kind", "fields").collect()}
    for _, line_no, line in lines:
        kind, fields = classify(line, dialect)
        assert got[line_no][0] == kind, (line, got[line_no], kind)
        if kind not in ("blank",):
            assert got[line_no][1] == fields, (line, got[line_no][1], fields)
    want = [(f, n, *typed(fields)) for f, n, line in lines
            for kind, fields in [classify(line, dialect)] if kind == "data"]
    assert_same_rows([tuple(r) for r in parse_extract_lines(df, dialect).collect()], want)


def test_load_in_excel_quoting(spark, scratch_dir):
    from tarmac.sources.flight_table import load_extracts, read_flight_table

    df = spark.createDataFrame(EXCEL_LINES, EXTRACT_LINE_SCHEMA)
    load_extracts(spark, df, f"{scratch_dir}/table", dialect="excel")
    got = {r.line_no: r.tail_number for r in read_flight_table(spark, f"{scratch_dir}/table").collect()}
    assert got[1] == 'N1"52' and got[2] == "N1\\52"
