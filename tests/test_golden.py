"""Small worked examples with known answers, one per rule of the jobs.

Rows ``R1`` to ``R3`` are public flight records; all others are made up for the
test, and the airline and airport names only give the report lines something to print.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.functions.text import airport_report_line, carrier_report_line, route_report_line
from tarmac.operators.distribution import rank_frequency, rank_size_fits
from tarmac.operators.lookups import unknown_airline, with_name
from tarmac.operators.percentiles import delay_values, exact_percentile
from tarmac.operators.rankings import top_n, top_n_per_group
from tarmac.operators.stats import completed_flights, delay_stats, merge_delay_stats, with_delay_score
from tarmac.operators.traffic import airport_flights, airport_traffic, count_flights
from tarmac.operators.trips import best_two_leg_trips, first_legs, second_legs, candidate_legs
from tarmac.sources import exchange
from tarmac.sources.codes import airline_lookup, airport_lookup
from tarmac.sources.extracts import parse_extract_lines, quarantine_lines
from tarmac.sources.master import carrier_decode
from tarmac.sources.tables import CARRIER_SCHEMA, CODE_FILE_SCHEMA, EXTRACT_LINE_SCHEMA

R1 = ('2015,1,1,4,2015-01-01,19805,"N787AA","1",12478,1247802,31703,12892,1289203,32575,'
      '"0900",-5.00,"1230",7.00,0.00,0.00,')
R2 = ('2015,1,2,5,2015-01-02,19805,"N795AA","1",12478,1247802,31703,12892,1289203,32575,'
      '"0900",-10.00,"1230",-19.00,0.00,0.00,')
R3 = ('2015,1,9,5,2015-01-09,19805,"N379AA","5",11298,1129803,30194,12173,1217302,32134,'
      '"1315",5.00,"1758",-13.00,0.00,0.00,')


def flights_of(spark, *lines):
    df = spark.createDataFrame([("ontime_2015_01.csv", i + 1, line) for i, line in enumerate(lines)],
                               EXTRACT_LINE_SCHEMA)
    return parse_extract_lines(df).withColumn("source_file", F.col("file_name"))


def stats_rows(df, keys):
    return {tuple(r[k] for k in keys): (r.num_flights, r.delay_sum, r.delay_sq_sum, r.max_delay)
            for r in df.collect()}


def test_arrivals_per_destination(spark):
    got = {r.airport_id: r.flights for r in airport_flights(flights_of(spark, R1, R2, R3)).collect()}
    assert got == {12173: 1, 12892: 2}


def test_a_set_flag_excludes_the_flight(spark):
    for line in (R1.replace("0.00,0.00,", "1.00,0.00,"), R1.replace("0.00,0.00,", "0.00,1.00,")):
        assert completed_flights(flights_of(spark, line)).count() == 0


def test_carrier_and_route_summaries(spark):
    flights = flights_of(spark, R1, R2)
    assert stats_rows(delay_stats(flights, ["airline_id"]), ["airline_id"]) == {
        (19805,): (2, -12, 410, 7)}
    route = ["origin_airport_id", "dest_airport_id", "airline_id"]
    assert stats_rows(delay_stats(flights, route), route) == {(12478, 12892, 19805): (2, -12, 410, 7)}


def test_score_of_one_flight_and_of_no_flight(spark):
    rows = spark.createDataFrame([(1, 1, 2, 4, 2), (2, 0, 0, 0, 0)],
                                 "k int, num_flights long, delay_sum long, delay_sq_sum long, max_delay long")
    got = {r.k: (r.mean_delay, r.sd_delay) for r in with_delay_score(rows, with_sd=True).collect()}
    assert got == {1: (2.0, 0.0), 2: (0.0, 0.0)}


def test_summary_text_line(spark, scratch_dir):
    path = f"{scratch_dir}/stats"
    spark.createDataFrame([("19805\t2,-12,410,7",)], "value string").write.text(path)
    assert [tuple(r) for r in exchange.read_carrier_stats(spark, path).collect()] == [
        (19805, 2, -12, 410, 7)]


def test_report_lines(spark):
    scored = with_delay_score(delay_stats(flights_of(spark, R1, R2), ["airline_id"]))
    names = spark.createDataFrame([(19805, "American Airlines Inc.")], "airline_id int, airline_name string")
    named = with_name(scored, names, "airline_id", "airline_name", unknown_airline)
    assert named.select(carrier_report_line()).first()[0] == "( 30.770) American Airlines Inc."
    assert named.select(route_report_line()).first()[0] == " 30.770 -6.000 American Airlines Inc."
    counts = spark.createDataFrame([(12478, 3, "John F. Kennedy International")],
                                   "airport_id int, flights long, airport_name string")
    assert counts.select(airport_report_line()).first()[0] == "3\tJohn F. Kennedy International"
    missing = with_name(scored, names.limit(0), "airline_id", "airline_name", unknown_airline)
    assert missing.first().airline_name == "(unknown: 19805)"


def test_code_file_lookups(spark):
    airlines = spark.createDataFrame(
        [("19977", "United Air Lines Inc.: UA", 1), ("20436", "Frontier Airlines Inc.: F9", 2),
         ("1", "a: b: c", 3), ("2", "no colon", 4)], CODE_FILE_SCHEMA)
    got = {r.code: (r.name, r.abbreviation) for r in airline_lookup(airlines).collect()}
    assert got == {19977: ("United Air Lines Inc.", "UA"), 20436: ("Frontier Airlines Inc.", "F9"),
                   1: ("a", "b"), 2: ("no colon", None)}
    airports = spark.createDataFrame(
        [("11292", "Denver, CO: Denver International", 1), ("99999", "Unknown Point", 2)],
        CODE_FILE_SCHEMA)
    got = {r.code: (r.name, r.location) for r in airport_lookup(airports).collect()}
    assert got == {11292: ("Denver International", "Denver, CO"), 99999: ("Unknown Point", None)}


def test_both_ends_counts(spark):
    got = {r.airport_id: r.flights for r in airport_traffic(flights_of(spark, R1, R2, R3), "both").collect()}
    assert got == {12478: 2, 12892: 2, 11298: 1, 12173: 1}


def test_ties_are_kept_lower_id_first(spark):
    counts = spark.createDataFrame([(20, 5), (10, 5), (30, 1)], "airport_id int, flights long")
    got = top_n(counts, [F.col("flights").desc(), F.col("airport_id").asc()], 2).orderBy("rank").collect()
    assert [(r.rank, r.airport_id) for r in got] == [(1, 10), (2, 20)]


def test_largest_carriers_restrict_the_ranking(spark):
    # 26 airlines; the smallest (airline 26, one flight) has the best score.
    rows = [(a, 100 - a, 10 * (100 - a), 100 * (100 - a) + 50 * a, 12) for a in range(1, 26)]
    rows.append((26, 1, -30, 900, -30))
    stats = spark.createDataFrame(
        rows, "airline_id int, num_flights long, delay_sum long, delay_sq_sum long, max_delay long")
    scored = with_delay_score(stats)
    order = [F.col("score").asc(), F.col("airline_id").asc()]
    assert top_n(scored, order, 10).orderBy("rank").first().airline_id == 26
    largest = top_n(scored, [F.col("num_flights").desc(), F.col("airline_id").asc()], 25, "size")
    assert 26 not in {r.airline_id for r in top_n(largest.drop("size"), order, 10).collect()}


def test_score_and_true_percentile_of_two_delays(spark):
    flights = flights_of(spark, R1, R2)
    scored = with_delay_score(delay_stats(flights, ["airline_id"])).first()
    assert round(scored.score, 3) == 30.770
    p = exact_percentile(delay_values(flights), ["airline_id"], "arr_delay", 0.95).first().p
    assert p == pytest.approx(5.7)


def test_max_of_early_flights_is_negative(spark):
    flights = flights_of(spark, R1.replace("7.00,0.00", "-3.00,0.00"), R2.replace("-19.00", "-8.00"))
    assert delay_stats(flights, ["airline_id"]).first().max_delay == -3


def test_sums_do_not_overflow(spark):
    rows = spark.range(3000).select(F.lit(19805).alias("airline_id"),
                                    F.lit(1000).cast("long").alias("arr_delay"),
                                    F.lit(False).alias("cancelled"), F.lit(False).alias("diverted"))
    s = with_delay_score(delay_stats(rows, ["airline_id"]), with_sd=True).first()
    assert s.delay_sq_sum == 3_000_000_000 and s.sd_delay == 0.0


def test_completed_flight_without_delay(spark):
    flights = flights_of(spark, R1, R2, R1.replace("7.00,0.00", ",0.00"))
    assert airport_flights(flights).first().flights == 3
    assert stats_rows(delay_stats(flights, ["airline_id"]), ["airline_id"]) == {(19805,): (2, -12, 410, 7)}


def test_flags_dates_and_delays(spark):
    lines = [R1.replace("0.00,0.00,", "0,0.00,"), R1.replace("0.00,0.00,", "0.0,0.00,"),
             R1.replace("0.00,0.00,", ",0.00,"), R1.replace("7.00", "-5.90"),
             R1.replace("2015-01-01", "2015-02-30")]
    got = {r.line_no: r for r in flights_of(spark, *lines).collect()}
    assert all(got[i].cancelled for i in (1, 2, 3))
    assert got[4].arr_delay == -5
    assert got[5].flight_date is None and got[5].month == 1


def test_headers_blanks_and_bad_ids(spark):
    header = "Year,Month,DayofMonth"
    bad = R1.replace("19805", "x")
    df = spark.createDataFrame([("f", 1, header), ("f", 2, R1), ("f", 3, header), ("f", 4, ""),
                                ("f", 5, bad)], EXTRACT_LINE_SCHEMA)
    assert [r.line_no for r in parse_extract_lines(df).collect()] == [2]
    assert [(r.line_no, r.reason) for r in quarantine_lines(df).collect()] == [(5, "bad_integer")]


def test_last_carrier_line_wins(spark):
    # The later line carries the older validity dates; it still wins.
    newer, older = dt.date(2010, 1, 1), dt.date(2000, 1, 1)
    common = ("G7", "1")
    rows = [(20500, *common, "GoJet Airlines LLC d/b/a United Express", "G7", "1", "x", 1, 1, 1, "D",
             newer, None, 1),
            (20500, *common, "GoJet Airlines LLC", "G7", "1", "x", 1, 1, 1, "D", older, None, 2)]
    got = carrier_decode(spark.createDataFrame(rows, CARRIER_SCHEMA)).collect()
    assert [r.carrier_name for r in got] == ["GoJet Airlines LLC"]


def test_ten_carriers_per_route(spark):
    rows = [(o, 1, a, float(a)) for o in (1, 2) for a in range(12)]
    scored = spark.createDataFrame(rows, "origin_airport_id int, dest_airport_id int, airline_id int, score double")
    got = top_n_per_group(scored, ["origin_airport_id", "dest_airport_id"],
                          [F.col("score").asc(), F.col("airline_id").asc()], 10)
    assert {r.origin_airport_id: r["count"] for r in got.groupBy("origin_airport_id").count().collect()} == {
        1: 10, 2: 10}


def test_scheduled_counts_include_cancelled(spark):
    flights = flights_of(spark, R1, R1.replace("0.00,0.00,", "1.00,0.00,"))
    assert count_flights(flights, origin=12478).first().flights == 2
    assert airport_flights(flights, "origin").first().flights == 1


def test_trip_leg_boundaries(spark):
    def line(date, dep, origin, dest):
        return (f'2008,1,1,1,{date},19805,"N1","1",{origin},{origin}01,1,{dest},{dest}01,2,'
                f'"{dep}",0.00,"1300",1.00,0.00,0.00,')
    lines = [line("2008-02-28", t, 100, 200) for t in ("1159", "1200", "1201", "2400")]
    lines += [line("2008-03-01", t, 200, 300) for t in ("1159", "1200", "1201", "2400")]
    lines += [line("2008-12-31", "0800", 100, 200), line("2009-01-02", "1500", 200, 300)]
    flights = flights_of(spark, *lines)
    cands = candidate_legs(flights)
    assert sorted(r.crs_dep_time for r in first_legs(cands, 2008).collect()) == ["0800", "1159", "1159"]
    assert sorted(r.crs_dep_time for r in second_legs(cands, 2008).where(
        F.col("origin_airport_id") == 200).collect()) == ["1201", "1500", "2400"]
    trips = {str(r.leg1_date): r.leg2_dep_time for r in best_two_leg_trips(flights).collect()}
    assert trips == {"2008-02-28": "1201", "2008-12-31": "1500"}


def test_zipf_counts_fit_exactly(spark):
    counts = spark.createDataFrame([(i + 1, c) for i, c in enumerate([60, 30, 20, 15, 12, 10])],
                                   "airport_id int, traffic long")
    fits = {r.model: r for r in rank_size_fits(rank_frequency(counts)).collect()}
    assert fits["zipf"].slope == pytest.approx(-1.0)
    assert fits["zipf"].r2 == pytest.approx(1.0)


def test_merging_split_summaries_equals_one_pass(spark, odd_dir):
    flights = spark.read.parquet(f"{odd_dir}/flights.parquet")
    whole = stats_rows(delay_stats(flights, ["airline_id"]), ["airline_id"])
    parts = [delay_stats(flights.where(F.col("month") == m), ["airline_id"]) for m in (1, 2)]
    rest = delay_stats(flights.where(~F.col("month").isin(1, 2)), ["airline_id"])
    stacked = parts[0].unionByName(parts[1]).unionByName(rest)
    assert stats_rows(merge_delay_stats(stacked, ["airline_id"]), ["airline_id"]) == whole


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    flights = spark.read.parquet(f"{odd_dir}/flights.parquet")
    one = stats_rows(delay_stats(flights.coalesce(1), ["airline_id"]), ["airline_id"])
    many = stats_rows(delay_stats(flights.repartition(13), ["airline_id"]), ["airline_id"])
    assert one == many
