"""Jobs whose results are checked by properties, round trips or brute force."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tarmac.functions.columns import departure_hour
from tarmac.operators.maintenance import upsert
from tarmac.plans import airports, carriers, ingest, reference, routes, streams, trips
from tarmac.sources import exchange
from tarmac.sources.tables import AIRPORT_SCHEMA

from helpers import assert_same_rows


def _completed_delays(spark, data_dir, keys):
    flights = spark.read.parquet(f"{data_dir}/flights.parquet").toPandas()
    done = flights[~flights.cancelled & ~flights.diverted & flights.arr_delay.notna()]
    return {(k if isinstance(k, tuple) else (k,)): g.arr_delay.astype(int).sort_values().to_numpy()
            for k, g in done.groupby(keys)}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_p95_within_rank_error(spark, request, which):
    data_dir = request.getfixturevalue(which)
    checks = [
        (carriers.approx_carrier_delay_p95, ["airline_id"]),
        (routes.approx_route_delay_p95, ["origin_airport_id", "dest_airport_id"]),
    ]
    for job, keys in checks:
        delays = _completed_delays(spark, data_dir, keys)
        rows = job(spark, data_dir).collect()
        assert len(rows) == len(delays)
        for r in rows:
            key = tuple(r[k] for k in keys)
            values = delays[key]
            n = len(values)
            assert r.num_flights == n
            # Positions (1-based) the answer holds among equal values.
            first = int((values < r.p95_delay).sum()) + 1
            last = int((values <= r.p95_delay).sum())
            assert last >= first, "the answer must be one of the group's delays"
            target, slack = 0.95 * n, 0.01 * n + 1
            assert first - slack <= target <= last + slack


def test_flight_ids_unique_and_stable(spark, odd_dir):
    df = ingest.flight_id_assignment(spark, odd_dir)
    source = spark.read.parquet(f"{odd_dir}/flights.parquet")
    rows = df.collect()
    assert len(rows) == source.count()
    ids = [r.flight_id for r in rows]
    assert None not in ids and len(set(ids)) == len(ids)
    assert sorted(ids) == sorted(r.flight_id for r in df.collect())
    assert_same_rows([tuple(r)[1:] for r in rows], [tuple(r) for r in source.collect()])


def test_incremental_refresh_is_idempotent(spark, odd_dir, scratch_dir):
    flights = spark.read.parquet(f"{odd_dir}/flights.parquet")
    files = [r.source_file for r in flights.select("source_file").distinct().collect()]
    store = f"{scratch_dir}/store"
    half = set(files[: len(files) // 2])
    carriers.refresh_carrier_stats(spark, flights.where(F.col("source_file").isin(*half)), store)
    carriers.refresh_carrier_stats(spark, flights, store)
    again = carriers.refresh_carrier_stats(spark, flights, store)
    want = carriers.carrier_delay_scores(spark, odd_dir).drop("sd_delay")
    assert_same_rows([tuple(r) for r in again.collect()],
                     [tuple(r) for r in want.select(*again.columns).collect()])


def test_route_stats_read_both_layouts(spark, odd_dir, scratch_dir):
    stats = routes.route_carrier_delay_stats(spark, odd_dir)
    exchange.write_route_stats(stats, f"{scratch_dir}/new", repeat_airline=True)
    exchange.write_route_stats(stats, f"{scratch_dir}/old", repeat_airline=False)
    want = [tuple(r) for r in stats.collect()]
    for layout in ("new", "old"):
        back = exchange.read_route_stats(spark, f"{scratch_dir}/{layout}")
        assert_same_rows([tuple(r) for r in back.select(*stats.columns).collect()], want)


def test_summary_reader_zeroes_non_integers(spark, scratch_dir):
    path = f"{scratch_dir}/stats"
    # Made-up summary lines for the test, one with broken statistics.
    spark.createDataFrame([("19790\t3,12,100,9",), ("19805\tx,1.5,,7",)], "value string") \
        .write.text(path)
    got = {r.airline_id: tuple(r)[1:] for r in exchange.read_carrier_stats(spark, path).collect()}
    assert got == {19790: (3, 12, 100, 9), 19805: (0, 0, 0, 7)}


def test_searches(spark, odd_dir):
    lookup = reference.airline_lookup_load(spark, odd_dir).where(
        F.col("abbreviation").isNotNull()).orderBy("code").first()
    by_abbr = reference.airline_search(spark, odd_dir, abbreviation=lookup.abbreviation).collect()
    assert lookup.code in {r.code for r in by_abbr}
    assert all(r.abbreviation == lookup.abbreviation for r in by_abbr)
    by_name = reference.airline_search(spark, odd_dir, name=lookup.name).collect()
    assert all(r.name == lookup.name for r in by_name) and by_name
    assert reference.airline_search(spark, odd_dir).count() == 0
    port = reference.airport_lookup_load(spark, odd_dir).where(
        F.col("location").isNotNull()).orderBy("code").first()
    found = reference.airport_search(spark, odd_dir, location=port.location).collect()
    assert port.code in {r.code for r in found}
    assert reference.airport_search(spark, odd_dir, name=port.name.lower() + "x").count() == 0


def test_upsert_last_line_wins_and_reapply_is_noop(spark, odd_dir):
    lines = spark.read.schema(AIRPORT_SCHEMA).parquet(f"{odd_dir}/airports.parquet")
    empty = spark.createDataFrame([], AIRPORT_SCHEMA)
    once = upsert(empty, lines, "airport_seq_id", "line_no")
    twice = upsert(once, lines.limit(100), "airport_seq_id", "line_no")
    assert_same_rows([tuple(r) for r in twice.collect()], [tuple(r) for r in once.collect()])
    assert once.count() == lines.select("airport_seq_id").distinct().count()


def test_upsert_keeps_newer_rows_when_older_lines_come_again(spark):
    table = spark.createDataFrame([(1, "new", 9)], "k int, name string, line_no long")
    changes = spark.createDataFrame([(1, "old", 3), (2, "first", 1), (2, "last", 2)], table.schema)
    assert sorted(map(tuple, upsert(table, changes, "k").collect())) == [(1, "new", 9), (2, "last", 2)]


def test_weekday_ranking_keeps_unknown_day_codes(spark, odd_dir, scratch_dir):
    flights = spark.read.parquet(f"{odd_dir}/flights.parquet")
    more = flights.where("day_of_week = 1").withColumn("day_of_week", F.lit(9))
    flights.unionByName(more).write.parquet(f"{scratch_dir}/flights.parquet")
    got = {r.day_of_week for r in carriers.weekday_arrival_ranking(spark, scratch_dir).collect()}
    assert 9 in got and len(got) == 1 + carriers.weekday_arrival_ranking(spark, odd_dir).count()


def test_only_times_of_day_have_an_hour(spark):
    rows = spark.createDataFrame([("0505",), ("2400",), ("2500",), ("0575",), ("x",), (None,)], "t string")
    assert [r[0] for r in rows.select(departure_hour("t")).collect()] == [5, 0, None, None, None, None]


def test_streams_read_tables_stored_as_folders(spark, odd_dir, scratch_dir):
    spark.read.parquet(f"{odd_dir}/flights.parquet").repartition(3).write.parquet(f"{scratch_dir}/flights.parquet")
    got = streams.streaming_airport_traffic(spark, scratch_dir)
    want = streams.streaming_airport_traffic(spark, odd_dir)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_route_carrier_flights_with_parameters(spark, odd_dir):
    flights = spark.read.parquet(f"{odd_dir}/flights.parquet").toPandas()
    r = flights.iloc[0]
    got = routes.route_carrier_flights(spark, odd_dir, int(r.origin_airport_id),
                                       int(r.dest_airport_id), int(r.airline_id)).count()
    want = ((flights.origin_airport_id == r.origin_airport_id)
            & (flights.dest_airport_id == r.dest_airport_id)
            & (flights.airline_id == r.airline_id)).sum()
    assert got == want


def test_code_lookups_match_id_answers(spark, odd_dir):
    by_code = routes.origin_carriers_by_code(spark, odd_dir).collect()
    assert by_code
    ids = {r.origin_airport_id for r in by_code}
    per_id = routes.origin_top_carriers(spark, odd_dir).where(
        F.col("origin_airport_id").isin(*ids)).collect()
    assert_same_rows([tuple(r)[1:] for r in by_code], [tuple(r) for r in per_id])
    code = by_code[0].airport_code
    lower = routes.origin_carriers_by_code(spark, odd_dir, code=f"  {code.lower()} ").collect()
    assert_same_rows([tuple(r) for r in lower], [tuple(r) for r in by_code])
    assert routes.origin_carriers_by_code(spark, odd_dir, code="?!?").count() == 0


def test_best_trip_lookup_finds_published_trip(spark, odd_dir):
    got = trips.best_trip_lookup(spark, odd_dir).collect()
    assert len(got) >= 1
    all_trips = trips.best_two_leg_trips(spark, odd_dir)
    key = ["origin_airport_id", "stop_airport_id", "dest_airport_id", "leg1_date"]
    first = all_trips.orderBy(*key).first()
    assert tuple(first[k] for k in key) in {tuple(r[k] for k in key) for r in got}
    assert trips.best_trip_lookup(spark, odd_dir, "AAA", "BBB", "CCC", 30, 2).count() == 0


def test_top_airports_agree_with_rank_frequency(spark, odd_dir):
    top = airports.top_airports_by_traffic(spark, odd_dir).collect()
    ranked = {r.rank: r for r in airports.airport_rank_frequency(spark, odd_dir).collect()}
    assert [(r.airport_id, r.traffic) for r in top] == \
        [(ranked[i].airport_id, ranked[i].traffic) for i in range(1, len(top) + 1)]
    assert ranked[len(ranked)].cumulative_share == pytest.approx(1.0)


def test_airport_sides_and_counts(spark, odd_dir):
    flights = spark.read.parquet(f"{odd_dir}/flights.parquet").toPandas()
    done = flights[~flights.cancelled & ~flights.diverted]
    sides = {
        "dest": done.dest_airport_id.value_counts(),
        "origin": done.origin_airport_id.value_counts(),
        "both": pd.concat([done.origin_airport_id, done.dest_airport_id]).value_counts(),
    }
    for side, counts in sides.items():
        frame = counts.rename_axis("airport_id").reset_index(name="flights").sort_values(
            ["flights", "airport_id"], ascending=[False, True])
        got = airports.top_airports(spark, odd_dir, n=5, side=side).orderBy("rank").collect()
        assert [(r.airport_id, r.flights) for r in got] == \
            list(zip(frame.airport_id.head(5), frame.flights.head(5)))
        every = airports.airports_by_popularity(spark, odd_dir, side=side).collect()
        assert len(every) == len(frame)
    with pytest.raises(ValueError):
        airports.top_airports(spark, odd_dir, side="up")
    r = flights.iloc[0]
    one = airports.scheduled_flight_count(spark, odd_dir, origin=int(r.origin_airport_id)).first()
    assert one.flights == (flights.origin_airport_id == r.origin_airport_id).sum()
    assert airports.scheduled_flight_count(spark, odd_dir).first().flights == len(flights)


def test_carrier_history(spark, odd_dir):
    from tarmac.sources.master import carrier_decode

    carriers_df = spark.read.parquet(f"{odd_dir}/carriers.parquet")
    history = carrier_decode(carriers_df, keep="all")
    assert history.count() == carriers_df.select("line_no").distinct().count()
    last = carrier_decode(carriers_df)
    assert last.count() == carriers_df.select("airline_id").distinct().count()
    with pytest.raises(ValueError):
        carrier_decode(carriers_df, keep="first")


def test_extract_files_read_with_line_numbers(spark, scratch_dir):
    from tarmac.sources.lines import read_numbered_lines

    folder = f"{scratch_dir}/extracts"
    import os
    os.makedirs(folder)
    # Made-up extract files for the test; one ends its lines in CR LF.
    with open(f"{folder}/ontime_2008_01.csv", "w", newline="") as f:
        f.write("Year,Month\n2008,1\n\n2008,1,x\n")
    with open(f"{folder}/ontime_2008_02.csv", "w", newline="") as f:
        f.write("Year,Month\r\n2008,2\r\n")
    got = sorted(tuple(r) for r in read_numbered_lines(spark, folder).collect())
    assert got == [
        ("ontime_2008_01.csv", 1, "Year,Month"), ("ontime_2008_01.csv", 2, "2008,1"),
        ("ontime_2008_01.csv", 3, ""), ("ontime_2008_01.csv", 4, "2008,1,x"),
        ("ontime_2008_02.csv", 1, "Year,Month\r"), ("ontime_2008_02.csv", 2, "2008,2\r"),
    ]


def test_published_answers_are_fetched_by_key(spark, odd_dir):
    from tarmac.sources import store

    answers = routes.origin_top_carriers(spark, odd_dir)
    path = answers.inputFiles()[0].rsplit("/", 1)[0]
    one = answers.select("origin_airport_id").first().origin_airport_id
    fetched = store.lookup(spark, path, origin_airport_id=one)
    assert_same_rows([tuple(r) for r in fetched.collect()],
                     [tuple(r) for r in answers.where(F.col("origin_airport_id") == one).collect()])
    plan = fetched._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(origin_airport_id), EqualTo(origin_airport_id" in plan
