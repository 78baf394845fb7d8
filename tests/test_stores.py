"""Stores that are kept current as extract files arrive, the route network, and the outlook for a year."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tarmac.operators.network import network_importance
from tarmac.operators.trips import TRIP_COLUMNS
from tarmac.plans import carriers, comparisons, trips
from tarmac.sources import increments

from helpers import assert_same_rows


def _rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def batches(spark, odd_dir) -> list:
    """The flights in three batches of extract files, the latest files first, and one batch again."""
    flights = spark.read.parquet(f"{odd_dir}/flights.parquet")
    names = sorted(r[0] for r in flights.select("source_file").distinct().collect())
    third = len(names) // 3 + 1
    parts = [names[2 * third:], names[:third], names[third:2 * third], names[:third]]
    return [flights.where(F.col("source_file").isin(part)) for part in parts]


def test_percentiles_from_stored_counts_equal_one_pass(spark, odd_dir, scratch_dir, batches):
    for batch in batches:
        got = carriers.refresh_delay_percentiles(spark, batch, scratch_dir)
    rows = got.collect()
    assert_same_rows([tuple(r)[3:] for r in rows if r.kind == "carrier"], _rows(carriers.carrier_delay_percentiles(spark, odd_dir)))
    assert "flights.parquet" not in got._jdf.queryExecution().executedPlan().toString()


def test_trips_from_the_store_equal_one_pass(spark, odd_dir, scratch_dir, batches):
    airports = spark.read.parquet(f"{odd_dir}/airports.parquet")
    for batch in batches:
        trips.refresh_trips(spark, batch, scratch_dir)
    served = trips.find_trips(spark, scratch_dir, airports)
    rows = served.collect()
    assert_same_rows([tuple(r)[3:] for r in rows], _rows(trips.best_two_leg_trips(spark, odd_dir)))
    wanted = next(r for r in rows if None not in (r.x_code, r.y_code, r.z_code))
    asked = {"x_code": f" {wanted.x_code.lower()} ", "z_code": wanted.z_code, "day": wanted.leg1_date.day,
             "month": wanted.leg1_date.month}
    one = trips.find_trips(spark, scratch_dir, airports, **asked)
    assert_same_rows(_rows(one), [tuple(r) for r in rows if (r.x_code, r.z_code, r.leg1_date.day, r.leg1_date.month) == (
        wanted.x_code, wanted.z_code, wanted.leg1_date.day, wanted.leg1_date.month)])
    assert not any("flights.parquet" in name for name in one.inputFiles())
    assert trips.find_trips(spark, scratch_dir, airports, x_code="no such code").count() == 0
    assert trips.find_trips(spark, scratch_dir, airports, day=31, month=2).count() == 0


def test_one_trip_is_looked_up_in_the_store(spark, odd_dir, scratch_dir, batches):
    want = trips.best_trip_lookup(spark, odd_dir).collect()
    for batch in batches[:3]:
        trips.refresh_trips(spark, batch, scratch_dir)
    found = trips.best_trip_lookup(spark, odd_dir, folder=scratch_dir)
    assert found.collect() == want and want
    assert not any("flights.parquet" in name for name in found.inputFiles())


def test_a_stopped_refresh_does_not_count(spark, odd_dir, scratch_dir, batches, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")

    trips.refresh_trips(spark, batches[0], scratch_dir)
    before = _rows(trips.stored_trips(spark, scratch_dir).select(trips.TRIP_KEY))
    with monkeypatch.context() as patch:
        patch.setattr(increments, "finish_refresh", stop)
        with pytest.raises(RuntimeError):
            trips.refresh_trips(spark, batches[1], scratch_dir)
    assert_same_rows(_rows(trips.stored_trips(spark, scratch_dir).select(trips.TRIP_KEY)), before)
    for batch in batches[1:3]:
        trips.refresh_trips(spark, batch, scratch_dir)
    assert_same_rows(_rows(trips.stored_trips(spark, scratch_dir).select(TRIP_COLUMNS)),
                     _rows(trips.best_two_leg_trips(spark, odd_dir)))


def _scores(routes: dict[tuple[int, int], int]) -> dict[int, float]:
    """Importance by solving the equations of all airports at once."""
    names = sorted({a for route in routes for a in route})
    flow = np.zeros((len(names), len(names)))
    for (x, y), n in routes.items():
        flow[names.index(y), names.index(x)] = n
    out = flow.sum(axis=0)
    flow = np.where(out > 0, flow / np.maximum(out, 1), 1 / len(names))
    return dict(zip(names, np.linalg.solve(np.eye(len(names)) - 0.85 * flow, np.full(len(names), 0.15 / len(names)))))


@pytest.mark.parametrize("routes", [
    {(1, 2): 5, (2, 1): 3, (2, 3): 4, (4, 4): 2, (4, 2): 1, (5, 6): 7, (6, 5): 7, (5, 1): 1},  # 3 is a dead end, 4 has loops
    {(1, 2): 1, (2, 1): 1, (1, 3): 9, (3, 1): 9},                                            # never settles without damping
    {(1, 2): 4},
])
def test_network_importance(spark, scratch_dir, routes):
    rows = [(x, y, False, False) for (x, y), n in routes.items() for _ in range(n)] + [(8, 9, True, False), (9, 1, False, True)]
    flights = spark.createDataFrame(rows, "origin_airport_id int, dest_airport_id int, cancelled boolean, diverted boolean")
    got = {r.airport_id: r.score for r in network_importance(flights, scratch_dir).collect()}
    assert got == pytest.approx(_scores(routes), rel=1e-6) and sum(got.values()) == pytest.approx(1)


def test_no_flights_have_no_importance(spark, scratch_dir):
    none = spark.createDataFrame([], "origin_airport_id int, dest_airport_id int, cancelled boolean, diverted boolean")
    assert network_importance(none, scratch_dir).count() == 0


def test_outlook_beats_plain_averages(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = comparisons.route_carrier_outlook(spark, data_dir).toPandas()
    done = pd.read_parquet(f"{data_dir}/flights.parquet").query("~cancelled & ~diverted & arr_delay.notna()")
    earlier, latest = done[done.year < done.year.max()], done[done.year == done.year.max()]
    keys = ["origin_airport_id", "dest_airport_id", "airline_id"]
    average = earlier.arr_delay.mean()
    plain = latest.join(earlier.groupby(keys).arr_delay.mean().rename("p"), on=keys).p.fillna(average)
    expected = latest.merge(got, on=keys, how="left")
    error = ((expected.arr_delay - expected.expected_delay) ** 2).mean()
    assert error < ((latest.arr_delay - average) ** 2).mean() and error < ((latest.arr_delay - plain) ** 2).mean()
    assert got.flights.sum() == len(latest) and got.expected_delay.notna().all()
    best = got.sort_values([*keys[:2], "expected_delay", "airline_id"])
    assert (best.groupby(keys[:2]).cumcount() + 1 == best["rank"]).all()
