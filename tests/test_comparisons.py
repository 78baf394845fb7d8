"""Answers served from their store, the chance of a late arrival, and loads that stop halfway."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.plans import answers, comparisons, routes
from tarmac.sources import flight_table

from helpers import assert_same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_answers_are_served_by_code(spark, odd_dir, scratch_dir):
    path = f"{scratch_dir}/answers"
    answers.store_airport_answers(spark, odd_dir, path)
    everything = answers.find_airport_answers(spark, path)
    means = everything.where("question = 'route_mean'").select("origin_airport_id", "dest_airport_id", "num_flights", "value")
    assert_same_rows(_rows(means), _rows(routes.route_mean_arrival_delay(spark, odd_dir)))
    code = everything.where("origin_code IS NOT NULL").first().origin_code
    found = answers.find_airport_answers(spark, path, f" {code.lower()} ")
    assert_same_rows(_rows(found), _rows(everything.where(F.upper("origin_code") == code.upper())))
    assert answers.find_airport_answers(spark, path, "no such code").isEmpty()


def test_late_arrivals_beat_the_average(spark, small_dir):
    got = comparisons.late_arrival_prediction(spark, small_dir).toPandas()
    flights = spark.read.parquet(f"{small_dir}/flights.parquet").where("NOT cancelled AND NOT diverted AND arr_delay IS NOT NULL").toPandas()
    latest = flights.year.max()
    assert got.flights.sum() == (flights.year == latest).sum()
    assert got.late_flights.sum() == ((flights.year == latest) & (flights.arr_delay >= 15)).sum()
    assert got.late_probability.between(0, 1, inclusive="neither").all()

    def loss(p):
        return -(got.late_flights * np.log(p) + (got.flights - got.late_flights) * np.log(1 - p)).sum() / got.flights.sum()

    assert loss(got.late_probability) < loss((flights[flights.year < latest].arr_delay >= 15).mean())


def test_stopped_load_is_repeated_whole(spark, odd_dir, scratch_dir, monkeypatch):
    lines, table = spark.read.parquet(f"{odd_dir}/flight_csv_lines.parquet"), f"{scratch_dir}/table"
    want = flight_table.load_extracts(spark, lines, f"{scratch_dir}/whole")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(flight_table, "finish_load", stop)
        with pytest.raises(RuntimeError):
            flight_table.load_extracts(spark, lines, table)
    flight_table.load_extracts(spark, lines, table)
    again = flight_table.load_extracts(spark, lines, table)
    assert_same_rows(_rows(again.drop("flight_id")), _rows(want.drop("flight_id")))
    assert again.select("flight_id").distinct().count() == again.count()
    assert_same_rows(_rows(flight_table.read_quarantine(spark, table)),
                     _rows(flight_table.read_quarantine(spark, f"{scratch_dir}/whole")))
