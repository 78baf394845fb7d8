"""Shapes of the physical plans: what must and must not appear."""

from __future__ import annotations

import inspect

import pytest
from tarmac.plans import airports, carriers, comparisons
from tarmac.sources.tables import flights
# Jobs whose work is a pandas function on the executors by design.
PYTHON_JOBS = {"popularity_model_test", "popularity_powerlaw_mle"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_completed_filter_reaches_the_scan(spark, small_dir):
    plan = plan_text(carriers.carrier_delay_stats(spark, small_dir))
    assert "PushedFilters: [IsNotNull(cancelled), IsNotNull(diverted), Not(EqualTo(cancelled,true))" in plan \
        or "PushedFilters: [IsNotNull(cancelled), IsNotNull(diverted), EqualTo(cancelled,false)" in plan
    assert "ReadSchema: struct<airline_id:int,arr_delay:bigint,cancelled:boolean,diverted:boolean>" in plan


def test_name_joins_are_broadcast(spark, small_dir):
    plan = plan_text(carriers.carrier_report_lines(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_power_law_fit_uses_arrow_batches(spark, small_dir):
    plan = plan_text(airports.popularity_powerlaw_mle(spark, small_dir))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_trip_legs_share_one_scan(spark, small_dir):
    from tarmac.operators import trips as trip_ops
    from tarmac.sources.tables import flights

    for build in (trip_ops.best_two_leg_trips, trip_ops.two_leg_connections):
        df = build(flights(spark, small_dir))
        df.collect()
        assert "ReusedExchange" in plan_text(df)


def grouped_in_input_splits(df) -> bool:
    """Whether rows are grouped before they are dealt out, which holds nearly every row of a split in memory."""
    return "Aggregate" in plan_text(df).rsplit("Exchange", 1)[1]


def test_aircraft_days_are_not_grouped_in_input_splits(spark, small_dir):
    assert not grouped_in_input_splits(comparisons.aircraft_delay_propagation(spark, small_dir))
