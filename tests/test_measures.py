"""Rankings by a chosen measure, checked against pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tarmac.plans import carriers, routes


def _measures(spark, data_dir, keys, delay):
    flights = spark.read.parquet(f"{data_dir}/flights.parquet").toPandas()
    done = flights[~flights.cancelled & ~flights.diverted & flights[delay].notna()]
    g = done.groupby(keys)[delay]
    out = pd.DataFrame({
        "n": g.count(),
        "mean": g.mean(),
        "sd": g.std(ddof=1).fillna(0.0),
        "p95": g.quantile(0.95, interpolation="linear"),
        "late": g.apply(lambda s: float(np.mean(s >= 15))),
    }).reset_index()
    out["score"] = out["mean"] + 2 * out["sd"]
    return out


@pytest.mark.parametrize("metric,column", [("mean", "mean"), ("p95", "p95"),
                                           ("late_share", "late")])
def test_top_carriers_by_metric(spark, odd_dir, metric, column):
    want = _measures(spark, odd_dir, ["airline_id"], "arr_delay").sort_values(
        [column, "airline_id"]).head(10)
    got = carriers.top_carriers(spark, odd_dir, metric=metric).orderBy("rank").collect()
    assert [r.airline_id for r in got] == list(want.airline_id)
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    if metric != "mean":
        for r, (_, w) in zip(got, want.iterrows()):
            assert r.p95_delay == pytest.approx(w.p95)
            assert r.late_share == pytest.approx(w.late)
            assert r.score == pytest.approx(w.score)


def test_origin_ranking_by_late_share(spark, odd_dir):
    keys = ["origin_airport_id", "airline_id"]
    m = _measures(spark, odd_dir, keys, "dep_delay").sort_values(
        ["origin_airport_id", "late", "airline_id"])
    m["rank"] = m.groupby("origin_airport_id").cumcount() + 1
    want = {(int(r.origin_airport_id), int(r["rank"])): int(r.airline_id)
            for _, r in m[m["rank"] <= 10].iterrows()}
    got = {(r.origin_airport_id, r.rank): r.airline_id
           for r in routes.origin_top_carriers(spark, odd_dir, metric="late_share").collect()}
    assert got == want


def test_unknown_metric_is_refused(spark, odd_dir):
    with pytest.raises(ValueError):
        carriers.top_carriers(spark, odd_dir, metric="median")


def test_min_flights_leaves_small_groups_unranked(spark, odd_dir):
    got = routes.origin_top_carriers(spark, odd_dir, min_flights=20).collect()
    assert got and all(r.num_flights >= 20 for r in got)
    every = routes.origin_top_carriers(spark, odd_dir).collect()
    assert any(r.num_flights < 20 for r in every)


@pytest.mark.parametrize("q", [0.0, 0.5, 0.95, 1.0])
def test_histogram_percentile_matches_numpy(spark, q):
    import random

    from tarmac.operators.percentiles import exact_percentile

    rng = random.Random(5)
    groups = {g: [rng.randint(-60, 200) for _ in range(rng.randint(1, 50))] for g in range(300)}
    rows = [(g, v) for g, values in groups.items() for v in values]
    df = spark.createDataFrame(rows, "g int, d long")
    got = {r.g: (r.num_flights, r.p, r.late_share)
           for r in exact_percentile(df, ["g"], "d", q, late_threshold=15).collect()}
    for g, values in groups.items():
        n, p, late = got[g]
        assert n == len(values)
        assert p == pytest.approx(float(np.percentile(values, q * 100, method="linear")))
        assert late == pytest.approx(float(np.mean(np.array(values) >= 15)))


def test_code_lookups_take_the_ranking_options(spark, odd_dir):
    by_code = routes.origin_carriers_by_code(spark, odd_dir, metric="p95", min_flights=5).collect()
    assert by_code and all(r.num_flights >= 5 and r.p95_delay is not None for r in by_code)
    ranks = {}
    for r in by_code:
        ranks.setdefault(r.origin_airport_id, []).append((r.rank, r.p95_delay, r.airline_id))
    for rows in ranks.values():
        ordered = sorted(rows)
        assert [(p, a) for _, p, a in ordered] == sorted((p, a) for _, p, a in rows)
    by_route = routes.route_top_carriers_by_codes(spark, odd_dir, metric="mean").collect()
    assert by_route
