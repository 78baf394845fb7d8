"""Popularity fits checked against brute-force NumPy computations."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from tarmac.functions.special import hurwitz_zeta
from tarmac.plans import airports


def _traffic(spark, data_dir) -> pd.Series:
    flights = spark.read.parquet(f"{data_dir}/flights.parquet").toPandas()
    done = flights[~flights.cancelled & ~flights.diverted]
    both = pd.concat([done.origin_airport_id, done.dest_airport_id])
    return both.value_counts()


def _zeta(a: float, q: float, terms: int = 200_000) -> float:
    k = np.arange(terms, dtype=float)
    return float(np.sum((q + k) ** -a) + (q + terms) ** (1 - a) / (a - 1)
                 + 0.5 * (q + terms) ** -a)


def test_hurwitz_zeta_against_direct_sum():
    for a, q in [(1.3, 1.0), (2.0, 1.0), (2.5, 7.0), (1.8, 150.0), (3.2, 40.0)]:
        assert hurwitz_zeta(a, q) == pytest.approx(_zeta(a, q), rel=1e-8)
    assert hurwitz_zeta(2.0, 1.0) == pytest.approx(math.pi ** 2 / 6, rel=1e-10)


def _brute_force_fit(x: np.ndarray, min_tail: int = 10):
    best = None
    values = np.unique(x)
    for m in values:
        tail = x[x >= m]
        n = len(tail)
        if n < min_tail:
            continue
        s = np.log(tail).sum()

        def loglik(a):
            return -a * s - n * math.log(_zeta(a, m, 20_000))

        lo, hi = 1.0 + 1e-6, 20.0
        for _ in range(80):
            c, d = lo + (hi - lo) / 3, hi - (hi - lo) / 3
            if loglik(c) < loglik(d):
                lo = c
            else:
                hi = d
        a = (lo + hi) / 2
        z = _zeta(a, m, 20_000)
        ks = 0.0
        for v in np.unique(tail):
            emp = np.count_nonzero(tail <= v) / n
            fit = 1 - _zeta(a, v + 1, 20_000) / z
            ks = max(ks, abs(emp - fit))
        if best is None or ks < best[2] - 1e-12:
            best = (int(m), a, ks, n)
    return best


def test_powerlaw_fit_matches_brute_force(spark, small_dir):
    x = _traffic(spark, small_dir).to_numpy().astype(float)
    want = _brute_force_fit(x)
    got = airports.popularity_powerlaw_mle(spark, small_dir).collect()
    assert len(got) == 1
    row = got[0]
    assert row.xmin == want[0]
    assert row.tail_airports == want[3]
    assert row.alpha == pytest.approx(want[1], abs=1e-4)
    assert row.ks == pytest.approx(want[2], abs=1e-4)


def test_rank_size_fits_match_least_squares(spark, odd_dir):
    traffic = _traffic(spark, odd_dir)
    frame = pd.DataFrame({"airport_id": traffic.index, "traffic": traffic.values})
    frame = frame.sort_values(["traffic", "airport_id"], ascending=[False, True])
    n = len(frame)
    rank = np.arange(1, n + 1, dtype=float)
    y = np.log(frame.traffic.to_numpy(dtype=float))
    xs = {
        "zipf": np.log(rank),
        "exponential": rank,
        "lognormal": np.array([NormalDist().inv_cdf(1 - (r - 0.5) / n) for r in rank]),
    }
    got = {r.model: r for r in airports.airport_popularity_fit(spark, odd_dir).collect()}
    assert set(got) == set(xs)
    for model, x in xs.items():
        slope, intercept = np.polyfit(x, y, 1)
        r2 = np.corrcoef(x, y)[0, 1] ** 2
        assert got[model].airports == n
        assert got[model].slope == pytest.approx(slope, rel=1e-4, abs=1e-4)
        assert got[model].intercept == pytest.approx(intercept, rel=1e-4, abs=1e-4)
        assert got[model].r2 == pytest.approx(r2, rel=1e-4, abs=1e-4)


def test_steep_power_laws_are_found():
    from tarmac.functions.special import log_hurwitz_zeta, powerlaw_alpha

    # Tails within a few percent of their cutoff have exponents far above 20.
    xmin, tail = 1000.0, np.array([1000, 1005, 1010, 1020, 1040], float)
    found = float(powerlaw_alpha([xmin], [5], [np.log(tail).sum()])[0])

    def likelihood(alpha):
        relative = (1 + np.arange(200_000) / xmin) ** -alpha  # the terms of the zeta function over the first
        return 5 * (alpha * np.log(xmin) - np.log(relative.sum())) - alpha * np.log(tail).sum()

    assert 50 < found < 100
    assert likelihood(found) >= max(likelihood(found * 0.999), likelihood(found * 1.001))
    assert float(log_hurwitz_zeta(400.0, 900.0)) < -2700
