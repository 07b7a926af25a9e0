"""Queries without a SQL statement checked against direct computations on the same rows."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from trimwise.functions.geo import vincenty_km_np
from trimwise.operators.models import FORECAST_FEATURES
from trimwise.plans.pipeline import Pipeline
from trimwise.settings import QUICK, Settings


@pytest.fixture(scope="module")
def pipe(spark, data_dir):
    return Pipeline(spark, f"{data_dir}/sf0.1", Settings(model=QUICK))


def test_nearest_station_is_the_closest_observed_station(pipe):
    subs = pipe.raw.substations.toPandas().dropna(subset=["latitude", "longitude"])
    observed = {r[0] for r in pipe.weather.select("weather_stn").distinct().collect()}
    st = pipe.raw.weather_stations.toPandas().dropna(subset=["latitude", "longitude"])
    st = st[st.wthrstationid.isin(observed)]
    got = {r.substation: (r.station, r.distance_km) for r in pipe.nearest_station.collect()}
    assert len(got) == subs.substation.str.zfill(3).nunique()
    for s in subs.itertuples():
        d = vincenty_km_np(np.full(len(st), s.latitude), np.full(len(st), s.longitude), st.latitude.to_numpy(), st.longitude.to_numpy())
        best = min(zip(np.round(d, 9), st.wthrstationid))
        station, dist = got[s.substation.zfill(3)]
        assert station == best[1] and math.isclose(dist, best[0], rel_tol=1e-9)


def test_weather_interval_stats(pipe):
    w = pipe.weather.toPandas()
    stats = pipe.weather_interval_stats.toPandas()
    measures = ["temperature_f", "dew_point_f", "humidity", "sea_level_pressure_in", "visibility_miles",
                "wind_speed_mph", "gust_speed_mph", "cloud_cover", "precipitation_in"]
    w = w.dropna(subset=measures)
    for r in stats.head(5).itertuples():
        x = w[(w.weather_stn == r.station) & (w.year >= r.year - 4) & (w.year <= r.year)]
        for m in ("temperature_f", "precipitation_in"):
            assert math.isclose(getattr(r, f"{m}_mean"), x[m].mean(), rel_tol=1e-9)
            assert math.isclose(getattr(r, f"{m}_std"), x[m].std(ddof=1), rel_tol=1e-9)
            assert math.isclose(getattr(r, f"{m}_p25"), x[m].quantile(0.25), rel_tol=1e-9)
            assert getattr(r, f"{m}_max") == x[m].max()


def test_latest_cycle_and_splits(pipe):
    m = pipe.master.select("circuit", "year", "customers").toPandas()
    expected = m[m.year != 2017].groupby("circuit").year.max().to_dict()
    got = {r.circuit: r.year for r in pipe.latest_cycle.collect()}
    assert got == expected
    split = pipe.split_train_test.toPandas()
    assert len(split) == len(m)
    share = (split.split == "test").mean()
    assert abs(share - 0.2) <= 0.02 + 2 / math.sqrt(len(split))
    again = pipe.split_train_test.toPandas()
    assert split.sort_values(["circuit", "year"]).split.tolist() == again.sort_values(["circuit", "year"]).split.tolist()
    by_year = pipe.split_by_year.toPandas()
    assert ((by_year.split == "test") == (by_year.year == 2016)).all()


def test_nearest_examples(pipe):
    train = pipe.work_training_rows.toPandas()
    probes = pipe.forecast_features.toPandas()
    x = train[FORECAST_FEATURES].astype(float)
    mean, sd = x.mean(), x.std(ddof=0)
    scale = lambda df: ((df[FORECAST_FEATURES].astype(float) - mean) / sd.replace(0, np.nan)).fillna(0.0).to_numpy()
    zt, zp = scale(train), scale(probes)
    got = {}
    for r in pipe.nearest_examples.collect():
        got.setdefault((r.circuit, r.year), []).append((r.rank, r.example_circuit, r.example_year))
    for i, p in enumerate(probes.itertuples()):
        d = np.round(np.sqrt(((zt - zp[i]) ** 2).sum(axis=1)), 9)
        order = sorted(range(len(train)), key=lambda j: (d[j], train.circuit[j], train.year[j]))[:5]
        expected = [(k + 1, train.circuit[j], int(train.year[j])) for k, j in enumerate(order)]
        assert sorted(got[(p.circuit, p.year)]) == expected


def test_similar_by_cost(pipe):
    probes = pipe.circuit_work_forecast.filter("PREDICTION_IND = 1").select("CIRCUIT_NM", "MTNS_YR", "TOTAL_COST_AMT").toPandas()
    cands = pipe.master.select("circuit", "year", "curr_total_cost").toPandas()
    expected = Counter()
    for p in probes.itertuples():
        for c in cands.itertuples():
            if 0.98 * p.TOTAL_COST_AMT < c.curr_total_cost < 1.02 * p.TOTAL_COST_AMT:
                expected[(p.CIRCUIT_NM, p.MTNS_YR, c.circuit, c.year)] += 1
    got = Counter((r.circuit, r.year, r.match_circuit, r.match_year) for r in pipe.similar_by_cost.collect())
    assert got == expected


def test_every_projected_cycle_gets_a_forecast(pipe):
    wanted = Counter((r.circuit, r.next_year) for r in pipe.next_cycle_years.collect())
    rows = pipe.circuit_work_forecast.select("CIRCUIT_NM", "MTNS_YR", "PREDICTION_IND").collect()
    assert Counter((r.CIRCUIT_NM, r.MTNS_YR) for r in rows if r.PREDICTION_IND == 1) == wanted


def test_training_keeps_repeated_master_rows(pipe):
    complete = pipe.master.toPandas().dropna()
    complete = complete[complete.year < 2017]
    got = Counter((r.circuit, r.year) for r in pipe.work_training_rows.select("circuit", "year").collect())
    assert got == Counter(zip(complete.circuit, complete.year))
    assert pipe.circuit_work_forecast.filter("PREDICTION_IND = 0").count() == len(complete)
