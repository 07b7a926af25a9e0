"""Peer pools and crew scores equal a direct computation of their rules."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from trimwise.operators.similarity import SCORING_FEATURES
from trimwise.plans.pipeline import Pipeline


@pytest.fixture(scope="module")
def pipe(spark, data_dir):
    return Pipeline(spark, f"{data_dir}/sf0.01")


def _centre_order(pdf, qi):
    x = pdf[SCORING_FEATURES].astype(float).replace([np.inf, -np.inf], np.nan)
    x = x.fillna(x.median())
    z = ((x - x.mean()) / x.std(ddof=0).replace(0, np.nan)).fillna(0.0).to_numpy()
    d = np.round(np.sqrt(((z - z[qi]) ** 2).sum(axis=1)), 9)
    qc = pdf.at[qi, "op_center"]
    same = (pdf["op_center"] == qc).to_numpy() if pd.notna(qc) else np.zeros(len(pdf), bool)
    return sorted(pdf.index, key=lambda j: (not same[j], d[j], j != qi, pdf.at[j, "circuit"], pdf.at[j, "year"], pdf.at[j, "dup"]))


def test_peer_pool_rule(pipe):
    m = pipe.master_rows.select("circuit", "year", "dup", "op_center", *SCORING_FEATURES).toPandas()
    m = m.loc[:, ~m.columns.duplicated()].sort_values(["circuit", "year", "dup"]).reset_index(drop=True)
    totals = {(r.circuit, r.year, r.crew_class): r.rows for r in pipe.crew_type_totals.collect()}
    got = {}
    for r in pipe.peer_pool.collect():
        got.setdefault((r.circuit, r.year, r.crew_class), []).append((r.position, r.peer_circuit, r.peer_year))
    scored = pipe.scored_cycles.collect()
    assert scored, "the test tables should have cycles to score"
    for s in scored:
        qi = m.index[(m.circuit == s.q_circuit) & (m.year == s.q_year) & (m.dup == s.q_dup)][0]
        order = _centre_order(m, qi)
        for cls in ("bucket", "climbing"):
            cum, reach = 0, None
            for pos, j in enumerate(order, start=1):
                cum += totals.get((m.at[j, "circuit"], int(m.at[j, "year"]), cls), 0)
                if cum >= 200 and reach is None:
                    reach = pos
            size = len(order) if reach is None else min(len(order), 5 + 10 * math.ceil(max(reach - 5, 0) / 10))
            expected = [(p, m.at[j, "circuit"], int(m.at[j, "year"])) for p, j in enumerate(order[:size], start=1)]
            assert sorted(got[(s.circuit, s.year, cls)]) == expected


def test_scores_follow_percentile_rule(pipe):
    peers = pipe.peer_efficiency.toPandas()
    scores = pipe.crew_productivity_scoring.toPandas()
    assert len(scores) > 0
    s = scores["MO_PRODUCTIVITY_SCORE"].dropna()
    assert ((s >= 0) & (s <= 100)).all()
    assert set(scores["MO_WEATHER_TYPE_SCORE"].unique()) <= {0, 1}
    # recompute every score from the pool efficiencies of its key
    lines = pipe.scoring_lines.toPandas()
    rates = pipe.standard_rates.toPandas()
    rows = lines[(lines.brush_flag == 0) & (lines.year == 2017)].merge(rates, on=["circuit", "year", "crew_class"], how="left")
    pools = {k: np.sort(g.efficiency.to_numpy()) for k, g in peers.groupby(["circuit", "year", "crew_class"])}
    expected = []
    for r in rows.itertuples():
        pool = pools.get((r.circuit, r.year, r.crew_class))
        if pool is None or r.totalhours == 0 or r.crew_class not in ("bucket", "climbing") or pd.isna(r.hr_per_trim):
            expected.append(None)
            continue
        earned = r.nooftrims * r.hr_per_trim + r.noofremovals * r.hr_per_rem + r.brush * r.hr_per_brush
        e = earned / r.totalhours
        low, high = int((pool < e).sum()), int((pool <= e).sum())
        expected.append((low + high + (1 if high > low else 0)) * 50 / len(pool))
    got = sorted((x if not pd.isna(x) else -1.0) for x in scores["MO_PRODUCTIVITY_SCORE"])
    want = sorted((x if x is not None else -1.0) for x in expected)
    assert len(got) == len(want)
    assert np.allclose(got, want)
