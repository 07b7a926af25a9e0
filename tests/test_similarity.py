"""Similar-cycle rankings equal a brute-force computation of the same rules on the master table."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from trimwise.functions.keys import pack_cycle
from trimwise.operators.similarity import (
    BRUSH_FEATURES,
    REMOVAL_FEATURES,
    SCORING_FEATURES,
    TRIM_FEATURES,
    comparable_circuits,
    number_copies,
    similar_cycles,
    similar_cycles_by_centre,
)
from trimwise.plans.pipeline import Pipeline


@pytest.fixture(scope="module")
def master(spark, data_dir):
    return Pipeline(spark, f"{data_dir}/sf0.01").master


def _brute(pdf: pd.DataFrame, k: int, by_centre: bool, features: list[str] = SCORING_FEATURES) -> set:
    pdf = pdf.sort_values(["circuit", "year", "customers", "oh_mile", "ug_mile", "voltage", "op_center"],
                          na_position="last").reset_index(drop=True)
    pdf["dup"] = pdf.groupby(["circuit", "year"]).cumcount() + 1
    x = pdf[features].astype(float).replace([np.inf, -np.inf], np.nan)
    x = x.fillna(x.median())
    sd = x.std(ddof=0)
    z = ((x - x.mean()) / sd.replace(0, np.nan)).fillna(0.0).to_numpy()
    out = set()
    for qi in pdf.index[pdf["dup"] == 1]:
        d = np.round(np.sqrt(((z - z[qi]) ** 2).sum(axis=1)), 9)
        qc = pdf.at[qi, "op_center"]
        same = (pdf["op_center"] == qc).to_numpy() if by_centre and pd.notna(qc) else np.zeros(len(pdf), bool)
        order = sorted(pdf.index, key=lambda j: (not same[j] if by_centre else False, d[j], j != qi,
                                                 pdf.at[j, "circuit"], pdf.at[j, "year"], pdf.at[j, "dup"]))
        for rank, j in enumerate(order[: k + 1]):
            out.add((pdf.at[qi, "circuit"], int(pdf.at[qi, "year"]), pdf.at[j, "circuit"], int(pdf.at[j, "year"]), rank))
    return out


@pytest.mark.parametrize("by_centre", [False, True])
def test_rankings_match_brute_force(master, by_centre):
    k = 10
    cols = ["circuit", "year", "customers", "op_center", "ug_mile", "voltage"]
    pdf = master.select(*cols, *SCORING_FEATURES).toPandas()
    f = similar_cycles_by_centre if by_centre else similar_cycles
    got = {(r.query_circuit, r.query_year, r.circuit, r.year, r.rank) for r in f(master, k=k).collect()}
    assert got == _brute(pdf, k, by_centre)


def test_copies_with_equal_customers_are_ordered_by_miles_before_centre(spark):
    rows = [("a", 2010, 5.0, "East", 9.0, 1.0, 12.0), ("a", 2010, 5.0, "West", 3.0, 1.0, 12.0), ("a", 2010, 5.0, "North", 3.0, 1.0, 12.0), ("a", 2010, None, "A", 1.0, 1.0, 1.0)]
    copies = number_copies(spark.createDataFrame(rows, "circuit string, year int, customers double, op_center string, oh_mile double, ug_mile double, voltage double"))
    assert [r.op_center for r in copies.orderBy("dup").collect()] == ["North", "West", "East", "A"]


def test_comparable_circuits_match_brute_force(spark):
    k, rng = 6, np.random.default_rng(4)
    pdf = pd.DataFrame(rng.normal(size=(30, len(SCORING_FEATURES))).round(1), columns=SCORING_FEATURES)
    pdf.loc[3:5, "canopy_cover"], pdf.loc[7, "oh_mile"] = np.nan, np.inf
    pdf["circuit"], pdf["year"] = [f"c{i % 10}" for i in range(30)], [2010 + i // 10 for i in range(30)]
    pdf["op_center"] = [None if i % 10 == 9 else "East" if i % 10 < 7 else "West" for i in range(30)]
    pdf["customers"], pdf["ug_mile"], pdf["voltage"] = 1.0, 1.0, 12.0
    master = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None).values.tolist(), ", ".join(f"{c} {'string' if c in ('circuit', 'op_center') else 'int' if c == 'year' else 'double'}" for c in pdf))
    latest = number_copies(master).filter("year = 2012").select("circuit", "year", "dup")
    found = comparable_circuits(master, latest, k).toPandas()
    assert len(found) == 10 * k
    names = {r.name: r.circuit for r in latest.select(pack_cycle(F.col("circuit"), F.col("year")).alias("name"), "circuit").collect()}
    for kind, features in (("Trim", TRIM_FEATURES), ("Removal", REMOVAL_FEATURES), ("Brush", BRUSH_FEATURES)):
        ranked = sorted((q, rank, c, year) for q, of, c, year, rank in _brute(pdf, k, True, features) if of == 2012 and (c, year) != (q, 2012))
        want = {q: [(c, year) for other, _, c, year in ranked if other == q] for q in names.values()}
        rows = found.sort_values("Compare_Order").groupby("Circuit_Name")
        assert {names[name]: list(zip(g[f"{kind}_Circuit_Name"], g[f"{kind}_Circuit_Name_year"])) for name, g in rows} == want
