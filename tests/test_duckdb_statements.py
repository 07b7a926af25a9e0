"""Each query that has reference SQL gives the same rows in Spark and in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from tests.conftest import assert_same_rows
from trimwise.operators.sql import statements
from trimwise.plans import queries

RAW = ["timesheets", "crew_lines", "trim_schedule", "circuit_register", "canopy_samples", "outages",
       "weather_obs", "weather_stations", "substations", "whatif_scenarios"]
SETS = ["sf0.01", "odd"]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


@pytest.mark.parametrize("table_set", SETS)
@pytest.mark.parametrize("name", sorted(statements()))
def test_query_matches_reference_sql(spark, data_dir, name, table_set):
    folder = f"{data_dir}/{table_set}"
    df = getattr(queries, name)(spark, folder)
    cols, expected = duck_rows(folder, statements()[name])
    assert df.columns == cols
    assert_same_rows([tuple(r) for r in df.collect()], expected)
