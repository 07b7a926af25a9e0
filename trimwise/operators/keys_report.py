"""The circuit keys each source produces from its raw spellings.

Sources spell circuits differently and each has its own normalizer; this report lists every
distinct raw spelling per source beside the key it becomes, so mismatches between sources can be
seen before they silently drop rows from joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trimwise.functions.keys import crew_key, feeder_key, schedule_key, substation_key, timesheet_key


def raw_circuit_keys(raw) -> DataFrame:
    """One row per (source, distinct non-null raw spelling) with that source's circuit key."""
    specs = [
        ("timesheet", raw.timesheets, "linename", timesheet_key),
        ("crew", raw.crew_lines, "linename", crew_key),
        ("schedule", raw.trim_schedule, "linename", schedule_key),
        ("feeder", raw.outages, "supply_fdr_curr", feeder_key),
        ("feeder", raw.canopy_samples, "feeder2_num", feeder_key),
        ("substation", raw.substations, "substation", substation_key),
    ]
    out = None
    for source, df, col, rule in specs:
        vals = df.select(F.col(col).alias("raw")).filter(F.col("raw").isNotNull()).distinct()
        part = vals.select(F.lit(source).alias("source"), "raw", rule(F.col("raw")).alias("circuit"))
        out = part if out is None else out.unionByName(part)
    return out.distinct()
