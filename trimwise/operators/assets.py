"""Circuit register and canopy (GIS) samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trimwise.functions.keys import feeder_key
from trimwise.functions.numeric import exact_sum

ORIENTATIONS = ["Horizontal", "Other", "Vertical"]


def circuit_register_clean(register: DataFrame) -> DataFrame:
    """One row per live register row: circuit key, operating centre, customers, miles, voltage digits."""
    kept = register.filter(~F.col("feeder").eqNullSafe("DEAD"))
    digits = F.regexp_replace(F.col("src_volts_class"), "[^0-9]", "")
    return kept.select(
        F.concat(F.substring("feeder", 1, 3), F.lit("-"), F.substring("feeder", 4, 3)).alias("circuit"),
        F.col("src_op_center").alias("op_center"),
        "customers", "oh_mile", "ug_mile",
        F.when(F.length(digits) > 0, digits.try_cast("int")).alias("voltage"),
    )


def line_phases(c):
    """First character of the phase configuration as a count; 1 when missing or not a digit."""
    first = F.substring(c, 1, 1)
    return F.when(c.isNull() | ~first.rlike("^[0-9]$"), F.lit(1)).otherwise(first.cast("int"))


def phase_orientation(c):
    """Conductor orientation from ``phases,ORIENTATION,order``; any other shape counts as Horizontal."""
    parts = F.split(c, ",", -1)
    second = F.get(parts, 1)
    three = F.coalesce(F.size(parts) == 3, F.lit(False))
    return (
        F.when(~three, F.lit("Horizontal"))
        .when(second.contains("HORIZONTAL"), F.lit("Horizontal"))
        .when(second.contains("VERTICAL"), F.lit("Vertical"))
        .otherwise(F.lit("Other"))
    )


def gis_features(samples: DataFrame) -> DataFrame:
    """Per circuit: usual phase count, usual orientation (as indicators too) and mean canopy cover."""
    s = samples.select(
        feeder_key(F.col("feeder2_num"), null_as_sentinel=True).alias("circuit"),
        line_phases(F.col("phase_config")).alias("phases"),
        phase_orientation(F.col("phase_config")).alias("orientation"),
        "rastervalu",
    )
    g = s.groupBy("circuit").agg(
        F.mode("phases", True).alias("line_phases"),
        F.mode("orientation", True).alias("orientation"),
        (exact_sum(F.col("rastervalu")) / F.count("rastervalu")).alias("canopy_cover"),
    )
    return g.select(
        "circuit", "line_phases", "orientation", "canopy_cover",
        *[(F.col("orientation") == o).cast("int").alias(o) for o in ORIENTATIONS],
    )
