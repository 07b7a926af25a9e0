"""Circuit key normalizers.

Each source spells a circuit (substation plus feeder) its own way, and each has its own rule for
turning the spelling into ``SSS-FFF``. The rules differ on purpose: a key is matched across sources
by exact equality, so ``12-003`` from a timesheet does not meet ``012-003`` from the schedule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zfill(c: Column, width: int) -> Column:
    """Left-pad with zeros to ``width``; longer text is kept whole (``lpad`` alone would cut it)."""
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def _hyphen_parts(c: Column) -> tuple[Column, Column]:
    parts = F.split(c, "-", -1)
    return F.get(parts, 0), F.get(parts, 1)


def timesheet_key(c: Column) -> Column:
    """Timesheet line name to circuit.

    Over 8 characters gives null. With exactly one hyphen a 1- or 2-character feeder is padded to 3
    and the substation is kept as written (``12-3`` -> ``12-003``). Anything else is read as
    characters 1-3 and 4-6 (``123456`` -> ``123-456``).
    """
    sub, fed = _hyphen_parts(c)
    one_hyphen = F.size(F.split(c, "-", -1)) == 2
    padded_fed = F.when(F.length(fed).isin(1, 2), F.lpad(fed, 3, "0")).otherwise(fed)
    by_position = F.concat(F.substring(c, 1, 3), F.lit("-"), F.substring(c, 4, 3))
    return (
        F.when(F.length(c) > 8, F.lit(None).cast("string"))
        .when(one_hyphen, F.concat(sub, F.lit("-"), padded_fed))
        .otherwise(by_position)
    )


def hyphen_key(c: Column) -> Column:
    """First two hyphen parts, each zero-filled to 3 (crew lines and hyphenated schedule names)."""
    sub, fed = _hyphen_parts(c)
    return F.concat(zfill(sub, 3), F.lit("-"), zfill(fed, 3))


def crew_key(c: Column) -> Column:
    """Crew line name to circuit; null unless the name holds a hyphen."""
    return F.when(c.contains("-"), hyphen_key(c))


def schedule_key(c: Column) -> Column:
    """Schedule line name to circuit; null where the schedule row is unusable.

    With a hyphen, as :func:`hyphen_key`. Without, exactly 6 characters read as 3 + 3.
    """
    six = F.when(F.length(c) == 6, F.concat(F.substring(c, 1, 3), F.lit("-"), F.substring(c, 4, 3)))
    return F.when(c.contains("-"), hyphen_key(c)).otherwise(six)


NO_FEEDER = "000-000"


def feeder_key(c: Column, null_as_sentinel: bool = False) -> Column:
    """Feeder number (outages, canopy samples) to circuit.

    Over 6 characters or any non-alphanumeric gives the sentinel ``000-000``; otherwise zero-fill
    to 6 and split 3 + 3 (``45003`` -> ``045-003``).
    """
    bad = (F.length(c) > 6) | c.rlike("[^A-Za-z0-9]")
    six = zfill(c, 6)
    key = F.when(bad, F.lit(NO_FEEDER)).otherwise(
        F.concat(F.substring(six, 1, 3), F.lit("-"), F.substring(six, 4, 3))
    )
    if null_as_sentinel:
        return F.when(c.isNull(), F.lit(NO_FEEDER)).otherwise(key)
    return key


def substation_key(c: Column) -> Column:
    """Substation code zero-filled to 3."""
    return zfill(c, 3)


def substation_of(circuit: Column) -> Column:
    """Substation part of an ``SSS-FFF`` circuit key."""
    return F.split_part(circuit, F.lit("-"), F.lit(1))


def pack_cycle(circuit: Column, year: Column) -> Column:
    """``SSS-FFF-YYYY`` label of a circuit-year; null in, null out."""
    return F.concat(circuit, F.lit("-"), year.cast("string"))
