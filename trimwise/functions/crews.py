"""Crew-type labels.

Contractors type crew labels by hand. A label is first turned into a slug (lower case, each run of
non-word characters replaced by ``_``) and the slug is looked up in a fixed map of crew classes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Slug -> crew class. These spellings and classes are the program's fixed vocabulary.
CREW_CLASS_BY_SLUG = {
    "planner": "jobplanner",
    "jobplanner": "jobplanner",
    "manual": "climbing",
    "climbing": "climbing",
    "climbing_t": "climbing",
    "mower": "mowing",
    "mowing_t": "mowing",
    "70": "bucket",
    "070": "bucket",
    "bucket": "bucket",
    "abo": "other",
    "gcl": "other",
    "2": "other",
    "02": "other",
    "wr_781": "other",
    "wr_1251": "other",
    "jarraff": "jarraff",
    "helicopter": "helicopter",
    "tractor": "tractor",
}
# The one slug whose class depends on the rule: lenient counts it as other, strict as metro.
MACKENZIE = "mackenzie"

# Every crew class a strict record can carry, in the order published.
CREW_CLASSES = ["jobplanner", "climbing", "mowing", "bucket", "other", "jarraff", "helicopter", "tractor", "metro"]


def slug(c: Column) -> Column:
    """Lower case, then each run of (Unicode) non-word characters becomes ``_``."""
    return F.regexp_replace(F.lower(c), r"(?U)\W+", "_")


def _class_map() -> Column:
    items = []
    for k, v in CREW_CLASS_BY_SLUG.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def lenient_class(c: Column) -> Column:
    """Crew class where unknown labels and mackenzie count as ``other``; null label gives null."""
    return F.when(c.isNotNull(), F.coalesce(F.try_element_at(_class_map(), slug(c)), F.lit("other")))


def strict_class(c: Column) -> Column:
    """Crew class where mackenzie is ``metro`` and unknown labels give null."""
    s = slug(c)
    return F.when(s == MACKENZIE, F.lit("metro")).otherwise(F.try_element_at(_class_map(), s))
