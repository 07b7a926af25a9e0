"""trimwise: vegetation-management analytics for electric distribution circuits on Apache Spark.

The package turns crew timesheets, trim schedules, circuit records, canopy samples, outage logs and
daily weather into one feature row per circuit and maintenance cycle, and uses it to forecast the
next trim's work and cost, estimate outage risk after a trim, score crew productivity against
similar circuits, list comparable circuits and evaluate what-if estimates.

Layout:
    functions/   column expressions (key normalizers, crew-type map, division rules)
    sources/     readers for the raw inputs and versioned, atomic table publishing
    operators/   DataFrame -> DataFrame building blocks, one module per subject
    plans/       jobs of (spark, input_dir) that read the raw tables and compose operators
    streaming/   incremental ingest of timesheet and weather feeds
"""

from trimwise.settings import Settings

__all__ = ["Settings"]
