"""Raw input tables.

Every input is read with its columns named and typed explicitly, never inferred. Parquet inputs are
read with the declared columns only, so the scan prunes the rest; CSV inputs are read as text and
cast with ``try_cast`` so a bad cell becomes null instead of failing the job.
"""

from __future__ import annotations

import fnmatch
import re
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared columns and types of each raw input.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "timesheets": [
        ("source_file", "string"), ("loaded_at", "timestamp"), ("activity", "string"),
        ("linename", "string"), ("tto", "string"), ("labdate", "string"), ("crew_no_1", "string"),
        ("crewtype", "string"), ("pecontractor", "string"), ("nonprodhours", "double"),
        ("noqtrspans", "double"), ("brushacres", "double"), ("noofremovals", "double"),
        ("nooftrims", "double"), ("qtrspanhours", "double"), ("brushhours", "double"),
        ("removalhours", "double"), ("trimhours", "double"), ("totalcost", "double"),
    ],
    "crew_lines": [
        ("linename", "string"), ("crew_id", "string"), ("worktype", "string"), ("uom", "string"),
        ("unit", "string"), ("date", "string"), ("contractor", "string"), ("equipment", "string"),
        ("activity", "string"), ("crewtype", "string"), ("cost_type", "string"), ("cost", "string"),
    ],
    "trim_schedule": [("linename", "string"), ("worktype", "string"), ("duedate", "string"), ("region", "string")],
    "circuit_register": [
        ("feeder", "string"), ("src_op_center", "string"), ("src_volts_class", "string"),
        ("customers", "double"), ("oh_mile", "double"), ("ug_mile", "double"),
    ],
    "canopy_samples": [("sample_id", "bigint"), ("feeder2_num", "string"), ("phase_config", "string"), ("rastervalu", "double")],
    "outages": [
        ("oas_order_no", "string"), ("supply_fdr_curr", "string"), ("year", "int"), ("cause_code", "string"),
        ("device_type", "string"), ("district", "string"), ("mins_serv_out", "double"),
        ("customers_out", "int"), ("started", "string"), ("restored", "string"), ("kind", "string"),
    ],
    "weather_obs": [
        ("weather_stn", "string"), ("cst", "string"), ("cdt", "string"), ("est", "string"), ("edt", "string"),
        ("max_temperature_f", "double"), ("max_dew_point_f", "double"), ("max_humidity", "double"),
        ("max_sea_level_pressure_in", "double"), ("max_visibility_miles", "double"),
        ("max_wind_speed_mph", "double"), ("max_gust_speed_mph", "double"), ("cloud_cover", "double"),
        ("precipitation_in", "string"), ("events", "string"),
    ],
    "weather_stations": [("wthrstationid", "string"), ("latitude", "double"), ("longitude", "double")],
    "substations": [("substation", "string"), ("sub_name", "string"), ("latitude", "double"), ("longitude", "double")],
    "whatif_scenarios": [
        ("scenario_id", "bigint"), ("circuit_id", "string"), ("year", "int"),
        ("external_trims", "double"), ("external_rem", "double"),
    ],
}


def ddl(name: str) -> str:
    return ", ".join(f"{c} {t}" for c, t in SCHEMAS[name])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` by name and cast them to the declared types."""
    cols = []
    for c, t in SCHEMAS[name]:
        if c in df.columns:
            src = df[c]
            cols.append((src if dict(df.dtypes)[c] == t else F.expr(f"try_cast(`{c}` as {t})")).alias(c))
        else:
            cols.append(F.lit(None).cast(t).alias(c))
    return df.select(*cols)


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    return conform(spark.read.parquet(path), name)


def read_csv(spark: SparkSession, path: str, name: str, positional: bool = False, **options) -> DataFrame:
    """Headed CSV, as text, bound by header name or (``positional``) by column order."""
    reader = spark.read.option("header", True).option("inferSchema", False)
    for k, v in options.items():
        reader = reader.option(k, v)
    df = reader.csv(path)
    if positional:
        names = [c for c, _ in SCHEMAS[name]]
        df = df.select(*df.columns[: len(names)]).toDF(*names[: len(df.columns)])
    else:
        df = df.toDF(*[c.strip().lower() for c in df.columns])
    return conform(df, name)


def column_name(header: str) -> str:
    """Export header to column name: word and case breaks become ``_``, all lower case
    (``Max Gust SpeedMPH`` -> ``max_gust_speed_mph``, `` Events`` -> ``events``)."""
    spaced = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", header.strip())
    return "_".join(w for w in re.split(r"[^A-Za-z0-9]+", spaced) if w).lower()


def _list_files(spark: SparkSession, folder: str, pattern: str) -> list[tuple[str, str]]:
    """(path, first line) of every file under ``folder`` whose name matches ``pattern``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    it = fs.listFiles(root, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.startswith((".", "_")) or not fnmatch.fnmatch(name, pattern):
            continue
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(st.getPath()), "UTF-8"))
        try:
            first = reader.readLine() or ""
        finally:
            reader.close()
        out.append((st.getPath().toString(), first.lstrip("\ufeff")))
    return sorted(out)


def read_csv_by_layout(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Every headed CSV file under ``folder`` matching ``pattern``, stacked by column name.

    Spark binds the columns of a multi-file CSV read by position, so files are grouped by their
    header line and each group is read on its own; the groups are then stacked by (normalized)
    column name, with columns a layout lacks left null. ``_file`` and ``_file_time`` hold each
    row's file path and modification time. Only the header lines are read on the driver.
    """
    groups: dict[str, list[str]] = {}
    for path, header in _list_files(spark, folder, pattern):
        groups.setdefault(header, []).append(path)
    out = None
    for header, paths in sorted(groups.items()):
        df = spark.read.option("header", True).option("inferSchema", False).csv(paths)
        df = df.toDF(*[column_name(c) for c in df.columns]).select(
            "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_modification_time").alias("_file_time"))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    if out is None:
        raise FileNotFoundError(f"no files matching {pattern} under {folder}")
    return out


def read_cost_exports(spark: SparkSession, folder: str, pattern: str = "*COST*") -> DataFrame:
    """Every CSV cost export under ``folder`` whose name matches ``pattern``.

    Columns are bound by header name, so exports whose column order differs still line up. The
    file name becomes ``source_file`` and, when the export has no load time, the file's
    modification time becomes ``loaded_at``.
    """
    df = read_csv_by_layout(spark, folder, pattern)
    df = df.withColumn("source_file", F.element_at(F.split(F.col("_file"), "/"), -1))
    loaded = F.col("loaded_at").try_cast("timestamp") if "loaded_at" in df.columns else F.lit(None).cast("timestamp")
    df = df.withColumn("loaded_at", F.coalesce(loaded, F.col("_file_time")))
    return conform(df, "timesheets")


def read_weather_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Daily observation files of many stations, whose date headers (CST, CDT, EST, EDT) differ.

    The station is taken from a ``station=XXX`` folder in the path, else from the file name up to
    its first ``.`` or ``_``.
    """
    df = read_csv_by_layout(spark, folder, pattern)
    from_dir = F.regexp_extract(F.col("_file"), r"station=([^/]+)", 1)
    from_name = F.regexp_extract(F.col("_file"), r"([^/._]+)[^/]*$", 1)
    stn = F.when(from_dir != "", from_dir).otherwise(from_name)
    df = df.withColumn("weather_stn", F.coalesce(F.col("weather_stn"), stn) if "weather_stn" in df.columns else stn)
    return conform(df, "weather_obs")


def read_jdbc(spark: SparkSession, url: str, table: str, name: str, **options) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in options.items():
        reader = reader.option(k, v)
    return conform(reader.load().toDF(*[c.lower() for c in reader.load().columns]), name)


def read_catalog_table(spark: SparkSession, table: str, name: str) -> DataFrame:
    """A raw input kept as a catalog table, conformed to the declared columns of ``name``."""
    df = spark.read.table(table)
    return conform(df.toDF(*[c.lower() for c in df.columns]), name)


@dataclass
class RawTables:
    """The raw inputs of one run, read lazily from ``{base}/{name}.parquet``.

    ``overrides`` replaces any table with a DataFrame from another source (CSV, JDBC, a catalog
    table), so every job runs the same way whatever the inputs are stored in.
    """

    spark: SparkSession
    base: str
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return conform(self.overrides[name], name)
        return read_parquet(self.spark, f"{self.base.rstrip('/')}/{name}.parquet", name)

    @cached_property
    def timesheets(self) -> DataFrame:
        return self.table("timesheets")

    @cached_property
    def crew_lines(self) -> DataFrame:
        return self.table("crew_lines")

    @cached_property
    def trim_schedule(self) -> DataFrame:
        return self.table("trim_schedule")

    @cached_property
    def circuit_register(self) -> DataFrame:
        return self.table("circuit_register")

    @cached_property
    def canopy_samples(self) -> DataFrame:
        return self.table("canopy_samples")

    @cached_property
    def outages(self) -> DataFrame:
        return self.table("outages")

    @cached_property
    def weather_obs(self) -> DataFrame:
        return self.table("weather_obs")

    @cached_property
    def weather_stations(self) -> DataFrame:
        return self.table("weather_stations")

    @cached_property
    def substations(self) -> DataFrame:
        return self.table("substations")

    @cached_property
    def whatif_scenarios(self) -> DataFrame:
        return self.table("whatif_scenarios")
