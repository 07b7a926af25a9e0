"""Daily weather: cleaning, nearest station per substation, inclement days, the five-year weather
features of a cycle (statistics and dry/freezing spells), and storm exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trimwise.functions.geo import MIN_KM_PER_DEGREE_LAT, WGS84_B, ellipsoid_km
from trimwise.functions.keys import substation_key, substation_of
from trimwise.functions.numeric import exact_sum
from trimwise.session import cut_lineage

# Raw measure column -> cleaned name; precipitation is cleaned separately.
MEASURE_NAMES = {
    "max_temperature_f": "temperature_f", "max_dew_point_f": "dew_point_f", "max_humidity": "humidity",
    "max_sea_level_pressure_in": "sea_level_pressure_in", "max_visibility_miles": "visibility_miles",
    "max_wind_speed_mph": "wind_speed_mph", "max_gust_speed_mph": "gust_speed_mph", "cloud_cover": "cloud_cover",
}
MEASURES = list(MEASURE_NAMES.values()) + ["precipitation_in"]
STATS = ["mean", "std", "min", "max", "p25", "p50", "p75"]
SPELLS = ["drought_recent", "drought_prior", "freeze_runs"]
WEATHER_FEATURES = [f"{m}_{s}" for m in MEASURES for s in STATS] + SPELLS

# Event labels counted as thunderstorm days, as exported by the weather service.
THUNDERSTORM_EVENTS = [
    "Fog-Rain-Hail-Thunderstorm", "Fog-Rain-Snow-Thunderstorm", "Fog-Rain-Thunderstorm",
    "Fog-Rain-Thunderstorm-Tornado", "Fog-Snow-Thunderstorm", "Fog-Thunderstorm", "Rain-Hail-Thunderstorm",
    "Rain-Hail-Thunderstorm-Tornado", "Rain-Snow-Hail-Thunderstorm", "Rain-Snow-Thunderstorm", "Rain-Thunderstorm",
    "Rain-Thunderstorm-Tornado", "Snow-Thunderstorm", "Thunderstorm",
]

# Inclement crew weather: hot, cold or wet.
HOT_F, COLD_F, WET_IN = 90.0, 20.0, 0.33
# Spells: (name, measure, at-or-under threshold, longer than n rows, years back from, years back to)
SPELL_RULES = [
    ("drought_recent", "precipitation_in", 0.5, 15, 2, 0),
    ("drought_prior", "precipitation_in", 0.5, 15, 4, 2),
    ("freeze_runs", "temperature_f", 33.0, 7, 4, 0),
]

DATE_COLS = ["cst", "cdt", "est", "edt"]
TASK_ROWS = 50_000  # observations whose interval statistics one task gathers


def weather_ingest(obs: DataFrame) -> DataFrame:
    """One cleaned row per observation whose date parses in any of the four time-zone columns."""
    d = F.coalesce(*[F.try_to_date(F.col(c), "yyyy-M-d") for c in DATE_COLS])
    p = F.col("precipitation_in").try_cast("double")
    out = obs.select(
        "weather_stn", d.alias("obs_date"),
        *[F.col(raw).alias(name) for raw, name in MEASURE_NAMES.items()],
        F.when(p.isNull() | F.isnan(p), F.lit(0.0)).otherwise(p).alias("precipitation_in"),
        "events",
    ).filter(F.col("obs_date").isNotNull())
    return out.select(
        "weather_stn", "obs_date", F.year("obs_date").alias("year"),
        (F.year("obs_date") * 10000 + F.month("obs_date") * 100 + F.dayofmonth("obs_date")).alias("labdate"),
        *MEASURE_NAMES.values(), "precipitation_in", "events",
    )


# Station lists up to this many rows are broadcast whole; larger ones are searched by grid cells.
BROADCAST_STATIONS = 20000
# Grid cell sizes (degrees) tried in turn; each divides 360, the last covers the globe in 3x3 cells.
CELL_SIZES = [0.5, 2.0, 10.0, 30.0, 180.0]


def _cell_bound_km(lat, lon, c: float, nlon: int):
    """Lower bound of the distance from (lat, lon) to any point outside its 3x3 block of cells."""
    ci = F.floor((lat + 90) / c)
    lo, hi = ci * c - 90 - c, ci * c - 90 + 2 * c
    lat_edge = F.least(hi - lat, lat - lo)
    by_lat = lat_edge * MIN_KM_PER_DEGREE_LAT
    if nlon <= 3:
        return by_lat
    cj = F.floor((lon + 180) / c)
    lon_edge = F.least(cj * c - 180 + 2 * c - lon, lon - (cj * c - 180 - c))
    m = F.least(F.greatest(F.abs(lo), F.abs(hi)), F.lit(90.0))
    by_lon = 2 * WGS84_B / 1000.0 * F.asin(F.cos(F.radians(m)) * F.sin(F.radians(F.least(lon_edge, F.lit(180.0))) / 2))
    return F.least(by_lat, by_lon)


def nearest_station(substations: DataFrame, stations: DataFrame, weather: DataFrame) -> DataFrame:
    """For each substation with coordinates, the closest station with observations (WGS-84).

    Stations and substations are placed in grid cells; each substation is equi-joined to the
    stations of its 3x3 block of cells. A substation is settled when its best distance is below
    the proven lower bound to anything outside the block; the rest move to a coarser grid, and the
    coarsest grid covers the globe, so the answer is exact without pairing every substation with
    every station.
    """
    observed = weather.select(F.col("weather_stn").alias("station")).distinct()
    cand = stations.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("wthrstationid").alias("station"), F.col("latitude").alias("slat"), F.col("longitude").alias("slon")
    ).join(observed, "station", "left_semi")
    subs = substations.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("substation").alias("raw"), substation_key(F.col("substation")).alias("substation"),
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
    )
    n_cand = cand.count()
    if n_cand <= BROADCAST_STATIONS:
        # A station list of proven small size is broadcast and every substation scans it.
        pairs = subs.join(F.broadcast(cand), how="inner").select(
            "substation", "station", ellipsoid_km(F.col("lat"), F.col("lon"), F.col("slat"), F.col("slon")).alias("d"))
        return pairs.groupBy("substation").agg(F.min(F.struct("d", "station")).alias("b")).select(
            "substation", F.col("b.station").alias("station"), F.col("b.d").alias("distance_km"))
    remaining = subs
    settled = []
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    for level, c in enumerate(CELL_SIZES):
        nlon = int(round(360 / c))
        st = cand.select("station", "slat", "slon",
                         F.floor((F.col("slat") + 90) / c).alias("ci"),
                         F.pmod(F.floor((F.col("slon") + 180) / c), F.lit(nlon)).alias("cj"))
        q = remaining.select("raw", "substation", "lat", "lon", F.explode(offsets).alias("di")) \
            .select("*", F.explode(offsets).alias("dj"))
        q = q.select(
            "raw", "substation", "lat", "lon",
            (F.floor((F.col("lat") + 90) / c) + F.col("di")).alias("ci"),
            F.pmod(F.floor((F.col("lon") + 180) / c) + F.col("dj"), F.lit(nlon)).alias("cj"),
        ).dropDuplicates(["raw", "ci", "cj"])
        pairs = q.join(st, ["ci", "cj"], "left").select(
            "raw", "substation", "lat", "lon", "station",
            F.when(F.col("station").isNotNull(),
                   ellipsoid_km(F.col("lat"), F.col("lon"), F.col("slat"), F.col("slon"))).alias("d"),
        )
        best = pairs.groupBy("raw", "substation", "lat", "lon").agg(
            F.min(F.when(F.col("station").isNotNull(), F.struct("d", "station"))).alias("b")
        )
        last = level == len(CELL_SIZES) - 1
        ok = F.col("b").isNotNull() & (F.lit(last) | (F.col("b.d") < _cell_bound_km(F.col("lat"), F.col("lon"), c, nlon)))
        best = cut_lineage(best.withColumn("settled", ok))
        settled.append(best.filter("settled").select(
            "substation", F.col("b.station").alias("station"), F.col("b.d").alias("distance_km")))
        remaining = best.filter(~F.col("settled")).select("raw", "substation", "lat", "lon")
    allset = settled[0]
    for s in settled[1:]:
        allset = allset.unionByName(s)
    return allset.groupBy("substation").agg(F.min(F.struct("distance_km", "station")).alias("b")).select(
        "substation", F.col("b.station").alias("station"), F.col("b.distance_km").alias("distance_km")
    )


def inclement_flag(temp, precip):
    return F.coalesce((temp >= HOT_F) | (temp <= COLD_F), F.lit(False)) | F.coalesce(precip >= WET_IN, F.lit(False))


def inclement_days(weather: DataFrame) -> DataFrame:
    """Each station-day flagged 1 when any of its rows is hot, cold or wet."""
    return weather.groupBy("weather_stn", "obs_date").agg(
        F.max(inclement_flag(F.col("temperature_f"), F.col("precipitation_in")).cast("int")).alias("inclement")
    )


def cycle_stations(history: DataFrame, nearest: DataFrame) -> DataFrame:
    """Each cycle with the nearest station of its substation (cycles without one are dropped)."""
    return history.select("circuit", "year", substation_of(F.col("circuit")).alias("substation")).join(
        nearest.select("substation", "station"), "substation"
    )


def needed_intervals(history: DataFrame, nearest: DataFrame) -> DataFrame:
    """Distinct (station, cycle year) pairs whose weather features are needed."""
    return cycle_stations(history, nearest).select("station", "year").distinct()


def weather_interval_stats(intervals: DataFrame, weather: DataFrame, years_back: int = 4) -> DataFrame:
    """Mean, sample std, min, max and quartiles of the nine measures over years Y-4..Y, per
    (station, Y). A day missing any measure is left out of all statistics.

    Each observation counts in several intervals, so observations are dealt out by their number: by their size alone, Spark
    would gather them in a few tasks, which then hold many times as much."""
    obs = weather.select(F.col("weather_stn").alias("station"), F.col("year").alias("obs_year"), *MEASURES).dropna(subset=MEASURES)
    obs = obs.repartition(1 + weather.count() // TASK_ROWS, "station", "obs_year")
    spans = intervals.select("station", "year", F.explode(F.sequence(F.col("year") - years_back, F.col("year"))).alias("obs_year"))
    rows = spans.join(obs, ["station", "obs_year"])
    aggs = []
    for m in MEASURES:
        c = F.col(m)
        aggs += [
            (exact_sum(c) / F.count(c)).alias(f"{m}_mean"), F.stddev_samp(c).alias(f"{m}_std"),
            F.min(c).alias(f"{m}_min"), F.max(c).alias(f"{m}_max"),
            F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"__{m}_q"),
        ]
    g = rows.groupBy("station", "year").agg(*aggs)
    cols = []
    for m in MEASURES:
        cols += [f"{m}_mean", f"{m}_std", f"{m}_min", f"{m}_max"]
        cols += [F.col(f"__{m}_q")[i].alias(f"{m}_{q}") for i, q in enumerate(["p25", "p50", "p75"])]
    return intervals.select("station", "year").join(g.select("station", "year", *cols), ["station", "year"], "left")


def weather_spells(intervals: DataFrame, weather: DataFrame) -> DataFrame:
    """Dry spells (recent and prior) and freezing spells per (station, Y).

    Runs are gaps-and-islands over the station's distinct observations, ordered by date: a running count of rows above
    the threshold numbers the runs of rows at or under it. They are found once per station. What a span holds of a run is
    its rows in the span's years, so only the runs' yearly lengths meet the intervals that share them.
    """
    limits = sorted({(measure, thr) for _, measure, thr, *_ in SPELL_RULES})
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(thr).alias("thr"), F.col(m).cast("double").alias("v")) for m, thr in limits])
    obs = weather.distinct().select(F.col("weather_stn").alias("station"), F.col("year").alias("obs_year"), "obs_date", F.inline(values))
    w = Window.partitionBy("station", "measure", "thr").orderBy("obs_date", "v").rowsBetween(Window.unboundedPreceding, 0)
    under = F.col("v") <= F.col("thr")
    runs = obs.filter(F.col("v").isNotNull()).select(
        "station", "measure", "thr", "obs_year", under.alias("under"), F.sum(F.when(under, 0).otherwise(1)).over(w).alias("run"))
    yearly = runs.filter("under").groupBy("station", "measure", "thr", "run", "obs_year").agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("spell"), F.lit(measure).alias("measure"), F.lit(thr).alias("thr"), F.lit(longer).alias("longer"),
                               F.sequence(F.col("year") - back_from, F.col("year") - back_to).alias("years"))
                      for name, measure, thr, longer, back_from, back_to in SPELL_RULES])
    spans = intervals.select("station", "year", F.inline(rules)).withColumn("obs_year", F.explode("years")).drop("years")
    lengths = spans.join(yearly, ["station", "measure", "thr", "obs_year"]).groupBy("station", "year", "spell", "longer", "run").agg(F.sum("n").alias("n"))
    counts = lengths.groupBy("station", "year").agg(
        *[F.count_if((F.col("spell") == name) & (F.col("n") > F.col("longer"))).cast("int").alias(name) for name, *_ in SPELL_RULES]
    )
    j = intervals.select("station", "year").join(counts, ["station", "year"], "left")
    return j.select("station", "year", *[F.coalesce(F.col(n), F.lit(0)).alias(n) for n, *_ in SPELL_RULES])


def cycle_weather_features(history: DataFrame, nearest: DataFrame, stats: DataFrame, spells: DataFrame) -> DataFrame:
    """The 66 weather features of each cycle that has a station."""
    cs = cycle_stations(history, nearest)
    return cs.join(stats, ["station", "year"], "left").join(spells, ["station", "year"], "left").select(
        "circuit", "year", "substation", "station", *WEATHER_FEATURES
    )


def storm_exposure(weather: DataFrame) -> DataFrame:
    """Per station: days with gusts above the all-station mean + 2 sample std, and thunderstorm days."""
    g = F.col("gust_speed_mph")
    threshold = weather.select((F.avg(g) + 2 * F.stddev_samp(g)).alias("t")).scalar()
    return weather.groupBy("weather_stn").agg(
        F.count_if(g > threshold).alias("gust_days"),
        F.count_if(F.col("events").isin(*THUNDERSTORM_EVENTS)).alias("storm_days"),
    )
