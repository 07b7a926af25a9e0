"""Publishing tables so readers never see a partial write.

A table lives in ``{root}/{name}/``. Each write goes to a fresh folder
``{root}/{name}/v={version}/a={attempt}/``; Spark writes ``_SUCCESS`` only after every file is in
place. A small entry under ``{root}/{name}/current/`` then names that folder, and readers follow the
latest entry. Nothing is overwritten or deleted, so an interrupted write leaves the previous table
readable, and a rerun of an earlier version makes it current again without writing it anew. Old versions are left for the operator's retention.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def complete_attempt(spark: SparkSession, root: str, name: str, version: str) -> str | None:
    base = f"{root.rstrip('/')}/{name}/v={version}"
    for a in _list_dirs(spark, base):
        if _exists(spark, f"{base}/{a}/_SUCCESS"):
            return f"{base}/{a}"
    return None


def reuse(spark: SparkSession, root: str, name: str, version: str) -> str | None:
    """Make a version that was written completely the current one; None if there is none."""
    done = complete_attempt(spark, root, name, version)
    if done:
        _make_current(spark, root, name, done)
    return done


def publish(df: DataFrame, root: str, name: str, version: str, fmt: str = "parquet", skip_complete: bool = True) -> str:
    """Write ``df`` as version ``version`` of table ``name``; return the folder holding it."""
    spark = df.sparkSession
    done = reuse(spark, root, name, version) if skip_complete else None
    if done:
        return done
    path = f"{root.rstrip('/')}/{name}/v={version}/a={uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if fmt == "json":
        writer.json(path)
    elif fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)
    _make_current(spark, root, name, path)
    return path


def _make_current(spark: SparkSession, root: str, name: str, path: str) -> None:
    """Name ``path`` (a version and attempt of the table) in a new entry after all others."""
    base = f"{root.rstrip('/')}/{name}"
    entries = _list_dirs(spark, f"{base}/current")
    attempt = path.removeprefix(f"{base}/").replace("/", ";")
    if not entries or entries[-1].partition(";")[2] != attempt:
        number = int(entries[-1].partition(";")[0]) + 1 if entries else 0
        fs, p = _fs(spark, f"{base}/current/{number:012d};{attempt}")
        fs.mkdirs(p)


def latest_path(spark: SparkSession, root: str, name: str) -> str | None:
    """The attempt that ``name`` stands for at present."""
    base = f"{root.rstrip('/')}/{name}"
    entries = _list_dirs(spark, f"{base}/current")
    return f"{base}/{entries[-1].partition(';')[2].replace(';', '/')}" if entries else None


def read_latest(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    path = latest_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no complete version of {name} under {root}")
    return spark.read.format(fmt).load(path)


def write_json_lines(df: DataFrame, root: str, name: str, version: str) -> str:
    """One JSON object per row (what-if results)."""
    return publish(df, root, name, version, fmt="json")


def write_jdbc(df: DataFrame, url: str, table: str, **options) -> None:
    """Replace a database table with ``df`` (the database swaps it in one statement)."""
    w = df.write.format("jdbc").option("url", url).option("dbtable", table).mode("overwrite")
    for k, v in options.items():
        w = w.option(k, v)
    w.save()


def write_catalog_table(df: DataFrame, table: str) -> None:
    """Replace a catalog table with ``df``."""
    df.write.mode("overwrite").saveAsTable(table)


def version_tag(parts: dict) -> str:
    """Deterministic version name for a run from its parameters and input fingerprints."""
    import hashlib

    blob = json.dumps(parts, sort_keys=True, default=str).encode()
    return hashlib.sha1(blob).hexdigest()[:16]


def input_fingerprint(spark: SparkSession, paths: list[str]) -> dict:
    """Size and modification time of every file under ``paths`` (metadata only, no data read)."""
    out = {}
    for path in paths:
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            out[path] = None
            continue
        it = fs.listFiles(p, True)
        total, latest, n = 0, 0, 0
        while it.hasNext():
            s = it.next()
            total += s.getLen()
            latest = max(latest, s.getModificationTime())
            n += 1
        out[path] = (n, total, latest)
    return out
