"""Replace tables, or single days of them, so readers never see a half-written state.

Each write goes to a new ``v-<token>`` sub-folder; only after it succeeds is the
small ``_CURRENT`` file that names the current folders swapped by an atomic rename.
A failed write leaves the old state and raises.  A table kept by day names one folder
per day, so a write touches only its own days and all other folders stay as they are.

Folders that are no longer current stay for readers still using them.
``retired_versions`` lists those an operator may delete.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def read_pointer(spark: SparkSession, table: str) -> list[str]:
    """The lines of a table's pointer file, none before its first version."""
    fs, base, jvm = _fs(spark, table)
    pointer = jvm.org.apache.hadoop.fs.Path(base, POINTER)
    if not fs.exists(pointer):
        return []
    stream = fs.open(pointer)
    try:
        return list(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n"))
    finally:
        stream.close()


def swap_pointer(spark: SparkSession, table: str, lines: list[str]) -> None:
    """Replace a table's pointer file in one step."""
    fs, base, jvm = _fs(spark, table)
    Path = jvm.org.apache.hadoop.fs.Path
    staged = Path(base, f"_pointer-{uuid.uuid4().hex}")
    out = fs.create(staged, False)
    try:
        out.write(bytearray("\n".join(lines).encode("utf-8")))
    finally:
        out.close()
    # FileContext.rename with OVERWRITE swaps the pointer atomically on HDFS and
    # local file systems; object stores fall back to copy-then-delete.
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        base.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(staged, Path(base, POINTER), options)


def current_path(spark: SparkSession, table: str) -> str | None:
    """The folder of the current version, or None for a plain table."""
    lines = read_pointer(spark, table)
    return f"{table.rstrip('/')}/{lines[0]}" if lines else None


def replace(df: DataFrame, table: str) -> str:
    """Write ``df`` as the new current version of ``table``; returns its folder."""
    name = f"v-{uuid.uuid4().hex}"
    target = f"{table.rstrip('/')}/{name}"
    df.write.mode("errorifexists").parquet(target)
    swap_pointer(df.sparkSession, table, [name])
    return target


def current_days(spark: SparkSession, table: str) -> dict[dt.date, str]:
    """The current folder of each day of a table kept by day."""
    pairs = (line.split("\t") for line in read_pointer(spark, table) if line)
    return {dt.date.fromisoformat(day): f"{table.rstrip('/')}/{name}" for day, name in pairs}


def read_days(spark: SparkSession, table: str, days: set[dt.date] | None = None) -> DataFrame | None:
    """A table kept by day, whole or of some days only; None if none of them is stored."""
    found = [path for day, path in sorted(current_days(spark, table).items()) if days is None or day in days]
    return spark.read.parquet(*found) if found else None


def list_days(spark: SparkSession, folder: str, column: str) -> dict[dt.date, str]:
    """The sub-folder of each day in a folder written by day."""
    fs, path, _ = _fs(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    return {dt.date.fromisoformat(n.removeprefix(f"{column}=")): n for n in names if n.startswith(f"{column}=")}


def replace_days(df: DataFrame, table: str, time_column: str, days: set[dt.date] | None = None) -> set[dt.date]:
    """Make ``df`` the content of ``days``, by default of the days it holds, and return those.

    Days without rows are no longer stored.
    """
    spark, name = df.sparkSession, f"v-{uuid.uuid4().hex}"
    target = f"{table.rstrip('/')}/{name}"
    df.withColumn("day", F.to_date(time_column)).hint("rebalance", "day").write.partitionBy("day").parquet(target)
    written = set(list_days(spark, target, "day"))
    base = table.rstrip("/") + "/"
    current = {d: p.removeprefix(base) for d, p in current_days(spark, table).items() if d not in (days or written)}
    current |= {day: f"{name}/day={day}" for day in written}
    swap_pointer(spark, table, [f"{day}\t{folder}" for day, folder in sorted(current.items())])
    return written


def retired_versions(spark: SparkSession, table: str, older_than: dt.timedelta) -> list[str]:
    """Folders that nothing current uses and that were written before ``older_than`` ago."""
    fs, path, jvm = _fs(spark, table)
    used = {line.split("\t")[-1] for line in read_pointer(spark, table)}
    limit, out = (time.time() - older_than.total_seconds()) * 1000, []
    for version in fs.globStatus(jvm.org.apache.hadoop.fs.Path(path, "v-*")) or []:
        name = version.getPath().getName()
        days = [s.getPath().getName() for s in fs.listStatus(version.getPath()) if s.getPath().getName().startswith("day=")]
        parts = [f"{name}/{day}" for day in days] or [name]
        if version.getModificationTime() < limit:
            out += [f"{table.rstrip('/')}/{part}" for part in parts if part not in used]
    return sorted(out)
