"""Locating and reading the store's Parquet tables.

A store is a root folder holding one Parquet dataset per table
(``ticks.parquet``, ``candles_1m.parquet`` ...).  Tables rewritten by the jobs
live in versioned sub-folders with a pointer file, see ``versioned``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.session import apply_settings
from tickwright.sources import versioned


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under store ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table; a versioned table resolves to its current version.

    Passing ``columns`` prunes the scan to them up front.  The session gets the
    settings that the library's jobs rely on, such as UTC days and hours.
    """
    apply_settings(spark)
    path = table_path(root, name)
    current = versioned.current_path(spark, path)
    df = spark.read.parquet(current or path)
    return df.select(*columns) if columns else df
