"""Create the store's typed tables and load existing ticks and candles into them.

Values are cast to the declared types.  Rows that don't fit, or lack a value that the table
needs, are set aside with the table's name and the reason.  Ticks are loaded as they are, of a
candle log the current row per symbol and window, and the latest prices come from the loaded
ticks.  A load replaces what the tables held, so repeating it changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwright.operators.candles import current_candles
from tickwright.operators.latest import latest_ticks
from tickwright.schemas import SNAPSHOT, STORED_CANDLES, TICKS
from tickwright.sources import versioned

TABLES = {"ticks": TICKS, "candles_1m": STORED_CANDLES, "candles_5m": STORED_CANDLES, "latest_prices": SNAPSHOT}
LONGEST_SYMBOL = 20


def create_tables(spark: SparkSession, store: str) -> None:
    """Create the declared tables that ``store`` lacks, without rows; others stay as they are."""
    for name, schema in TABLES.items():
        if versioned.current_path(spark, f"{store}/{name}") is None:
            versioned.replace(spark.createDataFrame([], schema), f"{store}/{name}")


def name_tables(spark: SparkSession, store: str, database: str) -> None:
    """Register the tables' current versions in Spark's catalogue, where SQL finds them as ``database.name``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{store}/catalogue'")
    for name in TABLES:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")  # the files stay, as they belong to the store
        spark.catalog.createTable(f"`{database}`.`{name}`", versioned.current_path(spark, f"{store}/{name}"), "parquet")


def typed(rows: DataFrame, schema: StructType) -> DataFrame:
    """Rows with the declared columns and types, and ``reason`` where one doesn't fit: ``symbol_too_long``,
    ``wrong_type`` or ``missing_value``."""
    cast = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema}

    def any_of(conditions: list[Column]) -> Column:
        return reduce(lambda a, b: a | b, conditions)

    wrong = any_of([F.col(name).isNotNull() & value.isNull() for name, value in cast.items()])
    missing = any_of([F.col(f.name).isNull() for f in schema if not f.nullable])
    reason = (F.when(F.length("symbol") > LONGEST_SYMBOL, F.lit("symbol_too_long"))
              .when(wrong, F.lit("wrong_type")).when(missing, F.lit("missing_value")))
    return rows.select(*(value.alias(name) for name, value in cast.items()), reason.alias("reason"))


def load_tables(spark: SparkSession, sources: dict[str, DataFrame], store: str) -> DataFrame:
    """Load ``ticks``, ``candles_1m`` and ``candles_5m`` into ``store`` and report the rows of each table.

    Of ``source_rows``, ``loaded_rows`` are in the table, ``superseded_rows`` gave way to a
    newer row of their key, and ``rejected_rows`` are in the table ``rejects``.
    """
    create_tables(spark, store)

    def stored(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(versioned.replace(df, f"{store}/{name}"))

    checked = {name: typed(source, TABLES[name]) for name, source in sources.items()}
    rejected = [rows.where(F.col("reason").isNotNull()).select(F.lit(name).alias("table_name"), "id", "symbol", "reason")
                for name, rows in checked.items()]
    rejects = {r.table_name: r["count"]
               for r in stored(reduce(DataFrame.unionByName, rejected), "rejects").groupBy("table_name").count().collect()}
    report = []
    for name, rows in checked.items():
        fits = rows.where(F.col("reason").isNull()).drop("reason")
        table = stored(fits if name == "ticks" else current_candles(fits), name)
        report.append((name, sources[name].count(), table.count(), rejects.get(name, 0)))
        if name == "ticks":
            report.append(("latest_prices", table.count(), stored(latest_ticks(table), "latest_prices").count(), 0))
    counts = spark.createDataFrame(report, "table_name string, source_rows long, loaded_rows long, rejected_rows long")
    superseded = F.col("source_rows") - F.col("loaded_rows") - F.col("rejected_rows")
    return counts.select("table_name", "source_rows", "loaded_rows", superseded.alias("superseded_rows"), "rejected_rows")
