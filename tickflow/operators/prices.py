"""The per-second price series and the legacy per-asset layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.symbols import table_to_asset
from tickflow.functions.time import FIRST_SECOND, LAST_SECOND, epoch_to_second


def all_prices(ticks: DataFrame) -> DataFrame:
    """One row per (symbol, whole second) with the highest price.

    Symbols are kept exactly as stored, NULL symbols and NULL times form their
    own groups, and repeated loads collapse into the row they repeat. The
    aggregate is partial on the map side, so a symbol holding a large share of
    all ticks is pre-reduced before the shuffle on (symbol, second).
    """
    return (
        ticks.select("symbol", "price", epoch_to_second("event_time").alias("event_time"))
        .groupBy("symbol", "event_time")
        .agg(F.max("price").alias("price"))
        .select("symbol", "price", "event_time")
    )


def publish_all_prices(spark: SparkSession, name: str, path: str) -> None:
    """Registers :func:`all_prices` over the ticks stored at ``path`` as the temporary view ``name``.

    The view keeps its SQL text, so every read lists the files anew and sees ticks
    that were appended since. The table must have a file.
    """
    second = "event_time div 1000"
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW {name} AS
        SELECT symbol, max(price) AS price, event_time FROM (
          SELECT CAST(symbol AS STRING) AS symbol, CAST(price AS DECIMAL(18, 8)) AS price,
                 timestamp_seconds(CASE WHEN {second} BETWEEN {FIRST_SECOND} AND {LAST_SECOND} THEN {second} END) AS event_time
          FROM parquet.`{path.replace("`", "``")}`
        ) GROUP BY symbol, event_time
    """)


def distinct_prices(ticks: DataFrame) -> DataFrame:
    """Silver without repeated loads: distinct (symbol, price, volume, event_time)."""
    return ticks.select("symbol", "price", "volume", "event_time").distinct()


def event_seconds(ticks: DataFrame) -> DataFrame:
    """Each tick's id with its event time cut to the whole second."""
    return ticks.select("id", epoch_to_second("event_time").alias("event_second"))


def symbol_tag(legacy: DataFrame) -> DataFrame:
    """Labels each legacy row with the upper-case asset of its source table."""
    return legacy.select("source_table", "id", table_to_asset("source_table").alias("symbol"))


def union_assets(legacy: DataFrame) -> DataFrame:
    """The per-second series of the older layout, one per-asset table at a time.

    The stacked export keeps the table name in ``source_table``; grouping by it
    is the same as collapsing each table and stacking the results, in one
    aggregate instead of one per table.
    """
    per_second = (
        legacy.select("source_table", "price", epoch_to_second("event_time").alias("event_time"))
        .groupBy("source_table", "event_time")
        .agg(F.max("price").alias("price"))
    )
    return per_second.select(table_to_asset("source_table").alias("symbol"), "price", "event_time")


ALL_PRICES_SQL = """
SELECT symbol, max(price) AS price, to_timestamp(event_time // 1000) AS event_time
FROM ticks
GROUP BY symbol, to_timestamp(event_time // 1000)
"""

DISTINCT_PRICES_SQL = "SELECT DISTINCT symbol, price, volume, event_time FROM ticks"

EVENT_SECONDS_SQL = "SELECT id, to_timestamp(event_time // 1000) AS event_second FROM ticks"

SYMBOL_TAG_SQL = """
SELECT source_table, id, upper(regexp_replace(source_table, '^prices_', '')) AS symbol
FROM legacy_prices
"""

UNION_ASSETS_SQL = """
SELECT upper(regexp_replace(source_table, '^prices_', '')) AS symbol, max(price) AS price,
       to_timestamp(event_time // 1000) AS event_time
FROM legacy_prices
GROUP BY source_table, to_timestamp(event_time // 1000)
"""


def legacy_to_silver(legacy: DataFrame) -> DataFrame:
    """Legacy rows in the silver layout: asset from the table name, the old id kept as ``legacy_id``."""
    return legacy.select(
        table_to_asset("source_table").alias("symbol"), F.col("id").alias("legacy_id"), "price", "volume",
        "event_time", F.col("timestamp").alias("loaded_at"),
    )

LEGACY_TO_SILVER_SQL = """
SELECT upper(regexp_replace(source_table, '^prices_', '')) AS symbol, id AS legacy_id, price, volume,
       event_time, "timestamp" AS loaded_at
FROM legacy_prices
"""
