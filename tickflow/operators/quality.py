"""Data tests on the tick series. Each check is a query for violations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.config import ASSETS
from tickflow.functions.time import utc_date
from tickflow.functions.time import epoch_to_second


def check_unique(ticks: DataFrame) -> DataFrame:
    """(symbol, second) combinations held by more than one tick, with their count."""
    return (
        ticks.select("symbol", epoch_to_second("event_time").alias("event_time"))
        .groupBy("symbol", "event_time")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_not_null(ticks: DataFrame, columns: tuple[str, ...] = ("symbol", "price", "event_time")) -> DataFrame:
    """One row per declared column with the number of NULLs in it (one scan)."""
    counts = ticks.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.select(F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, failures)"))


def check_accepted_values(ticks: DataFrame, accepted: tuple[str, ...] = ASSETS) -> DataFrame:
    """Each non-NULL symbol outside the accepted list, compared exactly, with its tick count."""
    return (
        ticks.where(F.col("symbol").isNotNull() & ~F.col("symbol").isin(list(accepted)))
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def quality_report(prices: DataFrame, accepted: tuple[str, ...] = ASSETS) -> DataFrame:
    """The five declared checks over the per-second series: failures and a pass flag."""
    dup_groups = (
        prices.groupBy("symbol", "event_time").count().where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("f")).select(F.lit("unique_symbol_event_time").alias("check_name"), "f")
    )
    nulls = prices.agg(
        F.count(F.when(F.col("symbol").isNull(), 1)).alias("s"),
        F.count(F.when(F.col("price").isNull(), 1)).alias("p"),
        F.count(F.when(F.col("event_time").isNull(), 1)).alias("t"),
    ).select(F.expr(
        "stack(3, 'not_null_symbol', s, 'not_null_price', p, 'not_null_event_time', t) AS (check_name, f)"
    ))
    bad_values = (
        prices.where(F.col("symbol").isNotNull() & ~F.col("symbol").isin(list(accepted)))
        .agg(F.countDistinct("symbol").alias("f"))
        .select(F.lit("accepted_values_symbol").alias("check_name"), "f")
    )
    report = dup_groups.unionByName(nulls).unionByName(bad_values)
    return report.select(
        "check_name", F.col("f").cast("long").alias("failures"), (F.col("f") == 0).alias("passed")
    )


_ACCEPTED = ", ".join(f"'{a}'" for a in ASSETS)

CHECK_UNIQUE_SQL = """
SELECT symbol, to_timestamp(event_time // 1000) AS event_time, count(*) AS n
FROM ticks GROUP BY 1, 2 HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = """
SELECT 'symbol' AS column_name, count(*) FILTER (WHERE symbol IS NULL) AS failures FROM ticks
UNION ALL SELECT 'price', count(*) FILTER (WHERE price IS NULL) FROM ticks
UNION ALL SELECT 'event_time', count(*) FILTER (WHERE event_time IS NULL) FROM ticks
"""

CHECK_ACCEPTED_VALUES_SQL = f"""
SELECT symbol, count(*) AS n FROM ticks
WHERE symbol IS NOT NULL AND symbol NOT IN ({_ACCEPTED}) GROUP BY symbol
"""

QUALITY_REPORT_SQL = f"""
WITH p AS (
  SELECT symbol, max(price) AS price, to_timestamp(event_time // 1000) AS event_time
  FROM ticks GROUP BY 1, 3
), r AS (
  SELECT 'unique_symbol_event_time' AS check_name,
         (SELECT count(*) FROM (SELECT 1 FROM p GROUP BY symbol, event_time HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'not_null_symbol', count(*) FILTER (WHERE symbol IS NULL) FROM p
  UNION ALL SELECT 'not_null_price', count(*) FILTER (WHERE price IS NULL) FROM p
  UNION ALL SELECT 'not_null_event_time', count(*) FILTER (WHERE event_time IS NULL) FROM p
  UNION ALL SELECT 'accepted_values_symbol',
         count(DISTINCT symbol) FILTER (WHERE symbol NOT IN ({_ACCEPTED})) FROM p
)
SELECT check_name, failures, failures = 0 AS passed FROM r
"""


def quarantine_report(quarantine: DataFrame) -> DataFrame:
    """Quarantined objects counted per pair, reason and landing date (UTC), to watch the feed.

    A plain grouped count: each map task pre-counts its groups, so a pair that
    floods the quarantine adds one partial row per task to the shuffle.
    """
    return quarantine.groupBy(
        "pair", "reason", utc_date("landed_at").alias("landed_date")
    ).agg(F.count(F.lit(1)).alias("objects"), F.min("landed_at").alias("first_landed_at"),
          F.max("landed_at").alias("last_landed_at"))
