"""Serving queries over gold: the dashboard's picker, chart and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.config import BASELINE_OFFSET, LAST_N
from tickflow.operators.ranking import number_rows


def symbol_filter(gold: DataFrame, symbol: str) -> DataFrame:
    """One symbol's rows, matched exactly (case and white space count)."""
    return gold.where(F.col("symbol") == F.lit(symbol))


def nth_latest_price(gold: DataFrame, offset: int = BASELINE_OFFSET) -> DataFrame:
    """Each symbol's row ``offset + 1`` places below its newest (NULL time counts as newest).

    The filter on ``row_number`` lets Spark keep only the top ``offset + 1``
    rows per symbol in every map task before the shuffle.
    """
    w = Window.partitionBy("symbol").orderBy(F.desc_nulls_first("event_time"))
    return (
        gold.select("symbol", "event_time", "price", F.row_number().over(w).alias("_rn"))
        .where(F.col("_rn") == offset + 1)
        .drop("_rn")
    )


def trends_newest_first(gold: DataFrame) -> DataFrame:
    """All gold rows with their serving position: newest first, then by symbol."""
    order = [F.desc_nulls_first("event_time"), F.asc_nulls_last("symbol")]
    return number_rows(gold, order, name="position")


def price_series(gold: DataFrame, symbol: str) -> DataFrame:
    """One symbol's (time, price) points oldest first, numbered for the chart."""
    points = symbol_filter(gold, symbol).select("event_time", "price")
    return number_rows(points, [F.asc_nulls_last("event_time")], name="position")


def last_n_ticks(gold: DataFrame, n: int = LAST_N) -> DataFrame:
    """Each symbol's ``n`` newest rows, numbered oldest first from 1."""
    newest = Window.partitionBy("symbol").orderBy(F.desc_nulls_first("event_time"))
    kept = gold.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= n)
    oldest = Window.partitionBy("symbol").orderBy(F.asc_nulls_last("event_time"))
    return kept.drop("_rn").withColumn("rank", F.row_number().over(oldest).cast("int"))


def symbol_list(gold: DataFrame) -> DataFrame:
    """Distinct symbols in order of first appearance in newest-first gold.

    A symbol with a NULL-time row appears in the leading NULL block, ordered by
    symbol; any other symbol at its newest time. One row per symbol is
    aggregated first, so the final ordering window holds one row per symbol.
    """
    per_symbol = gold.groupBy("symbol").agg(
        F.max("event_time").alias("last_event_time"),
        F.max(F.col("event_time").isNull().cast("int")).alias("_has_null"),
    )
    w = Window.orderBy(
        F.desc("_has_null"),
        F.desc_nulls_last(F.when(F.col("_has_null") == 0, F.col("last_event_time"))),
        F.asc_nulls_last("symbol"),
    )
    return per_symbol.select("symbol", F.row_number().over(w).cast("int").alias("position"), "last_event_time")


GOLD_SQL_TEMPLATE = """
WITH p AS (
  SELECT symbol, max(price) AS price, to_timestamp(event_time // 1000) AS event_time
  FROM ticks {where} GROUP BY symbol, to_timestamp(event_time // 1000)
)
SELECT symbol, price, event_time,
  CASE WHEN count(price) OVER w > 0
       THEN CAST(sum(price) OVER w AS DOUBLE) / count(price) OVER w END AS moving_avg_10,
  CAST(price - lag(price) OVER (PARTITION BY symbol ORDER BY event_time ASC NULLS LAST)
       AS DECIMAL(19,8)) AS price_diff
FROM p
WINDOW w AS (PARTITION BY symbol ORDER BY event_time ASC NULLS LAST
             ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

_GOLD = GOLD_SQL_TEMPLATE.format(where="")

SYMBOL_FILTER_SQL = f"SELECT * FROM ({_GOLD}) WHERE symbol = 'ETH'"

NTH_LATEST_PRICE_SQL = f"""
SELECT symbol, event_time, price FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC NULLS FIRST) AS rn FROM ({_GOLD})
) WHERE rn = 2
"""

TRENDS_NEWEST_FIRST_SQL = f"""
SELECT *, row_number() OVER (ORDER BY event_time DESC NULLS FIRST, symbol ASC NULLS LAST) AS position
FROM ({_GOLD})
"""

PRICE_SERIES_SQL = f"""
SELECT event_time, price, row_number() OVER (ORDER BY event_time ASC NULLS LAST) AS position
FROM ({_GOLD}) WHERE symbol = 'BTC'
"""

LAST_N_TICKS_SQL = f"""
SELECT symbol, price, event_time, moving_avg_10, price_diff,
  CAST(row_number() OVER (PARTITION BY symbol ORDER BY event_time ASC NULLS LAST) AS INTEGER) AS rank
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC NULLS FIRST) AS rn FROM ({_GOLD})
) WHERE rn <= 10
"""

SYMBOL_LIST_SQL = f"""
WITH g AS (SELECT *, row_number() OVER (ORDER BY event_time DESC NULLS FIRST, symbol ASC NULLS LAST) AS pos
           FROM ({_GOLD}))
SELECT symbol, CAST(row_number() OVER (ORDER BY min(pos)) AS INTEGER) AS position,
       max(event_time) AS last_event_time
FROM g GROUP BY symbol
"""


def gold_asof(gold: DataFrame, at) -> DataFrame:
    """Each symbol's gold row in force at ``at``: its newest row with ``event_time <= at``.

    ``at`` is a timestamp Column. Rows with a NULL time are never in force. The
    pick is a ``max`` over a struct led by ``event_time`` (unique per symbol in
    gold), so every map task keeps one row per symbol before the shuffle and a
    symbol holding a third of gold costs no more than any other.
    """
    cols = [c for c in gold.columns if c not in ("symbol", "event_time")]
    newest = F.max(F.struct("event_time", *cols)).alias("_row")
    picked = gold.where(F.col("event_time") <= at).groupBy("symbol").agg(newest)
    return picked.select("symbol", *[F.col(f"_row.{c}").alias(c) for c in ("event_time", *cols)]).select(*gold.columns)


GOLD_ASOF_SQL = f"""
SELECT symbol, price, event_time, moving_avg_10, price_diff FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC) AS rn
  FROM ({_GOLD}) WHERE event_time <= TIMESTAMPTZ '2026-02-16 00:00:00+00'
) WHERE rn = 1
"""


def alerts_newest_first(alerts: DataFrame) -> DataFrame:
    """Stored alerts with their serving position: newest first, then by symbol.

    Alerts are keyed by (symbol, event_time), so the order is total. A table
    never written reads as no rows.
    """
    order = [F.desc_nulls_first("event_time"), F.asc_nulls_last("symbol")]
    return number_rows(alerts, order, name="position")
