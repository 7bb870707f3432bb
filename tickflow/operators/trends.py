"""The gold trend series: a row-based moving average and a tick-to-tick change.

Both measures look back a fixed number of rows within one symbol, ordered by
event time with the NULL-time row last. A plain window partitioned by symbol
puts a whole symbol in one task, and one symbol may hold a large share of all
rows. So the series is split into (symbol, time bucket) partitions, and each
bucket is given the rows just before it from earlier buckets ("carry rows")
so that its frames are exactly those of one long window.

The carry rows come from a small side table: the first row and the last
``rows - 1`` rows of every bucket. A window over that table, partitioned by
symbol, holds at most ``rows + 1`` entries per bucket however many rows a
bucket has, so it stays small for any symbol.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickflow.config import BUCKET_SECONDS, MOVING_AVG_ROWS

# Bucket of the NULL-time row: after every real bucket of its symbol.
NULL_BUCKET = (1 << 62)

TREND_COLUMNS = ["symbol", "price", "event_time", "moving_avg_10", "price_diff"]


def _bucket(event_time: Column, bucket_seconds: int) -> Column:
    return F.when(event_time.isNull(), F.lit(NULL_BUCKET)).otherwise(
        F.floor(F.unix_seconds(event_time) / F.lit(bucket_seconds))
    )


def _carry_rows(series: DataFrame, carry: int) -> DataFrame:
    """For each (symbol, bucket), the ``carry`` rows just before its first row."""
    in_bucket = Window.partitionBy("symbol", "_bucket").orderBy(F.asc_nulls_last("event_time"))
    whole_bucket = Window.partitionBy("symbol", "_bucket")
    edges = (
        series.withColumn("_rn", F.row_number().over(in_bucket))
        .withColumn("_n", F.count(F.lit(1)).over(whole_bucket))
        .where((F.col("_rn") == 1) | (F.col("_rn") > F.col("_n") - carry))
    )
    # kind 0 marks a bucket's first row (a probe), kind 1 one of its last rows
    # (a candidate carry row). A row can be both and then appears twice.
    kinds = F.filter(
        F.array(
            F.when(F.col("_rn") == 1, F.lit(0)),
            F.when(F.col("_rn") > F.col("_n") - carry, F.lit(1)),
        ),
        lambda k: k.isNotNull(),
    )
    marked = edges.select("symbol", "_bucket", "event_time", "price", F.explode(kinds).alias("_kind"))
    # Between a probe and the carry rows before it there is at most one probe
    # per earlier bucket, so 2 * carry rows back always hold the last carry
    # candidates.
    back = (
        Window.partitionBy("symbol")
        .orderBy("_bucket", F.asc_nulls_last("event_time"), "_kind")
        .rowsBetween(-2 * carry, -1)
    )
    candidates = F.collect_list(
        F.when(F.col("_kind") == 1, F.struct("event_time", "price"))
    ).over(back)
    probes = marked.withColumn("_prev", candidates).where(F.col("_kind") == 0)
    last = F.slice(F.col("_prev"), F.greatest(F.size("_prev") - F.lit(carry - 1), F.lit(1)), carry)
    return probes.select("symbol", "_bucket", F.explode(last).alias("_c")).select(
        "symbol", "_bucket", F.col("_c.event_time").alias("event_time"), F.col("_c.price").alias("price")
    )


def over_series(
    series: DataFrame,
    carry: int,
    columns: Callable[[WindowSpec], list[Column]],
    bucket_seconds: int = BUCKET_SECONDS,
    bucketed: bool = True,
) -> DataFrame:
    """Evaluates row-based window columns over each symbol's series.

    ``series`` has one row per (symbol, event_time) with a ``price``;
    ``columns`` receives the window ordered by event time (NULL time last)
    and returns aliased columns that look back at most ``carry`` rows.
    """
    base = series.select("symbol", "price", "event_time")
    if bucketed and carry > 0:
        keyed = base.withColumn("_bucket", _bucket(F.col("event_time"), bucket_seconds))
        carried = _carry_rows(keyed, carry)
        stacked = keyed.withColumn("_carried", F.lit(False)).unionByName(
            carried.withColumn("_carried", F.lit(True))
        )
        part = ["symbol", "_bucket"]
    else:
        stacked = base.withColumn("_carried", F.lit(False))
        part = ["symbol"]
    order = Window.partitionBy(*part).orderBy(F.asc_nulls_last("event_time"))
    return (
        stacked.select("symbol", "price", "event_time", "_carried", *columns(order))
        .where(~F.col("_carried"))
        .drop("_carried")
    )


def with_trends(
    series: DataFrame,
    rows: int = MOVING_AVG_ROWS,
    bucket_seconds: int = BUCKET_SECONDS,
    bucketed: bool = True,
) -> DataFrame:
    """Adds ``moving_avg_10`` and ``price_diff`` to a per-second series.

    The average is the mean of the non-NULL prices among the row and up to
    ``rows - 1`` rows before it (a NULL price still takes a place), computed as
    the exact decimal sum over the count, as a double. ``price_diff`` is the
    exact decimal difference from the previous row.
    """

    def measures(order: WindowSpec) -> list[Column]:
        frame = order.rowsBetween(-(rows - 1), 0)
        n = F.count("price").over(frame)
        total = F.sum("price").over(frame)
        avg = F.when(n > 0, total.cast("double") / n.cast("double"))
        diff = F.col("price") - F.lag("price", 1).over(order)
        return [avg.alias("moving_avg_10"), diff.alias("price_diff")]

    return over_series(series, max(rows - 1, 1), measures, bucket_seconds, bucketed).select(*TREND_COLUMNS)


def trends(prices: DataFrame, rows: int = MOVING_AVG_ROWS, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """The gold series over a per-second price series (see :func:`with_trends`)."""
    return with_trends(prices, rows=rows, bucket_seconds=bucket_seconds)


def moving_avg(prices: DataFrame, rows: int = MOVING_AVG_ROWS) -> DataFrame:
    """Each per-second row's moving average over itself and the rows before it."""
    return with_trends(prices, rows=rows).select("symbol", "event_time", "moving_avg_10")


def price_diff(prices: DataFrame) -> DataFrame:
    """Each per-second row's price minus the previous row's price of its symbol."""
    return with_trends(prices, rows=2).select("symbol", "event_time", "price_diff")


# The same series as one window per symbol, for checking the bucketed plan.
TRENDS_SQL = """
WITH p AS (
  SELECT symbol, max(price) AS price, to_timestamp(event_time // 1000) AS event_time
  FROM ticks GROUP BY symbol, to_timestamp(event_time // 1000)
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

MOVING_AVG_SQL = f"SELECT symbol, event_time, moving_avg_10 FROM ({TRENDS_SQL})"

PRICE_DIFF_SQL = f"SELECT symbol, event_time, price_diff FROM ({TRENDS_SQL})"

LEGACY_TRENDS_SQL = """
WITH p AS (
  SELECT upper(regexp_replace(source_table, '^prices_', '')) AS symbol, max(price) AS price,
         to_timestamp(event_time // 1000) AS event_time
  FROM legacy_prices GROUP BY source_table, to_timestamp(event_time // 1000)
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
