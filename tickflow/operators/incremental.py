"""Incremental maintenance of gold: high-water mark, lookback, upsert, exact refresh.

The default refresh keeps the semantics of a five-minute batch transform: it
re-reads a thirty-minute lookback before gold's newest time (one mark across
all symbols), recomputes the windows over that slice only, and adds the rows
strictly after the mark. ``exact`` refreshes instead recompute each symbol
from its earliest changed second, so gold always equals a full rebuild.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.config import LOOKBACK_SECONDS, MOVING_AVG_ROWS
from tickflow.functions.time import minus_interval, utc_date
from tickflow.operators.prices import all_prices
from tickflow.operators.trends import TREND_COLUMNS, with_trends

KEY = ["symbol", "event_time"]

# Days before the earliest new tick in which its symbols' last rows are looked for, before all of gold is read.
BACK_DAYS = (2, 60)


def high_water_mark(gold: DataFrame) -> DataFrame:
    """One row: the newest non-NULL event time in gold over all symbols."""
    return gold.agg(F.max("event_time").alias("hwm"))


def mark_value(gold: DataFrame) -> tuple[bool, int | None]:
    """(gold has rows, its high-water mark in epoch seconds) as driver values.

    One aggregate row. Fetching the mark first turns the later filters into
    literals that reach the scan as pushed filters.
    """
    row = gold.agg(F.count(F.lit(1)).alias("n"), F.max(F.unix_seconds("event_time")).alias("m")).first()
    return bool(row["n"]), row["m"]


def lookback_bounds(gold: DataFrame, lookback_seconds: int = LOOKBACK_SECONDS) -> DataFrame:
    """One row: the mark and the start of the lookback, the mark minus the lookback."""
    return high_water_mark(gold).select("hwm", minus_interval(F.col("hwm"), lookback_seconds).alias("lookback_start"))


def hwm_compare(prices: DataFrame, gold: DataFrame) -> DataFrame:
    """Every per-second row with the mark and whether it lies strictly after it.

    The mark is one aggregate value, fetched first and compared as a literal.
    """
    micros = gold.agg(F.max(F.unix_micros("event_time")).alias("m")).first()["m"]
    hwm = F.timestamp_micros(F.lit(micros).cast("long")) if micros is not None else F.lit(None).cast("timestamp")
    return prices.select("symbol", "event_time", hwm.alias("hwm"), (F.col("event_time") > hwm).alias("is_new"))


def _at(seconds: int) -> Column:
    return F.timestamp_seconds(F.lit(seconds))


def lookback_filter(prices: DataFrame, mark: int | None, lookback_seconds: int = LOOKBACK_SECONDS) -> DataFrame:
    """Rows at or after the mark (epoch seconds) minus the lookback; with no mark, every timed row."""
    timed = prices.where(F.col("event_time").isNotNull())
    if mark is None:
        return timed
    return timed.where(F.col("event_time") >= _at(mark - lookback_seconds))


def new_rows_filter(prices: DataFrame, mark: int | None) -> DataFrame:
    """Rows strictly after the mark (epoch seconds); with no mark, every timed row."""
    timed = prices.where(F.col("event_time").isNotNull())
    return timed if mark is None else timed.where(F.col("event_time") > _at(mark))


def raw_time_bound(ticks: DataFrame, start_seconds: int) -> DataFrame:
    """Ticks whose second can be at or after ``start_seconds``: a filter on the stored column.

    ``event_time div 1000 >= s`` holds exactly when ``event_time >= s * 1000``
    for s >= 0, so the bound reaches the Parquet scan as a pushed filter.
    """
    return ticks.where(F.col("event_time") >= F.lit(start_seconds * 1000))


def trends_incremental(
    ticks: DataFrame,
    gold: DataFrame,
    lookback_seconds: int = LOOKBACK_SECONDS,
    rows: int = MOVING_AVG_ROWS,
) -> DataFrame:
    """The rows a default incremental run adds to ``gold``.

    Empty gold gives a full build. Otherwise the windows run over the
    lookback slice only and just the rows after the mark are returned, so
    averages are short at the slice start and a symbol with no earlier row in
    the slice restarts with a NULL difference. Gold whose rows all lack a time
    has no mark, and nothing is added.
    """
    has_rows, mark = mark_value(gold)
    return incremental_rows(ticks, has_rows, mark, lookback_seconds, rows)


def incremental_rows(
    ticks: DataFrame, has_rows: bool, mark: int | None, lookback_seconds: int = LOOKBACK_SECONDS,
    rows: int = MOVING_AVG_ROWS,
) -> DataFrame:
    """:func:`trends_incremental` for a mark already read from gold."""
    if not has_rows:
        return with_trends(all_prices(ticks), rows=rows)
    if mark is None:
        return with_trends(all_prices(ticks), rows=rows).limit(0)
    start = mark - lookback_seconds
    sliced = lookback_filter(all_prices(raw_time_bound(ticks, max(start, 0))), mark, lookback_seconds)
    return new_rows_filter(with_trends(sliced, rows=rows), mark)


def upsert_anti_join(gold: DataFrame, batch: DataFrame, null_time_matches: bool = False) -> DataFrame:
    """Gold rows whose (symbol, event_time) is not in the batch.

    Symbols match NULL-safely; a NULL time never matches unless
    ``null_time_matches``. The batch's distinct keys are the build side.
    """
    keys = batch.select(F.col("symbol").alias("_bs"), F.col("event_time").alias("_bt")).distinct()
    same_time = gold["event_time"].eqNullSafe(keys["_bt"]) if null_time_matches else gold["event_time"] == keys["_bt"]
    cond = gold["symbol"].eqNullSafe(keys["_bs"]) & same_time
    return gold.join(keys, cond, "left_anti")


def upsert(gold: DataFrame, batch: DataFrame, null_time_matches: bool = False) -> DataFrame:
    """Gold after replacing rows keyed like batch rows and adding the rest."""
    return upsert_anti_join(gold, batch, null_time_matches).unionByName(batch.select(*gold.columns))


def _prior_rows(history: DataFrame, starts: DataFrame, carry: int) -> DataFrame:
    """For each symbol in ``starts``, its last ``carry`` timed rows of ``history`` before its start."""
    s = starts.select(F.col("symbol").alias("_ss"), "_start")
    before = history.join(s, history["symbol"].eqNullSafe(s["_ss"]), "inner").where(
        F.col("event_time").isNotNull() & (F.col("_start").isNull() | (F.col("event_time") < F.col("_start")))
    )
    w = Window.partitionBy("symbol").orderBy(F.desc("event_time"))
    return before.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= carry).select(
        "symbol", "price", "event_time"
    )


def _since(gold: DataFrame, day: dt.date | None) -> DataFrame:
    """Gold's rows from a date on and those without a time; the date limits the folders that are read."""
    return gold if day is None else gold.where(F.col("event_date").isNull() | (F.col("event_date") >= F.lit(day)))


def _prior_gold(gold: DataFrame, starts: DataFrame, carry: int, first: dt.date | None) -> DataFrame:
    """:func:`_prior_rows` of gold, read from a few days before ``first`` on, and further back only where rows lack."""
    for days in BACK_DAYS:
        found = _prior_rows(_since(gold, first and first - dt.timedelta(days)), starts, carry).checkpoint(eager=True)
        counts = found.groupBy(F.col("symbol").alias("_fs")).agg(F.count("*").alias("_n"))
        full = starts.join(counts, starts["symbol"].eqNullSafe(counts["_fs"])).where(F.col("_n") == carry)
        if first is None or full.count() == starts.count():
            return found
    return _prior_rows(gold, starts, carry)


def recompute_from(prices: DataFrame, prior: DataFrame, starts: DataFrame, rows: int = MOVING_AVG_ROWS) -> DataFrame:
    """Trend rows of each symbol from its ``_start`` second on, with exact frames.

    ``prices`` is a per-second series that is whole from each start on, ``prior`` holds the
    ``rows - 1`` rows before it, and ``starts`` has one row per symbol (``symbol``, ``_start``); a NULL
    ``_start`` means only the symbol's NULL-time row. The prior rows are
    stacked in front of the range and dropped afterwards.
    """
    s = starts.select(F.col("symbol").alias("_ss"), "_start")
    in_range = prices.join(s, prices["symbol"].eqNullSafe(s["_ss"]), "inner").where(
        F.col("event_time").isNull() | (F.col("event_time") >= F.col("_start"))
    ).select("symbol", "price", "event_time")
    computed = with_trends(in_range.unionByName(prior), rows=rows)
    marks = prior.select(F.col("symbol").alias("_ps"), F.col("event_time").alias("_pt"))
    cond = computed["symbol"].eqNullSafe(marks["_ps"]) & (computed["event_time"] == marks["_pt"])
    return computed.join(marks, cond, "left_anti")


def exact_refresh(gold: DataFrame, new_ticks: DataFrame, rows: int = MOVING_AVG_ROWS) -> DataFrame:
    """Gold rows whose values change when ``new_ticks`` join silver (exact mode).

    Gold holds the greatest price of each second, so the new ticks are merged with gold's own
    prices and silver isn't read. Each symbol is recomputed from the earliest second that its new
    ticks touch; rows identical to gold are left out, so only changed rows are written.
    """
    touched = all_prices(new_ticks).checkpoint(eager=True)
    starts = touched.groupBy("symbol").agg(F.min("event_time").alias("_start")).checkpoint(eager=True)
    first = starts.agg(F.min(utc_date("_start"))).first()[0]
    recent = _since(gold, first)
    merged = recent.select("symbol", "price", "event_time").unionByName(touched.select("symbol", "price", "event_time"))
    merged = merged.groupBy("symbol", "event_time").agg(F.max("price").alias("price"))
    fresh = recompute_from(merged, _prior_gold(gold, starts, rows - 1, first), starts, rows=rows)
    g = recent.select(*[F.col(c).alias(f"_g_{c}") for c in TREND_COLUMNS], F.lit(True).alias("_known"))
    cond = fresh["symbol"].eqNullSafe(g["_g_symbol"]) & fresh["event_time"].eqNullSafe(g["_g_event_time"])
    same = F.col("_known").isNotNull()
    for column in ("price", "moving_avg_10", "price_diff"):
        same = same & F.col(column).eqNullSafe(F.col(f"_g_{column}"))
    return fresh.join(g, cond, "left").where(~same).select(*TREND_COLUMNS)


def range_rebuild(ticks: DataFrame, start: dt.datetime, end: dt.datetime, rows: int = MOVING_AVG_ROWS) -> DataFrame:
    """Trend rows with event time in [start, end), framed by full history before start."""
    prices = all_prices(ticks)
    in_range = prices.where((F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end)))
    starts = in_range.groupBy("symbol").agg(F.lit(start).alias("_start"))
    fresh = recompute_from(in_range, _prior_rows(prices, starts, rows - 1), starts, rows=rows)
    return fresh.where(F.col("event_time").isNotNull())


def gold_sql(cut: str | None = None) -> str:
    """DuckDB SQL of gold built from ticks loaded before ``cut`` (all ticks when None)."""
    where = "" if cut is None else f"WHERE loaded_at < TIMESTAMP '{cut}'"
    return f"""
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


SPLIT = "2026-02-16 00:00:00"
_G = gold_sql(SPLIT)
_P = """(SELECT symbol, max(price) AS price, to_timestamp(event_time // 1000) AS event_time
        FROM ticks GROUP BY 1, 3)"""

HIGH_WATER_MARK_SQL = f"SELECT max(event_time) AS hwm FROM ({_G})"

INTERVAL_SUBTRACT_SQL = f"""
SELECT max(event_time) AS hwm, max(event_time) - INTERVAL 30 MINUTE AS lookback_start FROM ({_G})
"""

HWM_SUBQUERY_SQL = f"""
SELECT symbol, event_time, (SELECT max(event_time) FROM ({_G})) AS hwm,
       event_time > (SELECT max(event_time) FROM ({_G})) AS is_new
FROM {_P}
"""

LOOKBACK_FILTER_SQL = f"""
SELECT symbol, price, event_time FROM {_P}
WHERE event_time >= (SELECT max(event_time) FROM ({_G})) - INTERVAL 30 MINUTE
"""

NEW_ROWS_FILTER_SQL = f"""
SELECT symbol, price, event_time FROM {_P}
WHERE event_time > (SELECT max(event_time) FROM ({_G}))
"""

TRENDS_INCREMENTAL_SQL = f"""
WITH m AS (SELECT max(event_time) AS hwm FROM ({_G})),
p AS (SELECT * FROM {_P} WHERE event_time >= (SELECT hwm FROM m) - INTERVAL 30 MINUTE)
SELECT * FROM (
  SELECT symbol, price, event_time,
    CASE WHEN count(price) OVER w > 0
         THEN CAST(sum(price) OVER w AS DOUBLE) / count(price) OVER w END AS moving_avg_10,
    CAST(price - lag(price) OVER (PARTITION BY symbol ORDER BY event_time) AS DECIMAL(19,8)) AS price_diff
  FROM p
  WINDOW w AS (PARTITION BY symbol ORDER BY event_time ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
) WHERE event_time > (SELECT hwm FROM m)
"""

_BATCH = f"SELECT * FROM ({gold_sql()}) WHERE event_time >= TIMESTAMPTZ '2026-02-10 00:00:00+00'"

UPSERT_ANTI_JOIN_SQL = f"""
SELECT g.* FROM ({_G}) g
WHERE NOT EXISTS (SELECT 1 FROM ({_BATCH}) b
                  WHERE b.symbol IS NOT DISTINCT FROM g.symbol AND b.event_time = g.event_time)
"""

GOLD_UPSERT_SQL = f"{UPSERT_ANTI_JOIN_SQL} UNION ALL {_BATCH}"

TRENDS_RANGE_REBUILD_SQL = f"""
SELECT *, CAST(event_time AS DATE) AS event_date FROM ({gold_sql()})
WHERE event_time >= TIMESTAMPTZ '2026-02-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-02-08 00:00:00+00'
"""

TRENDS_INCREMENTAL_EXACT_SQL = f"SELECT *, CAST(event_time AS DATE) AS event_date FROM ({gold_sql()})"

_CUT_FILTER = "loaded_at >= TIMESTAMP '2026-02-16 00:00:00'"

BUILD_TRENDS_FULL_SQL = f"SELECT *, CAST(event_time AS DATE) AS event_date FROM ({gold_sql()})"

REFRESH_TRENDS_INCREMENTAL_SQL = f"""
SELECT *, CAST(event_time AS DATE) AS event_date FROM ({_G})
UNION ALL
SELECT *, CAST(event_time AS DATE) AS event_date FROM ({TRENDS_INCREMENTAL_SQL})
"""
