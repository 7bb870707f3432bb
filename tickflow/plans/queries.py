"""Named queries over a data folder: each takes (spark, data_dir) and returns a DataFrame.

They read the input tables whole and run the operators on them. Queries that
exercise a stored-table job (bronze, silver, gold, alerts) run it against a
new set of tables in a folder under the session's checkpoint directory and
return what the job left there, read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.time import wall_clock
from tickflow.operators import incremental, ingest, prices, quality, replay, serving, trends
from tickflow.plans import jobs
from tickflow.sources import storage as S
from tickflow.sources.tables import checkpoint_dir, read_table, run_folder, table_path, use_utc

# Load time that splits ticks into stored history (before) and a new batch.
CUT = "2026-02-16 00:00:00"
# Start of the first five-minute load cycle.
ORIGIN = "2026-01-05 00:00:00"
# Event time from which an upsert batch is taken.
BATCH_FROM = "2026-02-10 00:00:00"
# Retention cutoff, epoch milliseconds of 2026-02-01 00:00:00 UTC.
PURGE_BEFORE_MS = 1769904000000


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "ticks")


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.all_prices(_ticks(spark, data_dir))


def gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold as a full build over all ticks."""
    return trends.trends(_series(spark, data_dir))


# The per-second series and its trend measures.

def all_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _series(spark, data_dir)


def distinct_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.distinct_prices(_ticks(spark, data_dir))


def epoch_to_second(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.event_seconds(_ticks(spark, data_dir))


def trends_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold(spark, data_dir)


def moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.moving_avg(_series(spark, data_dir))


def price_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.price_diff(_series(spark, data_dir))


def trends_range_rebuild(
    spark: SparkSession, data_dir: str, start: str = "2026-02-01", end: str = "2026-02-08", cut: str = CUT
) -> DataFrame:
    """Backfill of event dates [start, end) into a gold built from the stored ticks.

    Only the range's date partitions are rewritten; the rows returned are
    gold's rows in the range afterwards.
    """
    t0 = dt.datetime.fromisoformat(start).replace(tzinfo=dt.timezone.utc)
    t1 = dt.datetime.fromisoformat(end).replace(tzinfo=dt.timezone.utc)
    ticks = _ticks(spark, data_dir)
    lake = _lake(spark)
    S.overwrite_gold(trends.trends(prices.all_prices(_stored(ticks, cut))), lake.gold)
    gold = jobs.rebuild_dates(spark, ticks, lake, t0, t1)
    in_range = (F.col("event_date") >= F.lit(t0.date())) & (F.col("event_date") < F.lit(t1.date()))
    return gold.where(in_range)


# Market views.


# Legacy per-asset tables.

def _legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "legacy_prices")


def symbol_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.symbol_tag(_legacy(spark, data_dir))


def union_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.union_assets(_legacy(spark, data_dir))


def legacy_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.trends(prices.union_assets(_legacy(spark, data_dir)))


# Alerts over the whole history.


# Data tests.

def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(_ticks(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(_ticks(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_accepted_values(_ticks(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report(_series(spark, data_dir))


# Serving over gold.

def symbol_filter(spark: SparkSession, data_dir: str, symbol: str = "ETH") -> DataFrame:
    return serving.symbol_filter(gold(spark, data_dir), symbol)


def nth_latest_price(spark: SparkSession, data_dir: str, offset: int = 1) -> DataFrame:
    return serving.nth_latest_price(gold(spark, data_dir), offset)


def gold_history_asof(spark: SparkSession, data_dir: str, at: str = CUT) -> DataFrame:
    """Each symbol's gold row in force at ``at`` (UTC), for point-in-time dashboards.

    The trend measures look only at earlier seconds of a symbol, so the series
    is cut at ``at`` before they are computed; rows up to ``at`` come out the
    same as in a full build, and later seconds are never windowed. The raw
    millisecond bound keeps every tick of a second up to ``at`` and is pushed
    to the scan, so row groups of later ticks are skipped.
    """
    instant = F.expr(f"TIMESTAMP'{at}+00:00'")
    at_second = int(dt.datetime.fromisoformat(at).replace(tzinfo=dt.timezone.utc).timestamp())
    ticks = _ticks(spark, data_dir).where(F.col("event_time") < F.lit((at_second + 1) * 1000))
    series = prices.all_prices(ticks).where(F.col("event_time") <= instant)
    return serving.gold_asof(trends.trends(series), instant)


def trends_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.trends_newest_first(gold(spark, data_dir))


def price_series(spark: SparkSession, data_dir: str, symbol: str = "BTC") -> DataFrame:
    return serving.price_series(gold(spark, data_dir), symbol)


def last_n_ticks(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return serving.last_n_ticks(gold(spark, data_dir), n)


def symbol_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.symbol_list(gold(spark, data_dir))


# Ingest: replies, bronze objects and payloads.

def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "ticker_responses")


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "landed_objects")


def ticker_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ticker_explode(_responses(spark, data_dir))


def bronze_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.bronze_keys(_responses(spark, data_dir))


def numeric_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.numeric_cast(_responses(spark, data_dir))


def bronze_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.bronze_current(_landed(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.latest_snapshot(_landed(spark, data_dir))


def watchlist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.watchlist_filter(_landed(spark, data_dir))


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.json_decode(_landed(spark, data_dir))


def tick_project(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.tick_project(_landed(spark, data_dir))


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = ingest.watchlist_filter(ingest.bronze_current(_landed(spark, data_dir)))
    checked = ingest.validate_objects(stored)
    return checked.where(F.col("reason").isNotNull()).select("object_key", "pair", "landed_at", "reason")


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.json_encode(_ticks(spark, data_dir))


def pair_to_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.pair_assets(read_table(spark, data_dir, "pairs"))




# Stored history, the new batch and the incremental refresh.

def _lake(spark: SparkSession) -> S.Lake:
    return S.Lake(run_folder(spark, "lake"))


def _stored(ticks: DataFrame, cut: str = CUT) -> DataFrame:
    """Ticks loaded before ``cut``: what silver held when gold was last built."""
    return ticks.where(F.col("loaded_at") < wall_clock(cut))


def _new(ticks: DataFrame, cut: str = CUT) -> DataFrame:
    return ticks.where(F.col("loaded_at") >= wall_clock(cut))


def _stored_gold(spark: SparkSession, data_dir: str, cut: str = CUT) -> DataFrame:
    return trends.trends(prices.all_prices(_stored(_ticks(spark, data_dir), cut)))


def _stored_series(spark: SparkSession, data_dir: str, cut: str = CUT) -> DataFrame:
    """The per-second series gold was built from; gold has exactly its rows and times."""
    return prices.all_prices(_stored(_ticks(spark, data_dir), cut))


def high_water_mark(spark: SparkSession, data_dir: str, cut: str = CUT) -> DataFrame:
    return incremental.high_water_mark(_stored_series(spark, data_dir, cut))


def hwm_subquery(spark: SparkSession, data_dir: str, cut: str = CUT) -> DataFrame:
    return incremental.hwm_compare(_series(spark, data_dir), _stored_series(spark, data_dir, cut))


def interval_subtract(spark: SparkSession, data_dir: str, cut: str = CUT) -> DataFrame:
    return incremental.lookback_bounds(_stored_series(spark, data_dir, cut))


def lookback_filter(spark: SparkSession, data_dir: str, cut: str = CUT) -> DataFrame:
    _, mark = incremental.mark_value(_stored_series(spark, data_dir, cut))
    return incremental.lookback_filter(_series(spark, data_dir), mark)


def new_rows_filter(spark: SparkSession, data_dir: str, cut: str = CUT) -> DataFrame:
    _, mark = incremental.mark_value(_stored_series(spark, data_dir, cut))
    return incremental.new_rows_filter(_series(spark, data_dir), mark)


def trends_incremental(spark: SparkSession, data_dir: str, cut: str = CUT) -> DataFrame:
    has_rows, mark = incremental.mark_value(_stored_series(spark, data_dir, cut))
    return incremental.incremental_rows(_ticks(spark, data_dir), has_rows, mark)


def _upsert_batch(spark: SparkSession, data_dir: str, batch_from: str) -> DataFrame:
    return gold(spark, data_dir).where(F.col("event_time") >= F.expr(f"TIMESTAMP'{batch_from}+00:00'"))


def upsert_anti_join(spark: SparkSession, data_dir: str, cut: str = CUT, batch_from: str = BATCH_FROM) -> DataFrame:
    return incremental.upsert_anti_join(_stored_gold(spark, data_dir, cut), _upsert_batch(spark, data_dir, batch_from))


def gold_upsert(spark: SparkSession, data_dir: str, cut: str = CUT, batch_from: str = BATCH_FROM) -> DataFrame:
    """Upserts the batch into a stored gold; returns gold read back."""
    lake = _lake(spark)
    S.overwrite_gold(_stored_gold(spark, data_dir, cut), lake.gold)
    S.upsert_gold(spark, lake.gold, _upsert_batch(spark, data_dir, batch_from))
    return S.read_gold(spark, lake.gold).select(*S.TREND_COLUMNS)


def build_trends_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the per-second view over the ticks and builds gold from them."""
    ticks = _ticks(spark, data_dir)
    jobs.publish_prices(spark, table_path(data_dir, "ticks"))
    return jobs.build_trends_full(spark, ticks, _lake(spark))


def gold_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark)
    jobs.build_trends_full(spark, _ticks(spark, data_dir), lake)
    return S.read_gold(spark, lake.gold)


def refresh_trends_incremental(spark: SparkSession, data_dir: str, cut: str = CUT) -> DataFrame:
    lake = _lake(spark)
    S.overwrite_gold(_stored_gold(spark, data_dir, cut), lake.gold)
    return jobs.refresh_trends_incremental(spark, _ticks(spark, data_dir), lake)


def trends_incremental_exact(spark: SparkSession, data_dir: str, cut: str = CUT) -> DataFrame:
    lake = _lake(spark)
    ticks = _ticks(spark, data_dir)
    S.overwrite_gold(_stored_gold(spark, data_dir, cut), lake.gold)
    return jobs.refresh_trends_exact(spark, ticks, _new(ticks, cut), lake)


def trends_batch_sequence(spark: SparkSession, data_dir: str, origin: str = ORIGIN) -> DataFrame:
    return replay.replay_trends(_ticks(spark, data_dir), origin)


def incremental_drift(spark: SparkSession, data_dir: str, origin: str = ORIGIN) -> DataFrame:
    ticks = _ticks(spark, data_dir)
    return replay.drift(trends.trends(prices.all_prices(ticks)), replay.replay_trends(ticks, origin))


# Alerts against stored gold.


def price_jump_alerts(spark: SparkSession, data_dir: str, cut: str = CUT) -> DataFrame:
    """Alerts for the new ticks against the stored gold, appended to the alerts table and read back."""
    lake = _lake(spark)
    ticks = _ticks(spark, data_dir)
    S.overwrite_gold(_stored_gold(spark, data_dir, cut), lake.gold)
    return jobs.alert_on_jumps(spark, _new(ticks, cut), lake)


def alerts_scan(spark: SparkSession, data_dir: str, cut: str = CUT) -> DataFrame:
    """The alerts table for serving, newest first, after the alert job ran on the new ticks."""
    lake = _lake(spark)
    ticks = _ticks(spark, data_dir)
    S.overwrite_gold(_stored_gold(spark, data_dir, cut), lake.gold)
    jobs.alert_on_jumps(spark, _new(ticks, cut), lake)
    return serving.alerts_newest_first(S.read_alerts(spark, lake.alerts))


# Silver maintenance.

def tick_defaults(spark: SparkSession, data_dir: str, cut: str = CUT) -> DataFrame:
    ticks = _ticks(spark, data_dir)
    return ingest.tick_defaults(_stored(ticks, cut), _new(ticks, cut))


def silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark)
    S.append_silver(_ticks(spark, data_dir), lake.silver)
    return S.read_silver(spark, lake.silver)


def silver_scan(spark: SparkSession, data_dir: str, symbol: str = "BTC") -> DataFrame:
    lake = _lake(spark)
    S.append_silver(_ticks(spark, data_dir), lake.silver)
    return S.scan_symbol(spark, lake.silver, symbol)


def view_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers the per-second series as a view and reads it back by name."""
    use_utc(spark)
    jobs.publish_prices(spark, table_path(data_dir, "ticks"))
    return spark.table(jobs.PRICES_VIEW)


def silver_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark)
    ticks = _ticks(spark, data_dir)
    S.append_silver(ticks, lake.silver)
    S.write_bronze(spark, lake.bronze, _landed(spark, data_dir))
    jobs.build_trends_full(spark, ticks, lake)
    jobs.reset_silver(spark, lake)
    return S.read_silver(spark, lake.silver)


def retention_purge(spark: SparkSession, data_dir: str, cutoff_ms: int | None = PURGE_BEFORE_MS) -> DataFrame:
    lake = _lake(spark)
    S.append_silver(_ticks(spark, data_dir), lake.silver)
    S.purge_silver(spark, lake.silver, cutoff_ms)
    return S.read_silver(spark, lake.silver)


def compact_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver with a file for each day of loading, as daily loads leave them, after its compaction."""
    lake = _lake(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = S.silver_rows(_ticks(spark, data_dir)).repartition(tasks, F.to_date("loaded_at"))
    rows.write.options(**S.TASKS_MOVE_FILES).partitionBy(*S.SILVER_PARTITIONS).parquet(lake.silver)
    S.compact_silver(spark, lake.silver)
    return S.read_silver(spark, lake.silver)


def retention_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily ledger of loads and purges over the whole landing log."""
    return jobs.run_retention_cycles(spark, _landed(spark, data_dir), _lake(spark))


def migrate_legacy_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.migrate_legacy(spark, _legacy(spark, data_dir), _lake(spark))


def jdbc_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends all ticks to a table of an in-process database and reads it back in parallel ranges."""
    ticks = _ticks(spark, data_dir)
    url = f"jdbc:derby:memory:tickflow_{uuid.uuid4().hex[:12]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    S.write_jdbc(ticks, url, "TICKS", props)
    bounds = ticks.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    back = S.read_jdbc(
        spark, url, "TICKS", "ID", bounds["lo"] or 0, (bounds["hi"] or 0) + 1, parts,
        {**props, "preferTimestampNTZ": "true"},
    )
    return back.select(
        F.col("ID").cast("long").alias("id"), F.col("SYMBOL").cast("string").alias("symbol"),
        F.col("PRICE").cast("decimal(18,8)").alias("price"), F.col("VOLUME").cast("decimal(18,8)").alias("volume"),
        F.col("EVENT_TIME").cast("long").alias("event_time"), F.col("LOADED_AT").cast("timestamp_ntz").alias("loaded_at"),
    )


# Bronze landing and loading.

def bronze_write(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.land_responses(spark, _responses(spark, data_dir), _lake(spark), watchlist=None)


def land_ticker_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.land_responses(spark, _responses(spark, data_dir), _lake(spark))


def load_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the landing log in bronze, then loads every stored watchlist object."""
    lake = _lake(spark)
    S.write_bronze(spark, lake.bronze, _landed(spark, data_dir))
    return jobs.load_bronze(spark, lake)


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the landing log in bronze, loads it, and reports the quarantine the load left."""
    lake = _lake(spark)
    S.write_bronze(spark, lake.bronze, _landed(spark, data_dir))
    jobs.load_bronze(spark, lake)
    return quality.quarantine_report(S.read_quarantine(spark, lake.quarantine))


def ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.ingest_responses(spark, _responses(spark, data_dir), _lake(spark))


def rebuild_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark)
    S.write_bronze(spark, lake.bronze, _landed(spark, data_dir))
    return jobs.rebuild_from_bronze(spark, lake)


def _wide_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.wide_watchlist(read_table(spark, data_dir, "pairs"))


def watchlist_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.watchlist_json(_wide_watchlist(spark, data_dir))


def widen_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold of the usual watchlist, after every pair that trades in its quote currency has been added."""
    lake = _lake(spark)
    S.write_bronze(spark, lake.bronze, _landed(spark, data_dir))
    jobs.rebuild_from_bronze(spark, lake)
    return jobs.widen_watchlist(spark, lake, _wide_watchlist(spark, data_dir).first()["pairs"])


def run_cycle(spark: SparkSession, data_dir: str, cut: str = CUT) -> DataFrame:
    """One cycle on top of stored history: silver and gold hold the ticks loaded before ``cut``
    and bronze the landing log; the replies landed at or after ``cut`` are the cycle's input.

    Returns the cycle's data-test report.
    """
    lake = _lake(spark)
    ticks = _ticks(spark, data_dir)
    stored = _stored(ticks, cut)
    S.append_silver(stored, lake.silver)
    S.overwrite_gold(trends.trends(prices.all_prices(stored)), lake.gold)
    S.write_bronze(spark, lake.bronze, _landed(spark, data_dir))
    responses = _responses(spark, data_dir).where(F.col("landed_at") >= F.expr(f"TIMESTAMP'{cut}+00:00'"))
    out = jobs.run_cycle(spark, responses, lake, purge_before_ms=PURGE_BEFORE_MS)
    return out["quality"]


# DuckDB statements of what the stored-table queries return, over the same input tables.

SILVER_APPEND_SQL = "SELECT id, symbol, price, volume, event_time, loaded_at FROM ticks"
SILVER_SCAN_SQL = f"{SILVER_APPEND_SQL} WHERE symbol = 'BTC'"
SILVER_RESET_SQL = f"{SILVER_APPEND_SQL} WHERE false"
RETENTION_PURGE_SQL = f"{SILVER_APPEND_SQL} WHERE event_time >= {PURGE_BEFORE_MS} OR event_time IS NULL"
JDBC_ROUNDTRIP_SQL = SILVER_APPEND_SQL
PUBLISHED_GOLD_SQL = trends.TRENDS_SQL
VIEW_PUBLISH_SQL = prices.ALL_PRICES_SQL
