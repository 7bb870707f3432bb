"""Whole jobs over the stored tables: land, load, transform, alert, maintain.

Each job takes its inputs as DataFrames or paths, writes through
:mod:`tickflow.sources.storage` and returns the table it wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.config import BASELINE_OFFSET, JUMP_THRESHOLD, KEEP_DAYS, LOOKBACK_SECONDS, WATCHLIST, assets_of
from tickflow.functions.time import as_utc_wall_clock, epoch_ms_date, utc_date
from tickflow.operators import alerts, ingest, quality
from tickflow.operators.incremental import exact_refresh, incremental_rows, mark_value, range_rebuild
from tickflow.operators.prices import all_prices, legacy_to_silver, publish_all_prices
from tickflow.operators.ranking import number_rows
from tickflow.operators.trends import trends
from tickflow.sources import storage as S

PRICES_VIEW = "all_prices"


def write_identity(object_key: Column, landed_at: Column, payload: Column) -> Column:
    """A fixed name for one bronze write: the hash of its key, time and payload."""
    return F.sha2(F.concat_ws("\u0001", object_key, F.date_format(landed_at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), payload), 256)


# Bronze.

def land_responses(
    spark: SparkSession, responses: DataFrame, lake: S.Lake, watchlist: Sequence[str] | None = WATCHLIST
) -> DataFrame:
    """Splits fetched replies into one object per (watchlisted) pair and lands them in bronze.

    Per key the last write survives: latest landing, then higher response
    id, then later array position. Broken replies yield nothing.
    """
    objects = ingest.last_write_per_key(ingest.ticker_objects(responses, watchlist))
    S.write_bronze(spark, lake.bronze, objects)
    return S.read_bronze(spark, lake.bronze)


# Silver.

def next_ids(rows: DataFrame, base: int, order: list[Column]) -> DataFrame:
    """Adds ``id``: the rows numbered ``base + 1``, ``base + 2``, ... in ``order``."""
    numbered = number_rows(rows, order, name="_n")
    return numbered.withColumn("id", F.lit(base).cast("long") + F.col("_n").cast("long")).drop("_n")


def last_id(mark: S.LoadMark, ids: DataFrame) -> int:
    """The greatest id given so far: the mark's, or a greater one in the column ``id`` of ``ids``."""
    return max(mark.last_id, ids.agg(F.max("id").alias("m")).first()["m"] or 0)


def settle_loads(spark: SparkSession, lake: S.Lake) -> S.LoadMark:
    """Enters what a stopped load had stored in the ledger, whatever its watchlist was; returns the mark."""
    mark = S.read_load_mark(spark, lake.load_mark)
    begun = S.read_version(spark, lake.load_begun, S.BEGUN_SCHEMA).where(F.col("number") == mark.number + 1)
    first = begun.first()
    if first is None:
        return mark
    since = first["started_ms"] - S.OVERLAP_MS
    silver = S.read_silver_sources(spark, lake.silver, since)
    stored = silver.select("source").unionByName(S.read_quarantine(spark, lake.quarantine, since).select("source"))
    left = begun.join(stored, "source", "left_semi").join(S.read_loaded(spark, lake.loaded, begun), "source", "left_anti")
    S.append_loaded(left.checkpoint(eager=True), lake.loaded)
    mark = replace(mark, number=mark.number + 1, last_id=last_id(mark, silver))
    S.write_load_mark(spark, lake.load_mark, mark)
    return mark


def load_objects(
    spark: SparkSession,
    objects: DataFrame,
    lake: S.Lake,
    loaded_at: Column | None = None,
    watchlist: Sequence[str] = WATCHLIST,
    bronze_ms: int | None = None,
) -> DataFrame:
    """Validates bronze objects, appends good ticks to silver and rejects to quarantine.

    Every write is recorded in the ledger and never loads again, even after its
    tick has been purged. A load notes what it is about to store first and enters it in the
    ledger last; the next load settles what a stopped one had stored. New ids
    continue the greatest id ever given. ``bronze_ms`` says that ``objects`` are all that
    the watchlist's bronze files held at that time. Returns the ticks of this load.
    """
    started_ms = int(time.time() * 1000)
    S.create_silver(spark, lake.silver)
    mark = settle_loads(spark, lake)
    when = loaded_at if loaded_at is not None else F.localtimestamp()
    written = ingest.watchlist_filter(objects, watchlist).select(
        "*", write_identity(F.col("object_key"), F.col("landed_at"), F.col("payload")).alias("source"),
        S.ledger_date(F.col("object_key")).alias("key_date"),
    )
    new = written.join(S.read_loaded(spark, lake.loaded, written), "source", "left_anti").dropDuplicates(["source"])
    checked = ingest.validate_objects(new, assets_of(watchlist), keep=("payload", "source", "key_date")).checkpoint(eager=True)
    base = last_id(mark, S.read_silver_sources(spark, lake.silver, mark.stored_since()))
    ticks = next_ids(checked.where(F.col("reason").isNull()), base, [F.col("source")]).select(
        "id", "symbol", "price", "volume", "event_time", when.cast("timestamp_ntz").alias("loaded_at"), "source"
    ).checkpoint(eager=True)
    begun = checked.select("source", "key_date", F.lit(started_ms).cast("long").alias("started_ms"))
    S.write_version(begun, lake.load_begun, mark.number + 1)
    S.append_silver(ticks, lake.silver, source="source")
    S.append_quarantine(checked.where(F.col("reason").isNotNull()), lake.quarantine)
    S.append_loaded(checked, lake.loaded)
    done = replace(mark, number=mark.number + 1, last_id=max(base, last_id(mark, ticks)), started_ms=started_ms)
    if bronze_ms is not None:
        done = replace(done, bronze_ms=bronze_ms, pairs=tuple(watchlist))
    S.write_load_mark(spark, lake.load_mark, done)
    return ticks.drop("source")


def load_new_objects(
    spark: SparkSession, lake: S.Lake, loaded_at: Column | None = None, watchlist: Sequence[str] = WATCHLIST
) -> DataFrame:
    """Loads the watchlist's bronze objects that no load has read yet; returns their ticks.

    Bronze files older than the last load are not opened, unless the watchlist has new pairs.
    """
    now_ms = int(time.time() * 1000)
    since_ms = S.read_load_mark(spark, lake.load_mark).bronze_since(watchlist)
    return load_objects(spark, S.read_bronze(spark, lake.bronze, since_ms), lake, loaded_at, watchlist, now_ms)


def load_bronze(
    spark: SparkSession, lake: S.Lake, loaded_at: Column | None = None, watchlist: Sequence[str] = WATCHLIST
) -> DataFrame:
    """Brings every stored bronze object of the watchlist into silver; returns silver."""
    load_new_objects(spark, lake, loaded_at, watchlist)
    return S.read_silver(spark, lake.silver)


def ingest_responses(
    spark: SparkSession,
    responses: DataFrame,
    lake: S.Lake,
    loaded_at: Column | None = None,
    watchlist: Sequence[str] = WATCHLIST,
) -> DataFrame:
    """Lands fetched replies in bronze, then loads every stored watchlist object into silver."""
    land_responses(spark, responses, lake, watchlist)
    return load_bronze(spark, lake, loaded_at, watchlist)


def reset_silver(spark: SparkSession, lake: S.Lake) -> None:
    """Empties silver and forgets its loads: the next one takes all of bronze and numbers from 1."""
    S.reset_loads(spark, lake)
    S.reset_silver(spark, lake.silver)


def migrate_legacy(spark: SparkSession, legacy: DataFrame, lake: S.Lake) -> DataFrame:
    """Appends the legacy per-asset rows to silver with new ids; returns the appended rows.

    Each row keeps its old id as ``legacy_id``; new ids continue the greatest id ever given.
    """
    S.create_silver(spark, lake.silver)
    mark = S.read_load_mark(spark, lake.load_mark)
    base = last_id(mark, S.read_silver_sources(spark, lake.silver, mark.stored_since()))
    order = [F.asc_nulls_last("symbol"), F.col("legacy_id")]
    numbered = next_ids(legacy_to_silver(legacy), base, order).checkpoint(eager=True)
    S.append_silver(numbered.select(*S.TICK_COLUMNS), lake.silver)
    S.write_load_mark(
        spark, lake.load_mark, replace(mark, number=mark.number + 1, last_id=max(base, last_id(mark, numbered)))
    )
    return numbered.select("symbol", "legacy_id", "price", "volume", "event_time", "loaded_at")


# Gold.

def publish_prices(spark: SparkSession, path: str) -> None:
    """Publishes the per-second series of the ticks stored at ``path`` as the view ``all_prices``.

    Ticks appended later appear in it. A table without ticks gives a view without rows,
    which the next call replaces.
    """
    ticks = S.read_silver(spark, path)
    if ticks.isEmpty():
        all_prices(ticks).createOrReplaceTempView(PRICES_VIEW)
    else:
        publish_all_prices(spark, PRICES_VIEW, path)


def build_trends_full(spark: SparkSession, ticks: DataFrame, lake: S.Lake) -> DataFrame:
    """Replaces gold with the trend series of all ticks."""
    S.overwrite_gold(trends(all_prices(ticks)), lake.gold)
    return S.read_gold(spark, lake.gold)


def refresh_trends_incremental(
    spark: SparkSession, ticks: DataFrame, lake: S.Lake, lookback_seconds: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Adds the rows after gold's high-water mark, with the thirty-minute lookback windows.

    The mark is read from gold first. Missing or empty gold means a full build.
    """
    gold = S.read_gold(spark, lake.gold)
    has_rows, mark = mark_value(gold)
    if not has_rows:
        return build_trends_full(spark, ticks, lake)
    rows = incremental_rows(ticks, has_rows, mark, lookback_seconds).checkpoint(eager=True)
    S.upsert_gold(spark, lake.gold, rows)
    return S.read_gold(spark, lake.gold)


def refresh_trends_exact(spark: SparkSession, ticks: DataFrame, new_ticks: DataFrame, lake: S.Lake) -> DataFrame:
    """Merges ``new_ticks`` (already part of ``ticks``) so that gold equals a full rebuild.

    Each symbol is recomputed from the earliest second its new ticks touch, out of gold's own
    prices; only rows whose values change are upserted, and only their dates rewritten.
    """
    gold = S.read_gold(spark, lake.gold)
    if gold.isEmpty():
        return build_trends_full(spark, ticks, lake)
    changed = exact_refresh(gold, new_ticks).checkpoint(eager=True)
    if not changed.isEmpty():
        S.upsert_gold(spark, lake.gold, changed, null_time_matches=True)
    return S.read_gold(spark, lake.gold)


def update_gold(spark: SparkSession, lake: S.Lake) -> DataFrame:
    """Brings gold up to date with all ticks appended to silver since the last call.

    Late ticks correct the averages and differences of later rows. The gold mark is written last,
    and ticks that gold already has change nothing, so a stopped call can be repeated.
    """
    started_ms = int(time.time() * 1000)
    new, number = S.read_new_ticks(spark, lake)
    new = new.checkpoint(eager=True)
    newest = new.agg(F.max("id")).first()[0]
    if newest is not None:
        refresh_trends_exact(spark, S.read_silver(spark, lake.silver), new, lake)
        S.write_gold_mark(spark, lake, newest, started_ms, number + 1)
    return S.read_gold(spark, lake.gold)


def rebuild_dates(spark: SparkSession, ticks: DataFrame, lake: S.Lake, start, end) -> DataFrame:
    """Recomputes gold for event times in [start, end) with full history, replacing only those rows."""
    S.replace_gold_range(spark, lake.gold, range_rebuild(ticks, start, end), start, end)
    return S.read_gold(spark, lake.gold)


def rebuild_from_bronze(
    spark: SparkSession, lake: S.Lake, loaded_at: Column | None = None, watchlist: Sequence[str] = WATCHLIST
) -> DataFrame:
    """Replaces silver with every valid stored watchlist object and gold with its trends."""
    reset_silver(spark, lake)
    S.reset_quarantine(spark, lake.quarantine)
    started_ms = int(time.time() * 1000)
    silver = load_bronze(spark, lake, loaded_at, watchlist)
    S.overwrite_gold(trends(all_prices(silver)), lake.gold)
    S.write_gold_mark(spark, lake, silver.agg(F.max("id")).first()[0] or 0, started_ms, 1)
    return S.read_gold(spark, lake.gold)


# The watchlist.

def release_quarantine(spark: SparkSession, lake: S.Lake, watchlist: Sequence[str]) -> None:
    """Loads quarantined objects whose asset the watchlist now admits.

    Their release is entered last, and ticks that silver already has aren't appended, so a stopped call can be repeated.
    """
    mark = settle_loads(spark, lake)
    unknown = S.read_quarantine(spark, lake.quarantine).where(F.col("reason") == "unknown_symbol")
    checked = ingest.validate_objects(ingest.in_list(unknown, "pair", watchlist), assets_of(watchlist), keep=("payload", "source"))
    admitted = checked.where(F.col("reason").isNull()).checkpoint(eager=True)
    if admitted.isEmpty():
        return
    silver = S.read_silver_sources(spark, lake.silver)
    base = last_id(mark, S.read_silver_sources(spark, lake.silver, mark.stored_since()))
    ticks = next_ids(admitted.join(silver, "source", "left_anti"), base, [F.col("source")])
    ticks = ticks.withColumn("loaded_at", F.localtimestamp()).checkpoint(eager=True)
    S.append_silver(ticks, lake.silver, source="source")
    S.append_quarantine(admitted.withColumn("reason", F.lit(S.RELEASED)), lake.quarantine)
    S.write_load_mark(spark, lake.load_mark, replace(mark, number=mark.number + 1, last_id=max(base, last_id(mark, ticks))))


def widen_watchlist(spark: SparkSession, lake: S.Lake, watchlist: Sequence[str]) -> DataFrame:
    """Loads what a wider watchlist admits, quarantined objects included, and updates gold, as if it had always held.

    Objects that are already loaded stay as they are; widening again changes nothing.
    """
    load_new_objects(spark, lake, watchlist=watchlist)
    release_quarantine(spark, lake, watchlist)
    return update_gold(spark, lake)


# Retention.

def _midnight_ms(day: dt.date) -> int:
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp() * 1000)


def run_retention_cycles(
    spark: SparkSession, objects: DataFrame, lake: S.Lake, keep_days: int = KEEP_DAYS, watchlist: Sequence[str] = WATCHLIST
) -> DataFrame:
    """Loads each day's landed objects and purges ticks over ``keep_days`` old, for all days since the last call.

    Returns the ledger: per UTC date how many objects were loaded and rejected, how many ticks that day's purge
    removed, and what silver then held. A tick's purge is the first midnight more than ``keep_days`` after it, or
    its loading day if that is later, so any number of missed days is made up in one pass with the same ledger as one by one.
    The ledger is written before the purge, which the next call repeats. Objects landed on days that are already in it are left out.
    """
    ledger = S.read_cycles(spark, lake.cycles)
    done = ledger.orderBy(F.desc("cycle_date")).first()
    if done:
        S.purge_silver(spark, lake.silver, _midnight_ms(done["cycle_date"] - dt.timedelta(keep_days)))
    landed = utc_date("landed_at")
    new = objects.where(landed > F.lit(done["cycle_date"])) if done else objects
    first, last = new.agg(F.min(landed), F.max(landed)).first()
    if last is None:
        return ledger
    first = done["cycle_date"] + dt.timedelta(1) if done else first
    load_objects(spark, new, lake, loaded_at=as_utc_wall_clock("landed_at"), watchlist=watchlist)

    silver = S.read_silver(spark, lake.silver)
    loaded_on, expired_on = F.to_date("loaded_at"), F.date_add(epoch_ms_date("event_time"), keep_days + 1)
    loaded = silver.where(loaded_on >= F.lit(first)).groupBy(loaded_on.alias("cycle_date")).agg(F.count("*").alias("loaded"))
    purged_on = F.greatest(expired_on, loaded_on, F.lit(first))
    purged = silver.where(expired_on <= F.lit(last)).groupBy(purged_on.alias("cycle_date")).agg(F.count("*").alias("purged"))
    refused = S.read_quarantine(spark, lake.quarantine).where(landed >= F.lit(first))
    rejected = refused.groupBy(landed.alias("cycle_date")).agg(F.count("*").alias("rejected"))
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("cycle_date"))
    for counts in (loaded, rejected, purged):
        days = days.join(counts, "cycle_date", "left")
    days = days.fillna(0)
    so_far = Window.orderBy("cycle_date")  # one row for each day
    held = F.lit(done["silver_rows"] if done else 0) + F.sum(F.col("loaded") - F.col("purged")).over(so_far)
    S.append_cycles(days.withColumn("silver_rows", held), lake.cycles)
    S.purge_silver(spark, lake.silver, _midnight_ms(last - dt.timedelta(keep_days)))
    return S.read_cycles(spark, lake.cycles)


# Alerts.

def alert_on_jumps(
    spark: SparkSession,
    new_ticks: DataFrame,
    lake: S.Lake,
    threshold: float = JUMP_THRESHOLD,
    offset: int = BASELINE_OFFSET,
) -> DataFrame:
    """Tests new ticks against gold as it stands (run before gold is refreshed).

    New alert rows are appended to the alerts table keyed by (symbol,
    event_time); a retried batch adds nothing. Returns the alerts table.
    """
    gold = S.read_gold(spark, lake.gold).drop("event_date")
    found = alerts.price_jump_alerts(all_prices(new_ticks), gold, threshold, offset)
    S.append_alerts(spark, lake.alerts, found)
    return S.read_alerts(spark, lake.alerts)


# One cycle.

def run_cycle(
    spark: SparkSession,
    responses: DataFrame,
    lake: S.Lake,
    loaded_at: Column | None = None,
    purge_before_ms: int | None = None,
    watchlist: Sequence[str] = WATCHLIST,
) -> dict[str, DataFrame]:
    """One pass from fetched replies to checked gold, in the production order.

    Land the replies, load new bronze objects into silver, raise alerts for
    the new ticks against gold as it stands, purge expired silver (only with
    a cutoff), publish the per-second view, refresh gold incrementally, then run the data tests. Failed
    tests are reported, not raised.
    """
    land_responses(spark, responses, lake, watchlist)
    new_ticks = load_new_objects(spark, lake, loaded_at, watchlist)
    found = alert_on_jumps(spark, new_ticks, lake)
    S.purge_silver(spark, lake.silver, purge_before_ms)
    publish_prices(spark, lake.silver)
    silver = S.read_silver(spark, lake.silver)
    gold = refresh_trends_incremental(spark, silver, lake)
    report = quality.quality_report(all_prices(silver), assets_of(watchlist))
    return {"silver": silver, "alerts": found, "gold": gold, "quality": report}
