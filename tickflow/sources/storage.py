"""Stored tables of the pipeline, all under one root folder.

* bronze: raw ticker objects as JSON lines, partitioned by pair and the date
  of the object key's minute. A key always lives in one partition, so a key
  written again replaces its earlier object by rewriting that partition only.
* silver: typed ticks as Parquet, partitioned by event date, then symbol, so a
  one-symbol read opens only that symbol's folders and a retention purge drops
  one folder for each expired date. Rows are range-split on (date, symbol, time)
  before writing, so each folder gets a few sorted files and a symbol-day
  holding a large share of all ticks is cut across several tasks.
* gold: the trend series as Parquet, partitioned by event date; upserts and
  backfills rewrite only the dates they touch (dynamic partition overwrite).
* quarantine: objects that could not become ticks, with the reason.
* alerts: price-jump alert rows keyed by (symbol, event_time).
* loaded, load_begun and load_mark: which bronze writes have been loaded, and how far.
  They outlive the ticks, so a retention purge never makes a write load again.
* gold_mark: the greatest silver id whose tick is part of gold.

Parquet folders have no MERGE or DELETE. Every rewrite reads the affected
partitions, merges, and overwrites just those partitions. Spark deletes a partition before
it moves the new one in place, so gold and silver are rewritten from a whole copy beside the
table (:func:`swap_partitions`); after a stop, the next writer puts that copy in place.
Writers are assumed to be one job at a time per table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.utils import AnalysisException

from tickflow.functions.time import epoch_ms_date, utc_date

TICK_COLUMNS = ["id", "symbol", "price", "volume", "event_time", "loaded_at"]
TREND_COLUMNS = ["symbol", "price", "event_time", "moving_avg_10", "price_diff"]

PRICE = DecimalType(18, 8)


def _fields(*pairs) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in pairs])


# ``source`` names the bronze write a tick came from (NULL for ticks from
# elsewhere). It shows what a load had stored if it was stopped before its end.
SILVER_SCHEMA = _fields(
    ("id", LongType()), ("price", PRICE), ("volume", PRICE), ("event_time", LongType()),
    ("loaded_at", TimestampNTZType()), ("source", StringType()), ("symbol", StringType()), ("event_date", DateType()),
)
GOLD_SCHEMA = _fields(
    ("symbol", StringType()), ("price", PRICE), ("event_time", TimestampType()), ("moving_avg_10", DoubleType()),
    ("price_diff", DecimalType(19, 8)), ("event_date", DateType()),
)
BRONZE_SCHEMA = _fields(
    ("object_key", StringType()), ("landed_at", TimestampType()), ("payload", StringType()), ("pair", StringType()),
    ("landed_date", DateType()),
)
QUARANTINE_SCHEMA = _fields(
    ("object_key", StringType()), ("pair", StringType()), ("landed_at", TimestampType()), ("payload", StringType()),
    ("reason", StringType()), ("source", StringType()),
)
ALERT_SCHEMA = _fields(
    ("symbol", StringType()), ("event_time", TimestampType()), ("price", DoubleType()),
    ("previous_price", DoubleType()), ("pct_change", DoubleType()), ("message", StringType()),
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


# Bronze JSON keeps landing times to the microsecond, with their offset.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _read(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", since_ms: int | None = None, **options: str
) -> DataFrame:
    """The table at ``path``; a table never written reads as no rows of ``schema``.

    With ``since_ms`` (epoch milliseconds) only files written from then on are opened.
    """
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    try:
        rows = spark.read.schema(schema).format(fmt).options(**options).load(path)
        if since_ms is None:
            return rows
        return rows.where(F.col("_metadata.file_modification_time") >= F.timestamp_millis(F.lit(since_ms)))
    except AnalysisException as e:
        # An emptied table is a folder with no data files.
        if "UNABLE_TO_INFER_SCHEMA" in str(e) or "PATH_NOT_FOUND" in str(e):
            return spark.createDataFrame([], schema)
        raise


def _clustered(df: DataFrame, by: tuple[str, ...] | list[str], order: tuple[str, ...] | list[str]) -> DataFrame:
    """Groups rows by their folder columns for writing, sorted by ``order`` inside each file.

    The rebalance hint shuffles on the folder columns, so each folder gets few
    files rather than one per upstream task; with adaptive execution a folder
    holding a large share of all rows is split across several tasks and small
    ones are merged.
    """
    return df.hint("rebalance", *by).sortWithinPartitions(*by, *order)


def _ranged(df: DataFrame, by: tuple[str, ...] | list[str], order: tuple[str, ...] | list[str]) -> DataFrame:
    """Range-splits rows on their folder columns then ``order`` for writing, sorted inside each file.

    Each task takes one contiguous range, so a folder gets files from only the
    few tasks whose ranges cover it, and a folder holding a large share of all
    rows spreads over several tasks because the bounds also cut ``order``. The
    explicit task count keeps adaptive execution from folding a small write
    into one task that then writes every folder in turn.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*by, *[c for c in order if c not in by]]
    return df.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys)


def _cut(df: DataFrame) -> DataFrame:
    """Materialises ``df`` in the checkpoint folder so a later overwrite may replace its inputs."""
    return df.checkpoint(eager=True)


# Rewrites that survive a stop.

SWAPPED = "_SWAPPED"
#: Tasks move their own files when they end. Otherwise the driver moves all of them one by one, which takes
#: most of the time where folders are many. It is safe where readers see nothing before the whole job's end.
TASKS_MOVE_FILES = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
#: A copied row's task, in the upper bits, and its place in that task's order.
PLACE = "_place"


def _file_system(spark: SparkSession, path: str) -> tuple:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _put_in_place(spark: SparkSession, copy: str, path: str, schema: StructType, by: Sequence[str]) -> None:
    rows = spark.read.schema(StructType([*schema.fields, StructField(PLACE, LongType())])).parquet(copy)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows that were written together stay together, so a folder gets no more files than planned.
    rows = rows.repartition(tasks, F.shiftright(PLACE, 33)).sortWithinPartitions(*by, PLACE).drop(PLACE)
    rows.write.mode("overwrite").options(**TASKS_MOVE_FILES, partitionOverwriteMode="dynamic").partitionBy(*by).parquet(path)
    files, done = _file_system(spark, f"{copy}/{SWAPPED}")
    files.create(done, True).close()


def swap_partitions(spark: SparkSession, rows: DataFrame, path: str, schema: StructType, by: Sequence[str]) -> None:
    """Replaces the partitions of the table at ``path`` that ``rows`` fall into.

    ``rows`` may come from the table itself: they are written beside it first, and only a whole
    copy is put in place. The copy has no folders of its own, so it costs a file for each task
    however many partitions there are. It is removed in the end.
    """
    finish_swap(spark, path, schema, by)
    copy = f"{path}_swap/{uuid.uuid4().hex}"
    rows.withColumn(PLACE, F.monotonically_increasing_id()).write.parquet(copy)
    _put_in_place(spark, copy, path, schema, by)
    files, made = _file_system(spark, copy)
    files.delete(made, True)


def finish_swap(spark: SparkSession, path: str, schema: StructType, by: Sequence[str]) -> None:
    """Puts in place what a stopped :func:`swap_partitions` had copied in whole; every writer calls it first.

    The copies of stopped jobs stay in ``<path>_swap`` and can be removed by hand.
    """
    files, top = _file_system(spark, f"{path}_swap")
    if not files.exists(top):
        return
    for found in files.listStatus(top):
        copy = found.getPath().toString()
        if _exists(spark, f"{copy}/_SUCCESS") and not _exists(spark, f"{copy}/{SWAPPED}"):
            _put_in_place(spark, copy, path, schema, by)


# Small tables that keep their last two versions.


def write_version(rows: DataFrame, path: str, number: int) -> None:
    """Stores ``rows`` as version ``number`` over the last but one, so a stop while writing leaves the last one whole."""
    rows.withColumn("number", F.lit(number).cast("long")).withColumn("slot", F.lit(number % 2)).coalesce(1).write.mode(
        "overwrite"
    ).option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(path)


def read_version(spark: SparkSession, path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The newest version with its ``number``, or the newest below ``before``; no rows if there is none."""
    versions = StructType([*schema.fields, StructField("number", LongType())])
    rows = _read(spark, path, versions).select(*versions.fieldNames())
    if before is not None:
        rows = rows.where(F.col("number") < before)
    return rows.where(F.col("number") == rows.agg(F.max("number")).first()[0])


@dataclass(frozen=True)
class Lake:
    """Paths of the pipeline's tables under ``root``."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def bronze(self) -> str:
        return self.path("bronze")

    @property
    def silver(self) -> str:
        return self.path("silver")

    @property
    def gold(self) -> str:
        return self.path("gold")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def alerts(self) -> str:
        return self.path("alerts")

    @property
    def loaded(self) -> str:
        return self.path("loaded")

    @property
    def load_mark(self) -> str:
        return self.path("load_mark")

    @property
    def load_begun(self) -> str:
        return self.path("load_begun")

    @property
    def cycles(self) -> str:
        return self.path("cycles")

    @property
    def gold_mark(self) -> str:
        return self.path("gold_mark")


# Silver.

SILVER_PARTITIONS = ("event_date", "symbol")
# Size of the files that compaction aims for.
FILE_BYTES = 128 * 1024 * 1024


def create_silver(spark: SparkSession, path: str, by: tuple[str, ...] = SILVER_PARTITIONS) -> None:
    """Creates an empty silver table if none exists."""
    if not _exists(spark, path):
        spark.createDataFrame([], SILVER_SCHEMA).write.partitionBy(*by).parquet(path)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Silver in the tick layout (id, symbol, price, volume, event_time, loaded_at)."""
    return _read(spark, path, SILVER_SCHEMA).select(*TICK_COLUMNS)


def read_silver_sources(spark: SparkSession, path: str, since_ms: int | None = None) -> DataFrame:
    """``id`` and ``source`` of silver's ticks, or of those in files written since a time."""
    return _read(spark, path, SILVER_SCHEMA, since_ms=since_ms).select("id", "source")


def scan_symbol(spark: SparkSession, path: str, symbol: str) -> DataFrame:
    """One symbol's ticks, matched exactly.

    The equality reaches the scan: as a partition filter when silver is
    partitioned by symbol, else as a pushed Parquet filter that skips row
    groups whose symbol range excludes it.
    """
    return read_silver(spark, path).where(F.col("symbol") == F.lit(symbol))


def silver_rows(ticks: DataFrame, source: str | None = None) -> DataFrame:
    """Ticks in silver's columns and types; ``source`` is the column that names their bronze write."""
    src = F.col(source) if source else F.lit(None).cast("string")
    rows = ticks.select(*TICK_COLUMNS, src.alias("source"), epoch_ms_date("event_time").alias("event_date"))
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SILVER_SCHEMA.fields])


def append_silver(
    ticks: DataFrame, path: str, source: str | None = None, by: tuple[str, ...] = SILVER_PARTITIONS
) -> None:
    """Appends ticks, each routed to its partition folder; nothing is deduplicated.

    Rows are range-split on the partition columns and time first (see
    :func:`_ranged`), so each folder gets a few files sorted by time instead
    of one per upstream task.
    """
    finish_swap(ticks.sparkSession, path, SILVER_SCHEMA, by)
    clustered = _ranged(silver_rows(ticks, source), by, ("symbol", "event_time"))
    clustered.write.mode("append").partitionBy(*by).parquet(path)


def reset_silver(spark: SparkSession, path: str, by: tuple[str, ...] = SILVER_PARTITIONS) -> None:
    """Empties silver."""
    spark.createDataFrame([], SILVER_SCHEMA).write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy(*by).parquet(path)


def purge_silver(spark: SparkSession, path: str, cutoff_ms: int | None) -> None:
    """Removes ticks with event_time before ``cutoff_ms``; NULL times are kept.

    The folder of each date before the cutoff's is deleted whole; the cutoff's own date, which
    holds both kinds, is rewritten with its kept rows. Without a cutoff nothing happens.
    """
    if cutoff_ms is None or not _exists(spark, path):
        return
    finish_swap(spark, path, SILVER_SCHEMA, SILVER_PARTITIONS)
    stored = _read(spark, path, SILVER_SCHEMA)
    cutoff_date = spark.range(1).select(epoch_ms_date(F.lit(cutoff_ms)).alias("d")).first()["d"]
    _delete_partitions(spark, path, stored.where(F.col("event_date") < F.lit(cutoff_date)).select("event_date").distinct())
    boundary = stored.where(F.col("event_date") == F.lit(cutoff_date))
    expired = boundary.where(F.col("event_time") < F.lit(cutoff_ms)).select("symbol").distinct()
    touched = boundary.join(expired, boundary["symbol"].eqNullSafe(expired["symbol"]), "left_semi")
    kept = _cut(touched.where(F.col("event_time") >= F.lit(cutoff_ms)))
    # A folder left with no rows would stay behind under dynamic overwrite, so those are deleted.
    parts, left = (x.select(*SILVER_PARTITIONS).distinct() for x in (touched, kept))
    emptied = _cut(parts.join(left, parts["symbol"].eqNullSafe(left["symbol"]), "left_anti"))
    rows = _ranged(kept.select(*SILVER_SCHEMA.fieldNames()), SILVER_PARTITIONS, ("symbol", "event_time"))
    swap_partitions(spark, rows, path, SILVER_SCHEMA, SILVER_PARTITIONS)
    _delete_partitions(spark, path, emptied)


def compact_silver(spark: SparkSession, path: str, file_bytes: int = FILE_BYTES) -> int:
    """Merges the files of partitions that have more than their size needs; returns how many partitions did.

    A partition's rows are dealt evenly to as many files as it takes at ``file_bytes`` each, so
    one that holds a large share of all ticks is written by several tasks. No row changes,
    and partitions in good order are neither read nor written.
    """
    finish_swap(spark, path, SILVER_SCHEMA, SILVER_PARTITIONS)
    stored, by = _read(spark, path, SILVER_SCHEMA), list(SILVER_PARTITIONS)
    if stored.isEmpty():
        return 0
    files = stored.select(*by, "_metadata.file_path", "_metadata.file_size").distinct()
    sizes = files.groupBy(*by).agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes"))
    sizes = sizes.withColumn("needed", F.ceil(F.col("bytes") / file_bytes)).where("files > needed")
    crowded = _cut(sizes.select(*[F.col(c).alias(f"_{c}") for c in by], "needed"))
    count = crowded.count()
    if count:
        same = [stored[c].eqNullSafe(crowded[f"_{c}"]) for c in by]
        rows = stored.join(crowded, same[0] & same[1]).withColumn("piece", F.pmod(F.xxhash64("id"), "needed"))
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        rows = rows.repartition(tasks, *by, "piece").sortWithinPartitions(*by, "piece", "event_time")
        swap_partitions(spark, rows.select(*SILVER_SCHEMA.fieldNames()), path, SILVER_SCHEMA, by)
    return count


def _delete_partitions(spark: SparkSession, path: str, parts: DataFrame) -> None:
    """Deletes partition folders listed in ``parts`` (one row per folder).

    The list has one row per (symbol, date) folder, far smaller than the rows
    it stands for; folder names are escaped as the writer escapes them.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    escape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    cols = parts.columns
    for row in parts.toLocalIterator():
        segs = []
        for c in cols:
            v = row[c]
            segs.append(f"{c}=" + ("__HIVE_DEFAULT_PARTITION__" if v is None else escape(str(v))))
        p = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/" + "/".join(segs))
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            fs.delete(p, True)


# Gold.

GOLD_PARTITIONS = ("event_date",)


def with_event_date(trends: DataFrame) -> DataFrame:
    """Trend rows in gold's column types, with their date; every file of gold then has one schema."""
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in GOLD_SCHEMA.fields if f.name != "event_date"]
    return trends.select(*typed, utc_date("event_time").alias("event_date"))


def _gold_rows(trends: DataFrame) -> DataFrame:
    """Trend rows with their date, grouped by date folder and sorted by symbol and time."""
    return _clustered(with_event_date(trends), ["event_date"], ["symbol", "event_time"])


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """All of gold; a gold table that does not exist yet is no rows with gold's columns."""
    return _read(spark, path, GOLD_SCHEMA).select(*GOLD_SCHEMA.fieldNames())


def overwrite_gold(trends: DataFrame, path: str) -> None:
    """Replaces all of gold with ``trends``, partitioned by event date."""
    finish_swap(trends.sparkSession, path, GOLD_SCHEMA, GOLD_PARTITIONS)
    _gold_rows(trends).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "event_date"
    ).parquet(path)


def upsert_gold(spark: SparkSession, path: str, batch: DataFrame, null_time_matches: bool = False) -> None:
    """Replaces gold rows keyed like ``batch`` rows (symbol, event_time) and adds the rest.

    Only the event dates the batch touches are read and rewritten. Rerunning
    the same batch gives the same gold. With ``null_time_matches`` a batch's
    NULL-time row replaces its symbol's stored one, as a rebuild would.
    """
    from tickflow.operators.incremental import upsert

    rows = with_event_date(batch)
    if not _exists(spark, path):
        _gold_rows(batch).write.mode("overwrite").partitionBy("event_date").parquet(path)
        return
    finish_swap(spark, path, GOLD_SCHEMA, GOLD_PARTITIONS)
    # A list of days, so the calendar bounds its length; it limits the folders that are read.
    dates = [r["event_date"] for r in rows.select("event_date").distinct().collect()]
    known = F.col("event_date").isin([d for d in dates if d is not None])
    touched = read_gold(spark, path).where(known | F.col("event_date").isNull() if None in dates else known)
    merged = upsert(touched.select(*TREND_COLUMNS), rows.select(*TREND_COLUMNS), null_time_matches)
    swap_partitions(spark, _gold_rows(merged), path, GOLD_SCHEMA, GOLD_PARTITIONS)


def replace_gold_range(spark: SparkSession, path: str, rows: DataFrame, start: dt.datetime, end: dt.datetime) -> None:
    """Replaces gold's rows with event time in [start, end) by ``rows``.

    Only the range's dates are read and rewritten. A date left without rows is deleted.
    """
    finish_swap(spark, path, GOLD_SCHEMA, GOLD_PARTITIONS)
    first, last, time = F.lit(start), F.lit(end), F.col("event_time")
    stored = read_gold(spark, path).where(F.col("event_date").between(utc_date(first), utc_date(last)))
    outside = stored.where((time < first) | (time >= last))
    merged = _cut(with_event_date(outside.unionByName(rows, allowMissingColumns=True)))
    emptied = _cut(stored.select("event_date").distinct().join(merged.select("event_date").distinct(), "event_date", "left_anti"))
    swap_partitions(spark, _gold_rows(merged), path, GOLD_SCHEMA, GOLD_PARTITIONS)
    _delete_partitions(spark, path, emptied)


# Bronze.

def key_date(object_key) -> object:
    """The date of an object key's minute: the ``yyyy/MM/dd`` after the pair."""
    parts = F.split(object_key, "/")
    return F.try_to_date(F.concat_ws("-", parts[1], parts[2], parts[3]), "yyyy-MM-dd")


def read_bronze(spark: SparkSession, path: str, since_ms: int | None = None) -> DataFrame:
    """Every stored object (pair, object_key, landed_at, payload), or those in files written since a time."""
    return _read(spark, path, BRONZE_SCHEMA, "json", since_ms, timestampFormat=JSON_TIME_FORMAT).select(
        "pair", "object_key", "landed_at", "payload"
    )


def write_bronze(spark: SparkSession, path: str, objects: DataFrame) -> None:
    """Stores objects (pair, object_key, landed_at, payload); a key written again is replaced.

    The partitions the new objects fall into are read, merged with them (per
    key the latest write survives, see :func:`tickflow.operators.ingest.bronze_current`)
    and rewritten; all other partitions are untouched.
    """
    from tickflow.operators.ingest import bronze_current

    new = objects.select("pair", "object_key", "landed_at", "payload", key_date(F.col("object_key")).alias("landed_date"))
    if _exists(spark, path):
        stored = _read(spark, path, BRONZE_SCHEMA, "json", timestampFormat=JSON_TIME_FORMAT)
        parts = new.select("pair", "landed_date").distinct()
        cond = stored["pair"].eqNullSafe(parts["pair"]) & stored["landed_date"].eqNullSafe(parts["landed_date"])
        old = stored.join(parts, cond, "left_semi").select("pair", "object_key", "landed_at", "payload")
        log = old.unionByName(new.drop("landed_date"))
    else:
        log = new.drop("landed_date")
    merged = _cut(bronze_current(log).withColumn("landed_date", key_date(F.col("object_key"))))
    # A (pair, date) folder holds at most one object per minute key, so a hash
    # split on the folder columns cannot skew. The explicit task count keeps
    # adaptive execution from folding a small write into one task that then
    # writes every folder in turn.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    merged.repartition(tasks, "pair", "landed_date").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).option("timestampFormat", JSON_TIME_FORMAT).partitionBy("pair", "landed_date").json(path)


# Quarantine and alerts.

# An object leaves quarantine by a second row with this reason, so a release is one append.
RELEASED = "released"


def append_quarantine(rows: DataFrame, path: str) -> None:
    rows.select(*QUARANTINE_SCHEMA.fieldNames()).write.mode("append").parquet(path)


def reset_quarantine(spark: SparkSession, path: str) -> None:
    spark.createDataFrame([], QUARANTINE_SCHEMA).write.mode("overwrite").parquet(path)


def read_quarantine(spark: SparkSession, path: str, since_ms: int | None = None) -> DataFrame:
    """The objects in quarantine, without those released since."""
    rows = _read(spark, path, QUARANTINE_SCHEMA, since_ms=since_ms)
    released = rows.where(F.col("reason") == RELEASED).select(F.col("source").alias("_released")).distinct()
    return rows.join(released, F.col("source") == F.col("_released"), "left_anti")


def append_alerts(spark: SparkSession, path: str, alerts: DataFrame) -> None:
    """Appends alert rows whose (symbol, event_time) is not stored yet, so a retry adds nothing."""
    stored = _read(spark, path, ALERT_SCHEMA).select("symbol", "event_time")
    cond = alerts["symbol"].eqNullSafe(stored["symbol"]) & alerts["event_time"].eqNullSafe(stored["event_time"])
    fresh = _cut(alerts.join(stored, cond, "left_anti").select(*ALERT_SCHEMA.fieldNames()))
    fresh.write.mode("append").parquet(path)


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, ALERT_SCHEMA)


# How far gold has come.

GOLD_MARK_SCHEMA = _fields(("last_id", LongType()), ("started_ms", LongType()))


def read_new_ticks(spark: SparkSession, lake: Lake) -> tuple[DataFrame, int]:
    """Silver's ticks that gold doesn't have yet, and the number of the gold mark; files gold has seen aren't opened."""
    mark = read_version(spark, lake.gold_mark, GOLD_MARK_SCHEMA).first()
    if mark is None:
        return read_silver(spark, lake.silver), 0
    rows = _read(spark, lake.silver, SILVER_SCHEMA, since_ms=mark["started_ms"] - OVERLAP_MS)
    return rows.where(F.col("id") > mark["last_id"]).select(*TICK_COLUMNS), mark["number"]


def write_gold_mark(spark: SparkSession, lake: Lake, last_id: int, started_ms: int, number: int) -> None:
    write_version(spark.createDataFrame([(last_id, started_ms)], GOLD_MARK_SCHEMA), lake.gold_mark, number)


# The daily ledger of loads and purges.

CYCLES_SCHEMA = _fields(
    ("cycle_date", DateType()), ("loaded", LongType()), ("rejected", LongType()), ("purged", LongType()),
    ("silver_rows", LongType()),
)


def read_cycles(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, CYCLES_SCHEMA)


def append_cycles(rows: DataFrame, path: str) -> None:
    """Adds days to the ledger in one file, so all of them or none are there."""
    rows.select(*CYCLES_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(path)


# The load ledger.

LOADED_SCHEMA = _fields(("source", StringType()), ("key_date", DateType()))
BEGUN_SCHEMA = _fields(("source", StringType()), ("key_date", DateType()), ("started_ms", LongType()))
LOAD_MARK_SCHEMA = _fields(
    ("number", LongType()), ("last_id", LongType()), ("started_ms", LongType()), ("bronze_ms", LongType()),
    ("pairs", ArrayType(StringType())), ("slot", IntegerType()),
)
# Files up to an hour older than a mark are read again. That covers clocks that differ
# and writers that were still busy; the ledger keeps their rows from loading twice.
OVERLAP_MS = 3_600_000


@dataclass(frozen=True)
class LoadMark:
    """How far the loads have come.

    ``last_id`` is the greatest id given so far, ``started_ms`` the start of the last
    complete load, and ``bronze_ms`` the time up to which the bronze files of ``pairs``
    have been read. Times are epoch milliseconds.
    """

    number: int = 0
    last_id: int = 0
    started_ms: int | None = None
    bronze_ms: int | None = None
    pairs: tuple[str, ...] = ()

    def stored_since(self) -> int | None:
        """The time since which a load that was stopped can have stored rows; None if unknown."""
        return None if self.started_ms is None else self.started_ms - OVERLAP_MS

    def bronze_since(self, watchlist: Sequence[str]) -> int | None:
        """The time since which bronze files can hold unread objects of the watchlist; None for all."""
        known = self.bronze_ms is not None and set(watchlist) <= set(self.pairs)
        return self.bronze_ms - OVERLAP_MS if known else None


def read_load_mark(spark: SparkSession, path: str) -> LoadMark:
    row = _read(spark, path, LOAD_MARK_SCHEMA).drop("slot").orderBy(F.desc("number")).first()
    return LoadMark(**{**row.asDict(), "pairs": tuple(row["pairs"])}) if row else LoadMark()


def write_load_mark(spark: SparkSession, path: str, mark: LoadMark) -> None:
    """Stores ``mark`` over the last but one, so a stop while writing leaves the last one whole."""
    row = (mark.number, mark.last_id, mark.started_ms, mark.bronze_ms, list(mark.pairs), mark.number % 2)
    spark.createDataFrame([row], LOAD_MARK_SCHEMA).coalesce(1).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("slot").parquet(path)


def ledger_date(object_key: Column) -> Column:
    """The ledger's partition of an object: its key's date, or 1970-01-01 for a key without one."""
    return F.coalesce(key_date(object_key), F.lit(dt.date(1970, 1, 1)))


def read_loaded(spark: SparkSession, path: str, objects: DataFrame) -> DataFrame:
    """``source`` of the loaded writes, from the partitions that ``objects`` (``key_date``) can be in."""
    if not _exists(spark, path):
        return spark.createDataFrame([], LOADED_SCHEMA).select("source")
    # A list of days, so the calendar bounds its length.
    dates = [r["key_date"] for r in objects.select("key_date").distinct().collect()]
    return _read(spark, path, LOADED_SCHEMA).where(F.col("key_date").isin(dates)).select("source")


def append_loaded(rows: DataFrame, path: str) -> None:
    """Records loaded writes; a date has at most 1,440 keys a pair, so one task can write it."""
    rows.select("source", "key_date").repartition("key_date").write.mode("append").partitionBy("key_date").parquet(path)


def reset_loads(spark: SparkSession, lake: Lake) -> None:
    """Forgets all loads: every bronze object counts as new and ids restart after silver's greatest.

    The mark goes first. Without it a load looks through all of silver, so a stop
    between the two steps makes nothing load twice.
    """
    slot = StructField("slot", IntegerType())
    gold_mark = StructType([*GOLD_MARK_SCHEMA.fields, StructField("number", LongType()), slot])
    begun = StructType([*BEGUN_SCHEMA.fields, StructField("number", LongType()), slot])
    for path, schema, by in (
        (lake.load_mark, LOAD_MARK_SCHEMA, "slot"), (lake.load_begun, begun, "slot"),
        (lake.loaded, LOADED_SCHEMA, "key_date"), (lake.gold_mark, gold_mark, "slot"),
    ):
        spark.createDataFrame([], schema).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
            by
        ).parquet(path)


# Relational databases.

def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Appends ``df`` to a database table over JDBC, one connection per partition, batched inserts."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Reads a database table in ``partitions`` parallel ranges of a numeric ``column``."""
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=partitions,
        properties=dict(properties or {}),
    )
