"""Structured Streaming jobs: load, live gold, per-second collapse, trends and alerts.

Ticks and bronze objects arrive as streaming DataFrames. Ticks belong to the
five-minute load cycle of their ``loaded_at``; a micro-batch may carry several
cycles, which every job applies in cycle order, so results match a run with
one micro-batch per cycle. Progress is checkpointed in a folder under the
session's checkpoint directory. Sinks are ``foreachBatch`` functions that
write each micro-batch's output under its batch id, overwriting on replay, so
a batch retried after a failure adds nothing twice. What a batch must know of the earlier
ones lies in a small table beside the output, of which the last two versions are kept.

Every job takes ``every``, the time from one look for new input to the next, such as
``"5 minutes"``; it then runs until it is stopped. Without it, a job ends when the input
that is there has been processed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampType

from tickflow.config import BASELINE_OFFSET, CYCLE_SECONDS, JUMP_THRESHOLD, MOVING_AVG_ROWS
from tickflow.functions.time import epoch_to_second
from tickflow.operators.alerts import ALERT_COLUMNS, with_message
from tickflow.operators.replay import load_cycle
from tickflow.plans.jobs import load_objects, update_gold
from tickflow.sources import storage as S
from tickflow.streaming import state as T

BatchFn = Callable[[DataFrame, int], None]


def _start(stream: DataFrame, batch: BatchFn, checkpoint: str, every: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes one micro-batch's rows under ``batch_id``; a replay replaces them."""
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id").parquet(path)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Everything a ``foreachBatch`` sink of this module wrote; no rows before the first batch."""
    st = StructType(list(spark.createDataFrame([], schema).schema.fields) + [StructField("batch_id", LongType())])
    return S._read(spark, path, st)


def _seconds(ticks: DataFrame, origin: str, interval_seconds: int) -> DataFrame:
    """The greatest price of each symbol, load cycle and second; ticks without a time are left out."""
    cycle = load_cycle(F.col("loaded_at"), origin, interval_seconds).alias("cycle")
    timed = ticks.select("symbol", "price", epoch_to_second("event_time").alias("event_time"), cycle)
    return timed.where(F.col("event_time").isNotNull()).groupBy("symbol", "cycle", "event_time").agg(F.max("price").alias("price"))


# Loading bronze objects into silver, and on into gold.

def ingest_batch(lake: S.Lake) -> BatchFn:
    """Loads one micro-batch of bronze writes into silver and quarantine.

    Writes already in silver or quarantine are skipped, so a replayed batch
    adds nothing.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        load_objects(batch.sparkSession, batch, lake)

    return run


def start_ingest(
    objects: DataFrame, lake: S.Lake, checkpoint: str, batch: BatchFn | None = None, every: str | None = None
) -> StreamingQuery:
    """Streams landed objects (pair, object_key, landed_at, payload) into silver."""
    return _start(objects, batch or ingest_batch(lake), checkpoint, every)


def gold_batch(lake: S.Lake) -> BatchFn:
    """Loads one micro-batch of bronze writes into silver, then brings gold up to date.

    Gold takes all ticks that silver has gained since its own mark, so a batch stopped between
    the two steps is made good by its replay.
    """
    load = ingest_batch(lake)

    def run(batch: DataFrame, batch_id: int) -> None:
        load(batch, batch_id)
        update_gold(batch.sparkSession, lake)

    return run


def start_bronze_to_gold(
    objects: DataFrame, lake: S.Lake, checkpoint: str, every: str | None = f"{CYCLE_SECONDS} seconds"
) -> StreamingQuery:
    """The live feed: landed objects go through silver into gold until the job is stopped.

    An object that lands late corrects the averages and differences of later rows in gold, so
    gold always equals a full build over silver, however the objects are split into batches.
    """
    return _start(objects, gold_batch(lake), checkpoint, every)


# Per-second collapse with a global zero-delay watermark.

PER_SECOND_SCHEMA = "symbol STRING, event_time TIMESTAMP, price DECIMAL(18,8)"
MARK_SCHEMA = StructType([StructField("mark", TimestampType())])


def per_second_batch(out: str, origin: str, interval_seconds: int = CYCLE_SECONDS, delay_seconds: int = 0) -> BatchFn:
    """Collapses each cycle's ticks per (symbol, second), dropping ticks behind the mark.

    The mark before a cycle is the greatest second of all earlier cycles, over
    all symbols, minus ``delay_seconds``; a tick whose second is before it is
    late and dropped. The mark that a micro-batch leaves is kept in a table of its own.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carried = S.read_version(spark, f"{out}_mark", MARK_SCHEMA, before=batch_id).select(
            F.lit(T.EARLIER).cast("long").alias("cycle"), F.col("mark").alias("newest")
        )
        seconds = _seconds(batch, origin, interval_seconds).checkpoint(eager=True)
        # One row per cycle of this micro-batch: a small table, ordered by cycle.
        cycles = seconds.groupBy("cycle").agg(F.max("event_time").alias("newest")).unionByName(carried).checkpoint(eager=True)
        earlier = Window.orderBy("cycle").rowsBetween(Window.unboundedPreceding, -1)
        marks = cycles.select("cycle", F.max("newest").over(earlier).alias("mark"))
        bound = F.col("mark") - F.make_dt_interval(secs=F.lit(delay_seconds))
        kept = seconds.join(marks, "cycle").where(F.col("mark").isNull() | (F.col("event_time") >= bound))
        _write_batch(kept.groupBy("symbol", "event_time").agg(F.max("price").alias("price")), out, batch_id)
        S.write_version(cycles.agg(F.max("newest").alias("mark")), f"{out}_mark", batch_id)

    return run


def start_per_second(
    ticks: DataFrame, out: str, checkpoint: str, origin: str, delay_seconds: int = 0, every: str | None = None
) -> StreamingQuery:
    return _start(ticks, per_second_batch(out, origin, delay_seconds=delay_seconds), checkpoint, every)


def per_second_result(spark: SparkSession, out: str) -> DataFrame:
    """The final per-second series: per (symbol, second) the greatest kept price over all batches."""
    rows = read_batches(spark, out, PER_SECOND_SCHEMA)
    return rows.groupBy("symbol", "event_time").agg(F.max("price").alias("price"))


# Stateful trends and alerts.

TREND_SCHEMA = "symbol STRING, price DECIMAL(18,8), event_time TIMESTAMP, moving_avg_10 DOUBLE, price_diff DECIMAL(19,8)"
ALERT_SCHEMA = "symbol STRING, event_time TIMESTAMP, price DOUBLE, previous_price DOUBLE, pct_change DOUBLE, cycle LONG"
STATE_SCHEMA = StructType(
    [StructField("symbol", StringType()), StructField("event_time", TimestampType()), StructField("price", DecimalType(18, 8))]
)


def _state_before(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    """Each symbol's last rows, as the micro-batches before ``batch_id`` have left them."""
    return S.read_version(spark, f"{out}_state", STATE_SCHEMA, before=batch_id).drop("number").checkpoint(eager=True)


def trends_batch(out: str, origin: str, rows: int = MOVING_AVG_ROWS, interval_seconds: int = CYCLE_SECONDS) -> BatchFn:
    """Writes the trend rows of a micro-batch's seconds that join the series."""

    def run(batch: DataFrame, batch_id: int) -> None:
        state = _state_before(batch.sparkSession, out, batch_id)
        seconds = _seconds(batch, origin, interval_seconds).checkpoint(eager=True)
        joined = T.new_rows(seconds, state).checkpoint(eager=True)
        _write_batch(T.new_trends(joined, state, rows), out, batch_id)
        series = joined.select("symbol", "event_time", "price").unionByName(state)
        S.write_version(T.last_rows(series, max(rows - 1, 1)), f"{out}_state", batch_id)

    return run


def alerts_batch(
    out: str, origin: str, threshold: float = JUMP_THRESHOLD, offset: int = BASELINE_OFFSET, interval_seconds: int = CYCLE_SECONDS
) -> BatchFn:
    """Writes the alerts of a micro-batch's seconds. Only the last rows of each cycle are sorted to find the baselines."""

    def run(batch: DataFrame, batch_id: int) -> None:
        state = _state_before(batch.sparkSession, out, batch_id)
        seconds = _seconds(batch, origin, interval_seconds).checkpoint(eager=True)
        ends = T.cycle_ends(seconds, state, offset + 1).checkpoint(eager=True)
        _write_batch(T.new_alerts(seconds, ends, threshold, offset), out, batch_id)
        S.write_version(T.last_rows(ends.where("joins"), offset + 1), f"{out}_state", batch_id)

    return run


def start_trends(
    ticks: DataFrame, out: str, checkpoint: str, origin: str, rows: int = MOVING_AVG_ROWS,
    interval_seconds: int = CYCLE_SECONDS, every: str | None = None,
) -> StreamingQuery:
    """Streams the trend series: each symbol's state is its last emitted rows.

    Per cycle, ticks collapse per second to the greatest price; seconds at or
    before the symbol's last emitted second are dropped; the rest are emitted
    in event order with the ten-row average and the change from the previous
    emitted row, earlier cycles included.
    """
    return _start(ticks, trends_batch(out, origin, rows, interval_seconds), checkpoint, every)


def trends_result(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, TREND_SCHEMA).drop("batch_id")


def start_alerts(
    ticks: DataFrame, out: str, checkpoint: str, origin: str, threshold: float = JUMP_THRESHOLD,
    offset: int = BASELINE_OFFSET, interval_seconds: int = CYCLE_SECONDS, every: str | None = None,
) -> StreamingQuery:
    """Streams alerts: each cycle's per-second rows against the streamed series before that cycle."""
    return _start(ticks, alerts_batch(out, origin, threshold, offset, interval_seconds), checkpoint, every)


def alerts_result(
    spark: SparkSession, out: str, origin: str, interval_seconds: int = CYCLE_SECONDS
) -> DataFrame:
    """All streamed alert rows, with the text and the start of the cycle that raised them."""
    start = F.timestamp_seconds(
        F.unix_seconds(F.expr(f"TIMESTAMP'{origin}+00:00'")) + F.col("cycle") * F.lit(interval_seconds)
    )
    rows = with_message(read_batches(spark, out, ALERT_SCHEMA))
    return rows.select(*ALERT_COLUMNS, start.alias("batch_start"))
