"""Streamed series: which rows of a micro-batch join a symbol's series, and what the next one must know.

A micro-batch may carry several load cycles. A row joins its symbol's series if it is later than
every second that the symbol had in earlier cycles, so the series grows at its end only. The
state is a table of each symbol's last rows; windows run over these and the new rows together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.alerts import jump_rows
from tickflow.operators.trends import with_trends

#: Cycle of the rows that earlier micro-batches have left.
EARLIER = -1


def new_rows(seconds: DataFrame, state: DataFrame) -> DataFrame:
    """The rows (symbol, cycle, event_time, price) that join the series.

    The window has one row for each symbol and cycle of the micro-batch.
    """
    earlier = Window.partitionBy("symbol").orderBy("cycle").rowsBetween(Window.unboundedPreceding, -1)
    known = state.select("symbol", F.lit(EARLIER).cast("long").alias("cycle"), "event_time")
    newest = seconds.select("symbol", "cycle", "event_time").unionByName(known).groupBy("symbol", "cycle")
    marks = newest.agg(F.max("event_time").alias("newest")).withColumn("mark", F.max("newest").over(earlier))
    marks = marks.select(F.col("symbol").alias("_symbol"), F.col("cycle").alias("_cycle"), "mark")
    same = seconds["symbol"].eqNullSafe(marks["_symbol"]) & (seconds["cycle"] == marks["_cycle"])
    late = F.coalesce(F.col("event_time") <= F.col("mark"), F.lit(False))
    return seconds.join(marks, same).where(~late).select(*seconds.columns)


def last_rows(series: DataFrame, count: int) -> DataFrame:
    """Each symbol's ``count`` latest rows (symbol, event_time, price)."""
    latest = Window.partitionBy("symbol").orderBy(F.desc("event_time"))
    rows = series.select("symbol", "event_time", "price").withColumn("rank", F.row_number().over(latest))
    return rows.where(F.col("rank") <= count).drop("rank")


def _without(rows: DataFrame, state: DataFrame) -> DataFrame:
    """The rows that the state doesn't hold."""
    known = state.select(F.col("symbol").alias("_symbol"), F.col("event_time").alias("_time"))
    same = rows["symbol"].eqNullSafe(known["_symbol"]) & (rows["event_time"] == known["_time"])
    return rows.join(known, same, "left_anti")


def new_trends(joined: DataFrame, state: DataFrame, rows: int) -> DataFrame:
    """The trend rows of the new rows, with frames that reach back into the state."""
    series = joined.select("symbol", "event_time", "price").unionByName(state)
    return _without(with_trends(series, rows=rows), state)


def cycle_ends(seconds: DataFrame, state: DataFrame, count: int) -> DataFrame:
    """Each cycle's ``count`` latest rows of each symbol, with the state's rows; ``joins`` tells which belong to the series.

    A series grows at its end only, so its last ``count`` rows after any cycle are among these. Later
    steps need no other rows, and their windows hold at most ``count`` rows for each symbol and cycle.
    """
    latest = Window.partitionBy("symbol", "cycle").orderBy(F.desc("event_time"))
    ends = seconds.withColumn("rank", F.row_number().over(latest)).where(F.col("rank") <= count).drop("rank")
    known = state.select("symbol", F.lit(EARLIER).cast("long").alias("cycle"), "event_time", "price")
    earlier = Window.partitionBy("symbol").orderBy("cycle").rangeBetween(Window.unboundedPreceding, -1)
    rows = ends.select(*known.columns).unionByName(known).withColumn("mark", F.max("event_time").over(earlier))
    return rows.withColumn("joins", F.coalesce(F.col("event_time") > F.col("mark"), F.lit(True))).drop("mark")


def new_alerts(seconds: DataFrame, ends: DataFrame, threshold: float, offset: int) -> DataFrame:
    """Alert rows with their ``cycle``: each of a cycle's rows against the series before that cycle.

    ``ends`` are the :func:`cycle_ends` of at least ``offset + 1`` rows. The baseline lies ``offset``
    rows below the series' newest row.
    """
    series = Window.partitionBy("symbol", "joins").orderBy("event_time")
    below = ends.withColumn("baseline", F.struct(F.lag("price", offset).over(series).alias("price")))
    # The baseline that each cycle leaves; none from a cycle whose rows all came late.
    after = below.groupBy("symbol", "cycle").agg(F.max_by("baseline", F.when(F.col("joins"), F.col("event_time"))).alias("after"))
    earlier = Window.partitionBy("symbol").orderBy("cycle").rowsBetween(Window.unboundedPreceding, -1)
    cycles = after.withColumn("before", F.last("after", ignorenulls=True).over(earlier))
    cycles = cycles.select(F.col("symbol").alias("_symbol"), F.col("cycle").alias("_cycle"), F.col("before.price").alias("previous_price"))
    cycles = cycles.where(F.col("previous_price").isNotNull())
    same = seconds["symbol"].eqNullSafe(cycles["_symbol"]) & (seconds["cycle"] == cycles["_cycle"])
    return jump_rows(seconds.join(cycles, same), threshold, "cycle")
