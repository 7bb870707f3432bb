"""Replay of the five-minute incremental refresh over a loaded history.

Production refreshes gold every cycle: silver is every tick loaded before the
cycle's end, the mark M is gold's newest time over all symbols, the windows
run over the per-second rows at or after M minus the lookback, and only rows
strictly after M are added. Running that loop once per cycle would be one
Spark job per five minutes of history. Instead the whole replay is one plan:

* The cycle table has one row per cycle that loaded ticks (its size is set by
  the time span, not by the data): its own newest second, the running mark
  ``m`` after it and the mark ``m_prev`` before it. A cycle adds rows exactly
  when ``m > m_prev``; the rows it adds are the per-second rows in
  ``(m_prev, m]``, and their windows see the rows in ``[m_prev - lookback, m]``.
* A second newer than the mark before its load is new in that cycle, so new seconds rise from one
  cycle to the next. A late load is seen by all new seconds after the mark before it. Sorted that
  way, a symbol's rows stand in the order in which the cycles saw them, and whatever is later than
  the ninth new second before a row also stands behind it. So a frame over the count of new
  seconds holds all that a row's trend values need, late loads included, and no row is copied
  for each cycle that saw it.
* From the frame, the row's values take what lies in its cycle's slice, with the greatest price
  of each second, which is the price that the cycle saw. A row first loaded in a cycle whose mark
  has already passed it is never added, as in production.
* Rows are dealt by symbol and by the day of the mark before their cycle. Only those that a cycle
  of another day can still see, the last of each day, are copied there.

The first cycle with ticks is a full build over its silver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.config import CYCLE_SECONDS, LOOKBACK_SECONDS, MOVING_AVG_ROWS
from tickflow.functions.time import epoch_seconds
from tickflow.operators.prices import all_prices
from tickflow.operators.trends import TREND_COLUMNS, with_trends

# Width of the spans of marks whose cycles share a task for each symbol.
DAY_SECONDS = 86400


def load_cycle(loaded_at: Column, origin: str, interval_seconds: int = CYCLE_SECONDS) -> Column:
    """0-based index of the ``interval_seconds`` cycle from ``origin`` (a UTC wall-clock
    text) that loaded a tick; loads before the origin count to the first cycle."""
    since = F.timestamp_diff("SECOND", F.expr(f"TIMESTAMP_NTZ'{origin}'"), loaded_at.cast("timestamp_ntz"))
    return F.greatest(F.lit(0), F.floor(since / F.lit(interval_seconds))).cast("long")


def cycle_marks(ticks: DataFrame, origin: str, interval_seconds: int = CYCLE_SECONDS) -> DataFrame:
    """One row per cycle with ticks: cycle, dense index j, mark after it and before it.

    The running mark is a window over the cycle table only, whose size is
    bounded by the replayed time span divided by the interval.
    """
    per_cycle = ticks.groupBy(load_cycle(F.col("loaded_at"), origin, interval_seconds).alias("cycle")).agg(
        F.max(epoch_seconds("event_time")).alias("newest")
    )
    order = Window.orderBy("cycle")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marks = per_cycle.select(
        "cycle",
        (F.row_number().over(order) - 1).alias("j"),
        F.max("newest").over(running).alias("m"),
    )
    return marks.withColumn("m_prev", F.lag("m").over(order)).checkpoint(eager=True)


def replay_trends(
    ticks: DataFrame,
    origin: str,
    interval_seconds: int = CYCLE_SECONDS,
    lookback_seconds: int = LOOKBACK_SECONDS,
    rows: int = MOVING_AVG_ROWS,
) -> DataFrame:
    """Gold as the cycle-by-cycle incremental refresh would leave it, from an empty gold.

    Each row carries the values of the cycle that added it; rows are never rewritten.
    """
    cycles = cycle_marks(ticks, origin, interval_seconds)
    first = cycles.where(F.col("j") == 0).select("cycle", "m").first()
    if first is None:
        return with_trends(all_prices(ticks.limit(0)), rows=rows)
    cycle = load_cycle(F.col("loaded_at"), origin, interval_seconds)
    initial = with_trends(all_prices(ticks.where(cycle == F.lit(first["cycle"]))), rows=rows)
    if first["m"] is None:
        # The first build holds only NULL times, so gold's mark stays NULL and
        # no later refresh can add a row.
        return initial.select(*TREND_COLUMNS)

    # No slice reaches further back than the lookback before the first mark, so all that is left
    # of the first cycle counts as new.
    start = first["m"] - lookback_seconds
    marks = cycles.select("cycle", F.coalesce("m_prev", F.lit(start - 1)).alias("m_prev"), (F.col("j") > 0).alias("refresh"))
    s, home = F.col("s"), F.floor(F.col("m_prev") / DAY_SECONDS)
    seen_on = F.sequence(F.floor(s / DAY_SECONDS), F.floor((s + lookback_seconds) / DAY_SECONDS))
    carry, exact = max(rows - 1, 1), "decimal(28,8)"
    seen = (
        ticks.select("symbol", "price", epoch_seconds("event_time").alias("s"), cycle.alias("cycle"))
        .where(s >= F.lit(start))
        .join(F.broadcast(marks), "cycle")
        .where(s >= F.col("m_prev") - lookback_seconds)
        .select(
            "symbol", "price", "s", "m_prev", "refresh",
            F.explode(F.concat(F.array(home), F.filter(seen_on, lambda day: day > home))).alias("m_prev_day"),
        )
        .repartition("m_prev_day", "symbol")
        .groupBy("m_prev_day", "symbol", "s", "m_prev", "refresh")
        .agg(F.max("price").alias("price"))
        .withColumn("late", (s <= F.col("m_prev")).cast("int"))
    )
    part = Window.partitionBy("m_prev_day", "symbol")
    in_order = part.orderBy(F.greatest("s", "m_prev"), "late").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A late load counts with the new second after it, the first that sees it.
    seen = seen.withColumn("n", F.sum(1 - F.col("late")).over(in_order) + F.col("late"))
    frame = F.collect_list(F.struct("s", "price")).over(part.orderBy("n").rangeBetween(-carry, 0))
    added = (
        seen.withColumn("frame", frame)
        .where(F.col("refresh") & (F.col("late") == 0) & (F.col("m_prev_day") == home))
        .withColumn("frame", F.sort_array(F.filter("frame", lambda x: x["s"] >= F.col("m_prev") - lookback_seconds), asc=False))
        # The first of each second has its greatest price.
        .withColumn("frame", F.filter("frame", lambda x, i: (i == 0) | (x["s"] != F.get("frame", i - 1)["s"])))
        .withColumn("known", F.filter(F.slice("frame", 1, rows)["price"], lambda p: p.isNotNull()))
        .withColumn("total", F.aggregate("known", F.lit(0).cast(exact), lambda total, p: (total + p).cast(exact)))
        .select(
            "symbol", "price", F.timestamp_seconds("s").alias("event_time"),
            F.when(F.size("known") > 0, F.col("total").cast("double") / F.size("known").cast("double")).alias("moving_avg_10"),
            (F.col("price") - F.get("frame", F.lit(1))["price"]).alias("price_diff"),
        )
    )
    return initial.select(*TREND_COLUMNS).unionByName(added.select(*TREND_COLUMNS))


def drift(full: DataFrame, replayed: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Rows of ``full`` (NULL times excluded) that ``replayed`` lacks or holds with other values.

    Prices and differences compare exactly, averages by relative difference
    above ``tolerance``; NULL equals NULL. Both sides are joined on
    (symbol, event_time), one shuffle each.
    """
    f = full.where(F.col("event_time").isNotNull())
    r = replayed.select(
        F.col("symbol").alias("_rs"), F.col("event_time").alias("_rt"), F.col("price").alias("_rp"),
        F.col("moving_avg_10").alias("replay_avg"), F.col("price_diff").alias("replay_diff"), F.lit(True).alias("_hit"),
    )
    cond = f["symbol"].eqNullSafe(r["_rs"]) & (f["event_time"] == r["_rt"])
    j = f.join(r, cond, "left")
    a, ra = F.col("moving_avg_10"), F.col("replay_avg")
    avg_differs = F.when(a.isNull() & ra.isNull(), F.lit(False)).when(a.isNull() | ra.isNull(), F.lit(True)).otherwise(
        F.abs(a - ra) > F.lit(tolerance) * F.greatest(F.abs(a), F.abs(ra))
    )
    differs = ~F.col("price").eqNullSafe(F.col("_rp")) | avg_differs | ~F.col("price_diff").eqNullSafe(F.col("replay_diff"))
    missing = F.col("_hit").isNull()
    return j.where(missing | differs).select(
        "symbol", "event_time",
        F.when(missing, F.lit("missing")).otherwise(F.lit("differs")).alias("kind"),
        F.col("moving_avg_10").alias("full_avg"), "replay_avg",
        F.col("price_diff").alias("full_diff"), "replay_diff",
    )
