"""The one-plan replay of the five-minute refresh against the cycle-by-cycle loop written in Python.

The ticks are made up for the test: a busy symbol, late and repeated loads, NULL prices and a
NULL event time.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from tickflow.operators.replay import replay_trends

from test_plans import plan

ORIGIN = dt.datetime(2026, 1, 5)
LOOKBACK = 1800


def per_second(ticks):
    out = {}
    for sym, price, ms, _ in ticks:
        key = (sym, None if ms is None else ms // 1000)
        if key not in out:
            out[key] = price
        elif price is not None and (out[key] is None or price > out[key]):
            out[key] = price
    return out


def with_trends(series):
    """(symbol, second) -> (price, moving average, difference) over ten rows, NULL time last."""
    rows = {}
    by_symbol = {}
    for (sym, s), p in series.items():
        by_symbol.setdefault(sym, []).append((s, p))
    for sym, pts in by_symbol.items():
        pts.sort(key=lambda x: (x[0] is None, x[0] or 0))
        for i, (s, p) in enumerate(pts):
            frame = [q for _, q in pts[max(0, i - 9): i + 1] if q is not None]
            avg = float(sum(frame)) / len(frame) if frame else None
            prev = pts[i - 1][1] if i > 0 else None
            rows[(sym, s)] = (p, avg, p - prev if p is not None and prev is not None else None)
    return rows


def cycle_loop(ticks):
    """Gold after refreshing once per five-minute load cycle, as production does."""
    def cycle(loaded):
        return max(0, int((loaded - ORIGIN).total_seconds() // 300))

    gold = {}
    for k in sorted({cycle(t[3]) for t in ticks}):
        silver = [t for t in ticks if cycle(t[3]) <= k]
        series = per_second(silver)
        if not gold:
            gold = with_trends(series)
            continue
        times = [s for (_, s) in gold if s is not None]
        if not times:
            continue  # a NULL mark selects no rows, in this cycle and every later one
        mark = max(times)
        recent = {key: p for key, p in series.items() if key[1] is not None and key[1] >= mark - LOOKBACK}
        for key, v in with_trends(recent).items():
            if key[1] > mark:
                gold[key] = v
    return gold


def make_ticks(seed: int, null_first: bool, span_seconds: int = 3 * 3600, start_minutes: int = 3):
    rnd = random.Random(seed)
    ticks = []
    t0 = ORIGIN + dt.timedelta(minutes=start_minutes)
    for i in range(240):
        sym = rnd.choice(["BTC", "BTC", "BTC", "ETH", "SOL"])
        event = t0 + dt.timedelta(seconds=rnd.randint(0, span_seconds))
        delay = rnd.choice([1, 2, 5, 5, 400, 3600])
        price = None if rnd.random() < 0.05 else Decimal(rnd.randint(100, 200))
        ms = int(event.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) + rnd.randint(0, 999)
        ticks.append((sym, price, ms, event + dt.timedelta(seconds=delay)))
        if rnd.random() < 0.05:
            ticks.append((sym, price, ms, event + dt.timedelta(seconds=delay + 900)))
    # With null_first the first cycle loads only a tick without event time.
    ticks.append(("ETH", Decimal("150"), None, t0 if null_first else t0 + dt.timedelta(hours=1)))
    return ticks


SCHEMA = "id BIGINT, symbol STRING, price DECIMAL(18,8), event_time BIGINT, loaded_at TIMESTAMP_NTZ"


def assert_replay_equals_loop(spark, ticks):
    rows = [(i + 1, s, p, ms, loaded) for i, (s, p, ms, loaded) in enumerate(ticks)]
    df = spark.createDataFrame(rows, SCHEMA)
    want = cycle_loop(ticks)
    got = {}
    for r in replay_trends(df, "2026-01-05 00:00:00").collect():
        s = None if r["event_time"] is None else int(r["event_time"].timestamp())
        got[(r["symbol"], s)] = (r["price"], r["moving_avg_10"], r["price_diff"])
    assert set(got) == set(want)
    for k, (p, avg, diff) in want.items():
        g = got[k]
        assert g[0] == p and g[2] == diff, (k, g, want[k])
        assert (g[1] is None and avg is None) or abs(g[1] - avg) <= 1e-9 * abs(avg), (k, g, want[k])


@pytest.mark.parametrize("null_first", [False, True])
@pytest.mark.parametrize("seed", [7, 8])
def test_replay_equals_cycle_loop(spark, seed, null_first):
    assert_replay_equals_loop(spark, make_ticks(seed, null_first))


@pytest.mark.parametrize("seed", [1, 2])
def test_replay_of_many_seconds_a_cycle_equals_cycle_loop(spark, seed):
    assert_replay_equals_loop(spark, make_ticks(seed, False, span_seconds=1200))


@pytest.mark.parametrize("seed", [3, 4])
def test_replay_over_midnight_equals_cycle_loop(spark, seed):
    assert_replay_equals_loop(spark, make_ticks(seed, False, span_seconds=2 * 3600, start_minutes=23 * 60))


def test_replay_after_an_outage_of_days_equals_cycle_loop(spark):
    before, after = make_ticks(5, False, 3600, 23 * 60), make_ticks(6, False, 3600, 5 * 24 * 60 - 20)
    assert_replay_equals_loop(spark, before + after)


def test_rows_are_not_joined_to_each_later_cycle(spark):
    rows = [(i + 1, s, p, ms, loaded) for i, (s, p, ms, loaded) in enumerate(make_ticks(7, False))]
    text = plan(replay_trends(spark.createDataFrame(rows, SCHEMA), "2026-01-05 00:00:00"))
    assert text.count("BroadcastHashJoin") == 1


def test_rows_copied_to_later_cycles_are_shuffled_once(spark):
    rows = [(i + 1, s, p, ms, loaded) for i, (s, p, ms, loaded) in enumerate(make_ticks(7, False))]
    text = plan(replay_trends(spark.createDataFrame(rows, SCHEMA), "2026-01-05 00:00:00"))
    assert text.count("hashpartitioning(m_prev") == 1 and "hashpartitioning(j" not in text
    assert "SortMergeJoin" not in text
