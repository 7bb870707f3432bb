"""The load ledger, whole cycles, backfills and the published view, on made-up objects and ticks."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time
from decimal import Decimal
from pathlib import Path

import pytest

from tickflow.operators import ingest
from tickflow.plans import jobs
from tickflow.sources import storage as S

UTC = dt.timezone.utc
JAN, FEB = dt.datetime(2026, 1, 10, 12, 0, tzinfo=UTC), dt.datetime(2026, 2, 10, 12, 0, tzinfo=UTC)
CUTOFF_MS = int(dt.datetime(2026, 2, 1, tzinfo=UTC).timestamp() * 1000)
RESPONSES = "response_id LONG, landed_at TIMESTAMP, http_status INT, body STRING"
TICKS = "id LONG, symbol STRING, price DECIMAL(18,8), volume DECIMAL(18,8), event_time LONG, loaded_at TIMESTAMP_NTZ"


def reply(number: int, at: dt.datetime, price: str, pair: str = "BTCUSDT", close: int | None = None):
    """A made-up ticker reply with one pair."""
    close = int(at.timestamp() * 1000) if close is None else close
    body = json.dumps([{"symbol": pair, "lastPrice": price, "volume": "1.0", "closeTime": close}])
    return number, at, 200, body


def replies(spark, *rows):
    return spark.createDataFrame(list(rows), RESPONSES)


@pytest.fixture
def lake():
    return S.Lake(tempfile.mkdtemp(prefix="tickflow-lake-"))


def ids(spark, lake):
    return sorted(r["id"] for r in S.read_silver(spark, lake.silver).collect())


def test_cycles_after_a_purge_load_nothing_again(spark, lake):
    minute = dt.timedelta(minutes=5)
    first = [reply(i, start + i * minute, str(100 + i)) for start in (JAN, FEB) for i in range(3)]
    out = jobs.run_cycle(spark, replies(spark, *first), lake, purge_before_ms=CUTOFF_MS)
    assert out["silver"].count() == out["gold"].count() == 3 and out["alerts"].count() == 0
    assert all(r["passed"] for r in out["quality"].collect())
    kept = ids(spark, lake)
    again = jobs.run_cycle(spark, replies(spark), lake, purge_before_ms=CUTOFF_MS)
    assert ids(spark, lake) == kept and again["alerts"].count() == 0

    jump = jobs.run_cycle(spark, replies(spark, reply(9, FEB + 9 * minute, "200")), lake, purge_before_ms=CUTOFF_MS)
    assert ids(spark, lake) == [*kept, 7]
    assert [(r["price"], r["previous_price"]) for r in jump["alerts"].collect()] == [(200.0, 101.0)]
    assert jump["gold"].count() == 4 and spark.table(jobs.PRICES_VIEW).count() == 4


def test_a_load_stopped_before_its_ledger_loads_nothing_twice(spark, lake, monkeypatch):
    def stop(*args):
        raise RuntimeError("stopped")

    rows = [reply(1, JAN, "1"), reply(2, FEB, "x")]
    with monkeypatch.context() as patch:
        patch.setattr(S, "append_loaded", stop)
        with pytest.raises(RuntimeError):
            jobs.ingest_responses(spark, replies(spark, *rows), lake)
    jobs.load_bronze(spark, lake)
    jobs.load_bronze(spark, lake)
    assert ids(spark, lake) == [1] and S.read_quarantine(spark, lake.quarantine).count() == 1


def test_old_bronze_files_are_not_opened(spark, lake):
    jobs.ingest_responses(spark, replies(spark, reply(1, JAN, "1")), lake)
    old = time.time() - 86_400
    for file in Path(lake.bronze).rglob("*.json"):
        os.utime(file, (old, old))
    jobs.land_responses(spark, replies(spark, reply(2, FEB, "2")), lake)
    since = S.read_load_mark(spark, lake.load_mark).bronze_since(["BTCUSDT"])
    assert S.read_bronze(spark, lake.bronze).rdd.getNumPartitions() == 2
    assert S.read_bronze(spark, lake.bronze, since).rdd.getNumPartitions() == 1
    assert jobs.load_bronze(spark, lake).count() == 2


def test_one_watchlist_serves_all_jobs_and_may_grow(spark, lake):
    both = ("BTCUSDT", "LTCUSDT")
    rows = replies(spark, reply(1, JAN, "1"), reply(2, JAN, "2", "LTCUSDT"))
    jobs.land_responses(spark, rows, lake, both)
    assert [r["symbol"] for r in jobs.load_bronze(spark, lake).collect()] == ["BTC"]
    silver = jobs.ingest_responses(spark, rows, lake, watchlist=both)
    assert sorted(r["symbol"] for r in silver.collect()) == ["BTC", "LTC"]
    report = jobs.run_cycle(spark, replies(spark), lake, watchlist=both)["quality"]
    assert all(r["passed"] for r in report.collect())


def test_reset_loads_all_of_bronze_again_from_id_one(spark, lake):
    jobs.ingest_responses(spark, replies(spark, reply(1, JAN, "1"), reply(2, FEB, "2")), lake)
    gold = jobs.build_trends_full(spark, S.read_silver(spark, lake.silver), lake).collect()
    bronze = S.read_bronze(spark, lake.bronze).collect()
    for _ in range(2):
        jobs.reset_silver(spark, lake)
        assert ids(spark, lake) == []
    assert S.read_gold(spark, lake.gold).collect() == gold and S.read_bronze(spark, lake.bronze).collect() == bronze
    jobs.load_bronze(spark, lake)
    assert ids(spark, lake) == [1, 2]


def test_a_nanosecond_close_time_stops_nothing(spark, lake):
    rows = [reply(1, JAN, "1"), reply(2, FEB, "2", close=1_770_940_800_000_000_000)]
    out = jobs.run_cycle(spark, replies(spark, *rows), lake)
    assert out["silver"].count() == out["gold"].count() == 2


def test_long_numbers_and_repeated_keys_survive(spark):
    body = (
        '[{"symbol":"A","lastPrice":1234567890.12345678},{"symbol":"B","symbol":"C","lastPrice":"2"},'
        '{"symbol":"D","lastPrice":"0.10","a":[1.5]},7,"x",null]'
    )
    rows = spark.createDataFrame([(1, JAN, 200, body)], RESPONSES)
    texts = [r["ticker"] for r in ingest.ticker_explode(rows).orderBy("position").collect()]
    exact = [json.loads(t, parse_float=Decimal) for t in texts]
    assert exact == json.loads(body, parse_float=Decimal)
    prices = [r["last_price"] for r in ingest.numeric_cast(rows).orderBy("position").collect()]
    assert prices == [Decimal("1234567890.12345678"), Decimal(2), Decimal("0.1")]


def ticks(spark, *rows):
    return spark.createDataFrame(
        [(i, "BTC", Decimal(p), None, int(at.timestamp() * 1000), at.replace(tzinfo=None)) for i, p, at in rows], TICKS
    )


def test_the_published_view_shows_ticks_appended_later(spark, lake):
    S.append_silver(ticks(spark, (1, "1", JAN)), lake.silver)
    jobs.publish_prices(spark, lake.silver)
    assert spark.table(jobs.PRICES_VIEW).count() == 1
    S.append_silver(ticks(spark, (2, "2", FEB)), lake.silver)
    assert sorted(r["price"] for r in spark.table(jobs.PRICES_VIEW).collect()) == [1, 2]


def test_backfill_clears_dates_without_ticks_and_keeps_the_rest(spark, lake):
    day = dt.timedelta(days=1)
    rows = [(i, str(i + 1), JAN + i * day) for i in range(4)]
    jobs.build_trends_full(spark, ticks(spark, *rows), lake)
    left = ticks(spark, rows[0], rows[1], rows[3])
    gold = jobs.rebuild_dates(spark, left, lake, JAN + day, JAN + 3 * day)
    got = sorted((r["event_time"].astimezone(UTC), r["price"]) for r in gold.collect())
    assert [p for _, p in got] == [1, 2, 4]
    assert not list(Path(lake.gold).glob("event_date=2026-01-12"))
