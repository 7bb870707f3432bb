"""Compaction, retention, wider watchlists and late ticks, with jobs that are stopped part-way."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tickflow.config import WATCHLIST
from tickflow.functions.time import as_utc_wall_clock
from tickflow.operators import ingest
from tickflow.operators.prices import all_prices
from tickflow.operators.trends import trends
from tickflow.plans import jobs
from tickflow.sources import storage as S

from support import as_bag, data_dir
from test_jobs import FEB, JAN, TICKS, ids, replies, reply


@pytest.fixture
def lake():
    return S.Lake(tempfile.mkdtemp(prefix="tickflow-lake-"))


def table(spark, name):
    return spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")


def stop(*args, **kwargs):
    raise RuntimeError("stopped")


def files_by_folder(path):
    return Counter(str(f.parent) for f in Path(path).rglob("*.parquet"))


def test_compaction_merges_files_and_survives_a_stop(spark, lake, monkeypatch):
    ticks = table(spark, "ticks").where("symbol IN ('BTC', 'btc', 'ETH ') OR symbol IS NULL").limit(300).checkpoint()
    for part in range(3):
        S.append_silver(ticks.where(f"id % 3 = {part}"), lake.silver)
    before, rows = files_by_folder(lake.silver), as_bag(ticks.collect())
    assert max(before.values()) > 1

    def stop_after_a_delete(spark, copy, path, schema, by):  # as Spark deletes a partition before it moves the new one
        shutil.rmtree(next(folder for folder, n in before.items() if n > 1))
        stop()

    with monkeypatch.context() as patch:
        patch.setattr(S, "_put_in_place", stop_after_a_delete)
        with pytest.raises(RuntimeError):
            S.compact_silver(spark, lake.silver)
    more = spark.createDataFrame([(10**9, "BTC", None, None, 1768000000000, dt.datetime(2026, 1, 10))], TICKS)
    S.append_silver(more, lake.silver)
    assert as_bag(S.read_silver(spark, lake.silver).collect()) == rows + as_bag(more.collect())
    S.compact_silver(spark, lake.silver)
    assert set(files_by_folder(lake.silver).values()) == {1}
    assert S.compact_silver(spark, lake.silver) == 0
    assert as_bag(S.read_silver(spark, lake.silver).collect()) == rows + as_bag(more.collect())


def test_large_partitions_keep_several_files(spark, lake):
    one_day = table(spark, "ticks").withColumns({"symbol": F.lit("BTC"), "event_time": F.lit(0)})
    for _ in range(5):
        S.append_silver(one_day, lake.silver)
    size = sum(f.stat().st_size for f in Path(lake.silver).rglob("*.parquet"))
    assert S.compact_silver(spark, lake.silver, file_bytes=size // 2) == 1
    assert 1 < max(files_by_folder(lake.silver).values()) <= 3


def test_the_copy_of_a_rewrite_has_no_folders(spark, lake, monkeypatch):
    ticks = table(spark, "ticks").limit(50).checkpoint()
    for _ in range(2):
        S.append_silver(ticks, lake.silver)
    copies, put = [], S._put_in_place

    def look(spark, copy, *args):
        copies.append(set(files_by_folder(copy)))
        put(spark, copy, *args)

    monkeypatch.setattr(S, "_put_in_place", look)
    assert S.compact_silver(spark, lake.silver) > 1
    assert [len(folders) for folders in copies] == [1]
    assert as_bag(S.read_silver(spark, lake.silver).collect()) == as_bag(ticks.collect() * 2)


def test_a_stopped_load_is_settled_by_one_with_fewer_pairs(spark, lake, monkeypatch):
    jobs.land_responses(spark, replies(spark, reply(1, JAN, "1"), reply(2, FEB, "2", "ETHUSDT"), reply(3, FEB, "x")), lake)
    with monkeypatch.context() as patch:
        patch.setattr(S, "append_loaded", stop)
        with pytest.raises(RuntimeError):
            jobs.load_new_objects(spark, lake)
    monkeypatch.setattr(S, "OVERLAP_MS", 0)
    jobs.load_new_objects(spark, lake, watchlist=["ETHUSDT"])
    jobs.load_new_objects(spark, lake)
    assert ids(spark, lake) == [1, 2] and S.read_quarantine(spark, lake.quarantine).count() == 1


def replay_cycles(silver, refused, landed, keep):
    """The ledger, day by day, in plain Python."""
    held, out, day = [], [], min(landed)
    while day <= max(landed):
        new = [t for loaded, t in silver if loaded == day]
        held += new
        bound = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc) - dt.timedelta(keep)
        kept = [t for t in held if t is None or t >= bound.timestamp() * 1000]
        out.append((day, len(new), refused[day], len(held) - len(kept), len(kept)))
        held, day = kept, day + dt.timedelta(1)
    return out


def test_retention_ledger_equals_a_day_by_day_replay(spark, lake, monkeypatch):
    log = table(spark, "landed_objects").checkpoint()
    other = S.Lake(tempfile.mkdtemp(prefix="tickflow-lake-"))
    jobs.load_objects(spark, log, other, loaded_at=as_utc_wall_clock("landed_at"))
    silver = [(r["loaded_at"].date(), r["event_time"]) for r in S.read_silver(spark, other.silver).collect()]
    refused = Counter(r["landed_at"].date() for r in S.read_quarantine(spark, other.quarantine).collect())
    days = sorted({r["landed_at"].date() for r in log.select("landed_at").collect()})
    want = replay_cycles(silver, refused, days, 3)

    middle = days[len(days) // 2]
    jobs.run_retention_cycles(spark, log.where(log["landed_at"] < dt.datetime(middle.year, middle.month, middle.day)), lake)
    with monkeypatch.context() as patch:  # the ledger is written, the purge isn't
        patch.setattr(S, "purge_silver", lambda spark, path, cutoff, purge=S.purge_silver, calls=[]: stop() if calls else (calls.append(1), purge(spark, path, cutoff)))
        with pytest.raises(RuntimeError):
            jobs.run_retention_cycles(spark, log, lake)
    got = jobs.run_retention_cycles(spark, log, lake)
    assert sorted(tuple(r) for r in got.collect()) == want
    assert S.read_silver(spark, lake.silver).count() == want[-1][-1]


def test_wider_watchlist_equals_a_rebuild_with_it(spark, lake, monkeypatch):
    wide = ingest.wide_watchlist(table(spark, "pairs")).first()["pairs"]
    assert wide[: len(WATCHLIST)] == list(WATCHLIST) and len(wide) > len(WATCHLIST)
    log = table(spark, "landed_objects")
    swapped = [("BTCUSDT", "BTCUSDT/2026/01/10/1200.json", JAN, reply(1, JAN, "5", wide[-1])[3][1:-1])]  # made up: another pair's payload
    log = log.unionByName(spark.createDataFrame(swapped, "pair STRING, object_key STRING, landed_at TIMESTAMP, payload STRING"))
    S.write_bronze(spark, lake.bronze, log)
    jobs.rebuild_from_bronze(spark, lake)
    waiting = S.read_quarantine(spark, lake.quarantine).where("reason = 'unknown_symbol'").count()
    assert waiting > 0
    with monkeypatch.context() as patch:
        patch.setattr(S, "write_load_mark", lambda *args, write=S.write_load_mark, calls=[]: stop() if calls else (calls.append(1), write(*args)))
        with pytest.raises(RuntimeError):
            jobs.widen_watchlist(spark, lake, wide)
    got = as_bag(jobs.widen_watchlist(spark, lake, wide).collect())
    silver = S.read_silver(spark, lake.silver).count()
    assert as_bag(jobs.widen_watchlist(spark, lake, wide).collect()) == got
    assert S.read_silver(spark, lake.silver).count() == silver
    assert S.read_quarantine(spark, lake.quarantine).where("reason = 'unknown_symbol'").count() < waiting
    other = S.Lake(tempfile.mkdtemp(prefix="tickflow-lake-"))
    S.write_bronze(spark, other.bronze, log)
    assert as_bag(jobs.rebuild_from_bronze(spark, other, watchlist=wide).collect()) == got


def test_late_ticks_correct_gold_after_a_stop(spark, lake, monkeypatch):
    ticks = table(spark, "ticks").where("symbol IN ('BTC', 'ETH', 'btc') OR symbol IS NULL").checkpoint()
    steps = [ticks.where("id % 4 = 0"), ticks.where("id % 4 IN (1, 2)"), ticks.where("id % 4 = 3")]
    top = 0
    for step, part in enumerate(steps):  # ids rise from load to load, event times don't
        S.append_silver(part.withColumn("id", part["id"] + top), lake.silver)
        top += 10**7
        if step == 1:
            with monkeypatch.context() as patch:
                patch.setattr(S, "write_gold_mark", stop)
                with pytest.raises(RuntimeError):
                    jobs.update_gold(spark, lake)
        got = jobs.update_gold(spark, lake).drop("event_date")
    whole = trends(all_prices(ticks))
    assert as_bag(got.collect()) == as_bag(whole.collect())
