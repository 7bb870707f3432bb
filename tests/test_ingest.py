"""Payload parsing, the bronze-to-silver load and JSON export, each against a plain-Python version.

Every payload below is made up for the test; the odd ones stand for the ways a
landed ticker object can be spoilt.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from tickflow.config import ASSETS, WATCHLIST
from tickflow.operators import ingest
from tickflow.plans import jobs
from tickflow.sources import storage as S

from support import data_dir

T0 = dt.datetime(2026, 1, 10, 12, 0, tzinfo=dt.timezone.utc)


def ticker(symbol="BTCUSDT", last="42000.50000000", volume="12.00000000", close=1768046400000, **extra):
    obj = {"symbol": symbol, "lastPrice": last, "volume": volume, "closeTime": close}
    obj.update(extra)
    return json.dumps(obj)


def drop(key: str, **kw) -> str:
    obj = json.loads(ticker(**kw))
    del obj[key]
    return json.dumps(obj)


PAYLOADS = [
    ticker(),
    ticker(last=" 1.5e2 ", volume="-3"),
    ticker(last="0.123456785", volume="0.000000004"),
    ticker(last=42.5, volume=7, close="1768046400123"),
    ticker(close=None),
    ticker(last="9999999999.99999999"),
    ticker(last="10000000000"),
    ticker(volume="1e10"),
    ticker(last="1,000.5"),
    ticker(last="NaN"),
    ticker(last=""),
    ticker(last=None),
    ticker(close="12a"),
    ticker(close=1.5),
    ticker(symbol=5),
    drop("volume"),
    drop("closeTime"),
    ticker(symbol="ethusdt"),
    "﻿" + ticker(),
    ticker()[:-7],
    "",
    "[]",
    '{"code": -1121, "msg": "Invalid symbol."}',
    None,
]

NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _number(v) -> tuple[bool, Decimal | None]:
    """(is a well-formed number, its DECIMAL(18,8) value or None if too large)."""
    import re

    if isinstance(v, bool) or v is None:
        return False, None
    if isinstance(v, (int, float)):
        text = repr(v)
    elif isinstance(v, str):
        text = v
    else:
        return False, None
    if not re.match(NUMBER_TEXT, text):
        return False, None
    try:
        d = Decimal(text.strip()).quantize(Decimal("0.00000001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return True, None
    return True, (d if abs(d) < Decimal(10) ** 10 else None)


def expected_tick(payload: str | None):
    """(symbol, price, volume, event_time, reason) by the parsing rules, written out in Python."""
    if payload is None or payload.startswith("﻿"):
        return None, None, None, None, "not_json"
    try:
        v = json.loads(payload)
    except ValueError:
        return None, None, None, None, "not_json"
    if not isinstance(v, dict):
        return None, None, None, None, "not_json"
    if not isinstance(v.get("symbol"), str) or not all(k in v for k in ("lastPrice", "volume", "closeTime")):
        return None, None, None, None, "missing_field"
    p_ok, price = _number(v["lastPrice"])
    v_ok, volume = _number(v["volume"])
    c = v["closeTime"]
    c_ok = c is None or (isinstance(c, int) and not isinstance(c, bool)) or (isinstance(c, str) and c.isdigit())
    if not (p_ok and v_ok and c_ok):
        return None, None, None, None, "bad_number"
    if price is None or volume is None:
        return None, None, None, None, "out_of_range"
    return v["symbol"], price, volume, (None if c is None else int(c)), None


def _objects(spark, payloads, pair="BTCUSDT"):
    rows = [
        (pair, f"{pair}/2026/01/10/{1200 + i:04d}.json", T0 + dt.timedelta(minutes=i), p)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, "pair STRING, object_key STRING, landed_at TIMESTAMP, payload STRING")


def test_tick_project_matches_python_rules(spark):
    got = {
        r["object_key"]: (r["symbol"], r["price"], r["volume"], r["event_time"], r["reason"])
        for r in ingest.tick_project(_objects(spark, PAYLOADS)).collect()
    }
    keys = [f"BTCUSDT/2026/01/10/{1200 + i:04d}.json" for i in range(len(PAYLOADS))]
    for key, payload in zip(keys, PAYLOADS):
        assert got[key] == expected_tick(payload), (payload, got[key])
    reasons = {r[4] for r in got.values()}
    assert reasons == {None, "not_json", "missing_field", "bad_number", "out_of_range"}


def test_json_decode_matches_python(spark):
    rows = ingest.json_decode(_objects(spark, PAYLOADS)).orderBy("object_key").collect()
    for r, payload in zip(rows, PAYLOADS):
        try:
            v = None if payload is None or payload.startswith("﻿") else json.loads(payload)
        except ValueError:
            v = None
        parsed = isinstance(v, dict)
        assert r["parsed"] == parsed, payload
        if parsed and isinstance(v.get("symbol"), str):
            assert r["symbol"] == v["symbol"]
        if parsed and isinstance(v.get("lastPrice"), str):
            assert r["last_price"] == v["lastPrice"]


def _brute_load(log, watchlist=WATCHLIST, assets=ASSETS):
    """Accepted silver rows and rejected keys of a load of ``log``, in plain Python."""
    current = {}
    for pair, key, landed, payload in set(log):
        best = current.get(key)
        if best is None or (landed, payload or "") > (best[2], best[3] or ""):
            current[key] = (pair, key, landed, payload)
    accepted, rejected = [], {}
    for pair, key, landed, payload in current.values():
        if pair not in watchlist:
            continue
        symbol, price, volume, event_time, reason = expected_tick(payload)
        if reason is None:
            asset = symbol.replace("USDT", "").upper()
            if asset not in assets:
                reason = "unknown_symbol"
            else:
                accepted.append((asset, price, volume, event_time))
        if reason is not None:
            rejected[key] = reason
    return sorted(accepted, key=repr), rejected


def test_load_job_matches_python_and_reruns_add_nothing(spark):
    later = T0 + dt.timedelta(days=2)
    log = [
        ("BTCUSDT", "BTCUSDT/2026/01/10/1200.json", T0, ticker(last="1.00000000")),
        # The same key copied again later with a new payload: only the later one is stored.
        ("BTCUSDT", "BTCUSDT/2026/01/10/1200.json", later, ticker(last="2.00000000")),
        # An exact repeat of one log row is one write.
        ("ETHUSDT", "ETHUSDT/2026/01/10/1201.json", T0, ticker(symbol="ETHUSDT", last="3.5")),
        ("ETHUSDT", "ETHUSDT/2026/01/10/1201.json", T0, ticker(symbol="ETHUSDT", last="3.5")),
        # The payload's symbol wins over the key's pair.
        ("SOLUSDT", "SOLUSDT/2026/01/10/1202.json", T0, ticker(symbol="ADAUSDT", last="0.5")),
        ("DOTUSDT", "DOTUSDT/2026/01/10/1203.json", T0, ticker(symbol="FOOUSDT")),
        ("XRPUSDT", "XRPUSDT/2026/01/10/1204.json", T0, ticker(symbol="XRPUSDT")[:-3]),
        ("DOGEUSDT", "DOGEUSDT/2026/01/10/1205.json", T0, ticker(symbol="DOGEUSDT", volume="abc")),
        ("BNBUSDT", "BNBUSDT/2026/01/10/1206.json", T0, ticker(symbol="bnbusdt", last="600")),
        ("LTCUSDT", "LTCUSDT/2026/01/10/1207.json", T0, ticker(symbol="LTCUSDT")),
        ("btcusdt", "btcusdt/2026/01/10/1208.json", T0, ticker()),
    ]
    objects = spark.createDataFrame(log, "pair STRING, object_key STRING, landed_at TIMESTAMP, payload STRING")
    lake = S.Lake(tempfile.mkdtemp(prefix="tickflow-lake-"))
    S.write_bronze(spark, lake.bronze, objects)
    fixed = F.lit(dt.datetime(2026, 1, 12, 0, 0)).cast("timestamp_ntz")
    silver = jobs.load_bronze(spark, lake, loaded_at=fixed)
    want_ok, want_rej = _brute_load(log)
    got = sorted(((r["symbol"], r["price"], r["volume"], r["event_time"]) for r in silver.collect()), key=repr)
    assert got == want_ok
    ids = [r["id"] for r in silver.select("id").collect()]
    assert len(ids) == len(set(ids))
    rejected = {r["object_key"]: r["reason"] for r in S.read_quarantine(spark, lake.quarantine).collect()}
    assert rejected == want_rej
    again = jobs.load_bronze(spark, lake, loaded_at=fixed)
    assert again.count() == len(want_ok)
    assert S.read_quarantine(spark, lake.quarantine).count() == len(want_rej)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_json_encode_round_trips(spark, folder):
    ticks = spark.read.parquet(os.path.join(data_dir(folder), "ticks.parquet"))
    schema = "id BIGINT, symbol STRING, price DECIMAL(18,8), volume DECIMAL(18,8), event_time BIGINT, loaded_at TIMESTAMP_NTZ"
    back = ingest.json_encode(ticks).select(F.from_json("json", schema).alias("t")).select("t.*")
    assert back.exceptAll(ticks.select(*back.columns)).count() == 0
    assert ticks.select(*back.columns).exceptAll(back).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_load_and_rejects_over_the_landing_log_match_python(spark, folder):
    from tickflow.plans import queries as Q

    d = data_dir(folder)
    log = [
        (r["pair"], r["object_key"], r["landed_at"], r["payload"])
        for r in spark.read.parquet(os.path.join(d, "landed_objects.parquet")).collect()
    ]
    want_ok, want_rej = _brute_load(log)
    loaded = Q.load_bronze_to_silver(spark, d)
    got = sorted(((r["symbol"], r["price"], r["volume"], r["event_time"]) for r in loaded.collect()), key=repr)
    assert got == want_ok
    rejected = {r["object_key"]: r["reason"] for r in Q.ingest_rejects(spark, d).collect()}
    assert rejected == want_rej


def test_quarantine_report_counts_like_python(spark):
    from collections import Counter

    from tickflow.operators import quality

    # Made-up quarantine rows: repeated rows, a NULL pair and two days per pair.
    d1, d2 = dt.datetime(2026, 1, 10, 23, 59, 59), dt.datetime(2026, 1, 11, 0, 0, 1)
    rows = [
        ("a", "BTCUSDT", d1, "{", "bad_json", "s1"),
        ("a", "BTCUSDT", d1, "{", "bad_json", "s1"),
        ("b", "BTCUSDT", d2, "{}", "bad_json", "s2"),
        ("c", "BTCUSDT", d2, "{}", "unknown_symbol", "s3"),
        ("d", None, d1, "{}", "unknown_symbol", "s4"),
    ]
    q = spark.createDataFrame(rows, S.QUARANTINE_SCHEMA)
    got = {(r["pair"], r["reason"], r["landed_date"]): r["objects"] for r in quality.quarantine_report(q).collect()}
    want = Counter((p, reason, at.date()) for _, p, at, _, reason, _ in rows)
    assert got == dict(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quarantine_report_over_the_landing_log_matches_python(spark, folder):
    from collections import Counter

    from tickflow.plans import queries as Q

    d = data_dir(folder)
    log = [
        (r["pair"], r["object_key"], r["landed_at"], r["payload"])
        for r in spark.read.parquet(os.path.join(d, "landed_objects.parquet")).collect()
    ]
    _, want_rej = _brute_load(log)
    report = Q.quarantine_report(spark, d).collect()
    per_reason = Counter()
    for r in report:
        per_reason[r["reason"]] += r["objects"]
    assert dict(per_reason) == dict(Counter(want_rej.values()))


def test_quarantine_report_of_a_load_with_bad_objects_matches_python(spark):
    from collections import Counter

    from tickflow.operators import quality

    d = data_dir("odd")
    log = [
        (r["pair"], r["object_key"], r["landed_at"], r["payload"])
        for r in spark.read.parquet(os.path.join(d, "landed_objects.parquet")).collect()
    ]
    # Made-up broken objects landed beside the real log: cut-off JSON, a bad number, an unlisted asset.
    log += [
        ("BTCUSDT", "BTCUSDT/2026/01/10/0001.json", T0, ticker()[:-5]),
        ("ETHUSDT", "ETHUSDT/2026/01/11/0002.json", T0 + dt.timedelta(days=1), ticker(symbol="ETHUSDT", last="x")),
        ("SOLUSDT", "SOLUSDT/2026/01/11/0003.json", T0 + dt.timedelta(days=1), ticker(symbol="FOOUSDT")),
    ]
    objects = spark.createDataFrame(log, "pair STRING, object_key STRING, landed_at TIMESTAMP, payload STRING")
    lake = S.Lake(tempfile.mkdtemp(prefix="tickflow-lake-"))
    S.write_bronze(spark, lake.bronze, objects)
    jobs.load_bronze(spark, lake)
    report = quality.quarantine_report(S.read_quarantine(spark, lake.quarantine)).collect()
    _, want_rej = _brute_load(log)
    assert want_rej
    got = Counter()
    for r in report:
        got[r["reason"]] += r["objects"]
    assert dict(got) == dict(Counter(want_rej.values()))


def test_event_seconds_of_any_integer(spark):
    """Times far outside the calendar, such as nanoseconds taken for milliseconds, give NULL and no error."""
    from tickflow.functions.time import epoch_ms_date, epoch_to_second

    times = [1770940800999, -1500, 1770940800000000000, -(2**63), None]
    rows = spark.createDataFrame([(t,) for t in times], "t long")
    got = rows.select(epoch_to_second("t").cast("long").alias("s"), epoch_ms_date("t").alias("d")).collect()
    assert [r.s for r in got] == [1770940800, -1, None, None, None]
    assert [r.d is None for r in got] == [False, False, True, True, True]
