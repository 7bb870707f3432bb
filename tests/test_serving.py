"""Serving reads over stored tables that are missing, and the as-of read against a plain-Python pick."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tickflow.operators import serving
from tickflow.sources import storage as S


def test_alerts_scan_of_a_table_never_written_is_empty(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tickflow-alerts-"), "alerts")
    out = serving.alerts_newest_first(S.read_alerts(spark, path))
    assert out.count() == 0
    assert out.columns == [*S.ALERT_SCHEMA.fieldNames(), "position"]


def test_gold_asof_picks_the_newest_row_at_or_before_the_instant(spark):
    t = [dt.datetime(2026, 1, 1, 0, 0, s) for s in range(4)]
    # Made-up gold rows: a NULL time, a NULL symbol, and a symbol with nothing before the instant.
    rows = [
        ("BTC", 1.0, t[0], 1.0, None),
        ("BTC", 2.0, t[2], 1.5, 1.0),
        ("BTC", 3.0, t[3], 2.0, 1.0),
        ("BTC", 9.0, None, None, None),
        ("ETH", 5.0, t[3], 5.0, None),
        (None, 7.0, t[1], 7.0, None),
    ]
    gold = spark.createDataFrame(
        rows, "symbol STRING, price DOUBLE, event_time TIMESTAMP, moving_avg_10 DOUBLE, price_diff DOUBLE"
    )
    at = t[2]
    got = {r["symbol"]: tuple(r) for r in serving.gold_asof(gold, F.lit(at)).collect()}
    want = {}
    for r in rows:
        if r[2] is not None and r[2] <= at and (r[0] not in want or r[2] > want[r[0]][2]):
            want[r[0]] = r
    assert got == want
