"""What a micro-batch of the alert stream keeps and compares."""

from datetime import datetime, timedelta
from decimal import Decimal

from tickflow.streaming.jobs import STATE_SCHEMA
from tickflow.streaming.state import cycle_ends, last_rows, new_alerts

SECONDS = "symbol STRING, cycle LONG, event_time TIMESTAMP, price DECIMAL(18,8)"


def _at(second):
    return datetime(2026, 1, 5) + timedelta(seconds=second)


def _seconds(spark, rows):
    return spark.createDataFrame([(s, c, _at(t), None if p is None else Decimal(p)) for s, c, t, p in rows], SECONDS)


def _ends(rows):
    return {(r.symbol, r.cycle, (r.event_time - _at(0)).seconds, r.joins) for r in rows.collect()}


def test_baselines_need_only_the_last_rows_of_each_cycle(spark):
    state = spark.createDataFrame([("A", _at(1), Decimal(10)), ("A", _at(2), Decimal(20))], STATE_SCHEMA)
    rows = [("A", 0, t, 100 + t) for t in range(3, 60)] + [("A", 1, 30, 900), ("A", 2, 60, 200), (None, 2, 5, 1), (None, 3, 6, 9)]
    ends = cycle_ends(_seconds(spark, rows), state, 2)
    assert _ends(ends) == {
        ("A", -1, 1, True), ("A", -1, 2, True), ("A", 0, 58, True), ("A", 0, 59, True),
        ("A", 1, 30, False), ("A", 2, 60, True), (None, 2, 5, True), (None, 3, 6, True),
    }
    kept = last_rows(ends.where("joins"), 2).collect()
    assert {(r.symbol, r.event_time) for r in kept} == {("A", _at(59)), ("A", _at(60)), (None, _at(5)), (None, _at(6))}


def test_each_cycle_is_compared_with_the_series_before_it(spark):
    state = spark.createDataFrame([("A", _at(1), Decimal(10)), ("A", _at(2), Decimal(20))], STATE_SCHEMA)
    seconds = _seconds(spark, [
        ("A", 0, 3, 11), ("A", 0, 4, 10),  # baseline 10
        ("A", 1, 2, 50),  # late: compared with 11, but not part of the series
        ("A", 2, 5, None), ("A", 2, 6, 12),  # baseline 11 still
        ("A", 3, 7, 99),  # the second-newest price is NULL: no baseline
        ("B", 0, 1, 1), ("B", 1, 2, 5), ("B", 2, 3, 6),  # one row is no baseline yet
        (None, 0, 1, 1), (None, 0, 2, 1), (None, 1, 3, 2),
    ])
    found = new_alerts(seconds, cycle_ends(seconds, state, 2), 5.0, 1).collect()
    assert {(r.symbol, r.cycle, r.price, r.previous_price) for r in found} == {
        ("A", 0, 11.0, 10.0), ("A", 1, 50.0, 11.0), ("A", 2, 12.0, 11.0), ("B", 2, 6.0, 1.0), (None, 1, 2.0, 1.0),
    }
