"""Plan shape of the main queries and the bucketed trend window against one plain window per symbol."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import random
import tempfile
from decimal import Decimal

import pytest

from tickflow.operators import trends
from tickflow.plans import queries as Q
from tickflow.sources import storage as S

from support import data_dir


def plan(df, mode: str = "simple") -> str:
    """The physical plan as ``explain`` prints it; after an action it is the final adaptive plan."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("name", ["all_prices", "trends_full", "quality_report", "trends_incremental"])
def test_batch_plans_stay_in_the_jvm(spark, name):
    df = getattr(Q, name)(spark, data_dir("sf0.001"))
    df.collect()
    text = plan(df)
    assert "isFinalPlan=true" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "*(" in text  # whole-stage code generation


def test_per_second_collapse_is_partial_before_the_shuffle(spark):
    text = plan(Q.all_prices(spark, data_dir("sf0.001")))
    assert "partial_max" in text
    # The tree is printed top-down, so the partial step sits below the exchange.
    assert text.index("partial_max") > text.index("Exchange hashpartitioning")
    text = plan(Q.all_prices(spark, data_dir("sf0.001")), "formatted")
    assert "ReadSchema: struct<symbol:string,price:decimal(18,8),event_time:bigint>" in text


def test_one_symbol_scan_reads_only_its_partitions(spark):
    lake = S.Lake(tempfile.mkdtemp(prefix="tickflow-lake-"))
    ticks = spark.read.parquet(f"{data_dir('sf0.001')}/ticks.parquet")
    S.append_silver(ticks, lake.silver)
    scan = S.scan_symbol(spark, lake.silver, "BTC")
    text = plan(scan, "formatted")
    assert "PartitionFilters: [isnotnull(symbol" in text and "(symbol#" in text and "= BTC)" in text
    assert scan.count() == ticks.where("symbol = 'BTC'").count()


def _series(spark, seed: int):
    """Made-up per-second prices: one symbol holding most rows, NULL prices, a NULL-time row, gaps."""
    rnd = random.Random(seed)
    t0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    rows = []
    for sym, n in (("BTC", 400), ("ETH", 30), ("SOL", 3), ("X", 1)):
        t = t0
        for _ in range(n):
            t += dt.timedelta(seconds=rnd.choice([1, 2, 5, 700, 4000]))
            price = None if rnd.random() < 0.1 else Decimal(rnd.randint(1, 10**9)) / Decimal(10**4)
            rows.append((sym, price, t))
        rows.append((sym, Decimal("1.5"), None))
    return spark.createDataFrame(rows, "symbol STRING, price DECIMAL(18,8), event_time TIMESTAMP")


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("bucket_seconds", [1, 3600, 24 * 3600, 7 * 24 * 3600])
def test_bucketed_window_equals_plain_window(spark, seed, bucket_seconds):
    series = _series(spark, seed)
    split = trends.with_trends(series, bucket_seconds=bucket_seconds)
    whole = trends.with_trends(series, bucketed=False)
    assert split.count() == whole.count() == series.count()
    assert split.exceptAll(whole).count() == 0 and whole.exceptAll(split).count() == 0
