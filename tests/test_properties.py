"""Properties of the series and the gold upsert on the odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tickflow.operators import prices, trends
from tickflow.sources import storage as S

from support import data_dir


def _ticks(spark):
    return spark.read.parquet(f"{data_dir('odd')}/ticks.parquet")


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_series_ignores_repeated_and_reordered_input(spark):
    ticks = _ticks(spark)
    once = prices.all_prices(ticks)
    twice = prices.all_prices(ticks.unionByName(ticks).repartition(7, "id").sortWithinPartitions(F.rand(3)))
    assert _same(once, twice)


def test_stored_upsert_is_idempotent_and_keeps_other_rows(spark):
    gold = trends.trends(prices.all_prices(_ticks(spark)))
    cut = F.expr("TIMESTAMP'2026-02-10 00:00:00+00:00'")
    batch = gold.where(F.col("event_time") >= cut).withColumn("price", F.col("price") + F.lit(1))
    path = f"{tempfile.mkdtemp(prefix='tickflow-gold-')}/gold"
    spark_ = gold.sparkSession
    S.overwrite_gold(gold, path)
    S.upsert_gold(spark_, path, batch)
    first = S.read_gold(spark_, path).drop("event_date").checkpoint()
    S.upsert_gold(spark_, path, batch)
    second = S.read_gold(spark_, path).drop("event_date")
    assert _same(first, second)
    kept = gold.where((F.col("event_time") < cut) | F.col("event_time").isNull())
    assert _same(second, kept.unionByName(batch))
