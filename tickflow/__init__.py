"""tickflow: price-tick analytics on Spark.

Raw exchange ticker replies are landed as JSON objects (bronze), validated and
typed into one partitioned tick table (silver), collapsed to one price per
symbol and second, and extended with a ten-row moving average and a
tick-to-tick difference (gold). Around that sit price-jump alerts, data-quality
checks, serving queries, maintenance jobs and Structured Streaming variants of
the load, collapse, trend and alert steps.

Every transformation is a plain ``DataFrame -> DataFrame`` function; I/O lives
in :mod:`tickflow.sources`, whole jobs in :mod:`tickflow.plans` and streams in
:mod:`tickflow.streaming`.
"""

__all__ = ["config"]
