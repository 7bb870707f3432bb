"""Input tables: one Parquet file or folder per table under a data folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

TICK_COLUMNS = ["id", "symbol", "price", "volume", "event_time", "loaded_at"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame; filters and projections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def use_utc(spark: SparkSession) -> None:
    """All times in this package are UTC instants; date and minute parts are taken in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session without that setting gets a new temporary folder of
    its own; on a cluster a missing setting raises, as executor-local folders
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d and sc.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="tickflow-checkpoints-")
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return sc.getCheckpointDir() or d


def run_folder(spark: SparkSession, kind: str) -> str:
    """A new folder under the checkpoint directory for one run's stream state."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{kind}-{uuid.uuid4().hex[:12]}"
