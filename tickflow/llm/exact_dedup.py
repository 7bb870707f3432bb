"""Exact deduplication that keeps very large groups of copies out of the shuffle.

Texts are compared by the SHA-256 of their form with A-Z lower-cased. A
Misra-Gries pass finds the digests that may hold a large share of all rows. Their
true counts and greatest ids are then verified by a plain aggregation, which gives
a table of at most ``1 / SUPPORT`` rows. That table is broadcast, so the copies in
large groups are settled where they lie. All other digests are shuffled; none of
their groups holds more than the share ``SUPPORT`` of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.columns import lower_ascii
from tickflow.sources.tables import checkpoint_dir, read_table

#: Share of all rows above which a digest is certain to be treated as frequent.
SUPPORT = 0.001


def _with_digest(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.withColumn("text_sha256", F.sha2(lower_ascii(F.col(text_col)), 256))


def _frequent(digests: DataFrame, id_col: str) -> DataFrame:
    """Digest, greatest id and row count of each frequent digest: at most 1 / SUPPORT rows."""
    found = digests.freqItems(["text_sha256"], SUPPORT).first()[0] or []
    return (
        digests.where(F.col("text_sha256").isin(list(found)))
        .groupBy("text_sha256")
        .agg(F.max(id_col).alias("keep_id"), F.count("*").alias("group_size"))
    )


def mark_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the greatest id stays. NULL texts equal empty ones.
    Rows without an id rank last. If rows repeat the greatest id, one of them stays.
    An empty table gives no rows; other columns of the input are not read.
    """
    checkpoint_dir(docs.sparkSession)
    slim = _with_digest(docs, text_col).select(id_col, "text_sha256").checkpoint()
    frequent = F.broadcast(_frequent(slim, id_col))
    columns = [id_col, "keep_id", "group_size", "kept", "text_sha256"]

    group = Window.partitionBy("text_sha256")
    by_id = group.orderBy(F.col(id_col).desc_nulls_last())
    rest = (
        slim.join(frequent, "text_sha256", "left_anti")
        .withColumn("keep_id", F.max(id_col).over(group))
        .withColumn("group_size", F.count("*").over(group))
        .withColumn("kept", F.row_number().over(by_id) == 1)
    )
    large = slim.join(frequent, "text_sha256").withColumn("best", F.col(id_col).eqNullSafe(F.col("keep_id")))
    removed = large.where(~F.col("best")).withColumn("kept", F.lit(False))
    best = large.where("best").withColumn("kept", F.row_number().over(by_id) == 1)
    return rest.select(columns).unionByName(removed.select(columns)).unionByName(best.select(columns))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that :func:`mark_exact_duplicates` keeps, with all columns of the input.

    Copies in large groups are removed before the shuffle; the others are ranked
    within their digest, so that no task gathers a group in memory.
    """
    names = docs.columns
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"))
    rows = rows.select("row", F.col(f"row.`{id_col}`").alias("id"), F.col(f"row.`{text_col}`").alias("text"))
    rows = _with_digest(rows, "text").drop("text")
    checkpoint_dir(docs.sparkSession)
    frequent = _frequent(rows.select("id", "text_sha256").checkpoint(), "id")
    best = F.broadcast(frequent.select("text_sha256", "keep_id", F.lit(True).alias("large")))
    left = rows.join(best, "text_sha256", "left").where(
        F.col("large").isNull() | F.col("id").eqNullSafe(F.col("keep_id"))
    )
    by_id = Window.partitionBy("text_sha256").orderBy(F.col("id").desc_nulls_last())
    return left.withColumn("rank", F.row_number().over(by_id)).where("rank = 1").select("row.*")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id that stays for its text and the size of its group of copies."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))
