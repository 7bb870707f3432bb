"""Removal of lines that many sites share, such as notices, menus and licence texts.

A HyperLogLog sketch per line estimates on how many distinct sites the line stands.
Sketches merge by aggregation, so a line found on every site needs no gathering of
its rows. Estimates close to the threshold are replaced by exact distinct counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.columns import lower_ascii, row_key
from tickflow.sources.tables import read_table

#: Lines on at least this many distinct sites are boilerplate.
MIN_SITES = 10
#: Log2 of the sketch's registers, its relative standard error, and the errors allowed for.
LG_REGISTERS = 8
STANDARD_ERROR = 1.04 / 2 ** (LG_REGISTERS / 2)
ERRORS = 4


def line_hash(line: Column) -> Column:
    """64-bit hash of a line without outer blanks and with A-Z lower-cased; NULL for a blank line."""
    line = F.btrim(lower_ascii(line), F.lit(" \t\r\x0b\x0c"))
    return F.when(line != "", F.xxhash64(line))


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``line`` of the rows (line, site) that stand on at least ``min_sites`` distinct sites.

    NULL sites don't count.
    """
    margin = ERRORS * STANDARD_ERROR * min_sites + 1
    spread = (
        lines.where("site IS NOT NULL")
        .groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", LG_REGISTERS)).alias("sites"))
        .where(F.col("sites") >= min_sites - margin)
    )
    clear = spread.where(F.col("sites") > min_sites + margin).select("line")
    near = (
        lines.join(spread.where(F.col("sites") <= min_sites + margin), "line", "left_semi")
        .groupBy("line", "site")
        .agg(F.lit(1).alias("one"))
        .groupBy("line")
        .agg(F.count("site").alias("sites"))
        .where(F.col("sites") >= min_sites)
        .select("line")
    )
    return clear.unionByName(near)


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    min_sites: int = MIN_SITES,
) -> DataFrame:
    """The rows with boilerplate lines cut from the text, and ``removed_lines``, their number.

    The other lines keep their spelling and order. Blank lines stay. A NULL text
    stays NULL with no line removed. Repeated rows all stay and are cut alike; an empty table gives no rows.
    A column of the input named removed_lines gives way to the new one.
    """
    key = row_key(id_col, text_col)
    hashes = F.array_distinct(F.transform(F.split(F.col(text_col), "\n"), line_hash))
    lines = docs.select(key.alias("key"), F.col(site_col).alias("site"), F.explode(hashes).alias("line"))
    lines = lines.where("line IS NOT NULL")
    found = (
        lines.select("key", "line")
        .join(widespread_lines(lines.select("line", "site"), min_sites), "line")
        .groupBy("key")
        .agg(F.collect_set("line").alias("shared"))
    )
    names = [c for c in docs.columns if c != "removed_lines"]
    rows = docs.select(key.alias("key"), F.struct(*[F.col(f"`{c}`") for c in names]).alias("row")).join(found, "key", "left")
    text = F.col("row")[text_col]
    shared = F.coalesce("shared", F.array().cast("array<bigint>"))
    all_lines = F.split(text, "\n")
    kept = F.filter(all_lines, lambda x: ~F.coalesce(F.array_contains(shared, line_hash(x)), F.lit(False)))
    cut = F.when(F.col("shared").isNull(), text).otherwise(F.array_join(kept, "\n"))
    count = F.when(F.col("shared").isNull(), 0).otherwise(F.size(all_lines) - F.size(kept))
    return rows.select(*[(cut if c == text_col else F.col("row")[c]).alias(c) for c in names], count.alias("removed_lines"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    docs = read_table(spark, data_dir, "documents")
    return remove_boilerplate(docs).select("doc_id", "text", "removed_lines")
