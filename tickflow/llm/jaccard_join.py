"""Groups of near-duplicate texts by an exact join in the metric space of their shingle sets.

Two sets are linked if their Jaccard distance is at most a quarter, which is the same as
``7 * difference <= size + size`` for the number of shingles that only one of them has.
That difference is a metric as well. Equal sets are one point of the space.

1. *Regions.* Shingles are ranked in random orders, and each point belongs to the
   region of its first shingles in ``ROWS`` orders. This is repeated ``BANDS`` times with
   new orders; linked points then share no region with a probability below 1e-9.
   Points that share no region, or have too many shingles of their own, have no links.
2. *Pivots.* The distances from every region's pivot to its other points are measured.
3. *Windows.* By the triangle inequality, two points are as far apart as their distances
   to the pivot differ. Shingles that no other point has make the bound sharper. Only
   points within reach that aren't connected yet are joined again, with new pivots taken from
   the region's smallest parts, until all its points are connected or told apart.

A region's points never meet in one task: all steps are joins and aggregations of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.batches import use_small_batches
from tickflow.llm.columns import row_key
from tickflow.llm.components import connected_components
from tickflow.llm.shingles import scramble, shingle_set
from tickflow.sources.tables import checkpoint_dir, read_table

#: Links have at least this share of common shingles, in percent.
SIMILARITY = 75
ROWS, BANDS = 3, 38
#: New pivots of a region in its second pass; each later pass takes four times as many.
PIVOTS = 512
#: Shingles of a text taken at once when it is dealt to regions.
BLOCK = 4096


@lru_cache(maxsize=1)
def _orders() -> np.ndarray:
    return np.random.default_rng(20).integers(1, 1 << 63, (ROWS * BANDS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _regions(shingles: np.ndarray) -> np.ndarray:
    """One region of a non-empty set for each band."""
    first = np.full(ROWS * BANDS, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), BLOCK):
        first = np.minimum(first, (shingles[start : start + BLOCK] * _orders()).min(axis=1))
    first, region = first.reshape(BANDS, ROWS), np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        region = scramble(region ^ first[:, i])
    return region.view(np.int64)


def _point(shingles: np.ndarray) -> int:
    """A 64-bit name of the set."""
    mixed = scramble(np.append(shingles, np.uint64(len(shingles))))
    return int(scramble(np.array([mixed.sum(dtype=np.uint64) ^ np.bitwise_xor.reduce(mixed)])).view(np.int64)[0])


def _points(texts: DataFrame) -> DataFrame:
    """Per row (key, id, text): ``point`` (NULL for a text without words), ``n_shingles`` and its ``regions``."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            sets = map(shingle_set, batch.column(2).to_pylist())
            found = [(_point(s), len(s), _regions(s)) if len(s) else (None, 0, None) for s in sets]
            points, sizes, regions = zip(*found, strict=True)
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()))
            columns = [pa.array(x, kind) for x, kind in zip((points, sizes, regions), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], *columns], names=["key", "id", "point", "n_shingles", "regions"]
            )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(batches, f"key long, id {kind}, point long, n_shingles long, regions array<long>")


def _packed(shingles: np.ndarray) -> bytes:
    """The low 48 bits of each hash, which are enough to compare two sets."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpacked(shingles: bytes) -> np.ndarray:
    out = np.zeros((len(shingles) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(shingles, np.uint8).reshape(-1, 6)
    return out.view("<i8").ravel()


def _shingle_sets(texts: DataFrame) -> DataFrame:
    """``point`` and its set as bytes, per row (point, text)."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            sets = [_packed(shingle_set(t)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["point", "shingles"])

    return texts.mapInArrow(batches, "point long, shingles binary")


def _own_shingles(sets: DataFrame) -> DataFrame:
    """``point``, ``size`` and ``own``, the number of its shingles that no other point has."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for point, shingles in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                values = _unpacked(shingles)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(values), point)), pa.array(values)], names=["point", "shingle"]
                )

    rows = sets.mapInArrow(batches, "point long, shingle long")
    owners = rows.groupBy("shingle").agg(F.min("point").alias("point"), F.max("point").alias("last"))
    own = owners.where("point = last").groupBy("point").agg(F.count("*").alias("own"))
    size = (F.octet_length("shingles") / 6).cast("long").alias("size")
    return sets.select("point", size).join(own, "point", "left").select("point", "size", F.coalesce("own", F.lit(0)).alias("own"))


def _differences(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with ``difference``, the shingles of only one, and whether they are ``linked``."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            differences, linked = [], []
            for left, right in zip(*batch.columns[2:], strict=True):
                left, right = _unpacked(left.as_buffer()), _unpacked(right.as_buffer())
                common = len(np.intersect1d(left, right, assume_unique=True))
                total = len(left) + len(right)
                differences.append(total - 2 * common)
                linked.append(100 * common >= SIMILARITY * (total - common))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(differences, pa.int64()), pa.array(linked, pa.bool_())],
                names=["a", "b", "difference", "linked"],
            )

    rows = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    return rows.select("a", "b", "left", "right").mapInArrow(batches, "a long, b long, difference long, linked boolean")


def _open_regions(members: DataFrame) -> DataFrame:
    """The rows of regions whose members are not all connected yet."""
    parts = members.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return members.join(parts.where("low < high").select("region"), "region", "left_semi")


def _candidates(points: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The points that may have links, as rows (point, regions, size, own), and their sets."""
    unique = points.where("point IS NOT NULL").groupBy("point").agg(F.min(F.struct("key", "regions")).alias("row"))
    unique = unique.select("point", "row.*").checkpoint()
    region = Window.partitionBy("region")
    placed = unique.select("point", F.explode("regions").alias("region"))
    shared = placed.withColumn("low", F.min("point").over(region)).withColumn("high", F.max("point").over(region))
    chosen = unique.join(shared.where("low < high").select("point").distinct(), "point")
    rows = texts.join(chosen.select("point", "key"), "key").dropDuplicates(["key"]).select("point", "text")
    sets = _shingle_sets(rows).checkpoint()
    candidates = chosen.join(_own_shingles(sets), "point").where(100 * (F.col("size") - F.col("own")) >= SIMILARITY * F.col("size"))
    return candidates.select("point", "regions", "size", "own").checkpoint(), sets


def _link(points: DataFrame, texts: DataFrame) -> DataFrame:
    """``node``, a point with links, and ``component``, the smallest point that they reach."""
    candidates, sets = _candidates(points, texts)
    members = candidates.withColumn("region", F.explode("regions"))
    central = F.min(F.struct("own", "point"))["point"].alias("pivot")
    pivots = members.groupBy("region").agg(central, F.min("point").alias("low"), F.max("point").alias("high"))
    members = members.join(pivots.where("low < high").select("region", "pivot"), "region").where("point <> pivot")
    found = _differences(members.select(F.col("point").alias("a"), F.col("pivot").alias("b")).distinct(), sets).checkpoint()
    components = connected_components(found.where("linked").select("a", "b"))
    members = (
        members.join(found.select(F.col("a").alias("point"), F.col("b").alias("pivot"), "difference"), ["point", "pivot"])
        .join(components.toDF("point", "component"), "point", "left")
        .select("region", "point", "difference", F.coalesce("component", "point").alias("component"))
    )
    members = _open_regions(members).checkpoint()
    count = PIVOTS
    while not members.isEmpty():
        part = Window.partitionBy("region", "component")
        smallest = Window.partitionBy("region").orderBy("part", "component", "point")
        members = members.withColumn("part", F.count("*").over(part)).withColumn("rank", F.row_number().over(smallest))
        new = _differences(_within_reach(members, candidates, count), sets).where("linked").select("a", "b").checkpoint()

        names = members.select("point", "component").distinct()
        between = new.join(names.toDF("a", "from"), "a").join(names.toDF("b", "to"), "b")
        merged = connected_components(between.select(F.col("from").alias("a"), F.col("to").alias("b")))
        merged = merged.toDF("component", "merged").checkpoint()
        members = _renamed(members.where(F.col("rank") > count).drop("part", "rank"), merged)
        every = candidates.select(F.col("point").alias("node")).join(components, "node", "left")
        components = _renamed(every.withColumn("component", F.coalesce("component", "node")), merged)
        members = _open_regions(members).checkpoint()
        count *= 4
    return components


def _renamed(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """The rows with the component that theirs has been merged with, if any."""
    joined = rows.join(merged, "component", "left")
    return joined.withColumn("component", F.coalesce("merged", "component")).drop("merged").select(rows.columns)


def _within_reach(members: DataFrame, candidates: DataFrame, count: int) -> DataFrame:
    """Pairs (a, b) of a region's first ``count`` members with all others that they may be linked with.

    Both differ from the region's first pivot. Differences that no other point shares
    add up, the rest may cancel out. A pair is taken in the first region that both share,
    for which 31 bits of each region's name do.
    """
    short = F.transform("regions", lambda r: r.bitwiseAND(0x7FFFFFFF).cast("int")).alias("regions")
    rows = members.select("region", "point", "component", "difference", "rank")
    rows = rows.join(candidates.select("point", "size", "own", short), "point")
    x, y = rows.alias("x"), rows.where(F.col("rank") <= count).alias("y")
    cancelled = F.least(F.expr("x.difference - x.own"), F.expr("y.difference - y.own"))
    least = F.expr("x.difference + y.difference") - 2 * cancelled
    reach = (100 - SIMILARITY) * F.expr("x.size + y.size") >= (100 + SIMILARITY) * least
    apart = F.expr("x.region = y.region AND x.component <> y.component AND x.rank > y.rank")
    once = F.expr("element_at(array_intersect(x.regions, y.regions), 1) = cast(x.region & 2147483647 AS INT)")
    return x.join(y, apart & reach & once).select(F.expr("x.point").alias("a"), F.expr("y.point").alias("b"))


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its :func:`row_key` as ``key``, the id, ``n_shingles``, ``component`` and ``component_id``.

    ``component`` is a hash that names the group, NULL for texts without words. The component's id is the smallest one that links reach, the row's own included. Texts
    that are NULL, empty or without words have no shingles and no links.
    """
    checkpoint_dir(docs.sparkSession)
    use_small_batches(docs.sparkSession)
    texts = docs.select(row_key(id_col, text_col).alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    points = _points(texts).checkpoint()
    rows = points.join(_link(points, texts).toDF("point", "component"), "point", "left").select(
        "key", "id", "n_shingles", F.coalesce("component", "point").alias("component")
    )
    least = rows.groupBy("component").agg(F.min("id").alias("component_id"))
    return rows.join(least, "component", "left").select(
        "key", F.col("id").alias(id_col), "n_shingles", "component", F.coalesce("component_id", "id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group, that with the smallest id, with all columns of the input.

    Rows without words all stay, and so do rows equal to the one that stays in both id and text.
    """
    groups = group_near_duplicates(docs, id_col, text_col)
    rank = F.struct(F.col(id_col).isNull(), F.col(id_col), F.col("key"))
    first = groups.where("n_shingles > 0").groupBy("component").agg(F.min(rank)["key"].alias("key")).select("key")
    first = first.unionByName(groups.where("n_shingles = 0").select("key").distinct()).toDF("_kept_key")
    key = row_key(id_col, text_col)
    return docs.join(first, key == first["_kept_key"], "left_semi")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and the smallest id of its near duplicates."""
    return group_near_duplicates(read_table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")
