"""Benchmark decontamination by spaced-seed hashing.

A seed is a span of eight words of which a fixed mask ignores some, so two spans
that differ only in ignored words still share a seed. Benchmark items and documents
are hashed at each of their words, so any passage of ``SPAN`` shared words holds a
seed of both, wherever it stands. At each hit the two texts are laid over each
other and compared word by word, which tolerates substituted words.

Hits are few against the documents. They are written first, so that the planner knows their
size and need not shuffle the texts to join them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.columns import row_key, words
from tickflow.sources.tables import read_table, run_folder

#: Word positions that each mask compares; the others may differ.
MASKS = ((0, 1, 3, 4, 6, 7), (0, 2, 3, 5, 7), (0, 1, 2, 5, 6, 7))
SPAN = 8
#: A document is contaminated if this share of the words in a window of an item agrees.
WINDOW = 25
AGREEMENT = 0.8

def _exploded(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The keys, pos and seed of each mask at every span of the tokens; pos counts from 0. Short texts have none."""
    starts = F.when(F.size("tokens") >= SPAN, F.sequence(F.lit(0), F.size("tokens") - SPAN))
    spans = rows.select(*keys, "tokens", F.explode(starts).alias("pos"))
    masks = [
        F.xxhash64(F.lit(k), *[F.get("tokens", F.col("pos") + i) for i in mask]) for k, mask in enumerate(MASKS)
    ]
    return spans.select(*keys, "pos", F.explode(F.array(*masks)).alias("seed"))


def _agreement(doc: Column, item: Column, shift: Column) -> Column:
    """The most words in any ``WINDOW`` words of the item that the document has ``shift`` words further on."""
    same = F.transform(item, lambda word, i: F.when((i + shift >= 0) & (F.get(doc, i + shift) == word), 1).otherwise(0))
    before = F.concat(F.array_repeat(F.lit(0), WINDOW), same)  # what leaves the window at each word
    steps = F.zip_with(same, F.slice(before, F.lit(1), F.size(same)), lambda new, old: new - old)
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))
    last = F.aggregate(
        steps, start,
        lambda x, step: F.struct((x["now"] + step).alias("now"), F.greatest(x["most"], x["now"] + step).alias("most")),
    )
    return last["most"]


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``key`` (see :func:`row_key`) and ``item_ids`` of each document that holds benchmark text.

    An item counts if the two texts, laid over each other at a shared seed, agree in 80% of the words of
    any window of 25 of its words, or of the whole of a shorter item. Items and
    documents of fewer than eight words, empty and NULL texts never match. Repeated rows, in id and
    text, count as one, and empty tables give no rows.
    """
    folder = run_folder(docs.sparkSession, "decontamination")
    items = benchmark.select(
        "item_id", row_key("item_id", "text").alias("item"), words(F.col("text")).alias("tokens")
    ).distinct()
    seeds = _exploded(items, ["item"]).withColumnRenamed("pos", "item_pos")
    rows = docs.select(row_key(f"`{id_col}`", f"`{text_col}`").alias("key"), F.col(f"`{text_col}`").alias("text"))
    hits = (
        _exploded(rows.select("key", words(F.col("text")).alias("tokens")), ["key"])
        .join(seeds, "seed")
        .select("key", "item", (F.col("pos") - F.col("item_pos")).alias("shift"))
        .distinct()
    )
    width = F.least(F.size("item_tokens"), F.lit(WINDOW))
    found = (
        rows.join(_stored(hits, f"{folder}/hits"), "key")
        .join(items.withColumnRenamed("tokens", "item_tokens"), "item")
        .where(_agreement(words(F.col("text")), F.col("item_tokens"), F.col("shift")) >= AGREEMENT * width)
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return _stored(found, f"{folder}/found")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents without benchmark text, with all columns of the input, whatever their names."""
    found = find_contamination(docs, benchmark, id_col, text_col).select(F.col("key").alias("_found_key"))
    return docs.join(found, row_key(f"`{id_col}`", f"`{text_col}`") == found["_found_key"], "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document: whether it holds text of the benchmark, and of which items."""
    docs = read_table(spark, data_dir, "documents")
    found = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return docs.select("doc_id", row_key("doc_id", "text").alias("key")).join(found, "key", "left").select(
        "doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids"),
    )
