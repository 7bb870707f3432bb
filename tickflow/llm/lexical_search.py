"""Ranked lexical search by best-first splitting of document intervals.

The corpus is dealt into segments of documents. A segment holds, for each query term, a
posting list in document order with the impact of every posting, its share of a
document's score. A sparse table over each list gives the greatest impact in any range at once.

A search begins with the whole segment as one interval. The sum of its terms' greatest impacts
bounds the score of every document inside. The interval with the highest bound is split at the
document that has the greatest single impact: that document is scored, and the parts on its two
sides become intervals with bounds of their own. Intervals that cannot reach the best
documents found so far are never opened. Several intervals are split at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.columns import row_key
from tickflow.sources.tables import checkpoint_dir, read_table

TOP = 10
#: Queries searched in one pass over the corpus, documents in a segment, and intervals split at once.
QUERIES = 2000
SEGMENT = 8192
AT_ONCE = 256

#: Lower-cases A-Z and turns ASCII characters other than letters and digits into blanks.
TERMS = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The text's lower-cased runs of letters, digits and characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERMS).split()


def count_terms(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``id``, ``n`` terms, and the ``terms`` of the vocabulary in each row (id, text) with their ``counts``."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {term: i for i, term in enumerate(sent.value)}
        for batch in rows:
            sizes, found, counts = [], [], []
            for text in batch.column(1).to_pylist():
                words = terms(text)
                sizes.append(len(words))
                known = np.array([i for i in map(numbers.get, words) if i is not None], np.int32)
                values, n = np.unique(known, return_counts=True)
                found.append(values)
                counts.append(n.astype(np.int32))
            columns = [batch.column(0), pa.array(sizes, pa.int64())]
            columns += [pa.array(x, pa.list_(pa.int32())) for x in (found, counts)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "terms", "counts"])

    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(batches, f"id {kind}, n long, terms array<int>, counts array<int>")


class Segment:
    """Posting lists with their impacts and sparse tables, one list after the other."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int, n_terms: int):
        order = np.argsort(term, kind="stable")  # documents stay in order within a term
        self.doc, self.impact, self.n_docs = doc[order], impact[order], n_docs
        self.keys = term[order].astype(np.int64) * n_docs + self.doc
        lengths = np.bincount(term, minlength=n_terms)
        self.starts = np.append(0, np.cumsum(lengths))
        #: ``table[k][i]`` is the place of the greatest impact among the 2**k postings from i on.
        self.table = [np.arange(len(doc), dtype=np.int32)]
        for k in range(int(lengths.max(initial=1)).bit_length() - 1):
            left = self.table[-1]
            right = np.concatenate([left[1 << k :], left[len(left) - (1 << k) :]])
            self.table.append(np.where(self.impact[right] > self.impact[left], right, left))
        self.table = np.stack(self.table)

    def bounds(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bound of each interval, a row of posting ranges, and the posting with its greatest impact."""
        size = high - low
        level = np.frexp(np.maximum(size, 1))[1] - 1
        inside = np.minimum(low, self.table.shape[1] - 1)
        left, right = self.table[level, inside], self.table[level, np.maximum(high - (1 << level), 0)]
        place = np.where(self.impact[right] > self.impact[left], right, left)
        greatest = np.where(size > 0, self.impact[place], 0)
        return greatest.sum(axis=1), place[np.arange(len(place)), greatest.argmax(axis=1)]

    def search(self, query: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the ``TOP`` best for the terms of the query that score ``least`` or more."""
        query = query[self.starts[query + 1] > self.starts[query]]
        docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(query):
            return docs, scores
        low, high = self.starts[query][None], self.starts[query + 1][None]
        bound, place = self.bounds(low, high)
        while len(bound):
            best = np.argpartition(-bound, AT_ONCE)[:AT_ONCE] if len(bound) > AT_ONCE else np.arange(len(bound))
            doc = self.doc[place[best]].astype(np.int64)
            key = query * self.n_docs + doc[:, None]
            at = np.searchsorted(self.keys, key)
            hit = self.keys[np.minimum(at, len(self.keys) - 1)] == key
            docs = np.append(docs, doc)
            scores = np.append(scores, np.where(hit, self.impact[np.minimum(at, len(self.keys) - 1)], 0).sum(axis=1))
            top = np.lexsort([docs, -scores])[:TOP]
            docs, scores = docs[top], scores[top]
            if len(scores) == TOP:
                least = max(least, int(scores[-1]))
            new_low, new_high = np.concatenate([low[best], at + hit]), np.concatenate([at, high[best]])
            new_bound, new_place = self.bounds(new_low, new_high)
            kept, new = bound >= least, new_bound >= least
            kept[best] = False
            low, high = np.concatenate([low[kept], new_low[new]]), np.concatenate([high[kept], new_high[new]])
            bound, place = np.append(bound[kept], new_bound[new]), np.append(place[kept], new_place[new])
        good = scores >= least
        return docs[good], scores[good]


def _search_segments(counted: DataFrame, queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int) -> DataFrame:
    """``query``, ``id`` and ``score`` of each segment's best rows of :func:`count_terms` for each query."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weight = sent.value
        least = [1] * len(wanted)  # scores that a document must reach, from the task's earlier segments
        for batch in rows:
            for first in range(0, batch.num_rows, SEGMENT):
                part = batch.slice(first, SEGMENT)
                part = part.take(pc.sort_indices(part.column(0)))  # ties go to the smaller id
                lists = part.column(2)
                doc = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
                term, tf = (x.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for x in (lists, part.column(3)))
                length = 10 + 90 * part.column(1).to_numpy(zero_copy_only=False) * n_docs // max(1, n_terms)
                impact = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[doc]))
                segment = Segment(doc, term, impact, part.num_rows, len(weight))
                for number, query in enumerate(wanted):
                    docs, scores = segment.search(query, least[number])
                    if len(docs) == TOP:
                        least[number] = int(scores[-1])
                    if len(docs):
                        columns = [pa.array(np.full(len(docs), number)), part.column(0).take(pa.array(docs)), pa.array(scores)]
                        yield pa.RecordBatch.from_arrays(columns, names=["query", "id", "score"])

    sent = counted.sparkSession.sparkContext.broadcast((queries, weights))
    kind = counted.schema["id"].dataType.simpleString()
    return counted.mapInArrow(batches, f"query long, id {kind}, score long")


def _search_block(texts: DataFrame, items: list[tuple]) -> DataFrame:
    """``item``, ``id`` and ``score`` of the best rows (id, text) for each of the items (item, terms)."""
    spark = texts.sparkSession
    vocabulary = sorted({term for _, found in items for term in found})
    numbers = {term: i for i, term in enumerate(vocabulary)}
    queries = [np.array(sorted(numbers[term] for term in found), np.int64) for _, found in items]
    counted = count_terms(texts, vocabulary).checkpoint()
    n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n  # one row for each term of the queries
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], "query long, item long")
    return _search_segments(counted, queries, weights, n_docs, n_terms).join(F.broadcast(names), "query").drop("query")


def search_documents(
    docs: DataFrame, queries: DataFrame, query_id: str = "item_id", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per query: its id, ``rank`` from 1, and id and ``score`` of the ``TOP`` best documents.

    Equal scores rank by ascending id, rows without one last. Documents with score 0 are left
    out, so queries and documents that are NULL or without a term have no rows. A query row that
    repeats, in id and text, counts once; queries that only share an id are ranked apart.
    Queries are taken in blocks of ``QUERIES``, each in one pass over the documents.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    items = queries.select(row_key(query_id, text_col).alias("item"), F.col(f"`{query_id}`").alias("name"), F.col(f"`{text_col}`").alias("text"))
    items = items.dropDuplicates(["item"]).checkpoint()
    found, block = None, []

    def search() -> None:
        nonlocal found
        part = _search_block(texts, block)
        found = part if found is None else found.unionByName(part)
        block.clear()

    for row in items.select("item", "text").toLocalIterator():
        block.append((row["item"], set(terms(row["text"]))))
        if len(block) == QUERIES:
            search()
    if block or found is None:
        search()
    best = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= TOP)
    return ranked.join(items.select("item", "name"), "item").select(
        F.col("name").alias(query_id), "rank", F.col("id").alias(id_col), "score"
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
