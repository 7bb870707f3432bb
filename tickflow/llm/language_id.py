"""Language identification with n-gram filters that hold all languages at once.

The filter has tables of bit masks with one bit per language: a Bloom filter for each
language, sliced so that one look at an n-gram's places tells every language that
knows it. A text's n-grams are counted per language, the counts are corrected for the
filter's false positives, and the language with the greatest count is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.batches import use_small_batches
from tickflow.llm.word_cache import chunks
from tickflow.sources.tables import read_table

UNKNOWN = "und"
#: Lengths of the n-grams; blanks count as letters, other characters as blanks.
LENGTHS = (2, 3, 4)
#: An n-gram of a language makes up at least this share of its n-grams of that length, so there are
#: at most 1 / MIN_RATE of them, and at least MIN_PART of its greatest share in any language.
MIN_RATE = 2e-5
MIN_PART = 0.2
#: Filter places, and places per n-gram. Every 64 languages take a table of 8 bytes a place, sent to all tasks.
PLACES = 1 << 20
PROBES = 2
#: Labelled rows to learn from for each language; more are thinned out evenly by a hash.
MAX_LABELLED = 4000
#: Characters whose n-grams a task holds at once, at about 100 bytes each; a longer text is taken alone.
CHARS_AT_ONCE = 500_000
#: Texts with a smaller share of known n-grams are in no language that the filter holds.
MIN_SCORE = 0.2


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or 0 for anything else."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            low = c.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def _ngrams(texts: list[str]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Letters per text, and for each length the hashes of all n-grams and the texts they stand in."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 2
    codes = np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le", "surrogatepass"), "<u4")
    letters, text = _letters()[codes], np.repeat(np.arange(len(texts)), sizes)
    n_letters = np.bincount(text[letters > 0], minlength=len(texts))
    keep = (letters > 0) | np.append(True, (letters[:-1] > 0) | (text[1:] != text[:-1]))
    letters, text = letters[keep].astype(np.uint64), text[keep]
    hashes, owners = [], []
    for n in LENGTHS:
        last = max(0, len(letters) - n + 1)
        h = np.full(last, n, np.uint64)
        for i in range(n):
            h = (h ^ letters[i : last + i]) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(29)
        inside = text[:last] == text[n - 1 :]
        hashes.append(h[inside])
        owners.append(text[:last][inside])
    return n_letters, hashes, owners


def _places(hashes: np.ndarray) -> list[np.ndarray]:
    return [((hashes >> np.uint64(20 * k)) % np.uint64(PLACES)).astype(np.int64) for k in range(PROBES)]


def ngram_counts(labelled: DataFrame) -> DataFrame:
    """``lang``, ``length``, ``ngram`` and ``n`` over the rows (lang, text), added up within tasks first."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            langs = np.array(batch.column(0).to_pylist(), object)
            texts = np.array(batch.column(1).to_pylist(), object)
            for lang in sorted(set(langs)):
                own = texts[langs == lang].tolist()
                for run in chunks(own, CHARS_AT_ONCE):
                    _, hashes, _ = _ngrams(own[run])
                    for length, h in zip(LENGTHS, hashes, strict=True):
                        ngrams, n = np.unique(h.view(np.int64), return_counts=True)
                        columns = [pa.array([x] * len(n)) for x in (lang, length)] + [pa.array(ngrams), pa.array(n)]
                        yield pa.RecordBatch.from_arrays(columns, names=["lang", "length", "ngram", "n"])

    counts = labelled.select("lang", "text").mapInArrow(batches, "lang string, length long, ngram long, n long")
    return counts.groupBy("lang", "length", "ngram").agg(F.sum("n").alias("n"))


class LanguageFilter:
    """The bit-sliced filter: bit k of ``masks[table][place]`` is set if language ``64 * table + k`` uses the place."""

    def __init__(self, langs: list[str], ngrams: np.ndarray, lang_of: np.ndarray):
        self.langs, self.masks = langs, np.zeros((-(-len(langs) // 64), PLACES), np.uint64)
        for places in _places(ngrams.view(np.uint64)):
            np.bitwise_or.at(self.masks, (lang_of // 64, places), np.uint64(1) << (lang_of % 64).astype(np.uint64))
        used = [np.mean(self.masks[k // 64] >> np.uint64(k % 64) & np.uint64(1)) for k in range(len(langs))]
        self.false_positives = np.array(used) ** PROBES

    def scores(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Letters of each text, and per language the share of its n-grams that the language knows."""
        n_letters, hashes, owners = _ngrams(texts)
        known, total = np.zeros((len(self.langs), len(texts))), np.zeros(len(texts))
        for h, owner in zip(hashes, owners, strict=True):
            first, *others = _places(h)
            total += np.bincount(owner, minlength=len(texts))
            for table, masks in enumerate(self.masks):
                found = masks[first]
                for places in others:
                    found = found & masks[places]
                for k in range(64 * table, min(64 * table + 64, len(self.langs))):
                    hit = (found >> np.uint64(k % 64) & np.uint64(1)).astype(bool)
                    known[k] += np.bincount(owner[hit], minlength=len(texts))
        wrong = self.false_positives[:, None]
        return n_letters, np.clip((known - total * wrong) / (np.maximum(total, 1) * (1 - wrong)), 0, 1)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; ``und`` and 0 for NULL and texts without a letter."""
        if not self.langs:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        n_letters, scores = self.scores([t or "" for t in texts])
        best = scores.argmax(axis=0)
        langs = [self.langs[k] if n else UNKNOWN for k, n in zip(best, n_letters, strict=True)]
        return langs, np.where(n_letters > 0, scores.max(axis=0), 0.0)


def fit_language_filter(labelled: DataFrame) -> LanguageFilter:
    """Learns from the rows (lang, text, id) with neither text nor lang missing.

    Of a language with more than about ``MAX_LABELLED`` rows, those with the smallest
    hashes are taken. Without any row, every text is ``und``.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    langs = sorted(sizes)
    parts = F.create_map(*[F.lit(x) for lang, size in sizes.items() for x in (lang, min(1.0, MAX_LABELLED / size))])
    part = parts[F.col("lang")] if sizes else F.lit(0.0)
    chosen = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < part * 1_000_000)
    counts = ngram_counts(chosen)
    totals = counts.groupBy("lang", "length").agg(F.sum("n").alias("total"))
    rates = counts.where("n > 1").join(F.broadcast(totals), ["lang", "length"]).withColumn("rate", F.col("n") / F.col("total"))
    frequent = rates.where(F.col("rate") >= MIN_RATE).select("lang", "length", "ngram", "rate").toPandas()
    greatest = frequent.groupby(["length", "ngram"])["rate"].transform("max")
    frequent = frequent[frequent["rate"] >= MIN_PART * greatest]
    lang_of = frequent["lang"].map({x: k for k, x in enumerate(langs)}).to_numpy(np.int64)
    return LanguageFilter(langs, frequent["ngram"].to_numpy(np.int64), lang_of)


def predict_language(docs: DataFrame, languages: LanguageFilter, text_col: str = "text") -> DataFrame:
    """The rows with ``lang_pred`` and ``score``, the share of the text's n-grams that the language knows.

    Of languages with equal shares, the first in order of their names is taken. Rows with equal texts get
    equal results. Columns of the input named lang_pred or score give way to the new ones.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in rows:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for run in chunks(texts, CHARS_AT_ONCE):
                part = batch[run]
                langs, scores = model.predict(texts[run])
                columns = [part.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "lang_pred", "score"])

    use_small_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(languages)
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInArrow(
        batches, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double"
    ).select("row.*", "lang_pred", "score")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The rows whose text is in a language of the column ``lang``, which teaches the filter.

    Texts without a letter go, and those with too few n-grams of any language. All columns of the input stay
    as they are. Repeated rows are judged alike, and an empty table gives no rows.
    """
    languages = fit_language_filter(docs.select("lang", "text", F.col("doc_id").alias("id")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("whole"), "text")
    found = predict_language(rows, languages)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_SCORE)).select("whole.*")


def _is_held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language; a third of the documents are held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    labelled = docs.where(~_is_held_out(F.col("doc_id"))).select("lang", "text", F.col("doc_id").alias("id"))
    found = predict_language(docs.select("doc_id", "text"), fit_language_filter(labelled))
    return found.select("doc_id", _is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
