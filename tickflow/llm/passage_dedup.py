"""Removal of passages that repeat within and across documents.

Texts are cut into sentences and lines. Each unit is hashed in a normal form without case,
punctuation and spacing, and the hashes that stand more than once are found by aggregation. They
are sent to all tasks as a filter of fixed size, whose false hits only cost some work.

A passage is repeated if ``MIN_WORDS`` words in a row stand elsewhere too. Around repeated units, up to
the far ends of the units beside them, every window of ``MIN_WORDS`` words is hashed. The earliest place
of each hash stays, and all other windows are cut, so everyday sentences stay where they
stand in a new order, and shared passages go even if they begin or end inside a sentence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.columns import row_key
from tickflow.llm.shingles import scramble
from tickflow.sources.tables import checkpoint_dir, read_table

#: Words of the shortest passage that is removed.
MIN_WORDS = 25
#: Shorter units aren't hashed; they go with the passage around them.
UNIT_WORDS = 3
#: Bits of the filter, which takes an eighth of that in bytes, and distinct words whose hashes a task remembers.
FILTER_BITS = 1 << 27
MAX_WORDS = 700_000
#: Characters of text read at once.
CHUNK_CHARS = 1_000_000

SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
SPANS_TYPE = "array<struct<start: long, end: long>>"
GAP = re.compile(r"(?<=[.!?…。！？])\s+|\s*\n\s*")
WORD = re.compile(r"\w+")
#: Words and the signs that end a unit, which the gaps above follow.
TOKEN = re.compile(r"\w+|[.!?…。！？](?=\s)|\n")


class _Hashes(dict):
    """The hash of each word in lower case, and 0 for a sign that ends a unit."""

    def __missing__(self, token: str) -> int:
        digest = blake2b(token.lower().encode("utf-8", "surrogatepass"), digest_size=8).digest()
        self[token] = value = int.from_bytes(digest, "little") if WORD.match(token) else 0
        return value


_hashes = _Hashes()


def parts(texts: list[str]) -> Iterator[slice]:
    """Runs of texts of about ``CHUNK_CHARS`` characters; a longer text is a run of its own."""
    group = np.cumsum([0, *map(len, texts)])[:-1] // CHUNK_CHARS
    bounds = np.flatnonzero(np.diff(group, prepend=-1, append=-1)) if len(texts) else []
    return (slice(int(a), int(b)) for a, b in zip(bounds[:-1], bounds[1:], strict=True))


def read_units(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all texts' words in a row, the number of words in each sentence or line that has any, and its text."""
    if len(_hashes) > MAX_WORDS:
        _hashes.clear()
    tokens = [[*TOKEN.findall(text or ""), "\n"] for text in texts]
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    hashes = np.fromiter(map(_hashes.__getitem__, chain.from_iterable(tokens)), np.uint64, int(lengths.sum()))
    ends = np.flatnonzero(hashes == 0)
    sizes = np.diff(ends, prepend=-1) - 1
    owner = np.searchsorted(np.cumsum(lengths), ends, side="right")
    return hashes[hashes != 0], sizes[sizes > 0], owner[sizes > 0]


def unit_digests(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash for each unit, out of its words and their places."""
    if not len(sizes):
        return np.empty(0, np.uint64)
    first = np.cumsum(sizes) - sizes
    place = (np.arange(len(words)) - np.repeat(first, sizes)).astype(np.uint64)
    return scramble(np.add.reduceat(scramble(words + scramble(place + np.uint64(1))), first))


def _together(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return scramble(scramble(left) + right[: len(left)])


def window_hashes(words: np.ndarray) -> np.ndarray:
    """The hash of the ``MIN_WORDS`` words from each word on, built from runs of 1, 2, 4, ... words."""
    count = len(words) - MIN_WORDS + 1
    run, size, done, out = words, 1, 0, np.zeros(max(0, count), np.uint64)
    while done < MIN_WORDS and count > 0:
        if MIN_WORDS & size:
            out = _together(out, run[done : done + count])
            done += size
        if done < MIN_WORDS:
            run, size = _together(run[: len(run) - size], run[size:]), 2 * size
    return out


def candidates(words: np.ndarray, sizes: np.ndarray, owner: np.ndarray, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first words of all windows that lie in repeated units and the units beside them, and their texts."""
    long = np.flatnonzero(sizes >= UNIT_WORDS)
    hits = np.flatnonzero(_is_in(unit_digests(words, sizes)[long], repeated))
    if len(words) < MIN_WORDS or not len(hits):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    # From the long unit before each hit to the one after it, or to the text's ends, short ones included.
    text = owner[long[hits]]
    before, after = long[np.maximum(hits - 1, 0)], long[np.minimum(hits + 1, len(long) - 1)]
    low = np.where((hits > 0) & (owner[before] == text), before, np.searchsorted(owner, text))
    high = np.where((hits < len(long) - 1) & (owner[after] == text), after, np.searchsorted(owner, text, side="right") - 1)
    open_ = np.zeros(len(sizes) + 1, np.int64)
    np.add.at(open_, low, 1)
    np.add.at(open_, high + 1, -1)
    active = np.append(0, np.cumsum(np.repeat(np.cumsum(open_[:-1]) > 0, sizes)))
    text_of = np.repeat(owner, sizes)
    inside = text_of[MIN_WORDS - 1 :] == text_of[: len(words) - MIN_WORDS + 1]
    at = np.flatnonzero((active[MIN_WORDS:] - active[:-MIN_WORDS] == MIN_WORDS) & inside)
    return at, text_of[at]


def _is_in(digests: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = digests % np.uint64(FILTER_BITS)
    return bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1) == 1


def repeated_units(texts: DataFrame) -> np.ndarray:
    """A filter of the digests that stand more than once in the rows (text)."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found, texts = [np.empty(0, np.uint64)], [t or "" for t in batch.column(0).to_pylist()]
            for part in parts(texts):
                words, sizes, _ = read_units(texts[part])
                found.append(unit_digests(words, sizes)[sizes >= UNIT_WORDS])
            digests, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(digests.view(np.int64)), pa.array(n)], names=["digest", "n"])

    counts = texts.select("text").mapInArrow(batches, "digest long, n long").groupBy("digest").agg(F.sum("n").alias("n"))
    place = counts.where("n > 1").select(F.col("digest").bitwiseAND(FILTER_BITS - 1).alias("place"))
    bit = F.expr("shiftleft(1L, cast(place & 63 AS INT))")
    cells = place.groupBy(F.expr("shiftright(place, 6)").alias("cell")).agg(F.bit_or(bit).alias("bits")).toPandas()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64)
    return out.view(np.uint64)


def _first_windows(texts: DataFrame, sent) -> DataFrame:
    """Per row key with windows: ``first``, the words at which those begin that have no earlier place.

    One more entry, below zero, is -1 less the number of the text's windows.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [t or "" for t in batch.column(2).to_pylist()]
            for part in parts(found):
                words, sizes, owner = read_units(found[part])
                at, text = candidates(words, sizes, owner, sent.value)
                if not len(at):
                    continue
                ids, keys = (c[part] for c in batch.columns[:2])
                counts = np.bincount(text, minlength=len(ids))
                some = np.flatnonzero(counts)
                n_words = np.bincount(owner, weights=sizes, minlength=len(ids)).astype(np.int64)
                place = np.append(at - (np.cumsum(n_words) - n_words)[text], -1 - counts[some])
                names = scramble(scramble(keys.to_numpy()[some].view(np.uint64)))  # no other text has this entry
                hashes = np.append(window_hashes(words)[at], names).view(np.int64)
                of = pa.array(np.append(text, some))
                columns = [pa.array(hashes), ids.take(of), keys.take(of), pa.array(place, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, names=["hash", "id", "key", "word"])

    kind = texts.schema["id"].dataType.simpleString()
    windows = texts.mapInArrow(batches, f"hash long, id {kind}, key long, word int")
    place = F.struct(F.col("id").isNull().alias("late"), "id", "key", "word")
    first = windows.groupBy("hash").agg(F.min(place).alias("place"))
    return first.groupBy(F.col("place.key").alias("key")).agg(F.collect_set("place.word").alias("first"))


def word_offsets(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends; a unit's first and last word take the signs at its ends with them."""
    starts, ends, at = [], [], 0
    for stop, after in [(g.start(), g.end()) for g in GAP.finditer(text)] + [(len(text), len(text))]:
        if found := [w.span() for w in WORD.finditer(text, at, stop)]:
            starts += [at, *(s for s, _ in found[1:])]
            ends += [*(e for _, e in found[:-1]), stop]
        at = after
    return np.array(starts, np.int64), np.array(ends, np.int64)


def repeated_spans(text: str, first: list[int] | None, repeated: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of the passages to cut, in order."""
    if first is None or len(first) - 1 == -1 - min(first):  # no windows, or all have their first place here
        return []
    cut = np.setdiff1d(candidates(*read_units([text]), repeated)[0], np.array(first, np.int64))
    starts, ends = word_offsets(text)
    fresh = np.append(True, np.diff(cut) > MIN_WORDS)
    last = np.append(fresh[1:], True)
    return list(zip(starts[cut[fresh]].tolist(), ends[cut[last] + MIN_WORDS - 1].tolist(), strict=True))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, the ``text`` left and ``removed``, the (start, end) offsets cut from the original.

    The occurrence with the smallest id stays, rows without one being last. Offsets count code points.
    A NULL text stays NULL. Rows equal in id and text count as one document and get the same result. An
    empty table gives no rows; other columns of the input are not read.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts, removed = [], []
            for text, first in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
                spans = repeated_spans(text, first, sent.value) if text else []
                removed.append([{"start": start, "end": end} for start, end in spans])
                starts = [0, *(end for _, end in spans)]
                ends = [*(start for start, _ in spans), len(text or "")]
                texts.append("".join(text[a:b] for a, b in zip(starts, ends, strict=True)) if spans else text)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(removed, SPANS)],
                names=["id", "text", "removed"],
            )

    key = row_key(f"`{id_col}`", f"`{text_col}`").alias("key")
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), key, F.col(f"`{text_col}`").alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(repeated_units(texts))
    rows = texts.join(_first_windows(texts, sent), "key", "left").select("id", "text", "first")
    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(batches, f"id {kind}, text string, removed {SPANS_TYPE}")
    return out.withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document, or the same one, already has."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))
