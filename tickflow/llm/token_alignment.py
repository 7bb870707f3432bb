"""Alignment of two tokenizers' tokens over the same texts.

A text is encoded by a byte-level BPE (side A) and a SentencePiece BPE (side B), and each
token is placed by the bytes that it covers. ``merge_asof`` finds, for every token's
start, the other side's token that covers it. Both directions together give all pairs of
tokens that overlap, the links; where tokens of both sides begin at the same byte, a new
group begins.

How often two ids are linked in the whole corpus tells which token of A stands for a
token of B. Frequent pairs, of which there are at most ``1 / FREQUENT_PAIR``, are sent to all
tasks; the counts of all others are joined to the links.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickflow.llm.batches import use_small_batches
from tickflow.llm.sentencepiece_codec import SPACE, Merger
from tickflow.llm.token_files import BLANK, WORDS_AT_ONCE
from tickflow.llm.word_cache import WordCache, ragged
from tickflow.sources.tables import read_table, run_folder

#: Share of all links above which a pair's count is sent to all tasks.
FREQUENT_PAIR = 4e-6
#: Runs of characters that neither side joins with their neighbours: a blank after anything but white space begins a new one.
WORD = re.compile(rf" *+[^ ]++(?:(?<={BLANK}) ++[^ ]*+)*| ++")
#: Distinct words whose ids a task remembers, bytes of text aligned and rows of links rated at once.
MAX_WORDS = 450_000
CHUNK_BYTES = 500_000
ROWS = 500


def _byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for their own byte; letters from 256 on stand for the others in turn.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def byte_level_pieces(tokenizer: str) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary, given as the tokenizer's JSON."""
    model, letters = json.loads(tokenizer), _byte_of_letter()
    names = {i: name for name, i in model["model"]["vocab"].items()}
    special = {x["id"]: x["content"].encode() for x in model.get("added_tokens", [])}
    size = max([*names, *special]) + 1
    return [special[i] if i in special else bytes(letters[c] for c in names.get(i, "")) for i in range(size)]


def sentencepiece_pieces(model: bytes) -> list[bytes]:
    """The bytes of each id of a SentencePiece model; control ids have none."""
    pieces, out = sentencepiece.SentencePieceProcessor(model_proto=model), []
    for i in range(pieces.piece_size()):
        name = pieces.id_to_piece(i)
        if pieces.is_byte(i):
            out.append(bytes([int(name[3:5], 16)]))
        else:
            out.append(b"" if pieces.is_control(i) or pieces.is_unknown(i) else name.replace("▁", " ").encode())
    return out


class Side:
    """One tokenizer's pieces, their lengths, and its ids as text with each mark that may follow."""

    def __init__(self, pieces: list[bytes]):
        self.pieces, self.lengths = pieces, np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.starts, self.bytes = np.cumsum(self.lengths) - self.lengths, np.frombuffer(b"".join(pieces), np.uint8)
        self.names = np.array([f"{i}{mark}" for mark in ",|;" for i in range(len(pieces))], object)

    def joined(self, ids: np.ndarray) -> bytes:
        return self.bytes[ragged(self.starts[ids], self.lengths[ids])].tobytes()


@lru_cache(maxsize=1)
def _sides(tokenizer: str, model: bytes) -> tuple[Side, Side, Merger, WordCache]:
    """Both sides, the encoder of B, and a cache of words' ids: those of A, then those of B plus the number of A's ids."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to Spark's tasks
    encoder = Tokenizer.from_str(tokenizer)
    encoder.encode_special_tokens = True

    side_a, side_b, merger = Side(byte_level_pieces(tokenizer)), Side(sentencepiece_pieces(model)), Merger(model)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = []
        for first in range(0, len(words), WORDS_AT_ONCE):
            found += [x.ids for x in encoder.encode_batch_fast(words[first : first + WORDS_AT_ONCE], add_special_tokens=False)]
        n_a = np.fromiter(map(len, found), np.int64, len(found))
        ids_b, n_b = merger.encode_words([w.replace(" ", SPACE) for w in words])
        starts = np.cumsum(n_a + n_b) - n_a - n_b
        ids = np.empty(n_a.sum() + n_b.sum(), np.int64)
        ids[ragged(starts, n_a)] = np.fromiter(chain.from_iterable(found), np.int64, n_a.sum())
        ids[ragged(starts + n_a, n_b)] = ids_b + len(side_a.pieces)
        return ids, n_a + n_b

    # Pieces of B with a blank after other characters may join words, so that each text is one.
    split = WORD.findall if merger.splits_words else lambda text: [text] if text else []
    return side_a, side_b, merger, WordCache(split, encode, MAX_WORDS)


def covering(starts: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each start, the number of the last of the other side's tokens that begins at or before it.

    Both sides begin each document at the same byte, so that token is of the same document.
    """
    right = pd.DataFrame({"start": others, "token": np.arange(len(others))})
    return pd.merge_asof(pd.DataFrame({"start": starts}), right, on="start")["token"].to_numpy(np.int64)


def align_batch(a: list[np.ndarray], b: list[np.ndarray], side_a: Side, side_b: Side) -> tuple[list, ...]:
    """Groups as text, their number, and links as ``a * (ids of B) + b``, for documents whose sides have the same bytes."""
    n_a, n_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (a, b))
    ids_a, ids_b = (np.concatenate([np.empty(0, np.int64), *x]).astype(np.int64) for x in (a, b))
    doc_a, doc_b = (np.repeat(np.arange(len(n)), n) for n in (n_a, n_b))
    # Documents lie one after the other, so starts rise through the whole batch.
    start_a, start_b = (np.cumsum(n) - n for n in (side_a.lengths[ids_a], side_b.lengths[ids_b]))
    over_a, over_b = covering(start_a, start_b), covering(start_b, start_a)
    first_a, first_b = start_b[over_a] == start_a, start_a[over_b] == start_b  # the first of their groups
    links = np.concatenate([ids_a * len(side_b.pieces) + ids_b[over_a], (ids_a[over_b] * len(side_b.pieces) + ids_b)[~first_b]])
    link_doc = np.concatenate([doc_a, doc_b[~first_b]])
    links = links[np.argsort(link_doc, kind="stable")]
    link_ends = np.cumsum(np.bincount(link_doc, minlength=len(a)))

    # Each group's tokens of A come first, then those of B; the mark after a token tells what follows.
    group_a, group_b = np.cumsum(first_a) - 1, np.cumsum(first_b) - 1
    ends_a, ends_b = (np.cumsum(np.bincount(g)) for g in (group_a, group_b))
    text = np.empty(len(ids_a) + len(ids_b), object)
    last_a, last_b = (np.append(g[1:] != g[:-1], [True] * (len(g) > 0)) for g in (group_a, group_b))
    text[np.arange(len(ids_a)) + np.append(0, ends_b)[group_a]] = side_a.names[ids_a + last_a * len(side_a.pieces)]
    text[np.arange(len(ids_b)) + ends_a[group_b]] = side_b.names[ids_b + 2 * last_b * len(side_b.pieces)]
    ends = np.cumsum(n_a + n_b)
    groups = ["".join(text[end - n : end].tolist())[:-1] for end, n in zip(ends, n_a + n_b, strict=True)]
    return groups, np.bincount(doc_a[first_a], minlength=len(a)), np.append(0, link_ends), links


def align_tokens(docs: DataFrame, tokenizer_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, ``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links``.

    Side A encodes the text after a blank, which side B adds by itself. Special tokens' names in a
    text are plain text. ``groups`` lists ids as ``a1,a2|b1;a3|b2,b3``. A link is ``a`` times the size
    of B's vocabulary plus ``b``. Texts that are NULL or empty, or that one side cannot give back byte
    by byte, have no tokens and an empty ``groups``. Rows are taken one by one, so repeated
    rows and ids are as good as others; an empty table gives no rows.
    """
    use_small_batches(docs.sparkSession)
    tokenizer, model = Path(tokenizer_path).read_text(), Path(model_path).read_bytes()
    small = len(byte_level_pieces(tokenizer)) * len(sentencepiece_pieces(model)) < 1 << 31
    kind = (pa.int32(), "int") if small else (pa.int64(), "long")

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        side_a, side_b, merger, cache = _sides(tokenizer, model)
        for batch in rows:
            parts = min(max(1, batch.num_rows), 1 + (pc.sum(pc.binary_length(batch.column(1))).as_py() or 0) // CHUNK_BYTES)
            for part in np.array_split(np.arange(batch.num_rows), parts):
                rows_here = batch.slice(int(part[0]) if len(part) else 0, len(part))
                texts = [t or "" for t in rows_here.column(1).to_pylist()]
                # Side B cannot give back what it normalises to something else.
                whole = [f" {t}" if t and merger.model.normalize(t).replace(SPACE, " ") == f" {t}" else "" for t in texts]
                ids = cache.encode(whole)
                of_a = [x < len(side_a.pieces) for x in ids]
                a = [x[here] for x, here in zip(ids, of_a, strict=True)]
                b = [x[~here] - len(side_a.pieces) for x, here in zip(ids, of_a, strict=True)]
                for i, text in enumerate(whole):
                    if side_a.joined(a[i]) != text.encode() or side_b.joined(b[i]) != text.encode():
                        a[i] = b[i] = np.empty(0, np.int64)
                groups, n_groups, ends, links = align_batch(a, b, side_a, side_b)
                links = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(links, kind[0]))
                counts = [pa.array([len(x) for x in side], pa.int64()) for side in (a, b)]
                columns = [rows_here.column(0), *counts, pa.array(n_groups, pa.int64()), pa.array(groups, pa.string()), links]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n_a", "n_b", "n_groups", "groups", "links"])

    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, groups string"
    return rows.mapInArrow(batches, f"{schema}, links array<{kind[1]}>").withColumnRenamed("id", id_col)


def count_links(aligned: DataFrame, size_b: int) -> DataFrame:
    """``link``, its ``count`` over all rows, and ``best``, whether no link of its B id has a greater one."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("count"))
    counts = counts.withColumn("b", F.col("link") % size_b).checkpoint()
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(most, "b").select("link", "count", (F.col("count") == F.col("most")).alias("best"))


def rate_links(aligned: DataFrame, size_b: int) -> DataFrame:
    """The rows (row, links, ...) with ``n_links``, ``n_best`` and ``count_sum`` in place of the links.

    ``row`` numbers the rows, which must be stored, as they are read several times.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = sent.value
        for batch in (b.slice(first, ROWS) for b in rows for first in range(0, b.num_rows, ROWS)):
            lists = batch.column(1)
            links = lists.flatten().to_numpy(zero_copy_only=False)
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            doc = np.repeat(np.arange(batch.num_rows), sizes)
            at = np.minimum(np.searchsorted(known, links), max(0, len(known) - 1))
            found = known[at] == links if len(known) else np.zeros(len(links), bool)
            sums = [np.zeros(batch.num_rows, np.int64) for _ in range(2)]
            for total, values in zip(sums, (best, count), strict=True):
                np.add.at(total, doc[found], values[at[found]])
            ends = np.append(0, np.cumsum(np.bincount(doc[~found], minlength=batch.num_rows)))
            rare = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(links[~found], lists.type.value_type))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), *map(pa.array, sums), rare]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "n_links", "n_best", "count_sum", "rare"])

    counts = count_links(aligned, size_b).checkpoint()
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    is_frequent = F.col("count") >= FREQUENT_PAIR * total
    frequent = counts.where(is_frequent).toPandas().sort_values("link")
    sent = aligned.sparkSession.sparkContext.broadcast(
        (frequent["link"].to_numpy(), frequent["count"].to_numpy(np.int64), frequent["best"].to_numpy(np.int64))
    )
    kind = aligned.schema["links"].dataType.simpleString()
    rated = aligned.select("row", "links").mapInArrow(
        batches, f"row long, n_links long, n_best long, count_sum long, rare {kind}"
    ).checkpoint()
    rest = (
        rated.select("row", F.explode("rare").alias("link"))
        .join(counts.where(~is_frequent), "link")
        .groupBy("row")
        .agg(F.sum(F.col("best").cast("long")).alias("more_best"), F.sum("count").alias("more"))
    )
    sums = rated.join(rest, "row", "left").select(
        "row",
        "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"),
    )
    return aligned.drop("links").join(sums, "row")


def aligned_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: how its tokens of two vocabularies align, and how usual its links are in the corpus."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    tokenizer, model = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    path = run_folder(spark, "token-alignment")
    aligned = align_tokens(read_table(spark, data_dir, "documents"), tokenizer, model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", digest, "links").write.parquet(path)
    rated = rate_links(spark.read.parquet(path), len(sentencepiece_pieces(Path(model).read_bytes())))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
