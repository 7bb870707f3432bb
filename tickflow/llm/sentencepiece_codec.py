"""SentencePiece BPE encoding by vectorised merge rounds, and decoding.

All distinct words of a batch lie in one flat array of symbols. Each round finds
every word's best mergeable pair by a segmented minimum over pair ranks, merges it in
all words at once, leftmost first, and closes the gaps; words without a pair left are
done. The ids equal those of the sentencepiece library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.word_cache import WordCache, chunks
from tickflow.sources.tables import read_table

SPACE = "▁"  # stands for a blank in pieces
NONE = np.iinfo(np.int64).max


class Merger:
    """Merge tables of one BPE model with byte fallback.

    A symbol's number is the rank of its piece, 0 being the best. Characters that are
    parts of pieces but no pieces themselves come after them; all others are -1.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.piece_size()
        self.bytes = np.array([self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        if not all(self.model.is_byte(int(i)) for i in self.bytes):
            raise ValueError("the model must encode unknown characters as bytes")
        special = (self.model.is_byte, self.model.is_control, self.model.is_unknown)
        ids = [i for i in range(size) if not any(f(i) for f in special)]
        ids.sort(key=self.model.get_score, reverse=True)
        pieces = [self.model.id_to_piece(i) for i in ids]
        inside = re.compile(f"[^{SPACE}]{SPACE}")
        self.splits_words = not any(map(inside.search, pieces))
        self.word = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if self.splits_words else "(?s).+")
        rank = {p: i for i, p in enumerate(pieces)}
        for c in sorted(set("".join(pieces)) - set(rank)):
            rank[c] = len(rank)
        self.size, self.piece_ids = len(rank), np.array(ids)
        self.of_char = np.full(0x110000, -1, np.int64)
        for p, i in rank.items():
            if len(p) == 1:
                self.of_char[ord(p)] = i
        pairs = sorted(
            (rank[p[:k]] * self.size + rank[p[k:]], i)
            for i, p in enumerate(pieces)
            for k in range(1, len(p))
            if p[:k] in rank and p[k:] in rank
        )
        self.keys, self.merged = (np.array(x, np.int64) for x in zip(*pairs, strict=True))
        # A piece is pre-empted if a pair that holds it ranks better than it does.
        self.preempted = np.zeros(self.size + 1, bool)
        for part in (self.keys // self.size, self.keys % self.size):
            self.preempted[part[self.merged < part]] = True

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """What each pair of symbols merges to, or NONE."""
        key = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.merged[at], NONE)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and their number for each word."""
        lengths = np.array([len(w) for w in words], np.int64)
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        word = np.repeat(np.arange(len(words)), lengths)
        place, symbol = np.arange(len(chars)), self.of_char[chars]
        best = np.full(len(chars), NONE)
        inner = np.flatnonzero(word[1:] == word[:-1])
        best[inner] = self._pair(symbol[inner], symbol[inner + 1])
        done = []
        while len(symbol):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            counts = np.diff(starts, append=len(word))
            least = np.repeat(np.minimum.reduceat(best, starts), counts)
            open_ = least != NONE
            done.append((place[~open_], symbol[~open_]))
            place, symbol, word, best, least = (x[open_] for x in (place, symbol, word, best, least))
            at = np.flatnonzero(best == least)
            if not len(at):
                break
            # Of the equal pairs of a word take every other one in a row of touching pairs, or the
            # first alone if merging it may bring up a better pair.
            fresh = np.diff(at, prepend=-2) != 1
            in_row = np.arange(len(at)) - np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
            first = np.diff(word[at], prepend=-1) != 0
            at = at[np.where(self.preempted[least[at]], first, in_row % 2 == 0)]
            symbol[at] = best[at]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            moved = (np.cumsum(keep) - 1)[at]
            place, symbol, word, best = (x[keep] for x in (place, symbol, word, best))
            touched = np.zeros(len(symbol), bool)
            touched[moved] = touched[moved[moved > 0] - 1] = True
            stale = np.flatnonzero(touched)
            follows = np.append(word[1:] == word[:-1], False)[stale]
            best[stale] = NONE
            stale = stale[follows]
            best[stale] = self._pair(symbol[stale], symbol[stale + 1])
        place, symbol = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (place, symbol)
        order = np.argsort(place, kind="stable")
        return self._ids(chars, place[order], symbol[order], np.repeat(np.arange(len(words)), lengths), len(words))

    def _ids(self, chars, place, symbol, word, n_words) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids; a symbol that is no piece gives the ids of its character's UTF-8 bytes."""
        known = (symbol >= 0) & (symbol < len(self.piece_ids))
        code = chars[place]
        width = np.where(known, 1, 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000))
        ids = np.repeat(np.where(known, self.piece_ids[np.where(known, symbol, 0)], -1), width)
        odd = np.flatnonzero(~known)
        if len(odd):
            raw = "".join(map(chr, code[odd])).encode("utf-8", "surrogatepass")
            ids[ids < 0] = self.bytes[np.frombuffer(raw, np.uint8)]
        return ids, np.bincount(word[place], weights=width, minlength=n_words).astype(np.int64)


@lru_cache(maxsize=2)
def _codec(model: bytes) -> tuple[Merger, WordCache]:
    merger = Merger(model)
    return merger, WordCache(merger.word.findall, merger.encode_words)


def encode_texts(model: bytes, texts: list[str]) -> list[np.ndarray]:
    """The ids of each text, begun by the model's begin id and closed by its end id."""
    merger, cache = _codec(model)
    begin, end = [merger.model.bos_id()], [merger.model.eos_id()]
    ids = cache.encode([merger.model.normalize(t) for t in texts])
    return [np.concatenate([begin, x, end]).astype("<u4") for x in ids]


def encode_and_decode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded``, their text.

    A NULL text counts as empty and has the begin and end ids alone. Rows are taken
    one by one, so repeated rows and ids are as good as others.
    """
    model = Path(model_path).read_bytes()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _codec(model)[0].model.decode
        for batch in rows:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for part in chunks(texts):
                ids = encode_texts(model, texts[part])
                decoded = decode([x.tolist() for x in ids])
                columns = [batch.column(0)[part], pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(decoded)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(batches, f"id {kind}, ids binary, decoded string").withColumnRenamed("id", id_col)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: its number of ids and the digests of the ids and of the text decoded from them."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_and_decode(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
