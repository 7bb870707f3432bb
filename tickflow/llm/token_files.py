"""Token ids in Arrow files of equal-length sequences, for random access without copying.

Each file holds record batches of ``BATCH`` rows with two fixed-size lists: the
``input_ids`` of a sequence and its ``mask``, false where the last sequence is padded.
A document's ids may run over several sequences. Documents stand in ascending id
order, within a file and from file to file. An index table tells where each begins.

A task names its file anew on every attempt and hands the name on in its index rows.
Spark keeps the rows of one attempt only, so files of lost or repeated tasks are
never read.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickflow.llm.word_cache import WordCache, chunks
from tickflow.sources.tables import read_table, run_folder

LENGTH = 2048
BATCH = 64
END_ID = 0
#: Documents read from the files at once.
READ_ROWS = 1000

#: Parts that the byte-level pre-tokenizer never joins: white space begins a new part after anything
#: else, and so do the usual stops after a letter. Its white space excludes the separators 1C to 1F.
BLANK, OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
WORD = re.compile(rf"{BLANK}*+[^\W\d_]++(?=[,.;:!?])|{BLANK}*{OTHER}+|{BLANK}+")
#: Words handed to the tokenizer at once; its answers take much more memory than their ids.
WORDS_AT_ONCE = 10_000
MAX_WORDS = 700_000


def _open_folder(uri: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


@lru_cache(maxsize=2)
def _cache(tokenizer: str) -> WordCache:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to Spark's tasks
    model = Tokenizer.from_str(tokenizer)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = []
        for first in range(0, len(words), WORDS_AT_ONCE):
            part = model.encode_batch_fast(words[first : first + WORDS_AT_ONCE], add_special_tokens=False)
            found += [x.ids for x in part]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int64, counts.sum()), counts

    return WordCache(WORD.findall, encode, MAX_WORDS)


class SequenceFile:
    """Writes a stream of ids as an Arrow file of sequences."""

    def __init__(self, folder: pa.fs.FileSystem, path: str, kind: pa.DataType):
        self.kind, self.waiting, self.size = kind, [], 0
        fields = [("input_ids", pa.list_(kind, LENGTH)), ("mask", pa.list_(pa.bool_(), LENGTH))]
        self.schema = pa.schema(fields)
        self.sink = folder.open_output_stream(path)
        self.writer = pa.ipc.new_file(self.sink, self.schema)

    def append(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size >= BATCH * LENGTH:
            flat = np.concatenate(self.waiting)
            whole = len(flat) - len(flat) % (BATCH * LENGTH)
            for start in range(0, whole, BATCH * LENGTH):
                self._write(flat[start : start + BATCH * LENGTH])
            self.waiting, self.size = [flat[whole:]], len(flat) - whole

    def _write(self, ids: np.ndarray) -> None:
        full = np.zeros(-(-len(ids) // LENGTH) * LENGTH, self.kind.to_pandas_dtype())
        full[: len(ids)] = ids
        mask = pa.array(np.arange(len(full)) < len(ids))
        columns = [pa.FixedSizeListArray.from_arrays(x, LENGTH) for x in (pa.array(full), mask)]
        self.writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def close(self) -> None:
        if self.size:
            self._write(np.concatenate(self.waiting))
        self.writer.close()
        self.sink.close()


def write_token_files(
    docs: DataFrame, tokenizer_path: str, folder: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encodes the texts, each closed by ``END_ID``, into files under ``folder``; returns their index.

    ``folder`` is a URI that the driver and all executors can write. The index has one
    row per document: ``id``, ``part`` (the file's place in the order), ``path``,
    ``offset`` (ids before the document in its file) and ``n_tokens``. NULL texts count
    as empty. A special token's string in a text gives that token. Rows without an id come first; rows that
    share one lie together.
    """
    tokenizer = Path(tokenizer_path).read_text()
    kind = pa.uint16() if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 else pa.uint32()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = _open_folder(folder)
        part, offset, out = TaskContext.get().partitionId(), 0, None
        path = f"{top}/part-{part:06d}-{uuid4().hex}.arrow"
        for batch in rows:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            out = out or SequenceFile(files, path, kind)
            for run in chunks(texts):
                ids = _cache(tokenizer).encode(texts[run])
                counts = np.fromiter(map(len, ids), np.int64, len(ids)) + 1
                for x in ids:
                    out.append(np.append(x, END_ID))
                starts = offset + np.cumsum(counts) - counts
                offset += int(counts.sum())
                n = len(ids)
                columns = [batch.column(0)[run], *map(pa.array, ([part] * n, [path] * n, starts, counts))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "part", "path", "offset", "n_tokens"])
        if out:
            out.close()

    files, top = _open_folder(folder)
    files.create_dir(top, recursive=True)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    kind_of_id = rows.schema["id"].dataType.simpleString()
    index = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        batches, f"id {kind_of_id}, part long, path string, offset long, n_tokens long"
    )
    index.write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


class SequenceReader:
    """Random access to one file's ids; local files are mapped, not read."""

    def __init__(self, folder: str, path: str):
        files, _ = _open_folder(folder)
        local = isinstance(files, pa.fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(path) if local else files.open_input_file(path))
        self.number, self.ids = None, None  # of the batch read last

    def __getitem__(self, span: slice) -> np.ndarray:
        """The ids from ``span.start`` up to ``span.stop``."""
        size = BATCH * LENGTH
        runs = []
        for k in range(span.start // size, (span.stop - 1) // size + 1):
            if k != self.number:
                self.number, self.ids = k, self.file.get_batch(k).column(0).flatten().to_numpy()
            runs.append(self.ids[max(0, span.start - k * size) : span.stop - k * size])
        return runs[0] if len(runs) == 1 else np.concatenate(runs)


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """Per document of the index: its ``start`` among the ids of all files, ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, read from the files.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, reader = None, None
        for batch in rows:
            for first in range(0, batch.num_rows, READ_ROWS):
                part, ids = batch.slice(first, READ_ROWS), []
                for row in part.select(["path", "offset", "n_tokens"]).to_pylist():
                    if row["path"] != path:
                        path = row["path"]
                        reader = SequenceReader(folder, path)
                    ids.append(reader[row["offset"] : row["offset"] + row["n_tokens"]].astype("<u4").tobytes())
                columns = [*part.select(["id", "start", "n_tokens"]).columns, pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "start", "n_tokens", "ids"])

    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    rows = index.join(parts, "part").select(
        "id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "path", "offset"
    )
    kind = rows.schema["id"].dataType.simpleString()
    return rows.repartition("path").sortWithinPartitions("path", "offset").mapInArrow(
        batches, f"id {kind}, start long, n_tokens long, ids binary"
    )


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Per document, as read back from the token files: where its ids start, their number and checksum."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = run_folder(spark, "token-files")
    index = write_token_files(read_table(spark, data_dir, "documents"), tokenizer, folder)
    return read_token_files(index, folder).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
