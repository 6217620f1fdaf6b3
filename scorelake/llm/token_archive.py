"""Archives of token ids: every document's ids in one order, entropy-coded into files on a shared folder."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake.llm import rans
from scorelake.llm.common import make_folder, stored, write_file
from scorelake.llm.tokens import encoder_of_process

#: Ids gathered for one file; a longer document has a file of its own.
FILE_TOKENS = 4_000_000
#: Texts encoded together.
TEXTS = 512


def _file(folder: str, name: str, docs: list[tuple[int | None, np.ndarray]]) -> dict:
    ids = np.concatenate([i for _, i in docs])
    data = rans.encode(
        ids,
        doc_ids=np.array([d or 0 for d, _ in docs]),
        doc_known=np.array([d is not None for d, _ in docs]),
        doc_tokens=np.array([len(i) for _, i in docs]),
    )
    write_file(folder, name, data)
    return {"file": name, "tokens": len(ids), "bytes": len(data)}


def write_archive(docs: DataFrame, folder: str, tokenizer: str, keeps_spaces: bool = True, end_id: int = 0, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode the texts of ``docs`` and write their ids, each text's followed by ``end_id``, by ascending ``doc_id``.

    Returns one row per file, in order of its name: ``file, tokens, bytes``. Null and empty texts consist of
    the end id; rows without an id come first, and rows that share one follow each other by text. No rows
    give no files. The rows are range-partitioned by id, so a file holds a range of them.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_of_process(tokenizer, keeps_spaces), np.array([end_id], dtype=np.uint32)
        part, held, size, files = TaskContext.get().partitionId(), [], 0, []
        name = lambda: f"ids-{part:06d}-{len(files):06d}.tokens"
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                some = batch.slice(at, TEXTS)
                for doc_id, ids in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist()), strict=True):
                    if held and size + len(ids) >= file_tokens:
                        files.append(_file(folder, name(), held))
                        held, size = [], 0
                    held.append((doc_id, np.concatenate((ids, end))))
                    size += len(ids) + 1
        if held:
            files.append(_file(folder, name(), held))
        yield pa.RecordBatch.from_pylist(files, pa.schema([("file", pa.string()), ("tokens", pa.int64()), ("bytes", pa.int64())]))

    make_folder(folder)
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(rows.mapInArrow(write, "file string, tokens long, bytes long"))


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in the files of a folder: ``file, doc_id, in_file, n_tokens, ids``.

    ``in_file`` counts the ids before the document in its file; ``ids`` are little-endian unsigned 32-bit
    integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data = content.as_py()
                found, ids = rans.read_directory(data)[0], rans.decode(data).astype("<u4")
                sizes = found["doc_tokens"]
                starts = np.cumsum(sizes) - sizes
                offsets = np.concatenate((starts, [len(ids)])) * 4
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([name] * len(sizes)),
                        pa.array(found["doc_ids"], mask=found["doc_known"] == 0),
                        pa.array(starts),
                        pa.array(sizes),
                        pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets.astype("<i8")), pa.py_buffer(ids)]).cast(pa.binary()),
                    ],
                    ["file", "doc_id", "in_file", "n_tokens", "ids"],
                )

    contents = spark.read.format("binaryFile").load(folder).select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    return contents.mapInArrow(read, "file string, doc_id long, in_file long, n_tokens long, ids binary")


def with_starts(docs: DataFrame, files: DataFrame) -> DataFrame:
    """``docs`` of an archive with ``start``, the ids of all documents before each, instead of ``file, in_file``."""
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one short row for each file
    first = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first"))
    return docs.join(first, "file").withColumn("start", F.col("first") + F.col("in_file")).drop("file", "in_file", "first")


def read_archive(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Every document of the archive that ``write_archive`` wrote, returning ``files``: ``doc_id, n_tokens, ids, start``."""
    return with_starts(read_files(spark, folder), files)
