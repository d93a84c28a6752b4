"""Token ids as flat binary files for memory-mapped training input.

A folder of token files holds, for each part, ``part-N.ids`` (unsigned
little-endian integers, 16 bits if the vocabulary allows), ``part-N.offsets``
(64-bit: where each document starts within the part, and the part's length)
and ``part-N.docs`` (64-bit document ids), plus the Parquet table ``parts``
with the base of every part: the number of ids in all parts before it.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from basketry.llm.tokens import encoded_documents, tokenizer_path
from basketry.session import checkpoint_path


def write_token_files(documents: DataFrame, folder: str, tokenizer: str | None = None,
                      parts: int | None = None) -> None:
    """Tokenize every text and write the ids in ascending ``doc_id`` order to ``folder``,
    a new folder in storage that all executors reach (any path or URI that
    pyarrow opens). A null or empty text is its end id alone. A task writes
    under a name of its own and renames at its end, so a repeated or
    speculative task leaves the same files."""
    spark = documents.sparkSession
    path = tokenizer_path(tokenizer)
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        part, own = TaskContext.get().partitionId(), uuid.uuid4().hex
        name = f"part-{part:06d}"
        docs: list[int] = []
        sizes: list[int] = [0]
        width = 2
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{name}.ids.{own}") as out:
            for keys, ids in encoded_documents(frames, path):
                out.write(np.concatenate(ids).tobytes())
                docs += keys
                sizes += map(len, ids)
                width = ids[0].itemsize
        for kind, values in (("offsets", np.cumsum(sizes)), ("docs", np.array(docs))):
            with store.open_output_stream(f"{root}/{name}.{kind}.{own}") as out:
                out.write(values.astype("<i8").tobytes())
        for kind in ("ids", "offsets", "docs"):
            store.move(f"{root}/{name}.{kind}.{own}", f"{root}/{name}.{kind}")
        yield pd.DataFrame({"part": [part], "name": [name], "n_ids": [sum(sizes)], "width": [width]})

    written = (documents.select("doc_id", "text").repartitionByRange(parts, "doc_id")
               .sortWithinPartitions("doc_id").mapInPandas(write, "part int, name string, n_ids long, width int")
               .toPandas().sort_values("part"))  # one row per part
    written["base"] = written["n_ids"].cumsum() - written["n_ids"]
    spark.createDataFrame(written[["part", "name", "n_ids", "width", "base"]],
                          "part int, name string, n_ids long, width int, base long") \
        .coalesce(1).write.parquet(f"{folder}/parts")


def _mapped(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    if store.get_file_info(path).size == 0:
        return np.zeros(0, dtype=dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype=dtype)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a folder of token files: ``doc_id``, ``start`` (ids of
    all documents before it), ``n_tokens`` and ``ids_crc32`` (CRC-32 of its ids
    as little-endian unsigned 32-bit integers). Parts are read side by side."""
    parts = spark.read.parquet(f"{folder}/parts")
    count = max(1, parts.count())

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for frame in frames:
            for row in frame.itertuples():
                ids = _mapped(store, f"{root}/{row.name}.ids", f"<u{row.width}")
                offsets = np.asarray(_mapped(store, f"{root}/{row.name}.offsets", "<i8"))
                yield pd.DataFrame({
                    "doc_id": np.array(_mapped(store, f"{root}/{row.name}.docs", "<i8")),
                    "start": row.base + offsets[:-1], "n_tokens": np.diff(offsets),
                    "ids_crc32": [zlib.crc32(ids[a:b].astype("<u4").tobytes())
                                  for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]})

    return parts.repartitionByRange(count, "part").mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_digest(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the documents to a new folder of token files below the shared checkpoint
    folder and describe every document from what the files hold."""
    spark = documents.sparkSession
    folder = checkpoint_path(spark, f"token-files-{uuid.uuid4().hex}")
    write_token_files(documents, folder, tokenizer)
    return read_token_files(spark, folder)
