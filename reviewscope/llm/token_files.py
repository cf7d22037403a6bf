"""Writes the token ids of a document table as compressed files, and reads them back.

A file set is a Parquet folder in ascending key order. Each row is a run of whole documents:
their keys and sizes, and their ids as independent, checksummed blocks (see range_coder).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewscope.llm.range_coder import compress, decompress
from reviewscope.llm.text import slices, texts_of
from reviewscope.llm.token_ids import encoder

RUN_BYTES = 2 << 20  # of text in a row


def write_token_files(docs: DataFrame, path: str, vocabulary: str, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, close it with id 0, and write all ids to a new folder ``path``.

    Null and empty texts have the end id alone. Rows that repeat a key stand next to each other.
    """
    kept = docs.select(key, F.col(text).alias("__text")).repartitionByRange(F.col(key)).sortWithinPartitions(key)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, before = encoder(vocabulary), TaskContext.get().partitionId(), 0
        for number, rows in enumerate(slices(batches, "__text", RUN_BYTES)):
            ids, sizes = code.encode(texts_of(rows, "__text"))
            values = [[part], [number], [before], [len(ids)], [rows.column(0).to_pylist()], [sizes], [compress(ids)]]
            before += len(ids)
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names)

    names = ["part", "run", "before", "n_ids", "keys", "sizes", "blocks"]
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), None, pa.list_(pa.int64()), pa.binary()]
    kind = kept.dtypes[0][1]
    types[4] = pa.list_({"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind])
    schema = f"part int, run int, before long, n_ids long, keys array<{kind}>, sizes array<long>, blocks binary"
    kept.mapInArrow(run, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """(key, start, n_tokens, ids_crc32, ids): each document, and how many ids stand before it.

    ``ids_crc32`` is the checksum of its ids as little-endian 32-bit numbers.
    """
    files = spark.read.parquet(path)
    # One row for each partition that was written: few, whatever the size of the data.
    ends = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = ends.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    kind = dict(files.dtypes)["keys"][6:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1)
                sizes = row.column("sizes").flatten().to_numpy()
                ids = decompress(row.column("blocks")[0].as_py())
                ends = np.cumsum(sizes)
                data = ids.view(np.uint8)
                crc = [zlib.crc32(data[4 * (b - n) : 4 * b]) for b, n in zip(ends.tolist(), sizes.tolist())]
                columns = [row.column("keys").flatten(), pa.array(ends - sizes + row.column("before")[0].as_py()), pa.array(sizes), pa.array(crc, pa.int64()),
                           pa.array(np.full(len(sizes), row.column("part")[0].as_py(), np.int32))]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids.view(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, [key, "start", "n_tokens", "ids_crc32", "part"] + ["ids"] * with_ids)

    schema = f"`{key}` {kind}, start long, n_tokens long, ids_crc32 long, part int" + (", ids array<int>" if with_ids else "")
    found = files.select("part", "before", "keys", "sizes", "blocks").mapInArrow(run, schema).join(earlier, "part")
    return found.select(key, (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
