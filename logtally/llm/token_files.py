"""Token ids as Parquet files that can be read by document, column and page.

Ids are a list column with a dictionary; numbers that rise from row to row are
delta-encoded.  Files, row groups and pages follow the order of ``doc_id``, and each
page has its least and greatest values in the page index, so a reader that wants
some documents, or only their lengths, skips the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtally.llm.tables import read
from logtally.llm.tokens import END_ID, encoder, ids_crc32, tokenizer_file
from logtally.llm.words import text_batches
from logtally.session import run_dir

ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 1000


def write_tokens(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Write ``doc_id, shard, shard_start, n_tokens, ids`` in ascending order of ``doc_id``.

    A shard is one file; ``shard_start`` counts the ids before the document in it.  The
    end id follows each text.  A missing text has the end id only.  Rows with one
    ``doc_id`` are ordered by a hash of the text, as Spark sends a sample of the sort keys to
    the driver.  ``path`` must not exist.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        frames = (b.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get) for b in batches)
        for batch in text_batches(frames):
            ids = [x + end for x in encoder(tokenizer).encode(batch["text"].tolist())]
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
            # The ids go to Spark as one buffer, without an object for each document.
            flat = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(batch["doc_id"], pa.int64()), pa.array(np.full(len(ids), shard, np.int32)),
                 pa.array(start + ends[:-1]), pa.array(np.diff(ends)),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)],
                ["doc_id", "shard", "shard_start", "n_tokens", "ids"])
            start += int(ends[-1])

    options = {"parquet.block.size": ROW_GROUP_BYTES, "parquet.page.row.count.limit": PAGE_ROWS,
               "parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary": "true",
               "compression": "zstd"}
    options |= {f"parquet.enable.dictionary#{name}": "false"
                for name in ("doc_id", "shard_start", "n_tokens")}
    order = ["doc_id", F.xxhash64("text")]
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange(*order)
     .sortWithinPartitions(*order)
     .mapInArrow(encode, "doc_id long, shard int, shard_start long, n_tokens long, ids array<int>")
     .write.options(**options).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``, where ``start`` counts the ids before in all files."""
    rows = spark.read.parquet(path)
    shards = rows.groupBy(F.col("shard").alias("in_shard")).agg(F.sum("n_tokens").alias("n"))
    shards = shards.select("in_shard", (F.sum("n").over(Window.orderBy("in_shard"))
                                        - F.col("n")).alias("before"))
    return rows.join(F.broadcast(shards), F.col("shard") == F.col("in_shard")).select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents and describe them as read from the files."""
    path = run_dir(spark, "tokens")
    write_tokens(read(spark, data_dir, "documents"), path, tokenizer_file())

    @F.pandas_udf("long")
    def checksum(ids: pd.Series) -> pd.Series:
        return ids.map(ids_crc32)

    return read_tokens(spark, path).select("doc_id", "start", "n_tokens",
                                           checksum("ids").alias("ids_crc32"))
