"""Packing token ids into fixed training sequences: concatenate all documents and cut.

A first pass tokenizes every document and notes how many ids precede it in its
partition. The partitions' totals, summed in order, then give each document its
place in one endless row of ids, and a second pass cuts that row every
``length`` ids. Documents are never moved between tasks, and only the last
sequence has room left.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkstats.llm.corpus import pieces, read_table, stored
from linkstats.llm.word_tokens import word_tokenizer

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
TEXT_BYTES = 12 << 20


def tokenized(documents: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Every document's ids, its end id last, with its partition and the ids before it there. A null text has only the end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = word_tokenizer(tokenizer), 0
        for piece in pieces(batches, "text", TEXT_BYTES):
            flat, sizes = encoder.encode(piece.column(2))
            ends = np.cumsum(sizes + 1)
            ids = np.full(int(ends[-1]), end_id, "<u4")
            inner = np.ones(len(ids), bool)
            inner[ends - 1] = False
            ids[inner] = flat
            small = ids.astype("<u2") if ids.max() < 1 << 16 else ids
            bounds = np.concatenate([[0], ends]) * small.itemsize
            column = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(bounds), pa.py_buffer(small)])
            yield pa.RecordBatch.from_arrays([piece.column(0), piece.column(1), pa.array(before + ends - sizes - 1), pa.array(sizes + 1), column.cast(pa.binary())], ["doc_id", "part", "before", "doc_tokens", "ids"])
            before += int(ends[-1])
        encoder.known.clear()

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", F.spark_partition_id().alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"doc_id {kind}, part int, before long, doc_tokens long, ids binary")


def pack(documents: DataFrame, tokenizer: str, length: int = 2048, end_id: int = END_ID) -> DataFrame:
    """Cut all documents into sequences of ``length`` ids; one row per piece of a document in a sequence.

    ``ids`` holds the piece's ids as little-endian unsigned 32-bit numbers,
    ``start`` how many of its document's ids precede it, ``sequence_id`` and
    ``offset`` its place. An empty table gives no sequence; further columns are
    ignored, and repeated documents are packed as often as they occur.
    """
    ids = stored(tokenized(documents, tokenizer, end_id), "token-ids")
    totals = ids.groupBy("part").agg(F.sum("doc_tokens").alias("total")).orderBy("part").collect()
    firsts = dict(zip((row.part for row in totals), np.cumsum([0, *(row.total for row in totals)]).tolist()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "ids"):
            rows = []
            for doc_id, part, before, tokens, data in zip(*(column.to_pylist() for column in piece.columns)):
                own = np.frombuffer(data, "<u2" if len(data) == 2 * tokens else "<u4").astype("<u4")
                first, start = firsts[part] + before, 0
                while start < tokens:
                    sequence, offset = divmod(first + start, length)
                    stop = min(tokens, start + length - offset)
                    rows.append((doc_id, start, stop - start, tokens, sequence, offset, own[start:stop].tobytes()))
                    start = stop
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (piece.schema[0].type, *[pa.int64()] * 5, pa.binary()))], names)

    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    schema = T.StructType([ids.schema["doc_id"], *(T.StructField(x, T.LongType()) for x in names[1:6]), T.StructField("ids", T.BinaryType())])
    return ids.select("doc_id", "part", "before", "doc_tokens", "ids").mapInArrow(cut, schema)


def packed_of_folder(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 ids, each piece's ids told by their crc32."""
    packed = pack(read_table(spark, folder, "documents"), os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
