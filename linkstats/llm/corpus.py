"""What the corpus operations share: reading tables, walking texts in bounded pieces, storing intermediate tables."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.session import new_folder, shared_root

PIECE_BYTES = 2 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Later steps then read the written table: an executor that is lost takes no
    results with it, and expensive steps run once.
    """
    spark = df.sparkSession
    path = new_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """A small intermediate table, written to the shared checkpoint folder to cut its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def in_remainder(doc_id: str, modulus: int, remainder: int):
    """Whether crc32 of the document's id, as text, leaves ``remainder``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % modulus == remainder


def pieces(batches: Iterator[pa.RecordBatch], column: int, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece take about ``most`` bytes; a longer text stands alone."""
    for batch in batches:
        start = 0
        ends = text_offsets(batch.column(column))
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + most, side="right")) - 1
            stop = max(start + 1, stop)
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()


def text_pieces(texts: pa.Array) -> Iterator[pa.Array]:
    """Cut an array of texts as :func:`pieces` does."""
    for piece in pieces(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text"):
        yield piece.column(0)


def text_offsets(texts: pa.Array) -> np.ndarray:
    """Where each text begins and the last one ends, counted in the array's own bytes."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32) if len(texts) else np.zeros(1, np.int64)
    return offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of an array as one byte array, with the bounds of each text in it; a null text is empty."""
    offsets = text_offsets(texts)
    data = texts.buffers()[2] if len(texts) else None
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


#: ASCII letters in lower case and digits stay, as do all bytes of other letters; whatever else is ASCII separates words.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def plain_words(text: bytes | None) -> bytes:
    """The words of a UTF-8 text in lower case without punctuation, each between single spaces."""
    words = (text or b"").translate(PLAIN).split()
    return b" %b " % b" ".join(words) if words else b""


def each_text(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    data, bounds = text_bytes(column)
    whole = memoryview(data)
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        yield bytes(whole[start:stop])
