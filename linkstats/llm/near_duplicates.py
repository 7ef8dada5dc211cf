"""SimHash near-duplicates by multi-index hashing.

A document's 64-bit fingerprint takes, for each bit, the majority over the
hashes of its word shingles, so texts that share most shingles differ in few
bits. Fingerprints within ``max_bits`` are linked, and linked documents form
groups.

The search never compares all pairs. A fingerprint is cut into ``SEGMENTS``
segments; two fingerprints within ``max_bits`` are within
``max_bits // SEGMENTS`` in at least one of them. Each fingerprint therefore
looks up every value of that small Hamming ball around each of its segments in
a table of segment values, and the complete distance of what it finds is
checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linkstats.llm.corpus import checkpointed, read_table
from linkstats.network.components import components

SEED = 42
SEGMENTS = 2
SEGMENT_BITS = 64 // SEGMENTS
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The SimHash of a text: 0 without words; a text shorter than a shingle is one shingle."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 else iter([b" ".join(words)])
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    ones = np.zeros(64, np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        some = np.fromiter(hashes, np.dtype("<u8"), min(HASHES_AT_ONCE, n - start))
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fingerprint`` of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(x.as_buffer() and x.as_buffer().to_pybytes(), shingle_words) for x in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def linked_fingerprints(table: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` between the ``node`` values of distinct fingerprints at most ``max_bits`` bits apart.

    Of two segments within reach of each other only the smaller one looks the
    other up, so that a pair is fetched about once per matching segment.
    """
    radius = max_bits // SEGMENTS
    flips = [sum(1 << bit for bit in bits) for size in range(radius + 1) for bits in combinations(range(SEGMENT_BITS), size)]
    segment = [F.shiftrightunsigned("fingerprint", SEGMENT_BITS * k).bitwiseAND((1 << SEGMENT_BITS) - 1) for k in range(SEGMENTS)]
    entries = table.select("node", "fingerprint", F.posexplode(F.array(*segment)).alias("segment", "value"))
    probes = (
        entries.select("segment", F.col("node").alias("a"), F.col("fingerprint").alias("probe"), "value", F.explode(F.array(*map(F.lit, flips))).alias("flip"))
        .withColumn("near", F.col("value").bitwiseXOR(F.col("flip")))
        .where("near >= value")
        .select("segment", F.col("near").alias("value"), "a", "probe", "flip")
    )
    found = probes.join(entries, ["segment", "value"]).where((F.col("flip") != 0) | (F.col("a") < F.col("node")))
    return found.where(F.bit_count(F.col("probe").bitwiseXOR(F.col("fingerprint"))) <= max_bits).select("a", F.col("node").alias("b"))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest document of its group.

    Documents with the same fingerprint (exact copies, and all texts without
    words, null ones included) meet in one row before the search, so the size of
    a group of copies costs nothing. A document with a null ``doc_id`` keeps its
    fingerprint and takes the group of its fingerprint; further columns are
    ignored, and an empty table gives an empty result.
    """
    marked = checkpointed(fingerprints(documents, shingle_words))
    table = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    groups = components(linked_fingerprints(table.where("node IS NOT NULL"), max_bits))
    named = table.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_each_group(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents, all columns kept, without near copies of an earlier one: from each group the smallest ``doc_id`` stays.

    Rows that repeat an id count as one document and stay or go together;
    documents with a null id stay.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_bits)
    return documents.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*documents.columns)


def near_duplicates_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
