"""Removing text that repeats earlier text, byte for byte, across a whole corpus.

A byte is removed if a string of 100 bytes around it also starts earlier: in a
document with a smaller id, or before it in its own. Strings never cross
documents.

Each string ("window") is assigned to the smallest hash among its 37-byte parts.
Equal windows have equal parts, so they share this key wherever they stand, and
neighbouring windows mostly share theirs too: a document becomes a row of short
*stretches* of text, each with a key.

1. The keys that occur more than once are counted and stored as a sorted table.
2. Only stretches with such a key are gathered, by key. Copies of one stretch
   meet as one row that knows the earliest place. Stretches that share a key and
   differ are cut to what they can have in common, and a suffix array over them
   brings equal windows side by side; all but the earliest of each are marked.
3. A last walk over the documents looks its stretches up and drops the bytes.

The texts themselves are never shuffled. A key with very many stretches, such as
the edge of a passage that a third of all documents hold, is split into single
windows, which meet by their own hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm.corpus import free_name, pieces, read_table, text_bytes
from linkstats.llm.hash_tables import HashTables, bucket_of, dealt, store, summed, unpacked
from linkstats.llm.suffix_array import suffix_array
from linkstats.llm.words import mixed
from linkstats.session import new_folder

WINDOW = 100
PART = 37
#: Parts of a window, and so the most neighbouring windows that one part serves, unless the text repeats itself at once.
PARTS = WINDOW - PART + 1
#: Minima of neighbours this far apart, one after another, give those of PARTS neighbours.
STEPS = (1, 2, 4, 8, 16, 32)
MANY_STRETCHES = 10_000
SORTED_BYTES = 256 << 10
BYTE = mixed(np.arange(1, 257))
FACTORS = mixed(np.arange(300, 310)) | np.uint64(1)


@dataclass
class Stretches:
    """Runs of windows with one key: first byte, number of windows, key, and a hash of the text they span.

    Keys are hashed once more, since smallest hashes crowd at the low end.
    """

    first: np.ndarray
    windows: np.ndarray
    key: np.ndarray
    content: np.ndarray

    def where(self, chosen: np.ndarray) -> Stretches:
        return Stretches(self.first[chosen], self.windows[chosen], self.key[chosen], self.content[chosen])


class Windows:
    """The hashes of all windows and parts of some texts."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data = data
        short = BYTE[data]
        for k in range(5):
            short = short[: -(1 << k)] * FACTORS[k] + short[1 << k :]
        longer = short[:-32] * FACTORS[5] + short[32:]
        self.window = mixed(longer[:-36] * FACTORS[6] + longer[36:])
        self.part = mixed(short[: 32 - PART] * FACTORS[9] + short[PART - 32 :])
        inside = np.ones(len(self.window) + 1, bool)
        inside[-1] = False
        for back in range(1, WINDOW):
            ends = bounds[1:-1] - back
            inside[ends[(ends >= 0) & (ends < len(inside))]] = False
        starts = bounds[:-1][np.diff(bounds) >= WINDOW]
        smallest = self.part
        for step in STEPS:
            smallest = np.minimum(smallest[:-step], smallest[step:])
        self.smallest = smallest
        change = np.ones(len(inside), bool)
        change[1:-1] = smallest[1:] != smallest[:-1]
        change[1:] |= inside[1:] != inside[:-1]
        change[starts] = True
        first = np.flatnonzero(change)
        windows = np.diff(np.append(first, len(inside)))
        first, windows = first[inside[first]], windows[inside[first]]
        times = -(-windows // PARTS)
        part = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
        first, windows = np.repeat(first, times) + part * PARTS, np.minimum(PARTS, np.repeat(windows, times) - part * PARTS)
        self.stretches = Stretches(first, windows, mixed(smallest[first]), self._content(first, windows))

    def _content(self, first: np.ndarray, windows: np.ndarray) -> np.ndarray:
        return mixed(self.window[first] * FACTORS[7] + self.window[first + windows - 1] * FACTORS[8] + windows.astype(np.uint64))

    def single(self, some: Stretches) -> Stretches:
        """The windows of some stretches, each a stretch of its own whose key is its own hash."""
        offset = np.arange(int(some.windows.sum())) - np.repeat(np.cumsum(some.windows) - some.windows, some.windows)
        first = np.repeat(some.first, some.windows) + offset
        one = np.ones(len(first), np.int64)
        return Stretches(first, one, self.window[first], self._content(first, one))

    def repeated(self, tables: HashTables, many: int) -> Stretches:
        """The stretches whose key occurs elsewhere; those of very frequent keys as single windows."""
        count = tables.rows("keys", self.stretches.key, "<u4")[:, 0]
        few, single = self.stretches.where((count > 0) & (count <= many)), self.single(self.stretches.where(count > many))
        return Stretches(*(np.concatenate([getattr(x, name) for x in (few, single)]) for name in ("first", "windows", "key", "content")))

    def anchors(self, some: Stretches) -> tuple[np.ndarray, np.ndarray]:
        """Where in each stretch the part with its key begins, and whether it occurs there again.

        Only parts that are the smallest of some window come into question: those
        that no window around them falls short of.
        """
        size = len(self.smallest)
        highest = np.concatenate([np.zeros(PARTS - 1, np.uint64), self.smallest, np.zeros(PARTS - 1, np.uint64)])
        for step in STEPS:
            highest = np.maximum(highest[:-step], highest[step:])
        places = np.flatnonzero(self.part[: size + PARTS - 1] == highest[: size + PARTS - 1])
        keys, number = np.unique(mixed(self.part[places]), return_inverse=True)
        entries = np.sort((number << 32) + places)
        wanted = np.searchsorted(keys, some.key) << 32
        at = np.searchsorted(entries, wanted + some.first)
        following = np.append(entries, np.iinfo(np.int64).max)[at + 1]
        return entries[at] - wanted - some.first, following <= wanted + some.first + some.windows + PARTS - 2


def windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, Windows | None]]:
    for piece in pieces(batches, "text"):
        data, bounds = text_bytes(piece.column(1))
        yield piece, data, bounds, Windows(data, bounds) if len(data) >= WINDOW else None


def common_lengths(keys: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """How many first bytes each text shares with another text of the same key, at most."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    table = np.array(texts, f"S{max(1, lengths.max())}")
    # The table fills texts up with NULs, so texts that differ only by such at their end need their lengths compared.
    order = np.lexsort((lengths, table, keys))
    letters = table[order].view(np.uint8).reshape(len(texts), -1)
    same = np.ones((len(texts) - 1, letters.shape[1] + 1), bool)
    same[:, :-1] = letters[1:] == letters[:-1]
    same[:, -1] = False
    shared = np.minimum(same.argmin(1), np.minimum(lengths[order][1:], lengths[order][:-1])) * (keys[order][1:] == keys[order][:-1])
    longest = np.zeros(len(texts), np.int64)
    longest[order] = np.maximum(np.append(0, shared), np.append(shared, 0))
    return longest


def equal_windows(texts: list[bytes]) -> np.ndarray:
    """A number for every byte of the joined texts (one byte between each two): equal for equal windows that begin there."""
    joined = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(lengths + 1) - 1
    symbols = joined.astype(np.int64) + 2
    symbols[ends] = 1
    symbols[-1] = 0
    begins = np.ones(len(joined), bool)
    for back in range(WINDOW):
        begins[ends - np.minimum(back, lengths)] = False
    order = np.array(suffix_array(symbols.tolist()))
    order = order[begins[order]]
    number = np.zeros(len(joined), np.int64)
    new = np.ones(len(order), bool)
    for start in range(1, len(order), 1 << 16):
        some = order[start - 1 : start + (1 << 16)]
        text = np.lib.stride_tricks.sliding_window_view(joined, WINDOW)[some]
        new[start : start + (1 << 16)] = (text[1:] != text[:-1]).any(1)
    number[order] = np.cumsum(new)
    return number


def earlier_windows(key: np.ndarray, again: np.ndarray, windows: np.ndarray, anchor: np.ndarray, texts: list[bytes], doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For each of some differing stretches, as bits, which of its windows occur earlier in one of them.

    Windows of different keys are never equal, so the suffix array is built over
    blocks of whole keys. Stretches are cut to what they share around the part
    with their key, unless one of that key holds the part again: others may then
    equal it around either place.
    """
    again = np.isin(key, key[again])
    left = common_lengths(key, [text[:a][::-1] for text, a in zip(texts, anchor.tolist())])
    right = common_lengths(key, [text[a:] for text, a in zip(texts, anchor.tolist())])
    low = np.where(again, 0, np.maximum(0, anchor - left))
    high = np.where(again, windows, np.minimum(windows, anchor + right - WINDOW + 1))
    marks = np.zeros(len(texts), np.uint64)
    some = np.flatnonzero(high > low)
    if not len(some):
        return marks
    some = some[np.argsort(key[some], kind="stable")]
    shared: dict[bytes, int] = {}
    blocks, last = [0], None
    own = np.empty(len(some), np.int64)
    held = 0
    for n, i in enumerate(some.tolist()):
        if key[i] != last and held > SORTED_BYTES:
            blocks.append(len(shared))
            held = 0
        last, text = key[i], texts[i][low[i] : high[i] + WINDOW - 1]
        own[n] = shared.setdefault(text, len(shared))
        held += len(text) * (own[n] == len(shared) - 1)
    distinct = list(shared)
    number = np.concatenate([equal_windows(distinct[a:b]) + (a << 32) for a, b in zip(blocks, [*blocks[1:], len(distinct)]) if b > a])
    starts = np.cumsum([0, *(len(text) + 1 for text in distinct)])[own]
    each = (high - low)[some]
    offset = np.arange(int(each.sum())) - np.repeat(np.cumsum(each) - each, each)
    owner, bit = np.repeat(some, each), np.repeat(low[some], each) + offset
    found = number[np.repeat(starts, each) + offset]
    order = np.lexsort((place[owner] + bit, doc[owner], found))
    later = order[1:][found[order][1:] == found[order][:-1]]
    np.add.at(marks, owner[later], np.uint64(1) << bit[later].astype(np.uint64))
    return marks


@dataclass(frozen=True)
class Repeats:
    """Where the table of repeated stretches lies."""

    folder: str
    buckets: int
    many: int


def find_repeats(documents: DataFrame, many: int = MANY_STRETCHES) -> Repeats:
    """Store, for every stretch of text whose key repeats, its earliest place and which of its windows occur earlier still."""
    folder = new_folder(documents.sparkSession, "repeats")
    texts = documents.select(*order_and_text())
    buckets = 4 * max(4, texts.rdd.getNumPartitions())

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, found in windows_of(batches):
            if found:
                own = found.stretches
                _, again = found.anchors(own)
                keys, counts = summed(own.key, 1 + again.astype(np.uint64))
                distinct = own.key[np.unique(own.content, return_index=True)[1]]
                _, kinds = summed(distinct, np.ones(len(distinct), np.uint64))
                yield from dealt(keys, buckets, [(keys, 8), (counts, 4), (kinds, 4)])

    def store_keys(group: pa.Table) -> pa.Table:
        keys, counts, kinds = summed(*(np.concatenate([unpacked(row[i], size) for row in group["columns"].to_pylist()]) for i, size in enumerate((8, 4, 4))))
        store(folder, f"keys-{group['bucket'][0].as_py()}", {"keys": keys[counts > 1], "values": kinds[counts > 1].astype("<u4")})
        return pa.table({"rows": [len(keys)]})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = HashTables(folder, buckets)
        for piece, data, bounds, found in windows_of(batches):
            if not found or not len((own := found.repeated(tables, many)).first):
                continue
            text = np.searchsorted(bounds, own.first, side="right") - 1
            doc, place = piece.column(0).to_numpy()[text], own.first - bounds[text]
            order = np.lexsort((place, doc, own.content, own.key))
            same = (own.content[order][1:] == own.content[order][:-1]) & (own.key[order][1:] == own.key[order][:-1])
            order = order[np.append(True, ~same)]
            own = own.where(order)
            anchor, again = np.zeros(len(order), np.int64), np.zeros(len(order), bool)
            shared = own.key != found.window[own.first]
            anchor[shared], again[shared] = found.anchors(own.where(shared))
            lengths = own.windows + WINDOW - 1
            ends = np.cumsum(lengths)
            letters = data[np.arange(ends[-1]) + np.repeat(own.first - ends + lengths, lengths)]
            texts = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(letters)])
            signed = (own.key.view(np.int64), own.content.view(np.int64), doc[order], place[order])
            columns = [pa.array(bucket_of(own.key, buckets).astype(np.int32)), *map(pa.array, signed), pa.array(anchor.astype(np.int32)), pa.array(again), texts]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "key", "content", "doc", "place", "anchor", "again", "text"])

    def resolve(group: pa.Table) -> pa.Table:
        key, content, doc, place, anchor, again = (group[name].to_numpy() for name in ("key", "content", "doc", "place", "anchor", "again"))
        order = np.lexsort((place, doc, content, key))
        order = order[np.append(True, (content[order][1:] != content[order][:-1]) | (key[order][1:] != key[order][:-1]))]
        alike = key[order][1:] == key[order][:-1]
        marks = np.zeros(len(order), np.uint64)
        some = np.flatnonzero(np.append(False, alike) | np.append(alike, False) | again[order])
        if len(some):
            rows = order[some]
            texts = group["text"].take(rows).to_pylist()
            windows = np.fromiter(map(len, texts), np.int64, len(texts)) - WINDOW + 1
            marks[some] = earlier_windows(key[rows], again[rows], windows, anchor[rows].astype(np.int64), texts, doc[rows], place[rows])
        by_content = np.argsort(content[order].view(np.uint64))
        order, marks = order[by_content], marks[by_content]
        values = np.stack([doc[order], place[order], marks.view(np.int64), np.ones(len(order), np.int64)], axis=1)
        store(folder, f"stretches-{group['bucket'][0].as_py()}", {"keys": content[order].view(np.uint64), "values": values})
        return pa.table({"rows": [len(order)]})

    counted = texts.mapInArrow(count_keys, "bucket int, columns array<binary>").groupBy("bucket").applyInArrow(store_keys, "rows long")
    counted.agg(F.sum("rows")).first()
    kinds = "bucket int, key long, content long, doc long, place long, anchor int, again boolean, text binary"
    texts.mapInArrow(gather, kinds).groupBy("bucket").applyInArrow(resolve, "rows long").agg(F.sum("rows")).first()
    return Repeats(folder, buckets, many)


def order_and_text() -> tuple[Column, Column]:
    """The number by which documents are ordered, and their text; a null id comes last, and a null text is empty."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"), F.coalesce("text", F.lit("")).alias("text")


def repeated_bytes(tables: HashTables, many: int, doc: np.ndarray, bounds: np.ndarray, found: Windows) -> np.ndarray:
    """Which bytes of some texts are to go."""
    own = found.repeated(tables, many)
    first_doc, first_place, marks, known = tables.rows("stretches", own.content, "<i8", 4, own.key).T
    text = np.searchsorted(bounds, own.first, side="right") - 1
    earliest = (first_doc == doc[text]) & (first_place == own.first - bounds[text])
    change = np.zeros(len(found.data) + 1, np.int64)
    whole = own.where((known > 0) & ~earliest)
    np.add.at(change, whole.first, 1)
    np.add.at(change, whole.first + whole.windows + WINDOW - 1, -1)
    partly, marks = own.where(earliest & (marks != 0)), marks[earliest & (marks != 0)].view(np.uint64)
    for bit in range(PARTS):
        at = partly.first[(marks >> np.uint64(bit)) & np.uint64(1) > 0] + bit
        np.add.at(change, at, 1)
        np.add.at(change, at + WINDOW, -1)
    return np.cumsum(change[:-1]) > 0


def cut_repeats(documents: DataFrame, many: int, whole_characters: bool = False) -> Column:
    """Per document: ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept``, on request only whole characters."""
    repeats = find_repeats(documents, many)

    @F.arrow_udf("struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>")
    def cut(docs: pa.Array, texts: pa.Array) -> pa.Array:
        tables, cuts = HashTables(repeats.folder, repeats.buckets), []
        batch = pa.RecordBatch.from_arrays([docs, texts], ["doc", "text"])
        for piece, data, bounds, found in windows_of(iter([batch])):
            gone = repeated_bytes(tables, repeats.many, piece.column(0).to_numpy(), bounds, found) if found else np.zeros(len(data), bool)
            begins = gone & ~np.append(False, gone[:-1])
            firsts = bounds[:-1][np.diff(bounds) > 0]
            begins[firsts] = gone[firsts]
            removed, spans = (np.diff(np.append(0, np.cumsum(x))[bounds]) for x in (gone, begins))
            ends = bounds - np.append(0, np.cumsum(removed))
            kept = pa.Array.from_buffers(pa.binary(), len(removed), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[~gone])])
            if whole_characters and removed.any():
                kept = pa.array([text.decode("utf-8", "ignore").encode() for text in kept.to_pylist()], pa.binary())
            cuts.append(pa.StructArray.from_arrays([pa.array(np.diff(bounds)), pa.array(removed), pa.array(spans), kept], ["n_bytes", "n_removed", "n_spans", "kept"]))
        return pa.concat_arrays(cuts)

    # Spark repeats calls that it takes for deterministic, once for a filter and once for what passes it.
    return cut.asNondeterministic()(*order_and_text())


def without_repeats(documents: DataFrame, many: int = MANY_STRETCHES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the remaining bytes.

    Documents are ordered by ``doc_id``, which must be an integer; null ids come
    last. Rows that repeat an id are one document to this order: where they
    also repeat its text, neither loses it to the other. A null text is empty,
    further columns are ignored, and an empty table gives an empty result.
    """
    return documents.select("doc_id", cut_repeats(documents, many).alias("cut")).select("doc_id", "cut.*")


def texts_without_repeats(documents: DataFrame, many: int = MANY_STRETCHES) -> DataFrame:
    """The documents, all columns kept, with what repeats earlier text cut out of ``text``.

    A document that held nothing else goes altogether. A character that a cut
    leaves incomplete is dropped.
    """
    name = free_name(documents, "cut")
    cut = documents.withColumn(name, cut_repeats(documents, many, whole_characters=True))
    text = F.when(F.col(name).n_removed == 0, F.col("text")).otherwise(F.col(name).kept.cast("string"))
    left = (F.col(name).n_removed == 0) | (F.col(name).n_removed < F.col(name).n_bytes)
    return cut.where(left).withColumn("text", text).select(*documents.columns)


def repeats_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what remains."""
    cut = without_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
