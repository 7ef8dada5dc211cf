"""Finding benchmark questions and answers inside documents.

All benchmark items are reduced to lower-case words without punctuation. What
counts as benchmark text is every run of ``window`` of an item's words, its
*windows*. Each window holds one of the half as long *seeds* into which the item
is cut, and these go into one Aho-Corasick automaton. Each document is scanned
once; where a seed stands, the windows around it are looked up, and what is found
is mapped back to the words and bytes of the original text.

A benchmark too large for one automaton is handled in blocks, each with an
automaton and a scan of its own, so memory doesn't grow with the benchmark.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm.corpus import PLAIN, each_text, free_name, plain_words, read_table, stored, text_pieces

#: Benchmark text for one automaton, which takes some forty times as much memory in each worker.
BLOCK_BYTES = 8 << 20

RUN = pa.struct([(name, pa.int64()) for name in ("first_word", "end_word", "first", "end")])
RUNS = "array<struct<first_word:long,end_word:long,first:long,end:long>>"


Run = tuple[int, int, int, int]


def spaces_in(plain: bytes) -> np.ndarray:
    """Where the spaces around the words are; word ``i`` stands between the spaces ``i`` and ``i + 1``."""
    return np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)


def united(runs: list[Run]) -> list[Run]:
    """Runs of words in order, those that touch or overlap as one."""
    joined = []
    for run in sorted(runs):
        if joined and run[0] <= joined[-1][1]:
            first_word, end_word, first, end = joined[-1]
            joined[-1] = first_word, max(end_word, run[1]), first, max(end, run[3])
        else:
            joined.append(run)
    return joined


class Windows:
    """The windows of some benchmark items, given as ``(id, plain words)``. Each worker prepares what finds them once."""

    def __init__(self, items: list[tuple[str, bytes]], size: int):
        self.items, self.size, self.seed = items, size, (size + 1) // 2

    def __getstate__(self) -> dict:
        return {"items": self.items, "size": self.size, "seed": self.seed}

    @cached_property
    def short(self) -> dict[bytes, set[str]]:
        """The items that are shorter than a window, by their text."""
        short = defaultdict(set)
        for item_id, plain in self.items:
            if plain.count(b" ") <= self.size:
                short[plain].add(item_id)
        return short

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds every seed and short item, and tells how many words it has."""
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for plain in self.short:
            automaton.add_word(plain.decode("latin-1"), plain.count(b" ") - 1)
        for _, plain in self.items:
            if plain not in self.short:
                cuts = spaces_in(plain)[:: self.seed].tolist()
                for start, end in zip(cuts, cuts[1:]):
                    automaton.add_word(plain[start : end + 1].decode("latin-1"), self.seed)
        automaton.make_automaton()
        return automaton

    @cached_property
    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all windows in order, and the number of the item that each belongs to."""
        hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for number, (_, plain) in enumerate(self.items):
            if plain not in self.short:
                spaces = spaces_in(plain).tolist()
                own = {xxhash.xxh3_64_intdigest(plain[start : end + 1]) for start, end in zip(spaces, spaces[self.size :])}
                hashes.append(np.fromiter(own, np.uint64, len(own)))
                owners.append(np.full(len(own), number))
        hashes, owners = np.concatenate(hashes), np.concatenate(owners)
        order = np.argsort(hashes)
        return hashes[order], owners[order]

    def find(self, text: bytes) -> tuple[int, list[str], list[Run]]:
        """The text's words, the items found, and the runs of words and bytes that windows cover."""
        plain = plain_words(text)
        n_words = max(0, plain.count(b" ") - 1)
        found = list(self.automaton.iter(plain.decode("latin-1"))) if self.items and plain else []
        if not found:
            return n_words, [], []
        spaces = spaces_in(plain)
        last, lengths = np.array(found).T
        stops = np.searchsorted(spaces, last)
        items, covered = set(), np.zeros(n_words + 2, np.int64)

        def cover(start: int, length: int) -> None:
            covered[start] += 1
            covered[start + length] -= 1

        for stop, length in zip(stops.tolist(), lengths.tolist()) if self.short else ():
            own = self.short.get(plain[spaces[stop - length] : spaces[stop] + 1])
            if own:
                items |= own
                cover(stop - length, length)

        around = np.arange(self.size - self.seed + 1)
        starts = np.unique(stops[lengths == self.seed][:, None] - self.seed - around)
        starts = starts[(starts >= 0) & (starts + self.size <= n_words)]
        windows = [plain[a : b + 1] for a, b in zip(spaces[starts].tolist(), spaces[starts + self.size].tolist())]
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, windows), np.uint64, len(windows))
        first, end = (np.searchsorted(self.table[0], hashes, side) for side in ("left", "right"))
        known = {}
        for i in np.flatnonzero(first < end).tolist():
            window = windows[i]
            if window not in known:
                owners = (self.items[number] for number in self.table[1][first[i] : end[i]].tolist())
                known[window] = {item_id for item_id, item in owners if window in item}
                items |= known[window]
            if known[window]:
                cover(int(starts[i]), self.size)

        runs = np.flatnonzero(np.diff(np.cumsum(covered) > 0, prepend=False)).reshape(-1, 2)
        if not len(runs):
            return n_words, [], []
        letters = np.frombuffer(text.translate(PLAIN), np.uint8) != 32
        bounds = np.flatnonzero(np.diff(letters, prepend=False, append=False)).reshape(-1, 2)
        return n_words, sorted(items), [(a, b, int(bounds[a, 0]), int(bounds[b - 1, 1])) for a, b in runs.tolist()]


def stretches(plain: bytes, size: int, most: int) -> Iterator[bytes]:
    """An item's words in stretches of about ``most`` bytes, which overlap so that each window lies whole in one."""
    while len(plain) > most:
        end = back = plain.rfind(b" ", 0, most)
        for _ in range(size - 1):
            back = plain.rfind(b" ", 0, max(0, back))
        if back <= 0:
            break
        yield plain[: end + 1]
        plain = plain[back:]
    yield plain


def benchmark_blocks(benchmark: DataFrame, window: int, block_bytes: int) -> list[Broadcast]:
    """The benchmark's windows in blocks of bounded size; only one at a time is held here. Null texts and ids are left out."""
    context = benchmark.sparkSession.sparkContext
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).where("item_id IS NOT NULL AND text IS NOT NULL")
    blocks, waiting, held = [], [], 0
    for item_id, text in items.toLocalIterator():
        for part in stretches(plain_words(bytes(text)), window, block_bytes):
            if held and held + len(part) > block_bytes:
                blocks.append(context.broadcast(Windows(waiting, window)))
                waiting, held = [], 0
            if part:
                waiting.append((item_id, part))
                held += len(part)
    return [*blocks, context.broadcast(Windows(waiting, window))]


def hits(block: Broadcast) -> Column:
    """Per ``text``: its words, the block's items that it holds, and where."""

    @F.arrow_udf(f"struct<n_words:long,items:array<string>,runs:{RUNS}>")
    def find(texts: pa.Array) -> pa.Array:
        found = [block.value.find(text) for piece in text_pieces(texts) for text in each_text(piece)]
        n_words, items, runs = zip(*found)
        runs = [[dict(zip(RUN.names, run)) for run in own] for own in runs]
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(items, pa.list_(pa.string())), pa.array(runs, pa.list_(RUN))], ["n_words", "items", "runs"])

    return find(F.coalesce("text", F.lit("")))


def united_runs(runs: pa.Array) -> pa.Array:
    """:func:`united` for the runs that several blocks found in a document."""
    return pa.array([[dict(zip(RUN.names, run)) for run in united([tuple(run.values()) for run in own])] for own in runs.to_pylist()], pa.list_(RUN))


def with_hits(documents: DataFrame, benchmark: DataFrame, window: int, block_bytes: int) -> tuple[DataFrame, str]:
    """The documents with what :func:`hits` finds in a further column, and that column's name."""
    blocks, name = benchmark_blocks(benchmark, window, block_bytes), free_name(documents, "found")
    if len(blocks) == 1:
        return documents.withColumn(name, hits(blocks[0])), name
    row = free_name(documents, "row")
    documents = stored(documents.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    found = reduce(DataFrame.unionAll, (documents.select(row, hits(block).alias("found")).select(row, "found.*") for block in blocks))
    found = found.groupBy(row).agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), F.flatten(F.collect_list("runs")).alias("runs")
    )
    found = found.select(row, F.struct("n_words", "items", F.arrow_udf(united_runs, RUNS)("runs").alias("runs")).alias(name))
    return documents.join(found, row).drop(row), name


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document ``n_words``, ``n_hit`` (words inside a window), the ``items`` found, and ``spans`` (the hits' bytes).

    An item of fewer than ``window`` words is one window of its own; an item or
    document that is null or has no words matches nothing. Further columns are
    ignored, and repeated documents are judged each on its own.
    """
    found, name = with_hits(documents.select("doc_id", "text"), benchmark, window, block_bytes)
    n_hit = F.aggregate("runs", F.lit(0).cast("long"), lambda total, run: total + run.end_word - run.first_word)
    spans = F.transform("runs", lambda run: F.struct(run.first.alias("first"), run.end.alias("end")))
    return found.select("doc_id", f"{name}.*").select("doc_id", "n_words", n_hit.alias("n_hit"), "items", spans.alias("spans"))


def without_benchmark_text(documents: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents, all columns kept, that hold no benchmark text."""
    found, name = with_hits(documents, benchmark, window, block_bytes)
    return found.where(F.size(f"{name}.runs") == 0).drop(name)


def benchmark_text_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold benchmark text, and how much."""
    found = find_benchmark_text(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
