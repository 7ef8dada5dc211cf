"""Scoring texts by an interpolated, modified Kneser-Ney word-pair model.

The model is counted on Spark in two shuffles. Tasks first count the word pairs
of their own texts and deal them out by a hash of the whole pair, so a frequent
word never gathers in one task. What a bucket of pairs knows about single words
(how often they occur, after how many different words, and before how many) is
summed in a second shuffle by word.

Both tables are stored as sorted arrays of hashes with their counts, one file
per bucket, in the session's shared folder. Scoring tasks map these files into
memory and look their texts up with binary searches, so the model's size is not
bound by a worker's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm.corpus import in_remainder, pieces, read_table, text_bytes
from linkstats.llm.hash_tables import HashTables, dealt, store, summed, unpacked
from linkstats.llm.words import find_words, hash_words, mixed
from linkstats.session import new_folder

KEY_BITS = 48
END, BEGIN = 1, 2
PAIRS_AT_ONCE = 3_000_000
WORD_COUNTS = ("tokens", "befores", "afters", "once", "twice", "more")


@dataclass(frozen=True)
class Model:
    """Where the tables lie, and the figures that hold for the whole corpus."""

    folder: str
    buckets: int
    tokens: int
    words: int
    pairs: int
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    word_classes: tuple[int, ...]


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token of the texts (their words, then one end each): its key, the key before it, and its text's number."""
    data, bounds = text_bytes(texts)
    starts, ends, owner = find_words(data, bounds)
    keys = (hash_words(data, starts, ends) >> np.uint64(64 - KEY_BITS)) | np.uint64(4)
    each = np.bincount(owner, minlength=len(texts)) + 1
    last = np.cumsum(each) - 1
    token = np.full(len(keys) + len(texts), END, np.uint64)
    inner = np.ones(len(token), bool)
    inner[last] = False
    token[inner] = keys
    before = np.empty_like(token)
    before[1:] = token[:-1]
    before[last - each + 1] = BEGIN
    return token, before, np.repeat(np.arange(len(texts)), each)


def pair_keys(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mixed(mixed(before) + token)


def discounts(once: int, twice: int, thrice: int, four: int) -> tuple[float, ...]:
    """What is taken from counts of 0, 1, 2 and more, by how many keys have each count.

    A corpus too small to show one of the counts gets the plain discount of one half.
    """
    if not (once and twice and thrice and four):
        return 0.0, 0.5, 0.5, 0.5
    y = once / (once + 2 * twice)
    found = (1 - 2 * y * twice / once, 2 - 3 * y * thrice / twice, 3 - 4 * y * four / thrice)
    return 0.0, *(min(max(d, 0.05), most) for d, most in zip(found, (0.95, 1.95, 2.95)))


def train(documents: DataFrame) -> Model:
    """Count the pair model over all texts of ``documents``; a null text is an empty one."""
    spark = documents.sparkSession
    folder = new_folder(spark, "pair-model")
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"))
    buckets = 2 * max(4, texts.rdd.getNumPartitions())

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0

        def out() -> Iterator[pa.RecordBatch]:
            token, before = (np.concatenate(c) for c in zip(*waiting))
            keys = pair_keys(before, token)
            order = np.argsort(keys)
            keys, token, before = keys[order], token[order], before[order]
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            counts = np.diff(np.append(first, len(keys)))
            yield from dealt(keys[first], buckets, [(before[first], 6), (token[first], 6), (counts, 4)])

        for piece in pieces(batches, "text"):
            token, before, _ = tokens_of(piece.column(0))
            waiting.append((token, before))
            held += len(token)
            if held > PAIRS_AT_ONCE:
                yield from out()
                waiting, held = [], 0
        if held:
            yield from out()

    def store_pairs(group: pa.Table) -> pa.Table:
        before, token, counts = (np.concatenate([unpacked(row[i], size) for row in group["columns"].to_pylist()]) for i, size in enumerate((6, 6, 4)))
        keys = pair_keys(before, token)
        order = np.argsort(keys)
        first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        before, token, counts = before[order][first], token[order][first], np.add.reduceat(counts[order], first)
        store(folder, f"pairs-{group['bucket'][0].as_py()}", {"keys": keys[order][first], "values": counts.astype("<u4")})
        none = np.zeros(len(token), np.uint64)
        one = none + np.uint64(1)
        as_token = (token, counts, one, none, none, none, none)
        as_context = (before, none, none, counts, one * (counts == 1), one * (counts == 2), one * (counts > 2))
        words, *sums = summed(*(np.concatenate(c) for c in zip(as_token, as_context)))
        order = np.argsort(mixed(words))
        rows = pa.Table.from_batches(dealt(mixed(words)[order], buckets, [(words[order], 6), *((c[order], 6) for c in sums)]))
        classes = np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5]
        found = pa.array([[0, len(token), *map(int, classes)], *[None] * (rows.num_rows - 1)], pa.list_(pa.int64()))
        return rows.append_column("found", found)

    def store_words(group: pa.Table) -> pa.Table:
        rows = group["columns"].to_pylist()
        words, *sums = summed(*(np.concatenate([unpacked(row[i], 6) for row in rows]) for i in range(1 + len(WORD_COUNTS))))
        order = np.argsort(mixed(words))
        store(folder, f"words-{group['bucket'][0].as_py()}", {"keys": mixed(words)[order], "values": np.stack(sums, axis=1)[order].astype("<i8")})
        tokens, befores = sums[0], sums[1]
        classes = np.bincount(np.minimum(befores, 5).astype(np.int64), minlength=6)[1:5]
        return pa.table({"found": pa.array([[int(tokens.sum()), int((tokens > 0).sum()), *map(int, classes), int((befores > 2).sum())]], pa.list_(pa.int64()))})

    pairs = texts.mapInArrow(count_pairs, "bucket int, columns array<binary>")
    singles = pairs.groupBy("bucket").applyInArrow(store_pairs, "bucket int, columns array<binary>, found array<long>")
    path = f"{folder}-found"
    singles.write.parquet(path)
    singles = spark.read.parquet(path)
    of_pairs = singles.where("found IS NOT NULL").select(*(F.sum(F.col("found")[i]) for i in range(1, 6))).first()
    of_words = singles.select("bucket", "columns").groupBy("bucket").applyInArrow(store_words, "found array<long>")
    of_words = of_words.agg(*(F.sum(F.col("found")[i]) for i in range(7))).first()
    n_pairs, *pair_classes = (int(x or 0) for x in of_pairs)
    tokens, words, once, twice, thrice, four, more = (int(x or 0) for x in of_words)
    return Model(folder, buckets, tokens, words, n_pairs, discounts(*pair_classes), discounts(once, twice, thrice, four), (once, twice, more))


def token_scores(model: Model, tables: HashTables, token: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each token occurs in the corpus, and the model's probability of it after the one before.

    Words that the corpus lacks share the probability of one further word.
    """
    count, befores = tables.rows("words", mixed(token), "<i8", len(WORD_COUNTS))[:, :2].T
    spread = sum(d * n for d, n in zip(model.word_discounts[1:], model.word_classes))
    taken = np.array(model.word_discounts)[np.minimum(befores, 3)]
    after_any = (befores - taken + spread / (model.words + 1)) / max(1, model.pairs) if model.pairs else np.ones(len(token))
    context = tables.rows("words", mixed(before), "<i8", len(WORD_COUNTS))
    total = context[:, 2]
    pair = tables.rows("pairs", pair_keys(before, token), "<u4")[:, 0].astype(np.int64)
    taken = np.array(model.pair_discounts)[np.minimum(pair, 3)]
    left = context[:, 3:] @ np.array(model.pair_discounts[1:])
    return count, np.where(total > 0, (pair - taken + left * after_any) / np.maximum(total, 1), after_any)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Every text's token count, known tokens, and log10 probability by single-word counts and by the model.

    A null text is an empty one, whose only token is its end.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = HashTables(model.folder, model.buckets)
        for piece in pieces(batches, "text"):
            token, before, owner = tokens_of(piece.column(1))
            count, chance = token_scores(model, tables, token, before)
            total = lambda x: np.bincount(owner, x, piece.num_rows)
            base = np.log10((count + 1) / (model.tokens + model.words + 1))
            columns = [piece.column(0), *map(pa.array, (total(None), total(count > 0).astype(np.int64), total(base), total(np.log10(chance))))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")


def language_model_scores(documents: DataFrame, folds: int = 7, held_out: int = 2) -> DataFrame:
    """Score all documents by a model of those outside the held-out fold.

    A document's fold is crc32 of its ``doc_id`` as text, modulo ``folds``.
    """
    model = train(documents.where(~in_remainder("doc_id", folds, held_out)))
    scored = score(documents, model)
    return scored.select("doc_id", in_remainder("doc_id", folds, held_out).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def scores_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The language-model score of every document."""
    return language_model_scores(read_table(spark, folder, "documents"))
