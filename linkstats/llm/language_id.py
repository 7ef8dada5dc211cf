"""Language identification by compression: prediction by partial matching over bytes.

Each language has a tree of byte contexts of up to two bytes. A context gives
every byte seen after it a code length by its count; for other bytes it pays an
escape and asks the next shorter context, leaving out the bytes it has ruled
out. The statistics are frozen after training, so the code length of a byte
depends on the byte and its context alone, and the exact length of a whole text
is a sum of table entries. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm.corpus import free_name, in_remainder, pieces, read_table, text_bytes, text_pieces

UNDETERMINED = "und"
#: Symbols: 0 for ASCII that is no letter, 1 to 26 for letters in either case, then all bytes of non-ASCII characters.
SYMBOL = np.array([(b | 32) - 96 if chr(b).isalpha() and b < 128 else b - 101 if b > 127 else 0 for b in range(256)], np.uint8)
SYMBOLS = 155
BYTES_AT_ONCE = 1 << 20
LANGUAGES_AT_ONCE = 20


def contexts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For stretches of the texts: each byte's number among all (two symbols before, symbol) triples, and its text's number.

    What stands before a text counts as no letter.
    """
    data, bounds = text_bytes(texts)
    for start in range(0, len(data), BYTES_AT_ONCE):
        stop = min(len(data), start + BYTES_AT_ONCE)
        lead = min(2, start)
        symbols = np.concatenate([np.zeros(2 - lead, np.uint8), SYMBOL[data[start - lead : stop]]]).astype(np.int32)
        code = symbols[2:].copy()
        owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(np.clip(bounds, start, stop)))
        firsts = bounds[:-1][np.diff(bounds) > 0]
        for back, weight in ((1, SYMBOLS), (2, SYMBOLS**2)):
            before = symbols[2 - back : len(symbols) - back].copy()
            for k in range(back):
                own = firsts[(firsts + k >= start) & (firsts + k < stop)] + k - start
                before[own] = 0
            code += before * weight
        yield code, owner


class ByteContexts:
    """Frozen context statistics of all languages; each worker derives the code lengths once."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(counts)
        self.counts = counts

    def __getstate__(self) -> dict:
        return {"languages": self.languages, "counts": self.counts}

    @cached_property
    def bits(self) -> list[np.ndarray]:
        return [self._bits(*self.counts[language]) for language in self.languages]

    @staticmethod
    def _bits(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        after_two = np.zeros(SYMBOLS**3, np.float32)
        after_two[codes] = counts
        after_two = after_two.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
        chance = np.full(SYMBOLS, 1 / SYMBOLS, np.float32)
        for seen in (after_two.sum((0, 1), dtype=np.float64).astype(np.float32), after_two.sum(0), after_two):
            total, kinds = seen.sum(-1, keepdims=True), (seen > 0).sum(-1, keepdims=True)
            rest = np.where(seen > 0, 0, chance).sum(-1, keepdims=True)
            escape = np.where(rest > 0, kinds, 0)
            chance = np.where(seen > 0, seen / np.maximum(total + escape, 1), np.where(kinds > 0, escape / np.maximum(total + escape, 1) / np.maximum(rest, 1e-30), 1) * chance).astype(np.float32)
        return -np.log2(np.maximum(chance, 1e-30)).ravel()

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits for each text in each language."""
        total = np.zeros((len(self.languages), len(texts)))
        for code, owner in contexts(texts):
            for own, bits in zip(total, self.bits):
                own += np.bincount(owner, bits[code], len(texts))
        return total.T


def learn(documents: DataFrame) -> ByteContexts:
    """Context statistics from the whole texts of all documents with a ``lang``. Null texts and languages teach nothing."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}

        def out() -> Iterator[pa.RecordBatch]:
            for language, counts in held.items():
                codes = np.flatnonzero(counts)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(codes), pa.string()), "code": codes.astype(np.int32), "n": counts[codes].astype(np.int64)})
            held.clear()

        for piece in pieces(batches, "text"):
            languages = piece.column(1).dictionary_encode()
            own = languages.indices.to_numpy()
            for code, owner in contexts(piece.column(0)):
                for i, language in enumerate(languages.dictionary.to_pylist()):
                    counts = held.setdefault(language, np.zeros(SYMBOLS**3, np.uint32))
                    codes, found = np.unique(code[own[owner] == i], return_counts=True)
                    counts[codes] += found.astype(np.uint32)
            if len(held) > LANGUAGES_AT_ONCE:
                yield from out()
        yield from out()

    labelled = documents.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    found = labelled.mapInArrow(count, "lang string, code int, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    return ByteContexts({language: (rows["code"].to_numpy(), rows["n"].to_numpy()) for language, rows in found.groupby("lang")})


def with_letters(texts: pa.Array) -> np.ndarray:
    """Which texts hold a letter of any script."""
    data, bounds = text_bytes(texts)
    plain = np.flatnonzero((SYMBOL[data] > 0) & (SYMBOL[data] < 27))
    letters = np.diff(np.searchsorted(plain, bounds)) > 0
    for i in np.flatnonzero(~letters):
        letters[i] = any(map(str.isalpha, texts[i].as_py()))
    return letters


def language(model: ByteContexts, spark: SparkSession) -> Column:
    """Per ``text``: ``lang_pred``, its ``score``, the share of the winner when each language weighs 2 to the power of minus its bits,
    and ``gained``, the bits a byte that its code saves over one that knows no language.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when no language was learned. Of languages with equal codes the first
    by name wins.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double,gained:double>")
    def identify(texts: pa.Array) -> pa.Array:
        model, found = shared.value, []
        for piece in text_pieces(texts):
            bits = model.lengths(piece) if model.languages else np.zeros((len(piece), 1))
            score = 1 / np.exp2(np.maximum(bits.min(1)[:, None] - bits, -1000)).sum(1)
            known = with_letters(piece) & bool(model.languages)
            names = [model.languages[k] if ok else UNDETERMINED for k, ok in zip(bits.argmin(1), known)]
            gained = np.log2(SYMBOLS) - bits.min(1) / np.maximum(np.diff(text_bytes(piece)[1]), 1)
            found.append(pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0)), pa.array(gained)], ["lang_pred", "score", "gained"]))
        return pa.concat_arrays(found)

    # Spark repeats calls that it takes for deterministic, once for every field that is read.
    return identify.asNondeterministic()(F.coalesce("text", F.lit("")))


def training_documents(documents: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Those outside the held-out fold; a document's fold is crc32 of its ``doc_id`` as text, modulo ``folds``."""
    return documents.where(~in_remainder("doc_id", folds, held_out))


def predicted_languages(documents: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every document, learned from those outside the held-out fold.

    Columns other than ``doc_id``, ``text`` and ``lang`` are ignored, and
    repeated documents are judged each on its own.
    """
    model = learn(training_documents(documents, folds, held_out))
    found = language(model, documents.sparkSession).alias("found")
    return documents.select("doc_id", in_remainder("doc_id", folds, held_out).alias("held_out"), found).select("doc_id", "held_out", "found.lang_pred", "found.score")


def in_a_language(documents: DataFrame) -> DataFrame:
    """The documents, all columns kept, whose text is in a language.

    Texts without a letter go, and so do those that no learned language describes in fewer
    bits than bytes at random would take. Where no language can be
    learned, for want of labels, letters alone decide.
    """
    model = learn(training_documents(documents))
    if model.languages:
        name = free_name(documents, "language")
        found = documents.withColumn(name, language(model, documents.sparkSession))
        return found.where((F.col(name).lang_pred != UNDETERMINED) & (F.col(name).gained > 0)).select(*documents.columns)

    @F.arrow_udf("boolean")
    def lettered(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array(with_letters(piece)) for piece in text_pieces(texts)])

    return documents.where(lettered(F.coalesce("text", F.lit(""))))


def languages_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    return predicted_languages(read_table(spark, folder, "documents"))
