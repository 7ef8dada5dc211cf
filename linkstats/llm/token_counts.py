"""Counting word-piece tokens without building them.

Greedy longest-match word pieces are counted in one pass over a word's bytes.
The vocabulary is a trie. Where a word leaves the trie, a failure link leads to
the node that spells the rest of what was read after its longest pieces are
taken, and the link carries how many pieces that took.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm.corpus import pieces, read_table

VOCABULARY = "byte_bpe_50k.tiktoken"


class PieceCounter:
    """``pieces`` must hold every single byte that words may contain; a word that cannot be spelled counts as one piece."""

    def __init__(self, pieces: Iterator[bytes]):
        self.next: dict[tuple[int, int], int] = {}
        ends = set()
        nodes = 1
        for piece in pieces:
            node = 0
            for byte in piece:
                if (following := self.next.get((node, byte))) is None:
                    following = self.next[node, byte] = nodes
                    nodes += 1
                node = following
            ends.add(node)
        self.link, self.popped = [-1] * nodes, [0] * nodes
        children: list[list[tuple[int, int]]] = [[] for _ in range(nodes)]
        for (node, byte), child in self.next.items():
            children[node].append((byte, child))
        waiting = deque([0])
        while waiting:
            node = waiting.popleft()
            for byte, child in children[node]:
                waiting.append(child)
                if child in ends:
                    self.link[child], self.popped[child] = 0, 1
                    continue
                popped, back = self.popped[node], self.link[node]
                while back >= 0 and (back, byte) not in self.next:
                    popped += self.popped[back]
                    back = self.link[back]
                if back >= 0:
                    self.link[child], self.popped[child] = self.next[back, byte], popped

    def count(self, word: bytes) -> int:
        follow, link, popped = self.next.get, self.link, self.popped
        node = found = 0
        for byte in word:
            while (following := follow((node, byte))) is None:
                found += popped[node]
                node = link[node]
                if node < 0:
                    return 1
            node = following
        while node:
            found += popped[node]
            node = link[node]
            if node < 0:
                return 1
        return found


def read_vocabulary(path: str) -> list[bytes]:
    """The pieces of a rank file: one base64 piece and its rank a line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


@lru_cache(maxsize=1)
def counter_of(path: str) -> PieceCounter:
    return PieceCounter(read_vocabulary(path))


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``n_words`` and ``n_tokens`` of every whole text, each word counted with the space before it.

    ``vocabulary`` is a rank file that every worker can read. Null and empty
    texts have no tokens. Further columns are ignored, and repeated documents
    are counted each on its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = lru_cache(maxsize=200_000)(counter_of(vocabulary).count)
        for piece in pieces(batches, "text"):
            split = pc.ascii_split_whitespace(piece.column(1))
            words = split.flatten().dictionary_encode()
            each = np.fromiter((count(b" " + word.encode()) if word else 0 for word in words.dictionary.to_pylist()), np.int64, len(words.dictionary))
            each = each[words.indices.to_numpy()]
            bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
            totals = [pa.array(np.diff(np.concatenate([[0], np.cumsum(x)])[bounds])) for x in (each > 0, each)]
            yield pa.RecordBatch.from_arrays([piece.column(0), *totals], ["doc_id", "n_words", "n_tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, f"doc_id {kind}, n_words long, n_tokens long")


def token_counts_of_folder(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The word-piece count of every document."""
    return count_tokens(read_table(spark, folder, "documents"), os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY))
