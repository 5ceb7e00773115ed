"""Counts the pieces of greedy longest-match tokenisation without building them.

The vocabulary is a trie with failure links. Where no longer piece fits, a
state's link leads to what is left once its longest pieces are taken off, and
the state knows how many those are. Each byte of a word is read once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quotelake.llm.words import find_words, hash_words, small_batches, text_bytes
from quotelake.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
_KNOWN_WORDS = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The pieces of a vocabulary file (a piece in base64 and its id on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


class PieceCounter:
    """Counts the longest-match pieces of a word; single bytes are pieces in any case."""

    def __init__(self, pieces: list[bytes]):
        self.next: dict[int, int] = {}
        whole = {0}
        size = 1
        for piece in {*pieces, *(bytes([b]) for b in range(256))} - {b""}:
            state = 0
            for byte in piece:
                edge = state << 8 | byte
                if edge not in self.next:
                    self.next[edge] = size
                    size += 1
                state = self.next[edge]
            whole.add(state)
        self.rest, self.taken = [0] * size, [0] * size
        level = [0]
        children: dict[int, list[tuple[int, int]]] = {}
        for edge, state in self.next.items():
            children.setdefault(edge >> 8, []).append((edge & 255, state))
        while level:
            below = []
            for parent in level:
                for byte, state in children.get(parent, ()):
                    below.append(state)
                    if state in whole:
                        self.taken[state] = 1
                    else:
                        self.rest[state], self.taken[state] = self._follow(
                            self.rest[parent], byte, self.taken[parent])
            level = below
        self.known: dict[bytes, int] = {}

    def _follow(self, state: int, byte: int, count: int) -> tuple[int, int]:
        while (following := self.next.get(state << 8 | byte)) is None:
            count += self.taken[state]
            state = self.rest[state]
        return following, count

    def count(self, word: bytes) -> int:
        known = self.known.get(word)
        if known is None:
            state = known = 0
            for byte in word:
                state, known = self._follow(state, byte, known)
            while state:
                known += self.taken[state]
                state = self.rest[state]
            if len(self.known) >= _KNOWN_WORDS:
                self.known = {}
            self.known[word] = known
        return known


def token_counts(docs: DataFrame, pieces: list[bytes]) -> DataFrame:
    """``doc_id, n_bytes, n_words, n_tokens`` for every row of ``docs`` (``doc_id, text``; others are ignored).

    Words stand between white space; each is read with one space before it, as
    vocabularies with word-initial pieces expect. Null and empty texts count 0.
    """
    counter = PieceCounter(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            data, rows = text_bytes(batch.column("text"))
            starts, ends, first = find_words(data, rows)
            _, sample, which = np.unique(hash_words(data, starts, ends), return_index=True, return_inverse=True)
            raw = data.tobytes()
            counts = np.array([counter.count(b" " + raw[a:b]) for a, b in zip(
                starts[sample].tolist(), ends[sample].tolist(), strict=True)], np.int64)
            total = np.concatenate([[0], np.cumsum(counts[which])]) if len(starts) else np.zeros(1, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(rows)), pa.array(np.diff(first)),
                 pa.array(np.diff(total[first]))], names=["doc_id", "n_bytes", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_bytes bigint, n_words bigint, n_tokens bigint")


def token_count_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the stored documents; ``tokenizer_dir`` defaults to the variable TOKENIZER_DIR."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    return token_counts(read_table(spark, data_dir, "documents"), list(ranks))
