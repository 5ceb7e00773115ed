"""Packs documents as token ids into rows of equal length.

Documents longer than a row are split into pieces without loss. Pieces are
placed best-fit decreasing: longest first, each into the open row with the
least room that still suffices. A segment tree over the possible amounts of
room finds that row.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from quotelake.llm.token_counts import VOCABULARY, read_ranks
from quotelake.llm.words import find_words, hash_words, small_batches, text_bytes
from quotelake.sources.tables import read_table

ROW = 2048
#: Tokens that a task holds and packs together.
GROUP = 1 << 22
_KNOWN_WORDS = 600_000

#: How the vocabulary's texts are cut before pieces are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SCHEMA = """input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<bigint>, offsets array<bigint>"""


class RoomTree:
    """Open rows by the room they have left."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.count = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """A row with the least room of at least ``need``, and that room."""
        node = need + self.size
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.size
        self._change(room, -1)
        return self.rows[room].pop(), room


def best_fit(lengths: list[int], row: int) -> list[list[int]]:
    """Which pieces go into each row, longest first; no length exceeds ``row``."""
    tree, rows = RoomTree(row), []
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = tree.take(lengths[piece])
        if found is None:
            rows.append([])
            found = len(rows) - 1, row
        rows[found[0]].append(piece)
        if found[1] > lengths[piece]:
            tree.put(found[0], found[1] - lengths[piece])
    return rows


class Encoder:
    """Token ids of whole batches; each different word, with the white space before it, is encoded once."""

    def __init__(self, ranks: dict[bytes, int], end: int):
        self.ranks, self.end, self.known, self.encoding = ranks, end, {}, None

    def _ids(self, raw: bytes) -> bytes:
        ids = self.known.get(raw)
        if ids is None:
            if self.encoding is None:
                self.encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=self.ranks,
                                                  special_tokens={})
            if len(self.known) >= _KNOWN_WORDS:
                self.known = {}
            ids = self.known[raw] = np.array(self.encoding.encode_ordinary(raw.decode()), np.int32).tobytes()
        return ids

    def texts(self, column: pa.Array) -> list[np.ndarray]:
        """The ids of each text, closed by the end token."""
        data, rows = text_bytes(column)
        _, ends, first = find_words(data, rows)
        filled = np.flatnonzero(np.diff(first))
        ends[first[filled + 1] - 1] = rows[filled + 1]
        starts = np.concatenate([[0], ends])[:len(ends)]
        starts[first[filled]] = rows[filled]
        _, sample, which = np.unique(hash_words(data, starts, ends), return_index=True, return_inverse=True)
        raw = data.tobytes()
        parts = [self._ids(raw[a:b]) for a, b in zip(starts[sample].tolist(), ends[sample].tolist(), strict=True)]
        sizes = np.array([len(p) for p in parts], np.int64) // 4
        pool = np.frombuffer(b"".join(parts), np.int32)
        at, total = (np.cumsum(sizes) - sizes)[which], np.concatenate([[0], np.cumsum(sizes[which])])
        flat = pool[np.repeat(at - total[:-1], sizes[which]) + np.arange(total[-1])]
        cuts, close = total[first], np.array([self.end], np.int32)
        blank = {int(i): self._ids(raw[rows[i]:rows[i + 1]]) for i in np.flatnonzero(
            (np.diff(first) == 0) & (np.diff(rows) > 0))}
        return [np.concatenate([np.frombuffer(blank[i], np.int32) if i in blank else flat[a:b], close])
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]


def _packed(pieces: list[tuple[int | None, int, np.ndarray]], row: int, end: int) -> pa.RecordBatch:
    out: list[list] = [[], [], [], [], []]
    for chosen in best_fit([len(p[2]) for p in pieces], row):
        held = [pieces[i] for i in chosen]
        ids, places = np.full(row, end, "<i4"), np.zeros(row, "<i4")
        cuts = np.concatenate([[0], np.cumsum([len(p[2]) for p in held])])
        ids[:cuts[-1]] = np.concatenate([p[2] for p in held])
        places[:cuts[-1]] = np.concatenate([np.arange(len(p[2])) for p in held])
        for column, value in zip(out, (ids.tobytes(), places.tobytes(), cuts.tolist(), [p[0] for p in held],
                                       [p[1] for p in held]), strict=True):
            column.append(value)
    types = [pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types, strict=True)],
                                      names=["input_ids", "position_ids", "cu_seqlens", "doc_ids", "offsets"])


def packed_rows(docs: DataFrame, ranks: dict[bytes, int], end: int, row: int = ROW) -> DataFrame:
    """Rows of ``row`` token ids holding all texts of ``docs`` (``doc_id, text``; other columns are ignored).

    ``input_ids`` and ``position_ids`` are little-endian 32-bit numbers; rows
    stacked up form the matrices a trainer reads. Positions start at 0 in every
    piece. ``cu_seqlens`` gives where pieces start and the last one ends; what
    follows is filled with ``end``. ``doc_ids`` and ``offsets`` name the document
    of each piece and its first token there. Every text is closed by ``end``; an
    empty one is that token alone. Null texts are left out. A task packs about
    ``GROUP`` tokens at a time. The encoder is broadcast (a vocabulary's size),
    so that a worker process keeps the words it knows from task to task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(ranks, end))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pieces, held = shared.value, [], 0
        for batch in small_batches(batches, "text"):
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.texts(batch.column("text")), strict=True):
                pieces += [(doc, at, ids[at:at + row]) for at in range(0, len(ids), row)]
                held += len(ids)
            if held >= GROUP:
                yield _packed(pieces, row, end)
                pieces, held = [], 0
        if pieces:
            yield _packed(pieces, row, end)

    return docs.select("doc_id", "text").where("text is not null").mapInArrow(run, SCHEMA)


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``packed_rows`` with the byte-level vocabulary in ``tokenizer_dir``, by default the variable TOKENIZER_DIR."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    return packed_rows(docs, ranks, end=len(ranks))


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored documents, packed."""
    return packed_documents(read_table(spark, data_dir, "documents"))
