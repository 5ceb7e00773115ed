"""Removes passages that an earlier document already holds, with suffix automata.

Windows of words are routed by their smallest word-run hash, so equal windows
of all documents reach the same shard of the corpus. Each shard's passages go
through one suffix automaton in the order of their documents: a passage is
first streamed over the automaton of the earlier ones, which gives for every
word the longest match ending there, and is then added to it. Passages whose
hash occurs in one document only can't repeat and are left out beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.graph import sent_whole, stored
from quotelake.llm.words import find_words, hash_runs, hash_words, small_batches, text_bytes
from quotelake.sources.tables import read_table

SPAN, GRAM = 13, 3

#: Up to so many documents with something to remove (about 50 bytes each) are sent to every executor.
BROADCAST_ROWS = 1_000_000

_PASSAGE = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("text_key", pa.int64()), ("start", pa.int32()),
                      ("words", pa.binary())])
_REMOVED = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])


def _passages(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of the batch, and row, key, first word and end of its longest runs of windows with one key.

    A window's key is the smallest of the word-run hashes in it.
    """
    data, rows = text_bytes(batch.column("text"))
    starts, ends, first = find_words(data, rows)
    hashes = hash_words(data, starts, ends)
    low, width = hash_runs(hashes, GRAM), 1
    while width < SPAN - GRAM + 1:
        step = min(width, SPAN - GRAM + 1 - width)
        low, width = np.minimum(low[:-step], low[step:]), width + step
    row = np.repeat(np.arange(batch.num_rows), np.diff(first))[:len(low)]
    inside = np.arange(len(low)) + SPAN <= first[row + 1]
    fresh = np.ones(len(low), bool)
    fresh[1:] = (low[1:] != low[:-1]) | (row[1:] != row[:-1])
    begins = np.flatnonzero(inside & fresh)
    last = np.flatnonzero(inside & np.append(fresh[1:] | ~inside[1:], True)[:len(low)])
    return hashes, row[begins], low[begins].view(np.int64), begins - first[row[begins]], last + SPAN - begins


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        _, row, key, _, _ = _passages(batch)
        yield pa.RecordBatch.from_arrays([pa.array(key), batch.column("doc_id").take(pa.array(row))],
                                         names=["key", "doc_id"])


def _wanted_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        hashes, row, key, start, length = _passages(batch)
        symbols = hashes.astype(np.uint32)
        first = find_words(*text_bytes(batch.column("text")))[2]
        wanted = batch.column("wanted")
        bounds, flat = wanted.offsets.to_numpy(), wanted.values.to_numpy()
        cuts = np.searchsorted(row, np.arange(batch.num_rows + 1))
        keep = np.concatenate([np.isin(key[a:b], flat[x:y]) for a, b, x, y in zip(
            cuts[:-1], cuts[1:], bounds[:-1], bounds[1:], strict=True)])
        row, key, start, length = row[keep], key[keep], start[keep], length[keep]
        begin = (first[row] + start).tolist()
        texts = [symbols[a:a + n].tobytes() for a, n in zip(begin, length.tolist(), strict=True)]
        at = pa.array(row)
        yield pa.RecordBatch.from_arrays(
            [pa.array(key), batch.column("doc_id").take(at), batch.column("text_key").take(at),
             pa.array(start, pa.int32()), pa.array(texts, pa.binary())], schema=_PASSAGE)


class SuffixAutomaton:
    """Recognises every run of words of the passages added to it."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            last = self._extend(last, word)

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = None
        if known is None:
            new = self._state({}, self.length[last] + 1, 0)
            while last >= 0 and word not in self.next[last]:
                self.next[last][word] = new
                last = self.link[last]
            if last < 0:
                return new
            known = self.next[last][word]
            if self.length[known] == self.length[last] + 1:
                self.link[new] = known
                return new
        copy = self._state(dict(self.next[known]), self.length[last] + 1, self.link[known])
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        self.link[known] = copy
        if new is None:
            return copy
        self.link[new] = copy
        return new

    def _state(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def spans(self, words: list[int], least: int) -> list[tuple[int, int]]:
        """The widest spans of ``words`` covered by known runs of at least ``least`` words."""
        out: list[tuple[int, int]] = []
        state = matched = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            if matched >= least:
                start = end - least
                if out and out[-1][1] >= start:
                    out[-1] = (out[-1][0], end)
                else:
                    out.append((start, end))
        return out


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans that an earlier document holds too; the rows come sorted by key and document."""
    shard, document = None, None
    earlier, added, waiting = SuffixAutomaton(), set(), set()
    for batch in batches:
        out = []
        for key, doc, text, start, raw in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != shard:
                shard, document, earlier, added, waiting = key, doc, SuffixAutomaton(), set(), set()
            elif doc != document:
                for passage in waiting - added:
                    earlier.add(np.frombuffer(passage, np.uint32).tolist())
                added |= waiting
                document, waiting = doc, set()
            if raw in added:
                out.append((doc, text, start, start + len(raw) // 4))
                continue
            if added:
                found = earlier.spans(np.frombuffer(raw, np.uint32).tolist(), SPAN)
                out.extend((doc, text, start + a, start + b) for a, b in found)
            waiting.add(raw)
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out, strict=True), _REMOVED.types, strict=True)], schema=_REMOVED)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, spans``: the word spans of each document that an earlier one holds.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored.
    A span is made of runs of ``SPAN`` words that also occur in a document with
    a smaller doc_id. Only documents with such spans are listed. Rows without a
    doc_id have no place in the order: they lose nothing and remove nothing.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).where("doc_id is not null")
    holders = Window.partitionBy("key")
    wanted = (docs.select("doc_id", "text").mapInArrow(_keys, "key bigint, doc_id bigint")
              .withColumn("low", F.min("doc_id").over(holders)).withColumn("high", F.max("doc_id").over(holders))
              .where("low < high").groupBy("doc_id").agg(F.collect_set("key").alias("wanted")))
    passages = docs.join(wanted, "doc_id").select("doc_id", "text_key", "text", "wanted").mapInArrow(
        _wanted_passages, "key bigint, doc_id bigint, text_key bigint, start int, words binary")
    return (passages.repartition("key").sortWithinPartitions("key", "doc_id")
            .mapInArrow(_repeats, "doc_id bigint, text_key bigint, start int, end int")
            .groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
            .select("doc_id", "text_key", F.aggregate(
                "spans", F.array().cast("array<struct<start:int,end:int>>"), lambda a, s: F.when(
                    F.coalesce(F.get(a, F.size(a) - 1)["end"] >= s["start"], F.lit(False)),
                    F.concat(F.slice(a, 1, F.greatest(F.size(a) - 1, F.lit(0))), F.array(F.struct(
                        F.get(a, F.size(a) - 1)["start"].alias("start"),
                        F.greatest(F.get(a, F.size(a) - 1)["end"], s["end"]).alias("end")))))
                .otherwise(F.concat(a, F.array(s)))).alias("spans")))


def _kept_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        kept, total, removed = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            words = (text or "").encode().split()
            total.append(len(words))
            for span in reversed(spans or []):
                del words[span["start"]:span["end"]]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
            pa.array(kept, pa.binary())], names=["doc_id", "n_words", "n_removed", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``doc_id, n_words, n_removed, kept``: the words left, joined by one space, in UTF-8.

    Null and empty texts have no words. Rows that repeat another with the same
    doc_id are treated like it.
    """
    spans = sent_whole(stored(repeated_spans(docs), "spans"), BROADCAST_ROWS)
    same = F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("d.text_key") == F.col("s.text_key"))
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).alias("d").join(
        spans.alias("s"), same, "left").select("d.doc_id", "text", "spans").mapInArrow(
            _kept_words, "doc_id bigint, n_words bigint, n_removed bigint, kept binary")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every stored document, as a digest."""
    return without_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
