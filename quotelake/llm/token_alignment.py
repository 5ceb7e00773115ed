"""Aligns the tokens that two tokenizers make of the same text.

Where a token of both ends at the same byte, the text can be cut; between two
such cuts stand the groups of tokens that correspond. Cuts are found by divide
and conquer: one near the middle by bisection, then those of both halves.

Neither tokenizer joins a word with the space before the next one, so words
are aligned one by one, and each different word only once per batch of texts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quotelake.llm.graph import stored
from quotelake.llm.packing import PATTERN
from quotelake.llm.words import hash_words, small_batches, text_bytes
from quotelake.sources.tables import read_table

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: Up to so many different pairs of tokens (17 bytes each) are sent to every executor.
MOST_PAIRS = 5_000_000
_KNOWN_WORDS = 600_000

#: Second-last and last bytes of white space outside ASCII, and of U+2581, which stands for a space in pieces.
_BLANK_ENDS = np.zeros((256, 256), bool)
for _char in "\x85\xa0\u1680\u180e\u2028\u2029\u202f\u205f\u2581\u3000\ufeff" + "".join(map(chr, range(0x2000, 0x200C))):
    _BLANK_ENDS[tuple(_char.encode()[-2:])] = True

COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def groups(first: np.ndarray, second: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Where both rows of tokens, given by where each token ends, have an end in common.

    ``parts`` holds the first token of each part to cut up, and the end of the
    last part. Returns the first token of every group, counted in ``first``.
    Each round halves all parts at once.
    """
    found, a, b = [parts[:-1]], parts[:-1], parts[1:]
    while len(a):
        cut, searching, away = np.zeros_like(a), np.flatnonzero(b - a > 1), 0
        while len(searching):
            near = (a[searching] + b[searching]) // 2 + (away + 1) // 2 * (1 if away % 2 else -1)
            inside = (near > a[searching]) & (near < b[searching])
            end = first[np.where(inside, near, 1) - 1]
            shared = inside & (second[np.searchsorted(second, end)] == end)
            cut[searching[shared]] = near[shared]
            away += 1
            searching = searching[~shared]
            searching = searching[b[searching] - a[searching] > away]
        halved = cut > 0
        found.append(cut[halved])
        a, b = np.concatenate([a[halved], cut[halved]]), np.concatenate([cut[halved], b[halved]])
    return np.sort(np.concatenate(found))


def links(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens that share a byte, as places in both rows: one pair for each different end."""
    ends = np.sort(np.concatenate([first, second]), kind="stable")
    ends = ends[np.diff(ends, prepend=-1) > 0]
    return np.searchsorted(first, ends), np.searchsorted(second, ends)


def _byte_of_sign() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 characters as themselves and other bytes from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Words:
    """Describes words by their tokens in both tokenizers, and keeps what it knows for the next batches."""

    def __init__(self, first: str, second: bytes):
        self.files, self.known, self.first = (first, second), {}, None

    def _describe(self, ids: list[np.ndarray], ends: list[np.ndarray], starts: list[np.ndarray]) -> list:
        """What to keep of each word, given all words' tokens in a row: ids, ends in bytes, and each word's first."""
        raise NotImplementedError

    def _load(self) -> None:
        signs = _byte_of_sign()
        ids = {bytes(signs[c] for c in token): i for token, i in json.loads(self.files[0])["model"]["vocab"].items()}
        self.first = tiktoken.Encoding("first", pat_str=PATTERN, mergeable_ranks=ids, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=self.files[1])
        pieces = map(self.second.id_to_piece, range(self.second.vocab_size()))
        self.bytes = [[b""] * (max(ids.values()) + 1), [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("\u2581", " ").encode()
            for i, piece in enumerate(pieces)]]
        for token, i in ids.items():
            self.bytes[0][i] = token
        self.lengths = [np.array([len(b) for b in side], np.int64) for side in self.bytes]

    def _tokens(self, words: list[bytes]) -> list[list[list[int]]]:
        """The ids of all words in both vocabularies."""
        texts = [w.decode() for w in words]
        return [list(map(self.first.encode_ordinary, texts)), self.second.encode([t[1:] for t in texts], num_threads=1)]

    def _sound(self, words: list[bytes], tokens: list[list[list[int]]]) -> list[int]:
        """Which words' bytes both rows of tokens give back."""
        def joined(side: int, ids) -> bytes:
            return b"".join(map(self.bytes[side].__getitem__, ids))

        if all(joined(side, chain.from_iterable(tokens[side])) == b"".join(words) for side in (0, 1)):
            return list(range(len(words)))
        return [i for i, w in enumerate(words) if all(joined(side, tokens[side][i]) == w for side in (0, 1))]

    def look_up(self, words: list[bytes]) -> list:
        """What is known of each word; None if its tokens don't give its bytes."""
        if self.first is None:
            self._load()
        found = [self.known.get(w, self) for w in words]
        new = [i for i, f in enumerate(found) if f is self]
        if not new:
            return found
        if len(self.known) + len(new) > _KNOWN_WORDS:
            self.known = {}
        unknown = [words[i] for i in new]
        tokens = self._tokens(unknown)
        sound = self._sound(unknown, tokens)
        said = [None] * len(new)
        if sound:
            kept = [[side[i] for i in sound] for side in tokens]
            ids = [np.fromiter(chain.from_iterable(side), np.int64) for side in kept]
            ends = [np.cumsum(lengths[i]) for lengths, i in zip(self.lengths, ids, strict=True)]
            starts = [np.concatenate([[0], np.cumsum(np.fromiter(map(len, side), np.int64))]) for side in kept]
            for i, what in zip(sound, self._describe(ids, ends, starts), strict=True):
                said[i] = what
        for at, word, what in zip(new, unknown, said, strict=True):
            found[at] = self.known[word] = what
        return found


def _pairs(ids: list[np.ndarray], ends: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The linked ids of both rows as one number each, and the place of each link in the first row."""
    a, b = links(*ends)
    return ids[0][a] << 32 | ids[1][b], a


class LinkedWords(Words):
    """Keeps the linked pairs of each word, as 64-bit numbers in bytes."""

    def _describe(self, ids, ends, starts) -> list[bytes]:
        pairs, places = _pairs(ids, ends)
        raw, cuts = pairs.tobytes(), 8 * np.searchsorted(places, starts[0])
        return [raw[a:b] for a, b in pairwise(cuts.tolist())]


class GroupedWords(Words):
    """Keeps the groups of each word as text, and the numbers of ``COUNTS`` in bytes.

    ``counts`` holds all pairs in order, how often each is linked, and whether
    that is the most for its second id.
    """

    def __init__(self, first: str, second: bytes, counts: list[np.ndarray] | None):
        super().__init__(first, second)
        self.counts = counts

        self.names = None

    def _written(self, ids: list[np.ndarray], ends: list[np.ndarray], first: np.ndarray) -> np.ndarray:
        """All ids group by group, each with the sign that follows it; ``first`` tells each group's first token."""
        if self.names is None:
            most = max(map(len, self.lengths))
            self.names = {sign: np.array([f"{i}{sign}" for i in range(most)], object) for sign in ",|;"}
        second = np.searchsorted(ends[1], np.concatenate([[0], ends[0]])[first], side="right")
        out = np.empty(len(ids[0]) + len(ids[1]), object)
        for own, other, side, close in ((first, second, 0, "|"), (second, np.append(first[1:], len(ids[0])), 1, ";")):
            sizes = np.diff(np.append(own, len(ids[side])))
            places = np.arange(len(ids[side])) + np.repeat(other, sizes)
            out[places] = self.names[","][ids[side]]
            last = np.cumsum(sizes) - 1
            out[places[last]] = self.names[close][ids[side][last]]
        return out

    def _describe(self, ids, ends, starts) -> list[tuple[str, bytes]]:
        pairs, places = _pairs(ids, ends)
        best = total = np.zeros(len(pairs), np.int64)
        if self.counts is not None:
            at = np.searchsorted(self.counts[0], pairs)
            total, best = self.counts[1][at], self.counts[2][at]
        first = groups(*ends, starts[0])
        written = self._written(ids, ends, first).tolist()
        of_link = np.searchsorted(places, starts[0])
        sums = [np.concatenate([[0], np.cumsum(x)])[of_link] for x in (best, total)]
        stats = np.diff(np.stack([*starts, np.searchsorted(first, starts[0]), of_link, *sums], axis=1), axis=0).tobytes()
        width = 8 * len(COUNTS)
        return [("".join(written[a:b]), stats[i * width:(i + 1) * width])
                for i, (a, b) in enumerate(pairwise((starts[0] + starts[1]).tolist()))]


def word_starts(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing a token: at their start and at spaces right after a word.

    A last single space stays with its word, since alone it would be read as no text.
    """
    at = np.flatnonzero(data == 0x20)
    at = at[at > 1]
    before = data[at - 1]
    ascii_word = (before > 0x20) & (before < 0x7F)
    other_word = (before >= 0x80) & ~_BLANK_ENDS[data[at - 2], before]
    cut = np.zeros(len(data), bool)
    cut[at[ascii_word | other_word]] = True
    filled = np.diff(rows) > 0
    cut[rows[1:][filled] - 1] = False
    cut[rows[:-1][filled]] = True
    return np.flatnonzero(cut)


def _read(words: Words, batch: pa.RecordBatch) -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
    """The batch's different words, which word stands where, where each text starts, and which texts have tokens."""
    data, rows = text_bytes(batch.column("text"))
    starts = word_starts(data, rows)
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    _, sample, which = np.unique(hash_words(data, starts, ends), return_index=True, return_inverse=True)
    raw = data.tobytes()
    found = words.look_up([raw[a:b] for a, b in zip(starts[sample].tolist(), ends[sample].tolist(), strict=True)])
    first = np.searchsorted(starts, rows)
    odd = np.concatenate([[0], np.cumsum(np.array([f is None for f in found], bool)[which])]) if len(starts) else np.zeros(1, int)
    return found, which, first, odd[first[1:]] == odd[first[:-1]]


def _linked(docs: DataFrame, vocabularies: tuple[str, bytes], by_text: bool) -> DataFrame:
    """``pair, n``: how often two tokens are linked, in all texts or (with ``text_key``) in each."""
    shared = docs.sparkSession.sparkContext.broadcast(LinkedWords(*vocabularies))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found, which, first, sound = _read(shared.value, batch)
            pairs = [np.frombuffer(f or b"", np.int64) for f in found]
            sizes = np.array([len(p) for p in pairs], np.int64)
            pool = np.concatenate([np.zeros(0, np.int64), *pairs])
            starts = np.cumsum(sizes) - sizes
            parts = zip(first[:-1], first[1:], batch.column("text_key").to_pylist(), strict=True) if by_text else [
                (0, len(which), None)]
            keep = np.repeat(sound, np.diff(first))
            for a, b, key in parts:
                used, times = np.unique(which[a:b][keep[a:b]], return_counts=True)
                at = np.repeat(starts[used] - np.cumsum(sizes[used]) + sizes[used], sizes[used])
                linked, back = np.unique(pool[at + np.arange(len(at))], return_inverse=True)
                n = np.bincount(back, np.repeat(times, sizes[used]), len(linked)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([key] * len(linked), pa.int64()), pa.array(linked), pa.array(n)],
                                                 names=["text_key", "pair", "n"])

    return docs.mapInArrow(run, "text_key bigint, pair bigint, n bigint")


def _aligned(docs: DataFrame, vocabularies: tuple[str, bytes], counts: list[np.ndarray] | None) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(GroupedWords(*vocabularies, counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found, which, first, sound = _read(shared.value, batch)
            blank = bytes(8 * len(COUNTS))
            stats = np.frombuffer(b"".join(f[1] if f else blank for f in found), np.int64).reshape(-1, len(COUNTS))[which]
            stats = np.concatenate([np.zeros((1, len(COUNTS)), np.int64), np.cumsum(stats, axis=0)])
            stats = np.diff(stats[first], axis=0) * sound[:, None]
            texts = np.array([f[0] if f else "" for f in found], object)[which]
            written = ["".join(texts[a:b].tolist())[:-1] if s else "" for a, b, s in zip(first, first[1:], sound, strict=False)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(written, pa.string()),
                 *map(pa.array, stats.T.copy())], names=["doc_id", "text_key", "groups", *COUNTS])

    return docs.mapInArrow(run, f"doc_id bigint, text_key bigint, groups string, {', '.join(f'{c} bigint' for c in COUNTS)}")


def aligned_tokens(docs: DataFrame, vocabularies: tuple[str, bytes], most_pairs: int = MOST_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers, A and B, correspond in each text of ``docs`` (``doc_id, text``; others ignored).

    ``vocabularies`` are the contents of a byte-level vocabulary (JSON) and of a
    piece model. Texts are read with one space before them. ``groups`` holds
    the ids between common ends, as ``a1,a2|b1;a3|b2,b3``; ``n_a, n_b,
    n_groups`` count both tokens and groups. Tokens that share a byte are
    linked: ``n_links``. How often two ids are linked in all of ``docs`` is
    their pair's count; ``count_sum`` adds it up over a text's links, and
    ``n_best`` counts the links to the A id that the B id is linked with most
    often (or one of several).

    Null and empty texts, and those whose tokens don't give back their bytes,
    count as having no tokens. Rows stay as they are, repeated ones included.

    The counts of pairs, whose number vocabularies bound rather than texts, are
    sent to the executors up to ``most_pairs``. More are joined instead.
    """
    docs = docs.select("doc_id", F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).alias("text"),
                       F.xxhash64("text").alias("text_key"))
    counted = _linked(docs, vocabularies, by_text=False).groupBy("pair").agg(F.sum("n").alias("n"))
    to_same = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))
    counted = stored(counted.withColumn("best", F.col("n") == F.max("n").over(to_same)), "pairs")
    if counted.count() <= most_pairs:
        table = counted.orderBy("pair").toArrow()
        columns = [table.column(c).to_numpy() for c in ("pair", "n", "best")]
        return _aligned(docs, vocabularies, columns).drop("text_key")
    per_text = (_linked(docs.dropDuplicates(["text_key"]), vocabularies, by_text=True)
                .join(counted.withColumnRenamed("n", "count"), "pair").groupBy("text_key")
                .agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("best"),
                     F.sum(F.col("n") * F.col("count")).alias("total")))
    return (_aligned(docs, vocabularies, None).join(per_text, "text_key", "left")
            .withColumns({"n_best": F.coalesce("best", F.lit(0)), "count_sum": F.coalesce("total", F.lit(0))})
            .select("doc_id", "groups", *COUNTS))


def read_vocabularies(folder: str) -> tuple[str, bytes]:
    """The contents of both vocabulary files in ``folder``."""
    with open(os.path.join(folder, FIRST), encoding="utf-8") as first, open(os.path.join(folder, SECOND), "rb") as second:
        return first.read(), second.read()


def alignment_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The stored documents' alignment, with a digest of the groups; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    vocabularies = read_vocabularies(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned_tokens(read_table(spark, data_dir, "documents"), vocabularies).select(
        "doc_id", *COUNTS, digest.alias("groups_sha256"))
