"""Scores texts for toxicity from lexicon terms, misspelled ones included.

The lexicon is learned: word beginnings that occur in texts labelled toxic and
hardly in others. An automaton that allows one wrong, missing or extra letter
is intersected with the lexicon's trie and reads each different word once. A
hit counts apart when quotation marks open and close within the words around
it, so that quoting a term weighs differently from using it. A logistic model
over these counts gives the score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.columns import words
from quotelake.llm.words import find_words, hash_words, small_batches, text_bytes
from quotelake.sources.tables import read_table

#: Labelled texts used to learn lexicon and weights, and terms the lexicon may hold.
FIT_ROWS, FIT_TERMS = 20_000, 2_000
#: Shortest word beginning that can be a term, and shortest term that may be misspelled.
STEM, FUZZY_STEM = 4, 6
CONTEXT = 5
_STATES, _KNOWN_WORDS = 200_000, 500_000
_QUOTES = ('"', "“", "”", "«", "»", "„")
_PUNCTUATION = ".,;:!?'()[]{}*_-`" + "".join(_QUOTES)


class _State:
    """The (trie node, errors) pairs that the letters so far allow, and the best match among them."""

    __slots__ = ("match", "moves", "places")

    def __init__(self, places: frozenset, match: int):
        self.places, self.match, self.moves = places, match, {}


class FuzzyLexicon:
    """A trie of word beginnings read by a Levenshtein automaton with one error.

    States and the moves between them are built when first met and kept.
    ``match`` gives 0 for a word that begins with a term, 1 for one that does so
    but for one letter, else 2.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, int] = {}
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.ends[node] = len(term)
        self.known: dict[bytes, tuple[int, int]] = {}
        self._forget()

    def _forget(self) -> None:
        self.states: dict[frozenset, _State] = {}
        self.start = self._state(self._close({(0, 0)}))

    def _state(self, places: frozenset) -> _State:
        if places not in self.states:
            found = [errors for node, errors in places
                     if self.ends.get(node, 0) >= (FUZZY_STEM if errors else 1)]
            self.states[places] = _State(places, min(found, default=2))
        return self.states[places]

    def _close(self, state: set[tuple[int, int]]) -> frozenset:
        missing = {(child, 1) for node, errors in state if not errors for child in self.children[node].values()}
        state = state | missing
        return frozenset(x for x in state if not (x[1] and (x[0], 0) in state))

    def _move(self, state: _State, letter: str) -> _State:
        out = set()
        for node, errors in state.places:
            if letter in self.children[node]:
                out.add((self.children[node][letter], errors))
            if not errors:
                out.add((node, 1))
                out.update((child, 1) for child in self.children[node].values())
        moved = state.moves[letter] = self._state(self._close(out))
        return moved

    def word(self, raw: bytes) -> tuple[int, int]:
        """The match of a word without its punctuation, and its number of quotation marks."""
        known = self.known.get(raw)
        if known is None:
            if len(self.known) >= _KNOWN_WORDS:
                self.known = {}
            text = raw.decode(errors="replace")
            quotes = 0 if raw.isalpha() else sum(map(text.count, _QUOTES))
            known = self.known[raw] = self.match(text.strip(_PUNCTUATION).lower()), quotes
        return known

    def match(self, word: str) -> int:
        if len(self.states) >= _STATES:
            self._forget()
        state, best = self.start, 2
        for letter in word:
            state = state.moves.get(letter) or self._move(state, letter)
            if state.match < best:
                best = state.match
            if not best or not state.places:
                break
        return best


def _features(texts: pa.Array, lexicon: FuzzyLexicon) -> np.ndarray:
    """Per text: logarithms of used, misspelled and quoted hits, and the share of words that are hits."""
    data, rows = text_bytes(texts)
    starts, ends, first = find_words(data, rows)
    _, sample, which = np.unique(hash_words(data, starts, ends), return_index=True, return_inverse=True)
    raw, kinds, quotes = data.tobytes(), np.full(len(sample), 2), np.zeros(len(sample), np.int64)
    for i, (start, end) in enumerate(zip(starts[sample].tolist(), ends[sample].tolist(), strict=True)):
        kinds[i], quotes[i] = lexicon.word(raw[start:end])
    row = np.repeat(np.arange(len(rows) - 1), np.diff(first))
    hits = np.flatnonzero(kinds[which] < 2)
    marks = np.concatenate([[0], np.cumsum(quotes[which])])
    here, low, high = row[hits], first[row[hits]], first[row[hits] + 1]
    before = marks[hits + 1] - marks[np.maximum(hits - CONTEXT, low)]
    after = marks[np.minimum(hits + CONTEXT + 1, high)] - marks[hits]
    quoted = (before > 0) & (after > 0)
    exact = kinds[which[hits]] == 0
    count = [np.bincount(here[mask], minlength=len(rows) - 1)
             for mask in (exact & ~quoted, ~exact & ~quoted, quoted)]
    share = np.bincount(here, minlength=len(rows) - 1) / np.maximum(np.diff(first), 1)
    return np.column_stack([*map(np.log1p, count), share])


def _sampled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    part = min(1.0, FIT_ROWS / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 1_000_000))
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")


def learn_terms(sample: DataFrame) -> list[str]:
    """Word beginnings found in toxic texts at least 20 times as often as in others, the shortest of each word."""
    word = F.regexp_replace(F.lower("word"), r"^[\p{P}\p{S}]+|[\p{P}\p{S}]+$", "")
    texts = sample.groupBy("toxic").count()
    totals = {row["toxic"]: row["count"] for row in texts.collect()}
    stems = (sample.select("doc_id", "toxic", F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
             .select("doc_id", "toxic", word.alias("word")).where(F.length("word") >= STEM)
             .select("doc_id", "toxic", F.explode(F.transform(
                 F.sequence(F.lit(STEM), F.least(F.length("word"), F.lit(12))),
                 lambda n: F.substring("word", F.lit(1), n))).alias("stem")).distinct())
    ratio = max(1, totals.get(0, 0)) / max(1, totals.get(1, 0))
    found = (stems.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other"))
             .where((F.col("toxic") >= 3) & (F.col("toxic") * ratio >= 20 * F.col("other")))
             .orderBy(F.desc("toxic"), F.length("stem"), "stem").limit(FIT_TERMS).collect())
    terms: set[str] = set()
    for stem in sorted((row["stem"] for row in found), key=len):
        if not any(stem[:n] in terms for n in range(STEM, len(stem))):
            terms.add(stem)
    return sorted(terms)


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method; the last weight is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w))
        w += np.linalg.solve(bend, x.T @ (y - p) - 0.01 * w)
    return w


def toxicity_score(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """Learns from ``labels`` (``doc_id, toxic``) and returns a function from a text column to its score.

    At most about ``FIT_ROWS`` labelled texts of ``docs`` are used, chosen by
    their id's hash. Scores lie between 0 and 1. Null and empty texts have no
    hits and get the score of any text without hits. Without labelled texts
    all scores are 0.5. Of repeated labels the highest counts.
    """
    sample = _sampled(docs, labels)
    lexicon = FuzzyLexicon(learn_terms(sample))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            columns = _features(batch.column("text"), lexicon).T
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), batch.column("toxic").cast(pa.float64())],
                                             names=[*"abcd", "y"])

    fitted = np.array(sample.mapInArrow(features, "a double, b double, c double, d double, y double")
                      .orderBy(*"abcdy").collect()).reshape(-1, 5)
    weights = _fit(fitted[:, :4], fitted[:, 4])

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        table = pa.RecordBatch.from_arrays([texts], names=["text"])
        out = [_features(batch.column("text"), lexicon) @ weights[:-1] + weights[-1]
               for batch in small_batches(iter([table]), "text")]
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *out]), -30, 30))))

    return score


def held_out(doc_id: Column) -> Column:
    """True for the third of the ids that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every stored document, learned from the labels that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    score = toxicity_score(docs, read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
