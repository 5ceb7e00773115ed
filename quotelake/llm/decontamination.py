"""Finds benchmark passages in documents by winnowed fingerprints.

Of every ``WINDOW`` neighbouring ``GRAM``-word hashes the smallest is kept as a
fingerprint. Two texts that share ``SPAN`` = GRAM + WINDOW - 1 words in a row
share at least one fingerprint inside them. Shared fingerprints are then
extended to the spans around them, which must be equal word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.columns import let, lower_ascii, runs, words
from quotelake.llm.graph import sent_whole, stored
from quotelake.sources.tables import read_table

GRAM, WINDOW = 6, 8
SPAN = GRAM + WINDOW - 1
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Up to so many rows of fingerprints or matched documents are sent to every executor.
BROADCAST_ROWS = 500_000


def _words() -> Column:
    return words(lower_ascii(F.col("text")), _SEPARATORS)


def _fingerprints(text_words: Column) -> Column:
    """The smallest word-run hash of every window."""
    return let(runs(text_words, GRAM), lambda g: F.transform(
        F.slice(g, 1, F.greatest(F.size(g) - (WINDOW - 1), F.lit(0))),
        lambda x, i: F.least(x, *[F.get(g, i + j) for j in range(1, WINDOW)])))


def _placed(fingerprints: Column) -> Column:
    """Each fingerprint as ``gram`` with the neighbouring windows that have it: ``first`` to before ``end``."""
    def merged(grams: Column) -> Column:
        changes = F.filter(F.transform(grams, lambda x, i: F.when((i == 0) | (x != F.get(grams, i - 1)), i)),
                           lambda i: i.isNotNull())
        return let(changes, lambda c: F.transform(c, lambda i, n: F.struct(
            F.get(grams, i).alias("gram"), i.alias("first"), F.coalesce(F.get(c, n + 1), F.size(grams)).alias("end"))))

    return let(fingerprints, merged)


def _passages(text_words: Column, starts: Column) -> Column:
    """The ``SPAN`` words from each of ``starts`` on, joined by a space."""
    return let(text_words, lambda w: F.transform(starts, lambda i: F.struct(
        i.alias("start"), F.array_join(F.slice(w, i + 1, SPAN), " ").alias("passage"))))


def _long_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Passages that begin where a document and an item share a fingerprint, and are equal in both.

    Each window of a document meets only the items that hold the same passage,
    so repetitive texts don't multiply the rows.
    """
    long_items = items.where(F.size("words") >= SPAN)
    prints = sent_whole(stored(long_items.select(F.explode(_fingerprints(F.col("words"))).alias("gram")).distinct(),
                               "prints"), BROADCAST_ROWS)
    key = ["doc_id", "text_key"]

    def same(found: DataFrame) -> Column:
        return F.col("d.doc_id").eqNullSafe(found["doc_id"]) & (F.col("d.text_key") == found["text_key"])

    matched = sent_whole(stored(docs.select(*key, F.explode(F.array_distinct(_fingerprints(_words()))).alias("gram"))
                                .join(prints, "gram").select(*key).distinct(), "matched"), BROADCAST_ROWS)
    near = stored(docs.alias("d").join(matched, same(matched), "left_semi").select(*key, _words().alias("words"))
                  .dropDuplicates(key), "near")
    shared = (near.select(*key, F.inline(_placed(_fingerprints(F.col("words"))))).join(prints, "gram")
              .groupBy(*key).agg(F.collect_list(F.struct("first", "end")).alias("shared")))
    starts = F.flatten(F.transform("shared", lambda s: F.sequence(s["first"], s["end"] - 1)))
    in_docs = near.alias("d").join(shared, same(shared)).select(
        "d.doc_id", "d.text_key", F.inline(_passages(F.col("words"), starts)))
    everywhere = F.sequence(F.lit(0), F.size("words") - SPAN)
    in_items = long_items.select("item_id", F.explode(F.array_distinct(
        _passages(F.col("words"), everywhere)["passage"])).alias("passage"))
    return in_docs.join(in_items, "passage").select(
        "doc_id", "text_key", "item_id", "start", (F.col("start") + SPAN).alias("end"))


def _short_hits(docs: DataFrame, items: DataFrame, length: int) -> DataFrame:
    whole = items.where(F.size("words") == length).select("item_id", runs(F.col("words"), length)[0].alias("gram"))
    return docs.select("doc_id", "text_key", F.posexplode(runs(_words(), length)).alias("start", "gram")).join(
        whole, "gram").select("doc_id", "text_key", "item_id", "start", (F.col("start") + length).alias("end"))


def contaminated_words(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Counts the words of each document that lie in a passage of a benchmark item.

    ``docs`` needs ``doc_id, text``, ``items`` needs ``item_id, text``; other
    columns are ignored. Words are lower-cased in A-Z and consist of letters,
    digits and characters beyond ASCII. A passage is ``SPAN`` consecutive words
    of an item, or all words of a shorter one. Returns one row per row of
    ``docs``: ``doc_id, text_key`` (hash of the text), ``n_words, n_hit``,
    ``items`` (sorted ids, as strings, of the items found) and ``contaminated``
    (a twentieth of the words or more are hit). Null and empty texts, of
    documents as of items, hold nothing and match nothing; items without an id
    count as hits but are not listed.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    items = stored(items.select("item_id", _words().alias("words")).where(F.size("words") > 0), "items")
    hits = _long_hits(docs, items)
    lengths = items.where(F.size("words") < SPAN).select(F.size("words").alias("n")).distinct()
    for row in lengths.collect():
        hits = hits.union(_short_hits(docs, items, row["n"]))
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda a, s: F.struct(F.greatest(a["end"], s["end"]).alias("end"),
                              (a["total"] + F.greatest(s["end"] - F.greatest(a["end"], s["start"]), F.lit(0)))
                              .alias("total")), lambda a: a["total"])
    found = stored(hits.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"), F.collect_set(F.col("item_id").cast("string"))
        .alias("items")).select("doc_id", "text_key", covered.cast("long").alias("n_hit"),
                                F.array_sort("items").alias("items")), "found")
    counted = docs.select("doc_id", "text_key", F.size(_words()).cast("long").alias("n_words"))
    same = F.col("c.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("c.text_key") == F.col("f.text_key"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return counted.alias("c").join(sent_whole(found, BROADCAST_ROWS).alias("f"), same, "left").select(
        "c.doc_id", "c.text_key", "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))


def decontamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in the stored documents, with a digest of the item ids."""
    found = contaminated_words(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
