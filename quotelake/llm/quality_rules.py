"""Quality rules for documents: counting rules, then a likelihood ratio of hashed n-grams.

The ratio compares two multinomials over hashed n-grams: one of documents
marked as trusted, one of the whole corpus. The n-grams are pairs of
neighbouring word endings. Endings carry grammar, case and punctuation and recur in any
text, while whole words of an open vocabulary are mostly too rare to weigh.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.columns import let, runs, words
from quotelake.llm.graph import sent_whole, stored
from quotelake.sources.tables import read_table

BUCKETS = 1 << 14
#: Mean log-likelihood ratio per n-gram below which a document is rejected.
THRESHOLD = -0.3
_SCALE = 1_000_000
_WINDOW = 5

#: Up to so many trusted ids (8 bytes each) are sent to every executor.
BROADCAST_ROWS = 2_000_000


def _buckets(text_words: Column) -> Column:
    """The bucket of every pair of neighbouring word endings; the last word is paired with nothing."""
    return let(text_words, lambda a: F.transform(a, lambda w, i: F.pmod(
        F.xxhash64(F.substring(w, -2, 2), F.substring(F.get(a, i + 1), -2, 2)), F.lit(BUCKETS))))


def _repeated_words(text_words: Column) -> Column:
    """How many words stand in a 5-word window that occurs twice or more."""
    def covered(grams: Column) -> Column:
        ordered = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("at"))))
        twice = let(ordered, lambda o: F.filter(o, lambda x, i: F.coalesce(
            (x["gram"] == F.get(o, i - 1)["gram"]) | (x["gram"] == F.get(o, i + 1)["gram"]), F.lit(False))))
        places = F.sort_array(F.transform(twice, lambda x: x["at"]))
        return F.aggregate(
            places, F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
            lambda a, p: F.struct((p + _WINDOW).alias("end"),
                                  (a["total"] + _WINDOW - F.greatest(a["end"] - p, F.lit(0))).alias("total")),
            lambda a: a["total"])
    return let(runs(text_words, _WINDOW),
               lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0)).otherwise(covered(g)))


def ratio_weights(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row: ``weights``, the log-likelihood ratio of every bucket in millionths.

    ``trusted`` holds the ``doc_id`` of trusted documents, ``docs`` the corpus
    they are part of. Counts cover all documents and start at one, so a bucket
    that one side lacks keeps a finite weight.
    """
    ids = sent_whole(stored(trusted.select("doc_id").where("doc_id is not null").distinct(), "trusted"),
                     BROADCAST_ROWS).withColumn("_trusted", F.lit(1))
    counts = (docs.select("doc_id", "text").join(ids, "doc_id", "left")
              .select("_trusted", F.explode(_buckets(words(F.col("text")))).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("raw"), F.count("_trusted").alias("target")))
    filled = (docs.sparkSession.range(BUCKETS).withColumnRenamed("id", "bucket")
              .join(counts, "bucket", "left").select("bucket", *[(F.coalesce(c, F.lit(0)) + 1).alias(c)
                                                                 for c in ("raw", "target")]))
    table = F.sort_array(F.collect_list(F.struct("bucket", "raw", "target")))
    return filled.agg(table.alias("t"), F.sum("raw").alias("r"), F.sum("target").alias("g")).select(
        F.transform("t", lambda x: F.round(_SCALE * F.log(x["target"] * F.col("r") / (x["raw"] * F.col("g"))))
                    .cast("long")).alias("weights"))


def quality_rules(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Judges every row of ``docs`` (``doc_id, text``; other columns are ignored).

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, ratio, kept``. The base rules reject texts of
    fewer than 10 words and those with over a fifth of their words in repeated
    5-word windows; a text that passes them is kept if its mean ratio per
    n-gram reaches ``THRESHOLD``. A null or empty text has no words, ratio 0,
    and fails. Weights are whole numbers, so every run gives the same verdicts.
    """
    table = ratio_weights(docs, trusted).first()["weights"]
    weights = F.split(F.lit(",".join(map(str, table))), ",").cast("array<bigint>")
    text, w = F.coalesce("text", F.lit("")), F.col("words")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    total = let(weights, lambda t: F.aggregate(
        _buckets(w), F.lit(0).cast("long"), lambda a, b: a + F.get(t, b.cast("int"))))
    counted = docs.select("doc_id", "text", words(F.col("text")).alias("words")).select(
        "doc_id", F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
        (total / _SCALE / F.greatest(F.size(w), F.lit(1))).alias("ratio"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          failed.alias("base_failed"), "ratio", (~failed & (F.col("ratio") >= THRESHOLD)).alias("kept"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the stored documents, trusting those labelled as good."""
    trusted = read_table(spark, data_dir, "labels").where("quality = 1")
    return quality_rules(read_table(spark, data_dir, "documents"), trusted)
