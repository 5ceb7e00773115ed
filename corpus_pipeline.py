"""Turns raw documents into packed training rows.

Each stage takes ``(spark, docs, data_dir)``, works on everything the stage
before it kept, and returns documents with unchanged columns; the last returns
packed rows. ``run`` stores every stage's result in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.decontamination import contaminated_words
from quotelake.llm.graph import sent_whole, stored
from quotelake.llm.mixing import SEED, mixture
from quotelake.llm.near_duplicates import near_duplicates
from quotelake.llm.packing import packed_documents
from quotelake.llm.toxicity import held_out, toxicity_score
from quotelake.sources.tables import read_table

TOXIC = 0.7

#: Up to so many rows of keys (24 bytes each, with a short list when mixing) are sent to every executor.
BROADCAST_ROWS = 2_000_000


def _same_document(keys: DataFrame):
    return F.col("doc_id").eqNullSafe(keys["_doc"]) & (F.xxhash64("text") == keys["_key"])


def _keyed(rows: DataFrame, *more: str) -> DataFrame:
    return rows.select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), *more)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that score as toxic."""
    score = toxicity_score(docs, read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    return docs.where(score(F.col("text")) < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group; groups without any doc_id stay whole."""
    judged = stored(near_duplicates(docs), "judged")
    stays = F.col("kept") | F.col("component_id").isNull()
    others = sent_whole(stored(_keyed(judged.where(~stays)).distinct(), "dropped"), BROADCAST_ROWS)
    left = docs.join(others, _same_document(others), "left_anti")
    twice = stored(_keyed(judged.where("kept").groupBy("doc_id", "text_key").count().where("count > 1")), "twice")
    if twice.isEmpty():
        return left
    repeated = left.join(twice, _same_document(twice), "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(twice, _same_document(twice), "left_anti").union(repeated)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more are benchmark passages."""
    found = contaminated_words(docs, read_table(spark, data_dir, "benchmark")).where("contaminated")
    found = sent_whole(stored(_keyed(found).distinct(), "contaminated"), BROADCAST_ROWS)
    return docs.join(found, _same_document(found), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources meet their weights; shards are shuffled within.

    The document at which a source's quota ends is given whole.
    """
    plan = mixture(docs).where(F.size("shards") > 0).groupBy("doc_id", "text_key").agg(F.max("shards").alias("_shards"))
    plan = sent_whole(stored(_keyed(plan, "_shards"), "plan"), BROADCAST_ROWS)
    whole = docs.select("doc_id", "text", F.struct(*docs.columns).alias("_whole"))
    copies = whole.join(plan, _same_document(plan)).select("_whole", F.posexplode("_shards").alias("_copy", "_shard"))
    return (copies.repartition("_shard").sortWithinPartitions("_shard", F.xxhash64(F.lit(SEED), "_whole.doc_id", "_copy"))
            .select("_whole.*"))


def pack_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in rows of equal length."""
    return packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token packing", pack_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
