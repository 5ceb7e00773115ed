"""Mixes document sources to target weights and deals the mix out to shards.

Documents of a source are laid out in a random but repeatable order and cut
into blocks. A source's target decides how often, and how far, that order is
read. The blocks drawn are divided among the shards by a splitting tree: every
node halves its blocks, and how many of each source go left is drawn from the
multivariate hypergeometric distribution, so all quotas are met exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.columns import let, words
from quotelake.llm.graph import stored
from quotelake.operators.ranking import ranked
from quotelake.sources.tables import read_table

BLOCK_WORDS = 1 << 16
SHARD_BLOCKS = 64
SEED = 11


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """Adds ``target``: the words each source is to give.

    ``sizes`` has one row per ``source`` with its ``source_size``. The sources
    in code-point order (null last) weigh ``weights``, repeating. Together they
    give ``share`` times all words. No source gives more than ``most`` times its
    size; what it can't give the others share by weight.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    rows = stored(ranked(sizes, [], [F.col("source").asc_nulls_last()], "rank")
                  .withColumn("weight", weight), "sources")
    limit, level = most * F.col("source_size"), 0.0
    while True:
        full = limit < F.col("weight") * F.lit(level)
        total, given, open_weight = rows.agg(
            F.sum("source_size"), F.coalesce(F.sum(F.when(full, limit)), F.lit(0)),
            F.sum(F.when(~full, F.col("weight")))).first()
        higher = (share * (total or 0) - given) / open_weight if open_weight else level
        if higher <= level:
            return rows.withColumn("target", F.least(F.col("weight") * F.lit(level), limit.cast("double")))
        level = higher


def _left_quotas(quotas: Column, node: Column, left: Column, total: Column) -> Column:
    """How many of each source's blocks go left when ``left`` of ``total`` are drawn without replacement."""
    def draw(a: Column, quota: Column, source: Column) -> Column:
        blocks = F.when(quota > 0, F.sequence(F.lit(1).cast("long"), quota)).otherwise(F.array().cast("array<bigint>"))
        return F.aggregate(blocks, F.struct(a["left"].alias("left"), a["total"].alias("total")), lambda b, k: F.struct(
            (b["left"] - (F.pmod(F.xxhash64(F.lit(SEED), node, source, k), b["total"]) < b["left"]).cast("long"))
            .alias("left"), (b["total"] - 1).alias("total")))
    start = F.struct(left.alias("left"), total.alias("total"), F.array().cast("array<bigint>").alias("drawn"))
    return F.aggregate(quotas, start, lambda a, q: let(draw(a, q, F.size(a["drawn"])), lambda b: F.struct(
        b["left"].alias("left"), b["total"].alias("total"),
        F.concat(a["drawn"], F.array(a["left"] - b["left"])).alias("drawn"))), lambda a: a["drawn"])


def shard_quotas(quotas: DataFrame) -> DataFrame:
    """``rank, shard, quota``: each source's ``quota`` of blocks divided among shards of equal size."""
    listed = F.transform(F.sort_array(F.collect_list(F.struct("rank", "quota"))), lambda x: x["quota"])
    nodes = quotas.agg(F.lit(0).cast("long").alias("node"), listed.alias("quotas"))
    total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, q: a + q)
    blocks = nodes.select(total).first()[0]
    while blocks > SHARD_BLOCKS:
        halved = nodes.withColumn("total", total).withColumn("left", _left_quotas(
            F.col("quotas"), F.col("node"), F.floor((F.col("total") + 1) / 2), F.col("total")))
        rest = F.zip_with("quotas", "left", lambda q, x: q - x)
        nodes = stored(halved.select(F.inline(F.array(
            F.struct((2 * F.col("node")).alias("node"), F.col("left").alias("quotas")),
            F.struct((2 * F.col("node") + 1).alias("node"), rest.alias("quotas"))))), "nodes")
        blocks = (blocks + 1) // 2
    return nodes.select(F.col("node").cast("int").alias("shard"), F.posexplode("quotas").alias("place", "quota")) \
        .select((F.col("place") + 1).cast("long").alias("rank"), "shard", "quota")


def mixture(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """Decides how many words of each document the mix takes, and for which shards.

    ``docs`` needs ``doc_id, text, source``; other columns are ignored. Returns
    one row per row of ``docs``: ``doc_id, text_key`` (hash of the text),
    ``size`` (words), ``source_size, target, taken`` and ``shards`` (the shard
    of each copy, one per reading). A document is taken whole as often as its
    source's order is read; the one where the last reading ends gives its first
    words only, so a source's taken words equal its rounded target. Null and
    empty texts have size 0 and are never taken; a null source is a source like
    any other. The same rows always give the same mix.
    """
    text_key = F.xxhash64("text")
    sized = docs.select("doc_id", "source", text_key.alias("text_key"), F.size(words(F.col("text"))).cast("long")
                        .alias("size"), F.xxhash64(F.lit(SEED), "doc_id", text_key).alias("place"))
    sized = stored(sized, "sized")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    readings = F.when(F.col("source_size") > 0, F.floor(F.col("goal") / F.col("source_size"))).otherwise(F.lit(0))
    sources = stored(
        sources.withColumn("goal", F.round("target").cast("long")).withColumn("readings", readings)
        .withColumn("rest", F.col("goal") - F.col("readings") * F.col("source_size"))
        .withColumn("n_blocks", F.ceil(F.greatest("source_size", F.lit(1)) / BLOCK_WORDS)), "targets")

    by_source = sized.alias("s").join(sources.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "s.doc_id", "s.text_key", "s.size", "s.place", "t.rank", "t.source_size", "t.target", "t.readings", "t.rest",
        "t.n_blocks", F.pmod("s.place", "t.n_blocks").alias("block"))
    earlier = Window.partitionBy("rank").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    blocks = stored(
        by_source.groupBy("rank", "block", "readings", "rest", "n_blocks").agg(F.sum("size").alias("block_size"))
        .withColumn("block_start", F.coalesce(F.sum("block_size").over(earlier), zero)), "blocks")
    draws = F.col("readings") + (F.col("block_start") < F.col("rest")).cast("long")
    drawn = blocks.where(draws > 0).select(
        "rank", "block", F.explode(F.sequence(F.lit(1).cast("long"), draws)).alias("reading"))
    drawn = drawn.withColumn("number", F.row_number().over(Window.partitionBy("rank").orderBy("reading", "block")))
    quotas = sources.join(drawn.groupBy("rank").count(), "rank", "left").select(
        "rank", F.coalesce("count", zero).alias("quota"))
    before = Window.partitionBy("rank").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    dealt = (shard_quotas(quotas).withColumn("first", F.coalesce(F.sum("quota").over(before), zero) + 1)
             .where("quota > 0").select("rank", "shard", F.explode(F.sequence(
                 F.col("first"), F.col("first") + F.col("quota") - 1)).alias("number")))
    shards = drawn.join(dealt, ["rank", "number"]).groupBy("rank", "block").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("reading", "shard"))), lambda x: x["shard"]).alias("shards"))
    placed = stored(blocks.select("rank", "block", "block_start").join(shards, ["rank", "block"], "left"), "placed")

    inside = Window.partitionBy("rank", "block").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("block_start") + F.coalesce(F.sum("size").over(inside), zero)
    taken = F.col("readings") * F.col("size") + F.greatest(F.least(F.col("size"), F.col("rest") - start), zero)
    copies = F.when(F.col("size") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(F.lit(0)).cast("int")
    return by_source.join(placed, ["rank", "block"]).withColumn("taken", taken).select(
        "doc_id", "text_key", "size", "source_size", "target", "taken",
        F.slice(F.coalesce("shards", F.array().cast("array<int>")), F.lit(1), copies).alias("shards"))


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of the stored documents: half as many words again, sources weighing 3, 1 and 2 in turn."""
    return mixture(read_table(spark, data_dir, "documents")).drop("text_key")
