"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

Every distinct set of word shingles gets a signature of ``CHUNKS * CHUNK``
symbols of 16 bits. Signatures that differ in fewer than ``2 * CHUNKS``
symbols must, by the pigeonhole principle, have a chunk with at most one
differing symbol. Each chunk is therefore indexed once for every symbol left
out, and all such pairs meet under an equal key.

Sets that meet form families. In a large family of near copies most pairs meet
but many are no links, so members are not compared pair by pair. Each is
reduced to what sets it apart from the shingles that most of its family share.
Sets with few such differences are linked for certain; all others can only be
linked with sets that share enough of theirs, and only those are compared, on
the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.graph import components, crowded, sent_whole, stored
from quotelake.llm.words import LOWER, find_words, hash_runs, hash_words, mix, small_batches, text_bytes
from quotelake.sources.tables import read_table

CHUNKS, CHUNK = 10, 6
_PERMUTE = np.random.RandomState(7).randint(1, 2**63, (CHUNKS * CHUNK, 1), dtype=np.uint64) | np.uint64(1)

#: Up to so many rows (16 bytes each) the documents to confirm are sent to every executor.
BROADCAST_ROWS = 2_000_000


def _shingle_sets(batch: pa.RecordBatch, shingle: int) -> Iterator[np.ndarray]:
    data, rows = text_bytes(batch.column("text"))
    data = LOWER[data]
    starts, ends, first = find_words(data, rows)
    words = hash_words(data, starts, ends)
    runs = hash_runs(words, shingle)
    for low, high in zip(first[:-1], first[1:], strict=True):
        if high - low >= shingle:
            yield np.unique(runs[low:high - shingle + 1])
        else:
            yield hash_runs(words[low:high], high - low)[:high - low]


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(shingles + np.uint64(1)).sum(dtype=np.uint64).astype(np.int64)) if len(shingles) else 0


def _signature(shingles: np.ndarray) -> bytes:
    low = np.full(len(_PERMUTE), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        low = np.minimum(low, (shingles[at:at + 2048] * _PERMUTE).min(axis=1))
    return mix(low).astype(np.uint16).tobytes()


def _sign(shingle: int):
    def run(batches):
        for batch in small_batches(batches, "text"):
            sets = list(_shingle_sets(batch, shingle))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text_key"),
                pa.array([len(s) for s in sets], pa.int64()), pa.array([_set_id(s) for s in sets], pa.int64()),
                pa.array([_signature(s) if len(s) else None for s in sets], pa.binary())],
                names=["doc_id", "text_key", "n_shingles", "node", "signature"])
    return run


def _index(batches):
    place = mix(np.arange(1, CHUNKS * CHUNK + 1, dtype=np.uint64)).reshape(CHUNKS, CHUNK)
    for batch in batches:
        n = batch.num_rows
        symbols = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(n, CHUNKS, CHUNK)
        hashed = mix(symbols.astype(np.uint64) + place)
        keys = mix(hashed.sum(axis=2, keepdims=True) - hashed + place)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.reshape(-1).view(np.int64)),
             pa.array(np.repeat(batch.column("node").to_numpy(), CHUNKS * CHUNK))], names=["key", "node"])


def _full_sets(shingle: int):
    def run(batches):
        for batch in small_batches(batches, "text"):
            sets = list(_shingle_sets(batch, shingle))
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["node", "shingles"])
    return run


def _links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("left"), batch.column("right"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.searchsorted(y, x)
                shared = int((y[np.minimum(at, len(y) - 1)] == x).sum())
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _families(keyed: DataFrame) -> DataFrame:
    """``family, node``: nodes that share a key are together in at least one family; most nodes have only one."""
    lead = keyed.groupBy("key").agg(F.min(F.xxhash64("node")).alias("lead"))
    near = keyed.join(lead, "key").groupBy("node").agg(F.min("lead").alias("lead"))
    family = keyed.join(near, "node").groupBy("key").agg(F.min("lead").alias("family"))
    return keyed.join(family, "key").select("family", "node").distinct()


def _each_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = batch.column("shingles").to_pylist()
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch.column("family").to_numpy(), [len(s) // 8 for s in sets])),
             pa.array(np.frombuffer(b"".join(sets), np.int64))], names=["family", "shingle"])


def _differences(percent: int):
    """Sets with the differences ``D`` and ``E`` from one centre are linked if, and only if, they share at least
    ``(slack(D) + slack(E)) / (2 * (100 + percent))`` of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart, slack = [], []
            for own, centre in zip(batch.column("shingles"), batch.column("centre"), strict=True):
                own = np.frombuffer(own.as_buffer(), np.int64)
                centre = centre.values.to_numpy() if centre.is_valid else own[:0]
                apart.append(np.setxor1d(own, centre, assume_unique=True))
                slack.append((100 + percent) * len(apart[-1]) - (100 - percent) * len(own))
            yield pa.RecordBatch.from_arrays(
                [batch.column("family"), batch.column("node"), pa.array(slack, pa.int64()),
                 pa.array(apart, pa.list_(pa.int64()))], names=["family", "node", "slack", "apart"])
    return run


def _likely_links(members: DataFrame, sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a, b`` of one family: certain links that join all its typical sets, and all other pairs to compare."""
    whole = members.join(sets, "node")
    sizes = members.groupBy("family").agg(F.count("*").alias("size"))
    counts = whole.select("family", "shingles").mapInArrow(_each_shingle, "family bigint, shingle bigint").groupBy(
        "family", "shingle").agg(F.count("*").alias("n")).where("n > 1")
    centres = counts.join(sizes, "family").where("2 * n > size").groupBy("family").agg(
        F.collect_list("shingle").alias("centre"))
    apart = stored(whole.join(centres, "family", "left").select("family", "node", "shingles", "centre").mapInArrow(
        _differences(percent), "family bigint, node bigint, slack bigint, apart array<bigint>"), "apart")

    typical = apart.groupBy("family").agg(F.min(F.struct("slack", "node")).alias("typical"))
    placed = apart.join(typical, "family").select(
        "family", "node", "slack", "apart", F.col("typical.slack").alias("least"), F.col("typical.node").alias("centre"))
    certain = placed.where("slack + least <= 0 and node != centre").select(F.col("node").alias("a"), F.col("centre").alias("b"))

    # Of two sets to compare, the one with more slack is no typical one. Rare differences come first: sets that share
    # enough of them share one among the first of both.
    unlike = placed.where("slack + least > 0").groupBy("family").agg(F.min("slack").alias("unlike"))
    open_sets = placed.join(unlike, "family").select(
        "family", "node", "slack", "least", "unlike", F.explode("apart").alias("shingle"))
    common = open_sets.groupBy("family", "shingle").agg(F.count("*").alias("n")).where("n > 1")
    ordered = (open_sets.join(common, ["family", "shingle"]).groupBy("family", "node", "slack", "least", "unlike")
               .agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
               .select("*", F.posexplode("shared").alias("at", "one"))
               .select("family", "node", "slack", "least", "unlike", F.col("one.shingle").alias("shingle"),
                       (F.size("shared") - F.col("at")).alias("left")))
    ordered = stored(ordered, "differences")

    def enough(slack):
        return F.ceil(slack / (2 * (100 + percent)))

    x = ordered.where("slack + least > 0").where(F.col("left") >= enough(F.col("slack") + F.col("least"))).alias("x")
    y = ordered.where(F.col("left") >= enough(F.col("slack") + F.greatest("slack", "unlike"))).alias("y")
    met = ((F.col("x.family") == F.col("y.family")) & (F.col("x.shingle") == F.col("y.shingle"))
           & (F.struct("x.slack", "x.node") > F.struct("y.slack", "y.node"))
           & (F.least("x.left", "y.left") >= enough(F.col("x.slack") + F.col("y.slack"))))
    return certain, x.join(y, met).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose shingle sets overlap by ``percent`` of their union or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per row of ``docs``: ``doc_id, text_key`` (hash of the text),
    ``n_shingles, component_id`` (the smallest doc_id reachable over links)
    and ``kept`(doc_id = component_id)``. Words are lower-cased in A-Z and
    separated by white space. A text of fewer words than ``shingle`` is one
    shingle; a null or empty text has none, is linked with nothing and is its
    own component. A null doc_id is never a component's name while the group
    has another; ``kept`` is then false.

    Equal sets are handled as one. No link under the signature threshold is
    missed.
    """
    keyed_docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    signed = stored(keyed_docs.mapInArrow(
        _sign(shingle), "doc_id bigint, text_key bigint, n_shingles bigint, node bigint, signature binary"), "signed")
    distinct = stored(signed.where("n_shingles > 0").groupBy("node", "n_shingles", "signature").agg(
        F.min("doc_id").alias("doc_id"), F.min(F.struct("doc_id", "text_key")).alias("sample")), "distinct")

    keys = distinct.select("node", "signature").mapInArrow(_index, "key bigint, node bigint")
    keyed = crowded(keys)
    needed = sent_whole(stored(distinct.join(keyed.select("node").distinct(), "node", "left_semi")
                               .select("sample.*"), "needed"), BROADCAST_ROWS)
    same = (F.col("d.text_key") == F.col("n.text_key")) & F.col("d.doc_id").eqNullSafe(F.col("n.doc_id"))
    sets = stored(keyed_docs.alias("d").join(needed.alias("n"), same, "left_semi").select("text")
                  .mapInArrow(_full_sets(shingle), "node bigint, shingles binary").dropDuplicates(["node"]), "sets")

    certain, likely = _likely_links(stored(_families(keyed), "families"), sets, percent)
    left, right = sets.toDF("a", "left"), sets.toDF("b", "right")
    confirmed = stored(likely, "likely").join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(
        _links(percent), "a bigint, b bigint")
    found = components(certain.union(confirmed))
    named = (distinct.join(found, "node", "left")
             .select("node", "doc_id", F.coalesce("component", "node").alias("component")))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_node = named.join(names, "component").select("node", "component_id")
    out = signed.join(of_node, "node", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "text_key", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the stored documents, on pairs of words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=2).select(
        "doc_id", "n_shingles", "component_id", "kept")
