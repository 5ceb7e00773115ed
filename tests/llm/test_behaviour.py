"""Round trips, quotas, precedence and empty tables of the corpus operators, on made-up rows."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quotelake.llm.decontamination import _long_hits, contaminated_words
from quotelake.llm.mixing import mixture
from quotelake.llm.packing import best_fit, packed_rows
from quotelake.llm.toxicity import toxicity_score
from quotelake.llm.url_filters import url_verdicts
from tests.llm import made

BYTES = {bytes([b]): b for b in range(256)}


def test_packed_texts_come_back_whole(spark):
    docs = made.documents(spark).dropDuplicates(["doc_id"])
    parts = {}
    for row in packed_rows(docs, BYTES, end=256, row=64).collect():
        ids, places = np.frombuffer(row.input_ids, "<i4"), np.frombuffer(row.position_ids, "<i4")
        assert len(ids) == 64
        for doc, at, low, high in zip(row.doc_ids, row.offsets, row.cu_seqlens, row.cu_seqlens[1:], strict=False):
            parts.setdefault(doc, {})[at] = ids[low:high]
            assert places[low:high].tolist() == list(range(high - low))
    for doc in docs.where("text is not null").collect():
        ids = np.concatenate([ids for _, ids in sorted(parts[doc.doc_id].items())]).tolist()
        assert (bytes(ids[:-1]), ids[-1]) == (doc.text.encode(), 256)
    assert 100 not in parts


def test_best_fit_takes_the_tightest_row():
    assert best_fit([6, 5, 4, 3, 2], 10) == [[0, 2], [1, 3, 4]]


def test_mixture_meets_targets_and_limits(spark):
    found = mixture(made.documents(spark)).collect()
    taken, target = Counter(), {}
    for row in found:
        assert row.taken <= 2 * row.size and len(row.shards) == (-(-row.taken // row.size) if row.size else 0)
        taken[row.target] += row.taken
        target[row.target] = row.source_size
    assert all(abs(words - goal) <= 1 and goal <= 2 * target[goal] for goal, words in taken.items())
    assert sorted(found) == sorted(mixture(made.documents(spark)).collect())


def test_aliases_share_decisions_and_allow_wins(spark):
    link = '<link rel="canonical" href="{}">'
    pages = spark.createDataFrame([
        (1, "https://a.bad.org/x", "", 0), (2, "http://plain.net/1", link.format("https://a.bad.org/x/"), 0),
        (3, "http://plain.net/2", link.format("http://plain.net/1"), 0), (4, "http://plain.net/3", None, 0),
        (5, "http://other.net/", '<meta http-equiv="refresh" content="0; url=http://a.bad.org/y">', 0),
        (6, "http://a.bad.org/y", link.format("http://good.org/"), 0), (7, "http://good.org/", "", 0),
        (8, None, None, 0), (9, "no host", "", 0)], "page_id long, url string, html string, rule int")
    rules = spark.createDataFrame([("bad.org", "/", False), ("good.org", "/", True)], "h string, p string, a boolean")
    verdicts = {r.page_id: r.verdict for r in url_verdicts(pages, rules).collect()}
    assert verdicts == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "block", 7: "allow", 8: "allow",
                        9: "allow"}


def test_allow_wins_between_rules_of_equal_length(spark):
    pages = spark.createDataFrame([(1, "http://a.b.org/xyz", None)], "page_id long, url string, html string")
    for first, second in ((True, False), (False, True)):
        rules = spark.createDataFrame([("a.b.org", "/", first), ("b.org", "/xy", second)], "h string, p string, a boolean")
        assert url_verdicts(pages, rules).first().verdict == "allow"


def test_linked_addresses_that_are_no_pages_decide(spark):
    link = '<link rel="canonical" href="{}">'
    targets = ["https://a.bad.org/x", "//bad.org/x", "secret/1", "../secret/2", "/open/../secret/3", "?page=2", "other",
               "mailto:me@bad.org"]
    pages = spark.createDataFrame([(i, f"http://plain.net/{'in/' * (i == 3)}{i}", link.format(t))
                                   for i, t in enumerate(targets)], "page_id long, url string, html string")
    rules = spark.createDataFrame([("bad.org", "/", False), ("plain.net", "/secret/", False)],
                                  "h string, p string, a boolean")
    moved = spark.createDataFrame([("http://plain.net/6", "http://bad.org/gone")], "from_url string, to_url string")
    blocked = {r.page_id for r in url_verdicts(pages, rules).collect() if r.verdict == "block"}
    assert blocked == {0, 1, 2, 3, 4}
    assert {r.page_id for r in url_verdicts(pages, rules, moved).collect() if r.verdict == "block"} == blocked | {6}


def test_repetitive_texts_meet_an_item_once_per_word(spark):
    """Made-up texts that repeat one word or a few: the joined rows grow with the text, not with its square."""
    def hit_rows(n):
        docs = spark.createDataFrame([(1, "na " * n), (2, "la di da " * n)], "doc_id bigint, text string")
        items = spark.createDataFrame([(1, "na " * n), (2, "da la di " * n)], "item_id bigint, text string")
        found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contaminated_words(docs, items).collect()}
        assert found == {1: (n, n, ["1"]), 2: (3 * n, 3 * n, ["2"])}
        split = [t.select(*t.columns[:1], F.xxhash64("text").alias("text_key"), "text", F.split(F.trim("text"), " ").alias("words"))
                 for t in (docs, items)]
        return _long_hits(*split).count()

    assert hit_rows(400) < 4 * 400


def test_misspelled_insults_score_high(spark):
    # The insult and the labels are made up for this test.
    rows = [(i, f"you are a total blorfhead {i}" if i % 2 else f"you are a good friend {i}", i % 2) for i in range(60)]
    train = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = toxicity_score(train, train)
    texts = ["what a blorfhead", "what a blorfhaed blarfhead", "what a friend", "", None]
    new = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    scores = [r[0] for r in new.orderBy("i").select(score(new.text)).collect()]
    assert min(scores[:2]) > 0.7 > 0.3 > max(scores[2:])
