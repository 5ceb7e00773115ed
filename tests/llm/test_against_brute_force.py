"""Operators compared with plain Python over the same made-up rows."""

import random
import re

from quotelake.llm import graph
from quotelake.llm.decontamination import contaminated_words
from quotelake.llm.near_duplicates import near_duplicates
from quotelake.llm.quality_rules import quality_rules
from quotelake.llm.repeated_passages import without_repeats
from quotelake.llm.token_counts import token_counts
from tests.llm import made


def split(text):
    return (text or "").encode().split()


def check_near_duplicates(docs):
    rows = docs.select("doc_id", "text").collect()

    def shingles(text):
        w = [re.sub(rb"[A-Z]", lambda m: m[0].lower(), x) for x in split(text)]
        return {tuple(w[i:i + 2]) for i in range(len(w) - 1)} or ({tuple(w)} if w else set())

    sets = [(r.doc_id, shingles(r.text)) for r in rows]
    group = list(range(len(sets)))
    for i, (_, x) in enumerate(sets):
        for j, (_, y) in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    expected = sorted((d, len(s), min(sets[k][0] for k in range(len(sets)) if group[k] == group[i]))
                      for i, (d, s) in enumerate(sets))
    found = near_duplicates(docs, shingle=2).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_duplicate_groups(spark):
    check_near_duplicates(made.documents(spark))


def test_near_duplicates_in_one_large_group(spark):
    check_near_duplicates(made.edited_copies(spark))


def test_few_pairs_of_a_large_group_are_compared(spark, monkeypatch):
    pairs, write = [], graph.stored

    def counted(df, name):
        out = write(df, name)
        if out.columns == ["a", "b"]:
            pairs.append(out.count())
        return out

    monkeypatch.setattr(graph, "stored", counted)
    monkeypatch.setitem(near_duplicates.__globals__, "stored", counted)
    docs = made.edited_copies(spark)
    check_near_duplicates(docs)
    assert sum(pairs) <= 2 * docs.count()


def test_benchmark_passages(spark):
    docs = made.documents(spark)
    texts = made.texts()
    items = [(1, texts[3]), (2, " ".join(texts[9].split()[:14])), (10, "Word!"), (3, None), (4, "kaba lofi"), (5, "?")]

    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    expected = []
    for row in docs.select("doc_id", "text").collect():
        w, hit, ids = words(row.text), set(), set()
        for item, text in items:
            v = words(text)
            n = min(13, len(v))
            windows = {tuple(v[i:i + n]) for i in range(len(v) - n + 1)} if v else set()
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    ids.add(str(item))
        expected.append((row.doc_id, len(w), len(hit), sorted(ids), len(hit) > 0 and 20 * len(hit) >= len(w)))
    found = contaminated_words(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in found.collect()) == sorted(expected)


def test_repeated_passages(spark):
    docs = made.documents(spark).where("doc_id < 200")
    first, rows = {}, sorted((r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect())
    for doc, text in rows:
        w = split(text)
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i:i + 13]), doc)
    expected = []
    for doc, text in rows:
        w = split(text)
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < doc for j in range(i, i + 13)}
        expected.append((doc, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone)))
    found = without_repeats(docs).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, bytes(r.kept)) for r in found) == sorted(expected)


def test_quality_counts(spark):
    docs = made.documents(spark)
    trusted = docs.select("doc_id").where("doc_id < 20")
    for row in quality_rules(docs, trusted).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        text = row.text or ""
        w = split(text)
        runs = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        twice = {j for i, x in enumerate(runs) if runs.count(x) > 1 for j in range(i, i + 5)} if len(w) < 500 else w
        lines = [x for x in text.split("\n") if x.encode().split()]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(w), sum(len(x.decode()) for x in w), len(twice), len(lines) - len(set(lines))), row
        assert row.base_failed == (len(w) < 10 or 100 * len(twice) > 20 * len(w))
        assert not (row.base_failed and row.kept)


def test_token_counts_equal_greedy_matching(spark):
    pieces = [b" ka", b"kab", b"ba", b"aba", b" su", b"sud", b"den", b"en", "é".encode(), b"fi ", b" to", b" tod", b"go"]
    known = {*pieces, *(bytes([b]) for b in range(256))}

    def greedy(word):
        count = 0
        while word:
            word = word[max(n for n in range(1, len(word) + 1) if word[:n] in known):]
            count += 1
        return count

    docs = made.documents(spark)
    expected = sorted((r.doc_id, sum(greedy(b" " + w) for w in split(r.text))) for r in docs.collect())
    assert sorted((r.doc_id, r.n_tokens) for r in token_counts(docs, pieces).collect()) == expected


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]
