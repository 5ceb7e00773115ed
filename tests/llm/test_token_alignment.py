"""Token alignment against a plain version that reads each text whole. Texts are made up for the tests."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quotelake.llm.token_alignment import COUNTS, aligned_tokens, groups, read_vocabularies
from tests.llm import made

ODD = ["", None, " ", "  ", "a ", "a  ", " a", "x▁ y", "naïve   b   c", "<|endoftext|> <s> </s>", "it's  don't\n\n x\t\ty",
       "日本語 テスト。 あ", "ab" * 4000, "\x00 \x1f b", "　 　x", "a   b   c", "﻿ a",
       "é \U0001d4b3 z", "<0x0A>", "\r\n \r\n", "tick tock " * 3000, "same text", "same text"]


@pytest.fixture(scope="module")
def vocabularies():
    return read_vocabularies(os.environ["TOKENIZER_DIR"])


def token_bytes(vocabularies):
    """Both tokenizers' tokens of a text as ids and bytes, straight from the public libraries."""
    first, second = Tokenizer.from_str(vocabularies[0]), SentencePieceProcessor(model_proto=vocabularies[1])
    first.encode_special_tokens = True

    def piece(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if re.fullmatch("<0x..>", name) else name.replace("▁", " ").encode()

    def both(text):
        found = first.encode(" " + text, add_special_tokens=False)
        raw, at, a = (" " + text).encode(), 0, []
        signs = {s: len(s) for s in found.tokens}
        for i, token in zip(found.ids, found.tokens, strict=True):
            a.append((i, raw[at:at + signs[token]]))
            at += signs[token]
        assert at == len(raw)
        return a, [(i, piece(i)) for i in second.encode(text)]
    return both


def plain(texts, both):
    aligned, linked = {}, Counter()
    for doc, text in texts:
        a, b = both(text) if text else ([], [])
        if text and b"".join(p for _, p in b) != (" " + text).encode():
            a, b = [], []
        owner = [[i for i, (_, piece) in enumerate(side) for _ in piece] for side in (a, b)]
        pairs = sorted({*zip(*owner, strict=True)})
        cuts = [n for n in range(1, len(pairs)) if pairs[n][0] > pairs[n - 1][0] and pairs[n][1] > pairs[n - 1][1]]
        parts = [pairs[x:y] for x, y in zip([0, *cuts], [*cuts, len(pairs)], strict=True)] if pairs else []
        written = ";".join("|".join(",".join(str(side[i][0]) for i in sorted({p[n] for p in part}))
                                    for n, side in enumerate((a, b))) for part in parts)
        ids = [(a[i][0], b[j][0]) for i, j in pairs]
        linked.update(ids)
        aligned[doc] = len(a), len(b), len(parts), ids, written
    top = {}
    for (_, b), n in linked.items():
        top[b] = max(n, top.get(b, 0))
    return {doc: (na, nb, ng, len(ids), sum(linked[p] == top[p[1]] for p in ids), sum(linked[p] for p in ids), written)
            for doc, (na, nb, ng, ids, written) in aligned.items()}


@pytest.mark.parametrize("most_pairs", [10**6, 0])
def test_alignment_equals_plain_version(spark, vocabularies, most_pairs):
    texts = list(enumerate(ODD + made.texts()))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, text_key string, pair int")
    found = aligned_tokens(docs.repartition(3), vocabularies, most_pairs)
    assert {r.doc_id: (*(r[c] for c in COUNTS), r.groups) for r in found.collect()} == plain(texts, token_bytes(vocabularies))


def test_groups_have_no_cut_inside():
    rnd = np.random.RandomState(4)
    for _ in range(300):
        length = rnd.randint(2, 200)
        sides = [np.append(np.flatnonzero(rnd.rand(length - 1) < rnd.rand()) + 1, length) for _ in range(2)]
        shared = [0, *(np.flatnonzero(np.isin(*sides))[:-1] + 1)]
        assert groups(*sides, np.array([0, len(sides[0])])).tolist() == shared


def test_no_texts(spark, vocabularies):
    assert aligned_tokens(made.empty(spark), vocabularies).count() == 0
