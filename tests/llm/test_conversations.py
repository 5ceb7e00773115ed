"""Repair and formatting of conversations. All turns are made up for the tests."""

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from quotelake.llm.chat_format import chat_report, formatted_chats, trained_text, turns_of
from quotelake.llm.turn_repair import Turn, cheapest_repair, repair_report, repaired_conversations

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
SCHEMA = "conv_id long, turn long, role string, text string, said string, repaired int, formatted string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA).repartition(3)


def shortest_path(turns):
    """Cheapest edits by visiting (turns read, last role) in order of cost, then of edits."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, last = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            return cost, edits
        if (i, last) in done:
            continue
        done.add((i, last))
        for role in NEXT[last]:
            if role != "s":
                heapq.heappush(queue, (cost + 5, edits + "I", i, role))
            if i < len(turns) and not turns[i].unusable:
                use = cost + 5 * turns[i].cut_off
                if turns[i].initial == role:
                    heapq.heappush(queue, (use, edits + "K", i + 1, role))
                elif role != "s":
                    heapq.heappush(queue, (use + 1, edits + "R", i + 1, role))
        if i < len(turns):
            heapq.heappush(queue, (cost + 2, edits + "D", i + 1, last))


def test_repairs_are_the_cheapest_with_the_least_audit():
    rnd = random.Random(1)
    for n in [*range(10)] * 150 + [60, 90]:
        turns = [Turn(rnd.choice("uuaasx"), rnd.random() < .15, rnd.random() < .2) for _ in range(n)]
        assert cheapest_repair(turns) == shortest_path(turns)


def test_repair_of_odd_conversations(spark):
    turns = table(spark, [
        (1, 0, "user", "Hi?"), (1, 0, "user", "Hi?"), (1, 3, "assistant", "Yes."),
        (2, None, None, None), (2, None, "user", " \t\n"),
        (None, 1, "system", "Be kind."), (None, 2, "user", "Sure!"), (None, 5, "user", "Sure."),
        (3, 1, "user", "long. " * 50_000), (3, 2, "assistant", "cut")])
    expected = table(spark, [(1, 0, "", ""), (4, 0, "", ""), (4, 1, "", "")])
    found = {r.conv_id: r for r in repaired_conversations(turns, expected).collect()}
    assert {k: tuple(r)[1:8] for k, r in found.items()} == {
        1: (2, 0, 1, 0, 1, 2, "KDK"), 2: (0, 2, 0, 0, 1, 4, "DD"), None: (2, 0, 0, 0, 1, 1, "KKR"),
        3: (0, 0, 0, 1, 0, 4, "DD"), 4: (0, 0, 0, 0, 0, 0, "")}
    assert [tuple(t) for t in found[None].repaired] == [
        ("system", "Be kind."), ("user", "Sure!"), ("assistant", "Sure.")]
    digests = {r.conv_id: r.repaired_sha256 for r in repair_report(turns, expected).collect()}
    assert digests[1] == hashlib.sha256(b"user:Hi?\nassistant:Yes.").hexdigest()
    assert digests[4] == hashlib.sha256(b"").hexdigest()


@pytest.fixture(scope="module")
def forged():
    """Turns that try to look like marks, from all short strings over the marks' characters."""
    rnd = random.Random(2)
    parts = ["<", "|", "\\", "<|end|>", "<|more|>", "<\\|text|>", "$1", "é𝒳", "\n", ""]
    return [(c, t, rnd.choice(["user", "assistant", "<|turn|>"]), "".join(rnd.choices(parts, k=rnd.randint(0, 6))))
            for c in range(60) for t in range(rnd.randint(1, 9))]


def test_formatted_turns_come_back(spark, forged):
    said = {}
    for conv, _, role, text in forged:
        said.setdefault(conv, []).append((role, text))
    read = formatted_chats(table(spark, forged)).select(
        "conv_id", turns_of(F.col("formatted")).alias("turns"), trained_text(F.col("formatted"), F.col("loss")).alias("trained"))
    for row in read.collect():
        assert [tuple(t) for t in row.turns] == said[row.conv_id]
        assert row.trained == "".join(text for role, text in said[row.conv_id] if role == "assistant")


def test_neighbours_of_one_role_share_a_block(spark):
    rows = table(spark, [(1, 2, "assistant", "c"), (1, 1, "assistant", "b"), (1, None, "user", None), (2, 0, None, "x"),
                         (2, 0, None, "x")])
    found = {r.conv_id: r for r in formatted_chats(rows).collect()}
    assert found[1].formatted == "<|turn|>user<|text|><|end|><|turn|>assistant<|text|>b<|more|>c<|end|>"
    assert [found[1].formatted[s.start:s.start + s.length] for s in found[1].loss] == ["b", "c"]
    assert found[2].formatted == "<|turn|><|text|>x<|more|>x<|end|>"


def test_no_conversations(spark):
    assert chat_report(table(spark, [])).count() == 0
    assert repair_report(table(spark, [])).count() == 0
