"""Small tables made up for the tests: random words with copies, edits, odd rows and clashing columns."""

import random

SCHEMA = "doc_id bigint, text string, source string, size int, spans string, key string, node string"


def texts(seed=5, n=60):
    rnd = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in ("ka", "Lo", "mi", "ré", "su", "to") for b in ("ba", "den", "fi", "go.", "hu")]
    out = []
    for i in range(n):
        if i % 3 and out:
            words = rnd.choice(out).split(" ")
            for _ in range(rnd.randint(0, 4)):
                words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
            if rnd.random() < 0.3:
                words = words[: len(words) // 2] + rnd.choices(vocabulary, k=20)
        else:
            words = rnd.choices(vocabulary, k=rnd.randint(1, 80))
        out.append(" ".join(words))
    return out


def documents(spark):
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(texts())]
    rows += [(100, None, None), (101, "", "s0"), (102, " \n\t ", "s1"), (103, "word", None), (7, rows[7][1], "s1"),
             (104, "tick tock " * 3000, "s2")]
    return spark.createDataFrame([(*r, 1, "x", "y", "z") for r in rows], SCHEMA).repartition(3)


def edited_copies(spark, n=240):
    """Copies of one text with few to many words changed; some are changed again from a changed copy."""
    rnd = random.Random(11)
    out = [[f"w{rnd.randrange(900)}" for _ in range(120)]]
    for i in range(n):
        words = list(out[0] if i % 4 else rnd.choice(out))
        for _ in range(rnd.choice((1, 3, 6, 8, 12, 20))):
            at = rnd.randrange(len(words))
            words[at:at + rnd.randint(0, 2)] = [f"w{rnd.randrange(900)}"]
        out.append(words)
    rnd.shuffle(out)
    return spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(out)], "doc_id bigint, text string")


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
