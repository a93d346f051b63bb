import hashlib
import random
import re

import pytest

from spendlens.llm.repeated_passages import remove_repeated_passages

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, key int, hashes string"


def brute_force(rows, window=13):
    split = [(i, WORD.findall(t or "")) for i, t, *_ in rows]
    first = {}
    for i, words in split:
        for k in range(len(words) - window + 1):
            run = tuple(words[k : k + window])
            first[run] = min(first.get(run, 2**63), 2**63 - 1 if i is None else i)
    out = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] < (2**63 - 1 if i is None else i):
                gone.update(range(k, k + window))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_rows(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}é" for i in range(40)] + ["a-rather-long-word-number-" + str(i) for i in range(9)]
    passages = [[rng.choice(vocabulary) for _ in range(rng.choice([12, 13, 14, 30]))] for _ in range(5)]
    rows = []
    for i in range(60):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(0, 40))]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(passages)
        rows.append((rng.randrange(1000), rng.choice([" ", "\n", " \t "]).join(words), 1, "x"))
    return rows + [(None, rows[3][1], None, None), (None, rows[3][1], None, None), (2000, None, 1, ""), (5, "", 1, "")]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_same_as_brute_force(spark, seed):
    rows = made_up_rows(seed)
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5))
    got = sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in found.collect()), key=str)
    assert got == brute_force(rows)
    assert sum(r[2] for r in got) > 0


def test_kept_text_has_the_digest(spark):
    rows = spark.createDataFrame([(1, "a  b\nc"), (2, "x")], "doc_id long, text string")
    got = {r.doc_id: r.kept for r in remove_repeated_passages(rows).collect()}
    assert got == {1: "a b c", 2: "x"}


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
