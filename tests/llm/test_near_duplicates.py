import random
import re

import pytest

from spendlens.llm.components import components
from spendlens.llm.near_duplicates import group_near_duplicates

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, key int, n long"


def grams(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(n, linked):
    low = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def brute_force(rows):
    rows = sorted(rows, key=lambda r: r[0])
    sets = [grams(r[1]) for r in rows]
    linked = [
        (a, b) for b in range(len(rows)) for a in range(b)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    low = smallest_reachable(len(rows), linked)
    return sorted((r[0], len(s), rows[k][0]) for r, s, k in zip(rows, sets, low))


def made_up_rows(seed):
    rng = random.Random(seed)
    vocabulary = [f"W{i}é" if i % 3 else f"w{i}" for i in range(300)]
    rows = []
    for base in range(12):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([1, 3, 5, 8, 30, 60, 120]))]
        for _ in range(rng.randrange(1, 12)):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            if rng.random() < 0.3:
                words = copy  # a chain, whose ends may be far apart
            rows.append((len(rows) * 7 % 1009, " ".join(copy), 1, 2))
    return rows + [(5000, None, 1, 1), (5001, " \n", 1, 1), (5002, "", None, None)]


@pytest.mark.parametrize("seed", [1, 2])
def test_same_as_brute_force(spark, seed):
    rows = made_up_rows(seed)
    found = group_near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in found.collect())
    assert got == brute_force(rows)
    assert len({r[2] for r in got}) < len(got) - 10


def test_odd_rows(spark):
    text = "one two three four five six"
    rows = [(None, text, 1, 1), (None, text, 1, 1), (None, "alone", 1, 1), (8, text, 1, 1), (8, text, 1, 1)]
    got = group_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.component_id for r in got), key=str) == [8, 8, 8, 8, None]
    assert group_near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_a_long_chain(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(7, 9), (9, 8), (3, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 100 for k in range(100, 161)} | {7: 7, 8: 7, 9: 7}
