import random
from collections import defaultdict

from spendlens.llm.source_mix import mix_sources, n_words, repeated_by_mix

SCHEMA = "doc_id long, text string, source string, size string, target int"


def targets(sizes, weights=(3, 1, 2)):
    """Share by weight again and again until no source is above twice its size."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    out, free, left = {}, set(names), 1.5 * sum(sizes.values())
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s for s in free if share[s] > 2 * sizes[s]}
        if not above:
            return out | share
        out |= {s: 2 * sizes[s] for s in above}
        left -= sum(2 * sizes[s] for s in above)
        free -= above
    return out


def made_up_rows():
    rng = random.Random(2)
    rows = []
    for k in range(900):
        source = rng.choice(["a", "a", "a", "a", "B", "é", "c", None, "d"])
        n = int(rng.lognormvariate(3, 1)) if source != "c" else 7
        rows.append((k, " \n".join(["word"] * n), source, "x", 1))
    return rows + [(None, None, "a", None, None), (5, "", "B", None, None), (5, "one two", "only-empty", "x", 1)]


def test_sources_meet_their_targets(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r.size == len((r.row.text or "").split()) and 0 <= r.copies <= 2
        size[r.row.source] += r.size
        taken[r.row.source] += r.copies * r.size
        target[r.row.source] = r.target
    want = targets(size)
    for source in want:
        assert abs(target[source] - want[source]) < 1e-6 * (1 + want[source])
        assert abs(taken[source] - want[source]) <= 8, source
    again = mix_sources(docs.repartition(7)).collect()
    key = lambda r: (str(r.doc_id), r.size, r.copies)
    assert sorted(map(key, got)) == sorted(map(key, again))


def test_rows_are_repeated_as_they_are(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    mixed = repeated_by_mix(docs)
    assert mixed.schema.names == docs.schema.names
    total = docs.select(n_words().alias("n")).agg({"n": "sum"}).first()[0]
    assert abs(mixed.select(n_words().alias("n")).agg({"n": "sum"}).first()[0] - 1.5 * total) < 50
    assert repeated_by_mix(docs.limit(0)).collect() == []


def test_a_source_of_empty_texts_takes_nothing_from_the_others(spark):
    rows = [(k, "one two three", "full", "x", 1) for k in range(40)]
    rows += [(50, "", "empty", "x", 1), (51, None, "empty", "x", 1), (52, " \n", "empty", "x", 1), (53, None, None, None, None)]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows) and {r.target for r in got if r.row.source != "full"} == {0.0}
    assert sum(r.copies * r.size for r in got) == 180
    only_empty = mix_sources(spark.createDataFrame(rows[40:], SCHEMA)).collect()
    assert len(only_empty) == 4 and not any(r.copies * r.size for r in only_empty)
