import random
import re
from hashlib import sha256

from spendlens.llm.periodic_runs import collapse_runs, longest_runs

WORD = re.compile("[^\x20\x09-\x0d]+")


def expected_runs(words):
    """Runs by comparing the words with themselves at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at >= period and end - at + period >= 12:
                found.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda run: (run[0], run[2]))


def collapsed(words, runs):
    gone = {k for s, n, q in runs for k in range(s + q, s + n)}
    return " ".join(word for k, word in enumerate(words) if k not in gone)


def made_up_words(rng):
    """Texts that repeat themselves: plainly, within each repeat, in touching runs, and nearly."""
    some = lambda n, of: [rng.choice("abcdefghijklmnopqrstuvwxyz"[:of]) for _ in range(rng.randrange(n))]
    short = some(6, 3) or ["é"]
    turned = short[1:] + short[:1]
    fibonacci = ["a"], ["a", "b"]
    while len(fibonacci[1]) < 400:
        fibonacci = fibonacci[1], fibonacci[1] + fibonacci[0]
    return rng.choice([
        some(300, rng.randrange(1, 5)),
        some(20, 26) + some(300, 26) * rng.randrange(4) + some(20, 26),
        (short * rng.randrange(60) + some(5, 3)) * rng.randrange(6),
        short * rng.randrange(80) + turned * rng.randrange(80),
        fibonacci[1][rng.randrange(50) :][: rng.randrange(400)],
    ])


def test_same_as_comparing_at_every_distance(spark):
    rng = random.Random(4)
    texts = [rng.choice(" \n\t") + rng.choice([" ", " \n "]).join(made_up_words(rng)) for _ in range(250)]
    long = [str(rng.random()) for _ in range(3_000)]
    texts += [" ".join(long * 2 + long[:500]), "漢 " * 20_000, "  " * 12]
    rows = list(enumerate(texts)) + [(3, texts[3]), (None, "a " * 12), (900, None), (901, ""), (902, " \n")]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, runs int")
    want, digests = [], []
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        runs = [(0, 20_000, 1)] if text and len(words) == 20_000 else [(0, 6_500, 3_000)] if len(words) == 6_500 else expected_runs(words)
        kept = collapsed(words, runs)
        want.append((doc_id, runs, kept))
        s, n, q = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        digests.append((
            doc_id, len(runs), s, n, q, runs and 1000 * n // q or None,
            sha256(lines.encode()).hexdigest(), sha256(kept.encode()).hexdigest(),
        ))
    got = [(r.doc_id, [tuple(run) for run in r.runs], r.text) for r in collapse_runs(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sorted(map(tuple, longest_runs(docs).collect()), key=str) == sorted(digests, key=str)


def test_no_documents(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
