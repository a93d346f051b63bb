import random
import re

from spendlens.llm.token_counts import count_pieces

WORD = re.compile("[^\x20\x09-\x0d]+")


def greedy(word, pieces):
    rest, n = word, 0
    while rest:
        size = next(k for k in range(len(rest), 0, -1) if k == 1 or rest[:k] in pieces)
        rest, n = rest[size:], n + 1
    return n


def test_same_as_cutting_out_pieces(spark):
    rng = random.Random(3)
    pieces = {b" " * rng.randrange(2) + bytes(rng.choices(b"abc\xc3", k=rng.randrange(1, 7))) for _ in range(120)}
    texts = ["".join(rng.choices("abcé \n", [5, 5, 5, 1, 2, 1], k=rng.randrange(200))) for _ in range(60)]
    rows = [(k, t, 1) for k, t in enumerate(texts)] + [(70, None, 1), (70, "", 1), (None, "abcabc" * 500, None)]
    got = count_pieces(spark.createDataFrame(rows, "doc_id long, text string, n_words int"), list(pieces)).collect()
    want = [(k, len(w := WORD.findall(t or "")), sum(greedy(b" " + x.encode(), pieces) for x in w)) for k, t, _ in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
