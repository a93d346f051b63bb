import random
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from spendlens.llm.fill_in_middle import CodePoints, fill_in_middle, restored_text


def expected(doc_id, text):
    text = text or ""
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, plain, order = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    n = len(text)
    a, b = sorted([one % (n + 1), other % (n + 1)])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or plain % 100 >= 90:
        return (doc_id, n, "plain", None, None, text)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < 20:
        return (doc_id, n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}")
    return (doc_id, n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}")


def test_same_as_cutting_decoded_text(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab é漢😀<P\n\0", k=rng.randrange(40))) for _ in range(300)]
    rows = list(enumerate(texts)) + [(3, "again"), (3, "again"), (None, "no number"), (900, None), (901, "")]
    rows += [(902, "has <S> inside"), (903, "漢😀 x" * 300_000), (904, "<"), (905, "P><P")]
    docs = spark.createDataFrame([(*row, 7) for row in rows], "doc_id long, text string, n int")
    made = fill_in_middle(docs)
    assert sorted(map(tuple, made.collect()), key=str) == sorted((expected(*row) for row in rows), key=str)
    back = made.select("doc_id", restored_text(F.col("form"), F.col("output"))).collect()
    assert sorted(map(tuple, back), key=str) == sorted(((d, t or "") for d, t in rows), key=str)


def test_no_documents(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_offset():
    text = "aé漢😀" * 9 + "z"
    data = np.frombuffer(text.encode(), np.uint8)
    points = CodePoints(data)
    want = np.array([len(text[:k].encode()) for k in range(len(text) + 1)])
    assert (points.offset_after(np.arange(len(text) + 1)) == want).all()
    assert (points.before(want) == np.arange(len(text) + 1)).all()
