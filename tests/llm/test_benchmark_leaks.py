import math
import pickle
import random
from collections import Counter

from spendlens.llm import benchmark_leaks
from spendlens.llm.benchmark_leaks import _hashed_texts, build_index, find_leaks, question_and_answer, search

ITEMS = "item_id long, text string, doc_id int"
DOCS = "doc_id long, text string, score string, item_id int"


def sentence(rng, n):
    return " ".join(rng.choice(["the", "of", *[f"w{rng.randrange(2000)}"] * 4]) for _ in range(n)) + "."


def test_question_and_answer():
    assert question_and_answer("What is it? A cat.") == ("What is it?", "A cat.")
    assert question_and_answer("one two three four") == ("one two three", "four")


def test_finds_exactly_the_planted_items(spark):
    rng = random.Random(4)
    items = [sentence(rng, rng.randrange(8, 40)) + " " + sentence(rng, rng.randrange(6, 30)) for _ in range(50)]
    items.append(" ".join(sentence(rng, 20) for _ in range(12)))  # longer than a passage
    rows, planted = [], set()
    for k in range(200):
        text = sentence(rng, rng.randrange(300))
        if k % 4 == 0:
            item = k // 4
            text += " " + items[item].upper().replace(" ", "\n") + " " + sentence(rng, rng.randrange(100))
            planted.add((k, item))
        elif k % 4 == 1:  # a question without its answer
            text += " " + question_and_answer(items[k // 4])[0]
        rows.append((k, text, "x", 1))
    rows += [(300, items[50], None, None), (301, None, None, None), (302, "", None, None)]
    planted.add((300, 50))
    benchmark = spark.createDataFrame([(k, t, 1) for k, t in enumerate(items)] + [(99, None, 1), (98, "", 1)], ITEMS)
    got = find_leaks(spark.createDataFrame(rows, DOCS), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == planted and len(got) == len(planted)
    assert find_leaks(spark.createDataFrame(rows, DOCS), benchmark.limit(0)).collect() == []


def ranked(items, texts, threshold):
    """Score every passage against every item, one by one."""
    pieces = [Counter(item.lower().replace(".", "").split()) for item in items]
    seen = Counter(word for piece in pieces for word in piece)
    mean = sum(map(Counter.total, pieces)) / len(pieces)
    gains = []
    for piece in pieces:
        part = 1.2 * (0.25 + 0.75 * piece.total() / mean)
        gain = {w: math.log(1 + (len(pieces) - seen[w] + 0.5) / (seen[w] + 0.5)) * 2.2 * n / (n + part) for w, n in piece.items()}
        gains.append({w: g / sum(gain.values()) for w, g in gain.items()})
    for k, text in enumerate(texts):
        words = text.lower().replace(".", "").split()
        for start in range(0, len(words) + 1, 64):
            passage = set(words[start : start + 128])
            for item, gain in enumerate(gains):
                score = sum(g for w, g in gain.items() if w in passage)
                if score >= threshold:
                    yield k, start, item, round(score, 9)


def test_retrieves_what_scoring_every_item_gives():
    rng = random.Random(9)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 400}"
    items = [" ".join(word() for _ in range(rng.randrange(4, 60))) + "." for _ in range(150)]
    texts = [" ".join(word() for _ in range(rng.randrange(400))) for _ in range(60)] + ["", items[3], items[7] + " " + items[8]]
    hashed, found = _hashed_texts(texts)
    for threshold in (0.3, 0.5, 0.9):
        results = [row for part in search(build_index(items), hashed, found, threshold) for row in zip(*part)]
        got = {(int(t), int(s), int(i), round(float(x), 9)) for t, s, i, x in results}
        want = set(ranked(items, texts, threshold))
        assert len(got) == len(results) and {row[:3] for row in got} == {row[:3] for row in want} and want
        assert all(abs(a[3] - b[3]) < 1e-6 for a, b in zip(sorted(got), sorted(want)))


def test_symbols_around_and_inside_an_item_do_not_hide_it(spark):
    # Made-up texts: random words, and symbols set directly against an item.
    items = ["Which river runs through Lomba? The ndhaat.", "Which sign adds numbers? +", "!? *", "Wer baut Orgeln in Riva? Familie Kröß"]
    rows = [
        (1, "x " + items[0] + "&&&", None, None), (2, "(«" + items[0][:-1] + "»…)", None, None),
        (3, "Which river runs through Lomba? The Orb.", None, None), (4, "a=" + items[1] + "=", None, None),
        (5, "Which sign adds numbers? -", None, None), (6, "a!? *b", None, None), (7, items[3] + "。然后", None, None),
    ]
    benchmark = spark.createDataFrame([(k, t, 1) for k, t in enumerate(items)], ITEMS)
    got = find_leaks(spark.createDataFrame(rows, DOCS), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 0), (2, 0), (4, 1), (6, 2), (7, 3)]


def test_index_grows_with_the_text_and_not_with_words_times_items():
    texts = [" ".join(f"w{20 * item + k}" for k in range(20)) + "." for item in range(3000)]
    assert len(pickle.dumps(build_index(texts))) < 10 * sum(map(len, texts))


def test_a_large_benchmark_is_searched_in_passes(spark, monkeypatch):
    monkeypatch.setattr(benchmark_leaks, "PASS_BYTES", 1000)
    rng = random.Random(6)
    items = [sentence(rng, 12) + " " + sentence(rng, 6) for _ in range(20)]
    benchmark = spark.createDataFrame([(k, t, 1) for k, t in enumerate(items)], ITEMS)
    sizes = [sum(len(r.text) + 100 for r in part.collect()) for part in benchmark_leaks._passes(benchmark)]
    assert len(sizes) > 1 and max(sizes) <= 1000 and sum(sizes) == sum(len(t) + 100 for t in items)
    docs = spark.createDataFrame([(k, f"see {t}", None, None) for k, t in enumerate(items)], DOCS)
    found = sorted((r.doc_id, r.item_id, round(r.score, 5)) for r in find_leaks(docs, benchmark, 0.2, 0.01).collect())
    assert {(k, k, 1.0) for k in range(20)} <= set(found)
    monkeypatch.undo()
    assert found == sorted((r.doc_id, r.item_id, round(r.score, 5)) for r in find_leaks(docs, benchmark, 0.2, 0.01).collect())
