# All credentials here are made up for the tests.
import base64
import hashlib
import random

from spendlens.llm.secrets import find_secrets, known_patterns, redact_secrets

SCHEMA = "doc_id long, text string, known string, random int"


def test_known_patterns():
    text = 'é PassWord: "abcdef" token=abc12 token : abcdefg'
    assert [(text[a:b], k) for a, b, k in known_patterns(text)] == [
        ('PassWord: "abcdef', "assign"), ("token : abcdefg", "assign"),
    ]
    assert known_patterns("AKIA" + "A1" * 8) == [(0, 20, "access")]
    assert known_patterns("AKIA" + "A1" * 7 + "A") == []
    assert known_patterns("0f" * 12 + "g" + "0f" * 11) == [(0, 24, "hex")]
    assert known_patterns("password: token: abcdefgh") == []


def test_random_strings_are_found_and_words_are_not(spark):
    rng = random.Random(5)
    keys = [base64.b64encode(rng.randbytes(30)).decode() for _ in range(40)]
    words = ["incomprehensibilities" + str(k % 10) for k in range(300)] + ["electroencephalographically"] * 300
    rows = [(k, f"see {w} there", None, None) for k, w in enumerate(words + keys)]
    got = {r.doc_id: r.secrets for r in find_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    hits = [k for k, spans in got.items() if spans]
    assert sum(k >= len(words) for k in hits) >= 36
    assert sum(k < len(words) for k in hits) == 0


def test_odd_rows_and_redaction(spark):
    digest = hashlib.sha1(b"x").hexdigest()
    rows = [(1, f'a token = "{digest}" b', "k", 1), (1, None, None, None), (None, "", None, None), (2, "plain", "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = redact_secrets(docs)
    assert got.columns == docs.columns
    assert sorted((r.text for r in got.collect()), key=str) == ["", None, 'a [secret]" b', "plain"]
    kinds = [[s.kind for s in r.secrets] for r in find_secrets(docs).collect()]
    assert sorted(kinds) == [[], [], [], ["assign", "hex"]]
    assert find_secrets(docs.limit(0)).collect() == []


def test_random_values_are_found_behind_their_names(spark):
    rng = random.Random(7)
    keys = [base64.b64encode(rng.randbytes(31)).decode() for _ in range(40)]
    names = ["AWS_KEY=", "https://example.org/a?sig=", "x=1&sig=", "see "]
    rows = [(k, names[k % 4] + key + " end", None, None) for k, key in enumerate(keys)]
    got = {r.doc_id: [(s.start, s.end) for s in r.secrets] for r in find_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    right = [got[k] == [(len(names[k % 4]), len(names[k % 4] + key))] for k, key in enumerate(keys)]
    assert all(sum(right[k::4]) >= 8 for k in range(4))
    texts = [r.text for r in redact_secrets(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert "AWS_KEY=[secret] end" in texts


def _name(rng, words, length=20):
    """A made-up identifier or path of joined words."""
    mark, name = rng.choice(["_", "-", "/", ""]), ""
    while len(name) < length:
        word = rng.choice(words)
        name += mark + (word if mark else word.capitalize())
    return name.strip(mark)


def test_keys_of_letters_are_found_and_numbers_are_not(spark):
    rng = random.Random(11)
    letters = "abcdefghijklmnopqrstuvwxyz"
    keys = ["".join(rng.choices(letters + letters.upper() * (k % 2), k=36)) for k in range(40)]
    numbers = ["".join(rng.choices("0123456789", k=22)) for _ in range(40)] + ["2024-01-31-2024-02-29-77"]
    rows = [(k, f"see {w} there", None, None) for k, w in enumerate(keys + numbers)]
    hits = {r.doc_id for r in find_secrets(spark.createDataFrame(rows, SCHEMA)).collect() if r.secrets}
    assert len(hits) >= 38 and max(hits) < len(keys)


def test_false_discoveries_in_ordinary_text_stay_at_the_rate(spark):
    rng = random.Random(12)
    words = """river orange window market silver garden winter bridge paper cloud engine letter school
        Fenster Strasse Wohnung Zeitung maison lumiere voiture fromage ventana ciudad naranja zapato""".split()
    names = [_name(rng, words) for _ in range(6000)]
    keys = [base64.b64encode(rng.randbytes(30)).decode() for _ in range(300)]
    rows = [(k, " ".join(part), None, None) for k, part in enumerate(zip(*[iter(names + keys)] * 10))]
    found = find_secrets(spark.createDataFrame(rows, SCHEMA), rate=0.05).collect()
    right = sum(len(r.secrets) for r in found if r.doc_id >= 600)
    wrong = sum(len(r.secrets) for r in found if r.doc_id < 600)
    assert right >= 270
    assert wrong <= 0.05 * (right + wrong)


def test_a_very_long_string_and_one_symbol(spark):
    rng = random.Random(13)
    rows = [(1, base64.b64encode(rng.randbytes(300_000)).decode(), "", 0), (2, "x" * 400_000, "", 0), (3, "-" * 50, "", 0)]
    found = find_secrets(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.doc_id for r in found if r.secrets] == [1]
