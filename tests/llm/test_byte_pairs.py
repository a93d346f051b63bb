import os
import random

import pytest
import tiktoken

from spendlens.llm import byte_pairs as bp


@pytest.fixture(scope="module")
def ranks():
    return bp.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bp.RANKS_FILE))


def library(ranks):
    return tiktoken.Encoding("test", pat_str=bp.PIECES, mergeable_ranks=ranks, special_tokens={})


def joined(data, ranks):
    """Join the pair of lowest rank until none is left."""
    parts = [data[k : k + 1] for k in range(len(data))]
    while pairs := [(ranks[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
        at = min(pairs)[1]
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[part] for part in parts]


def small_ranks(rng, size):
    """A made-up vocabulary over a few letters, each token joined from two earlier ones."""
    tokens = [bytes([b]) for b in b"abc"]
    while len(tokens) < size:
        new = rng.choice(tokens) + rng.choice(tokens)
        if new not in tokens:
            tokens.append(new)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return {token: rank for token, rank in ranks.items() if joined(token, ranks) == [rank]}


def test_same_as_joining_pairs_by_rank():
    rng = random.Random(1)
    for _ in range(60):
        ranks = small_ranks(rng, rng.randrange(3, 40))
        vocabulary = bp.Vocabulary(ranks)
        for _ in range(40):
            data = bytes(rng.choices(b"abc", k=rng.randrange(1, 40)))
            assert bp.PrefixTokens(vocabulary, data).tokens() == joined(data, ranks)


def test_appends_and_edits_give_the_encoding_of_the_new_text(ranks):
    rng = random.Random(2)
    vocabulary = bp.Vocabulary(ranks)
    data = bytes(rng.choices(b"the international", k=3000))
    found = bp.PrefixTokens(vocabulary, data[:1000])
    found.append(data[1000:])
    assert found.tokens() == joined(data, ranks)
    for _ in range(20):
        start = rng.randrange(len(data))
        end, new = start + rng.randrange(5), bytes(rng.choices(b"ation", k=rng.randrange(6)))
        data = data[:start] + new + data[end:]
        assert found.replace(start, min(end, len(found.data)), new) < 300
        assert found.tokens() == bp.PrefixTokens(vocabulary, data).tokens()


def test_same_as_the_tokenizer_library_and_back(spark, ranks):
    rng = random.Random(3)
    pool = "the ing é漢字 😀 don't we'll 12345 \t\n  \r\n!!! ... \x1c\x85\xa0 AbC <|endoftext|> 'l 'x"
    texts = ["".join(rng.choices(pool, k=rng.randrange(200))) for _ in range(400)]
    rows = list(enumerate(texts)) + [(3, "same"), (3, "same"), (None, "no number"), (900, None), (901, "")]
    rows += [(902, "word and 7 " * 200_000), (903, "x7Qp" * 20_000), (904, " " * 50_000), (905, "aé" * 30_000)]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, ids string")
    got = [(r.doc_id, r.ids, bytes(r.bytes)) for r in bp.decode(bp.encode(docs, ranks), ranks).collect()]
    encode = library(ranks).encode_ordinary
    assert sorted(got, key=str) == sorted(((d, encode(t or ""), (t or "").encode()) for d, t in rows), key=str)


def test_no_documents(spark, ranks):
    assert bp.encode(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0
