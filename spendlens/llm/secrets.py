"""Find secrets in text: known patterns, and strings too random to be language.

A key or token looks like independent draws from its alphabet.  For each long
unbroken string the alphabet is inferred, then three tests ask whether its
symbols are used evenly, alternate as chance would have it, and do not depend on
the previous one.  A string that fails one is ordinary.  For the others, each test
also tells how likely ordinary text of that length comes out as random: its symbols
as even, its kinds of characters changing as often, its neighbours as unusual.
From these probabilities the false discovery rate is controlled over all strings
of the corpus, separately for short and for long ones.  Strings without a letter
are numbers, dates or rules, which look random by nature, and are never reported.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.letter_pairs import chance_of_pairs
from spendlens.llm.tables import documents, map_batches, stage

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A string with its padding; "=" elsewhere separates a name from its value.
UNBROKEN = re.compile(r"(?=[A-Za-z0-9+/_=-]{20})[A-Za-z0-9+/_-]+=*")
#: Shortest string, padding included, that is tested for randomness.
SHORTEST = 20

#: Alphabets from the narrowest: characters and the order of their values.
ALPHABETS = tuple(
    {c: k for k, c in enumerate(characters)}
    for characters in (
        "0123456789abcdef",
        "0123456789ABCDEF",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "abcdefghijklmnopqrstuvwxyz",
        "0123456789abcdefghijklmnopqrstuvwxyz",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
    )
)
#: Square sum of symbol shares in ordinary words, and the sum of their cubes.
WORD_SQUARES, WORD_CUBES = 0.065, 0.0055
#: Highest usual share of neighbours in a name that differ in kind (lower case, capital, digit, mark).
KIND_CHANGES = 0.35
#: Strings from this length on are judged apart from shorter ones.
LONG = 32
#: Least probability of a test's outcome, were the string random, to go on with it.
FIT = 0.001
BIN = 10  # bins per power of ten of a probability

Span = tuple[int, int, str]


def _upper_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def _kind(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def _looks_random(values: list[int], squares: int, size: int) -> bool:
    """Whether values drawn evenly from ``size`` would fail none of the three tests."""
    n = len(values)
    even = _upper_tail((squares * size / n - n - (size - 1)) / math.sqrt(2 * (size - 1)))

    high = [2 * v >= size for v in values]
    ups = sum(high)
    expected = 2 * ups * (n - ups) / n + 1
    spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    runs_fit = 2 * _upper_tail(abs(runs - expected) / spread) if 0 < ups < n else 0.0

    mean = sum(values) / n
    variance = sum((v - mean) ** 2 for v in values) or 1e-9
    serial = sum((a - mean) * (b - mean) for a, b in zip(values, values[1:])) / variance
    return min(even, runs_fit, 2 * _upper_tail(abs(serial) * math.sqrt(n))) >= FIT


def chance_as_text(text: str) -> float:
    """How likely ordinary text of this length looks as random, 1 if it does not look random."""
    body = text.rstrip("=")
    order = next((a for a in ALPHABETS if all(c in a for c in body)), None)
    if order is None or len(body) < 8 or not any(c.isalpha() for c in body):
        return 1.0
    n = len(body)
    squares = sum(v * v for v in Counter(body).values())
    if not _looks_random([order[c] for c in body], squares, min(len(order), 64)):
        return 1.0
    word_squares = n * n * WORD_SQUARES + n * (1 - WORD_SQUARES)
    word_spread = math.sqrt(4 * n**3 * (WORD_CUBES - WORD_SQUARES**2) + 2 * n * n * WORD_SQUARES)
    even = _upper_tail((word_squares - squares) / word_spread)
    changes = sum(_kind(a) != _kind(b) for a, b in zip(body, body[1:]))
    usual = KIND_CHANGES * (n - 1)
    changing = _upper_tail((changes - usual) / math.sqrt(usual * (1 - KIND_CHANGES)))
    return min(1.0, max(1e-30, 3 * min(even, changing, chance_of_pairs(body))))


def known_patterns(text: str) -> list[Span]:
    """Assignments to secret names, access key ids and long hexadecimal strings."""
    found: list[Span] = []
    if "=" in text or ":" in text:
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    return found + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def _random_strings(text: str, known: list[Span]) -> Iterator[tuple[int, int, float]]:
    for m in UNBROKEN.finditer(text):
        if m.end() - m.start() >= SHORTEST and not any(a < m.end() and m.start() < b for a, b, _ in known):
            yield m.start(), m.end(), chance_as_text(m[0])


def _limits(found: DataFrame, rate: float) -> dict[bool, int]:
    """Per length group, the lowest bin of -log10(chance) that keeps false discoveries under ``rate``."""
    strings = found.select(F.explode("random").alias("r")).select(
        (F.expr("r.end - r.start") >= LONG).alias("long"), F.col("r.bin").alias("bin")
    )
    counted = strings.groupBy("long", "bin").count().collect()
    limits = {}
    for group in (False, True):
        bins = sorted(((r["bin"], r["count"]) for r in counted if r["long"] == group), reverse=True)
        total, above, limits[group] = sum(n for _, n in bins), 0, 10**6
        for bin_, n in bins:
            above += n
            if 10 ** (-bin_ / BIN) * total <= rate * above:
                limits[group] = bin_
    return limits


def _candidates(docs: DataFrame) -> DataFrame:
    def scan(batch: pa.RecordBatch) -> Iterator[dict]:
        known, random = [], []
        for text in batch["text"]:
            text = text.as_py() or ""
            own = known_patterns(text)
            known.append([{"start": a, "end": b, "kind": k} for a, b, k in own])
            random.append(
                [{"start": a, "end": b, "bin": int(-math.log10(p) * BIN)} for a, b, p in _random_strings(text, own)]
            )
        span = [("start", pa.int64()), ("end", pa.int64())]
        yield {
            "doc_id": batch["doc_id"],
            "known": pa.array(known, pa.list_(pa.struct([*span, ("kind", pa.string())]))),
            "random": pa.array(random, pa.list_(pa.struct([*span, ("bin", pa.int32())]))),
        }

    kinds = "known array<struct<start: long, end: long, kind: string>>, random array<struct<start: long, end: long, bin: int>>"
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return stage(map_batches(docs, scan, f"doc_id long, {kinds}"), "secret-spans")


def find_secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """Rows (doc_id, secrets), one per input row; ``secrets`` is an array of (start, end, kind).

    Positions count characters and ends are exclusive; the array is ordered by
    start.  Kinds are ``assign``, ``access``, ``hex`` and, for strings that no
    known pattern touches, ``random``.  Null and empty texts have no secrets.
    """
    found = _candidates(docs)
    limit = _limits(found, rate)
    rank = "array_position(array('assign', 'access', 'hex', 'random'), {0})"
    random = f"filter(random, r -> r.bin >= if(r.end - r.start >= {LONG}, {limit[True]}, {limit[False]}))"
    spans = f"""sort_array(concat(
        transform(known, s -> struct(s.start, {rank.format("s.kind")} as rank, s.end, s.kind)),
        transform({random}, r -> struct(r.start, {rank.format("'random'")} as rank, r.end, 'random' as kind))))"""
    return found.select("doc_id", F.expr(f"transform({spans}, s -> struct(s.start, s.end, s.kind))").alias("secrets"))


def redact_secrets(docs: DataFrame, rate: float = 0.01, mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``; nothing else changes."""
    limit = _limits(_candidates(docs), rate)

    def redacted(text: str | None) -> str | None:
        if not text:
            return text
        known = known_patterns(text)
        spans = [(a, b) for a, b, _ in known] + [
            (a, b) for a, b, p in _random_strings(text, known) if int(-math.log10(p) * BIN) >= limit[b - a >= LONG]
        ]
        parts, at = [], 0
        for a, b in sorted(spans):
            if a >= at:
                parts += [text[at:a], mark]
            at = max(at, b)
        return "".join(parts) + text[at:]

    def redact(batch: pa.RecordBatch) -> Iterator[dict]:
        columns = dict(zip(batch.schema.names, batch.columns))
        yield columns | {"text": pa.array([redacted(t.as_py()) for t in batch["text"]], pa.string())}

    return map_batches(docs, redact, docs.schema)


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and locate the secrets of every document."""
    def count(kind: str) -> Column:
        return F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")

    written = "array_join(transform({0}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return find_secrets(documents(spark, tables_dir)).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(F.expr(written.format("filter(secrets, s -> s.kind <> 'random')")), 256).alias("base_sha256"),
        F.expr(written.format("secrets")).alias("spans"),
    )
