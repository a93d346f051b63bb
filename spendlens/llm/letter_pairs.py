"""How unlikely a string's letter pairs are in ordinary text.

The pairs are counted in the licence texts that come with the library.  Letters
count in lower case, all digits as one symbol and everything else as a gap.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np

from spendlens.llm.license_texts import LICENSES

GAP, DIGIT, SYMBOLS = 0, 27, 28
#: Share of a symbol's probability that comes from its frequency alone, so that
#: pairs of other languages are unusual but not impossible.
SINGLE_SHARE = 0.3
#: Measured on identifiers joined from words of several languages: standard deviations by
#: which each pair may be rarer, and those that make a string ten times less likely.
RARER, DECADE = 0.6, 1.65


def _codes(text: str) -> np.ndarray:
    symbols = np.full(256, GAP)
    for first, code in (("a", 1), ("A", 1)):
        symbols[ord(first) : ord(first) + 26] = np.arange(code, code + 26)
    symbols[ord("0") : ord("9") + 1] = DIGIT
    return symbols[np.frombuffer(text.encode("latin-1", "replace"), np.uint8)]


@cache
def _surprise() -> tuple[np.ndarray, float, float]:
    """Surprise of each pair's second symbol, and its mean and variance in ordinary words."""
    codes = _codes(" ".join(" ".join(text.split()) for _, text in LICENSES))
    pairs = np.bincount(codes[:-1] * SYMBOLS + codes[1:], minlength=SYMBOLS**2).reshape(SYMBOLS, SYMBOLS)
    single = (pairs.sum(0) + 1) / (pairs.sum() + SYMBOLS)
    following = (pairs + single) / (pairs.sum(1, keepdims=True) + 1)
    surprise = -np.log((1 - SINGLE_SHARE) * following + SINGLE_SHARE * single)
    share = pairs / pairs.sum()
    mean = float((share * surprise).sum())
    return surprise, mean, float((share * (surprise - mean) ** 2).sum())


def chance_of_pairs(text: str) -> float:
    """How likely ordinary text of this length has pairs at least this rare.

    Other languages and compound names have rarer pairs than the counted texts, and
    surprises add up with an exponential tail; ``RARER`` and ``DECADE`` allow for both.
    """
    surprise, mean, variance = _surprise()
    codes = _codes(text)
    pairs = len(codes) - 1
    if pairs < 1:
        return 1.0
    rarer = (surprise[codes[:-1], codes[1:]].sum() - pairs * mean) / math.sqrt(pairs * variance)
    return 10 ** min(0.0, float((RARER * math.sqrt(pairs) - rarer) / DECADE))
