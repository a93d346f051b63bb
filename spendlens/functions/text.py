"""Text normalisation expressions.

All helpers return Spark ``Column`` expressions, so they run inside
whole-stage code generation instead of a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bank-statement words that carry no meaning for categorisation, alphabetical.
NOISE_WORDS = (
    "approved", "auth", "authcode", "batch", "card", "chip", "contactless",
    "credit", "debit", "ecom", "ecommerce", "exchange", "fee", "fx", "intl",
    "mastercard", "online", "payment", "pending", "pin", "pos", "purchase",
    "recurring", "ref", "seq", "settled", "subscription", "tap", "term",
    "terminal", "trace", "transaction", "visa",
)

# Characters a description uses as separators; each becomes a space.
SEPARATOR_CLASS = r"[-_*@.|#:/;]"

# A whole word made of a-z and digits that holds at least one digit
# (reference numbers, auth codes, store numbers).  ``(?U)`` gives Unicode
# word boundaries and digits.
CODE_WORD = r"(?U)\b[a-z\d]*\d[a-z\d]*\b"

WHITESPACE_RUN = r"(?U)\s+"
# Every character Unicode treats as white space (spaces, tabs, line breaks,
# no-break and typographic spaces), derived from the rule rather than listed.
WHITESPACE_CHARS = "".join(chr(c) for c in range(0x3100) if chr(c).isspace())


def strip_ws(c: Column) -> Column:
    """Remove white space (spaces, tabs, line breaks) from both ends."""
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def is_blank(c: Column) -> Column:
    """True when the value is null or only white space."""
    return c.isNull() | (strip_ws(c) == "")


def normalize_description(c: Column, noise: tuple[str, ...] = NOISE_WORDS) -> Column:
    """Noisy bank text to classifier text.

    Null becomes ''; lower-case; separators become spaces; code words are
    blanked; tokens of one character and noise words are dropped; the rest is
    joined by single spaces, keeping order and repeats.
    """
    s = F.lower(F.coalesce(c, F.lit("")))
    s = F.regexp_replace(s, SEPARATOR_CLASS, " ")
    s = F.regexp_replace(s, CODE_WORD, " ")
    tokens = F.split(s, WHITESPACE_RUN)
    noise_arr = F.array(*[F.lit(w) for w in noise])
    kept = F.filter(tokens, lambda t: (F.length(t) > 1) & ~F.array_contains(noise_arr, t))
    return F.array_join(kept, " ")


def normalize_merchant(c: Column) -> Column:
    """Lower-case, keep only a-z and white space, strip the ends; null stays null."""
    return strip_ws(F.regexp_replace(F.lower(c), r"(?U)[^a-z\s]", ""))


def title_case(c: Column) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter,
    lower-case the other letters ('ROSA'S CAFE' gives 'Rosa'S Cafe')."""
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(c.isNull(), F.lit(None)).otherwise(F.array_join(fixed, ""))
