"""Recognise licences by the digest of their canonical text.

Two copies of a licence differ in case, punctuation, line breaks, copyright
lines and British or American spelling.  All of that is normalised away, so equal
licences get equal digests and a hash join with the known ones finds them.  Each
document is looked up as a whole, and so is each of its lines, because a licence
is often a one-line notice inside a longer text.

Where line breaks are lost, a copyright statement and a licence share a line.  The
statement then ends where a known licence goes on, as no rule tells where a
holder's name ends.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.license_texts import LICENSES
from spendlens.llm.tables import documents

#: Spellings that count as equal; the right one is kept.
SPELLINGS = (
    ("licence", "license"),
    ("isation", "ization"),
    ("authoris", "authoriz"),
    ("organis", "organiz"),
    ("recognis", "recogniz"),
    ("favour", "favor"),
    ("programme", "program"),
    ("fulfilment", "fulfillment"),
    ("non infringement", "noninfringement"),
    ("copyright owner", "copyright holder"),
    ("https", "http"),
)

_MARK = r"(?:copyright\s*(?:©|\(c\)|\d|[\[{<]y)|©|\(c\)\s*(?:copyright|\d))"
_COPYRIGHT = rf"^\W*({_MARK}|copyright\s*by\b|all rights reserved)"


def _statement(texts: list[str]) -> str:
    """A pattern for copyright statements followed, in the same line, by a line that
    starts one of the texts or comes after a copyright line in one."""
    starts = set()
    for text in texts:
        after = True
        for line in filter(str.strip, text.lower().splitlines()):
            words = re.findall(r"[^\W_]+", line)
            if re.search(_COPYRIGHT, line):
                after = True
            elif after and len(words) > 1:
                starts.add(r"[^\p{L}\p{N}]+".join(words[:4]).replace("license", "licen[cs]e"))
                after = False
    return rf"{_MARK}[^\r\n]*?(?={_MARK}|(?<![\p{{L}}\p{{N}}])(?:{'|'.join(sorted(starts))})(?![\p{{L}}\p{{N}}]))"


_STATEMENT = _statement([text for _, text in LICENSES])


def canonical_lines(text: str) -> Column:
    """The non-empty lines of a text in canonical form, as (text, holder).

    Lines that hold only a copyright statement are left out; ``holder`` tells
    whether a statement was taken off the start of the line.
    """

    def canonical(line: Column) -> Column:
        rest = F.regexp_replace(line, _STATEMENT, " ")
        kept = F.when(rest.rlike(_COPYRIGHT), "").otherwise(F.trim(F.regexp_replace(rest, r"[^\p{L}\p{N}]+", " ")))
        for other, right in SPELLINGS:
            kept = F.replace(kept, F.lit(other), F.lit(right))
        return F.struct(kept.alias("text"), line.rlike(_COPYRIGHT).alias("holder"))

    lines = F.transform(F.split(F.lower(text), "[\r\n]+"), canonical)
    return F.filter(lines, lambda line: line["text"] != "")


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """Rows (digest, license_id) of the texts in ``LICENSES``.

    Each counts as printed, with one line per paragraph and in a single line, because
    the copyright statements inside a text end differently in each.
    """
    forms = [
        (name, form)
        for name, text in LICENSES
        for form in (text, re.sub(r"(?<!\n)\n[ \t]*(?=\S)", " ", text), " ".join(text.split()))
    ]
    texts = spark.createDataFrame(forms, "license_id string, text string")
    lines = texts.select("license_id", canonical_lines("text").alias("lines"))
    return lines.select(_digest(F.array_join("lines.text", " ")).alias("digest"), "license_id").distinct()


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Rows (doc_id, line, license_id): each licence found in a document.

    ``line`` is 0 when the whole text is the licence, with or without what follows
    a copyright statement in its line, else the number of the line that is, counted
    without empty and copyright lines.  Null and empty texts have none; rows that
    share a ``doc_id`` are searched one by one.  ``known`` lists licences, not
    documents, and so is small enough for every task.
    """
    lines = docs.select("doc_id", canonical_lines("text").alias("lines")).where("size(lines) > 0")
    wholes = F.expr("array_distinct(array(array_join(lines.text, ' '), array_join(filter(lines, l -> not l.holder).text, ' ')))")
    ones = F.when(F.size("lines") > 1, F.col("lines.text")).otherwise(F.array().cast("array<string>"))
    units = F.concat(
        F.transform(wholes, lambda unit: F.struct(F.lit(0).alias("line"), unit.alias("unit"))),
        F.transform(ones, lambda unit, k: F.struct((k + 1).alias("line"), unit.alias("unit"))),
    )
    units = lines.select("doc_id", F.monotonically_increasing_id().alias("row"), F.inline(units))
    found = units.withColumn("digest", _digest(F.col("unit"))).join(F.broadcast(known), "digest")
    return found.select("row", "doc_id", "line", "license_id").distinct().drop("row")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence that a document is or names."""
    return scan_licenses(documents(spark, tables_dir), known_licenses(spark))
