"""Counts that describe each document, and the measures that quality models read."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm import text_arrays as ta
from spendlens.llm.tables import map_batches

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_distinct", "n_upper", "n_digits", "n_exclaim", "n_bars", "n_lines",
)


def _table(characters: str) -> np.ndarray:
    found = np.zeros(256, dtype=bool)
    found[[ord(c) for c in characters]] = True
    return found


_IS_SYMBOL = _table(SYMBOLS)
_IS_UPPER = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_IS_DIGIT = _table("0123456789")


def block_counts(block: ta.Block) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for each text of a block."""
    data, n = block.data, len(block)
    inside = ta.IS_WORD[data]
    found = ta.spans(block, inside)
    hashed, texts = ta.hashes(data, found), found.texts()

    keys, start = ta.windows(hashed, found, REPEAT_WINDOW)
    twice = start[ta.repeated(ta.within(keys, texts[start]))]
    in_repeat = ta.covered(twice, REPEAT_WINDOW, len(hashed))
    _, first = np.unique(ta.within(hashed, texts), return_index=True)

    lines = ta.lines(block)
    words_before = np.searchsorted(found.start, np.stack([lines.start, lines.end]))
    worded = words_before[1] > words_before[0]
    line_text = lines.texts()[worded]
    line_keys = ta.within(ta.hashes(data, lines)[worded], line_text)
    _, new = np.unique(line_keys, return_index=True)
    n_lines = np.bincount(line_text, minlength=n)
    return {
        "n_words": found.counts(),
        "word_chars": ta.per_text(inside & ((data & 0xC0) != 0x80), block),
        "n_symbols": ta.per_text(_IS_SYMBOL[data], block),
        "n_dup_lines": n_lines - np.bincount(line_text[new], minlength=n),
        "n_repeat_words": np.bincount(texts[in_repeat], minlength=n),
        "n_distinct": np.bincount(texts[first], minlength=n),
        "n_upper": ta.per_text(_IS_UPPER[data], block),
        "n_digits": ta.per_text(_IS_DIGIT[data], block),
        "n_exclaim": ta.per_text(data == ord("!"), block),
        "n_bars": ta.per_text(data == ord("|"), block),
        "n_lines": n_lines,
    }


def document_counts(docs: DataFrame) -> DataFrame:
    """One row of counts per row of ``docs``; a null text counts as empty.

    Words are runs of characters other than space and the controls tab to
    carriage return.  ``n_dup_lines`` counts lines holding a word that equal an
    earlier line, ``n_repeat_words`` the words in runs of eight that occur twice.
    """

    def count(batch: pa.RecordBatch) -> Iterator[dict]:
        for block in ta.blocks(batch["text"]):
            yield {"doc_id": batch["doc_id"].slice(block.first, len(block))} | block_counts(block)

    schema = ", ".join(f"{name} long" for name in ("doc_id", *COUNTS))
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), count, schema)


def measures() -> dict[str, Column]:
    """Length-independent measures of a document, from its counts."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "log_words": F.log1p("n_words"),
        "word_length": F.log(chars / words),
        "symbols": F.sqrt(F.col("n_symbols") / words),
        "dup_lines": F.sqrt(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
        "variety": F.log(F.greatest(F.col("n_distinct"), F.lit(1))) / F.log(words + 1),
        "upper": F.sqrt(F.col("n_upper") / chars),
        "digits": F.sqrt(F.col("n_digits") / chars),
        "exclaim": F.sqrt(F.col("n_exclaim") / words),
        "bars": F.sqrt(F.col("n_bars") / words),
    }


def held_out() -> Column:
    """A fixed fifth of all documents, from which no model learns."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled(counts: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Documents to learn from: not held out, with the label as ``label``."""
    known = labels.select(F.col("doc_id").alias("of"), F.col(label).alias("label"))
    known = known.where("of is not null and label is not null").dropDuplicates(["of"])
    return counts.where(~held_out()).join(known, F.col("doc_id") == F.col("of")).drop("of")
